"""Small helpers for writing column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

Expression = Column | str
"""A Column or a SQL expression string."""


def as_column(expression: Expression) -> Column:
    return expr(expression) if isinstance(expression, str) else expression


def alias_columns(**expressions: Expression) -> list[Column]:
    """Alias each expression with its keyword name, for use in ``select`` and ``agg``."""
    return [
        (
            expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def map_lookup(key: Expression, mapping: Mapping) -> Column:
    """Look up ``key`` in a small static mapping, returning null if it is not found."""
    key = as_column(key)
    return coalesce(
        *(when(key == candidate, value) for candidate, value in mapping.items()),
        lit(None),
    )


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Build SQL for a comma-separated list of the names whose condition is true."""
    name_exprs = [
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    ]
    return f"concat_ws({', '.join([repr(','), *name_exprs])})"
