"""DataFrame union and join helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

MAX_BROADCAST_ROWS = 500_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping key, allowing AQE to split skewed partitions.

    Spark's skew join optimization applies only when both sides come directly from a shuffle. An aggregate
    already partitioned by the join key does not, so its key is wrapped in an equivalent expression to force
    a separate shuffle. This adds no cost if the summary is small enough to be broadcast.
    """
    key_aliases = {key: f"_summary_{key}" for key in on}
    join_condition = " AND ".join(
        f"{key} = greatest({alias}, {alias})" for key, alias in key_aliases.items()
    )
    return rows.join(
        summary.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join for a narrow, materialized DataFrame if it is small, and a sort-merge join otherwise.

    Intended for joins with exploded rows, which Spark estimates at their pre-explode size and might broadcast.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df.hint("merge")


def find_conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Return keys whose rows have conflicting values. Exact duplicates are not conflicts."""
    # xxhash64 skips nulls, so include null flags to distinguish (x, NULL) from (NULL, x).
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in df.columns)
    hashed = df.selectExpr(key, f"xxhash64({hash_inputs}) AS content")
    return (
        hashed.groupBy(key)
        .agg(expr("min(content) < max(content) AS differs"))
        .filter("differs")
        .select(key)
    )
