"""Exact money arithmetic.

Floating-point sums depend on the order in which partitions are merged. Amounts are therefore summed and
compared in cents, and converted back to doubles only for output.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from tillroll.functions.columns import Expression, as_column

# Maps each stored double column to its fixed-point column (scaled by 100).
FIXED_POINT_COLUMNS = {
    "price": "price_cents",
    "cost": "cost_cents",
    "total_amount": "total_cents",
    "unit_price": "unit_cents",
    "line_total": "line_cents",
    "discount": "discount_pct",
}


def with_fixed_point_columns(df: DataFrame, whole: bool = True) -> DataFrame:
    """Add a fixed-point column for every money and discount column in ``df``.

    With ``whole``, values are assumed to be whole hundredths and the new columns are 64-bit integers.
    Otherwise they are decimals, which are slower but preserve fractions of a cent.
    """
    template = (
        "CAST(rint({} * 100) AS BIGINT)"
        if whole
        else "try_cast({} AS DECIMAL(34, 10)) * 100"
    )
    exprs = [
        f"{template.format(name)} AS {FIXED_POINT_COLUMNS[name]}"
        for name in df.columns
        if name in FIXED_POINT_COLUMNS
    ]
    return df.selectExpr("*", *exprs) if exprs else df


def decimal_literal(number: float) -> str:
    """Format a threshold as a SQL decimal literal, so that boundary values compare as equal."""
    return f"{Decimal(str(number)):f}BD"


def multiply_cents(quantity: str, cents: str) -> str:
    """Return SQL for ``quantity`` times a price in ``cents``, using decimals to avoid overflow on huge quantities."""
    return f"(CAST({quantity} AS DECIMAL(19)) * {cents})"


def cents_to_amount(cents: Expression) -> Column:
    """Convert cents to currency units as a double."""
    return as_column(cents).cast("double") / 100


def safe_ratio(numerator: Expression, denominator: Expression) -> Column:
    """Return the ratio as a double, or null if the denominator is not positive."""
    denominator = as_column(denominator)
    return when(denominator > 0, as_column(numerator).cast("double") / denominator)


def percentage(part: Expression, whole: Expression) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is not positive."""
    return safe_ratio(as_column(part).cast("double") * 100, whole)


def rounded_ratio(numerator: str, denominator: str, times: int = 1) -> Column:
    """Round ``times * numerator / denominator`` to two decimals, half away from zero; null for a zero divisor."""
    return _divide_and_round(numerator, denominator, 100 * times)


def rounded_amount(cents: str, per: str = "1") -> Column:
    """Return ``cents / per`` in currency units, rounded to the cent, half away from zero; null for a zero divisor."""
    return _divide_and_round(cents, per, 1)


def _divide_and_round(numerator: str, denominator: str, factor: int) -> Column:
    # Integer division resolves ties exactly; a double or decimal quotient would be rounded twice.
    dividend = f"CAST({numerator} AS DECIMAL(34, 8))"
    divisor = f"CAST({denominator} AS DECIMAL(34, 8))"
    offset = f"IF({dividend} < 0, -abs({divisor}), abs({divisor}))"
    return expr(
        f"IF({divisor} = 0, NULL, ({2 * factor} * {dividend} + {offset}) DIV (2 * {divisor})) / 100"
    )
