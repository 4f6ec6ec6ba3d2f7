"""Validate the rare lines whose amounts have more digits than Spark's decimals can multiply exactly.

Exporters that print binary floats produce amounts such as 10.009999999999998. Only these lines go through a
pandas UDF, which parses their fields as exact fractions.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from tillroll.functions.csv_records import full_match
from tillroll.quality.rules import MAX_MARGIN, MIN_MARGIN, ROW_RULES
from tillroll.schema import LINES, PRODUCTS, Table

SHORT_AMOUNT = r"-?[0-9]{1,10}(?:\.[0-9]{1,5})?"

# Input fields of each table's validation rules.
RULE_FIELDS = {
    PRODUCTS: ["price", "cost", "stock_quantity"],
    LINES: ["quantity", "unit_price", "discount", "line_total"],
}


def long_fields(table: Table, field_exprs: Mapping[str, str]) -> str:
    """Return SQL that concatenates the raw ``RULE_FIELDS`` if any has too many digits, and is null otherwise."""
    fields = [field_exprs[name] for name in RULE_FIELDS[table]]
    is_long = " OR ".join(
        f"(octet_length({field}) > 7 AND NOT {full_match(field, SHORT_AMOUNT)})"
        for field in fields
    )
    return f"IF({is_long}, concat_ws(' ', {', '.join(fields)}), NULL)"


def with_exact_rules(lines: DataFrame, table: Table) -> DataFrame:
    """Set ``fault`` and ``causes`` using exact arithmetic. Every line must have non-null ``long_fields``."""
    rule_names = list(ROW_RULES[table])
    margin_bounds = (MIN_MARGIN, MAX_MARGIN)

    def check_product(price: Fraction, cost: Fraction, stock: Fraction) -> list[bool]:
        margin_in_range = (
            price == 0
            or margin_bounds[0] <= 100 * (price - cost) / price <= margin_bounds[1]
        )
        return [price > 0, cost >= 0, cost < price, stock >= 0, margin_in_range]

    def check_order_item(
        quantity: Fraction, price: Fraction, discount: Fraction, total: Fraction
    ) -> list[bool]:
        total_matches = 100 * abs(total - quantity * price * (1 - discount)) < 1
        return [quantity > 0, price > 0, 0 <= discount <= 1, total >= 0, total_matches]

    check_rules = check_product if table is PRODUCTS else check_order_item

    def find_violations(fields: str) -> str:
        results = check_rules(*(Fraction(Decimal(text)) for text in fields.split()))
        return ",".join(
            name for name, passed in zip(rule_names, results, strict=True) if not passed
        )

    @pandas_udf("string")
    def find_violations_udf(fields: pd.Series) -> pd.Series:
        return fields.map(find_violations)

    validated = lines.withColumn("causes", find_violations_udf("long_fields"))
    return validated.withColumn("fault", expr("IF(causes <> '', 'rule', NULL)"))
