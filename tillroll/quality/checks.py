"""Value, uniqueness and referential integrity checks that count or list invalid rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from tillroll.functions.columns import alias_columns
from tillroll.functions.money import decimal_literal
from tillroll.operators.combine import (
    find_conflicting_keys,
    join_summary,
    union_by_name,
)
from tillroll.operators.ranking import top_n_per_group
from tillroll.quality.rules import (
    LINE_TOTAL_ERROR,
    LINE_ERROR_UNITS_PER_CENT,
    MARGIN_IN_RANGE,
    ROW_RULES,
    line_error_within_sql,
)
from tillroll.schema import (
    CUSTOMERS,
    FOREIGN_KEYS,
    LINES,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    Table,
)
from tillroll.sources.shop import Shop, ShopSource, open_shop, open_shops

MAX_REPORTED_IDS = 5
LINE_TOTAL_TOLERANCE = 0.01

# Maps each finding to (parent table, child table expected to reference it).
UNUSED_RECORDS = {
    "unsold_product": (PRODUCTS, LINES),
    "empty_order": (ORDERS, LINES),
    "inactive_customer": (CUSTOMERS, ORDERS),
}


def dq_null_required(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Count the nulls in each required column, including those in duplicate rows.

    Shows what a loader would reject. Every column except phone is required, and empty strings count as non-null.
    """
    shop = open_shop(spark, source)

    def count_nulls(table: Table) -> DataFrame:
        null_count_exprs = [
            f"count(*) - count({column}) AS {column}" for column in table.required
        ]
        counts = shop.stored(table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count", *null_count_exprs
        )
        return counts.unpivot(
            ["table_name", "row_count"], None, "column_name", "null_count"
        )

    return union_by_name(map(count_nulls, SHOP_TABLES)).selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "null_count = 0 AS passed",
    )


def dq_duplicate_keys(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return duplicate primary keys; ``in_sample`` flags the five smallest per table as examples to report.

    The analytics deduplicate these rows, but other consumers of the exports would double-count them.
    """
    shop = open_shop(spark, source)
    ids = union_by_name(
        shop.stored(table).selectExpr(
            f"{table_no} AS table_no", f"{table.id} AS row_id"
        )
        for table_no, table in enumerate(SHOP_TABLES)
    )
    duplicates = (
        ids.filter("row_id IS NOT NULL")
        .groupBy(ids.columns)
        .agg(*alias_columns(copies="count(*)"))
        .filter("copies > 1")
    )
    sample = top_n_per_group(
        duplicates.drop("copies"), ["row_id"], MAX_REPORTED_IDS, "place", ["table_no"]
    )
    return duplicates.join(sample, ids.columns, "left").select(
        lit([table.name for table in SHOP_TABLES])[col("table_no")].alias("table_name"),
        "row_id",
        "copies",
        isnotnull("place").alias("in_sample"),
    )


def dq_unique_email(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return the email addresses shared by multiple customers, using exact matching.

    An email must identify one account. For matching that ignores case and spaces, see
    ``linked_customer_accounts``.
    """
    return (
        open_shop(spark, source)
        .customers("email", "registration_date")
        .filter("email IS NOT NULL")
        .groupBy("email")
        .agg(
            *alias_columns(
                customer_count="count(*)",
                first_customer_id="min(customer_id)",
                last_customer_id="max(customer_id)",
                first_registration="min(registration_date)",
            )
        )
        .filter("customer_count > 1")
    )


def dq_check_constraints(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Count the rows that violate each single-table check constraint.

    Each table is scanned once, and only the invalid rows are shuffled for deduplication.
    """
    shop = open_shop(spark, source)

    def count_violations(table: Table, rules: Mapping[str, str]) -> DataFrame:
        violation_flags = shop.stored(table).selectExpr(
            table.id, *(f"NOT ({rule}) AS {name}" for name, rule in rules.items())
        )
        violations = violation_flags.filter(" OR ".join(rules)).distinct()
        counts = violations.selectExpr(
            *(f"count_if({name}) AS {name}" for name in rules)
        )
        return counts.unpivot([], None, "rule_name", "invalid_count")

    counts = union_by_name(
        count_violations(table, rules) for table, rules in ROW_RULES.items()
    )
    return counts.selectExpr("*", "invalid_count = 0 AS passed")


def dq_orphan_rows(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return orders, lines and reviews whose foreign key is null or references a missing customer, order or product.

    Inner joins silently drop these rows. A parent row counts as present even if it fails other checks.
    """
    shop = open_shop(spark, source)
    orphans = []
    for foreign_key in FOREIGN_KEYS:
        unmatched = join_summary(
            shop.stored(foreign_key.child),
            shop.rows(foreign_key.parent),
            [foreign_key.parent.id],
            "left_anti",
        )
        orphans.append(
            unmatched.selectExpr(
                f"'{foreign_key.name}' AS check_name",
                f"{foreign_key.child.id} AS row_id",
                f"{foreign_key.parent.id} AS missing_id",
            )
        )
    return union_by_name(orphans).distinct()


def dq_unused_records(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return products and orders without order lines, and customers without orders of any status.

    These are not rule violations, but a large number suggests an incomplete export.
    """
    shop = open_shop(spark, source)
    return union_by_name(
        shop.rows(parent, parent.date_column)
        .join(shop.stored(child).select(parent.id).distinct(), parent.id, "left_anti")
        .selectExpr(
            f"'{finding}' AS finding",
            f"{parent.id} AS row_id",
            f"{parent.date_column} AS record_date",
        )
        for finding, (parent, child) in UNUSED_RECORDS.items()
    )


def dq_business_rule_violations(
    spark: SparkSession, source: ShopSource, allowance: float = LINE_TOTAL_TOLERANCE
) -> DataFrame:
    """Return the rows that violate a business rule, with the measured value in ``observed``.

    These are orders placed before their customer registered (days too early), products whose margin is
    out of bounds (the margin), and lines whose total is off by more than ``allowance`` (the difference).
    """
    shop = open_shops(spark, source)
    error_scale = 100 * LINE_ERROR_UNITS_PER_CENT
    orders = shop.stored(ORDERS).join(
        shop.customers("registration_date"), shop.key("customer_id")
    )

    def find_violations(
        rule_name: str,
        df: DataFrame,
        id_column: str,
        violation_expr: str,
        observed_expr: str,
    ) -> DataFrame:
        return df.filter(violation_expr).selectExpr(
            *shop.scope,
            f"'{rule_name}' AS rule_name",
            f"{id_column} AS row_id",
            f"double({observed_expr}) AS observed",
        )

    return union_by_name(
        [
            find_violations(
                "order_date_after_registration",
                orders,
                ORDERS.id,
                violation_expr="order_date < registration_date",
                observed_expr="datediff(registration_date, order_date)",
            ),
            find_violations(
                "profit_margins",
                shop.stored(PRODUCTS),
                PRODUCTS.id,
                violation_expr=f"NOT {MARGIN_IN_RANGE}",
                observed_expr="try_divide(double(price_cents - cost_cents), price_cents)",
            ),
            find_violations(
                "line_total_calculation",
                shop.stored(LINES),
                LINES.id,
                violation_expr="NOT "
                + line_error_within_sql(
                    "<=", f"{error_scale} * {decimal_literal(allowance)}"
                ),
                observed_expr=f"{LINE_TOTAL_ERROR} / {error_scale}",
            ),
        ]
    ).distinct()


def require_one_row_per_id(
    shop: Shop, columns_by_table: Mapping[Table, list[str]]
) -> None:
    """Raise ``ValueError`` if rows with the same id differ in the given columns, which would cause join fan-out."""
    conflicts = union_by_name(
        find_conflicting_keys(
            shop.stored(table).select(table.id, *columns), table.id
        ).selectExpr(f"concat('{table.id} ', {table.id}) AS id")
        for table, columns in columns_by_table.items()
    )
    sample = [row.id for row in conflicts.orderBy("id").take(MAX_REPORTED_IDS)]
    if sample:
        raise ValueError(
            f"ids that stand for different rows, among others: {', '.join(sample)}"
        )
