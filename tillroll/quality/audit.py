"""The data quality report: row counts, date ranges, referential integrity, business rules and anomalies in one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr

from tillroll.functions.columns import alias_columns
from tillroll.operators.combine import union_by_name
from tillroll.quality.checks import UNUSED_RECORDS
from tillroll.quality.review_checks import purchases_after_reviews
from tillroll.quality.rules import (
    LINE_ERROR_UNITS_PER_CENT,
    MARGIN_IN_RANGE,
    line_error_within_sql,
)
from tillroll.schema import (
    CUSTOMERS,
    FOREIGN_KEYS,
    LINES,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SHOP_TABLES,
    Table,
    get_parent_tables,
)
from tillroll.session import map_concurrently
from tillroll.sources.scratch import materialize, resolve_output_folder
from tillroll.sources.shop import Shop, ShopSource, open_shop
from tillroll.sources.store import StoredTable

REPORT_TABLE = "data_quality_report"

DATE_RANGES = {
    PRODUCTS: "products_created",
    CUSTOMERS: "customer_registration",
    ORDERS: "orders",
    REVIEWS: "reviews",
}

# Report sections and their checks, in display order.
SECTIONS = {
    "table_counts": [table.name for table in SHOP_TABLES],
    "date_ranges": list(DATE_RANGES.values()),
    "referential_integrity": [foreign_key.name for foreign_key in FOREIGN_KEYS],
    "business_rules": [
        "order_date_after_registration",
        "profit_margins",
        "line_total_calculation",
        "review_date_after_order",
    ],
    "anomalies": [f"{finding}s" for finding in UNUSED_RECORDS],
}

# Row-level business rules, as (rule name, predicate that valid rows satisfy).
ROW_RULE_BY_TABLE = {
    PRODUCTS: ("profit_margins", MARGIN_IN_RANGE),
    LINES: (
        "line_total_calculation",
        line_error_within_sql("<=", LINE_ERROR_UNITS_PER_CENT),
    ),
}

STATUS_EXPR = """CASE WHEN section IN ('table_counts', 'date_ranges') THEN NULL WHEN found = 0 THEN 'PASS'
    WHEN section = 'anomalies' THEN 'WARNING' ELSE 'FAIL' END"""


def data_quality_report(
    spark: SparkSession, source: ShopSource, output: str | None = None
) -> DataFrame:
    """Audit the five tables, write the report with the run timestamp, and return its findings.

    ``found`` counts rows in 'table_counts', non-null dates in 'date_ranges' and violations in the other sections,
    where the status is PASS, FAIL or, for anomalies, WARNING. Overwrites the ``data_quality_report`` table
    under ``output``.
    """
    shop = open_shop(spark, source)
    report = audit(shop).withColumn("generated_at", current_timestamp())
    return (
        StoredTable(spark, resolve_output_folder(spark, output), REPORT_TABLE)
        .replace(report)
        .drop("generated_at")
    )


def audit(shop: Shop) -> DataFrame:
    """Run all checks for each shop in the input. Returns one row per shop and check, sorted in a single partition."""
    checks = ", ".join(
        f"('{section}', '{name}')"
        for section, names in SECTIONS.items()
        for name in names
    )
    default_results = (
        shop.roster()
        .selectExpr("*", f"posexplode(array({checks})) AS (position, check)")
        .selectExpr(
            *shop.scope,
            "position",
            "check.col1 AS section",
            "check.col2 AS check_name",
            "0L AS found",
        )
    )
    results = map_concurrently(
        shop.spark,
        [table_findings, early_orders, review_findings],
        lambda check: materialize(check(shop)),
    )
    date_bounds = {
        f"{bound}_date": f"{bound}({bound}_date) FILTER (WHERE section = 'date_ranges')"
        for bound in ("min", "max")
    }
    return (
        union_by_name([default_results, *results.values()])
        .coalesce(1)
        .groupBy(shop.key("section", "check_name"))
        .agg(
            *alias_columns(found="sum(found)", **date_bounds, position="max(position)")
        )
        .withColumn("status", expr(STATUS_EXPR))
        .sortWithinPartitions(shop.key("position"))
        .drop("position")
    )


def table_findings(shop: Shop) -> DataFrame:
    """Compute row counts and date ranges, and count row-level rule violations, orphan rows and unused records.

    Each table is scanned once. Every row emits its primary and foreign keys, and one aggregation by key checks all
    relationships in both directions. Partial aggregation collapses hot and null keys, which would skew anti joins.
    """
    key_stats = (
        union_by_name(_id_references(shop, table) for table in SHOP_TABLES)
        .groupBy(*shop.scope, "parent", "id")
        .agg(
            *alias_columns(
                **{
                    f"in_{table.name}": f"count_if(source = {SHOP_TABLES.index(table)})"
                    for table in SHOP_TABLES
                },
                dates="count(day)",
                offenders="count_if(offends)",
                min_date="min(day)",
                max_date="max(day)",
            )
        )
    )
    finding_exprs = [
        f"IF(parent = {SHOP_TABLES.index(table)}, ('{section}', '{name}', {count_expr}), NULL)"
        for table in SHOP_TABLES
        for (section, name), count_expr in _id_check_aggregates(table).items()
    ]
    return (
        key_stats.groupBy(*shop.scope, "parent")
        .agg(
            *alias_columns(
                findings=f"array({', '.join(finding_exprs)})",
                min_date="min(min_date)",
                max_date="max(max_date)",
            )
        )
        .selectExpr(
            "* EXCEPT (parent, findings)",
            "inline(array_compact(findings)) AS (section, check_name, found)",
        )
    )


def early_orders(shop: Shop) -> DataFrame:
    """Count the orders dated before their customer registered."""
    orders = shop.join_by_customer(
        shop.stored(ORDERS), shop.customers("registration_date")
    )
    violations = orders.filter("order_date < registration_date")
    return _count_rule_violations(
        violations,
        shop.scope,
        "order_date_after_registration",
        "count(DISTINCT order_id)",
    )


def review_findings(shop: Shop) -> DataFrame:
    """Count the (review, later order line) pairs with the same customer and product."""
    return _count_rule_violations(
        purchases_after_reviews(shop),
        shop.scope,
        "review_date_after_order",
        "sum(reviews * later_lines)",
    )


def _id_references(shop: Shop, table: Table) -> DataFrame:
    """Unpivot each distinct row into one row per foreign key, plus a primary key row with its date and violation flag.

    No table references lines or reviews, so their primary keys are emitted as null and they are aggregated map-side.
    """
    violation_expr = (
        f"NOT ({ROW_RULE_BY_TABLE[table][1]})"
        if table in ROW_RULE_BY_TABLE
        else "false"
    )
    date_expr = table.date_column or "date(NULL)"
    foreign_key_columns = [parent.id for parent in get_parent_tables(table)]
    rows = shop.stored(table).selectExpr(
        *shop.key(table.id, *foreign_key_columns),
        f"{date_expr} AS day",
        f"{violation_expr} AS offends",
    )
    primary_key_expr = (
        table.id
        if any(foreign_key.parent is table for foreign_key in FOREIGN_KEYS)
        else "bigint(NULL)"
    )
    reference_exprs = [f"{SHOP_TABLES.index(table)}, {primary_key_expr}, day, offends"]
    reference_exprs += [
        f"{SHOP_TABLES.index(parent)}, {parent.id}, NULL, NULL"
        for parent in get_parent_tables(table)
    ]
    return shop.without_repeats(table, shop.spread_copies(table, rows)).selectExpr(
        *shop.scope,
        f"{SHOP_TABLES.index(table)} AS source",
        f"stack({len(reference_exprs)}, {', '.join(reference_exprs)}) AS (parent, id, day, offends)",
    )


def _id_check_aggregates(table: Table) -> dict[tuple[str, str], str]:
    """Return the aggregate expressions over a table's per-key statistics, keyed by (section, check name)."""
    row_count_column = f"in_{table.name}"
    aggregates = {("table_counts", table.name): f"sum({row_count_column})"}
    if table in DATE_RANGES:
        aggregates["date_ranges", DATE_RANGES[table]] = "sum(dates)"
    if table in ROW_RULE_BY_TABLE:
        aggregates["business_rules", ROW_RULE_BY_TABLE[table][0]] = "sum(offenders)"
    for foreign_key in FOREIGN_KEYS:
        if foreign_key.parent is table:
            aggregates["referential_integrity", foreign_key.name] = (
                f"sum(IF({row_count_column} = 0, in_{foreign_key.child.name}, 0))"
            )
    for finding, (parent, child) in UNUSED_RECORDS.items():
        if parent is table:
            aggregates["anomalies", f"{finding}s"] = (
                f"count_if({row_count_column} > 0 AND in_{child.name} = 0)"
            )
    return aggregates


def _count_rule_violations(
    violations: DataFrame, scope: Sequence[str], rule_name: str, count_expr: str
) -> DataFrame:
    return violations.groupBy(*scope).agg(
        *alias_columns(
            section="'business_rules'", check_name=f"'{rule_name}'", found=count_expr
        )
    )
