"""Export the five shop tables as CSV, and run acceptance checks before releasing a dataset."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tillroll.functions.columns import alias_columns
from tillroll.functions.money import safe_ratio
from tillroll.operators.combine import union_by_name
from tillroll.quality import audit, expectations
from tillroll.schema import LINES, SHOP_TABLES
from tillroll.session import map_concurrently
from tillroll.sources.csv_tables import read_csv_table, write_csv_table
from tillroll.sources.scratch import materialize, resolve_output_folder
from tillroll.sources.shop import Shop, ShopSource, open_shop
from tillroll.sources.store import StoredTable

log = logging.getLogger(__name__)

# Row counts of the standard dataset.
EXPECTED_ROWS = {
    "products": 200,
    "customers": 1000,
    "orders": 3000,
    "order_items": 8000,
    "reviews": 2500,
}


def csv_export(
    spark: SparkSession, source: ShopSource, output: str | None = None
) -> DataFrame:
    """Export the five tables as CSV with headers, then read the files back and profile every column.

    Rows are deduplicated, and each export overwrites ``<table>_csv/current`` under ``output``. The profile
    reports each column's row count, empty count, distinct non-empty count and, for strings, total length.
    """
    folder = resolve_output_folder(spark, output)
    export_tables(open_shop(spark, source), folder)
    return _profile_columns(spark, folder)


def export_tables(shop: Shop, folder: str) -> list[str]:
    """Write the five tables as CSV under ``folder`` and return their output directories."""
    paths = map_concurrently(
        shop.spark,
        SHOP_TABLES,
        lambda table: write_csv_table(shop.whole_rows(table), folder, table),
    )
    return list(paths.values())


def _profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile all columns in one scan and one shuffle, using per-column value counts.

    Long strings are replaced by their hash and length before the shuffle.
    """
    column_keys = ["table_no", "column_no"]
    column_stats = (
        union_by_name(
            _unpivot_columns(read_csv_table(spark, folder, table), table_no)
            for table_no, table in enumerate(SHOP_TABLES)
        )
        .groupBy(*column_keys, "value", "length")
        .agg(*alias_columns(times="count(*)"))
        .groupBy(column_keys)
        .agg(
            *alias_columns(
                row_count="sum(times)",
                empty_count="sum(IF(length > 0, 0, times))",
                distinct_count="count_if(length > 0)",
                characters="sum(times * length)",
            )
        )
    )
    return (
        _list_columns(spark)
        .join(column_stats, column_keys, "left")
        .fillna(0)
        .withColumn("text_length", expr("IF(is_text, characters, NULL)"))
        .select(
            "table_name",
            "column_name",
            "row_count",
            "empty_count",
            "distinct_count",
            "text_length",
        )
    )


def _unpivot_columns(df: DataFrame, table_no: int) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
    string_exprs = [
        f"string({name} + 0)" if dtype == "double" else f"string({name})"
        for name, dtype in df.dtypes
    ]
    return df.selectExpr(
        f"posexplode(array({', '.join(string_exprs)})) AS (column_no, text)"
    ).selectExpr(
        f"{table_no} AS table_no",
        "column_no",
        "IF(octet_length(text) > 32, unhex(sha2(text, 256)), binary(text)) AS value",
        "length(text) AS length",
    )


def _list_columns(spark: SparkSession) -> DataFrame:
    """List every column of the five tables, so that empty tables still appear in the profile."""
    values_sql = ", ".join(
        f"({table_no}, {column_no}, '{table.name}', '{name}', {dtype == 'string'})"
        for table_no, table in enumerate(SHOP_TABLES)
        for column_no, (name, dtype) in enumerate(table.types.items())
    )
    return spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS known(table_no, column_no, table_name, column_name, is_text)"
    )


def dataset_acceptance_checks(
    spark: SparkSession,
    source: ShopSource,
    output: str | None = None,
    expected_rows: Mapping[str, int] = EXPECTED_ROWS,
) -> DataFrame:
    """Validate a dataset's row counts, integrity and distributions, and export it as CSV only if all checks pass.

    All eleven check results are returned and written to the ``acceptance_checks`` table under ``output``.
    The names of failed checks are also logged.
    """
    shop = open_shop(spark, source)
    folder = resolve_output_folder(spark, output)
    check_counts = partial(
        _count_checks, expected_rows={**EXPECTED_ROWS, **expected_rows}
    )
    results = map_concurrently(
        spark,
        [check_counts, _order_checks, _discount_check],
        lambda check: materialize(check(shop).toDF("check_name", "observed", "passed")),
    )
    checks = StoredTable(spark, folder, "acceptance_checks").replace(
        union_by_name(results.values())
    )
    failed_checks = sorted(
        row.check_name for row in checks.filter("NOT passed").collect()
    )
    if failed_checks:
        log.warning(
            "the data set is not released; failed checks: %s", ", ".join(failed_checks)
        )
    else:
        export_tables(shop, folder)
    return checks


def _count_checks(shop: Shop, expected_rows: Mapping[str, int]) -> DataFrame:
    """Sum the audit findings for each check and compare the total with the expected count."""
    check_specs = {
        f"{table.name}_rows": (
            f"section = 'table_counts' AND check_name = '{table.name}'",
            expected_rows[table.name],
        )
        for table in SHOP_TABLES
    }
    check_specs["unknown_references"] = ("section = 'referential_integrity'", 0)
    check_specs["early_orders"] = ("check_name = 'order_date_after_registration'", 0)
    check_specs["bad_margins"] = ("check_name = 'profit_margins'", 0)
    checks_sql = ", ".join(
        f"('{name}', zeroifnull(sum(found) FILTER (WHERE {predicate})), {expected:d}L)"
        for name, (predicate, expected) in check_specs.items()
    )
    return (
        union_by_name([audit.table_findings(shop), audit.early_orders(shop)])
        .selectExpr(f"inline(array({checks_sql})) AS (name, counted, expected)")
        .selectExpr("name", "double(counted)", "counted = expected")
    )


def _order_checks(shop: Shop) -> DataFrame:
    """Check revenue concentration and the Electronics premium in one pass over orders and lines.

    Top customers must reach the required revenue share, and orders with Electronics must average at least as much as others.
    """
    electronics = shop.products("category").filter("category = 'Electronics'")
    flagged_lines = shop.stored(LINES).join(electronics, "product_id", "left")
    lines = shop.spread_by_order(
        flagged_lines.select(LINES.id, "order_id", "line_cents", "category")
    )
    order_stats = (
        shop.without_repeats(LINES, lines)
        .groupBy("order_id")
        .agg(
            *alias_columns(
                line_cents="sum(line_cents)", has_electronics="count(category) > 0"
            )
        )
    )
    orders = materialize(
        shop.orders("customer_id", "total_cents")
        .join(order_stats, "order_id", "left")
        .drop("order_id")
    )
    segments = {"with": "has_electronics", "without": "has_electronics IS NOT TRUE"}
    premium_check = orders.selectExpr(
        *(
            f"CAST(sum(IF({predicate}, total_cents, 0)) AS DECIMAL(24, 4)) AS cents_{segment}"
            for segment, predicate in segments.items()
        ),
        *(
            f"CAST(count(total_cents) FILTER (WHERE {predicate}) AS DECIMAL(13)) AS n_{segment}"
            for segment, predicate in segments.items()
        ),
    ).select(
        lit("electronics_premium"),
        safe_ratio("cents_with", "100 * n_with")
        - safe_ratio("cents_without", "100 * n_without"),
        expr("(cents_with * n_without >= cents_without * n_with) IS NOT FALSE"),
    )
    concentration = expectations.compute_revenue_concentration(shop, orders)
    return concentration.selectExpr(
        "'top_customer_share'", "revenue_share", "passed"
    ).union(premium_check)


def _discount_check(shop: Shop) -> DataFrame:
    distribution = expectations.discount_distribution(shop.spark, shop)
    return distribution.selectExpr(
        "'discount_deviation'", "max(abs(deviation))", "every(passed)"
    )
