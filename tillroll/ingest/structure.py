"""File-level delivery checks that do not require parsing any records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, split

from tillroll.functions.columns import alias_columns
from tillroll.schema import SHOP_TABLES
from tillroll.sources.deliveries import Deliveries, DeliverySource, open_deliveries

FINDING_EXPRESSIONS = [
    "zeroifnull(lines) AS line_count",
    """CASE WHEN file_id IS NULL THEN 'no_file' WHEN table_name IS NULL THEN 'unrecognised'
        WHEN header_line IS NULL THEN 'unread' WHEN missing_columns <> '' THEN 'missing_columns'
        WHEN lines IS NULL THEN 'empty' ELSE 'ok' END AS finding""",
]


def csv_file_structure(spark: SparkSession, source: DeliverySource) -> DataFrame:
    """Check deliveries for missing files, missing required columns and empty files before loading.

    Returns one row per file, plus one per table that a delivery has no file for. The findings 'no_file',
    'missing_columns' and 'unread' (name matches a table, but not a CSV file) block the load. 'empty' and
    'unrecognised' (name matches no table) are only warnings, and everything else is 'ok'. Header column
    order does not matter, and files listed for other tables are ignored.
    """
    return check_file_structure(open_deliveries(spark, source)).drop("file_name")


def check_file_structure(deliveries: Deliveries) -> DataFrame:
    """Return the structure check results, including ``file_name``. Reads only ``file_id`` from the lines."""
    line_counts = deliveries.lines.groupBy("file_id").agg(
        *alias_columns(lines="count(*)")
    )
    return (
        _match_expected_files(deliveries)
        .join(line_counts, "file_id", "left")
        .selectExpr(
            "delivery",
            "table_name",
            "file_id",
            "file_name",
            "missing_columns",
            *FINDING_EXPRESSIONS,
        )
        .withColumn(
            "blocks_load", expr("finding IN ('no_file', 'unread', 'missing_columns')")
        )
    )


def _match_expected_files(deliveries: Deliveries) -> DataFrame:
    """Left join each delivery's expected tables to its files, and list each file's missing required columns."""
    required_cases = " ".join(
        f"WHEN '{table.name}' THEN '{','.join(sorted(table.required))}'"
        for table in SHOP_TABLES
    )
    missing_sql = f"array_except(split(CASE table_name {required_cases} END, ','), split(header_line, ','))"
    expected_tables = explode(
        split(lit(",".join(table.name for table in SHOP_TABLES)), ",")
    )
    return (
        deliveries.files.select("delivery")
        .distinct()
        .withColumn("table_name", expected_tables)
        .join(deliveries.files, ["delivery", "table_name"], "left")
        .unionByName(deliveries.files.filter("table_name IS NULL"))
        .withColumn("missing_columns", expr(f"array_join({missing_sql}, ',')"))
    )
