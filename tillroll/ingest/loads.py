"""Idempotent load jobs. Each overwrites its deliveries' partitions under ``output``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from tillroll.functions.columns import alias_columns
from tillroll.ingest.target import QUALITY_REPORT, QUARANTINE, LoadTarget
from tillroll.ingest.verdicts import ValidatedLines, union_rejections, judge
from tillroll.operators.combine import union_by_name
from tillroll.quality.audit import audit
from tillroll.schema import CUSTOMERS, LINES, ORDERS, PRODUCTS, REVIEWS, Table
from tillroll.session import run_concurrently
from tillroll.sources.deliveries import Deliveries, DeliverySource, open_deliveries
from tillroll.sources.scratch import resolve_output_folder
from tillroll.sources.shop import Shop


def csv_load_products(
    spark: SparkSession, source: DeliverySource, output: str | None = None
) -> DataFrame:
    """Load valid products, quarantine the rest, and return all lines with typed columns and a verdict."""
    return _load_table(spark, source, output, PRODUCTS)


def csv_load_customers(
    spark: SparkSession, source: DeliverySource, output: str | None = None
) -> DataFrame:
    """Load valid customers with unique ids and emails, quarantine the rest, and return all lines."""
    return _load_table(spark, source, output, CUSTOMERS)


def csv_load_orders(
    spark: SparkSession, source: DeliverySource, output: str | None = None
) -> DataFrame:
    """Load valid orders that reference accepted customers, quarantine the rest, and return all lines."""
    return _load_table(spark, source, output, ORDERS)


def csv_load_order_items(
    spark: SparkSession, source: DeliverySource, output: str | None = None
) -> DataFrame:
    """Load valid order items that reference accepted orders and products, quarantine the rest, and return all lines."""
    return _load_table(spark, source, output, LINES)


def csv_load_reviews(
    spark: SparkSession, source: DeliverySource, output: str | None = None
) -> DataFrame:
    """Load valid reviews that reference accepted products and customers, quarantine the rest, and return all lines."""
    return _load_table(spark, source, output, REVIEWS)


def _load_table(
    spark: SparkSession, source: DeliverySource, output: str | None, table: Table
) -> DataFrame:
    deliveries = open_deliveries(spark, source)
    validated = judge(deliveries, [table])
    store_lines(
        LoadTarget(spark, resolve_output_folder(spark, output)), deliveries, validated
    )
    return (
        validated[table]
        .with_verdict()
        .select("line_id", "delivery", *table.columns, "verdict")
    )


def csv_load_with_quarantine(
    spark: SparkSession, source: DeliverySource, output: str | None = None
) -> DataFrame:
    """Load all five tables without failing on invalid lines, and count the lines per delivery, table and verdict.

    Valid lines are stored as typed rows. All others go to the ``quarantine`` table with their raw text,
    source file, verdict and causes. Rejections cascade to child rows.
    """
    deliveries = open_deliveries(spark, source)
    target = LoadTarget(spark, resolve_output_folder(spark, output))
    validated = judge(deliveries)
    store_lines(target, deliveries, validated)
    return (
        union_by_name(
            [
                target.loaded_lines(deliveries.names).withColumn("verdict", lit("ok")),
                union_rejections(validated),
            ]
        )
        .groupBy("delivery", "table_name", "verdict")
        .agg(*alias_columns(line_count="count(*)", first_line_id="min(line_id)"))
        .selectExpr(
            "*",
            "line_count / sum(line_count) OVER (PARTITION BY delivery, table_name) AS share",
        )
    )


def store_lines(
    target: LoadTarget, deliveries: Deliveries, judged: Mapping[Table, ValidatedLines]
) -> None:
    """Write accepted lines to their tables, preserving ``line_id``, and quarantine the rest."""

    def store_accepted(table: Table) -> None:
        staged = target.draft(table, deliveries.names)
        staged.write(
            judged[table].accepted().select(*table.columns, "delivery", "line_id")
        )
        staged.publish()

    write_tasks = [partial(store_accepted, table) for table in judged]
    run_concurrently(
        target.spark,
        [partial(store_rejected, target, deliveries, judged), *write_tasks],
    )


def store_rejected(
    target: LoadTarget, deliveries: Deliveries, judged: Mapping[Table, ValidatedLines]
) -> None:
    # Rebalance to avoid small files: each input split has only a few rejected lines.
    rejected = union_by_name(lines.rejected() for lines in judged.values()).hint(
        "rebalance", "delivery", "table_name"
    )
    target.replace(QUARANTINE, deliveries.names, rejected, sent_for=judged)


def store_audit(target: LoadTarget, deliveries: Sequence[str], shops: Shop) -> None:
    """Audit the stored tables of ``shops`` and overwrite all previous quality reports for ``deliveries``."""
    target.replace(
        QUALITY_REPORT,
        deliveries,
        audit(shops).withColumn("generated_at", current_timestamp()),
    )
