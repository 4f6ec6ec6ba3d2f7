"""End-to-end pipeline: load raw CSV deliveries, audit them and write a report for each shop."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.ingest.loads import store_audit, store_lines
from tillroll.ingest.target import LoadTarget
from tillroll.ingest.verdicts import judge
from tillroll.plans.reports import (
    INSIGHTS_REPORT,
    build_insights_sections,
    write_short_report,
)
from tillroll.session import run_concurrently
from tillroll.sources.deliveries import DeliverySource, open_deliveries
from tillroll.sources.scratch import resolve_output_folder


def csv_to_insights(
    spark: SparkSession, source: DeliverySource, output: str | None = None
) -> DataFrame:
    """Load, audit and report on each delivery, and return each shop's categories ranked by revenue.

    Writes the five typed tables, ``quarantine``, ``delivery_quality_report`` and ``insights_report``
    (one text file per delivery) under ``output``.
    """
    deliveries = open_deliveries(spark, source)
    target = LoadTarget(spark, resolve_output_folder(spark, output))
    store_lines(target, deliveries, judge(deliveries))
    shops = target.shops(deliveries.names)

    def write_insights_report() -> DataFrame:
        sections = build_insights_sections(shops)
        write_short_report(
            shops, list(sections.values()), target.folder, INSIGHTS_REPORT
        )
        return sections["product_performance_by_category"].result

    _, categories = run_concurrently(
        spark,
        [partial(store_audit, target, deliveries.names, shops), write_insights_report],
    )
    rank_expr = "bigint(row_number() OVER (PARTITION BY delivery ORDER BY total_revenue DESC, category)) AS revenue_rank"
    return categories.selectExpr(
        "delivery", "category", rank_expr, "* EXCEPT (delivery, category)"
    )
