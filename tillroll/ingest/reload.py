"""Strict full reload: truncate a shop's tables and reload each one only if all its lines are valid."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillroll.functions.columns import alias_columns
from tillroll.ingest.errors import summarise_rejections
from tillroll.ingest.loads import store_audit
from tillroll.ingest.structure import check_file_structure
from tillroll.ingest.target import LOAD_REPORT, QUALITY_REPORT, LoadTarget
from tillroll.ingest.verdicts import union_rejections, judge
from tillroll.operators.combine import union_by_name
from tillroll.schema import SHOP_TABLES
from tillroll.session import map_concurrently, run_concurrently
from tillroll.sources.deliveries import DeliverySource, open_deliveries
from tillroll.sources.scratch import materialize, resolve_output_folder

log = logging.getLogger(__name__)

TABLE_POSITION = (
    f"array_position(array{tuple(table.name for table in SHOP_TABLES)}, table_name)"
)

FILE_ERROR = """CASE finding WHEN 'no_file' THEN 'no file was sent' WHEN 'unread' THEN file_name || ' is no CSV file'
    WHEN 'missing_columns' THEN concat(file_name, ' lacks ', missing_columns) END"""
FILE_WARNING = "IF(finding = 'empty', file_name || ' has no lines', NULL)"
LINE_ERROR = """concat(verdict, ' ', cause, ': ', line_count, ' lines, first ', first_line_id,
    IF(example_ids = '', '', ', ids ' || example_ids))"""


def csv_full_reload(
    spark: SparkSession, source: DeliverySource, output: str | None = None
) -> DataFrame:
    """Reload each shop's five tables from its delivery, all-or-nothing per table.

    A table is 'failed' if it has no file, a header lacks a required column or any line is invalid. Earlier
    tables are 'loaded' (or 'empty'), later ones are 'skipped' and stay empty, and other deliveries are not
    affected. The ``load_report`` table records each table's warnings and errors, with the offending column, rule
    or key. Deliveries without failures are audited, with the results written to ``delivery_quality_report``.

    Lines are parsed directly into staged table versions, so they are written only once.
    """
    deliveries = open_deliveries(spark, source)
    target = LoadTarget(spark, resolve_output_folder(spark, output))
    delivery_names = deliveries.names
    map_concurrently(
        spark,
        [*SHOP_TABLES, LOAD_REPORT, QUALITY_REPORT],
        lambda table: target.empty(table, delivery_names),
    )

    staged_versions = {
        table: target.draft(table, delivery_names) for table in SHOP_TABLES
    }
    validate_lines = partial(
        judge,
        deliveries,
        store=lambda table, parsed: staged_versions[table].write(parsed),
    )
    validated, file_checks = run_concurrently(
        spark, [validate_lines, lambda: materialize(check_file_structure(deliveries))]
    )
    rejections = union_rejections(validated)
    failures = _find_first_failures(file_checks, rejections)
    for position, staged in enumerate(staged_versions.values(), 1):
        staged.empty(
            [name]
            for name, failed_position in failures.items()
            if failed_position <= position
        )
        staged.publish()

    def store_report() -> DataFrame:
        target.replace(
            LOAD_REPORT,
            delivery_names,
            _build_load_report(
                file_checks, rejections, target.loaded_lines(delivery_names)
            ),
        )
        report = target.read(LOAD_REPORT, delivery_names)
        for failure in report.filter("outcome = 'failed'").collect():
            log.warning(
                "%s of %s not loaded: %s",
                failure.table_name,
                failure.delivery,
                "; ".join(failure.errors),
            )
        return report

    loaded_shops = target.shops(
        [name for name in delivery_names if name not in failures]
    )
    report, _ = run_concurrently(
        spark,
        [store_report, partial(store_audit, target, delivery_names, loaded_shops)],
    )
    return report.select(
        "delivery", "table_name", "line_count", "bad_lines", "outcome", "rows_loaded"
    )


def _find_first_failures(
    file_checks: DataFrame, rejections: DataFrame
) -> dict[str, int]:
    """Map each delivery with an invalid file or line to the 1-based position of its first failing table."""
    failures = union_by_name(
        df.select("delivery", "table_name")
        for df in (file_checks.filter("blocks_load"), rejections)
    )
    return dict(
        failures.groupBy("delivery").agg(expr(f"min({TABLE_POSITION})")).collect()
    )


def _build_load_report(
    file_checks: DataFrame, rejections: DataFrame, loaded_lines: DataFrame
) -> DataFrame:
    """Summarise line counts, errors, warnings, rows actually stored and the outcome per delivery and table."""
    report_inputs = [
        file_checks.select(
            "delivery",
            "table_name",
            "line_count",
            *alias_columns(error=FILE_ERROR, warning=FILE_WARNING),
        ),
        summarise_rejections(rejections).selectExpr(
            "delivery", "table_name", f"{LINE_ERROR} AS error"
        ),
        rejections.select("delivery", "table_name", "verdict"),
        loaded_lines,
    ]
    preceding_window = f"PARTITION BY delivery ORDER BY {TABLE_POSITION} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    outcome_sql = (
        f"CASE WHEN max(size(errors)) OVER ({preceding_window}) > 0 THEN 'skipped' WHEN size(errors) > 0 THEN 'failed' "
        "WHEN line_count = 0 THEN 'empty' ELSE 'loaded' END"
    )
    return (
        union_by_name(report_inputs)
        .filter("table_name IS NOT NULL")
        .groupBy("delivery", "table_name")
        .agg(
            *alias_columns(
                line_count="sum(line_count)",
                bad_lines="count(verdict)",
                rows_loaded="count(line_id)",
                errors="sort_array(collect_set(error))",
                warnings="sort_array(collect_set(warning))",
            )
        )
        .withColumn("outcome", expr(outcome_sql))
    )
