"""Validation error reports for each shop's delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, explode, isnull

from tillroll.functions.columns import alias_columns
from tillroll.ingest.loads import store_rejected
from tillroll.ingest.structure import check_file_structure
from tillroll.ingest.target import LoadTarget
from tillroll.ingest.verdicts import union_rejections, judge
from tillroll.operators.ranking import top_n_per_group
from tillroll.operators.text_tables import Section
from tillroll.plans.reports import write_short_report
from tillroll.sources.deliveries import DeliverySource, open_deliveries
from tillroll.sources.scratch import materialize, resolve_output_folder

ERROR_REPORT = "error_report"
MAX_EXAMPLE_IDS = 5

CAUSE_KEYS = ["delivery", "table_name", "verdict", "cause"]


def csv_load_errors(
    spark: SparkSession, source: DeliverySource, output: str | None = None
) -> DataFrame:
    """Report the columns, rules and keys that would cause a load to reject lines, with counts and example ids.

    No shop table is loaded. Under ``output``, ``quarantine`` receives every rejected line with all its causes, and
    ``error_report`` one text file per delivery, which also lists missing, empty and unread files and missing columns.
    """
    deliveries = open_deliveries(spark, source)
    target = LoadTarget(spark, resolve_output_folder(spark, output))
    validated = judge(deliveries)
    store_rejected(target, deliveries, validated)
    error_summary = materialize(
        summarise_rejections(union_rejections(validated))
        .join(deliveries.files.select("file_id", "file_name"), "file_id")
        .select(*CAUSE_KEYS, "line_count", "first_line_id", "file_name", "example_ids")
    )
    file_issues = check_file_structure(deliveries).filter("finding <> 'ok'")
    sort_keys = ["table_name", "file_name"]
    sections = [
        Section(
            "files to fix",
            file_issues.select("delivery", *sort_keys, "finding", "missing_columns"),
            sort_keys,
        ),
        Section(
            "lines to fix",
            error_summary,
            ["table_name", desc("line_count"), "verdict", "cause"],
        ),
    ]
    write_short_report(
        target.shops(deliveries.names), sections, target.folder, ERROR_REPORT
    )
    return error_summary


def summarise_rejections(rejections: DataFrame) -> DataFrame:
    """Aggregate by ``CAUSE_KEYS``: line count, first line and its file, and the first few distinct row ids."""
    per_id = (
        rejections.withColumn("cause", explode("causes"))
        .groupBy(*CAUSE_KEYS, "row_id")
        .agg(
            *alias_columns(
                lines="count(*)",
                line_id="min(line_id)",
                file_id="min_by(file_id, line_id)",
            )
        )
    )
    examples = top_n_per_group(
        per_id, [isnull("row_id"), "line_id"], MAX_EXAMPLE_IDS, "place", CAUSE_KEYS
    ).drop("lines")
    example_ids_sql = "sort_array(collect_list((place, row_id)) FILTER (WHERE place IS NOT NULL)).row_id"
    return (
        per_id.unionByName(examples, allowMissingColumns=True)
        .groupBy(CAUSE_KEYS)
        .agg(
            *alias_columns(
                line_count="sum(lines)",
                first_line_id="min(line_id)",
                file_id="min_by(file_id, line_id)",
                example_ids=f"array_join(CAST({example_ids_sql} AS array<string>), ',')",
            )
        )
    )
