"""Text reports for the five headline analytics, the business review, and user-supplied SQL files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from importlib import resources

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from tillroll.analytics import customers, headline, measures, revenue
from tillroll.operators.combine import union_by_name
from tillroll.operators.text_tables import (
    Section,
    to_report_cells,
    render_report_text,
    stored_rows,
)
from tillroll.plans.publishing import SUMMARIES
from tillroll.schema import SHOP_TABLES
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.scratch import materialize, resolve_output_folder
from tillroll.sources.shop import Shop, ShopSource, open_shop
from tillroll.sources.sql_scripts import parse_named_statements
from tillroll.sources.store import partition_name, write_current

INSIGHTS_REPORT = "insights_report"
BUSINESS_REVIEW = "business_review"
CUSTOM_REPORT = "custom_report"
EXAMPLE_QUERIES = resources.files(__package__) / "example_queries.sql"


def insights_report(
    spark: SparkSession, source: ShopSource, output: str | None = None
) -> DataFrame:
    """Write the five headline analytics as one text report, and return the report's cells.

    Overwrites the previous report in ``insights_report/current`` under ``output``.
    """
    shop = open_shop(spark, source)
    sections = list(build_insights_sections(shop).values())
    return to_report_cells(
        write_short_report(
            shop, sections, resolve_output_folder(spark, output), INSIGHTS_REPORT
        )
    )


def build_insights_sections(shop: Shop) -> dict[str, Section]:
    """Build the five sections, keyed by name. The shared purchases and product metrics are computed once."""
    spark = shop.spark
    shop = shop.with_purchases_only()
    top_customers, product_metrics = run_concurrently(
        spark,
        [
            partial(headline.high_value_customers, spark, shop),
            partial(_compute_product_metrics, shop),
        ],
    )
    by_revenue = desc_nulls_last("total_revenue")
    sections = [
        Section(
            "high_value_customers",
            top_customers,
            [by_revenue, "customer_id"],
            hidden=["customer_id"],
        ),
        Section(
            "product_performance_by_category",
            headline.summarise_by_category(shop, product_metrics),
            [by_revenue, "category"],
        ),
        Section(
            "monthly_revenue_trends",
            headline.monthly_revenue_trends(spark, shop),
            ["year_month"],
        ),
        Section(
            "customer_cohorts", headline.customer_cohorts(spark, shop), ["cohort_month"]
        ),
        Section(
            "rating_impact_on_sales",
            headline.summarise_by_rating(shop, product_metrics),
            ["rating_bucket"],
        ),
    ]
    return {section.name: section for section in sections}


def business_review_report(
    spark: SparkSession, source: ShopSource, output: str | None = None
) -> DataFrame:
    """Write the metrics for a management review as one text report, and return the report's cells.

    Covers the headline metrics, the customers and cohorts that need attention, revenue share by category
    and rating, and seasonality. Overwrites the previous report in ``business_review/current``
    under ``output``.
    """
    shop = open_shop(spark, source).with_purchases_only()
    product_metrics = _compute_product_metrics(shop)
    sections = [
        Section(
            "executive_summary",
            revenue.executive_summary(spark, shop),
            ["total_revenue"],
        ),
        Section(
            "new_top_customers",
            customers.new_top_customers(spark, shop),
            ["revenue_rank"],
        ),
        Section(
            "cohort_outliers", customers.cohort_outliers(spark, shop), ["cohort_month"]
        ),
        Section(
            "category_revenue_share",
            revenue.revenue_share_by_category(product_metrics),
            ["revenue_rank"],
        ),
        Section(
            "rating_bucket_share",
            revenue.revenue_share_by_rating(product_metrics),
            ["rating_bucket"],
        ),
        Section(
            "seasonal_index", revenue.seasonal_index(spark, shop), ["calendar_month"]
        ),
    ]
    return to_report_cells(
        write_short_report(
            shop, sections, resolve_output_folder(spark, output), BUSINESS_REVIEW
        )
    )


def _compute_product_metrics(shop: Shop) -> DataFrame:
    return materialize(measures.sold_products_with_ratings(shop, "category"))


def write_short_report(
    shop: Shop, sections: Sequence[Section], folder: str, name: str
) -> DataFrame:
    """Write one text file per shop in the input, and return the rows of all sections.

    Sections are small (one row per top customer, category, month or rating bucket), so a single task writes each file.
    """
    rows = _run_sections(shop, sections)
    text = render_report_text(rows, shop.scope)
    if shop.scope:
        text = text.withColumn("part", partition_name(shop.scope)).repartition("part")
        partition_columns = ["part"]
    else:
        text = text.repartition(1)
        partition_columns = []
    sorted_text = text.sortWithinPartitions(
        *partition_columns, "section_no", "row_no"
    ).select(*partition_columns, "text")
    write_current(
        shop.spark,
        sorted_text.write.format("text").partitionBy(*partition_columns),
        files.child(folder, name),
    )
    return rows


def custom_query_report(
    spark: SparkSession,
    source: ShopSource,
    output: str | None = None,
    sql_file: str | None = None,
) -> DataFrame:
    """Run a file of SQL statements against the shop, write all results as a text report, and return its cells.

    Statements are Spark SQL queries that end with a semicolon and are named by a '-- Query: name' comment.
    They can reference the five deduplicated tables, and the three summaries as ``v_<name>``. If ``sql_file`` is
    omitted, the bundled examples are run. Overwrites the previous report in ``custom_report/current`` under
    ``output``. Results are never truncated: a long report is split across several files, ordered by file name.
    """
    shop = open_shop(spark, source)
    script = (
        files.read_text(spark, sql_file)
        if sql_file
        else EXAMPLE_QUERIES.read_text(encoding="utf-8")
    )
    statements = parse_named_statements(script)
    if not statements:
        raise ValueError(f"no SQL statements in {sql_file}")
    tables = {table.name: shop.whole_rows(table) for table in SHOP_TABLES}
    tables |= {
        f"v_{name}": build_summary(spark, shop)
        for name, build_summary in SUMMARIES.items()
    }
    rows = _run_sections(
        shop,
        [
            Section(name, _plan_statement(spark, name, sql, tables))
            for name, sql in statements
        ],
    )
    text = render_report_text(rows).orderBy("section_no", "row_no").select("text")
    write_current(
        spark,
        text.write.format("text"),
        files.child(resolve_output_folder(spark, output), CUSTOM_REPORT),
    )
    return to_report_cells(rows)


def _run_sections(shop: Shop, sections: Sequence[Section]) -> DataFrame:
    jobs = [
        partial(stored_rows, section_no, section, shop.roster())
        for section_no, section in enumerate(sections)
    ]
    return union_by_name(run_concurrently(shop.spark, jobs))


def _plan_statement(
    spark: SparkSession, name: str, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Wrap the statement in a subquery with ``tables`` as CTEs, so it is read-only and leaves session views unchanged."""
    referenced_tables = {
        table: df for table, df in tables.items() if table in statement.lower()
    }
    ctes = ", ".join(
        f"{table} AS (SELECT * FROM {{{table}}})" for table in referenced_tables
    )
    query = f"SELECT * FROM (\n{statement}\n)"
    try:
        if not referenced_tables:
            return spark.sql(query)
        return spark.sql(
            f"WITH {ctes} " + query.replace("{", "{{").replace("}", "}}"),
            **referenced_tables,
        )
    except AnalysisException as error:
        raise ValueError(
            f"the statement {name!r} is not a valid query: {error}"
        ) from error
