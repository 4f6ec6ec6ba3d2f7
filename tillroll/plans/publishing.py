"""Publish the summary tables as SQL views for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import summaries
from tillroll.operators.combine import union_by_name
from tillroll.session import map_concurrently
from tillroll.sources.scratch import resolve_output_folder
from tillroll.sources.shop import ShopSource, open_shop
from tillroll.sources.store import StoredTable, get_current_folder

SUMMARIES = {
    "product_sales_summary": summaries.product_sales_summary,
    "customer_order_summary": summaries.customer_order_summary,
    "monthly_sales_summary": summaries.monthly_sales_summary,
}


class Publisher:
    """Writes tables under ``output`` and registers them as temporary views, or as persistent views in ``database``."""

    def __init__(self, spark: SparkSession, output: str | None, database: str | None):
        if database and not output:
            raise ValueError(
                "lasting views need an output folder that outlives the session"
            )
        self._spark = spark
        self._folder = resolve_output_folder(spark, output)
        self._database = database

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        table = StoredTable(self._spark, self._folder, name)
        stored = table.replace(df)
        if self._database:
            path = _quote_identifier(get_current_folder(self._spark, table.location))
            self._spark.sql(
                f"CREATE OR REPLACE VIEW {_quote_identifier(self._database)}.{name} AS SELECT * FROM parquet.{path}"
            )
        else:
            stored.createOrReplaceTempView(name)
        return stored


def summary_views_publish(
    spark: SparkSession,
    source: ShopSource,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write the product, customer and monthly summaries, register them as views, and return their control totals.

    The views are temporary by default, or persistent in ``database`` if one is given. A view switches
    to the new data only after the write completes.
    """
    publisher = Publisher(spark, output, database)
    shop = open_shop(spark, source)

    def publish_summary(name: str) -> DataFrame:
        stored = publisher.publish(name, SUMMARIES[name](spark, shop))
        revenue_column = (
            "total_revenue" if "total_revenue" in stored.columns else "total_spent"
        )
        return stored.selectExpr(
            f"'{name}' AS view_name",
            "count(*) AS row_count",
            "zeroifnull(sum(total_orders)) AS order_total",
            f"zeroifnull(sum(bigint(rint(100 * {revenue_column})))) / 100 AS revenue_total",
        )

    return union_by_name(map_concurrently(spark, SUMMARIES, publish_summary).values())


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
