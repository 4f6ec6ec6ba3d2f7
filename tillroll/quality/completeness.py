"""Completeness checks for missing or incorrectly delivered rows, which row-level validation cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    lead,
    lit,
    percentile,
    when,
)

from tillroll.analytics.fulfilment import CHANGE_ORDER
from tillroll.functions.columns import alias_columns
from tillroll.schema import ORDER_CHANGES
from tillroll.sources.shop import ShopSource, open_shop

# A daily count must also differ from the baseline by more than this many Poisson standard deviations, so that
# random noise in a low-volume shop is not reported.
MIN_DEVIATIONS = 4


def dq_volume_anomalies(
    spark: SparkSession, source: ShopSource, days: int = 14, factor: float = 2.0
) -> DataFrame:
    """Return the days with unusually low or high order volume, which may indicate a missing or misdated export.

    ``usual_count`` is the rolling median over the preceding ``days`` days, including days without orders. The finding
    is 'drop' or 'spike' when a day deviates by more than ``factor``. The unpartitioned windows see one row per day.
    """
    date_window = Window.orderBy("order_date")
    trailing_window = date_window.rowsBetween(-days, -1)
    rolling_median = when(
        count("*").over(trailing_window) == days,
        percentile("order_count", 0.5).over(trailing_window),
    )
    finding = (
        when(col("order_count") * factor < col("usual_count"), "drop")
        .when(col("order_count") > col("usual_count") * factor, "spike")
        .alias("finding")
    )
    return (
        open_shop(spark, source)
        .orders("order_date")
        .filter("order_date IS NOT NULL")
        .groupBy("order_date")
        .agg(*alias_columns(orders="count(*)"))
        .withColumn(
            "gap", datediff(lead("order_date").over(date_window), "order_date") - 1
        )
        .withColumn("step", expr("explode(sequence(0, zeroifnull(gap)))"))
        .selectExpr(
            "date_add(order_date, step) AS order_date",
            "IF(step = 0, orders, 0) AS order_count",
        )
        .withColumn("usual_count", rolling_median)
        .filter(
            f"abs(order_count - usual_count) > {MIN_DEVIATIONS} * sqrt(usual_count + 1)"
        )
        .select("*", finding)
        .filter("finding IS NOT NULL")
    )


def dq_change_feed(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return the orders with an inconsistent change sequence, which ``orders_upsert`` would still apply.

    The finding is 'never_inserted' for an order that is changed but neither stored nor inserted,
    'inserted_twice' for one that is inserted although it exists and is never deleted, and 'revived' for one
    that is changed after a deletion.
    """
    shop = open_shop(spark, source)
    is_insert = "change_type = 'insert'"
    is_delete = "change_type = 'delete'"
    finding_exprs = {
        "never_inserted": "stored IS NULL AND first_insert IS NULL",
        "inserted_twice": "deletion IS NULL AND (first_insert < last_insert OR stored AND first_insert IS NOT NULL)",
        "revived": "deletion < last_write",
    }
    return (
        shop.stored(ORDER_CHANGES)
        .groupBy("order_id")
        .agg(
            *alias_columns(
                first_insert=f"min(change_id) FILTER (WHERE {is_insert})",
                last_insert=f"max(change_id) FILTER (WHERE {is_insert})",
                deletion=f"min({CHANGE_ORDER}) FILTER (WHERE {is_delete})",
                last_write=f"max({CHANGE_ORDER}) FILTER (WHERE NOT {is_delete})",
            )
        )
        .join(shop.orders().withColumn("stored", lit(True)), "order_id", "left")
        .select("order_id", *alias_columns(**finding_exprs))
        .unpivot("order_id", list(finding_exprs), "finding", "applies")
        .filter("applies")
        .select("finding", "order_id")
    )
