"""Order fulfilment time metrics computed from the order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillroll.functions.columns import alias_columns
from tillroll.functions.dates import week_start
from tillroll.functions.money import decimal_literal
from tillroll.operators.combine import join_summary
from tillroll.schema import ORDER_CHANGES
from tillroll.sources.shop import ShopSource, open_shop

# Changes are ordered by event time, with change_id as the tie-breaker.
CHANGE_ORDER = "struct(changed_at, change_id)"


def build_order_histories(changes_df: DataFrame) -> DataFrame:
    """Return each order's latest state (``now``) and its earliest placement and completion times.

    Accepts a batch or streaming DataFrame of changes.
    """
    state_expr = (
        "struct(change_type = 'delete' AS deleted, status, total_amount, changed_at)"
    )
    return changes_df.groupBy("order_id").agg(
        *alias_columns(
            now=f"max_by({state_expr}, {CHANGE_ORDER})",
            change_count="count(*)",
            placed_at="min(IF(change_type = 'insert', changed_at, NULL))",
            completed_at="min(IF(change_type <> 'delete' AND status = 'Completed', changed_at, NULL))",
        )
    )


def fulfilment_on_time(
    spark: SparkSession, source: ShopSource, hours: int = 72, goal: float = 0.98
) -> DataFrame:
    """Compute the share of orders completed within ``hours`` per placement week and compare it with ``goal``.

    Only orders due by the feed's latest change are counted, so fast completions do not inflate the last
    week's rate. Orders cancelled or deleted without ever being completed are excluded.
    A completion that predates the placement belongs to an earlier order with the same ID and is ignored.
    """
    changes_df = open_shop(spark, source).stored(ORDER_CHANGES)
    placements_df = (
        changes_df.filter("change_type = 'insert'")
        .groupBy("order_id")
        .agg(*alias_columns(placed="min(changed_at)"))
    )
    return (
        build_order_histories(
            join_summary(changes_df, placements_df, ["order_id"]).filter(
                "changed_at >= placed"
            )
        )
        .withColumn("deadline", expr(f"placed_at + INTERVAL {hours:d} HOURS"))
        .filter(col("deadline") <= changes_df.agg(F.max("changed_at")).scalar())
        .filter(
            "completed_at IS NOT NULL OR NOT (now.deleted OR now.status <=> 'Cancelled')"
        )
        .groupBy(week_start("placed_at").alias("week_start"))
        .agg(
            *alias_columns(
                due_orders="count(*)",
                on_time_orders="count_if(completed_at <= deadline)",
                still_open="count_if(completed_at IS NULL)",
            )
        )
        .selectExpr(
            "*",
            "on_time_orders / due_orders AS on_time_rate",
            f"on_time_orders >= {decimal_literal(goal)} * due_orders AS goal_met",
        )
    )
