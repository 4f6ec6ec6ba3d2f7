"""Streaming jobs that consume the order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tillroll.analytics.fulfilment import build_order_histories
from tillroll.functions.columns import alias_columns
from tillroll.functions.dates import hour_start
from tillroll.functions.money import cents_to_amount
from tillroll.schema import ORDER_CHANGES
from tillroll.sources.store import BatchTable
from tillroll.streaming.repeats import first_arrivals
from tillroll.streaming.runner import BATCH_BYTES, StreamJob


def stream_order_state(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    follow: bool = False,
) -> DataFrame:
    """Maintain the ``order_state`` table with each order's current status and time to completion.

    The latest change is determined by event time, not arrival order. An order is placed at its first
    insert and completed at its first change to 'Completed'.
    """
    job = StreamJob(spark, source, output, batch_bytes)
    columns = [
        "change_id",
        "change_type",
        "changed_at",
        "order_id",
        "status",
        "total_amount",
    ]
    changes = first_arrivals(job.read(ORDER_CHANGES).select(columns), "change_id")
    order_states = build_order_histories(changes).selectExpr(
        "order_id",
        "IF(now.deleted, NULL, now.status) AS status",
        "IF(now.deleted, NULL, now.total_amount) AS total_amount",
        "now.deleted AS is_deleted",
        "now.changed_at AS last_changed_at",
        "change_count",
        "placed_at",
        "completed_at",
        "IF(completed_at < placed_at, NULL, (completed_at - placed_at) DIV INTERVAL 1 SECOND) AS seconds_to_complete",
    )
    table = job.keep_current("order_state", "order_id", order_states)
    job.run(follow)
    return table.read()


def stream_hourly_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    late_after_hours: int = 24,
    batch_bytes: int = BATCH_BYTES,
    follow: bool = False,
) -> DataFrame:
    """Maintain the ``hourly_orders`` table of orders placed, completed and deleted per event-time hour.

    A change published more than ``late_after_hours`` after its event time is counted only as late, and is
    appended to the ``late_changes`` table. Unlike a watermark, this rule is independent of arrival order.
    """
    job = StreamJob(spark, source, output, batch_bytes)
    is_late = expr(f"published_at > changed_at + INTERVAL {late_after_hours:d} HOURS")
    hourly_orders = (
        job.read(ORDER_CHANGES)
        .select(
            "change_id",
            "total_cents",
            *alias_columns(
                window_start=hour_start("changed_at"),
                kind=when(is_late, "late").otherwise(col("change_type")),
                completes="status = 'Completed'",
            ),
        )
        .transform(first_arrivals, "change_id")
        .groupBy("window_start")
        .agg(
            *alias_columns(
                placed="count_if(kind = 'insert')",
                placed_amount=cents_to_amount(
                    "zeroifnull(sum(IF(kind = 'insert', total_cents, 0)))"
                ),
                completed="count_if(kind = 'update' AND completes)",
                deleted="count_if(kind = 'delete')",
                late_changes="count_if(kind = 'late')",
            )
        )
    )
    table = job.keep_current("hourly_orders", "window_start", hourly_orders)
    late_changes = first_arrivals(
        job.read(ORDER_CHANGES).filter(is_late).select(ORDER_CHANGES.columns),
        "change_id",
    )
    late_changes_table = BatchTable(
        spark, job.folder, "late_changes", late_changes.schema
    )
    job.for_each_batch("late_changes", late_changes, late_changes_table.append)
    job.run(follow)
    return table.read()
