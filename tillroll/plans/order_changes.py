"""Apply the order change feed (CDC) to stored tables.

The latest change per order is selected by event time, with ties broken by the highest change id. Publish
time and duplicate deliveries do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.analytics.fulfilment import CHANGE_ORDER
from tillroll.analytics.measures import dated_purchases
from tillroll.functions.columns import alias_columns
from tillroll.functions.dates import month_start, year_month
from tillroll.functions.money import cents_to_amount
from tillroll.operators.combine import union_by_name
from tillroll.schema import ORDER_CHANGES, ORDERS
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize, resolve_output_folder
from tillroll.sources.shop import Shop, ShopSource, open_shop
from tillroll.sources.store import KeyedTable


def get_latest_changes(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given columns of each order's latest change, plus a ``deleted`` flag."""
    latest_change_expr = f"max_by(struct({', '.join(columns)}, change_type = 'delete' AS deleted), {CHANGE_ORDER})"
    return (
        changes.groupBy("order_id")
        .agg(*alias_columns(winner=latest_change_expr))
        .select("order_id", "winner.*")
    )


def orders_upsert(
    spark: SparkSession, source: ShopSource, output: str | None = None
) -> DataFrame:
    """Upsert the change feed into the ``merged_orders`` table under ``output`` and return the non-deleted orders.

    The first run initializes the table from the shop's orders. Each change replaces or inserts a full row, and
    ``last_change_id`` records the change applied. The merge is idempotent and accepts any batches in any order.
    """
    shop = open_shop(spark, source)
    table = open_orders_table(spark, resolve_output_folder(spark, output))
    if not table.exists():
        cdc_defaults = alias_columns(
            last_changed_at="CAST(NULL AS timestamp_ntz)",
            last_change_id="bigint(NULL)",
            deleted="false",
        )
        table.replace(shop.whole_rows(ORDERS).select("*", *cdc_defaults))
    merge_changes(table, shop.stored(ORDER_CHANGES))
    return table.read().filter("NOT deleted").select(*ORDERS.columns, "last_change_id")


def open_orders_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the merged orders table. Deletes are kept as tombstones so late-arriving older changes cannot undo them."""
    schema = f"{ORDERS.ddl}, last_changed_at timestamp_ntz, last_change_id bigint, deleted boolean"
    return KeyedTable(spark, folder, "merged_orders", ORDERS.id, schema)


def merge_changes(table: KeyedTable, changes: DataFrame) -> None:
    """Atomically upsert each order's latest change if it is newer than the last one applied."""
    last_applied = (
        table.read()
        .filter("last_change_id IS NOT NULL")
        .select("order_id", "last_changed_at", "last_change_id")
    )
    table.upsert(
        get_latest_changes(changes, [*ORDERS.columns[1:], "changed_at", "change_id"])
        .join(last_applied, "order_id", "left")
        .filter(
            f"last_change_id IS NULL OR {CHANGE_ORDER} > struct(last_changed_at, last_change_id)"
        )
        .selectExpr(
            *ORDERS.columns,
            "changed_at AS last_changed_at",
            "change_id AS last_change_id",
            "deleted",
        )
    )


def monthly_revenue_refresh(
    spark: SparkSession, source: ShopSource, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the ``monthly_revenue`` table under ``output``, rewriting only the affected months.

    The first run builds the table from the shop's orders. A month is affected if a changed order counts as a
    purchase in that month before or after the changes. Returns each month's revenue before the changes and its
    revenue, order count and customer count after them. The feed must contain all changes since the orders export.
    """
    shop = open_shop(spark, source)
    table = KeyedTable(
        spark, resolve_output_folder(spark, output), "monthly_revenue", "month"
    )

    def initialize_if_missing() -> None:
        if not table.exists():
            baseline_columns = alias_columns(
                cents_before="cents", orders_before="order_count", touched="false"
            )
            table.replace(
                _aggregate_monthly_metrics(dated_purchases(shop)).select(
                    "*", *baseline_columns
                )
            )

    def materialize_latest_changes() -> DataFrame:
        columns = ["customer_id", "order_date", "total_cents", "completed"]
        return materialize(get_latest_changes(shop.stored(ORDER_CHANGES), columns))

    _, latest_changes = run_concurrently(
        spark, [initialize_if_missing, materialize_latest_changes]
    )
    table.upsert(_recompute_affected_months(shop, latest_changes, table.read()))
    return (
        table.read()
        .filter("orders_before > 0 OR order_count > 0")
        .select(
            year_month("month").alias("year_month"),
            cents_to_amount("cents_before").alias("revenue_before"),
            cents_to_amount("cents").alias("total_revenue"),
            "order_count",
            "unique_customers",
            "touched",
        )
    )


def _recompute_affected_months(
    shop: Shop, latest_changes: DataFrame, stored_metrics: DataFrame
) -> DataFrame:
    """Recompute the months affected by these changes, plus those affected by a shorter feed in an earlier run."""
    new_purchases = latest_changes.filter(
        "completed AND NOT deleted AND order_date IS NOT NULL"
    )
    old_purchases = (
        shop.stored(ORDERS)
        .filter("completed AND order_date IS NOT NULL")
        .join(latest_changes, "order_id", "left_semi")
    )
    month_flags = [
        orders.select(*alias_columns(month=month_start("order_date"), hit="true"))
        for orders in (new_purchases, old_purchases)
    ]
    affected_months = materialize(
        union_by_name([stored_metrics, *month_flags])
        .groupBy("month")
        .agg(
            *alias_columns(
                cents_before="max(cents_before)",
                orders_before="max(orders_before)",
                stale="any(hit OR touched)",
                touched="count(hit) > 0",
            )
        )
        .filter("stale")
        .drop("stale")
    )
    # Changes mostly affect recent orders; the lower bound lets the scan skip older data.
    unchanged_purchases = (
        dated_purchases(shop)
        .filter(col("order_date") >= affected_months.agg(F.min("month")).scalar())
        .join(affected_months, month_start("order_date") == col("month"), "left_semi")
        .join(latest_changes, "order_id", "left_anti")
    )
    metrics = _aggregate_monthly_metrics(
        unchanged_purchases.unionByName(
            new_purchases.select(unchanged_purchases.columns)
        )
    )
    return (
        affected_months.join(metrics, "month", "left")
        .fillna(0)
        .select(stored_metrics.columns)
    )


def _aggregate_monthly_metrics(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy(month_start("order_date").alias("month")).agg(
        *alias_columns(
            cents="zeroifnull(sum(total_cents))",
            order_count="count(*)",
            unique_customers="count(DISTINCT customer_id)",
        )
    )
