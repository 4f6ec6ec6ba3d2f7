"""Deduplicate, reconcile and purge the shop tables. Results are written under ``output``; the input is never modified."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tillroll.functions.columns import alias_columns
from tillroll.functions.money import cents_to_amount
from tillroll.operators.combine import union_by_name
from tillroll.schema import (
    CUSTOMERS,
    LINES,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SHOP_TABLES,
    Table,
)
from tillroll.session import map_concurrently
from tillroll.sources.scratch import materialize, resolve_output_folder
from tillroll.sources.shop import Shop, ShopSource, open_shop
from tillroll.sources.store import StoredTable

# Maps each parent table to the child table whose references prevent deletion (ON DELETE RESTRICT).
BLOCKED_BY = {CUSTOMERS: ORDERS, PRODUCTS: LINES}


def deduplicated_snapshot(
    spark: SparkSession, source: ShopSource, output: str | None = None
) -> DataFrame:
    """Write a deduplicated snapshot of the five tables and return the counts of rows kept and dropped.

    Every query on the raw exports needs a shuffle to deduplicate. Reading the snapshot with ``open_snapshot``
    avoids that shuffle and gives successive queries a consistent view while the exports keep growing.
    """
    shop = open_shop(spark, source)
    folder = resolve_output_folder(spark, output)

    def write_snapshot(table: Table) -> DataFrame:
        # This sort order lets date filters skip most pages, and lets an order's lines be aggregated as they are read.
        sorted_df = shop.whole_rows(table).sortWithinPartitions(
            table.date_column or ORDERS.id
        )
        snapshot = StoredTable(spark, folder, table.name).replace(sorted_df)
        source_count = shop.stored(table).selectExpr("count(*)").scalar()
        counts = snapshot.selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS rows_stored"
        )
        return counts.withColumn("repeats_dropped", source_count - col("rows_stored"))

    return union_by_name(map_concurrently(spark, SHOP_TABLES, write_snapshot).values())


def order_total_rollup(
    spark: SparkSession, source: ShopSource, output: str | None = None
) -> DataFrame:
    """Recompute order totals from their lines, write the corrected ``orders`` and return a per-order comparison.

    This reconciles order-level with line-level revenue. Orders without lines get a total of 0, and even a
    one-cent difference is a mismatch.
    """
    shop = open_shop(spark, source)
    aggregates = alias_columns(line_count="count(*)", cents="sum(line_cents)")
    totals = materialize(
        shop.lines_of(shop.orders()).groupBy("order_id").agg(*aggregates)
    )
    orders = (
        shop.stored(ORDERS)
        .join(totals, "order_id", "left")
        .fillna({"line_count": 0, "cents": 0})
    )
    _overwrite_tables(
        shop,
        resolve_output_folder(spark, output),
        {ORDERS: orders.withColumn("total_amount", cents_to_amount("cents"))},
    )
    reconciliation = orders.select(
        "order_id",
        "line_count",
        *alias_columns(
            lines_total=cents_to_amount("cents"),
            stored_total="total_amount",
            difference=cents_to_amount("total_cents - cents"),
            matches="total_cents <=> cents",
        ),
    )
    return shop.without_repeats(ORDERS, reconciliation)


def cascading_purge(
    spark: SparkSession,
    source: ShopSource,
    output: str | None = None,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Write the five tables without records dated before ``cutoff``, and return deleted and retained row counts.

    Deletes cascade from expired orders to their lines, and from expired customers and products to their reviews.
    Customers and products still referenced by a retained order or line are kept and counted as blocked. Null dates
    never expire, and null or orphaned foreign keys cause no deletes. Idempotent if ``output`` is not the source.
    """
    shop = open_shop(spark, source)
    folder = resolve_output_folder(spark, output)
    expired_order_ids = _expired_ids(shop, ORDERS, cutoff)
    remaining = {
        ORDERS: shop.spread_copies(
            ORDERS, shop.stored(ORDERS).filter(~_is_expired(ORDERS, cutoff))
        ),
        LINES: shop.spread_by_order(
            shop.stored(LINES),
            expired_order_ids,
            lambda lines, ids, _: _exclude_ids(lines, ids),
        ),
    }
    retained = _overwrite_tables(shop, folder, remaining)

    def find_deletable_ids(parent: Table) -> DataFrame:
        referenced_ids = retained[BLOCKED_BY[parent]].select(parent.id).distinct()
        return materialize(
            _exclude_ids(_expired_ids(shop, parent, cutoff), referenced_ids)
        )

    deleted_ids = map_concurrently(spark, BLOCKED_BY, find_deletable_ids)
    reviews = _exclude_ids(
        _exclude_ids(shop.stored(REVIEWS), deleted_ids[CUSTOMERS]),
        deleted_ids[PRODUCTS],
    )
    remaining = {
        CUSTOMERS: _exclude_ids(shop.stored(CUSTOMERS), deleted_ids[CUSTOMERS]),
        PRODUCTS: _exclude_ids(shop.stored(PRODUCTS), deleted_ids[PRODUCTS]),
        REVIEWS: shop.spread_copies(REVIEWS, reviews),
    }
    retained |= _overwrite_tables(shop, folder, remaining)
    return _purge_counts(shop, retained, cutoff)


def _overwrite_tables(
    shop: Shop, folder: str, table_dfs: Mapping[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Overwrite the given tables under ``folder`` with deduplicated rows, and return the written tables."""

    def write_table(table: Table) -> DataFrame:
        deduplicated = shop.without_repeats(
            table, table_dfs[table].select(table.columns)
        )
        return StoredTable(shop.spark, folder, table.name).replace(deduplicated)

    return map_concurrently(shop.spark, table_dfs, write_table)


def _is_expired(table: Table, cutoff: date) -> Column:
    return (col(table.date_column) < lit(cutoff).cast("date")).eqNullSafe(True)


def _expired_ids(shop: Shop, table: Table, cutoff: date) -> DataFrame:
    return (
        shop.rows(table, table.date_column)
        .filter(_is_expired(table, cutoff))
        .select(table.id)
    )


def _exclude_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    # Use a left join and filter: Spark would push an anti join below the repartition and shuffle the rows twice.
    return (
        df.join(ids.withColumn("listed", lit(True)), ids.columns, "left")
        .filter("listed IS NULL")
        .drop("listed")
    )


def _purge_counts(
    shop: Shop, retained: Mapping[Table, DataFrame], cutoff: date
) -> DataFrame:
    counts = []
    for table, df in retained.items():
        table_name = lit(table.name)
        is_blocked = _is_expired(table, cutoff) if table in BLOCKED_BY else lit(False)
        counts.append(
            shop.rows(table).agg(
                *alias_columns(table_name=table_name, before="count(*)")
            )
        )
        counts.append(
            df.agg(
                *alias_columns(
                    table_name=table_name,
                    after="count(*)",
                    blocked=count_if(is_blocked),
                )
            )
        )
    return (
        union_by_name(counts)
        .groupBy("table_name")
        .agg(
            *alias_columns(
                rows_before="sum(before)",
                rows_deleted="sum(before) - sum(after)",
                rows_blocked="sum(blocked)",
                rows_after="sum(after)",
            )
        )
    )
