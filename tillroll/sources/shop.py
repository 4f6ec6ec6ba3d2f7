"""Access to a shop's tables, with duplicate rows removed and monetary amounts in exact cents."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from copy import copy

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import with_fixed_point_columns
from tillroll.operators.combine import join_summary
from tillroll.operators.portions import (
    Join,
    find_hot_keys,
    salted_join,
    is_evenly_distributed,
    estimate_task_count,
)
from tillroll.schema import (
    CUSTOMERS,
    LINES,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SHOP_TABLES,
    Table,
)
from tillroll.session import SKEW_SETTINGS, set_default_configs
from tillroll.sources import files
from tillroll.sources.scratch import materialize
from tillroll.sources.store import get_current_folder


class Shop:
    """A shop's tables, each loaded lazily through ``load``.

    In addition to their stored columns, tables expose the fixed-point columns defined in
    ``functions.money.FIXED_POINT_COLUMNS``, and orders expose the ``completed`` and ``returned`` flags.

    With ``repeats=False``, ids are assumed to be unique and queries skip the deduplication shuffles.
    With ``whole_cents=False``, amounts keep fractional cents. If the tables contain multiple shops,
    ``roster`` has one row per shop, and its columns (``scope``) identify the shop a row belongs to.
    """

    def __init__(
        self,
        spark: SparkSession,
        load: Callable[[Table], DataFrame],
        repeats: bool = True,
        whole_cents: bool = True,
        roster: DataFrame | None = None,
    ):
        set_default_configs(spark, SKEW_SETTINGS)
        self.spark = spark
        self.scope = [] if roster is None else roster.columns
        self._load = load
        self._repeats = repeats
        self._whole_cents = whole_cents
        self._roster = roster
        self._opened: dict[Table, DataFrame] = {}
        self._deduplicated: set[Table] = set()
        self._task_counts: dict[DataFrame, int | None] = {}

    @staticmethod
    def from_frames(spark: SparkSession, **frames: DataFrame) -> Shop:
        """Create a shop from DataFrames keyed by table name."""
        return Shop(spark, lambda table: frames[table.name].select(table.columns))

    def key(self, *columns: str) -> list[str]:
        """Return a grouping or join key, prefixed with the ``scope`` columns to keep shops isolated."""
        return [*self.scope, *columns]

    def roster(self) -> DataFrame:
        """Return one row per shop with its ``scope`` columns, including shops whose tables are all empty."""
        return (
            self.spark.sql("SELECT 1").select()
            if self._roster is None
            else self._roster
        )

    def stored(self, table: Table) -> DataFrame:
        """Return all stored rows, including duplicates. Files added after the first call are not picked up."""
        if table not in self._opened:
            df = with_fixed_point_columns(self._load(table), whole=self._whole_cents)
            if "status" in table.types:
                df = df.selectExpr(
                    "*",
                    "status = 'Completed' AS completed",
                    "status = 'Returned' AS returned",
                )
            self._opened.setdefault(table, df)
        return self._opened[table]

    def rows(self, table: Table, *columns: str) -> DataFrame:
        """Return one row per id, with the id and the requested columns.

        Rows that share an id are exact duplicates, so only the selected columns need to be compared. Partial
        deduplication happens before the shuffle, and later filters are still pushed down to the scan.
        """
        return self.without_repeats(
            table,
            self.stored(table).selectExpr(*dict.fromkeys(self.key(table.id, *columns))),
        )

    def without_repeats(self, table: Table, df: DataFrame) -> DataFrame:
        """Deduplicate rows derived from ``table``. Needs no extra shuffle after a join on one of their columns."""
        return df.distinct() if self.may_repeat(table) else df

    def may_repeat(self, table: Table) -> bool:
        return table.repeats and self._repeats and table not in self._deduplicated

    def spread(self, table: Table, df: DataFrame, *columns: str) -> DataFrame:
        """Repartition rows derived from ``table`` by ``columns``, scaling the partition count with the table size."""
        num_tasks = self._tasks(table)
        return (
            df.repartition(num_tasks, *self.key(*columns))
            if num_tasks
            else df.repartition(*self.key(*columns))
        )

    def spread_evenly(self, table: Table, df: DataFrame, *columns: str) -> DataFrame:
        """Like ``spread``, but repartition by id if skew in ``columns`` would produce an oversized partition."""
        num_tasks = self._tasks(table)
        if num_tasks and not is_evenly_distributed(df, self.key(*columns), num_tasks):
            return self.spread(table, df, table.id)
        return self.spread(table, df, *columns)

    def spread_by_order(
        self,
        lines: DataFrame,
        orders: DataFrame | None = None,
        join: Join = join_summary,
        inner: bool = False,
    ) -> DataFrame:
        """Repartition order lines into partitions of bounded size, joining them to ``orders`` if given.

        The join and any later per-line or per-order operations share one shuffle. If ``order_id`` is skewed, hot keys
        are salted for the join, and all lines are then repartitioned by line id. Null order ids count as a single
        key, unless an ``inner`` join drops them. Small tables are not explicitly repartitioned.
        """
        keys = self.key("order_id")
        num_tasks = self._tasks(LINES)
        if self._is_lopsided(LINES, "order_id", inner):
            if orders is not None:
                lines = salted_join(
                    lines,
                    orders,
                    keys,
                    join,
                    find_hot_keys(self.stored(LINES), keys),
                    LINES.id,
                    num_tasks,
                )
            return self.spread(LINES, lines, LINES.id)
        if num_tasks:
            lines = self.spread(LINES, lines, "order_id")
        return lines if orders is None else join(lines, orders, keys)

    def join_by_customer(self, orders: DataFrame, customers: DataFrame) -> DataFrame:
        """Join ``orders`` to ``customers``, salting hot keys if ``customer_id`` is skewed."""
        keys = self.key("customer_id")
        if not self._is_lopsided(ORDERS, "customer_id", inner=True):
            return join_summary(orders, customers, keys)
        hot_keys = find_hot_keys(self.stored(ORDERS), keys)
        return salted_join(
            orders,
            customers,
            keys,
            join_summary,
            hot_keys,
            ORDERS.id,
            self._tasks(ORDERS),
        )

    def _is_lopsided(self, table: Table, column: str, inner: bool) -> bool:
        """Return whether the table is large and skewed enough that a join on ``column`` would overload a task."""
        num_tasks = self._tasks(table)
        if not num_tasks:
            return False
        shuffle_input = self.stored(table).filter(
            f"{column} IS NOT NULL" if inner else "true"
        )
        return not is_evenly_distributed(shuffle_input, self.key(column), num_tasks)

    def spread_copies(self, table: Table, df: DataFrame) -> DataFrame:
        """Repartition a large table's rows by id for ``without_repeats``, when no join has co-located duplicates."""
        return (
            self.spread(table, df, table.id)
            if self.may_repeat(table) and self._tasks(table)
            else df
        )

    def _tasks(self, table: Table) -> int | None:
        df = self.stored(table)
        if df not in self._task_counts:
            self._task_counts[df] = estimate_task_count(df)
        return self._task_counts[df]

    def whole_rows(self, table: Table) -> DataFrame:
        return self.rows(table, *table.columns)

    def products(self, *columns: str) -> DataFrame:
        return self.rows(PRODUCTS, *columns)

    def customers(self, *columns: str) -> DataFrame:
        return self.rows(CUSTOMERS, *columns)

    def orders(self, *columns: str) -> DataFrame:
        return self.rows(ORDERS, *columns)

    def lines(self, *columns: str) -> DataFrame:
        return self.rows(LINES, *columns)

    def reviews(self, *columns: str) -> DataFrame:
        return self.rows(REVIEWS, *columns)

    def completed_orders(self, *columns: str) -> DataFrame:
        return self.orders("completed", *columns).filter("completed").drop("completed")

    def with_purchases_only(self) -> Shop:
        """Return a copy of this shop with its orders deduplicated once, for reuse across purchase queries.

        Only completed orders are kept, with their customer, date and total in cents. A shop without duplicates has no
        shuffle to reuse and is returned unchanged.
        """
        if not self.may_repeat(ORDERS):
            return self
        purchases = materialize(
            self.completed_orders("customer_id", "order_date", "total_cents")
        )
        filtered_shop = copy(self)
        filtered_shop._opened = self._opened | {
            ORDERS: purchases.selectExpr("*", "true AS completed")
        }
        filtered_shop._deduplicated = {ORDERS}
        return filtered_shop

    def lines_of(
        self,
        orders: DataFrame,
        products: DataFrame | None = None,
        where: str = "true",
        few_orders: bool = False,
    ) -> DataFrame:
        """Return deduplicated order lines joined to ``orders``, optionally filtered by ``products`` and ``where``.

        Deduplication runs after the join, which has already co-located each order's lines, so the
        largest table is shuffled once for both. Hot order keys are salted, which requires a second shuffle.
        A broadcast join would not avoid the deduplication shuffle, so it is only allowed with ``few_orders``.
        """
        lines = self.stored(LINES)
        dedup_columns = [LINES.id, *orders.columns]
        if products is not None:
            lines = lines.join(products, self.key("product_id"))
            dedup_columns += products.columns
        if not self._repeats:
            return lines.join(orders, self.key("order_id")).filter(where)
        if few_orders:
            return (
                join_summary(lines, orders, self.key("order_id"))
                .filter(where)
                .dropDuplicates(dedup_columns)
            )

        def sort_merge_join(
            order_lines: DataFrame, order_headers: DataFrame, on: Sequence[str]
        ) -> DataFrame:
            return join_summary(order_lines, order_headers.hint("merge"), on).filter(
                where
            )

        return self.spread_by_order(
            lines, orders, sort_merge_join, inner=True
        ).dropDuplicates(dedup_columns)


ShopSource = Shop | str
"""A ``Shop``, or the path to a folder containing its Parquet exports."""


def export_name(table: Table) -> str:
    """Return the file or folder name of a table's Parquet export."""
    return (
        f"shop_{table.name}.parquet"
        if table in SHOP_TABLES
        else f"{table.name}.parquet"
    )


def read_export(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(
        files.child(files.escape_glob(folder), export_name(table))
    )


def open_shops(spark: SparkSession, source: ShopSource) -> Shop:
    """Resolve a shop or raw export folder to a ``Shop``, for queries that support multiple shops."""
    if isinstance(source, Shop):
        return source
    return Shop(spark, lambda table: read_export(spark, source, table))


def open_shop(spark: SparkSession, source: ShopSource) -> Shop:
    """Resolve a shop or raw export folder to a single ``Shop``, rejecting multi-shop sources."""
    shop = open_shops(spark, source)
    if shop.scope:
        raise ValueError(
            "this query would mix the shops in the source; give it one at a time"
        )
    return shop


def open_snapshot(spark: SparkSession, folder: str) -> Shop:
    """Open the five tables written under ``folder`` by ``deduplicated_snapshot`` or ``cascading_purge``."""

    def load(table: Table) -> DataFrame:
        current_folder = get_current_folder(spark, files.child(folder, table.name))
        return spark.read.schema(table.ddl).parquet(files.escape_glob(current_folder))

    return Shop(spark, load, repeats=False)
