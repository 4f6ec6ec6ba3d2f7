"""SCD Type 2 order history: every order version with its validity interval, for reproducing past reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillroll.functions.columns import alias_columns
from tillroll.operators.combine import join_summary
from tillroll.operators.ranking import with_running_sums
from tillroll.schema import ORDER_CHANGES, ORDERS
from tillroll.sources.scratch import Workspace, resolve_output_folder
from tillroll.sources.shop import ShopSource, open_shop
from tillroll.sources.store import KeyedTable

MAIN_COLUMNS = ["customer_id", "order_date", "status", "total_amount"]
NULL_TIMESTAMP = "CAST(NULL AS timestamp_ntz)"
ENTRY_ID = "concat_ws(':', order_id, change_id) AS entry_id"


def order_history_build(
    spark: SparkSession, source: ShopSource, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the ``order_history`` table under ``output`` and return all order versions.

    The first run gives each of the shop's orders an initial version with a null ``valid_from``. Each change closes
    the previous version and, unless it is a delete, opens a new one. ``valid_to`` is null for the current version.
    The merge is idempotent and accepts any batches in any order.
    """
    shop = open_shop(spark, source)
    history = OrderHistory(spark, resolve_output_folder(spark, output))
    history.start_from(shop.whole_rows(ORDERS))
    history.add_changes(shop.stored(ORDER_CHANGES))
    return history.versions().select(
        "order_id", "version_no", "change_id", "valid_from", "valid_to", *MAIN_COLUMNS
    )


class OrderHistory:
    """The order history table. Deletes are kept as tombstones so late-arriving changes are sequenced correctly."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            f"{ORDERS.ddl}, change_id bigint, valid_from timestamp_ntz, deleted boolean,"
            " version_no bigint, valid_to timestamp_ntz, entry_id string"
        )
        self._table = KeyedTable(spark, folder, "order_history", "entry_id", schema)

    def start_from(self, orders: DataFrame) -> None:
        """Write the initial version of each order, unless the history table already exists."""
        if not self._table.exists():
            unbounded_validity = {
                "valid_from": NULL_TIMESTAMP,
                "valid_to": NULL_TIMESTAMP,
            }
            initial_metadata = alias_columns(
                change_id="bigint(NULL)",
                deleted="false",
                version_no="1L",
                **unbounded_validity,
            )
            self._table.replace(
                orders.select(*ORDERS.columns, *initial_metadata).selectExpr(
                    "*", ENTRY_ID
                )
            )

    def add_changes(self, changes: DataFrame) -> None:
        """Atomically rewrite the history of the changed orders. Entries are bucketed by day to limit hot-key skew."""
        metadata_columns = alias_columns(
            valid_from="changed_at", deleted="change_type = 'delete'"
        )
        new_entries = changes.select(*ORDERS.columns, "change_id", *metadata_columns)
        existing_entries = join_summary(
            self._table.read(),
            new_entries.select("order_id").distinct(),
            ["order_id"],
            "left_semi",
        )
        day_bucket = expr("coalesce(unix_date(date(valid_from)), -2147483648)")
        with Workspace(self._table.spark) as workspace:
            entries = workspace.keep(
                existing_entries.select(new_entries.columns)
                .union(new_entries)
                .distinct()
            )
            ranked = workspace.keep(
                with_running_sums(
                    entries,
                    ["valid_from", "change_id"],
                    day_bucket,
                    ["order_id"],
                    entries="1",
                    versions="int(NOT deleted)",
                )
            )
            end_times = ranked.selectExpr(
                "order_id",
                "entries_before - 1 AS entries_before",
                "valid_from AS valid_to",
            )
            with_valid_to = ranked.join(
                end_times, ["order_id", "entries_before"], "left"
            )
            versioned = with_valid_to.selectExpr(
                *new_entries.columns,
                "versions_before + 1 AS version_no",
                "valid_to",
                ENTRY_ID,
            )
            self._table.upsert(versioned)

    def versions(self) -> DataFrame:
        return self._table.read().filter("NOT deleted").drop("deleted", "entry_id")

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a snapshot of the orders as of a UTC timestamp, including changes made at exactly that time."""
        timestamp_sql = f"TIMESTAMP_NTZ '{timestamp:%Y-%m-%d %H:%M:%S.%f}'"
        return (
            self.versions()
            .filter(
                f"(valid_from > {timestamp_sql} OR valid_to <= {timestamp_sql}) IS NOT TRUE"
            )
            .select(ORDERS.columns)
        )
