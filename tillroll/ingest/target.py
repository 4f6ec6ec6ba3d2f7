"""Target tables for the load jobs, each partitioned by delivery."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.operators.combine import union_by_name
from tillroll.schema import SHOP_TABLES, Table
from tillroll.sources.shop import Shop
from tillroll.sources.store import StagedVersion, PartitionedTable, Partitions

QUARANTINE = Table(
    "quarantine",
    {
        "line_id": "bigint",
        "table_name": "string",
        "file_id": "bigint",
        "file_name": "string",
        "line": "string",
        "row_id": "bigint",
        "verdict": "string",
        "causes": "array<string>",
    },
)

LOAD_REPORT = Table(
    "load_report",
    {
        "table_name": "string",
        "line_count": "bigint",
        "bad_lines": "bigint",
        "outcome": "string",
        "rows_loaded": "bigint",
        "errors": "array<string>",
        "warnings": "array<string>",
    },
)

QUALITY_REPORT = Table(
    "delivery_quality_report",
    {
        "section": "string",
        "check_name": "string",
        "found": "bigint",
        "min_date": "date",
        "max_date": "date",
        "status": "string",
        "generated_at": "timestamp",
    },
)


class LoadTarget:
    """The five shop tables, the quarantine table and the report tables under one root folder.

    Loading one delivery neither reads nor rewrites the rows of another.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, table: Table, deliveries: Sequence[str] | None = None) -> DataFrame:
        """Read the given deliveries (all by default) with a ``delivery`` column; empty if nothing has been written."""
        return self._stored(table).read(
            None if deliveries is None else _partitions(table, deliveries)
        )

    def replace(
        self,
        table: Table,
        deliveries: Sequence[str],
        df: DataFrame,
        sent_for: Iterable[Table] = SHOP_TABLES,
    ) -> None:
        """Overwrite the deliveries' partitions with ``df``.

        In the quarantine table, only the partitions for the tables in ``sent_for`` are overwritten.
        """
        self._stored(table).replace(
            _partitions(table, deliveries, sent_for),
            df.select(*table.columns, "delivery"),
        )

    def draft(self, table: Table, deliveries: Sequence[str]) -> StagedVersion:
        """Stage a new version of the deliveries' partitions, which becomes visible only once published."""
        return self._stored(table).draft(_partitions(table, deliveries))

    def loaded_lines(self, deliveries: Sequence[str]) -> DataFrame:
        """Return ``delivery``, ``table_name`` and ``line_id`` for the deliveries' rows in all shop tables."""
        line_id_tables = {
            table: self._stored(Table(table.name, {"line_id": "bigint"}))
            for table in SHOP_TABLES
        }
        return union_by_name(
            line_id_table.read(_partitions(table, deliveries)).withColumn(
                "table_name", lit(table.name)
            )
            for table, line_id_table in line_id_tables.items()
        )

    def empty(self, table: Table, deliveries: Sequence[str]) -> None:
        self._stored(table).empty(_partitions(table, deliveries))

    def shop(self, delivery: str) -> Shop:
        """Return one delivery's tables as a ``Shop`` for use with any query, preserving fractions of a cent."""

        def load(table: Table) -> DataFrame:
            return self.read(table, [delivery]).drop("delivery")

        return Shop(self.spark, load, repeats=False, whole_cents=False)

    def shops(self, deliveries: Sequence[str]) -> Shop:
        """Return a ``Shop`` covering multiple deliveries, for the summary analytics and the audit."""
        deliveries_df = self.spark.createDataFrame(
            pa.table({"delivery": pa.array(deliveries, pa.string())})
        )
        load = partial(self.read, deliveries=deliveries)
        return Shop(
            self.spark, load, repeats=False, whole_cents=False, roster=deliveries_df
        )

    def _stored(self, table: Table) -> PartitionedTable:
        partition_keys = (
            ["delivery", "table_name"] if table is QUARANTINE else ["delivery"]
        )
        return PartitionedTable(
            self.spark,
            self.folder,
            table.name,
            partition_keys,
            f"{table.ddl}, delivery string",
        )


def _partitions(
    table: Table, deliveries: Sequence[str], sent_for: Iterable[Table] = SHOP_TABLES
) -> Partitions:
    if table is QUARANTINE:
        return [
            (delivery, shop_table.name)
            for shop_table in sent_for
            for delivery in deliveries
        ]
    return [(delivery,) for delivery in deliveries]
