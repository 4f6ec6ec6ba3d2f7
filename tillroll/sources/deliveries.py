"""CSV deliveries from regional shops, represented as a file metadata table and a raw records table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.schema import CSV_FILES, CSV_LINES, Table
from tillroll.session import SKEW_SETTINGS, set_default_configs
from tillroll.sources.shop import read_export

# Maximum number of file ids to push down as a filter, which lets the scan skip other files' row groups.
MAX_LISTED_FILES = 1000


@dataclass(frozen=True)
class Deliveries:
    """Delivered CSV data: ``files`` follows ``schema.CSV_FILES`` and ``lines`` follows ``schema.CSV_LINES``.

    Lines with no matching row in ``files`` belong to no delivery and are ignored. A null ``header_line``
    means the file was delivered but could not be read.
    """

    files: DataFrame
    lines: DataFrame

    @cached_property
    def names(self) -> list[str]:
        """The sorted names of the source shops. Each becomes a subdirectory of the target tables."""
        listing = (
            self._short_listing or self.files.select("delivery").distinct().toArrow()
        )
        return sorted(set(listing["delivery"].to_pylist()))

    def of_table(self, table: Table) -> Deliveries:
        """Filter the deliveries to a single table."""
        if not self._short_listing:
            return Deliveries(
                self.files.filter(f"table_name = '{table.name}'"), self.lines
            )
        files = self._short_listing.filter(
            pc.equal(self._short_listing["table_name"], table.name)
        )
        lines = self.lines.filter(col("file_id").isin(files["file_id"].to_pylist()))
        return Deliveries(
            (
                self.files.sparkSession.createDataFrame(files)
                if files
                else self.files.limit(0)
            ),
            lines,
        )

    @cached_property
    def _short_listing(self) -> pa.Table | None:
        listing = self.files.limit(MAX_LISTED_FILES + 1).toArrow()
        return listing if len(listing) <= MAX_LISTED_FILES else None


DeliverySource = Deliveries | str
"""A ``Deliveries`` instance, or a directory containing the ``csv_files`` and ``csv_lines`` Parquet tables."""


def open_deliveries(spark: SparkSession, source: DeliverySource) -> Deliveries:
    set_default_configs(spark, SKEW_SETTINGS)
    if isinstance(source, Deliveries):
        return source
    return Deliveries(
        read_export(spark, source, CSV_FILES), read_export(spark, source, CSV_LINES)
    )
