"""Read source tables as streams and run streaming queries that write to output tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillroll.functions.money import with_fixed_point_columns
from tillroll.schema import Table
from tillroll.session import set_default_configs
from tillroll.sources import files
from tillroll.sources.scratch import resolve_output_folder
from tillroll.sources.shop import export_name
from tillroll.sources.store import KeyedTable

# Input size per micro-batch when processing a backlog. Limits how much is reprocessed after a restart.
BATCH_BYTES = 256 * 2**30

# A query's state partition count is fixed on its first run. Unless the session sets spark.sql.shuffle.partitions,
# use one partition per core or one per this many input bytes, whichever gives more.
BYTES_PER_STATE_PARTITION = 4 * 2**30

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count would require a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob:
    """One or more streaming queries that read a shop's export folder and write tables under an output folder."""

    def __init__(
        self, spark: SparkSession, source: str, output: str | None, batch_bytes: int
    ):
        self.spark = spark
        self.folder = resolve_output_folder(spark, output)
        self._source = source
        self._batch_bytes = batch_bytes
        self._input_bytes = 0
        self._writers: list[DataStreamWriter] = []

    def read(self, table: Table) -> DataFrame:
        self._input_bytes += files.size_in_bytes(
            self.spark, files.child(self._source, export_name(table))
        )
        # The streaming file source requires a directory or glob. A glob also matches a single-file export.
        path = files.child(files.escape_glob(self._source), f"{{{export_name(table)}}}")
        reader = self.spark.readStream.schema(table.ddl).option(
            "maxBytesPerTrigger", self._batch_bytes
        )
        return with_fixed_point_columns(
            reader.option("maxFileAge", "36500d").parquet(path)
        )

    def for_each_batch(
        self,
        name: str,
        updates: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Register ``write_batch`` to handle each micro-batch of new or updated rows. Batches may be replayed."""
        checkpoint_path = files.child(self.folder, "_checkpoints", name)
        writer = updates.writeStream.outputMode("update").option(
            "checkpointLocation", checkpoint_path
        )
        self._writers.append(writer.foreachBatch(write_batch))

    def keep_current(self, name: str, key: str, updates: DataFrame) -> KeyedTable:
        """Upsert the changed rows of a streaming aggregate into the table ``name``."""
        table = KeyedTable(self.spark, self.folder, name, key, updates.schema)
        self.for_each_batch(name, updates, lambda batch, _: table.upsert(batch))
        return table

    def run(self, follow: bool, split_scans: bool = False) -> None:
        """Process all available input, or run indefinitely with ``follow``. If any query fails, stop them all.

        Partial aggregation holds every key a scan task reads in memory. With ``split_scans``, a large batch is
        read by roughly one task per state partition or more, which limits the number of keys per task.
        """
        partitions = max(
            self.spark.sparkContext.defaultParallelism,
            self._input_bytes // BYTES_PER_STATE_PARTITION,
        )
        with ExitStack() as stack:
            queries = []
            with _override_state_settings(self.spark, partitions):
                if split_scans:
                    # File splitting uses the job's session, not the query's clone, so keep this set for the whole run.
                    num_tasks = self.spark.conf.get("spark.sql.shuffle.partitions")
                    for key in set_default_configs(
                        self.spark, {"spark.sql.files.minPartitionNum": num_tasks}
                    ):
                        stack.callback(self.spark.conf.unset, key)
                for writer in self._writers:
                    queries.append(
                        (
                            writer if follow else writer.trigger(availableNow=True)
                        ).start()
                    )
                    stack.callback(queries[-1].stop)
            while queries:
                queries = [query for query in queries if not query.awaitTermination(1)]


@contextmanager
def _override_state_settings(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily apply state store and shuffle partition defaults.

    A streaming query copies the session config at startup, so these can be unset once it has started.
    """
    applied_keys = set_default_configs(
        spark, {**STATE_SETTINGS, "spark.sql.shuffle.partitions": str(partitions)}
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
