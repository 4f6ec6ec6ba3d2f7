"""Versioned outputs with atomic commits.

Overwriting a folder deletes the old rows before the new ones exist. Instead, each write goes to a new
version folder under the output location, and is committed once Spark's ``_SUCCESS``
marker appears in it. Readers never see partial writes, and earlier versions are not deleted.
Exports and reports for external consumers are then moved to the stable path ``current``.
Each output supports only one writer at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Sequence
from urllib.parse import quote_plus

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat_ws, max_by, struct, translate, url_encode, when
from pyspark.sql.types import StructType

from tillroll.sources import files

log = logging.getLogger(__name__)

VERSION_DIGITS = 8
VERSION_GLOB = "v" + "[0-9]" * VERSION_DIGITS + "*"
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Folders for a published export or report, and for its staged or superseded versions, which are hidden from readers.
CURRENT_FOLDER_NAME = "current"
VERSIONS_FOLDER_NAME = "_versions"

COMPACTION_THRESHOLD = 32

Partitions = Iterable[Sequence[str]]
"""Partition key values, one sequence per partition."""


def write_version(
    spark: SparkSession, writer: DataFrameWriter, location: str, addition: str = ""
) -> str:
    """Write the next version and return its folder. It is a full snapshot unless ``addition`` marks it as a delta."""
    return _save(
        writer,
        _next_version_folder(
            files.glob_paths(spark, location, VERSION_GLOB), location, addition
        ),
    )


def write_current(spark: SparkSession, writer: DataFrameWriter, location: str) -> str:
    """Write to a hidden staging folder, swap it in as ``current``, and return the published path."""
    staged_folder = write_version(
        spark, writer, files.child(location, VERSIONS_FOLDER_NAME)
    )
    current_folder = files.child(location, CURRENT_FOLDER_NAME)
    if files.glob_paths(spark, location, CURRENT_FOLDER_NAME):
        files.move(spark, current_folder, f"{staged_folder}-replaced")
    files.move(spark, staged_folder, current_folder)
    log.info("published %s", current_folder)
    return current_folder


def list_current_folders(spark: SparkSession, location: str) -> list[str]:
    """List the latest committed snapshot and its deltas, oldest first, excluding those superseded by compaction."""
    markers = files.glob_paths(
        spark, location, f"{{{CURRENT_FOLDER_NAME},{VERSION_GLOB}}}/{SUCCESS_MARKER}"
    )
    committed = [path.split("/")[0] for path in markers]
    start = max(
        (index for index, name in enumerate(committed) if "-" not in name), default=0
    )
    return [
        files.child(location, name)
        for name in (
            [CURRENT_FOLDER_NAME]
            if CURRENT_FOLDER_NAME in committed
            else _exclude_compacted_folders(committed[start:])
        )
    ]


def get_current_folder(spark: SparkSession, location: str) -> str:
    """Return the current version folder of an export, report or full-refresh table."""
    folders = list_current_folders(spark, location)
    if not folders:
        raise FileNotFoundError(f"nothing has been stored at {location}")
    return folders[0]


def list_superseded_folders(spark: SparkSession, location: str) -> list[str]:
    """List the version folders that readers no longer need and the output's owner can safely delete."""
    active = {
        files.child(location, path.split("/")[0])
        for path in _list_latest_partitions(spark, location)
    }
    active = active or set(list_current_folders(spark, location))
    versions = [
        files.child(location, name)
        for name in files.glob_paths(spark, location, VERSION_GLOB)
    ]
    replaced_names = files.glob_paths(
        spark, location, f"{VERSIONS_FOLDER_NAME}/*-replaced"
    )
    replaced = [files.child(location, name) for name in replaced_names]
    # An uncommitted version newer than the latest active one may be a write in progress.
    return replaced + [
        folder
        for folder in versions
        if folder not in active and folder < max(active, default="")
    ]


def _next_version_folder(versions: Sequence[str], location: str, addition: str) -> str:
    next_version = (
        int(versions[-1].rpartition("/")[2][1 : VERSION_DIGITS + 1]) + 1
        if versions
        else 1
    )
    return files.child(
        location,
        f"v{next_version:0{VERSION_DIGITS}d}" + (f"-{addition}" if addition else ""),
    )


def _save(writer: DataFrameWriter, folder: str) -> str:
    writer.option(SUCCESS_MARKER_OPTION, "true").save(folder)
    log.info("wrote %s", folder)
    return folder


def _parse_batch_ids(folder: str) -> range:
    """Parse the batch ids from a single-batch or compacted folder name. Other versions yield an empty range."""
    match = re.search(r"-batch([0-9]+)(?:to([0-9]+))?$", folder)
    return range(int(match[1]), int(match[2] or match[1]) + 1) if match else range(0)


def _exclude_compacted_folders(folders: Sequence[str]) -> list[str]:
    """Filter out folders whose batches have been compacted into a later folder."""
    active = []
    for folder in folders:
        while (
            active
            and _parse_batch_ids(active[-1])
            and _parse_batch_ids(active[-1])[0] in _parse_batch_ids(folder)
        ):
            active.pop()
        active.append(folder)
    return active


def partition_name(keys: Sequence[str]) -> Column:
    """Build the ``part`` column, which encodes string partition keys as a folder name safe on any file system."""
    # Spark would re-escape percent signs and asterisks, and use its default partition name for empty strings.
    encoded = translate(concat_ws(",", *map(url_encode, keys)), "%*", "~!")
    return when(encoded == "", "~").otherwise(encoded).alias("part")


def partition_folder(values: Sequence[str]) -> str:
    """Return the partition folder name for these key values, using the same encoding as ``partition_name``."""
    encoded = ",".join(
        quote_plus(value, safe="*").replace("~", "%7E") for value in values
    )
    return "part=" + (encoded.translate(str.maketrans("%*", "~!")) or "~")


def _list_latest_partitions(spark: SparkSession, location: str) -> list[str]:
    """List the latest committed folder for each partition, relative to ``location``."""
    committed = set(list_current_folders(spark, location))
    latest_paths = {}
    for path in files.glob_paths(spark, location, f"{VERSION_GLOB}/part=*"):
        version, partition = path.split("/")
        if files.child(location, version) in committed:
            latest_paths[partition] = path
    return sorted(latest_paths.values())


class StoredTable:
    """A versioned Parquet table that is updated by full refresh.

    If ``schema`` is given, reading a table that has never been written returns an empty DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType | str | None = None,
    ):
        self.spark = spark
        self.location = files.child(folder, name)
        self.schema = schema

    def exists(self) -> bool:
        return bool(self._folders())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return a DataFrame that reads the new version."""
        return self._load([self._write(rows)])

    def read(self) -> DataFrame:
        return self._load(self._folders())

    def _folders(self) -> list[str]:
        return list_current_folders(self.spark, self.location)

    def _write(self, rows: DataFrame, addition: str = "") -> str:
        self.schema = self.schema or rows.schema
        return write_version(
            self.spark, rows.write.format("parquet"), self.location, addition
        )

    def _load(self, folders: Sequence[str]) -> DataFrame:
        if not folders and not self.schema:
            raise FileNotFoundError(f"nothing has been stored at {self.location}")
        return _read_parquet(self.spark, folders, self.schema)


class BatchTable(StoredTable):
    """A table to which a stream appends micro-batches, tracked by batch id.

    Compaction is tiered: every ``merge_every`` folders in a tier are merged into one. Both the number of folders
    to read and the write amplification therefore grow logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType | str,
        merge_every: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, folder, name, schema)
        self.merge_every = merge_every
        self._written: list[str] = []

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping the write if ``batch_id`` is already committed."""
        if any(
            batch_id in _parse_batch_ids(folder)
            for folder in self._written or self._folders()
        ):
            # Streaming state is only committed when the batch is evaluated, so replayed batches must still run.
            rows.write.format("noop").mode("append").save()
            return
        span = 1
        while batch_id and batch_id % (span * self.merge_every) == 0:
            span *= self.merge_every
        to_compact = [
            folder
            for folder in self._written or self._folders()
            if _parse_batch_ids(folder).stop > batch_id - span
        ]
        if span > 1 and len(to_compact) > 1:
            self._add(
                self._load(to_compact),
                f"batch{_parse_batch_ids(to_compact[0])[0]}to{batch_id - 1}",
            )
        self._add(rows, f"batch{batch_id}")

    def _add(self, rows: DataFrame, name: str) -> None:
        """Write a delta. With a single writer, the folder listing can be cached after each successful write."""
        cached_folders, self._written = self._written, []
        if cached_folders:
            folder = _save(
                rows.write.format("parquet"),
                _next_version_folder(cached_folders, self.location, name),
            )
            self._written = _exclude_compacted_folders([*cached_folders, folder])
        else:
            self._write(rows, name)
            self._written = self._folders()


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Changed rows are stored as patches and merged with the latest snapshot at read time. After ``max_patches``
    patches, the table is compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        key: str,
        schema: StructType | str | None = None,
        max_patches: int = 32,
    ):
        super().__init__(spark, folder, name, schema)
        self.key = key
        self.max_patches = max_patches

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing existing rows with the same key. This operation is idempotent."""
        num_versions = len(self._folders())
        self._write(rows, "patch" if num_versions else "")
        if num_versions >= self.max_patches:
            self._write(self.read())

    def read(self) -> DataFrame:
        folders = self._folders()
        base = self._load(folders[:1])
        if len(folders) <= 1:
            return base
        patches = self._load(folders[1:])
        unchanged = base.join(patches, self.key, "left_anti").select(base.columns)
        if len(folders) > 2:
            # Version numbers are zero-padded, so the latest patch's path sorts last.
            latest_row = max_by(struct(*base.columns), "_metadata.file_path").alias(
                "row"
            )
            patches = patches.groupBy(self.key).agg(latest_row).select("row.*")
        return unchanged.unionByName(patches)


class PartitionedTable:
    """A table partitioned by string columns. Each write replaces only the specified partitions."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        keys: Sequence[str],
        schema: str,
    ):
        self.spark = spark
        self.location = files.child(folder, name)
        self.keys = list(keys)
        self.schema = schema

    def exists(self) -> bool:
        return bool(list_current_folders(self.spark, self.location))

    def draft(self, partitions: Partitions) -> StagedVersion:
        """Stage a version that will replace ``partitions``. Any that receive no rows will be empty."""
        versions = files.glob_paths(self.spark, self.location, VERSION_GLOB)
        staged = StagedVersion(
            self,
            files.NewFolder(
                self.spark, _next_version_folder(versions, self.location, "parts")
            ),
        )
        staged.empty(partitions)
        return staged

    def replace(self, partitions: Partitions, rows: DataFrame) -> None:
        """Atomically replace the contents of ``partitions`` with ``rows``."""
        staged = self.draft(partitions)
        staged.write(rows)
        staged.publish()

    def empty(self, partitions: Partitions) -> None:
        if self.exists():
            self.draft(partitions).publish()

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        paths = _list_latest_partitions(self.spark, self.location)
        if partitions is not None:
            requested_folders = set(map(partition_folder, partitions))
            paths = [path for path in paths if path.split("/")[1] in requested_folders]
        return _read_parquet(
            self.spark,
            [files.child(self.location, path) for path in paths],
            self.schema,
        )


class StagedVersion:
    """An uncommitted partitioned table version that can be validated and partially rolled back before publishing."""

    def __init__(self, table: PartitionedTable, folder: files.NewFolder):
        self._table = table
        self._folder = folder

    def write(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and read back the staged data, including any columns not in the table schema."""
        writer = (
            rows.select("*", partition_name(self._table.keys))
            .write.partitionBy("part")
            .mode("append")
        )
        writer.option(SUCCESS_MARKER_OPTION, "false").parquet(self._folder.location)
        reader = self._table.spark.read.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(files.escape_glob(self._folder.location))

    def empty(self, partitions: Partitions) -> None:
        for values in partitions:
            self._folder.make_empty(partition_folder(values))

    def publish(self) -> None:
        files.write_bytes(
            self._table.spark, files.child(self._folder.location, SUCCESS_MARKER), b""
        )
        log.info("wrote %s", self._folder.location)


def _read_parquet(
    spark: SparkSession, folders: Sequence[str], schema: StructType | str | None
) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    return (
        reader.parquet(*map(files.escape_glob, folders))
        if folders
        else spark.createDataFrame([], schema).limit(0)
    )
