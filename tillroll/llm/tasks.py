"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.arrays import lengths_to_offsets, run_start_mask
from tillroll.session import set_default_configs
from tillroll.sources import files
from tillroll.sources.scratch import resolve_output_folder

Columns = Mapping[str, pa.Array | np.ndarray | list]
"""Task output, as a mapping from column name to values."""

SLICE_BYTES = 1 << 20
ROW_BYTES = 256
"""Assumed per-row overhead on top of the text size, so that a byte limit also bounds the row count."""

ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
ARCHIVE = "tillroll-tasks.zip"


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of at most ``size`` bytes of text plus one document."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(row_sizes)[:-1] // size)
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each partition's Arrow batches and return the rows it yields."""
    arrow_schema = _prepare_arrow_tasks(rows.sparkSession, schema)
    return rows.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in work(batches)
        ),
        schema,
    )


def map_texts(
    docs: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work`` to each slice of documents produced by ``slice_text_batches``."""
    return map_partitions(
        docs, lambda batches: map(work, slice_text_batches(batches, size)), schema
    )


def map_groups(
    rows: DataFrame, keys: list[str], work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``work`` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_arrow_tasks(rows.sparkSession, schema)
    return rows.groupBy(keys).applyInArrow(
        lambda group: pa.table(_to_record_batch(work(group), arrow_schema)), schema
    )


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was loaded from an archive, which Spark already distributes."""
    package_dir = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    if not package_dir.is_dir() or any(name.endswith(ARCHIVE) for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_uri = files.qualified_uri(
        spark, files.child(resolve_output_folder(spark, None), ARCHIVE)
    )
    files.write_bytes(spark, archive_uri, buffer.getvalue())
    sc.addPyFile(archive_uri)


def _prepare_arrow_tasks(spark: SparkSession, schema: str) -> pa.Schema:
    ship_package(spark)
    set_default_configs(spark, ARROW_SETTINGS)
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    # Release unused memory, or the Arrow and NumPy allocators each retain their peak for the worker's lifetime.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in arrow_schema],
        schema=arrow_schema,
    )
