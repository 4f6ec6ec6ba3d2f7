"""Read and write a corpus as binary files of Simple-8b encoded token ids, sorted by ascending ``doc_id``.

Each file has eight magic bytes followed by segments of a few million ids. Each segment has a header of six lengths
followed by six arrays of those lengths, all little-endian 64-bit integers: the document ids, their token offsets,
and the four arrays of ``simple8b.EncodedStreams``.

Each task attempt writes a uniquely named file. The ``manifest`` table next to the files lists only those from
committed attempts, so readers never see orphaned output from lost executors or speculative tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from tillroll.llm import simple8b
from tillroll.llm.arrays import to_binary_array
from tillroll.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    estimate_num_partitions,
)
from tillroll.llm.tasks import Columns, map_partitions, slice_text_batches
from tillroll.llm.tokenizing import Vocabulary
from tillroll.sources import files

MAGIC = b"TOKS8B\x00\x01"
MANIFEST = "manifest"
MANIFEST_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"
SEGMENT_TEXT_BYTES = 4 << 20
FILE_TEXT_BYTES = 1 << 30

_ARRAY_TYPES = ("<i8", "<i8", "<u8", "<i8", "<u8", "<i8")


class Segment(NamedTuple):
    doc_ids: np.ndarray
    bounds: np.ndarray
    coded: simple8b.EncodedStreams

    def ids(self, start: int, end: int) -> np.ndarray:
        """Decode the token ids of the documents at positions ``[start, end)`` in this segment."""
        return simple8b.decode(
            self.coded, int(self.bounds[start]), int(self.bounds[end])
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    file_text_bytes: int = FILE_TEXT_BYTES,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write one file per ``doc_id`` range to a new ``folder``.

    Files have roughly equal document counts and average at most ``file_text_bytes`` of text, so a larger corpus
    produces more files rather than longer tasks.

    Null or empty text encodes to just ``end_id``. Rows with a null id are dropped and the rest are deduplicated
    (see ``deduplicate_by_id``). Other columns are ignored, and empty input produces an empty manifest. The folder
    must be writable by both Spark and Arrow, e.g. a shared mount, HDFS, S3 or GCS.
    """
    folder_uri = files.qualified_uri(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slices = slice_text_batches(batches, SEGMENT_TEXT_BYTES)
        if (first_batch := next(slices, None)) is None:
            return
        task_context = TaskContext.get()
        file_name = f"tokens-{task_context.partitionId():06d}-{task_context.taskAttemptId()}.s8b"
        fs, path = _arrow_path(folder_uri, file_name)
        n_docs = n_tokens = 0
        with fs.open_output_stream(path) as stream:
            stream.write(MAGIC)
            for batch in chain([first_batch], slices):
                ids, offsets = vocabulary.encode(batch["text"], end_id)
                _write_segment(
                    stream,
                    Segment(batch["doc_id"].to_numpy(), offsets, simple8b.encode(ids)),
                )
                n_docs, n_tokens = n_docs + batch.num_rows, n_tokens + len(ids)
        yield {
            "file": [file_name],
            "first_doc_id": first_batch["doc_id"][:1],
            "last_doc_id": batch["doc_id"][-1:],
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
        }

    files.make_folder(docs.sparkSession, str(folder))
    sorted_docs = _repartition_by_id_range(
        deduplicate_by_id(select_id_and_text(docs)), file_text_bytes
    ).sortWithinPartitions("doc_id")
    map_partitions(sorted_docs, write_partition, MANIFEST_SCHEMA).write.parquet(
        files.child(folder, MANIFEST)
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, with ``start`` as the file's token offset in the corpus."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(
        files.escape_glob(files.child(folder, MANIFEST))
    )
    preceding_files = Window.orderBy("first_doc_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return manifest.withColumn(
        "start", zeroifnull(F.sum("n_tokens").over(preceding_files))
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""
    folder_uri = files.qualified_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            for segment in read_segments(folder_uri, entry["file"]):
                ids = segment.ids(0, len(segment.doc_ids))
                yield {
                    "doc_id": segment.doc_ids,
                    "start": start + segment.bounds[:-1],
                    "n_tokens": np.diff(segment.bounds),
                    "ids": to_binary_array(
                        ids.astype("<u4", copy=False), segment.bounds
                    ),
                }
                start += len(ids)
            if start != entry["start"] + entry["n_tokens"]:
                raise ValueError(
                    f"{entry['file']} does not hold the ids that the manifest lists"
                )

    manifest = read_manifest(spark, folder)
    partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
    return map_partitions(
        partitioned_manifest,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def read_segments(folder_uri: str, file_name: str) -> Iterator[Segment]:
    """Yield the segments of one file. Training data loaders can call this without Spark."""
    fs, path = _arrow_path(folder_uri, file_name)
    with fs.open_input_stream(path) as stream:
        if stream.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{file_name} is not a token file")
        while header := stream.read(8 * len(_ARRAY_TYPES)):
            lengths = np.frombuffer(header, "<i8", len(_ARRAY_TYPES))
            doc_ids, offsets, *encoded = (
                np.frombuffer(stream.read(8 * length), dtype, length)
                for length, dtype in zip(lengths, _ARRAY_TYPES)
            )
            yield Segment(doc_ids, offsets, simple8b.EncodedStreams(*encoded))


def _repartition_by_id_range(docs: DataFrame, partition_bytes: int) -> DataFrame:
    """Range-partition to suit the data size and the cluster. If one partition suffices, Spark may coalesce them."""
    required_partitions = estimate_num_partitions(docs, partition_bytes)
    if required_partitions == 1:
        return docs.repartitionByRange("doc_id")
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.repartitionByRange(
        max(required_partitions, shuffle_partitions), "doc_id"
    )


def _write_segment(stream: pa.NativeFile, segment: Segment) -> None:
    arrays = [segment.doc_ids, segment.bounds, *segment.coded]
    stream.write(np.array([len(array) for array in arrays], "<i8").tobytes())
    for array, dtype in zip(arrays, _ARRAY_TYPES):
        stream.write(array.astype(dtype, copy=False).tobytes())


def _arrow_path(folder_uri: str, file_name: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", files.child(folder_uri, file_name))
    )
