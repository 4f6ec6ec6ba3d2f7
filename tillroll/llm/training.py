"""Shared text classifier utilities: label preparation, bounded sampling, corpus-wide counts and scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    crc32,
    floor,
    log1p,
    octet_length,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.corpus import select_id_and_text
from tillroll.llm.tasks import (
    ROW_BYTES,
    Columns,
    map_partitions,
    map_texts,
    slice_text_batches,
)
from tillroll.operators.combine import broadcast_if_small
from tillroll.sources.scratch import Workspace, materialize


class TextModel(Protocol):
    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text has label 1."""


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether a row's ``doc_id`` is in the evaluation fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping nulls, values other than 0 and 1, and ids labelled as both."""
    typed_labels = labels.select(
        col("doc_id").cast("bigint"), col(label_col).cast("int").alias("label")
    )
    label_means = (
        typed_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("mean"))
    )
    return materialize(
        label_means.filter("mean IN (0, 1)").selectExpr("doc_id", "int(mean) AS label")
    )


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join documents to the output of ``clean_labels`` and return ``text`` and ``label``."""
    return (
        select_id_and_text(docs)
        .join(broadcast_if_small(labels), "doc_id")
        .select("text", "label")
    )


def deduplicate_texts(df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return distinct ``text`` values. Only texts with a duplicate hash are compared, so the rest skip that shuffle."""
    hashed = df.select("text", xxhash64("text").alias("hash"))
    duplicate_hashes = broadcast_if_small(
        workspace.keep(
            hashed.groupBy("hash").count().filter("count > 1").select("hash")
        )
    )
    deduplicated = (
        hashed.join(duplicate_hashes, "hash", "left_semi").select("text").distinct()
    )
    return (
        hashed.join(duplicate_hashes, "hash", "left_anti")
        .select("text")
        .union(deduplicated)
    )


def bounded_sample(df: DataFrame, max_bytes: int) -> list[pa.RecordBatch]:
    """Collect a deterministic random sample of distinct, untruncated rows as batches, up to ``max_bytes`` in total."""
    row_hash = xxhash64(*df.columns)
    # Sample whole hash buckets. There are a few thousand, each 1% wider than the previous one.
    bucket = floor(100 * log1p(shiftrightunsigned(row_hash, 1)))
    row_size = zeroifnull(octet_length("text")) + ROW_BYTES
    bucketed = df.withColumns(
        {"draw": row_hash, "grade": bucket, "weight": row_size}
    ).filter(row_size <= max_bytes)
    distinct_hashes = bucketed.select("grade", "draw", "weight").distinct()
    bucket_sizes = (
        distinct_hashes.groupBy("grade").sum("weight").toArrow().sort_by("grade")
    )
    n_sampled_buckets = np.searchsorted(
        np.cumsum(bucket_sizes[1].to_numpy()), max_bytes, "right"
    )
    if not n_sampled_buckets:
        return []
    sample = (
        bucketed.filter(
            col("grade") <= bucket_sizes["grade"][n_sampled_buckets - 1].as_py()
        )
        .distinct()
        .toArrow()
    )
    return list(slice_text_batches(sample.sort_by("draw").to_batches()))


def count_feature_indices(
    df: DataFrame,
    extract_indices: Callable[[pa.RecordBatch], np.ndarray],
    n_features: int,
) -> np.ndarray:
    """Count each feature index returned by ``extract_indices`` over all rows, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(n_features, np.int64)
        for batch in slice_text_batches(batches):
            np.add.at(counts, extract_indices(batch), 1)
        yield {"slot": np.flatnonzero(counts), "times": counts[counts > 0]}

    aggregated = (
        map_partitions(df, count_partition, "slot int, times bigint")
        .groupBy("slot")
        .sum("times")
        .toArrow()
    )
    totals = np.zeros(n_features, np.int64)
    totals[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    return totals


def score_texts(docs: DataFrame, model: TextModel) -> DataFrame:
    """Return ``doc_id`` and the model's ``score`` for every row. A score depends only on that row's full text.

    Null text is scored as empty. Null and duplicate ids pass through, and other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "score": broadcast_model.value.scores(batch["text"]),
        }

    return map_texts(
        select_id_and_text(docs), score_batch, "doc_id bigint, score double"
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
