"""Streaming deduplication with no limit on how late duplicates can arrive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def first_arrivals(stream: DataFrame, *key: str) -> DataFrame:
    """Deduplicate the stream, keeping the first row seen for each key.

    Spark shuffles all rows with the same key to the task that holds its state. Deduplicating within each
    Arrow batch before the shuffle prevents a heavily duplicated key from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key)).append_column(
                "row", [np.arange(batch.num_rows)]
            )
            first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )
