"""Grouping the occurrences of identical word n-grams, with one entry per word of the corpus.

A Spark row per occurrence would be several times the size of the text. Occurrences are therefore shuffled in batches,
as array columns, to shards of a bounded size. A slice of text never produces more than ``FAN_OUT`` batches: with more
shards than that, further shuffle stages split the batches again, so they stay large at any corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, pmod, xxhash64

from tillroll.llm.arrays import splitmix64, run_start_mask
from tillroll.llm.tasks import Columns, map_groups, map_texts

Entries = dict[str, np.ndarray]
"""Occurrences in columnar form: ``key``, ``doc_id`` and any extra columns."""

FAN_OUT = 2048
SLICE_BYTES = 2 << 20
SHARD_BYTES = 8 << 20
"""Bytes of input text per shard of occurrences."""


def match_occurrences(
    docs: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Entries],
    extra_columns: Mapping[str, str],
    process_shard: Callable[[Entries], Columns],
    result_schema: str,
    shards: int,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Shard occurrences by key and return the rows that ``process_shard`` produces for each shard.

    ``extract_entries`` returns the occurrences in a slice of documents, with 64-bit keys and ``extra_columns`` of the
    given types. The high 32 bits of a key determine its shard, and ``process_shard`` receives the low 32 bits.
    """
    columns = {"shard": "int", "key": "int", "doc_id": "bigint", **extra_columns}
    schema = ", ".join(
        [
            "target int",
            *(f"{name} array<{data_type}>" for name, data_type in columns.items()),
        ]
    )

    def flatten_batches(batches: pa.Table) -> Entries:
        return {
            name: batches[name].combine_chunks().flatten().to_numpy()
            for name in columns
        }

    def build_batches(rows: pa.RecordBatch, span: int) -> Columns:
        entries = extract_entries(rows)
        shard = ((entries["key"] >> 32) * shards >> 32).astype(np.int32)
        return _batch_by_target(
            {**entries, "shard": shard, "key": entries["key"].astype(np.int32)}, span
        )

    def rebatch(batches: pa.Table, span: int) -> Columns:
        return _batch_by_target(flatten_batches(batches), span)

    span = 1
    while span * fan_out < shards:
        span *= fan_out
    # Keys may depend on the slice, so a retried task must see its rows in the same order.
    batches = map_texts(
        docs.sortWithinPartitions("doc_id"),
        partial(build_batches, span=span),
        schema,
        SLICE_BYTES,
    )
    while span > 1:
        # A target covers ``span`` shards, so salting it into that many lanes keeps each group the size of one shard.
        salted = batches.withColumn(
            "lane", pmod(xxhash64(array_min("doc_id"), array_min("key")), span)
        )
        span //= fan_out
        batches = map_groups(
            salted, ["target", "lane"], partial(rebatch, span=span), schema
        )
    return map_groups(
        batches,
        ["target"],
        lambda shard: process_shard(flatten_batches(shard)),
        result_schema,
    )


def salt_repeated_keys(entries: Entries, *sort_columns: np.ndarray) -> Entries:
    """Salt repeated keys so that a very frequent n-gram does not skew its shard.

    Occurrences that share a key within the slice get an odd, slice-specific salted key. The one that sorts first
    by ``sort_columns`` is also kept as their representative under the original key, which is made even.
    """
    keys = entries["key"] >> 1 << 1
    order = np.argsort(keys)
    is_duplicate = ~run_start_mask(keys[order])
    repeated = order[is_duplicate | np.roll(is_duplicate, -1)]
    repeated = repeated[
        np.lexsort([column[repeated] for column in (*reversed(sort_columns), keys)])
    ]
    representatives = repeated[run_start_mask(keys[repeated])]
    salted = {
        name: np.concatenate([column, column[representatives]])
        for name, column in (entries | {"key": keys}).items()
    }
    salted["key"][repeated] = (
        splitmix64(keys[repeated] + splitmix64(entries["doc_id"][:1])) | 1
    )
    return salted


def _batch_by_target(entries: Entries, span: int) -> Columns:
    targets = entries["shard"] // span
    order = np.argsort((targets - targets[:1]).astype(np.int16), kind="stable")
    batch_starts = np.flatnonzero(run_start_mask(targets[order]))
    offsets = np.append(batch_starts, len(order))
    batches = {
        name: pa.ListArray.from_arrays(offsets, column[order])
        for name, column in entries.items()
    }
    return {"target": targets[order[batch_starts]], **batches}
