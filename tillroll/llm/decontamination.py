"""Detect benchmark items in documents using size-partitioned MinHash containment search.

An item contained in a long document has almost no Jaccard similarity to it, so plain MinHash would miss it. As in
LSH Ensemble (Zhu et al., 2016), the sets are therefore partitioned by size, and each partition converts the
containment threshold into its own Jaccard threshold and band count. Documents are sketched in segments whose
length is tuned per partition, which keeps the Jaccard threshold from falling as documents grow.
Every candidate is verified by computing its exact shingle containment in the whole document.

The index is broadcast in blocks of bounded size, so the documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from tillroll.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from tillroll.llm.corpus import select_id_and_text, estimate_num_partitions
from tillroll.llm.tasks import Columns, map_texts
from tillroll.llm.words import PUNCTUATION_REMOVED, Words
from tillroll.operators.combine import broadcast_if_small, union_by_name
from tillroll.sources.scratch import materialize

MAX_BANDS = 128
MAX_FALSE_NEGATIVE_RATE = 1e-6
BLOCK_BYTES = 8 << 20

MATCHES_SCHEMA = "doc_id bigint, item_id bigint, shared_shingles bigint, item_shingles bigint, containment double"

_PERMUTATIONS = splitmix64(np.arange(MAX_BANDS)) | np.uint64(1)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (``doc_id``, ``item_id``) pairs where the document contains at least ``threshold`` of the item.

    Containment is measured on distinct shingles, ignoring case and ASCII punctuation. There are no false positives,
    and a true pair is missed with probability at most ``MAX_FALSE_NEGATIVE_RATE``, regardless of where its shingles
    occur. The documents are scanned once per ``block_bytes`` of items.

    An item shorter than ``shingle_words`` is treated as a single shingle, which a document must contain in full.
    Texts that are null or have no words match nothing. Each document row is searched independently, so null and
    duplicate ids pass through, whereas items are deduplicated. Other columns are ignored, and an empty table
    yields no pairs.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    items = benchmark.select(
        col("item_id").cast("bigint"), col("text").cast("string")
    ).distinct()
    num_blocks = estimate_num_partitions(items, block_bytes)
    block_matches = []
    for block in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block
        ).toArrow()
        index = spark.sparkContext.broadcast(
            ItemIndex(block_items, threshold, shingle_words)
        )
        block_matches.append(
            materialize(map_texts(texts, partial(_search_index, index), MATCHES_SCHEMA))
        )
        index.unpersist()
    return union_by_name(block_matches)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop all rows whose id is reported by ``find_leaks``, leaving the rest unchanged. Null ids compare equal."""
    leaked_ids = materialize(
        find_leaks(docs, benchmark, **options).select("doc_id").distinct()
    )
    return docs.join(
        broadcast_if_small(leaked_ids),
        docs["doc_id"].eqNullSafe(leaked_ids["doc_id"]),
        "left_anti",
    )


def tune_partition(min_shingles: int, threshold: float) -> tuple[int, int]:
    """Return the segment length and band count for items with at least ``min_shingles`` shingles.

    The length is the largest power of two that needs at most ``MAX_BANDS`` bands. Under a given permutation, an
    item's minimum shingle is in the document with probability ``threshold``, and is then also the minimum of its
    segment unless another shingle in the segment hashes lower.
    """

    def required_bands(segment_length: int) -> int:
        jaccard = threshold * min_shingles / (min_shingles + segment_length)
        return math.ceil(math.log(MAX_FALSE_NEGATIVE_RATE) / math.log1p(-jaccard))

    if not 0 < threshold <= 1 or required_bands(1) > MAX_BANDS:
        raise ValueError(
            f"a containment of {threshold} cannot be searched with {MAX_BANDS} bands"
        )
    segment_length = 1
    while required_bands(2 * segment_length) <= MAX_BANDS:
        segment_length *= 2
    return segment_length, required_bands(segment_length)


@dataclass(frozen=True)
class _Partition:
    """Sorted MinHash values and their item indices, for items whose sizes are within a factor of two."""

    segment: int
    bands: int
    minima: np.ndarray
    items: np.ndarray
    occupied: np.ndarray
    """Occupancy bitmap indexed by a MinHash value's low bits. Rejects most probes before the binary search."""

    @classmethod
    def build(
        cls, shingle_sets: dict[int, np.ndarray], min_shingles: int, threshold: float
    ) -> _Partition:
        segment_length, bands = tune_partition(min_shingles, threshold)
        if min_shingles == 1:
            # A single shingle is its own minimum, so looking up every shingle of a text is guaranteed to find it.
            segment_length, bands = 1, 1
        offsets = lengths_to_offsets(
            np.array([len(shingles) for shingles in shingle_sets.values()])
        )[:-1]
        minima = np.concatenate(
            list(
                _iter_minhashes(
                    np.concatenate(list(shingle_sets.values())), offsets, bands
                )
            )
        )
        order = np.argsort(minima)
        occupied = np.zeros(16 << len(minima).bit_length(), bool)
        occupied[minima & len(occupied) - 1] = True
        return cls(
            segment_length,
            bands,
            minima[order],
            np.tile(np.int32(list(shingle_sets)), bands)[order],
            occupied,
        )

    def probe(
        self, shingles: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (text index, item indices) for each text with a segment that shares a MinHash value with items."""
        segment_counts = -(-counts // self.segment)
        text_indices = parent_indices(segment_counts)
        offsets = (
            lengths_to_offsets(counts)[text_indices]
            + concat_ranges(0, segment_counts) * self.segment
        )
        hits = []
        for minima in _iter_minhashes(shingles, offsets, self.bands):
            candidates = np.flatnonzero(
                self.occupied[minima.view(np.int64) & len(self.occupied) - 1]
            )
            slots = np.minimum(
                np.searchsorted(self.minima, minima[candidates]), len(self.minima) - 1
            )
            hits.append(
                (text_indices[candidates] * len(self.minima) + slots)[
                    self.minima[slots] == minima[candidates]
                ]
            )
        hit_texts, slots = np.divmod(np.unique(np.concatenate(hits)), len(self.minima))
        text_starts = np.flatnonzero(run_start_mask(hit_texts))
        for text_idx, text_slots in zip(
            hit_texts[text_starts], np.split(slots, text_starts[1:])
        ):
            match_counts = (
                np.searchsorted(self.minima, self.minima[text_slots], "right")
                - text_slots
            )
            yield text_idx, np.unique(
                self.items[concat_ranges(text_slots, match_counts)]
            )


class ItemIndex:
    """Index over one block of benchmark items, partitioned by shingle width and shingle count."""

    def __init__(self, items: pa.Table, threshold: float, shingle_words: int):
        self._threshold = threshold
        self._item_ids = items["item_id"].to_pylist()
        self._words = _normalise_words(items["text"].combine_chunks())
        widths = np.minimum(self._words.counts, shingle_words)
        self._partitions = {
            width: self._partition(width, widths == width)
            for width in set(widths.tolist()) - {0}
        }

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item id, shared shingle count, item shingle count) for each match."""
        words = _normalise_words(texts)
        for width, partitions in self._partitions.items():
            shingles, counts = _shingle_hashes(words, width)
            for text_idx, items in chain.from_iterable(
                partition.probe(shingles, counts) for partition in partitions
            ):
                doc_shingles = _exact_shingles(words, text_idx, width)
                for item_idx in items:
                    item_shingles = _exact_shingles(self._words, item_idx, width)
                    if (num_shared := len(item_shingles & doc_shingles)) / len(
                        item_shingles
                    ) >= self._threshold:
                        yield text_idx, self._item_ids[item_idx], num_shared, len(
                            item_shingles
                        )

    def _partition(self, width: int, item_mask: np.ndarray) -> list[_Partition]:
        shingles, counts = _shingle_hashes(self._words, width)
        offsets = lengths_to_offsets(counts)
        by_size: dict[int, dict[int, np.ndarray]] = {}
        for item_idx in np.flatnonzero(item_mask).tolist():
            item_shingles = np.unique(
                shingles[offsets[item_idx] : offsets[item_idx + 1]]
            )
            by_size.setdefault(1 << len(item_shingles).bit_length() - 1, {})[
                item_idx
            ] = item_shingles
        return [
            _Partition.build(sets, min_shingles, self._threshold)
            for min_shingles, sets in by_size.items()
        ]


def _shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    return words.run_hashes(words.windows(width), width), words.window_counts(width)


def _exact_shingles(words: Words, text_idx: int, width: int) -> set[tuple[bytes, ...]]:
    span = slice(words.bounds[text_idx], words.bounds[text_idx + 1])
    tokens = [
        words.data[start:end]
        for start, end in zip(words.starts[span].tolist(), words.ends[span].tolist())
    ]
    return set(zip(*(islice(tokens, offset, None) for offset in range(width))))


def _normalise_words(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), PUNCTUATION_REMOVED)


def _iter_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, bands: int
) -> Iterator[np.ndarray]:
    """Yield, for each band, the MinHash values of the shingle ranges that start at ``offsets``."""
    for permutation in _PERMUTATIONS[:bands]:
        yield np.minimum.reduceat(shingles * permutation, offsets)


def _search_index(index: Broadcast[ItemIndex], docs: pa.RecordBatch) -> Columns:
    matches = list(index.value.search(docs["text"]))
    text_indices, shared_counts, item_sizes = (
        np.array([match[i] for match in matches], np.int64) for i in (0, 2, 3)
    )
    return {
        "doc_id": docs["doc_id"].take(text_indices),
        "item_id": [match[1] for match in matches],
        "shared_shingles": shared_counts,
        "item_shingles": item_sizes,
        "containment": shared_counts / item_sizes,
    }
