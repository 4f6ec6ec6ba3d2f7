"""Removing passages that occurred earlier in the corpus, found through fixed-block anchors.

Every text is split into non-overlapping reference blocks of half a window, so any repeated window covers a whole
block of its earlier occurrence (Bentley and McIlroy, 1999).

1. The block-length rolling hash at every word is probed against the reference blocks. Few probes hit.
2. Both occurrences in each hit are extended left and right into the surrounding windows, which are matched
   by fingerprints of 95 bits or more. Matching windows are merged into maximal repeated spans.

Hits are extended by grouping rather than pairwise, so a passage that a third of all documents share costs no
more per occurrence than any other.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from tillroll.functions.columns import alias_columns
from tillroll.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from tillroll.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    estimate_num_partitions,
    whole_rows,
)
from tillroll.llm.occurrences import (
    FAN_OUT,
    SHARD_BYTES,
    Entries,
    match_occurrences,
    salt_repeated_keys,
)
from tillroll.llm.tasks import Columns, map_texts
from tillroll.llm.words import Words
from tillroll.sources.scratch import materialize

PROBE_COLUMNS = {"position": "int"}
WINDOW_COLUMNS = {"position": "int", "fingerprint": "bigint"}


def find_repeated_spans(
    docs: DataFrame, window_words: int = 20, **sharding
) -> DataFrame:
    """Return the maximal repeated ``spans`` of each document that has any, as 0-based (``start``, ``end``) word offsets.

    A word is repeated if it lies in a window that also occurs earlier: in a document with a smaller id, or at an
    earlier position in the same one. Words are delimited by ASCII whitespace and compared without normalisation. The
    ``sharding`` options, ``shard_bytes`` and ``fan_out``, never change the result.
    """
    return _compute_spans(
        deduplicate_by_id(select_id_and_text(docs)), window_words, **sharding
    )


def remove_repeated_spans(
    docs: DataFrame, window_words: int = 20, **sharding
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each document's text.

    Returns ``doc_id``, ``text``, ``n_words``, ``n_removed`` and ``spans``. The first occurrence of a passage is
    preserved, as is the whitespace between kept words. Null or short texts are returned unchanged. Rows with a null
    id are dropped and the rest are deduplicated (see ``deduplicate_by_id``); other columns are ignored.
    """
    cleaned = _remove_spans(
        deduplicate_by_id(select_id_and_text(docs)), window_words, sharding
    )
    return cleaned.select("doc_id", "text", "n_words", "n_removed", "spans")


def deduplicate_passages(
    docs: DataFrame, window_words: int = 20, **sharding
) -> DataFrame:
    """Clean ``text`` as in ``remove_repeated_spans``, keeping the input columns and dropping rows that lose all words."""
    cleaned = _remove_spans(deduplicate_by_id(docs), window_words, sharding).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return cleaned.select(
        *(
            col("text") if name == "text" else col("row")[name].alias(name)
            for name in docs.columns
        )
    )


def _compute_spans(
    docs: DataFrame, width: int, shard_bytes: int = SHARD_BYTES, fan_out: int = FAN_OUT
) -> DataFrame:
    match = partial(
        _select_positions,
        shards=estimate_num_partitions(docs, shard_bytes),
        fan_out=fan_out,
    )
    block = (width + 1) // 2
    hits = match(
        select_id_and_text(docs),
        partial(_build_probes, block=block),
        PROBE_COLUMNS,
        partial(_find_probe_hits, block=block),
    )
    # The documents are shuffled with all their columns, so that a later join with the spans reuses this shuffle.
    with_hits = docs.join(materialize(hits).hint("merge"), "doc_id")
    extend_hits = partial(_windows_around_hits, block=block, width=width)
    repeats = match(with_hits, extend_hits, WINDOW_COLUMNS, _find_duplicate_windows)
    return repeats.select(
        "doc_id", _merge_windows_into_spans(col("positions"), width).alias("spans")
    )


def _select_positions(
    docs: DataFrame,
    find: Callable[[pa.RecordBatch], Entries],
    columns: dict[str, str],
    choose: Callable[[Entries], np.ndarray],
    **sharding,
) -> DataFrame:
    """Return, per document, the sorted ``positions`` of the occurrences that ``choose`` selects from each shard."""

    def process_shard(entries: Entries) -> Columns:
        selected = choose(entries)
        return {name: entries[name][selected] for name in ("doc_id", "position")}

    selected = match_occurrences(
        docs, find, columns, process_shard, "doc_id bigint, position int", **sharding
    )
    return selected.groupBy("doc_id").agg(
        sort_array(collect_list("position")).alias("positions")
    )


def _build_occurrences(
    docs: pa.RecordBatch, words: Words, starts: np.ndarray, width: int
) -> Entries:
    text_indices = words.owners[starts]
    return {
        "key": words.run_hashes(starts, width),
        "doc_id": docs["doc_id"].to_numpy()[text_indices],
        "position": (starts - words.bounds[text_indices]).astype(np.int32),
    }


def _build_probes(docs: pa.RecordBatch, block: int) -> Entries:
    """Build a probe for every n-gram of ``block`` words. Block-aligned probes also serve as the reference blocks."""
    words = Words(docs["text"])
    probes = _build_occurrences(docs, words, words.windows(block), block)
    return salt_repeated_keys(probes, probes["position"] % block)


def _find_probe_hits(probes: Entries, block: int) -> np.ndarray:
    """Flag the probes that match a reference block elsewhere, those blocks, and the probes repeated within a slice."""
    keys = probes["key"]
    sorted_keys = np.sort(keys)
    block_keys = keys[probes["position"] % block == 0]
    anchors = pc.filter(
        block_keys,
        pc.is_in(block_keys, pa.array(sorted_keys[~run_start_mask(sorted_keys)])),
    )
    return pc.is_in(keys, anchors).to_numpy(zero_copy_only=False) | (keys & 1 == 1)


def _windows_around_hits(docs: pa.RecordBatch, block: int, width: int) -> Entries:
    """Return the windows that start at a hit or less than one block before it."""
    words = Words(docs["text"])
    text_indices = parent_indices(docs["positions"].value_lengths().to_numpy())
    positions = docs["positions"].flatten().to_numpy()
    min_start = np.maximum(positions - block + 1, 0)
    max_start = np.minimum(positions, words.counts[text_indices] - width)
    is_start = np.zeros(len(words.starts), bool)
    is_start[
        concat_ranges(
            words.bounds[text_indices] + min_start,
            np.maximum(max_start - min_start + 1, 0),
        )
    ] = True
    starts = np.flatnonzero(is_start)
    windows = _build_occurrences(docs, words, starts, width)
    windows["fingerprint"] = words.run_hashes(starts, width, seed=1).view(np.int64)
    return salt_repeated_keys(windows, windows["doc_id"], windows["position"])


def _find_duplicate_windows(windows: Entries) -> np.ndarray:
    order = np.lexsort(
        [windows[name] for name in ("position", "doc_id", "key", "fingerprint")]
    )
    return order[~run_start_mask(windows["fingerprint"][order], windows["key"][order])]


def _merge_windows_into_spans(starts: Column, width: int) -> Column:
    """Merge overlapping or adjacent windows, given by their sorted start positions, into spans."""
    first_starts = F.filter(
        starts,
        lambda start, index: (index == 0) | (start - get(starts, index - 1) > width),
    )
    last_starts = F.filter(
        starts,
        lambda start, index: coalesce(
            get(starts, index + 1) - start > width, lit(True)
        ),
    )
    return zip_with(
        first_starts,
        last_starts,
        lambda first, last: struct(first.alias("start"), (last + width).alias("end")),
    )


def _remove_spans(docs: DataFrame, width: int, sharding: dict) -> DataFrame:
    """Return the columns of ``remove_repeated_spans``, plus a ``row`` struct of all input columns except ``text``."""
    metadata = col("row").dropFields("text")
    projected = whole_rows(docs).select(
        *alias_columns(
            doc_id="bigint(row.doc_id)", text="string(row.text)", row=metadata
        )
    )
    with_spans = projected.join(
        _compute_spans(projected, width, **sharding).hint("merge"), "doc_id", "left"
    )
    with_spans = with_spans.withColumn("spans", coalesce("spans", array()))
    schema = with_spans.withColumns(
        {"n_words": lit(0).cast("bigint"), "n_removed": lit(0).cast("bigint")}
    ).schema
    return map_texts(with_spans, _remove_spans_in_slice, schema.toNullable().toDDL())


def _remove_spans_in_slice(docs: pa.RecordBatch) -> Columns:
    words = Words(docs["text"])
    span_counts = docs["spans"].value_lengths().to_numpy()
    text_indices = parent_indices(span_counts)
    spans = docs["spans"].flatten()
    span_starts, span_ends = (
        words.bounds[text_indices] + spans.field(name).to_numpy()
        for name in ("start", "end")
    )
    # Remove each span's trailing whitespace too, or its leading whitespace if the span ends the text.
    is_suffix = span_ends == words.bounds[text_indices + 1]
    is_prefix = span_starts == words.bounds[text_indices]
    byte_starts = np.where(
        is_suffix & ~is_prefix, words.ends[span_starts - 1], words.starts[span_starts]
    )
    byte_ends = np.where(
        is_suffix,
        words.text_starts[text_indices + 1] - 1,
        words.starts.take(span_ends, mode="clip"),
    )
    span_offsets = lengths_to_offsets(span_counts)
    has_spans = span_counts > 0
    texts = []
    for i in np.flatnonzero(has_spans):
        span_slice = slice(span_offsets[i], span_offsets[i + 1])
        kept_ranges = zip(
            [words.text_starts[i], *byte_ends[span_slice]],
            [*byte_starts[span_slice], words.text_starts[i + 1] - 1],
        )
        texts.append(b"".join(words.data[start:stop] for start, stop in kept_ranges))
    return {
        "doc_id": docs["doc_id"],
        "row": docs["row"],
        "text": pc.replace_with_mask(
            docs["text"], has_spans, pa.array(texts, docs["text"].type)
        ),
        "spans": docs["spans"],
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(span_ends - span_starts)[span_offsets]),
    }
