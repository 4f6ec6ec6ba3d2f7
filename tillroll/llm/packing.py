"""Packing examples into training sequences by vector bin packing.

A sequence has three capacities: tokens, segments and loss tokens. Sequences are filled one at a time using
the dot-product heuristic (Panigrahy et al., 2011): of the examples that still fit, take the one whose demand
vector has the largest weighted dot product with the remaining capacity.

Examples are hash-partitioned by id into pools of a few megabytes, and each pool is packed by one task. Every
pool thus has the length distribution of the whole corpus, however sources and duplicates are distributed, and the
result does not depend on the partitioning of the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from tillroll.llm.arrays import to_binary_array, lengths_to_offsets
from tillroll.llm.corpus import deduplicate_by_id, estimate_num_partitions
from tillroll.llm.tasks import Columns, map_groups
from tillroll.llm.tokenizing import Vocabulary

POOL_BYTES = 4 << 20

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, ids binary"
)


class SequenceLimits(NamedTuple):
    """The total or remaining capacity of one sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """A contiguous range of an example's tokens. The first ``prompt`` tokens are masked from the loss."""

    example: int
    start: int
    length: int
    prompt: int

    @property
    def demand(self) -> tuple[int, int, int]:
        return self.length, 1, self.length - self.prompt

    def cut_to(self, capacity: SequenceLimits) -> tuple[Piece, Piece]:
        """Split the piece into the longest prefix that fits ``capacity`` and the remainder."""
        length = min(self.length, capacity.tokens, self.prompt + capacity.loss_tokens)
        prompt = min(self.prompt, length)
        remainder = Piece(
            self.example,
            self.start + length,
            self.length - length,
            self.prompt - prompt,
        )
        return Piece(self.example, self.start, length, prompt), remainder


def pack_examples(
    examples: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    max_padding: int | None = None,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack examples into sequences and return one row per piece, with its ``sequence_id``, ``offset`` and ``ids``.

    An example consists of the tokens of the optional ``prompt`` column, which are masked from the loss, then those of
    ``text``, then ``end_id``. A piece's last ``loss_tokens`` tokens contribute to the loss, ``start`` is its token
    offset within the example, and ``ids`` are little-endian uint32. Sequence ids are unique but not consecutive.

    An example is split only if it exceeds the sequence limits, or to fill a gap of more than ``max_padding`` tokens,
    if set. Null texts and prompts are treated as empty. Rows with a null id are dropped and the rest are deduplicated
    (see ``deduplicate_by_id``). Ties go to the smaller id, other columns are ignored, and empty input yields no rows.
    """
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")

    def pack_pool(pool: pa.Table) -> Columns:
        pool = pool.sort_by("doc_id")
        prompt_ids, prompt_bounds = vocabulary.encode(pool["prompt"].combine_chunks())
        ids, bounds = vocabulary.encode(pool["text"].combine_chunks(), end_id)
        prompt_lengths = np.diff(prompt_bounds)
        ids, bounds = (
            np.insert(ids, np.repeat(bounds[:-1], prompt_lengths), prompt_ids),
            bounds + prompt_bounds,
        )
        placements = fill_sequences(
            np.diff(bounds), prompt_lengths, limits, max_padding
        )
        sequence, offset, example, start, length, prompt_length = np.array(
            [(*pos, *piece) for *pos, piece in placements]
        ).T
        packed = np.concatenate(
            [
                ids[first : first + size]
                for first, size in zip(bounds[example] + start, length)
            ]
        )
        return {
            "doc_id": pool["doc_id"].to_numpy()[example],
            "start": start,
            "length": length,
            "loss_tokens": length - prompt_length,
            "doc_tokens": np.diff(bounds)[example],
            "sequence_id": (pool["pool"][0].as_py() << 32) + sequence,
            "offset": offset,
            "ids": to_binary_array(
                packed.astype("<u4", copy=False), lengths_to_offsets(length)
            ),
        }

    prompt_text = (col(prompt) if prompt else lit(None)).cast("string").alias("prompt")
    rows = deduplicate_by_id(
        examples.select(
            col("doc_id").cast("bigint"), col("text").cast("string"), prompt_text
        )
    )
    num_pools = estimate_num_partitions(
        rows, pool_bytes, concat_ws("", "prompt", "text")
    )
    return map_groups(
        rows.withColumn("pool", pmod(xxhash64("doc_id"), num_pools)),
        ["pool"],
        pack_pool,
        PIECES_SCHEMA,
    )


def fill_sequences(
    lengths: np.ndarray,
    prompt_lengths: np.ndarray,
    limits: SequenceLimits,
    max_padding: int | None = None,
) -> Iterator[tuple[int, int, Piece]]:
    """Assign every token of one pool's examples to a sequence, yielding ``(sequence, offset, piece)`` tuples."""
    pieces = list(_split_to_fit(lengths.tolist(), prompt_lengths.tolist(), limits))
    capacity = np.array(limits, float)
    demands = np.array([piece.demand for piece in pieces], float).T.copy()
    # Normalise demand and remaining capacity by total capacity, and weight each dimension by its scarcity in the pool.
    scale = (demands.mean(axis=1) / capacity) / capacity**2
    pending = np.ones(len(pieces), bool)
    sequence = 0
    while pending.any():
        remaining = limits
        while remaining.tokens and remaining.segments and pending.any():
            candidates = (
                pending
                & (demands[0] <= remaining.tokens)
                & (demands[2] <= remaining.loss_tokens)
            )
            if not candidates.any():
                if (
                    max_padding is None
                    or remaining.tokens <= max_padding
                    or not remaining.loss_tokens
                ):
                    break
                candidates = pending
            best = np.argmax(((scale * remaining) @ demands) * candidates)
            placed, pieces[best] = pieces[best].cut_to(remaining)
            demands[:, best], pending[best] = (
                pieces[best].demand,
                pieces[best].length > 0,
            )
            yield sequence, limits.tokens - remaining.tokens, placed
            remaining = SequenceLimits(
                *(available - used for available, used in zip(remaining, placed.demand))
            )
        sequence += 1


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to full length and ``segments`` for attention and loss masks."""
    segment = struct("offset", "length", "loss_tokens", "doc_id").alias("segment")
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct(segment, "ids"))).alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded = rpad(ids, 4 * limits.tokens, lit(pad_id.to_bytes(4, "little")))
    return grouped.select(
        "sequence_id", padded.alias("ids"), col("parts.segment").alias("segments")
    )


def _split_to_fit(
    lengths: list[int], prompt_lengths: list[int], limits: SequenceLimits
) -> Iterator[Piece]:
    for example, (length, prompt_length) in enumerate(zip(lengths, prompt_lengths)):
        remainder = Piece(example, 0, length, prompt_length)
        while remainder.length:
            piece, remainder = remainder.cut_to(limits)
            yield piece
