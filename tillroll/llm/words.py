"""Vectorized tokenization and n-gram hashing for text batches, without allocating a Python object per token."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_utf8,
    splitmix64,
    parent_indices,
    concat_ranges,
)


def _build_byte_classes(separators: str, apart: str = "") -> bytes:
    """Build a byte-to-class lookup table. A token is a maximal run of one class; class 0 marks separators."""
    return bytes(
        0 if chr(code) in separators else 2 if chr(code) in apart else 1
        for code in range(256)
    )


WHITESPACE_SPLIT = _build_byte_classes(string.whitespace)
PUNCTUATION_REMOVED = _build_byte_classes(string.whitespace + string.punctuation)
PUNCTUATION_ISOLATED = _build_byte_classes(string.whitespace, apart=string.punctuation)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A flattened batch of tokens, where text ``i`` spans the token indices ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are the tokens' byte offsets in ``data``, where text ``i`` begins at ``text_starts[i]``
    and is followed by one space. A null text has no tokens.
    """

    def __init__(self, texts: pa.Array, byte_classes: bytes = WHITESPACE_SPLIT):
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        text_bytes, text_offsets = flatten_utf8(
            pc.binary_join_element_wise(texts.fill_null(""), empty, space)
        )
        self.data = b" " + text_bytes + b" " * 8
        self.text_starts = text_offsets + 1
        classes = np.frombuffer(self.data.translate(byte_classes), np.uint8)
        boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        start_indices = np.flatnonzero(classes[boundaries] != 0)
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return parent_indices(self.counts)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def heads(self) -> np.ndarray:
        """Each token's first eight bytes, as a little-endian integer."""
        return self._load(self.starts, self.lengths)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full token."""
        hashes = splitmix64(self.heads) + self.lengths.astype(np.uint64)
        long_tokens = np.flatnonzero(self.lengths > 8)
        tail_block_counts = (self.lengths[long_tokens] - 1) // 8
        indices = np.repeat(long_tokens, tail_block_counts)
        offsets = 8 * concat_ranges(1, tail_block_counts)
        tails = splitmix64(
            self._load(self.starts[indices] + offsets, self.lengths[indices] - offsets)
            + splitmix64(offsets)
        )
        hashes[long_tokens] += np.add.reduceat(
            tails, lengths_to_offsets(tail_block_counts)[:-1]
        )
        return splitmix64(hashes)

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of n-grams of ``width`` tokens in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of ``width`` tokens that does not cross a text boundary."""
        return concat_ranges(self.bounds[:-1], self.window_counts(width))

    def run_hashes(
        self, start_indices: np.ndarray, width: int | np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Compute a rolling polynomial hash of ``width`` tokens at each start index, in time independent of width."""
        base = int(splitmix64(np.array([seed]))[0]) & ~7 | 5
        powers, inverses = (
            np.cumprod(np.full(len(self.starts), factor, np.uint64))
            for factor in (base, pow(base, -1, 1 << 64))
        )
        prefix_sums = np.zeros(len(powers) + 1, np.uint64)
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return splitmix64(
            (prefix_sums[start_indices + width] - prefix_sums[start_indices])
            * inverses[start_indices]
        )

    def spellings(self) -> pa.Array:
        """Return the raw bytes of each token, for exact comparisons."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        tokens_and_separators = to_binary_array(
            np.frombuffer(self.data, np.uint8), offsets
        )
        return tokens_and_separators.take(np.arange(0, len(tokens_and_separators), 2))

    def _load(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
