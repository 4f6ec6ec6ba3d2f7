"""Simple-8b encoding (Anh and Moffat, 2010) of token ids, with escapes and per-block offsets.

The top four bits of each 64-bit word are a selector for the count and bit width of the values in the other sixty.
One large id would widen every value in its word, so it is replaced by the escape value 0 and packed in a second
stream. Words never span block boundaries, so encoding is vectorised across blocks and decoding can start at any
block.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS

BLOCK_IDS = 512
FIRST_ESCAPED_ID = (1 << 15) - 1

_DENSEST_SELECTOR_BY_COUNT = np.searchsorted(-COUNTS, -np.arange(COUNTS[0] + 1))


class EncodedStreams(NamedTuple):
    """The main and escape word streams, each with its block start offsets and a final end offset."""

    words: np.ndarray
    block_offsets: np.ndarray
    escape_words: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray) -> EncodedStreams:
    """Encode unsigned 32-bit ids."""
    block_offsets = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    escape_indices = np.flatnonzero(ids >= FIRST_ESCAPED_ID)
    values = ids + np.uint32(1)
    values[escape_indices] = 0
    return EncodedStreams(
        *pack(values, block_offsets),
        *pack(
            ids[escape_indices] - FIRST_ESCAPED_ID,
            np.searchsorted(escape_indices, block_offsets),
        ),
    )


def decode(encoded: EncodedStreams, start: int, end: int) -> np.ndarray:
    """Decode the ids at positions ``[start, end)``, unpacking only the blocks that contain them."""
    start_block = start // BLOCK_IDS
    end_block = -(-end // BLOCK_IDS)
    values = unpack(
        encoded.words[
            encoded.block_offsets[start_block] : encoded.block_offsets[end_block]
        ]
    )
    escapes = unpack(
        encoded.escape_words[
            encoded.escape_offsets[start_block] : encoded.escape_offsets[end_block]
        ]
    )
    ids = values - np.uint32(1)
    ids[values == 0] = escapes + FIRST_ESCAPED_ID
    return ids[start - start_block * BLOCK_IDS : end - start_block * BLOCK_IDS]


def pack(
    values: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack each block's values into 64-bit words. Return the words and their block offsets."""
    word_starts, selectors = _choose_words(_densest_selectors(values), block_offsets)
    words = selectors.astype(np.uint64) << 60
    for selector in np.unique(selectors[WIDTHS[selectors] > 0]):
        word_indices = np.flatnonzero(selectors == selector)
        starts = word_starts[word_indices]
        payload = words[word_indices]
        for slot in range(COUNTS[selector]):
            payload |= values[starts + slot].astype(np.uint64) << int(
                slot * WIDTHS[selector]
            )
        words[word_indices] = payload
    return words, np.searchsorted(word_starts, block_offsets)


def unpack(words: np.ndarray) -> np.ndarray:
    """Unpack words into values, vectorised over the words that share a selector."""
    selectors = (words >> 60).astype(np.uint8)
    offsets = lengths_to_offsets(COUNTS[selectors])
    values = np.zeros(offsets[-1], np.uint32)
    for selector in np.unique(selectors[WIDTHS[selectors] > 0]):
        word_indices = np.flatnonzero(selectors == selector)
        width = int(WIDTHS[selector])
        starts = offsets[word_indices]
        payload = words[word_indices]
        for slot in range(COUNTS[selector]):
            values[starts + slot] = (payload >> slot * width) & ((1 << width) - 1)
    return values


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the densest selector for a word starting at each value. If a selector fits, so do all sparser ones."""
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    window_max = values
    for prev_count, count in pairwise(COUNTS[::-1]):
        window_max = np.maximum(
            window_max[: prev_count - count], window_max[count - prev_count :]
        )
        fits = window_max < 1 << int(60 // count)
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _choose_words(
    densest: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each word's first value, and each word's selector."""
    selector_by_pos = np.full(len(densest), -1, np.int8)
    pos, end = block_offsets[:-1], block_offsets[1:]
    while (active := pos < end).any():
        pos, end = pos[active], end[active]
        selector_by_pos[pos] = selectors = np.maximum(
            densest[pos], _DENSEST_SELECTOR_BY_COUNT[np.minimum(end - pos, COUNTS[0])]
        )
        pos = pos + COUNTS[selectors]
    word_starts = np.flatnonzero(selector_by_pos >= 0)
    return word_starts, selector_by_pos[word_starts]
