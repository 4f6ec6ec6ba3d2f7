"""Word shingle sets: HyperMinHash sketches, and clustering by exact Jaccard similarity within a bounded tile."""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm import hyperminhash
from tillroll.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from tillroll.llm.words import Words


class Shingles:
    """The ``width``-word shingles of a batch of ASCII-lowercased texts. A shorter, non-blank text is one shingle."""

    def __init__(self, texts: pa.Array, width: int):
        self._texts, self._width = len(texts), width
        self._words = words = Words(pc.ascii_lower(texts))
        counts = np.maximum(words.window_counts(width), words.counts > 0)
        self._owners = parent_indices(counts)
        self._firsts = concat_ranges(words.bounds[:-1], counts)
        self._widths = np.minimum(words.counts, width)[self._owners]
        self._hashes = words.run_hashes(self._firsts, self._widths)

    def registers(self) -> np.ndarray:
        return hyperminhash.build_sketches(self._hashes, self._owners, self._texts)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, shingle hash) pairs as two parallel arrays."""
        keys = self._hashes + splitmix64(np.arange(self._texts))[self._owners]
        order = np.argsort(keys)
        distinct_indices = order[run_start_mask(keys[order])]
        return self._owners[distinct_indices], self._hashes[distinct_indices]

    def set_sizes(self) -> np.ndarray:
        return np.bincount(self.distinct()[0], minlength=self._texts)

    def digests(self) -> list[bytes]:
        """Return a cryptographic digest of each text's word sequence."""
        words_by_text = pa.LargeListArray.from_arrays(
            self._words.bounds, self._words.spellings()
        )
        joined = pc.binary_join(words_by_text, pa.scalar(b" ", pa.large_binary()))
        return [
            hashlib.blake2b(text, digest_size=16).digest()
            for text in joined.to_pylist()
        ]

    def exact_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shingle sets and their sizes, with shingles dictionary-encoded instead of hashed."""
        word_ids = np.append(_dictionary_encode(self._words.spellings()) + 1, 0)
        shingle_ids = np.zeros(len(self._firsts), np.int64)
        for position in range(self._width):
            word_id = word_ids[
                np.where(position < self._widths, self._firsts + position, -1)
            ]
            shingle_ids = _dictionary_encode(pa.array(shingle_ids << 32 | word_id))
        keys = np.sort(self._owners << 32 | shingle_ids)
        text_indices, shingle_ids = np.divmod(keys[run_start_mask(keys)], 1 << 32)
        return shingle_ids, np.bincount(text_indices, minlength=self._texts)


def link_similar(
    shingles: Shingles, groups: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge the ``groups`` of texts whose Jaccard similarity is at least ``threshold``, keeping the smallest label.

    A pair is compared only while its texts are in different groups. The exact set intersection is computed only for
    pairs that share an LSH band and have a high enough estimated similarity.
    """
    min_jaccard = Fraction(str(threshold))
    shingle_ids, sizes = shingles.exact_sets()
    offsets = lengths_to_offsets(sizes)
    registers = shingles.registers()
    bands = hyperminhash.band_keys(registers, threshold)
    probs = hyperminhash.register_probabilities(sizes)
    in_current_set = np.zeros(len(shingle_ids), bool)
    groups = groups.copy()
    for i in range(1, len(groups)):
        candidates = np.flatnonzero(groups[:i] != groups[i])
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        estimate = hyperminhash.estimate_jaccard(
            registers[i], probs[i], registers[candidates], probs[candidates]
        )
        order = np.argsort(-estimate[0])
        candidates = candidates[order][
            hyperminhash.may_reach_threshold(threshold, *estimate)[order]
        ]
        current_set = shingle_ids[offsets[i] : offsets[i + 1]]
        in_current_set[current_set] = True
        # Verify the top candidate on its own first: among near duplicates, its group usually contains all the others.
        for batch in (candidates[:1], candidates[1:]):
            if len(batch := batch[groups[batch] != groups[i]]):
                is_shared = in_current_set[
                    shingle_ids[concat_ranges(offsets[batch], sizes[batch])]
                ]
                overlap = np.add.reduceat(
                    is_shared, lengths_to_offsets(sizes[batch])[:-1], dtype=np.int64
                )
                is_similar = (
                    overlap * min_jaccard.denominator
                    >= (sizes[i] + sizes[batch] - overlap) * min_jaccard.numerator
                )
                merged = np.append(groups[batch[is_similar]], groups[i])
                groups[np.isin(groups, merged, kind="sort")] = merged.min()
        in_current_set[current_set] = False
    return groups


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
