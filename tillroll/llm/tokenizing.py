"""Tokenize text with a ``tokenizers`` file, caching the token ids of frequent words."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.llm.arrays import to_binary_array, lengths_to_offsets, flatten_utf8
from tillroll.sources import files

Ids = tuple[np.ndarray, np.ndarray]
"""The concatenated uint32 token ids of a batch of texts, and the offsets that delimit each text."""

DEFAULT_FILE = "byte_bpe_50k.json"
CACHE_BYTES = 40 << 20
PIECES_PER_CALL = 64

# A byte-level tokenizer never merges across two kinds of boundary: before the last whitespace of a run, and between
# an ASCII letter and sentence punctuation. _VISIBLE excludes every byte that can start a UTF-8 whitespace character.
_GAP, _VISIBLE, _LETTER, _MARK = (
    bytes(byte in byte_class for byte in range(256))
    for byte_class in (
        b" \n",
        set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3},
        string.ascii_letters.encode(),
        b".,;:!?",
    )
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialised with each task so that executors do not need the file."""

    definition: str

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Vocabulary:
        """Load ``path``, defaulting to the byte-level BPE file in ``$TOKENIZER_DIR``."""
        return cls(
            files.read_text(
                spark, path or files.child(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
            )
        )

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ids:
        """Encode texts without truncation, treating nulls as empty. No special token other than ``end_id`` is added."""
        ids, offsets = _get_encoder(self.definition)(texts)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class CachingEncoder:
    """Wraps a byte-level tokenizer, caching token ids per text piece and tokenizing only cache misses."""

    def __init__(self, tokenizer: Tokenizer, memory_bytes: int = CACHE_BYTES):
        self._tokenizer = tokenizer
        self._memory_bytes = memory_bytes
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.float32)

    def __call__(self, texts: pa.Array) -> Ids:
        data, text_offsets = flatten_utf8(texts)
        split_mask = _safe_split_mask(data)
        split_mask[text_offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        pieces = to_binary_array(
            np.frombuffer(data, np.uint8), split_offsets
        ).dictionary_encode()
        cache_indices = self._slots(pieces.dictionary.cast(pa.binary()))
        ids = self._ids.take(cache_indices).take(pieces.indices)
        self._forget_rare()
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(split_offsets, text_offsets)
        ].astype(np.int64)

    def _slots(self, unique_pieces: pa.Array) -> np.ndarray:
        """Return each piece's cache index, encoding and caching any misses."""
        input_indices = (
            pc.index_in(self._pieces, unique_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._learn(unique_pieces.take(misses))
        return cache_indices

    def _learn(self, pieces: pa.Array) -> None:
        """Encode and cache pieces, concatenating them at safe split points and separating their ids by byte length."""
        data, offsets = flatten_utf8(pieces)
        must_split = ~_safe_split_mask(data)[offsets]
        must_split[::PIECES_PER_CALL] = True
        chunks = to_binary_array(
            np.frombuffer(data, np.uint8), offsets[must_split]
        ).cast(pa.large_string())
        ids, _ = _encode_uncached(self._tokenizer, chunks)
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        self._ids = pa.concat_arrays(
            [self._ids, pa.ListArray.from_arrays(id_offsets, ids)]
        )
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._uses = np.concatenate([self._uses, np.ones(len(pieces), np.float32)])

    def _forget_rare(self) -> None:
        while (
            len(self._uses)
            and self._pieces.nbytes + self._ids.nbytes > self._memory_bytes
        ):
            keep_indices = np.sort(
                np.argsort(-self._uses, kind="stable")[: len(self._uses) * 3 // 4]
            )
            self._pieces, self._ids, self._uses = (
                self._pieces.take(keep_indices),
                self._ids.take(keep_indices),
                self._uses[keep_indices] * 0.9,
            )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Callable[[pa.Array], Ids]:
    """Return one shared encoder per Python worker, so that its cache is reused across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        CachingEncoder(tokenizer)
        if _is_plain_byte_level(tokenizer)
        else partial(_encode_uncached, tokenizer)
    )


def _encode_uncached(tokenizer: Tokenizer, texts: pa.Array) -> Ids:
    ids = [
        np.array(
            tokenizer.encode_batch_fast([text or ""], add_special_tokens=False)[0].ids,
            np.uint32,
        )
        for text in texts.to_numpy(zero_copy_only=False)
    ]
    return np.concatenate([np.zeros(0, np.uint32), *ids]), lengths_to_offsets(
        np.array(list(map(len, ids)), np.int64)
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether ``_safe_split_mask`` is valid for the tokenizer and each token character maps to one byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(tokenizer.model, "continuing_subword_prefix", None)
        and not getattr(tokenizer.model, "end_of_word_suffix", None)
        and all(
            tokenizer.token_to_id(char) is not None for char in ByteLevel.alphabet()
        )
        and all(
            set(token.content) <= set(string.ascii_letters + string.digits + "<>[]|/_")
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _safe_split_mask(data: bytes) -> np.ndarray:
    """Return a mask over byte offsets 0 to ``len(data)`` inclusive, marking boundaries that no token can span."""

    def match_bytes(lookup_table: bytes) -> np.ndarray:
        return np.frombuffer(data.translate(lookup_table), bool)

    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = match_bytes(_GAP)[:-1] & match_bytes(_VISIBLE)[1:]
    mask[1:-1] |= match_bytes(_LETTER)[:-1] & match_bytes(_MARK)[1:]
    return mask
