"""Tests that batched splitting, hashing and tokenization match processing each text individually."""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_sentence
from tillroll.llm.corpus import WORD_PATTERN
from tillroll.llm.tasks import slice_text_batches
from tillroll.llm.tokenizing import CachingEncoder, Vocabulary
from tillroll.llm.words import PUNCTUATION_ISOLATED, PUNCTUATION_REMOVED, Words

SAMPLE_CHARS = " \n\t\r\x0b\x00\x1c\x85\xa0\u2003\u3000'.,!?<>|1aAsté中🙂"
FRAGMENTS = [*SAMPLE_CHARS, "'ll", "  ", "longerthaneight", "<|endoftext|>"]
texts_strategy = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)
property_test_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


def split_by_offsets(values: np.ndarray | list, offsets: np.ndarray) -> list[list]:
    return [list(values[start:end]) for start, end in zip(offsets, offsets[1:])]


@property_test_settings
@given(texts_strategy)
def test_splits_words_on_ascii_whitespace(texts):
    words = Words(pa.array(["before", *texts], pa.string())[1:])
    decoded_words = [word.decode() for word in words.spellings().to_pylist()]
    assert split_by_offsets(decoded_words, words.bounds) == [
        re.findall(WORD_PATTERN, text or "") for text in texts
    ]


@property_test_settings
@given(texts_strategy, st.integers(1, 3))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, width):
    words = Words(pa.array(texts, pa.string()))
    starts = words.windows(width)
    word_bytes = words.spellings().to_pylist()
    ngrams = [tuple(word_bytes[start : start + width]) for start in starts]
    hashes = words.run_hashes(starts, width)
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_punctuation_can_be_removed_or_isolated():
    text = pa.array(["well-known!! é."])
    assert Words(text, PUNCTUATION_REMOVED).spellings().cast(
        pa.string()
    ).to_pylist() == ["well", "known", "é"]
    assert Words(text, PUNCTUATION_ISOLATED).counts.tolist() == [6]


@property_test_settings
@given(texts=texts_strategy)
def test_cached_token_ids_match_tokenizer_output(vocabulary, plain_ids, texts):
    assert split_by_offsets(
        *vocabulary.encode(pa.array(texts, pa.string()), end_id=7)
    ) == [[*plain_ids(t), 7] for t in texts]


def test_encoder_is_correct_after_cache_eviction(vocabulary, plain_ids):
    encoder = CachingEncoder(
        Tokenizer.from_str(vocabulary.definition), memory_bytes=2000
    )
    for seed in (1, 2, 1):
        texts = [generate_sentence(seed, 400), *EDGE_CASE_TEXTS]
        assert split_by_offsets(*encoder(pa.array(texts))) == list(
            map(plain_ids, texts)
        )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    definition = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
    expected = (
        Tokenizer.from_str(definition)
        .encode("Two  Words.", add_special_tokens=False)
        .ids
    )
    assert split_by_offsets(
        *Vocabulary(definition).encode(pa.array(["Two  Words.", None]))
    ) == [expected, []]


def test_batches_are_sliced_by_size_without_splitting_texts():
    batch = pa.record_batch({"text": ["a" * 744, None, "b" * 5000, "c", "d"]})
    assert [
        batch_slice.num_rows
        for batch_slice in slice_text_batches([batch, batch[:0]], size=1000)
    ] == [1, 2, 2]
