"""Test that sequence packing places every token exactly once and respects all three sequence limits."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    generate_sentence,
    with_conflicting_columns,
)
from tillroll.llm.packing import (
    SequenceLimits,
    fill_sequences,
    pack_examples,
    build_padded_sequences,
)


def examples_by_sequence(
    lengths, prompt_lengths, limits, max_padding=None
) -> list[list[int]]:
    sequences = defaultdict(list)
    for sequence, _, piece in fill_sequences(
        np.array(lengths), np.array(prompt_lengths), limits, max_padding
    ):
        sequences[sequence].append(piece.example)
    return list(sequences.values())


def reassemble_token_ids(pieces) -> dict[int, list[int]]:
    token_ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(token_ids[piece.doc_id])
            and len(piece.ids) == 4 * piece.length
        )
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert all(piece.doc_tokens == len(token_ids[piece.doc_id]) for piece in pieces)
    return token_ids


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(1, 40)), min_size=1),
    st.builds(
        SequenceLimits, st.integers(1, 32), st.integers(1, 5), st.integers(1, 32)
    ),
    st.none() | st.integers(0, 4),
)
def test_every_token_is_placed_once_within_all_limits(examples, limits, max_padding):
    prompt_lengths, answer_lengths = np.array(examples).T
    usage = defaultdict(lambda: np.zeros(3, int))
    placed_tokens = []
    for sequence, offset, piece in fill_sequences(
        prompt_lengths + answer_lengths, prompt_lengths, limits, max_padding
    ):
        assert offset == usage[sequence][0] and piece.length > 0
        usage[sequence] += piece.demand
        placed_tokens += [
            (piece.example, piece.start + index, index >= piece.prompt)
            for index in range(piece.length)
        ]
    assert all((demand <= limits).all() for demand in usage.values())
    assert sorted(placed_tokens) == [
        (example, index, index >= prompt_length)
        for example, (prompt_length, answer_length) in enumerate(examples)
        for index in range(prompt_length + answer_length)
    ]


def test_balances_loss_tokens_across_sequences():
    # Packing by length alone would pair the two examples with few loss tokens and force the others into one
    # sequence each.
    assert examples_by_sequence(
        [50] * 4, [45, 45, 5, 5], SequenceLimits(100, 8, 50)
    ) == [[2, 0], [3, 1]]


def test_examples_that_fit_are_split_only_to_meet_max_padding():
    assert examples_by_sequence([60] * 5, [0] * 5, SequenceLimits(100, 8, 100)) == [
        [0],
        [1],
        [2],
        [3],
        [4],
    ]
    assert (
        len(
            examples_by_sequence(
                [60] * 5, [0] * 5, SequenceLimits(100, 8, 100), max_padding=0
            )
        )
        == 3
    )


def test_pieces_reassemble_into_documents_regardless_of_partitioning(
    spark, vocabulary, plain_ids
):
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_sentence(0, 20_000),
            *(generate_sentence(seed % 90, 5 + seed % 90) for seed in range(200)),
        ]
    )
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, rows[-1], (None, "no id")])
    )
    options = {
        "end_id": 1,
        "limits": SequenceLimits(256, 32, 256),
        "max_padding": 2,
        "pool_bytes": 100_000,
    }
    pieces = pack_examples(docs, vocabulary, **options).collect()
    assert reassemble_token_ids(pieces) == {
        doc_id: [*plain_ids(text), 1] for doc_id, text in rows
    }
    assert sum(piece.length for piece in pieces) > 0.99 * 256 * len(
        {piece.sequence_id for piece in pieces}
    )
    assert sorted(
        pack_examples(docs.repartition(5), vocabulary, **options).collect()
    ) == sorted(pieces)


def test_excludes_prompts_from_loss_and_pads_sequences(spark, vocabulary, plain_ids):
    # Synthetic conversation turns.
    rows = [
        (1, "Name a colour.", " Blue."),
        (2, None, "Hello there"),
        (3, "Say nothing.", None),
    ]
    limits = SequenceLimits(32, 4, 16)
    turns_df = spark.createDataFrame(rows, "doc_id int, question string, text string")
    pieces_df = pack_examples(turns_df, vocabulary, 1, limits, prompt="question")
    expected_ids = {
        doc_id: [*plain_ids(question), *plain_ids(text), 1]
        for doc_id, question, text in rows
    }
    assert reassemble_token_ids(pieces_df.collect()) == expected_ids
    (sequence,) = build_padded_sequences(pieces_df, pad_id=9, limits=limits).collect()
    loss_token_counts = {
        segment.doc_id: segment.loss_tokens for segment in sequence.segments
    }
    assert loss_token_counts == {
        doc_id: len(plain_ids(text)) + 1 for doc_id, _, text in rows
    }
    packed_ids = [
        token for segment in sequence.segments for token in expected_ids[segment.doc_id]
    ]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == packed_ids + [9] * (
        32 - len(packed_ids)
    )


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_examples(create_documents_df(spark, []), vocabulary, 1).collect() == []


def test_rejects_zero_limit(spark, vocabulary):
    with pytest.raises(ValueError):
        pack_examples(
            create_documents_df(spark, []), vocabulary, 1, SequenceLimits(loss_tokens=0)
        )
