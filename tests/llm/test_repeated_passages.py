"""Tests for block-anchored passage deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    assign_doc_ids,
    generate_words,
    generate_sentence,
    with_conflicting_columns,
)
from tests.test_plan_shapes import get_final_plan
from tillroll.llm.corpus import WORD_PATTERN, read_table
from tillroll.llm.occurrences import salt_repeated_keys
from tillroll.llm.repeated_passages import remove_repeated_spans, deduplicate_passages


def deduplicate_in_python(rows, width: int) -> dict[int, tuple[int, int, list[str]]]:
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = re.findall(WORD_PATTERN, text or ""), set()
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        results[doc_id] = (
            len(words),
            len(removed),
            [word for index, word in enumerate(words) if index not in removed],
        )
    return results


def deduplicate_in_spark(
    spark, rows, **options
) -> dict[int, tuple[int, int, list[str]]]:
    results = collect_by_doc_id(
        remove_repeated_spans(create_documents_df(spark, rows), **options),
        "n_words",
        "n_removed",
        "text",
    )
    return {
        doc_id: (*counts, re.findall(WORD_PATTERN, text or ""))
        for doc_id, (*counts, text) in results.items()
    }


def test_detects_duplicate_passages_at_every_alignment_and_length(spark):
    padded_passages = [
        generate_words(1000 + 31 * length + offset, offset)
        + generate_words(length, length)
        + generate_words(5000 + 31 * length + offset, offset % 3)
        for length in (19, 20, 21, 55)
        for offset in range(12)
    ]
    pairs = [
        generate_words(9000 + offset + seed_delta, offset)
        + generate_words(100 + offset, 20)
        for offset in range(10)
        for seed_delta in (0, 50)
    ]
    long_texts = [
        generate_sentence(7, 40_000),
        f"{generate_sentence(8, 300)} {generate_sentence(7, 30_000)}",
        f"{generate_sentence(9, 25)}\n" * 2,
    ]
    rows = assign_doc_ids(
        [
            *map(" ".join, padded_passages + pairs),
            *long_texts,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ]
    )
    assert deduplicate_in_spark(spark, rows) == deduplicate_in_python(rows, 20)


@pytest.mark.parametrize(
    ("width", "options"), [(7, {}), (8, {"shard_bytes": 2000, "fan_out": 4})]
)
def test_extending_frequent_blocks_in_varied_contexts_matches_reference(
    spark, width, options
):
    rng = random.Random(width)
    rows = assign_doc_ids(
        " ".join(rng.choices("abc", k=rng.randint(0, 40))) for _ in range(200)
    )
    assert deduplicate_in_spark(
        spark, rows, window_words=width, **options
    ) == deduplicate_in_python(rows, width)


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c d e f"),
        (2, " x\ty a b c d\n\nz  w d e f \n"),
        (3, "a b c d e f"),
        (4, None),
    ]
    assert collect_by_doc_id(
        remove_repeated_spans(create_documents_df(spark, rows), window_words=3),
        "text",
        "spans",
    ) == {
        1: ("a b c d e f", []),
        2: (" x\ty z  w", [(2, 6), (8, 11)]),
        3: ("", [(0, 6)]),
        4: (None, []),
    }


def test_salting_sends_hot_key_to_its_shard_once_per_slice():
    entries = {
        "key": np.array([8, 8, 6, 8], np.uint64),
        "doc_id": np.array([5, 3, 4, 9]),
    }
    salted = salt_repeated_keys(entries, entries["doc_id"])
    assert salted["doc_id"][salted["key"] == 8].tolist() == [3]
    assert salted["doc_id"][salted["key"] == salted["key"][0]].tolist() == [5, 3, 9]


def test_preserves_extra_columns_and_drops_fully_duplicated_documents(spark):
    text = generate_sentence(1, 30)
    rows = [
        (1, text),
        (2, None),
        (3, " "),
        (4, f"new {text}"),
        (1, text),
        (5, text),
        (None, text),
    ]
    deduplicated_df = deduplicate_passages(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).orderBy("doc_id")
    assert (
        deduplicated_df.collect()
        == with_conflicting_columns(
            create_documents_df(spark, [*rows[:3], (4, "new")])
        ).collect()
    )


def test_returns_no_rows_for_empty_input(spark):
    assert deduplicate_passages(create_documents_df(spark, [])).collect() == []


def test_match_extension_and_span_removal_reuse_one_text_shuffle(spark, small_shop):
    plan = get_final_plan(
        deduplicate_passages(read_table(spark, small_shop, "documents"))
    )
    assert (
        len(re.findall(r"FileScan parquet .*text#", plan))
        == plan.count("ReusedExchange")
        == 1
    )
