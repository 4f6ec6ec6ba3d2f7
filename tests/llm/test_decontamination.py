"""Test the containment search against a brute-force comparison of every benchmark item with every document."""

from __future__ import annotations

import re
import string
from functools import cache

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    assign_doc_ids,
    generate_words,
    generate_sentence,
    with_conflicting_columns,
)
from tillroll.llm.decontamination import (
    MAX_BANDS,
    drop_contaminated,
    find_leaks,
    tune_partition,
)

SIZES = (4, 5, 6, 9, 14, 30, 70, 400)


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id bigint, text string")


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        f"[^{re.escape(string.whitespace + string.punctuation)}]+", (text or "").lower()
    )


@cache
def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = tokenize(text)
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


@pytest.mark.parametrize(
    ("threshold", "options"), [(0.8, {}), (0.5, {"block_bytes": 30_000})]
)
def test_find_leaks_matches_brute_force(spark, threshold, options):
    items = list(
        enumerate(
            [
                *(generate_sentence(size, size) for size in SIZES),
                generate_sentence(30, 30),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_sentence(seed, 200) for seed in range(500, 520)),
    ]
    for size in SIZES:
        item, filler = generate_words(size, size), generate_words(1000 + size, 300)
        texts += [
            " ".join(generate_words(2000 + size, 20_000) + item),
            ", ".join(item).upper(),
            " ".join(item[: size // 2] + filler + item[size // 2 :]),
            " ".join(filler + replace_random_words(item, size, 1) + filler),
            " ".join(item[: size * 2 // 3]),
        ]
    rows = assign_doc_ids(texts)
    searchable_items = [
        (item_id, item, min(len(tokenize(item)), 5))
        for item_id, item in items
        if tokenize(item)
    ]
    expected = [
        (
            doc_id,
            item_id,
            len(item_shingles & doc_shingles),
            len(item_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, text in rows
        for item_id, item, width in searchable_items
        for item_shingles, doc_shingles in [
            (shingles(item, width), shingles(text, width))
        ]
        if len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        threshold,
        **options,
    )
    assert sorted(map(tuple, leaks_df.collect())) == sorted(expected)


def test_item_shorter_than_shingle_requires_full_phrase_match(spark):
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, "Zorblat"),
            (2, "blue moon"),
            (3, "name three rivers"),
            (4, "who won it first?"),
        ],
    )
    texts = [
        "Quiz: WHO won it, first? Name three rivers.",
        "zorblat",
        "a blue moon",
        "who won it",
        "moon blue",
        None,
    ]
    docs = create_documents_df(spark, enumerate(texts))
    expected = [
        (doc_id, item_id, 1, 1, 1.0)
        for doc_id, item_id in [(0, 3), (0, 4), (1, 1), (2, 2)]
    ]
    assert sorted(map(tuple, find_leaks(docs, benchmark_df).collect())) == expected
    assert sorted(
        row.doc_id for row in drop_contaminated(docs, benchmark_df).collect()
    ) == [3, 4, 5]


def test_tune_partition_uses_longer_segments_for_larger_items():
    tuned_params = [tune_partition(min_size, 0.8) for min_size in (1, 8, 64)]
    assert [segment_length for segment_length, _ in tuned_params] == [4, 32, 256]
    assert all(bands <= MAX_BANDS for _, bands in tuned_params)
    with pytest.raises(ValueError):
        tune_partition(1, 0.05)


def test_drops_only_contaminated_rows(spark):
    item = generate_sentence(1, 20)
    rows = [
        (1, generate_sentence(2, 50)),
        (1, generate_sentence(2, 50)),
        (2, None),
        (3, f"Quiz: {item}"),
        (3, item),
        (None, item),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    benchmark_df = with_conflicting_columns(
        create_benchmark_df(spark, [(None, item), (None, item), (2, None)])
    )
    assert drop_contaminated(docs, benchmark_df).orderBy(
        "doc_id"
    ).collect() == docs.head(3)
    leaks_df = find_leaks(docs, benchmark_df).orderBy("doc_id")
    assert [row[:2] for row in leaks_df.collect()] == [
        (None, None),
        (3, None),
        (3, None),
    ]


def test_empty_input_returns_no_leaks(spark):
    rows = [(1, generate_sentence(1, 20))]
    assert (
        find_leaks(
            create_documents_df(spark, []), create_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, rows), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
