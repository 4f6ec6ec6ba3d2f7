"""Test the quality metrics against a pure Python reference, and each rule against a text that violates it."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    assign_doc_ids,
    generate_words,
    generate_sentence,
    with_conflicting_columns,
)
from tillroll.llm.corpus import WORD_PATTERN
from tillroll.llm.quality_rules import (
    RULES,
    QualityRule,
    evaluate_quality,
    filter_by_quality,
)

CLEAN_WORDS = generate_words(1, 120)
CLEAN_LINES = [" ".join(CLEAN_WORDS[start : start + 6]) for start in range(0, 120, 6)]

# Synthetic texts that each violate exactly one rule.
FAILING_TEXTS = {
    "n_words": " ".join(CLEAN_WORDS[:19]),
    "mean_word_length": " ".join(
        word if len(word) < 4 else word * 3 for word in CLEAN_WORDS
    ),
    "symbol_ratio": " ".join(word + "#" * (len(word) > 7) for word in CLEAN_WORDS),
    "non_letter_ratio": " ".join(
        word if len(word) < 4 else str(index**3)
        for index, word in enumerate(CLEAN_WORDS, 50)
    ),
    "capital_ratio": " ".join(
        word if len(word) < 4 else word.upper() for word in CLEAN_WORDS
    ),
    "stop_word_ratio": " ".join(word for word in CLEAN_WORDS if len(word) > 3),
    "stutter_ratio": " ".join(f"{word} {word}" for word in CLEAN_WORDS),
    "dup_line_ratio": "\n".join([" ".join(CLEAN_WORDS), *["read more"] * 4]),
    "bullet_line_ratio": "\n".join(f"• {line}" for line in CLEAN_LINES),
    "ellipsis_line_ratio": "\n".join(f"{line}... \r" for line in CLEAN_LINES),
    "repeat_word_ratio": " ".join(CLEAN_WORDS + CLEAN_WORDS[:30]),
}


def compute_reference_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    noisy_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\n"], [8, 8, 2, 1], k=size))
        for size in range(5, 90)
    ]
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *FAILING_TEXTS.values(),
            *noisy_texts,
            generate_sentence(2, 40_000) + " " + generate_sentence(2, 9),
        ]
    )
    evaluated_df = evaluate_quality(create_documents_df(spark, rows))
    counts = collect_by_doc_id(
        evaluated_df,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert counts == {doc_id: compute_reference_counts(text) for doc_id, text in rows}


def test_each_rule_flags_only_its_own_violation(spark):
    results = collect_by_doc_id(
        evaluate_quality(
            create_documents_df(
                spark, enumerate(["\n".join(CLEAN_LINES), *FAILING_TEXTS.values()])
            )
        ),
        "failed",
        "kept",
    )
    assert [results[doc_id] for doc_id in sorted(results)] == [
        ([], True),
        *(([rule.measure], False) for rule in RULES),
    ]


def test_thresholds_are_inclusive_and_apply_from_min_word_count(spark):
    docs = create_documents_df(spark, enumerate(["a b c #", "a b # #", "# #", None]))
    rules = [QualityRule("symbol_ratio", high=0.25, from_words=3)]
    assert collect_by_doc_id(evaluate_quality(docs, rules), "kept") == {
        0: True,
        1: False,
        2: True,
        3: True,
    }
    assert all(collect_by_doc_id(evaluate_quality(docs, []), "kept").values())


def test_filter_returns_passing_rows_unchanged(spark):
    passing_rows = [
        (1, " ".join(CLEAN_WORDS)),
        (1, " ".join(CLEAN_WORDS)),
        (None, generate_sentence(3, 50_000)),
    ]
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                *passing_rows,
                *assign_doc_ids([*EDGE_CASE_TEXTS, *FAILING_TEXTS.values()]),
            ],
        )
    )
    assert filter_by_quality(docs).collect() == docs.head(3)
    assert evaluate_quality(docs).count() == docs.count()


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(create_documents_df(spark, [])).collect()
        == filter_by_quality(create_documents_df(spark, [])).collect()
        == []
    )
