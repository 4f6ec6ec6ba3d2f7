"""Test the indexed licence scan against brute-force matching of every template at every word offset."""

from __future__ import annotations

import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    replace_random_words,
    assign_doc_ids,
    generate_words,
    generate_sentence,
    with_conflicting_columns,
)
from tillroll.llm.licence_notices import Template
from tillroll.llm.licences import (
    LICENCE_WORD_PATTERN,
    TEMPLATES,
    build_index,
    compute_licence_word_idf,
    scan_licences,
)


def split(text: str | None) -> list[str]:
    return re.findall(LICENCE_WORD_PATTERN, (text or "").encode().lower().decode())


def brute_force_matches(text: str | None) -> list[tuple]:
    words, matches = split(text), []
    for template_id, template in enumerate(TEMPLATES):
        template_words = split(template.text)
        phrases = [split(phrase) for phrase in template.key_phrases or [template.text]]
        offsets = [
            next(
                offset
                for offset in range(len(template_words))
                if template_words[offset:][: len(phrase)] == phrase
            )
            for phrase in phrases
        ]
        for start in range(len(words)):
            if all(
                words[start + offset : start + offset + len(phrase)] == phrase
                for offset, phrase in zip(offsets, phrases)
            ):
                score = sum(
                    map(
                        str.__eq__,
                        words[start : start + len(template_words)],
                        template_words,
                    )
                ) / len(template_words)
                matches += [(template_id, template.label, start, score)] * (
                    score >= 0.8
                )
    return sorted(matches, key=lambda match: (match[2], match[0]))


def test_scan_matches_brute_force_regardless_of_idf(spark):
    notices = [
        " ".join(
            generate_words(seed, seed)
            + replace_random_words(
                split(template.text), seed, min(seed, 2 * len(template.key_phrases) + 1)
            )
        )
        for template in TEMPLATES
        for seed in range(6)
    ]
    truncated_notices = [
        " ".join(split(template.text)[part])
        for template in TEMPLATES
        for part in (slice(1, None), slice(-1))
    ]
    rows = assign_doc_ids(
        [
            *notices,
            *truncated_notices,
            *EDGE_CASE_TEXTS,
            "cc by CC-BY cc\nby by",
            generate_sentence(1, 20_000) + " MIT license",
        ]
    )
    docs = create_documents_df(spark, rows)
    expected = {
        doc_id: (len(split(text)), brute_force_matches(text)) for doc_id, text in rows
    }
    negated_idf = {word: -idf for word, idf in compute_licence_word_idf(docs).items()}
    assert collect_by_doc_id(scan_licences(docs), "n_words", "matches") == expected
    assert (
        collect_by_doc_id(scan_licences(docs, idf=negated_idf), "n_words", "matches")
        == expected
    )


def test_fuzzy_match_requires_exact_key_phrases(spark):
    texts = [
        "Licensed under the Apache Licence, Version 2.0.",
        "Licensed under the Apache License, Version 1.0.",
    ]
    labels = collect_by_doc_id(
        scan_licences(create_documents_df(spark, enumerate(texts))), "matches.label"
    )
    assert labels == {0: ["apache-2.0"], 1: ["apache"]}


def test_indexes_template_by_highest_idf_words(spark):
    templates = [Template("made-up", "the zebra of the okapi")]
    idf = compute_licence_word_idf(
        create_documents_df(spark, enumerate(["the end of it", "The THE", None])),
        templates,
    )
    assert idf["zebra"] > idf["of"] > idf["the"]
    assert build_index(templates, 0.8, idf) == {"zebra": [(0, 1)], "okapi": [(0, 4)]}


@pytest.mark.parametrize(
    "template", [Template("short", "zebra"), Template("stray", "zebra okapi", ("gnu",))]
)
def test_rejects_invalid_template(template):
    with pytest.raises(ValueError):
        build_index([template], 0.8, {"zebra": 1, "okapi": 1})


def test_scans_each_row_independently(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [(1, "MIT License"), (1, "MIT License"), (None, "CC BY"), (2, None)]
        )
    )
    actual = scan_licences(docs).select("doc_id", "matches.label").collect()
    assert actual == [(1, ["mit"]), (1, ["mit"]), (None, ["cc-by"]), (2, [])]
    assert scan_licences(create_documents_df(spark, [])).collect() == []
