"""End-to-end tests for the LLM corpus queries and pipeline."""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

import corpus_pipeline
from tests.comparing import assert_matches_sql, fetch_sql_rows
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
from tests.llm.test_packing import reassemble_token_ids
from tillroll.llm import duckdb_sql, queries
from tillroll.llm.corpus import read_table
from tillroll.llm.quality_rules import filter_by_quality

REFERENCE_SQL = {
    queries.benchmark_leaks: duckdb_sql.BENCHMARK_LEAKS_SQL,
    queries.quality_verdicts: duckdb_sql.QUALITY_VERDICTS_SQL,
    queries.near_duplicate_components: duckdb_sql.NEAR_DUPLICATE_COMPONENTS_SQL,
    queries.repeat_free_digests: duckdb_sql.REPEAT_FREE_DIGESTS_SQL,
}


@pytest.fixture(scope="module")
def texts(small_shop) -> dict[int, str]:
    return dict(
        fetch_sql_rows(small_shop, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )


@pytest.fixture(scope="module")
def patchwork(spark, tmp_path_factory) -> str:
    """Write edge-case texts and texts built from shared passages, so many fall just above or below each threshold."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("patchwork")
    passages = [
        generate_words(length, length)
        for length in (4, 5, 8, 9, 19, 20, 21, 45, 70, 120)
    ] + [["la", "di"] * 15]

    def generate_text(seed: int) -> str:
        words = [
            word
            for passage in rng.choices(passages, k=rng.randint(1, 3))
            for word in passage
        ]
        separators = rng.choices(
            [" ", "\n", " \t", "\r\n", "\u00a0"], [90, 4, 3, 2, 1], k=len(words)
        )
        text = "".join(
            map(
                str.__add__,
                replace_random_words(words, seed, rng.randint(0, 2)),
                separators,
            )
        )
        return text.upper() if seed % 9 == 0 else text

    rows = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *map(generate_text, range(400))]
    )
    with_conflicting_columns(create_documents_df(spark, rows)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    benchmark_items = [*enumerate([*map(" ".join, passages), *EDGE_CASE_TEXTS])] * 2
    create_documents_df(spark, benchmark_items).toDF("item_id", "text").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, small_shop, query):
    assert_matches_sql(query(spark, small_shop), small_shop, REFERENCE_SQL[query])


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql_near_thresholds(spark, patchwork, query):
    assert_matches_sql(query(spark, patchwork), patchwork, REFERENCE_SQL[query])


def test_token_file_digests_match_tokenizer_output(spark, small_shop, texts, plain_ids):
    tokens_by_doc = {doc_id: [*plain_ids(text), 2] for doc_id, text in texts.items()}
    offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    assert collect_by_doc_id(
        queries.token_file_digests(spark, small_shop), "start", "n_tokens", "ids_crc32"
    ) == {
        doc_id: (start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(tokens_by_doc.items(), offsets)
    }


def test_packed_sequences_are_contiguous_and_nearly_full(
    spark, small_shop, texts, plain_ids
):
    tokens_by_doc = {doc_id: [*plain_ids(text), 1] for doc_id, text in texts.items()}
    seq_lengths = defaultdict(int)
    for chunk in queries.packing_layout(spark, small_shop).orderBy("offset").collect():
        assert chunk.ids_crc32 == checksum(
            tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
    assert max(seq_lengths.values()) == 2048
    assert (
        sum(seq_lengths.values())
        == sum(map(len, tokens_by_doc.values()))
        > 0.995 * 2048 * len(seq_lengths)
    )


def test_licence_labels_report_every_licence_family_match(spark, small_shop, texts):
    phrases = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    rows = queries.licence_labels(spark, small_shop).collect()
    for row in rows:
        words = re.findall(
            r"[0-9a-z\x80-\U0010ffff]+", texts[row.doc_id].encode().lower().decode()
        )
        matches = {
            start: label
            for phrase, label in phrases.items()
            for start, word in enumerate(words)
            if phrase.startswith(f"{word} ")
            and words[start : start + len(phrase.split())] == phrase.split()
        }
        position_range = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *position_range,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row.labels.split(",")) and (
            row.score > 0
        ) == bool(row.labels)
    assert len(rows) == len(texts) and "apache,apache-2.0" in {
        row.labels for row in rows
    }


def test_benchmark_leaks_include_all_verbatim_matches(spark, small_shop):
    verbatim_sql = "SELECT doc_id, item_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    matches = fetch_sql_rows(small_shop, verbatim_sql)
    assert matches and set(matches) <= {
        row[:2] for row in queries.benchmark_leaks(spark, small_shop).collect()
    }


def test_pages_without_matching_rule_are_blocked_only_on_spam_hosts(spark, large_shop):
    unmatched_df = queries.url_verdicts(spark, large_shop).where("rule IS NULL")
    rates_df = unmatched_df.groupBy(col("host").contains("-").alias("spam")).agg(
        expr("avg(int(verdict = 'block'))")
    )
    block_rates = dict(rates_df.collect())
    assert block_rates[True] > 0.95 and block_rates[False] < 0.01


@pytest.mark.parametrize(
    ("query", "label", "accuracy"),
    [
        (queries.quality_scores, "quality", 0.995),
        (queries.toxicity_scores, "toxic", 0.98),
    ],
)
def test_classifier_meets_accuracy_threshold_on_held_out_set(
    spark, large_shop, query, label, accuracy
):
    scored = (
        query(spark, large_shop)
        .join(read_table(spark, large_shop, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    assert (
        np.mean([row.predicted == row[label] for row in scored if row.held_out])
        >= accuracy
    )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, small_shop, tmp_path, query
):
    flipped = {
        name: expr(f"IF(crc32(string(doc_id)) % 5 = 0, 1 - {name}, {name})")
        for name in ("quality", "toxic")
    }
    read_table(spark, small_shop, "labels").withColumns(flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    text_only_df = (
        read_table(spark, small_shop, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    text_only_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_doc_id(query(spark, str(tmp_path)), "score") == collect_by_doc_id(
        query(spark, small_shop), "score"
    )


def test_quality_rules_and_licence_labels_avoid_python_udfs_and_shuffles(
    spark, small_shop
):
    docs_df = read_table(spark, small_shop, "documents")
    verdicts_df = queries.quality_verdicts(spark, small_shop)
    labels_df = queries.licence_labels(spark, small_shop)
    for result_df in (verdicts_df, labels_df, filter_by_quality(docs_df)):
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Exchange|Python|Arrow|Pandas", plan)


def test_pipeline_stages_remove_targeted_content_and_preserve_schema(
    spark, tmp_path, plain_ids
):
    item = generate_sentence(1, 25)
    passage = generate_sentence(2, 60)
    expected = {
        1: generate_sentence(3, 300),
        2: f"{generate_sentence(4, 80)} {passage}",
        3: generate_sentence(5, 90),
        4: generate_sentence(6, 20_000),
    }
    rows = [
        *(expected | {3: f"{expected[3]} {passage}"}).items(),
        (1, expected[1]),
        (None, generate_sentence(7, 100)),
        (5, " ".join(replace_random_words(generate_words(3, 300), 0, 3))),
        (6, f"{generate_sentence(8, 500)} {item}"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, item)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    packed = reassemble_token_ids(corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert packed == {
        doc_id: [*plain_ids(text), 1] for doc_id, text in expected.items()
    }
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, str(tmp_path))
        assert (
            result_df.dtypes == docs_df.dtypes
            and result_df.where("NOT n_chars <=> length(text)").isEmpty()
        )


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_documents_df(spark, []).toDF("item_id", "text").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
