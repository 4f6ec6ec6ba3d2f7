"""Tests for Simple-8b encoding and lossless token file round trips."""

from __future__ import annotations

import shutil
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    assign_doc_ids,
    generate_sentence,
    with_conflicting_columns,
)
from tillroll.llm import simple8b
from tillroll.llm.token_files import (
    read_manifest,
    read_segments,
    read_token_files,
    write_token_files,
)

BOUNDARY_IDS = [
    0,
    1,
    simple8b.FIRST_ESCAPED_ID - 1,
    simple8b.FIRST_ESCAPED_ID,
    2**32 - 1,
]
token_runs_strategy = st.lists(
    st.tuples(
        st.sampled_from(BOUNDARY_IDS)
        | st.integers(0, 32).map(lambda bits: 2**bits - 1),
        st.integers(1, 300),
    )
)


@settings(deadline=None, database=None, derandomize=True)
@given(token_runs_strategy, st.data())
def test_encoding_round_trips_full_and_partial_ranges(runs, data):
    ids = np.array([value for value, count in runs for _ in range(count)], np.uint32)
    encoded = simple8b.encode(ids)
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    assert np.array_equal(simple8b.decode(encoded, 0, len(ids)), ids)
    assert np.array_equal(simple8b.decode(encoded, start, end), ids[start:end])


@pytest.mark.parametrize("selector", range(16))
def test_max_values_for_selector_pack_into_one_word(selector):
    count = simple8b.COUNTS[selector]
    bit_width = min(int(simple8b.WIDTHS[selector]), 32)
    words, _ = simple8b.pack(
        np.full(count, 2**bit_width - 1, np.uint32), np.array([0, count])
    )
    assert (words >> 60).tolist() == [selector]


def test_first_value_is_packed_into_least_significant_bits():
    words, _ = simple8b.pack(np.array([1, 2, 70_000], np.uint32), np.array([0, 3]))
    assert words.tolist() == [13 << 60 | 70_000 << 40 | 2 << 20 | 1]


def test_large_id_is_escaped_without_increasing_bit_width():
    ids = np.zeros(60, np.uint32)
    ids[30] = 50_000
    encoded = simple8b.encode(ids)
    assert (len(encoded.words), len(encoded.escape_words)) == (1, 1)


def read_tokens_by_doc_id(spark, token_dir) -> dict[int, tuple[int, list[int]]]:
    rows = collect_by_doc_id(read_token_files(spark, token_dir), "start", "ids")
    return {
        doc_id: (start, np.frombuffer(ids, "<u4").tolist())
        for doc_id, (start, ids) in rows.items()
    }


def test_writes_all_documents_in_doc_id_order(
    spark, vocabulary, plain_ids, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_sentence(0, 60_000),
            *(generate_sentence(seed % 20, 50) for seed in range(40)),
        ]
    )
    token_dir = str(tmp_path / "tokens [1] é")
    write_token_files(
        with_conflicting_columns(create_documents_df(spark, rows)),
        token_dir,
        vocabulary,
        end_id=2,
    )
    ids = {doc_id: [*plain_ids(text), 2] for doc_id, text in sorted(rows)}
    offsets = accumulate(map(len, ids.values()), initial=0)
    assert read_tokens_by_doc_id(spark, token_dir) == {
        doc_id: (start, ids[doc_id]) for doc_id, start in zip(ids, offsets)
    }
    assert read_manifest(spark, token_dir).count() == 3


def test_large_corpus_is_split_into_size_limited_files(
    spark, vocabulary, plain_ids, tmp_path
):
    text = generate_sentence(1, 500)
    docs_df = create_documents_df(spark, enumerate([text] * 200))
    ids = [*plain_ids(text), 2]
    write_token_files(
        docs_df,
        str(tmp_path),
        vocabulary,
        end_id=2,
        file_text_bytes=20 * len(text.encode()),
    )
    assert (
        max(entry.n_docs for entry in read_manifest(spark, str(tmp_path)).collect())
        <= 20
    )
    assert read_tokens_by_doc_id(spark, str(tmp_path)) == {
        doc_id: (doc_id * len(ids), ids) for doc_id in range(200)
    }


def test_write_deduplicates_by_doc_id_and_drops_null_ids(
    spark, vocabulary, plain_ids, tmp_path
):
    rows = [(1, "a"), (1, "a"), (2, None), (2, "b"), (None, "c")]
    write_token_files(
        create_documents_df(spark, rows), str(tmp_path), vocabulary, end_id=2
    )
    assert read_tokens_by_doc_id(spark, str(tmp_path)) == {
        1: (0, [*plain_ids("a"), 2]),
        2: (2, [*plain_ids("b"), 2]),
    }


def test_empty_input_writes_no_token_files(spark, vocabulary, tmp_path):
    write_token_files(
        create_documents_df(spark, []), str(tmp_path), vocabulary, end_id=2
    )
    assert read_tokens_by_doc_id(spark, str(tmp_path)) == {} and not list(
        tmp_path.glob("*.s8b")
    )


def test_read_ignores_orphaned_files_and_raises_on_truncated_files(
    spark, vocabulary, plain_ids, tmp_path
):
    write_token_files(
        create_documents_df(spark, [(1, "first text"), (2, "second text")]),
        str(tmp_path),
        vocabulary,
        end_id=2,
    )
    (token_file,) = tmp_path.glob("*.s8b")
    shutil.copy(token_file, tmp_path / "tokens-000000-0.s8b")
    assert len(read_tokens_by_doc_id(spark, str(tmp_path))) == 2
    (segment,) = read_segments(tmp_path.as_uri(), token_file.name)
    assert segment.ids(1, 2).tolist() == [*plain_ids("second text"), 2]
    token_file.write_bytes(token_file.read_bytes()[:8])
    with pytest.raises(Exception, match="does not hold the ids"):
        read_tokens_by_doc_id(spark, str(tmp_path))
