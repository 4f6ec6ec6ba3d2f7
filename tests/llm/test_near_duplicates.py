"""Test HyperMinHash estimates against exact Jaccard similarity, and near-duplicate groups against brute force."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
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
from tillroll.llm import hyperminhash, near_duplicates
from tillroll.llm.arrays import splitmix64, parent_indices
from tillroll.llm.corpus import WORD_PATTERN
from tillroll.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def brute_force_components(rows, threshold: str) -> dict[int, tuple[int, int]]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
        shingle_sets[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if (overlap := len(left & right)) and Fraction(
            overlap, len(left) + len(right) - overlap
        ) >= Fraction(threshold):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    }


def sample_jaccard_estimates(size: int, shift: int, trials: int) -> np.ndarray:
    """Estimate the Jaccard similarity of ``trials`` pairs of integer ranges offset by ``shift``."""
    starts = [
        10**7 * trial + offset for trial in range(trials) for offset in (0, shift)
    ]
    elements = np.add.outer(starts, np.arange(size)).ravel()
    registers = hyperminhash.build_sketches(
        splitmix64(elements), parent_indices(np.full(2 * trials, size)), 2 * trials
    )
    probs = hyperminhash.register_probabilities(np.array([size]))
    pairs = zip(registers[::2], registers[1::2])
    return np.array(
        [
            hyperminhash.estimate_jaccard(left, probs[0], right[None], probs)[0]
            for left, right in pairs
        ]
    )


@pytest.mark.parametrize(("size", "shift"), [(9, 1), (90, 10), (3000, 1000)])
def test_jaccard_estimates_are_unbiased(size, shift):
    assert sample_jaccard_estimates(size, shift, 100).mean() == pytest.approx(
        (size - shift) / (size + shift), abs=0.01
    )


def test_estimates_correct_for_random_collisions():
    disjoint_estimates = sample_jaccard_estimates(1000, 1000, 3000)
    assert disjoint_estimates.max() > 0 > disjoint_estimates.min()
    assert abs(disjoint_estimates.mean()) < 0.25 * -disjoint_estimates.min()


def test_register_encodes_leading_zeros_and_mantissa():
    hashes = np.array([0b0001_1010101010 << 50 | 7, 1 << 63 | 7], np.uint64)
    (registers,) = hyperminhash.build_sketches(hashes, np.zeros(2, int), 1)
    assert registers[7] == (3 + 1) << 10 | 0b1010101010
    assert set(np.delete(registers, 7)) == {registers[7] | hyperminhash.DENSIFIED_FLAG}


def make_mixed_corpus() -> list[str | None]:
    rng = random.Random(5)
    variants = [generate_words(1, 120)]
    for seed in range(150):
        variants.append(
            replace_random_words(rng.choice(variants), seed, rng.randint(0, 3))
        )
    pairs = [
        replace_random_words(generate_words(seed, 30 + 3 * seed), seed, edits)
        for seed in range(2, 40)
        for edits in (0, 1 + seed % 3)
    ]
    shared_passage = [
        generate_words(50, 60) + generate_words(seed, seed - 58)
        for seed in range(60, 100)
    ]
    lengths_by_seed = {200: (24, 21), 201: (9, 8), 202: (30_000, 29_000)}
    boundary_cases = [
        generate_words(seed, length)
        for seed, lengths in lengths_by_seed.items()
        for length in lengths
    ]
    same_shingles = ["a b " * 4, "A\tB\n" * 9]
    return [
        *map(" ".join, variants + pairs + shared_passage + boundary_cases),
        *same_shingles,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    ("threshold", "block_shingles"), [("0.85", 200_000), ("0.85", 2500), ("0.8", 700)]
)
def test_groups_match_brute_force(spark, threshold, block_shingles):
    rows = assign_doc_ids(make_mixed_corpus())
    groups = find_near_duplicate_groups(
        create_documents_df(spark, rows),
        float(threshold),
        block_shingles=block_shingles,
    )
    assert collect_by_doc_id(
        groups, "n_shingles", "component_id"
    ) == brute_force_components(rows, threshold)


@pytest.fixture
def tile_sizes(monkeypatch) -> list[int]:
    """Record the number of texts in each tile passed to ``map_groups`` for comparison."""
    sizes = []
    original_map_groups = near_duplicates.map_groups

    def map_groups_spy(tiles, keys, *args):
        sizes.extend(row["count"] for row in tiles.groupBy(keys).count().collect())
        return original_map_groups(tiles, keys, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", map_groups_spy)
    return sizes


def test_bucket_skewed_by_boilerplate_scales_linearly(spark, tile_sizes):
    rows = assign_doc_ids(
        f"{generate_sentence(1, 100)} {generate_sentence(seed, 30)}"
        for seed in range(2, 2002)
    )
    groups = collect_by_doc_id(
        find_near_duplicate_groups(
            create_documents_df(spark, rows), block_shingles=20_000
        ),
        "component_id",
    )
    assert len(set(groups.values())) == len(rows)
    assert max(tile_sizes) < 300 and sum(tile_sizes) < 2 * len(rows)


def test_large_near_duplicate_group_is_tiled_and_scales_linearly(spark, tile_sizes):
    original = generate_words(1, 200)
    rows = assign_doc_ids(
        " ".join(replace_random_words(original, seed, 8 if seed < 10 else 1))
        for seed in range(2000)
    )
    groups = collect_by_doc_id(
        find_near_duplicate_groups(
            create_documents_df(spark, rows), block_shingles=20_000
        ),
        "component_id",
    )
    assert len(set(groups.values())) == 11
    assert max(tile_sizes) < 300 and sum(tile_sizes) < 6 * len(rows)


def test_keeps_smallest_id_row_per_group_unchanged(spark):
    text = generate_sentence(1, 100)
    duplicates = [
        (1, text),
        (5, text.replace("b", "B")),
        (6, text + " more"),
        (None, text),
    ]
    rows = [(1, text), (2, None), (3, None), (4, ""), *duplicates]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    assert drop_near_duplicates(docs).orderBy("doc_id").collect() == docs.head(4)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_sketch(spark):
    with pytest.raises(ValueError):
        find_near_duplicate_groups(create_documents_df(spark, []), threshold=0.01)
