"""Test the distributed operators against brute-force reference results."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, desc, expr

from tests.comparing import assert_same_rows
from tillroll.operators import baskets as basket_module
from tillroll.operators.baskets import Baskets
from tillroll.operators.combine import find_conflicting_keys, join_summary
from tillroll.operators.components import find_component_roots
from tillroll.operators.ranking import (
    with_running_sums,
    top_n_per_group,
    value_ranks,
    with_quantile_block,
)
from tillroll.sources.scratch import materialize


def test_top_n_per_group_returns_ranked_rows(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 3), ("a", 2), (None, 5), ("b", None)], "key string, value int"
    )
    top_df = top_n_per_group(df, [desc("value")], 2, "place", ["key"])
    assert_same_rows(
        top_df.collect(), [("a", 3, 1), ("a", 2, 2), (None, 5, 1), ("b", None, 1)]
    )


def test_value_ranks_are_exact_across_bigint_range(spark):
    rng = Random(1)
    values = [rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 18)) for _ in range(500)]
    values += [0] * 300 + [2**63 - 1, 2**63 - 2, -(2**63)]
    df = spark.createDataFrame([(value,) for value in [*values, None]], "value bigint")
    assert_same_rows(
        value_ranks(df, "value")
        .select("value", "ties", "rows_before", "rows_total")
        .collect(),
        [
            (value, ties, sum(other < value for other in values), len(values))
            for value, ties in Counter(values).items()
        ],
    )


def test_running_sums_accumulate_across_blocks(spark):
    rng = Random(2)
    ids = [*range(300), *range(2**62, 2**62 + 100)]
    rows = [(rng.choice("aab"), row_id, rng.randrange(-5, 9)) for row_id in ids]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, id bigint, weight bigint"
    )
    running_sums_df = with_running_sums(
        with_quantile_block(df, "id"), ["id"], col("block"), ["key"], load="weight"
    )

    def sum_weights_before(key: str, upper_bound: float) -> int:
        return sum(
            weight
            for row_key, row_id, weight in rows
            if row_key == key and row_id < upper_bound
        )

    assert_same_rows(
        running_sums_df.select("id", "load_before", "load_total").collect(),
        [
            (row_id, sum_weights_before(key, row_id), sum_weights_before(key, 2**63))
            for key, row_id, _ in rows
        ],
    )


def test_join_summary_preserves_left_join_semantics(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "key int")
    summary_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key int, name string"
    )
    assert_same_rows(
        join_summary(df, summary_df, ["key"], "left").collect(),
        [(1, "one"), (1, "one"), (2, None), (None, None)],
    )


def test_find_conflicting_keys_ignores_exact_duplicates(spark):
    rows = [(1, 5, None), (1, 5, None), (2, 5, None), (2, None, 5), (3, 1, 1)]
    assert_same_rows(
        find_conflicting_keys(
            spark.createDataFrame(rows, "id int, a int, b int"), "id"
        ).collect(),
        [(2,)],
    )


def test_connected_components_handle_path_cycle_and_star_graphs(spark):
    nodes = Random(3).sample(range(-1000, 1000), 260)
    path = nodes[:150]
    cycle = nodes[150:180]
    star = nodes[180:]
    edges = [
        *pairwise(path),
        *pairwise([*cycle, cycle[0]]),
        *((max(star), node) for node in star),
        (5000, 5000),
    ]
    assert_same_rows(
        find_component_roots(
            spark.createDataFrame(edges * 2, "one bigint, other bigint")
        ).collect(),
        [
            (node, min(component))
            for component in (path, cycle, star)
            for node in component
            if node != min(component)
        ],
    )


@pytest.mark.parametrize(("min_support", "ordinary_size"), [(4, 256), (4, 3), (1, 2)])
def test_frequent_itemsets_match_brute_force_across_basket_size_thresholds(
    spark, min_support, ordinary_size
):
    rng = Random(4)
    transactions = [
        sorted(rng.sample(range(9), rng.choice([1, 2, 3, 3, 5, 6]))) for _ in range(40)
    ]
    basket_items = [
        (basket, item) for basket, items in enumerate(transactions) for item in items
    ]
    support = Counter(
        itemset
        for items in transactions
        for size in range(2, 7)
        for itemset in combinations(items, size)
    )
    expected = {
        itemset: count for itemset, count in support.items() if count >= min_support
    }

    baskets = Baskets(
        spark.createDataFrame(basket_items * 2, "basket bigint, item bigint"),
        min_support,
        ordinary_size,
    )
    assert baskets.count == len(transactions)
    assert_same_rows(
        baskets.frequent_sets().collect(),
        [(list(itemset), count) for itemset, count in expected.items()],
    )
    assert_same_rows(
        baskets.frequent_pairs().collect(),
        [(*itemset, count) for itemset, count in expected.items() if len(itemset) == 2],
    )


def test_oversized_basket_adds_support_without_pair_explosion(spark):
    items_df = spark.range(200_000).toDF("item")
    basket_items_df = items_df.selectExpr("-1L AS basket", "item").union(
        items_df.selectExpr("item DIV 2", "item")
    )
    pairs_df = Baskets(basket_items_df, min_support=2).frequent_pairs()
    assert_same_rows(
        pairs_df.groupBy(expr("high - low"), "baskets").count().collect(),
        [(1, 2, 100_000)],
    )


def test_hot_item_does_not_cause_candidate_itemset_explosion(spark, monkeypatch):
    items_df = spark.range(-1000, 1001).toDF("item")
    oversized = ("9999L AS basket", "item")
    per_item = ("item", "item")
    hot_item = ("item", "0L")
    df = (
        items_df.selectExpr(*oversized)
        .union(items_df.selectExpr(*per_item))
        .union(items_df.selectExpr(*hot_item))
    )
    materialized_dfs = []

    def spy_materialize(intermediate_df):
        materialized_dfs.append(materialize(intermediate_df))
        return materialized_dfs[-1]

    monkeypatch.setattr(basket_module, "materialize", spy_materialize)
    itemsets_df = Baskets(df, min_support=2).frequent_sets()
    assert_same_rows(
        itemsets_df.collect(),
        [(sorted([0, item]), 2) for item in range(-1000, 1001) if item],
    )
    assert (
        max(materialized_df.count() for materialized_df in materialized_dfs)
        <= df.count()
    )
