"""Test that random sampling is weighted and reproducible, and check other marketing jobs against known results.

All emails and phone numbers are synthetic test data.
"""

from __future__ import annotations

import math
from collections import Counter
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import GroupedData

from tests.building import customer, line, order, product
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_columns,
    fetch_sql_rows,
)
from tillroll.marketing import accounts, campaigns, lifecycle, pricing
from tillroll.marketing.duckdb_sql import UNIQUE_EMAIL_KEY_SQL
from tillroll.quality.expectations import DISCOUNT_SHARES


def test_weighted_sample_is_proportional_to_line_total(spark, large_shop):
    lines = fetch_sql_rows(
        large_shop,
        "SELECT DISTINCT order_item_id, greatest(line_total, 0.01) FROM shop_order_items",
    )
    ids, weights = map(np.array, zip(*lines))
    rate = 2500 / weights.sum()
    for _ in range(50):
        rate *= 2500 / -np.expm1(-rate * weights).sum()
    inclusion_probs = -np.expm1(-rate * weights)

    sampled_ids = [
        row.order_item_id
        for row in campaigns.weighted_sample(spark, large_shop).collect()
    ]
    is_sampled = np.isin(ids, sampled_ids)
    assert len(sampled_ids) == is_sampled.sum() == 2500
    for decile in (
        *np.array_split(weights.argsort(), 10),
        *np.array_split(ids.argsort(), 10),
    ):
        expected = inclusion_probs[decile].sum()
        assert abs(is_sampled[decile].sum() - expected) <= 5 * math.sqrt(expected) + 5


def test_weighted_sample_depends_on_seed_but_not_row_order_or_duplicates(
    spark, build_shop
):
    lines = [line(n, total=[None, -1.0, 5.0, 20.0][n % 4]) for n in range(200)]
    base_shop = build_shop(order_items=lines)
    reordered_shop = build_shop(order_items=lines[::-1] + lines[:50] * 20)

    def sample_ids(shop: str, **options) -> list[tuple]:
        return sorted(
            collect_columns(
                campaigns.weighted_sample(spark, shop, **options), "order_item_id"
            )
        )

    assert (
        sample_ids(base_shop, size=30)
        == sample_ids(reordered_shop, size=30)
        != sample_ids(base_shop, size=30, seed=2)
    )
    assert sample_ids(reordered_shop) == [(n,) for n in range(200)]


def test_discount_levels_match_expected_distribution_across_subsets(spark, large_shop):
    levels = dict(campaigns.weighted_category_draw(spark, large_shop).collect())
    ids = sorted(levels)
    for subset in (
        ids,
        ids[:1000],
        [customer_id for customer_id in ids if customer_id % 2 == 0],
    ):
        counts = Counter(levels[customer_id] for customer_id in subset)
        assert set(counts) <= set(DISCOUNT_SHARES)
        for level, prob in DISCOUNT_SHARES.items():
            assert (
                abs(counts[level] - len(subset) * prob)
                <= 5 * math.sqrt(len(subset) * prob * (1 - prob)) + 3
            )


def test_discount_level_is_stable_when_other_customers_are_added_or_removed(
    spark, build_shop
):
    before = dict(
        campaigns.weighted_category_draw(
            spark, build_shop(customers=map(customer, range(200)))
        ).collect()
    )
    updated_customers = [customer(n, state="NY") for n in range(300, 99, -1)]
    after = dict(
        campaigns.weighted_category_draw(
            spark, build_shop(customers=updated_customers)
        ).collect()
    )
    assert all(before[n] == after[n] for n in range(100, 200))


def test_price_percentile_uses_average_rank_for_ties(spark, build_shop):
    shop = build_shop(
        products=[
            product(n, price=price)
            for n, price in enumerate([5.0, 7.0, 7.0, 9.0, None])
        ]
    )
    percentiles = collect_columns(
        pricing.product_price_percentile(spark, shop), "product_id", "price_percentile"
    )
    assert_same_rows(percentiles, enumerate([0.25, 0.625, 0.625, 1.0, None]))


def test_review_candidates_raises_on_conflicting_order_rows(spark, build_shop):
    shop = build_shop(
        orders=[order(1), order(1), order(7, 1), order(7, 2)], order_items=[line(1, 7)]
    )
    with pytest.raises(ValueError, match="order_id 7$"):
        campaigns.review_candidates(spark, shop)


def test_accounts_link_transitively_but_not_through_placeholder_values(
    spark, build_shop
):
    shop = build_shop(
        customers=[
            customer(1, phone="555-0100"),
            customer(2, phone="(555) 0100", email=" Zoë@example.com"),
            customer(3, email="ZOË@EXAMPLE.COM "),
            *(customer(n, phone="000") for n in (4, 5, 6)),
        ],
        orders=[order(1, 1, 0.1), order(2, 3, 0.2), order(3, 4, 7.0)],
    )
    assert_same_rows(
        accounts.linked_customer_accounts(spark, shop, max_holders=2).collect(),
        [
            (1, 1, 3, 0.3),
            (2, 1, 3, 0.3),
            (3, 1, 3, 0.3),
            (4, 4, 1, 7.0),
            (5, 5, 1, 0.0),
            (6, 6, 1, 0.0),
        ],
    )


def test_duplicate_names_get_email_suffixes_in_customer_id_order(spark, build_shop):
    names = {9: "ODE", 2: "Ode", 2**40: "ode", 5: "Other", 6: None}
    shop = build_shop(
        customers=[customer(n, last_name=name) for n, name in names.items()]
    )
    assert dict(
        collect_columns(
            accounts.unique_email_key(spark, shop), "customer_id", "email_key"
        )
    ) == {
        2: "kim.ode@example.com",
        9: "kim.ode1@example.com",
        2**40: "kim.ode2@example.com",
        5: "kim.other@example.com",
        6: None,
    }


def test_email_keys_are_unique_when_names_end_in_digits(spark, build_shop):
    names = Random(1).choices(
        ["b", "B", "b1", "b2", "b11", "b0", "b01", "b10", "c", "c7", "d1"], k=150
    )
    suffix_by_key = {}
    for name in (f"kim.{name.lower()}" for name in names):
        suffix = next(
            number
            for number in range(len(names))
            if f"{name}{number or ''}" not in suffix_by_key
        )
        suffix_by_key[f"{name}{suffix or ''}"] = suffix
    shop = build_shop(
        customers=[customer(n, last_name=name) for n, name in enumerate(names)]
    )
    email_keys_df = accounts.unique_email_key(spark, shop)
    expected = [
        (n, suffix, f"{key}@example.com")
        for n, (key, suffix) in enumerate(suffix_by_key.items())
    ]
    assert sorted(email_keys_df.collect()) == expected
    assert_matches_sql(email_keys_df, shop, UNIQUE_EMAIL_KEY_SQL)


def test_most_frequent_name_per_collision_group_bypasses_pandas_udf(
    spark, build_shop, monkeypatch
):
    udf_customer_count = spark.sparkContext.accumulator(0)
    original_apply = GroupedData.applyInPandas

    def spy_apply_in_pandas(grouped_data, func, schema):
        def count_and_apply(runs_pdf):
            udf_customer_count.add(int(runs_pdf.claims.sum()))
            return func(runs_pdf)

        return original_apply(grouped_data, count_and_apply, schema)

    monkeypatch.setattr(GroupedData, "applyInPandas", spy_apply_in_pandas)
    rare_names = [
        "b1",
        "b2",
        "b11",
        "b01",
        "b999",
        "b1000",
        "b1001",
        "b" + "9" * 25,
        "c11",
        "c150",
        "c10",
        *["c"] * 9,
    ] * 2
    names = ["b"] * 1100 + ["c1"] * 100 + rare_names
    Random(2).shuffle(names)
    suffix_by_key = {}
    for name in names:
        suffix = next(
            number
            for number in range(len(names))
            if f"kim.{name}{number or ''}" not in suffix_by_key
        )
        suffix_by_key[f"kim.{name}{suffix or ''}"] = suffix
    shop = build_shop(
        customers=[customer(n, last_name=name) for n, name in enumerate(names)]
    )
    expected = [
        (n, suffix, f"{key}@example.com")
        for n, (key, suffix) in enumerate(suffix_by_key.items())
    ]
    assert sorted(accounts.unique_email_key(spark, shop).collect()) == expected
    assert udf_customer_count.value == len(rare_names)


def test_loyalty_tier_starts_when_spend_first_reaches_threshold(spark, build_shop):
    totals = {1: 60.0, 2: 40.0, 3: 150.0, 4: -100.0}
    shop = build_shop(
        customers=[customer(1), customer(2)],
        orders=[
            *(
                order(day, 1, total, order_date=date(2024, 6, day))
                for day, total in totals.items()
            ),
            order(9, 2),
        ],
    )
    tiers_df = lifecycle.loyalty_tiers(
        spark, shop, {"gold": 200.0, "silver": 100.0}
    ).drop("email")
    assert_same_rows(tiers_df.collect(), [(1, "silver", 150.0, date(2024, 6, 2), 50.0)])
