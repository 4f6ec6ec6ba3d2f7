"""Tests for model accuracy on a time-based holdout, data leakage, and handling of dirty and empty tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import partial
from itertools import islice
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.building import (
    make_valid_tables,
    customer,
    line,
    order,
    product,
    make_review,
)
from tests.comparing import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tillroll.learning import (
    customer_models,
    demand,
    duckdb_sql,
    recommendations,
    review_text,
)
from tillroll.session import map_concurrently, run_concurrently

# Minimum sample size for accuracy checks. Spend, demand and recommendation hits are noisier and need 10x as many rows.
MIN_ROWS = 1000

SHOPS = [
    "large_shop",
    "small_shop",
    "odd_shop",
    "hot_shop",
    "uniform_shop",
    "tiny_shop",
    "empty_shop",
]

MODELS = [
    customer_models.customer_clusters,
    customer_models.churn_prediction,
    customer_models.customer_value_prediction,
    demand.demand_forecast,
    recommendations.product_recommendations,
    review_text.review_sentiment_model,
]


@pytest.fixture(scope="module")
def tiny_shop(build_shop) -> str:
    return build_shop(**make_valid_tables())


@pytest.fixture(scope="module")
def uniform_shop(build_shop) -> str:
    """Build a shop whose customers have identical histories (zero-variance features) but different later purchases."""
    buyer_counts = {date(2023, 1, 1): 200, date(2024, 3, 1): 100, date(2025, 1, 1): 10}
    orders = [
        order(1000 * count + n, n, order_date=day)
        for day, count in buyer_counts.items()
        for n in range(count)
    ]
    return build_shop(customers=map(customer, range(200)), orders=orders)


@pytest.fixture(scope="module", params=SHOPS)
def shop(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, shop) -> dict:
    return map_concurrently(spark, MODELS, lambda job: job(spark, shop))


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_clusters_are_compact_and_converged(results, shop):
    result = results[customer_models.customer_clusters]
    assert_matches_sql(result.drop("cluster"), shop, duckdb_sql.BUYER_MEASURES_SQL)
    buyers = result.toPandas()
    assert set(buyers.cluster) <= set(range(5))
    if len(buyers) < 2:
        return
    features = np.log1p(
        buyers[["recency_days", "order_count", "revenue"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers.cluster).mean()
    assigned_sq_dist = (
        (features.values - centroids.loc[buyers.cluster].values) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((features.values[:, None] - centroids.values) ** 2).sum(axis=2).min(axis=1)
    )
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-12).mean() >= 0.98
    if len(buyers) >= MIN_ROWS:
        assert len(centroids) == 5
        assert assigned_sq_dist.sum() <= 0.35 * (features.values**2).sum()


def test_churn_model_meets_auc_and_calibration_thresholds(results, shop):
    result = results[customer_models.churn_prediction]
    assert_matches_sql(
        result.drop("churn_probability"), shop, duckdb_sql.CHURNED_CUSTOMERS_SQL
    )
    buyers = result.toPandas()
    assert buyers.churn_probability.between(0, 1).all()
    if len(buyers) >= MIN_ROWS:
        assert area_under_roc(buyers.churned, buyers.churn_probability) >= 0.73
        assert abs(buyers.churn_probability.mean() - buyers.churned.mean()) <= 0.15


def test_top_predicted_quintile_captures_most_spend(results, shop):
    result = results[customer_models.customer_value_prediction]
    assert_matches_sql(
        result.drop("predicted_spend"), shop, duckdb_sql.SPEND_AROUND_CUTOFF_SQL
    )
    buyers = result.toPandas().sort_values(
        ["predicted_spend", "customer_id"], ascending=[False, True]
    )
    assert buyers.predicted_spend.between(0, math.inf, inclusive="left").all()
    if len(buyers) >= 10 * MIN_ROWS:
        assert (
            buyers.actual_spend[: len(buyers) // 5].sum()
            >= 0.55 * buyers.actual_spend.sum()
        )
        assert 0.5 <= buyers.predicted_spend.sum() / buyers.actual_spend.sum() <= 2


def test_forecast_beats_naive_last_month_baseline(results, shop):
    result = results[demand.demand_forecast]
    expected = fetch_sql_rows(shop, duckdb_sql.HELD_OUT_DEMAND_SQL)
    rows = result.collect()
    assert_same_rows([row[:3] for row in rows], [row[:3] for row in expected])
    assert all(0 <= row.forecast_units < math.inf for row in rows)
    if len(rows) >= 10 * MIN_ROWS:
        assert sum(row.forecast_units for row in rows) == pytest.approx(
            sum(row[2] for row in expected), rel=0.25
        )
        absolute_error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
        assert absolute_error < sum(
            abs(baseline - actual) for *_, actual, baseline in expected
        )


def test_sentiment_model_separates_positive_and_negative_reviews(results, shop):
    result = results[review_text.review_sentiment_model]
    assert_matches_sql(
        result.drop("positive_probability"), shop, duckdb_sql.HELD_OUT_REVIEWS_SQL
    )
    reviews = result.toPandas()
    assert reviews.positive_probability.between(0, 1).all()
    if len(reviews) >= MIN_ROWS:
        assert area_under_roc(reviews.is_positive, reviews.positive_probability) >= 0.82


def assert_valid_recommendations(
    rows: list, purchased: dict[int, set], top_k: int
) -> None:
    recs_by_customer = defaultdict(list)
    for row in sorted(rows):
        recs_by_customer[row.customer_id].append(row)
    eligible = set().union(*purchased.values())
    assert set(recs_by_customer) <= set(purchased)
    for customer_id, products in purchased.items():
        recs = recs_by_customer[customer_id]
        assert [row.rec_rank for row in recs] == list(
            range(1, min(top_k, len(eligible) - len(products)) + 1)
        )
        assert len({row.product_id for row in recs} & eligible - products) == len(recs)
        assert [row.score for row in recs] == sorted(
            (row.score for row in recs), reverse=True
        )
        assert all(math.isfinite(row.score) for row in recs)


def test_recommendations_exclude_purchased_products_and_beat_popularity_baseline(
    results, shop
):
    purchased, holdout_pairs = defaultdict(set), set()
    for customer_id, product_id, held_out in fetch_sql_rows(
        shop, duckdb_sql.PRODUCTS_BOUGHT_AROUND_CUTOFF_SQL
    ):
        if held_out:
            holdout_pairs.add((customer_id, product_id))
        else:
            purchased[customer_id].add(product_id)
    rows = results[recommendations.product_recommendations].collect()
    assert_valid_recommendations(rows, purchased, 10)
    if len(purchased) >= 10 * MIN_ROWS:
        buyer_counts = Counter(
            product_id for products in purchased.values() for product_id in products
        )
        ranked_products = sorted(
            buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
        )
        baseline_pairs = {
            (customer_id, product_id)
            for customer_id, products in purchased.items()
            for product_id in islice(
                (
                    candidate
                    for candidate in ranked_products
                    if candidate not in products
                ),
                10,
            )
        }
        assert len(
            holdout_pairs & {(row.customer_id, row.product_id) for row in rows}
        ) >= 1.05 * len(holdout_pairs & baseline_pairs)


def test_recommends_remaining_products_when_customer_bought_nearly_all(
    spark, build_shop
):
    purchased = {1: set(range(2500)), 2: set(range(2498)), 3: {0}}
    shop = build_shop(
        products=map(product, range(2500)),
        customers=map(customer, purchased),
        orders=[order(n, n) for n in purchased],
        order_items=[
            line(10_000 * n + item, n, item)
            for n, items in purchased.items()
            for item in items
        ],
    )
    rows = recommendations.product_recommendations(
        spark, shop, count=3, held_out_days=0
    ).collect()
    assert_valid_recommendations(rows, purchased, 3)


def assert_same_estimates(left: list, right: list) -> None:
    """Assert that the rows match and that their last column, an estimate compared approximately, is not constant."""
    left, right = sorted(left), sorted(right)
    assert len({row[-1] for row in left}) > 1
    assert [row[:-1] for row in left] == [row[:-1] for row in right]
    assert [row[-1] for row in left] == pytest.approx(
        [row[-1] for row in right], rel=1e-9
    )


def make_order_history(holdout_seed: int) -> dict:
    """Build tables with two years of fixed history and a final month that varies with the seed."""
    tables = {
        "products": map(product, range(30)),
        "customers": map(customer, range(80)),
    }
    train_rng = Random(0)
    holdout_rng = Random(holdout_seed)
    events = [
        (train_rng, date(2023, 1, 1) + timedelta(train_rng.randrange(730)))
        for _ in range(700)
    ]
    events += [(holdout_rng, date(2025, 12, 31))] * holdout_rng.randrange(50, 300)
    orders, order_items, reviews = [], [], []
    for n, (rng, day) in enumerate(events):
        orders.append(
            order(
                n, int(80 * rng.random() ** 2), float(rng.randrange(99)), order_date=day
            )
        )
        order_items.append(line(n, n, rng.randrange(30), quantity=rng.randrange(1, 5)))
        text = ["Sturdy and GOOD", "sturdy and good", "not good", "Maß", "MASS"][n % 5]
        reviews.append(
            make_review(
                n, 1, rng.choice([1, 5, 5 - n % 5]), review_text=text, review_date=day
            )
        )
    return tables | {
        "orders": orders,
        "order_items": order_items,
        "reviews": reviews[:750],
    }


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (customer_models.churn_prediction, "churned"),
        (customer_models.customer_value_prediction, "actual_spend"),
        (demand.demand_forecast, "actual_units"),
        (recommendations.product_recommendations, ""),
        (review_text.review_sentiment_model, "is_positive"),
    ],
)
def test_holdout_rows_do_not_leak_into_training(spark, build_shop, job, outcome):
    runs = run_concurrently(
        spark,
        [
            partial(job, spark, build_shop(**make_order_history(seed)))
            for seed in (1, 2)
        ],
    )
    assert_same_estimates(*(run.drop(outcome).collect() for run in runs))


@pytest.mark.parametrize(
    ("job", "later_day"),
    [
        (customer_models.churn_prediction, date(2025, 6, 29)),
        (customer_models.customer_value_prediction, date(2025, 6, 29)),
        (demand.demand_forecast, date(2025, 3, 1)),
    ],
)
def test_look_ahead_predictions_match_later_backtest(spark, build_shop, job, later_day):
    def build_shop_with_orders_on(*order_dates: date) -> str:
        tables = make_order_history(1)
        orders = [
            *tables["orders"][:700],
            *(order(700 + n, 0, order_date=day) for n, day in enumerate(order_dates)),
        ]
        return build_shop(**tables | {"orders": orders})

    forecast_df = job(
        spark, build_shop_with_orders_on(date(2024, 12, 31)), look_ahead=True
    )
    backtest_df = job(spark, build_shop_with_orders_on(date(2024, 12, 31), later_day))
    assert len(forecast_df.columns) == len(backtest_df.columns) - 1
    assert_same_estimates(
        forecast_df.collect(), backtest_df.select(forecast_df.columns).collect()
    )


def test_sentiment_probability_is_case_insensitive(spark, build_shop):
    rows = review_text.review_sentiment_model(
        spark, build_shop(**make_order_history(1))
    ).collect()
    score_by_text = {row.review_id % 5: row.positive_probability for row in rows}
    assert (
        score_by_text[0]
        == score_by_text[1]
        != score_by_text[2]
        != score_by_text[3]
        == score_by_text[4]
    )


def test_replenishment_plan_covers_upcoming_seasonal_peak(spark, build_shop):
    months = [date(2022 + month // 12, month % 12 + 1, 15) for month in range(34)]
    shop = build_shop(
        products=[
            product(1, stock_quantity=50),
            product(2, stock_quantity=1000),
            product(3, stock_quantity=0),
        ],
        orders=[order(n, order_date=day) for n, day in enumerate(months)],
        order_items=[
            line(10 * n + item, n, item, quantity=200 if day.month == 12 else 100)
            for n, day in enumerate(months)
            for item in (1, 2)
        ],
    )
    plan = demand.replenishment_plan(spark, shop).drop("supplier")
    safety_stock = math.ceil(2.054 * math.sqrt(400))
    assert_same_rows(
        plan.collect(), [(1, 50, 400.0, 350 + safety_stock, 7.0 * (350 + safety_stock))]
    )


def test_recovers_known_complaint_topics_regardless_of_wording(spark, build_shop):
    # These review texts are synthetic test data.
    topic_terms = [
        ["battery", "died", "drained"],
        ["zipper", "broke", "not smooth"],
        ["courier", "late", "vanished"],
    ]
    rng = Random(1)
    complaints = [
        f"{' '.join(rng.sample(terms, 3)) if n % 4 else terms[0]}. I bought it online"
        for rank, terms in enumerate(topic_terms)
        for n in range(80 - 20 * rank)
    ]
    rated_texts = [
        *((1, text.upper()) for text in complaints),
        *[(5, "Lovely and smooth. I bought it online")] * 400,
    ]
    reviews = [
        make_review(n, 1, rating, review_text=text)
        for n, (rating, text) in enumerate(rated_texts)
    ]
    topics_df = review_text.review_complaint_topics(
        spark, build_shop(products=[product(1)], reviews=reviews)
    )
    assert [
        (
            row.topic,
            set(row.faults.split(", ")),
            row.complaint_count,
            row.complaint_share,
            row.example_review_id,
        )
        for row in topics_df.orderBy("topic_rank").collect()
    ] == [
        ("battery", set(topic_terms[0]), 80, 80 / 180, 0),
        ("zipper", set(topic_terms[1]), 60, 60 / 180, 80),
        ("courier", set(topic_terms[2]), 40, 40 / 180, 140),
    ]


def make_recurring_orders(
    customer_id: int, interval_days: int, days: int = 900
) -> list[dict]:
    return [
        order(
            1000 * customer_id + day,
            customer_id,
            order_date=date(2023, 1, 1) + timedelta(day),
        )
        for day in range(customer_id % 7, days, interval_days)
    ]


def test_value_model_predicts_spend_when_no_customer_churns(spark, build_shop):
    orders = [
        row for n in range(40) for row in make_recurring_orders(n, 10 if n < 20 else 90)
    ]
    shop = build_shop(customers=map(customer, range(40)), orders=orders)
    for row in customer_models.customer_value_prediction(spark, shop).collect():
        assert row.predicted_spend == pytest.approx(
            180 if row.customer_id < 20 else 20, rel=0.2
        )


def test_churn_model_handles_class_imbalance(spark, build_shop):
    orders = [
        row
        for n in range(60)
        for row in make_recurring_orders(n, 30, days=200 if n < 3 else 900)
    ]
    shop = build_shop(customers=map(customer, range(60)), orders=orders)
    predictions = customer_models.churn_prediction(spark, shop).collect()
    assert all((row.churn_probability > 0.5) == row.churned for row in predictions)


@pytest.mark.parametrize(
    "job", [demand.replenishment_plan, review_text.review_complaint_topics]
)
def test_replenishment_and_topic_jobs_handle_dirty_and_empty_tables(
    spark, odd_shop, empty_shop, job
):
    assert job(spark, odd_shop).collect()
    assert job(spark, empty_shop).collect() == []
