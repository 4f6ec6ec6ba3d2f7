"""Tests on a small dataset with expected results calculated by hand, independently of the DuckDB queries."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.building import (
    make_order_change,
    customer,
    line,
    order,
    product,
    make_review,
)
from tests.comparing import assert_same_rows, collect_columns
from tillroll.analytics import (
    assortment,
    customers,
    products,
    revenue,
    reviews,
    summaries,
    trends,
)
from tillroll.marketing import bundles, campaigns, lifecycle, pricing
from tillroll.quality import checks, completeness, expectations, review_checks

JANUARY = date(2024, 1, 10)
MARCH = date(2024, 3, 5)
NEXT_JANUARY = date(2025, 1, 20)


@pytest.fixture(scope="module")
def shop(build_shop) -> str:
    """Customer 1 has three purchases and one return, customer 2 has one purchase, and 3 and 4 have no orders."""
    return build_shop(
        products=[
            product(1, price=10.0, cost=6.0, supplier="Ink"),
            product(2, category="Sports", price=40.0, cost=30.0, supplier="Ink"),
            product(3, category="Sports", price=40.0, supplier="Idle"),
            product(4, price=90.0, supplier="Idle"),
        ],
        customers=[
            customer(1),
            customer(2),
            customer(3),
            customer(4, registration_date=date(2024, 3, 31)),
        ],
        orders=[
            *[order(1, 1, 60.0, order_date=JANUARY)] * 2,
            order(2, 2, 10.0, order_date=MARCH),
            order(3, 1, 30.0, order_date=MARCH),
            order(4, 1, 30.0, order_date=NEXT_JANUARY),
            order(5, 1, 80.0, order_date=date(2025, 2, 1), status="Returned"),
        ],
        order_items=[
            *[line(1, 1, 1, 20.0, quantity=2, unit_price=10.0)] * 2,
            line(2, 1, 2, 40.0),
            line(3, 2, 1, 10.0),
            line(4, 3, 2, 30.0, unit_price=40.0, discount=0.25),
            line(5, 4, 1, 30.0, quantity=3, unit_price=10.0),
            line(6, 5, 2, 80.0, quantity=2, unit_price=40.0),
        ],
        # These review texts are synthetic test data.
        reviews=[
            *[make_review(1, 1, 5, review_text="Good, GOOD book")] * 2,
            make_review(2, 1, 5, review_text="Good, GOOD book"),
            make_review(3, 1, 2, customer_id=3, review_text="good but bad-ish, good"),
            make_review(4, 3, 4, review_text=None),
        ],
        sentiment_words=[{"word": "good", "score": 2}, {"word": "bad", "score": -3}],
    )


def test_product_summaries_cover_all_orders_or_completed_only(spark, shop):
    columns = [
        "product_id",
        "total_orders",
        "total_quantity_sold",
        "total_revenue",
        "avg_unit_price",
        "avg_discount",
    ]
    book = (1, 3, 6, 60.0, 10.0, 0.0)
    unsold = [(product_id, 0, None, None, None, None) for product_id in (3, 4)]
    all_sales = summaries.product_sales_summary(spark, shop)
    assert_same_rows(
        collect_columns(all_sales, *columns),
        [book, (2, 3, 4, 150.0, 40.0, 0.25 / 3), *unsold],
    )
    completed_sales = summaries.product_sales_summary_completed(spark, shop)
    assert_same_rows(
        collect_columns(completed_sales, *columns),
        [book, (2, 2, 2, 70.0, 40.0, 0.125), *unsold],
    )
    top_products = summaries.top_selling_products(spark, shop, top=3)
    assert collect_columns(top_products, "revenue_rank", "product_id") == [
        (1, 2),
        (2, 1),
        (3, 3),
    ]


def test_customer_summary_counts_all_orders_but_only_completed_spend(spark, shop):
    columns = [
        "customer_id",
        "total_orders",
        "total_spent",
        "avg_order_value",
        "first_order_date",
        "last_order_date",
    ]
    assert_same_rows(
        collect_columns(summaries.customer_order_summary(spark, shop), *columns),
        [
            (1, 4, 120.0, 40.0, JANUARY, date(2025, 2, 1)),
            (2, 1, 10.0, 10.0, MARCH, MARCH),
            *((customer_id, 0, 0.0, None, None, None) for customer_id in (3, 4)),
        ],
    )


def test_cohort_retention_is_per_member_and_calendar_month(spark, shop):
    assert_same_rows(
        customers.cohort_retention(spark, shop).collect(),
        [
            ("2024-01", 0, 3, 1, 1 / 3, 60.0, 60 / 3),
            ("2024-01", 2, 3, 2, 2 / 3, 40.0, 100 / 3),
            ("2024-01", 12, 3, 1, 1 / 3, 30.0, 130 / 3),
        ],
    )


def test_acquisition_includes_months_without_registrations(spark, shop):
    assert_same_rows(
        customers.customer_acquisition(spark, shop).collect(),
        [
            ("2024-01", 3, 3, None, 1),
            ("2024-02", 0, 3, -100.0, 0),
            ("2024-03", 1, 4, None, 0),
        ],
    )


def test_category_mix_compares_months_year_over_year(spark, shop):
    assert_same_rows(
        trends.category_mix_trend(spark, shop).collect(),
        [
            ("2024-01", "Books", 20.0, 1 / 3, None, False),
            ("2024-01", "Sports", 40.0, 2 / 3, None, False),
            ("2024-03", "Books", 10.0, 0.25, None, False),
            ("2024-03", "Sports", 30.0, 0.75, None, True),
            ("2025-01", "Books", 30.0, 1.0, 50.0, True),
        ],
    )


def test_buyer_is_new_only_in_first_purchase_month(spark, shop):
    assert_same_rows(
        trends.new_vs_returning_revenue(spark, shop).collect(),
        [
            ("2024-01", 1, 0, 60.0, 0.0, 0.0),
            ("2024-03", 1, 1, 10.0, 30.0, 0.75),
            ("2025-01", 0, 1, 0.0, 30.0, 1.0),
        ],
    )


def test_supplier_scorecard_aggregates_purchases_returns_and_ratings(spark, shop):
    assert_same_rows(
        assortment.supplier_scorecard(spark, shop).collect(),
        [
            ("Ink", 2, 130.0, (130 - 6 * 6 - 2 * 30) / 130, 2 / 10, 4.0, 1),
            ("Idle", 2, 0.0, None, None, 4.0, 0),
        ],
    )


def test_review_coverage_counts_only_reviews_from_buyers(spark, shop):
    coverage = reviews.review_coverage(spark, shop)
    assert_same_rows(
        coverage.collect(), [("Books", 2, 1, 0.5, 0), ("Sports", 1, 0, 0.0, 1)]
    )


def test_sentiment_sums_lexicon_scores_case_insensitively(spark, shop):
    assert_same_rows(
        reviews.review_sentiment(spark, shop).collect(),
        [
            *((review_id, 3, 2, 4, "positive", False) for review_id in (1, 2)),
            (3, 5, 3, 1, "positive", True),
            (4, 0, 0, 0, "neutral", False),
        ],
    )


def test_duplicate_review_check_flags_copies_with_new_id_but_not_resent_rows(
    spark, shop
):
    assert review_checks.dq_duplicate_reviews(spark, shop).collect() == [(2, 1, 1, 1)]


def test_reactivation_targets_inactive_customers_in_low_purchase_rate_cohorts(
    spark, shop
):
    targets = lifecycle.reactivation_targets(spark, shop)
    assert_same_rows(
        collect_columns(
            targets,
            "customer_id",
            "cohort_purchase_rate",
            "reason",
            "days_idle",
            "lifetime_spend",
        ),
        [
            (2, 200 / 3, "lapsed", 321, 10.0),
            (3, 200 / 3, "never_bought", None, 0.0),
            (4, 0.0, "never_bought", None, 0.0),
        ],
    )
    assert collect_columns(
        lifecycle.reactivation_targets(spark, shop, low=50), "customer_id"
    ) == [(4,)]


def test_rating_probabilities_vary_with_price_and_apply_one_percent_floor(spark, shop):
    low_price = [0.325, 0.2625, 0.15, 0.1375, 0.125]
    high_price = [raw / 1.11 for raw in (0.55, 0.375, 0.15, 0.025, 0.01)]
    assert_same_rows(
        pricing.rating_probabilities(spark, shop)
        .filter("product_id IN (1, 4)")
        .collect(),
        [(1, *low_price, 3.525, 4.0), (4, *high_price, 4.76 / 1.11, None)],
    )


def test_change_feed_check_flags_only_invalid_change_sequences(spark, build_shop):
    histories = {
        1: "insert update delete",
        2: "update",
        3: "insert insert",
        4: "insert delete update",
        9: "update",
    }
    feed = [
        make_order_change(
            10 * order_id + step, operation, order_id, datetime(2026, 1, 1 + step)
        )
        for order_id, operations in histories.items()
        for step, operation in enumerate(operations.split())
    ]
    violations = completeness.dq_change_feed(
        spark, build_shop(orders=[order(9)], order_changes=feed * 2)
    )
    assert_same_rows(
        violations.collect(),
        [("never_inserted", 2), ("inserted_twice", 3), ("revived", 4)],
    )


def test_lifetime_value_counts_all_orders_but_only_completed_spend(spark, shop):
    ranked = summaries.customer_lifetime_value_top(spark, shop)
    assert_same_rows(
        collect_columns(
            ranked,
            "value_rank",
            "customer_id",
            "total_orders",
            "total_spent",
            "avg_order_value",
        ),
        [
            (1, 1, 4, 120.0, 40.0),
            (2, 2, 1, 10.0, 10.0),
            (3, 3, 0, 0.0, None),
            (4, 4, 0, 0.0, None),
        ],
    )


def test_review_summaries_deduplicate_resent_rows_but_count_copies_with_new_id(
    spark, shop
):
    by_product = collect_columns(
        summaries.product_review_summary(spark, shop),
        "product_id",
        "review_count",
        "avg_rating",
    )
    assert_same_rows(by_product, [(1, 3, 4.0), (2, 0, None), (3, 1, 4.0), (4, 0, None)])
    assert_same_rows(
        reviews.ratings_by_category(spark, shop).collect(),
        [("Books", 2, 1, 3, 4.0, 2, 1), ("Sports", 2, 1, 1, 4.0, 1, 0)],
    )


def test_state_comparison_ignores_case_and_surrounding_whitespace(spark, build_shop):
    shop = build_shop(
        customers=[
            customer(1),
            customer(2, state=" tx "),
            customer(3, state=" "),
            customer(4, state="NY"),
        ],
        orders=[
            *[order(1, 1, 10.0, shipping_state="tx")] * 2,
            order(2, 2, 0.1, shipping_state="NY"),
            order(3, 2, None, shipping_state=None),
            order(4, 3, 5.0),
            order(5, 4, 7.0, status="Cancelled"),
            order(6, 99, 9.0),
        ],
    )
    assert_same_rows(
        revenue.revenue_by_state(spark, shop).collect(),
        [("TX", 2, 2, 3, 10.1, 1), (None, 1, 1, 1, 5.0, 0), ("NY", 1, 0, 0, 0.0, 0)],
    )


def test_best_sellers_report_share_of_category_total_and_break_ties_by_lowest_id(
    spark, build_shop
):
    shop = build_shop(
        products=[*map(product, range(1, 13)), product(13, category=None)],
        orders=[order(1)],
        order_items=[
            line(n, 1, n, total) for n, total in enumerate([*[10.0] * 11, 90.0, 0.0], 1)
        ],
    )
    actual = collect_columns(
        products.best_sellers_by_category(spark, shop),
        "product_id",
        "category_rank",
        "category_share",
    )
    assert_same_rows(
        actual,
        [(12, 1, 0.45), *((n, n + 1, 0.05) for n in range(1, 10)), (13, 1, None)],
    )


def test_products_below_three_stars_are_listed_with_business_impact(spark, build_shop):
    shop = build_shop(
        products=[product(1), product(2), product(3, cost=None), product(4)],
        orders=[order(1), order(2, status="Returned")],
        order_items=[line(1, 1, 1), line(2, 2, 1, quantity=3)],
        reviews=[
            make_review(1, 1, 1),
            make_review(2, 1, 4),
            make_review(3, 1, None),
            make_review(4, 2, 3),
            make_review(5, 3, 0),
        ],
    )
    assert_same_rows(
        products.low_rated_products(spark, shop).collect(),
        [(1, "Books", 2, 2.5, 10.0, 3, 35.0), (3, "Books", 1, 0.0, 0.0, 0, None)],
    )


def test_null_and_duplicate_key_checks_count_raw_rows(spark, shop):
    null_counts = checks.dq_null_required(spark, shop).collect()
    assert len(null_counts) == 43
    assert [row for row in null_counts if not row.passed] == [
        ("reviews", "review_text", 5, 1, False)
    ]
    assert_same_rows(
        checks.dq_duplicate_keys(spark, shop).collect(),
        [(table, 1, 2, True) for table in ("orders", "order_items", "reviews")],
    )


def test_unique_email_check_flags_only_exact_matches(spark, build_shop):
    emails = [
        "kim@example.com",
        "KIM@example.com",
        "kim@example.com ",
        "kim@example.com",
        None,
        None,
        "",
        "",
    ]
    shop = build_shop(
        customers=[
            customer(customer_id, email=email)
            for customer_id, email in enumerate(emails, 1)
        ]
    )
    assert_same_rows(
        checks.dq_unique_email(spark, shop).collect(),
        [
            ("kim@example.com", 2, 1, 4, date(2024, 1, 1)),
            ("", 2, 7, 8, date(2024, 1, 1)),
        ],
    )


def test_unused_records_check_flags_only_unreferenced_records(spark, build_shop):
    shop = build_shop(
        products=[product(1), product(2)],
        customers=[customer(1), customer(2)],
        orders=[order(1, status="Cancelled"), *[order(2, None)] * 2],
        order_items=[line(1, 99, 1), line(2, 1, None)],
    )
    assert_same_rows(
        collect_columns(checks.dq_unused_records(spark, shop), "finding", "row_id"),
        [("unsold_product", 2), ("empty_order", 2), ("inactive_customer", 2)],
    )


def test_multi_category_order_counts_in_each_category(spark, shop):
    assert_same_rows(
        expectations.order_value_by_category_presence(spark, shop).collect(),
        [("Books", 3, 100 / 3, 2, 55.0, False), ("Sports", 3, 170 / 3, 2, 20.0, True)],
    )


def test_distributions_include_expected_values_with_zero_count(spark, shop):
    discounts = expectations.discount_distribution(spark, shop)
    assert_same_rows(
        collect_columns(discounts, "discount", "line_count", "deviation", "passed"),
        [
            (0.0, 5, 5 / 6 - 0.7, False),
            (0.1, 0, -0.2, False),
            (0.2, 0, -0.08, False),
            (0.25, 1, 1 / 6 - 0.02, False),
        ],
    )
    assert_same_rows(
        collect_columns(
            expectations.rating_distribution(spark, shop),
            "rating",
            "review_count",
            "deviation",
        ),
        [(5, 2, 0.1), (4, 1, -0.05), (3, 0, -0.15), (2, 1, 0.15), (1, 0, -0.05)],
    )


def test_order_status_mix_groups_by_status_and_by_payment_method(spark, shop):
    assert_same_rows(
        expectations.order_status_mix(spark, shop).collect(),
        [
            ("status", "Completed", 4, 130.0, 0.8, 0.8),
            ("status", "Returned", 1, 80.0, 0.2, 0.05),
            ("payment_method", "Debit", 5, 210.0, 1.0, 0.15),
        ],
    )


def test_selection_weights_scale_with_price_percentile(spark, shop):
    # The percentiles are 0.25, 0.625, 0.625 and 1.
    regular = [0.66, 1.19625, 1.19625, 1.08]
    high_spender = [0.9, 1.69125, 1.69125, 1.56]
    weights = pricing.product_selection_weight(spark, shop)
    assert_same_rows(
        collect_columns(weights, "product_id", "regular_weight", "high_spender_weight"),
        [(i + 1, regular[i] / 4.1325, high_spender[i] / 5.8425) for i in range(4)],
    )


def test_cross_sell_exclusion_requires_completed_purchase_in_target_category(
    spark, build_shop
):
    shop = build_shop(
        products=[
            product(1, category="Electronics"),
            product(2, category="Home & Garden"),
            product(3),
        ],
        customers=[customer(1), customer(2), customer(3)],
        orders=[
            order(1, 1),
            order(2, 1, status="Returned"),
            order(3, 2),
            order(4, 2),
            order(5, 3, status="Cancelled"),
        ],
        order_items=[
            line(line_id, *order_product)
            for line_id, order_product in enumerate(
                [(1, 1), (1, 1), (1, 3), (2, 2), (3, 1), (4, 2), (5, 1)]
            )
        ],
    )
    assert campaigns.cross_sell_targets(spark, shop).collect() == [
        (1, "kim1@example.com", 1, 20.0, date(2024, 6, 1))
    ]


@pytest.fixture(scope="module")
def basket_shop(build_shop) -> str:
    """Build a shop with twenty baskets of known products and one order containing only an unknown product."""
    baskets = [*[(1, 2, 3)] * 10, *[(1, 1, 4)] * 5, *[(2, 4)] * 4, (3, 99), (99,)]
    order_products = [
        (order_id, product_id)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    return build_shop(
        products=[
            product(1),
            product(2),
            product(3, category="Sports"),
            product(4, category=None),
        ],
        orders=map(order, range(len(baskets))),
        order_items=[
            line(line_id, *pair) for line_id, pair in enumerate(order_products)
        ],
    )


def test_bundle_requires_at_least_five_shared_baskets(spark, basket_shop):
    assert_same_rows(
        bundles.product_bundles(spark, basket_shop).collect(),
        [
            (1, 2, 10, 15, 14, 10 / 15, 10 / 14, 200 / 210, False),
            (1, 3, 10, 15, 11, 10 / 15, 10 / 11, 200 / 165, True),
            (2, 3, 10, 14, 11, 10 / 14, 10 / 11, 200 / 154, True),
            (1, 4, 5, 15, 9, 5 / 15, 5 / 9, 100 / 135, False),
        ],
    )


def test_itemset_is_maximal_only_without_frequent_superset(spark, basket_shop):
    assert sorted(bundles.frequent_product_sets(spark, basket_shop).collect()) == [
        ([1, 2], 2, 10, 0.5, False),
        ([1, 2, 3], 3, 10, 0.5, True),
        ([1, 3], 2, 10, 0.5, False),
        ([2, 3], 2, 10, 0.5, False),
    ]
