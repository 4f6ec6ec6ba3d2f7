"""Tests for analytics edge cases and query parameters against hand-calculated results."""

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
from tillroll import Shop
from tillroll.analytics import (
    assortment,
    customers,
    headline,
    products,
    revenue,
    reviews,
    summaries,
    trends,
)
from tillroll.analytics.fulfilment import fulfilment_on_time
from tillroll.schema import ORDERS


def test_top_customers_break_ties_by_id_and_categories_by_name(spark, build_shop):
    shop = build_shop(
        customers=[customer(1, last_name=None), customer(2), customer(3)],
        products=[product(1, category="Sports"), product(2, category="Books")],
        orders=[
            order(1, 3, 20.01),
            *[order(2, 2, 10.0, order_date=date(2024, 2, 1))] * 2,
            order(3, 2, 10.01, order_date=date(2024, 3, 1)),
            order(4, 2, 500.0, status="Returned"),
            order(5, 1, 30.0, order_date=None),
            order(6, 99, 1000.0),
        ],
        order_items=[*[line(1, 2, 1)] * 2, line(2, 3, 2), line(3, 4, 1, 500.0)],
    )
    assert [
        tuple(row)
        for row in headline.high_value_customers(spark, shop, top=2).collect()
    ] == [
        (1, None, 30.0, 1, 30.0, None, None, 0, "N/A"),
        (
            2,
            "Kim Number2",
            20.01,
            2,
            10.01,
            date(2024, 2, 1),
            date(2024, 3, 1),
            29,
            "Books",
        ),
    ]


def test_review_join_does_not_fan_out_sales(spark, build_shop):
    shop = build_shop(
        products=[product(1), product(2), product(3)],
        orders=[order(1)],
        order_items=[
            line(1, 1, 1, 27.0, quantity=3, unit_price=10.0, discount=0.1),
            line(2, 1, 2, 2.0),
        ],
        reviews=[
            make_review(1, 1, 5),
            make_review(2, 1, 5),
            make_review(3, 1, None),
            make_review(4, 2, 1),
            make_review(5, 3, 1),
        ],
    )
    result_df = headline.product_performance_by_category(spark, shop)
    assert_same_rows(result_df.collect(), [("Books", 2, 29.0, 4, 8.0, 3.67, 4, 14.5)])


def test_trends_cover_twelve_calendar_months_and_measure_growth_across_gaps(
    spark, build_shop
):
    amounts = {
        date(2023, 12, 31): 7.0,
        date(2024, 1, 1): 0.0,
        date(2024, 2, 9): 80.0,
        date(2024, 12, 1): 79.9,
    }
    shop = build_shop(
        orders=[
            order(day.toordinal(), 1, total, order_date=day)
            for day, total in amounts.items()
        ]
    )
    assert collect_columns(
        headline.monthly_revenue_trends(spark, shop),
        "year_month",
        "month_over_month_growth",
    ) == [
        ("2024-01", None),
        ("2024-02", None),
        ("2024-12", -0.13),
    ]
    assert collect_columns(
        headline.monthly_revenue_trends(spark, shop, months=1), "year_month"
    ) == [("2024-12",)]
    summary_df = revenue.executive_summary(spark, shop)
    assert collect_columns(
        summary_df,
        "total_revenue",
        "window_revenue",
        "peak_month",
        "trough_month",
        "last_over_first",
    ) == [(166.9, 159.9, "2024-02", "2024-01", None)]


def test_cohort_averages_are_per_customer_and_rate_at_threshold_is_not_outlier(
    spark, build_shop
):
    shop = build_shop(
        customers=[customer(n) for n in range(10)],
        orders=[order(n, n % 7, 5.0) for n in range(8)],
    )
    assert_same_rows(
        headline.customer_cohorts(spark, shop).collect(),
        [("2024-01", 10, 7, 70.0, 4.0, 0.8)],
    )
    assert customers.cohort_outliers(spark, shop).collect() == []
    assert collect_columns(
        customers.cohort_outliers(spark, shop, low=70.01), "non_buyers", "flag"
    ) == [(3, "low")]


def test_rating_buckets_include_lower_bound(spark, build_shop):
    shop = build_shop(
        products=[product(n) for n in range(7)],
        orders=[order(1)],
        order_items=[line(n, 1, n) for n in range(7)],
        reviews=[make_review(n, n, n) for n in range(6)],
    )
    buckets = collect_columns(
        headline.rating_impact_on_sales(spark, shop), "rating_bucket", "product_count"
    )
    assert buckets == [("1-2", 2), ("2-3", 1), ("3-4", 1), ("4-5", 2)]


def test_monthly_summaries_weight_average_by_line_item_or_by_order(spark, build_shop):
    shop = build_shop(
        orders=[order(1, 1, 30.0), order(2, 1, 10.0), order(3, 1, 999.0)],
        order_items=[line(1, 1), line(2, 1), line(3, 1), line(4, 2)],
    )
    assert_same_rows(
        summaries.monthly_sales_summary(spark, shop).collect(),
        [("2024-06", 2, 1, 40.0, 25.0)],
    )
    assert_same_rows(
        summaries.monthly_sales_summary_per_order(spark, shop).collect(),
        [("2024-06", 2, 1, 40.0, 20.0)],
    )


def test_large_order_with_many_line_items_does_not_overflow(spark, build_shop):
    shop = build_shop(
        orders=[order(1, 1, 2e13)], order_items=[line(n) for n in range(5000)]
    )
    assert collect_columns(
        summaries.monthly_sales_summary(spark, shop), "avg_order_value"
    ) == [(2e13,)]


def test_max_int_quantity_does_not_overflow(spark, build_shop):
    order_items = [line(1, total=1.0, quantity=2**31 - 1, unit_price=1e9)]
    shop = build_shop(
        products=[product(1, cost=1e9)], orders=[order(1)], order_items=order_items
    )
    assert collect_columns(
        headline.product_performance_by_category(spark, shop), "avg_unit_price"
    ) == [(1e9,)]
    assert_same_rows(
        collect_columns(products.profit_by_category(spark, shop), "cost_of_goods"),
        [((2**31 - 1) * 1e9,)],
    )


def test_correlation_with_constant_column_is_null(spark, build_shop):
    shop = build_shop(
        products=[product(n, price=0.1) for n in (1, 2, 3)],
        orders=[order(1)],
        order_items=[line(n, 1, n, 10.0 - n) for n in (1, 2, 3)],
        reviews=[make_review(n, n, n) for n in (1, 2, 3)],
    )
    assert_same_rows(
        reviews.rating_sales_correlation(spark, shop).collect(),
        [
            ("all", None, 3, None, -1.0, None),
            ("category", "Books", 3, None, -1.0, None),
        ],
    )


def test_tied_customer_metrics_get_same_rfm_score(spark, build_shop):
    shop = build_shop(
        customers=[customer(n) for n in range(4)],
        orders=[
            order(n, n, total, order_date=date(2024, 6, 1 + n))
            for n, total in enumerate([9.0, 5.0, 5.0, 1.0])
        ],
    )
    segments = collect_columns(
        customers.customer_segments(spark, shop), "customer_id", "segment"
    )
    assert_same_rows(segments, [(0, "114"), (1, "212"), (2, "312"), (3, "411")])


def test_stock_cover_uses_recent_sales_window(spark, build_shop):
    shop = build_shop(
        products=[product(1, stock_quantity=6)],
        orders=[order(day, order_date=date(2024, 6, day)) for day in (1, 2, 11)],
        order_items=[line(1, 1, quantity=9), line(2, 2, quantity=3)],
    )
    assert_same_rows(
        products.inventory_turnover(spark, shop, recent_days=10).collect(),
        [(1, 6, 12, 3, 2.0, 20.0)],
    )


def test_products_with_equal_revenue_get_same_abc_class(spark, build_shop):
    revenues = [80.0, 8.0, 8.0, 4.0, -3.0]
    shop = build_shop(
        products=[product(n) for n in range(6)],
        orders=[order(1)],
        order_items=[line(n, 1, n, total) for n, total in enumerate(revenues)],
    )
    classes = collect_columns(
        assortment.product_abc_classes(spark, shop), "product_id", "abc_class"
    )
    assert_same_rows(classes, enumerate("ABBCCC"))


def test_top_rated_trend_uses_only_reviews_from_prior_months(spark, build_shop):
    shop = build_shop(
        products=[product(1)],
        orders=[order(month, order_date=date(2024, month, 20)) for month in (1, 2, 3)],
        order_items=[line(month, month) for month in (1, 2, 3)],
        reviews=[
            make_review(1, 1, 4, review_date=date(2024, 1, 5)),
            make_review(2, 1, 3, review_date=date(2024, 2, 5)),
        ],
    )
    assert_same_rows(
        collect_columns(
            trends.top_rated_revenue_trend(spark, shop),
            "year_month",
            "top_rated_revenue",
            "unrated_revenue",
        ),
        [("2024-01", 0.0, 10.0), ("2024-02", 10.0, 0.0), ("2024-03", 0.0, 0.0)],
    )


def test_fulfilment_counts_due_orders_and_excludes_cancelled(spark, build_shop):
    def make_timestamp(hour: int) -> datetime:
        return datetime(2026, 1, 4, hour)

    shop = build_shop(
        order_changes=[
            *(
                make_order_change(
                    n, "insert", n, make_timestamp(1), status="Processing"
                )
                for n in (1, 2, 3, 4)
            ),
            make_order_change(5, "update", 1, make_timestamp(3)),
            make_order_change(6, "update", 2, make_timestamp(4)),
            make_order_change(7, "update", 3, make_timestamp(2), status="Cancelled"),
            make_order_change(8, "insert", 5, make_timestamp(3)),
        ]
    )
    assert_same_rows(
        fulfilment_on_time(spark, shop, hours=2).collect(),
        [(date(2025, 12, 29), 3, 1, 1, 1 / 3, False)],
    )


def test_completion_before_placement_leaves_order_open(spark, build_shop):
    changes = [
        make_order_change(1, "update", 1, datetime(2026, 1, 1), status="Completed"),
        make_order_change(2, "delete", 1, datetime(2026, 1, 2)),
        make_order_change(3, "insert", 1, datetime(2026, 1, 10), status="Processing"),
        make_order_change(4, "insert", 2, datetime(2026, 2, 1), status="Processing"),
    ]
    weekly_df = fulfilment_on_time(spark, build_shop(order_changes=changes))
    assert collect_columns(weekly_df, "due_orders", "on_time_orders", "still_open") == [
        (1, 0, 1)
    ]


def test_queries_accept_caller_provided_dataframes(spark):
    orders_df = spark.createDataFrame([order(n, 1, 0.1) for n in range(3)], ORDERS.ddl)
    monthly_df = headline.monthly_revenue_trends(
        spark, Shop.from_frames(spark, orders=orders_df)
    )
    assert collect_columns(monthly_df, "total_revenue") == [(0.3,)]


def test_missing_export_raises_path_not_found(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        headline.monthly_revenue_trends(spark, str(tmp_path))
