"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.comparing import fetch_sql_rows
from tillroll import Shop
from tillroll.analytics import estimates
from tillroll.sources.duckdb_sql import SHOP_SQL


@pytest.fixture(params=["large_shop", "hot_shop", "empty_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_buyers_are_within_five_percent(spark, shop):
    exact = fetch_sql_rows(
        shop,
        f"""{SHOP_SQL}
        SELECT ['month_category', 'month', 'category', 'all'][grouping(month, category) + 1], month, category,
            count(DISTINCT customer_id) AS buyers
        FROM purchased_lines JOIN products USING (product_id) WHERE month IS NOT NULL AND category IS NOT NULL
        GROUP BY CUBE (month, category) HAVING buyers > 0""",
    )
    estimated = {
        tuple(row[:3]): row.buyers
        for row in estimates.approx_distinct_buyers(spark, shop).collect()
    }
    assert estimated == {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=3) for row in exact
    }


def test_percentiles_are_observed_amounts_within_rank_tolerance(spark, shop):
    amounts_by_month = dict(
        fetch_sql_rows(
            shop,
            f"""{SHOP_SQL} SELECT month, list(total_amount::DOUBLE ORDER BY total_amount) FROM purchases
            WHERE month IS NOT NULL AND total_amount IS NOT NULL GROUP BY month""",
        )
    )
    rows = estimates.approx_order_value_percentiles(spark, shop).collect()
    assert {row.year_month: row.order_count for row in rows} == {
        month: len(values) for month, values in amounts_by_month.items()
    }
    for row in rows:
        amounts = amounts_by_month[row.year_month]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in amounts
            assert (
                bisect_left(amounts, estimate) <= (quantile + 0.002) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, estimate) >= (quantile - 0.002) * len(amounts) - 1
            )


def assert_frequent_within_bounds(
    rows: list, exact_counts: dict[int, int], total: int, share: float
) -> None:
    reported_ids = {row.product_id for row in rows}
    assert reported_ids >= {
        product_id
        for product_id, count in exact_counts.items()
        if count >= share * total
    }
    for row in rows:
        assert row.total_lines == total
        assert exact_counts[row.product_id] >= 0.8 * share * total
        assert abs(row.est_lines - exact_counts[row.product_id]) <= 0.2 * share * total


def test_rejects_share_too_small_for_sketch(spark, empty_shop):
    with pytest.raises(ValueError, match="exact"):
        estimates.approx_frequent_products(spark, empty_shop, 0.00001)


@pytest.mark.parametrize(("share", "plain_counts"), [(0.001, False), (0.00001, True)])
def test_finds_all_frequent_products(spark, shop, share, plain_counts):
    exact_counts = dict(
        fetch_sql_rows(
            shop,
            "SELECT product_id, count(product_id) FROM shop_order_items GROUP BY ALL",
        )
    )
    exact_counts.pop(None, None)
    rows = estimates.approx_frequent_products(
        spark, shop, share, plain_counts
    ).collect()
    assert_frequent_within_bounds(rows, exact_counts, sum(exact_counts.values()), share)


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    total = 2_000_000
    product_id_expr = "CASE WHEN id % 1000 = 0 THEN -1 WHEN id < 2003 THEN -2 WHEN id % 2000 = 1 THEN -3 ELSE id END"
    constant_columns = [
        "1L AS order_id",
        "1 AS quantity",
        "1D AS unit_price",
        "0D AS discount",
        "1D AS line_total",
    ]
    items_df = spark.range(total).selectExpr(
        "id AS order_item_id", f"{product_id_expr} AS product_id", *constant_columns
    )
    rows = estimates.approx_frequent_products(
        spark, Shop.from_frames(spark, order_items=items_df)
    ).collect()
    assert_frequent_within_bounds(rows, {-1: 2000, -2: 2000, -3: 998}, total, 0.001)
