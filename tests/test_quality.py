"""Test that valid data passes every quality check and that each defect fails only the intended checks."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from tests.building import (
    make_valid_tables,
    customer,
    line,
    order,
    product,
    make_review,
)
from tests.comparing import assert_same_rows, collect_columns
from tillroll.quality import (
    audit,
    checks,
    completeness,
    expectations,
    labels,
    review_checks,
)
from tillroll.sources.store import StoredTable


def test_valid_data_passes_and_report_is_stored_with_timestamp(
    spark, build_shop, tmp_path
):
    shop = build_shop(**make_valid_tables())
    assert checks.dq_check_constraints(spark, shop).filter("NOT passed").collect() == []
    report_df = audit.data_quality_report(spark, shop, str(tmp_path))
    assert {row.status for row in report_df.collect()} == {None, "PASS"}
    [(generated_at,)] = set(
        collect_columns(
            StoredTable(spark, str(tmp_path), audit.REPORT_TABLE).read(), "generated_at"
        )
    )
    assert abs(datetime.now() - generated_at) < timedelta(minutes=10)


def test_check_constraints_flag_values_just_out_of_bounds(spark, build_shop):
    shop = build_shop(
        products=[
            *(
                product(n, price=100.0, cost=cost)
                for n, cost in enumerate([80.0, 50.0, 80.01, 49.99, None])
            ),
            product(5, price=0.0, cost=-0.01),
            product(6, price=0.0, cost=0.0, stock_quantity=-1),
        ],
        customers=[
            customer(n, email=email) for n, email in enumerate(["@.", "a.b@c", None])
        ],
        orders=[
            order(1, 1, 0.0, order_date=date(2023, 1, 1), status=None),
            order(
                2,
                1,
                -0.01,
                order_date=date(2022, 12, 31),
                status="completed",
                payment_method="Cash",
            ),
        ],
        order_items=[
            line(1, total=0.0, unit_price=5.0, discount=1.0),
            line(2, total=0.32, unit_price=0.35, discount=0.1),
            *[line(3, total=-0.01, quantity=0, unit_price=0.0, discount=1.01)] * 2,
        ],
        reviews=[
            make_review(1, 1, 1),
            make_review(2, 1, 6, review_date=date(2022, 12, 31)),
        ],
    )
    invalid_counts = dict(
        collect_columns(
            checks.dq_check_constraints(spark, shop), "rule_name", "invalid_count"
        )
    )
    assert len(invalid_counts) == 17
    assert invalid_counts == dict.fromkeys(invalid_counts, 1) | {
        "price_positive": 2,
        "margin_range": 2,
    }


def test_one_cent_line_mismatch_passes_unless_tolerance_is_lowered(spark, build_shop):
    shop = build_shop(
        order_items=[
            line(1, total=1.11, unit_price=1.1),
            line(2, total=1.08, unit_price=1.1),
        ]
    )
    assert collect_columns(
        checks.dq_business_rule_violations(spark, shop), "row_id", "observed"
    ) == [(2, -0.02)]
    assert checks.dq_business_rule_violations(spark, shop, allowance=0.0).count() == 2


def test_repeat_purchase_after_review_is_reported_but_review_stays_verified(
    spark, build_shop
):
    shop = build_shop(
        orders=[
            order(month, order_date=date(2024, month, 1), status="Cancelled")
            for month in (7, 8, 9)
        ],
        order_items=[line(1, 7), line(2, 8), line(3, 9), line(4, 9)],
        reviews=[
            make_review(1),
            make_review(2, review_date=date(2024, 6, 30)),
            make_review(3, customer_id=2),
        ],
    )
    flagged_reviews_df = review_checks.dq_review_date_after_order(spark, shop)
    assert_same_rows(
        collect_columns(
            flagged_reviews_df, "review_id", "later_lines", "next_order_date"
        ),
        [(1, 3, date(2024, 8, 1)), (2, 4, date(2024, 7, 1))],
    )
    assert_same_rows(
        collect_columns(
            review_checks.dq_review_purchase_check(spark, shop), "review_id", "verdict"
        ),
        [(1, "verified"), (2, "before_first_purchase"), (3, "never_bought")],
    )


def test_revenue_concentration_truncates_ties_at_top_n_cutoff(spark, build_shop):
    totals = [40.0, 18.0, 18.0, 18.0]
    shop = build_shop(
        customers=[customer(n) for n in range(14)],
        orders=[*(order(n, n) for n in range(4)), order(4, None)],
        order_items=[
            line(n, n, 1, total) for n, total in enumerate([*totals, 6.0, 1000.0])
        ],
    )
    assert_same_rows(
        expectations.revenue_concentration(spark, shop).collect(),
        [(14, 2, 58.0, 100.0, 0.58, True)],
    )


def test_label_variants_suggests_corrections_only_for_close_matches(spark, build_shop):
    statuses = ["Completed", " COMPLETED", "Canceled", "Canceled", "Lost", None]
    shop = build_shop(
        orders=[order(n, status=status) for n, status in enumerate(statuses)]
    )
    assert_same_rows(
        collect_columns(
            labels.dq_label_variants(spark, shop), "value", "row_count", "suggestion"
        ),
        [
            (" COMPLETED", 1, "Completed"),
            ("Canceled", 2, "Cancelled"),
            ("Lost", 1, None),
        ],
    )


def test_volume_anomalies_detects_daily_drop_and_spike(spark, build_shop):
    daily_counts = [30, 32, 28, 0, 31, 45, 30, 95]
    order_dates = [
        date(2024, 6, 1 + day)
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    shop = build_shop(
        orders=[order(n, order_date=day) for n, day in enumerate(order_dates)]
    )
    assert_same_rows(
        completeness.dq_volume_anomalies(spark, shop, days=3).collect(),
        [(date(2024, 6, 4), 0, 30.0, "drop"), (date(2024, 6, 8), 95, 31.0, "spike")],
    )
