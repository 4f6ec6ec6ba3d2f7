"""Tests that table maintenance jobs are idempotent and independent of how their input is batched."""

from __future__ import annotations

from datetime import date, datetime

from tests.building import (
    make_order_change,
    make_valid_tables,
    customer,
    line,
    order,
    product,
    make_review,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_columns
from tests.odd_shop import generate_dirty_tables
from tillroll import open_snapshot
from tillroll.analytics.customers import customer_profiles
from tillroll.analytics.duckdb_sql import PRODUCT_PERFORMANCE_BY_CATEGORY_SQL
from tillroll.analytics.headline import product_performance_by_category
from tillroll.plans import housekeeping, order_changes
from tillroll.plans.duckdb_sql import ORDERS_UPSERT_SQL
from tillroll.plans.order_history import OrderHistory, order_history_build
from tillroll.quality.checks import dq_orphan_rows
from tillroll.schema import SHOP_TABLES
from tillroll.sources.store import StoredTable, list_current_folders


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(2026, 1, 1, hour)


def test_upsert_handles_out_of_order_and_replayed_batches(
    spark, build_shop, odd_shop, tmp_path
):
    tables = generate_dirty_tables(seed=1)
    for offset in (2, 0, 1, 0):
        batch = build_shop(
            orders=tables["orders"], order_changes=tables["order_changes"][offset::3]
        )
        merged_df = order_changes.orders_upsert(spark, batch, str(tmp_path))
    assert_matches_sql(merged_df, odd_shop, ORDERS_UPSERT_SQL)


def test_deleted_order_is_restored_by_newer_insert_but_not_stale_update(
    spark, build_shop, tmp_path
):
    steps = [
        (make_order_change(2, "delete", 1, timestamp_at_hour(2)), []),
        (make_order_change(3, "update", 1, timestamp_at_hour(1)), []),
        (
            make_order_change(4, "insert", 1, timestamp_at_hour(2), status=None),
            [(None, 4)],
        ),
    ]
    for change, expected in steps:
        shop = build_shop(orders=[order(1)], order_changes=[change])
        merged_df = order_changes.orders_upsert(spark, shop, str(tmp_path))
        assert collect_columns(merged_df, "status", "last_change_id") == expected


def test_refresh_rewrites_only_affected_months(spark, build_shop, tmp_path):
    shop = build_shop(
        orders=[order(month, order_date=date(2024, month, 5)) for month in (1, 2)],
        order_changes=[
            make_order_change(
                1,
                "update",
                2,
                timestamp_at_hour(1),
                order_date=date(2024, 3, 5),
                total_amount=12.5,
            )
        ],
    )
    for _ in range(2):
        assert_same_rows(
            order_changes.monthly_revenue_refresh(spark, shop, str(tmp_path)).collect(),
            [
                ("2024-01", 10.0, 10.0, 1, 1, False),
                ("2024-02", 10.0, 0.0, 0, 0, True),
                ("2024-03", 0.0, 12.5, 1, 1, True),
            ],
        )
        latest_write_df = spark.read.parquet(
            list_current_folders(spark, str(tmp_path / "monthly_revenue"))[-1]
        )
        assert_same_rows(
            collect_columns(latest_write_df, "month"),
            [(date(2024, 2, 1),), (date(2024, 3, 1),)],
        )


def test_purge_cascades_to_order_items_and_reviews_and_keeps_referenced_parents(
    spark, build_shop, tmp_path
):
    before_cutoff = date(2024, 4, 30)
    cutoff = date(2024, 5, 1)
    shop = build_shop(
        products=[product(1), product(2), product(3), product(4, created_date=None)],
        customers=[customer(1), customer(2)],
        orders=[order(1, 1, order_date=before_cutoff), order(2, 2, order_date=cutoff)],
        order_items=[line(1, 1, 1), line(2, 2, 2), line(3, 99, 3)],
        reviews=[
            make_review(1, 1, customer_id=2),
            make_review(2, 2, customer_id=1),
            make_review(3, 2, customer_id=None),
        ],
    )
    housekeeping.cascading_purge(spark, shop, str(tmp_path), cutoff=cutoff)
    purged_shop = open_snapshot(spark, str(tmp_path))
    remaining_ids = [
        sorted(row[0] for row in purged_shop.rows(table).collect())
        for table in SHOP_TABLES
    ]
    assert remaining_ids == [[2, 3, 4], [2], [2], [2, 3], [3]]


def test_purge_creates_no_orphans_and_is_idempotent(spark, odd_shop, tmp_path):
    housekeeping.cascading_purge(spark, odd_shop, str(tmp_path))
    purged_shop = open_snapshot(spark, str(tmp_path))
    assert set(dq_orphan_rows(spark, purged_shop).collect()) < set(
        dq_orphan_rows(spark, odd_shop).collect()
    )
    rerun_df = housekeeping.cascading_purge(spark, purged_shop)
    assert collect_columns(rerun_df, "rows_deleted") == [(0,)] * 5


def test_query_results_match_between_snapshot_and_exports(spark, odd_shop, tmp_path):
    housekeeping.deduplicated_snapshot(spark, odd_shop, str(tmp_path))
    categories_df = product_performance_by_category(
        spark, open_snapshot(spark, str(tmp_path))
    )
    assert_matches_sql(categories_df, odd_shop, PRODUCT_PERFORMANCE_BY_CATEGORY_SQL)


def test_rollup_stores_orders_with_recomputed_totals(spark, build_shop, tmp_path):
    shop = build_shop(
        orders=[order(1), order(1), order(2)],
        order_items=[line(1, total=0.1), line(2, total=0.2)],
    )
    housekeeping.order_total_rollup(spark, shop, str(tmp_path))
    stored_df = StoredTable(spark, str(tmp_path), "orders").read().orderBy("order_id")
    assert [row.asDict() for row in stored_df.collect()] == [
        order(1, 1, 0.3),
        order(2, 1, 0.0),
    ]


def test_new_profiles_overwrite_stored_profiles(spark, build_shop, tmp_path):
    shop = build_shop(**make_valid_tables())
    for loyalty_spend, is_member in ((10.0, True), (10.01, False)):
        customer_profiles(spark, shop, str(tmp_path), loyalty_spend)
        stored_df = StoredTable(spark, str(tmp_path), "customer_profiles").read()
        assert collect_columns(stored_df, "customer_id", "loyalty_member") == [
            (1, is_member)
        ]


def test_history_applies_late_arriving_changes_in_event_time_order(
    spark, build_shop, tmp_path
):
    days = [datetime(2026, 1, day) for day in range(1, 5)]
    changes = [
        make_order_change(1, "update", 1, days[0], status="Returned"),
        make_order_change(2, "delete", 1, days[1]),
        make_order_change(3, "insert", 1, days[2], status="Processing"),
    ]
    for batch in (changes[2:], changes[1:2] * 2, changes[:1], changes):
        shop = build_shop(orders=[order(1), order(2)], order_changes=batch)
        versions_df = order_history_build(spark, shop, str(tmp_path))
    assert_same_rows(
        collect_columns(
            versions_df,
            "order_id",
            "version_no",
            "change_id",
            "valid_from",
            "valid_to",
            "status",
        ),
        [
            (1, 1, None, None, days[0], "Completed"),
            (1, 2, 1, days[0], days[1], "Returned"),
            (1, 3, 3, days[2], None, "Processing"),
            (2, 1, None, None, None, "Completed"),
        ],
    )
    history = OrderHistory(spark, str(tmp_path))
    statuses = [
        collect_columns(history.as_of(day).filter("order_id = 1"), "status")
        for day in (datetime(2025, 1, 1), *days)
    ]
    assert statuses == [
        [("Completed",)],
        [("Returned",)],
        [],
        [("Processing",)],
        [("Processing",)],
    ]
