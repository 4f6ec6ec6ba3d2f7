"""Tests for load job output, error reporting and recovery on rerun.

The malformed records are synthetic test data.
"""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql.functions import lit

from tests.building import (
    make_valid_tables,
    make_csv_file,
    customer,
    make_delivery_tables,
    line,
    order,
    product,
    record,
)
from tests.comparing import assert_same_rows, collect_columns
from tests.odd_shop import generate_dirty_tables
from tillroll import open_shop
from tillroll.analytics.headline import monthly_revenue_trends
from tillroll.analytics.products import discount_effectiveness
from tillroll.analytics.summaries import product_sales_summary
from tillroll.ingest import loads, reload
from tillroll.ingest.errors import csv_load_errors
from tillroll.ingest.target import LOAD_REPORT, QUALITY_REPORT, QUARANTINE, LoadTarget
from tillroll.jobs import JOBS_BY_TOPIC
from tillroll.operators.combine import union_by_name
from tillroll.plans.end_to_end import csv_to_insights
from tillroll.quality.audit import audit
from tillroll.schema import CUSTOMERS, ORDERS, PRODUCTS, SHOP_TABLES
from tillroll.session import map_concurrently
from tillroll.sources import deliveries as delivery_sources


def delivery(name: str, **overrides) -> list[dict]:
    """Build the CSV files for a valid delivery, overriding the given tables."""
    return [
        make_csv_file(name, table, rows)
        for table, rows in (make_valid_tables() | overrides).items()
    ]


def count_stored_rows(target: LoadTarget, delivery_name: str) -> list[int]:
    return [target.shop(delivery_name).stored(table).count() for table in SHOP_TABLES]


def test_invalid_record_is_quarantined_with_its_children_and_rerun_is_idempotent(
    spark, build_shop, tmp_path
):
    invalid_customer = customer(2, email="nowhere")
    orphan_order = order(2, 2)
    orphan_item = line(2, 2)
    files = delivery(
        "north",
        customers=[customer(1), invalid_customer],
        orders=[order(1), orphan_order, order(1)],
        order_items=[line(1), orphan_item, '3,"cut'],
    )
    source = build_shop(**make_delivery_tables(*files))
    for _ in range(2):
        loads.csv_load_with_quarantine(spark, source, str(tmp_path))

    target = LoadTarget(spark, str(tmp_path))
    assert count_stored_rows(target, "north") == [1] * 5
    assert [row.asDict() for row in target.read(CUSTOMERS).collect()] == [
        customer(1) | {"delivery": "north"}
    ]
    assert_same_rows(
        collect_columns(target.read(QUARANTINE), "file_name", "line", "verdict"),
        [
            ("file2.csv", record(invalid_customer), "rule"),
            ("file3.csv", record(orphan_order), "orphan"),
            ("file3.csv", record(order(1)), "duplicate"),
            ("file4.csv", record(orphan_item), "orphan"),
            ("file4.csv", '3,"cut', "malformed"),
        ],
    )
    assert collect_columns(
        monthly_revenue_trends(spark, target.shop("north")), "total_revenue"
    ) == [(10.0,)]


def test_deduplication_ignores_records_that_fail_other_checks(spark, build_shop):
    duplicate_email = customer(2)["email"]
    customers = [
        customer(1, city=""),
        customer(1),
        customer(1, email=duplicate_email),
        customer(2),
        customer(3),
    ]
    orders = [order(1, 2), order(1, 1), order(1, 3)]
    source = build_shop(
        **make_delivery_tables(*delivery("north", customers=customers, orders=orders))
    )
    verdicts = [
        row.verdict
        for row in loads.csv_load_customers(spark, source).orderBy("line_id").collect()
    ]
    assert verdicts == ["missing", "ok", "duplicate", "duplicate", "ok"]
    verdicts = [
        row.verdict
        for row in loads.csv_load_orders(spark, source).orderBy("line_id").collect()
    ]
    assert verdicts == ["orphan", "ok", "duplicate"]


def test_load_leaves_other_deliveries_and_tables_unchanged(
    spark, build_shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(delivery_sources, "MAX_LISTED_FILES", 1)
    dirty_files = [
        *delivery("north", products=[product(1), "x"], customers=["y"]),
        *delivery("east", products=["z"]),
    ]
    source = build_shop(**make_delivery_tables(*dirty_files))
    loads.csv_load_products(spark, source, str(tmp_path))
    loads.csv_load_customers(spark, source, str(tmp_path))
    loads.csv_load_products(
        spark,
        build_shop(**make_delivery_tables(*delivery("north", products=[product(2)]))),
        str(tmp_path),
    )

    target = LoadTarget(spark, str(tmp_path))
    assert collect_columns(target.read(PRODUCTS), "delivery", "product_id") == [
        ("north", 2)
    ]
    assert_same_rows(
        collect_columns(target.read(QUARANTINE), "delivery", "line"),
        [("north", "y"), ("east", "z")],
    )


def test_full_reload_stops_at_first_invalid_table_and_recovers_from_interruption(
    spark, build_shop, tmp_path, monkeypatch
):
    target = LoadTarget(spark, str(tmp_path))
    reload.csv_full_reload(
        spark,
        build_shop(**make_delivery_tables(*delivery("north"), *delivery("east"))),
        target.folder,
    )
    source = build_shop(
        **make_delivery_tables(
            *delivery("north", orders=[order(1), order(2, 99)]), *delivery("west")
        )
    )

    def interrupt(*_, **__) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reload, "judge", interrupt)
        reload.csv_full_reload(spark, source, target.folder)
    assert count_stored_rows(target, "north") == [0] * 5

    outcomes = reload.csv_full_reload(spark, source, target.folder)
    assert {row.delivery for row in outcomes.collect()} == {"north", "west"}
    assert count_stored_rows(target, "north") == [1, 1, 0, 0, 0]
    assert (
        count_stored_rows(target, "east")
        == count_stored_rows(target, "west")
        == [1] * 5
    )
    assert collect_columns(
        target.read(LOAD_REPORT).filter("outcome = 'failed'"),
        "delivery",
        "table_name",
        "errors",
    ) == [("north", "orders", ["orphan customer_id: 1 lines, first 4, ids 2"])]
    assert {row.delivery for row in target.read(QUALITY_REPORT).collect()} == {
        "east",
        "west",
    }


def test_writes_audit_and_report_per_delivery(spark, build_shop, tmp_path):
    files = [
        *delivery("north"),
        *delivery("east", products=[product(1, category="Sports")]),
        make_csv_file("south", "orders", []),
    ]
    categories_df = csv_to_insights(
        spark, build_shop(**make_delivery_tables(*files)), str(tmp_path)
    )
    assert_same_rows(
        collect_columns(categories_df, "delivery", "category"),
        [("north", "Books"), ("east", "Sports")],
    )

    reports = {
        file.parent.name: file.read_text()
        for file in tmp_path.glob("insights_report/current/*/*.txt")
    }
    assert {name: text.count("## ") for name, text in reports.items()} == dict.fromkeys(
        reports, 5
    )
    assert "Books" in reports["part=north"] and "Sports" not in reports["part=north"]
    assert reports["part=south"].count("No rows returned.") == 5
    audit_df = LoadTarget(spark, str(tmp_path)).read(QUALITY_REPORT)
    counts = collect_columns(
        audit_df.filter("section = 'table_counts' AND check_name = 'orders'"),
        "delivery",
        "found",
    )
    assert_same_rows(counts, [("north", 1), ("east", 1), ("south", 0)])
    assert audit_df.filter("status <> 'PASS'").collect() == []


def test_multi_shop_queries_match_per_shop_results(spark, build_shop, tmp_path):
    target = LoadTarget(spark, str(tmp_path))
    shops = {
        name: open_shop(spark, build_shop(**generate_dirty_tables(seed)))
        for seed, name in enumerate("ab")
    }

    def write_table(table) -> None:
        df = union_by_name(
            shop.whole_rows(table).withColumn("delivery", lit(name))
            for name, shop in shops.items()
        )
        # The second shop's orders end a year before the first shop's.
        predicate = (
            "delivery = 'a' OR order_date < '2024-03-01'" if table is ORDERS else "true"
        )
        target.replace(table, list(shops), df.filter(predicate))

    def assert_matches_per_shop(query) -> None:
        combined_rows = query(target.shops(list(shops))).collect()
        assert_same_rows(
            combined_rows,
            [
                (name, *row)
                for name in shops
                for row in query(target.shop(name)).collect()
            ],
        )

    map_concurrently(spark, SHOP_TABLES, write_table)
    map_concurrently(
        spark,
        [
            audit,
            *(partial(query, spark) for query in JOBS_BY_TOPIC["Headline analytics"]),
        ],
        assert_matches_per_shop,
    )


def test_single_shop_query_rejects_multiple_shops(spark, tmp_path):
    shops = LoadTarget(spark, str(tmp_path)).shops(["north", "east"])
    with pytest.raises(ValueError, match="one at a time"):
        product_sales_summary(spark, shops)


def test_amounts_are_validated_at_full_precision(spark, build_shop, tmp_path):
    costs = {
        "80.00000000001": "rule",
        "80." + "0" * 24: "ok",
        "49." + "9" * 60: "rule",
        "79.9999999": "ok",
    }
    totals = {
        "10.009999999999998": "ok",
        "10.0100000000000000001": "rule",
        "9.99": "rule",
        "9.990000000000001": "ok",
    }
    products = [product(n, price="100", cost=cost) for n, cost in enumerate(costs)]
    order_items = [line(n, line_total=total) for n, total in enumerate(totals)]
    source = build_shop(
        **make_delivery_tables(
            *delivery("north", products=products, order_items=order_items)
        )
    )
    for job, expected in (
        (loads.csv_load_products, costs),
        (loads.csv_load_order_items, totals),
    ):
        validated_df = job(spark, source, str(tmp_path)).orderBy("line_id")
        assert [row.verdict for row in validated_df.collect()] == list(
            expected.values()
        )
    causes = collect_columns(
        LoadTarget(spark, str(tmp_path)).read(QUARANTINE), "causes"
    )
    assert sorted(causes) == [(["line_total_formula"],)] * 2 + [(["margin_range"],)] * 2


def test_load_preserves_fractional_percent_discount(spark, build_shop, tmp_path):
    source = build_shop(
        **make_delivery_tables(
            *delivery("north", order_items=[line(1, discount=0.125, line_total=8.75)])
        )
    )
    loads.csv_load_with_quarantine(spark, source, str(tmp_path))
    discounts_df = discount_effectiveness(
        spark, LoadTarget(spark, str(tmp_path)).shop("north")
    )
    assert collect_columns(discounts_df, "discount") == [(0.125,)]


def test_errors_identify_column_rule_or_key_and_are_reported_per_shop(
    spark, build_shop, tmp_path
):
    dirty_products = [
        product(1),
        *(product(n, name="", cost="") for n in (9, 9, 8, 7, 6, 5, 4)),
        product(3, price=-1.0),
        "x",
    ]
    north = delivery(
        "north",
        products=dirty_products,
        customers=[customer(1), customer(1)],
        reviews=[],
    )
    source = build_shop(
        **make_delivery_tables(
            *north[:3],
            make_csv_file("north", "reviews", [], ["review_id"]),
            *delivery("east"),
        )
    )
    csv_load_errors(
        spark,
        build_shop(**make_delivery_tables(*delivery("east", orders=["y"]))),
        str(tmp_path),
    )
    errors_df = csv_load_errors(spark, source, str(tmp_path))
    assert_same_rows(
        collect_columns(
            errors_df,
            "table_name",
            "verdict",
            "cause",
            "line_count",
            "first_line_id",
            "example_ids",
        ),
        [
            *(
                ("products", "missing", column, 7, 2, "9,8,7,6,5")
                for column in ("name", "cost")
            ),
            *(
                ("products", "rule", rule, 1, 9, "3")
                for rule in ("price_positive", "cost_below_price", "margin_range")
            ),
            ("products", "malformed", "record", 1, 10, ""),
            *(
                ("customers", "duplicate", key, 1, 12, "1")
                for key in ("customer_id", "email")
            ),
        ],
    )
    assert LoadTarget(spark, str(tmp_path)).read(QUARANTINE).count() == 10
    reports = {
        file.parent.name: file.read_text()
        for file in tmp_path.glob("error_report/current/*/*.txt")
    }
    assert all(
        text in reports["part=north"]
        for text in ("no_file", "rating,review_date", "margin_range")
    )
    assert reports["part=east"].count("No rows returned.") == 2
