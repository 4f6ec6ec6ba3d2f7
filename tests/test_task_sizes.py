"""Task count scales with table size, keeping rows per task bounded and results unchanged."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from pathlib import Path
from threading import Lock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from tests.building import customer, line, order, product, make_review
from tests.comparing import assert_matches_sql
from tests.test_plan_shapes import get_final_plan, extract_shuffle_keys
from tillroll import open_shop
from tillroll.analytics import duckdb_sql as analytics_sql
from tillroll.analytics import summaries
from tillroll.marketing import duckdb_sql as marketing_sql
from tillroll.marketing.campaigns import review_candidates
from tillroll.operators import portions
from tillroll.plans import duckdb_sql as plans_sql
from tillroll.plans.dashboard import sales_dashboard_publish
from tillroll.plans.exports import dataset_acceptance_checks
from tillroll.plans.housekeeping import cascading_purge
from tillroll.quality import duckdb_sql as quality_sql
from tillroll.quality.audit import data_quality_report

ROWS_PER_TASK = 100


@pytest.fixture(autouse=True)
def as_if_tables_were_huge(monkeypatch) -> None:
    monkeypatch.setattr(portions, "ROWS_PER_TASK", ROWS_PER_TASK)


def make_tables_with_duplicates(
    order_of=lambda line_id: line_id % 610,
) -> dict[str, list[dict]]:
    """Build 1,200 order line rows, 700 order rows and 500 review rows, each including 100 duplicates."""
    tables = {
        "orders": [
            order(n, n % 45, status="Completed" if n % 7 else "Returned")
            for n in range(1, 601)
        ],
        "order_items": [
            line(n, order_of(n), n % 23 or None, float(n % 9)) for n in range(1100)
        ],
        "reviews": [
            make_review(n, n % 23, customer_id=n % 45, review_date=date(2024, 5, 1))
            for n in range(400)
        ],
    }
    for old_order in tables["orders"][::5]:
        old_order["order_date"] = date(2023, 6, 1)
    return {name: rows + rows[:100] for name, rows in tables.items()} | {
        "products": [
            product(n, category="Books" if n % 3 else "Electronics") for n in range(20)
        ],
        "customers": [customer(n) for n in range(40)],
    }


@pytest.fixture(scope="module")
def busy_shop(build_shop) -> str:
    return build_shop(**make_tables_with_duplicates())


def most_rows_in_a_task(rows: DataFrame) -> int:
    return max(
        Counter(
            row.task for row in rows.withColumn("task", spark_partition_id()).collect()
        ).values()
    )


def extract_fixed_size_shuffles(plan: str) -> list[tuple[list[str], int]]:
    """Return the keys and partition count of each shuffle that Spark cannot coalesce."""
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\), REPARTITION_BY_NUM", plan
    )
    return [
        (re.findall(r"(\w+)#", keys), int(num_partitions))
        for keys, num_partitions in shuffles
    ]


@pytest.mark.parametrize(
    "order_of",
    [lambda n: n % 610, lambda n: n if n % 2 else 2],
    ids=["even", "hot order"],
)
def test_completed_order_lines_have_bounded_task_size(spark, build_shop, order_of):
    folder = build_shop(**make_tables_with_duplicates(order_of))
    shop = open_shop(spark, folder)
    assert (
        most_rows_in_a_task(shop.lines_of(shop.completed_orders())) <= 2 * ROWS_PER_TASK
    )
    summary = summaries.product_sales_summary_completed(spark, shop)
    assert_matches_sql(
        summary, folder, analytics_sql.PRODUCT_SALES_SUMMARY_COMPLETED_SQL
    )


def test_repartitioning_lines_adds_no_extra_shuffle_with_many_null_order_ids(
    spark, build_shop
):
    shop = open_shop(
        spark, build_shop(**make_tables_with_duplicates(lambda n: n if n % 2 else None))
    )
    plan = get_final_plan(shop.lines_of(shop.completed_orders()))
    assert extract_fixed_size_shuffles(plan) == [(["order_id"], 12)]
    assert all(key <= {"order_id", "completed"} for key in extract_shuffle_keys(plan))
    assert extract_shuffle_keys(plan).count({"order_id"}) == 2


def max_rows_per_file(table_path: Path) -> int:
    return max(
        pq.read_metadata(file).num_rows for file in table_path.rglob("part-*.parquet")
    )


def test_purge_deduplicates_with_bounded_task_size(spark, busy_shop, tmp_path):
    assert_matches_sql(
        cascading_purge(spark, busy_shop, str(tmp_path)),
        busy_shop,
        plans_sql.CASCADING_PURGE_SQL,
    )
    for table in ("orders", "order_items", "reviews"):
        assert max_rows_per_file(tmp_path / table) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize(
    "order_of",
    [lambda n: n % 610, lambda n: n if n % 2 else None],
    ids=["even", "no order"],
)
def test_review_candidates_have_bounded_task_size(spark, build_shop, order_of):
    folder = build_shop(**make_tables_with_duplicates(order_of))
    candidates = review_candidates(spark, folder)
    assert most_rows_in_a_task(candidates) <= 2 * ROWS_PER_TASK
    assert_matches_sql(candidates, folder, marketing_sql.REVIEW_CANDIDATES_SQL)


def test_product_summary_sizes_shuffle_by_line_count(spark, busy_shop):
    summary = summaries.product_sales_summary(spark, busy_shop)
    assert extract_fixed_size_shuffles(get_final_plan(summary)) == [
        (["product_id", "order_id"], 12)
    ]
    assert_matches_sql(summary, busy_shop, analytics_sql.PRODUCT_SALES_SUMMARY_SQL)


def test_top_selling_products_sizes_shuffle_by_line_count(spark, busy_shop):
    top_products = summaries.top_selling_products(spark, busy_shop)
    assert extract_fixed_size_shuffles(get_final_plan(top_products)) == [
        (["product_id", "order_id"], 12)
    ]
    assert_matches_sql(top_products, busy_shop, analytics_sql.TOP_SELLING_PRODUCTS_SQL)


@pytest.fixture
def repartitioned(spark, monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame returned by ``repartition`` during the test."""
    captured_dfs = []
    df_class = type(spark.range(0))
    original_repartition = df_class.repartition

    def repartition_and_capture(df: DataFrame, *args) -> DataFrame:
        repartitioned_df = original_repartition(df, *args)
        captured_dfs.append(repartitioned_df)
        return repartitioned_df

    monkeypatch.setattr(df_class, "repartition", repartition_and_capture)
    return captured_dfs


@pytest.mark.parametrize("order_id", [2, None], ids=["one order", "no order"])
def test_top_selling_products_bounds_task_size_for_hot_product_order_key(
    spark, build_shop, repartitioned, order_id
):
    tables = make_tables_with_duplicates()
    tables["order_items"] += [line(2000 + n % 500, order_id, 3) for n in range(600)]
    folder = build_shop(**tables)
    top_products = summaries.top_selling_products(spark, folder)
    assert max(map(most_rows_in_a_task, repartitioned)) <= 2 * ROWS_PER_TASK
    assert_matches_sql(top_products, folder, analytics_sql.TOP_SELLING_PRODUCTS_SQL)


@pytest.fixture
def written_shuffles(monkeypatch) -> list[tuple[list[str], int]]:
    """Capture the ``extract_fixed_size_shuffles`` results for every DataFrame written during the test."""
    shuffles = []
    # Plans are captured from stdout, which is shared by concurrent writes.
    stdout_lock = Lock()
    for method in ("save", "parquet"):
        write = getattr(DataFrameWriter, method)

        def capture_and_write(writer: DataFrameWriter, path: str, write=write) -> None:
            with stdout_lock:
                shuffles.extend(extract_fixed_size_shuffles(get_final_plan(writer._df)))
            write(writer, path)

        monkeypatch.setattr(DataFrameWriter, method, capture_and_write)
    return shuffles


def test_acceptance_checks_size_shuffles_by_line_count(
    spark, busy_shop, written_shuffles
):
    checks = dataset_acceptance_checks(spark, busy_shop)
    assert (["order_item_id"], 12) in written_shuffles and (
        ["order_id"],
        12,
    ) in written_shuffles
    assert_matches_sql(checks, busy_shop, plans_sql.DATASET_ACCEPTANCE_CHECKS_SQL)


def test_dashboard_bounds_task_size_for_sales_and_totals(
    spark, busy_shop, written_shuffles, tmp_path
):
    totals = sales_dashboard_publish(spark, busy_shop, str(tmp_path))
    assert written_shuffles == [(["order_id"], 12)] * 2
    assert max_rows_per_file(tmp_path / "sales") <= 2 * ROWS_PER_TASK
    assert_matches_sql(totals, busy_shop, plans_sql.SALES_DASHBOARD_PUBLISH_SQL)


@pytest.mark.parametrize("hot_buyer", [7, None], ids=["one buyer", "no buyer"])
def test_dashboard_excludes_hot_key_from_customer_shuffle(
    spark, build_shop, written_shuffles, repartitioned, hot_buyer
):
    tables = make_tables_with_duplicates()
    for order_row in tables["orders"]:
        order_row["customer_id"] = (
            order_row["order_id"] % 299 if order_row["order_id"] % 3 else hot_buyer
        )
    folder = build_shop(**tables)
    totals = sales_dashboard_publish(spark, folder)
    assert sorted(written_shuffles) == [
        (["customer_id"], 12),
        (["order_id"], 12),
        (["order_id"], 12),
    ]
    assert max(map(most_rows_in_a_task, repartitioned)) <= 2 * ROWS_PER_TASK
    assert_matches_sql(totals, folder, plans_sql.SALES_DASHBOARD_PUBLISH_SQL)


def test_audit_sizes_each_shuffle_by_table_row_count(
    spark, busy_shop, written_shuffles
):
    report = data_quality_report(spark, busy_shop)
    per_table_shuffles = [
        (["order_id"], 7),
        (["order_item_id"], 12),
        (["review_id"], 5),
    ]
    assert sorted(written_shuffles) == sorted([*per_table_shuffles, (["order_id"], 12)])
    assert_matches_sql(report, busy_shop, quality_sql.DATA_QUALITY_REPORT_SQL)


def test_audit_salts_joins_on_hot_order_and_customer_keys(
    spark, build_shop, written_shuffles, repartitioned
):
    tables = make_tables_with_duplicates(lambda n: n % 610 if n % 2 else 2)
    for order_row in tables["orders"][1::2]:
        order_row["customer_id"] = 7
    tables["customers"][7]["registration_date"] = date(2024, 1, 1)
    folder = build_shop(**tables)
    report = data_quality_report(spark, folder)
    salted_shuffles = sorted(
        shuffle for shuffle in written_shuffles if "_piece" in shuffle[0]
    )
    assert salted_shuffles == [(["customer_id", "_piece"], 7)] * 2 + [
        (["order_id", "_piece"], 12)
    ]
    assert max(map(most_rows_in_a_task, repartitioned)) <= 2 * ROWS_PER_TASK
    assert_matches_sql(report, folder, quality_sql.DATA_QUALITY_REPORT_SQL)


def test_purge_salts_join_for_old_recent_and_missing_orders(
    spark, build_shop, repartitioned, tmp_path
):
    folder = build_shop(
        **make_tables_with_duplicates(lambda n: [1, 2, None, n % 610][n % 4])
    )
    assert_matches_sql(
        cascading_purge(spark, folder, str(tmp_path)),
        folder,
        plans_sql.CASCADING_PURGE_SQL,
    )
    (salted_df,) = [df for df in repartitioned if "_piece" in df.columns]
    assert most_rows_in_a_task(salted_df) <= 2 * ROWS_PER_TASK
