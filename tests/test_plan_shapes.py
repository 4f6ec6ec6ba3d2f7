"""Check the jobs' physical plans for scalability: pruned scans, minimal shuffles and skew handling."""

from __future__ import annotations

import io
import re
from collections import Counter
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.building import order
from tillroll import Shop, open_shop, open_snapshot
from tillroll.analytics import estimates, headline, measures, revenue, summaries
from tillroll.learning import recommendations
from tillroll.marketing import campaigns
from tillroll.operators.combine import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    join_summary,
)
from tillroll.operators.ranking import top_n_per_group
from tillroll.plans.dashboard import sales_dashboard_publish
from tillroll.plans.exports import dataset_acceptance_checks
from tillroll.plans.housekeeping import deduplicated_snapshot
from tillroll.plans.publishing import Publisher
from tillroll.plans.reports import business_review_report, insights_report
from tillroll.quality.audit import data_quality_report
from tillroll.streaming import order_streams


@pytest.fixture(autouse=True)
def as_if_tables_were_huge(configure) -> None:
    """Simulate large tables by disabling auto-broadcast and lowering AQE partition size thresholds to a few KB."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    # Skip every initial plan, including those of subqueries. Each ends at the first line indented less than its heading.
    final_lines, skip_depth = [], None
    for plan_line in explain_output.getvalue().splitlines():
        depth = len(plan_line) - len(plan_line.lstrip(" :+-"))
        if skip_depth is None or depth < skip_depth:
            skip_depth = depth if "== Initial Plan ==" in plan_line else None
            final_lines.append(plan_line)
    return "\n".join(final_lines) + "\n"


def extract_shuffle_keys(plan: str) -> list[set[str]]:
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*)", plan.replace("_summary_", "")
    )
    return [set(re.findall(r"(\w+)#", keys)) for keys in shuffles]


def make_skewed_lines(spark) -> DataFrame:
    """Build skewed order lines where a third share one order_id and another third share one product_id."""
    return spark.range(0, 120_000, 1, 8).selectExpr(
        "xxhash64(id) AS order_item_id",
        "IF(id % 3 = 0, 0, id % 5000) AS order_id",
        "IF(id % 3 = 1, 0, id % 1000) AS product_id",
        "1 AS quantity",
        "1D AS unit_price",
        "0D AS discount",
        "1D AS line_total",
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_shop):
    plan = get_final_plan(revenue.category_revenue_share(spark, small_shop))
    assert "EqualTo(status,Completed)" in plan
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "order_id:bigint,status:string",
        "order_item_id:bigint,order_id:bigint,product_id:bigint,line_total:double",
        "product_id:bigint,category:string",
    }


def test_line_deduplication_adds_no_extra_shuffle(spark, small_shop):
    shuffle_keys = extract_shuffle_keys(
        get_final_plan(headline.product_performance_by_category(spark, small_shop))
    )
    assert shuffle_keys.count({"order_id"}) == 2
    assert not any("order_item_id" in key for key in shuffle_keys)


def test_snapshot_aggregation_uses_single_shuffle(spark, small_shop, tmp_path):
    deduplicated_snapshot(spark, small_shop, str(tmp_path))
    plan = get_final_plan(
        revenue.month_seasonality_weight(spark, open_snapshot(spark, str(tmp_path)))
    )
    assert len(extract_shuffle_keys(plan)) == 1


def test_hot_order_key_triggers_skew_join(spark):
    orders_df = spark.range(5000).selectExpr("id AS order_id", "'Completed' AS status")
    tables = {"orders": orders_df, "order_items": make_skewed_lines(spark)}
    units_df = measures.product_sales(
        Shop(spark, lambda table: tables[table.name])
    ).agg(F.sum("units"))
    assert "SortMergeJoin(skew=true)" in get_final_plan(units_df)
    assert units_df.first()[0] == 120_000


def test_join_summary_with_own_aggregate_triggers_skew_join(spark):
    lines_df = make_skewed_lines(spark)
    joined_df = join_summary(
        lines_df, lines_df.groupBy("product_id").count(), ["product_id"]
    )
    assert "SortMergeJoin(skew=true)" in get_final_plan(
        joined_df.agg(F.max("order_item_id"), F.sum("count"))
    )


@pytest.mark.parametrize(
    ("rows", "join"),
    [(10, "BroadcastHashJoin"), (MAX_BROADCAST_ROWS + 1, "SortMergeJoin")],
)
def test_exploded_join_side_is_never_broadcast(spark, configure, rows, join):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    exploded_df = spark.range(1).selectExpr("explode(sequence(id, 1000)) AS id")
    plan = get_final_plan(exploded_df.join(broadcast_if_small(spark.range(rows)), "id"))
    assert join in plan and "BuildLeft" not in plan


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    plan = get_final_plan(
        top_n_per_group(
            make_skewed_lines(spark), ["order_item_id"], 3, "place", ["product_id"]
        )
    )
    assert re.search(
        r"Exchange hashpartitioning\(product_id.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.fixture
def scans(monkeypatch) -> Counter:
    """Count the scans of each shop table across all writes in the test."""
    scan_counts = Counter()
    for method in ("save", "parquet"):
        original_write = getattr(DataFrameWriter, method)

        def spy_write(
            writer: DataFrameWriter, path: str, original_write=original_write
        ) -> None:
            scan_counts.update(
                re.findall(
                    r"FileScan parquet .*/shop_(\w+)\.parquet",
                    get_final_plan(writer._df),
                )
            )
            original_write(writer, path)

        monkeypatch.setattr(DataFrameWriter, method, spy_write)
    return scan_counts


@pytest.mark.parametrize("job", [data_quality_report, dataset_acceptance_checks])
def test_audits_scan_each_table_at_most_three_times(spark, small_shop, scans, job):
    job(spark, small_shop)
    assert len(scans) == 5 and max(scans.values()) <= 3


@pytest.mark.parametrize("job", [insights_report, business_review_report])
def test_report_sections_share_single_orders_scan(spark, small_shop, scans, job):
    job(spark, small_shop)
    assert scans["orders"] == 1


def test_product_sales_summary_shuffles_lines_once(spark, small_shop):
    shuffle_keys = extract_shuffle_keys(
        get_final_plan(summaries.product_sales_summary(spark, small_shop))
    )
    assert [key for key in shuffle_keys if key != {"product_id"}] == [
        {"product_id", "order_id"}
    ]


def test_dashboard_totals_share_single_sales_shuffle(spark, small_shop, monkeypatch):
    published = {}
    original_publish = Publisher.publish

    def spy_publish(publisher: Publisher, name: str, df: DataFrame) -> DataFrame:
        published[name] = df
        return original_publish(publisher, name, df)

    monkeypatch.setattr(Publisher, "publish", spy_publish)
    sales_dashboard_publish(spark, small_shop)
    plan = get_final_plan(published["sales_totals"])
    assert [
        key for key in extract_shuffle_keys(plan) if key & {"order_id", "customer_id"}
    ] == [{"customer_id"}]
    assert "explode" not in plan.partition("Exchange hashpartitioning(customer_id")[2]


@pytest.mark.parametrize(
    "job", [campaigns.review_candidates, estimates.approx_distinct_buyers]
)
def test_hot_product_key_triggers_skew_join(spark, job):
    lines_df = make_skewed_lines(spark).withColumn("order_id", col("order_item_id"))
    order_exprs = [
        "xxhash64(order_id) AS customer_id",
        "'Completed' AS status",
        "DATE '2024-01-01' AS order_date",
    ]
    products_df = spark.range(1000).selectExpr(
        "id AS product_id", "'Books' AS category", "1D AS price"
    )
    tables = {
        "orders": lines_df.selectExpr("order_id", *order_exprs),
        "order_items": lines_df,
        "products": products_df,
    }
    plan = get_final_plan(job(spark, Shop(spark, lambda table: tables[table.name])))
    assert "SortMergeJoin(skew=true) [product_id" in plan


def test_explode_ranks_spreads_hot_customer_across_partitions(spark):
    customers_df = spark.range(0, 50, 1, 1).selectExpr(
        "id AS customer_id", "IF(id = 0, 200000L, 12L) AS depth"
    )
    partition_counts = (
        recommendations._explode_ranks(customers_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row_count for _, row_count in partition_counts) == 200_000 + 49 * 12
    assert max(row_count for _, row_count in partition_counts) < 20_000


def test_line_validation_pushes_batch_order_id_range_down_to_orders_scan(
    spark, build_shop
):
    df = (
        make_skewed_lines(spark)
        .filter("order_id BETWEEN 70 AND 90")
        .withColumn("fault", lit(None).cast("string"))
    )
    plan = get_final_plan(
        order_streams._find_rejected_lines(
            df, open_shop(spark, build_shop(orders=map(order, range(200))))
        )
    )
    assert "GreaterThanOrEqual(order_id,70), LessThanOrEqual(order_id,90)" in plan
    assert "line_total" not in plan
