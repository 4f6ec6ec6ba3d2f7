"""Approximate dashboard metrics that shuffle fixed-size sketches instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hll_sketch_agg, percentile_approx

from tillroll.functions.columns import alias_columns
from tillroll.functions.dates import month_start, year_month
from tillroll.functions.money import decimal_literal
from tillroll.schema import LINES
from tillroll.sources.shop import ShopSource, open_shop

# A frequent-items sketch tracking m items over n rows overcounts by at most SKETCH_ERROR * n / m.
SKETCH_ERROR = 3.5
MAX_TRACKED_ITEMS = 1_000_000


def approx_distinct_buyers(
    spark: SparkSession, source: ShopSource, precision: int = 14
) -> DataFrame:
    """Estimate distinct buyers per month and category, with totals per month, per category and overall.

    Builds one HyperLogLog sketch per month and category, then unions the sketches for the totals. The
    standard error is about 0.8% at the default ``precision``.
    """
    shop = open_shop(spark, source)
    grouping_levels = "array('month_category', 'month', 'category', 'all')"
    return (
        shop.stored(LINES)
        .join(shop.completed_orders("customer_id", "order_date").dropna(), "order_id")
        .join(shop.products("category").dropna(), "product_id")
        .groupBy(month_start("order_date").alias("month"), "category")
        .agg(hll_sketch_agg("customer_id", precision).alias("sketch"))
        .cube("month", "category")
        .agg(
            *alias_columns(
                level=f"{grouping_levels}[int(grouping_id())]",
                buyers="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
        .select("level", year_month("month").alias("year_month"), "category", "buyers")
    )


def approx_order_value_percentiles(
    spark: SparkSession, source: ShopSource, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of completed order value per month.

    Each estimate is an observed amount, with a relative rank error of at most ``1 / accuracy`` within its month.
    """
    return (
        open_shop(spark, source)
        .completed_orders("order_date", "total_amount")
        .dropna()
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            *alias_columns(
                order_count="count(*)",
                at=percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy),
            )
        )
        .select(
            year_month("month").alias("year_month"),
            "order_count",
            *alias_columns(p50="at[0]", p90="at[1]", p99="at[2]"),
        )
    )


def approx_frequent_products(
    spark: SparkSession, source: ShopSource, share: float = 0.001, exact: bool = False
) -> DataFrame:
    """Return estimated counts for products on at least ``share`` of all order lines, including duplicates.

    As a fraction of all lines, the count error is at most ``0.2 * share``, and no product below ``0.8 * share``
    is reported. Raises ``ValueError`` if ``share`` is too small for a sketch, unless ``exact`` is set. Exact
    counts shuffle one row per product.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    lines_df = open_shop(spark, source).stored(LINES).filter("product_id IS NOT NULL")
    if exact:
        counts_df = lines_df.groupBy("product_id").agg(
            *alias_columns(est_lines="count(*)")
        )
    else:
        # The sketches may overcount by 25% and undercount by 75% of the error budget (0.2 * share).
        counts_df = _estimate_line_counts(
            lines_df, overcount=share / 20, cut_off=share / 10
        )
    return counts_df.withColumn(
        "total_lines", lines_df.selectExpr("count(*)").scalar()
    ).filter(f"est_lines >= 0.85 * {decimal_literal(share)} * total_lines")


def _estimate_line_counts(
    lines_df: DataFrame, overcount: float, cut_off: float
) -> DataFrame:
    """Estimate the number of order lines per product.

    As a fraction of all lines, estimates are at most ``overcount`` too high or ``overcount + cut_off`` too low.
    """
    sketch_size = math.ceil(SKETCH_ERROR / overcount)
    if sketch_size > MAX_TRACKED_ITEMS:
        raise ValueError(
            f"a sketch would have to track {sketch_size} products; raise the share or ask for exact counts"
        )
    # Merge sketches in parallel buckets rather than in a single task. Per-bucket errors sum to the same bound.
    num_buckets = int(lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        lines_df.selectExpr(
            "product_id", f"spark_partition_id() % {num_buckets} AS lane"
        )
        .groupBy("lane")
        .agg(
            *alias_columns(
                leaders=f"approx_top_k(product_id, {math.ceil(1 / cut_off)}, {sketch_size})"
            )
        )
        .selectExpr("inline(leaders) AS (product_id, lines)")
        .groupBy("product_id")
        .agg(*alias_columns(est_lines="sum(lines)"))
    )
