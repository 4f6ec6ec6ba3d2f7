"""Monthly trends in revenue mix, measured against business targets.

Only completed orders with a date are included. Windows run over data already aggregated by month or category, so
partition sizes are bounded by the number of months or categories, regardless of customer or product skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_date

from tillroll.analytics import measures
from tillroll.functions.columns import alias_columns
from tillroll.functions.dates import month_start, year_month
from tillroll.functions.money import (
    cents_to_amount,
    decimal_literal,
    percentage,
    safe_ratio,
)
from tillroll.functions.ratings import MIN_POSITIVE_RATING
from tillroll.operators.combine import union_by_name
from tillroll.sources.shop import Shop, ShopSource, open_shop


def category_mix_trend(
    spark: SparkSession, source: ShopSource, max_share: float = 0.75
) -> DataFrame:
    """Compute monthly revenue, revenue share and year-over-year growth for each category.

    ``over_limit`` flags months in which the category's revenue share is at least ``max_share``.
    """
    shop = open_shop(spark, source)
    category_window = Window.partitionBy("category").orderBy(
        expr("12 * year(month) + month(month)")
    )
    return (
        _monthly_product_revenue(shop)
        .join(shop.products("category"), "product_id")
        .groupBy("month", "category")
        .agg(*alias_columns(cents="sum(cents)"))
        .withColumn(
            "earlier", F.sum("cents").over(category_window.rangeBetween(-12, -12))
        )
        .withColumn("month_cents", F.sum("cents").over(Window.partitionBy("month")))
        .select(
            year_month("month").alias("year_month"),
            "category",
            *alias_columns(
                revenue=cents_to_amount("cents"),
                revenue_share=safe_ratio("cents", "month_cents"),
                year_over_year_pct=percentage("cents - earlier", "earlier"),
                over_limit=f"month_cents > 0 AND cents >= {decimal_literal(max_share)} * month_cents",
            ),
        )
    )


def top_rated_revenue_trend(
    spark: SparkSession, source: ShopSource, goal: float = 0.95
) -> DataFrame:
    """Compute the monthly revenue share of products averaging at least four stars as of the start of the month.

    Ratings are point-in-time: only reviews from prior months count, so results reflect what buyers could see and
    are unaffected by later reviews. Products with no prior rating contribute to ``unrated_revenue``.
    """
    shop = open_shop(spark, source)
    monthly_ratings = (
        shop.reviews("product_id", "rating", "review_date")
        .dropna()
        .groupBy("product_id", month_start("review_date").alias("month"))
        .agg(*alias_columns(stars="sum(rating)", ratings="count(*)"))
    )
    prior_months = (
        Window.partitionBy("product_id")
        .orderBy(unix_date("month"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_by_name([_monthly_product_revenue(shop), monthly_ratings])
        .withColumn(
            "top_rated",
            F.sum("stars").over(prior_months)
            >= MIN_POSITIVE_RATING * F.sum("ratings").over(prior_months),
        )
        .filter("cents IS NOT NULL")
        .join(shop.products(), "product_id")
        .groupBy("month")
        .agg(
            *alias_columns(
                all_cents="sum(cents)",
                top_cents="sum(IF(top_rated, cents, 0))",
                unrated_cents="sum(IF(top_rated IS NULL, cents, 0))",
            )
        )
        .select(
            *alias_columns(
                year_month=year_month("month"),
                revenue=cents_to_amount("all_cents"),
                top_rated_revenue=cents_to_amount("top_cents"),
                unrated_revenue=cents_to_amount("unrated_cents"),
                top_rated_share=safe_ratio("top_cents", "all_cents"),
                goal_met=f"all_cents > 0 AND top_cents >= {decimal_literal(goal)} * all_cents",
            )
        )
    )


def _monthly_product_revenue(shop: Shop) -> DataFrame:
    return (
        shop.lines_of(
            shop.completed_orders("order_date").filter("order_date IS NOT NULL")
        )
        .groupBy("product_id", month_start("order_date").alias("month"))
        .agg(*alias_columns(cents="zeroifnull(sum(line_cents))"))
    )


def new_vs_returning_revenue(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Split monthly buyer counts and revenue between new customers (first purchase month) and returning customers."""
    shop = open_shop(spark, source)
    return (
        measures.dated_purchases(shop)
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(*alias_columns(cents="zeroifnull(sum(total_cents))"))
        .join(shop.customers(), "customer_id")
        .withColumn(
            "is_new",
            col("month") == F.min("month").over(Window.partitionBy("customer_id")),
        )
        .groupBy(year_month("month").alias("year_month"))
        .agg(
            *alias_columns(
                new_buyers="count_if(is_new)",
                returning_buyers="count_if(NOT is_new)",
                new_revenue=cents_to_amount("sum(IF(is_new, cents, 0))"),
                returning_revenue=cents_to_amount("sum(IF(is_new, 0, cents))"),
                returning_share=safe_ratio("sum(IF(is_new, 0, cents))", "sum(cents)"),
            )
        )
    )
