"""Revenue analytics by category, rating, month and state.

The unpartitioned windows in this module run over aggregates with one row per month, category or
rating bucket, never over orders or order lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, element_at, expr, lit, row_number

from tillroll.analytics import measures
from tillroll.functions.columns import alias_columns
from tillroll.functions.dates import month_start, year_month
from tillroll.functions.money import cents_to_amount, percentage, safe_ratio
from tillroll.functions.ratings import rating_bucket
from tillroll.sources.shop import ShopSource, open_shop

# Expected seasonality weight for each calendar month, from January to December.
MONTH_WEIGHTS = (0.85, 0.80, 0.90, 0.95, 1.00, 1.05, 1.10, 1.05, 1.10, 1.20, 1.60, 1.65)


def executive_summary(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return one row of KPIs: total revenue, the top 20 customers' share and trailing 12-month trends.

    The 12 calendar months end with the month of the latest purchase; months without purchases count as 0.
    Peak and trough ties resolve to the earliest month. Ratios are null unless the denominator is positive.
    """
    shop = open_shop(spark, source)
    top20_revenue = (
        measures.customer_spend(shop)
        .join(shop.customers(), "customer_id")
        .orderBy(desc("revenue_cents"))
        .limit(20)
        .selectExpr("zeroifnull(sum(revenue_cents))")
    )
    monthly_sums_sql = ", ".join(
        f"sum(IF(age = {months_ago}, cents, 0))" for months_ago in reversed(range(12))
    )
    metrics = (
        shop.completed_orders("order_date", "total_cents")
        .groupBy(month_start("order_date").alias("month"))
        .agg(*alias_columns(cents="zeroifnull(sum(total_cents))"))
        .withColumn("age", expr("months_between(max(month) OVER (), month)"))
        .agg(
            *alias_columns(
                all_cents="zeroifnull(sum(cents))",
                newest="max(month)",
                year=f"IF(count(month) > 0, array({monthly_sums_sql}), NULL)",
            )
        )
    )

    def find_month_by_revenue(cents_expr: str) -> Column:
        return year_month(
            expr(f"add_months(newest, int(array_position(year, {cents_expr})) - 12)")
        )

    return metrics.withColumn("top_cents", top20_revenue.scalar()).select(
        *alias_columns(
            total_revenue=cents_to_amount("all_cents"),
            top20_revenue=cents_to_amount("top_cents"),
            top20_share=percentage("top_cents", "all_cents"),
            window_revenue=cents_to_amount(
                " + ".join(f"year[{month}]" for month in range(12))
            ),
            last_quarter_avg=safe_ratio("year[9] + year[10] + year[11]", "3 * 100"),
            last_over_first=safe_ratio("year[11]", "year[0]"),
            peak_over_trough=safe_ratio("array_max(year)", "array_min(year)"),
            peak_month=find_month_by_revenue("array_max(year)"),
            trough_month=find_month_by_revenue("array_min(year)"),
        )
    )


def category_revenue_share(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Rank categories by revenue and compute their percentage share and cumulative share.

    Shows how concentrated revenue is in the top categories. Shares are null unless total revenue is
    positive.
    """
    return revenue_share_by_category(
        measures.sold_products(open_shop(spark, source), "category")
    )


def revenue_share_by_category(products: DataFrame) -> DataFrame:
    """Compute ``category_revenue_share`` from the output of ``measures.sold_products``."""
    rank_window = Window.orderBy(desc("cents"), "category")
    return (
        products.groupBy("category")
        .agg(*alias_columns(cents="zeroifnull(sum(revenue_cents))"))
        .select(
            "category",
            *alias_columns(
                revenue=cents_to_amount("cents"),
                revenue_rank=row_number().over(rank_window).cast("bigint"),
                revenue_share=percentage("cents", "sum(cents) OVER ()"),
                cumulative_share=percentage(
                    F.sum("cents").over(rank_window), "sum(cents) OVER ()"
                ),
            ),
        )
    )


def rating_bucket_share(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Compute each rating bucket's percentage of total and rated revenue, and compare it with the next lower bucket.

    ``ratio_to_lower`` divides revenue per product by that of the nearest lower non-empty bucket.
    Products without ratings go in the 'unrated' bucket, which is excluded from all ratios except ``share_of_all``.
    """
    return revenue_share_by_rating(
        measures.sold_products_with_ratings(open_shop(spark, source))
    )


def revenue_share_by_rating(products: DataFrame) -> DataFrame:
    """Compute ``rating_bucket_share`` from the output of ``measures.sold_products_with_ratings``."""
    return (
        products.groupBy(rating_bucket("avg_rating").alias("band"))
        .agg(
            *alias_columns(
                product_count="count(*)", cents="zeroifnull(sum(revenue_cents))"
            )
        )
        .withColumn("rated_cents", expr("IF(band IS NULL, NULL, cents)"))
        .withColumn("per_product", safe_ratio("rated_cents", "product_count"))
        .select(
            *alias_columns(rating_bucket="coalesce(band, 'unrated')"),
            "product_count",
            *alias_columns(
                revenue=cents_to_amount("cents"),
                share_of_all=percentage("cents", "sum(cents) OVER ()"),
                share_of_rated=percentage("rated_cents", "sum(rated_cents) OVER ()"),
                ratio_to_lower=safe_ratio(
                    "per_product", "lag(per_product) OVER (ORDER BY band NULLS LAST)"
                ),
            ),
        )
    )


def month_seasonality_weight(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Seasonally adjust monthly revenue and order counts by dividing by a fixed weight per calendar month."""
    return (
        measures.monthly_revenue(open_shop(spark, source))
        .select(
            year_month("month").alias("year_month"),
            "order_count",
            cents_to_amount("revenue_cents").alias("revenue"),
            element_at(lit(list(MONTH_WEIGHTS)), F.month("month")).alias(
                "month_weight"
            ),
        )
        .selectExpr(
            "*",
            "revenue / month_weight AS adjusted_revenue",
            "order_count / month_weight AS adjusted_orders",
        )
    )


def seasonal_index(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Compute each calendar month's average revenue relative to the average of all months with purchases.

    An index above 1 indicates high season, useful for inventory and campaign planning. Revenue is not detrended.
    """
    overall_mean = "sum(cents) OVER () / sum(period_count) OVER ()"
    return (
        measures.monthly_revenue(open_shop(spark, source))
        .groupBy(F.month("month").alias("calendar_month"))
        .agg(*alias_columns(period_count="count(*)", cents="sum(revenue_cents)"))
        .select(
            "calendar_month",
            "period_count",
            safe_ratio("cents", "100 * period_count").alias("avg_revenue"),
            safe_ratio("cents / period_count", overall_mean).alias("seasonal_index"),
        )
    )


def revenue_by_state(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Aggregate customers, buyers, completed orders, revenue and out-of-state orders by customer state.

    State comparisons ignore case and leading or trailing spaces.
    """
    shop = open_shop(spark, source)
    shipments = (
        shop.completed_orders("customer_id", "shipping_state", "total_cents")
        .groupBy("customer_id", _normalise_state("shipping_state").alias("destination"))
        .agg(*alias_columns(orders="count(*)", cents="sum(total_cents)"))
    )
    return (
        shop.customers("state")
        .withColumn("state", _normalise_state("state"))
        .join(shipments, "customer_id", "left")
        .groupBy("customer_id", "state")
        .agg(
            *alias_columns(
                placed="sum(orders)",
                spent="sum(cents)",
                away="sum(IF(destination <> state, orders, 0))",
            )
        )
        .groupBy("state")
        .agg(
            *alias_columns(
                customer_count="count(*)",
                buyer_count="count(placed)",
                order_count="zeroifnull(sum(placed))",
                revenue=cents_to_amount("zeroifnull(sum(spent))"),
                out_of_state_orders="sum(away)",
            )
        )
    )


def _normalise_state(column: str) -> Column:
    return expr(f"nullif(upper(trim({column})), '')")
