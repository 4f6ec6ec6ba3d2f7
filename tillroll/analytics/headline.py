"""The five headline analytics of the insights report.

Amounts and averages are computed exactly, then rounded half away from zero to two decimal places. If the
tables contain multiple shops, each query processes all of them in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, desc_nulls_last, lag, when

from tillroll.analytics import measures
from tillroll.functions.columns import alias_columns
from tillroll.functions.dates import month_start, year_month
from tillroll.functions.money import rounded_amount, rounded_ratio
from tillroll.functions.ratings import rating_bucket
from tillroll.functions.text import full_name
from tillroll.schema import ORDERS
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop, ShopSource, open_shops


def high_value_customers(
    spark: SparkSession, source: ShopSource, top: int = 20
) -> DataFrame:
    """Return the top customers by purchase revenue, with their order metrics and favourite category.

    Ties are broken by lowest customer ID. Tenure is the number of days from first to last purchase. The favourite
    category is the one with the highest spend (ties broken alphabetically), or 'N/A' if unknown.
    """
    shop = open_shops(spark, source)
    customer_key = shop.key("customer_id")
    top_customers_df = measures.top_buyers(shop, top, "first_name", "last_name").select(
        *customer_key,
        full_name().alias("customer_name"),
        rounded_amount("revenue_cents").alias("total_revenue"),
        "order_count",
        rounded_amount("revenue_cents", per="priced_orders").alias("avg_order_value"),
        "first_purchase_date",
        "last_purchase_date",
        "customer_tenure_days",
    )
    # Only the top customers' order lines are needed. Materializing their orders gives Spark size statistics,
    # so it broadcasts them if they are small enough and scans the lines table without a shuffle.
    purchases_df = (
        shop.stored(ORDERS).filter("completed").select(*customer_key, "order_id")
    )
    top_customer_orders_df = materialize(
        purchases_df.join(top_customers_df, customer_key).distinct()
    )
    favourite_categories_df = (
        measures.category_spend(
            shop,
            shop.lines_of(
                top_customer_orders_df.select(purchases_df.columns), few_orders=True
            ),
        )
        .groupBy(customer_key)
        .agg(
            *alias_columns(
                favorite_category="min_by(category, struct(spend_cents IS NULL, -spend_cents, category))"
            )
        )
    )
    return (
        top_customer_orders_df.select(top_customers_df.columns)
        .distinct()
        .join(favourite_categories_df, customer_key, "left")
        .fillna({"favorite_category": "N/A"})
        .orderBy(*shop.scope, desc_nulls_last("total_revenue"), "customer_id")
    )


def product_performance_by_category(
    spark: SparkSession, source: ShopSource
) -> DataFrame:
    """Return product count, revenue, units, average unit price, rating and revenue per product by category.

    Only purchased products are included. All of their reviews count, with equal weight.
    """
    shop = open_shops(spark, source)
    categories_df = summarise_by_category(
        shop, measures.sold_products_with_ratings(shop, "category")
    )
    return categories_df.orderBy(
        *shop.scope, desc_nulls_last("total_revenue"), "category"
    )


def summarise_by_category(shop: Shop, products_df: DataFrame) -> DataFrame:
    """Compute ``product_performance_by_category`` from the output of ``measures.sold_products_with_ratings``."""
    avg_unit_price = when(
        F.sum("units") > 0, rounded_amount("sum(list_cents)", per="sum(units)")
    ).otherwise(0.0)
    return products_df.groupBy(shop.key("category")).agg(
        *alias_columns(
            product_count="count(*)",
            total_revenue=rounded_amount("sum(revenue_cents)"),
            total_units_sold="sum(units)",
            avg_unit_price=avg_unit_price,
            avg_rating=rounded_ratio("sum(rating_sum)", "sum(rating_count)"),
            review_count="zeroifnull(sum(review_count))",
            revenue_per_product=rounded_amount("sum(revenue_cents)", per="count(*)"),
        )
    )


def monthly_revenue_trends(
    spark: SparkSession, source: ShopSource, months: int = 12
) -> DataFrame:
    """Return revenue, orders, customers and growth for the trailing calendar months up to the latest purchase.

    Months without purchases are omitted, and growth is the percentage change from the previous row.
    """
    shop = open_shops(spark, source)
    purchases_df = measures.dated_purchases(shop)
    if not shop.scope:
        # A single shop has only one start month, so the scan can skip older data.
        start_month_df = (
            shop.stored(ORDERS)
            .filter("completed")
            .agg(_window_start_month(F.max("order_date"), months))
        )
        purchases_df = purchases_df.filter(col("order_date") >= start_month_df.scalar())
    shop_window = Window.partitionBy(*shop.scope)
    return (
        purchases_df.groupBy(*shop.scope, month_start("order_date").alias("month"))
        .agg(
            *alias_columns(
                cents="sum(total_cents)",
                order_count="count(*)",
                unique_customers="count(DISTINCT customer_id)",
            )
        )
        .withColumn(
            "first_month", _window_start_month(F.max("month").over(shop_window), months)
        )
        .filter("month >= first_month")
        .withColumn("previous", lag("cents").over(shop_window.orderBy("month")))
        .select(
            *shop.scope,
            year_month("month").alias("year_month"),
            rounded_amount("cents").alias("total_revenue"),
            "order_count",
            "unique_customers",
            rounded_amount("cents", per="order_count").alias("avg_order_value"),
            rounded_ratio("cents - previous", "previous", times=100).alias(
                "month_over_month_growth"
            ),
        )
        .orderBy(shop.key("year_month"))
    )


def _window_start_month(end_date: Column, months: int) -> Column:
    return add_months(month_start(end_date), 1 - months)


def customer_cohorts(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return each registration-month cohort's size, purchase rate, and revenue and orders per customer.

    Averages include customers with no purchases. Customers with a null registration date form a separate cohort.
    """
    shop = open_shops(spark, source)
    return (
        shop.customers("registration_date")
        .join(measures.customer_spend(shop), shop.key("customer_id"), "left")
        .groupBy(*shop.scope, month_start("registration_date").alias("cohort_month"))
        .agg(
            *alias_columns(
                customer_count="count(*)",
                total_customers_who_purchased="count(order_count)",
                purchase_rate=rounded_ratio(
                    "count(order_count)", "count(*)", times=100
                ),
                avg_revenue_per_customer=rounded_amount(
                    "zeroifnull(sum(revenue_cents))", per="count(*)"
                ),
                avg_orders_per_customer=rounded_ratio(
                    "zeroifnull(sum(order_count))", "count(*)"
                ),
            )
        )
        .withColumn("cohort_month", year_month("cohort_month"))
        .orderBy(shop.key("cohort_month"))
    )


def rating_impact_on_sales(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Bucket sold products by average rating to show whether higher-rated products sell more.

    Lower bounds are inclusive, so an average of exactly 4 falls in '4-5'. Unrated and unsold products are
    excluded.
    """
    shop = open_shops(spark, source)
    return summarise_by_rating(shop, measures.sold_products_with_ratings(shop)).orderBy(
        shop.key("rating_bucket")
    )


def summarise_by_rating(shop: Shop, products_df: DataFrame) -> DataFrame:
    """Compute ``rating_impact_on_sales`` from the output of ``measures.sold_products_with_ratings``."""
    return (
        products_df.filter("rating_count > 0")
        .groupBy(*shop.scope, rating_bucket("avg_rating").alias("rating_bucket"))
        .agg(
            *alias_columns(
                product_count="count(*)",
                avg_units_sold=rounded_ratio("sum(units)", "count(*)"),
                avg_revenue_per_product=rounded_amount(
                    "sum(revenue_cents)", per="count(*)"
                ),
                total_revenue=rounded_amount("sum(revenue_cents)"),
            )
        )
    )
