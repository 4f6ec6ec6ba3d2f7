"""Standard product, customer and monthly summaries, and the top-N rankings derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, desc_nulls_last, expr

from tillroll.analytics import measures
from tillroll.functions.columns import alias_columns
from tillroll.functions.dates import month_start, year_month
from tillroll.functions.money import cents_to_amount, safe_ratio
from tillroll.functions.text import full_name
from tillroll.operators.ranking import top_n_per_group
from tillroll.schema import LINES
from tillroll.sources.shop import Shop, ShopSource, open_shop


def product_sales_summary(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Summarise orders, units, revenue and average price and discount per product, for all order statuses.

    Unpaid orders are included. Averages are per order line, not per unit. Products
    without order lines are retained with null sums.
    """
    shop = open_shop(spark, source)
    measure_columns = ["quantity", "unit_cents", "discount_pct", "line_cents"]
    lines = shop.stored(LINES).select(
        LINES.id, "order_id", "product_id", *measure_columns
    )
    if shop.may_repeat(LINES):
        # Deduplication and the distinct order count per product share a single shuffle.
        # A skewed (product_id, order_id) key is aggregated across many tasks, and the count then needs a second shuffle.
        lines = shop.spread_evenly(LINES, lines, "product_id", "order_id").distinct()
    return _summarise_products(shop, lines)


def product_sales_summary_completed(
    spark: SparkSession, source: ShopSource
) -> DataFrame:
    """Summarise orders, units, revenue and average price and discount per product, for completed orders only.

    Reflects actual sales. The schema matches ``product_sales_summary`` so that the two can be
    compared.
    """
    shop = open_shop(spark, source)
    return _summarise_products(shop, shop.lines_of(shop.completed_orders()))


def _summarise_products(shop: Shop, lines: DataFrame) -> DataFrame:
    sales = lines.groupBy("product_id").agg(
        *alias_columns(
            total_orders="count(DISTINCT order_id)",
            total_quantity_sold="sum(quantity)",
            total_revenue=cents_to_amount("sum(line_cents)"),
            avg_unit_price=safe_ratio("sum(unit_cents)", "100 * count(unit_cents)"),
            avg_discount=safe_ratio("sum(discount_pct)", "100 * count(discount_pct)"),
        )
    )
    products = shop.products("name", "category", "subcategory")
    return products.join(sales, "product_id", "left").fillna({"total_orders": 0})


def top_selling_products(
    spark: SparkSession, source: ShopSource, top: int = 10
) -> DataFrame:
    """Return the top products by revenue across all order statuses, breaking ties by lowest product ID."""
    summary = product_sales_summary(spark, source)
    top_products = top_n_per_group(
        summary, [desc_nulls_last("total_revenue"), "product_id"], top, "revenue_rank"
    )
    return top_products.select("revenue_rank", *summary.columns)


def customer_order_summary(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Summarise each customer's order count and dates across all statuses, and spend on completed orders.

    Customers without orders are retained so that the result can be the base table for any customer list.
    """
    shop = open_shop(spark, source)
    order_stats = (
        shop.orders("customer_id", "order_date", "completed", "total_cents")
        .withColumn("paid_cents", expr("IF(completed, total_cents, NULL)"))
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                total_orders="count(*)",
                total_spent=cents_to_amount("sum(paid_cents)"),
                avg_order_value=safe_ratio(
                    "sum(paid_cents)", "100 * count(paid_cents)"
                ),
                first_order_date="min(order_date)",
                last_order_date="max(order_date)",
            )
        )
    )
    return (
        shop.customers("first_name", "last_name", "email", "registration_date")
        .select(
            "customer_id",
            full_name().alias("customer_name"),
            "email",
            "registration_date",
        )
        .join(order_stats, "customer_id", "left")
        .fillna({"total_orders": 0, "total_spent": 0.0})
    )


def customer_lifetime_value_top(
    spark: SparkSession, source: ShopSource, top: int = 10
) -> DataFrame:
    """Return the top customers by lifetime spend, breaking ties by lowest customer ID."""
    summary = customer_order_summary(spark, source)
    top_customers = top_n_per_group(
        summary, [desc("total_spent"), "customer_id"], top, "value_rank"
    )
    return top_customers.select("value_rank", *summary.columns)


def monthly_sales_summary(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Summarise monthly orders, customers and line revenue, weighting average order value by line count.

    Only completed orders with lines are included. An order with three lines counts three times in ``avg_order_value``.
    """
    return _summarise_months(open_shop(spark, source), order_weight="line_count")


def monthly_sales_summary_per_order(
    spark: SparkSession, source: ShopSource
) -> DataFrame:
    """Summarise completed orders with lines, their customers and line revenue by month, weighting orders equally."""
    return _summarise_months(open_shop(spark, source), order_weight="1")


def _summarise_months(shop: Shop, order_weight: str) -> DataFrame:
    orders = measures.purchases(shop)
    return (
        shop.lines_of(orders)
        .groupBy(orders.columns)
        .agg(*alias_columns(line_count="count(*)", lines_cents="sum(line_cents)"))
        .withColumn("weight", expr(f"IF(total_cents IS NULL, 0, {order_weight})"))
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            *alias_columns(
                total_orders="count(*)",
                unique_customers="count(DISTINCT customer_id)",
                total_revenue=cents_to_amount("sum(lines_cents)"),
                avg_order_value=safe_ratio(
                    "sum(CAST(total_cents AS DECIMAL(18)) * weight)",
                    "100 * sum(weight)",
                ),
            )
        )
        .withColumn("month", year_month("month"))
        .orderBy("month")
    )


def product_review_summary(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return the review count and average rating for each product.

    Reviews with a null rating are counted but excluded from the average. Unreviewed products are retained
    to show gaps in review coverage.
    """
    shop = open_shop(spark, source)
    return (
        shop.products("name")
        .join(measures.product_ratings(shop), "product_id", "left")
        .selectExpr(
            "product_id",
            "name",
            "zeroifnull(review_count) AS review_count",
            "avg_rating",
        )
    )
