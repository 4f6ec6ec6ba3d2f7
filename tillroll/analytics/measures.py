"""Per-product, per-customer and per-month aggregates shared by the analytics queries.

Each pre-aggregates a fact table to one row per key before joining. This prevents join fan-out between reviews
and sales, and avoids join skew from hot keys such as best sellers or resellers. Unused measures are pruned
from the query plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, zeroifnull

from tillroll.functions.columns import alias_columns
from tillroll.functions.dates import days_between, month_start
from tillroll.functions.money import multiply_cents
from tillroll.functions.ratings import MAX_NEGATIVE_RATING, MIN_POSITIVE_RATING
from tillroll.operators.ranking import top_n_per_group
from tillroll.schema import ORDERS
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop

# Line value before discount, cost of goods sold per product, and stock value at cost.
LIST_VALUE_CENTS = multiply_cents("quantity", "unit_cents")
COGS_CENTS = multiply_cents("units", "cost_cents")
STOCK_VALUE_CENTS = multiply_cents("stock_quantity", "cost_cents")


def product_sales(shop: Shop) -> DataFrame:
    """Aggregate revenue, units and undiscounted value per product ID from completed order lines."""
    return (
        shop.lines_of(shop.completed_orders())
        .groupBy(shop.key("product_id"))
        .agg(
            *alias_columns(
                revenue_cents="sum(line_cents)",
                units="sum(quantity)",
                list_cents=f"sum({LIST_VALUE_CENTS})",
            )
        )
    )


def product_sales_and_returns(shop: Shop) -> DataFrame:
    """Aggregate revenue and units from completed orders, and units from returned orders, per product ID."""
    return (
        shop.lines_of(
            shop.orders("completed", "returned").filter("completed OR returned")
        )
        .groupBy(shop.key("product_id"))
        .agg(
            *alias_columns(
                revenue_cents="sum(line_cents) FILTER (WHERE completed)",
                units="sum(quantity) FILTER (WHERE completed)",
                returned_units="sum(quantity) FILTER (WHERE returned)",
            )
        )
    )


def product_ratings(shop: Shop) -> DataFrame:
    """Aggregate review and rating metrics per product ID."""
    return (
        shop.reviews("product_id", "rating")
        .groupBy(shop.key("product_id"))
        .agg(
            *alias_columns(
                review_count="count(*)",
                rating_count="count(rating)",
                rating_sum="sum(rating)",
                avg_rating="sum(rating) / nullif(count(rating), 0)",
                positive_reviews=f"count_if(rating >= {MIN_POSITIVE_RATING})",
                negative_reviews=f"count_if(rating <= {MAX_NEGATIVE_RATING})",
            )
        )
    )


def sold_products(shop: Shop, *columns: str) -> DataFrame:
    """Return purchased catalogue products with their sales metrics."""
    return product_sales(shop).join(shop.products(*columns), shop.key("product_id"))


def sold_products_with_ratings(shop: Shop, *columns: str) -> DataFrame:
    """Return ``sold_products`` with rating metrics, which are null for products without reviews."""
    return sold_products(shop, *columns).join(
        product_ratings(shop), shop.key("product_id"), "left"
    )


def purchases(shop: Shop) -> DataFrame:
    return shop.completed_orders("customer_id", "order_date", "total_cents")


def dated_purchases(shop: Shop) -> DataFrame:
    return purchases(shop).filter("order_date IS NOT NULL")


def latest_purchase_date(shop: Shop) -> Column:
    return shop.stored(ORDERS).filter("completed").agg(F.max("order_date")).scalar()


def customer_order_metrics(shop: Shop, orders_df: DataFrame) -> DataFrame:
    """Aggregate order counts, revenue, and first and last order dates per customer ID."""
    return orders_df.groupBy(shop.key("customer_id")).agg(
        *alias_columns(
            order_count="count(*)",
            priced_orders="count(total_cents)",
            revenue_cents="sum(total_cents)",
            first_purchase_date="min(order_date)",
            last_purchase_date="max(order_date)",
        )
    )


def buyers(shop: Shop, orders_df: DataFrame, *columns: str) -> DataFrame:
    """Return known customers who have an order in ``orders_df``, with their ``customer_order_metrics``."""
    return customer_order_metrics(shop, orders_df).join(
        shop.customers(*columns), shop.key("customer_id")
    )


def top_buyers(shop: Shop, top_n: int, *columns: str) -> DataFrame:
    """Return the top buyers by revenue, with ``revenue_rank`` and days between first and last purchase."""
    order_by = [desc_nulls_last("revenue_cents"), "customer_id"]
    top_buyers_df = top_n_per_group(
        buyers(shop, purchases(shop), *columns),
        order_by,
        top_n,
        "revenue_rank",
        shop.scope,
    )
    tenure_days = days_between("first_purchase_date", "last_purchase_date")
    return top_buyers_df.withColumn("customer_tenure_days", zeroifnull(tenure_days))


def customer_spend(shop: Shop) -> DataFrame:
    """Aggregate completed order count and revenue per customer ID."""
    return (
        shop.completed_orders("customer_id", "total_cents")
        .groupBy(shop.key("customer_id"))
        .agg(
            *alias_columns(
                order_count="count(*)", revenue_cents="zeroifnull(sum(total_cents))"
            )
        )
    )


def category_spend(shop: Shop, lines_df: DataFrame) -> DataFrame:
    """Sum spend on known products per customer and category. ``lines_df`` must include ``customer_id``."""
    return (
        lines_df.join(shop.products("category"), shop.key("product_id"))
        .groupBy(shop.key("customer_id", "category"))
        .agg(*alias_columns(spend_cents="sum(line_cents)"))
    )


def monthly_revenue(shop: Shop) -> DataFrame:
    """Aggregate completed order count and revenue per ``month``, excluding null order dates."""
    return (
        shop.completed_orders("order_date", "total_cents")
        .filter("order_date IS NOT NULL")
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            *alias_columns(
                order_count="count(*)", revenue_cents="zeroifnull(sum(total_cents))"
            )
        )
    )


def rfm_metrics(shop: Shop) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per buyer, excluding null order dates.

    Recency is measured from the latest purchase across all buyers.
    """
    buyer_metrics_df = materialize(
        buyers(shop, dated_purchases(shop)).selectExpr(
            "customer_id",
            "last_purchase_date",
            "order_count",
            "zeroifnull(revenue_cents) AS revenue_cents",
        )
    )
    recency_days = days_between(
        "last_purchase_date", buyer_metrics_df.agg(F.max("last_purchase_date")).scalar()
    )
    return buyer_metrics_df.select(
        "customer_id",
        recency_days.alias("recency_days"),
        "order_count",
        "revenue_cents",
    )
