"""Assortment analytics: product ABC classification and supplier scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from tillroll.analytics import measures
from tillroll.functions.columns import alias_columns
from tillroll.functions.money import cents_to_amount, decimal_literal, safe_ratio
from tillroll.operators.combine import join_summary
from tillroll.operators.ranking import log_block, with_running_sums
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import ShopSource, open_shop


def product_abc_classes(
    spark: SparkSession,
    source: ShopSource,
    a_share: float = 0.80,
    b_share: float = 0.95,
) -> DataFrame:
    """Classify products as A, B or C by revenue share and report their stock value, to identify slow movers.

    ``share_ahead`` is the revenue share of products with strictly higher revenue, so ties get the same
    class. It is below ``a_share`` for A and below ``b_share`` for B. Products with no revenue, or negative
    revenue due to refunds, count as 0 and are always C.
    """
    shop = open_shop(spark, source)
    products = materialize(
        shop.products("category", "stock_quantity", "cost_cents")
        .join(
            measures.product_sales(shop).select("product_id", "revenue_cents"),
            "product_id",
            "left",
        )
        .withColumn("earned", expr("greatest(revenue_cents, 0)"))
    )
    revenue_levels = products.groupBy("earned").agg(
        *alias_columns(level_cents="sum(earned)")
    )
    ranked = with_running_sums(
        revenue_levels, [desc("earned")], log_block("-earned"), cents="level_cents"
    )
    abc_class = (
        f"CASE WHEN cents_before < {decimal_literal(a_share)} * cents_total THEN 'A' "
        f"WHEN cents_before < {decimal_literal(b_share)} * cents_total THEN 'B' ELSE 'C' END"
    )
    return join_summary(products, ranked, ["earned"]).select(
        "product_id",
        "category",
        *alias_columns(
            revenue=cents_to_amount("zeroifnull(revenue_cents)"),
            share_ahead=safe_ratio("cents_before", "cents_total"),
            abc_class=abc_class,
            stock_value=cents_to_amount(measures.STOCK_VALUE_CENTS),
        ),
    )


def supplier_scorecard(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Aggregate product count, revenue, margin, returns and ratings per supplier, for renegotiating terms.

    The margin covers only products with a known cost. ``return_rate`` is the units in returned orders
    divided by the units in completed and returned orders.
    """
    shop = open_shop(spark, source)
    revenue_with_known_cost = (
        f"sum(revenue_cents) FILTER (WHERE {measures.COGS_CENTS} IS NOT NULL)"
    )
    returned_units = "zeroifnull(sum(returned_units))"
    return (
        shop.products("supplier", "cost_cents")
        .join(measures.product_sales_and_returns(shop), "product_id", "left")
        .join(measures.product_ratings(shop), "product_id", "left")
        .groupBy("supplier")
        .agg(
            *alias_columns(
                product_count="count(*)",
                revenue=cents_to_amount("zeroifnull(sum(revenue_cents))"),
                margin=safe_ratio(
                    f"sum(revenue_cents - {measures.COGS_CENTS})",
                    revenue_with_known_cost,
                ),
                return_rate=safe_ratio(
                    returned_units, f"{returned_units} + zeroifnull(sum(units))"
                ),
                avg_rating=safe_ratio("sum(rating_sum)", "sum(rating_count)"),
                negative_reviews="zeroifnull(sum(negative_reviews))",
            )
        )
    )
