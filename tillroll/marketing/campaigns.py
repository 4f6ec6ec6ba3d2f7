"""Campaign targeting: cross-sell audiences, review requests and discount assignment."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, floor, least, when

from tillroll.functions.columns import alias_columns
from tillroll.functions.draws import weighted_sampling_key, uniform, weighted_choice
from tillroll.functions.money import cents_to_amount, safe_ratio
from tillroll.operators.combine import join_summary
from tillroll.quality.checks import require_one_row_per_id
from tillroll.quality.expectations import DISCOUNT_SHARES
from tillroll.schema import LINES, ORDERS, PRODUCTS
from tillroll.sources.shop import ShopSource, open_shop

# Weight each order line by its total, falling back to one cent if the total is null or not positive.
LINE_WEIGHT = "greatest(line_cents, 1)"

REVIEW_WINDOW_DAYS = 60
CAMPAIGN_END_DAYS = 45


def cross_sell_targets(
    spark: SparkSession,
    source: ShopSource,
    bought: str = "Electronics",
    never_bought: str = "Home & Garden",
) -> DataFrame:
    """Return customers who purchased from one category but never another, with their spend in the first.

    They are the audience for a campaign on the second category. Only a completed purchase in that category
    excludes a customer; a cancelled or returned order does not.
    """
    shop = open_shop(spark, source)
    category = col("category")
    products = (
        shop.products("category")
        .filter(category.isin(bought, never_bought))
        .select("product_id", (category == never_bought).alias("excludes"))
    )
    audience = (
        shop.lines_of(shop.completed_orders("customer_id", "order_date"), products)
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                excluded="any(excludes)",
                source_orders="count(DISTINCT order_id)",
                source_spend=cents_to_amount("zeroifnull(sum(line_cents))"),
                last_source_date="max(order_date)",
            )
        )
        .filter("NOT excluded")
    )
    return shop.customers("email").join(audience.drop("excluded"), "customer_id")


def review_candidates(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return each order line with its customer, category and review deadline, weighted by its share of total value.

    A review is due 60 days after the order, capped at 45 days after the shop's latest order.
    Raises if an order or product id has conflicting rows, since the join would then duplicate order lines.
    """
    shop = open_shop(spark, source)
    columns_by_table = {
        ORDERS: ["customer_id", "order_date"],
        PRODUCTS: ["category", "price"],
    }
    require_one_row_per_id(shop, columns_by_table)
    lines = shop.stored(LINES).select(LINES.id, "order_id", "product_id", "line_cents")
    orders = shop.orders(*columns_by_table[ORDERS])
    lines_with_orders = shop.spread_by_order(
        lines, orders, partial(join_summary, how="left")
    )
    total_weight = shop.lines("line_cents").selectExpr(f"sum({LINE_WEIGHT})").scalar()
    campaign_end = (
        shop.stored(ORDERS)
        .agg(date_add(F.max("order_date"), CAMPAIGN_END_DAYS))
        .scalar()
    )
    due_date = date_add("order_date", REVIEW_WINDOW_DAYS)
    return (
        shop.without_repeats(LINES, lines_with_orders)
        .join(shop.products(*columns_by_table[PRODUCTS]), "product_id", "left")
        .select(
            "order_item_id",
            "product_id",
            *columns_by_table[ORDERS],
            *columns_by_table[PRODUCTS],
            safe_ratio(LINE_WEIGHT, total_weight).alias("weight"),
            when(due_date.isNotNull(), least(due_date, campaign_end)).alias(
                "review_by"
            ),
        )
    )


def weighted_sample(
    spark: SparkSession, source: ShopSource, size: int = 2500, seed: int = 1
) -> DataFrame:
    """Sample ``size`` order lines without replacement, weighted by line value.

    Each line gets a random sampling key and the smallest keys are selected. A first pass finds the non-empty
    buckets, each a narrow key range. Since each contains at least one line, the sample lies within the first
    ``size`` of them, so only about that many lines are shuffled for deduplication and sorting.
    """
    key = weighted_sampling_key(uniform(LINES.id, seed), expr(LINE_WEIGHT))
    columns = ["order_item_id", "order_id", "product_id", "line_total"]
    lines = (
        open_shop(spark, source)
        .stored(LINES)
        .select(*columns, *alias_columns(time=key, slot=floor(key * size)))
    )
    max_bucket = (
        lines.select("slot")
        .distinct()
        .orderBy("slot")
        .limit(size)
        .agg(F.max("slot"))
        .scalar()
    )
    return (
        lines.filter(col("slot") <= max_bucket)
        .distinct()
        .orderBy("time", LINES.id)
        .limit(size)
        .select(columns)
    )


def weighted_category_draw(
    spark: SparkSession,
    source: ShopSource,
    chances: Mapping[float, float] = DISCOUNT_SHARES,
    seed: int = 1,
) -> DataFrame:
    """Assign each customer a random discount level, deterministic for a given customer id and seed."""
    discount = weighted_choice(uniform("customer_id", seed), chances)
    return (
        open_shop(spark, source)
        .customers()
        .withColumn("discount", discount.cast("double"))
    )
