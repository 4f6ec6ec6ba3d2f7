"""Data quality checks for reviews. Orders of every status count as purchases, and null ids never match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, sha2, struct, to_json, unhex

from tillroll.functions.columns import alias_columns
from tillroll.functions.dates import days_between
from tillroll.operators.combine import join_summary, union_by_name
from tillroll.schema import REVIEWS
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop, ShopSource, open_shop


def dq_review_date_after_order(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return reviews whose author ordered the product after the review date, with the count of those lines.

    Repeat purchases also trigger this check. To find reviews written before any purchase, use
    ``dq_review_purchase_check``.
    """
    shop = open_shop(spark, source)
    join_keys = ["product_id", "customer_id", "review_date"]
    return join_summary(
        shop.reviews(*join_keys), purchases_after_reviews(shop), join_keys
    ).select("review_id", *join_keys, "later_lines", "next_order_date")


def dq_review_purchase_check(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Check whether each review's author ordered the product on or before the review date.

    The ``verdict`` column is 'never_bought', 'undated', 'before_first_purchase' or 'verified'.
    """
    shop = open_shop(spark, source)
    join_keys = shop.key("customer_id", "product_id")
    first_purchases = (
        _prefilter_reviewed_lines(shop)
        .groupBy(join_keys)
        .agg(*alias_columns(first_purchase_date="min(order_date)", bought="true"))
    )
    verdict = (
        "CASE WHEN bought IS NULL THEN 'never_bought' WHEN days_after_purchase IS NULL THEN 'undated' "
        "WHEN days_after_purchase < 0 THEN 'before_first_purchase' ELSE 'verified' END"
    )
    return (
        join_summary(
            shop.reviews("customer_id", "product_id", "review_date"),
            first_purchases,
            join_keys,
            "left",
        )
        .withColumn(
            "days_after_purchase", days_between("first_purchase_date", "review_date")
        )
        .select(
            "review_id",
            "first_purchase_date",
            "days_after_purchase",
            *alias_columns(verdict=verdict),
        )
    )


def dq_duplicate_reviews(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return reviews that duplicate an earlier one under a new id and are double-counted in ratings.

    Duplicates have the same product, customer, rating, date and text. The review with the lowest id is
    treated as the original. Only a content hash is shuffled, not the review text.
    """
    content = to_json(
        struct("product_id", "customer_id", "rating", "review_date", "review_text")
    )
    reviews = (
        open_shop(spark, source)
        .stored(REVIEWS)
        .filter("product_id IS NOT NULL AND customer_id IS NOT NULL")
        .select(
            "review_id",
            "product_id",
            "customer_id",
            unhex(sha2(content, 256)).alias("digest"),
        )
        .transform(materialize)
    )
    originals = (
        reviews.groupBy("digest")
        .agg(
            *alias_columns(original_review_id="min(review_id)", newest="max(review_id)")
        )
        .filter("newest > original_review_id")
    )
    duplicates = join_summary(reviews, originals, ["digest"]).filter(
        "review_id > original_review_id"
    )
    return duplicates.select(
        "review_id", "original_review_id", "product_id", "customer_id"
    ).distinct()


def purchases_after_reviews(shop: Shop) -> DataFrame:
    """Count reviews and later order lines for each customer, product and review date with a later order.

    Reviews and lines are unioned and aggregated by day to avoid a many-to-many join, so a customer who
    frequently orders and reviews the same product produces at most one row per day.
    """
    group_keys = shop.key("customer_id", "product_id")
    reviews = shop.reviews("customer_id", "product_id", "review_date")
    events = union_by_name(
        [
            reviews.selectExpr(*group_keys, "review_date AS day", "true AS is_review"),
            _prefilter_reviewed_lines(shop).selectExpr(
                *group_keys, "order_date AS day", "false AS is_review"
            ),
        ]
    )
    later_days_window = (
        Window.partitionBy(group_keys)
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.dropna()
        .groupBy(*group_keys, "day")
        .agg(
            *alias_columns(
                reviews="count_if(is_review)", lines="count_if(NOT is_review)"
            )
        )
        .select(
            *group_keys,
            "reviews",
            *alias_columns(
                review_date="day",
                later_lines=F.sum("lines").over(later_days_window),
                next_order_date=expr("min(IF(lines > 0, day, NULL))").over(
                    later_days_window
                ),
            ),
        )
        .filter("reviews > 0 AND later_lines > 0")
    )


def _prefilter_reviewed_lines(shop: Shop) -> DataFrame:
    """Return order lines whose customer reviewed the product, possibly with false positives.

    Each customer's reviewed products are hashed into a 64-bit Bloom filter that is joined to their orders.
    It filters out most lines during the join, which reduces the size of the next shuffle.
    """
    product_bit = "shiftleft(1L, pmod(hash(product_id), 64))"
    customer_key = shop.key("customer_id")
    reviewer_bitmasks = (
        shop.stored(REVIEWS)
        .groupBy(customer_key)
        .agg(*alias_columns(reviewed_bits=f"bit_or({product_bit})"))
    )
    orders = shop.join_by_customer(
        shop.orders("customer_id", "order_date"), reviewer_bitmasks
    )
    return shop.lines_of(orders, where=f"(reviewed_bits & {product_bit}) <> 0")
