"""Review analytics: ratings by category, review coverage, correlation with sales and sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower, posexplode_outer

from tillroll.analytics import measures
from tillroll.functions.columns import alias_columns
from tillroll.functions.money import safe_ratio
from tillroll.functions.ratings import MAX_NEGATIVE_RATING, MIN_POSITIVE_RATING
from tillroll.functions.text import words
from tillroll.operators.combine import union_by_name
from tillroll.schema import LINES, REVIEWS, SENTIMENT_WORDS
from tillroll.sources.shop import ShopSource, open_shop


def ratings_by_category(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Aggregate ratings by category, including unsold products and weighting each review equally."""
    shop = open_shop(spark, source)
    return (
        shop.products("category")
        .join(measures.product_ratings(shop), "product_id", "left")
        .groupBy("category")
        .agg(
            *alias_columns(
                product_count="count(*)",
                reviewed_products="count(review_count)",
                review_count="zeroifnull(sum(review_count))",
                avg_rating=safe_ratio("sum(rating_sum)", "sum(rating_count)"),
                positive_reviews="zeroifnull(sum(positive_reviews))",
                negative_reviews="zeroifnull(sum(negative_reviews))",
            )
        )
    )


def review_coverage(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Compute the share of product purchases reviewed by the buyer, per category.

    Each distinct customer-product pair is counted once. Low coverage shows where review requests
    would be most useful.
    """
    shop = open_shop(spark, source)
    group_keys = ["customer_id", "product_id"]
    purchases = (
        shop.stored(LINES)
        .join(shop.completed_orders("customer_id"), "order_id")
        .selectExpr(*group_keys, "true AS buys")
    )
    return (
        union_by_name(
            [purchases, shop.stored(REVIEWS).selectExpr(*group_keys, "false AS buys")]
        )
        .filter("customer_id IS NOT NULL")
        .groupBy(group_keys)
        .agg(*alias_columns(purchased="any(buys)", reviewed="any(NOT buys)"))
        .filter("purchased")
        .groupBy("product_id")
        .agg(*alias_columns(buyers="count(*)", writers="count_if(reviewed)"))
        .join(shop.products("category"), "product_id")
        .groupBy("category")
        .agg(
            *alias_columns(
                purchases="sum(buyers)",
                reviewed_purchases="sum(writers)",
                coverage="sum(writers) / sum(buyers)",
                unreviewed_products="count_if(writers = 0)",
            )
        )
    )


def rating_sales_correlation(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Compute Pearson correlations of average rating with units, revenue and price, overall and per category.

    Products with both purchases and ratings are included and weighted equally. A correlation is null if either
    variable is constant.
    """
    shop = open_shop(spark, source)
    products = measures.sold_products_with_ratings(
        shop, "category", "price_cents"
    ).filter("rating_count > 0")
    # The placeholder row from shop.roster() ensures the rollup emits a grand total even if no product qualifies.
    return (
        union_by_name(
            [products.fillna({"units": 0, "revenue_cents": 0}), shop.roster()]
        )
        .rollup("category")
        .agg(
            *alias_columns(
                scope="IF(grouping(category) = 1, 'all', 'category')",
                product_count="count(product_id)",
                corr_units=_correlation_with_rating("units"),
                corr_revenue=_correlation_with_rating("revenue_cents"),
                corr_price=_correlation_with_rating("price_cents"),
            )
        )
        .filter("scope = 'all' OR product_count > 0")
        .select(
            "scope",
            "category",
            "product_count",
            "corr_units",
            "corr_revenue",
            "corr_price",
        )
    )


def _correlation_with_rating(measure: str) -> str:
    # Merging partial variances introduces floating-point error, so detect constant columns with min and max.
    rating = f"IF({measure} IS NULL, NULL, avg_rating)"
    both_vary = f"min({rating}) < max({rating}) AND min({measure}) < max({measure})"
    # Spark's built-in corr raises an error on a constant column.
    regr_args = f"avg_rating, {measure}"
    return f"IF({both_vary}, try_divide(regr_sxy({regr_args}), sqrt(regr_sxx({regr_args}) * regr_syy({regr_args}))), NULL)"


def review_sentiment(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Score each review with the shop's sentiment lexicon and flag scores that contradict the rating.

    Matching is case-insensitive and counts every occurrence of a word. Negation is not handled.
    """
    shop = open_shop(spark, source)
    # Duplicate reviews score identically, so divide by the copy count rather than shuffle the text to deduplicate.
    copy_count = "count_if(zeroifnull(position) = 0)"
    contradicts_rating = f"(score > 0 AND rating <= {MAX_NEGATIVE_RATING}) OR (score < 0 AND rating >= {MIN_POSITIVE_RATING})"
    return (
        shop.stored(REVIEWS)
        .select(
            "review_id",
            "rating",
            posexplode_outer(words("review_text")).alias("position", "word"),
        )
        .withColumn("word", lower("word"))
        .join(
            shop.stored(SENTIMENT_WORDS).withColumnRenamed("score", "points"),
            "word",
            "left",
        )
        .groupBy("review_id", "rating")
        .agg(
            *alias_columns(
                word_count=f"count(position) DIV {copy_count}",
                matched_words=f"count(points) DIV {copy_count}",
                score=f"zeroifnull(sum(points)) DIV {copy_count}",
            )
        )
        .selectExpr(
            "* EXCEPT (rating)",
            "CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END AS sentiment",
            f"({contradicts_rating}) IS TRUE AS contradicts_rating",
        )
    )
