"""Product price percentiles, and the selection weights and expected ratings derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from tillroll.analytics import measures
from tillroll.functions.columns import map_lookup, alias_columns
from tillroll.operators.combine import join_summary
from tillroll.operators.ranking import value_ranks
from tillroll.quality.expectations import RATING_SHARES
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop, ShopSource, open_shop

# Relative popularity of each category.
CATEGORY_WEIGHTS = {
    "Electronics": 2.2,
    "Clothing": 1.0,
    "Home & Garden": 1.2,
    "Sports": 1.1,
    "Books": 0.8,
}

# Per customer segment, the (intercept, slope) of the weight multiplier as a function of price percentile.
PRICE_APPEAL = {"regular_weight": (0.65, 0.70), "high_spender_weight": (0.85, 1.10)}

# The probability shift across the full price range, its multiplier for each star rating, and the
# minimum probability of any rating before normalization.
PRICE_EFFECT = 0.30
RATING_SHIFT_FACTORS = {5: 1.0, 4: 0.5, 3: 0.0, 2: -0.5, 1: -1.0}
MIN_PROBABILITY = 0.01


def product_price_percentile(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return each product's price rank as a fraction of all priced products, using the average rank for ties.

    Prices 5, 7, 7 and 9 give 0.25, 0.625, 0.625 and 1. A null price gives a null percentile.
    """
    return _with_price_percentile(open_shop(spark, source), "price")


def product_selection_weight(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return each product's selection probability for regular and high-spending customers.

    Weights increase with category weight and price percentile, and are normalized to sum to 1 per segment.
    Products with no price or an unknown category get null weights.
    """
    weight_exprs = {
        name: f"category_weight * ({base}D + {slope}D * price_percentile)"
        for name, (base, slope) in PRICE_APPEAL.items()
    }
    products = materialize(
        _with_price_percentile(open_shop(spark, source), "category")
        .withColumn("category_weight", map_lookup("category", CATEGORY_WEIGHTS))
        .select("product_id", "category_weight", *alias_columns(**weight_exprs))
    )
    totals = products.agg(
        struct(*alias_columns(**{name: f"sum({name})" for name in weight_exprs}))
    )
    return products.withColumn("totals", totals.scalar()).select(
        "product_id",
        "category_weight",
        *alias_columns(**{name: f"{name} / totals.{name}" for name in weight_exprs}),
    )


def rating_probabilities(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return each product's expected rating distribution given its price, alongside its actual mean rating.

    Higher prices shift probability from low to high ratings. Products without a price are excluded.
    """
    shop = open_shop(spark, source)
    shift = f"{PRICE_EFFECT}D * (price_percentile - 0.5D)"
    raw_probs = {
        f"raw{stars}": f"greatest({share}D + {RATING_SHIFT_FACTORS[stars]}D * {shift}, {MIN_PROBABILITY}D)"
        for stars, share in RATING_SHARES.items()
    }
    return (
        _with_price_percentile(shop)
        .filter("price_percentile IS NOT NULL")
        .select("product_id", *alias_columns(**raw_probs))
        .selectExpr(
            "product_id",
            *(
                f"raw{stars} / ({' + '.join(raw_probs)}) AS p{stars}"
                for stars in RATING_SHARES
            ),
        )
        .withColumn(
            "expected_rating",
            expr(" + ".join(f"{stars} * p{stars}" for stars in RATING_SHARES)),
        )
        .join(
            measures.product_ratings(shop).select("product_id", "avg_rating"),
            "product_id",
            "left",
        )
    )


def _with_price_percentile(shop: Shop, *columns: str) -> DataFrame:
    products = shop.products("price_cents", *columns)
    percentiles = value_ranks(products, "price_cents").selectExpr(
        "price_cents",
        "(2 * rows_before + ties + 1) / (2 * rows_total) AS price_percentile",
    )
    return join_summary(products, percentiles, ["price_cents"], "left").select(
        "product_id", *columns, "price_percentile"
    )
