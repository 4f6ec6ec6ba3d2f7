"""Product recommendations based on the purchases of a customer's peer group.

Customers with the same favourite product line form a peer group and share one product ranking. For a customer
who bought n products, the top k new ones are always within its first n + k ranks. This keeps the result exact
and the job linear in the number of purchases, with no customer-product or customer-customer cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, log

from tillroll.functions.columns import alias_columns
from tillroll.operators.combine import broadcast_if_small, join_summary, union_by_name
from tillroll.operators.ranking import (
    with_running_sums,
    explode_ranges,
    top_n_per_group,
)
from tillroll.schema import LINES
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop, ShopSource, open_shop

# Weight of a product's shop-wide popularity relative to its popularity within the peer group.
SHOP_WEIGHT = 0.5

# Log scores are quantised to this step, and the resulting ties are hashed into this many blocks.
SCORE_STEP = 0.01
TIE_BLOCKS = 256


def product_recommendations(
    spark: SparkSession, source: ShopSource, count: int = 10, held_out_days: int = 180
) -> DataFrame:
    """Recommend to each buyer the top ``count`` products that others have bought and they have not.

    A product's score is the share of the peer group who bought it plus half the share of all buyers who did,
    accurate to one per cent. The last ``held_out_days`` are held out for measuring the hit rate; pass 0 to use
    all the data.
    """
    purchases = _purchased_products(open_shop(spark, source), held_out_days)
    customers = materialize(
        purchases.groupBy("customer_id", "product_line")
        .agg(*alias_columns(products="count(*)"))
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                peer_group="max_by(product_line, (products, product_line))",
                depth=F.sum("products") + count,
            )
        )
    )
    rankings = materialize(_rank_products_by_peer_group(purchases, customers))
    candidates = (
        _explode_ranks(customers)
        .join(broadcast_if_small(rankings), ["peer_group", "place"])
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    recommendations = top_n_per_group(
        candidates, ["place"], count, "rec_rank", ["customer_id"]
    )
    return recommendations.selectExpr(
        "customer_id", "int(rec_rank) AS rec_rank", "product_id", "score"
    )


def _purchased_products(shop: Shop, held_out_days: int) -> DataFrame:
    """Return the distinct products each customer had bought by the cutoff, excluding unknown customers and products."""
    products = shop.products("category", "subcategory").selectExpr(
        "product_id", "xxhash64(category, subcategory) AS product_line"
    )
    orders = shop.completed_orders("customer_id", "order_date").filter(
        "order_date IS NOT NULL"
    )
    purchases = materialize(
        shop.stored(LINES)
        .join(orders.join(shop.customers(), "customer_id"), "order_id")
        .join(products, "product_id")
        .groupBy("customer_id", "product_id", "product_line")
        .agg(*alias_columns(first_day="min(order_date)", last_day="max(order_date)"))
    )
    cutoff = purchases.selectExpr(
        f"zeroifnull(unix_date(max(last_day))) - {held_out_days:d}"
    ).first()[0]
    return purchases.filter(f"first_day <= date_from_unix_date({cutoff})").drop(
        "first_day", "last_day"
    )


def _rank_products_by_peer_group(
    purchases: DataFrame, customers: DataFrame
) -> DataFrame:
    """Rank each peer group's products as ``place``, down to the maximum ``depth`` of its members.

    A product that no peer bought can only qualify if it is within that depth in the shop-wide ranking.
    """
    groups = customers.groupBy("peer_group").agg(
        *alias_columns(peers="count(*)", depth="max(depth)")
    )
    share_of_buyers = F.count("*") / max(customers.count(), 1)
    popularity = purchases.groupBy("product_id").agg(
        *alias_columns(score=SHOP_WEIGHT * share_of_buyers)
    )
    best_sellers = _explode_ranks(groups).join(
        _rank_products(popularity).hint("merge"), "place"
    )
    candidates = [
        purchases.join(customers, "customer_id").selectExpr(
            "peer_group", "product_id", "1 AS bought"
        ),
        best_sellers.selectExpr("peer_group", "product_id", "0 AS bought"),
    ]
    counts = (
        union_by_name(candidates)
        .groupBy("peer_group", "product_id")
        .agg(*alias_columns(peer_buyers="sum(bought)"))
    )
    scored = materialize(
        join_summary(
            join_summary(counts, popularity, ["product_id"]), groups, ["peer_group"]
        ).selectExpr(
            "peer_group", "depth", "product_id", "peer_buyers / peers + score AS score"
        )
    )
    return (
        _rank_products(scored, "peer_group")
        .filter("place < depth")
        .select("peer_group", "place", "product_id", "score")
    )


def _rank_products(products: DataFrame, *partition_by: str) -> DataFrame:
    """Rank products from 0 by descending ``score``. Long-tail products often tie, so ties are broken by id hash."""
    quantised = products.withColumn("grade", F.round(log("score") / SCORE_STEP))
    block = expr(
        f"bigint(-grade) * {TIE_BLOCKS} + pmod(hash(product_id), {TIE_BLOCKS})"
    )
    ranked = with_running_sums(
        quantised, ["product_id"], block, partition_by, products="1"
    )
    return ranked.withColumns(
        {"place": col("products_before"), "score": exp(col("grade") * SCORE_STEP)}
    )


def _explode_ranks(df: DataFrame) -> DataFrame:
    """Explode each row into one per ``place`` below its ``depth``. Large ranges (resellers) are split across tasks."""
    return explode_ranges(df, "0L", "depth - 1", "place")
