"""Market basket analysis. A basket is the set of catalogue products in one purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.operators.baskets import Baskets
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop, ShopSource, open_shop


def product_bundles(
    spark: SparkSession, source: ShopSource, min_orders: int = 5
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` baskets, with confidence and lift.

    These are candidates for bundle offers. Confidence is the fraction of one product's baskets that also contain
    the other, and a lift above 1 means that the two co-occur more often than expected by chance.
    """
    shop = open_shop(spark, source)
    baskets = _build_baskets(shop, min_orders)
    products = baskets.frequent_items().join(
        shop.products("category").toDF("item", "category"), "item"
    )
    return (
        materialize(baskets.frequent_pairs())
        .toDF("product_a", "product_b", "pair_orders")
        .join(products.toDF("product_a", "orders_a", "category_a"), "product_a")
        .join(products.toDF("product_b", "orders_b", "category_b"), "product_b")
        .selectExpr(
            "product_a",
            "product_b",
            "pair_orders",
            "orders_a",
            "orders_b",
            "pair_orders / orders_a AS confidence_a_to_b",
            "pair_orders / orders_b AS confidence_b_to_a",
            f"double(pair_orders) * {baskets.count} / (double(orders_a) * orders_b) AS lift",
            "(category_a <> category_b) IS TRUE AS cross_category",
        )
    )


def frequent_product_sets(
    spark: SparkSession, source: ShopSource, min_orders: int = 10
) -> DataFrame:
    """Return every itemset of two or more products that occurs in at least ``min_orders`` baskets.

    An itemset is maximal if it has no frequent proper superset.
    """
    baskets = _build_baskets(open_shop(spark, source), min_orders)
    itemsets = baskets.frequent_sets()
    subsets = itemsets.selectExpr(
        "explode(transform(items, item -> array_remove(items, item))) AS items"
    ).distinct()
    return itemsets.join(
        subsets.withColumn("contained", lit(True)), "items", "left"
    ).selectExpr(
        "items AS product_ids",
        "size(items) AS set_size",
        "baskets AS order_count",
        f"try_divide(baskets, {baskets.count}) AS support",
        "contained IS NULL AS is_maximal",
    )


def _build_baskets(shop: Shop, min_orders: int) -> Baskets:
    lines = shop.lines_of(shop.completed_orders(), shop.products())
    return Baskets(
        lines.selectExpr("order_id AS basket", "product_id AS item"), min_orders
    )
