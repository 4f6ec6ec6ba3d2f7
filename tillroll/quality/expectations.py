"""Check revenue concentration, order values and distributions against business expectations.

Unpartitioned windows run on aggregated data only: one row per discount level, rating or status.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, struct, zeroifnull

from tillroll.functions.columns import map_lookup, alias_columns
from tillroll.functions.money import cents_to_amount, decimal_literal, safe_ratio
from tillroll.operators.combine import union_by_name
from tillroll.operators.ranking import log_block, with_running_sums
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop, ShopSource, open_shop

# Expected distributions of discount levels, star ratings, statuses and payment methods.
DISCOUNT_SHARES = {0.0: 0.70, 0.10: 0.20, 0.20: 0.08, 0.25: 0.02}
RATING_SHARES = {5: 0.40, 4: 0.30, 3: 0.15, 2: 0.10, 1: 0.05}
STATUS_SHARES = {
    "Completed": 0.80,
    "Processing": 0.10,
    "Cancelled": 0.05,
    "Returned": 0.05,
}
PAYMENT_SHARES = {"Credit Card": 0.60, "PayPal": 0.25, "Debit": 0.15}

# The top 20% of customers are expected to generate at least this share of revenue.
TOP_SHARE, TOP_REVENUE_SHARE = 0.20, 0.58


def revenue_concentration(
    spark: SparkSession,
    source: ShopSource,
    top_share: float = TOP_SHARE,
    expected_share: float = TOP_REVENUE_SHARE,
) -> DataFrame:
    """Return one row with the top customers' share of line revenue and whether it meets ``expected_share``.

    Includes orders of every status and customers without purchases. Customers are grouped by revenue
    before ranking, so the many zero-revenue customers collapse into a single row.
    """
    shop = open_shop(spark, source)
    return compute_revenue_concentration(
        shop, shop.lines_of(shop.orders("customer_id")), top_share, expected_share
    )


def compute_revenue_concentration(
    shop: Shop,
    sales: DataFrame,
    top_share: float = TOP_SHARE,
    expected_share: float = TOP_REVENUE_SHARE,
) -> DataFrame:
    """Compute ``revenue_concentration`` from any DataFrame with ``customer_id`` and ``line_cents`` columns."""
    customer_revenue = sales.groupBy("customer_id").agg(
        *alias_columns(brought="sum(line_cents)")
    )
    revenue_levels = materialize(
        customer_revenue.join(
            shop.customers().withColumn("known", lit(True)), "customer_id", "full"
        )
        .groupBy(zeroifnull("brought").alias("cents"))
        .agg(*alias_columns(customers="count(known)", level_cents="sum(brought)"))
    )
    remaining_top_count = (
        f"floor({decimal_literal(top_share)} * places_total) - places_before"
    )
    totals = with_running_sums(
        revenue_levels, [desc("cents")], log_block("-cents"), places="customers"
    ).selectExpr(
        "zeroifnull(sum(customers)) AS customer_count",
        f"zeroifnull(sum(cents * greatest(0, least(customers, bigint({remaining_top_count}))))) AS top_cents",
        "zeroifnull(sum(level_cents)) AS all_cents",
    )
    return totals.select(
        "customer_count",
        *alias_columns(
            top_count=f"bigint(floor({decimal_literal(top_share)} * customer_count))",
            top_revenue=cents_to_amount("top_cents"),
            total_revenue=cents_to_amount("all_cents"),
            revenue_share=safe_ratio("top_cents", "all_cents"),
            passed=f"all_cents <= 0 OR top_cents >= {decimal_literal(expected_share)} * all_cents",
        ),
    )


def order_value_by_category_presence(
    spark: SparkSession, source: ShopSource
) -> DataFrame:
    """Compare the average value of orders with and without each category.

    Includes orders of every status. Orders with no lines count as orders without the category.
    """
    shop = open_shop(spark, source)
    products = shop.products("category").filter("category IS NOT NULL")
    orders = shop.orders("total_cents").filter("order_id IS NOT NULL")
    agg_exprs = alias_columns(
        orders="count(*)",
        priced="count(total_cents)",
        cents="zeroifnull(sum(total_cents))",
    )
    order_categories = (
        shop.lines_of(orders, products).select("category", *orders.columns).distinct()
    )
    category_totals = order_categories.groupBy("category").agg(*agg_exprs)
    # Cross-multiply to compare the averages exactly. This gives 0 >= 0 when either group has no values.
    at_least_as_high = "CAST(cents AS DECIMAL(20)) * other_priced >= CAST(other_cents AS DECIMAL(20)) * priced"
    return (
        products.select("category")
        .distinct()
        .join(category_totals, "category", "left")
        .fillna(0)
        .withColumn("overall", orders.agg(struct(*agg_exprs)).scalar())
        .selectExpr(
            "*",
            "overall.priced - priced AS other_priced",
            "overall.cents - cents AS other_cents",
        )
        .select(
            "category",
            *alias_columns(
                orders_with="orders",
                avg_with=safe_ratio("cents", "100 * priced"),
                orders_without="overall.orders - orders",
                avg_without=safe_ratio("other_cents", "100 * other_priced"),
                at_least_as_high=at_least_as_high,
            ),
        )
    )


def discount_distribution(
    spark: SparkSession, source: ShopSource, tolerance: float = 0.05
) -> DataFrame:
    """Return each discount level's share of order lines and whether it is within ``tolerance`` of its target.

    Drift suggests a faulty export or an unplanned promotion. Unexpected levels are reported with a null
    ``passed`` value.
    """
    expected_shares = {
        round(100 * level): share for level, share in DISCOUNT_SHARES.items()
    }
    denominator = "greatest(total, 1)"
    return _distribution(
        open_shop(spark, source).lines("discount_pct"), "discount_pct", expected_shares
    ).selectExpr(
        "double(discount_pct) / 100 AS discount",
        "found AS line_count",
        "observed_share",
        "double(expected) AS expected_share",
        "deviation",
        f"abs(found - expected * {denominator}) <= {decimal_literal(tolerance)} * {denominator} AS passed",
    )


def rating_distribution(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Compare each star rating's share of reviews with its target share.

    Ratings outside 1 to 5 are reported with a null target, so they are easy to spot.
    """
    return _distribution(
        open_shop(spark, source).reviews("rating"), "rating", RATING_SHARES
    ).selectExpr(
        "rating",
        "found AS review_count",
        "observed_share",
        "double(expected) AS target_share",
        "deviation",
    )


def _distribution(
    df: DataFrame, column: str, expected_shares: Mapping[int, float]
) -> DataFrame:
    """Return the share of each non-null value in ``column``, including expected values that never occur."""
    values_sql = ", ".join(
        f"({value}, {decimal_literal(share)})"
        for value, share in expected_shares.items()
    )
    targets = df.sparkSession.sql(
        f"SELECT * FROM VALUES {values_sql} AS plan({column}, expected)"
    )
    return (
        union_by_name([df.filter(f"{column} IS NOT NULL").select(column), targets])
        .groupBy(column)
        .agg(
            *alias_columns(found="count(*) - count(expected)", expected="max(expected)")
        )
        .selectExpr("*", "sum(found) OVER () AS total")
        .selectExpr("*", "found / greatest(total, 1) AS observed_share")
        .selectExpr("*", "observed_share - double(expected) AS deviation")
    )


def order_status_mix(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return the order count, amount, and observed and target shares for each status and payment method.

    Unrecognized values and nulls get their own rows with a null target, so they are easy to spot.
    """
    targets = {"status": STATUS_SHARES, "payment_method": PAYMENT_SHARES}
    target = map_lookup(
        "attribute",
        {
            attribute: map_lookup("value", shares)
            for attribute, shares in targets.items()
        },
    )
    return (
        open_shop(spark, source)
        .orders(*targets, "total_cents")
        .unpivot("total_cents", list(targets), "attribute", "value")
        .groupBy("attribute", "value")
        .agg(
            *alias_columns(
                order_count="count(*)",
                amount=cents_to_amount("zeroifnull(sum(total_cents))"),
            )
        )
        .select(
            "*",
            *alias_columns(
                observed_share="order_count / sum(order_count) OVER (PARTITION BY attribute)",
                target_share=target,
            ),
        )
    )
