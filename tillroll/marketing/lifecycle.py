"""Customer retention: loyalty tiers and reactivation targeting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit

from tillroll.analytics import measures
from tillroll.analytics.customers import cohort_outliers
from tillroll.functions.columns import alias_columns
from tillroll.functions.dates import days_between, year_month
from tillroll.functions.money import cents_to_amount
from tillroll.operators.combine import join_summary
from tillroll.sources.shop import ShopSource, open_shop

# Minimum lifetime spend for each tier.
TIERS = {"silver": 5000.0, "gold": 20000.0, "platinum": 50000.0}


def loyalty_tiers(
    spark: SparkSession, source: ShopSource, tiers: Mapping[str, float] = TIERS
) -> DataFrame:
    """Return each qualifying customer's tier and remaining spend to the next tier, based on dated purchases.

    ``tier_since`` is the first date on which end-of-day cumulative spend met the tier's threshold. Spend is
    pre-aggregated by day, so even the busiest account's window partition has at most one row per date.
    """
    if not tiers:
        raise ValueError("at least one tier is needed")
    shop = open_shop(spark, source)
    tier_names = sorted(tiers, key=tiers.get)
    thresholds = [round(100 * tiers[name]) for name in tier_names]
    running_total = F.sum("cents").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    tier_date_exprs = [
        f"min(order_date) FILTER (WHERE so_far >= {threshold})"
        for threshold in thresholds
    ]
    return (
        measures.dated_purchases(shop)
        .groupBy("customer_id", "order_date")
        .agg(*alias_columns(cents="zeroifnull(sum(total_cents))"))
        .withColumn("so_far", running_total)
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                spent="sum(cents)", reached_on=f"array({', '.join(tier_date_exprs)})"
            )
        )
        .withColumn(
            "level",
            expr(
                " + ".join(
                    f"IF(spent >= {threshold}, 1, 0)" for threshold in thresholds
                )
            ),
        )
        .filter("level > 0")
        .join(shop.customers("email"), "customer_id")
        .select(
            "customer_id",
            "email",
            *alias_columns(
                tier=get(lit(tier_names), col("level") - 1),
                lifetime_spend=cents_to_amount("spent"),
                tier_since="reached_on[level - 1]",
                to_next_tier=cents_to_amount(
                    get(lit(thresholds), "level") - col("spent")
                ),
            ),
        )
    )


def reactivation_targets(
    spark: SparkSession, source: ShopSource, low: float = 70.0, idle_days: int = 180
) -> DataFrame:
    """Return inactive customers in low-conversion cohorts for a reactivation campaign.

    A cohort qualifies if less than ``low`` per cent of its customers ever purchased. ``reason`` is 'never_bought',
    or 'lapsed' for customers with no purchase in the ``idle_days`` days ending on the shop's latest purchase date.
    """
    shop = open_shop(spark, source)
    low_conversion_cohorts = cohort_outliers(spark, shop, low=low, high=100).select(
        "cohort_month", "purchase_rate"
    )
    customers = shop.customers("email", "registration_date").withColumn(
        "cohort_month", year_month("registration_date")
    )
    return (
        join_summary(customers, low_conversion_cohorts, ["cohort_month"])
        .join(
            measures.customer_order_metrics(shop, measures.purchases(shop)),
            "customer_id",
            "left",
        )
        .withColumn(
            "days_idle",
            days_between("last_purchase_date", measures.latest_purchase_date(shop)),
        )
        .filter(f"days_idle IS NULL OR days_idle >= {idle_days:d}")
        .select(
            "customer_id",
            "email",
            "cohort_month",
            *alias_columns(
                cohort_purchase_rate="purchase_rate",
                reason="IF(order_count IS NULL, 'never_bought', 'lapsed')",
            ),
            "days_idle",
            cents_to_amount("zeroifnull(revenue_cents)").alias("lifetime_spend"),
        )
    )
