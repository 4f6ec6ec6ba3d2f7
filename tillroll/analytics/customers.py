"""Customer analytics: cohorts, acquisition, retention, segments and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lag, lit, sequence, struct

from tillroll.analytics import measures
from tillroll.functions.columns import alias_columns
from tillroll.functions.dates import (
    days_between,
    month_start,
    calendar_months_between,
    year_month,
)
from tillroll.functions.money import (
    cents_to_amount,
    decimal_literal,
    percentage,
    safe_ratio,
)
from tillroll.operators.ranking import value_ranks
from tillroll.schema import ORDERS
from tillroll.sources.scratch import resolve_output_folder
from tillroll.sources.shop import Shop, ShopSource, open_shop
from tillroll.sources.store import StoredTable


def new_top_customers(
    spark: SparkSession, source: ShopSource, top: int = 20, max_tenure_days: int = 125
) -> DataFrame:
    """Filter the top customers to those whose purchases span at most ``max_tenure_days``, for early outreach."""
    return (
        measures.top_buyers(open_shop(spark, source), top, "email")
        .filter(col("customer_tenure_days") <= max_tenure_days)
        .select(
            "customer_id",
            "email",
            "revenue_rank",
            cents_to_amount("revenue_cents").alias("total_revenue"),
            "order_count",
            "first_purchase_date",
            "customer_tenure_days",
        )
    )


def cohort_outliers(
    spark: SparkSession, source: ShopSource, low: float = 70.0, high: float = 80.0
) -> DataFrame:
    """Return registration cohorts whose percentage of buyers is below ``low`` or above ``high``, for campaigns."""
    shop = open_shop(spark, source)
    purchasers = (
        shop.stored(ORDERS).filter("completed").select("customer_id").distinct()
    )
    flag = (
        f"CASE WHEN 100 * buyers > {decimal_literal(high)} * customer_count THEN 'high' "
        f"WHEN 100 * buyers < {decimal_literal(low)} * customer_count THEN 'low' END"
    )
    return (
        _get_cohort_members(shop)
        .join(purchasers.withColumn("bought", lit(True)), "customer_id", "left")
        .groupBy("cohort")
        .agg(*alias_columns(customer_count="count(*)", buyers="count(bought)"))
        .select(
            year_month("cohort").alias("cohort_month"),
            "customer_count",
            *alias_columns(
                non_buyers="customer_count - buyers",
                purchase_rate=percentage("buyers", "customer_count"),
                overall_rate=percentage(
                    "sum(buyers) OVER ()", "sum(customer_count) OVER ()"
                ),
                flag=flag,
            ),
        )
        .filter("flag IS NOT NULL")
    )


def customer_acquisition(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return monthly registrations with running total, growth and the number who purchased within 30 days.

    Months with no registrations between the first and last cohort are included.
    """
    shop = open_shop(spark, source)
    purchase_days = (
        shop.stored(ORDERS)
        .filter("completed")
        .selectExpr("customer_id AS buyer", "order_date")
        .distinct()
    )
    activation_condition = F.expr(
        "customer_id = buyer AND datediff(order_date, registration_date) BETWEEN 0 AND 30"
    )
    cohorts = (
        _get_cohort_members(shop)
        .join(purchase_days, activation_condition, "left")
        .groupBy("customer_id", "cohort")
        .agg(*alias_columns(activated="count(buyer) > 0"))
        .groupBy("cohort")
        .agg(*alias_columns(joined="count(*)", active="count_if(activated)"))
    )
    prev_month_count = "lag(new_customers) OVER (ORDER BY month)"
    return (
        cohorts.withColumn(
            "gap_end",
            F.expr(
                "coalesce(add_months(lead(cohort) OVER (ORDER BY cohort), -1), cohort)"
            ),
        )
        .withColumn(
            "step",
            explode(sequence(lit(0), calendar_months_between("cohort", "gap_end"))),
        )
        .selectExpr(
            "add_months(cohort, step) AS month",
            "IF(step = 0, joined, 0) AS new_customers",
            "IF(step = 0, active, 0) AS activated_30d",
        )
        .select(
            year_month("month").alias("year_month"),
            "new_customers",
            F.expr("sum(new_customers) OVER (ORDER BY month) AS total_customers"),
            percentage(f"new_customers - {prev_month_count}", prev_month_count).alias(
                "growth_pct"
            ),
            "activated_30d",
        )
    )


def cohort_retention(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return active customers and revenue for each registration cohort and purchase month.

    ``cumulative_value`` is the cohort's cumulative revenue per member. Purchases dated before the
    registration month are excluded.
    """
    shop = open_shop(spark, source)
    members = _get_cohort_members(shop)
    cohort_sizes = members.groupBy("cohort").agg(*alias_columns(cohort_size="count(*)"))
    cumulative_cents = F.sum("cents").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    return (
        measures.purchases(shop)
        .join(members, "customer_id")
        .filter("order_date >= cohort")
        .groupBy("cohort", month_start("order_date").alias("month"))
        .agg(
            *alias_columns(
                active_customers="count(DISTINCT customer_id)",
                cents="zeroifnull(sum(total_cents))",
            )
        )
        .join(cohort_sizes, "cohort")
        .select(
            year_month("cohort").alias("cohort_month"),
            calendar_months_between("cohort", "month").alias("month_offset"),
            "cohort_size",
            "active_customers",
            safe_ratio("active_customers", "cohort_size").alias("retention_rate"),
            cents_to_amount("cents").alias("revenue"),
            safe_ratio(cumulative_cents, "100 * cohort_size").alias("cumulative_value"),
        )
    )


def _get_cohort_members(shop: Shop) -> DataFrame:
    registered_customers = shop.customers("registration_date").filter(
        "registration_date IS NOT NULL"
    )
    return registered_customers.withColumn("cohort", month_start("registration_date"))


def customer_segments(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) quartile scores (4 is best) and combined segment.

    A score is 1 + floor(4 * fraction of buyers who rank strictly worse), so ties get the same score.
    The exact quartile boundaries are computed first, so scoring only requires comparing against them.
    """
    buyers = measures.rfm_metrics(open_shop(spark, source))
    rfm_exprs = {"r": "-recency_days", "f": "order_count", "m": "revenue_cents"}
    quartiles = (1, 2, 3)

    values = buyers.select(*alias_columns(**rfm_exprs)).unpivot(
        [], list(rfm_exprs), "measure", "merit"
    )
    ranks = value_ranks(values, "merit", ["measure"]).selectExpr(
        "*", "4 * rows_before DIV rows_total AS beaten"
    )
    boundaries = ranks.selectExpr(
        *(
            f"min(merit) FILTER (WHERE measure = '{measure}' AND beaten >= {quartile}) AS {measure}{quartile}"
            for measure in rfm_exprs
            for quartile in quartiles
        )
    )
    scores = {
        f"{measure}_score": "1 + "
        + " + ".join(f"IF({expr} >= limits.{measure}{q}, 1, 0)" for q in quartiles)
        for measure, expr in rfm_exprs.items()
    }
    return (
        buyers.withColumn("limits", boundaries.select(struct("*")).scalar())
        .select(
            "customer_id",
            "recency_days",
            "order_count",
            *alias_columns(revenue=cents_to_amount("revenue_cents"), **scores),
        )
        .withColumn("segment", concat(*scores))
    )


def customer_profiles(
    spark: SparkSession,
    source: ShopSource,
    output: str | None = None,
    loyalty_spend: float = 50000.0,
) -> DataFrame:
    """Write and return one profile per customer: spend, order cadence, favourite category, returns and reviews.

    Overwrites the ``customer_profiles`` table under ``output``. Customers whose purchases total at least
    ``loyalty_spend`` are loyalty members.
    """
    shop = open_shop(spark, source)
    favourite_categories = (
        measures.category_spend(
            shop, shop.lines_of(shop.completed_orders("customer_id"))
        )
        .filter("category IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                favorite_category="min_by(category, struct(-zeroifnull(spend_cents), category))"
            )
        )
    )
    review_stats = (
        shop.reviews("customer_id", "rating")
        .groupBy("customer_id")
        .agg(*alias_columns(review_count="count(*)", avg_rating_given="avg(rating)"))
    )
    profiles = (
        shop.customers()
        .join(_compute_order_cadence(shop), "customer_id", "left")
        .join(favourite_categories, "customer_id", "left")
        .join(review_stats, "customer_id", "left")
        .fillna(
            {
                "order_count": 0,
                "cents": 0,
                "returned_orders": 0,
                "review_count": 0,
                "favorite_category": "N/A",
            }
        )
        .select(
            "customer_id",
            "order_count",
            *alias_columns(
                lifetime_spend=cents_to_amount("cents"),
                loyalty_member=f"cents >= 100 * {decimal_literal(loyalty_spend)}",
            ),
            "last_purchase_date",
            "longest_gap_days",
            "favorite_category",
            "returned_orders",
            "review_count",
            "avg_rating_given",
        )
    )
    return StoredTable(
        spark, resolve_output_folder(spark, output), "customer_profiles"
    ).replace(profiles)


def _compute_order_cadence(shop: Shop) -> DataFrame:
    """Compute order metrics per customer. Gaps use daily aggregates, which bounds the size of each window partition."""
    customer_window = Window.partitionBy("customer_id").orderBy("purchase_day")
    return (
        shop.orders("customer_id", "order_date", "completed", "returned", "total_cents")
        .filter("completed OR returned")
        .groupBy(
            "customer_id", F.expr("IF(completed, order_date, NULL) AS purchase_day")
        )
        .agg(
            *alias_columns(
                purchases="count_if(completed)",
                returns="count_if(returned)",
                day_cents="sum(total_cents) FILTER (WHERE completed)",
            )
        )
        .withColumn(
            "gap",
            days_between(lag("purchase_day").over(customer_window), "purchase_day"),
        )
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                order_count="sum(purchases)",
                cents="sum(day_cents)",
                last_purchase_date="max(purchase_day)",
                longest_gap_days="max(coalesce(gap, IF(purchase_day IS NOT NULL AND purchases > 1, 0, NULL)))",
                returned_orders="sum(returns)",
            )
        )
    )
