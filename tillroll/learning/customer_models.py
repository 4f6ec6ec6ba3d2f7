"""Customer models: clustering, churn prediction and spend prediction."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, datediff, explode, greatest, lit

from tillroll.analytics import measures
from tillroll.functions.columns import alias_columns
from tillroll.functions.money import cents_to_amount
from tillroll.learning.features import feature_vector, fit_and_predict
from tillroll.schema import ORDERS
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop, ShopSource, open_shop

DAYS_PER_YEAR = 365

# Point-in-time features of purchase behaviour. Log transforms keep outliers such as resellers from dominating the fit.
BEHAVIOUR_FEATURES = (
    "log1p(idle_days)",
    "sqrt(idle_days)",
    "log1p(known_days)",
    "ln(orders)",
    "log1p(orders_last_quarter)",
    "log1p(orders_last_year)",
    # Time since the last order, relative to the buyer's typical interval between orders.
    "log1p(idle_days * orders / (known_days - idle_days + 30))",
)

# Order values vary far more within a buyer than between buyers, so each buyer's mean is shrunk towards
# the global mean with a prior weight of this many orders.
PRIOR_ORDERS = 30


def customer_clusters(
    spark: SparkSession, source: ShopSource, clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster buyers with k-means on the standardised logarithms of their recency, frequency and revenue.

    Unlike the fixed quartiles of ``customer_segments``, the clusters give data-driven campaign audiences.
    Cluster ids are arbitrary.
    """
    buyers = measures.rfm_metrics(open_shop(spark, source))
    buyers = buyers.withColumn("revenue", cents_to_amount("revenue_cents")).drop(
        "revenue_cents"
    )
    feature_exprs = [
        "log1p(recency_days)",
        "log1p(order_count)",
        "log1p(greatest(revenue, 0))",
    ]
    feature_stats = buyers.selectExpr(
        *(
            f"IF(min({expr}) < max({expr}), (avg({expr}), stddev_pop({expr})), NULL)"
            for expr in feature_exprs
        )
    ).first()
    scaled_exprs = [
        f"({expr} - {stats[0]!r}D) / {stats[1]!r}D"
        for expr, stats in zip(feature_exprs, feature_stats)
        if stats
    ]
    if not scaled_exprs:
        return buyers.withColumn("cluster", lit(0))
    features_df = buyers.select("*", feature_vector(scaled_exprs))
    model = KMeans(
        k=clusters, seed=seed, maxIter=100, tol=0.005, predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def churn_prediction(
    spark: SparkSession,
    source: ShopSource,
    horizon_days: int = 180,
    look_ahead: bool = False,
) -> DataFrame:
    """Predict each buyer's probability of making no purchase within ``horizon_days``, for win-back targeting.

    Fits a logistic regression on past behaviour. By default the last days of the data are held out and ``churned``
    is the actual outcome. With ``look_ahead``, the horizon follows the end of the data and ``churned`` is omitted.
    """
    snapshots = _build_snapshots(open_shop(spark, source), horizon_days, look_ahead)
    predictions = _predict_from_snapshots(
        snapshots, "binomial", "int(next_orders = 0)"
    ).selectExpr(
        "customer_id", "next_orders = 0 AS churned", "prediction AS churn_probability"
    )
    return predictions.drop("churned") if look_ahead else predictions


def customer_value_prediction(
    spark: SparkSession,
    source: ShopSource,
    horizon_days: int = 180,
    look_ahead: bool = False,
) -> DataFrame:
    """Predict each buyer's spend over ``horizon_days``, as a forward-looking lifetime value.

    The prediction is the expected order count, from a Poisson regression on past behaviour, times the buyer's
    smoothed average order value. By default the last days of the data are held out and ``actual_spend`` is the
    actual outcome. With ``look_ahead``, the horizon follows the end of the data and ``actual_spend`` is omitted.
    """
    snapshots = _build_snapshots(open_shop(spark, source), horizon_days, look_ahead)
    global_mean = (
        snapshots.filter("days_back = 0")
        .selectExpr("sum(cents) / sum(orders)")
        .scalar()
    )
    order_value = (col("cents") + PRIOR_ORDERS * global_mean) / (
        col("orders") + PRIOR_ORDERS
    )
    predictions = _predict_from_snapshots(snapshots, "poisson", "next_orders").select(
        "customer_id",
        *alias_columns(
            past_spend=cents_to_amount("cents"),
            actual_spend=cents_to_amount("next_cents"),
            predicted_spend=cents_to_amount(
                col("prediction") * greatest(order_value, lit(0))
            ),
        ),
    )
    return predictions.drop("actual_spend") if look_ahead else predictions


def _predict_from_snapshots(snapshots: DataFrame, family: str, label: str) -> DataFrame:
    """Train on the earlier snapshots and return the cutoff snapshots with a ``prediction`` of ``label``."""
    labelled = snapshots.select(
        "*", feature_vector(BEHAVIOUR_FEATURES), *alias_columns(label=label)
    )
    return fit_and_predict(
        family, labelled.filter("days_back > 0"), labelled.filter("days_back = 0")
    )


def _build_snapshots(shop: Shop, horizon_days: int, look_ahead: bool) -> DataFrame:
    """Build snapshots of each buyer's history as of ``days_back`` before the cutoff, with their subsequent purchases.

    The cutoff is the last day before the prediction horizon, so the snapshot at 0 is the one to score. The others
    are training data: the latest snapshot whose outcome was known at the cutoff, and one from the same season.
    """
    known_buyers = measures.buyers(shop, shop.stored(ORDERS).filter("completed"))
    cutoff = known_buyers.agg(
        date_sub(F.max("last_purchase_date"), 0 if look_ahead else horizon_days)
    ).scalar()
    days_back = sorted({0, horizon_days, max(horizon_days, DAYS_PER_YEAR)})
    return (
        measures.dated_purchases(shop)
        .select("*", explode(lit(days_back)).alias("days_back"))
        .withColumn("age", datediff(cutoff, "order_date") - col("days_back"))
        .filter(col("age") >= -horizon_days)
        .groupBy("customer_id", "days_back")
        .agg(
            *alias_columns(
                orders="count_if(age >= 0)",
                orders_last_quarter="count_if(age BETWEEN 0 AND 90)",
                orders_last_year=f"count_if(age BETWEEN 0 AND {DAYS_PER_YEAR})",
                cents="zeroifnull(sum(total_cents) FILTER (WHERE age >= 0))",
                idle_days="min(age) FILTER (WHERE age >= 0)",
                known_days="max(age)",
                next_orders="count_if(age < 0)",
                next_cents="zeroifnull(sum(total_cents) FILTER (WHERE age < 0))",
            )
        )
        .filter("orders > 0")
        .join(shop.customers(), "customer_id")
        .transform(materialize)
    )
