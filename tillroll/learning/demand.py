"""Product demand forecasting and inventory replenishment planning."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, expr, month, struct

from tillroll.functions.columns import alias_columns
from tillroll.functions.dates import month_start, calendar_months_between, year_month
from tillroll.functions.money import cents_to_amount, multiply_cents
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop, ShopSource, open_shop

# Exponential decay factors per month of age. A product's share of demand is noisy and needs a slow decay;
# the shop-wide level is well measured and should adapt quickly to growth.
SHARE_DECAY = 0.85
LEVEL_DECAY = 0.5


def demand_forecast(
    spark: SparkSession, source: ShopSource, months: int = 3, look_ahead: bool = False
) -> DataFrame:
    """Forecast each product's monthly units for ``months`` months, including seasonality, for stock planning.

    Most products' sales are too sparse to estimate seasonality, so the forecast is top-down: total demand is
    forecast from its recent level and seasonal factors, then allocated by each product's recent share. By
    default the last months of the data are held out and ``actual_units`` is the actual outcome. With
    ``look_ahead``, the horizon follows the end of the data and ``actual_units`` is omitted.
    """
    forecast = _forecast(
        open_shop(spark, source), months, held_out=0 if look_ahead else months
    )
    return forecast.drop("actual_units") if look_ahead else forecast


def replenishment_plan(
    spark: SparkSession,
    source: ShopSource,
    months: int = 3,
    service_level: float = 0.98,
) -> DataFrame:
    """Return the products whose stock will not cover the next ``months``, with the units to order and their cost.

    The forecast treats the latest month as complete, so run this after month end. Safety stock is added so
    that demand is met with probability ``service_level``, assuming Poisson variance. Null and negative stock
    are treated as zero.
    """
    shop = open_shop(spark, source)
    target_stock_sql = f"ceil(forecast_units + {NormalDist().inv_cdf(service_level)!r}D * sqrt(forecast_units))"
    return (
        demand_forecast(spark, shop, months, look_ahead=True)
        .groupBy("product_id")
        .agg(*alias_columns(forecast_units="sum(forecast_units)"))
        .join(shop.products("supplier", "stock_quantity", "cost_cents"), "product_id")
        .withColumn(
            "order_units", expr(f"{target_stock_sql} - greatest(stock_quantity, 0)")
        )
        .filter("order_units > 0")
        .select(
            "product_id",
            "supplier",
            "stock_quantity",
            "forecast_units",
            "order_units",
            cents_to_amount(multiply_cents("order_units", "cost_cents")).alias(
                "order_cost"
            ),
        )
    )


def _forecast(shop: Shop, months: int, held_out: int) -> DataFrame:
    """Forecast the ``months`` after the training period, which excludes the last ``held_out`` months of data."""
    if months < 1:
        raise ValueError(f"months must be at least 1, not {months}")
    demand = _monthly_demand(shop)
    origin = demand.agg(add_months(F.max("month"), -held_out)).scalar()
    demand = demand.withColumn("origin", origin).withColumn(
        "age", calendar_months_between("month", "origin")
    )
    products = (
        demand.groupBy("product_id", "origin")
        .agg(
            *alias_columns(
                recent_units=f"sum(units * power({SHARE_DECAY}, age)) FILTER (WHERE age >= 0)",
                held_out="map_from_entries(collect_list((month, units)) FILTER (WHERE age < 0))",
            )
        )
        .filter("recent_units IS NOT NULL")
    )
    seasonal_factor_sql = "coalesce(try_element_at(outlook.factors, month(month)), 1)"
    return (
        products.withColumn(
            "outlook",
            _estimate_level_and_seasonality(demand.filter("age >= 0")).scalar(),
        )
        .selectExpr(
            "*",
            f"explode(transform(sequence(1, {months:d}), ahead -> add_months(origin, ahead))) AS month",
        )
        .select(
            "product_id",
            *alias_columns(
                year_month=year_month("month"),
                actual_units="zeroifnull(try_element_at(held_out, month))",
                forecast_units=f"zeroifnull(try_divide(recent_units, outlook.recent_units) * outlook.level * {seasonal_factor_sql})",
            ),
        )
    )


def _monthly_demand(shop: Shop) -> DataFrame:
    return materialize(
        shop.lines_of(
            shop.completed_orders("order_date").filter("order_date IS NOT NULL"),
            where="quantity > 0",
        )
        .groupBy("product_id", month_start("order_date").alias("month"))
        .agg(*alias_columns(units="sum(quantity)"))
        .join(shop.products(), "product_id")
    )


def _estimate_level_and_seasonality(history: DataFrame) -> DataFrame:
    """Return a single struct of the shop's seasonal ``factors``, deseasonalised ``level`` and ``recent_units``.

    A calendar month's factor is the ratio of its demand to the centred 12-month moving average, which removes
    the trend. It is estimated only from months with six months of history on both sides.
    """
    rolling_sum_template = (
        "sum(units) OVER (ORDER BY age RANGE BETWEEN {0} PRECEDING AND {0} FOLLOWING)"
    )
    moving_average_sql = (
        f"({rolling_sum_template.format(5)} + {rolling_sum_template.format(6)}) / 24"
    )
    return (
        history.groupBy("month", "age")
        .agg(*alias_columns(units="sum(units)"))
        .selectExpr(
            "*",
            f"IF(age >= 6 AND age <= max(age) OVER () - 6, {moving_average_sql}, NULL) AS trend",
        )
        .groupBy(month("month").alias("calendar_month"))
        .agg(
            *alias_columns(
                factor="coalesce(sum(units) FILTER (WHERE trend IS NOT NULL) / sum(trend), 1)",
                share_units=f"sum(units * power({SHARE_DECAY}, age))",
                level_units=f"sum(units * power({LEVEL_DECAY}, age))",
                level_weight=f"sum(power({LEVEL_DECAY}, age))",
            )
        )
        .agg(
            struct(
                *alias_columns(
                    factors="map_from_entries(collect_list((calendar_month, factor)))",
                    level="try_divide(sum(level_units), sum(level_weight * factor))",
                    recent_units="sum(share_units)",
                )
            )
        )
    )
