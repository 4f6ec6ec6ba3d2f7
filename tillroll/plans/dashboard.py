"""Sales dashboard tables: a sales fact table and a cube of exact totals for every drill-down level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lag, struct

from tillroll.functions.columns import alias_columns, concat_matching_names
from tillroll.functions.dates import year_month
from tillroll.functions.money import cents_to_amount
from tillroll.operators.combine import broadcast_if_small, union_by_name
from tillroll.operators.portions import find_hot_keys
from tillroll.plans.publishing import Publisher
from tillroll.schema import LINES
from tillroll.sources.shop import Shop, ShopSource, open_shop

ID_COLUMNS = ["order_item_id", "order_id", "product_id", "customer_id"]
DIMENSIONS = ["year_month", "category", "state"]
SUM_AGGREGATES = {
    "line_count": "sum(line_count)",
    "units": "zeroifnull(sum(units))",
    "cents": "zeroifnull(sum(cents))",
}


def sales_dashboard_publish(
    spark: SparkSession,
    source: ShopSource,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish purchased order lines as ``sales``, and their totals by month, category and state as ``sales_totals``.

    The returned totals cover all eight grouping sets of the three dimensions, so a dashboard never has to sum
    distinct counts. ``grouped_by`` identifies each row's grouping set, distinguishing a rolled-up dimension from
    a null value. Both tables are registered as temporary views, or as permanent views in ``database``.
    """
    publisher = Publisher(spark, output, database)
    shop = open_shop(spark, source)
    sales = publisher.publish("sales", _build_sales_facts(shop))
    return publisher.publish("sales_totals", _build_sales_cube(shop, sales))


def _build_sales_facts(shop: Shop) -> DataFrame:
    orders = shop.completed_orders("customer_id", "order_date").join(
        shop.customers("state"), "customer_id", "left"
    )
    return (
        shop.lines_of(orders)
        .join(shop.products("category"), "product_id", "left")
        .withColumn("year_month", year_month("order_date"))
        .select(*ID_COLUMNS, *DIMENSIONS, "quantity", "line_total", "line_cents")
    )


def _build_sales_cube(shop: Shop, sales: DataFrame) -> DataFrame:
    """Build the cube one dimension at a time to avoid a distinct count for each of the eight grouping sets.

    Each order has one month and one customer, and each customer has one state, so measures are additive across
    customers and one shuffle by customer serves all levels. Hot customer keys are aggregated by order first to avoid skew.
    """
    hot_keys = broadcast_if_small(find_hot_keys(sales, ["customer_id"]))
    join_condition = struct("customer_id") == col("_key")
    regular_sales = shop.spread(
        LINES, sales.join(hot_keys, join_condition, "left_anti"), "customer_id"
    )
    skewed_sales = shop.spread_by_order(
        sales.join(hot_keys, join_condition, "left_semi")
    )
    subtotals = union_by_name(
        [_subtotals_in_one_pass(regular_sales), _subtotals_in_steps(skewed_sales)]
    )

    grouping_set = concat_matching_names({name: f"by_{name}" for name in DIMENSIONS})
    grouped_by = expr(f"coalesce(nullif({grouping_set}, ''), 'total')")
    cube_cells = _expand_for_rollup(subtotals, "state").withColumn(
        "grouped_by", grouped_by
    )
    zero_total = sales.sparkSession.sql(
        "SELECT 'total' AS grouped_by, 0L AS line_count, 0L AS order_count, 0L AS buyer_count"
    )
    return (
        union_by_name([cube_cells, zero_total])
        .groupBy("grouped_by", *DIMENSIONS)
        .agg(
            *alias_columns(
                **SUM_AGGREGATES,
                order_count="sum(order_count)",
                buyer_count="sum(buyer_count)",
            )
        )
        .withColumn("revenue", cents_to_amount("cents"))
        .select(
            "grouped_by",
            *DIMENSIONS,
            "line_count",
            "order_count",
            "buyer_count",
            "units",
            "revenue",
        )
    )


def _subtotals_in_one_pass(sales: DataFrame) -> DataFrame:
    """Scan each customer's sales by month and order, counting orders and buyers on their first occurrence."""
    customer_window = Window.partitionBy(
        "customer_id", "by_category", "category", "state"
    ).orderBy("year_month", "order_id")
    prev_order = lag("order_id").over(customer_window)
    prev_month = lag("year_month").over(customer_window)
    is_new_buyer = prev_order.isNull()
    is_new_month = is_new_buyer | ~prev_month.eqNullSafe(col("year_month"))
    is_new_order = is_new_month | (prev_order != col("order_id"))
    monthly_totals = (
        _expand_for_rollup(_with_measures(sales), "category")
        .select(
            "*",
            *alias_columns(
                new_buyer=is_new_buyer, new_month=is_new_month, new_order=is_new_order
            ),
        )
        .groupBy(*DIMENSIONS, "by_category")
        .agg(
            *alias_columns(
                **SUM_AGGREGATES,
                order_count="count_if(new_order)",
                buyers="count(customer_id) FILTER (WHERE new_month)",
                new_buyers="count(customer_id) FILTER (WHERE new_buyer)",
            )
        )
    )
    buyer_count = expr("IF(by_year_month, buyers, new_buyers)")
    return _expand_for_rollup(monthly_totals, "year_month").withColumn(
        "buyer_count", buyer_count
    )


def _subtotals_in_steps(sales: DataFrame) -> DataFrame:
    """Roll up categories per order, then months per customer. Each step pre-aggregates hot keys before its shuffle."""
    order_totals = (
        _expand_for_rollup(_with_measures(sales), "category")
        .groupBy(*DIMENSIONS, "by_category", "customer_id", "order_id")
        .agg(*alias_columns(**SUM_AGGREGATES))
    )
    return (
        _expand_for_rollup(order_totals, "year_month")
        .groupBy(*DIMENSIONS, "by_category", "by_year_month", "customer_id")
        .agg(
            *alias_columns(
                **SUM_AGGREGATES,
                order_count="count(*)",
                buyer_count="IF(customer_id IS NULL, 0L, 1L)",
            )
        )
    )


def _with_measures(sales: DataFrame) -> DataFrame:
    return sales.selectExpr(
        "*", "1L AS line_count", "quantity AS units", "line_cents AS cents"
    )


def _expand_for_rollup(df: DataFrame, dimension: str) -> DataFrame:
    """Emit each row twice, once with its dimension value and once with null, flagged by ``by_<dimension>``."""
    expanded = df.withColumn(f"by_{dimension}", expr("explode(array(true, false))"))
    return expanded.withColumn(
        dimension, expr(f"IF(by_{dimension}, {dimension}, NULL)")
    )
