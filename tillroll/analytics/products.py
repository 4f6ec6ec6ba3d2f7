"""Product analytics: best sellers, profit, inventory turnover, discounts and low-rated products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, datediff, desc, expr

from tillroll.analytics import measures
from tillroll.functions.columns import alias_columns
from tillroll.functions.money import cents_to_amount, decimal_literal, safe_ratio
from tillroll.operators.ranking import top_n_per_group
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import ShopSource, open_shop


def best_sellers_by_category(
    spark: SparkSession, source: ShopSource, top: int = 10
) -> DataFrame:
    """Return each category's top products by revenue, with their share of total category revenue.

    Useful for deciding what to stock before a promotion. Ties are broken by lowest product ID.
    """
    product_sales = materialize(
        measures.sold_products(open_shop(spark, source), "category", "name").selectExpr(
            "product_id",
            "category",
            "name",
            "zeroifnull(revenue_cents) AS cents",
            "zeroifnull(units) AS units_sold",
        )
    )
    category_totals = product_sales.groupBy(col("category").alias("of_category")).agg(
        *alias_columns(category_cents="sum(cents)")
    )
    return (
        top_n_per_group(
            product_sales,
            [desc("cents"), "product_id"],
            top,
            "category_rank",
            ["category"],
        )
        .join(category_totals, expr("category <=> of_category"))
        .select(
            "product_id",
            "category",
            "category_rank",
            "name",
            cents_to_amount("cents").alias("revenue"),
            "units_sold",
            safe_ratio("cents", "category_cents").alias("category_share"),
        )
    )


def profit_by_category(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Compute revenue, cost of goods, profit and margin per category and subcategory.

    Order lines with a null total, quantity or product cost are counted as uncosted and excluded from all amounts.
    """
    shop = open_shop(spark, source)
    complete_filter = "FILTER (WHERE line_cents IS NOT NULL AND quantity IS NOT NULL)"
    costed_filter = "FILTER (WHERE cost_cents IS NOT NULL)"
    return (
        shop.lines_of(shop.completed_orders())
        .groupBy("product_id")
        .agg(
            *alias_columns(
                lines="count(*)",
                complete_lines=f"count(*) {complete_filter}",
                cents=f"sum(line_cents) {complete_filter}",
                units=f"sum(quantity) {complete_filter}",
            )
        )
        .join(shop.products("category", "subcategory", "cost_cents"), "product_id")
        .groupBy("category", "subcategory")
        .agg(
            *alias_columns(
                all_lines="sum(lines)",
                costed_lines=f"zeroifnull(sum(complete_lines) {costed_filter})",
                earned=f"zeroifnull(sum(cents) {costed_filter})",
                spent=f"zeroifnull(sum({measures.COGS_CENTS}))",
            )
        )
        .select(
            "category",
            "subcategory",
            "costed_lines",
            *alias_columns(
                uncosted_lines="all_lines - costed_lines",
                revenue=cents_to_amount("earned"),
                cost_of_goods=cents_to_amount("spent"),
                profit=cents_to_amount("earned - spent"),
                margin=safe_ratio("earned - spent", "earned"),
            ),
        )
    )


def inventory_turnover(
    spark: SparkSession, source: ShopSource, recent_days: int = 90
) -> DataFrame:
    """Compute each product's inventory turnover and days of cover at the recent sales rate.

    The lookback window ends on the shop's latest purchase date. Negative stock is treated as zero for days of cover.
    """
    shop = open_shop(spark, source)
    is_recent = (
        datediff(measures.latest_purchase_date(shop), "order_date") < recent_days
    )
    orders = shop.completed_orders("order_date").select(
        "order_id", is_recent.alias("recent")
    )
    sales = (
        shop.lines_of(orders)
        .groupBy("product_id")
        .agg(
            *alias_columns(
                units_sold="sum(quantity)",
                recent_units="sum(quantity) FILTER (WHERE recent)",
            )
        )
    )
    return (
        shop.products("stock_quantity")
        .join(sales, "product_id", "left")
        .fillna({"units_sold": 0, "recent_units": 0})
        .select(
            "*",
            *alias_columns(
                turnover=safe_ratio("units_sold", "stock_quantity"),
                days_of_cover=safe_ratio(
                    f"IF(stock_quantity < 0, 0L, stock_quantity) * {recent_days:d}",
                    "recent_units",
                ),
            ),
        )
    )


def discount_effectiveness(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Compute discount cost and quantity per line versus undiscounted sales, by category and discount level.

    Order lines with a null quantity, price, discount or total are excluded.
    """
    shop = open_shop(spark, source)
    aggregations = alias_columns(
        lines="count(*)",
        units="sum(quantity)",
        paid="sum(line_cents)",
        listed=f"sum({measures.LIST_VALUE_CENTS})",
    )
    baseline_quantity = expr("max(IF(discount_pct = 0, avg_quantity, NULL))").over(
        Window.partitionBy("category")
    )
    return (
        shop.lines_of(shop.completed_orders())
        .dropna(subset=["quantity", "unit_cents", "discount_pct", "line_cents"])
        .groupBy("product_id", "discount_pct")
        .agg(*aggregations)
        .join(shop.products("category"), "product_id")
        .groupBy("category", "discount_pct")
        .agg(
            *alias_columns(
                line_count="sum(lines)",
                avg_quantity="sum(units) / sum(lines)",
                revenue=cents_to_amount("sum(paid)"),
                discount_given=cents_to_amount("sum(listed) - sum(paid)"),
            )
        )
        .select(
            "category",
            expr("double(discount_pct) / 100 AS discount"),
            "line_count",
            "avg_quantity",
            "revenue",
            "discount_given",
            safe_ratio("avg_quantity", baseline_quantity).alias("quantity_ratio"),
        )
    )


def low_rated_products(
    spark: SparkSession, source: ShopSource, below: float = 3.0
) -> DataFrame:
    """Return products with a low average rating, along with their revenue, returns and stock value.

    These are candidates for a quality review. A single rating is sufficient, and unsold products are included.
    """
    shop = open_shop(spark, source)
    low_rated = measures.product_ratings(shop).filter(
        f"rating_sum < {decimal_literal(below)} * rating_count"
    )
    return (
        low_rated.join(
            shop.products("category", "stock_quantity", "cost_cents"), "product_id"
        )
        .join(measures.product_sales_and_returns(shop), "product_id", "left")
        .select(
            "product_id",
            "category",
            "rating_count",
            "avg_rating",
            *alias_columns(
                revenue=cents_to_amount("zeroifnull(revenue_cents)"),
                returned_units="zeroifnull(returned_units)",
                stock_value=cents_to_amount(measures.STOCK_VALUE_CENTS),
            ),
        )
    )
