"""Shared DuckDB SQL: division helpers and CTEs for the deduplicated shop tables with decimal amounts."""

SHOP_SQL = """WITH RECURSIVE
products AS (
    SELECT * REPLACE (price::DECIMAL(20, 2) AS price, cost::DECIMAL(20, 2) AS cost) FROM shop_products
),
customers AS (SELECT *, strftime(registration_date, '%Y-%m') AS cohort FROM shop_customers),
orders AS (
    SELECT DISTINCT * REPLACE (total_amount::DECIMAL(20, 2) AS total_amount), strftime(order_date, '%Y-%m') AS month
    FROM shop_orders
),
lines AS (
    SELECT DISTINCT * REPLACE (
        unit_price::DECIMAL(20, 2) AS unit_price, discount::DECIMAL(8, 2) AS discount,
        line_total::DECIMAL(20, 2) AS line_total
    )
    FROM shop_order_items
),
reviews AS (SELECT DISTINCT * FROM shop_reviews),
purchases AS (SELECT * FROM orders WHERE status = 'Completed'),
purchased_lines AS (SELECT * FROM lines JOIN purchases USING (order_id))"""


def safe_divide(numerator: str, denominator: str) -> str:
    """Build SQL for the quotient as a double, or null if the denominator is not positive."""
    return f"CASE WHEN {denominator} > 0 THEN ({numerator})::DOUBLE / ({denominator})::DOUBLE END"


def rounded_divide(numerator: str, denominator: str) -> str:
    """Build SQL for the exact quotient rounded half away from zero to two decimals; null for a zero denominator."""
    scaled_num, scaled_denom = (
        f"(({value}) * 1000000)::HUGEINT" for value in (numerator, denominator)
    )
    thousandths = f"abs({scaled_num}) * 1000 // nullif(abs({scaled_denom}), 0)"
    return f"(sign({scaled_num}) * sign({scaled_denom}) * (({thousandths} + 5) // 10))::DOUBLE / 100"
