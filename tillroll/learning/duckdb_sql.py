"""DuckDB SQL for the deterministic parts of the model outputs: the scored population and its actual outcomes."""

from tillroll.sources.duckdb_sql import SHOP_SQL

DATED_PURCHASES_SQL = f"""{SHOP_SQL},
dated AS (
    SELECT *, max(order_date) OVER () - order_date AS age, age < 180 AS held_out
    FROM purchases JOIN customers USING (customer_id) WHERE order_date IS NOT NULL
)"""

BUYER_MEASURES_SQL = f"""{DATED_PURCHASES_SQL}
SELECT customer_id, min(age) AS recency_days, count(*) AS order_count, coalesce(sum(total_amount), 0)::DOUBLE AS revenue
FROM dated GROUP BY customer_id"""

CHURNED_CUSTOMERS_SQL = f"""{DATED_PURCHASES_SQL}
SELECT customer_id, NOT bool_or(held_out) AS churned FROM dated GROUP BY customer_id HAVING NOT bool_and(held_out)"""

SPEND_AROUND_CUTOFF_SQL = f"""{DATED_PURCHASES_SQL}
SELECT customer_id, coalesce(sum(total_amount) FILTER (NOT held_out), 0)::DOUBLE AS past_spend,
    coalesce(sum(total_amount) FILTER (held_out), 0)::DOUBLE AS actual_spend
FROM dated GROUP BY customer_id HAVING NOT bool_and(held_out)"""

HELD_OUT_DEMAND_SQL = f"""{SHOP_SQL},
demand AS (
    SELECT product_id, quantity, max(order_date) OVER () AS newest, date_diff('month', order_date, newest) AS age
    FROM purchased_lines JOIN products USING (product_id) WHERE quantity > 0 AND order_date IS NOT NULL
)
SELECT product_id, strftime(newest - to_months(back), '%Y-%m') AS year_month,
    sum(if(age = back, quantity, 0))::BIGINT AS actual_units, sum(if(age = 3, quantity, 0))::BIGINT AS last_known_units
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM demand) GROUP BY product_id, year_month HAVING max(age) >= 3"""

HELD_OUT_REVIEWS_SQL = f"""{SHOP_SQL}
SELECT review_id, rating >= 4 AS is_positive FROM reviews WHERE rating BETWEEN 1 AND 5 AND review_text IS NOT NULL
QUALIFY max(review_date) OVER () - review_date < 365"""

PRODUCTS_BOUGHT_AROUND_CUTOFF_SQL = f"""{SHOP_SQL}
SELECT DISTINCT customer_id, product_id, max(order_date) OVER () - order_date < 180 AS held_out
FROM purchased_lines JOIN products USING (product_id) JOIN customers USING (customer_id) WHERE order_date IS NOT NULL"""
