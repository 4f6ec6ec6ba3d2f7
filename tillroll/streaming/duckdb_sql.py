"""DuckDB batch queries that give tests the expected output of each stream once all input has been processed."""

from tillroll.sources.duckdb_sql import SHOP_SQL

STREAM_MONTHLY_REVENUE_SQL = f"""{SHOP_SQL}
SELECT month AS year_month, coalesce(sum(total_amount), 0)::DOUBLE AS total_revenue, count(*) AS order_count,
    count(DISTINCT customer_id) AS unique_customers, total_revenue / order_count AS avg_order_value
FROM purchases WHERE month IS NOT NULL GROUP BY month"""

STREAM_ORDER_RECONCILIATION_SQL = f"""{SHOP_SQL}
SELECT order_id,
    CASE WHEN count(o.order_id) = 0 THEN 'no_order' WHEN count(order_item_id) = 0 THEN 'no_lines'
        WHEN total_amount IS DISTINCT FROM coalesce(sum(line_total), 0) THEN 'mismatch' END AS problem,
    count(order_item_id) AS line_count, coalesce(sum(line_total), 0)::DOUBLE AS lines_total,
    total_amount::DOUBLE AS stored_total
FROM orders o FULL JOIN (SELECT * FROM lines WHERE order_id IS NOT NULL) USING (order_id)
GROUP BY order_id, total_amount HAVING problem IS NOT NULL"""

STREAM_LINE_VALIDATION_SQL = f"""{SHOP_SQL}
SELECT order_item_id, order_id, product_id, line_total::DOUBLE AS line_total,
    CASE WHEN order_id IS NULL OR product_id IS NULL OR quantity + unit_price + discount + l.line_total IS NULL
            THEN 'missing'
        WHEN quantity <= 0 OR unit_price <= 0 OR discount < 0 OR discount > 1 OR l.line_total < 0
            OR abs(l.line_total - quantity * unit_price * (1 - discount)) >= 0.01 THEN 'rule'
        WHEN order_id NOT IN (SELECT order_id FROM orders) THEN 'unknown_order'
        WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product' ELSE 'ok' END AS verdict
FROM lines l"""

STREAM_ORDER_STATE_SQL = """
SELECT order_id, if(change_type = 'delete', NULL, c.status) AS status,
    if(change_type = 'delete', NULL, c.total_amount) AS total_amount, change_type = 'delete' AS is_deleted,
    changed_at AS last_changed_at, count(*) OVER history AS change_count,
    min(changed_at) FILTER (change_type = 'insert') OVER history AS placed_at,
    min(changed_at) FILTER (change_type <> 'delete' AND c.status = 'Completed') OVER history AS completed_at,
    CASE WHEN completed_at >= placed_at THEN (epoch_us(completed_at) - epoch_us(placed_at)) // 1000000 END
        AS seconds_to_complete
FROM (SELECT DISTINCT * FROM order_changes) c
WINDOW history AS (PARTITION BY order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1"""

STREAM_HOURLY_ORDERS_SQL = """
SELECT date_trunc('hour', changed_at) AS window_start, count(*) FILTER (NOT late AND change_type = 'insert') AS placed,
    coalesce(sum(total_amount::DECIMAL(20, 2)) FILTER (NOT late AND change_type = 'insert'), 0)::DOUBLE
        AS placed_amount,
    count(*) FILTER (NOT late AND change_type = 'update' AND status = 'Completed') AS completed,
    count(*) FILTER (NOT late AND change_type = 'delete') AS deleted, count(*) FILTER (late) AS late_changes
FROM (SELECT DISTINCT *, published_at - changed_at > INTERVAL 24 HOURS AS late FROM order_changes)
GROUP BY window_start"""

STREAM_PRODUCT_RATINGS_SQL = f"""{SHOP_SQL}
SELECT product_id, category, count(*) AS rating_count, avg(rating) AS avg_rating,
    ['1-2', '2-3', '3-4', '4-5'][least(greatest(floor(avg(rating)), 1), 4)::INT] AS rating_bucket,
    first(rating ORDER BY review_date DESC NULLS LAST, review_id DESC) AS latest_rating,
    max(review_date) AS latest_review_date
FROM reviews JOIN products USING (product_id) WHERE rating IS NOT NULL GROUP BY product_id, category"""
