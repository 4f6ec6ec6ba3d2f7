-- Examples for the custom query report. Copy this file as a start for your own.

-- Query: best_sellers
SELECT name, category, total_orders, total_quantity_sold, total_revenue
FROM v_product_sales_summary
ORDER BY total_revenue DESC, product_id
LIMIT 10;

-- Query: best_customers
SELECT customer_name, total_orders, total_spent, last_order_date
FROM v_customer_order_summary
ORDER BY total_spent DESC, customer_id
LIMIT 10;

-- Query: sales_by_month
SELECT month, total_orders, unique_customers, total_revenue
FROM v_monthly_sales_summary
ORDER BY month;

-- Query: reviews_by_product_line
WITH ratings AS (
    SELECT product_id, count(*) AS written, count(rating) AS rated, sum(rating) AS stars
    FROM reviews
    GROUP BY product_id
)
SELECT category, subcategory, coalesce(sum(written), 0) AS reviews, try_divide(sum(stars), sum(rated)) AS mean_rating
FROM products LEFT JOIN ratings USING (product_id)
GROUP BY category, subcategory
ORDER BY reviews DESC, category, subcategory;

-- Query: last_twelve_months
-- Dates in Spark SQL, for statements that were written for SQLite:
--   strftime('%Y-%m', d)           date_format(d, 'yyyy-MM')
--   DATE(d, 'start of month')      trunc(d, 'MM')
--   DATE(d, '-11 months')          add_months(d, -11)
--   JULIANDAY(a) - JULIANDAY(b)    datediff(a, b)
SELECT date_format(order_date, 'yyyy-MM') AS year_month, count(*) AS order_count,
    datediff(max(order_date), min(order_date)) + 1 AS days_spanned
FROM orders
WHERE order_date >= (SELECT add_months(trunc(max(order_date), 'MM'), -11) FROM orders)
GROUP BY year_month
ORDER BY year_month;
