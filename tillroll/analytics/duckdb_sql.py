"""Independent DuckDB SQL implementations of the analytics queries, over views named after the exports.

The tests compare each query with its reference SQL here. Monetary amounts are summed as decimals, not cents.
"""

from tillroll.sources.duckdb_sql import SHOP_SQL, rounded_divide, safe_divide

PRODUCT_METRICS_SQL = f"""{SHOP_SQL},
ratings AS (
    SELECT product_id, count(*) AS reviews, count(rating) AS rated, sum(rating) AS stars, avg(rating) AS mean
    FROM reviews GROUP BY ALL
),
sold AS (
    SELECT product_id, name, category, price, sum(line_total) AS revenue, sum(quantity) AS units,
        sum(unit_price * quantity) AS list_value
    FROM purchased_lines JOIN products USING (product_id) GROUP BY ALL
),
figures AS (
    SELECT *, CASE WHEN mean >= 4 THEN '4-5' WHEN mean >= 3 THEN '3-4' WHEN mean >= 2 THEN '2-3'
        WHEN mean < 2 THEN '1-2' END AS band
    FROM sold LEFT JOIN ratings USING (product_id)
)"""

TOP_BUYERS_SQL = f"""{SHOP_SQL},
top_buyers AS (
    SELECT customer_id, first_name, last_name, email, sum(total_amount) AS revenue, count(*) AS order_count,
        count(total_amount) AS priced, min(order_date) AS first_day, max(order_date) AS last_day,
        coalesce(max(order_date) - min(order_date), 0) AS tenure,
        row_number() OVER (ORDER BY sum(total_amount) DESC NULLS LAST, customer_id) AS place
    FROM purchases JOIN customers USING (customer_id)
    GROUP BY customer_id, first_name, last_name, email QUALIFY place <= 20
)"""

HIGH_VALUE_CUSTOMERS_SQL = f"""{TOP_BUYERS_SQL}
SELECT customer_id, first_name || ' ' || last_name AS customer_name, revenue::DOUBLE AS total_revenue, order_count,
    {rounded_divide("revenue", "priced")} AS avg_order_value, first_day AS first_purchase_date,
    last_day AS last_purchase_date, tenure AS customer_tenure_days,
    coalesce((
        SELECT category FROM purchased_lines l JOIN products USING (product_id) WHERE l.customer_id = t.customer_id
        GROUP BY category ORDER BY sum(line_total) DESC NULLS LAST, category NULLS FIRST LIMIT 1
    ), 'N/A') AS favorite_category
FROM top_buyers t"""

PRODUCT_PERFORMANCE_BY_CATEGORY_SQL = f"""{PRODUCT_METRICS_SQL}
SELECT category, count(*) AS product_count, sum(revenue)::DOUBLE AS total_revenue,
    sum(units)::BIGINT AS total_units_sold,
    if(sum(units) > 0, {rounded_divide("sum(list_value)", "sum(units)")}, 0) AS avg_unit_price,
    {rounded_divide("sum(stars)", "sum(rated)")} AS avg_rating, coalesce(sum(reviews), 0)::BIGINT AS review_count,
    {rounded_divide("sum(revenue)", "count(*)")} AS revenue_per_product
FROM figures GROUP BY category"""

MONTHLY_REVENUE_TRENDS_SQL = f"""{SHOP_SQL},
months AS (
    SELECT month, sum(total_amount) AS revenue, count(*) AS order_count,
        count(DISTINCT customer_id) AS unique_customers, lag(sum(total_amount)) OVER (ORDER BY month) AS previous
    FROM purchases WHERE date_diff('month', order_date, (SELECT max(order_date) FROM purchases)) < 12 GROUP BY month
)
SELECT month AS year_month, revenue::DOUBLE AS total_revenue, order_count, unique_customers,
    {rounded_divide("revenue", "order_count")} AS avg_order_value,
    {rounded_divide("100 * (revenue - previous)", "previous")} AS month_over_month_growth
FROM months"""

CUSTOMER_COHORTS_SQL = f"""{SHOP_SQL},
cohorts AS (
    SELECT cohort, count(DISTINCT customer_id) AS members, count(order_id) AS orders,
        count(DISTINCT customer_id) FILTER (order_id IS NOT NULL) AS buyers, coalesce(sum(total_amount), 0) AS revenue
    FROM customers LEFT JOIN purchases USING (customer_id) GROUP BY ALL
)
SELECT cohort AS cohort_month, members AS customer_count, buyers AS total_customers_who_purchased,
    {rounded_divide("100 * buyers", "members")} AS purchase_rate, {rounded_divide("revenue", "members")} AS avg_revenue_per_customer,
    {rounded_divide("orders", "members")} AS avg_orders_per_customer
FROM cohorts"""

RATING_IMPACT_ON_SALES_SQL = f"""{PRODUCT_METRICS_SQL}
SELECT band AS rating_bucket, count(*) AS product_count, {rounded_divide("sum(units)", "count(*)")} AS avg_units_sold,
    {rounded_divide("sum(revenue)", "count(*)")} AS avg_revenue_per_product, sum(revenue)::DOUBLE AS total_revenue
FROM figures WHERE rated > 0 GROUP BY band"""


def _build_product_sales_sql(lines_table: str) -> str:
    return f"""{SHOP_SQL}
SELECT product_id, name, category, subcategory, count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS total_quantity_sold, sum(line_total)::DOUBLE AS total_revenue,
    avg(unit_price) AS avg_unit_price, avg(discount) AS avg_discount
FROM products LEFT JOIN {lines_table} USING (product_id) GROUP BY ALL"""


PRODUCT_SALES_SUMMARY_SQL = _build_product_sales_sql("lines")

PRODUCT_SALES_SUMMARY_COMPLETED_SQL = _build_product_sales_sql("purchased_lines")

TOP_SELLING_PRODUCTS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_id) AS revenue_rank, *
FROM ({PRODUCT_SALES_SUMMARY_SQL}) QUALIFY revenue_rank <= 10"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""{SHOP_SQL}
SELECT customer_id, first_name || ' ' || last_name AS customer_name, email, registration_date,
    count(order_id) AS total_orders,
    coalesce(sum(total_amount) FILTER (status = 'Completed'), 0)::DOUBLE AS total_spent,
    avg(total_amount) FILTER (status = 'Completed') AS avg_order_value,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM customers LEFT JOIN orders USING (customer_id) GROUP BY ALL"""

CUSTOMER_LIFETIME_VALUE_TOP_SQL = f"""
SELECT row_number() OVER (ORDER BY total_spent DESC, customer_id) AS value_rank, *
FROM ({CUSTOMER_ORDER_SUMMARY_SQL}) QUALIFY value_rank <= 10"""


def _build_monthly_sales_sql(avg_filter: str) -> str:
    return f"""{SHOP_SQL}
SELECT month, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
    sum(line_total)::DOUBLE AS total_revenue, avg(total_amount) FILTER ({avg_filter}) AS avg_order_value
FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS line_no FROM purchased_lines) GROUP BY month"""


MONTHLY_SALES_SUMMARY_SQL = _build_monthly_sales_sql("line_no >= 1")

MONTHLY_SALES_SUMMARY_PER_ORDER_SQL = _build_monthly_sales_sql("line_no = 1")

PRODUCT_REVIEW_SUMMARY_SQL = f"""{SHOP_SQL}
SELECT product_id, name, count(review_id) AS review_count, avg(rating) AS avg_rating
FROM products LEFT JOIN reviews USING (product_id) GROUP BY ALL"""

EXECUTIVE_SUMMARY_SQL = f"""{SHOP_SQL},
best AS (
    SELECT coalesce(sum(total_amount), 0) AS spend FROM purchases JOIN customers USING (customer_id)
    GROUP BY customer_id ORDER BY spend DESC LIMIT 20
),
calendar AS (
    SELECT back, strftime((SELECT max(order_date) FROM purchases) - to_months(back::INT), '%Y-%m') AS month
    FROM range(12) steps(back)
),
last_year AS (
    SELECT back, month, coalesce(sum(total_amount), 0) AS revenue
    FROM calendar LEFT JOIN purchases USING (month) WHERE month IS NOT NULL GROUP BY ALL
),
figures AS (
    SELECT (SELECT coalesce(sum(total_amount), 0) FROM purchases) AS everything,
        (SELECT coalesce(sum(spend), 0) FROM best) AS top20, sum(revenue) AS in_window,
        avg(revenue) FILTER (back < 3) AS quarter, arg_min(revenue, back) AS newest, arg_max(revenue, back) AS oldest,
        max(revenue) AS peak, min(revenue) AS trough, first(month ORDER BY revenue DESC, month) AS peak_month,
        first(month ORDER BY revenue, month) AS trough_month
    FROM last_year
)
SELECT everything::DOUBLE AS total_revenue, top20::DOUBLE AS top20_revenue,
    {safe_divide("100 * top20", "everything")} AS top20_share, in_window::DOUBLE AS window_revenue,
    quarter AS last_quarter_avg, {safe_divide("newest", "oldest")} AS last_over_first,
    {safe_divide("peak", "trough")} AS peak_over_trough, peak_month, trough_month
FROM figures"""

CATEGORY_REVENUE_SHARE_SQL = f"""{PRODUCT_METRICS_SQL}
SELECT category, earned::DOUBLE AS revenue, row_number() OVER ranking AS revenue_rank,
    {safe_divide("100 * earned", "sum(earned) OVER ()")} AS revenue_share,
    {safe_divide("100 * sum(earned) OVER ranking", "sum(earned) OVER ()")} AS cumulative_share
FROM (SELECT category, coalesce(sum(revenue), 0) AS earned FROM sold GROUP BY ALL)
WINDOW ranking AS (ORDER BY earned DESC, category NULLS FIRST)"""

RATING_BUCKET_SHARE_SQL = f"""{PRODUCT_METRICS_SQL},
bands AS (SELECT band, count(*) AS product_count, coalesce(sum(revenue), 0) AS earned FROM figures GROUP BY ALL),
compared AS (
    SELECT *, (SELECT sum(earned) FROM bands) AS everything,
        (SELECT sum(r.earned) FROM bands r WHERE r.band IS NOT NULL AND b.band IS NOT NULL) AS rated,
        (SELECT arg_max(l.earned::DOUBLE / l.product_count, l.band) FROM bands l WHERE l.band < b.band) AS below
    FROM bands b
)
SELECT coalesce(band, 'unrated') AS rating_bucket, product_count, earned::DOUBLE AS revenue,
    {safe_divide("100 * earned", "everything")} AS share_of_all, {safe_divide("100 * earned", "rated")} AS share_of_rated,
    {safe_divide("earned::DOUBLE / product_count", "below")} AS ratio_to_lower
FROM compared"""

MONTH_SEASONALITY_WEIGHT_SQL = f"""{SHOP_SQL}
SELECT *, revenue / month_weight AS adjusted_revenue, order_count / month_weight AS adjusted_orders
FROM (
    SELECT month AS year_month, count(*) AS order_count, coalesce(sum(total_amount), 0)::DOUBLE AS revenue,
        [0.85, 0.80, 0.90, 0.95, 1.00, 1.05, 1.10, 1.05, 1.10, 1.20, 1.60, 1.65][month(order_date)]::DOUBLE
            AS month_weight
    FROM purchases WHERE order_date IS NOT NULL GROUP BY ALL
)"""

SEASONAL_INDEX_SQL = f"""{SHOP_SQL},
periods AS (
    SELECT month, month(order_date)::INT AS calendar_month, coalesce(sum(total_amount), 0) AS revenue
    FROM purchases WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT calendar_month, count(*) AS period_count, avg(revenue) AS avg_revenue,
    {safe_divide("avg(revenue)", "(SELECT avg(revenue) FROM periods)")} AS seasonal_index
FROM periods GROUP BY calendar_month"""

REVENUE_BY_STATE_SQL = f"""{SHOP_SQL}
SELECT home AS state, count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT customer_id) FILTER (order_id IS NOT NULL) AS buyer_count, count(order_id) AS order_count,
    coalesce(sum(total_amount), 0)::DOUBLE AS revenue,
    count(*) FILTER (nullif(upper(trim(shipping_state, ' ')), '') <> home) AS out_of_state_orders
FROM (SELECT customer_id, nullif(upper(trim(state, ' ')), '') AS home FROM customers)
LEFT JOIN purchases USING (customer_id) GROUP BY home"""

NEW_TOP_CUSTOMERS_SQL = f"""{TOP_BUYERS_SQL}
SELECT customer_id, email, place AS revenue_rank, revenue::DOUBLE AS total_revenue, order_count,
    first_day AS first_purchase_date, tenure AS customer_tenure_days
FROM top_buyers WHERE tenure <= 125"""

COHORT_OUTLIERS_SQL = f"""
SELECT cohort_month, customer_count, customer_count - buyers AS non_buyers,
    100 * buyers / customer_count AS purchase_rate,
    100 * sum(buyers) OVER () / sum(customer_count) OVER () AS overall_rate,
    CASE WHEN 10 * buyers > 8 * customer_count THEN 'high' WHEN 10 * buyers < 7 * customer_count THEN 'low' END AS flag
FROM (SELECT cohort_month, customer_count, total_customers_who_purchased AS buyers FROM ({CUSTOMER_COHORTS_SQL}))
WHERE cohort_month IS NOT NULL QUALIFY flag IS NOT NULL"""

CUSTOMER_ACQUISITION_SQL = f"""{SHOP_SQL},
days AS (
    SELECT unnest(generate_series(min(registration_date), max(registration_date), INTERVAL 1 DAY)) AS day
    FROM customers
),
months AS (
    SELECT cohort, count(DISTINCT customer_id) AS joined,
        count(DISTINCT customer_id) FILTER (order_date - registration_date BETWEEN 0 AND 30) AS activated_30d
    FROM (SELECT DISTINCT strftime(day, '%Y-%m') AS cohort FROM days)
    LEFT JOIN customers USING (cohort) LEFT JOIN purchases USING (customer_id) GROUP BY cohort
)
SELECT cohort AS year_month, joined AS new_customers, (sum(joined) OVER by_month)::BIGINT AS total_customers,
    {safe_divide("100 * (joined - lag(joined) OVER by_month)", "lag(joined) OVER by_month")} AS growth_pct, activated_30d
FROM months WINDOW by_month AS (ORDER BY cohort)"""

COHORT_RETENTION_SQL = f"""{SHOP_SQL},
activity AS (
    SELECT cohort, date_diff('month', registration_date, order_date)::INT AS month_offset, cohort_size,
        count(DISTINCT customer_id) AS active_customers, coalesce(sum(total_amount), 0) AS earned
    FROM (SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size FROM customers)
    JOIN purchases USING (customer_id) WHERE month >= cohort GROUP BY ALL
)
SELECT cohort AS cohort_month, month_offset, cohort_size, active_customers,
    active_customers / cohort_size AS retention_rate, earned::DOUBLE AS revenue,
    (sum(earned) OVER (PARTITION BY cohort ORDER BY month_offset))::DOUBLE / cohort_size AS cumulative_value
FROM activity"""

CUSTOMER_SEGMENTS_SQL = f"""{SHOP_SQL},
buyers AS (
    SELECT customer_id, max(max(order_date)) OVER () - max(order_date) AS recency_days, count(*) AS order_count,
        coalesce(sum(total_amount), 0)::DOUBLE AS revenue
    FROM purchases JOIN customers USING (customer_id) WHERE order_date IS NOT NULL GROUP BY customer_id
),
scored AS (
    SELECT *, (1 + 4 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
        (1 + 4 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
        (1 + 4 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
    FROM buyers
)
SELECT *, concat(r_score, f_score, m_score) AS segment FROM scored"""

CUSTOMER_PROFILES_SQL = f"""{SHOP_SQL},
bought AS (
    SELECT customer_id, count(*) AS orders, sum(total_amount) AS spend, max(order_date) AS last_purchase_date,
        max(gap) AS longest_gap_days
    FROM (
        SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM purchases
    )
    GROUP BY customer_id
)
SELECT customer_id, coalesce(orders, 0) AS order_count, coalesce(spend, 0)::DOUBLE AS lifetime_spend,
    coalesce(spend, 0) >= 50000 AS loyalty_member, last_purchase_date, longest_gap_days,
    coalesce((
        SELECT category FROM purchased_lines l JOIN products USING (product_id)
        WHERE l.customer_id = c.customer_id AND category IS NOT NULL
        GROUP BY category ORDER BY coalesce(sum(line_total), 0) DESC, category LIMIT 1
    ), 'N/A') AS favorite_category,
    (SELECT count(*) FROM orders o WHERE o.customer_id = c.customer_id AND status = 'Returned') AS returned_orders,
    (SELECT count(*) FROM reviews r WHERE r.customer_id = c.customer_id) AS review_count,
    (SELECT avg(rating) FROM reviews r WHERE r.customer_id = c.customer_id) AS avg_rating_given
FROM customers c LEFT JOIN bought USING (customer_id)"""

BEST_SELLERS_BY_CATEGORY_SQL = f"""{PRODUCT_METRICS_SQL}
SELECT product_id, category,
    row_number() OVER (PARTITION BY category ORDER BY earned DESC, product_id) AS category_rank, name,
    earned::DOUBLE AS revenue, coalesce(units, 0)::BIGINT AS units_sold,
    {safe_divide("earned", "sum(earned) OVER (PARTITION BY category)")} AS category_share
FROM (SELECT *, coalesce(revenue, 0) AS earned FROM sold) QUALIFY category_rank <= 10"""

PROFIT_BY_CATEGORY_SQL = f"""{SHOP_SQL},
totals AS (
    SELECT category, subcategory, count(*) FILTER (costed) AS costed_lines,
        count(*) FILTER (NOT costed) AS uncosted_lines, coalesce(sum(line_total) FILTER (costed), 0) AS earned,
        coalesce(sum(quantity * cost) FILTER (costed), 0) AS spent
    FROM (
        SELECT *, line_total + quantity + cost IS NOT NULL AS costed
        FROM purchased_lines JOIN products USING (product_id)
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (earned, spent), earned::DOUBLE AS revenue, spent::DOUBLE AS cost_of_goods,
    (earned - spent)::DOUBLE AS profit, {safe_divide("earned - spent", "earned")} AS margin
FROM totals"""

INVENTORY_TURNOVER_SQL = f"""{SHOP_SQL},
moved AS (
    SELECT product_id, stock_quantity, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
        coalesce(sum(quantity) FILTER (order_date >= (SELECT max(order_date) - 89 FROM purchases)), 0)::BIGINT
            AS recent_units
    FROM products LEFT JOIN purchased_lines USING (product_id) GROUP BY product_id, stock_quantity
)
SELECT *, {safe_divide("units_sold", "stock_quantity")} AS turnover,
    {safe_divide("if(stock_quantity < 0, 0, stock_quantity::BIGINT * 90)", "recent_units")} AS days_of_cover
FROM moved"""

DISCOUNT_EFFECTIVENESS_SQL = f"""{SHOP_SQL},
levels AS (
    SELECT category, discount::DOUBLE AS discount, count(*) AS line_count, avg(quantity) AS avg_quantity,
        sum(line_total)::DOUBLE AS revenue, sum(quantity * unit_price - line_total)::DOUBLE AS discount_given
    FROM purchased_lines JOIN products USING (product_id)
    WHERE quantity + unit_price + discount + line_total IS NOT NULL GROUP BY ALL
)
SELECT l.*, {safe_divide("l.avg_quantity", "plain.avg_quantity")} AS quantity_ratio
FROM levels l LEFT JOIN levels plain ON plain.category IS NOT DISTINCT FROM l.category AND plain.discount = 0"""

LOW_RATED_PRODUCTS_SQL = f"""{PRODUCT_METRICS_SQL}
SELECT product_id, p.category, rated AS rating_count, mean AS avg_rating, coalesce(revenue, 0)::DOUBLE AS revenue,
    (
        SELECT coalesce(sum(quantity), 0)::BIGINT FROM lines l JOIN orders USING (order_id)
        WHERE l.product_id = p.product_id AND status = 'Returned'
    ) AS returned_units,
    (stock_quantity * cost)::DOUBLE AS stock_value
FROM products p JOIN ratings USING (product_id) LEFT JOIN sold USING (product_id) WHERE mean < 3"""

RATINGS_BY_CATEGORY_SQL = f"""{SHOP_SQL}
SELECT category, count(DISTINCT product_id) AS product_count,
    count(DISTINCT product_id) FILTER (review_id IS NOT NULL) AS reviewed_products, count(review_id) AS review_count,
    avg(rating) AS avg_rating, count(*) FILTER (rating >= 4) AS positive_reviews,
    count(*) FILTER (rating <= 2) AS negative_reviews
FROM products LEFT JOIN reviews USING (product_id) GROUP BY category"""

_CORRELATIONS = ", ".join(
    f"nullif(corr(mean, {measure}), 'NaN'::DOUBLE) AS corr_{name}"
    for name, measure in {
        "units": "coalesce(units, 0)",
        "revenue": "coalesce(revenue, 0)",
        "price": "price",
    }.items()
)

RATING_SALES_CORRELATION_SQL = f"""{PRODUCT_METRICS_SQL}
SELECT 'category' AS scope, category, count(*) AS product_count, {_CORRELATIONS}
FROM figures WHERE rated > 0 GROUP BY category
UNION ALL
SELECT 'all', NULL, count(*), {_CORRELATIONS} FROM figures WHERE rated > 0"""

REVIEW_SENTIMENT_SQL = rf"""{SHOP_SQL},
tokens AS (SELECT review_id, lower(unnest(regexp_extract_all(review_text, '\p{{L}}+'))) AS word FROM reviews),
scored AS (
    SELECT review_id, rating, count(word) AS word_count, count(score) AS matched_words,
        coalesce(sum(score), 0)::BIGINT AS total
    FROM reviews LEFT JOIN tokens USING (review_id) LEFT JOIN sentiment_words USING (word) GROUP BY ALL
)
SELECT review_id, word_count, matched_words, total AS score,
    ['negative', 'neutral', 'positive'][sign(total) + 2] AS sentiment,
    coalesce(total > 0 AND rating <= 2 OR total < 0 AND rating >= 4, false) AS contradicts_rating
FROM scored"""

REVIEW_COVERAGE_SQL = f"""{SHOP_SQL},
met AS (
    SELECT DISTINCT customer_id, product_id, category,
        EXISTS (FROM reviews r WHERE r.customer_id = l.customer_id AND r.product_id = l.product_id) AS reviewed
    FROM purchased_lines l JOIN products USING (product_id) WHERE customer_id IS NOT NULL
)
SELECT category, count(*) AS purchases, count(*) FILTER (reviewed) AS reviewed_purchases,
    avg(reviewed::INT) AS coverage,
    count(DISTINCT product_id) - count(DISTINCT product_id) FILTER (reviewed) AS unreviewed_products
FROM met GROUP BY category"""

CATEGORY_MIX_TREND_SQL = f"""{SHOP_SQL},
mix AS (
    SELECT month, category, coalesce(sum(line_total), 0) AS earned,
        sum(coalesce(sum(line_total), 0)) OVER (PARTITION BY month) AS whole,
        strftime(min(order_date) - INTERVAL 1 YEAR, '%Y-%m') AS a_year_ago
    FROM purchased_lines JOIN products USING (product_id) WHERE month IS NOT NULL GROUP BY month, category
)
SELECT m.month AS year_month, m.category, m.earned::DOUBLE AS revenue, {safe_divide("m.earned", "m.whole")} AS revenue_share,
    {safe_divide("100 * (m.earned - old.earned)", "old.earned")} AS year_over_year_pct,
    m.whole > 0 AND 4 * m.earned >= 3 * m.whole AS over_limit
FROM mix m LEFT JOIN mix old ON old.month = m.a_year_ago AND old.category IS NOT DISTINCT FROM m.category"""

TOP_RATED_REVENUE_TREND_SQL = f"""{SHOP_SQL},
sales AS (
    SELECT month, coalesce(line_total, 0) AS earned, (
        SELECT avg(rating) FROM reviews r WHERE r.product_id = l.product_id AND strftime(review_date, '%Y-%m') < month
    ) AS standing
    FROM purchased_lines l JOIN products USING (product_id) WHERE month IS NOT NULL
),
months AS (
    SELECT month, sum(earned) AS whole, coalesce(sum(earned) FILTER (standing >= 4), 0) AS top_rated,
        coalesce(sum(earned) FILTER (standing IS NULL), 0) AS unrated
    FROM sales GROUP BY month
)
SELECT month AS year_month, whole::DOUBLE AS revenue, top_rated::DOUBLE AS top_rated_revenue,
    unrated::DOUBLE AS unrated_revenue, {safe_divide("top_rated", "whole")} AS top_rated_share,
    whole > 0 AND top_rated >= 0.95 * whole AS goal_met
FROM months"""

NEW_VS_RETURNING_REVENUE_SQL = f"""{SHOP_SQL},
marked AS (
    SELECT month, customer_id, coalesce(total_amount, 0) AS earned,
        month > (SELECT min(month) FROM purchases e WHERE e.customer_id = p.customer_id) AS again
    FROM purchases p JOIN customers USING (customer_id) WHERE month IS NOT NULL
)
SELECT month AS year_month, count(DISTINCT customer_id) FILTER (NOT again) AS new_buyers,
    count(DISTINCT customer_id) FILTER (again) AS returning_buyers,
    coalesce(sum(earned) FILTER (NOT again), 0)::DOUBLE AS new_revenue,
    coalesce(sum(earned) FILTER (again), 0)::DOUBLE AS returning_revenue,
    {safe_divide("coalesce(sum(earned) FILTER (again), 0)", "sum(earned)")} AS returning_share
FROM marked GROUP BY month"""

PRODUCT_ABC_CLASSES_SQL = f"""{PRODUCT_METRICS_SQL},
ranked AS (
    SELECT product_id, p.category, coalesce(revenue, 0) AS earned, stock_quantity * cost AS tied_up,
        sum(greatest(earned, 0)) OVER () AS whole,
        sum(greatest(earned, 0)) OVER (ORDER BY earned DESC) - sum(greatest(earned, 0)) OVER (PARTITION BY earned)
            AS ahead
    FROM products p LEFT JOIN sold USING (product_id)
)
SELECT product_id, category, earned::DOUBLE AS revenue, {safe_divide("ahead", "whole")} AS share_ahead,
    CASE WHEN ahead < 0.80 * whole THEN 'A' WHEN ahead < 0.95 * whole THEN 'B' ELSE 'C' END AS abc_class,
    tied_up::DOUBLE AS stock_value
FROM ranked"""

SUPPLIER_SCORECARD_SQL = f"""{PRODUCT_METRICS_SQL},
sent_back AS (
    SELECT product_id, sum(quantity) AS back FROM lines JOIN orders USING (order_id)
    WHERE status = 'Returned' GROUP BY ALL
),
suppliers AS (
    SELECT supplier, count(*) AS product_count, coalesce(sum(revenue), 0) AS earned,
        sum(revenue - units * cost) AS profit, sum(revenue + 0 * units * cost) AS costed,
        coalesce(sum(back), 0) AS returned, coalesce(sum(units), 0) AS kept, sum(stars) AS stars, sum(rated) AS rated,
        sum((SELECT count(*) FROM reviews r WHERE r.product_id = p.product_id AND rating <= 2)) AS negative
    FROM products p LEFT JOIN sold USING (product_id) LEFT JOIN sent_back USING (product_id)
    LEFT JOIN ratings USING (product_id) GROUP BY supplier
)
SELECT supplier, product_count, earned::DOUBLE AS revenue, {safe_divide("profit", "costed")} AS margin,
    {safe_divide("returned", "returned + kept")} AS return_rate, {safe_divide("stars", "rated")} AS avg_rating,
    negative::BIGINT AS negative_reviews
FROM suppliers"""

FULFILMENT_ON_TIME_SQL = """
WITH histories AS (
    SELECT placed,
        min(changed_at - placed)
            FILTER (status = 'Completed' AND change_type <> 'delete' AND changed_at >= placed) AS took,
        last(if(change_type = 'delete', 'Cancelled', status) ORDER BY changed_at, change_id) AS final_status
    FROM (
        SELECT *, min(changed_at) FILTER (change_type = 'insert') OVER (PARTITION BY order_id) AS placed
        FROM order_changes
    )
    GROUP BY order_id, placed
)
SELECT date_trunc('week', placed)::DATE AS week_start, count(*) AS due_orders,
    count(*) FILTER (took <= INTERVAL 3 DAYS) AS on_time_orders, count(*) - count(took) AS still_open,
    on_time_orders / due_orders AS on_time_rate, 50 * on_time_orders >= 49 * due_orders AS goal_met
FROM histories
WHERE (SELECT max(changed_at) FROM order_changes) - placed >= INTERVAL 3 DAYS
    AND (took IS NOT NULL OR final_status IS DISTINCT FROM 'Cancelled')
GROUP BY week_start"""
