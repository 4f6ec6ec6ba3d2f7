"""Independent DuckDB SQL implementations of the data quality checks, used as the reference in tests."""

from tillroll.schema import FOREIGN_KEYS, SHOP_TABLES
from tillroll.sources.duckdb_sql import SHOP_SQL, safe_divide

_UNION = "\nUNION ALL\n"
_BAD_MARGIN = "price <> 0 AND sign(price) * (price - cost) NOT BETWEEN 0.2 * abs(price) AND 0.5 * abs(price)"
_LINE_DIFFERENCE = "line_total - quantity * unit_price * (1 - discount)"

DQ_NULL_REQUIRED_SQL = _UNION.join(
    f"SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER ({column} IS NULL) AS null_count, null_count = 0 AS passed FROM shop_{table.name}"
    for table in SHOP_TABLES
    for column in table.columns
    if column != "phone"
)

DQ_DUPLICATE_KEYS_SQL = _UNION.join(
    f"SELECT '{table.name}' AS table_name, {table.id} AS row_id, count(*) AS copies, "
    f"row_number() OVER (ORDER BY {table.id}) <= 5 AS in_sample "
    f"FROM shop_{table.name} GROUP BY {table.id} HAVING count(*) > 1"
    for table in SHOP_TABLES
)

_CONSTRAINT_VIOLATIONS = {
    "price_positive": "products WHERE price <= 0",
    "cost_non_negative": "products WHERE cost < 0",
    "cost_below_price": "products WHERE cost >= price",
    "stock_non_negative": "products WHERE stock_quantity < 0",
    "margin_range": f"products WHERE {_BAD_MARGIN}",
    "email_format": "customers WHERE email NOT LIKE '%@%.%'",
    "status_allowed": "orders WHERE status NOT IN ('Completed', 'Processing', 'Cancelled', 'Returned')",
    "payment_allowed": "orders WHERE payment_method NOT IN ('Credit Card', 'PayPal', 'Debit')",
    "total_non_negative": "orders WHERE total_amount < 0",
    "order_date_min": "orders WHERE year(order_date) < 2023",
    "quantity_positive": "lines WHERE quantity <= 0",
    "unit_price_positive": "lines WHERE unit_price <= 0",
    "discount_range": "lines WHERE discount < 0 OR discount > 1",
    "line_total_non_negative": "lines WHERE line_total < 0",
    "line_total_formula": f"lines WHERE abs({_LINE_DIFFERENCE}) >= 0.01",
    "rating_range": "reviews WHERE rating < 1 OR rating > 5",
    "review_date_min": "reviews WHERE year(review_date) < 2023",
}

DQ_CHECK_CONSTRAINTS_SQL = SHOP_SQL + _UNION.join(
    f" SELECT '{rule}' AS rule_name, count(*) AS invalid_count, count(*) = 0 AS passed FROM {violation_clause}"
    for rule, violation_clause in _CONSTRAINT_VIOLATIONS.items()
)

DQ_UNIQUE_EMAIL_SQL = """
SELECT email, count(*) AS customer_count, min(customer_id) AS first_customer_id,
    max(customer_id) AS last_customer_id, min(registration_date) AS first_registration
FROM shop_customers GROUP BY email HAVING count(email) > 1"""

DQ_ORPHAN_ROWS_SQL = _UNION.join(
    f"SELECT DISTINCT '{key.name}' AS check_name, {key.child.id} AS row_id, {key.parent.id} AS missing_id "
    f"FROM shop_{key.child.name} ANTI JOIN shop_{key.parent.name} USING ({key.parent.id})"
    for key in FOREIGN_KEYS
)

DQ_UNUSED_RECORDS_SQL = f"""{SHOP_SQL}
SELECT 'unsold_product' AS finding, product_id AS row_id, created_date AS record_date
FROM products ANTI JOIN lines USING (product_id)
UNION ALL SELECT 'empty_order', order_id, order_date FROM orders ANTI JOIN lines USING (order_id)
UNION ALL SELECT 'inactive_customer', customer_id, registration_date
FROM customers ANTI JOIN orders USING (customer_id)"""

DQ_BUSINESS_RULE_VIOLATIONS_SQL = f"""{SHOP_SQL}
SELECT 'order_date_after_registration' AS rule_name, order_id AS row_id,
    (registration_date - order_date)::DOUBLE AS observed
FROM orders JOIN customers USING (customer_id) WHERE observed > 0
UNION ALL SELECT 'profit_margins', product_id, (price - cost)::DOUBLE / price::DOUBLE FROM products WHERE {_BAD_MARGIN}
UNION ALL SELECT 'line_total_calculation', order_item_id, ({_LINE_DIFFERENCE})::DOUBLE
FROM lines WHERE abs({_LINE_DIFFERENCE}) > 0.01"""

DQ_REVIEW_DATE_AFTER_ORDER_SQL = f"""{SHOP_SQL}
SELECT review_id, product_id, customer_id, review_date, count(*) AS later_lines, min(order_date) AS next_order_date
FROM lines JOIN orders USING (order_id) JOIN reviews USING (product_id, customer_id)
WHERE order_date > review_date GROUP BY ALL"""

DQ_REVIEW_PURCHASE_CHECK_SQL = f"""{SHOP_SQL}
SELECT review_id, min(order_date) AS first_purchase_date, review_date - min(order_date) AS days_after_purchase,
    CASE WHEN count(order_id) = 0 THEN 'never_bought' WHEN days_after_purchase >= 0 THEN 'verified'
        WHEN days_after_purchase < 0 THEN 'before_first_purchase' ELSE 'undated' END AS verdict
FROM reviews LEFT JOIN (SELECT * FROM lines JOIN orders USING (order_id)) USING (product_id, customer_id)
GROUP BY review_id, review_date"""

DATA_QUALITY_REPORT_SQL = f"""
WITH offenders(check_name, found) AS (
    SELECT check_name, 1 FROM ({DQ_ORPHAN_ROWS_SQL})
    UNION ALL SELECT rule_name, 1 FROM ({DQ_BUSINESS_RULE_VIOLATIONS_SQL})
    UNION ALL SELECT 'review_date_after_order', later_lines FROM ({DQ_REVIEW_DATE_AFTER_ORDER_SQL})
    UNION ALL SELECT finding || 's', 1 FROM ({DQ_UNUSED_RECORDS_SQL})
),
checks(section, alarm, check_name) AS (
    SELECT 'referential_integrity', 'FAIL', unnest({[key.name for key in FOREIGN_KEYS]})
    UNION ALL SELECT 'business_rules', 'FAIL', unnest(
        ['order_date_after_registration', 'profit_margins', 'line_total_calculation', 'review_date_after_order'])
    UNION ALL SELECT 'anomalies', 'WARNING', unnest(['unsold_products', 'empty_orders', 'inactive_customers'])
),
records(name, range_name, id, day) AS (
    SELECT 'products', 'products_created', product_id, created_date FROM shop_products
    UNION SELECT 'customers', 'customer_registration', customer_id, registration_date FROM shop_customers
    UNION SELECT 'orders', 'orders', order_id, order_date FROM shop_orders
    UNION SELECT 'order_items', NULL, order_item_id, NULL FROM shop_order_items
    UNION SELECT 'reviews', 'reviews', review_id, review_date FROM shop_reviews
)
SELECT section, check_name, coalesce(sum(found), 0)::BIGINT AS found, NULL::DATE AS min_date, NULL::DATE AS max_date,
    if(count(offenders.found) = 0, 'PASS', alarm) AS status
FROM checks LEFT JOIN offenders USING (check_name) GROUP BY section, check_name, alarm
UNION ALL
SELECT 'table_counts', name, count(id), NULL, NULL, NULL
FROM unnest({[table.name for table in SHOP_TABLES]}) listed(name) LEFT JOIN records USING (name) GROUP BY name
UNION ALL
SELECT 'date_ranges', range_name, count(day), min(day), max(day), NULL
FROM unnest(['products_created', 'customer_registration', 'orders', 'reviews']) listed(range_name)
LEFT JOIN records USING (range_name) GROUP BY range_name"""

REVENUE_CONCENTRATION_SQL = f"""{SHOP_SQL},
ranked AS (
    SELECT coalesce(sum(line_total), 0) AS revenue,
        5 * row_number() OVER (ORDER BY coalesce(sum(line_total), 0) DESC) <= count(*) OVER () AS on_top
    FROM customers LEFT JOIN orders USING (customer_id) LEFT JOIN lines USING (order_id) GROUP BY customer_id
),
figures AS (
    SELECT count(*) AS customer_count, count(*) FILTER (on_top) AS top_count,
        coalesce(sum(revenue) FILTER (on_top), 0) AS best,
        (SELECT coalesce(sum(line_total), 0) FROM lines JOIN orders USING (order_id)) AS everything
    FROM ranked
)
SELECT customer_count, top_count, best::DOUBLE AS top_revenue, everything::DOUBLE AS total_revenue,
    {safe_divide("best", "everything")} AS revenue_share, everything <= 0 OR best >= 0.58 * everything AS passed
FROM figures"""

ORDER_VALUE_BY_CATEGORY_PRESENCE_SQL = f"""{SHOP_SQL},
contents AS (
    SELECT order_id, total_amount, list(category) AS categories
    FROM orders LEFT JOIN lines USING (order_id) LEFT JOIN products USING (product_id) GROUP BY ALL
),
sides AS (
    SELECT category,
        (SELECT count(*) FROM contents WHERE list_contains(categories, category)) AS orders_with,
        (SELECT avg(total_amount) FROM contents WHERE list_contains(categories, category)) AS avg_with,
        (SELECT count(*) FROM contents WHERE NOT list_contains(categories, category)) AS orders_without,
        (SELECT avg(total_amount) FROM contents WHERE NOT list_contains(categories, category)) AS avg_without
    FROM (SELECT DISTINCT category FROM products WHERE category IS NOT NULL)
)
SELECT *, coalesce(avg_with >= avg_without, true) AS at_least_as_high FROM sides"""


def _distribution_sql(table: str, column: str, expected_shares_sql: str) -> str:
    return f"""{SHOP_SQL},
shares AS (
    SELECT {column}, coalesce(counted, 0) AS found, expected,
        coalesce(sum(counted) OVER (), 1)::BIGINT AS used, found / used AS observed_share,
        observed_share - expected::DOUBLE AS deviation
    FROM (SELECT {column}, count(*) AS counted FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL)
    FULL JOIN (VALUES {expected_shares_sql}) planned({column}, expected) USING ({column})
)"""


DISCOUNT_DISTRIBUTION_SQL = f"""{_distribution_sql("lines", "discount", "(0.00, 0.70), (0.10, 0.20), (0.20, 0.08), (0.25, 0.02)")}
SELECT discount::DOUBLE AS discount, found AS line_count, observed_share, expected::DOUBLE AS expected_share, deviation,
    found BETWEEN (expected - 0.05) * used AND (expected + 0.05) * used AS passed
FROM shares"""

RATING_DISTRIBUTION_SQL = f"""{_distribution_sql("reviews", "rating", "(5, 0.40), (4, 0.30), (3, 0.15), (2, 0.10), (1, 0.05)")}
SELECT rating, found AS review_count, observed_share, expected::DOUBLE AS target_share, deviation FROM shares"""

ORDER_STATUS_MIX_SQL = f"""{SHOP_SQL},
targets(attribute, value, target) AS (
    VALUES ('status', 'Completed', 0.80), ('status', 'Processing', 0.10), ('status', 'Cancelled', 0.05),
        ('status', 'Returned', 0.05), ('payment_method', 'Credit Card', 0.60), ('payment_method', 'PayPal', 0.25),
        ('payment_method', 'Debit', 0.15)
),
facts(attribute, value, total_amount) AS (
    SELECT 'status', status, total_amount FROM orders
    UNION ALL SELECT 'payment_method', payment_method, total_amount FROM orders
)
SELECT attribute, value, count(*) AS order_count, coalesce(sum(total_amount), 0)::DOUBLE AS amount,
    count(*) / (SELECT count(*) FROM orders) AS observed_share, target::DOUBLE AS target_share
FROM facts LEFT JOIN targets USING (attribute, value) GROUP BY attribute, value, target"""

DQ_DUPLICATE_REVIEWS_SQL = f"""{SHOP_SQL}
SELECT review_id,
    min(review_id) OVER (PARTITION BY product_id, customer_id, rating, review_date, review_text) AS original_review_id,
    product_id, customer_id
FROM reviews WHERE product_id IS NOT NULL AND customer_id IS NOT NULL QUALIFY review_id > original_review_id"""

DQ_LABEL_VARIANTS_SQL = f"""{SHOP_SQL},
listed(column_name, label) AS (
    SELECT 'category', unnest(['Electronics', 'Clothing', 'Home & Garden', 'Sports', 'Books'])
    UNION ALL SELECT 'status', unnest(['Completed', 'Processing', 'Cancelled', 'Returned'])
    UNION ALL SELECT 'payment_method', unnest(['Credit Card', 'PayPal', 'Debit'])
),
used(table_name, column_name, value, row_count) AS (
    SELECT 'products', 'category', category, count(*) FROM products GROUP BY category
    UNION ALL SELECT 'orders', 'status', status, count(*) FROM orders GROUP BY status
    UNION ALL SELECT 'orders', 'payment_method', payment_method, count(*) FROM orders GROUP BY payment_method
),
compared AS (
    SELECT *, levenshtein(
        regexp_replace(lower(value), '[^a-z]', '', 'g'), regexp_replace(lower(label), '[^a-z]', '', 'g')
    ) AS edits
    FROM used JOIN listed USING (column_name)
)
SELECT table_name, column_name, value, row_count, first(label ORDER BY edits, label) FILTER (edits <= 2) AS suggestion
FROM compared GROUP BY table_name, column_name, value, row_count HAVING bool_and(value <> label)"""

DQ_VOLUME_ANOMALIES_SQL = f"""{SHOP_SQL},
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM orders
),
days AS (
    SELECT order_date, count(order_id) AS order_count,
        median(count(order_id)) OVER (ORDER BY order_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS usual_count
    FROM calendar LEFT JOIN orders USING (order_date) GROUP BY order_date
    QUALIFY row_number() OVER (ORDER BY order_date) > 14
)
SELECT *, if(order_count < usual_count, 'drop', 'spike') AS finding FROM days
WHERE order_count NOT BETWEEN usual_count / 2 AND usual_count * 2
    AND (order_count - usual_count) ^ 2 > 16 * (usual_count + 1)"""

DQ_CHANGE_FEED_SQL = """
WITH births AS (
    SELECT order_id, change_id FROM order_changes WHERE change_type = 'insert'
    UNION SELECT order_id, NULL FROM shop_orders
),
deletions AS (SELECT * FROM order_changes WHERE change_type = 'delete')
SELECT 'never_inserted' AS finding, order_id FROM order_changes ANTI JOIN births USING (order_id)
UNION
SELECT 'inserted_twice', order_id FROM births ANTI JOIN deletions USING (order_id) GROUP BY ALL HAVING count(*) > 1
UNION
SELECT 'revived', order_id FROM deletions d JOIN order_changes c USING (order_id)
WHERE c.change_type <> 'delete' AND (c.changed_at, c.change_id) > (d.changed_at, d.change_id)"""
