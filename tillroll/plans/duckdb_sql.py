"""Independent DuckDB reference queries for testing the reporting, export and maintenance jobs."""

from tillroll.analytics import duckdb_sql as analytics
from tillroll.ingest.duckdb_sql import VERDICTS_SQL
from tillroll.quality import duckdb_sql as quality
from tillroll.schema import ORDERS, SHOP_TABLES
from tillroll.sources.duckdb_sql import SHOP_SQL, rounded_divide

_UNION = "\nUNION ALL\n"


def _report_cells_sql(section: str, query: str, order_by: str, shown: str = "*") -> str:
    format_expr = "if(typeof(COLUMNS(*)) = 'DOUBLE', printf('%.2f', try_cast(COLUMNS(*) AS DOUBLE)), COLUMNS(*)::VARCHAR)"
    return f"""(
WITH numbered AS (SELECT row_number() OVER (ORDER BY {order_by}) AS row_no, {shown} FROM ({query}))
SELECT '{section}' AS section, row_no::BIGINT AS row_no, column_name, value
FROM (SELECT coalesce({format_expr}, '-') FROM numbered) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL SELECT '{section}', 0, '', 'No rows returned.' WHERE NOT EXISTS (FROM numbered))"""


_BY_REVENUE = "total_revenue DESC NULLS LAST"

INSIGHTS_REPORT_SQL = _UNION.join(
    [
        _report_cells_sql(
            "high_value_customers",
            analytics.HIGH_VALUE_CUSTOMERS_SQL,
            f"{_BY_REVENUE}, customer_id",
            shown="* EXCLUDE customer_id",
        ),
        _report_cells_sql(
            "product_performance_by_category",
            analytics.PRODUCT_PERFORMANCE_BY_CATEGORY_SQL,
            f"{_BY_REVENUE}, category NULLS FIRST",
        ),
        _report_cells_sql(
            "monthly_revenue_trends", analytics.MONTHLY_REVENUE_TRENDS_SQL, "year_month"
        ),
        _report_cells_sql(
            "customer_cohorts",
            analytics.CUSTOMER_COHORTS_SQL,
            "cohort_month NULLS FIRST",
        ),
        _report_cells_sql(
            "rating_impact_on_sales",
            analytics.RATING_IMPACT_ON_SALES_SQL,
            "rating_bucket",
        ),
    ]
)

SUMMARY_VIEWS_PUBLISH_SQL = _UNION.join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count, coalesce(sum(total_orders), 0)::BIGINT AS order_total, "
    f"coalesce(sum({revenue_col}::DECIMAL(20, 2)), 0)::DOUBLE AS revenue_total FROM ({summary_sql})"
    for name, revenue_col, summary_sql in [
        ("product_sales_summary", "total_revenue", analytics.PRODUCT_SALES_SUMMARY_SQL),
        ("customer_order_summary", "total_spent", analytics.CUSTOMER_ORDER_SUMMARY_SQL),
        ("monthly_sales_summary", "total_revenue", analytics.MONTHLY_SALES_SUMMARY_SQL),
    ]
)

CSV_EXPORT_SQL = _UNION.join(
    f"SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count, "
    f"count(*) - count(nullif({name}::VARCHAR, '')) AS empty_count, "
    f"count(DISTINCT {name}) FILTER ({name}::VARCHAR <> '') AS distinct_count, "
    f"{f'coalesce(sum(length({name})), 0)' if dtype == 'string' else 'NULL'}::BIGINT AS text_length "
    f"FROM (SELECT DISTINCT * FROM shop_{table.name})"
    for table in SHOP_TABLES
    for name, dtype in table.types.items()
)

DATASET_ACCEPTANCE_CHECKS_SQL = f"""
WITH report AS MATERIALIZED ({quality.DATA_QUALITY_REPORT_SQL}),
sizes(check_name, expected) AS (
    VALUES ('products', 200), ('customers', 1000), ('orders', 3000), ('order_items', 8000), ('reviews', 2500)
)
SELECT check_name || '_rows' AS check_name, found::DOUBLE AS observed, found = expected AS passed
FROM report JOIN sizes USING (check_name) WHERE section = 'table_counts'
UNION ALL SELECT 'unknown_references', sum(found), sum(found) = 0 FROM report WHERE section = 'referential_integrity'
UNION ALL SELECT 'early_orders', found, found = 0 FROM report WHERE check_name = 'order_date_after_registration'
UNION ALL SELECT 'bad_margins', found, found = 0 FROM report WHERE check_name = 'profit_margins'
UNION ALL SELECT 'top_customer_share', revenue_share, passed FROM ({quality.REVENUE_CONCENTRATION_SQL})
UNION ALL SELECT 'electronics_premium', max(avg_with - avg_without), coalesce(max(avg_with - avg_without) >= 0, true)
FROM ({quality.ORDER_VALUE_BY_CATEGORY_PRESENCE_SQL}) WHERE category = 'Electronics'
UNION ALL SELECT 'discount_deviation', max(abs(deviation)), bool_and(passed)
FROM ({quality.DISCOUNT_DISTRIBUTION_SQL})"""

ORDERS_UPSERT_SQL = f"""
SELECT DISTINCT *, NULL::BIGINT AS last_change_id FROM shop_orders ANTI JOIN order_changes USING (order_id)
UNION ALL
SELECT {", ".join(ORDERS.columns)}, change_id FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'delete'"""

MONTHLY_REVENUE_REFRESH_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS year_month,
    coalesce(sum(total_amount::DECIMAL(20, 2)) FILTER (NOT merged), 0)::DOUBLE AS revenue_before,
    coalesce(sum(total_amount::DECIMAL(20, 2)) FILTER (merged), 0)::DOUBLE AS total_revenue,
    count(*) FILTER (merged) AS order_count, count(DISTINCT customer_id) FILTER (merged) AS unique_customers,
    bool_or(order_id IN (SELECT order_id FROM order_changes)) AS touched
FROM (
    SELECT DISTINCT *, false AS merged FROM shop_orders
    UNION ALL SELECT * EXCLUDE last_change_id, true FROM ({ORDERS_UPSERT_SQL})
)
WHERE status = 'Completed' AND order_date IS NOT NULL GROUP BY year_month"""

ORDER_TOTAL_ROLLUP_SQL = f"""{SHOP_SQL}
SELECT order_id, count(order_item_id) AS line_count, coalesce(sum(line_total), 0)::DOUBLE AS lines_total,
    total_amount::DOUBLE AS stored_total, (total_amount - coalesce(sum(line_total), 0))::DOUBLE AS difference,
    coalesce(difference = 0, false) AS matches
FROM orders LEFT JOIN lines USING (order_id) GROUP BY order_id, total_amount"""

CASCADING_PURGE_SQL = f"""{SHOP_SQL},
aged_orders AS (SELECT *, coalesce(year(order_date) < 2024, false) AS old FROM orders),
aged_lines AS (SELECT product_id, coalesce(old, false) AS old FROM lines LEFT JOIN aged_orders USING (order_id)),
aged_customers AS (
    SELECT customer_id, year(registration_date) < 2024 AS old,
        EXISTS (FROM aged_orders o WHERE o.customer_id = c.customer_id AND NOT o.old) AS needed
    FROM customers c
),
aged_products AS (
    SELECT product_id, year(created_date) < 2024 AS old,
        EXISTS (FROM aged_lines l WHERE l.product_id = p.product_id AND NOT l.old) AS needed
    FROM products p
),
fates(table_name, old, needed) AS (
    SELECT 'orders', old, false FROM aged_orders
    UNION ALL SELECT 'order_items', old, false FROM aged_lines
    UNION ALL SELECT 'customers', old, needed FROM aged_customers
    UNION ALL SELECT 'products', old, needed FROM aged_products
    UNION ALL SELECT 'reviews', c.old AND NOT c.needed OR p.old AND NOT p.needed, false
    FROM reviews LEFT JOIN aged_customers c USING (customer_id) LEFT JOIN aged_products p USING (product_id)
)
SELECT table_name, count(needed) AS rows_before, count(*) FILTER (old AND NOT needed) AS rows_deleted,
    count(*) FILTER (old AND needed) AS rows_blocked, rows_before - rows_deleted AS rows_after
FROM unnest({[table.name for table in SHOP_TABLES]}) listed(table_name) LEFT JOIN fates USING (table_name)
GROUP BY table_name"""

CSV_TO_INSIGHTS_SQL = f"""{VERDICTS_SQL},
sold AS (
    SELECT delivery, product_id, category, sum(line_total::DECIMAL(24, 6)) AS revenue, sum(quantity) AS units,
        sum(unit_price::DECIMAL(24, 6) * quantity) AS list_value
    FROM judged_order_items JOIN judged_orders USING (delivery, order_id, verdict)
    JOIN judged_products USING (delivery, product_id, verdict)
    WHERE verdict = 'ok' AND status = 'Completed' GROUP BY ALL
),
rated AS (
    SELECT delivery, product_id, count(*) AS reviews, sum(rating) AS stars
    FROM judged_reviews WHERE verdict = 'ok' GROUP BY ALL
),
categories AS (
    SELECT delivery, category, count(*) AS product_count, {rounded_divide("sum(revenue)", "1")} AS total_revenue,
        sum(units)::BIGINT AS total_units_sold, {rounded_divide("sum(list_value)", "sum(units)")} AS avg_unit_price,
        {rounded_divide("sum(stars)", "sum(reviews)")} AS avg_rating, coalesce(sum(reviews), 0)::BIGINT AS review_count,
        {rounded_divide("sum(revenue)", "count(*)")} AS revenue_per_product
    FROM sold LEFT JOIN rated USING (delivery, product_id) GROUP BY delivery, category
)
SELECT delivery, category,
    row_number() OVER (PARTITION BY delivery ORDER BY total_revenue DESC, category) AS revenue_rank,
    * EXCLUDE (delivery, category)
FROM categories"""

DEDUPLICATED_SNAPSHOT_SQL = _UNION.join(
    f"SELECT '{table.name}' AS table_name, count(DISTINCT {table.id}) AS rows_stored, "
    f"count(*) - count(DISTINCT {table.id}) AS repeats_dropped FROM shop_{table.name}"
    for table in SHOP_TABLES
)

ORDER_HISTORY_BUILD_SQL = """
WITH entries AS (
    SELECT DISTINCT *, 'insert' AS change_type FROM shop_orders UNION ALL BY NAME SELECT DISTINCT * FROM order_changes
)
SELECT order_id, count(*) FILTER (change_type <> 'delete') OVER so_far AS version_no, change_id,
    changed_at AS valid_from, lead(changed_at) OVER so_far AS valid_to, customer_id, order_date, status, total_amount
FROM entries
WINDOW so_far AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY change_type <> 'delete'"""

SALES_DASHBOARD_PUBLISH_SQL = f"""{SHOP_SQL}
SELECT coalesce(nullif(concat_ws(',', if(grouping(month) = 0, 'year_month', NULL),
        if(grouping(category) = 0, 'category', NULL), if(grouping(state) = 0, 'state', NULL)), ''), 'total')
        AS grouped_by,
    month AS year_month, category, state, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS buyer_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(line_total), 0)::DOUBLE AS revenue
FROM purchased_lines LEFT JOIN products USING (product_id) LEFT JOIN customers USING (customer_id)
GROUP BY CUBE (month, category, state)"""
