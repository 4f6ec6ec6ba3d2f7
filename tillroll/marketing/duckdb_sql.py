"""Brute-force DuckDB reference implementations of the deterministic marketing queries, used in tests."""

from tillroll.sources.duckdb_sql import SHOP_SQL

PRICE_PERCENTILES_SQL = f"""{SHOP_SQL},
percentiles AS (
    SELECT product_id, avg(place) OVER (PARTITION BY price) / count(*) OVER () AS p
    FROM (SELECT *, row_number() OVER (ORDER BY price) AS place FROM products WHERE price IS NOT NULL)
)"""

PRODUCT_PRICE_PERCENTILE_SQL = f"""{PRICE_PERCENTILES_SQL}
SELECT product_id, price, p AS price_percentile FROM shop_products LEFT JOIN percentiles USING (product_id)"""

PRODUCT_SELECTION_WEIGHT_SQL = f"""{PRICE_PERCENTILES_SQL},
pulls(category, pull) AS (
    VALUES ('Electronics', 2.2), ('Clothing', 1.0), ('Home & Garden', 1.2), ('Sports', 1.1), ('Books', 0.8)
)
SELECT product_id, pull::DOUBLE AS category_weight,
    pull * (0.65 + 0.70 * p) / sum(pull * (0.65 + 0.70 * p)) OVER () AS regular_weight,
    pull * (0.85 + 1.10 * p) / sum(pull * (0.85 + 1.10 * p)) OVER () AS high_spender_weight
FROM products LEFT JOIN percentiles USING (product_id) LEFT JOIN pulls USING (category)"""

RATING_PROBABILITIES_SQL = f"""{PRICE_PERCENTILES_SQL},
floored AS (
    SELECT product_id, 0.30 * (p - 0.5) AS s, unnest([5, 4, 3, 2, 1]) AS stars,
        greatest(unnest([0.40 + s, 0.30 + s / 2, 0.15, 0.10 - s / 2, 0.05 - s]), 0.01) AS raw
    FROM percentiles
)
SELECT product_id, {", ".join(f"sum(raw) FILTER (stars = {n}) / sum(raw) AS p{n}" for n in (5, 4, 3, 2, 1))},
    sum(stars * raw) / sum(raw) AS expected_rating,
    (SELECT avg(rating) FROM reviews r WHERE r.product_id = f.product_id) AS avg_rating
FROM floored f GROUP BY product_id"""

CROSS_SELL_TARGETS_SQL = f"""{SHOP_SQL},
bought AS (SELECT * FROM purchased_lines JOIN products USING (product_id))
SELECT customer_id, email, count(DISTINCT order_id) AS source_orders,
    coalesce(sum(line_total), 0)::DOUBLE AS source_spend, max(order_date) AS last_source_date
FROM bought JOIN customers USING (customer_id)
ANTI JOIN (SELECT customer_id FROM bought WHERE category = 'Home & Garden') USING (customer_id)
WHERE category = 'Electronics' GROUP BY ALL"""

REVIEW_CANDIDATES_SQL = f"""{SHOP_SQL}
SELECT order_item_id, product_id, customer_id, order_date, category, price::DOUBLE AS price,
    raw::DOUBLE / (sum(raw) OVER ())::DOUBLE AS weight,
    order_date + least(60, (SELECT max(order_date) + 45 FROM orders) - order_date)::INT AS review_by
FROM (SELECT *, if(line_total > 0, line_total, 0.01) AS raw FROM lines)
LEFT JOIN orders USING (order_id) LEFT JOIN products USING (product_id)"""

BASKETS_SQL = f"""{SHOP_SQL},
baskets AS (SELECT DISTINCT order_id, product_id, category FROM purchased_lines JOIN products USING (product_id))"""

PRODUCT_BUNDLES_SQL = f"""{BASKETS_SQL},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holders FROM baskets)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders, a.holders AS orders_a,
    b.holders AS orders_b, count(*) / a.holders AS confidence_a_to_b, count(*) / b.holders AS confidence_b_to_a,
    count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.holders * b.holders) AS lift,
    coalesce(a.category <> b.category, false) AS cross_category
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, a.holders, a.category, b.product_id, b.holders, b.category HAVING count(*) >= 5"""

FREQUENT_PRODUCT_SETS_SQL = f"""{BASKETS_SQL},
held(order_id, product_ids) AS (
    SELECT order_id, [product_id] FROM baskets
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id)
    FROM held JOIN baskets USING (order_id) WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= 10
),
sets AS (SELECT product_ids, count(*) AS order_count FROM held WHERE len(product_ids) > 1 GROUP BY ALL)
SELECT product_ids, len(product_ids)::INT AS set_size, order_count,
    order_count / (SELECT count(DISTINCT order_id) FROM baskets) AS support,
    (SELECT count(*) FROM sets other WHERE list_has_all(other.product_ids, s.product_ids)) = 1 AS is_maximal
FROM sets s"""

LINKED_CUSTOMER_ACCOUNTS_SQL = f"""{SHOP_SQL},
contacts AS (
    SELECT * FROM (
        SELECT customer_id, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM customers
        UNION ALL SELECT customer_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM customers
    )
    WHERE contact <> '' QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20
),
reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN contacts a ON a.customer_id = r.other JOIN contacts b USING (kind, contact)
)
SELECT customer_id, person_id, count(*) OVER person AS account_count,
    coalesce(sum(spend) OVER person, 0)::DOUBLE AS person_spend
FROM (SELECT customer_id, min(other) AS person_id FROM reached GROUP BY ALL)
LEFT JOIN (SELECT customer_id, sum(total_amount) AS spend FROM purchases GROUP BY ALL) USING (customer_id)
WINDOW person AS (PARTITION BY person_id)"""

UNIQUE_EMAIL_KEY_SQL = """
WITH RECURSIVE parts AS (
    SELECT customer_id, lower(first_name || '.' || last_name) AS base, lower(string_split(email, '@')[-1]) AS domain,
        rtrim(base, '0123456789') || '@' || domain AS family
    FROM shop_customers WHERE email LIKE '%@%' AND base IS NOT NULL
),
turns AS (SELECT *, row_number() OVER (PARTITION BY family ORDER BY customer_id) AS turn FROM parts),
chosen(family, turn, suffix_no, taken) AS (
    SELECT DISTINCT family, 0::BIGINT, 0::BIGINT, []::VARCHAR[] FROM turns
    UNION ALL
    SELECT family, turn, free, list_append(taken, base || if(free = 0, '', free::VARCHAR)) FROM (
        SELECT t.*, taken,
            [n FOR n IN range(t.turn) IF NOT list_contains(taken, base || if(n = 0, '', n::VARCHAR))][1] AS free
        FROM chosen c JOIN turns t ON t.family = c.family AND t.turn = c.turn + 1
    )
)
SELECT customer_id, suffix_no, taken[-1] || '@' || domain AS email_key
FROM shop_customers LEFT JOIN (turns JOIN chosen USING (family, turn)) USING (customer_id)"""

LOYALTY_TIERS_SQL = f"""{SHOP_SQL},
tiers(tier, lowest, next) AS (VALUES ('silver', 5000, 20000), ('gold', 20000, 50000), ('platinum', 50000, NULL)),
spending AS (
    SELECT customer_id, email, order_date, sum(total_amount) OVER (PARTITION BY customer_id) AS spent,
        sum(total_amount) OVER (PARTITION BY customer_id ORDER BY order_date) AS so_far
    FROM purchases JOIN customers USING (customer_id) WHERE order_date IS NOT NULL
)
SELECT customer_id, email, tier, spent::DOUBLE AS lifetime_spend, min(order_date) AS tier_since,
    (next - spent)::DOUBLE AS to_next_tier
FROM spending JOIN tiers ON spent >= lowest AND (spent < next OR next IS NULL) WHERE so_far >= lowest GROUP BY ALL"""

REACTIVATION_TARGETS_SQL = f"""{SHOP_SQL}
SELECT customer_id, email, cohort AS cohort_month,
    100 * sum((count(order_id) > 0)::INT) OVER members / count(*) OVER members AS cohort_purchase_rate,
    if(count(order_id) = 0, 'never_bought', 'lapsed') AS reason,
    (SELECT max(order_date) FROM purchases) - max(order_date) AS days_idle,
    coalesce(sum(total_amount), 0)::DOUBLE AS lifetime_spend
FROM customers LEFT JOIN purchases USING (customer_id) WHERE cohort IS NOT NULL GROUP BY customer_id, email, cohort
WINDOW members AS (PARTITION BY cohort)
QUALIFY cohort_purchase_rate < 70 AND count(*) FILTER (order_date > (SELECT max(order_date) - 180 FROM purchases)) = 0
"""
