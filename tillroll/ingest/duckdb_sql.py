"""Independent DuckDB SQL reference implementations of the load jobs, used by the tests."""

from tillroll.schema import (
    CUSTOMERS,
    LINES,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SHOP_TABLES,
    Table,
    get_parent_tables,
)

_TABLE_NAMES = [table.name for table in SHOP_TABLES]
_FIELD = r'("([^"]|"")*"|[^",\r\n]*)'
_LITERAL_PATTERNS = {
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "double": r"-?\d+(\.\d+)?",
    "date": r"\d{4}-\d\d-\d\d",
}
_DECIMAL_CAST = "::VARCHAR::DECIMAL(24, 6)"

_RULE_VIOLATIONS = {
    PRODUCTS: {
        "price_positive": "price <= 0",
        "cost_non_negative": "cost < 0",
        "cost_below_price": "cost >= price",
        "stock_non_negative": "stock_quantity < 0",
        "margin_range": f"""sign(price) * cost{_DECIMAL_CAST}
            NOT BETWEEN 0.5 * abs(price{_DECIMAL_CAST}) AND 0.8 * abs(price{_DECIMAL_CAST})""",
    },
    CUSTOMERS: {"email_format": "email NOT LIKE '%@%.%'"},
    ORDERS: {
        "status_allowed": "status NOT IN ('Completed', 'Processing', 'Cancelled', 'Returned')",
        "payment_allowed": "payment_method NOT IN ('Credit Card', 'PayPal', 'Debit')",
        "total_non_negative": "total_amount < 0",
        "order_date_min": "year(order_date) < 2023",
    },
    LINES: {
        "quantity_positive": "quantity <= 0",
        "unit_price_positive": "unit_price <= 0",
        "discount_range": "discount < 0 OR discount > 1",
        "line_total_non_negative": "line_total < 0",
        "line_total_formula": f"""
            abs(line_total{_DECIMAL_CAST} - quantity * unit_price{_DECIMAL_CAST} * (1 - discount{_DECIMAL_CAST})) >= 0.01""",
    },
    REVIEWS: {
        "rating_range": "rating < 1 OR rating > 5",
        "review_date_min": "year(review_date) < 2023",
    },
}


def _parse_field_sql(name: str, data_type: str) -> str:
    text = f"nullif(fields[list_position(header, '{name}')], '')"
    if data_type == "string":
        return text
    value = f"try_cast({text} AS {data_type})"
    range_check = {
        "double": f" AND isfinite({value})",
        "date": f" AND {text} >= '0001'",
    }.get(data_type, "")
    return f"CASE WHEN regexp_full_match({text}, '{_LITERAL_PATTERNS[data_type]}'){range_check} THEN {value} END"


def _matching_names_sql(conditions: dict[str, str]) -> str:
    names = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"list_filter([{names}]::VARCHAR[], lambda name: name IS NOT NULL)"


def _build_validation_sql(table: Table) -> str:
    orphan_checks = {
        parent.id: f"NOT EXISTS (FROM judged_{parent.name} p WHERE p.verdict = 'ok' AND p.delivery = t.delivery "
        f"AND p.{parent.id} = t.{parent.id})"
        for parent in get_parent_tables(table)
    }
    duplicate_checks = {
        name: f"line_id > min(line_id) OVER (PARTITION BY delivery, fault, {name})"
        for name in table.unique
    }
    return f"""
explained_{table.name} AS MATERIALIZED (
    SELECT *, coalesce(fault, if(repeated = [], 'ok', 'duplicate')) AS verdict,
        CASE fault WHEN 'malformed' THEN ['record'] WHEN 'missing' THEN lacking WHEN 'rule' THEN broken
            WHEN 'orphan' THEN strays ELSE repeated END AS causes
    FROM (
        SELECT *, {_matching_names_sql(duplicate_checks)} AS repeated
        FROM (
            SELECT *, CASE WHEN fields IS NULL THEN 'malformed' WHEN lacking <> [] THEN 'missing'
                WHEN broken <> [] THEN 'rule' WHEN strays <> [] THEN 'orphan' END AS fault
            FROM (
                SELECT *, {_matching_names_sql({name: f"t.{name} IS NULL" for name in table.required})} AS lacking,
                    {_matching_names_sql(_RULE_VIOLATIONS[table])} AS broken, {_matching_names_sql(orphan_checks)} AS strays
                FROM (
                    SELECT *, {", ".join(f"{_parse_field_sql(name, data_type)} AS {name}" for name, data_type in table.types.items())}
                    FROM records WHERE table_name = '{table.name}'
                ) t
            )
        )
    )
),
judged_{table.name} AS (SELECT line_id, delivery, {", ".join(table.columns)}, verdict FROM explained_{table.name})"""


_ALL_VERDICTS = " UNION ALL ".join(
    f"SELECT delivery, table_name, verdict, line_id, {table.id} AS row_id, causes FROM explained_{table.name}"
    for table in SHOP_TABLES
)

VERDICTS_SQL = f"""WITH
split AS (
    SELECT line_id, delivery, table_name, string_split(header_line, ',') AS header,
        regexp_full_match(line, '{_FIELD}(,{_FIELD})*') AS well_quoted,
        regexp_extract_all(line || ',', '{_FIELD},', 1) AS raw
    FROM csv_lines JOIN csv_files USING (file_id)
),
records AS MATERIALIZED (
    SELECT line_id, delivery, table_name, header, CASE WHEN well_quoted AND len(raw) = len(header)
        THEN [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field) FOR field IN raw] END AS fields
    FROM split
),{",".join(map(_build_validation_sql, SHOP_TABLES))},
verdicts AS ({_ALL_VERDICTS})"""

CSV_LOAD_PRODUCTS_SQL = f"{VERDICTS_SQL} SELECT * FROM judged_products"
CSV_LOAD_CUSTOMERS_SQL = f"{VERDICTS_SQL} SELECT * FROM judged_customers"
CSV_LOAD_ORDERS_SQL = f"{VERDICTS_SQL} SELECT * FROM judged_orders"
CSV_LOAD_ORDER_ITEMS_SQL = f"{VERDICTS_SQL} SELECT * FROM judged_order_items"
CSV_LOAD_REVIEWS_SQL = f"{VERDICTS_SQL} SELECT * FROM judged_reviews"

CSV_LOAD_WITH_QUARANTINE_SQL = f"""{VERDICTS_SQL}
SELECT delivery, table_name, verdict, count(*) AS line_count, min(line_id) AS first_line_id,
    count(*) / sum(count(*)) OVER (PARTITION BY delivery, table_name) AS share
FROM verdicts GROUP BY delivery, table_name, verdict"""

CSV_LOAD_ERRORS_SQL = f"""{VERDICTS_SQL},
caused AS (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY v.delivery, v.table_name, verdict, cause, row_id) AS is_first
    FROM (SELECT *, unnest(causes) AS cause FROM verdicts) v
    JOIN (SELECT line_id, file_name FROM csv_lines JOIN csv_files USING (file_id)) USING (line_id)
)
SELECT delivery, table_name, verdict, cause, count(*) AS line_count, min(line_id) AS first_line_id,
    arg_min(file_name, line_id) AS file_name,
    coalesce(array_to_string((list(row_id ORDER BY line_id) FILTER (is_first AND row_id IS NOT NULL))[:5], ','), '')
        AS example_ids
FROM caused GROUP BY delivery, table_name, verdict, cause"""

CSV_FILE_STRUCTURE_SQL = f"""
WITH expected AS (
    SELECT DISTINCT delivery, unnest({_TABLE_NAMES}) AS table_name,
        unnest({[table.required for table in SHOP_TABLES]}) AS required
    FROM csv_files
)
SELECT delivery, table_name, file_id,
    CASE WHEN file_id IS NOT NULL THEN coalesce(array_to_string(
        list_sort([name FOR name IN required IF NOT list_contains(string_split(header_line, ','), name)]), ','), '')
    END AS missing_columns,
    (SELECT count(*) FROM csv_lines l WHERE l.file_id = f.file_id) AS line_count,
    CASE WHEN file_id IS NULL THEN 'no_file' WHEN missing_columns <> '' THEN 'missing_columns'
        WHEN file_id IN (SELECT file_id FROM csv_lines) THEN 'ok' ELSE 'empty' END AS finding,
    missing_columns IS DISTINCT FROM '' AS blocks_load
FROM expected LEFT JOIN csv_files f USING (delivery, table_name)"""

CSV_FULL_RELOAD_SQL = f"""{VERDICTS_SQL},
checked AS (
    SELECT delivery, table_name, list_position({_TABLE_NAMES}, table_name) AS turn, count(line_id) AS line_count,
        count(*) FILTER (verdict <> 'ok') AS bad_lines, bad_lines > 0 OR blocked AS fails
    FROM (SELECT delivery, table_name, bool_or(blocks_load) AS blocked FROM ({CSV_FILE_STRUCTURE_SQL}) GROUP BY ALL)
    LEFT JOIN verdicts USING (delivery, table_name) GROUP BY delivery, table_name, blocked
)
SELECT delivery, table_name, line_count, bad_lines,
    CASE WHEN turn > min(turn) FILTER (fails) OVER (PARTITION BY delivery) THEN 'skipped' WHEN fails THEN 'failed'
        WHEN line_count = 0 THEN 'empty' ELSE 'loaded' END AS outcome,
    if(outcome = 'loaded', line_count, 0) AS rows_loaded
FROM checked"""
