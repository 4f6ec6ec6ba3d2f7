"""Row-level validation rules shared by the audit, the CSV loader and the order line stream.

Each rule is a SQL predicate over a table's columns and their fixed-point equivalents, such as ``price_cents``.
A row violates a rule only when the predicate is false; nulls are handled by the missing value check.
"""

from __future__ import annotations

from tillroll.functions.columns import concat_matching_names
from tillroll.schema import CUSTOMERS, LINES, ORDERS, PRODUCTS, REVIEWS, Table

# Allowed values, the shop's first day of business, and product margin bounds in percent.
CATEGORIES = ("Electronics", "Clothing", "Home & Garden", "Sports", "Books")
STATUSES = ("Completed", "Processing", "Cancelled", "Returned")
PAYMENT_METHODS = ("Credit Card", "PayPal", "Debit")
FIRST_DAY = "2023-01-01"
MIN_MARGIN, MAX_MARGIN = 20, 50

# Both formulas fall back to doubles when exact arithmetic would overflow, instead of failing the job.
MARGIN_IN_RANGE = f"""IF(price = 0, true, coalesce(
    100 * IF(price < 0, cost_cents - price_cents, price_cents - cost_cents)
        BETWEEN {MIN_MARGIN} * abs(price_cents) AND {MAX_MARGIN} * abs(price_cents),
    100 * try_divide(price - cost, price) BETWEEN {MIN_MARGIN} AND {MAX_MARGIN}))"""

# line_total minus quantity * unit_price * (1 - discount), in hundredths of a cent:
# first as a floating-point approximation, then with exact arithmetic.
APPROX_LINE_TOTAL_ERROR = (
    "10000 * (line_total - quantity * unit_price * (1 - discount))"
)
LINE_TOTAL_ERROR = f"""coalesce(
    double(try_subtract(100 * line_cents, try_multiply(try_multiply(unit_cents, quantity), 100 - discount_pct))),
    {APPROX_LINE_TOTAL_ERROR})"""
LINE_ERROR_UNITS_PER_CENT = 100


def line_error_within_sql(comparison: str, tolerance: int | str) -> str:
    """Build a SQL predicate that checks the absolute line total error against ``tolerance`` using '<' or '<='."""
    # Fast path: most lines are far enough within tolerance to check with doubles and skip the exact arithmetic.
    fast_path = f"abs(quantity * unit_price) < 1e9 AND abs({APPROX_LINE_TOTAL_ERROR}) < {tolerance} - 1"
    return f"({fast_path} OR abs({LINE_TOTAL_ERROR}) {comparison} {tolerance})"


ROW_RULES: dict[Table, dict[str, str]] = {
    PRODUCTS: {
        "price_positive": "price > 0",
        "cost_non_negative": "cost >= 0",
        "cost_below_price": "cost < price",
        "stock_non_negative": "stock_quantity >= 0",
        "margin_range": MARGIN_IN_RANGE,
    },
    CUSTOMERS: {
        "email_format": "email LIKE '%@%.%'",
    },
    ORDERS: {
        "status_allowed": f"status IN {STATUSES}",
        "payment_allowed": f"payment_method IN {PAYMENT_METHODS}",
        "total_non_negative": "total_amount >= 0",
        "order_date_min": f"order_date >= DATE '{FIRST_DAY}'",
    },
    LINES: {
        "quantity_positive": "quantity > 0",
        "unit_price_positive": "unit_price > 0",
        "discount_range": "discount BETWEEN 0 AND 1",
        "line_total_non_negative": "line_total >= 0",
        "line_total_formula": line_error_within_sql("<", LINE_ERROR_UNITS_PER_CENT),
    },
    REVIEWS: {
        "rating_range": "rating BETWEEN 1 AND 5",
        "review_date_min": f"review_date >= DATE '{FIRST_DAY}'",
    },
}


def missing_columns(table: Table) -> str:
    """Build a SQL expression for the comma-separated names of required columns that are null in a row."""
    return concat_matching_names(
        {column: f"{column} IS NULL" for column in table.required}
    )


def violated_rules_sql(table: Table) -> str:
    """Build a SQL expression for the comma-separated names of the rules a row violates."""
    return concat_matching_names(
        {name: f"NOT ({rule})" for name, rule in ROW_RULES[table].items()}
    )


def row_error_type_sql(table: Table) -> str:
    """Build a SQL expression for a row's error type: 'missing' (required value), 'rule' (violation) or null."""
    return f"CASE WHEN {missing_columns(table)} <> '' THEN 'missing' WHEN {violated_rules_sql(table)} <> '' THEN 'rule' END"
