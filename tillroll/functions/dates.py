"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_format, datediff, expr, trunc


def month_start(date_column: Column | str) -> Column:
    """Truncate a date to the first day of its month. Jobs group by this and format it after aggregating."""
    return trunc(date_column, "month")


def year_month(date_column: Column | str) -> Column:
    """Format a date as 'yyyy-MM'."""
    return date_format(date_column, "yyyy-MM")


def calendar_months_between(start: str, end: str) -> Column:
    """Return the number of calendar months between two date columns, ignoring the day of the month."""
    return expr(f"(year({end}) - year({start})) * 12 + month({end}) - month({start})")


def days_between(start: Column | str, end: Column | str) -> Column:
    return datediff(end, start).cast("bigint")


def week_start(timestamp: str) -> Column:
    """Return the Monday that starts the week of a TIMESTAMP_NTZ value."""
    return expr(f"date_sub(date({timestamp}), weekday({timestamp}))")


def hour_start(timestamp: str) -> Column:
    """Truncate a TIMESTAMP_NTZ value to the hour."""
    return expr(
        f"make_timestamp_ntz(year({timestamp}), month({timestamp}), day({timestamp}), hour({timestamp}), 0, 0)"
    )
