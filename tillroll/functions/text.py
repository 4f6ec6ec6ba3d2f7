"""Text expressions for customer names, review tokenisation and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    expr,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
    when,
)
from pyspark.sql.types import DataType, FractionalType

# English negations, in upper case.
NEGATION_PATTERN = r"(?<!\p{L})(?:NO|NOT|NEVER|CANNOT|\p{L}++['’]T)\s+"


def full_name() -> Column:
    """Concatenate a customer's first and last name; null if either is null."""
    return expr("concat(first_name, ' ', last_name)")


def fold_case(text: Column | str) -> Column:
    """Trim text and fold it to upper case for case-insensitive matching, including letters such as ß."""
    # Without the trim in between, Spark's optimiser would drop the inner case conversion.
    return upper(trim(lower(text)))


def words(text: Column | str) -> Column:
    """Tokenise text into maximal runs of Unicode letters, preserving order and case."""
    return regexp_extract_all(text, lit(r"\p{L}+"), 0)


def extract_terms(text: Column | str) -> Column:
    """Extract distinct terms from ``fold_case`` output. A negated word is a separate term, such as 'NOT STURDY'."""
    normalised = regexp_replace(text, NEGATION_PATTERN, "NOT ")
    return array_distinct(regexp_extract_all(normalised, lit(r"(?:NOT )?\p{L}+"), 0))


def format_for_display(value: Column, data_type: DataType) -> Column:
    """Format a value for reports: two decimals for fractional types, '-' for null, otherwise cast to string."""
    if isinstance(data_type, FractionalType):
        formatted = when(
            value.isNotNull(), format_string("%.2f", F.round(value, 2).cast("double"))
        )
    else:
        formatted = value.cast("string")
    return coalesce(formatted, lit("-"))
