"""SQL expressions that split RFC 4180 records and strictly cast their fields.

Spark's built-in CSV parser repairs malformed quoting and accepts '1e3' or ' 7' as numbers. That would hide
errors the loader must report, so fields are validated with regular expressions instead.
"""

from __future__ import annotations

import sys

# Possessive quantifiers avoid backtracking, so long fields cannot overflow the stack.
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
FIELD = rf'(?:"{QUOTED_TEXT}"|[^",\r\n]*+)'

# Multiline records: the first line ends inside a quoted field, and every subsequent line starts inside one.
OPENING_LINE = rf'(?:{FIELD},)*+"{QUOTED_TEXT}'
CONTINUING_LINE = rf'{QUOTED_TEXT}(?:",{OPENING_LINE})?'
CLOSING_LINE = rf'{QUOTED_TEXT}"(?:,{FIELD})*+'

LITERAL_PATTERNS = {
    "int": r"-?[0-9]++",
    "bigint": r"-?[0-9]++",
    "double": r"-?[0-9]++(?:\.[0-9]++)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def full_match(text: str, pattern: str) -> str:
    """Build a SQL predicate that checks whether ``text`` fully matches the pattern."""
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def has_valid_quoting(record: str) -> str:
    return full_match(record, f"{FIELD}(?:,{FIELD})*+")


def split_record(record: str) -> str:
    """Build SQL that splits a record into an array of unquoted fields, or returns null if its quoting is invalid."""
    no_special_chars = " AND ".join(
        f"NOT contains({record}, '{char}')" for char in ('"', r"\r", r"\n")
    )
    fields = f"regexp_extract_all(concat({record}, ','), r'({FIELD}),', 1)"
    unquoted_field = """IF(startswith(field, '"'), replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    return (
        f"CASE WHEN {no_special_chars} THEN split({record}, ',') "
        f"WHEN {has_valid_quoting(record)} THEN transform({fields}, field -> {unquoted_field}) END"
    )


def parse_value(text: str, data_type: str) -> str:
    """Build SQL that casts ``text`` to ``data_type``, or returns null if it is empty, malformed or out of range."""
    if data_type == "string":
        return f"nullif({text}, '')"
    value = f"try_cast({text} AS {data_type})"
    is_valid = full_match(text, LITERAL_PATTERNS[data_type])
    if data_type == "double":
        is_valid += f" AND (octet_length({text}) <= {sys.float_info.max_10_exp} OR abs({value}) < double('Infinity'))"
    return f"CASE WHEN {is_valid} THEN {value} END"
