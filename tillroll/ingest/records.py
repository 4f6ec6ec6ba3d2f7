"""Assemble CSV lines into records without scanning a whole file in a single task.

Based on the CSV grammar alone, a line may *open* a record (end inside a quoted field), *continue* one or *close*
one. A multiline record consists of an opening line, any number of continuation lines and a closing line. An opening
line with no valid closing line becomes a malformed single-line record, and parsing resumes at the next line. An
unmatched quote therefore invalidates only one line, and records can be of any length.

Opening and closing lines have an odd quote count and continuation lines an even one, so an opening line can only
be closed by the next line with an odd quote count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, expr

from tillroll.functions.columns import alias_columns
from tillroll.functions.csv_records import (
    CLOSING_LINE,
    CONTINUING_LINE,
    OPENING_LINE,
    full_match,
)
from tillroll.operators.combine import join_summary
from tillroll.operators.ranking import with_running_sums, explode_ranges
from tillroll.sources.scratch import Workspace, materialize

LINES_PER_BLOCK = 1_000_000

HAS_ODD_QUOTE_COUNT = (
    """(octet_length(text) - octet_length(replace(text, '"', ''))) % 2 = 1"""
)

# Lines are split on LF only, to preserve carriage returns inside fields. Only the trailing CR is stripped.
STRIP_TRAILING_CR = r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)"


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble consecutively numbered lines (``text``) into records (``line``) keyed by their first ``line_id``."""
    with Workspace(lines.sparkSession) as workspace:
        candidates = workspace.keep(
            _find_multiline_spans(workspace.keep(_find_odd_quote_lines(lines)))
        )
        valid_spans = workspace.keep(
            candidates.join(
                _find_invalid_spans(candidates, lines), "opening", "left_anti"
            )
        )
        spans = _resolve_overlapping_spans(valid_spans)
        span_line_ids = materialize(
            explode_ranges(spans, "opening", "closing", "line_id").select(
                "opening", "line_id"
            )
        )
    multiline_records = materialize(
        lines.join(span_line_ids, "line_id")
        .groupBy("opening", "file_id")
        .agg(array_join(expr("sort_array(collect_list((line_id, text))).text"), "\n"))
    )
    records = (
        lines.join(span_line_ids, "line_id", "left_anti")
        .select("line_id", "file_id", "text")
        .union(multiline_records)
    )
    return records.selectExpr("line_id", "file_id", f"{STRIP_TRAILING_CR} AS line")


def _find_odd_quote_lines(lines: DataFrame) -> DataFrame:
    flags = alias_columns(
        opens=full_match("text", OPENING_LINE),
        closes=full_match(STRIP_TRAILING_CR, CLOSING_LINE),
    )
    return lines.filter(HAS_ODD_QUOTE_COUNT).select("file_id", "line_id", *flags)


def _with_running_count_per_file(df: DataFrame, line_id_col: str) -> DataFrame:
    return with_running_sums(
        df,
        [line_id_col],
        expr(f"{line_id_col} DIV {LINES_PER_BLOCK}"),
        ["file_id"],
        rows="1",
    )


def _find_multiline_spans(odd_quote_lines: DataFrame) -> DataFrame:
    """Find opening lines closed by the next odd-quote line, with their ``rank`` among the file's odd-quote lines."""
    bounds_sql = "stack(2, rows_before, IF(opens, line_id, NULL), NULL, rows_before - 1, NULL, IF(closes, line_id, NULL))"
    return (
        _with_running_count_per_file(odd_quote_lines, "line_id")
        .selectExpr("file_id", f"{bounds_sql} AS (rank, opening, closing)")
        .groupBy("file_id", "rank")
        .agg(*alias_columns(opening="max(opening)", closing="max(closing)"))
        .dropna()
    )


def _find_invalid_spans(spans: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the ``opening`` of each span that contains an invalid continuation line."""
    non_continuing = lines.filter(
        f"""contains(text, '"') AND NOT {full_match("text", CONTINUING_LINE)}"""
    ).select("line_id")
    return (
        explode_ranges(spans, "opening + 1", "closing - 1", "line_id")
        .hint("merge")
        .join(non_continuing, "line_id")
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """In each chain where one span's closing line opens the next, keep alternate spans, starting with the first."""
    chained = _with_running_count_per_file(spans, "opening").withColumn(
        "chain", expr("rank - rows_before")
    )
    chain_keys = ["file_id", "chain"]
    first_ranks = chained.groupBy(chain_keys).agg(
        *alias_columns(first_rank="min(rank)")
    )
    return (
        join_summary(chained, first_ranks, chain_keys)
        .filter("(rank - first_rank) % 2 = 0")
        .select("opening", "closing")
    )
