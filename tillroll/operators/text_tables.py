"""Render query results as a text report, with a '## name' heading and an aligned table per section."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
)

from tillroll.functions.columns import alias_columns
from tillroll.functions.text import format_for_display
from tillroll.operators.combine import join_summary, union_by_name
from tillroll.operators.ranking import renumber_consecutively
from tillroll.sources.scratch import materialize

# Placeholder shown instead of an empty table.
NO_ROWS_MESSAGE = "No rows returned."
HEADER_ROW = 0

# Longer cells overflow their column instead of widening every other row.
MAX_ALIGNED_WIDTH = 60


@dataclass(frozen=True)
class Section:
    """A named query result in a report.

    If ``order`` is set, the result must be small, and rows are numbered from 1 in that sort order. Otherwise
    the result can be any size, and rows are numbered in their existing order.
    """

    name: str
    result: DataFrame
    order: Sequence[Column | str] = ()
    hidden: Sequence[str] = ()


def stored_rows(number: int, section: Section, reports: DataFrame) -> DataFrame:
    """Materialize ``_section_rows`` so that the section's query runs only once for both layout and rendering."""
    rows = materialize(_section_rows(number, section, reports))
    if section.order:
        return rows
    return rows.filter(f"row_no = {HEADER_ROW}").union(
        renumber_consecutively(rows.filter(f"row_no > {HEADER_ROW}"), "row_no")
    )


def _section_rows(number: int, section: Section, reports: DataFrame) -> DataFrame:
    """Return a section's rows as arrays of formatted ``cells`` and column ``names``, with the header as row 0.

    ``reports`` has one row per report to generate. Its columns, if any, identify the report a row belongs to.
    """
    visible_cols = [
        name
        for name in section.result.columns
        if name not in (*reports.columns, *section.hidden)
    ]
    column_names = lit(visible_cols).cast("array<string>")
    headers = reports.withColumns(
        {"row_no": lit(HEADER_ROW).cast("bigint"), "cells": column_names}
    )
    rows = union_by_name([headers, _section_body_rows(section, reports.columns)])
    return rows.withColumns(
        {"section_no": lit(number), "section": lit(section.name), "names": column_names}
    )


def to_report_cells(rows: DataFrame) -> DataFrame:
    """Unpivot a single report to one row per cell, with a placeholder cell for each empty section."""
    body_cells = rows.filter(f"row_no > {HEADER_ROW}").selectExpr(
        "section", "row_no", "inline(arrays_zip(names, cells)) AS (column_name, value)"
    )
    empty_sections = (
        rows.groupBy("section_no", "section")
        .agg(F.max("row_no").alias("row_no"))
        .filter(f"row_no = {HEADER_ROW}")
    )
    return body_cells.union(
        empty_sections.selectExpr("section", "row_no", "''", f"'{NO_ROWS_MESSAGE}'")
    )


def render_report_text(rows: DataFrame, report_keys: Sequence[str] = ()) -> DataFrame:
    """Render each row as ``text``. Sort by ``section_no`` and ``row_no`` to assemble the report."""
    section_keys = [*report_keys, "section_no"]
    layout = (
        rows.selectExpr(
            *section_keys, "row_no", "posexplode_outer(cells) AS (position, cell)"
        )
        .groupBy(*section_keys, "position")
        .agg(
            *alias_columns(
                width=f"max(IF(length(cell) > {MAX_ALIGNED_WIDTH}, 0, length(cell)))",
                last_row="max(row_no)",
            )
        )
        .groupBy(section_keys)
        .agg(
            expr("sort_array(collect_list(struct(position, width))).width AS widths"),
            expr(f"max(last_row) > {HEADER_ROW} AS has_rows"),
        )
    )
    padding = "IF(at < size(cells) - 1, repeat(' ', widths[at] - length(cell)), '')"
    aligned_row = (
        f"array_join(transform(cells, (cell, at) -> cell || {padding}), ' | ')"
    )
    separator = "array_join(transform(widths, width -> repeat('-', width)), '-+-')"
    heading = r"concat(IF(section_no = 0, '', '\n'), '## ', section, '\n')"
    section_header = rf"concat({heading}, IF(has_rows, concat({aligned_row}, '\n', {separator}), '{NO_ROWS_MESSAGE}'))"
    return join_summary(rows, layout, section_keys).selectExpr(
        *section_keys,
        "row_no",
        f"IF(row_no = {HEADER_ROW}, {section_header}, {aligned_row}) AS text",
    )


def _section_body_rows(section: Section, report_keys: Sequence[str]) -> DataFrame:
    if section.order:
        row_no = (
            row_number()
            .over(Window.partitionBy(*report_keys).orderBy(*section.order))
            .cast("bigint")
        )
    else:
        row_no = monotonically_increasing_id() + 1
    fields = section.result.schema.fields
    # Column names may be duplicated or contain special characters, so reference columns by position.
    aliases = [
        field.name if field.name in report_keys else f"_{index}"
        for index, field in enumerate(fields)
    ]
    excluded_cols = (*report_keys, *section.hidden)
    cells = [
        format_for_display(col(name), field.dataType)
        for name, field in zip(aliases, fields)
        if field.name not in excluded_cols
    ]
    numbered = section.result.select("*", row_no).toDF(*aliases, "row_no")
    return numbered.select(
        *report_keys, "row_no", array(*cells).cast("array<string>").alias("cells")
    )
