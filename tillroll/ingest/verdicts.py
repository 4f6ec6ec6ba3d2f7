"""Parse CSV records into typed columns and validate each record.

Each line gets the first verdict that applies:

- 'malformed': invalid quoting, or a field count that differs from the header's; all values are then null.
- 'missing': a required field is absent, empty or cannot be parsed as its type.
- 'rule': the row violates one of ``quality.rules.ROW_RULES``.
- 'orphan': a foreign key references a parent that has no accepted line in the same delivery.
- 'duplicate': an earlier line in the delivery passes all these checks and has the same id or unique value.
- 'ok'.

A rejected line also gets its ``causes``: 'record' if it is malformed, otherwise the failing columns or rules.
The first three verdicts are computed in the same scan that parses the text. The others shuffle key columns only.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillroll.functions.columns import concat_matching_names
from tillroll.functions.csv_records import split_record, parse_value
from tillroll.functions.money import with_fixed_point_columns
from tillroll.ingest.long_amounts import RULE_FIELDS, long_fields, with_exact_rules
from tillroll.operators.combine import join_summary, union_by_name
from tillroll.quality.rules import violated_rules_sql, missing_columns
from tillroll.schema import (
    SHOP_TABLES,
    Table,
    topological_generations,
    get_parent_tables,
)
from tillroll.session import map_with_dependencies
from tillroll.sources.deliveries import Deliveries
from tillroll.sources.scratch import materialize

LINEAGE_COLUMNS = ["line_id", "file_id", "delivery"]


@dataclass(frozen=True)
class ValidatedLines:
    """Validation result for one table: ``parsed`` holds typed values, ``rejections`` the verdicts other than 'ok'.

    As long as ``rejections`` is small enough to broadcast, raw text and parsed values are never shuffled.
    """

    sent: Deliveries
    parsed: DataFrame
    rejections: DataFrame

    def with_verdict(self) -> DataFrame:
        verdicts = self.rejections.select("line_id", "verdict")
        return self.parsed.join(verdicts, "line_id", "left").fillna({"verdict": "ok"})

    def accepted(self) -> DataFrame:
        return self.parsed.join(self.rejections, "line_id", "left_anti")

    def rejected(self) -> DataFrame:
        """Return the raw rejected lines with their source file, row id (if parseable), verdict and causes."""
        rejections = self.rejections.drop("delivery", "file_id")
        return self.sent.lines.join(rejections, "line_id").join(
            self.sent.files, "file_id"
        )


def judge(
    deliveries: Deliveries,
    tables: Sequence[Table] = SHOP_TABLES,
    store: Callable[[Table, DataFrame], DataFrame] = lambda _, parsed: materialize(
        parsed
    ),
) -> dict[Table, ValidatedLines]:
    """Validate the lines of ``tables`` in dependency order. Parents not in ``tables`` keep only their key columns.

    ``store`` writes a table's parsed lines and returns the stored DataFrame.
    """

    def validate_table(
        table: Table, get_parent_result: Callable[[Table], ValidatedLines]
    ) -> ValidatedLines:
        raw = deliveries.of_table(table)
        parsed = store(
            table,
            _parse_lines(
                raw, table, table.columns if table in tables else _key_columns(table)
            ),
        )
        rejections = _find_rejections(
            table, _revalidate_long_amounts(table, parsed), get_parent_result
        )
        return ValidatedLines(raw, parsed, materialize(rejections.hint("rebalance")))

    required_tables = [
        table for generation in topological_generations(tables) for table in generation
    ]
    results = map_with_dependencies(
        deliveries.files.sparkSession, required_tables, validate_table
    )
    return {table: results[table] for table in tables}


def union_rejections(results: Mapping[Table, ValidatedLines]) -> DataFrame:
    return union_by_name(
        lines.rejections.withColumn("table_name", lit(table.name))
        for table, lines in results.items()
    )


def _key_columns(table: Table) -> list[str]:
    return [*table.unique, *(parent.id for parent in get_parent_tables(table))]


def _revalidate_long_amounts(table: Table, parsed: DataFrame) -> DataFrame:
    """Return each parsed line's keys and row-level errors, after revalidating the lines with long amounts."""
    columns = [*LINEAGE_COLUMNS, *_key_columns(table), "fault", "causes"]
    if (
        table not in RULE_FIELDS
        or (long_amount_lines := parsed.filter("long_fields IS NOT NULL")).isEmpty()
    ):
        return parsed.select(columns)
    revalidated = materialize(
        with_exact_rules(long_amount_lines, table).select(columns)
    )
    return parsed.filter("long_fields IS NULL").select(columns).union(revalidated)


def _find_rejections(
    table: Table,
    parsed: DataFrame,
    get_parent_result: Callable[[Table], ValidatedLines],
) -> DataFrame:
    """Return the orphans, duplicates and lines with row-level errors, each with its ``verdict`` and ``causes``."""
    # Valid lines have no null keys. The explicit filter gives both consumers the same scan, so they reuse its shuffles.
    keys = [*LINEAGE_COLUMNS, *_key_columns(table)]
    valid = parsed.filter(
        " AND ".join(["fault IS NULL", *(f"{key} IS NOT NULL" for key in keys)])
    ).select(keys)
    for parent in get_parent_tables(table):
        parent_keys = (
            get_parent_result(parent)
            .accepted()
            .selectExpr("delivery", parent.id, f"true AS in_{parent.name}")
        )
        valid = valid.join(parent_keys, ["delivery", parent.id], "left")
    unmatched_keys_sql = concat_matching_names(
        {parent.id: f"in_{parent.name} IS NULL" for parent in get_parent_tables(table)}
    )
    lines = valid = valid.selectExpr(*keys, f"{unmatched_keys_sql} AS unknown")

    for column in table.unique:
        first_line_id = expr(
            f"IF(count(file_id) > 1, min(line_id) FILTER (WHERE unknown = ''), NULL) AS first_with_{column}"
        )
        duplicate_keys = (
            valid.groupBy("delivery", column)
            .agg(first_line_id)
            .filter(f"first_with_{column} IS NOT NULL")
        )
        lines = join_summary(lines, duplicate_keys, ["delivery", column], "left")
    duplicate_conditions = {
        column: f"line_id > first_with_{column}" for column in table.unique
    }
    key_violations = lines.filter(
        " OR ".join(["unknown <> ''", *duplicate_conditions.values()])
    ).selectExpr(
        *keys,
        "IF(unknown <> '', 'orphan', 'duplicate')",
        f"IF(unknown <> '', unknown, {concat_matching_names(duplicate_conditions)})",
    )
    rejected = parsed.filter("fault IS NOT NULL").union(key_violations)
    return rejected.selectExpr(
        *LINEAGE_COLUMNS,
        f"{table.id} AS row_id",
        "fault AS verdict",
        "split(causes, ',') AS causes",
    )


def _parse_lines(
    deliveries: Deliveries, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Parse records into typed ``columns``, resolved by name from each file's header, and flag row-level errors."""
    layouts = deliveries.files.selectExpr(
        "*", "split(header_line, ',') AS header"
    ).selectExpr(
        "file_id",
        "delivery",
        "size(header) AS width",
        *(
            f"int(array_position(header, '{name}')) - 1 AS {name}_at"
            for name in table.columns
        ),
    )
    raw_fields = {name: f"get(fields, {name}_at)" for name in table.columns}
    typed = (
        deliveries.lines.join(layouts, "file_id")
        .withColumn("fields", expr(split_record("line")))
        .withColumn("fields", expr("IF(array_size(fields) = width, fields, NULL)"))
        .selectExpr(
            "*",
            *(
                f"{parse_value(raw_fields[name], dtype)} AS {name}"
                for name, dtype in table.types.items()
            ),
        )
    )
    validation_exprs = [
        "CASE WHEN fields IS NULL THEN 'malformed' WHEN absent <> '' THEN 'missing' WHEN broken <> '' THEN 'rule' END"
        " AS fault",
        "CASE WHEN fields IS NULL THEN 'record' WHEN absent <> '' THEN absent ELSE broken END AS causes",
    ]
    if table in RULE_FIELDS:
        validation_exprs.append(
            f"IF(absent = '', {long_fields(table, raw_fields)}, NULL) AS long_fields"
        )
    return (
        with_fixed_point_columns(typed, whole=False)
        .selectExpr(
            "*",
            f"{missing_columns(table)} AS absent",
            f"{violated_rules_sql(table)} AS broken",
        )
        .selectExpr(*LINEAGE_COLUMNS, *columns, *validation_exprs)
    )
