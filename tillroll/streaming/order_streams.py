"""Streaming jobs for orders and order lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillroll.functions.columns import alias_columns
from tillroll.functions.dates import month_start, year_month
from tillroll.functions.money import cents_to_amount, safe_ratio
from tillroll.operators.combine import join_summary, union_by_name
from tillroll.quality.rules import row_error_type_sql
from tillroll.schema import LINES, ORDERS, PRODUCTS
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialized_briefly
from tillroll.sources.shop import Shop, open_shop
from tillroll.sources.store import BatchTable, KeyedTable
from tillroll.streaming.repeats import first_arrivals
from tillroll.streaming.runner import BATCH_BYTES, StreamJob


def stream_monthly_revenue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    follow: bool = False,
) -> DataFrame:
    """Upsert each month's revenue, completed order count and exact distinct customer count into ``monthly_totals``."""
    job = StreamJob(spark, source, output, batch_bytes)
    # Unpivot each completed order into an order event and a customer event. Deduplicating these per month
    # drops redelivered orders and turns the distinct customer count into a plain count.
    unique_events = (
        job.read(ORDERS)
        .filter("status = 'Completed' AND order_date IS NOT NULL")
        .select(
            month_start("order_date").alias("month"),
            expr(
                "stack(2, true, order_id, total_cents, false, customer_id, 0L) AS (is_order, id, cents)"
            ),
        )
        .filter("id IS NOT NULL")
        .transform(first_arrivals, "month", "is_order", "id")
    )
    monthly_totals = unique_events.groupBy("month").agg(
        *alias_columns(
            year_month=year_month("month"),
            total_revenue=cents_to_amount("zeroifnull(sum(cents))"),
            order_count="count_if(is_order)",
            unique_customers="count_if(NOT is_order)",
            avg_order_value=safe_ratio(
                "zeroifnull(sum(cents))", "100 * count_if(is_order)"
            ),
        )
    )
    table = job.keep_current(
        "monthly_totals", "year_month", monthly_totals.drop("month")
    )
    job.run(follow)
    return table.read()


def stream_order_reconciliation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    follow: bool = False,
) -> DataFrame:
    """Reconcile order headers with their lines, update ``order_problems`` and return the unresolved problems.

    ``problem`` is 'no_order', 'no_lines' or 'mismatch'. Headers and lines may arrive in any order and arbitrarily
    late. When later rows resolve a problem, its stored row is kept with ``problem`` set to null.
    """
    job = StreamJob(spark, source, output, batch_bytes)
    schema = "order_id bigint, problem string, line_count bigint, lines_total double, stored_total double"
    table = KeyedTable(spark, job.folder, "order_problems", "order_id", schema)

    # Aggregating the union keeps a few values per order in state, whereas a stream-stream join would keep every line.
    headers = job.read(ORDERS).selectExpr(
        "true AS is_header", "order_id AS id", "order_id", "total_cents"
    )
    lines = job.read(LINES).selectExpr(
        "false AS is_header", "order_item_id AS id", "order_id", "line_cents"
    )
    problem_sql = """CASE WHEN NOT any(is_header) THEN 'no_order' WHEN count_if(NOT is_header) = 0 THEN 'no_lines'
        WHEN NOT (max(total_cents) <=> zeroifnull(sum(line_cents))) THEN 'mismatch' END"""
    # Duplicate headers do not affect any() or max(), so only lines need the deduplication shuffle.
    unique_lines = first_arrivals(
        lines.filter("order_id IS NOT NULL"), "is_header", "id"
    )
    reconciliation = (
        union_by_name([headers, unique_lines])
        .groupBy("order_id")
        .agg(
            *alias_columns(
                problem=problem_sql,
                line_count="count_if(NOT is_header)",
                lines_total=cents_to_amount("zeroifnull(sum(line_cents))"),
                stored_total=cents_to_amount("max(total_cents)"),
            )
        )
    )

    def read_open_problems() -> DataFrame:
        return table.read().filter("problem IS NOT NULL")

    def upsert_problems(updates: DataFrame, _: int) -> None:
        flagged = updates.join(
            read_open_problems().selectExpr("order_id", "true AS was_open"),
            "order_id",
            "left",
        )
        table.upsert(flagged.filter("problem IS NOT NULL OR was_open").drop("was_open"))

    job.for_each_batch("order_problems", reconciliation, upsert_problems)
    job.run(follow, split_scans=True)
    return read_open_problems()


def stream_line_validation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    follow: bool = False,
) -> DataFrame:
    """Append each new order line to ``valid_lines`` or ``quarantined_lines``, and return all lines with their verdict.

    ``verdict`` is 'missing', 'rule', 'unknown_order', 'unknown_product' or 'ok'. Each line is validated against
    the orders and products that exist when it first arrives.
    """
    job = StreamJob(spark, source, output, batch_bytes)
    valid_table = BatchTable(spark, job.folder, "valid_lines", LINES.ddl)
    quarantine_table = BatchTable(
        spark, job.folder, "quarantined_lines", f"{LINES.ddl}, verdict string"
    )

    def validate_and_write_batch(batch: DataFrame, batch_id: int) -> None:
        # Adaptive query execution (AQE) is disabled in the streaming query's session. Reading the batch back
        # through the job's session lets AQE split join partitions skewed by a hot product key.
        with (
            materialized_briefly(spark, batch) as lines,
            materialized_briefly(
                spark, _find_rejected_lines(lines, open_shop(spark, source))
            ) as rejected_lines,
        ):
            input_lines = lines.drop("fault")
            writes = [
                partial(
                    valid_table.append,
                    input_lines.join(rejected_lines, LINES.id, "left_anti"),
                    batch_id,
                ),
                partial(
                    quarantine_table.append,
                    input_lines.join(rejected_lines, LINES.id),
                    batch_id,
                ),
            ]
            run_concurrently(spark, writes)

    line_stream = job.read(LINES).selectExpr(
        *LINES.columns, f"{row_error_type_sql(LINES)} AS fault"
    )
    job.for_each_batch(
        "line_validation",
        first_arrivals(line_stream, LINES.id),
        validate_and_write_batch,
    )
    job.run(follow)
    all_lines = union_by_name(
        [valid_table.read().selectExpr("*", "'ok' AS verdict"), quarantine_table.read()]
    )
    return all_lines.select(
        "order_item_id", "order_id", "product_id", "line_total", "verdict"
    )


def _find_rejected_lines(lines: DataFrame, shop: Shop) -> DataFrame:
    """Return the id and ``verdict`` of each invalid line, shuffling line keys rather than full rows.

    Only ids referenced by the batch are looked up, so a small batch does not shuffle the parent tables.
    Id range predicates are pushed down to the scans to skip unrelated files and row groups.
    """
    flagged_lines = lines
    for parent in (ORDERS, PRODUCTS):
        candidates = shop.stored(parent).filter(
            _build_id_range_predicate(lines, parent.id)
        )
        matched_rows = join_summary(
            candidates, lines.select(parent.id).distinct(), [parent.id], "left_semi"
        )
        matched_keys = matched_rows.selectExpr(
            parent.id, f"true AS in_{parent.name}"
        ).distinct()
        flagged_lines = join_summary(flagged_lines, matched_keys, [parent.id], "left")
    verdict_sql = """CASE WHEN fault IS NOT NULL THEN fault WHEN in_orders IS NULL THEN 'unknown_order'
        WHEN in_products IS NULL THEN 'unknown_product' END"""
    return flagged_lines.selectExpr(LINES.id, f"{verdict_sql} AS verdict").filter(
        "verdict IS NOT NULL"
    )


def _build_id_range_predicate(lines: DataFrame, column: str) -> str:
    """Build a SQL predicate covering all ids in ``column``, with one range per bit length to isolate outliers."""
    bit_length = expr(f"length(bin({column}))")
    ranges = (
        lines.filter(f"{column} IS NOT NULL")
        .groupBy(bit_length)
        .agg(F.min(column), F.max(column))
        .collect()
    )
    return (
        " OR ".join(
            f"{column} BETWEEN {min_id}L AND {max_id}L" for _, min_id, max_id in ranges
        )
        or "false"
    )
