"""Ranks and running sums that avoid sorting an entire table or skewed group in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright, zeroifnull

from tillroll.functions.columns import alias_columns

LOG_BLOCK_RESOLUTION = 1024
MAX_QUANTILE_BLOCKS = 1024
PAGE_SIZE = 1000


def top_n_per_group(
    df: DataFrame,
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    For ``n`` up to 1,000, each task keeps only its local top rows before the shuffle, so group size
    does not matter.
    """
    if not partition_by:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    top_rows = df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {int(n)}")
    return top_rows.withColumn(rank_col, col(rank_col).cast("bigint"))


def with_running_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    block: Column,
    partition_by: Sequence[str] = (),
    **weights: str,
) -> DataFrame:
    """Add each weight's exclusive running sum (``<name>_before``) and total (``<name>_total``) per group.

    ``block`` splits the sorted rows into contiguous ranges. It must be non-decreasing in ``order_by`` order, and
    neither it nor the ``partition_by`` columns may be null. Each block is sorted independently, and only one
    subtotal per block goes through the group-wide window.
    """
    keys = [*partition_by, "_block"]
    bucketed = df.withColumn("_block", block)
    group_window = Window.partitionBy(*partition_by)
    preceding_blocks = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = bucketed.groupBy(keys).agg(
        *alias_columns(**{name: f"sum({weight})" for name, weight in weights.items()})
    )
    offsets = subtotals.select(
        *keys,
        *(
            zeroifnull(F.sum(name).over(preceding_blocks)).alias(f"{name}_before")
            for name in weights
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in weights),
    )
    return bucketed.join(offsets, keys).withColumns(
        {
            f"{name}_before": col(f"{name}_before")
            + zeroifnull(expr(f"sum({weight})").over(preceding_rows))
            for name, weight in weights.items()
        }
    )


def value_ranks(
    df: DataFrame, value_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``ties``, ``rows_before`` and ``rows_total`` for each distinct non-null integer in ``value_col``."""
    counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*partition_by, value_col)
        .agg(expr("count(*) AS ties"))
    )
    return with_running_sums(
        counts, [value_col], log_block(value_col), partition_by, rows="ties"
    )


def log_block(value_col: str) -> Column:
    """Return a log-scale block id for bucketing distinct amounts and counts.

    Each block spans about 0.1% of its values' magnitude, so the full 64-bit range needs fewer than 100,000 blocks.
    """
    return expr(
        f"CAST(signum({value_col}) * log1p(abs(double({value_col}))) * {LOG_BLOCK_RESOLUTION} AS INT)"
    )


def with_quantile_block(df: DataFrame, value_col: str) -> DataFrame:
    """Add a ``block`` column that buckets ids by quantile, with about one equal-sized block per shuffle partition."""
    num_blocks = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MAX_QUANTILE_BLOCKS,
    )
    quantiles = df.approxQuantile(
        value_col, [i / num_blocks for i in range(num_blocks)], 0.25 / num_blocks
    ) or [0.0]
    splits = [-math.inf, *sorted(set(quantiles)), math.inf]
    return Bucketizer(splits=splits, inputCol=value_col, outputCol="block").transform(
        df
    )


def explode_ranges(df: DataFrame, start: str, end: str, output_col: str) -> DataFrame:
    """Emit one row per integer from ``start`` to ``end`` inclusive, paging long ranges to spread them across tasks."""
    pages = df.filter(f"{start} <= {end}").selectExpr(
        "*", f"explode(sequence({start}, {end}, {PAGE_SIZE})) AS _page"
    )
    explode_expr = f"explode(sequence(_page, least(_page + {PAGE_SIZE - 1}, {end}))) AS {output_col}"
    # Pages are small until exploded, so set the partition count explicitly to stop AQE from coalescing them.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pages.repartition(num_partitions, *pages.columns).selectExpr(
        *df.columns, explode_expr
    )


def renumber_consecutively(materialized: DataFrame, id_col: str) -> DataFrame:
    """Renumber a materialized ``monotonically_increasing_id`` column consecutively from 1, using per-partition counts."""
    partition_id = shiftright(id_col, 33).alias("_partition")
    preceding_partitions = Window.orderBy("_partition").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        materialized.groupBy(partition_id)
        .agg(*alias_columns(rows="count(*)", first=f"min({id_col})"))
        .select(
            "_partition",
            (
                zeroifnull(F.sum("rows").over(preceding_partitions)) + 1 - col("first")
            ).alias("_shift"),
        )
    )
    with_offsets = materialized.select("*", partition_id).join(offsets, "_partition")
    return with_offsets.withColumn(id_col, col(id_col) + col("_shift")).select(
        materialized.columns
    )
