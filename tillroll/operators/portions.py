"""Shuffle partition sizing and key salting based on row counts.

Spark coalesces shuffle partitions by compressed size. Narrow rows compress so well that a task can receive millions
of them, and buffers them again for every sort and hash table after the shuffle. Skew join detection also uses
compressed size, so a hot key with millions of narrow rows stays in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, pmod, struct

from tillroll.sources.scratch import materialize

ROWS_PER_TASK = 500_000

# Salt buckets are hash-partitioned across tasks. Keep them small so that collisions do not overload a task.
SALT_BUCKETS_PER_TASK = 10

Join = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]
"""A function that joins rows to a summary on the given columns."""


def estimate_task_count(rows: DataFrame) -> int | None:
    """Return the task count for about ``ROWS_PER_TASK`` rows each, or None if Spark's default is sufficient."""
    spark = rows.sparkSession
    default_tasks = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    num_tasks = ceil(rows.count() / ROWS_PER_TASK)
    return num_tasks if num_tasks > default_tasks else None


def is_evenly_distributed(rows: DataFrame, keys: Sequence[str], num_tasks: int) -> bool:
    """Return whether hash partitioning by ``keys`` gives every task at most twice ``ROWS_PER_TASK`` rows."""
    partition_sizes = rows.groupBy(pmod(F.hash(*keys), lit(num_tasks))).count()
    return partition_sizes.filter(col("count") > 2 * ROWS_PER_TASK).isEmpty()


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``_key`` that needs salting and its bucket count, ``_pieces``. There are only a few per task."""
    num_buckets = F.ceil(count("*") * SALT_BUCKETS_PER_TASK / ROWS_PER_TASK)
    hot_keys = (
        rows.groupBy(*keys).agg(num_buckets.alias("_pieces")).filter("_pieces > 1")
    )
    return materialize(hot_keys.select(struct(*keys).alias("_key"), "_pieces"))


def salted_join(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    join: Join,
    hot_keys: DataFrame,
    row_id: str,
    num_tasks: int,
) -> DataFrame:
    """Join in ``num_tasks`` balanced partitions, salting hot keys by row id and replicating their summary rows."""

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        # Struct equality treats null fields as equal, so rows with null keys are salted too.
        with_counts = df.join(
            broadcast(hot_keys), struct(*keys) == col("_key"), "left"
        ).fillna({"_pieces": 1})
        return with_counts.withColumn("_piece", expr(salt_expr)).drop("_key", "_pieces")

    join_keys = [*keys, "_piece"]
    salted_rows = add_salt(rows, f"pmod(xxhash64({row_id}), _pieces)").repartition(
        num_tasks, *join_keys
    )
    return join(
        salted_rows, add_salt(summary, "explode(sequence(0L, _pieces - 1))"), join_keys
    ).drop("_piece")
