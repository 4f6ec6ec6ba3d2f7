"""Make names unique by assigning numeric suffixes in id order.

A row's suffix is normally the number of earlier rows with the same name, which can be computed in parallel.
This fails only when a name such as 'kim1' collides with 'kim' plus suffix 1. Only stems with such collisions are
replayed sequentially, using one row per consecutive run of the same name. Rows with a stem's most frequent name
(``leader``) are excluded: the replay determines which suffixes they skip, and a running sum applies the offsets.
"""

from __future__ import annotations

from collections import Counter
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit, rtrim

from tillroll.functions.columns import alias_columns
from tillroll.operators.combine import join_summary, union_by_name
from tillroll.operators.ranking import with_running_sums, with_quantile_block
from tillroll.sources.scratch import materialize

SUFFIXED_NAME = "concat(name, IF(suffix = 0, '', string(suffix)))"
DIGITS = "0123456789"
FAMILY_KEYS = ["space", "stem"]
SUFFIXES_PER_BLOCK = 1000


def assign_unique_suffixes(df: DataFrame) -> DataFrame:
    """Assign each ``name`` the smallest ``suffix`` that avoids a collision with any lower ``id`` in its ``space``."""
    bucketed = with_quantile_block(df, "id").withColumn(
        "stem", rtrim("name", lit(DIGITS))
    )
    running_counts = with_running_sums(
        bucketed, ["id"], expr("int(block)"), ["space", "name"], namesakes="1"
    )
    candidates = materialize(
        running_counts.selectExpr(*bucketed.columns, "namesakes_before AS suffix")
    )
    name_counts = candidates.groupBy(*FAMILY_KEYS, expr(SUFFIXED_NAME)).count()
    colliding_stems = materialize(
        name_counts.where("count > 1").select(FAMILY_KEYS).distinct()
    )
    output_cols = [*df.columns, "suffix"]
    if colliding_stems.isEmpty():
        return candidates.select(output_cols)
    collision_free = candidates.join(colliding_stems, FAMILY_KEYS, "left_anti").select(
        output_cols
    )
    return collision_free.union(
        _adjust_for_skipped_suffixes(
            candidates.join(colliding_stems, FAMILY_KEYS, "left_semi")
        ).select(output_cols)
    )


def _adjust_for_skipped_suffixes(candidates: DataFrame) -> DataFrame:
    """Increase each row's ``suffix`` by the number of suffixes skipped before it."""

    def count_skipped_suffixes(runs: pd.DataFrame) -> pd.DataFrame:
        namespace, leader, leader_total = runs[
            ["space", "leader", "leading_total"]
        ].iloc[0]
        next_suffix = Counter()
        skips = Counter()
        leader_skips = []
        # Min-heap of the leader's upcoming suffixes that other names have already taken.
        reserved_suffixes = []

        def is_taken(candidate: str) -> bool:
            split_points = [
                i
                for i in range(len(candidate.rstrip(DIGITS)), len(candidate))
                if candidate[i] != "0"
            ]
            return next_suffix[candidate] > 0 or any(
                int(candidate[i:]) < next_suffix[candidate[:i]] for i in split_points
            )

        def advance_leader(row_count: int) -> None:
            while (
                reserved_suffixes
                and reserved_suffixes[0] - len(leader_skips) < row_count
            ):
                leader_skips.append(heappop(reserved_suffixes) - len(leader_skips))
            next_suffix[leader] = row_count + len(leader_skips)

        runs = runs.sort_values("first_id")
        for name, first_suffix, run_length, leader_rows_before in zip(
            runs.name, runs.first_suffix, runs.claims, runs.leading_before
        ):
            advance_leader(leader_rows_before)
            for initial_suffix in range(first_suffix, first_suffix + run_length):
                while is_taken(candidate := f"{name}{next_suffix[name] or ''}"):
                    next_suffix[name] += 1
                    skips[name, initial_suffix] += 1
                next_suffix[name] += 1
                if candidate.startswith(leader) and not candidate.startswith(
                    f"{leader}0"
                ):
                    heappush(
                        reserved_suffixes, int(candidate.removeprefix(leader) or 0)
                    )
        advance_leader(int(leader_total))
        skips.update((leader, initial_suffix) for initial_suffix in leader_skips)
        rows = [(namespace, *key, skip_count) for key, skip_count in skips.items()]
        return pd.DataFrame(rows, columns=["space", "name", "suffix", "skipped"])

    schema = "space string, name string, suffix bigint, skipped bigint"
    skips = materialize(
        _non_leader_runs(candidates)
        .groupBy(FAMILY_KEYS)
        .applyInPandas(count_skipped_suffixes, schema)
    )
    events = union_by_name([candidates.withColumn("skipped", lit(0)), skips])
    block = expr(f"suffix DIV {SUFFIXES_PER_BLOCK}")
    with_offsets = with_running_sums(
        events, ["suffix", desc("skipped")], block, ["space", "name"], skips="skipped"
    )
    return with_offsets.where("skipped = 0").withColumn(
        "suffix", expr("suffix + skips_before")
    )


def _non_leader_runs(candidates: DataFrame) -> DataFrame:
    """Return the consecutive runs of each non-``leader`` name, with the leader's preceding and total row counts."""
    leaders = candidates.groupBy(FAMILY_KEYS).agg(
        *alias_columns(leader="max(struct(suffix, name)).name")
    )
    with_leader = materialize(join_summary(candidates, leaders, FAMILY_KEYS))
    running_counts = with_running_sums(
        with_leader,
        ["id"],
        expr("int(block)"),
        FAMILY_KEYS,
        claims="1",
        leading="int(name = leader)",
    )
    non_leaders = running_counts.where("name <> leader").withColumn(
        "others_before", expr("claims_before - suffix")
    )
    runs = non_leaders.groupBy(
        *FAMILY_KEYS,
        "name",
        "others_before",
        "leader",
        "leading_before",
        "leading_total",
    )
    return runs.agg(
        *alias_columns(
            first_id="min(id)", first_suffix="min(suffix)", claims="count(*)"
        )
    )
