"""Deterministic pseudorandom values derived from a row ID and a seed.

Unlike ``rand()``, results stay the same when a task is retried, the input is repartitioned or other
rows are added.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, log, when


def uniform(id_column: str, seed: int) -> Column:
    """Hash the ID and seed to a uniformly distributed value in the open interval (0, 1)."""
    return expr(
        f"(shiftrightunsigned(xxhash64({int(seed)}L, {id_column}), 12) + 0.5D) / {2**52}"
    )


def weighted_choice(random_value: Column, weights: Mapping) -> Column:
    """Select a key from ``weights`` with probability proportional to its weight, given a uniform ``random_value``."""
    if any(weight < 0 for weight in weights.values()) or sum(weights.values()) <= 0:
        raise ValueError(
            f"weights must not be negative and must not all be zero: {dict(weights)}"
        )
    cum_weights = list(accumulate(weights.values()))
    return coalesce(
        *(
            when(random_value < cum_weight / cum_weights[-1], option)
            for option, cum_weight in zip(weights, cum_weights)
        )
    )


def weighted_sampling_key(random_value: Column, weight: Column) -> Column:
    """Return a sort key for weighted sampling: the log of an exponential variate with rate ``weight``.

    Taking rows in ascending key order is equivalent to weighted random sampling without
    replacement (Efraimidis and Spirakis, 2006).
    """
    return log(-log(random_value) / weight)
