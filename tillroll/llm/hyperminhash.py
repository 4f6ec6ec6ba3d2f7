"""HyperMinHash sketches (Yu and Weber, 2020): MinHash with each minimum stored as a compact floating-point number.

A set's hashes are partitioned into buckets. Each bucket's 16-bit register stores the leading-zero count of its
minimum hash and the ten bits after the first set bit. Short registers sometimes collide by chance, so the
estimate subtracts the expected number of collisions for sets of the given sizes.

A small set leaves buckets empty, and empty bands would make every pair of small sets a candidate. Sketches are
therefore densified (Shrivastava, 2017): an empty bucket copies the register of a non-empty one, and is flagged
so that it is used for banding but excluded from the estimate.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.arrays import splitmix64

NUM_BUCKETS = 256
MANTISSA_BITS = 10
MAX_LEADING_ZEROS = 30
DENSIFIED_FLAG = 1 << 15
MAX_FALSE_NEGATIVE_RATE = 1e-5
ESTIMATE_MARGIN = 5.5
"""Number of standard errors by which an estimate may fall below the threshold and still be verified."""

# Row i gives the source bucket that each empty bucket tries on attempt i, in a fixed random order of all buckets.
_DENSIFICATION_ORDER = (
    splitmix64(np.arange(NUM_BUCKETS * NUM_BUCKETS))
    .reshape(NUM_BUCKETS, NUM_BUCKETS)
    .argsort(axis=0)
)

# Boundaries, as fractions of the hash space, that split each leading-zero count into four ranges. Within a range,
# all mantissas are about equally likely.
_RANGES = np.append(
    np.outer(0.5 ** np.arange(MAX_LEADING_ZEROS + 1), [1, 7 / 8, 6 / 8, 5 / 8]), 0
)
_MANTISSAS_PER_RANGE = (1 << MANTISSA_BITS) // 4


def build_sketches(
    hashes: np.ndarray, set_indices: np.ndarray, num_sets: int
) -> np.ndarray:
    """Build one row of registers per set from 64-bit element ``hashes`` and their ``set_indices``."""
    bits = 53
    minima = np.full(num_sets * NUM_BUCKETS, 1 << bits, np.uint64)
    np.minimum.at(
        minima,
        set_indices * NUM_BUCKETS + (hashes % NUM_BUCKETS).astype(np.int64),
        hashes >> 64 - bits,
    )
    fraction, exponent = np.frexp(np.maximum(minima, 1).astype(np.float64))
    leading_zeros = np.minimum(bits - exponent, MAX_LEADING_ZEROS)
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    # An empty bucket has -1 leading zeros and no mantissa, so its register is 0.
    return _densify(
        ((leading_zeros + 1) << MANTISSA_BITS | mantissa)
        .astype(np.uint16)
        .reshape(num_sets, NUM_BUCKETS)
    )


def choose_lsh_params(threshold: float) -> tuple[int, int]:
    """Return (band count, band size) for the largest bands that meet ``MAX_FALSE_NEGATIVE_RATE`` at the threshold."""
    sizes = [
        size
        for size in range(1, NUM_BUCKETS + 1)
        if (1 - threshold**size) ** (NUM_BUCKETS // size) <= MAX_FALSE_NEGATIVE_RATE
    ]
    if not 0 < threshold <= 1 or not sizes:
        raise ValueError(
            f"a similarity of {threshold} cannot be searched with {NUM_BUCKETS} buckets"
        )
    return NUM_BUCKETS // max(sizes), max(sizes)


def band_keys(registers: np.ndarray, threshold: float) -> np.ndarray:
    """Return one 64-bit key per band for each sketch."""
    num_bands, band_size = choose_lsh_params(threshold)
    indexed_registers = registers[:, : num_bands * band_size] + (
        np.arange(num_bands * band_size) << 16
    )
    return (
        splitmix64(indexed_registers)
        .reshape(len(registers), num_bands, band_size)
        .sum(axis=2)
        .view(np.int64)
    )


def register_probabilities(set_sizes: np.ndarray) -> np.ndarray:
    """Return, for each set size, the probability that a bucket's register falls in each of the ``_RANGES``."""
    return np.diff(
        np.exp(np.outer(set_sizes, np.log1p(-_RANGES / NUM_BUCKETS))), axis=1
    ).astype(np.float32)


def estimate_jaccard(
    sketch: np.ndarray,
    sketch_probs: np.ndarray,
    other_sketches: np.ndarray,
    other_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected similarity to each of ``other_sketches`` and the number of buckets compared."""
    non_empty = sketch < DENSIFIED_FLAG
    num_matching = np.count_nonzero((other_sketches == sketch) & non_empty, axis=1)
    num_compared = np.count_nonzero(
        (other_sketches < DENSIFIED_FLAG) | non_empty, axis=1
    )
    expected_collisions = (
        other_probs @ sketch_probs * NUM_BUCKETS / _MANTISSAS_PER_RANGE
    )
    return (num_matching - expected_collisions) / num_compared, num_compared


def may_reach_threshold(
    threshold: float, estimate: np.ndarray, num_compared: np.ndarray
) -> np.ndarray:
    """Return whether each estimate could reach the threshold, allowing for sampling error."""
    return (
        estimate
        + (ESTIMATE_MARGIN * np.sqrt(threshold * (1 - threshold) * num_compared) + 1)
        / num_compared
        >= threshold
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    densified = registers.copy()
    row, bucket = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for source_buckets in _DENSIFICATION_ORDER:
        if not len(row):
            break
        source_registers = registers[row, source_buckets[bucket]]
        densified[row, bucket] = source_registers | DENSIFIED_FLAG
        still_empty = np.flatnonzero(source_registers == 0)
        row = row[still_empty]
        bucket = bucket[still_empty]
    return densified
