"""Deterministic pseudorandom draws that depend only on a row's keys and a seed.

Unlike ``rand``, they are stable across repartitioning, task retries and added rows. Keys are hashed
by their bytes, so an int and a bigint of the same value give different draws. Null keys are skipped.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    cos,
    element_at,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    sqrt,
    struct,
    transform,
    try_add,
    try_multiply,
    when,
    zeroifnull,
)

from brewline.functions.columns import ColumnOrLiteral, as_column, clamp

Keys = Sequence[Column | str]

# These constants determine every draw; changing one alters existing samples and assignments.
DRAW_MODULUS = 2_147_483_647
NORMAL_SEED_STEP = 7919
REMAINDER_SEED_STEP = 31
TIER_SEED = 4321
SLOT_SEED = 9876
NOISE_STDDEV = 0.05
NOISE_LIMITS = (0.1, 2.0)
KEY_STRIDE = 100_000


def keyed_uniform(keys: Keys, seed: int) -> Column:
    """Draw a uniformly distributed value in [0, 1)."""
    return pmod(F.hash(*keys, lit(seed)), lit(DRAW_MODULUS)) / DRAW_MODULUS


def keyed_normal(keys: Keys, seed: int) -> Column:
    """Draw a standard normal value using the Box-Muller transform of two uniform draws."""
    radius = sqrt(-2 * log(greatest(keyed_uniform(keys, seed), lit(1e-10))))
    return radius * cos(math.tau * keyed_uniform(keys, seed + NORMAL_SEED_STEP))


def keyed_jitter(keys: Keys, stddev: ColumnOrLiteral = None, seed: int = 1) -> Column:
    """Draw a clamped Gaussian noise factor around 1.0. A null ``stddev`` falls back to the default."""
    resolved_stddev = coalesce(as_column(stddev), lit(NOISE_STDDEV))
    return clamp(1 + resolved_stddev * keyed_normal(keys, seed), *NOISE_LIMITS)


def bucket_assign(
    keys: Keys, shares: Sequence[float] = (0.80, 0.15, 0.04), seed: int = 42
) -> Column:
    """Assign rows to buckets 1, 2, ... according to ``shares``. Two extra buckets split the remainder evenly."""
    draw = keyed_uniform(keys, seed)
    bucket_cases = [
        when(draw < threshold, bucket)
        for bucket, threshold in enumerate(accumulate(shares), start=1)
    ]
    remainder_bucket = (
        floor(2 * keyed_uniform(keys, seed + REMAINDER_SEED_STEP)) + len(shares) + 1
    )
    return coalesce(*bucket_cases, remainder_bucket.cast("int"))


def tiered_slot(
    keys: Keys, pool_size: int = 2000, head_size: int = 80, head_share: float = 0.65
) -> Column:
    """Assign a slot from 1 to ``pool_size``, with ``head_share`` of the rows in the first ``head_size`` slots."""
    if not 1 <= head_size <= pool_size:
        raise ValueError("head must be from 1 to the size of the pool")
    draw = keyed_uniform(keys, SLOT_SEED)
    tail_slot = least(
        head_size + 1 + floor(draw * (pool_size - head_size)), lit(pool_size)
    )
    is_head = keyed_uniform(keys, TIER_SEED) < head_share
    return when(is_head, floor(draw * head_size) + 1).otherwise(tail_slot).cast("int")


def block_key(
    parent_id: ColumnOrLiteral, local_id: ColumnOrLiteral, stride: int = KEY_STRIDE
) -> Column:
    """Return the surrogate key ``parent_id * stride + local_id``, or null on 64-bit overflow."""
    return try_add(
        try_multiply(as_column(parent_id).cast("bigint"), lit(stride)),
        as_column(local_id),
    )


def _cumulative_weight_entry(option: Column, limit: Column) -> Column:
    return struct(option.alias("option"), limit.alias("limit"))


def cumulative_weights(options: Column, weights: Column) -> Column:
    """Pair each option with its cumulative weight, treating null weights as 0."""

    def cumulative_sum(index: Column) -> Column:
        return aggregate(
            F.slice(weights, 1, index + 1), lit(0.0), lambda acc, w: acc + zeroifnull(w)
        )

    return transform(
        options,
        lambda option, index: _cumulative_weight_entry(option, cumulative_sum(index)),
    )


def fixed_cumulative_weights(weights: Mapping[int | str, float]) -> Column:
    """Build a literal ``cumulative_weights`` array from a static mapping of options to weights."""
    entries = zip(weights, accumulate(map(float, weights.values())))
    return array(
        *[
            _cumulative_weight_entry(lit(option), lit(limit))
            for option, limit in entries
        ]
    )


def weighted_choice(cum_weights: Column, draw: Column) -> Column:
    """Select the first ``cumulative_weights`` option whose limit is at least ``draw``, falling back to the last."""
    first_match = get(F.filter(cum_weights, lambda entry: entry["limit"] >= draw), 0)
    return coalesce(first_match, element_at(cum_weights, -1))["option"]
