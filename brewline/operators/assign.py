"""Deterministic row sampling and assignment. The result for a row depends only on its own keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, zeroifnull

from brewline.functions import draws
from brewline.operators.joins import lookup_join
from brewline.operators.sizing import spread


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int = 1) -> DataFrame:
    """Sample about ``fraction`` of the non-null keys and return all their rows, with the uniform value as ``draw``."""
    with_draw = df.filter(col(key).isNotNull()).withColumn(
        "draw", draws.keyed_uniform([key], seed)
    )
    return with_draw.filter(col("draw") < fraction)


def weighted_assign(
    df: DataFrame,
    group_col: str,
    distributions: DataFrame,
    default_weights: Mapping[int | str, float],
    keys: draws.Keys,
    output_col: str = "option",
    seed: int = 1234,
) -> DataFrame:
    """Assign each row an option, sampled from the weighted distribution for its ``group_col``.

    ``distributions`` has one row per group, with the array columns ``options`` and ``weights``. Groups
    without one use ``default_weights``. Weights are not normalized; the last option gets the remainder.
    """
    group_cdfs = distributions.filter(F.size("options") > 0).select(
        group_col,
        draws.cumulative_weights(col("options"), col("weights")).alias("_ladder"),
    )
    default_cdf = draws.fixed_cumulative_weights(default_weights)
    choice = draws.weighted_choice(
        coalesce("_ladder", default_cdf), draws.keyed_uniform(keys, seed)
    )
    return lookup_join(df, group_cdfs, group_col).select(
        *df.columns, choice.alias(output_col)
    )


def tiered_assign(
    df: DataFrame,
    group_col: str,
    keys: draws.Keys,
    pool_size: int = 2000,
    head_size: int = 80,
    head_share: float = 0.65,
) -> DataFrame:
    """Assign each row a ``slot`` in its group's two-tier pool and a ``pool_key``. A null group is treated as 0."""
    with_slot = df.withColumn(
        "slot", draws.tiered_slot(keys, pool_size, head_size, head_share)
    )
    return with_slot.withColumn(
        "pool_key", draws.block_key(zeroifnull(group_col), "slot")
    )


def build_key_grid(
    parents: DataFrame,
    parent_key: str,
    output_col: str,
    size: int = 2000,
    stride: int = draws.KEY_STRIDE,
) -> DataFrame:
    """Return one row per parent and ``local_id`` from 1 to ``size``, with the reserved key in ``output_col``."""
    if not 1 <= size <= stride:
        raise ValueError(
            "the size must be from 1 to the stride, or the parents' blocks would overlap"
        )
    grid = spread(parents).withColumn("local_id", explode(sequence(lit(1), lit(size))))
    return grid.withColumn(output_col, draws.block_key(parent_key, "local_id", stride))
