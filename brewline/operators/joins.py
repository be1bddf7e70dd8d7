"""Skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to a lookup table with one or a few rows per join key.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution splits skewed
    partitions across tasks, but only if both sides are shuffled for the join itself, and a lookup that
    was just grouped or deduplicated by the key would reuse that shuffle. Wrapping its keys in
    ``greatest(key, key)`` preserves their values and forces a separate shuffle for the join.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        lookup.withColumns({key: greatest(key, key) for key in join_keys}),
        join_keys,
        how,
    )


def hint_shuffle_hash(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a lookup too large to broadcast, so each task holds only its own partition.

    The large probe side is then streamed against that hash table without sorting or spilling.
    """
    return lookup.hint("shuffle_hash")


def flag_matches(df: DataFrame, other: DataFrame, on: str, flag_col: str) -> DataFrame:
    """Flag rows whose join key exists in ``other``. Duplicate keys never cause join fan-out."""
    distinct_keys = other.select(on).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, distinct_keys, on).select(
        *df.columns, col(flag_col).isNotNull().alias(flag_col)
    )
