"""Row numbers, ranks, running totals and rolling counts without a single-partition window.

A plain window sends each key to one task, or the whole table if there is no key. These operators
range-partition the rows into evenly sized partitions, regardless of key skew. Each partition is
processed independently, then offset by the totals of the preceding partitions. The partitions are
checkpointed because their boundaries are sampled and must not change between the two reads.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from brewline.functions.calendar import to_micros
from brewline.operators.joins import lookup_join
from brewline.sources.scratch import Store, checkpoint

# monotonically_increasing_id() stores the row's index within its partition in the low 33 bits.
ROW_IN_PARTITION_MASK = (1 << 33) - 1


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "position",
    store: Store = checkpoint,
) -> DataFrame:
    """Sort the rows and prepend a 1-based row number column. The sort key should be unique.

    Another ``store``, such as the more compact ``snapshot``, gives the same numbers but may not preserve row order.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_slice": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    partitioned = store(sorted_df.withColumns(position_cols))
    sizes = dict(partitioned.groupBy("_slice").count().collect())
    offsets = list(
        accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0))
            ),
            initial=1,
        )
    )
    position = lit(offsets)[col("_slice")] + col("_row").bitwiseAND(
        ROW_IN_PARTITION_MASK
    )
    return partitioned.select(position.alias(output_col), *df.columns)


def rank_rows(
    df: DataFrame, value_col: str, key: str, output_col: str = "rank"
) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a greater ``value_col``, which must not be null.

    The unique ``key`` allows a large group of ties to be split across partitions.
    """
    numbered = number_rows(df, [desc(value_col), key], "_position")
    ranks = numbered.groupBy(value_col).agg(F.min("_position").alias(output_col))
    return lookup_join(numbered, ranks, value_col).select(*df.columns, output_col)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum per key for each of ``totals``, including the current row.

    The keys must not be null, and the ordering must be unique within a key. Null values count as 0.
    """
    amounts = df.withColumns(
        {name: zeroifnull(amount) for name, amount in totals.items()}
    )
    partitioned = checkpoint(
        amounts.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )

    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = struct(*[F.sum(name).over(offset_window).alias(name) for name in totals])
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*[F.sum(name).alias(name) for name in totals])
        .select(
            *keys,
            "_slice",
            when(F.count("*").over(offset_window) > 0, offset).alias("_carry")
        )
        .filter(col("_carry").isNotNull())
    )

    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.sum(name).over(running_window) + zeroifnull(col("_carry")[name])
        for name in totals
    }
    return (
        partitioned.join(offsets, [*keys, "_slice"], "left")
        .withColumns(sums)
        .select(*amounts.columns)
    )


def rolling_counts(
    events: DataFrame, keys: Sequence[str], timestamp_col: str, duration: timedelta
) -> DataFrame:
    """Count the ``events`` per key and distinct timestamp ``t``, and the ``window_count`` in ``[t - duration, t]``.

    Each event is added at its timestamp and subtracted just after ``duration`` has elapsed, so the
    count is a running total whose cost is independent of the number of events in a window. Keys and
    timestamps must not be null.
    """
    event_micros = unix_micros(timestamp_col)
    count = col("events")
    window_entry = struct(event_micros.alias("_at"), lit(False).alias("_leaves"))
    window_exit = struct(
        (event_micros + to_micros(duration)).alias("_at"), lit(True).alias("_leaves")
    )
    event_counts = events.groupBy(*keys, timestamp_col).agg(
        F.count("*").alias("events")
    )
    changes = event_counts.select("*", inline(array(window_entry, window_exit)))
    delta = when(col("_leaves"), -count).otherwise(count)
    window_counts = running_totals(
        changes, keys, ["_at", "_leaves"], {"window_count": delta}
    )
    return window_counts.filter(~col("_leaves")).drop("_at", "_leaves")
