"""Size estimates and repartitioning based on a table's current or expected size."""

from pyspark.sql import DataFrame

# Below this input size per core, a Parquet table may have too few row groups to use every core.
BYTES_PER_CORE = 32 * 2**20
# Rows take roughly 50 times their Parquet size in memory while a task groups and sorts them.
BYTES_PER_GROUPING_TASK = 4 * 2**20
# Spark's default size estimate for a table without statistics.
UNKNOWN_SIZE = 2**63 - 1


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_grouping_partitions(df: DataFrame) -> int:
    """Estimate the partition count that bounds the groups per task when ``df`` has nearly one group per row.

    Uses the size of the source tables, because Spark estimates a join's size as the product of its inputs.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    if size_bytes >= UNKNOWN_SIZE:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism, size_bytes // BYTES_PER_GROUPING_TASK + 1
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores before a step that multiplies the row count.

    Spark sizes tasks by their input, so a small table that explodes into a large one would
    otherwise be processed by a single task.
    """
    spark = df.sparkSession
    num_partitions = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true":
        # The cluster may not have scaled up yet.
        num_partitions = max(
            num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    return df.repartition(num_partitions)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition rows that are expensive to parse, unless the table is already large enough to use every core."""
    is_small = (
        estimate_size_bytes(df)
        < df.sparkSession.sparkContext.defaultParallelism * BYTES_PER_CORE
    )
    return spread(df) if is_small else df
