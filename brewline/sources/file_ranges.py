"""Per-file min/max statistics, stored alongside a clustered table for data skipping.

Parquet's own statistics let any reader skip the same rows, but only after opening every file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from brewline.sources.folders import Folder
from brewline.sources.tables import Table

# Hidden from table readers and overwritten together with the table's data.
RANGES_DIR = "_index/ranges"


def write_file_ranges(table: Table, columns: Sequence[str]) -> None:
    """Write each ``file_name`` with its ``row_count`` and the min (``least``) and max (``greatest``) of ``columns``."""
    min_values, max_values = (
        struct(*[agg_func(name).alias(name) for name in columns])
        for agg_func in (F.min, F.max)
    )
    by_file = table.read().groupBy(col("_metadata.file_name").alias("file_name"))
    ranges_df = by_file.agg(
        count("*").alias("row_count"),
        min_values.alias("least"),
        max_values.alias("greatest"),
    )
    ranges_df.write.parquet(f"{table.path}/{RANGES_DIR}")


def read_between(table: Table, column: str, low: object, high: object) -> DataFrame:
    """Read rows with ``column`` between ``low`` and ``high`` inclusive, pruning files by min/max statistics if available."""
    df = table.read()
    low = lit(low)
    high = lit(high)
    if Folder(table.spark, table.path).has(f"{RANGES_DIR}/_SUCCESS"):
        ranges_df = table.spark.read.parquet(f"{table.path}/{RANGES_DIR}")
        if column in ranges_df.schema["least"].dataType.names:
            overlapping_df = ranges_df.filter(
                (col("least")[column] <= high) & (col("greatest")[column] >= low)
            )
            paths = [
                f"{table.path}/{row.file_name}"
                for row in overlapping_df.select("file_name").collect()
            ]
            df = table.spark.read.schema(table.schema).parquet(*paths)
    return df.filter(col(column).between(low, high))
