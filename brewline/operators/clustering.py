"""Multi-column clustering for data skipping: a filter on any clustering column prunes most files.

Sorting by (a, b) only helps filters on a. Instead, each column is mapped to its quantile, which evens
out skew and gaps, and rows are sorted along a Hilbert curve over those quantiles (Skilling,
"Programming the Hilbert Curve", 2004). Any segment of the curve covers a compact region, so equal-sized
partitions span a narrow range of every column.
"""

from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    get,
    getbit,
    lit,
    rpad,
    shiftleft,
    shiftright,
    substring,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
)

# Each file spans about 2 ** FINER_BITS quantile buckets per column. A column has at most 2 ** MOST_BITS buckets.
FINER_BITS, MOST_BITS = 3, 12


def _to_sortable_double(value: Column, column_type: DataType) -> Column:
    """Map ``value`` to a monotonically non-decreasing double. Strings and binary use their first seven bytes."""
    if isinstance(column_type, (StringType, BinaryType)):
        value = conv(
            rpad(F.hex(substring(value.cast("binary"), 1, 7)), 14, "0"), 16, 10
        )
    elif isinstance(column_type, (DateType, TimestampNTZType)):
        value = value.cast("timestamp")
    return value.cast("double")


def _with_quantiles(
    df: DataFrame, columns: Sequence[str], axes: Sequence[str], bits: int
) -> DataFrame:
    """Bin each column into 2 ** ``bits`` quantile buckets and add the bucket indices as ``axes``. Nulls map to 0."""
    numeric_cols = {
        f"{axis}_value": _to_sortable_double(col(name), df.schema[name].dataType)
        for axis, name in zip(axes, columns)
    }
    bucketed = df.withColumns(numeric_cols | dict.fromkeys(axes, lit(0)))
    probabilities = [i / 2**bits for i in range(1, 2**bits)]
    quantiles = bucketed.approxQuantile(
        list(numeric_cols), probabilities, 2.0 ** -(bits + 2)
    )
    splits_by_axis = [lit(values).cast("array<double>") for values in quantiles]
    for step in (1 << bit for bit in reversed(range(bits))):
        bucketed = bucketed.withColumns(
            {
                axis: col(axis)
                + when(
                    get(splits, col(axis) + (step - 1)) < col(numeric_col), step
                ).otherwise(0)
                for axis, numeric_col, splits in zip(axes, numeric_cols, splits_by_axis)
            }
        )
    return bucketed.drop(*numeric_cols)


def with_hilbert_index(
    df: DataFrame, axes: Sequence[str], bits: int, output_col: str
) -> DataFrame:
    """Replace the ``bits``-bit integer coordinates in ``axes`` with their Hilbert curve index."""
    first_axis = col(axes[0])
    for bit_mask in (1 << bit for bit in range(bits - 1, 0, -1)):
        for axis in axes:
            is_set = col(axis).bitwiseAND(bit_mask) != 0
            swap_mask = when(is_set, 0).otherwise(
                first_axis.bitwiseXOR(col(axis)).bitwiseAND(bit_mask - 1)
            )
            new_first_axis = first_axis.bitwiseXOR(
                when(is_set, bit_mask - 1).otherwise(swap_mask)
            )
            df = df.withColumns(
                {axis: col(axis).bitwiseXOR(swap_mask)} | {axes[0]: new_first_axis}
            )
    gray_code = sum(
        shiftleft(getbit(axis, lit(bit)).cast("bigint"), bit * len(axes) + offset)
        for bit in range(bits)
        for offset, axis in enumerate(reversed(axes))
    )
    df = df.withColumn(output_col, gray_code).drop(*axes)
    for shift in (1 << bit for bit in range((bits * len(axes) - 1).bit_length())):
        df = df.withColumn(
            output_col, col(output_col).bitwiseXOR(shiftright(output_col, shift))
        )
    return df


def cluster_rows(
    df: DataFrame, columns: Sequence[str], num_files: int | None = None
) -> DataFrame:
    """Cluster rows into at most ``num_files`` similarly sized partitions, each spanning a narrow range of all ``columns``.

    Rows with equal values in all ``columns``, including nulls, share a partition. Without ``num_files``, Spark
    picks the partition count as for any shuffle. Rows are shuffled once; only quantiles are collected to the driver.
    """
    if not columns or (num_files is not None and num_files < 1):
        raise ValueError("give at least one column, and a positive number of files")
    sort_cols, indexed = list(columns), df
    if len(columns) > 1:
        num_partitions = num_files or int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        bits = min(
            ceil(log2(num_partitions) / len(columns)) + FINER_BITS,
            MOST_BITS,
            62 // len(columns),
        )
        axes = [f"_axis_{i}" for i in range(len(columns))]
        indexed = with_hilbert_index(
            _with_quantiles(df, columns, axes, bits), axes, bits, "_curve"
        )
        sort_cols.insert(0, "_curve")
    partitioned = (
        indexed.repartitionByRange(num_files, *sort_cols)
        if num_files
        else indexed.repartitionByRange(*sort_cols)
    )
    return partitioned.sortWithinPartitions(*sort_cols).drop("_curve")
