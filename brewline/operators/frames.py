"""DataFrame reshaping: unions, splits, row expansion and column projection."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, least, lit, sequence, when

from brewline.functions.columns import ColumnOrLiteral, as_column
from brewline.operators.sizing import spread

EXPANSION_BLOCK = 100_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there are no feeds to combine")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply ``union_by_name``, adding a leading ``label_col`` that names each row's source DataFrame."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def select_dimension_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in order, without filtering or deduplicating. Raise ``ValueError`` if any is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"cannot promote a table that lacks {', '.join(missing)}")
    return df.select(*columns)


def evaluate_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Predicate pushdown inlines a projected expression into each filter, but the optimizer cannot
    push a filter on a generated column below its generator.
    """
    return df.withColumn(output_col, explode(array(expr)))


def flag_top_n(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column],
    id_cols: Sequence[str],
    flag_col: str,
) -> DataFrame:
    """Add ``flag_col``, true for the top ``n`` rows. ``id_cols`` break ties and must form a unique, non-null key.

    Each task computes its local top ``n`` and the global top ``n`` is joined back, which avoids
    sorting or shuffling the full table.
    """
    top_n = (
        df.orderBy(*order_by, *id_cols)
        .limit(n)
        .select(*id_cols, lit(True).alias(flag_col))
    )
    return df.join(top_n, list(id_cols), "left").select(
        *df.columns, col(flag_col).isNotNull().alias(flag_col)
    )


def split_top_n(
    df: DataFrame, n: int, order_by: Sequence[Column], id_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the top ``n`` rows and the remaining rows."""
    flagged = flag_top_n(df, n, order_by, id_cols, "_in_head")
    return flagged.filter(col("_in_head")).drop("_in_head"), flagged.filter(
        ~col("_in_head")
    ).drop("_in_head")


def update_where(
    df: DataFrame, condition: ColumnOrLiteral, values: Mapping[str, ColumnOrLiteral]
) -> DataFrame:
    """Update columns on rows matching ``condition``, preserving all rows and column types."""
    predicate = as_column(condition)
    updates = {
        name: when(
            predicate, as_column(value).cast(df.schema[name].dataType)
        ).otherwise(col(name))
        for name, value in values.items()
    }
    return df.withColumns(updates)


def expand_by_count(
    df: DataFrame, count: ColumnOrLiteral, seq_col: str, block: int = EXPANSION_BLOCK
) -> DataFrame:
    """Explode a row with count n into n rows, numbered 1 to n in ``seq_col``. A null count or n < 1 drops the row.

    Counts above ``block`` are first split into blocks and repartitioned across the cluster, which
    avoids oversized arrays and straggler tasks. Rows with smaller counts are not shuffled.
    """
    count = as_column(count)
    small_expanded = df.filter(count.between(1, block)).withColumn(
        seq_col, explode(sequence(lit(1), count))
    )
    block_starts = explode(sequence(lit(1), count, lit(block)))
    blocks = df.filter(count > block).withColumn("_start", block_starts)
    block_end = col("_start") + least(count - col("_start"), lit(block - 1))
    large_expanded = (
        spread(blocks)
        .withColumn(seq_col, explode(sequence("_start", block_end)))
        .drop("_start")
    )
    return small_expanded.unionByName(large_expanded)
