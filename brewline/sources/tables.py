"""Parquet tables with writes that can be retried after a failure.

Each table assumes a single writer at a time.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.types import StructType

from brewline.operators.clustering import cluster_rows
from brewline.session import temporary_defaults
from brewline.sources.files import (
    PARQUET_OPTIONS,
    read_files,
    small_file_tuning,
    write_partitioned,
)
from brewline.sources.folders import Folder
from brewline.sources.versions import BlueGreenVersions

PERIOD_COLUMN = "period"
LAST_BATCH_COLUMN = "last_batch"
PUBLISHING_MARKER = "_PUBLISHING"
# Batches of up to this many rows probe the Parquet Bloom filters for their keys. Larger batches would
# read most files anyway, so they scan the key column instead. Both paths find the same matches.
MAX_PROBE_KEYS = 1000


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context. Lost partitions are recomputed."""
    # Let AQE coalesce the cached result, which would otherwise keep every shuffle partition regardless of size.
    with temporary_defaults(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder the columns of ``df`` to match ``schema``, raising ``ValueError`` if names or types differ."""
    if sorted(df.dtypes) != sorted(
        (field.name, field.dataType.simpleString()) for field in schema
    ):
        raise ValueError(
            f"the table holds {schema.simpleString()}, not {df.schema.simpleString()}"
        )
    return df.select(*schema.names)


def get_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, *keys: str
) -> DataFrame:
    """Deduplicate ``incoming_df`` on ``keys`` and return the rows with no match in ``existing_df``.

    Existing keys are first semi-joined to the incoming keys, so a small batch avoids shuffling them.
    """
    join_keys = list(keys)
    matched_keys_df = existing_df.select(*keys).join(
        incoming_df.select(*keys).distinct(), join_keys, "left_semi"
    )
    return incoming_df.dropDuplicates(join_keys).join(
        matched_keys_df, join_keys, "left_anti"
    )


def _bloom_filter_options(column: str) -> dict[str, str]:
    """Return options for adaptive row-group Bloom filters with few false positives even at ``MAX_PROBE_KEYS``."""
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.fpp#{column}": str(1e-4 / MAX_PROBE_KEYS),
        f"parquet.bloom.filter.candidates.number#{column}": "10",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(2**22),
    }


@dataclass(frozen=True)
class Table:
    """A Parquet directory with a declared schema."""

    spark: SparkSession
    path: str
    schema: StructType

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        Folder(self.spark, self.path).create()

    def read(self) -> DataFrame:
        return read_files(self.spark, self.path, self.schema)

    def overwrite(self, df: DataFrame) -> None:
        conform_to_schema(df, self.schema).write.mode("overwrite").parquet(self.path)

    def append(self, df: DataFrame, indexed: str | None = None) -> None:
        """Append rows, writing Bloom filters for the ``indexed`` column if given."""
        options = _bloom_filter_options(indexed) if indexed else {}
        conform_to_schema(df, self.schema).write.options(**options).mode(
            "append"
        ).parquet(self.path)

    def read_for(self, probe_df: DataFrame, indexed: str) -> DataFrame:
        """Read the rows matching ``probe_df`` on ``indexed``, or all rows if the probe exceeds ``MAX_PROBE_KEYS``."""
        probe_keys = [
            row[0]
            for row in probe_df.select(indexed).limit(MAX_PROBE_KEYS + 1).collect()
        ]
        return (
            self.read()
            if len(probe_keys) > MAX_PROBE_KEYS
            else self.read().filter(col(indexed).isin(probe_keys))
        )

    def append_new(self, df: DataFrame, key: str, *additional_keys: str) -> None:
        """Idempotently append one row per new key, with a Bloom filter on the ``key`` column."""
        self.create()
        with cached(conform_to_schema(df, self.schema)) as incoming_df:
            if incoming_df.count():
                self.append(
                    get_new_rows(
                        incoming_df,
                        self.read_for(incoming_df, key),
                        key,
                        *additional_keys,
                    ),
                    key,
                )


@dataclass(frozen=True)
class AtomicSwapTable:
    """A table that is always replaced in full. Readers see the previous version until the new one is complete."""

    spark: SparkSession
    path: str
    schema: StructType

    def stored(self) -> Table:
        """Return the current version of the table, which is empty until the first replacement."""
        versions = BlueGreenVersions(self.spark, self.path)
        table = Table(self.spark, versions.folder(versions.current()), self.schema)
        table.create()
        return table

    def read(self) -> DataFrame:
        return self.stored().read()

    def replace(
        self,
        df: DataFrame,
        cluster_by: Sequence[str] = (),
        num_files: int | None = None,
    ) -> Table:
        """Replace all rows and return the new version. Filters on any ``cluster_by`` column can skip most files."""
        if cluster_by:
            df = cluster_rows(df, cluster_by, num_files)
        versions = BlueGreenVersions(self.spark, self.path)
        next_version = versions.current() + 1
        table = Table(self.spark, versions.folder(next_version), self.schema)
        table.overwrite(df)
        versions.publish(next_version)
        return table


@dataclass(frozen=True)
class PeriodPartitionedTable:
    """A Parquet table partitioned by day or month and updated per partition.

    ``period`` is the date expression to partition by. It must never be null, and rows with the same
    key must map to the same partition. The cost of an update then depends only on the affected
    partitions, not on the length of the table's history.
    """

    spark: SparkSession
    path: str
    schema: StructType
    period: Column

    def read(self, periods: Sequence[date] | None = None) -> DataFrame:
        """Read all rows, or only the given ``periods`` without listing files in other partitions."""
        folder = Folder(self.spark, self.path)
        folder.create()
        subdirs = (
            [""]
            if periods is None
            else filter(folder.has, (f"{PERIOD_COLUMN}={period}" for period in periods))
        )
        reader = self.spark.read.schema(self.schema).options(
            **PARQUET_OPTIONS, recursiveFileLookup="true"
        )
        with small_file_tuning(self.spark):
            return reader.parquet(*[f"{self.path}/{subdir}" for subdir in subdirs])

    def periods_of(self, df: DataFrame) -> list[date]:
        """Collect the distinct periods in ``df``. The result is small, with at most one value per day or month."""
        return [row[0] for row in df.select(self.period).distinct().collect()]

    def append_new(self, df: DataFrame, key: str) -> list[date]:
        """Append one row per new ``key`` and return the periods in ``df``."""
        with cached(df.select(*self.schema.names)) as incoming_df:
            periods = self.periods_of(incoming_df)
            self._write(get_new_rows(incoming_df, self.read(periods), key), "append")
        return periods

    def replace_periods(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._write(df, "overwrite")

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite each partition affected by ``changes_df`` with ``merge_fn(existing_df, changes_df)``.

        ``merge_fn`` must be idempotent and process each partition independently.

        New partitions have no data at risk and are written directly. Overwriting an existing partition
        is not atomic, so those are staged first. If a run fails while publishing them, the next merge
        completes the publish before reading anything.
        """
        self._publish_staged()
        folder = Folder(self.spark, self.path)
        with cached(changes_df.select(*self.schema.names)) as incoming_df:
            affected_periods = self.periods_of(incoming_df)
            existing_periods = [
                period
                for period in affected_periods
                if folder.has(f"{PERIOD_COLUMN}={period}")
            ]
            in_existing_period = self.period.isin(existing_periods)
            if len(existing_periods) < len(affected_periods):
                self.replace_periods(
                    merge_fn(self.read([]), incoming_df.filter(~in_existing_period))
                )
            if existing_periods:
                self._staged().overwrite(
                    merge_fn(
                        self.read(existing_periods),
                        incoming_df.filter(in_existing_period),
                    )
                )
                folder.set_flag(PUBLISHING_MARKER)
        self._publish_staged()

    def add_totals(
        self, totals_df: DataFrame, keys: Sequence[str], batch_id: int
    ) -> None:
        """Add a micro-batch's totals to the existing totals with the same keys.

        The ``last_batch`` column records the latest batch applied to each row, making replays idempotent.
        """
        is_existing = col(LAST_BATCH_COLUMN).isNotNull()
        is_replay = F.max(LAST_BATCH_COLUMN) >= batch_id
        sum_exprs = {
            field: when(is_replay, F.sum(when(is_existing, col(field.name)))).otherwise(
                F.sum(field.name)
            )
            for field in self.schema
            if field.name not in (*keys, LAST_BATCH_COLUMN)
        }

        def merge_totals(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
            agg_exprs = [
                total.cast(field.dataType).alias(field.name)
                for field, total in sum_exprs.items()
            ]
            last_batch = greatest(F.max(LAST_BATCH_COLUMN), lit(batch_id)).alias(
                LAST_BATCH_COLUMN
            )
            return (
                existing_df.unionByName(batch_df)
                .groupBy(*keys)
                .agg(*agg_exprs, last_batch)
            )

        self.merge(
            totals_df.withColumn(LAST_BATCH_COLUMN, lit(None).cast("bigint")),
            merge_totals,
        )

    def _staged(self) -> Table:
        return Table(self.spark, f"{self.path}_staged", self.schema)

    def _publish_staged(self) -> None:
        folder = Folder(self.spark, self.path)
        if folder.is_raised(PUBLISHING_MARKER):
            self.replace_periods(self._staged().read())
            folder.set_flag(PUBLISHING_MARKER, raised=False)

    def _write(self, df: DataFrame, mode: str) -> None:
        output_df = df.select(*self.schema.names, self.period.alias(PERIOD_COLUMN))
        write_partitioned(
            output_df, self.path, [PERIOD_COLUMN], mode, keep_other_folders=True
        )


def split_and_replace_tables(
    df: DataFrame, path: str, split_by: str, schemas: Mapping[str, StructType]
) -> dict[str, Table]:
    """Replace several tables under ``path``, routing each row to the table named in its ``split_by`` column.

    A single write computes ``df`` only once and lets all the tables be published together.
    """
    versions = BlueGreenVersions(df.sparkSession, path)
    next_version = versions.current() + 1
    folder = versions.folder(next_version)
    # One concurrent writer per table avoids a sort in each task. Spark falls back to sorting on reaching the limit.
    with temporary_defaults(
        df.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(len(schemas) + 1)},
    ):
        df.write.partitionBy(split_by).option("partitionOverwriteMode", "static").mode(
            "overwrite"
        ).parquet(folder)
    tables = {
        name: Table(df.sparkSession, f"{folder}/{split_by}={name}", schema)
        for name, schema in schemas.items()
    }
    for table in tables.values():
        table.create()
    versions.publish(next_version)
    return tables
