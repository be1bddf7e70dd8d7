"""Exactly-once file ingestion into append-only tables, and helpers for running ``availableNow`` streams."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from brewline.session import temporary_defaults
from brewline.sources.evolving import EvolvingTable
from brewline.sources.files import (
    TIMESTAMP_MICROS_CONF,
    format_options,
    small_file_tuning,
    stream_files,
)
from brewline.sources.tables import Table
from brewline.sources.undeclared import read_deliveries, stream_paths
from brewline.sources.versions import Generations


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> None:
    """Process all data that has arrived since the last run, then stop."""
    with small_file_tuning(spark):
        writer.option("checkpointLocation", checkpoint_path).trigger(
            availableNow=True
        ).start().awaitTermination()


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_path: str,
    batch_fn: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``batch_fn`` on each micro-batch since the last run. A batch may be replayed after a failure.

    When ``mode`` is "update", each batch of an aggregation contains only the groups that changed.
    """
    _run_available_now(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode(mode).foreachBatch(batch_fn),
        checkpoint_path,
    )


@dataclass(frozen=True)
class StreamingTable:
    """An append-only table whose data and streaming checkpoint are always reset together.

    Both are stored in a numbered generation directory. A full refresh loads the next generation and
    then publishes it, so readers see the previous data until the load is complete.
    """

    spark: SparkSession
    path: str
    schema: StructType

    @property
    def generations(self) -> Generations:
        return Generations(self.spark, self.path)

    def append(self, stream_df: DataFrame) -> None:
        """Append rows from source files that the stream has not yet processed."""
        self._load(stream_df, self.generations.current())

    def full_refresh(self, stream_df: DataFrame) -> None:
        """Reload every file in the source directory into a new generation.

        An interrupted refresh is not resumed, because the source files may have been rewritten since.
        """
        self._load(stream_df, max(self.generations.begun(), default=0) + 1)

    def stored(self) -> Table:
        """Return the table for the current generation."""
        table = Table(
            self.spark, self.generations.rows(self.generations.current()), self.schema
        )
        table.create()
        return table

    def read(self) -> DataFrame:
        return self.stored().read()

    def _load(self, stream_df: DataFrame, generation: int) -> None:
        writer = stream_df.select(*self.schema.names).writeStream.format("parquet")
        checkpoint_path = f"{self.generations.folder(generation)}/checkpoint"
        with temporary_defaults(self.spark, TIMESTAMP_MICROS_CONF):
            _run_available_now(
                self.spark,
                writer.option("path", self.generations.rows(generation)),
                checkpoint_path,
            )
        self.generations.publish(generation)


def _ingest_undeclared(
    spark: SparkSession,
    landing_path: str,
    file_format: str,
    target: str,
    full_refresh: bool,
    run: int | None,
) -> EvolvingTable:
    """Ingest files without a declared schema, streaming only their paths to keep the checkpoint schema-independent."""
    format_options(file_format)
    generations = Generations(spark, target)
    generation = (
        max(generations.begun(), default=0) + 1
        if full_refresh
        else generations.current()
    )
    table = EvolvingTable(spark, generations.rows(generation))
    run = table.finished_runs + 1 if run is None else run

    def process_batch(paths_df: DataFrame, batch_id: int) -> None:
        table.append(
            read_deliveries(paths_df, file_format, landing_path), batch_id, run
        )

    with small_file_tuning(spark):
        for_each_batch(
            stream_paths(spark, landing_path),
            f"{generations.folder(generation)}/checkpoint",
            process_batch,
        )
    table.finish_run(run)
    generations.publish(generation)
    return table


def ingest_files(
    spark: SparkSession,
    landing_path: str,
    file_format: str,
    schema: StructType | None,
    target: str,
    full_refresh: bool = False,
    run: int | None = None,
) -> StreamingTable | EvolvingTable:
    """Append new CSV or Parquet files from ``landing_path`` to the table at ``target``.

    Hive-style ``name=value`` partition directories are read as columns. If both ``schema`` and ``run``
    are given, the ``ingest_run`` column records the run that added each row.

    Without a ``schema``, the table evolves to include every incoming column, matched by name, and records
    the ingesting run, numbered from 1. Parquet columns keep their types. Raw strings are inferred as the
    narrowest type that fits all values so far, and the type is widened when later values require it.
    """
    if schema is None:
        return _ingest_undeclared(
            spark, landing_path, file_format, target, full_refresh, run
        )
    with small_file_tuning(spark):
        stream_df = stream_files(spark, landing_path, schema, file_format)
    if run is not None:
        stream_df = stream_df.withColumn("ingest_run", lit(run))
    table = StreamingTable(spark, target, stream_df.schema)
    if full_refresh:
        table.full_refresh(stream_df)
    else:
        table.append(stream_df)
    return table
