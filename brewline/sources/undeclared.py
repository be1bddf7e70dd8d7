"""Read CSV and Parquet files without a declared schema.

Spark applies one schema to all files in a read and matches CSV columns by position. Tasks therefore
inspect each file's header or footer first, and files with the same schema are then read together.
"""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import takewhile
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from brewline.sources.documents import BINARY_FILE_SCHEMA
from brewline.sources.files import ANY_FILE_AGE, format_options
from brewline.sources.folders import Folder, resolve_filesystem
from brewline.sources.schemas import STRING

# Limits the file paths collected to the driver per micro-batch. A larger backlog takes more batches.
FILES_PER_BATCH = 10_000
# Holds the raw text of a CSV record whose field count differs from its header.
MALFORMED_RECORD_COLUMN = "_malformed_record"
# Represents null in a Hive-style ``name=value`` partition directory.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Delivery(NamedTuple):
    """Rows read from files that share a schema. The ``untyped`` columns hold raw strings.

    ``texts`` contains every value of those columns at least once, and is cheaper to read for partition columns.
    """

    rows: DataFrame
    untyped: list[str]
    texts: DataFrame


def stream_paths(
    spark: SparkSession, landing_path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each file under ``landing_path`` once, without opening the files."""
    Folder(spark, landing_path).create()
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    reader = reader.options(
        **ANY_FILE_AGE, recursiveFileLookup="true", maxFilesPerTrigger=files_per_batch
    )
    return reader.load(landing_path).select("path")


def _read_file_columns(uri: str, file_format: str) -> tuple[list[str], bool]:
    """Return the CSV header names or Parquet column names and types, and whether the file may contain rows."""
    filesystem, path = resolve_filesystem(uri)
    if file_format == "parquet":
        with pq.ParquetFile(path, filesystem=filesystem) as file:
            return [
                f"{field.name} {field.type}" for field in file.schema_arrow
            ], file.metadata.num_rows > 0
    with io.TextIOWrapper(
        filesystem.open_input_stream(path), "utf-8-sig", errors="replace", newline=""
    ) as lines:
        return next(filter(None, csv.reader(lines)), []), True


def _disambiguate_column_names(header: list[str]) -> list[str]:
    """Suffix empty or duplicate (case-insensitive) column names with their position in the header."""
    unique_names = {MALFORMED_RECORD_COLUMN: MALFORMED_RECORD_COLUMN}
    for position, name in enumerate(header, 1):
        while not name or name.lower() in unique_names:
            name = f"{name or 'column'}_{position}"
        unique_names[name.lower()] = name
    return list(unique_names.values())[1:]


def _discover_partitions(path: str, landing_uri: str) -> tuple[str, tuple[str, ...]]:
    """Return the base path and column names of the Hive-style partition directories directly above a file."""
    folders = path.removeprefix(landing_uri).split("/")[1:-1]
    columns = [
        unquote(folder.partition("=")[0])
        for folder in takewhile(lambda folder: "=" in folder, folders[::-1])
    ]
    return (
        ("/".join([landing_uri, *folders[: -len(columns)]]), tuple(columns[::-1]))
        if columns
        else ("", ())
    )


def _read_partition_values(
    spark: SparkSession, paths: list[str], partition_columns: tuple[str, ...]
) -> DataFrame:
    """Return one row per path with the partition values parsed from its directory names."""
    raw_columns = [
        [path.split("/")[-2 - offset].partition("=")[2] for path in paths]
        for offset in reversed(range(len(partition_columns)))
    ]
    arrays = [
        pa.array(
            [None if value == NULL_PARTITION else unquote(value) for value in column],
            pa.string(),
        )
        for column in raw_columns
    ]
    return spark.createDataFrame(pa.table(arrays, list(partition_columns)))


def _read_file_group(
    spark: SparkSession,
    has_rows_by_path: dict[str, bool],
    file_format: str,
    header: list[str],
    base_path: str,
    partition_columns: tuple[str, ...],
) -> Delivery:
    """Read files that share a schema into one ``Delivery``. ``has_rows_by_path`` flags those that may contain rows."""
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in has_rows_by_path
    ]
    reader = spark.read.format(file_format).options(**format_options(file_format))
    if file_format == "csv":
        typed_fields, untyped_columns = [
            StructField(MALFORMED_RECORD_COLUMN, STRING)
        ], _disambiguate_column_names(header)
        reader = reader.option("columnNameOfCorruptRecord", MALFORMED_RECORD_COLUMN)
    else:
        typed_fields, untyped_columns = (
            spark.read.parquet(escaped_paths[0]).schema.fields,
            [],
        )
    existing_names = {
        name.lower() for name in [*untyped_columns, *StructType(typed_fields).names]
    }
    untyped_columns += [
        name for name in partition_columns if name.lower() not in existing_names
    ]
    if partition_columns:
        reader = reader.option("basePath", base_path)
    schema = StructType(
        [*typed_fields, *[StructField(name, STRING) for name in untyped_columns]]
    )
    df = reader.schema(schema).load(escaped_paths)
    if (
        file_format == "parquet"
        and untyped_columns
        and (
            non_empty_paths := [
                path for path, has_rows in has_rows_by_path.items() if has_rows
            ]
        )
    ):
        return Delivery(
            df,
            untyped_columns,
            _read_partition_values(spark, non_empty_paths, partition_columns),
        )
    return Delivery(df, untyped_columns, df)


def read_deliveries(
    paths_df: DataFrame, file_format: str, landing_path: str
) -> list[Delivery]:
    """Read a micro-batch from ``stream_paths`` into one ``Delivery`` per distinct schema and partition layout.

    Hive-style partition columns are read as untyped strings, like CSV columns.
    """
    spark = paths_df.sparkSession

    def read_file_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = [
                _read_file_columns(path, file_format)
                for path in batch["path"].to_pylist()
            ]
            enriched_batch = batch.append_column(
                "columns",
                pa.array([names for names, _ in metadata], pa.list_(pa.string())),
            )
            yield enriched_batch.append_column(
                "has_rows", pa.array([has_rows for _, has_rows in metadata], pa.bool_())
            )

    file_groups = defaultdict(dict)
    landing_uri = Folder(spark, landing_path).uri
    metadata_df = paths_df.mapInArrow(
        read_file_metadata, "path string, columns array<string>, has_rows boolean"
    )
    for path, columns, has_rows in sorted(metadata_df.collect()):
        if columns:
            file_groups[tuple(columns), *_discover_partitions(path, landing_uri)][
                path
            ] = has_rows
    return [
        _read_file_group(
            spark,
            has_rows_by_path,
            file_format,
            list(columns),
            base_path,
            partition_columns,
        )
        for (
            columns,
            base_path,
            partition_columns,
        ), has_rows_by_path in file_groups.items()
    ]
