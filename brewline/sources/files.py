"""Write, read and stream directories of CSV and Parquet files."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brewline.session import temporary_defaults
from brewline.sources.folders import Folder
from brewline.sources.key_folders import add_files, can_add_files

# Reads and writes share one dialect so that quotes, backslashes, leading and trailing whitespace,
# line breaks and microseconds round-trip. Empty strings are read back as null.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timeZone": "UTC",
}
# Parquet page checksums detect corruption even when there is no checksum sidecar file.
PARQUET_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}
FORMAT_OPTIONS = {"csv": CSV_OPTIONS, "parquet": PARQUET_OPTIONS}

# By default a stream ignores files more than a week older than the newest one it has seen, which would
# drop late-arriving files that keep their original modification time.
ANY_FILE_AGE = {"maxFileAge": "36500d"}
# Split a large backlog into several micro-batches so that an interruption loses only one batch of work.
MAX_BATCH_SIZE_OPTIONS = {"maxBytesPerTrigger": str(500 * 2**30)}

# Spark writes timestamps as INT96 by default, which is slow to encode.
TIMESTAMP_MICROS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# On a local or mounted disk Hadoop writes a checksum sidecar for every file, and without its native
# library it spawns a process for each. Other file systems ignore these options.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def small_file_tuning(spark: SparkSession) -> AbstractContextManager:
    """Temporarily tune the session to avoid excessive tasks when reading many small files or directories."""
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "256k",
    }
    return temporary_defaults(spark, settings)


def format_options(file_format: str) -> dict[str, str]:
    """Return the read and write options for a supported file format."""
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"unsupported format {file_format!r}; use one of {', '.join(FORMAT_OPTIONS)}"
        )
    return FORMAT_OPTIONS[file_format]


def save_table(
    df: DataFrame,
    path: str,
    file_format: str = "csv",
    *,
    single_file: bool = False,
    header: bool = True,
    mode: str = "overwrite",
) -> None:
    """Save ``df`` as a directory of CSV or Parquet files. Any other format raises ``ValueError``.

    ``single_file`` repartitions to a single partition, so use it only for small tables.
    """
    options = format_options(file_format) | ({} if header else {"header": "false"})
    output_df = df.repartition(1) if single_file else df
    output_df.write.format(file_format).options(**options).mode(mode).save(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str = "overwrite",
    keep_other_folders: bool = False,
) -> None:
    """Write ``df`` as Parquet, partitioned by the ``partition_by`` columns.

    An overwrite replaces all partitions, or with ``keep_other_folders`` only those present in ``df`` (dynamic
    partition overwrite). Rebalancing gives small partitions one file each and splits skewed keys across tasks.
    Appends and initial writes use ``add_files`` where possible, which has much less overhead per partition.
    """
    spark = df.sparkSession
    rebalanced_df = df.hint("rebalance", *partition_by)
    is_append_only = mode == "append" or (
        mode == "overwrite" and not Folder(spark, path).exists()
    )
    # File creation is slow regardless of row count, so even a small write should use every core.
    parallelism_conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    with temporary_defaults(spark, parallelism_conf | TIMESTAMP_MICROS_CONF):
        if (
            is_append_only
            and len(partition_by) == 1
            and can_add_files(rebalanced_df, path, *partition_by)
        ):
            add_files(rebalanced_df, path, *partition_by)
        else:
            writer = (
                rebalanced_df.write.partitionBy(*partition_by)
                .options(**NO_CHECKSUM_FILES)
                .mode(mode)
            )
            writer.option(
                "partitionOverwriteMode", "dynamic" if keep_other_folders else "static"
            ).parquet(path)


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read all rows under ``path``, with the columns in ``schema`` order."""
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(**format_options(file_format))
    )
    return reader.option("enforceSchema", "false").load(path).select(*schema.names)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the rows under ``path``, processing each file once. The directory is created if missing.

    A CSV header that does not match ``schema`` fails the batch instead of misaligning columns.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    batch_options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else MAX_BATCH_SIZE_OPTIONS
    )
    reader = reader.options(
        **format_options(file_format),
        **ANY_FILE_AGE,
        **batch_options,
        enforceSchema="false",
    )
    Folder(spark, path).create()
    return reader.load(path).select(*schema.names)
