"""Append Parquet files to a large number of ``key=value`` partitions on a local or mounted disk.

On these disks Hadoop spawns a process per directory and file unless its native library is available, and the
driver then commits the files serially. This module writes them with Arrow and commits them on the executors.
"""

import re
import shutil
import uuid
from collections.abc import Iterator
from itertools import groupby, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from brewline.sources.folders import Folder, resolve_filesystem

# Partition key types that need no escaping in paths, and column types that Arrow and Spark write identically.
KEY_TYPES = {"int", "bigint"}
COLUMN_TYPES = KEY_TYPES | {"boolean", "double", "string", "date", "timestamp"}
# Settings that the Arrow writer matches. A session with different values must use Spark's own writer.
PARQUET_WRITE_CONF = {
    "spark.sql.parquet.outputTimestampType": "timestamp_micros",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.files.maxRecordsPerFile": "0",
}
# Spark's partition value for a null key.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A file's path in the staging directory and its target path in the table.
MOVES_SCHEMA = "staged string, target string"
# Spark's writers treat paths literally, but its readers treat them as glob patterns.
GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
BYTES_PER_ROW_GROUP = 16 * 2**20


def can_add_files(df: DataFrame, path: str, key: str) -> bool:
    """Return whether ``add_files`` would write ``df`` the same way as Spark's own writer."""
    spark, types = df.sparkSession, dict(df.dtypes)
    schema_supported = (
        len(df.columns) == len(types) > 1
        and types.get(key) in KEY_TYPES
        and set(types.values()) <= COLUMN_TYPES
    )
    conf_matches = all(
        spark.conf.get(name).lower() == value
        for name, value in PARQUET_WRITE_CONF.items()
    )
    return (
        schema_supported
        and conf_matches
        and Folder(spark, path).uri.startswith("file:")
    )


def _split_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield the partition directory name and non-key columns for each run of consecutive rows with the same key."""
    for batch in batches:
        keys = pc.run_end_encode(batch[key])
        data = batch.select([name for name in batch.schema.names if name != key])
        for value, (start, end) in zip(
            keys.values.to_pylist(), pairwise([0, *keys.run_ends.to_pylist()])
        ):
            yield f"{key}={NULL_PARTITION if value is None else value}", data.slice(
                start, end - start
            )


def _iter_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into row groups of bounded size, so a skewed key is never fully loaded into memory."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BYTES_PER_ROW_GROUP:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _write_file(file: Path, groups: Iterator[pa.Table]) -> None:
    first_group = next(groups)
    with pq.ParquetWriter(
        file, first_group.schema, store_schema=False, write_page_checksum=True
    ) as writer:
        writer.write_table(first_group)
        for group in groups:
            writer.write_table(group)


def add_files(df: DataFrame, path: str, key: str) -> None:
    """Append ``df`` to a table partitioned by ``key``, writing one file per key value per Spark partition.

    Each task attempt writes to its own hidden staging directory. Files from successful attempts are committed only
    after all tasks succeed, so retries do not duplicate rows and a failure during staging adds none.
    """
    spark = df.sparkSession
    root = Path(resolve_filesystem(Folder(spark, path).uri)[1])
    staging_dir = root / f"_staged-{uuid.uuid4().hex}"
    manifest_uri = f"file:{staging_dir}/moves"

    def stage_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_id, moves = uuid.uuid4().hex, []
        (staging_dir / attempt_id).mkdir()
        for partition_dir, runs in groupby(
            _split_by_key(batches, key), lambda run: run[0]
        ):
            staged_path = f"{attempt_id}/{len(moves)}"
            _write_file(
                staging_dir / staged_path, _iter_row_groups(batch for _, batch in runs)
            )
            moves.append(
                {
                    "staged": staged_path,
                    "target": f"{partition_dir}/part-{attempt_id}-{len(moves)}.parquet",
                }
            )
        if moves:
            yield pa.RecordBatch.from_pylist(moves)

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for move in batch.to_pylist():
                target = root / move["target"]
                target.parent.mkdir(exist_ok=True)
                try:
                    (staging_dir / move["staged"]).rename(target)
                except FileNotFoundError:
                    # Another attempt of this task may have already moved the file.
                    if not target.exists():
                        raise
            yield batch

    staging_dir.mkdir(parents=True)
    try:
        df.sortWithinPartitions(key).mapInArrow(
            stage_files, MOVES_SCHEMA
        ).write.parquet(manifest_uri)
        moves_df = spark.read.schema(MOVES_SCHEMA).parquet(
            GLOB_CHARACTER.sub(r"\\\g<0>", manifest_uri)
        )
        moves_df.mapInArrow(commit_files, MOVES_SCHEMA).write.format("noop").mode(
            "append"
        ).save()
    finally:
        shutil.rmtree(staging_dir, ignore_errors=True)
    (root / "_SUCCESS").touch()
    spark.catalog.refreshByPath(path)
