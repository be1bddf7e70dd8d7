"""Write binary documents to landing directories and ingest new files from them."""

import fnmatch
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, substring_index

from brewline.operators.sizing import spread
from brewline.sources.files import ANY_FILE_AGE, MAX_BATCH_SIZE_OPTIONS, stream_files
from brewline.sources.folders import Folder, resolve_filesystem
from brewline.sources.schemas import BIGINT, STRING, struct

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Relative to the landing directory. Holds one Parquet manifest per batch of files written by a task.
MANIFESTS_DIR = "_deliveries/manifests"
LISTING_SCHEMA = struct(source_file=STRING, size=BIGINT)
# File name and path relative to the landing directory.
ARRIVALS_SCHEMA = struct(source_file=STRING, file=STRING)
# Names that Spark's readers treat as hidden files or in-progress copies.
HIDDEN_NAME_PATTERN = re.compile(r"\A\.|\A_[^=]*\Z|\._COPYING_\Z")
NAMES_PER_BATCH = 10_000
BYTES_PER_BATCH = 4 * 2**20


def land_documents(files_df: DataFrame, path: str) -> int:
    """Write each row's ``content`` to ``path`` under its ``file_name`` and return the number of files written.

    Tasks write to a hidden temporary file and then rename it, so readers never see partial files and
    task retries are idempotent. A manifest is written after each batch of files.
    """
    uri = Folder(files_df.sparkSession, path).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(uri)
        filesystem.create_dir(f"{root}/_partial")
        filesystem.create_dir(f"{root}/{MANIFESTS_DIR}")
        temp_path = f"{root}/_partial/{uuid.uuid4().hex}"
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if "/" in name or name in ("", ".", ".."):
                    raise ValueError(f"{name!r} is not a plain file name")
                with filesystem.open_output_stream(temp_path, compression=None) as out:
                    out.write(content.as_buffer())
                filesystem.move(temp_path, f"{root}/{name}")
            manifest = pa.table(
                [batch["file_name"], pc.binary_length(batch["content"]).cast("int64")],
                LISTING_SCHEMA.names,
            )
            pq.write_table(manifest, temp_path, filesystem=filesystem)
            filesystem.move(
                temp_path, f"{root}/{MANIFESTS_DIR}/{uuid.uuid4().hex}.parquet"
            )
            yield pa.record_batch({"files": [batch.num_rows]})

    counts_df = files_df.select("file_name", "content").mapInArrow(
        write_partition, "files bigint"
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0


def scan_documents(
    spark: SparkSession, path: str, glob: str = "*.pdf", stream: bool = True
) -> DataFrame:
    """Return ``source_file``, ``content`` and ``ingested_at`` for the files that match ``glob``.

    Spark's reader skips empty and hidden files. An empty upload is still an attempt to submit a
    report, so ``stream_skipped_files`` and ``list_skipped_files`` pick those up.
    """
    reader = (
        spark.readStream.options(**ANY_FILE_AGE, **MAX_BATCH_SIZE_OPTIONS)
        if stream
        else spark.read
    )
    files_df = (
        reader.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", glob)
        .load(path)
    )
    return files_df.select(
        substring_index("path", "/", -1).alias("source_file"),
        "content",
        current_timestamp().alias("ingested_at"),
    )


def _compile_glob(glob: str) -> re.Pattern:
    """Compile a Spark glob to a regex. Unlike ``fnmatch``, Spark's syntax supports escapes and ``{a,b}``."""
    parts, depth = [], 0
    for token in re.findall(r"\\.|\[[^\]]+\]|.", glob, re.DOTALL):
        replacements = {"*": ".*", "?": ".", "{": "(?:"} | (
            {",": "|", "}": ")"} if depth else {}
        )
        depth = max(depth + (token == "{") - (token == "}"), 0)
        parts.append(
            re.sub(r"\A\[!", "[^", token)
            if token[0] == "["
            else replacements.get(token, re.escape(token[-1]))
        )
    return re.compile("".join(parts), re.DOTALL)


def _iter_children(filesystem: fs.FileSystem, path: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(name, is_dir)`` for each entry. Local and mounted directories are listed lazily to bound memory use."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(path) as entries:
            yield from ((entry.name, entry.is_dir()) for entry in entries)
    else:
        yield from (
            (entry.base_name, not entry.is_file)
            for entry in filesystem.get_file_info(fs.FileSelector(path))
        )


def list_documents(spark: SparkSession, path: str, glob: str = "*.pdf") -> DataFrame:
    """List non-hidden files matching ``glob`` as ``ARRIVALS_SCHEMA`` rows, recursing into ``name=value`` partitions.

    A directory listing cannot be split, so a single task emits the names in batches. It opens no
    files and, unlike ``scan_documents``, sends no file metadata to the driver.
    """
    uri = Folder(spark, path).uri
    pattern = _compile_glob(glob)

    def walk(
        filesystem: fs.FileSystem, root: str, prefix: str = ""
    ) -> Iterator[dict[str, str]]:
        for name, is_dir in _iter_children(filesystem, f"{root}/{prefix}"):
            if HIDDEN_NAME_PATTERN.search(name):
                continue
            if is_dir and "=" in name:
                yield from walk(filesystem, root, f"{prefix}{name}/")
            elif not is_dir and pattern.fullmatch(name):
                yield {"source_file": name, "file": prefix + name}

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = walk(*resolve_filesystem(uri))
        while batch := list(islice(matches, NAMES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch)

    return spark.range(1, numPartitions=1).mapInArrow(list_files, ARRIVALS_SCHEMA)


def read_documents(arrivals_df: DataFrame, path: str) -> DataFrame:
    """Read the files in ``arrivals_df`` in parallel, skipping any that are empty or no longer exist.

    Takes ``ARRIVALS_SCHEMA`` rows and returns the same columns as ``scan_documents``.
    """
    uri = Folder(arrivals_df.sparkSession, path).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(uri)
        buffer, buffered_bytes = [], 0
        for arrival in (row for batch in batches for row in batch.to_pylist()):
            with suppress(FileNotFoundError), filesystem.open_input_file(
                f"{root}/{arrival['file']}"
            ) as file:
                if content := file.read():
                    buffer.append(
                        {"source_file": arrival["source_file"], "content": content}
                    )
                    buffered_bytes += len(content)
            if buffered_bytes >= BYTES_PER_BATCH or len(buffer) >= NAMES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    documents_df = spread(arrivals_df).mapInArrow(
        read_partition, "source_file string, content binary"
    )
    return documents_df.withColumn("ingested_at", current_timestamp())


def has_manifests(spark: SparkSession, path: str) -> bool:
    """Return whether ``land_documents`` has created a manifest directory under ``path``."""
    return Folder(spark, path).has(MANIFESTS_DIR)


def stream_skipped_files(
    spark: SparkSession, path: str, glob: str = "*.pdf"
) -> DataFrame:
    """Stream ``source_file`` and ``size`` for matching files that ``scan_documents`` skips, reading only new manifests."""
    name = col("source_file")
    landed_df = stream_files(spark, f"{path}/{MANIFESTS_DIR}", LISTING_SCHEMA).filter(
        name.rlike(rf"\A{fnmatch.translate(glob)}")
    )
    return landed_df.filter((col("size") == 0) | name.rlike(r"\A[_.]"))


def list_skipped_files(
    spark: SparkSession, path: str, glob: str = "*.pdf"
) -> DataFrame:
    """List empty and hidden files that match ``glob``, with the same columns as ``stream_skipped_files``.

    Covers files that arrived without a manifest, at the cost of a full directory listing.
    """
    uri = Folder(spark, path).uri

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(uri)
        files = (
            entry
            for entry in filesystem.get_file_info(fs.FileSelector(root))
            if entry.is_file
        )
        skipped = (
            entry
            for entry in files
            if entry.size == 0 or entry.base_name.startswith(("_", "."))
        )
        if sizes := {
            entry.base_name: entry.size
            for entry in skipped
            if fnmatch.fnmatchcase(entry.base_name, glob)
        }:
            yield pa.record_batch(
                {"source_file": list(sizes), "size": list(sizes.values())}
            )

    return spark.range(1, numPartitions=1).mapInArrow(list_files, LISTING_SCHEMA)


def read_listed_files(listing_df: DataFrame, path: str) -> DataFrame:
    """Read the skipped files in ``listing_df`` in parallel, returning the same columns as ``scan_documents``."""
    uri = Folder(listing_df.sparkSession, path).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(uri)
        for batch in batches:
            for name in batch["source_file"].to_pylist():
                with filesystem.open_input_file(f"{root}/{name}") as file:
                    yield pa.record_batch(
                        {"source_file": [name], "content": [file.read()]}
                    )

    non_empty_df = spread(listing_df.filter(col("size") > 0)).mapInArrow(
        read_partition, "source_file string, content binary"
    )
    empty_df = listing_df.filter(col("size") == 0).select(
        "source_file", lit(b"").alias("content")
    )
    return non_empty_df.union(empty_df).withColumn("ingested_at", current_timestamp())
