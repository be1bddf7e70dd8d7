"""Read and write a corpus as flat files of token ids that a trainer can memory-map.

Each task writes its own *parts*. A part consists of three headerless little-endian files:

    NAME.bin   the concatenated token ids of its documents, as unsigned 16- or 32-bit integers
    NAME.idx   unsigned 64-bit offsets into those ids: 0, then the end of each document
    NAME.doc   for each document, a signed 64-bit ``doc_id`` and a one-byte flag that is 1 if it is null

``format.json`` records the integer type. The Parquet table ``manifest``, written last, lists each part
with its ``first_document`` and ``first_token``. These base offsets are prefix sums of the part sizes,
so tasks write independently. Concatenating the ``.bin`` files in name order gives the whole corpus.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id, xxhash64

from brewline.llm.batches import by_text_size, slice_by_size
from brewline.llm.corpus import require_integer_ids, text_bytes
from brewline.llm.token_encoding import Encoder
from brewline.operators.ordering import running_totals
from brewline.sources.folders import Folder, resolve_filesystem
from brewline.sources.scratch import working_space

FORMAT, MANIFEST = "format.json", "manifest"
FILE_EXTENSIONS = ("bin", "idx", "doc")
OFFSET_DTYPE = np.dtype("<u8")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])
BYTES_PER_BATCH = 2**22
TOKENS_PER_BATCH = 2**20

# A batch of documents: (document ids, concatenated token ids, token count per document).
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def _write_part(
    uri: str, name: str, batches: Iterable[EncodedBatch], part_tokens: int
) -> dict[str, list]:
    """Write batches until the part is full, and return its manifest row.

    Files are written under temporary names and renamed once complete. A retried task writes the same bytes.
    """
    filesystem, folder = resolve_filesystem(uri)
    temp_prefix = f"{folder}/_{uuid.uuid4().hex}"
    doc_count = 0
    token_count = 0
    with ExitStack() as stack:
        ids_file, offsets_file, documents_file = (
            stack.enter_context(filesystem.open_output_stream(f"{temp_prefix}.{ext}"))
            for ext in FILE_EXTENSIONS
        )
        offsets_file.write(np.zeros(1, OFFSET_DTYPE))
        for doc_ids, ids, counts in batches:
            ids_file.write(ids)
            offsets_file.write((token_count + np.cumsum(counts)).astype(OFFSET_DTYPE))
            documents_file.write(
                np.rec.fromarrays(
                    [doc_ids.fill_null(0), doc_ids.is_null()], DOCUMENT_DTYPE
                ).tobytes()
            )
            doc_count, token_count = doc_count + len(counts), token_count + len(ids)
            if token_count >= part_tokens:
                break
    for ext in FILE_EXTENSIONS:
        filesystem.move(f"{temp_prefix}.{ext}", f"{folder}/{name}.{ext}")
    return {"part": [name], "documents": [doc_count], "tokens": [token_count]}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    order_by: Sequence[str] = ("doc_id",),
    part_tokens: int = 2**27,
    specials_as_text: bool = False,
) -> DataFrame:
    """Encode each row's text, append ``end_id``, write the ids to the new folder ``path`` and return the manifest.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that only needs to be readable from the driver.
    A part is closed once it reaches ``part_tokens`` ids; documents are never split across parts.

    Rows are written in ascending ``order_by`` order, nulls last, with ties broken by id and a hash of the
    text. Duplicate rows are preserved, and the sort can split any number of equal rows across partitions.
    A null or empty text produces only ``end_id``, and long texts are not truncated. Empty input produces
    no parts. Other columns are not read.
    """
    require_integer_ids(docs)
    spark = docs.sparkSession
    encoder_args = (
        Path(tokenizer_file).read_text(encoding="utf-8"),
        end_id,
        specials_as_text,
    )
    folder = Folder(spark, path)
    if folder.has(FORMAT):
        raise FileExistsError(f"{path} already holds token files")
    folder.write_text(
        FORMAT,
        json.dumps({"dtype": Encoder(*encoder_args).dtype.str, "end_id": end_id}),
    )
    uri = folder.uri
    broadcast = spark.sparkContext.broadcast({"settings": encoder_args})

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps its copy of a broadcast value, so the job's later tasks reuse the encoder and its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(*broadcast.value["settings"])
        encode = broadcast.value["encoder"].encode
        encoded = (
            (batch["doc_id"], *encode(batch["text"]))
            for batch in by_text_size(batches, BYTES_PER_BATCH)
        )
        for part_index, first_batch in enumerate(encoded):
            name = f"part-{TaskContext.get().partitionId():08d}-{part_index:06d}"
            yield pa.record_batch(
                _write_part(uri, name, chain([first_batch], encoded), part_tokens)
            )

    sort_keys = [
        *map(col, order_by),
        col("doc_id"),
        xxhash64("text"),
        spark_partition_id(),
    ]
    key_cols = [key.alias(f"key_{i}") for i, key in enumerate(sort_keys)]
    sort_order = [asc_nulls_last(f"key_{i}") for i in range(len(sort_keys))]
    rows = docs.select(
        *key_cols, col("doc_id").cast("bigint").alias("doc_id"), text_bytes()
    )
    sorted_rows = (
        rows.repartitionByRange(*sort_order)
        .sortWithinPartitions(*sort_order)
        .select("doc_id", "text")
    )
    with working_space(spark) as store:
        parts = store(
            sorted_rows.mapInArrow(
                write_partition, "part string, documents bigint, tokens bigint"
            )
        )
        sizes = {"first_document": col("documents"), "first_token": col("tokens")}
        end_offsets = running_totals(
            parts.withColumn("corpus", lit(0)), ["corpus"], ["part"], sizes
        )
        base_offsets = end_offsets.withColumns(
            {column: col(column) - size for column, size in sizes.items()}
        )
        base_offsets.drop("corpus").write.parquet(f"{uri}/{MANIFEST}")
    broadcast.unpersist()
    return spark.read.parquet(f"{uri}/{MANIFEST}")


def _read_part(
    uri: str, part: dict, dtype: np.dtype, packed: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a part's documents in batches, memory-mapping local files and using range reads for others."""
    filesystem, folder = resolve_filesystem(uri)
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )

    def read_array(
        file: pa.NativeFile, item_dtype: np.dtype, start: int, count: int
    ) -> np.ndarray:
        file.seek(start * item_dtype.itemsize)
        return np.frombuffer(file.read_buffer(count * item_dtype.itemsize), item_dtype)

    with ExitStack() as stack:
        files = [
            stack.enter_context(open_file(f"{folder}/{part['part']}.{ext}"))
            for ext in FILE_EXTENSIONS
        ]
        ids_file, offsets_file, documents_file = files
        doc_count = part["documents"]
        expected_sizes = [
            part["tokens"] * dtype.itemsize,
            (doc_count + 1) * OFFSET_DTYPE.itemsize,
            doc_count * DOCUMENT_DTYPE.itemsize,
        ]
        if [file.size() for file in files] != expected_sizes:
            raise OSError(
                f"the files of {uri}/{part['part']} do not have the sizes that the manifest states"
            )
        offsets = read_array(offsets_file, OFFSET_DTYPE, 0, doc_count + 1).astype(
            np.int64
        )
        for chunk in slice_by_size(np.diff(offsets), TOKENS_PER_BATCH):
            batch_offsets = offsets[chunk.start : chunk.stop + 1]
            documents = read_array(
                documents_file, DOCUMENT_DTYPE, chunk.start, chunk.stop - chunk.start
            )
            ids = read_array(
                ids_file, dtype, batch_offsets[0], batch_offsets[-1] - batch_offsets[0]
            ).astype("<i4")
            relative_offsets = (batch_offsets - batch_offsets[0]).astype(np.int32)
            if packed:
                buffers = [
                    None,
                    pa.py_buffer(relative_offsets * ids.itemsize),
                    pa.py_buffer(ids),
                ]
                doc_tokens = pa.Array.from_buffers(pa.binary(), len(documents), buffers)
            else:
                doc_tokens = pa.ListArray.from_arrays(relative_offsets, ids)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=documents["is_null"].copy()
                    ),
                    "number": part["first_document"]
                    + np.arange(chunk.start, chunk.stop),
                    "start": part["first_token"] + batch_offsets[:-1],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": doc_tokens,
                }
            )


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read the documents written by ``write_token_files``, using one task per part.

    Each row has ``doc_id``, a zero-based ``number``, ``start`` (its token offset in the whole corpus),
    ``n_tokens`` and ``ids``. The ``ids`` column is an array, or the bytes of little-endian 32-bit
    integers if ``packed`` is set. The read fails if a part's files are truncated.
    """
    folder = Folder(spark, path)
    uri = folder.uri
    manifest = spark.read.parquet(f"{path}/{MANIFEST}")
    dtype = np.dtype(json.loads(folder.read_text(FORMAT))["dtype"])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _read_part(uri, part, dtype, packed)

    schema = f"doc_id bigint, number bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return manifest.repartitionByRange(max(manifest.count(), 1), "part").mapInArrow(
        read_partition, schema
    )
