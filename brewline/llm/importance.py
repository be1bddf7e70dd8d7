"""Select documents that resemble a target dataset by importance resampling on hashed word n-grams.

Corpus and target are each modelled by a histogram of features over hash buckets. A document's weight
is the mean log ratio of the two over its features. Adding Gumbel noise and taking the top k samples
without replacement (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).

Texts are read once. An untrained ``Split`` from the ``tokenizers`` library gives each word's offsets. A
feature is a window of such offset pairs, and its CRC is computed directly on the text buffer. Later
steps use one stored sparse histogram per document, and only numeric data is shuffled.
"""

import math
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, floor, lit, log
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from brewline.llm.batches import (
    by_text_size,
    concat_with_offsets,
    slice_by_size,
    prefix_sums,
)
from brewline.llm.corpus import (
    DOCUMENT_TYPE,
    attach,
    document_sort_key,
    document_key,
    hash_doc_id,
    require_integer_ids,
    text_bytes,
)
from brewline.operators.ordering import number_rows
from brewline.sources.scratch import snapshot, working_space

# Word separators: all ASCII characters except letters and digits. Expects A-Z to be lowercased.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
HISTOGRAM_ENTRY_DTYPE = np.dtype([("bucket", "<u4"), ("count", "<u4")])
HISTOGRAM_SCHEMA = (
    f"document {DOCUMENT_TYPE}, n_words bigint, n_features bigint, histogram binary"
)
# Limits the size of the two collected histograms and the broadcast log ratios.
MAX_BUCKETS = 2**22
# Weights and scores are fixed-point natural logs (in thousandths), so that sums are order-independent.
SCALE = 1000

BYTES_PER_BATCH = 2**21
BYTES_PER_SPLIT = 2**12
# CRC updates are vectorized across words for this many bytes. The few longer words are finished individually.
LOCKSTEP_BYTES = 32
_UINT32_MASK = 0xFFFFFFFF
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte]), _UINT32_MASK) ^ _UINT32_MASK for byte in range(256)],
    np.uint32,
)


def word_offsets(data: bytes) -> np.ndarray:
    """Return the (start, end) byte offsets of each word in lowercased UTF-8 text, tokenizing block by block."""
    splitter = Split(Regex(SEPARATORS), "removed")
    separator = re.compile(SEPARATORS.encode())
    offsets, start = [np.zeros(0, np.int64)], 0
    while start < len(data):
        boundary = separator.search(data, start + BYTES_PER_SPLIT)
        end = boundary.start() if boundary else len(data)
        block = PreTokenizedString(data[start:end].decode())
        splitter.pre_tokenize(block)
        spans = map(itemgetter(1), block.get_splits(offset_type="byte"))
        offsets.append(start + np.fromiter(chain.from_iterable(spans), np.int64))
        start = end
    return np.concatenate(offsets).reshape(-1, 2)


def _crc_step(registers: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    return _CRC_TABLE.take(registers.astype(np.uint8) ^ values) ^ (registers >> 8)


def _update_crcs(crcs: np.ndarray, data: bytes, spans: np.ndarray) -> np.ndarray:
    """Return each CRC-32 updated with the bytes in its span of ``data``."""
    values = np.frombuffer(data, np.uint8)
    starts = spans[:, 0]
    lengths = spans[:, 1] - spans[:, 0]
    steps = np.minimum(lengths, LOCKSTEP_BYTES).astype(np.uint8)
    length_order = np.argsort(steps, kind="stable")
    registers = ~crcs[length_order]
    sorted_starts = starts[length_order]
    for step, n_done in enumerate(np.cumsum(np.bincount(steps))[:-1]):
        registers[n_done:] = _crc_step(
            registers[n_done:], values[step:].take(sorted_starts[n_done:])
        )
    updated = np.empty_like(crcs)
    updated[length_order] = ~registers
    for i in np.flatnonzero(lengths > LOCKSTEP_BYTES):
        updated[i] = zlib.crc32(
            data[starts[i] + LOCKSTEP_BYTES : spans[i, 1]], updated[i]
        )
    return updated


def _count_features(
    batch: pa.RecordBatch, longest_run: int, buckets: int
) -> pa.RecordBatch:
    data, text_offsets = concat_with_offsets(batch["text"], b" ")
    data = data.lower()
    spans = word_offsets(data)
    n_words = np.diff(np.searchsorted(spans[:, 0], text_offsets))
    doc_indices = np.repeat(np.arange(len(batch)), n_words)

    # An n-gram's CRC is the CRC of its (n-1)-gram prefix, updated with a space and the next word.
    crcs = np.zeros(len(spans), np.uint32)
    features = []
    for shift in range(longest_run):
        crcs = _update_crcs(
            ~_crc_step(~crcs[:-1], ord(" ")) if shift else crcs, data, spans[shift:]
        )
        same_doc = doc_indices[: len(crcs)] == doc_indices[shift:]
        features.append((doc_indices[shift:] * buckets + crcs % buckets)[same_doc])
    flat_indices, counts = np.unique(np.concatenate(features), return_counts=True)

    entry_offsets = np.searchsorted(flat_indices, np.arange(len(batch) + 1) * buckets)
    entries = np.rec.fromarrays(
        [flat_indices % buckets, counts], HISTOGRAM_ENTRY_DTYPE
    ).tobytes()
    buffers = [
        None,
        pa.py_buffer((entry_offsets * HISTOGRAM_ENTRY_DTYPE.itemsize).astype(np.int32)),
        pa.py_buffer(entries),
    ]
    return pa.record_batch(
        {
            "document": batch["document"],
            "n_words": n_words,
            "n_features": np.diff(prefix_sums(counts)[entry_offsets]),
            "histogram": pa.Array.from_buffers(pa.binary(), len(batch), buffers),
        }
    )


def feature_histograms(docs: DataFrame, longest_run: int, buckets: int) -> DataFrame:
    """Return each row's ``document``, ``n_words``, ``n_features`` and ``histogram`` (packed bucket-count pairs)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_features(batch, longest_run, buckets)
            for batch in by_text_size(batches, BYTES_PER_BATCH)
        )

    return docs.select(document_key().alias("document"), text_bytes()).mapInArrow(
        count_partition, HISTOGRAM_SCHEMA
    )


def _unpack_histograms(histograms: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Unpack histograms in batches, yielding the concatenated entries and the offsets of each histogram."""
    for row_slice in slice_by_size(
        pc.binary_length(histograms).to_numpy(), BYTES_PER_BATCH
    ):
        data, offsets = concat_with_offsets(histograms[row_slice])
        yield np.frombuffer(
            data, HISTOGRAM_ENTRY_DTYPE
        ), offsets // HISTOGRAM_ENTRY_DTYPE.itemsize


def sum_histograms(histograms: DataFrame, buckets: int) -> np.ndarray:
    """Sum all histograms by computing partial sums per partition and aggregating them by bucket."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, np.int64)
        for entries, _ in chain.from_iterable(
            _unpack_histograms(batch["histogram"]) for batch in batches
        ):
            np.add.at(sums, entries["bucket"], entries["count"].astype(np.int64))
        yield pa.record_batch(
            {"bucket": np.flatnonzero(sums), "features": sums[sums > 0]}
        )

    partial_sums = histograms.select("histogram").mapInArrow(
        sum_partition, "bucket bigint, features bigint"
    )
    summed = (
        partial_sums.groupBy("bucket")
        .agg(F.sum("features").alias("features"))
        .toArrow()
    )
    totals = np.zeros(buckets, np.int64)
    totals[summed["bucket"].to_numpy()] = summed["features"].to_numpy()
    return totals


def bucket_log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's log ratio of target to corpus probability, add-one smoothed, scaled and floored."""
    ratios = (
        (target + 1.0)
        * float(corpus.sum() + len(corpus))
        / ((corpus + 1.0) * float(target.sum() + len(target)))
    )
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios], np.int64)


def _with_weights(histograms: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Replace each histogram with its ``weight``, the floored mean log ratio of its features."""
    log_ratios_bc = histograms.sparkSession.sparkContext.broadcast(log_ratios)

    @arrow_udf("bigint")
    def mean_log_ratio(packed: pa.Array, n_features: pa.Array) -> pa.Array:
        sums = [
            np.diff(
                prefix_sums(log_ratios_bc.value[entries["bucket"]] * entries["count"])[
                    offsets
                ]
            )
            for entries, offsets in _unpack_histograms(packed)
        ]
        return pa.array(np.concatenate(sums) // np.maximum(n_features.to_numpy(), 1))

    return histograms.withColumn(
        "weight", mean_log_ratio("histogram", "n_features")
    ).drop("histogram")


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    longest_run: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Weight every document against ``target`` and sample ``percent`` of those with at least ``min_words`` words.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Features are
    all space-joined n-grams of 1 to ``longest_run`` words, and a feature's bucket is its CRC-32 modulo
    ``buckets``. Adds ``n_words``, ``n_features``, ``weight``, ``score`` (the weight plus noise determined
    by ``seed`` and the id) and ``rank``, which is 1-based for sampled documents and null for the
    others. The sample size is rounded down, and ties are broken by ascending id, nulls last.

    A null or empty text has no features and weight 0. An empty target is uniform over the buckets.
    Duplicate rows each count in the corpus histogram, but are sampled as one document. Otherwise
    the conventions in ``corpus`` apply.
    """
    require_integer_ids(docs)
    if not (0 <= percent <= 100 and longest_run >= 1 and 1 <= buckets <= MAX_BUCKETS):
        raise ValueError(
            f"percent must be 0 to 100, longest_run positive and buckets 1 to {MAX_BUCKETS}"
        )
    target_histograms = feature_histograms(
        target.select(lit(0).alias("doc_id"), "text"), longest_run, buckets
    )
    with working_space(docs.sparkSession) as store:
        histograms = store(feature_histograms(docs, longest_run, buckets))
        log_ratios = bucket_log_ratios(
            sum_histograms(histograms, buckets),
            sum_histograms(target_histograms, buckets),
        )

        uniform = (hash_doc_id(col("document.doc_id"), seed)[0] + 0.5) / 2.0**32
        score = col("weight") + floor(-SCALE * log(-log(uniform)))
        scored = store(
            _with_weights(histograms, log_ratios).distinct().withColumn("score", score)
        )

        eligible = scored.filter(col("n_words") >= min_words).select(
            "document", "score"
        )
        ranked = number_rows(
            eligible, [desc("score"), document_sort_key(col("document"))], "rank", store
        )
        sampled = ranked.filter(
            col("rank") <= percent * eligible.count() // 100
        ).select("document", "rank")
        results = snapshot(scored.join(sampled, "document", "left"))
    return attach(docs, results)
