"""Sampling positions of texts so that equal windows of bytes always hold a sample at the same place.

A *seed* is a little over half a window long. Every window picks its seed with the lowest hash, the
leftmost on ties (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Neighbouring windows mostly pick
the same one, so few positions are sampled, and yet consecutive samples' seeds leave no gap.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.llm.batches import by_text_size

SAMPLE_SCHEMA = "seed bigint, origin bigint, number int, offset int, lead smallint, windows smallint, is_dense boolean"
# The same as a packed record. Most samples are discarded, so they are shuffled in blocks and not as rows.
SAMPLE_DTYPE = np.dtype(
    {
        "names": SAMPLE_SCHEMA.split()[::2],
        "formats": ["<i8", "<i8", "<i4", "<i4", "<i2", "<i2", "?"],
    }
)
SAMPLES_PER_BUCKET = 2**17
MIN_BUCKETS = 256
# A seed is dense in a batch of texts that has more samples of it than this, and crowded with more in all.
DENSE, CROWD = 64, 1024
BYTES_PER_BATCH = 2**22
# Small enough for the processor's cache. The low bits of a hash make room for its place in the chunk.
WINDOWS_PER_BATCH = 2**15
POSITION_MASK = np.uint64(2**16 - 1)
# 2^64 divided by the golden ratio: an odd multiplier that spreads bits well.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def seed_length(window: int) -> int:
    return window // 2 + 1


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes at each position."""
    hashes, covered = data.astype(np.uint64), 1
    while covered < length:
        step = min(covered, length - covered)
        mixed = hashes[:-step] * np.uint64(pow(GOLDEN_RATIO_64, covered, 2**64))
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes, covered = mixed, covered + step
    return hashes * np.uint64(GOLDEN_RATIO_64)


def _winnow(data: np.ndarray, window: int) -> np.ndarray:
    """Three rows with a value per sample: its position, the first window that picks it, and its seed's hash."""
    choices = window - seed_length(window) + 1
    found = []
    for begin in range(0, len(data) - window + 1, WINDOWS_PER_BATCH):
        hashes = _rolling_hashes(
            data[begin : begin + WINDOWS_PER_BATCH + window - 1], seed_length(window)
        )
        lowest = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        compared = 1
        while compared < choices:
            step = min(compared, choices - compared)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            compared = compared + step
        firsts = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
        picked = (lowest[firsts] & POSITION_MASK).astype(np.int64)
        found.append(
            np.stack([begin + picked, begin + firsts, hashes[picked].view(np.int64)])
        )
    samples = np.hstack(found)
    return samples[:, np.diff(samples[0], prepend=-1) > 0]


def _sample_batch(batch: pa.RecordBatch, window: int) -> np.ndarray:
    """Winnow the batch's texts as one, and then leave out the windows that cross from one text to the next."""
    texts = batch["text"].to_pylist()
    borders = np.cumsum([0, *map(len, texts)])
    places, firsts, seeds = _winnow(np.frombuffer(b"".join(texts), np.uint8), window)
    text = np.searchsorted(borders, places, side="right") - 1
    beyond = np.minimum(
        np.append(firsts[1:], borders[-1]), borders[text + 1] - window + 1
    )
    firsts = np.maximum(firsts, borders[text])
    text, places, firsts, beyond, seeds = np.stack(
        [text, places, firsts, beyond, seeds]
    )[:, firsts < beyond]
    numbers = np.arange(len(text)) - np.searchsorted(text, text)
    origins = batch["origin"].to_numpy()[text]
    fields = [
        seeds,
        origins,
        numbers,
        places - borders[text],
        places - firsts,
        beyond - firsts,
        np.zeros(len(text)),
    ]
    return np.rec.fromarrays(fields, dtype=SAMPLE_DTYPE)


def _deal(samples: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Pack samples by the bucket of their seed. A dense seed sends only one there and scatters the others."""
    _, firsts, group, counts = np.unique(
        samples["seed"], return_index=True, return_inverse=True, return_counts=True
    )
    samples["is_dense"] = counts[group] > DENSE
    targets = np.where(
        samples["is_dense"], samples["origin"] + samples["number"], samples["seed"]
    )
    targets[firsts] = samples["seed"][firsts]
    targets %= buckets
    order = np.argsort(targets)
    starts = np.flatnonzero(np.diff(targets[order], prepend=-1))
    blocks = np.split(
        np.frombuffer(samples, np.uint8).reshape(len(samples), -1)[order], starts[1:]
    )
    return pa.record_batch(
        {
            "bucket": targets[order[starts]],
            "block": [block.tobytes() for block in blocks],
        }
    )


def _filter_shared_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on a bucket's samples as soon as their seed is seen again, holding one entry per distinct seed."""
    lone = np.zeros(0, SAMPLE_DTYPE)
    shared_seeds = np.zeros(0, np.int64)
    shared_counts = np.zeros(0)
    for batch in batches:
        samples = np.frombuffer(
            b"".join([lone.tobytes(), *batch["block"].to_pylist()]), SAMPLE_DTYPE
        )
        seeds, group = np.unique(
            np.append(samples["seed"], shared_seeds), return_inverse=True
        )
        counts = np.bincount(
            group, np.append(1 + CROWD * samples["is_dense"], shared_counts)
        )
        own = counts[group[: len(samples)]]
        kept = np.flatnonzero(own > 1)
        yield pa.record_batch(
            {name: samples[name][kept] for name in SAMPLE_DTYPE.names}
            | {"is_crowded": own[kept] > CROWD}
        )
        lone = samples.compress(own == 1)
        shared_seeds = seeds[counts > 1]
        shared_counts = counts[counts > 1]


def find_shared_samples(texts: DataFrame, window: int) -> DataFrame:
    """The samples whose seed is not unique, from binary texts of at least ``window`` bytes.

    ``origin`` is where a ``text`` starts if all are laid end to end. Each sample has the hash of its
    ``seed``, whether that ``is_dense`` nearby and ``is_crowded`` overall, its text's ``origin``, its
    ``number`` and byte ``offset`` in the text, and the count of ``windows`` that pick it, of which the
    first starts ``lead`` bytes before it.
    """
    if not 1 <= window <= WINDOWS_PER_BATCH:
        raise ValueError(f"a window must have 1 to {WINDOWS_PER_BATCH} bytes")
    # On average a quarter of a window lies between two samples.
    expected = 4 * (texts.agg(F.max("origin")).first()[0] or 0) // window
    # Tasks grow in number with the buckets, so that their size does not depend on the session's shuffle partitions.
    tasks = max(
        expected // SAMPLES_PER_BUCKET,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    buckets = max(tasks, MIN_BUCKETS)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _deal(_sample_batch(batch, window), buckets)
            for batch in by_text_size(batches, BYTES_PER_BATCH)
        )

    blocks = texts.mapInArrow(sample, "bucket bigint, block binary").repartition(
        tasks, "bucket"
    )
    return blocks.groupBy("bucket").applyInArrow(
        _filter_shared_seeds, f"{SAMPLE_SCHEMA}, is_crowded boolean"
    )
