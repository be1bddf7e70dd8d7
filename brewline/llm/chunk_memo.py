"""Count text units (code points, words or lines) and locate the n-th one using cached chunk summaries.

Texts are split by content-defined chunking with a rolling Gear hash (Xia et al., "FastCDC", 2016). A
passage shared by many documents therefore produces the same chunks at any offset, and each chunk is
summarized only once. Prefix sums over the summaries give a text's length and the chunk containing any
given unit, so only that chunk needs to be rescanned.
"""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from brewline.llm.batches import (
    concat_with_offsets,
    prefix_sums,
    concat_ranges,
    sorted_distinct,
)

# Byte kinds. A UTF-8 continuation byte is any byte of a code point after the first.
VISIBLE, CONTINUATION, SPACE, LINE_FEED = range(4)
BYTE_KINDS = np.full(256, VISIBLE, np.uint8)
BYTE_KINDS[0x80:0xC0], BYTE_KINDS[list(b" \t\x0b\x0c\r")], BYTE_KINDS[ord("\n")] = (
    CONTINUATION,
    SPACE,
    LINE_FEED,
)

# Tests whether a unit starts at a byte, given the previous and current byte kinds. A text's first byte always does.
UnitRule = Callable[[np.ndarray, np.ndarray], np.ndarray]
UNIT_RULES: dict[str, UnitRule] = {
    "code_point": lambda _, kind: kind != CONTINUATION,
    "word": lambda prev_kind, kind: (prev_kind >= SPACE) & (kind < SPACE),
    "line": lambda prev_kind, _: prev_kind == LINE_FEED,
}

# The 16-bit hash has a rolling window of 16 bytes. It yields a candidate boundary every 256 bytes on average.
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
HASH_BYTES, CUT_BELOW = 16, 2**8
SHORTEST_CHUNK, LONGEST_CHUNK = 32, 4096
# Python memory overhead per cache entry, excluding the chunk's bytes.
ENTRY_BYTES = 200

# Per chunk: the count of units starting after its first byte, its code point count, and its first and last byte kinds.
SUMMARY_DTYPE = np.dtype(
    [("inner_units", "u2"), ("code_points", "u2"), ("first", "u1"), ("last", "u1")]
)


def find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the chunk boundary offsets for concatenated texts. Each text is chunked independently."""
    hashes, window_size = GEAR_TABLE.take(data), 1
    while window_size < HASH_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    candidates = np.flatnonzero(hashes < CUT_BELOW)
    candidates = candidates[
        candidates
        - text_offsets[np.searchsorted(text_offsets, candidates, side="right") - 1]
        >= HASH_BYTES
    ]
    is_first_in_text = (
        np.diff(np.searchsorted(text_offsets, candidates, side="right"), prepend=0) > 0
    )
    cut_points = candidates[
        is_first_in_text | (np.diff(candidates, prepend=0) >= SHORTEST_CHUNK)
    ]
    boundaries = sorted_distinct(np.concatenate([text_offsets, cut_points]))
    chunk_counts = -(-np.diff(boundaries) // LONGEST_CHUNK)
    starts = np.repeat(boundaries[:-1], chunk_counts) + LONGEST_CHUNK * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    return np.append(starts, len(data))


class ChunkCache:
    """Cache of recently used chunk summaries, limited to about ``capacity`` bytes.

    Chunks are looked up by ``digest`` and then compared byte by byte, so hash collisions only affect performance.
    """

    def __init__(
        self,
        unit: str,
        capacity: int = 2**26,
        digest: Callable[[bytes], int] = xxhash.xxh3_64_intdigest,
    ):
        self.begins, self.hits = UNIT_RULES[unit], 0
        self._capacity, self._digest = capacity, digest
        # Two generations: hits are promoted to the newer one, and the older one is evicted when the newer is full.
        self._newer: dict[int, tuple[bytes, bytes]] = {}
        self._older: dict[int, tuple[bytes, bytes]] = {}
        self._filled = 0

    def summaries(self, chunks: list[bytes]) -> np.ndarray:
        """Return a ``SUMMARY_DTYPE`` record for each chunk, computing summaries only for cache misses."""
        cache_keys = dict(zip(chunks, map(self._digest, chunks)))
        summary_by_chunk = {}
        for chunk, key in cache_keys.items():
            entry = self._newer.get(key) or self._older.get(key)
            if entry and entry[0] == chunk:
                summary_by_chunk[chunk] = entry[1]
        misses = [chunk for chunk in cache_keys if chunk not in summary_by_chunk]
        self.hits += len(chunks) - len(misses)
        summary_by_chunk.update(zip(misses, self._summarize(misses)))

        if self._filled > self._capacity // 2:
            self._newer, self._older, self._filled = {}, self._newer, 0
        self._newer.update(
            (cache_keys[chunk], (chunk, summary))
            for chunk, summary in summary_by_chunk.items()
        )
        self._filled += sum(map(len, summary_by_chunk)) + ENTRY_BYTES * len(
            summary_by_chunk
        )
        return np.frombuffer(b"".join(map(summary_by_chunk.get, chunks)), SUMMARY_DTYPE)

    def _summarize(self, chunks: list[bytes]) -> list[bytes]:
        kinds = BYTE_KINDS.take(np.frombuffer(b"".join(chunks), np.uint8))
        offsets = prefix_sums(np.fromiter(map(len, chunks), np.int64, len(chunks)))
        starts = offsets[:-1]
        is_unit_start = self.begins(np.roll(kinds, 1), kinds)
        is_unit_start[starts] = False
        counts = [
            np.add.reduceat(mask, starts, dtype=np.uint16)
            for mask in (is_unit_start, kinds != CONTINUATION)
        ]
        records = np.rec.fromarrays(
            [*counts, kinds[starts], kinds[offsets[1:] - 1]], SUMMARY_DTYPE
        )
        return np.frombuffer(records.tobytes(), f"V{SUMMARY_DTYPE.itemsize}").tolist()


class _ChunkPrefixSums(NamedTuple):
    """Prefix sums over the chunks of a batch."""

    units: np.ndarray
    code_points: np.ndarray


class ChunkedTexts:
    """A batch of binary UTF-8 texts, indexed using a chunk cache. ``n_units`` holds each text's unit count."""

    def __init__(self, texts: pa.Array, cache: ChunkCache):
        data, text_offsets = concat_with_offsets(texts)
        self._data = np.frombuffer(data, np.uint8)
        self._begins = cache.begins
        self._borders = find_chunk_boundaries(self._data, text_offsets)
        self._first_chunks = np.searchsorted(self._borders, text_offsets)
        summaries = cache.summaries(
            [data[start:end] for start, end in pairwise(self._borders.tolist())]
        )

        # Whether a chunk's first byte starts a unit depends on the previous chunk, so it is not part of the summary.
        self._opens_unit = np.append(
            cache.begins(np.roll(summaries["last"], 1), summaries["first"]), True
        )
        self._opens_unit[self._first_chunks] = True
        unit_counts = summaries["inner_units"] + self._opens_unit[:-1]
        self._before = _ChunkPrefixSums(
            prefix_sums(unit_counts), prefix_sums(summaries["code_points"])
        )
        self.n_units = np.diff(self._before.units[self._first_chunks])

    def code_points_in(self, unit_counts: np.ndarray) -> np.ndarray:
        """Count the code points in the first ``unit_counts`` units of each text."""
        end_offsets = self._before.code_points[self._first_chunks[1:]]
        in_bounds = unit_counts < self.n_units
        target_units = (self._before.units[self._first_chunks[:-1]] + unit_counts)[
            in_bounds
        ]
        chunk_indices = (
            np.searchsorted(self._before.units, target_units, side="right") - 1
        )
        local_offsets = self._within(
            chunk_indices, target_units - self._before.units[chunk_indices]
        )
        end_offsets[in_bounds] = self._before.code_points[chunk_indices] + local_offsets
        return end_offsets - self._before.code_points[self._first_chunks[:-1]]

    def _within(
        self, chunk_indices: np.ndarray, unit_indices: np.ndarray
    ) -> np.ndarray:
        """Return each unit's code point offset within its chunk. ``unit_indices`` are zero-based within each chunk."""
        starts = self._borders[chunk_indices]
        lengths = np.diff(self._borders)[chunk_indices]
        kinds = BYTE_KINDS.take(self._data.take(concat_ranges(starts, lengths)))
        chunk_offsets = prefix_sums(lengths)[:-1]
        is_unit_start = self._begins(np.roll(kinds, 1), kinds)
        is_unit_start[chunk_offsets] = self._opens_unit[chunk_indices]
        unit_starts = np.flatnonzero(is_unit_start)
        continuations = np.flatnonzero(kinds == CONTINUATION)
        target_offsets = unit_starts[
            np.searchsorted(unit_starts, chunk_offsets) + unit_indices
        ]
        return (
            target_offsets
            - chunk_offsets
            - (
                np.searchsorted(continuations, target_offsets)
                - np.searchsorted(continuations, chunk_offsets)
            )
        )
