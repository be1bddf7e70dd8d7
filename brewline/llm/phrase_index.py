"""Positional inverted index for phrase and proximity search over a corpus.

The index is partitioned by document. Each *segment* holds a few megabytes of documents, numbers their
words consecutively, and stores one row of positions per term. This keeps posting lists short even
for the most frequent terms and allows segments to be searched independently.

Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_remove,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    inline,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brewline.llm.batches import by_text_size, slice_by_size, prefix_sums, concat_ranges
from brewline.llm.corpus import (
    ALNUM_WORD_PATTERN,
    DOCUMENT_TYPE,
    document_key,
    text_or_empty,
    extract_words,
)
from brewline.operators.frames import evaluate_once
from brewline.operators.joins import lookup_join
from brewline.sources.scratch import Store, snapshot

INDEX_SCHEMA = (
    "segment bigint, term string, positions array<int>, "
    f"documents array<struct<document: {DOCUMENT_TYPE}, n_words: int>>"
)
MATCH_SCHEMA = f"document {DOCUMENT_TYPE}, item_id string, start bigint, end bigint, is_exact boolean"
# Lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
CANDIDATES_PER_BATCH = 2**19
# Two values are packed into one integer sort key, with the position in the low bits.
POSITION_BITS = 32
POSITION_MASK = 2**POSITION_BITS - 1


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_TRANSLATION_TABLE).split()


def _build_postings(batch: pa.RecordBatch) -> Iterator[dict[str, pa.Array]]:
    """Yield the columns for a segment's single document-list row, then those for its posting rows."""
    words = pa.array(
        (_split_words(text.as_py()) for text in batch["text"]),
        pa.list_(pa.binary()),
        size=len(batch),
    )
    documents = pa.StructArray.from_arrays(
        [batch["document"], words.value_lengths()], ["document", "n_words"]
    )
    yield {"documents": pa.ListArray.from_arrays([0, len(batch)], documents)}

    encoded = words.flatten().dictionary_encode()
    del words
    postings = encoded.indices.to_numpy().astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(np.bincount(postings))]).astype(np.int32)
    postings <<= POSITION_BITS
    postings |= np.arange(len(postings), dtype=np.int32)
    postings.sort()
    positions = pa.ListArray.from_arrays(offsets, postings.astype(np.int32))
    yield {"term": encoded.dictionary.view(pa.string()), "positions": positions}


def build_index(docs: DataFrame, segment_bytes: int = 2**23) -> DataFrame:
    """Build a positional index of all documents without a shuffle. Materialize it before searching.

    Each ``segment`` has one row per ``term`` with its ascending ``positions``, plus one row listing
    its ``documents`` in order with their word counts. Documents are never split across segments.
    """
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << POSITION_BITS
        for segment_id, batch in enumerate(
            by_text_size(batches, segment_bytes), first_segment_id
        ):
            for columns in _build_postings(batch):
                n_rows = len(next(iter(columns.values())))
                null_columns = {
                    field.name: pa.nulls(n_rows, field.type) for field in schema
                }
                yield pa.record_batch(
                    null_columns | columns | {"segment": np.full(n_rows, segment_id)}
                ).cast(schema)
            # Python workers are reused, so Arrow would otherwise retain the segment's memory in later stages.
            pa.default_memory_pool().release_unused()

    texts = docs.select(
        document_key().alias("document"), text_or_empty().cast("binary").alias("text")
    )
    return texts.mapInArrow(build_segments, INDEX_SCHEMA)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return each distinct ``document`` in the index with its ``n_words``."""
    return index.select(inline("documents")).distinct()


class _SegmentPostings:
    """One segment's posting lists for the query terms. A term's ID is its index in ``terms``."""

    def __init__(self, rows: pa.Table):
        doc_entries = rows["documents"].combine_chunks().flatten()
        self.documents = doc_entries.field("document")
        self.borders = prefix_sums(doc_entries.field("n_words").to_numpy())

        posting_lists = rows.select(["term", "positions"]).drop_null()
        self.terms = posting_lists["term"].combine_chunks()
        positions = posting_lists["positions"].combine_chunks()
        # Reserve a sentinel term ID with no postings for terms missing from the segment.
        self.counts = np.append(
            positions.value_lengths().to_numpy().astype(np.int64), 0
        )
        self.list_starts = np.cumsum(self.counts) - self.counts
        postings = (
            np.repeat(np.arange(len(self.counts)) << POSITION_BITS, self.counts)
            | positions.flatten().to_numpy()
        )
        self.postings = np.append(postings, (len(self.counts) + 1) << POSITION_BITS)

    def match(
        self, probes: pa.RecordBatch, window_words: int, slop: int
    ) -> list[pa.Array | np.ndarray]:
        """Match every window in a batch of probes and return the columns of ``MATCH_SCHEMA``."""
        term_ids = (
            pc.index_in(probes["words"].flatten(), self.terms)
            .fill_null(len(self.terms))
            .to_numpy()
        )
        lengths = probes["words"].value_lengths().to_numpy()
        encoded_items = probes["item_id"].dictionary_encode("encode")
        widths = np.minimum(lengths, window_words)
        matches = [np.zeros((3, 0), np.int64)]
        for width in np.unique(widths):
            window_counts = np.where(widths == width, lengths - width + 1, 0)
            item_indices = np.repeat(
                encoded_items.indices.to_numpy().astype(np.int64), window_counts
            )
            phrases = term_ids[
                concat_ranges(prefix_sums(lengths)[:-1], window_counts)[:, None]
                + np.arange(width)
            ].astype(np.int64)
            for phrase_ids, starts, ends in self.find(phrases, slop):
                matches.append(
                    _merge_overlapping_matches(
                        2 * item_indices[phrase_ids] + (ends - starts == width),
                        starts,
                        ends,
                    )
                )
        labels, starts, ends = _merge_overlapping_matches(*np.hstack(matches))
        doc_indices = self.document_at(starts)
        doc_offsets = self.borders[doc_indices]
        item_ids = encoded_items.dictionary.take(labels // 2)
        return [
            self.documents.take(doc_indices),
            item_ids,
            starts - doc_offsets,
            ends - doc_offsets,
            labels % 2 == 1,
        ]

    def next_place(self, term_ids: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a position past the segment if none."""
        base_keys = term_ids << POSITION_BITS
        next_postings = self.postings[
            np.searchsorted(
                self.postings, base_keys + np.clip(min_positions, 0, POSITION_MASK)
            )
        ]
        return np.minimum(next_postings - base_keys, POSITION_MASK)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.borders, positions, side="right") - 1

    def find(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Match equal-length phrases (one row of term IDs each), yielding batches of row indices, starts and ends."""
        candidate_ids = np.flatnonzero(self.counts[phrases].all(axis=1))
        for batch_slice in slice_by_size(
            self.counts[phrases[candidate_ids]].min(axis=1) * (slop + 1),
            CANDIDATES_PER_BATCH,
        ):
            batch_rows, starts = self._intersect(
                phrases[candidate_ids[batch_slice]], slop
            )
            yield self._follow(
                phrases, candidate_ids[batch_slice][batch_rows], starts, slop
            )

    def _intersect(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate phrase starts by intersecting offset-adjusted posting lists, rarest term first."""
        offsets_by_rarity = np.argsort(self.counts[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), offsets_by_rarity[:, 0]]
        phrase_ids = np.repeat(np.arange(len(phrases)), self.counts[rarest_terms])
        positions = (
            self.postings[
                concat_ranges(self.list_starts[rarest_terms], self.counts[rarest_terms])
            ]
            & POSITION_MASK
        )
        starts = positions - offsets_by_rarity[phrase_ids, 0]
        for offsets in offsets_by_rarity.T[1:]:
            expected = starts + offsets[phrase_ids]
            within_slop = (
                self.next_place(
                    phrases[phrase_ids, offsets[phrase_ids]], expected - slop
                )
                <= expected + slop
            )
            phrase_ids = phrase_ids[within_slop]
            starts = starts[within_slop]
        return phrase_ids, starts

    def _follow(
        self, phrases: np.ndarray, phrase_ids: np.ndarray, starts: np.ndarray, slop: int
    ) -> tuple:
        """Keep candidates whose terms occur in order, within ``slop`` and in a single document."""
        phrase_ids = np.repeat(phrase_ids, slop + 1)
        starts = (starts[:, None] - np.arange(slop + 1)).ravel()
        last_positions = self.next_place(phrases[phrase_ids, 0], starts)
        is_match = last_positions == starts
        for term_ids in phrases.T[1:]:
            last_positions = self.next_place(term_ids[phrase_ids], last_positions + 1)
        is_match &= (last_positions - starts < phrases.shape[1] + slop) & (
            self.document_at(starts) == self.document_at(last_positions)
        )
        return phrase_ids[is_match], starts[is_match], last_positions[is_match] + 1


def _merge_overlapping_matches(
    labels: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge overlapping matches per label and return an array with three rows: labels, starts and ends."""
    order = np.lexsort((starts, labels))
    labels = labels[order]
    starts = starts[order]
    ends = ends[order]
    running_max_end = np.maximum.accumulate(labels << POSITION_BITS | ends)
    group_offsets = np.flatnonzero(
        (labels << POSITION_BITS | starts) >= np.append(0, running_max_end)[:-1]
    )
    return np.stack(
        [
            labels[group_offsets],
            starts[group_offsets],
            np.maximum.reduceat(ends, group_offsets),
        ]
    )


def _split_into_blocks(
    items: DataFrame, window_words: int, block_windows: int
) -> DataFrame:
    """Split each item's ``words`` into overlapping blocks of at most ``block_windows`` windows."""
    tokenized = items.select(
        col("item_id").cast("string"),
        extract_words(text_or_empty(), ALNUM_WORD_PATTERN).alias("words"),
    )
    last_start = greatest(size("words") - window_words + 1, lit(1))
    block_starts = tokenized.withColumn(
        "first", explode(sequence(lit(1), last_start, lit(block_windows)))
    )
    return block_starts.select(
        "item_id",
        F.slice("words", "first", block_windows + window_words - 1).alias("words"),
    ).distinct()


def _build_probes(
    blocks: DataFrame, segment_terms: DataFrame, window_words: int
) -> DataFrame:
    """Group consecutive windows that share their rarest word, returning each group's ``words`` and that ``term``.

    Rarity is measured by segment frequency, so windows with an unindexed word are not routed to any segment.
    """
    segment_counts = segment_terms.groupBy("term").agg(count("*").alias("segments"))
    term_positions = blocks.select(
        "item_id", "block", posexplode("words").alias("place", "term")
    )
    word_entry = struct("place", "term", zeroifnull("segments").alias("segments"))
    with_counts = lookup_join(term_positions, segment_counts, "term").groupBy(
        "item_id", "block"
    )
    with_counts = with_counts.agg(sort_array(collect_list(word_entry)).alias("words"))

    def find_rarest_position(start: Column) -> Column:
        window = F.slice(col("spread"), start, window_words)
        return start + array_position(window, array_min(window)).cast("int") - 1

    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    with_counts = evaluate_once(with_counts, "spread", col("words.segments"))
    with_anchors = evaluate_once(
        with_counts, "rarest", transform(starts, find_rarest_position)
    )
    window_groups = with_anchors.withColumn("anchor", explode(array_distinct("rarest")))
    first_window = array_position("rarest", col("anchor")).cast("int")
    n_windows = size("rarest") - size(array_remove("rarest", col("anchor")))
    term = element_at("words", col("anchor"))["term"]
    words = F.slice("words", first_window, n_windows + window_words - 1)["term"]
    return window_groups.select("item_id", term.alias("term"), words.alias("words"))


def _split_by_segment(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Split sorted batches into slices that hold only postings or only probes for a single ``segment``."""
    for batch in batches:
        segments = batch["segment"].to_numpy()
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        boundaries = np.flatnonzero((np.diff(segments) != 0) | np.diff(is_probe)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield (segments[start], is_probe[start]), batch[start:end]


def search(
    index: DataFrame,
    items: DataFrame,
    window_words: int = 13,
    slop: int = 0,
    block_windows: int = 128,
    store: Store = snapshot,
) -> DataFrame:
    """Find all matches for every sliding window of ``items`` (``item_id``, ``text``) in a materialized index.

    A window is ``window_words`` consecutive words, or the whole item if it is shorter. It matches when
    its words appear in order with at most ``slop`` intervening words in total. Matches are returned as
    possibly overlapping spans: ``document``, ``item_id`` as a string, the zero-based word range
    ``[start, end)``, and ``is_exact``, which is false for matches that required slop.

    Windows are joined to the segments containing their rarest word, and each task streams them against
    one segment's postings at a time. The index is therefore scanned twice (once for its terms only),
    regardless of the item count. ``block_windows`` bounds row size for long items without affecting results.
    """
    blocks = _split_into_blocks(items, window_words, block_windows)
    blocks = store(blocks.withColumn("block", unhex(md5(array_join("words", " ")))))
    vocabulary = store(blocks.select(explode("words").alias("term")).distinct())
    segment_terms = store(
        index.select("segment", "term").join(vocabulary, "term", "left_semi")
    )
    routed_probes = segment_terms.join(
        store(_build_probes(blocks, segment_terms, window_words)), "term"
    ).drop("term")

    flagged_index = index.join(
        vocabulary.withColumn("is_wanted", lit(True)), "term", "left"
    )
    postings = flagged_index.where(
        col("is_wanted") | col("documents").isNotNull()
    ).drop("is_wanted")
    combined = postings.unionByName(routed_probes, allowMissingColumns=True).withColumn(
        "is_probe", col("words").isNotNull()
    )
    schema = to_arrow_schema(StructType.fromDDL(MATCH_SCHEMA))

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, is_probe), group in groupby(_split_by_segment(batches), itemgetter(0)):
            if not is_probe:
                segment = _SegmentPostings(
                    pa.Table.from_batches(batch for _, batch in group)
                )
                pa.default_memory_pool().release_unused()
                continue
            for _, probes in group:
                yield pa.record_batch(
                    segment.match(probes, window_words, slop), names=schema.names
                ).cast(schema)

    sorted_rows = combined.repartition("segment").sortWithinPartitions(
        "segment", "is_probe"
    )
    return store(sorted_rows.mapInArrow(search_segments, MATCH_SCHEMA))
