"""Remove long repeated substrings using a sparse suffix array ranked by distributed prefix doubling.

The distinct texts are logically concatenated, so each byte has one corpus offset, its ``place``, and
lower means earlier. One row per byte would be dozens of times the corpus size, so only the suffixes
sampled by ``winnowing`` are ranked; every repeat contains some of them.

1. A suffix's initial rank is the hash of its seed. Suffixes with a unique rank are discarded.
2. Spark pairs each rank with the rank 1, 2, 4, ... samples ahead, then sorts and reranks the pairs,
   until every suffix is unique or its ranked prefix reaches the threshold. A rank is the first offset
   with that prefix, so such a suffix starts a repeat if its rank is lower than its own offset.
3. This finds each repeat from its first sample to its last. For windows that extend beyond that, and
   repeats too short to contain enough samples, the suffix at every byte is ranked in the same way: by a
   quarter, half and then all of the threshold length. Unique suffixes are dropped after each sort.

Initial ranks are 64-bit hashes and all later ranks are offsets. A false positive would require two
strings that match on one hash to also collide on another.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    inline_outer,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftright,
    sqrt,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from brewline.functions.columns import bind_once
from brewline.llm.corpus import (
    attach,
    split_around_spans,
    document_sort_key,
    attach_deduplicated,
    document_key,
    merge_spans,
    array_or_empty,
    require_integer_ids,
    collect_sorted_spans,
    text_or_empty,
    total_span_length,
)
from brewline.llm.winnowing import seed_length, find_shared_samples
from brewline.operators.joins import lookup_join
from brewline.operators.ordering import running_totals
from brewline.sources.scratch import Store, snapshot, working_space

# Operations that only need nearby bytes are grouped into offset buckets of 2**STRETCH_BITS bytes.
STRETCH_BITS = 20
# Each sample has a few dozen windows, so a task sorts about a million windows.
SAMPLES_PER_TASK = 2**15
# Initial ranks of a window's four quarters. The first column ends up holding the rank of the whole window.
QUARTER_RANK_COLUMNS = ["rank", "rank_1", "rank_2", "rank_3"]


def _assign_corpus_offsets(docs: DataFrame, min_bytes: int, store: Store) -> DataFrame:
    """Return each ``document`` of at least ``min_bytes`` with its ``size`` and ``origin``.

    ``origin`` is the document's start offset in the corpus, or null if it duplicates an earlier text.
    """
    content_hash = unhex(sha2("text", 256))
    size = octet_length("text").cast("bigint")
    hashed = docs.select(
        document_key().alias("document"),
        content_hash.alias("content"),
        size.alias("size"),
    )
    hashed = store(hashed.filter(col("size") >= min_bytes).distinct())
    first_docs = hashed.groupBy("content", "size").agg(
        F.min(document_sort_key(col("document"))).alias("order")
    )
    # Leave a one-byte gap between texts so that matches in neighbouring texts are never adjacent.
    end_offsets = running_totals(
        first_docs.select(lit(0).alias("corpus"), "order", "size"),
        ["corpus"],
        ["order"],
        {"end": col("size") + 1},
    )
    start_offsets = end_offsets.select(
        "order.document", (col("end") - col("size")).alias("origin")
    )
    return store(hashed.join(start_offsets, "document", "left"))


def _shared_suffixes(texts: DataFrame, min_bytes: int, store: Store) -> DataFrame:
    """Return the sampled suffixes with a non-unique seed, and the offsets ``[start, end)`` their windows cover."""
    corpus_offset = col("origin") + col("offset")
    start = corpus_offset - col("lead")
    return store(find_shared_samples(texts, min_bytes)).select(
        "seed",
        "is_crowded",
        "origin",
        (col("origin") + col("number")).alias("number"),
        corpus_offset.alias("place"),
        start.alias("start"),
        (start + col("windows") + min_bytes - 1).alias("end"),
    )


def rerank(
    suffixes: DataFrame, rank: str, *extra_keys: str, keep_unique: Column | bool = False
) -> DataFrame:
    """Replace ``rank`` with the minimum ``place`` among rows that tie on ``rank`` and ``extra_keys``.

    Rows without a tie are dropped unless ``keep_unique`` is true for them.
    """
    tie_window = Window.partitionBy(rank, *extra_keys)
    reranked = suffixes.withColumns(
        {rank: F.min("place").over(tie_window), "last": F.max("place").over(tie_window)}
    )
    return reranked.filter((col(rank) < col("last")) | keep_unique).drop("last")


def _assign_initial_ranks(
    suffixes: DataFrame, group_size: int, store: Store
) -> DataFrame:
    """Rank samples by seed, salting skewed seeds into groups of roughly ``group_size`` samples.

    The first sample in each salted group has no earlier match and is left to ``find_repeats_by_window_doubling``.
    """
    skewed = suffixes.filter(col("is_crowded"))
    unskewed = suffixes.filter(~col("is_crowded"))
    # With powers of two, texts that share a group for one seed also share one for every rarer seed.
    group_count = F.pow(2, ceil(log2(count("*") / group_size))).cast("bigint")
    groups_per_seed = store(
        skewed.groupBy("seed")
        .agg(group_count.alias("groups"))
        .filter(col("groups") > 1)
    )
    salted_seed = xxhash64("seed", pmod(xxhash64("origin"), "groups"))
    rank = when(col("groups").isNull(), col("seed")).otherwise(salted_seed)
    salted = (
        skewed.join(groups_per_seed, "seed", "left")
        .withColumn("rank", rank)
        .drop("groups")
    )
    return salted.unionByName(unskewed.withColumn("rank", col("seed")))


def find_repeats_by_prefix_doubling(
    suffixes: DataFrame, min_bytes: int, group_size: int, store: Store
) -> DataFrame:
    """Find spans ``[start, end)`` of at least ``min_bytes`` whose content also occurs ``shift`` bytes earlier."""
    offset = col("place")
    length = col("length")
    rank = col("rank")
    ranked = _assign_initial_ranks(suffixes, group_size, store).withColumn(
        "length", lit(seed_length(min_bytes))
    )
    step, repeats = 1, []
    while True:
        lookahead = (
            Window.partitionBy("origin").orderBy("number").rangeBetween(step, step)
        )
        pairs = ranked.withColumns(
            {
                "tail": first(rank).over(lookahead),
                "end": first(offset + length).over(lookahead),
            }
        )
        pairs = pairs.filter((length < min_bytes) & col("tail").isNotNull()).withColumn(
            "length", col("end") - offset
        )
        ranked = store(
            rerank(pairs, "rank", "tail", "length").select(
                "origin", "number", "place", "length", "rank"
            )
        )
        repeats.append(ranked.filter((length >= min_bytes) & (rank < offset)))
        if ranked.filter(length < min_bytes).isEmpty():
            break
        step *= 2
    return reduce(DataFrame.unionByName, repeats).select(
        "origin",
        (offset - rank).alias("shift"),
        offset.alias("start"),
        (offset + length).alias("end"),
    )


def _merge_repeats(repeats: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent repeats that have the same shift."""
    repeats = repeats.sort_by([("shift", "ascending"), ("start", "ascending")])
    shifts, starts, ends = (
        repeats[name].to_numpy() for name in ("shift", "start", "end")
    )
    # Offset each shift into a disjoint range so that a single running maximum works for all of them.
    offsets = np.cumsum(np.diff(shifts, prepend=0) != 0) * (
        ends.max() - starts.min() + 1
    )
    first_indices = np.flatnonzero(
        starts + offsets > np.append(0, np.maximum.accumulate(ends + offsets)[:-1])
    )
    merged_ends = np.maximum.reduceat(ends, first_indices)
    return repeats.take(first_indices).set_column(
        repeats.column_names.index("end"), "end", [merged_ends]
    )


def _settle(rows: pa.Table) -> pa.Table:
    """Return an offset bucket's merged repeats, plus the suffixes with a window not contained in any of them.

    The first occurrence of every window belongs to one of these suffixes.
    """
    is_suffix = rows["seed"].is_valid()
    suffixes = rows.filter(is_suffix)
    repeats = rows.filter(pc.invert(is_suffix))
    if not repeats:
        return suffixes
    repeats = _merge_repeats(repeats).sort_by("start")
    max_ends = np.maximum.accumulate(np.append(0, repeats["end"].to_numpy()))
    preceding_counts = np.searchsorted(
        repeats["start"].to_numpy(), suffixes["start"].to_numpy(), side="right"
    )
    return pa.concat_tables(
        [
            repeats,
            suffixes.filter(max_ends[preceding_counts] < suffixes["end"].to_numpy()),
        ]
    )


def _extract_excerpts(suffixes: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract the ``bytes`` covered by each suffix's windows, for seeds whose count (``rivals``) exceeds one."""
    seed_counts = (
        suffixes.groupBy("seed")
        .agg(count("*").alias("rivals"))
        .filter(col("rivals") > 1)
    )
    candidates = lookup_join(suffixes, seed_counts, "seed", "inner").groupBy("origin")
    candidates = candidates.agg(
        collect_list(struct("seed", "rivals", "start", "end")).alias("wanted")
    )

    def with_bytes(text: Column, suffix: Column) -> Column:
        offset = suffix["start"] - col("origin")
        size = suffix["end"] - suffix["start"]
        return suffix.withField(
            "bytes", substring(text, (offset + 1).cast("int"), size.cast("int"))
        )

    excerpts = bind_once(
        col("text"),
        lambda text: transform("wanted", lambda suffix: with_bytes(text, suffix)),
    )
    return texts.join(candidates, "origin").select("origin", inline_outer(excerpts))


def _explode_windows(excerpts: DataFrame, min_bytes: int) -> DataFrame:
    """Explode excerpts into one row per window, with its ``place`` and initial ``QUARTER_RANK_COLUMNS``."""
    quarter = -(-min_bytes // 4)
    position = (col("place") - col("start") + 1).cast("int")
    initial_ranks = {
        name: xxhash64(
            substring(
                "bytes", position + min(i * quarter, min_bytes - quarter), lit(quarter)
            )
        )
        for i, name in enumerate(QUARTER_RANK_COLUMNS)
    }
    windows = excerpts.withColumn(
        "place", explode(sequence("start", col("end") - min_bytes))
    )
    return windows.withColumns(initial_ranks).drop("bytes", "start", "end")


def _rank_windows(windows: DataFrame, keep_unique: Column | bool = False) -> DataFrame:
    """Set each window's ``rank`` to the first offset in its ``group`` with the same bytes.

    Each row already holds the ranks one, two and three quarters ahead, so pairing them needs no shuffle.
    """
    rank_cols = QUARTER_RANK_COLUMNS
    while len(rank_cols) > 1:
        rank_cols, tail_cols = rank_cols[::2], rank_cols[1::2]
        for rank_col, tail_col in zip(rank_cols, tail_cols):
            windows = rerank(
                windows, rank_col, tail_col, "group", keep_unique=keep_unique
            ).drop(tail_col)
    return windows


def _covered_spans(windows: DataFrame, min_bytes: int, *extra_keys: str) -> DataFrame:
    """Return the spans ``[start, end)`` covered by the windows.

    Windows that start in the same block always overlap, so they are merged if they match on ``extra_keys``.
    """
    offset = col("place")
    blocks = windows.groupBy(
        "origin", (offset - offset % min_bytes).alias("block"), *extra_keys
    )
    return blocks.agg(
        F.min(offset).alias("start"), (F.max(offset) + min_bytes).alias("end")
    ).drop("block")


def find_repeats_by_window_doubling(
    excerpts: DataFrame, min_bytes: int, group_size: int, store: Store
) -> DataFrame:
    """Find the spans ``[start, end)`` of excerpt windows whose rank is lower than their own offset.

    Identical windows select the same seed, so windows are first ranked locally, grouped by seed. A seed too
    frequent for one task is salted into several groups, and each passes the first occurrence of every window
    to a global stage. That stage partitions by content to co-locate identical windows, at most one per group.
    """
    is_repeat = col("rank") < col("place")
    is_salted = col("rivals") > group_size
    num_partitions = max(
        excerpts.count() // SAMPLES_PER_TASK,
        excerpts.sparkSession.sparkContext.defaultParallelism,
    )
    # Cap at the square root, since more salts would only move the skew to the global stage.
    num_salts = ceil(least(col("rivals") / group_size, sqrt("rivals")))
    # Repartition by group before exploding, so that the windows are sorted but never shuffled.
    salted = excerpts.withColumn(
        "group", xxhash64("seed", pmod(xxhash64("start"), num_salts))
    )
    windows = _explode_windows(salted.repartition(num_partitions, "group"), min_bytes)
    windows = windows.withColumn(
        "entry", when(is_salted, struct(*QUARTER_RANK_COLUMNS))
    ).drop("seed", "rivals")

    needs_global_rank = col("entry").isNotNull()
    ranked = _rank_windows(windows, keep_unique=needs_global_rank)
    # Adding the offset to entry keeps each global candidate in its own row while repeats are merged into spans.
    ranked = ranked.withColumn(
        "entry", when(~is_repeat, col("entry").withField("place", col("place")))
    )
    local_spans = store(
        _covered_spans(ranked.filter(is_repeat | needs_global_rank), min_bytes, "entry")
    )

    candidates = (
        local_spans.filter(needs_global_rank)
        .select("origin", "entry.*")
        .withColumn("group", xxhash64(*QUARTER_RANK_COLUMNS))
    )
    global_ranks = _rank_windows(candidates.repartition(num_partitions, "group"))
    return (
        local_spans.filter(~needs_global_rank)
        .drop("entry")
        .unionByName(_covered_spans(global_ranks.filter(is_repeat), min_bytes))
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, group_size: int = 1024
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also starts earlier in the corpus.

    "Earlier" means a smaller ``doc_id``, or a lower offset in the same text. Substrings may overlap, never
    cross documents, and are matched against the original input. Adds ``n_bytes``, the maximal
    ``removed_spans`` (zero-based byte ranges ``[start, end)``), ``n_removed`` and ``kept``. The ``kept``
    column is binary because a removal may split a character. A seed with more than ``group_size``
    suffixes is split across tasks, which does not affect results.

    Null, empty and short texts have nothing removed. Null ids sort last, and documents with the same id
    are ordered by a hash of the text. Duplicate rows do not count as repeats of each other. Otherwise the
    conventions in ``corpus`` apply.
    """
    require_integer_ids(docs)
    with working_space(docs.sparkSession) as store:
        doc_offsets = _assign_corpus_offsets(docs, min_bytes, store)
        originals = doc_offsets.filter(col("origin").isNotNull()).select(
            "document", "origin"
        )
        texts = attach_deduplicated(docs.select("doc_id", "text"), originals)
        texts = store(texts.select("origin", col("text").cast("binary")))

        suffixes = _shared_suffixes(texts, min_bytes, store)
        suffix_spans = suffixes.select("origin", "start", "end", "seed")
        combined = find_repeats_by_prefix_doubling(
            suffixes, min_bytes, group_size, store
        ).unionByName(suffix_spans, allowMissingColumns=True)
        bucketed = combined.withColumn("stretch", shiftright("origin", STRETCH_BITS))
        pruned = store(
            bucketed.groupBy("stretch")
            .applyInArrow(_settle, bucketed.schema)
            .drop("stretch", "shift")
        )
        repeats = pruned.filter(col("seed").isNull())
        unresolved = pruned.filter(col("seed").isNotNull())
        window_repeats = find_repeats_by_window_doubling(
            store(_extract_excerpts(unresolved, texts)), min_bytes, group_size, store
        )

        relative_bounds = [
            (col(bound) - col("origin")).alias(bound) for bound in ("start", "end")
        ]
        raw_spans = repeats.select("origin", *relative_bounds).unionByName(
            window_repeats.select("origin", *relative_bounds)
        )
        spans = merge_spans(raw_spans, ["origin"])
        doc_spans = (
            spans.groupBy("origin")
            .agg(collect_sorted_spans().alias("removed_spans"))
            .join(originals, "origin")
        )
        full_span = array(
            struct(lit(0).cast("bigint").alias("start"), col("size").alias("end"))
        )
        duplicates = doc_offsets.filter(col("origin").isNull()).withColumn(
            "removed_spans", full_span
        )
        removals = snapshot(
            doc_spans.unionByName(duplicates, allowMissingColumns=True).select(
                "document", "removed_spans"
            )
        )

    data, spans = text_or_empty().cast("binary"), array_or_empty("removed_spans")
    retained_bytes = array_join(
        bind_once(data, lambda text: split_around_spans(text, spans)), ""
    ).cast("binary")
    return attach(docs, removals).withColumns(
        {
            "n_bytes": octet_length(data).cast("bigint"),
            "removed_spans": spans,
            "n_removed": total_span_length(spans),
            "kept": retained_bytes,
        }
    )
