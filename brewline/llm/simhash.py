"""Near-duplicate detection with 64-bit SimHash fingerprints and pigeonhole blocking.

If the bits are split into d + 3 blocks, fingerprints that differ in at most d bits match on at least
three blocks. Fingerprints are therefore bucketed by every combination of three blocks, and the Hamming
distance is verified within each bucket (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web
Crawling", 2007). For d = 3 the bucket key has about 32 bits, so unrelated documents rarely collide.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
)

from brewline.llm.batches import slice_by_size
from brewline.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from brewline.llm.corpus import (
    attach,
    document_sort_key,
    attach_deduplicated,
    document_key,
    require_integer_ids,
    text_or_empty,
)
from brewline.operators.joins import lookup_join
from brewline.sources.scratch import Store, snapshot, working_space

BITS = 64
HASH_SEED = 42
SHARED_BLOCKS = 3
# Number of shingles and bucket members that a task processes at a time.
SHINGLES_PER_BATCH = 2**15
MEMBERS_PER_BATCH = 2**14


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    while (batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1), "little", signed=True
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    The text is lowercased (ASCII only) and split on whitespace. The words of a shingle are joined by a
    space, and duplicate shingles count each time. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words has fingerprint zero.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def _block_masks(max_distance: int) -> Column:
    block_count = max_distance + SHARED_BLOCKS
    blocks = [
        sum(1 << bit for bit in range(first_bit, BITS, block_count))
        for first_bit in range(block_count)
    ]
    masks = np.array(
        [sum(combination) for combination in combinations(blocks, SHARED_BLOCKS)],
        np.uint64,
    )
    return lit(masks.view(np.int64).tolist()).cast("array<bigint>")


def _refine_masks(mask: Column, varying_mask: Column, max_distance: int) -> Column:
    """Split ``varying_mask`` into ``max_distance`` + 1 blocks and return ``mask`` extended with each one.

    Any pair in the bucket within ``max_distance`` matches on at least one of the resulting masks.
    """
    bits = lit((np.int64(1) << np.arange(BITS)).tolist())
    varying_bits = F.filter(bits, lambda bit: varying_mask.bitwiseAND(bit) != 0)

    def extend_mask(block: int) -> Column:
        block_bits = F.filter(
            varying_bits, lambda _, i: i % (max_distance + 1) == block
        )
        return aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return array(*map(extend_mask, range(max_distance + 1)))


def _verify_candidates(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Check pairwise Hamming distances within each bucket and return at most one edge per member."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    indices = np.arange(len(members))
    sources, targets = [], []
    for step in range(1, sizes.max()):
        indices = indices[indices + step < bucket_end[indices]]
        matches = indices[
            np.bitwise_count(
                (members[indices] ^ members[indices + step]).view(np.uint64)
            )
            <= max_distance
        ]
        sources.append(members[matches])
        targets.append(members[matches + step])
    return build_star_edges(np.concatenate(sources), np.concatenate(targets))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int, store: Store
) -> DataFrame:
    """Return edges that connect near-duplicates among the distinct ``fingerprint`` values.

    The edges give the same connected components as the set of all pairs within ``max_distance``.
    Buckets larger than ``bucket_size`` are not sent to a task. They are split by reapplying the
    pigeonhole principle to the bits in which their members differ, until each is small enough.
    """

    def verify_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in (batch["members"] for batch in batches):
            for chunk in slice_by_size(
                buckets.value_lengths().to_numpy(), MEMBERS_PER_BATCH
            ):
                yield _verify_candidates(buckets[chunk], max_distance)

    fingerprint = col("fingerprint")
    bucket_keys = ["mask", "block"]
    varying_mask = bit_or(fingerprint).bitwiseXOR(bit_and(fingerprint))
    # A larger bucket varies in more than max_distance bits, so splitting it always makes progress.
    within_limit = col("size") <= max(bucket_size, 2**max_distance)
    pending = fingerprints.select(
        fingerprint, explode(_block_masks(max_distance)).alias("mask")
    )
    edges = []
    while True:
        bucketed = pending.withColumn("block", fingerprint.bitwiseAND(col("mask")))
        bucket_stats = bucketed.groupBy(*bucket_keys).agg(
            count("*").alias("size"), varying_mask.alias("varying")
        )
        members = store(
            lookup_join(
                bucketed, bucket_stats.filter(col("size") > 1), bucket_keys, "inner"
            )
        )
        buckets = (
            members.filter(within_limit)
            .groupBy(*bucket_keys)
            .agg(collect_list(fingerprint).alias("members"))
        )
        edges.append(buckets.select("members").mapInArrow(verify_buckets, EDGE_SCHEMA))
        oversized = members.filter(~within_limit)
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, edges).distinct()
        refined_masks = _refine_masks(col("mask"), col("varying"), max_distance)
        pending = oversized.select(
            fingerprint, explode(refined_masks).alias("mask")
        ).distinct()


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return the ``fingerprint``, ``component_id`` and ``is_first`` flag for each ``document``."""
    require_integer_ids(docs)
    with working_space(docs.sparkSession) as store:
        fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
        fingerprints = store(
            docs.select(document_key().alias("document"), fingerprint).distinct()
        )
        edges = find_near_duplicate_edges(
            fingerprints.select("fingerprint").distinct(),
            max_distance,
            bucket_size,
            store,
        )
        components = connected_components(edges, store).withColumnRenamed(
            "node", "fingerprint"
        )
        labeled = lookup_join(fingerprints, components, "fingerprint").withColumn(
            "leader", coalesce("leader", "fingerprint")
        )
        first_docs = labeled.groupBy("leader").agg(
            F.min(document_sort_key(col("document")))["document"].alias("first")
        )
        return snapshot(
            lookup_join(labeled, first_docs, "leader").select(
                "document",
                "fingerprint",
                col("first.doc_id").alias("component_id"),
                (col("document") == col("first")).alias("is_first"),
            )
        )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 512,
) -> DataFrame:
    """Group documents that are transitively connected by fingerprints at most ``max_distance`` bits apart.

    Adds ``fingerprint`` (the ``simhash``), ``component_id`` (the group's smallest id) and ``is_first``
    (true for one document per group). Fingerprints are deduplicated before the search, so a group of
    exact duplicates can be any size. ``bucket_size`` limits the work per task without affecting results.

    Null, empty and blank texts have fingerprint zero and are grouped like any other. Null ids sort
    last, so ``component_id`` is null only if every id in the group is null. Otherwise the conventions
    in ``corpus`` apply.
    """
    return attach(
        docs, _group_near_duplicates(docs, shingle_words, max_distance, bucket_size)
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 512,
) -> DataFrame:
    """Return only the first row of each group from ``near_duplicate_groups``, with all columns unchanged."""
    groups = _group_near_duplicates(docs, shingle_words, max_distance, bucket_size)
    return attach_deduplicated(docs, groups.filter(col("is_first")).select("document"))
