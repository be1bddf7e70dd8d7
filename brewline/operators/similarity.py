"""Find one similar peer for every set that has one, without an all-pairs comparison.

Sets are similar if their Jaccard similarity meets a threshold. Every candidate pair is verified
exactly. The search has four steps, each of which handles only the sets still unmatched:

1. Match owners of identical sets as peers, then deduplicate the sets.
2. Similar small sets differ by few items, so they become equal when those items are dropped.
   Each set generates its subsets with up to two items dropped (*cores*) and is compared only with the
   smallest set sharing each core, because no larger set can be a closer match through that core.
3. Only large sets can differ by more. Bucket them by MinHash bands (locality-sensitive hashing) and
   compare each with one representative per bucket. This runs in rounds with increasingly long
   bands while unmatched sets remain. It can produce false negatives.
4. Hash the items into more parts than two similar sets can differ in, so at least one part is identical
   (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006). The remaining unmatched
   sets are joined on their parts with a length filter, which has no false negatives. Unlike a prefix
   filter, it stays selective when there are only a few dozen items and none of them is rare.

The first three steps make a bounded number of comparisons per set, regardless of the number of sets.
"""

import random
from fractions import Fraction
from functools import partial
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_min,
    col,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from brewline.operators.frames import evaluate_once
from brewline.operators.joins import lookup_join
from brewline.sources.scratch import checkpoint

MAX_DROPPED_ITEMS = 2
# The number of cores is quadratic in the set size, so larger sets skip to step 3.
MAX_SET_SIZE_FOR_SUBSETS = 64
# LSH bands per round. Band length is chosen so that a pair at the threshold shares about three bands.
BANDS_PER_ROUND = (20, 50, 120)
SHARED_BANDS = 3
MINHASH_VALUES = 96


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity: intersection size divided by union size."""
    intersection_size = F.size(array_intersect(left, right))
    return intersection_size / (F.size(left) + F.size(right) - intersection_size)


def find_similar_peers(
    sets: DataFrame,
    owner_col: str,
    items_col: str,
    threshold: Fraction = Fraction(4, 5),
    exact: bool = True,
) -> DataFrame:
    """Return ``owner_col``, a similar ``peer`` and their exact ``jaccard`` for each owner with a match.

    ``sets`` must have one row per owner, with a non-empty array of distinct items in ``items_col``.
    If ``exact`` is false, the last step is skipped and a few percent of owners may be missed.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    owner_sets = checkpoint(
        sets.select(col(owner_col).alias("owner"), sort_array(items_col).alias("items"))
    )
    grouped = owner_sets.groupBy("items").agg(
        F.min("owner").alias("first"), F.max("owner").alias("last")
    )
    grouped = grouped.withColumn("alone", col("first") == col("last"))

    duplicate_peer = when(col("owner") == col("first"), col("last")).otherwise(
        col("first")
    )
    duplicates = lookup_join(
        owner_sets, grouped.filter(~col("alone")), "items", "inner"
    )
    duplicates = duplicates.select(
        "owner", duplicate_peer.alias("peer"), lit(1.0).alias("jaccard")
    )

    distinct_sets = grouped.select(col("first").alias("owner"), "items", "alone")
    matches = checkpoint(
        _select_best_peers(_pairs_by_subset(distinct_sets, threshold), threshold)
    )

    large_sets = distinct_sets.filter(
        F.size("items") >= ceil(_min_size_without_shared_subset(threshold) * threshold)
    )
    lsh_rounds = [partial(pairs_by_band, bands=bands) for bands in BANDS_PER_ROUND]
    for find_candidates in [*lsh_rounds, pairs_by_part] if exact else lsh_rounds:
        is_unmatched = (col("alone") & col("peer").isNull()).alias("alone")
        large_sets = checkpoint(
            large_sets.join(matches, "owner", "left").select(
                "owner", "items", is_unmatched
            )
        )
        if large_sets.filter(col("alone")).isEmpty():
            break
        matches = checkpoint(
            matches.unionByName(
                _select_best_peers(find_candidates(large_sets, threshold), threshold)
            )
        )
    return duplicates.unionByName(matches).withColumnRenamed("owner", owner_col)


def _min_size_without_shared_subset(threshold: Fraction) -> int:
    """Return the minimum size of the larger of two similar sets that share no core."""
    return min(
        ceil((MAX_DROPPED_ITEMS + 1) / (1 - threshold)), MAX_SET_SIZE_FOR_SUBSETS + 1
    )


def _multiply_exact(count: Column, ratio: Fraction) -> Column:
    """Return ``count * ratio``, which is exact whenever the result is an integer."""
    return count * ratio.numerator / ratio.denominator


def _select_best_peers(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Select each owner's most similar candidate, if it meets ``threshold``."""
    scored = pairs.filter(col("owner") != col("peer"))
    scored = scored.withColumn("jaccard", jaccard(col("items"), col("peer_items")))
    similar = scored.filter(col("jaccard") >= float(threshold))
    best = similar.groupBy("owner").agg(F.max(struct("jaccard", "peer")).alias("best"))
    return best.select("owner", "best.peer", "best.jaccard")


def _subset_fingerprints(distinct_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and ``core`` fingerprint, for the cores that are still similar to the set.

    A fingerprint is the XOR of the item hashes, so dropping an item takes one more XOR.
    """
    size = F.size("items")
    position = col("position")
    max_droppable = floor(_multiply_exact(size, 1 - threshold))
    fingerprint = aggregate(
        "items", lit(0).cast("bigint"), lambda acc, item: acc.bitwiseXOR(xxhash64(item))
    )
    subsets = distinct_sets.filter(size <= MAX_SET_SIZE_FOR_SUBSETS).withColumns(
        {"core": fingerprint, "position": size + 1}
    )
    for num_dropped in range(1, MAX_DROPPED_ITEMS + 1):
        # Position 0 drops nothing. Positions only decrease, so no subset is generated twice.
        max_position = when(
            (max_droppable >= num_dropped) & (position > 0), position - 1
        ).otherwise(0)
        subsets = subsets.withColumn(
            "position", explode(sequence(lit(0), max_position))
        )
        item_hash = when(
            position > 0, xxhash64(element_at("items", position))
        ).otherwise(0)
        subsets = subsets.withColumn("core", col("core").bitwiseXOR(item_hash))
    return subsets


def _pair_with_representatives(
    bucketed: DataFrame, bucket_col: str, priority: Column
) -> DataFrame:
    """Pair each set with its bucket's lowest-``priority`` set in both directions, keeping only unmatched owners."""
    member = struct(priority.alias("priority"), "owner", "items", "alone")
    members = bucketed.select(bucket_col, member.alias("member"))
    representatives = members.groupBy(bucket_col).agg(
        F.min("member").alias("chosen"), F.count("*").alias("members")
    )
    pairs = lookup_join(
        members, representatives.filter(col("members") > 1), bucket_col, "inner"
    )
    pairs = pairs.filter(col("member.owner") != col("chosen.owner"))
    symmetric_pairs = pairs.select(
        stack(lit(2), "member", "chosen", "chosen", "member").alias("one", "other")
    )
    return symmetric_pairs.filter(col("one.alone")).select(
        "one.owner",
        "one.items",
        col("other.owner").alias("peer"),
        col("other.items").alias("peer_items"),
    )


def _pairs_by_subset(distinct_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each set with the smallest set sharing each of its cores."""
    return _pair_with_representatives(
        _subset_fingerprints(distinct_sets, threshold), "core", F.size("items")
    )


def pairs_by_band(sets: DataFrame, threshold: Fraction, bands: int) -> DataFrame:
    """Pair each set with a random representative of each of its LSH buckets: at most two pairs per set and band.

    Representatives must be too large for subset matching to be exhaustive, as it already covers all other pairs.
    """
    band_length = min(
        max(round(log(SHARED_BANDS / bands, threshold)), 1), MINHASH_VALUES
    )
    rng = random.Random(bands)
    band_indices = [
        ", ".join(map(str, rng.sample(range(MINHASH_VALUES), band_length)))
        for _ in range(bands)
    ]

    def minhash(seed: Column) -> Column:
        return array_min(
            transform("items", lambda item: xxhash64(lit(bands), seed, item))
        )

    hashed = evaluate_once(
        sets, "values", transform(sequence(lit(1), lit(MINHASH_VALUES)), minhash)
    )
    banded = hashed.withColumn(
        "band", explode(array(*[expr(f"array({indices})") for indices in band_indices]))
    )
    signature = xxhash64(*[col("values")[col("band")[i]] for i in range(band_length)])
    bucketed = banded.withColumn("signature", signature)
    priority = struct(
        F.size("items") < _min_size_without_shared_subset(threshold),
        xxhash64("signature", "owner"),
    )
    pairs = _pair_with_representatives(bucketed, "signature", priority)
    return pairs.filter(
        greatest(F.size("items"), F.size("peer_items"))
        >= _min_size_without_shared_subset(threshold)
    )


def pairs_by_part(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each unmatched set with every set that shares an identical part and passes the length filter.

    The part count depends on the larger set of a pair, so each set is partitioned once per count that
    a peer could require. Rounding counts up to three significant bits limits how many there are.
    """

    def get_part_count(larger_size: Column) -> Column:
        min_parts = (
            floor(_multiply_exact(larger_size, 2 * (1 - threshold) / (1 + threshold)))
            + 1
        )
        step = F.pow(2, greatest(length(F.bin(min_parts)) - 3, lit(0)))
        return (F.ceil(min_parts / step) * step).cast("int")

    size = F.size("items").cast("bigint")
    part_counts = array_distinct(
        transform(
            sequence(size, floor(_multiply_exact(size, 1 / threshold))), get_part_count
        )
    )
    exploded = sets.withColumn("parts", explode(part_counts))
    exploded = exploded.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    part_items = F.filter(
        "items", lambda item: pmod(xxhash64(item), col("parts")) == col("part")
    )
    hashed = evaluate_once(
        exploded, "signature", xxhash64("parts", "part", sort_array(part_items))
    )

    unmatched = hashed.filter(col("alone")).select("signature", "owner", "items")
    candidates = hashed.select(
        "signature", col("owner").alias("peer"), col("items").alias("peer_items")
    )
    sizes = F.size("items"), F.size("peer_items")
    return unmatched.join(candidates, "signature").filter(
        least(*sizes) >= _multiply_exact(greatest(*sizes), threshold)
    )
