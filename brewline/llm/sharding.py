"""Balanced shard assignment that moves few rows when a shard is added.

Uses consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018). Each shard has
many virtual nodes on a hash ring. A row is assigned to the first node clockwise from the hash of its
id, and overflows to subsequent nodes until it reaches a shard with free capacity.

All rows on the arc before a node follow the same probe sequence. Overflow is therefore computed from
one count per arc, regardless of the number of rows, and each row then looks up its assignment by its
position in ring order.
"""

import math
from collections import deque

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from brewline.operators.ordering import number_rows
from brewline.sources.scratch import snapshot

# Limits the data collected and broadcast: one arc per node, and one row range per arc and per shard.
MAX_NODES = 2**21


def build_hash_ring(
    shards: int, virtual_nodes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted virtual node hashes and each node's shard. Adding shards never moves existing nodes."""
    node_keys = [
        f"{shard}/{node}".encode()
        for shard in range(shards)
        for node in range(virtual_nodes)
    ]
    node_hashes = np.array(
        [xxhash.xxh64_intdigest(key, seed) for key in node_keys], np.uint64
    ).view(np.int64)
    order = np.argsort(node_hashes, kind="stable")
    return node_hashes[order], order // virtual_nodes


def _shard_capacities(row_count: int, shards: int, slack: float) -> list[int]:
    base_capacity, remainder = divmod(row_count + math.ceil(row_count * slack), shards)
    return [base_capacity + (shard < remainder) for shard in range(shards)]


def _allocate_shard_ranges(
    arc_counts: dict[int, int], node_shards: list[int], capacities: list[int]
) -> np.ndarray:
    """Split the ring-ordered rows into ranges of (first position, last position, shard, first slot).

    All rows try their primary node before any overflow is assigned, so only excess rows leave their shard.
    """
    pending, position = deque(), 1
    for arc, row_count in sorted(arc_counts.items()):
        pending.append((arc, position, row_count))
        position += row_count
    loads, ranges = [0] * len(capacities), []
    while pending:
        node, position, row_count = pending.popleft()
        shard = node_shards[node % len(node_shards)]
        allocated = min(row_count, capacities[shard] - loads[shard])
        if allocated:
            ranges.append((position, position + allocated - 1, shard, loads[shard]))
            loads[shard] += allocated
        if allocated < row_count:
            pending.append((node + 1, position + allocated, row_count - allocated))
    return np.array(sorted(ranges), np.int64).reshape(-1, 4)


def _range_join(
    df: DataFrame, value_col: str, ranges: pa.Table, domain_size: int
) -> DataFrame:
    """Join each row to the range ``[low, high]`` that contains its ``value_col``.

    The ranges together cover ``domain_size`` values. The domain is split into roughly as many
    equal-width bins as there are ranges, and each range is replicated to every bin it overlaps. This
    turns the lookup into a hash join with at most about two rows per range.
    """
    bin_bits = min((domain_size // max(len(ranges), 1)).bit_length(), 63)
    bins = sequence(shiftright("low", bin_bits), shiftright("high", bin_bits))
    binned_ranges = df.sparkSession.createDataFrame(ranges).withColumn(
        "cell", explode(bins)
    )
    candidates = df.withColumn("cell", shiftright(value_col, bin_bits)).join(
        broadcast(binned_ranges), "cell"
    )
    return candidates.filter(col(value_col).between(col("low"), col("high")))


def assign_shards(
    docs: DataFrame,
    shards: int,
    slack: float = 0.0,
    virtual_nodes: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    A total capacity of 1 + ``slack`` times the row count is divided evenly among the shards. Without
    slack, shard sizes differ by at most one; more slack moves fewer rows when rows or shards are added.

    Only ``doc_id`` is required, and it alone determines a row's point on the ring. Rows with equal or
    null ids share a point and overflow like any others, in a deterministic order based on their values.
    Each duplicate row gets its own slot, and the range-partitioned sort can split such a group. Empty
    input gives empty output. Other columns pass through unchanged, including nulls, except that
    existing ``shard`` and ``slot`` columns are replaced.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    if shards * virtual_nodes > MAX_NODES:
        raise ValueError(
            f"a ring holds at most {MAX_NODES} nodes; give each shard fewer virtual_nodes"
        )

    hashed = docs.drop("shard", "slot").select(
        struct("*").alias("row"),
        xxhash64(lit(seed), "doc_id").alias("point"),
        xxhash64(to_json(struct("*"))).alias("values"),
        spark_partition_id().alias("origin"),
    )
    numbered = number_rows(hashed, ["point", "values", "origin"], store=snapshot)

    # Each arc ends at its node. The arc after the last node wraps around to the first node.
    node_hashes, node_shards = build_hash_ring(shards, virtual_nodes, seed)
    lows = np.append(-(2**63), node_hashes + 1)
    highs = np.append(node_hashes, 2**63 - 1)
    arcs = pa.table({"low": lows, "high": highs, "arc": np.arange(len(lows))})
    arc_counts = dict(
        _range_join(numbered, "point", arcs, 2**64).groupBy("arc").count().collect()
    )

    total_rows = sum(arc_counts.values())
    lows, highs, shard_ids, first_slots = _allocate_shard_ranges(
        arc_counts, node_shards.tolist(), _shard_capacities(total_rows, shards, slack)
    ).T
    ranges = pa.table(
        {
            "low": lows,
            "high": highs,
            "shard": shard_ids.astype(np.int32),
            "first_slot": first_slots,
        }
    )
    slot = col("first_slot") + col("position") - col("low")
    return _range_join(numbered, "position", ranges, total_rows).select(
        "row.*", "shard", slot.alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard and sorted by slot.

    A large shard is written by multiple tasks, and its file names sort in slot order.
    """
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)
