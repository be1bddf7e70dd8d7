from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit, xxhash64

from brewline.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.samples import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    random_text,
)
from tests.support import rows


def ids(spark, count):
    return spark.range(count).toDF("doc_id")


def shard_by_id(spark, count, n_shards, **options):
    return dict(
        assign_shards(ids(spark, count), n_shards, **options)
        .select("doc_id", "shard")
        .collect()
    )


def test_shards_match_sequential_hash_ring_assignment(spark, many_tasks):
    node_hashes, node_shards = build_hash_ring(7, 3, 42)
    hashed_ids = rows(ids(spark, 500).select(xxhash64(lit(42), "doc_id"), "doc_id"))
    queue = [
        (doc_id, bisect_left(node_hashes, key_hash)) for key_hash, doc_id in hashed_ids
    ]
    remaining_capacity = [72] * 3 + [71] * 4
    expected = {}
    for doc_id, node in queue:
        shard = node_shards[node % len(node_shards)]
        if remaining_capacity[shard]:
            remaining_capacity[shard] -= 1
            expected[doc_id] = shard
        else:
            queue.append((doc_id, node + 1))
    assert len(queue) > 550
    assert shard_by_id(spark, 500, 7, virtual_nodes=3) == expected


@pytest.mark.parametrize("slack, most_moved", [(0.0, 0.07), (0.25, 0.03)])
def test_adding_shard_reassigns_few_rows(spark, slack, most_moved):
    before, after = (
        shard_by_id(spark, 40_000, n_shards, slack=slack) for n_shards in (40, 41)
    )
    assert max(Counter(before.values()).values()) <= 1000 * (1 + slack)
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < most_moved * len(
        before
    )


def test_balances_skewed_and_edge_case_rows_with_contiguous_slots(spark, many_tasks):
    data = [
        *edge_case_rows("text"),
        (1, random_text(1, 100_000)),
        *[(2, "copy")] * 50,
        *[(None, str(n)) for n in range(42)],
    ]
    docs = documents(spark, data).withColumns(
        {"shard": lit("replaced"), "tags": create_map(lit(1), "text")}
    )
    result = assign_shards(docs, 10)
    assert_preserves_columns(result)
    assignments = rows(result.select("shard", "slot", "doc_id", "text"))
    slots = defaultdict(list)
    for shard, slot, *_ in assignments:
        slots[shard].append(slot)
    assert slots == {shard: list(range(11 if shard < 3 else 10)) for shard in range(10)}
    assert Counter(row[2:] for row in assignments) == Counter(data)
    assert (
        rows(
            assign_shards(docs.repartition(2), 10).select(
                "shard", "slot", "doc_id", "text"
            )
        )
        == assignments
    )


def test_handles_single_node_ring_and_more_shards_than_rows(spark):
    single_shard_df = assign_shards(ids(spark, 50), 1, virtual_nodes=1)
    assert rows(single_shard_df.select("shard", "slot")) == [
        (0, slot) for slot in range(50)
    ]
    assert rows(assign_shards(ids(spark, 3), 40).select("shard", "slot")) == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]


def test_written_shards_are_in_slot_order(spark, many_tasks, tmp_path):
    write_shards(assign_shards(ids(spark, 300), 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(150))


def test_handles_empty_corpus_and_rejects_invalid_shard_counts(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
    with pytest.raises(ValueError, match="positive"):
        assign_shards(ids(spark, 1), 0)
    with pytest.raises(ValueError, match="fewer virtual_nodes"):
        assign_shards(ids(spark, 1), 100_000)
