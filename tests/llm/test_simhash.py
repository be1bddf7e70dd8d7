import random

import xxhash
from pyspark.sql.functions import lit

from brewline.llm.components import EDGE_SCHEMA, connected_components
from brewline.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from brewline.sources.scratch import snapshot
from tests.llm.samples import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    random_text,
)
from tests.support import make_df, rows, settings


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_duplicate_groups(fingerprints):
    """Map each fingerprint to its connected component, linking pairs with a Hamming distance of at most 3."""
    groups = []
    for value in set(fingerprints):
        adjacent = [
            group
            for group in groups
            if any(((value ^ other) % 2**64).bit_count() <= 3 for other in group)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {value}.union(*adjacent)
        ]
    return {value: group for group in groups for value in group}


def test_groups_match_all_pairs_comparison(spark, many_tasks):
    data = [
        (n, f"{random_text(n % 6, 400)} {random_text(n, n % 9)}") for n in range(90)
    ]
    data += [
        *edge_case_rows("two words"),
        (100, "one"),
        (101, "A b\x0bC"),
        (102, "a B c"),
        (103, random_text(7, 70_000)),
    ]
    result = near_duplicate_groups(
        documents(spark, data).withColumn("fingerprint", lit("replaced"))
    )
    assert_preserves_columns(result)

    fingerprints = {text: reference_simhash(text) for _, text in data}
    groups = reference_duplicate_groups(fingerprints.values())
    actual = result.collect()
    assert len(actual) == len(data) and max(map(len, groups.values())) > 3
    for row in actual:
        ids = [
            doc_id
            for doc_id, text in data
            if doc_id is not None
            and fingerprints[text] in groups[fingerprints[row.text]]
        ]
        assert (row.fingerprint % 2**64, row.component_id) == (
            fingerprints[row.text],
            min(ids, default=None),
        )


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    rng = random.Random(2)
    bit_masks = [1 << bit for bit in range(63)] + [-(2**63)]
    fingerprints = {
        12345 ^ sum(rng.sample(bit_masks[40:], rng.randint(3, 6))) for _ in range(300)
    }
    edges = find_near_duplicate_edges(
        make_df(spark, "fingerprint bigint", list(fingerprints)), 3, 24, snapshot
    )
    expected = [
        (value, min(group))
        for value, group in reference_duplicate_groups(fingerprints).items()
        if value != min(group)
    ]
    assert 50 < len(expected) < 290
    assert rows(connected_components(edges, snapshot)) == sorted(expected)


def test_long_chains_are_connected_across_tasks(spark):
    nodes = random.Random(3).sample(range(-100, 100), 60)
    chains = [nodes[:45], nodes[45:]]
    edges = make_df(
        spark, EDGE_SCHEMA, [edge for chain in chains for edge in zip(chain, chain[1:])]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        actual = rows(connected_components(edges, snapshot))
    assert actual == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_keeps_exactly_one_row_per_group(spark):
    data = [
        (2, "a b c", "y"),
        (2, "a b c", "x"),
        (3, "A B C", None),
        (None, "a b c", None),
        (None, "d", None),
    ]
    docs = documents(
        spark, [*data, (5, None, None), (6, "", None)], "fingerprint string"
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert rows(deduped.select("doc_id", "text", "fingerprint")) == [
        (2, "a b c", "x"),
        (5, None, None),
        (None, "d", None),
    ]


def test_handles_empty_corpus(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_drop_near_duplicates_shuffles_texts_once(spark, tmp_path):
    input_dir = str(tmp_path / "documents")
    documents(spark, [(n, random_text(n % 2, 20)) for n in range(4)]).write.parquet(
        input_dir
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            drop_near_duplicates(spark.read.parquet(input_dir))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    # One exchange shuffles the texts; the other shuffles the keys of the retained documents.
    assert plan.count("Exchange hashpartitioning") == 2
