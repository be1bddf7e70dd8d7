import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from brewline.llm.corpus import merge_spans
from brewline.llm.suffix_dedup import (
    _assign_initial_ranks,
    _shared_suffixes,
    find_repeats_by_prefix_doubling,
    find_repeats_by_window_doubling,
    remove_repeats,
    rerank,
)
from brewline.sources.scratch import snapshot
from tests.llm.samples import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    random_text,
    spans,
)
from tests.support import data_dir, make_df, settings


def assert_equals_brute_force(result, min_bytes):
    """Assert that the result matches a bytewise sliding-window deduplication, and return the collected rows."""
    actual = result.collect()
    seen = set()
    expected = {}
    corpus = {(row.doc_id, row.text) for row in actual}
    for doc_id, text in sorted(corpus, key=lambda row: (row[0] is None, row[0] or 0)):
        encoded, removed = (text or "").encode(), []
        for offset in range(len(encoded) - min_bytes + 1):
            if encoded[offset : offset + min_bytes] in seen:
                start = (
                    removed.pop()[0] if removed and removed[-1][1] >= offset else offset
                )
                removed.append((start, offset + min_bytes))
            seen.add(encoded[offset : offset + min_bytes])
        boundaries = [
            0,
            *[boundary for span in removed for boundary in span],
            len(encoded),
        ]
        retained = b"".join(
            encoded[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        expected[doc_id, text] = (
            len(encoded),
            removed,
            len(encoded) - len(retained),
            retained,
        )
    for row in actual:
        assert (
            row.n_bytes,
            spans(row.removed_spans),
            row.n_removed,
            bytes(row.kept),
        ) == expected[row.doc_id, row.text]
    return actual


def test_passages_edits_runs_and_edge_cases_match_brute_force(spark):
    passage = random_text(1, 80)
    long_text = random_text(2, 30_000)
    data = [(n, f"<{n}>{passage[n : 2 * n + 90]}[{n}]") for n in range(30)]
    data += [
        (40, "a" * 99),
        (41, "b" * 100),
        (42, "c" * 101),
        (43, "xy" * 2000),
        (44, "b" * 100),
    ]
    data += [
        (45, "é" * 60 + "à"),
        (46, "é" * 60 + "ç"),
        (50, long_text),
        (51, long_text.replace("w123", "#")),
    ]
    data += edge_case_rows(passage)
    result = remove_repeats(
        documents(spark, data).withColumn("kept", lit("replaced")), group_size=8
    )
    assert_preserves_columns(result)
    assert len(assert_equals_brute_force(result, 100)) == len(data)


@pytest.mark.parametrize("min_bytes", [12, 15])
def test_random_texts_with_short_repeats_match_brute_force(
    spark, many_tasks, min_bytes
):
    rng = random.Random(min_bytes)
    data = [(n, "".join(rng.choices("ab", k=rng.randrange(120)))) for n in range(100)]
    actual = assert_equals_brute_force(
        remove_repeats(documents(spark, data), min_bytes, group_size=12), min_bytes
    )
    assert (
        0.2
        < sum(row.n_removed for row in actual) / sum(row.n_bytes for row in actual)
        < 0.95
    )


def test_seed_frequent_in_one_batch_is_matched_in_other_batches(spark):
    passage = random_text(5, 30)
    data = [
        (1, f"before {passage}"),
        (2, "".join(f"{n}:{passage}" for n in range(100))),
        (3, f"{passage} after"),
    ]
    data += [(n, f"{n} {random_text(6, 30)}") for n in range(4, 8)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert_equals_brute_force(remove_repeats(documents(spark, data)), 100)


def test_sample_corpus_matches_brute_force(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    assert_equals_brute_force(remove_repeats(docs), 100)


def test_prefix_doubling_alone_finds_repeat_except_at_boundaries(spark):
    passage = random_text(3, 400).encode()
    texts = make_df(
        spark, "origin bigint, text binary", [(1, passage), (10_001, b"-" + passage)]
    )
    repeats = find_repeats_by_prefix_doubling(
        _shared_suffixes(texts, 100, snapshot), 100, 1024, snapshot
    )
    (repeat,) = merge_spans(repeats, ["origin", "shift"]).collect()
    assert (repeat.origin, repeat.shift) == (10_001, 10_001)
    assert repeat.end - repeat.start > len(passage) - 100


@pytest.mark.parametrize(("keep_unique", "unique"), [(False, {}), (True, {5: 5})])
def test_rerank_assigns_min_position_to_ties_and_respects_keep_unique(
    spark, keep_unique, unique
):
    data = [(9, 1, 2), (4, 1, 2), (5, 1, 3), (6, 2, 2), (7, 2, 2), (8, 1, 2)]
    suffixes = make_df(spark, "place bigint, rank bigint, tail bigint", data)
    reranked = rerank(suffixes, "rank", "tail", keep_unique=keep_unique)
    assert (
        dict(reranked.select("place", "rank").collect())
        == {4: 4, 8: 4, 9: 4, 6: 6, 7: 6} | unique
    )


def test_frequent_seed_windows_are_ranked_exactly_with_bounded_group_size(
    spark, monkeypatch
):
    max_group_sizes = []

    def rerank_spy(suffixes, *columns, **options):
        max_group_sizes.append(
            suffixes.groupBy("group").count().agg(F.max("count")).first()[0] or 0
        )
        return rerank(suffixes, *columns, **options)

    monkeypatch.setattr("brewline.llm.suffix_dedup.rerank", rerank_spy)
    # Each excerpt has two windows: one common to all excerpts, and one that repeats every 250 excerpts.
    data = [
        (100 * n, 7, 2000, 100 * n, 100 * n + 13, b"shared bytes" + bytes([n % 250]))
        for n in range(2000)
    ]
    excerpts = make_df(
        spark,
        "origin bigint, seed bigint, rivals bigint, start bigint, end bigint, bytes binary",
        data,
    )
    actual = (
        merge_spans(
            find_repeats_by_window_doubling(excerpts, 12, 50, snapshot), ["origin"]
        )
        .select("start", "end")
        .collect()
    )
    assert dict(actual) == {100 * n: 100 * n + 12 + (n >= 250) for n in range(1, 2000)}
    assert max(max_group_sizes) < 200


def test_removes_no_bytes_from_distinct_texts_without_rank_ties(spark, monkeypatch):
    monkeypatch.setattr(
        "brewline.llm.suffix_dedup.rerank",
        lambda suffixes, *columns, **options: suffixes.limit(0),
    )
    passage = random_text(7, 200)
    result = remove_repeats(
        documents(spark, [(1, passage), (2, f"-{passage}"), (3, passage[:100] + "!")])
    )
    assert [row.n_removed for row in result.collect()] == [0, 0, 0]


def test_frequent_seed_is_split_across_ranks(spark):
    samples = spark.range(6000).select(
        col("id").alias("origin"), least(col("id"), lit(1000)).alias("seed")
    )
    ranked = _assign_initial_ranks(
        samples.withColumn("is_crowded", col("seed") >= 999), 100, snapshot
    )
    sizes = [row["count"] for row in ranked.groupBy("rank").count().collect()]
    assert sum(sizes) == 6000
    assert 50 < max(sizes) < 150


def test_keeps_one_copy_of_passage_for_duplicate_doc_ids(spark):
    passage = random_text(4, 40)
    result = remove_repeats(documents(spark, [(1, f"{passage}!"), (1, f"{passage}?")]))
    assert sorted(row.n_removed for row in result.collect()) == [0, len(passage)]


def test_handles_empty_corpus(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
