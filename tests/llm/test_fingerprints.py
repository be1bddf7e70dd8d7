import math
import random
import struct
from collections import Counter
from statistics import mean

import pytest
import xxhash
from pyspark.sql import Window
from pyspark.sql.functions import array, col, explode, lead, xxhash64

from brewline.llm.fingerprints import (
    _filter_by_owners,
    fingerprint_to_hex,
    fingerprint_similarity,
    weighted_fingerprints,
)
from brewline.sources.scratch import snapshot
from tests.llm.samples import documents, edge_case_rows, random_text
from tests.support import evaluate, make_df


def counts(text):
    return Counter((text or "").encode().lower().split())


def similarity(text_a, text_b):
    return (counts(text_a) & counts(text_b)).total() / (
        counts(text_a) | counts(text_b)
    ).total()


def reference_sample(text, sample_index):
    """Return the (word, t) pair chosen by consistent weighted sampling over all words, with no cutoff."""
    salt = xxhash.xxh64_intdigest(
        struct.pack("<i", sample_index),
        xxhash.xxh64_intdigest(struct.pack("<i", 42), 42),
    )
    candidates = []
    for word, count in counts(text).items():
        term_hash = xxhash.xxh64_intdigest(word, 42)
        hashes = [
            xxhash.xxh64_intdigest(struct.pack("<Q", term_hash ^ salt ^ stream), 42)
            for stream in range(3)
        ]
        u1, u2, u3, u4, b, _ = [
            (half + 0.5) / 2**32 for bits in hashes for half in divmod(bits, 2**32)
        ]
        r, c = -math.log(u1 * u2), -math.log(u3 * u4)
        t = math.floor(math.log(count) / r + b)
        candidates.append((math.log(c) - r * (t - b + 1), word, t))
    return min(candidates)[1:]


def test_sample_collisions_match_reference_weighted_sampling(spark, many_tasks):
    texts = [
        random_text(seed, n_words, vocabulary=150)
        for seed, n_words in enumerate([1, 5, 300, 300, 400, 2000, 2500])
    ]
    fingerprints = dict(
        weighted_fingerprints(documents(spark, list(enumerate(texts)))).collect()
    )
    for i in range(64):
        expected, actual = [reference_sample(text, i) for text in texts], [
            fingerprints[n][i] for n in range(len(texts))
        ]
        assert [actual.index(value) for value in actual] == [
            expected.index(value) for value in expected
        ]


def test_cutoff_does_not_affect_fingerprints(spark):
    # Each of the first two texts has a sample whose only candidate exceeds the default cutoff.
    docs = documents(
        spark,
        list(
            enumerate(
                [
                    "w94722",
                    "w309810",
                    None,
                    *[random_text(n, 10 * n) for n in range(20)],
                ]
            )
        ),
    )
    baseline, low_cutoff, no_cutoff = (
        dict(weighted_fingerprints(docs, cutoff=cutoff).collect())
        for cutoff in (16.0, 4.0, 1e300)
    )
    assert baseline == low_cutoff == no_cutoff and not {
        *baseline[0],
        *baseline[1],
    } & set(baseline[2])


def test_second_pass_filter_is_pushed_below_shuffle(spark):
    docs = snapshot(make_df(spark, "block int, number int, text string", [(1, 1, "a")]))
    paired = docs.withColumn(
        "next", lead("text").over(Window.partitionBy("block").orderBy("number"))
    )
    exploded = paired.filter(col("next") != "").select(
        "block", explode(array("text", "next")).alias("text")
    )
    texts = exploded.select(
        col("block").alias("key_0"), xxhash64("text").alias("digest"), "text"
    )
    plan = (
        _filter_by_owners(texts, make_df(spark, "key_0 int, digest bigint", [(1, 2)]))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert (
        "pmod(xxhash64(block"
        in plan.toString().partition("Exchange hashpartitioning(block")[2]
    )


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    rng = random.Random(1)

    def make_weighted_text(pair_id, max_count):
        return " ".join(
            f"p{pair_id}w{word_id} " * rng.randint(1, max_count)
            for word_id in range(30)
        )

    # Both texts in a pair have the same set of words, so they differ only in term frequencies.
    pairs = [
        (
            make_weighted_text(pair_id, 3),
            make_weighted_text(pair_id, 3 if pair_id < 60 else 20),
        )
        for pair_id in range(120)
    ]
    given = list(enumerate(text for pair in pairs for text in pair))
    fingerprints = dict(weighted_fingerprints(documents(spark, given)).collect())
    for pair_ids in (range(60), range(60, 120)):
        collision_rate = mean(
            a == b
            for pair_id in pair_ids
            for a, b in zip(fingerprints[2 * pair_id], fingerprints[2 * pair_id + 1])
        )
        assert collision_rate == pytest.approx(
            mean(similarity(*pairs[pair_id]) for pair_id in pair_ids), abs=0.025
        )


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 100_000)
    given = [
        *edge_case_rows("b a a"),
        (1, "A\ta\nB"),
        (2, long_text),
        (3, f"{long_text} {random_text(2, 100_000).replace('w', 'v')}"),
    ]
    result = weighted_fingerprints(
        documents(spark, given), ["doc_id", "start"]
    ).collect()
    fingerprints = {row.doc_id: row.fingerprint for row in result}
    assert len(result) == len(set(given)) and {row.start for row in result} == {"mine"}
    assert (
        fingerprints[9001]
        == fingerprints[9002]
        == fingerprints[9003]
        != fingerprints[9004]
        == fingerprints[1]
    )
    assert 0.3 < mean(a == b for a, b in zip(fingerprints[2], fingerprints[3])) < 0.7
    assert weighted_fingerprints(documents(spark, [])).collect() == []


def test_fingerprint_similarity_and_hex_encoding(spark):
    schema = "a array<int>, b array<int>"
    given = [([1, -1, 3, 4], [1, 3, -1, 4])]
    assert evaluate(
        spark, schema, given, fingerprint_similarity(col("a"), col("b"))
    ) == [0.5]
    assert evaluate(spark, schema, given, fingerprint_to_hex(col("a"))) == [
        "00000001ffffffff0000000300000004"
    ]
