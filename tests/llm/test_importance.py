import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from brewline.llm import queries
from brewline.llm.importance import importance_resample, word_offsets
from tests.llm.samples import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    random_text,
)
from tests.support import data_dir, make_df, read_records, rows

WORD_PATTERN = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_importance_scores(
    docs, target, percent=10, min_words=20, longest_run=1, buckets=10_000
):
    """Compute each document's feature count, weight, score and rank by hashing its n-grams as plain strings."""

    def tokenize(text):
        return re.findall(WORD_PATTERN, (text or "").encode().lower())

    def hash_features(text):
        words = tokenize(text)
        ngrams = [
            words[pos : pos + size]
            for size in range(1, longest_run + 1)
            for pos in range(len(words) - size + 1)
        ]
        return [zlib.crc32(b" ".join(ngram)) % buckets for ngram in ngrams]

    raw_counts = Counter(bucket for _, text in docs for bucket in hash_features(text))
    target_counts = Counter(bucket for text in target for bucket in hash_features(text))
    raw_total = raw_counts.total() + buckets
    target_total = target_counts.total() + buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    scores = {}
    for doc_id, text in docs:
        features = hash_features(text)
        weight = sum(map(log_ratios.get, features)) // max(len(features), 1)
        draw = int(
            sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8],
            16,
        )
        scores[doc_id, text] = (
            len(features),
            weight,
            weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))),
        )
    eligible = [
        document for document in scores if len(tokenize(document[1])) >= min_words
    ]
    eligible.sort(
        key=lambda document: (
            -scores[document][2],
            document[0] is None,
            document[0] or 0,
        )
    )
    ranks = {
        document: rank
        for rank, document in enumerate(eligible[: percent * len(eligible) // 100], 1)
    }
    return {
        document: (*values, ranks.get(document)) for document, values in scores.items()
    }


def test_word_offsets_are_in_bytes_and_blocks_do_not_split_words():
    data = f"é_a\x00{'漢' * 5000} {random_text(1, 3000)}{'!' * 9000}z".encode()
    assert word_offsets(data).tolist() == [
        list(match.span()) for match in re.finditer(WORD_PATTERN, data)
    ]


@pytest.mark.parametrize("longest_run, buckets", [(1, 10_000), (3, 97)])
def test_edge_case_rows_match_reference(spark, many_tasks, longest_run, buckets):
    given = [
        (n, random_text(n, n % 9, vocabulary=30)) for n in range(60)
    ] + edge_case_rows(random_text(1, 6, vocabulary=30))
    given += [
        (70, random_text(2, 50_000)),
        (71, f"a {'Long' * 40} b {'x' * 32} {'y' * 33}"),
    ]
    target = [random_text(n, 20, vocabulary=8) for n in range(5)] + [None, ""]
    docs = (
        documents(spark, given)
        .withColumn("score", lit("replaced"))
        .drop("rank", "weight")
    )
    result = importance_resample(
        docs, make_df(spark, "text string", target), 50, 3, longest_run, buckets
    )
    assert_preserves_columns(
        result.withColumns({"rank": lit("mine"), "weight": lit("mine")})
    )
    expected = reference_importance_scores(given, target, 50, 3, longest_run, buckets)
    actual = result.collect()
    assert len(actual) == len(given)
    assert {
        (row.doc_id, row.text): (row.n_features, row.weight, row.score, row.rank)
        for row in actual
    } == expected


def test_sampling_breaks_ties_by_smaller_id_and_favours_target(spark):
    given = [(n, "tea" if n % 2 else "coffee") for n in range(600)]
    result = importance_resample(
        documents(spark, given), make_df(spark, "text string", ["Coffee " * 50]), 40, 1
    )
    sampled = rows(
        result.filter(col("rank").isNotNull()).select(
            "rank", -col("score"), "doc_id", "text"
        )
    )
    assert [row[0] for row in sampled] == list(range(1, 241))
    assert sampled == sorted(sampled, key=lambda row: row[1:3]) and len(
        {row[1] for row in sampled}
    ) < len(sampled)
    assert Counter(row[3] for row in sampled)["coffee"] > 200


@pytest.mark.parametrize(
    "given, target", [([], ["a"]), ([(1, "a b")], []), ([(1, None)], [None])]
)
def test_handles_empty_inputs(spark, given, target):
    result = importance_resample(
        documents(spark, given), make_df(spark, "text string", target), longest_run=2
    )
    expected = reference_importance_scores(given, target, longest_run=2)
    assert rows(result.select("n_features", "weight", "score", "rank")) == list(
        expected.values()
    )


def test_sample_corpus_matches_reference(spark):
    folder = data_dir("sf0.001")
    given = [(row["doc_id"], row["text"]) for row in read_records(folder, "documents")]
    expected = reference_importance_scores(
        given, [row["text"] for row in read_records(folder, "benchmark")]
    )
    assert rows(queries.importance_sample(spark, folder)) == sorted(
        (key[0], *row) for key, row in expected.items()
    )
