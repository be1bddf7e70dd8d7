from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, when

from brewline.llm.language import (
    CHARACTERS_PER_BATCH,
    identify_language,
    hash_ngrams,
    train_language_model,
)
from brewline.llm.queries import language_id
from tests.llm.samples import assert_preserves_columns, documents
from tests.support import data_dir, rows

LABELLED = [
    (1, "The weather is fine and the children are playing in the garden.", "en"),
    (2, "She would rather read something with a happy ending.", "en"),
    (3, "Das Wetter ist schön und die Kinder spielen im Garten.", "de"),
    (4, "Sie möchte lieber etwas mit einem glücklichen Ende lesen.", "de"),
    (5, "Погода хорошая, и дети играют в саду.", "ru"),
]


def test_hash_ngrams_deduplicates_within_and_across_batches():
    assert len(hash_ngrams("ABab", 2)) == len({" ", "a", "b", " a", "ab", "ba", "b "})
    assert (
        hash_ngrams("x" * (CHARACTERS_PER_BATCH - 3) + "abcdef", 4).tolist()
        == hash_ngrams("xxxxabcdef", 4).tolist()
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark, many_tasks
):
    def compute_kernel(texts):
        ngram_sets = [
            [set(hash_ngrams(text, 4)) for text in corpus]
            for corpus in (texts, [row[1] for row in LABELLED])
        ]
        return np.array(
            [
                [len(a & b) / np.sqrt(len(a) * len(b)) for b in ngram_sets[1]]
                for a in ngram_sets[0]
            ]
        )

    unseen_texts = [
        "the other thing",
        "ein schönes Kind",
        "хорошие дети",
        "garden Garten",
    ]
    targets = [[row[2] == lang for lang in ("de", "en", "ru")] for row in LABELLED]
    raw_scores = (
        compute_kernel(unseen_texts)
        @ np.linalg.solve(
            compute_kernel([row[1] for row in LABELLED]) + 0.1 * np.eye(5), targets
        )
    ).clip(0)

    model = train_language_model(documents(spark, LABELLED, "lang string"))
    predictions = identify_language(
        documents(spark, list(enumerate(unseen_texts))), model
    )
    actual = rows(predictions.select("doc_id", "lang_pred", "score"))
    assert [row[1] for row in actual[:3]] == ["en", "de", "ru"]
    assert [row[2] for row in actual] == pytest.approx(
        raw_scores.max(axis=1) / raw_scores.sum(axis=1), abs=1e-5
    )


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (None, None, "en"),
        (7, "", "xx"),
        (8, "12 + 3 😀", "xx"),
        (9, "die Kinder " * 100_000, None),
        LABELLED[0],
    ]
    docs = documents(spark, LABELLED + edge_cases, "lang string").withColumn(
        "score", lit("replaced")
    )
    model = train_language_model(docs)
    result = identify_language(docs, model)
    assert model.languages == ("de", "en", "ru")
    assert_preserves_columns(result)
    actual = rows(result.select("doc_id", "lang_pred", "score"))
    assert [row[1] for row in actual] == [
        "en",
        "en",
        "en",
        "de",
        "de",
        "ru",
        "und",
        "und",
        "de",
        "und",
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1 for _, lang, score in actual
    )


def test_predicts_undetermined_without_labels(spark):
    model = train_language_model(documents(spark, [], "lang string"))
    assert rows(
        identify_language(documents(spark, [(1, "text")]), model).select(
            "lang_pred", "score"
        )
    ) == [("und", 0)]
    assert identify_language(documents(spark, []), model).collect() == []


def test_held_out_accuracy_without_label_leakage(spark, tmp_path):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    predictions = language_id(spark, folder)
    joined = docs.join(predictions, "doc_id")
    held_out = joined.filter(col("held_out"))
    assert (
        held_out.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.95
    )
    mislabelled = joined.withColumn(
        "lang", when(col("held_out"), "xx").otherwise(col("lang"))
    )
    mislabelled.select(*docs.columns).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(language_id(spark, str(tmp_path))) == rows(predictions)


def test_tied_scores_resolve_to_first_language(spark):
    model = train_language_model(documents(spark, LABELLED, "lang string"))
    uniform_model = replace(model, weights=np.ones_like(model.weights))
    prediction = identify_language(
        documents(spark, [(1, "the garden")]), uniform_model
    ).first()
    assert (prediction.lang_pred, prediction.score) == (
        "de",
        pytest.approx(1 / 3, abs=1e-6),
    )
