from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.samples import documents, edge_case_rows, random_text
from tests.support import make_df, rows, settings

EXTRA_COLUMNS_SCHEMA = "lang string, source string"
TEST_ITEM = random_text(-1, 30)
RESULT_COLUMNS = [
    "score",
    "lang_pred",
    "fingerprint",
    "is_first",
    "contaminated",
    "n_words",
    "size",
    "copies",
    "epoch",
]
# Output counts per input row, in order: null, empty and blank text, two duplicate rows, special characters,
# a null ID with and without text, the maximum and minimum IDs, and a very long text.
EXPECTED_EDGE_CASE_COUNTS = {
    "language_id": [0, 0, 0, 2, 2, 1, 1, 0, 1, 1, 1],
    "simhash_near_dedup": [1, 0, 0, 1, 1, 1, 1, 0, 1, 1, 1],
    "benchmark_decontamination": [1, 1, 1, 2, 2, 1, 1, 1, 1, 1, 1],
    "source_mixing": [3, 3, 3, 6, 6, 3, 3, 3, 3, 3, 1],
    "sharding": [1, 1, 1, 2, 2, 1, 1, 1, 1, 1, 1],
}


@pytest.fixture
def folder(spark, tmp_path):
    make_df(spark, "item_id bigint, text string", [(1, TEST_ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder):
    clean = [
        (n, random_text(n + 10, 50), "en", "a" if n < 10 else "b") for n in range(100)
    ]
    no_letters = (200, "1 2 3", "en", "a")
    duplicate = (201, clean[0][1].upper(), "en", "a")
    contaminated = (202, f"{random_text(5, 20)} {TEST_ITEM}", "en", "a")
    documents(
        spark, [*clean, no_letters, duplicate, contaminated], EXTRA_COLUMNS_SCHEMA
    ).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder).collect()

    # Source a has 5/7 of the weight but is capped at three epochs (1,500 of 5,000 words); b supplies the other 3,500.
    copies = Counter(row.doc_id for row in result)
    assert [copies[n] for n in range(10)] == [3] * 10
    assert sorted(copies[n] for n in range(10, 100)) == [0] * 20 + [1] * 70
    assert max(copies) < 100
    assert sorted(Counter(row.shard for row in result).values()) == [2] * 20 + [3] * 20
    assert all(
        len({row.shard for row in result if row.doc_id == n}) > 1 for n in range(10)
    )


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_preserves_edge_case_values_and_handles_empty_input(
    spark, folder, name, stage
):
    data = [(*row, None, None) for row in edge_case_rows("some words")] + [
        (1, random_text(2, 50_000), "en", "a")
    ]
    docs = documents(spark, data, EXTRA_COLUMNS_SCHEMA).withColumns(
        {column: lit("mine") for column in RESULT_COLUMNS}
    )
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns + (
        ["shard", "slot"] if name == "sharding" else []
    )
    output_rows = result.drop("shard", "slot").collect()
    assert set(map(tuple, output_rows)) <= {tuple(row) for row in docs.collect()}
    copies = Counter(row[:2] for row in output_rows)
    assert [copies[row[:2]] for row in data] == EXPECTED_EDGE_CASE_COUNTS[name]
    assert (
        stage(spark, documents(spark, [], EXTRA_COLUMNS_SCHEMA), folder).collect() == []
    )


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_is_deterministic_under_read_task_retries(spark, folder, name, stage):
    def fail_first_attempt(batches):
        for i, batch in enumerate(batches):
            if i == 1 and TaskContext.get().attemptNumber() == 0:
                raise OSError("this task's executor is gone")
            yield batch

    data = [(n, random_text(n % 25, 30), "en", "ab"[n % 2]) for n in range(30)] + [
        (30, TEST_ITEM, "en", "a")
    ]
    docs = make_df(
        spark, f"doc_id bigint, text string, {EXTRA_COLUMNS_SCHEMA}", data
    ).coalesce(1)
    expected = rows(stage(spark, docs, folder))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        assert (
            rows(stage(spark, docs.mapInArrow(fail_first_attempt, docs.schema), folder))
            == expected
        )
