"""Tests that results remain correct when tasks fail partway and are retried, as happens after executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from brewline.operators.ordering import number_rows, running_totals
from brewline.sources.documents import land_documents
from tests.support import rows, settings

SIZE = 200


@pytest.fixture
def unreliable(spark, many_tasks):
    """Yield a DataFrame of IDs whose tasks always fail on their first attempt, after emitting some rows."""

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("this task's executor is gone")
            yield batch

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        yield spark.range(SIZE, numPartitions=2).mapInArrow(
            fail_first_attempt, "id bigint"
        )


def test_row_numbers_and_running_totals_are_correct_after_task_retry(unreliable):
    assert rows(number_rows(unreliable, ["id"])) == [(n + 1, n) for n in range(SIZE)]
    totals_df = running_totals(
        unreliable.withColumn("key", lit(0)), ["key"], ["id"], {"total": col("id")}
    )
    assert rows(totals_df) == [(n, 0, n * (n + 1) // 2) for n in range(SIZE)]


def test_table_writes_are_correct_after_task_retry(unreliable, warehouse):
    table = warehouse.table("gold", "appended", unreliable.schema)
    table.append_new(unreliable, "id")
    replaced_df = warehouse.materialize("gold", "replaced", unreliable)
    assert rows(table.read()) == rows(replaced_df) == [(n,) for n in range(SIZE)]


def test_landed_files_are_correct_after_task_retry(unreliable, tmp_path):
    files_df = unreliable.selectExpr(
        "concat(id, '.txt') AS file_name", "binary(string(id)) AS content"
    )
    assert land_documents(files_df, str(tmp_path)) == SIZE
    assert {file.stem: file.read_text() for file in tmp_path.glob("*.txt")} == {
        str(n): str(n) for n in range(SIZE)
    }
