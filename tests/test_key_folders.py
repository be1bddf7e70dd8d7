"""Tests for the overhead and exactly-once semantics of writes partitioned by store."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from brewline.plans.sales import star
from brewline.plans.sales.star import FACT
from brewline.sources import key_folders
from brewline.sources.files import read_files, write_partitioned
from tests.builders import line
from tests.support import make_df, local, rows, settings, stored_files, table, utc

DAY = date(2026, 1, 1)


def numbers(spark, num_rows, keys):
    return spark.range(num_rows, numPartitions=1).withColumn("key", col("id") % keys)


def bytes_written_by_hadoop(spark):
    return sum(
        stats.getBytesWritten()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_landing_write_avoids_per_partition_hadoop_io(spark, warehouse, mode):
    sales_df = table(spark, FACT, [line(DAY, store_key=key) for key in range(200)])
    bytes_before = bytes_written_by_hadoop(spark)
    star.write_to_landing(warehouse, FACT, sales_df, mode)
    file_sizes = [file.stat().st_size for file in stored_files(warehouse.landing(FACT))]
    assert (
        len(file_sizes) == 200
        and bytes_written_by_hadoop(spark) - bytes_before < sum(file_sizes) / 10
    )
    assert rows(star.ingest(warehouse, FACT)) == rows(sales_df)


def test_partitions_schema_and_values_match_native_spark_writer(spark, tmp_path):
    schema = "flag boolean, key bigint, amount double, note string, day date, time timestamp, count int"
    data = [
        (True, key, -0.5, "é", date(1500, 2, 28), utc("1500-02-28 01:02:03.000004"), 1)
        for key in (-1, 2**40)
    ]
    input_df = make_df(spark, schema, [*data, *data, (None,) * 7])
    write_partitioned(input_df, str(tmp_path / "added"), ["key"], "append")
    input_df.write.partitionBy("key").parquet(str(tmp_path / "plain"))
    actual_df, expected_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("added", "plain")
    )
    assert actual_df.schema == expected_df.schema and rows(actual_df) == rows(
        expected_df
    )
    assert {path.name for path in tmp_path.glob("added/*")} == {
        path.name for path in tmp_path.glob("plain/[!.]*")
    }


def test_special_characters_in_output_path_are_treated_literally(spark, tmp_path):
    folder = tmp_path / "100% [new] {a,b} #1"
    write_partitioned(numbers(spark, 4, keys=2), str(folder), ["key"], "append")
    actual = {
        file.parent.name: sorted(pq.ParquetFile(file).read()["id"].to_pylist())
        for file in folder.glob("*/*")
    }
    assert actual == {"key=0": [0, 2], "key=1": [1, 3]}


def test_empty_input_writes_no_data_files(spark, tmp_path):
    write_partitioned(
        numbers(spark, 0, keys=1), str(tmp_path / "landing"), ["key"], "append"
    )
    assert [path.name for path in tmp_path.glob("landing/*")] == ["_SUCCESS"]


def test_skewed_key_is_written_in_bounded_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(key_folders, "BYTES_PER_ROW_GROUP", 100_000)
    input_df = numbers(spark, 50_000, keys=1)
    write_partitioned(input_df, str(tmp_path), ["key"], "append")
    assert [
        pq.read_metadata(file).num_row_groups for file in stored_files(str(tmp_path))
    ] == [3]
    assert rows(read_files(spark, str(tmp_path), input_df.schema)) == rows(input_df)


def test_write_uses_session_compression_codec(spark, warehouse):
    with settings(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        star.write_to_landing(
            warehouse, FACT, table(spark, FACT, [line(DAY)]), "append"
        )
    (file,) = stored_files(warehouse.landing(FACT))
    assert pq.read_metadata(file).row_group(0).column(0).compression == "GZIP"


def inject_failure_after_write(monkeypatch, attempts):
    original_write_file = key_folders._write_file

    def write_and_fail(file, row_groups):
        original_write_file(file, row_groups)
        if TaskContext.get().attemptNumber() < attempts:
            raise OSError("this task's executor is gone")

    monkeypatch.setattr(key_folders, "_write_file", write_and_fail)


def test_write_retry_does_not_duplicate_rows(spark, tmp_path, monkeypatch, many_tasks):
    inject_failure_after_write(monkeypatch, attempts=1)
    input_df = numbers(spark, 100, keys=20)
    write_partitioned(input_df, str(tmp_path), ["key"], "append")
    assert rows(read_files(spark, str(tmp_path), input_df.schema)) == rows(input_df)


def test_rename_retry_does_not_lose_rows(spark, tmp_path, monkeypatch):
    class FlakyPath(type(Path())):
        def rename(self, target):
            Path(self).rename(target)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("this task's executor is gone")

    monkeypatch.setattr(key_folders, "Path", FlakyPath)
    input_df = numbers(spark, 100, keys=20)
    write_partitioned(input_df, str(tmp_path), ["key"], "append")
    assert rows(read_files(spark, str(tmp_path), input_df.schema)) == rows(input_df)


def test_failed_write_leaves_landing_folder_unchanged(spark, warehouse, monkeypatch):
    star.write_to_landing(warehouse, FACT, table(spark, FACT, [line(DAY)]), "append")
    paths_before = set(local(warehouse.landing(FACT)).rglob("*"))
    inject_failure_after_write(monkeypatch, attempts=2)
    with pytest.raises(Exception, match="executor is gone"):
        star.write_to_landing(
            warehouse, FACT, table(spark, FACT, [line(DAY, store_key=2)]), "append"
        )
    assert set(local(warehouse.landing(FACT)).rglob("*")) == paths_before
