"""Tests for file I/O, table storage and scratch space."""

from contextlib import ExitStack
from datetime import date
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, trunc

from brewline.session import run_concurrently, temporary_defaults
from brewline.sources.documents import land_documents, scan_documents
from brewline.sources.files import read_files, save_table, write_partitioned
from brewline.sources.scratch import (
    checkpoint,
    new_scratch_path,
    ensure_checkpoint_dir,
    working_space,
)
from brewline.sources.tables import PeriodPartitionedTable, Table
from brewline.sources.warehouse import Warehouse
from tests.support import make_df, rows, utc

EDGE_CASE_TEXTS = [
    " outer ",
    'a "b", c',
    "back\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\r",
]
EDGE_CASE_TEXTS += ["#x", "007", "null", "\ufeffé☕", '"']


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.none() | st.text(), min_size=20, max_size=60))
@example(texts=[*EDGE_CASE_TEXTS, '""', "\x00", "", None, "long " * 50_000])
def test_csv_round_trip_preserves_text(spark, texts):
    path = new_scratch_path(spark, "csv")
    df = make_df(
        spark,
        "first string, id int, last string",
        [(text, key, text) for key, text in enumerate(texts)],
    )
    save_table(df, path)
    result_df = read_files(spark, path, df.schema, "csv").select("id", "first", "last")
    assert rows(result_df) == [
        (key, text or None, text or None) for key, text in enumerate(texts)
    ]


def test_csv_round_trip_preserves_microseconds_large_numbers_and_null_rows(
    spark, tmp_path
):
    values = [
        (utc("1901-02-03 04:05:06.000007"), 2**63 - 1, 0.1 + 0.2),
        (utc("2026-11-01 04:00"), 0, 1e-300),
    ]
    df = make_df(
        spark, "t timestamp, n bigint, x double", [*values, (None, None, None)]
    )
    save_table(df, str(tmp_path / "out"), single_file=True)
    assert len(list((tmp_path / "out").glob("*.csv"))) == 1
    assert rows(read_files(spark, str(tmp_path / "out"), df.schema, "csv")) == rows(df)


def test_unsupported_format_is_rejected_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="unsupported format"):
        save_table(spark.range(1), str(tmp_path / "out"), "json")
    assert not (tmp_path / "out").exists()


def test_partitioned_overwrite_removes_stale_partitions(spark, tmp_path):
    for keys in ([1, 2], [2, None]):
        df = make_df(spark, "key int, value int", [(key, 0) for key in keys])
        write_partitioned(df, str(tmp_path), ["key"])
    assert not (tmp_path / "key=1").exists()
    assert rows(read_files(spark, str(tmp_path), df.schema)) == [(2, 0), (None, 0)]


def test_merge_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    january = date(2026, 1, 5)
    february = date(2026, 2, 5)

    def make_updates(*values):
        return make_df(spark, "id int, day date", values)

    def union_distinct(existing_df, updates_df):
        return existing_df.union(updates_df).distinct()

    table = PeriodPartitionedTable(
        spark, str(tmp_path / "t"), make_updates().schema, trunc("day", "month")
    )
    table.merge(make_updates((1, january), (2, february)), union_distinct)
    january_files = set((tmp_path / "t" / "period=2026-01-01").iterdir())

    def delete_partition_and_fail(*_):
        for file in (tmp_path / "t" / "period=2026-02-01").iterdir():
            file.unlink()
        raise OSError("stopped between removing the old files and moving in the new")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            PeriodPartitionedTable, "replace_periods", delete_partition_and_fail
        )
        table.merge(make_updates((3, february)), union_distinct)
    table.merge(make_updates((3, february)), union_distinct)
    assert rows(table.read()) == [(1, january), (2, february), (3, february)]
    assert set((tmp_path / "t" / "period=2026-01-01").iterdir()) == january_files


def test_merge_stages_only_existing_partitions(spark, tmp_path):
    existing_day = date(2026, 1, 5)
    new_day = date(2026, 1, 6)
    table = PeriodPartitionedTable(
        spark,
        str(tmp_path / "t"),
        make_df(spark, "id int, day date", []).schema,
        col("day"),
    )

    def merge(*values):
        table.merge(
            make_df(spark, "id int, day date", values),
            lambda existing_df, updates_df: existing_df.union(updates_df).distinct(),
        )

    merge((1, existing_day))
    merge()
    assert not (tmp_path / "t_staged").exists()
    merge((2, existing_day), (3, new_day))
    assert rows(spark.read.parquet(str(tmp_path / "t_staged"))) == [
        (1, existing_day),
        (2, existing_day),
    ]
    assert rows(table.read()) == [(1, existing_day), (2, existing_day), (3, new_day)]


def test_small_batch_lookup_skips_most_existing_keys(spark, tmp_path):
    def make_orders(start, end):
        return spark.range(start, end, numPartitions=10).select(
            sha2(col("id").cast("string"), 256).alias("key")
        )

    table = Table(spark, str(tmp_path), make_orders(0, 0).schema)
    table.append(make_orders(0, 20_000), indexed="key")
    for batch_df, max_rows_scanned in [
        (make_orders(7, 8), 2000),
        (make_orders(20_000, 20_300), 0),
    ]:
        pruned_df = table.read_for(batch_df, "key")
        pruned_df.collect()
        scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() <= max_rows_scanned
    for start, end in [(19_990, 20_010), (19_990, 20_010), (15_000, 25_000), (0, 0)]:
        table.append_new(make_orders(start, end), "key")
    assert table.read().count() == table.read().distinct().count() == 25_000


def test_warehouse_rejects_blank_location_and_invalid_prefix(spark, tmp_path):
    with pytest.raises(ValueError, match="must not be empty"):
        Warehouse.at(spark, " ")
    with pytest.raises(ValueError, match="letters, digits"):
        Warehouse(spark, str(tmp_path), prefix="a b")


def test_replaced_table_is_queryable_by_prefixed_name(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "it's here"), prefix="eu_", name="chain"
    )
    for row_count in (2, 3, 4):
        warehouse.materialize("gold", "numbers", spark.range(row_count))
        assert (
            spark.sql("SELECT count(*) FROM chain_gold.eu_numbers").first()[0]
            == row_count
        )
    warehouse.materialize(
        "gold", "numbers", spark.range(1).withColumn("added", lit("x"))
    )
    assert rows(spark.table("chain_gold.eu_numbers")) == [(0, "x")]
    assert rows(
        Warehouse(spark, warehouse.location, "eu_", "not_in_the_catalog").read(
            "gold", "numbers"
        )
    ) == [(0, "x")]


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    table = warehouse.swapped_table("gold", "numbers", spark.range(1).schema)
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(2).selectExpr("id div 0 AS id"))
    assert rows(table.read()) == [(0,)]
    table.replace(table.read().selectExpr("id + 1 AS id"))
    assert rows(table.read()) == [(1,)]


def test_clustered_table_files_have_disjoint_key_ranges(spark, warehouse, many_tasks):
    clustered_df = warehouse.materialize(
        "gold", "numbers", spark.range(1000).selectExpr("hash(id) AS key"), ["key"]
    )
    ranges = rows(
        clustered_df.groupBy("_metadata.file_path")
        .agg(F.min("key"), F.max("key"))
        .drop("file_path")
    )
    assert len(ranges) > 1 and all(low[1] < high[0] for low, high in pairwise(ranges))


def test_land_documents_preserves_file_names(spark, tmp_path):
    files = [("a (copy) 100%.pdf", b"\x00\xff"), ("b.pdf.gz", b"plain")]
    folder = tmp_path / "new folder"
    assert (
        land_documents(
            make_df(spark, "file_name string, content binary", files), str(folder)
        )
        == 2
    )
    assert (
        rows(scan_documents(spark, str(folder), "*", stream=False).drop("ingested_at"))
        == files
    )
    with pytest.raises(Exception, match="not a plain file name"):
        land_documents(
            make_df(spark, "file_name string, content binary", [("../x.pdf", b"")]),
            str(folder),
        )


def test_checkpoint_writes_to_configured_directory(spark):
    assert checkpoint(spark.range(3)).count() == 3
    assert list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))


def test_cluster_requires_explicit_checkpoint_directory():
    context = SimpleNamespace(
        master="spark://cluster:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_isolates_task_failures(spark):
    results = []
    with pytest.raises(ExceptionGroup, match="failed: bad"):
        run_concurrently(
            spark,
            {
                "bad": lambda: 1 / 0,
                "good": lambda: results.append(spark.range(2).count()),
            },
        )
    assert results == [2]


def test_working_space_is_cleaned_up_on_exit(spark):
    with working_space(spark) as materialize:
        (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        path = Path(file.removeprefix("file://"))
        assert path.exists()
    assert not path.parents[1].exists() and path.parents[2].exists()


def test_temporary_defaults_apply_until_last_context_exits(spark):
    config_key = "spark.sql.files.maxRecordsPerFile"
    first, second = (temporary_defaults(spark, {config_key: "7"}) for _ in range(2))
    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert spark.conf.get(config_key) == "7"
    assert spark.conf.get(config_key, None) is None
