"""Scalability tests covering shuffles, sorts, file access and memory use."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, udf, when

from brewline.operators import sizing
from brewline.plans.sales import quality, queries, star
from brewline.plans.sales.metrics import PUBLISHED_VIEW, publish_metrics
from brewline.plans.sales.star import FACT
from brewline.sources.tables import split_and_replace_tables
from brewline.sources.undeclared import read_deliveries
from brewline.streaming.ingest import ingest_files
from tests.builders import START, calendar, line, pdf, product, store
from tests.support import (
    create_data_folder,
    write_input_file,
    final_plan,
    make_df,
    local,
    rows,
    settings,
    stored_files,
    table,
)

DAYS = [date(2026, 1, day) for day in (1, 2, 3)]
# Every table in the sales fixture except dim_customer is below this broadcast threshold.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "30k"}


@pytest.fixture
def sales(tmp_path):
    return create_data_folder(
        tmp_path / "data",
        fact_coffee_sales=[
            line(day, 2**n, customer_key=key)
            for n, (day, key) in enumerate(zip(DAYS, (1, None, -1)))
        ],
        dim_customer=[
            {"customer_key": key, "city": f"City {key}"} for key in (1, *range(30_000))
        ],
        dim_date=calendar(DAYS[0], DAYS[-1]),
        dim_product=[product(1)],
        dim_store=[store(1)],
    )


def assert_only_customer_join_shuffles_lines(df):
    """Assert that only the innermost join (on customer_key, listed last in the plan) shuffles the fact table."""
    with settings(df.sparkSession, LOW_BROADCAST_THRESHOLD_CONF):
        *later_joins, first_join = re.findall(r"(\w+Join) \[(\w+)#", final_plan(df))
    assert first_join == ("ShuffledHashJoin", "customer_key")
    assert [strategy for strategy, _ in later_joins] == ["BroadcastHashJoin"] * 3


def test_star_join_shuffles_fact_table_before_broadcast_joins(spark, sales):
    joined_df = queries.sales_star_join(spark, sales)
    assert_only_customer_join_shuffles_lines(joined_df)
    assert rows(joined_df.select("gross_revenue_usd", "customer_location")) == [
        (1.0, "City 1"),
        (2.0, None),
        (4.0, None),
    ]


@pytest.fixture
def lines_for_101_tasks(sales, monkeypatch):
    total_bytes = sum(
        file.stat().st_size
        for file in local(f"{sales}/fact_coffee_sales.parquet").iterdir()
    )
    monkeypatch.setattr(sizing, "BYTES_PER_GROUPING_TASK", total_bytes // 100)


def assert_two_shuffles_scale_with_input(df):
    partition_counts = [
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\),", final_plan(df)
        )
    ]
    assert len(partition_counts) == 2 and min(partition_counts) > 100


def test_partition_estimate_is_not_inflated_by_joins_or_unknown_size(spark):
    keys_df = spark.range(500 * sizing.BYTES_PER_GROUPING_TASK // 8)
    assert sizing.estimate_grouping_partitions(keys_df.join(keys_df, "id")) == 1001
    unknown_size_df = spark.sparkContext.parallelize([(1,)]).toDF("id int")
    assert sizing.estimate_grouping_partitions(unknown_size_df) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_published_view_shuffles_fact_table_before_broadcast_joins(warehouse, sales):
    star.load_or_build_star(warehouse, sales)
    publish_metrics(warehouse)
    view_df = warehouse.read(*PUBLISHED_VIEW)
    assert_only_customer_join_shuffles_lines(view_df)
    assert rows(view_df.select("gross_revenue_usd", "customer_location")) == [
        (1.0, "City 1"),
        (2.0, None),
        (4.0, None),
    ]


@pytest.fixture
def default_time_format(spark):
    conf_key = "spark.sql.parquet.outputTimestampType"
    with settings(spark, {conf_key: "INT96"}):
        spark.conf.unset(conf_key)
        yield


def stored_types(folder):
    return {
        column.physical_type
        for file in stored_files(folder)
        for column in pq.ParquetFile(file).schema
    }


def test_full_refresh_writes_one_file_per_store_with_int64_timestamps(
    spark, warehouse, default_time_format
):
    star.write_to_landing(warehouse, FACT, table(spark, FACT, [line(DAYS[0])]))
    assert rows(
        star.ingest(warehouse, FACT, full_refresh=True).select("landed_ts")
    ) == [(START,)]
    assert len(list(local(warehouse.landing(FACT)).glob("store_key=1/*"))) == 1
    assert stored_types(warehouse.location) == {"INT32", "INT64"}


def test_ingest_raises_on_corrupt_landing_file(spark, warehouse):
    # Simulate corruption by overwriting one quantity value in place.
    star.write_to_landing(
        warehouse,
        FACT,
        table(spark, FACT, [line(DAYS[0], int.from_bytes(b"good", "little"))]),
    )
    (file,) = stored_files(warehouse.landing(FACT))
    file.write_bytes(file.read_bytes().replace(b"good", b"evil", 1))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        star.ingest(warehouse, FACT)


def test_validation_joins_large_customer_dimension_without_sorting(spark, sales):
    validated_df = quality.validate_lines(star.Star.from_inputs(spark, sales))
    assert_only_customer_join_shuffles_lines(validated_df)
    assert rows(validated_df.select("quantity_sold", "failed_rules")) == [
        (1, None),
        (2, None),
        (4, "unknown_customer"),
    ]


def test_split_write_starts_before_input_is_fully_consumed(spark, tmp_path):
    write_started_udf = udf(
        lambda row_id: row_id == 999_999 and any(tmp_path.rglob("part-*")), "boolean"
    )
    df = spark.range(1_000_000, numPartitions=1).withColumn(
        "has_begun", write_started_udf("id")
    )
    routed_df = df.withColumn("side", when(col("id") % 2 == 0, "even").otherwise("odd"))
    tables = split_and_replace_tables(
        routed_df, str(tmp_path), "side", dict.fromkeys(["even", "odd"], df.schema)
    )
    assert rows(tables["odd"].read().filter("has_begun").select("id")) == [(999_999,)]
    assert [output_table.read().count() for output_table in tables.values()] == [
        500_000,
        500_000,
    ]


def test_landing_read_uses_fewer_tasks_than_store_partitions(spark, tmp_path):
    sc = spark.sparkContext
    num_stores = 40 + spark.sparkContext.defaultParallelism
    folder = create_data_folder(
        tmp_path,
        fact_coffee_sales=[line(DAYS[0], store_key=key) for key in range(num_stores)],
    )
    tracker = sc.statusTracker()
    prior_jobs = set(tracker.getJobIdsForGroup())
    assert rows(queries.sales_landing_write(spark, folder)) == [
        (key, 1, 1, START, START) for key in range(num_stores)
    ]
    stages = [
        stage
        for job in set(tracker.getJobIdsForGroup()) - prior_jobs
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stages) if stage)
        < num_stores
    )


def test_partition_type_inference_does_not_scan_rows(spark, tmp_path):
    for partition_value, row_count in {
        "%2D1": 2,
        "__HIVE_DEFAULT_PARTITION__": 1,
        "unused": 0,
    }.items():
        write_input_file(
            tmp_path / "year=2026" / f"till={partition_value}",
            FACT,
            [line(DAYS[0])] * row_count,
        )
    files_df = make_df(
        spark, "path string", [f"file:{path}" for path in tmp_path.rglob("*.parquet")]
    )
    (batch,) = read_deliveries(files_df, "parquet", str(tmp_path))
    assert not batch.texts.inputFiles()
    assert rows(batch.texts) == [("2026", "-1"), ("2026", None)]
    assert rows(batch.texts) == rows(batch.rows.select(*batch.untyped).distinct())


def test_profile_does_not_expand_rows_per_column(spark, tmp_path):
    write_input_file(
        tmp_path / "landing",
        FACT,
        [line(DAYS[0], quantity) for quantity in (1, 1, 2, None)],
    )
    profile_df = ingest_files(
        spark, str(tmp_path / "landing"), "parquet", None, str(tmp_path / "silver")
    ).profile()
    assert "Expand" not in final_plan(profile_df)
    counts = {name: tuple(stats) for name, _, _, *stats in rows(profile_df)}
    assert (counts["quantity_sold"], counts["txn_seq"], counts["customer_key"]) == (
        (4, 1, 2),
        (4, 0, 1),
        (4, 4, 0),
    )


def assert_no_reports_in_checkpoints(warehouse):
    """Assert that no PDFs appear in the checkpoint source logs, which list every file tracked by the driver."""
    source_logs = [
        log.read_text() for log in local(warehouse.location).rglob("sources/0/[0-9]*")
    ]
    assert source_logs and not any(".pdf" in log for log in source_logs)


def test_each_append_adds_one_file_per_store_with_int64_timestamps(
    spark, warehouse, default_time_format
):
    for run in (1, 2):
        star.write_to_landing(
            warehouse, FACT, table(spark, FACT, [line(DAYS[0])]), mode="append"
        )
        silver_df = star.ingest(warehouse, FACT, run=run)
    assert rows(silver_df.select("landed_ts", "ingest_run")) == [(START, 1), (START, 2)]
    assert len(list(local(warehouse.landing(FACT)).glob("store_key=1/*"))) == 2
    assert stored_types(warehouse.location) == {"INT32", "INT64"}
