"""Tests for incremental jobs across runs, covering late data, duplicates and failure recovery."""

import os
import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from brewline.operators.ordering import rolling_counts
from brewline.plans.catalog import load_sql_statement
from brewline.plans.maintenance.tables import seed_orders
from brewline.plans.sales import star
from brewline.plans.sales.star import FACT, Star
from brewline.sources.files import stream_files
from brewline.sources.folders import Folder
from brewline.sources.schemas import FACT_COFFEE_SALES
from brewline.sources.warehouse import Warehouse
from brewline.streaming import jobs
from brewline.streaming.ingest import StreamingTable
from brewline.streaming.revenue import track_daily_revenue
from tests.builders import START, calendar, fault, line, order, product, request, store
from tests.support import (
    assert_matches_sql,
    create_data_folder,
    write_input_file,
    remove_last_commits,
    local,
    rows,
    stored_files,
    table,
    utc,
)

JANUARY = date(2026, 1, 31)
MARCH = date(2026, 3, 1)


def test_sales_files_are_ingested_exactly_once(spark, warehouse):
    assert star.ingest(warehouse, FACT, run=0).count() == 0
    star.write_to_landing(
        warehouse, FACT, table(spark, FACT, [line(MARCH, store_key=None)] * 2), "append"
    )
    star.ingest(warehouse, FACT, run=1)
    star.write_to_landing(
        warehouse, FACT, table(spark, FACT, [line(JANUARY, store_key=2**40)]), "append"
    )
    star.ingest(warehouse, FACT, run=2)
    remove_last_commits(warehouse)
    silver_df = star.ingest(warehouse, FACT, run=3).select(
        "store_key", "date_key", "ingest_run"
    )
    assert rows(silver_df) == [(2**40, 20260131, 2)] + [(None, 20260301, 1)] * 2


def test_failed_full_refresh_preserves_existing_rows_and_can_be_retried(
    spark, warehouse
):
    silver_table = StreamingTable(
        spark, warehouse.path("silver", FACT), FACT_COFFEE_SALES
    )
    star.write_to_landing(warehouse, FACT, table(spark, FACT, [line(JANUARY, 1)]))
    star.ingest(warehouse, FACT)
    # This file is deliberately corrupt, to make the refresh fail.
    (local(warehouse.landing(FACT)) / "store_key=1" / "broken.parquet").write_bytes(
        b"not parquet"
    )
    with pytest.raises(StreamingQueryException):
        star.ingest(warehouse, FACT, full_refresh=True)
    assert rows(silver_table.read().select("quantity_sold")) == [(1,)]

    star.write_to_landing(
        warehouse, FACT, table(spark, FACT, [line(JANUARY, 1), line(MARCH, 2)])
    )
    star.ingest(warehouse, FACT, full_refresh=True)
    star.write_to_landing(
        warehouse, FACT, table(spark, FACT, [line(MARCH, 3)]), "append"
    )
    star.ingest(warehouse, FACT)
    assert rows(warehouse.read("silver", FACT).select("quantity_sold")) == [
        (1,),
        (2,),
        (3,),
    ]
    reopened = Warehouse(spark, warehouse.location, name="not_in_the_catalog")
    assert reopened.read("silver", FACT).count() == 3
    assert len(silver_table.generations.retired()) == 2


def test_csv_with_reordered_columns_is_rejected(warehouse):
    landing = local(warehouse.landing("dim_customer"))
    landing.mkdir(parents=True)
    header = "customer_key,city,channel_preference,is_home_barista,loyalty_segment"
    (landing / "a.csv").write_text(f"{header}\n1,a,b,true,c\n")
    with pytest.raises(StreamingQueryException):
        star.ingest(warehouse, "dim_customer")


def test_late_sales_update_daily_revenue_and_replay_is_idempotent(
    spark, warehouse, tmp_path
):
    dimensions = {
        "dim_date": calendar(JANUARY, MARCH),
        "dim_store": [store(1)],
        "dim_product": [product(1, 0.1)],
    }
    static_star = Star.from_inputs(
        spark, create_data_folder(tmp_path / "data", **dimensions)
    )

    def run_job():
        sales_stream = stream_files(spark, warehouse.landing(FACT), FACT_COFFEE_SALES)
        return rows(
            track_daily_revenue(
                static_star._replace(fact_coffee_sales=sales_stream), warehouse
            )
        )

    write_input_file(
        warehouse.landing(FACT), FACT, [line(JANUARY, 1), line(MARCH, None)]
    )
    run_job()
    write_input_file(
        warehouse.landing(FACT),
        FACT,
        [line(JANUARY, 2), line(MARCH, None), line(MARCH, store_key=404)],
    )
    expected = [(1, JANUARY, 2, 3, 0.3), (1, MARCH, 2, None, None)]
    assert run_job() == expected
    remove_last_commits(warehouse)
    write_input_file(warehouse.landing(FACT), FACT, [line(None)])
    assert run_job() == expected

    files_before = stored_files(warehouse.path("gold", "daily_revenue"))
    write_input_file(warehouse.landing(FACT), FACT, [line(date(2026, 2, 1))])
    run_job()
    write_input_file(warehouse.landing(FACT), FACT, [line(date(2026, 2, 2))])
    files_with_february = stored_files(warehouse.path("gold", "daily_revenue"))
    run_job()
    assert (
        files_before
        < files_with_february
        < stored_files(warehouse.path("gold", "daily_revenue"))
    )
    assert (
        Warehouse(spark, warehouse.location, name="after_revenue")
        .read("gold", "daily_revenue")
        .count()
        == 4
    )


def test_requests_are_deduplicated_and_stored_with_pii_masked(warehouse):
    landing = warehouse.landing("endpoint_usage")
    # The email address and SQL command are synthetic test data.
    pii_request = request("a", "write to pat@example.com", 48.5, input_token_count=5)
    denied_request = request("b", "drop table x for pat@example.com", 0, requester=None)
    write_input_file(landing, "endpoint_usage", [pii_request, pii_request])
    jobs.hourly_usage(warehouse), jobs.request_audit(warehouse)
    remove_last_commits(warehouse)
    write_input_file(
        landing,
        "endpoint_usage",
        [
            pii_request,
            denied_request,
            request("c", None, 48.75, input_token_count=6000),
        ],
    )

    assert rows(jobs.hourly_usage(warehouse)) == [
        (START, "chat", None, 1, None, None),
        (utc("2026-01-03"), "chat", "ann", 2, 6005, None),
    ]
    assert rows(
        jobs.request_audit(warehouse).drop("request_time", "endpoint_name")
    ) == [
        ("a", "ALLOW", None, "write to [EMAIL]"),
        ("b", "DENY", "anonymous", None),
        ("c", "ASK", "oversized", None),
    ]


def test_alerts_are_independent_of_arrival_order(warehouse, tmp_path):
    rng = random.Random(5)
    faults = [
        fault(f"e{n}", rng.choice("ABC"), rng.choice("xy"), 24 * rng.randrange(200))
        for n in range(150)
    ]
    faults += [fault("untimed", "A", "x", None), fault("unnamed", None, "x", 0)]
    april_faults = [
        row for row in faults if row["event_ts"] and row["event_ts"].month == 4
    ]
    write_input_file(
        warehouse.landing("fault_events"),
        "fault_events",
        [row for row in faults if row not in april_faults[3:]],
    )
    jobs.fault_alerts(warehouse)
    write_input_file(warehouse.landing("fault_events"), "fault_events", april_faults)
    jobs.fault_alerts(warehouse)
    remove_last_commits(warehouse)

    counts_sql = load_sql_statement("brewline.plans.maintenance", "fault_window_counts")
    folder = create_data_folder(tmp_path / "data", fault_events=faults)
    assert_matches_sql(
        jobs.fault_alerts(warehouse),
        folder,
        f"SELECT * FROM ({counts_sql}) WHERE window_count >= 3",
    )


def test_critical_fault_creates_exactly_one_order(spark, warehouse):
    seed_orders(
        warehouse, table(spark, "service_orders", [order("SO-1", "A", "pending")] * 2)
    )
    critical = fault("e1", "A", "x", 0, severity="critical", fault_desc="no pressure")
    ineligible = [
        critical | {"event_id": "e2", "resolved": True},
        critical | {"event_id": "e3", "machine_id": None},
    ]
    write_input_file(
        warehouse.landing("fault_events"),
        "fault_events",
        [critical, critical, *ineligible],
    )
    first_run_orders = rows(jobs.critical_repairs(warehouse))
    remove_last_commits(warehouse)
    write_input_file(warehouse.landing("fault_events"), "fault_events", [critical])
    assert rows(jobs.critical_repairs(warehouse)) == first_run_orders
    assert sorted(row[5] or "" for row in first_run_orders) == ["", "", "no pressure"]


@pytest.mark.parametrize(
    "job, feed, name, row",
    [
        (
            jobs.hourly_usage,
            "endpoint_usage",
            "gateway.hourly_usage",
            lambda key, hours: request(key, hours=hours),
        ),
        (
            jobs.order_status,
            "service_orders",
            "coffee_maintenance.current_orders",
            lambda key, hours: order(key, "A", "pending", hours),
        ),
        (
            jobs.fault_alerts,
            "fault_events",
            "coffee_maintenance.recurring_fault_alerts",
            lambda key, hours: fault(key, f"machine {hours}", "x", hours),
        ),
    ],
)
def test_late_row_rewrites_only_its_partition_and_table_is_readable_by_name(
    spark, warehouse, job, feed, name, row
):
    write_input_file(
        warehouse.landing(feed),
        feed,
        [row(f"{hours}{key}", hours) for hours in (0, 24) for key in "abc"],
    )
    job(warehouse)
    partition_paths = [
        f"{warehouse.path(*name.split('.'))}/period=2026-01-0{day}" for day in (1, 2)
    ]
    day1_files, day2_files = map(stored_files, partition_paths)
    write_input_file(warehouse.landing(feed), feed, [row("late", 0)])
    result = rows(job(warehouse))
    assert (
        stored_files(partition_paths[0]) != day1_files
        and stored_files(partition_paths[1]) == day2_files != set()
    )
    reopened = Warehouse(spark, warehouse.location, name="after_streams")
    assert rows(reopened.read(*name.split(".")).drop("last_batch")) == result


def test_late_fault_recomputes_only_affected_series(warehouse, monkeypatch):
    captured_inputs = []

    def spy(context_df, *args):
        captured_inputs.append(
            rows(context_df.select("machine_id", "event_id").distinct())
        )
        return rolling_counts(context_df, *args)

    monkeypatch.setattr("brewline.streaming.faults.rolling_counts", spy)
    faults = [
        fault(f"{machine}{day}", machine, "x", 24 * day)
        for machine in "AB"
        for day in (0, 18, 100, 101, 102)
    ]
    for batch in (faults, [fault("late", "A", "x", 0)]):
        write_input_file(warehouse.landing("fault_events"), "fault_events", batch)
        alerts = rows(jobs.fault_alerts(warehouse).select("event_id", "window_count"))
    assert captured_inputs[1] == [("A", "A0"), ("A", "A18"), ("A", "late")]
    assert alerts == [("A102", 3), ("A18", 3), ("B102", 3)]


def test_same_named_files_in_different_directories_land_exactly_once(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "new data" / f"{FACT}.parquet"
    for quantity, partition in enumerate(["day=1", "day=2 100%25", None], 1):
        if partition:
            write_input_file(folder / partition, FACT, [line(JANUARY, quantity)])
        star.land_missing(
            warehouse, FACT, spark.read.schema(FACT_COFFEE_SALES).parquet(str(folder))
        )
    assert rows(star.ingest(warehouse, FACT).select("quantity_sold")) == [(1,), (2,)]


def test_backlog_lands_in_bounded_batches_and_resumes_from_failed_batch(
    spark, warehouse, tmp_path, monkeypatch
):
    folder = tmp_path / f"{FACT}.parquet"
    original_write = star._write_delivery
    attempts = []
    for quantity in range(1, 6):
        write_input_file(folder, FACT, [line(JANUARY, quantity)])

    def fail_after_second_write(batch_df, *args):
        attempts.append(
            [quantity for (quantity,) in rows(batch_df.select("quantity_sold"))]
        )
        original_write(batch_df, *args)
        if len(attempts) == 2:
            raise OSError("stopped before the receipt was written")

    monkeypatch.setattr(star, "_write_delivery", fail_after_second_write)
    source_df = spark.read.schema(FACT_COFFEE_SALES).parquet(str(folder))
    with pytest.raises(OSError, match="stopped"):
        star.land_missing(warehouse, FACT, source_df, files_per_delivery=2)
    star.land_missing(warehouse, FACT, source_df, files_per_delivery=2)
    assert attempts == [[1, 2], [3, 4], [3, 4], [5]]
    assert rows(star.ingest(warehouse, FACT).select("quantity_sold")) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_skips_files_listed_in_legacy_receipts_at_landing_root(
    spark, warehouse, tmp_path
):
    folder = tmp_path / f"{FACT}.parquet"
    for quantity in (1, 2):
        write_input_file(folder, FACT, [line(JANUARY, quantity)])
    Folder(spark, warehouse.landing(FACT)).write_text(
        "_RECEIPT-0", "delivery-0.parquet"
    )
    star.land_missing(
        warehouse, FACT, spark.read.schema(FACT_COFFEE_SALES).parquet(str(folder))
    )
    assert rows(
        spark.read.parquet(warehouse.landing(FACT)).select("quantity_sold")
    ) == [(2,)]
