"""Tests for the setup job and the CLI that runs it and the other jobs."""

from datetime import date
from pathlib import Path

import pytest

from brewline.cli import main, parse_parameters
from brewline.plans.catalog import discover_queries
from brewline.plans.gateway.queries import pii_block
from brewline.plans.maintenance.queries import (
    machine_briefing,
    machines_due_for_service,
)
from brewline.plans.maintenance.tables import get_or_create_order_table
from brewline.plans.sales import queries as sales
from brewline.plans.sales.star import FACT, Star, write_to_landing
from brewline.sources.folders import Folder
from brewline.sources.warehouse import Warehouse
from brewline.streaming.jobs import JOBS
from tests.builders import calendar, line, pdf, product, report_file, request, store
from tests.support import (
    create_data_folder,
    write_input_file,
    rows,
    stored_files,
    table,
)

DAY = date(2026, 1, 1)


@pytest.fixture
def small_chain(tmp_path):
    report = pdf(
        "Machine ID: A",
        "Issue: low pressure",
        "Report Date: 2026-01-01",
        "Recommended Parts: P1",
    )
    return create_data_folder(
        tmp_path / "data",
        fact_coffee_sales=[line(DAY, 1, customer_key=1), line(None, 2)],
        dim_date=calendar(DAY, DAY),
        dim_store=[store(1, tax_rate=0.25)],
        dim_product=[product(1)],
        dim_customer=[{"customer_key": 1, "city": "Town"}] * 2,
        machines=[{"machine_id": "A"}],
        fault_report_files=[report_file("a.pdf", report), report_file("b.pdf", b"")],
        endpoint_usage=[request("r", "hello")],
    )


def test_star_build_is_idempotent_and_resumes_after_failure(
    spark, warehouse, small_chain, monkeypatch
):
    def build_and_get_quantities():
        gold_df = sales.sales_star_build(spark, small_chain, warehouse.location)
        return sorted(row.quantity_sold for row in gold_df.collect())

    assert build_and_get_quantities() == [1, 2]
    files_before = stored_files(f"{warehouse.location}/bronze") | stored_files(
        f"{warehouse.location}/silver"
    )
    assert build_and_get_quantities() == [1, 2]
    assert (
        stored_files(f"{warehouse.location}/bronze")
        | stored_files(f"{warehouse.location}/silver")
        == files_before
    )

    write_to_landing(warehouse, FACT, table(spark, FACT, [line(DAY, 3)]), "append")
    write_input_file(f"{small_chain}/{FACT}.parquet", FACT, [line(DAY, 4)])
    original_move = Folder.move_into

    def fail_after_move(source, target):
        original_move(source, target)
        raise OSError("stopped before the delivery was noted as done")

    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup):
        patch.setattr(Folder, "move_into", fail_after_move)
        build_and_get_quantities()
    assert build_and_get_quantities() == [1, 2, 3, 4]


def test_screened_requests_are_readable_by_name_in_new_session(
    spark, warehouse, small_chain
):
    pii_block(spark, small_chain, warehouse.location)
    reopened = Warehouse(spark, warehouse.location, name="after_screening")
    assert [
        reopened.read("gateway", f"{outcome}_requests").count()
        for outcome in ("accepted", "rejected")
    ] == [1, 0]


def test_every_query_and_job_is_documented():
    catalog = (Path(__file__).parent.parent / "docs" / "catalog.md").read_text(
        encoding="utf-8"
    )
    assert not [
        name for name in (*discover_queries(), *JOBS) if f"| `{name}` |" not in catalog
    ]


def test_parse_parameters_converts_types_and_validates_names():
    assert parse_parameters(machines_due_for_service, ["as_of=2026-01-01"]) == {
        "as_of": DAY
    }
    with pytest.raises(ValueError, match="it takes: as_of"):
        parse_parameters(machines_due_for_service, ["data_dir=x"])


def test_cli_lists_and_runs_queries(spark, tmp_path, capsys, monkeypatch):
    main(["list"])
    assert "machines_due_for_service" in capsys.readouterr().out

    monkeypatch.setattr("brewline.cli.build_session", lambda _: spark)
    folder = create_data_folder(
        tmp_path / "data",
        machines=[{"machine_id": "A", "last_service": DAY}, {"machine_id": "B"}],
    )
    main(
        [
            "run",
            "machines_due_for_service",
            "as_of=2027-01-02",
            "--data",
            folder,
            "--output",
            str(tmp_path / "due"),
        ]
    )
    due_df = spark.read.parquet(str(tmp_path / "due"))
    assert rows(due_df.select("machine_id", "days_since_service")) == [
        ("A", 366),
        ("B", None),
    ]
