"""Tests for the sales metric view and its queries, using a star schema small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from brewline.operators.metric_view import Lookup
from brewline.plans.sales.metrics import build_sales_metric_view
from brewline.plans.sales.quality import quarantine_lines
from brewline.plans.sales.star import Star, enrich_sales
from brewline.sources.warehouse import Warehouse
from tests.builders import calendar, line, product, store
from tests.support import (
    create_data_folder,
    final_plan,
    ordered_rows,
    rows,
    settings,
    table,
)

JAN_30 = date(2026, 1, 30)
JAN_31 = date(2026, 1, 31)
FEB_1 = date(2026, 2, 1)
FEB_3 = date(2026, 2, 3)


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    folder = create_data_folder(
        tmp_path_factory.mktemp("star"),
        dim_date=calendar(JAN_30, FEB_3),
        dim_product=[product(1), product(2, price=None, cost=3.0)],
        dim_store=[
            store(1, store_name="Twin"),
            store(2, store_name="Twin", is_online=True, tax_rate=0.25),
        ],
        dim_customer=[{"customer_key": 1, "loyalty_segment": "Regular"}] * 2,
        fact_coffee_sales=[
            line(JAN_30, 1, customer_key=1),
            line(JAN_31, 2, customer_key=1),
            line(FEB_1, 4, customer_key=404),
            line(FEB_1, 10, store_key=2),
            line(FEB_3, 5, store_key=2),
            line(FEB_3, 1, store_key=2, product_key=2),
            line(None, 8),
            line(FEB_1, 100, store_key=404),
            line(FEB_1, 100, product_key=None),
        ],
    )
    return Star.from_inputs(spark, folder)


@pytest.fixture(params=["10MB", "-1"], ids=["small dimensions", "large dimensions"])
def view(request, spark, star):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield build_sales_metric_view(star)


def test_view_defines_all_fields_with_metadata(view):
    assert (len(view.dimensions), len(view.measures)) == (18, 8)
    assert all(
        field.comment and field.display_name
        for field in (*view.dimensions, *view.measures)
    )
    metadata = view.query([], ["Profit"]).schema["total_profit_usd"].metadata
    assert (
        metadata["display_name"] == "Total Profit (USD)"
        and metadata["format"] == "$#,##0.00"
    )


def test_query_rejects_unknown_fields(view):
    for run_query in (
        lambda: view.query(["colour"], ["profit"]),
        lambda: view.query([], ["margin"]),
        lambda: view.query([], ["profit"], where={"colour": "red"}),
        lambda: view.query([], ["profit"], order_by=["store_name"]),
    ):
        with pytest.raises(ValueError, match="unknown"):
            run_query()


def test_sums_skip_nulls_independently_in_raw_and_gold(star, view):
    gold = star._replace(
        fact_coffee_sales=enrich_sales(
            star.fact_coffee_sales, star.dim_product, star.dim_store
        )
    )
    measures = ["total_orders", "gross revenue", "net revenue", "profit"]
    expected = [(7, 30.0, 27.0, 30 - 10.5 - 3.75)]
    assert (
        rows(view.query([], measures))
        == rows(build_sales_metric_view(gold).query([], measures))
        == expected
    )


def test_duplicate_customers_do_not_cause_join_fanout(view):
    result = view.query(
        ["customer_loyalty_segment"], ["total_orders"], order_by=["-total_orders"]
    )
    assert ordered_rows(result) == [(None, 5), ("Regular", 2)]


def test_filters_by_value_list_null_and_computed_dimension(view):
    extended_view = view.with_dimension(
        "web_or_january",
        lambda online, month: online | (month == 1),
        "store_online",
        "date_month",
    )
    filters = {
        "web_or_january": True,
        "customer_loyalty_segment": None,
        "date_day": [1, 30],
    }
    assert rows(extended_view.query(["store_key"], ["gross revenue"], filters)) == [
        (2, 10.0)
    ]


def test_grand_total_is_returned_when_no_rows_match(view):
    grains = view.query_grains(
        {"total": [], "store": ["store_name"]},
        ["total_orders", "profit"],
        {"store_city": "?"},
    )
    assert rows(grains) == [("total", None, 0, None)]


def test_query_prunes_unused_tables_and_columns(view):
    plan = final_plan(view.query(["product_category"], ["total_orders"]))
    assert (
        "customer_key" not in plan
        and "date_key" not in plan
        and "landed_ts" not in plan
    )


def test_union_of_clean_and_quarantined_rows_equals_fact_table(star, warehouse):
    audit = quarantine_lines(star, warehouse)
    assert rows(audit.good.union(audit.bad.drop("failed_rules"))) == rows(
        star.fact_coffee_sales
    )
    reopened = Warehouse(warehouse.spark, warehouse.location, name="after_quarantine")
    assert [
        reopened.read("quality", f"sales_lines_{name}").count()
        for name in ("clean", "quarantine")
    ] == [5, 4]
    assert dict(rows(audit.violations)) == {
        "bad_quantity": 0,
        "unknown_date": 1,
        "unknown_store": 1,
        "unknown_product": 1,
        "unknown_customer": 1,
        "store_inactive": 0,
    }


def test_growing_lookup_rejects_per_line_amounts(star):
    with pytest.raises(ValueError, match="only add amounts by rates"):
        Lookup(
            star.dim_store, "store_key", amounts={"squared": F.pow("quantity_sold", 2)}
        )


def test_grains_distinguish_null_groups_from_totals(view):
    grains = view.query_grains(
        {"all": [], "month": ["date_month"], "same": ["date_month"]}, ["total_orders"]
    )
    months = [(1, 2), (2, 4), (None, 1)]
    assert rows(grains) == [
        ("all", None, 7),
        *[(grain, *month) for grain in ("month", "same") for month in months],
    ]
    assert rows(view.query_grains({"all": []}, ["total_orders"])) == [("all", 7)]
