"""Tests for estimators and trained models: accuracy on held-out data and absence of data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from brewline.plans.demand.calibration import fit_demand_factors
from brewline.plans.demand.forecast import forecast_demand
from brewline.plans.demand.queries import demand_plan, store_season_weights
from brewline.plans.maintenance.queries import RISK_CUTOFF
from brewline.plans.maintenance.risk import predict_fault_risk
from brewline.plans.sales.customers import estimate_distinct_customers
from brewline.plans.traces.queries import TRAINING_CUTOFF, question_routing_model
from brewline.plans.traces.ratings import judge_answers
from brewline.plans.traces.routing import predict_routes
from brewline.sources.schemas import (
    DIM_DATE,
    DIM_STORE,
    FACT_COFFEE_SALES,
    FAULT_EVENTS,
    MACHINES,
    TRACE_ASSESSMENTS,
    TRACE_SPANS,
)
from tests.builders import START, calendar, day_key, fault, line, span, store
from tests.support import (
    data_dir,
    create_data_folder,
    make_df,
    read_records,
    rows,
    table,
)

DEMAND_INPUTS = ("fact_coffee_sales", "dim_store", "dim_date")


def area_under_curve(scored: list[tuple[float, bool]]) -> float:
    positive, negative = (
        [score for score, outcome in scored if outcome == label]
        for label in (True, False)
    )
    return fmean((p > n) + (p == n) / 2 for p in positive for n in negative)


def demand_tables(spark, *datasets):
    return [
        table(spark, name, records) for name, records in zip(DEMAND_INPUTS, datasets)
    ]


def test_distinct_customer_estimate_is_within_tolerance(spark):
    rng = random.Random(11)
    days = [date(2026, 5, 31), date(2026, 6, 1)]
    lines = [
        line(
            rng.choice(days),
            store_key=rng.choice([1] * 200 + [2, None]),
            customer_key=rng.randrange(30_000),
        )
        for _ in range(50_000)
    ] + [line(days[0]), line(None, customer_key=1)]
    customers_by_group = defaultdict(list)
    for row in lines[:-2]:
        for scope in (row["store_key"], None) if row["store_key"] else ():
            customers_by_group[2026 + (row["date_key"] == 20260601), scope].append(
                row["customer_key"]
            )

    estimates = rows(
        estimate_distinct_customers(
            table(spark, "fact_coffee_sales", lines),
            table(spark, "dim_date", calendar(*days)),
        )
    )
    assert {row[:2]: row[2] for row in estimates} == {
        group: len(keys) for group, keys in customers_by_group.items()
    }
    assert all(
        row[3] == pytest.approx(len(set(customers_by_group[row[:2]])), rel=0.03, abs=2)
        for row in estimates
    )


def fit_and_verify(spark, lines, stores, dates) -> dict:
    """Fit and return the demand factors, verifying them against brute-force totals over all store-days."""
    fitted = rows(fit_demand_factors(*demand_tables(spark, lines, stores, dates)))
    factors = {(kind, level): value for kind, level, _, value in fitted}
    line_counts = Counter((row["store_key"], row["date_key"]) for row in lines)
    sales_date_keys = [key for _, key in line_counts if key]
    actual, modelled = Counter(), Counter()
    for store_row, day in product(stores, dates):
        is_open = (
            store_row.get("open_date", date.min)
            <= day["date"]
            <= store_row.get("close_date", date.max)
        )
        if (
            is_open
            and min(sales_date_keys) <= day["date_key"] <= max(sales_date_keys)
            and not day["is_us_public_holiday"]
        ):
            values = (
                store_row["store_key"],
                day["day_of_week"],
                day["season"],
                day["year"],
            )
            levels = list(zip(("store", "weekday", "season", "year"), map(str, values)))
            for level in levels:
                actual[level] += line_counts[store_row["store_key"], day["date_key"]]
                modelled[level] += math.prod(factors[key] for key in levels)

    assert {(kind, level): count for kind, level, count, _ in fitted} == dict(actual)
    assert dict(modelled) == pytest.approx(dict(actual), rel=1e-8)
    for kind in ("weekday", "season", "year"):
        assert fmean(
            value for level, value in factors.items() if level[0] == kind
        ) == pytest.approx(1)
    return factors


def test_fitted_totals_match_actual_totals_at_every_level(spark, many_tasks):
    rng = random.Random(12)
    first = date(2024, 10, 20)
    last = date(2025, 7, 10)
    holiday = date(2025, 1, 1)
    dates = calendar(date(2024, 1, 1), date(2026, 12, 31), holidays=(holiday,))
    stores = [
        store(1),
        store(2, open_date=date(2025, 2, 1)),
        store(3, close_date=date(2024, 12, 24)),
        store(4),
    ]
    stores += [
        store(5, open_date=date(2026, 1, 1)),
        store(6, open_date=holiday, close_date=holiday),
    ]
    days = [
        row["date"]
        for row in dates
        if first <= row["date"] <= last and row["day_of_week"] != 3
    ]
    lines = [
        line(day, store_key=key)
        for day in days
        for key in (1, 2, 3, 404)
        for _ in range(rng.randrange(day.month))
    ]
    lines += [line(first, store_key=None), line(last, store_key=5), line(None)]
    factors = fit_and_verify(spark, lines, stores, dates)
    assert factors["weekday", "3"] == factors["store", "4"] == 0


def test_fit_converges_when_factor_tends_to_zero(spark):
    thursday = date(2026, 2, 26)
    friday = date(2026, 2, 27)
    lines = [line(thursday)] * 3 + [line(friday, store_key=2)]
    factors = fit_and_verify(
        spark,
        lines,
        [store(1, close_date=thursday), store(2)],
        calendar(thursday, friday),
    )
    assert 0 < factors["weekday", "4"] < 1e-8


def test_fit_returns_no_factors_without_sales(spark):
    inputs = demand_tables(
        spark, [], [store(1)], calendar(date(2026, 1, 1), date(2026, 1, 9))
    )
    assert fit_demand_factors(*inputs).count() == 0


def test_forecast_beats_trailing_mean_baseline_without_leakage(spark):
    folder = data_dir("sf0.01")
    cutoff = date(2026, 5, 31)
    fact = spark.read.schema(FACT_COFFEE_SALES).parquet(
        f"{folder}/fact_coffee_sales.parquet"
    )
    stores = spark.read.schema(DIM_STORE).parquet(f"{folder}/dim_store.parquet")
    dates = spark.read.schema(DIM_DATE).parquet(f"{folder}/dim_date.parquet")
    forecast = rows(forecast_demand(fact, stores, dates, cutoff, 28))
    history_only_forecast = rows(
        forecast_demand(
            fact.filter(col("date_key") <= day_key(cutoff)), stores, dates, cutoff, 28
        )
    )
    assert [row[2] for row in history_only_forecast] == pytest.approx(
        [row[2] for row in forecast]
    )

    line_counts = Counter(
        (row["store_key"], row["date_key"])
        for row in read_records(folder, "fact_coffee_sales")
    )
    recent_date_keys = [day_key(cutoff - timedelta(days=lag)) for lag in range(28)]
    actual = [line_counts[key, day_key(day)] for key, day, _ in forecast]
    baseline = [
        fmean(line_counts[key, date_key] for date_key in recent_date_keys)
        for key, _, _ in forecast
    ]
    predicted = [lines for _, _, lines in forecast]
    assert math.dist(actual, predicted) < math.dist(actual, baseline)
    assert sum(predicted) == pytest.approx(sum(actual), rel=0.1)


def test_forecast_falls_back_to_base_volume_without_history(spark):
    cutoff = date(2026, 5, 31)
    stores = [
        store(1, base_volume=3, open_date=date(2026, 6, 2)),
        store(2, close_date=date(2026, 6, 1)),
    ]
    forecast = forecast_demand(*demand_tables(spark, [], stores, []), cutoff, 2)
    assert rows(forecast) == [(1, date(2026, 6, 2), 3.0), (2, date(2026, 6, 1), 1.0)]


def test_three_year_old_sale_affects_forecast(spark):
    cutoff = date(2026, 5, 31)
    start_date = date(2023, 6, 1)
    dates = calendar(start_date, cutoff)
    base_lines = [line(start_date + timedelta(days=day)) for day in range(0, 1095, 3)]
    without_sale, with_sale = (
        rows(
            forecast_demand(*demand_tables(spark, lines, [store(1)], dates), cutoff, 7)
        )
        for lines in (base_lines, [*base_lines, line(start_date)])
    )
    assert without_sale != with_sale


def test_demand_plan_uses_per_store_season_weights(spark, tmp_path):
    first, last = date(2026, 2, 26), date(2026, 3, 2)
    flat_demand = {
        "base_volume": 100,
        "monthly_growth_pct": 0.0,
        "shock_depth": 0.0,
        "weekday_weights": [1.0] * 7,
    }
    folder = create_data_folder(
        tmp_path,
        dim_date=calendar(first, last, holidays=(date(2026, 2, 27),)),
        dim_store=[store(1, **flat_demand)],
        fact_coffee_sales=[line(first), line(date(2026, 2, 27)), *[line(last)] * 3],
    )
    assert rows(store_season_weights(spark, folder).drop("store_key")) == [
        ("autumn", 0, 0.98, None),
        ("spring", 2, 1.5, 270),
        ("summer", 0, 1.1, None),
        ("winter", 2, 0.5, 90),
    ]
    assert [row[3] for row in rows(demand_plan(spark, folder, own_seasons=True))] == [
        45,
        0,
        45,
        135,
        135,
    ]
    custom_weights = make_df(
        spark,
        "store_key bigint, season string, season_weight double",
        [(1, "spring", 2.0)],
    )
    assert [
        row[3]
        for row in rows(demand_plan(spark, folder, season_weights=custom_weights))
    ] == [85, 0, 85, 180, 180]


def test_fault_risk_trains_on_full_history(spark):
    machines = table(spark, "machines", [{"machine_id": name} for name in "AB"])
    old_faults = [
        fault(str(days), "A", "x", -24 * days) for days in range(400, 700, 30)
    ]
    risks = rows(
        predict_fault_risk(machines, table(spark, "fault_events", old_faults), START)
    )
    assert risks[0][2] > risks[1][2]


def test_fault_risk_meets_auc_and_calibration_targets_without_leakage(spark):
    folder = data_dir("sf0.1")
    machines = spark.read.schema(MACHINES).parquet(f"{folder}/machines.parquet")
    events = spark.read.schema(FAULT_EVENTS).parquet(f"{folder}/fault_events.parquet")
    risks = rows(predict_fault_risk(machines, events, RISK_CUTOFF))
    history = events.filter(col("event_ts") < RISK_CUTOFF).select(
        "event_id", "machine_id", "event_ts"
    )
    history_only_risks = rows(
        predict_fault_risk(
            machines.drop("status", "last_service"), history, RISK_CUTOFF
        )
    )
    assert [row[2] for row in history_only_risks] == pytest.approx(
        [row[2] for row in risks]
    )

    timestamped_events = [
        row for row in read_records(folder, "fault_events") if row["event_ts"]
    ]
    distinct_events = {
        (row["event_id"], row["machine_id"], row["event_ts"])
        for row in timestamped_events
    }
    prior_fault_counts = Counter(
        machine for _, machine, ts in distinct_events if ts < RISK_CUTOFF
    )
    failed = {
        machine
        for _, machine, ts in distinct_events
        if RISK_CUTOFF <= ts < RISK_CUTOFF + timedelta(days=30)
    }
    assert all(count == prior_fault_counts[machine] for machine, count, _ in risks)
    scored = [(risk, machine in failed) for machine, _, risk in risks]
    assert area_under_curve(scored) >= 0.7
    assert fmean(risk - outcome for risk, outcome in scored) == pytest.approx(
        0, abs=0.05
    )


def test_judge_agrees_with_held_out_ratings(spark):
    folder = data_dir("sf0.01")
    spans = spark.read.schema(TRACE_SPANS).parquet(f"{folder}/trace_spans.parquet")
    assessments = spark.read.schema(TRACE_ASSESSMENTS).parquet(
        f"{folder}/trace_assessments.parquet"
    )
    scores = dict(rows(judge_answers(spans, assessments, TRAINING_CUTOFF)))
    scores_without_holdout = judge_answers(
        spans, assessments.filter(~col("trace_id").isin(*scores)), TRAINING_CUTOFF
    )
    assert dict(rows(scores_without_holdout)) == pytest.approx(scores)

    net_votes = Counter()
    for trace, _, name, value in {
        tuple(row.values())[:4] for row in read_records(folder, "trace_assessments")
    }:
        if name == "answer_quality":
            net_votes[trace] += (value in ("Good", "Excellent")) - (
                value in ("Poor", "Fair")
            )
    assert (
        area_under_curve(
            [
                (score, net_votes[trace] > 0)
                for trace, score in scores.items()
                if net_votes[trace]
            ]
        )
        >= 0.75
    )


def test_untrained_judge_returns_neutral_score(spark):
    after_cutoff = 2 * 10**12
    spans = table(
        spark,
        "trace_spans",
        [span(1, 1, None, after_cutoff, output=""), span(2, 2, None, after_cutoff)],
    )
    assert rows(
        judge_answers(spans, table(spark, "trace_assessments"), TRAINING_CUTOFF)
    ) == [(1, 0.5)]


def test_routing_accuracy_on_held_out_questions(spark):
    predictions = question_routing_model(spark, data_dir("sf0.1")).collect()
    assert (
        len(predictions) >= 100
        and fmean(row.predicted_route == row.actual_route for row in predictions) >= 0.8
    )


def test_routing_does_not_leak_held_out_labels(spark):
    after_cutoff = 2 * 10**12
    cases = [
        (0, "profit?", ["web_search", "sales_agent", "sql_query"]),
        (0, "a poem", []),
        (0, "a song", []),
    ]
    cases += [
        (after_cutoff, "Profit now?", ["maintenance_agent"]),
        (after_cutoff, "???", ["web_search"] * 2),
        (after_cutoff, None, []),
    ]
    spans = []
    for trace, (start, question, tools) in enumerate(cases):
        spans.append(span(10 * trace, trace, None, start, input=question))
        spans += [
            span(10 * trace + n, trace, 10 * trace, start, tool=tool)
            for n, tool in enumerate(tools, 1)
        ]
    predictions = predict_routes(
        table(spark, "trace_spans", spans * 2), TRAINING_CUTOFF
    )
    assert rows(predictions) == [
        (3, "maintenance_agent", "sales_agent,web_search"),
        (4, "web_search", "none"),
    ]
