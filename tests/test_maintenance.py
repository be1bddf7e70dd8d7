"""Tests for maintenance tables, service orders and incident grouping, using hand-built rows."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest

from brewline.plans.maintenance import fleet, orders, patterns, tables
from brewline.streaming.jobs import order_status
from tests.builders import START, fault, order, span
from tests.support import write_input_file, ordered_rows, rows, table


def test_rejected_load_preserves_existing_rows(spark, warehouse):
    machines = table(spark, "machines", [{"machine_id": "A"}])
    events = table(spark, "fault_events", [fault("e", "A", "x", 0)])
    tables.seed_orders(
        warehouse, table(spark, "service_orders", [order("SO-1", "A", "pending")])
    )
    for _ in range(2):
        tables.load_maintenance_tables(warehouse, machines, events)
    with pytest.raises(ValueError, match="null machine_id"):
        tables.load_maintenance_tables(
            warehouse, table(spark, "machines", [{}, {}]), events.limit(0)
        )
    with pytest.raises(ValueError, match="holds"):
        tables.load_maintenance_tables(
            warehouse, machines.limit(0), events.drop("severity")
        )

    assert [
        warehouse.read(tables.LAYER, name).count() for name in tables.TABLE_COMMENTS
    ] == [1, 1, 1]
    table_name = warehouse.sql_name(tables.LAYER, "machines")
    assert (
        spark.catalog.getTable(table_name).description
        == tables.TABLE_COMMENTS["machines"]
    )
    assert (
        spark.table(table_name).schema["status"].metadata["comment"]
        == "active | degraded | offline"
    )


def test_needs_attention_ranks_by_severity_then_backlog(spark):
    year_ago = date(2025, 1, 1)
    registry = [
        {"machine_id": key, "status": "active", "last_service": year_ago}
        for key in "ABCD"
    ]
    registry += [
        {
            "machine_id": "E",
            "status": None,
            "last_service": year_ago - timedelta(days=1),
        }
    ]
    events = [fault("1", "A", "x", 0, severity="low")] * 2
    events += [fault("2", "B", "x", None, severity="critical", resolved=False)]
    events += [
        fault("3", "C", "x", 0, severity="HIGH"),
        fault("4", "D", "x", 0, severity="critical", resolved=True),
    ]
    ranked = fleet.needs_attention(
        table(spark, "machines", registry),
        table(spark, "fault_events", events),
        START.date(),
    )
    assert ordered_rows(ranked.drop("location_name")) == [
        (1, "B", "open_fault", 1, "critical"),
        (2, "A", "open_fault", 1, "low"),
        (3, "C", "open_fault", 1, None),
        (4, "E", "not_active,overdue", 0, None),
    ]


def test_retry_inserts_only_missing_orders(spark, warehouse):
    payload = (
        '{"machine_id": "A", "part_id": 7, "technician_notes": "it\'s \\"hot\\"\\n☕"}'
    )
    inputs = {1: payload, 2: payload, 3: payload[:-1], 4: None, 5: "[]"}
    calls = [
        span(key, 1, None, tool=orders.ORDER_TOOL, input=text)
        for key, text in inputs.items()
    ]
    requests = orders.parse_order_requests(
        table(spark, "trace_spans", [*calls, calls[0], span(6, 1, None, input=payload)])
    )
    assert rows(requests.rejected.select("request_id")) == [(3,), (4,), (5,)]

    target = tables.get_or_create_order_table(warehouse)
    orders.create_service_orders(
        requests.accepted.filter("request_id = 1"), "request_id", target, START
    )
    assert (
        orders.lookup_stored_orders(requests.accepted, "request_id", target).count()
        == 1
    )
    retry_ts = START + timedelta(days=1)
    orders.create_service_orders(requests.accepted, "request_id", target, retry_ts)
    assert rows(
        orders.lookup_stored_orders(requests.accepted, "request_id", target).drop(
            "order_id"
        )
    ) == [
        (1, "A", START, None, None, 'it\'s "hot"\n☕', "pending"),
        (2, "A", retry_ts, None, None, 'it\'s "hot"\n☕', "pending"),
    ]
    assert len({row[0] for row in rows(target.read())}) == target.read().count() == 2


def test_order_status_never_regresses(warehouse):
    first_batch = [
        order("1", None, "completed"),
        order("1", "A", "COMPLETED"),
        order("1", "A", "pending", hours=2000),
    ]
    second_batch = [
        order("1", None, "dispatched"),
        order("1", "A", "pending"),
        order("1", "A", "pending", part_id="P"),
    ]
    for batch in (first_batch, second_batch):
        write_input_file(warehouse.landing("service_orders"), "service_orders", batch)
        status_df = order_status(warehouse)
    assert rows(status_df.select("machine_id", "part_id", "status")) == [
        ("A", "P", "pending"),
        ("A", None, "pending"),
        (None, None, "completed"),
    ]


def test_incident_grouping_matches_brute_force(spark, many_tasks):
    rng = random.Random(6)
    locations = {"A": "Quay", "B": "Quay", "C": "quay", "D": None}
    machine_ids = [*locations, "A", "unregistered", None]
    codes = ["x", "y", "z", None]
    events = [
        fault(
            f"e{rng.random()}",
            rng.choice(machine_ids),
            rng.choice(codes),
            12 * rng.randrange(900),
        )
        for _ in range(450)
    ]
    # Boundary cases: gaps exactly at and just over the 24-hour and 18-day limits.
    events += [
        fault(f"q{hours}", "AB"[n % 2], None, hours)
        for n, hours in enumerate([-900, -876, -851.999])
    ]
    events += [fault(f"r{hours}", "D", "w", hours) for hours in (0, 432, 864.001)] + [
        fault("untimed", "A", "x", None)
    ]

    valid_events = [row for row in events if row["machine_id"] and row["event_ts"]]
    incident_by_event = {row["event_id"]: row["event_id"] for row in valid_events}
    for a, b in combinations(valid_events, 2):
        gap = abs(a["event_ts"] - b["event_ts"])
        location = locations.get(a["machine_id"])
        same_fault = a["fault_code"] and (a["machine_id"], a["fault_code"]) == (
            b["machine_id"],
            b["fault_code"],
        )
        same_location = location and location == locations.get(b["machine_id"])
        if (same_fault and gap <= timedelta(days=18)) or (
            same_location and gap <= timedelta(hours=24)
        ):
            low, high = sorted(
                (incident_by_event[a["event_id"]], incident_by_event[b["event_id"]])
            )
            incident_by_event = {
                event: low if label == high else label
                for event, label in incident_by_event.items()
            }
    sizes = Counter(incident_by_event.values())

    registry = table(
        spark,
        "machines",
        [{"machine_id": key, "location_name": name} for key, name in locations.items()],
    )
    grouped = patterns.group_incidents(
        table(spark, "fault_events", events + events[:20]), registry
    )
    assert rows(grouped) == sorted(
        (event, label, sizes[label]) for event, label in incident_by_event.items()
    )
