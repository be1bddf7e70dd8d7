"""Typed maintenance tables, their allowed values and their data quality audit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from brewline.operators.frames import union_with_label
from brewline.operators.joins import flag_matches
from brewline.operators.rules import count_violations
from brewline.sources.schemas import FAULT_EVENTS, MACHINES, SERVICE_ORDERS
from brewline.sources.tables import Table, conform_to_schema
from brewline.sources.warehouse import Warehouse

LAYER = "coffee_maintenance"

# Allowed values. Severities are in ascending order, and order statuses are in lifecycle order.
MACHINE_STATUSES = ["active", "degraded", "offline"]
SEVERITIES = ["low", "medium", "high", "critical"]
ORDER_STATUSES = ["pending", "dispatched", "completed"]

TABLE_COMMENTS = {
    "machines": "One row per registered espresso machine",
    "fault_events": "Faults logged by the machines, with their resolution",
    "service_orders": "Repair orders; an order is listed again when its status changes",
}
COLUMN_COMMENTS = {
    "machines": {
        "machine_id": "Never null",
        "last_service": "Null if never",
        "status": " | ".join(MACHINE_STATUSES),
    },
    "fault_events": {
        "severity": " | ".join(SEVERITIES),
        "resolved": "False or null while the fault is open",
    },
    "service_orders": {
        "part_id": "The spare to bring",
        "status": " | ".join(ORDER_STATUSES),
    },
}


def _declare_table(warehouse: Warehouse, name: str, table: Table) -> Table:
    warehouse.register(LAYER, name, table, TABLE_COMMENTS[name], COLUMN_COMMENTS[name])
    return table


def get_or_create_order_table(warehouse: Warehouse) -> Table:
    """Return the append-only service order table, creating it empty if it does not exist."""
    return _declare_table(
        warehouse,
        "service_orders",
        warehouse.table(LAYER, "service_orders", SERVICE_ORDERS),
    )


def seed_orders(warehouse: Warehouse, existing_orders: DataFrame) -> Table:
    """Return the service order table, seeding it with ``existing_orders`` if it is empty."""
    table = get_or_create_order_table(warehouse)
    if table.read().isEmpty():
        table.append(existing_orders, indexed="order_id")
    return table


def load_maintenance_tables(
    warehouse: Warehouse, machines: DataFrame, events: DataFrame
) -> dict[str, DataFrame]:
    """Create the three tables if needed, overwrite machines and fault events, and return all three.

    If either source fails validation, neither table is overwritten. Orders are never modified.
    """
    for name, schema in {"machines": MACHINES, "fault_events": FAULT_EVENTS}.items():
        _declare_table(
            warehouse, name, warehouse.swapped_table(LAYER, name, schema).stored()
        )
    events = conform_to_schema(events, FAULT_EVENTS)
    return {
        "machines": warehouse.load_table(
            LAYER, "machines", machines, not_null=["machine_id"]
        ),
        "fault_events": warehouse.load_table(LAYER, "fault_events", events),
        "service_orders": get_or_create_order_table(warehouse).read(),
    }


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, data type, row count and null count in a single pass."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def audit_maintenance(
    machines: DataFrame, events: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count allowed value, referential integrity and timestamp violations per table and rule."""
    is_registered = col("registered")
    has_valid_resolution = ~col("resolved").eqNullSafe(True) | (
        col("resolved_ts") >= col("event_ts")
    )
    event_rules = {
        "bad_severity": col("severity").isin(SEVERITIES),
        "unknown_machine": is_registered,
        "missing_time": col("event_ts").isNotNull(),
        "bad_resolution": has_valid_resolution,
    }
    order_rules = {
        "bad_status": col("status").isin(ORDER_STATUSES),
        "unknown_machine": is_registered,
    }
    audits = {
        "machines": count_violations(
            machines, {"bad_status": col("status").isin(MACHINE_STATUSES)}
        ),
        "fault_events": count_violations(
            flag_matches(events, machines, "machine_id", "registered"), event_rules
        ),
        "service_orders": count_violations(
            flag_matches(orders, machines, "machine_id", "registered"), order_rules
        ),
    }
    return union_with_label(audits, "table_name")
