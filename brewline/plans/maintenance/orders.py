"""Create service orders, track their status and find faults that have no order."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    concat_ws,
    left,
    lit,
    sha2,
    struct,
)

from brewline.functions.calendar import utc_day
from brewline.functions.columns import as_column, stable_argmax
from brewline.functions.text import parse_json_object, json_string
from brewline.operators.joins import lookup_join
from brewline.plans.maintenance.fleet import deduplicate_events, is_open
from brewline.plans.maintenance.tables import LAYER, ORDER_STATUSES
from brewline.sources.schemas import SERVICE_ORDERS
from brewline.sources.scratch import checkpoint
from brewline.sources.tables import PeriodPartitionedTable, Table
from brewline.sources.warehouse import Warehouse

ORDER_TOOL = "create_service_order"
REQUEST_FIELDS = ["machine_id", "fault_code", "part_id", "technician_notes"]
# Legacy ids were never checked for collisions, so identifying an order requires a composite key.
ORDER_KEY = ["order_id", "machine_id", "created_ts"]


class OrderRequests(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def parse_order_requests(spans: DataFrame) -> OrderRequests:
    """Parse the assistant's order tool calls, keyed by ``request_id``. Reject inputs that are not JSON objects."""
    calls = (
        spans.filter(col("tool") == ORDER_TOOL)
        .select(col("span_id").alias("request_id"), "input")
        .distinct()
    )
    schema = ", ".join(f"{name} string" for name in REQUEST_FIELDS)
    parsed = checkpoint(calls.withColumn("request", parse_json_object("input", schema)))
    request = col("request")
    fields = [json_string(request[name]).alias(name) for name in REQUEST_FIELDS]
    return OrderRequests(
        accepted=parsed.filter(request.isNotNull()).select("request_id", *fields),
        rejected=parsed.filter(request.isNull()).drop("request"),
    )


def order_id(key_col: str) -> Column:
    """Derive an order id from the key column's name and value, using SHA-256 truncated to 128 bits.

    The id is deterministic for a given request, and the collision risk is negligible.
    """
    return concat(
        lit("SO-"), left(sha2(concat_ws("=", lit(key_col), key_col), 256), lit(32))
    )


def create_service_orders(
    requests: DataFrame, key_col: str, target: Table, now: datetime
) -> None:
    """Append a pending order for each request that does not have one yet, so retries are idempotent."""
    order_cols = {
        "order_id": order_id(key_col),
        "created_ts": as_column(now),
        "status": lit("pending"),
    }
    target.append_new(
        requests.withColumns(order_cols).select(*SERVICE_ORDERS.names), "order_id"
    )


def lookup_stored_orders(requests: DataFrame, key_col: str, target: Table) -> DataFrame:
    """Return each request's ``key_col`` with its stored order. Requests with no stored order are omitted."""
    request_keys = requests.select(
        key_col, order_id(key_col).alias("order_id")
    ).distinct()
    return request_keys.join(target.read(), "order_id").select(
        key_col, *SERVICE_ORDERS.names
    )


def select_most_advanced_status(orders: DataFrame) -> DataFrame:
    """Keep each order's row with the most advanced status. Tie-breaking is independent of arrival order."""
    status_rank = array_position(lit(ORDER_STATUSES), col("status")).alias("stage")
    most_advanced = F.max(
        struct(status_rank, "status", "fault_code", "part_id", "technician_notes")
    )
    per_order = orders.groupBy(*ORDER_KEY).agg(most_advanced.alias("furthest"))
    return per_order.select("*", "furthest.*").select(*SERVICE_ORDERS.names)


def current_orders_table(warehouse: Warehouse) -> PeriodPartitionedTable:
    """Return the current orders table: one row per order, partitioned by UTC creation date."""
    return warehouse.period_table(
        LAYER, "current_orders", SERVICE_ORDERS, utc_day("created_ts")
    )


def merge_status_changes(target: PeriodPartitionedTable, changes: DataFrame) -> None:
    """Upsert order status changes. Late or replayed rows never revert an order to an earlier status."""
    target.merge(
        changes,
        lambda existing, updates: select_most_advanced_status(
            existing.unionByName(updates)
        ),
    )


def most_ordered_parts(machines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the most frequently ordered part per machine model and fault code as ``suggested_part_id``."""
    ordered_parts = (
        orders.select(*ORDER_KEY, "fault_code", "part_id").dropna().distinct()
    )
    counts = (
        ordered_parts.join(machines, "machine_id")
        .groupBy("machine_model", "fault_code", "part_id")
        .count()
    )
    top_part = stable_argmax(col("count"), "part_id")
    return counts.groupBy("machine_model", "fault_code").agg(
        top_part.alias("suggested_part_id")
    )


def faults_without_order(
    machines: DataFrame, events: DataFrame, orders: DataFrame
) -> DataFrame:
    """Find open faults on registered machines with no order since the fault, and suggest the most ordered part."""
    join_keys = ["machine_id", "fault_code"]
    faults = deduplicate_events(
        events.filter(is_open()), "machine_id", "event_ts", "fault_code", "severity"
    )
    last_orders = orders.groupBy(*join_keys).agg(
        F.max("created_ts").alias("last_ordered")
    )
    unmatched = (
        lookup_join(
            faults.dropna(subset=["event_ts", "fault_code"]), last_orders, join_keys
        )
        .filter(col("last_ordered").isNull() | (col("last_ordered") < col("event_ts")))
        .join(machines.select("machine_id", "machine_model"), "machine_id")
    )
    with_suggestions = lookup_join(
        unmatched, most_ordered_parts(machines, orders), ["machine_model", "fault_code"]
    )
    return with_suggestions.select(*faults.columns, "suggested_part_id")
