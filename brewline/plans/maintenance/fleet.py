"""Per-machine fleet status reports.

Fault events and orders are aggregated to one row per machine before joining to the registry. This
prevents join fan-out from inflating counts and reduces skew from machines with very many faults.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    desc_nulls_last,
    lit,
    nullifzero,
    posexplode_outer,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from brewline.functions.calendar import in_interval
from brewline.functions.columns import sorted_comma_list, true_condition_names
from brewline.operators.ordering import number_rows
from brewline.plans.maintenance.tables import SEVERITIES

SERVICE_INTERVAL_DAYS = 365


def is_open() -> Column:
    """Return true for unresolved faults, treating a null ``resolved`` as unresolved."""
    return col("resolved").isNull() | ~col("resolved")


def is_overdue(as_of: date, days: int) -> Column:
    """Return true for machines never serviced, or last serviced more than ``days`` before ``as_of``."""
    return col("last_service").isNull() | (
        col("last_service") < as_of - timedelta(days=days)
    )


def deduplicate_events(events: DataFrame, *columns: str | Column) -> DataFrame:
    """Deduplicate events, selecting only ``event_id`` and ``columns`` first to keep the shuffle small."""
    return events.select("event_id", *columns).distinct()


def machines_with_fault(
    machines: DataFrame, events: DataFrame, fault_code: str
) -> DataFrame:
    """Return one row for each machine that has ever logged ``fault_code``."""
    affected = (
        events.filter(col("fault_code") == fault_code).select("machine_id").distinct()
    )
    registry = machines.select("machine_id", "location_name", "machine_model", "status")
    return registry.join(affected, "machine_id", "left_semi")


def fault_history(machines: DataFrame, events: DataFrame, location: str) -> DataFrame:
    """Return the faults at ``location``, numbered in chronological order."""
    location_machines = machines.filter(col("location_name") == location).select(
        "machine_id", "machine_model"
    )
    detail_cols = [
        "machine_id",
        "machine_model",
        "event_ts",
        "fault_code",
        "fault_desc",
        "severity",
        "resolved",
    ]
    faults = (
        events.join(location_machines, "machine_id")
        .select("event_id", *detail_cols)
        .dropDuplicates(["event_id"])
    )
    return number_rows(faults, [asc_nulls_last("event_ts"), "event_id"])


def due_for_service(
    machines: DataFrame, as_of: date, days: int = SERVICE_INTERVAL_DAYS
) -> DataFrame:
    """Return overdue machines with the number of days since their last service."""
    days_since_service = datediff(lit(as_of), "last_service").alias(
        "days_since_service"
    )
    return machines.filter(is_overdue(as_of, days)).select(
        "machine_id", "location_name", "status", "last_service", days_since_service
    )


def unresolved_faults(machines: DataFrame, events: DataFrame) -> DataFrame:
    """Return each machine's open fault count (zero if none) and the timestamp of its oldest open fault."""
    backlog = (
        deduplicate_events(events.filter(is_open()), "machine_id", "event_ts")
        .groupBy("machine_id")
        .agg(count("*").alias("open_faults"), F.min("event_ts").alias("oldest_open_ts"))
    )
    return (
        machines.select("machine_id", "location_name")
        .join(backlog, "machine_id", "left")
        .fillna(0, "open_faults")
    )


def recent_faults(
    machines: DataFrame, events: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Return fault counts and codes for machines that logged faults in the ``days`` before ``as_of``."""
    recent = events.filter(in_interval("event_ts", as_of - timedelta(days=days), as_of))
    fault_summary = (
        deduplicate_events(recent, "machine_id", "fault_code", "resolved")
        .groupBy("machine_id")
        .agg(
            count("*").alias("fault_count"),
            count_if(is_open()).alias("open_faults"),
            sorted_comma_list(collect_set("fault_code")).alias("fault_codes"),
        )
    )
    return machines.select("machine_id", "location_name").join(
        fault_summary, "machine_id"
    )


def needs_attention(
    machines: DataFrame,
    events: DataFrame,
    as_of: date,
    days: int = SERVICE_INTERVAL_DAYS,
) -> DataFrame:
    """Return machines that are not active, have an open fault or are overdue, ranked most urgent first."""
    backlog = (
        deduplicate_events(events.filter(is_open()), "machine_id", "severity")
        .groupBy("machine_id")
        .agg(
            count("*").alias("open_faults"),
            nullifzero(F.max(array_position(lit(SEVERITIES), col("severity")))).alias(
                "urgency"
            ),
        )
    )
    reasons = {
        "not_active": ~col("status").eqNullSafe("active"),
        "open_fault": col("open_faults") > 0,
        "overdue": is_overdue(as_of, days),
    }
    flagged = machines.join(backlog, "machine_id", "left").select(
        "machine_id",
        "location_name",
        true_condition_names(reasons).alias("reasons"),
        zeroifnull("open_faults").alias("open_faults"),
        try_element_at(lit(SEVERITIES), col("urgency").cast("int")).alias(
            "worst_severity"
        ),
        "urgency",
    )
    order_by = [desc_nulls_last("urgency"), desc("open_faults"), "machine_id"]
    return number_rows(flagged.filter(col("reasons").isNotNull()), order_by).drop(
        "urgency"
    )


def machine_briefing(
    machines: DataFrame,
    events: DataFrame,
    latest_reports: DataFrame,
    orders: DataFrame,
    as_of: date,
) -> DataFrame:
    """Summarize each machine for a technician's visit. ``latest_reports`` must have one row per machine."""
    latest_fault = F.max(
        when(col("event_ts").isNotNull(), struct("event_ts", "event_id", "fault_code"))
    )
    fault_summary = (
        deduplicate_events(events, "machine_id", "event_ts", "fault_code", "resolved")
        .groupBy("machine_id")
        .agg(
            count("*").alias("fault_count"),
            count_if(is_open()).alias("open_faults"),
            latest_fault["fault_code"].alias("last_fault_code"),
        )
    )
    complaints = latest_reports.select(
        "machine_id", col("issue_description").alias("latest_complaint")
    )
    age = datediff(lit(as_of), "install_date").alias("age_days")
    return (
        machines.select("machine_id", "status", age, "last_service")
        .join(fault_summary, "machine_id", "left")
        .join(complaints, "machine_id", "left")
        .join(_order_summary(orders), "machine_id", "left")
        .fillna(0, ["fault_count", "open_faults", "open_orders", "completed_orders"])
    )


def _order_summary(orders: DataFrame) -> DataFrame:
    """Count open and completed orders per machine, and list the parts on open orders."""
    per_order = orders.groupBy("machine_id", "order_id", "created_ts").agg(
        bool_or(col("status") == "completed").alias("completed"),
        collect_set("part_id").alias("parts"),
    )
    per_part = per_order.select(
        "machine_id", "completed", posexplode_outer("parts").alias("place", "part_id")
    )
    is_first_row = zeroifnull("place") == 0
    is_completed = col("completed")
    return per_part.groupBy("machine_id").agg(
        count_if(is_first_row & ~is_completed).alias("open_orders"),
        count_if(is_first_row & is_completed).alias("completed_orders"),
        sorted_comma_list(collect_set(when(~is_completed, col("part_id")))).alias(
            "parts_on_order"
        ),
    )
