"""Maintenance queries and jobs that run against a data directory."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brewline.operators.frames import union_with_label
from brewline.plans.maintenance import fleet, orders, patterns, risk, tables
from brewline.plans.reports.access import read_reports
from brewline.plans.reports.analysis import latest_report
from brewline.session import run_concurrently
from brewline.sources.files import read_files, save_table
from brewline.sources.schemas import FAULT_EVENTS, MACHINES, SERVICE_ORDERS, TRACE_SPANS
from brewline.sources.warehouse import Warehouse

AS_OF = datetime(2026, 7, 21, tzinfo=UTC)
RUN_TIME = datetime(2026, 7, 25, tzinfo=UTC)
RISK_CUTOFF = datetime(2026, 6, 21, tzinfo=UTC)


def maintenance_tables_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the three typed maintenance tables and return row and null counts for each stored column."""
    machines = spark.read.schema(MACHINES).parquet(f"{data_dir}/machines.parquet")
    events = spark.read.schema(FAULT_EVENTS).parquet(f"{data_dir}/fault_events.parquet")
    service_orders = spark.read.schema(SERVICE_ORDERS).parquet(
        f"{data_dir}/service_orders.parquet"
    )
    warehouse = Warehouse.at(spark, location)
    tables.seed_orders(warehouse, service_orders)
    loaded_tables = tables.load_maintenance_tables(warehouse, machines, events)
    return union_with_label(
        {name: tables.profile_columns(df) for name, df in loaded_tables.items()},
        "table_name",
    )


def fault_log_export(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the CSV and Parquet exports of the fault log, then read both back and return them."""
    warehouse = Warehouse.at(spark, location)
    events = spark.read.schema(FAULT_EVENTS).parquet(f"{data_dir}/fault_events.parquet")

    def export(file_format: str) -> DataFrame:
        path = warehouse.path("exports", f"fault_events_{file_format}")
        save_table(events, path, file_format)
        return read_files(spark, path, events.schema, file_format)

    exports = run_concurrently(
        spark,
        {
            file_format: partial(export, file_format)
            for file_format in ("csv", "parquet")
        },
    )
    return union_with_label(exports, "file_format")


def service_order_write_back(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Write the assistant's order requests back as pending orders and return the stored orders.

    Requests that are not JSON objects are written to the ``rejected_order_requests`` table.
    """
    spans = spark.read.schema(TRACE_SPANS).parquet(f"{data_dir}/trace_spans.parquet")
    service_orders = spark.read.schema(SERVICE_ORDERS).parquet(
        f"{data_dir}/service_orders.parquet"
    )
    warehouse = Warehouse.at(spark, location)
    target = tables.seed_orders(warehouse, service_orders)
    requests = orders.parse_order_requests(spans)
    warehouse.materialize(tables.LAYER, "rejected_order_requests", requests.rejected)
    orders.create_service_orders(requests.accepted, "request_id", target, now)
    return orders.lookup_stored_orders(requests.accepted, "request_id", target)


def maintenance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each data quality rule in each maintenance table."""
    machines = spark.read.schema(MACHINES).parquet(f"{data_dir}/machines.parquet")
    events = spark.read.schema(FAULT_EVENTS).parquet(f"{data_dir}/fault_events.parquet")
    service_orders = spark.read.schema(SERVICE_ORDERS).parquet(
        f"{data_dir}/service_orders.parquet"
    )
    return tables.audit_maintenance(machines, events, service_orders)


def machines_with_fault(
    spark: SparkSession, data_dir: str, code: str = "PR-21"
) -> DataFrame:
    """Return the machines that have ever logged the given fault code."""
    machines = spark.read.schema(MACHINES).parquet(f"{data_dir}/machines.parquet")
    events = spark.read.schema(FAULT_EVENTS).parquet(f"{data_dir}/fault_events.parquet")
    return fleet.machines_with_fault(machines, events, code)


def location_fault_history(
    spark: SparkSession, data_dir: str, location_name: str = "Larkfen Quay"
) -> DataFrame:
    """Return the faults at the given location in chronological order."""
    machines = spark.read.schema(MACHINES).parquet(f"{data_dir}/machines.parquet")
    events = spark.read.schema(FAULT_EVENTS).parquet(f"{data_dir}/fault_events.parquet")
    return fleet.fault_history(machines, events, location_name)


def machines_due_for_service(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF.date()
) -> DataFrame:
    """Return the machines not serviced within the last year, including those never serviced."""
    machines = spark.read.schema(MACHINES).parquet(f"{data_dir}/machines.parquet")
    return fleet.due_for_service(machines, as_of)


def unresolved_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open faults per machine, including machines with none."""
    machines = spark.read.schema(MACHINES).parquet(f"{data_dir}/machines.parquet")
    events = spark.read.schema(FAULT_EVENTS).parquet(f"{data_dir}/fault_events.parquet")
    return fleet.unresolved_faults(machines, events)


def weekly_fault_digest(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize the faults logged in the last seven days by machine."""
    machines = spark.read.schema(MACHINES).parquet(f"{data_dir}/machines.parquet")
    events = spark.read.schema(FAULT_EVENTS).parquet(f"{data_dir}/fault_events.parquet")
    return fleet.recent_faults(machines, events, as_of)


def machines_needing_attention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF.date()
) -> DataFrame:
    """Rank the machines that need attention and list the reasons for each."""
    machines = spark.read.schema(MACHINES).parquet(f"{data_dir}/machines.parquet")
    events = spark.read.schema(FAULT_EVENTS).parquet(f"{data_dir}/fault_events.parquet")
    return fleet.needs_attention(machines, events, as_of)


def machine_briefing(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF.date(),
    location: str | None = None,
) -> DataFrame:
    """Return each machine's status, age, fault history, latest complaint, orders and parts on order."""
    machines = spark.read.schema(MACHINES).parquet(f"{data_dir}/machines.parquet")
    events = spark.read.schema(FAULT_EVENTS).parquet(f"{data_dir}/fault_events.parquet")
    service_orders = spark.read.schema(SERVICE_ORDERS).parquet(
        f"{data_dir}/service_orders.parquet"
    )
    reports = read_reports(spark, data_dir, location)
    return fleet.machine_briefing(
        machines, events, latest_report(reports), service_orders, as_of
    )


def open_faults_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open faults that have no service order, with the part usually needed."""
    machines = spark.read.schema(MACHINES).parquet(f"{data_dir}/machines.parquet")
    events = spark.read.schema(FAULT_EVENTS).parquet(f"{data_dir}/fault_events.parquet")
    service_orders = spark.read.schema(SERVICE_ORDERS).parquet(
        f"{data_dir}/service_orders.parquet"
    )
    return orders.faults_without_order(machines, events, service_orders)


def recurring_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machines that logged the same fault at least three times within 18 days."""
    events = spark.read.schema(FAULT_EVENTS).parquet(f"{data_dir}/fault_events.parquet")
    return patterns.recurring_faults(events)


def similar_fault_machines(
    spark: SparkSession, data_dir: str, machine_id: str = "ESM-0000003"
) -> DataFrame:
    """Return the machines that share fault types with the given machine."""
    events = spark.read.schema(FAULT_EVENTS).parquet(f"{data_dir}/fault_events.parquet")
    return patterns.similar_faults(events, machine_id)


def approx_similar_machines(
    spark: SparkSession, data_dir: str, exact: bool = True
) -> DataFrame:
    """Find a peer with at least 80% fault code overlap for each machine, where one exists."""
    events = spark.read.schema(FAULT_EVENTS).parquet(f"{data_dir}/fault_events.parquet")
    return patterns.similar_machines(events, exact=exact)


def fault_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group faults into incidents: repeats on one machine, and faults close in time at one location."""
    events = spark.read.schema(FAULT_EVENTS).parquet(f"{data_dir}/fault_events.parquet")
    machines = spark.read.schema(MACHINES).parquet(f"{data_dir}/machines.parquet")
    return patterns.group_incidents(events, machines)


def machine_fault_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = RISK_CUTOFF
) -> DataFrame:
    """Predict each machine's probability of logging a fault in the 30 days starting at ``cutoff``."""
    machines = spark.read.schema(MACHINES).parquet(f"{data_dir}/machines.parquet")
    events = spark.read.schema(FAULT_EVENTS).parquet(f"{data_dir}/fault_events.parquet")
    return risk.predict_fault_risk(machines, events, cutoff)
