"""Registry of incremental jobs. Each processes the files that have landed in a warehouse since its last run."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from brewline.plans.maintenance.orders import current_orders_table, merge_status_changes
from brewline.plans.maintenance.tables import LAYER
from brewline.plans.sales.star import (
    FACT,
    Star,
    build_star,
    ingest_with_inferred_schema,
)
from brewline.sources.files import stream_files
from brewline.sources.schemas import INPUT_SCHEMAS
from brewline.sources.versions import Generations
from brewline.sources.warehouse import Warehouse
from brewline.streaming import faults, gateway, reports, revenue
from brewline.streaming.ingest import for_each_batch


def _stream_landing_feed(warehouse: Warehouse, feed: str) -> DataFrame:
    return stream_files(warehouse.spark, warehouse.landing(feed), INPUT_SCHEMAS[feed])


def sales_star(warehouse: Warehouse) -> DataFrame:
    """Ingest new sales and dimension files and rebuild the gold layer."""
    return build_star(warehouse).fact_coffee_sales


def sales_as_landed(warehouse: Warehouse) -> DataFrame:
    """Ingest new sales and dimension files with schema inference, and describe the stored columns."""
    return ingest_with_inferred_schema(warehouse)


def daily_revenue(warehouse: Warehouse) -> DataFrame:
    """Update each store's daily revenue from new sales files, using the gold dimensions.

    A full refresh of the star schema means that the landing folder was rewritten, so the totals are
    rebuilt as well, in a folder named after the silver fact table's generation.
    """
    generation = Generations(warehouse.spark, warehouse.path("silver", FACT)).current()
    star = Star.from_gold(warehouse)._replace(
        fact_coffee_sales=_stream_landing_feed(warehouse, FACT)
    )
    return revenue.track_daily_revenue(star, warehouse, f"daily_revenue_{generation}")


def fault_reports(warehouse: Warehouse) -> DataFrame:
    """Parse new PDF reports and extract their fields, regardless of which process wrote them to the landing folder."""
    return reports.report_stream(warehouse, sweep=True).fault_reports_structured


def fault_alerts(warehouse: Warehouse) -> DataFrame:
    """Raise alerts for recurring faults in new fault log files."""
    return faults.raise_recurrence_alerts(
        _stream_landing_feed(warehouse, "fault_events"), warehouse
    )


def critical_repairs(warehouse: Warehouse) -> DataFrame:
    """Create a repair order for each open critical fault in new fault log files."""
    return faults.order_critical_repairs(
        _stream_landing_feed(warehouse, "fault_events"), warehouse, datetime.now(UTC)
    ).read()


def order_status(warehouse: Warehouse) -> DataFrame:
    """Merge new service-order files into the current orders table."""
    current_orders = current_orders_table(warehouse)
    changes = _stream_landing_feed(warehouse, "service_orders")
    checkpoint = warehouse.path("checkpoints", "current_orders")
    for_each_batch(
        changes,
        checkpoint,
        lambda batch_df, _: merge_status_changes(current_orders, batch_df),
    )
    warehouse.register(LAYER, "current_orders", current_orders)
    return current_orders.read()


def hourly_usage(warehouse: Warehouse) -> DataFrame:
    """Update the hourly usage aggregates from new gateway log files."""
    return gateway.track_hourly_usage(
        _stream_landing_feed(warehouse, "endpoint_usage"), warehouse
    )


def request_audit(warehouse: Warehouse) -> DataFrame:
    """Apply guardrail checks and masking to the requests in new gateway log files."""
    return gateway.guard_requests(
        _stream_landing_feed(warehouse, "endpoint_usage"), warehouse
    )


def prompt_audit(warehouse: Warehouse) -> DataFrame:
    """Redact names and addresses in new support prompt files, using the model stored in the warehouse."""
    prompts = _stream_landing_feed(warehouse, "support_prompts").select(
        lit("prompt"), "request_id", "request_text"
    )
    return gateway.redact_text_stream(
        prompts.toDF("source", "text_id", "text"), warehouse
    )


JOBS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "sales_star": sales_star,
    "sales_as_landed": sales_as_landed,
    "daily_revenue": daily_revenue,
    "fault_reports": fault_reports,
    "fault_alerts": fault_alerts,
    "critical_repairs": critical_repairs,
    "order_status": order_status,
    "hourly_usage": hourly_usage,
    "request_audit": request_audit,
    "prompt_audit": prompt_audit,
}
