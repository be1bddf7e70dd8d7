"""Daily revenue per store, updated incrementally as sales files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from brewline.functions.columns import EXACT_DECIMAL_TYPE, to_exact_decimal
from brewline.plans.sales.metrics import build_sales_metric_view
from brewline.plans.sales.questions import DATED, REVENUE, rounded_money
from brewline.plans.sales.star import Star
from brewline.sources.tables import LAST_BATCH_COLUMN
from brewline.sources.warehouse import Warehouse
from brewline.streaming.ingest import for_each_batch

TABLE_NAME = "daily_revenue"
STORE_DAY_KEYS = ["store_key", "date"]
TOTAL_COLUMNS = ["total_orders", "total_quantity_sold", REVENUE]
DAILY_REVENUE_SCHEMA = f"store_key bigint, date date, total_orders bigint, total_quantity_sold bigint, {REVENUE} {EXACT_DECIMAL_TYPE}"


def track_daily_revenue(
    star: Star, warehouse: Warehouse, folder: str = TABLE_NAME
) -> DataFrame:
    """Add new sales lines from the star schema's streaming fact table to the stored totals, and return the totals.

    Late-arriving lines update only the days they belong to; no other day is rewritten. Revenue is stored
    as a decimal, so the result does not depend on batch boundaries. A new ``folder`` resets the totals,
    but the table is always registered as ``daily_revenue``.
    """
    schema = StructType.fromDDL(f"{DAILY_REVENUE_SCHEMA}, {LAST_BATCH_COLUMN} bigint")
    totals = warehouse.period_table("gold", folder, schema, col("date"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = build_sales_metric_view(
            star._replace(fact_coffee_sales=batch_df)
        ).query(STORE_DAY_KEYS, TOTAL_COLUMNS, DATED)
        totals.add_totals(
            batch_totals.withColumn(REVENUE, to_exact_decimal(col(REVENUE))),
            STORE_DAY_KEYS,
            batch_id,
        )

    for_each_batch(
        star.fact_coffee_sales, warehouse.path("checkpoints", folder), process_batch
    )
    warehouse.register("gold", TABLE_NAME, totals)
    return rounded_money(totals.read().drop(LAST_BATCH_COLUMN))
