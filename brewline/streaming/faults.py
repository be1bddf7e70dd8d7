"""Generate alerts and service orders from the fault event stream."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    unix_micros,
    when,
    xxhash64,
)

from brewline.functions.calendar import to_micros, utc_day
from brewline.operators.joins import lookup_join
from brewline.operators.ordering import rolling_counts
from brewline.plans.maintenance.fleet import is_open
from brewline.plans.maintenance.orders import create_service_orders
from brewline.plans.maintenance.patterns import (
    REPEAT_COUNT,
    REPEAT_WINDOW,
    SERIES_KEY,
    select_valid_faults,
)
from brewline.plans.maintenance.tables import LAYER, get_or_create_order_table
from brewline.sources.schemas import BIGINT, STRING, TIMESTAMP, struct
from brewline.sources.scratch import working_space
from brewline.sources.tables import Table
from brewline.sources.warehouse import Warehouse
from brewline.streaming.ingest import for_each_batch

ALERTS_SCHEMA = struct(
    event_id=STRING,
    machine_id=STRING,
    fault_code=STRING,
    event_ts=TIMESTAMP,
    window_count=BIGINT,
)


def _time_bucket_start(window_duration: timedelta, bucket_offset: int = 0) -> Column:
    """Return the start of a fault's time bucket in epoch microseconds, shifted by ``bucket_offset`` buckets.

    A rolling window extends into at most one preceding bucket.
    """
    event_micros = unix_micros("event_ts")
    bucket_micros = max(to_micros(window_duration), 1)
    return (
        event_micros
        - pmod(event_micros, lit(bucket_micros))
        + bucket_offset * bucket_micros
    )


def group_faults_by_time_bucket(
    faults_df: DataFrame, window_duration: timedelta, num_salts: int
) -> DataFrame:
    """Collect distinct faults per machine, fault code and time bucket (``block``), including the previous bucket's.

    Faults are salted by event ID into ``num_salts`` groups to spread a skewed machine across tasks.
    Each fault updates every salt group in both of its buckets, so update mode always emits complete buckets.
    """
    bucketed_df = faults_df.withColumn(
        "block",
        explode(
            array(
                _time_bucket_start(window_duration),
                _time_bucket_start(window_duration, 1),
            )
        ),
    )
    salted_df = bucketed_df.withColumn(
        "slice", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    assigned_fault = when(
        pmod(xxhash64("event_id"), num_salts) == col("slice"),
        F.struct("event_id", "event_ts"),
    )
    return salted_df.groupBy(*SERIES_KEY, "block", "slice").agg(
        collect_set(assigned_fault).alias("faults")
    )


def _get_alerts_for_changed_days(stored: DataFrame, recounted: DataFrame) -> DataFrame:
    """Return all alerts for days with a new or updated alert. Faults are append-only, so counts never decrease."""
    day = utc_day("event_ts").alias("day")
    changed_days_df = (
        recounted.join(stored, ["event_id", "window_count"], "left_anti")
        .select(day)
        .distinct()
    )
    alerts_df = (
        stored.unionByName(recounted)
        .select("*", day)
        .join(broadcast(changed_days_df), "day", "left_semi")
    )
    return alerts_df.groupBy("event_id", *SERIES_KEY, "event_ts").agg(
        F.max("window_count").alias("window_count")
    )


def raise_recurrence_alerts(
    events_df: DataFrame,
    warehouse: Warehouse,
    window_duration: timedelta = REPEAT_WINDOW,
    min_count: int = REPEAT_COUNT,
    num_salts: int = 4,
) -> DataFrame:
    """Upsert an alert for each fault whose machine and code occur at least ``min_count`` times in its trailing window.

    A late fault also increases the counts of faults up to ``window_duration`` after it. The state store
    therefore keeps the ``group_faults_by_time_bucket`` aggregate without a watermark, and each micro-batch
    recounts only the buckets it changed: one fault, however late, reprocesses three windows of data for
    its machine and code. ``window_duration`` and ``num_salts`` determine the state keys and must not
    change between runs. Returns all stored alerts.
    """
    spark = warehouse.spark
    alerts_table = warehouse.period_table(
        LAYER, "recurring_fault_alerts", ALERTS_SCHEMA, utc_day("event_ts")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with working_space(spark) as materialize:
            # AQE is disabled in the streaming session, so read the batch back through the caller's session.
            staged_df = materialize(
                batch_df.select(*SERIES_KEY, "block", inline("faults"))
            )
            faults_df = spark.read.schema(staged_df.schema).parquet(
                *staged_df.inputFiles()
            )
            counts_df = rolling_counts(
                faults_df, [*SERIES_KEY, "block"], "event_ts", window_duration
            )
            recurring_df = counts_df.filter(
                (col("window_count") >= min_count)
                & (col("block") == _time_bucket_start(window_duration))
            )
            alerts_table.merge(
                lookup_join(
                    faults_df, recurring_df, [*SERIES_KEY, "block", "event_ts"], "inner"
                ),
                _get_alerts_for_changed_days,
            )

    buckets_df = group_faults_by_time_bucket(
        select_valid_faults(events_df), window_duration, num_salts
    )
    for_each_batch(
        buckets_df,
        warehouse.path("checkpoints", "fault_series"),
        process_batch,
        mode="update",
    )
    warehouse.register(LAYER, "recurring_fault_alerts", alerts_table)
    return alerts_table.read()


def critical_fault_requests(events_df: DataFrame) -> DataFrame:
    """Return a service order request, keyed by ``event_id``, for each open critical fault with a machine ID."""
    critical_df = events_df.filter(
        (col("severity") == "critical") & is_open() & col("machine_id").isNotNull()
    )
    return critical_df.select(
        "event_id",
        *SERIES_KEY,
        lit(None).cast("string").alias("part_id"),
        col("fault_desc").alias("technician_notes"),
    )


def order_critical_repairs(
    events_df: DataFrame, warehouse: Warehouse, now: datetime
) -> Table:
    """Write one pending order for each open critical fault in the stream, and return the order table."""
    orders_table = get_or_create_order_table(warehouse)
    for_each_batch(
        critical_fault_requests(events_df),
        warehouse.path("checkpoints", "critical_repairs"),
        lambda requests_df, _: create_service_orders(
            requests_df, "event_id", orders_table, now
        ),
    )
    return orders_table
