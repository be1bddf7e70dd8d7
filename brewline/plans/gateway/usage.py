"""Gateway usage and latency metrics by requester and model."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lit,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from brewline.functions.calendar import in_interval, utc_day, utc_hour, utc_month
from brewline.operators.ordering import rolling_counts, running_totals

PERCENTILES = {"p50_ms": 0.50, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of each percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def deduplicate_requests(log: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``request_id`` and ``columns``, then drop duplicate rows."""
    return log.select("request_id", *columns).distinct()


def token_totals() -> list[Column]:
    return [
        F.sum("input_token_count").alias("input_tokens"),
        F.sum("output_token_count").alias("output_tokens"),
    ]


def usage_by_hour(log: DataFrame, *group_cols: str) -> DataFrame:
    """Count log rows and sum tokens by UTC ``hour`` and ``group_cols``."""
    by_hour = log.groupBy(utc_hour("request_time").alias("hour"), *group_cols)
    return by_hour.agg(count("*").alias("requests"), *token_totals())


def hourly_usage(log: DataFrame, endpoint: str) -> DataFrame:
    """Return one model's load per hour and requester, newest first. Retries count as additional load."""
    usage = usage_by_hour(log.filter(col("endpoint_name") == endpoint), "requester")
    return usage.orderBy(desc("hour"), "requester")


def usage_summary(log: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Aggregate calls, tokens and mean latency per requester and model over the ``days`` before ``as_of``."""
    recent = log.filter(
        in_interval("request_time", as_of - timedelta(days=days), as_of)
    )
    return (
        deduplicate_requests(
            recent,
            "requester",
            "endpoint_name",
            "input_token_count",
            "output_token_count",
            "latency_ms",
        )
        .groupBy("requester", "endpoint_name")
        .agg(
            count("*").alias("calls"),
            *token_totals(),
            avg("latency_ms").alias("mean_latency_ms"),
        )
    )


def latency_percentiles(log: DataFrame) -> DataFrame:
    """Estimate median and tail latency per model and day, using mergeable sketches to avoid a sort."""
    latencies = deduplicate_requests(
        log.filter(col("latency_ms").isNotNull()),
        "endpoint_name",
        utc_day("request_time").alias("day"),
        "latency_ms",
    )
    estimates = percentile_approx(
        "latency_ms", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    percentile_cols = [
        estimates[index].alias(name) for index, name in enumerate(PERCENTILES)
    ]
    return latencies.groupBy("endpoint_name", "day").agg(
        count("*").alias("requests"), *percentile_cols
    )


def budget_overruns(log: DataFrame, monthly_cap: int) -> DataFrame:
    """Find requesters over the monthly token cap, with the request that crossed it and the count of later requests."""
    budget_key = ["requester", "month_start"]
    tokens = zeroifnull("input_token_count") + zeroifnull("output_token_count")
    requests = deduplicate_requests(
        log.filter(col("requester").isNotNull()),
        "requester",
        "request_time",
        tokens.alias("tokens"),
    ).withColumn("month_start", utc_month("request_time"))
    increments = {"spent": col("tokens"), "number": lit(1)}
    cumulative = running_totals(
        requests, budget_key, ["request_time", "request_id"], increments
    )

    over_cap_request = when(
        col("spent") > monthly_cap, struct("number", "request_id", "request_time")
    )
    monthly_usage = cumulative.groupBy(*budget_key).agg(
        F.min(over_cap_request).alias("crossing"),
        count("*").alias("requests"),
        F.sum("tokens").alias("total_tokens"),
    )
    return monthly_usage.filter(col("crossing").isNotNull()).select(
        *budget_key,
        col("crossing.request_id").alias("crossing_request_id"),
        col("crossing.request_time").alias("crossed_at"),
        (col("requests") - col("crossing.number")).alias("later_requests"),
        "total_tokens",
    )


def rate_limit_breaches(log: DataFrame, limit: int, window: timedelta) -> DataFrame:
    """Find requester and model pairs that exceeded ``limit`` requests in any trailing ``window``.

    Replaying the log shows who would be throttled by a rate limit before it is enabled.
    """
    caller_key = ["requester", "endpoint_name"]
    requests = deduplicate_requests(
        log.filter(col("requester").isNotNull()), *caller_key, "request_time"
    )
    is_over_limit = col("window_count") > limit
    by_caller = rolling_counts(requests, caller_key, "request_time", window).groupBy(
        *caller_key
    )
    return by_caller.agg(
        F.sum("events").alias("requests"),
        F.sum(when(is_over_limit, col("events"))).alias("requests_over_limit"),
        F.max("window_count").alias("peak_requests"),
        F.min(when(is_over_limit, col("request_time"))).alias("first_breach_at"),
    ).filter(col("peak_requests") > limit)
