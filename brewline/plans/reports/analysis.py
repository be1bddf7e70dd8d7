"""Analytical queries over the extracted reports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    desc,
    desc_nulls_last,
    explode,
    floor,
    lit,
    md5,
    mode,
    sha2,
    split,
    struct,
    unhex,
    unix_date,
    when,
)

from brewline.functions.calendar import utc_day
from brewline.functions.columns import as_column, sorted_comma_list
from brewline.functions.text import ascii_lower
from brewline.operators.joins import flag_matches, lookup_join
from brewline.operators.learning import predict_labels
from brewline.operators.ordering import number_rows
from brewline.sources.scratch import checkpoint


def reports_by_date(reports: DataFrame) -> DataFrame:
    """Number all reports from newest to oldest, with those lacking a valid date last."""
    columns = [
        "source_file",
        "machine_id",
        "fault_code",
        "issue_description",
        "report_date",
        "report_day",
    ]
    # Sorting samples its input first, so checkpoint to avoid parsing every file twice.
    checkpointed = checkpoint(reports.select(*columns))
    return number_rows(
        checkpointed, [desc_nulls_last("report_day"), desc("source_file")]
    )


def latest_report(reports: DataFrame) -> DataFrame:
    """Return each machine's report count and latest report, breaking date ties by the greatest file name."""
    latest = F.max(
        struct("report_day", "source_file", "fault_code", "issue_description")
    ).alias("latest")
    per_machine = (
        reports.dropna(subset="machine_id")
        .groupBy("machine_id")
        .agg(latest, count("*").alias("reports"))
    )
    return per_machine.select(
        "machine_id",
        "latest.source_file",
        "latest.report_day",
        "latest.fault_code",
        "latest.issue_description",
        col("reports").alias("report_count"),
    )


def recurring_complaints(
    reports: DataFrame, topic: str, min_count: int = 2
) -> DataFrame:
    """Return machines with at least ``min_count`` reports mentioning ``topic``. Duplicate reports count once."""
    mentions_topic = ascii_lower("issue_description").contains(ascii_lower(lit(topic)))
    complaints = (
        reports.filter(col("machine_id").isNotNull() & mentions_topic)
        .select(sha2("raw_text", 256), "machine_id", "report_day", "fault_code")
        .distinct()
    )
    per_machine = complaints.groupBy("machine_id").agg(
        count("*").alias("complaints"),
        F.min("report_day").alias("first_day"),
        F.max("report_day").alias("last_day"),
        sorted_comma_list(collect_set("fault_code")).alias("fault_codes"),
    )
    return per_machine.filter(col("complaints") >= min_count)


def recommended_parts(reports: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the parts recommended in each machine's latest report and when each was last ordered for that machine."""
    latest = F.max(struct("report_day", "source_file", "recommended_parts")).alias(
        "latest"
    )
    parts = explode(split("latest.recommended_parts", ",")).alias("part_id")
    per_machine = reports.dropna(subset="machine_id").groupBy("machine_id").agg(latest)
    recommendations = per_machine.select(
        "machine_id", parts, "latest.source_file", "latest.report_day"
    )
    latest_orders = orders.groupBy("machine_id", "part_id").agg(
        F.max("created_ts").alias("last_ordered_ts")
    )
    return recommendations.join(latest_orders, ["machine_id", "part_id"], "left")


def match_events(
    reports: DataFrame, machines: DataFrame, events: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """As-of join each report to the latest fault with the same machine and fault code.

    The fault must fall on the report day or up to ``lookback_days`` before it. Only the last fault of
    a day can match, so the log is pre-aggregated by day. Days are then grouped into buckets the size of
    the lookback window, and each report probes two buckets. This bounds the join fan-out no matter how
    many faults a machine has.
    """
    join_keys = ["machine_id", "fault_code"]
    bucket_days = lookback_days + 1
    event = struct("event_ts", "event_id")
    latest_per_day = events.groupBy(*join_keys, utc_day("event_ts").alias("day")).agg(
        F.max(event).alias("event")
    )
    latest_per_day = latest_per_day.withColumn(
        "block", floor(unix_date("day") / bucket_days)
    )

    report_cols = ["source_file", *join_keys, "report_day"]
    report_bucket = floor(unix_date("report_day") / bucket_days)
    probes = reports.select(*report_cols).withColumn(
        "block", explode(array(report_bucket, report_bucket - 1))
    )
    in_lookback = datediff("report_day", "day").between(0, lookback_days)
    matched = lookup_join(probes, latest_per_day, [*join_keys, "block"]).groupBy(
        *report_cols
    )
    matched = matched.agg(F.max(when(in_lookback, col("event"))).alias("event"))
    flagged = flag_matches(matched, machines, "machine_id", "machine_known")
    return flagged.select(
        *report_cols, "machine_known", "event.event_id", "event.event_ts"
    )


def predict_fault_codes(reports: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the descriptions of reports uploaded before ``cutoff`` and predict fault codes for later ones.

    Each distinct description is scored once. Descriptions with no known words get the most frequent code.
    """
    is_before_cutoff = col("earlier")
    code = col("fault_code")
    descriptions = checkpoint(
        reports.dropna(subset="issue_description").select(
            "source_file",
            "fault_code",
            col("issue_description").alias("text"),
            unhex(md5("issue_description")).alias("wording"),
            (col("modification_time") < as_column(cutoff)).alias("earlier"),
        )
    )
    training_set = descriptions.filter(is_before_cutoff & code.isNotNull()).select(
        code.alias("label"), "text"
    )
    scoring_set = descriptions.filter(~is_before_cutoff)
    distinct_texts = scoring_set.select("wording", "text").distinct()

    most_frequent_code = training_set.agg(mode("label", deterministic=True)).scalar()
    return lookup_join(
        scoring_set, predict_labels(training_set, distinct_texts, "wording"), "wording"
    ).select(
        "source_file",
        code.alias("stated_code"),
        coalesce("label", most_frequent_code).alias("predicted_code"),
    )
