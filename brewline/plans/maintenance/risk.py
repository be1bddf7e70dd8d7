"""Predict which machines are likely to log a fault soon.

Training labels are derived from the fault log. Historical cutoffs are spaced one horizon apart, back to
the start of the log. At each cutoff, a machine's history provides the features and its known outcome
provides the label for a logistic regression. Only fault timestamps and the install date are used, since
statuses and resolutions can be written after the cutoff and would cause data leakage.
"""

from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    size,
    unix_micros,
    when,
    zeroifnull,
)

from brewline.functions.calendar import to_micros, utc_day
from brewline.functions.columns import as_column
from brewline.operators.learning import with_probability
from brewline.plans.maintenance.fleet import deduplicate_events
from brewline.sources.scratch import checkpoint


def predict_fault_risk(
    machines: DataFrame,
    events: DataFrame,
    cutoff: datetime,
    horizon: timedelta = timedelta(days=30),
) -> DataFrame:
    """Return each machine's ``past_faults`` and its ``risk`` of a fault in the ``horizon`` starting at ``cutoff``."""
    examples = checkpoint(_build_examples(machines, events, cutoff, horizon))
    past_faults = col("past_faults")
    periods_with_faults = col("troubled_periods")
    features = array(
        log1p(past_faults),
        log1p(periods_with_faults),
        log1p("logged_periods"),
        log1p("recent_faults"),
        zeroifnull(exp(-col("quiet_for") * 4)),
        zeroifnull(exp(-col("quiet_for") / 4)),
        (past_faults == 0).cast("double"),
        log1p(greatest("age_days", lit(0))),
        col("age_days").isNull().cast("double"),
    )
    examples = examples.withColumn("features", array_to_vector(features))
    training_set = examples.filter(col("back") > 0)
    scoring_set = examples.filter(col("back") == 0)
    scored = with_probability(training_set, scoring_set, "risk", penalty=0.001)
    return scored.select("machine_id", "past_faults", "risk")


def _build_examples(
    machines: DataFrame, events: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build features and a ``label`` per machine and cutoff, where ``back`` counts horizons before ``cutoff``."""
    offset, period = col("back"), col("period")

    # Event age is measured in horizons before the cutoff, so period 1 ends at the cutoff.
    event_age = (unix_micros(as_column(cutoff)) - unix_micros("event_ts")) / to_micros(
        horizon
    )
    per_period = checkpoint(
        deduplicate_events(
            events.filter(col("event_ts") < as_column(cutoff)), "machine_id", "event_ts"
        )
        .groupBy("machine_id", ceil(event_age).alias("period"))
        .agg(count("*").alias("faults"), F.min(event_age).alias("age"))
    )
    # Every period with events provides labels. The log's time span bounds the number of rows collected.
    offsets = lit(
        [
            0,
            *sorted(
                row.period for row in per_period.select("period").distinct().collect()
            ),
        ]
    )
    exploded_offsets = explode(offsets)
    is_before_cutoff = period > offset
    histories = (
        per_period.withColumn("back", exploded_offsets)
        .groupBy("machine_id", "back")
        .agg(
            F.sum(when(is_before_cutoff, col("faults"))).alias("past_faults"),
            count_if(is_before_cutoff).alias("troubled_periods"),
            F.sum(when(period == offset + 1, col("faults"))).alias("recent_faults"),
            F.min(when(is_before_cutoff, col("age") - offset)).alias("quiet_for"),
            count_if(period == offset).alias("label"),
        )
    )
    age_days = datediff(utc_day(cutoff), "install_date") - offset * horizon.days
    logged_periods = size(offsets) - array_position(offsets, offset)
    machine_cutoffs = machines.withColumn("back", exploded_offsets).select(
        "machine_id",
        "back",
        age_days.alias("age_days"),
        logged_periods.alias("logged_periods"),
    )
    count_cols = ["past_faults", "troubled_periods", "recent_faults", "label"]
    return machine_cutoffs.join(histories, ["machine_id", "back"], "left").fillna(
        0, count_cols
    )
