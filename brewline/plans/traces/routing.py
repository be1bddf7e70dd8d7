"""Predict which sub-agents and tools a question needs from historical traces."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    md5,
    mode,
    unhex,
    unix_millis,
)

from brewline.functions.columns import as_column, sorted_comma_list
from brewline.operators.joins import lookup_join
from brewline.operators.learning import predict_labels
from brewline.plans.traces.spans import trace_roots
from brewline.sources.scratch import snapshot

ROUTED_TOOLS = (
    "create_service_order",
    "maintenance_agent",
    "sales_agent",
    "web_search",
)
NO_ROUTE = "none"


def predict_routes(spans: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the ``actual_route`` and ``predicted_route`` of each question asked at or after ``cutoff``.

    A route lists the routed tools a trace called, regardless of span state. The classifier is trained on
    the words of earlier questions and scores each distinct later question once, using only its text.
    Questions with no in-vocabulary words fall back to the most frequent route.
    """
    calls = spans.filter(col("tool").isin(*ROUTED_TOOLS))
    routes = calls.groupBy("trace_id").agg(
        sorted_comma_list(collect_set("tool")).alias("route")
    )
    questions = (
        trace_roots(spans, "input")
        .filter(col("input").isNotNull())
        .join(routes, "trace_id", "left")
    )
    questions = snapshot(
        questions.select(
            "trace_id",
            coalesce("route", lit(NO_ROUTE)).alias("actual_route"),
            col("input").alias("text"),
            unhex(md5("input")).alias("wording"),
            (col("start_ms") < unix_millis(as_column(cutoff))).alias("earlier"),
        )
    )
    train_df = questions.filter(col("earlier")).select(
        col("actual_route").alias("label"), "text"
    )
    test_df = questions.filter(~col("earlier"))
    predictions = predict_labels(
        train_df, test_df.select("wording", "text").distinct(), "wording"
    )
    fallback_route = train_df.agg(mode("label", deterministic=True)).scalar()
    return lookup_join(test_df, predictions, "wording").select(
        "trace_id",
        "actual_route",
        coalesce("label", fallback_route).alias("predicted_route"),
    )
