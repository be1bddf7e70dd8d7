"""Trace queries and jobs that read from a data folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from brewline.plans.traces import grounding, ratings, routing, spans
from brewline.sources.schemas import TRACE_ASSESSMENTS, TRACE_SPANS
from brewline.sources.warehouse import Warehouse

TRAINING_CUTOFF = datetime(2026, 7, 1, tzinfo=UTC)


def trace_summary(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Return each trace's request, response, duration, state and tools in call order."""
    trace_spans = spark.read.schema(TRACE_SPANS).parquet(
        f"{data_dir}/trace_spans.parquet"
    )
    return spans.trace_summary(trace_spans, state)


def error_trace_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the span where the error originated for each failed trace."""
    trace_spans = spark.read.schema(TRACE_SPANS).parquet(
        f"{data_dir}/trace_spans.parquet"
    )
    return spans.find_root_causes(trace_spans)


def span_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trace's call tree as a timeline, with each span attributed to its sub-agent."""
    trace_spans = spark.read.schema(TRACE_SPANS).parquet(
        f"{data_dir}/trace_spans.parquet"
    )
    return spans.build_span_waterfall(trace_spans)


def tool_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call count, error count, total time and self time of each tool."""
    trace_spans = spark.read.schema(TRACE_SPANS).parquet(
        f"{data_dir}/trace_spans.parquet"
    )
    return spans.profile_tools(trace_spans)


def answer_grounding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fault codes, part numbers and pressure readings in each answer that no tool returned."""
    trace_spans = spark.read.schema(TRACE_SPANS).parquet(
        f"{data_dir}/trace_spans.parquet"
    )
    return grounding.check_grounding(trace_spans)


def trace_review_counts(
    spark: SparkSession,
    data_dir: str,
    schemas: ratings.LabelSchemas = ratings.LABEL_SCHEMAS,
) -> DataFrame:
    """Return every trace with its reviewer vote count per allowed option and its invalid vote count."""
    trace_spans = spark.read.schema(TRACE_SPANS).parquet(
        f"{data_dir}/trace_spans.parquet"
    )
    assessments = spark.read.schema(TRACE_ASSESSMENTS).parquet(
        f"{data_dir}/trace_assessments.parquet"
    )
    return ratings.attach_assessments(
        trace_spans.select("trace_id").distinct(), assessments, schemas
    )


def rating_agreement(
    spark: SparkSession,
    data_dir: str,
    schemas: ratings.LabelSchemas = ratings.LABEL_SCHEMAS,
) -> DataFrame:
    """Compute inter-rater agreement per review question, which bounds a judge model's achievable accuracy."""
    assessments = spark.read.schema(TRACE_ASSESSMENTS).parquet(
        f"{data_dir}/trace_assessments.parquet"
    )
    return ratings.rating_agreement(assessments, schemas)


def reviewed_evaluation_set(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Materialize and return the rated request/response pairs with their aggregated reviewer labels."""
    trace_spans = spark.read.schema(TRACE_SPANS).parquet(
        f"{data_dir}/trace_spans.parquet"
    )
    assessments = spark.read.schema(TRACE_ASSESSMENTS).parquet(
        f"{data_dir}/trace_assessments.parquet"
    )
    examples = ratings.evaluation_set(trace_spans, assessments)
    return Warehouse.at(spark, location).materialize(
        "assistant", "evaluation_set", examples
    )


def answer_quality_judge(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a positive reviewer rating for each answer at or after ``cutoff``."""
    trace_spans = spark.read.schema(TRACE_SPANS).parquet(
        f"{data_dir}/trace_spans.parquet"
    )
    assessments = spark.read.schema(TRACE_ASSESSMENTS).parquet(
        f"{data_dir}/trace_assessments.parquet"
    )
    return ratings.judge_answers(trace_spans, assessments, cutoff)


def question_routing_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on traces before ``cutoff`` and return the predicted and actual sub-agents and tools for the rest."""
    trace_spans = spark.read.schema(TRACE_SPANS).parquet(
        f"{data_dir}/trace_spans.parquet"
    )
    return routing.predict_routes(trace_spans, cutoff)
