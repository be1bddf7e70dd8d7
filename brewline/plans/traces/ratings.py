"""Aggregate reviewer ratings, build an evaluation set and train an answer quality judge."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_set,
    count_if,
    explode,
    log1p,
    rint,
    size,
    try_divide,
    unix_millis,
    when,
)

from brewline.functions.columns import as_column
from brewline.functions.text import words
from brewline.operators.learning import with_probability
from brewline.plans.traces.grounding import check_grounding
from brewline.plans.traces.spans import ERROR, trace_roots
from brewline.sources.scratch import checkpoint

# Review question -> allowed option -> name of its vote count column.
LabelSchemas = Mapping[str, Mapping[str, str]]

# Quality options are ordered from worst to best and scored 1 to 4.
QUALITY_OPTIONS = {
    "Poor": "poor",
    "Fair": "fair",
    "Good": "good",
    "Excellent": "excellent",
}
LABEL_SCHEMAS: LabelSchemas = {
    "answer_quality": QUALITY_OPTIONS,
    "grounded_in_data": {"Yes": "grounded_yes", "No": "grounded_no"},
}

NUM_WORD_FEATURES = 1 << 12


def _deduplicate_votes(assessments: DataFrame) -> DataFrame:
    """Drop duplicate ratings, ignoring their comments."""
    return assessments.select("trace_id", "reviewer", "name", "value").distinct()


def count_votes(
    assessments: DataFrame, schemas: LabelSchemas = LABEL_SCHEMAS
) -> DataFrame:
    """Count the votes per option and the ``invalid`` votes for each rated trace."""
    counts = {
        column: count_if((col("name") == name) & (col("value") == option))
        for name, options in schemas.items()
        for option, column in options.items()
    }
    counts["invalid"] = F.count("*") - sum(counts.values())
    return (
        _deduplicate_votes(assessments)
        .groupBy("trace_id")
        .agg(*[count.alias(column) for column, count in counts.items()])
    )


def attach_assessments(
    traces: DataFrame, assessments: DataFrame, schemas: LabelSchemas = LABEL_SCHEMAS
) -> DataFrame:
    """Left join vote counts to ``traces`` (one row per trace), filling in zeros for unrated traces."""
    counts = count_votes(assessments, schemas)
    return traces.join(counts, "trace_id", "left").fillna(0, counts.columns[1:])


def rating_agreement(
    assessments: DataFrame, schemas: LabelSchemas = LABEL_SCHEMAS
) -> DataFrame:
    """Compute pairwise agreement between reviewers of the same trace, and Krippendorff's alpha, per question.

    Each reviewer has one vote per trace and question, split equally across multiple valid answers.
    Votes with a null reviewer are excluded because they cannot be attributed. Alpha is 1 for perfect
    agreement and 0 for chance agreement. Agreeing pairs are derived from per-option sums, not enumerated.
    """
    valid_conditions = [
        (col("name") == name) & col("value").isin(*options)
        for name, options in schemas.items()
    ]
    valid_votes = assessments.filter(
        reduce(or_, valid_conditions) & col("reviewer").isNotNull()
    )
    reviewer_answers = valid_votes.groupBy("name", "trace_id", "reviewer").agg(
        collect_set("value").alias("answers")
    )
    weight = 1 / size("answers")
    per_option = reviewer_answers.withColumn("value", explode("answers")).groupBy(
        "name", "trace_id", "value"
    )
    per_option = per_option.agg(
        F.sum(weight).alias("votes"), F.sum(weight * weight).alias("with_self")
    )

    votes = col("votes")
    reviewer_count = col("on_trace")
    agreeing_pairs = votes * votes - col("with_self")
    trace_votes = per_option.withColumn(
        "on_trace", rint(F.sum(votes).over(Window.partitionBy("name", "trace_id")))
    )
    option_totals = trace_votes.filter(reviewer_count > 1).groupBy("name", "value")
    option_totals = option_totals.agg(
        F.sum(agreeing_pairs / (reviewer_count - 1)).alias("agreeing"),
        *[F.sum(name).alias(name) for name in ("votes", "with_self")],
    )

    total = rint(F.sum(votes))
    observed = F.sum("agreeing") / total
    expected = F.sum(agreeing_pairs) / (total * (total - 1))
    return option_totals.groupBy("name").agg(
        total.cast("bigint").alias("compared_votes"),
        observed.alias("agreement"),
        try_divide(observed - expected, 1 - expected).alias("alpha"),
    )


def evaluation_set(spans: DataFrame, assessments: DataFrame) -> DataFrame:
    """Return request/response pairs that have a quality vote, with their mean score and majority grounding label."""
    option_counts = [col(column) for column in QUALITY_OPTIONS.values()]
    votes = sum(option_counts)
    total_score = sum(
        score * count for score, count in enumerate(option_counts, start=1)
    )
    yes_votes = col("grounded_yes")
    no_votes = col("grounded_no")
    roots = trace_roots(spans, "input", "output")
    qa_pairs = roots.select(
        "trace_id", col("input").alias("request"), col("output").alias("response")
    ).dropna()
    return qa_pairs.join(count_votes(assessments).filter(votes > 0), "trace_id").select(
        *qa_pairs.columns,
        votes.alias("quality_votes"),
        (total_score / votes).alias("mean_quality"),
        when(yes_votes != no_votes, yes_votes > no_votes).alias("grounded"),
    )


def judge_answers(
    spans: DataFrame, assessments: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict ``good_probability`` for answers started at or after ``cutoff``, training on earlier rated answers.

    Features are the answer's words, claim count and grounding, and whether the trace or any span failed.
    """
    failures = spans.groupBy("trace_id").agg(
        bool_or(col("state").eqNullSafe(ERROR)).alias("step_failed")
    )
    feature_exprs = {
        "failed": col("state").eqNullSafe(ERROR),
        "step_failed": col("step_failed"),
        "grounded": col("grounded"),
        "claims": log1p("claim_count"),
    }
    answers = checkpoint(
        trace_roots(spans, "state", "output")
        .join(check_grounding(spans), "trace_id")
        .join(failures, "trace_id")
        .select(
            "trace_id",
            (col("start_ms") < unix_millis(as_column(cutoff))).alias("earlier"),
            array_distinct(words("output")).alias("words"),
            *[expr.cast("double").alias(name) for name, expr in feature_exprs.items()],
        )
    )
    answers = HashingTF(
        inputCol="words", outputCol="wording", numFeatures=NUM_WORD_FEATURES
    ).transform(answers)
    answers = VectorAssembler(
        inputCols=["wording", *feature_exprs], outputCol="features"
    ).transform(answers)

    vote_margin = col("good") + col("excellent") - col("poor") - col("fair")
    labels = (
        count_votes(assessments)
        .filter(vote_margin != 0)
        .select("trace_id", (vote_margin > 0).alias("label"))
    )
    train_df = answers.filter(col("earlier")).join(labels, "trace_id")
    predictions = with_probability(
        train_df, answers.filter(~col("earlier")), "good_probability", penalty=0.05
    )
    return predictions.select("trace_id", "good_probability")
