"""Check whether the claims in an answer are grounded in tool output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    when,
)

from brewline.functions.columns import sorted_comma_list
from brewline.functions.text import WORD_END, WORD_START, matches
from brewline.plans.traces.spans import trace_roots

# Fault codes, part numbers and pressure readings.
CLAIM_PATTERNS = (r"[A-Z]{2}-\d{2}", r"PRT-\d{5}", r"\d+\.\d+ bar")


def claims(text_col: str, patterns: Sequence[str] = CLAIM_PATTERNS) -> Column:
    """Extract the distinct verifiable claims from a text column, matching on word boundaries."""
    return array_distinct(
        concat(
            *[
                matches(text_col, WORD_START + pattern + WORD_END)
                for pattern in patterns
            ]
        )
    )


def check_grounding(
    spans: DataFrame, patterns: Sequence[str] = CLAIM_PATTERNS
) -> DataFrame:
    """Return each answer's claim count and the claims not found in the output of any other span in its trace."""
    output_claims = claims("output", patterns)
    answers = trace_roots(spans, "output").filter(col("output").isNotNull())
    answer_claims = answers.select(
        "trace_id", explode_outer(output_claims).alias("claim")
    )
    # The root span already contains the claim, so support requires at least two distinct spans.
    evidence = (
        spans.select("trace_id", "span_id", explode(output_claims).alias("claim"))
        .groupBy("trace_id", "claim")
        .agg((F.min("span_id") != F.max("span_id")).alias("supported"))
    )
    unsupported = sorted_comma_list(collect_set(when(~col("supported"), col("claim"))))
    return (
        answer_claims.join(evidence, ["trace_id", "claim"], "left")
        .groupBy("trace_id")
        .agg(
            count("claim").cast("int").alias("claim_count"),
            unsupported.alias("unsupported"),
        )
        .withColumn("grounded", col("unsupported").isNull())
    )
