"""Gateway queries and jobs that read from a data directory."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from brewline.operators.frames import union_with_label
from brewline.operators.privacy import mask_pii
from brewline.operators.rules import PolicyRule
from brewline.plans.gateway import guardrails, redaction, usage
from brewline.sources.schemas import (
    DIM_STORE,
    ENDPOINT_USAGE,
    PII_EXAMPLES,
    SUPPORT_PROMPTS,
)
from brewline.sources.warehouse import Warehouse

AS_OF = datetime(2026, 7, 21, tzinfo=UTC)


def hourly_usage(
    spark: SparkSession, data_dir: str, endpoint: str = "code-assist-large"
) -> DataFrame:
    """Return request and token counts per hour and requester for one model, latest hour first."""
    log = spark.read.schema(ENDPOINT_USAGE).parquet(
        f"{data_dir}/endpoint_usage.parquet"
    )
    return usage.hourly_usage(log, endpoint)


def weekly_usage_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize calls, tokens and mean latency per requester and model over the last seven days."""
    log = spark.read.schema(ENDPOINT_USAGE).parquet(
        f"{data_dir}/endpoint_usage.parquet"
    )
    return usage.usage_summary(log, as_of)


def token_budget_overruns(
    spark: SparkSession, data_dir: str, monthly_cap: int = 20_000
) -> DataFrame:
    """Return the requesters who exceeded the monthly token cap, with the request that crossed it."""
    log = spark.read.schema(ENDPOINT_USAGE).parquet(
        f"{data_dir}/endpoint_usage.parquet"
    )
    return usage.budget_overruns(log, monthly_cap)


def rate_limit_breaches(
    spark: SparkSession,
    data_dir: str,
    limit: int = 3,
    window: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Count sliding-window rate limit breaches per requester and model."""
    log = spark.read.schema(ENDPOINT_USAGE).parquet(
        f"{data_dir}/endpoint_usage.parquet"
    )
    return usage.rate_limit_breaches(log, limit, window)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail latency per model and day."""
    log = spark.read.schema(ENDPOINT_USAGE).parquet(
        f"{data_dir}/endpoint_usage.parquet"
    )
    return usage.latency_percentiles(log)


def request_policy(
    spark: SparkSession, data_dir: str, rules: Sequence[PolicyRule] | None = None
) -> DataFrame:
    """Label each request ALLOW, DENY or ASK according to the first matching rule."""
    log = spark.read.schema(ENDPOINT_USAGE).parquet(
        f"{data_dir}/endpoint_usage.parquet"
    )
    decisions = guardrails.apply_request_policy(
        log.dropDuplicates(["request_id"]), rules
    )
    return decisions.select("request_id", "request_text", "decision", "rule_name")


def pii_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask emails, card numbers, social security numbers, phone numbers and IPv4 addresses in each prompt."""
    log = spark.read.schema(ENDPOINT_USAGE).parquet(
        f"{data_dir}/endpoint_usage.parquet"
    )
    return mask_pii(guardrails.select_prompts(log), "masked_text")


def pii_listed_name_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask store manager names in each prompt."""
    stores = spark.read.schema(DIM_STORE).parquet(f"{data_dir}/dim_store.parquet")
    managers = stores.select("store_manager")
    log = spark.read.schema(ENDPOINT_USAGE).parquet(
        f"{data_dir}/endpoint_usage.parquet"
    )
    return guardrails.mask_listed_names(log, managers)


def _get_redaction_model(
    spark: SparkSession, data_dir: str, max_examples: int, location: str | None
) -> redaction.RedactionModel:
    """Load the model from ``location`` if available, or train one on the labeled examples in ``data_dir``."""

    def train() -> redaction.RedactionModel:
        examples = spark.read.schema(PII_EXAMPLES).parquet(
            f"{data_dir}/pii_examples.parquet"
        )
        return redaction.train_redaction_model(examples, max_examples)

    return (
        train()
        if location is None
        else redaction.load_or_train_redaction_model(Warehouse(spark, location), train)
    )


def pii_model_redaction(
    spark: SparkSession,
    data_dir: str,
    max_examples: int = redaction.MAX_EXAMPLES,
    location: str | None = None,
) -> DataFrame:
    """Redact identifiers, plus names and addresses detected by a trained model, in each gateway prompt."""
    log = spark.read.schema(ENDPOINT_USAGE).parquet(
        f"{data_dir}/endpoint_usage.parquet"
    )
    return redaction.redact_prompts(
        log, _get_redaction_model(spark, data_dir, max_examples, location)
    )


def support_prompt_redaction(
    spark: SparkSession,
    data_dir: str,
    max_examples: int = redaction.MAX_EXAMPLES,
    location: str | None = None,
) -> DataFrame:
    """Redact identifiers, names and addresses in each customer support prompt using the gateway redaction model."""
    prompts = spark.read.schema(SUPPORT_PROMPTS).parquet(
        f"{data_dir}/support_prompts.parquet"
    )
    return redaction.redact_prompts(
        prompts, _get_redaction_model(spark, data_dir, max_examples, location)
    )


def pii_block(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write requests with and without PII to separate tables, and return each request's outcome."""
    log = spark.read.schema(ENDPOINT_USAGE).parquet(
        f"{data_dir}/endpoint_usage.parquet"
    )
    screening_result = guardrails.screen_requests(log, Warehouse.at(spark, location))
    return union_with_label(screening_result._asdict(), "outcome").select(
        "request_id", "outcome", "kinds"
    )
