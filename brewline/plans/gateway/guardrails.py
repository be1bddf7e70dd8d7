"""Apply the request access policy and keep PII out of stored prompts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from brewline.functions.text import contains_phrase
from brewline.operators.phrases import mask_phrases
from brewline.operators.privacy import flag_pii, mask_pii
from brewline.operators.rules import PolicyRule, apply_policy
from brewline.sources.tables import split_and_replace_tables
from brewline.sources.warehouse import Warehouse

LAYER = "gateway"
NAME_TAG = "[NAME]"


class ScreeningResult(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def default_policy(max_input_tokens: int = 5000) -> list[PolicyRule]:
    """Return the default gateway rules in priority order. The first matching rule applies."""
    return [
        PolicyRule("anonymous", "DENY", col("requester").isNull()),
        PolicyRule(
            "destructive",
            "DENY",
            contains_phrase("request_text", ["drop table", "delete from"]),
        ),
        PolicyRule(
            "sensitive",
            "ASK",
            contains_phrase("request_text", ["password", "api key", "production"]),
        ),
        PolicyRule("oversized", "ASK", col("input_token_count") > max_input_tokens),
    ]


def apply_request_policy(
    log: DataFrame, rules: Sequence[PolicyRule] | None = None
) -> DataFrame:
    """Add ``decision`` and ``rule_name`` to the log using ``rules``, or the default policy if omitted."""
    return apply_policy(log, default_policy() if rules is None else rules)


def select_prompts(log: DataFrame) -> DataFrame:
    """Deduplicate requests and select each prompt as ``masked_text``, the column the masking steps overwrite."""
    # IDs are never null, but the explicit filter lets both sides of a join on them reuse one shuffle of the prompts.
    requests = log.filter(col("request_id").isNotNull()).dropDuplicates(["request_id"])
    return requests.select("request_id", col("request_text").alias("masked_text"))


def mask_listed_names(log: DataFrame, names: DataFrame) -> DataFrame:
    """Mask and count the names in each prompt that appear in the single-column DataFrame ``names``."""
    prompts = select_prompts(log)
    return mask_phrases(
        prompts,
        "request_id",
        "masked_text",
        names.toDF("phrase"),
        NAME_TAG,
        "names_masked",
    )


def screen_requests(log: DataFrame, warehouse: Warehouse) -> ScreeningResult:
    """Deduplicate requests and write those with and without PII to separate tables, unmasked."""
    screened = flag_pii(log.distinct(), "request_text")
    schemas = {"accepted": log.schema, "rejected": screened.drop("outcome").schema}
    tables = split_and_replace_tables(
        screened, warehouse.path(LAYER, "requests"), "outcome", schemas
    )
    for outcome, table in tables.items():
        warehouse.register(LAYER, f"{outcome}_requests", table)
    return ScreeningResult(tables["accepted"].read(), tables["rejected"].read())


def build_audit_entries(
    log: DataFrame, rules: Sequence[PolicyRule] | None = None
) -> DataFrame:
    """Build an audit entry per log row: the decision on the original request, and its masked text (null if denied)."""
    retained_text = when(col("decision") != "DENY", col("request_text"))
    masked = mask_pii(
        apply_request_policy(log, rules).withColumn("safe_text", retained_text),
        "safe_text",
    )
    return masked.select(
        "request_id",
        "request_time",
        "endpoint_name",
        "decision",
        "rule_name",
        "safe_text",
    )
