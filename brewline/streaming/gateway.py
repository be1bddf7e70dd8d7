"""Incrementally update hourly usage and audit tables from the gateway log.

A resent request is an exact duplicate, so deduplication only needs to check the same day's partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from brewline.functions.calendar import utc_day
from brewline.operators.rules import PolicyRule
from brewline.plans.gateway.guardrails import LAYER, build_audit_entries
from brewline.plans.gateway.redaction import (
    redact_texts_for_audit,
    load_or_train_redaction_model,
)
from brewline.plans.gateway.usage import usage_by_hour
from brewline.sources.tables import LAST_BATCH_COLUMN
from brewline.sources.warehouse import Warehouse
from brewline.streaming.ingest import for_each_batch

USAGE_GROUP_KEYS = ["endpoint_name", "requester"]


def _with_batch_id(df: DataFrame, batch_id: int = 0) -> DataFrame:
    return df.withColumn(LAST_BATCH_COLUMN, lit(batch_id).cast("bigint"))


def track_hourly_usage(log_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update the stored usage per hour, model and requester from the log stream, and return it.

    Requests are deduplicated into a table that records the micro-batch in which each first arrived. Only the
    current batch's new requests are added to the totals, so a late request does not force a recount of its day.
    """
    requests_df = log_df.select(
        "request_id",
        "request_time",
        *USAGE_GROUP_KEYS,
        "input_token_count",
        "output_token_count"
    )
    hourly_usage_df = usage_by_hour(requests_df, *USAGE_GROUP_KEYS)
    requests_table = warehouse.period_table(
        LAYER,
        "counted_requests",
        _with_batch_id(requests_df).schema,
        utc_day("request_time"),
    )
    usage_table = warehouse.period_table(
        LAYER, "hourly_usage", _with_batch_id(hourly_usage_df).schema, utc_day("hour")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_days = requests_table.append_new(
            _with_batch_id(batch_df, batch_id), "request_id"
        )
        new_requests_df = requests_table.read(affected_days).filter(
            col(LAST_BATCH_COLUMN) == batch_id
        )
        usage_table.add_totals(
            usage_by_hour(new_requests_df, *USAGE_GROUP_KEYS),
            ["hour", *USAGE_GROUP_KEYS],
            batch_id,
        )

    for_each_batch(
        requests_df, warehouse.path("checkpoints", "hourly_usage"), process_batch
    )
    warehouse.register(LAYER, "hourly_usage", usage_table)
    return usage_table.read().drop(LAST_BATCH_COLUMN)


def guard_requests(
    log_df: DataFrame, warehouse: Warehouse, rules: Sequence[PolicyRule] | None = None
) -> DataFrame:
    """Append each new request's verdict and masked text to the audit table, and return that table.

    Masking runs inside the streaming query, so raw prompts are never cached, shuffled or stored.
    """
    audit_df = build_audit_entries(log_df, rules)
    audit_table = warehouse.period_table(
        LAYER, "request_audit", audit_df.schema, utc_day("request_time")
    )
    checkpoint_path = warehouse.path("checkpoints", "request_audit")
    for_each_batch(
        audit_df,
        checkpoint_path,
        lambda batch_df, _: audit_table.append_new(batch_df, "request_id"),
    )
    warehouse.register(LAYER, "request_audit", audit_table)
    return audit_table.read()


def redact_text_stream(texts_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Redact a stream of ``source``, ``text_id`` and ``text`` with the stored model, and return the audit table.

    Rows are deduplicated on ``source`` and ``text_id``. As in ``guard_requests``, the raw text
    never leaves the task that read it.
    """
    audit_df = redact_texts_for_audit(
        texts_df, load_or_train_redaction_model(warehouse)
    )
    audit_table = warehouse.table(LAYER, "prompt_audit", audit_df.schema)
    checkpoint_path = warehouse.path("checkpoints", "prompt_audit")
    for_each_batch(
        audit_df,
        checkpoint_path,
        lambda batch_df, _: audit_table.append_new(batch_df, "text_id", "source"),
    )
    warehouse.register(LAYER, "prompt_audit", audit_table)
    return audit_table.read()
