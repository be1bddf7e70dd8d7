"""Tests for PII masking, screening and budgets. All names, addresses and numbers in these prompts are synthetic."""

import random
import re
import string
import unicodedata
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from difflib import SequenceMatcher

import pytest
from pyspark.sql.functions import col

from brewline.operators.privacy import mask_pii
from brewline.plans.catalog import load_sql_statement
from brewline.plans.gateway import guardrails, queries, redaction, usage
from brewline.sources.schemas import PII_EXAMPLES
from brewline.sources.warehouse import Warehouse
from brewline.streaming import jobs
from tests.builders import START, request
from tests.held_out_prompts import PROMPTS
from tests.support import (
    assert_matches_sql,
    data_dir,
    create_data_folder,
    write_input_file,
    remove_last_commits,
    make_df,
    read_records,
    rows,
    table,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TEXT_FRAGMENTS = [
    "a@b.co",
    "x@y",
    ".org",
    "1234",
    "5678 ",
    "123-45-6789",
    "(555) ",
    "555-",
    "555-0100",
    "+1 ",
    "10.0.0.1",
]
TEXT_FRAGMENTS += [
    "1.2.3.256",
    "4000-0000-0000-0002",
    " ",
    " ",
    "-",
    ".",
    "é",
    "_",
    "٣",
    "\n",
    "@",
]


def make_usage_log(spark, texts):
    return table(
        spark,
        "endpoint_usage",
        [request(f"{key:04}", text) for key, text in enumerate(texts)],
    )


def test_pii_patterns_match_duckdb_on_fuzzed_input(spark, tmp_path):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 7))) for _ in range(3000)
    ]
    texts += [None, "a" * 300_000 + " @ pat@example.com"]
    folder = create_data_folder(
        tmp_path,
        endpoint_usage=[request(str(key), text) for key, text in enumerate(texts)],
    )
    for query in (queries.pii_mask, queries.pii_block):
        assert_matches_sql(
            query(spark, folder),
            folder,
            load_sql_statement("brewline.plans.gateway", query.__name__),
        )


def test_masking_is_idempotent(spark):
    prompt = "é123-45-6789, +1 (555) 555-0100, 4000 0000 0000 0002, 10.0.0.1, pat@example.com"
    masked_df = mask_pii(make_df(spark, "t string", [prompt]), "t")
    assert rows(masked_df) == [
        ("é[SSN], [PHONE], [CARD], [IP], [EMAIL]", 1, 1, 1, 1, 1)
    ]
    assert rows(mask_pii(masked_df, "t")) == [(masked_df.first().t, 0, 0, 0, 0, 0)]


def reference_mask(text: str, names: set[str]) -> tuple[str, int]:
    def is_alnum_at(pos: int) -> bool:
        return 0 <= pos < len(text) and (
            text[pos].isalpha() or unicodedata.category(text[pos]) == "Nd"
        )

    lowered, masked, count, pos = text.translate(ASCII_LOWER), "", 0, 0
    while pos < len(text):
        match_lengths = [
            len(name)
            for name in names
            if lowered.startswith(name, pos) and not is_alnum_at(pos + len(name))
        ]
        if match_lengths and not is_alnum_at(pos - 1):
            masked, count, pos = masked + "[NAME]", count + 1, pos + max(match_lengths)
        else:
            masked, pos = masked + text[pos], pos + 1
    return masked, count


def test_mask_listed_names_matches_brute_force_reference(spark, many_tasks):
    raw_names = [
        "Ann",
        " Ann Lee ",
        "ann lee",
        "Lee Ann Poe",
        "Éa",
        "J. (Jo)",
        "-x-",
        "A+",
        "𝒜 😀",
        "Ann  Poe",
    ]
    raw_names += ["", "  ", None]
    fragments = [
        "Ann",
        "ANN",
        "lee",
        "Poe",
        "Éa",
        "éa",
        "J. (Jo)",
        "-x-",
        "a+",
        "𝒜",
        "😀",
    ]
    fragments += ["7", "²", "_", "\n", *"     "]
    rng = random.Random(8)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(1500)
    ] + ["Ann Lee " * 3000]
    names = {
        name.strip(" ").translate(ASCII_LOWER)
        for name in raw_names
        if name and name.strip(" ")
    }

    usage_df = make_usage_log(spark, [*texts, None])
    masked_df = guardrails.mask_listed_names(
        usage_df.union(usage_df), make_df(spark, "name string", raw_names)
    )
    assert [row[1:] for row in rows(masked_df)] == [
        reference_mask(text, names) for text in texts
    ] + [(None, 0)]


def test_empty_name_list_masks_nothing(spark):
    masked_df = guardrails.mask_listed_names(
        make_usage_log(spark, ["Ann Lee"]), make_df(spark, "name string", [None])
    )
    assert rows(masked_df) == [("0000", "Ann Lee", 0)]


@pytest.fixture(scope="module")
def model(spark):
    examples_df = spark.read.schema(PII_EXAMPLES).parquet(
        f"{data_dir('sf0.01')}/pii_examples.parquet"
    )
    return redaction.train_redaction_model(examples_df)


def test_fully_masks_unlisted_names_and_addresses_and_preserves_other_text(
    spark, model
):
    expected = {
        "Please fix the build and keep it short.": "Please fix the build and keep it short.",
        "Mail wyluvin.skelamoor@example.com today.": "Mail [EMAIL] today.",
        "Please ask Wylorin Skelavane at 12 North Harbour Rd to fix it.": "Please ask [NAME] at [ADDRESS] to fix it.",
        "Please call Maria Garcia about the refund.": "Please call [NAME] about the refund.",
        "Ask Priya Patel and Wei Zhang to review.": "Ask [NAME] and [NAME] to review.",
        "Tell Dr. Okafor that Susan called.": "Tell Dr. [NAME] that [NAME] called.",
        "Invoice for Robert Johnson, PO Box 1234, Oakland CA 94607.": "Invoice for [NAME], [ADDRESS].",
        "Ship to 221B Baker Street, London NW1 6XE.": "Ship to [ADDRESS].",
        "Send it to 12 main street, apt 4.": "Send it to [ADDRESS].",
        " Ship 14 boxes by road ☕\n\t": " Ship 14 boxes by road ☕\n\t",
        "": "",
        None: None,
    }
    actual = rows(
        redaction.redact_prompts(make_usage_log(spark, list(expected)), model)
    )
    assert [row[1] for row in actual] == list(expected.values())
    assert [row[2:] for row in actual[:5]] == [
        (0, 0, 0),
        (1, 0, 0),
        (0, 1, 1),
        (0, 0, 1),
        (0, 0, 2),
    ]


def test_masks_single_word_lowercase_and_ambiguous_names_but_not_products(spark, model):
    expected = {
        "Okafor wants a refund.": "[NAME] wants a refund.",
        "forward this to jennifer lopez today": "forward this to [NAME] today",
        "Refund for Ludwig van Beethoven is late.": "Refund for [NAME] is late.",
        "Will Baker and Mark Price complained.": "[NAME] and [NAME] complained.",
        "Compare Microsoft Excel with Google Sheets.": "Compare Microsoft Excel with Google Sheets.",
        "Will the order ship in May? Mark it as paid.": "Will the order ship in May? Mark it as paid.",
        "😀 Keep it short. " * 5000
        + "Call Maria Garcia.": "😀 Keep it short. " * 5000
        + "Call [NAME].",
    }
    input_df = make_df(spark, "text string", list(expected))
    masked_df = redaction.mask_names_and_addresses(
        input_df.withColumn("original", col("text")), "text", model
    )
    assert dict(rows(masked_df.select("original", "text"))) == expected
    assert "Exchange" not in masked_df._jdf.queryExecution().executedPlan().toString()


def test_queries_and_streams_reuse_saved_model_without_training_data(
    spark, model, warehouse, tmp_path
):
    with pytest.raises(ValueError, match="no redaction model"):
        jobs.prompt_audit(warehouse)
    redaction.load_or_train_redaction_model(warehouse, lambda: model)
    texts = {
        1: "Please call Maria Garcia on 555-555-0100.",
        2: None,
        3: "Keep it short.",
    }
    prompts = [
        {"request_id": key, "request_time": START, "request_text": text}
        for key, text in texts.items()
    ]
    masked_df = queries.support_prompt_redaction(
        spark,
        create_data_folder(tmp_path / "data", support_prompts=prompts * 2),
        location=warehouse.location,
    )
    expected_text = "Please call [NAME] on [PHONE]."
    assert rows(masked_df) == [
        (1, expected_text, 1, 0, 1),
        (2, None, 0, 0, 0),
        (3, texts[3], 0, 0, 0),
    ]

    for batch in (prompts[:2], prompts):
        write_input_file(warehouse.landing("support_prompts"), "support_prompts", batch)
        audit = rows(
            jobs.prompt_audit(
                Warehouse(spark, warehouse.location, name=f"session_{len(batch)}")
            )
        )
        remove_last_commits(warehouse)
    assert audit == [
        ("prompt", 1, "NAME:13:12", expected_text),
        ("prompt", 2, None, None),
        ("prompt", 3, None, texts[3]),
    ]


def span_scores(spark, model, annotated_texts: list[str]) -> tuple[float, float]:
    """Return recall and precision, counting only masks that exactly match an annotated span as correct."""

    def find_masked_spans(text: str, masked: str) -> set[tuple]:
        tokens = [re.findall(r"\[[A-Z]+\]|\w+|\S", value) for value in (text, masked)]
        opcodes = SequenceMatcher(None, *tokens, autojunk=False).get_opcodes()
        return {
            (text, i1, i2)
            for _, i1, i2, j1, j2 in opcodes
            if {"[NAME]", "[ADDRESS]"}.intersection(tokens[1][j1:j2])
        }

    texts = [re.sub("[{}]", "", text) for text in annotated_texts]
    redacted = [
        row[1]
        for row in rows(redaction.redact_prompts(make_usage_log(spark, texts), model))
    ]
    predicted = set().union(*map(find_masked_spans, texts, redacted))
    expected = set().union(
        *map(
            find_masked_spans,
            texts,
            [re.sub(r"{[^}]*}", "[NAME]", text) for text in annotated_texts],
        )
    )
    return len(predicted & expected) / len(expected), len(predicted & expected) / len(
        predicted
    )


def test_span_recall_and_precision_meet_threshold_on_held_out_prompts(spark, model):
    assert min(span_scores(spark, model, PROMPTS)) >= 0.75


def test_regex_patterns_apply_without_valid_training_examples(spark):
    invalid_examples = [
        {"example_id": 1, "text": "Ann"},
        {"example_id": 2, "text": "Bo", "marks": [{"kind": "NAME", "start": 9}]},
    ]
    untrained_model = redaction.train_redaction_model(
        table(spark, "pii_examples", invalid_examples)
    )
    masked_df = redaction.redact_prompts(
        make_usage_log(spark, ["Ann, 1 Elm St, ann@example.com"]), untrained_model
    )
    assert masked_df.first().masked_text == "Ann, [ADDRESS], [EMAIL]"


def test_model_detects_unlisted_contact_names_in_usage_log(spark):
    folder = data_dir("sf0.01")
    contact_counts = {
        row["request_id"]: len(re.findall(r"\bcontact ", row["request_text"] or ""))
        for row in read_records(folder, "endpoint_usage")
    }
    masked_counts = dict(
        rows(queries.pii_model_redaction(spark, folder).select("request_id", "names"))
    )
    true_positives = sum(
        min(masked_counts[key], count) for key, count in contact_counts.items()
    )
    assert true_positives >= 0.9 * sum(
        contact_counts.values()
    ) and true_positives >= 0.98 * sum(masked_counts.values())


def test_budget_overruns_reports_first_request_over_cap(spark, many_tasks):
    token_usage = [
        ("a", 0, 10),
        ("c", 1, 5),
        ("b", 1, None),
        ("d", 2, -9),
        ("e", 3, 9),
        ("f", 31 * 24, 10),
    ]
    log = [
        request(key, hours=hours, input_token_count=tokens)
        for key, hours, tokens in token_usage
    ]
    log += [log[0], request("g", requester=None, input_token_count=99)]
    assert rows(
        usage.budget_overruns(table(spark, "endpoint_usage", log), monthly_cap=10)
    ) == [("ann", date(2026, 1, 1), "c", START.replace(hour=1), 2, 15)]


def test_latency_percentiles_are_within_rank_error_bound(spark, many_tasks):
    rng = random.Random(9)
    log = [
        request(
            str(n), hours=24 * (n % 900 == 0), latency_ms=int(rng.expovariate(0.001))
        )
        for n in range(20_000)
    ]
    latencies_by_day = defaultdict(list)
    for row in log:
        latencies_by_day[row["request_time"].date()].append(row["latency_ms"])

    actual = rows(
        usage.latency_percentiles(
            table(spark, "endpoint_usage", [*log, *log[:500], request("untimed")])
        )
    )
    assert [(row[1], row[2]) for row in actual] == sorted(
        (day, len(values)) for day, values in latencies_by_day.items()
    )
    for _, day, count, *estimates in actual:
        sorted_latencies = sorted(latencies_by_day[day])
        tolerance = 0.005 * count + 1
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in sorted_latencies
            min_rank = bisect_left(sorted_latencies, estimate) + 1
            max_rank = bisect_right(sorted_latencies, estimate)
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance
