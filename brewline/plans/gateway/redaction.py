"""Detect and mask names and addresses with a named-entity model that is trained once and persisted.

A sequence tagger learns span boundaries from annotated examples. Its features are capitalization, whether a
token is a common word or a common given name, and the surrounding tokens; it never memorizes the names in the
training data. Inference is a narrow, row-wise transformation: there is no shuffle, each result depends only on
its input text, and it supports both batch and streaming DataFrames.

The model is statistical, so expect some missed names and some false positives.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    length,
    lit,
    lower,
    size,
    sort_array,
    substr,
    transform,
    when,
    xxhash64,
)

from brewline.functions.pii import PII_KINDS
from brewline.functions.text import matches, words
from brewline.operators.frames import evaluate_once
from brewline.operators.privacy import mask_pii
from brewline.operators.sizing import repartition_if_small
from brewline.operators.tagging import (
    OUTSIDE_TAG,
    viterbi_decode,
    init_weights,
    tags_to_spans,
    train_tagger,
)
from brewline.plans.gateway.guardrails import select_prompts
from brewline.plans.gateway.token_features import (
    BEGIN_ADDRESS,
    BEGIN_NAME,
    ENTITY_TYPES,
    lessons,
    build_token_batch,
    to_sequences,
    tokenize,
)
from brewline.sources.scratch import working_space
from brewline.sources.warehouse import Warehouse

MODEL_TABLE = ("models", "redaction")
MAX_EXAMPLES = 20_000
# A word is common if it is unannotated in at least this many examples, and more often than it is annotated.
COMMON_WORD_MIN_COUNT = 3
# The vocabulary is broadcast with the weights, so its size is capped.
MAX_WORDS = 500_000
VOCABULARY_FILE = "byte_bpe_50k.json"
# Initial weight of the address regex feature.
PATTERN_WEIGHT = 3.0
# Added to the log odds of every name, because a false negative costs more than a false positive.
RECALL_BIAS = 1.5
TOKENS_PER_BATCH = 2**16


class RedactionModel(NamedTuple):
    ordinary_words: frozenset[str]
    weights: np.ndarray


def default_vocabulary_path() -> str | None:
    """Return the path of the public tokenizer file in ``TOKENIZER_DIR``, or None if it is unavailable."""
    directory = os.environ.get("TOKENIZER_DIR")
    return (
        str(Path(directory, VOCABULARY_FILE))
        if directory and Path(directory, VOCABULARY_FILE).is_file()
        else None
    )


def load_vocabulary_words(tokenizer_file: str) -> set[str]:
    """Load common words from a byte-level BPE tokenizer, using token ids as frequency ranks.

    A word is included if it has a lowercase token and its capitalized form is not much more frequent.
    """
    ranks = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))["model"][
        "vocab"
    ]
    word_ranks = {
        token[1:]: rank
        for token, rank in ranks.items()
        if re.fullmatch("Ġ[a-z]{2,}", token)
    }
    return {
        word
        for word, rank in word_ranks.items()
        if rank <= 2 * ranks.get(f"Ġ{word.capitalize()}", rank)
    }


def train_redaction_model(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    vocabulary_path: str | None = None,
) -> RedactionModel:
    """Train the model on at most ``max_examples`` reviewed texts, sampled by a hash of their id.

    Texts with null ``marks`` are unreviewed and are excluded. Annotations with null fields or out-of-bounds
    offsets are ignored, and duplicates count once. With no annotations, the model uses only the address regex.
    Common words come from the examples and from the tokenizer file at ``vocabulary_path``, which defaults to
    ``default_vocabulary_path()``. Without that file, the model generalizes less well to unseen wording.
    """

    def is_valid_span(span: Column) -> Column:
        in_bounds = (span["start"] >= 1) & (
            span["start"].cast("bigint") + span["length"] <= length("text") + 1
        )
        return span["kind"].isin(*ENTITY_TYPES) & (span["length"] > 0) & in_bounds

    vocabulary_path = vocabulary_path or default_vocabulary_path()
    weights = init_weights(len(ENTITY_TYPES))
    weights[[BEGIN_ADDRESS, BEGIN_ADDRESS + 1], [BEGIN_ADDRESS, BEGIN_ADDRESS + 1]] = (
        PATTERN_WEIGHT
    )
    reviewed = (
        examples.dropna(subset=["text", "marks"])
        .orderBy(xxhash64("example_id"))
        .limit(max_examples)
    )
    annotated = repartition_if_small(reviewed).withColumn(
        "marks", sort_array(F.filter("marks", is_valid_span))
    )
    pii_text = array_join(
        transform("marks", lambda span: substr("text", span["start"], span["length"])),
        " ",
    )
    tokens = tokenize(col("text"))

    with working_space(examples.sparkSession) as materialize:
        tokenized = materialize(
            annotated.withColumns({"tokens": tokens, "personal": words(pii_text)})
        )
        is_pii = array_contains("personal", col("word"))
        standalone_words = array_distinct(
            matches(lower("text"), r"(?<!\S)\p{L}++(?![\w@]|\.\w)")
        )
        by_word = tokenized.select(
            "personal", explode(standalone_words).alias("word")
        ).groupBy("word")
        counts = by_word.agg(
            count_if(~is_pii).alias("plain"), count_if(is_pii).alias("marked")
        )
        frequent = counts.filter(
            (col("plain") >= COMMON_WORD_MIN_COUNT) & (col("plain") > col("marked"))
        )
        corpus_words = frequent.limit(MAX_WORDS + 1).toArrow()["word"].to_pylist()
        ordinary_words = frozenset(corpus_words).union(
            load_vocabulary_words(vocabulary_path) if vocabulary_path else ()
        )
        if len(ordinary_words) > MAX_WORDS:
            raise ValueError(
                f"a model holds at most {MAX_WORDS} words; use fewer examples or a smaller vocabulary"
            )
        if not tokenized.filter(size("marks") > 0).isEmpty():
            training_data = tokenized.select("example_id", "tokens", "marks")
            weights = train_tagger(
                training_data, "example_id", partial(lessons, ordinary_words), weights
            )
            weights[OUTSIDE_TAG, BEGIN_NAME] += RECALL_BIAS
    return RedactionModel(ordinary_words, weights)


def load_or_train_redaction_model(
    warehouse: Warehouse, train: Callable[[], RedactionModel] | None = None
) -> RedactionModel:
    """Load the model from the warehouse, training and saving it first if it does not exist."""
    if not warehouse.has(*MODEL_TABLE):
        if train is None:
            raise ValueError(
                f"no redaction model is stored at {warehouse.location}; train one from examples first"
            )
        ordinary_words, weights = train()
        row = pa.table(
            {
                "ordinary_words": ["\n".join(sorted(ordinary_words))],
                "weights": [weights.tobytes()],
            }
        )
        warehouse.materialize(*MODEL_TABLE, warehouse.spark.createDataFrame(row))
    (stored,) = warehouse.read(*MODEL_TABLE).toArrow().to_pylist()
    weights = np.frombuffer(stored["weights"], np.float32).reshape(
        init_weights(len(ENTITY_TYPES)).shape
    )
    return RedactionModel(frozenset(stored["ordinary_words"].split()), weights)


def _predict_spans(
    token_groups: pa.Array, ordinary_words: frozenset[str], weights: np.ndarray
) -> pa.Array:
    tokens = build_token_batch(token_groups, ordinary_words)
    type_ids, first_idx, last_idx = tags_to_spans(
        viterbi_decode(weights, to_sequences(tokens))
    )
    bounds = np.array(
        [tokens.start[first_idx] + 1, tokens.end[last_idx] - tokens.start[first_idx]],
        np.int32,
    )
    spans = pa.StructArray.from_arrays(
        [pa.array(ENTITY_TYPES).take(type_ids), *bounds], ["kind", "start", "length"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(first_idx, np.append(0, np.cumsum(tokens.lengths))), spans
    )


def mask_names_and_addresses(
    df: DataFrame, text_col: str, model: RedactionModel
) -> DataFrame:
    """Replace names and addresses in ``text_col`` with placeholders and add a ``spans`` column.

    Spans are sorted by position and never overlap. Each has a ``kind``, a 1-based ``start`` and a ``length``,
    measured in code points of the original text. Nulls and text outside the spans are preserved.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("array<struct<kind: string, start: int, length: int>>")
    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            chunk_ids = np.cumsum(batch.value_lengths().to_numpy()) // TOKENS_PER_BATCH
            bounds = [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(batch)]
            yield pa.concat_arrays(
                [
                    _predict_spans(batch[start:end], *broadcast_model.value)
                    for start, end in pairwise(bounds)
                ]
            )

    def span_end(index: Column) -> Column:
        span = get("spans", index)
        return coalesce(span["start"] + span["length"], lit(1))

    def mask_segment(span: Column, index: Column) -> Column:
        prefix = substr(
            text_col, span_end(index - 1), span["start"] - span_end(index - 1)
        )
        return concat(prefix, lit("["), span["kind"], lit("]"))

    masked = concat(
        array_join(transform("spans", mask_segment), ""),
        substr(text_col, span_end(size("spans") - 1)),
    )
    return evaluate_once(
        df.withColumn("spans", detect_spans(tokenize(col(text_col)))), text_col, masked
    )


def redact_prompts(log: DataFrame, model: RedactionModel) -> DataFrame:
    """Return each request's ``masked_text`` with counts of masked ``identifiers``, ``addresses`` and ``names``."""
    masked = mask_pii(
        mask_names_and_addresses(
            repartition_if_small(select_prompts(log)), "masked_text", model
        ),
        "masked_text",
    )
    name_count = size(F.filter("spans", lambda span: span["kind"] == "NAME"))
    return masked.select(
        "request_id",
        "masked_text",
        sum(col(kind.plural) for kind in PII_KINDS).alias("identifiers"),
        (size("spans") - name_count).alias("addresses"),
        name_count.alias("names"),
    )


def redact_texts_for_audit(texts: DataFrame, model: RedactionModel) -> DataFrame:
    """Redact ``text`` for retention, returning ``source``, ``text_id``, the detected ``spans`` and ``safe_text``."""
    masked = mask_pii(
        mask_names_and_addresses(
            texts.withColumnRenamed("text", "safe_text"), "safe_text", model
        ),
        "safe_text",
    )
    formatted_spans = transform(
        "spans",
        lambda span: concat_ws(":", span["kind"], span["start"], span["length"]),
    )
    spans = when(size("spans") > 0, array_join(formatted_spans, ","))
    return masked.select("source", "text_id", spans.alias("spans"), "safe_text")
