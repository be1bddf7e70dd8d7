"""Shared helpers for the corpus operators: document keys, tokenization, and joining results back to rows.

Unless an operator says otherwise:

- A document is identified by ``doc_id`` and ``text``. Rows that match on both count as one document and
  get the same result. Rows that share only the id are different documents. A null id is a valid id.
- Ids are integers, because they also define document order. Number or hash other ids beforehand.
- Null text is treated as empty. Texts are never truncated.
- An empty input returns an empty result with the usual schema.
- Other columns pass through unchanged, except that a result column overwrites one of the same name.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    get,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from brewline.operators.joins import lookup_join

DOCUMENT_TYPE = "struct<doc_id: bigint, digest: bigint>"
WHITESPACE = " \t\n\x0b\x0c\r"
# A word delimited by ASCII whitespace, including its punctuation.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
# A run of ASCII letters, digits and non-ASCII characters. Expects lowercased text.
ALNUM_WORD_PATTERN = r"[0-9a-z\x80-\x{10FFFF}]+"


def require_integer_ids(docs: DataFrame) -> None:
    """Fail fast with a ``TypeError`` if ``doc_id`` is not an integer column."""
    id_type = docs.select("doc_id").schema[0].dataType
    if not isinstance(id_type, IntegralType):
        raise TypeError(
            f"doc_id must be an integer, not {id_type.simpleString()}; number or hash the ids first"
        )


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return ``text`` as valid UTF-8 bytes, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(text_or_empty()).cast("binary").alias("text")


def hash_doc_id(doc_id: Column, seed: int) -> list[Column]:
    """Split the SHA-256 of ``seed:doc_id`` into eight unsigned 32-bit integers. A null id is hashed as empty."""
    hex_digest = sha2(concat_ws("", lit(f"{seed}:"), doc_id), 256)
    return [
        conv(substring(hex_digest, pos, 8), 16, 10).cast("bigint")
        for pos in range(1, 64, 8)
    ]


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    # For ASCII text, lower() gives the same result many times faster.
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def extract_words(text: Column, pattern: str) -> Column:
    """Lowercase A-Z and return an array of all matches of ``pattern``."""
    return regexp_extract_all(lower_ascii(text), lit(pattern), 0)


def document_key() -> Column:
    """Build the ``document`` key that identifies a row's document in shuffles. It is never null."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"), xxhash64("text").alias("digest")
    )


def document_sort_key(document: Column) -> Column:
    """Build a sort key that orders documents by id, nulls last, breaking ties by text hash."""
    return struct(
        document["doc_id"].isNull().alias("lacks_id"), document.alias("document")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def attach(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join ``results``, which must have at most one row per ``document``, onto the rows of ``docs``."""
    join_key = unique_column_name(docs, "_document")
    keyed = docs.withColumn(join_key, document_key()).drop(
        *results.drop("document").columns
    )
    return lookup_join(
        keyed, results.withColumnRenamed("document", join_key), join_key, how
    ).drop(join_key)


def attach_deduplicated(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Like an inner ``attach``, but keep only the first row per document, ordered by its non-text columns."""
    join_key = unique_column_name(docs, "_document")
    order_col = unique_column_name(docs, "_copy")
    tiebreaker = to_json(struct("*").dropFields("text"))
    # A stored key has nullable fields. Leaving this cast to the join would shuffle the texts a second time.
    stored_key = document_key().cast(DOCUMENT_TYPE)
    keyed = docs.withColumns({join_key: stored_key, order_col: tiebreaker}).drop(
        *results.drop("document").columns
    )
    ranked = keyed.withColumn(
        order_col, row_number().over(Window.partitionBy(join_key).orderBy(order_col))
    )
    return (
        ranked.filter(col(order_col) == 1)
        .join(results.withColumnRenamed("document", join_key), join_key)
        .drop(join_key, order_col)
    )


def assign_span_groups(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``run``, a group id shared by overlapping or adjacent ``[start, end)`` spans within a key.

    Each key is processed by a single task, so it must cover no more than one document.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "run", when(col("start") <= prev_max_end, 0).otherwise(1)
    )
    return flagged.withColumn(
        "run", F.sum("run").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans within each key."""
    grouped = assign_span_groups(spans, keys).groupBy(*keys, "run")
    return grouped.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


def collect_sorted_spans() -> Column:
    """Aggregate spans into an array sorted by position."""
    return sort_array(collect_list(struct("start", "end")))


def array_or_empty(name: str) -> Column:
    return coalesce(name, array())


def total_span_length(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def split_around_spans(data: Column, spans: Column) -> Column:
    """Return the segments of binary ``data`` before, between and after the sorted, disjoint byte ``spans``."""

    def get_segment(index: Column) -> Column:
        start = coalesce(get(spans, index - 1)["end"], lit(0))
        end = coalesce(get(spans, index)["start"], octet_length(data))
        return substring(data, (start + 1).cast("int"), (end - start).cast("int")).cast(
            "string"
        )

    return transform(sequence(lit(0), size(spans)), get_segment)
