"""Join-based phrase matching that scales to a phrase table of any size.

A phrase matches only when it is not adjacent to a letter or digit. Matching is case-insensitive for
ASCII letters and otherwise exact. Texts and phrases are tokenized the same way: a token is a run of
letters and digits, or any other single character.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    lower,
    posexplode_outer,
    size,
    sort_array,
    struct,
    trim,
    when,
    zeroifnull,
)

from brewline.functions.columns import ColumnOrLiteral, bind_once
from brewline.functions.text import ascii_lower, matches
from brewline.operators.frames import evaluate_once
from brewline.operators.joins import lookup_join

WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def tokens(text: ColumnOrLiteral) -> Column:
    """Split ``text`` into tokens that concatenate back to the original string."""
    return matches(text, rf"(?s){WORD_PATTERN}|.")


def _concat_slice(token_array: Column, start: Column | int, length: Column) -> Column:
    return array_join(F.slice(token_array, start, length), "")


def find_phrases(
    texts: DataFrame, key: str, text_col: str, phrases: DataFrame
) -> DataFrame:
    """Find all occurrences in ``texts`` of each ``phrase`` in ``phrases``, including overlaps.

    Returns ``key``, the trimmed and lowercased ``phrase``, and the 1-based ``start`` and ``length``
    of the match in tokens. Each token is first joined to the lengths of the phrases that start
    with it, and the n-gram of that length is then joined to the phrases. Phrases with the same
    first token and length therefore share a single comparison.
    """
    normalized = (
        phrases.select(ascii_lower(trim("phrase")).alias("phrase"))
        .filter(col("phrase") != "")
        .distinct()
    )
    phrase_tokens = tokens("phrase")
    prefixes = normalized.select(
        lower(phrase_tokens[0]).alias("_opening"), size(phrase_tokens).alias("length")
    ).distinct()

    # Each token's context includes the preceding token and enough following tokens for the longest phrase.
    padded = texts.select(
        key,
        tokens(concat(lit(" "), text_col, lit(" "))).alias("_tokens"),
        prefixes.agg(F.max("length") + 2).scalar().alias("_reach"),
    )
    context = col("_context")
    length = col("length")
    start_tokens = (
        padded.select("*", posexplode_outer("_tokens").alias("start", "_token"))
        .filter(col("_token") != " ")
        .withColumns(
            {
                "_opening": lower("_token"),
                "_context": F.slice("_tokens", "start", "_reach"),
            }
        )
    )

    has_word_boundaries = ~concat(context[0], get(context, length + 1)).rlike(
        WORD_PATTERN
    )
    ngram = when(has_word_boundaries, ascii_lower(_concat_slice(context, 2, length)))
    candidates = evaluate_once(
        lookup_join(start_tokens, prefixes, "_opening", "inner"), "phrase", ngram
    )
    return lookup_join(candidates, normalized, "phrase", "left_semi").select(
        key, "phrase", "start", "length"
    )


def replace_spans(
    texts: DataFrame,
    key: str,
    text_col: str,
    spans: DataFrame,
    tag: str,
    count_col: str,
) -> DataFrame:
    """Replace token ``spans`` in ``text_col`` with ``tag`` and add the replacement count as ``count_col``.

    ``texts`` must have one row per ``key``. Spans are replaced from left to right, skipping overlaps.
    If several start at the same position, the longest is used.
    """
    end = col("start") + col("length")
    sorted_spans = sort_array(collect_list(struct("start", (-end).alias("minus_end"))))
    spans_by_key = spans.groupBy(key).agg(sorted_spans.alias("_spans"))

    def build_state(
        output_text: Column, resume_at: Column, num_replaced: Column
    ) -> Column:
        return struct(
            output_text.alias("text"),
            resume_at.alias("resume_at"),
            num_replaced.alias("replaced"),
        )

    def rewrite(token_array: Column) -> Column:
        def apply_span(acc: Column, span: Column) -> Column:
            gap = span["start"] - acc["resume_at"]
            output_text = concat(
                acc["text"], _concat_slice(token_array, acc["resume_at"], gap), lit(tag)
            )
            return when(
                gap >= 0,
                build_state(output_text, -span["minus_end"], acc["replaced"] + 1),
            ).otherwise(acc)

        def append_remainder(acc: Column) -> Column:
            remainder = _concat_slice(token_array, acc["resume_at"], size(token_array))
            return acc.withField("text", concat(acc["text"], remainder))

        return aggregate(
            "_spans", build_state(lit(""), lit(1), lit(0)), apply_span, append_remainder
        )

    rewritten = when(col("_spans").isNotNull(), bind_once(tokens(text_col), rewrite))
    output_cols = {
        text_col: coalesce("_rewritten.text", text_col),
        count_col: zeroifnull("_rewritten.replaced"),
    }
    joined = texts.join(spans_by_key, key, "left").withColumn("_rewritten", rewritten)
    return joined.withColumns(output_cols).select(*texts.columns, count_col)


def mask_phrases(
    texts: DataFrame,
    key: str,
    text_col: str,
    phrases: DataFrame,
    tag: str,
    count_col: str,
) -> DataFrame:
    """Replace ``phrases`` in ``text_col`` with ``tag`` and add the replacement count as ``count_col``."""
    return replace_spans(
        texts,
        key,
        text_col,
        find_phrases(texts, key, text_col, phrases),
        tag,
        count_col,
    )
