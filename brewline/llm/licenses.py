"""Fuzzy matching of license phrases and notices using n-gram diagonal voting.

Each word n-gram of a document is hashed and joined to the template n-grams. A match at word i of
the document and word j of a template votes for diagonal i - j. An exact copy puts all its votes on
one diagonal, while each inserted or deleted word shifts the remaining votes to an adjacent one.
Nearby diagonals are therefore merged into a span, which is then verified against the template.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    lit,
    posexplode,
    raise_error,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from brewline.llm.corpus import (
    ALNUM_WORD_PATTERN,
    document_key,
    assign_span_groups,
    array_or_empty,
    require_integer_ids,
    text_or_empty,
    extract_words,
)
from brewline.llm.license_templates import TEMPLATES
from brewline.operators.joins import lookup_join

# N-gram sizes. Templates use LONG_GRAM unless they have too few words.
SHORT_GRAM, LONG_GRAM = 2, 4
# Minimum word count of a notice. Shorter templates are phrases and must match exactly.
NOTICE_WORDS = 10
# Limit the total template size because the template n-grams are broadcast.
MAX_TEMPLATE_CHARACTERS = 5_000_000


def _ngram(start: Column, length: int) -> list[Column]:
    return [get("words", start + offset) for offset in range(length)]


def _ngram_hash(start: Column, length: int) -> Column:
    return xxhash64(lit(length), *_ngram(start, length))


def _template_ngrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return one row per template n-gram, with its ``gram_hash``, words and offset."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARACTERS} characters of templates at a time"
        )
    pairs = lit([list(template) for template in templates]).cast("array<array<string>>")
    template_rows = spark.range(1, numPartitions=1).select(
        posexplode(pairs).alias("template", "pair")
    )
    label, text = col("pair")[0], col("pair")[1]
    tokenized = template_rows.select(
        "template",
        label.alias("label"),
        extract_words(text, ALNUM_WORD_PATTERN).alias("words"),
    )

    n_words, offset = size("words"), col("at")
    is_long = n_words >= LONG_GRAM
    too_short_error = raise_error(lit(f"a template needs {SHORT_GRAM} words at least"))
    ngram_size = (
        when(is_long, LONG_GRAM)
        .when(n_words >= SHORT_GRAM, SHORT_GRAM)
        .otherwise(too_short_error)
    )
    return tokenized.withColumn(
        "at", explode(sequence(lit(0), n_words - ngram_size))
    ).select(
        when(is_long, _ngram_hash(offset, LONG_GRAM))
        .otherwise(_ngram_hash(offset, SHORT_GRAM))
        .alias("gram_hash"),
        "template",
        "label",
        n_words.alias("template_words"),
        "at",
        F.slice("words", offset + 1, ngram_size).alias("gram"),
    )


def _collect_diagonal_votes(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Collect ``votes`` per document, template and diagonal. ``is_true`` is false for hash collisions."""
    position = col("word")
    ngram_size = size("gram")
    tokenized = docs.select(
        document_key().alias("document"),
        extract_words(text_or_empty(), ALNUM_WORD_PATTERN).alias("words"),
    )
    starts = tokenized.withColumn(
        "word", explode_outer(sequence(lit(0), size("words")))
    )
    hashed = starts.withColumn(
        "gram_hash",
        explode(array(*[_ngram_hash(position, n) for n in (SHORT_GRAM, LONG_GRAM)])),
    )
    words_match = F.slice("words", position + 1, ngram_size) == col("gram")
    matches = hashed.join(broadcast(ngrams), "gram_hash").select(
        "document",
        "template",
        "label",
        "template_words",
        (position - col("at")).alias("diagonal"),
        struct(
            position, "at", ngram_size.alias("length"), words_match.alias("is_true")
        ).alias("vote"),
    )
    return matches.groupBy(*matches.drop("vote").columns).agg(
        collect_set("vote").alias("votes")
    )


def _verified_spans(
    diagonals: DataFrame, min_score: float, max_drift: int
) -> DataFrame:
    """Merge nearby diagonals into spans and keep those whose verified matches cover enough of the template."""
    is_notice = col("template_words") >= NOTICE_WORDS
    band_end = col("diagonal") + when(is_notice, max_drift).otherwise(0)
    bands = assign_span_groups(
        diagonals.withColumns({"start": col("diagonal"), "end": band_end}),
        ["document", "template"],
    )
    merged = bands.groupBy(
        "document", "template", "label", "template_words", "run"
    ).agg(
        F.filter(flatten(collect_list("votes")), lambda vote: vote["is_true"]).alias(
            "votes"
        )
    )

    def covered_positions(field: str) -> Column:
        ranges = transform(
            "votes",
            lambda vote: sequence(vote[field], vote[field] + vote["length"] - 1),
        )
        return array_distinct(flatten(ranges))

    spans = merged.withColumns(
        {
            "start": array_min(covered_positions("word")),
            "end": array_max(covered_positions("word")) + 1,
        }
    )
    score = size(covered_positions("at")) / greatest(
        "template_words", col("end") - col("start")
    )
    scored = spans.withColumns({"score": score, "notice": is_notice}).drop(
        "votes", "run", "template_words"
    )
    return scored.filter(col("score") >= when(col("notice"), min_score).otherwise(1.0))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_score: float = 0.7,
    max_drift: int = 8,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, license ``spans``, sorted distinct ``labels`` and best ``score``.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    ``templates`` are (label, text) pairs. Each span has a zero-based word range ``[start, end)``, a
    ``label``, a ``template`` index and a ``score``: the number of matched template words divided by
    the template or span length, whichever is greater. Phrases must match exactly. Notices must reach
    ``min_score`` and allow up to ``max_drift`` words per insertion or deletion. When notices overlap,
    as with related licenses, only the highest-scoring one is kept, along with any ties.

    Documents without spans, including null or empty ones, score 0. Duplicate rows get the same
    result. No other columns are read or returned, and document text is never shuffled.
    """
    require_integer_ids(docs)
    spans = _verified_spans(
        _collect_diagonal_votes(docs, _template_ngrams(docs.sparkSession, templates)),
        min_score,
        max_drift,
    )
    # Use inclusive ends so that adjacent spans do not count as overlapping.
    overlap_groups = assign_span_groups(
        spans.withColumn("end", col("end") - 1).repartition("document"),
        ["document", "notice"],
    )
    best_score = F.max("score").over(Window.partitionBy("document", "notice", "run"))
    best_spans = overlap_groups.withColumns(
        {"best": best_score, "end": col("end") + 1}
    ).filter(col("score") == col("best"))
    spans_by_doc = best_spans.groupBy("document").agg(
        sort_array(
            collect_list(struct("start", "end", "label", "template", "score"))
        ).alias("spans")
    )

    n_words = regexp_count(text_or_empty(), lit(f"(?i){ALNUM_WORD_PATTERN}")).cast(
        "bigint"
    )
    word_counts = docs.select(
        document_key().alias("document"), "doc_id", n_words.alias("n_words")
    )
    return lookup_join(word_counts, spans_by_doc, "document").select(
        "doc_id",
        "n_words",
        array_or_empty("spans").alias("spans"),
        sort_array(array_distinct(array_or_empty("spans.label"))).alias("labels"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
    )
