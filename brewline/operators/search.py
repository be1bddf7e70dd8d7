"""Rank documents against free-text queries using Okapi BM25."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    log1p,
    lower,
    row_number,
    size,
    transform,
)

from brewline.functions.columns import round_six_decimals
from brewline.functions.text import matches
from brewline.sources.scratch import snapshot

TERM_PATTERN = "[A-Za-z0-9-]+"
# k1 controls term frequency saturation; b controls document length normalization.
BM25_K1 = 1.2
BM25_B = 0.75


def bm25_search(
    documents: DataFrame, key: str, text_col: str, queries: Sequence[str], top_k: int
) -> DataFrame:
    """Return the ``top_k`` documents per query, with 1-based ``question_no`` and ``rank``, plus ``key`` and ``score``.

    Terms are case-insensitive runs of ASCII letters, digits and hyphens, so IDs and codes stay intact. Null
    texts are excluded from the corpus. Ties at six decimals are broken by ascending key. The documents are
    scanned once, and only their keys, lengths and matching query terms are passed downstream.
    """
    query_terms = {
        (query_no, term.lower())
        for query_no, query in enumerate(queries, 1)
        for term in re.findall(TERM_PATTERN, query)
    }
    terms = transform(matches(text_col, TERM_PATTERN), lambda term: lower(term))
    hits = F.filter(
        "terms", lambda term: term.isin({query_term for _, query_term in query_terms})
    )
    tokenized = documents.filter(col(text_col).isNotNull()).select(
        key, terms.alias("terms")
    )
    doc_hits = snapshot(
        tokenized.select(key, size("terms").alias("length"), hits.alias("hits"))
    )
    num_docs, avg_doc_length = doc_hits.agg(count("*"), avg("length")).first()

    term_frequency = size(F.filter("hits", lambda hit: hit == col("term")))
    postings = doc_hits.withColumn("term", explode(array_distinct("hits"))).withColumn(
        "uses", term_frequency
    )
    idf = log1p((num_docs - count("*") + 0.5) / (count("*") + 0.5))
    query_terms_df = documents.sparkSession.createDataFrame(
        sorted(query_terms), "question_no int, term string"
    )
    # Safe to broadcast: there is at most one row per query and term, regardless of corpus size.
    weights = broadcast(
        postings.groupBy("term").agg(idf.alias("rarity")).join(query_terms_df, "term")
    )

    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / lit(avg_doc_length))
    term_score = (
        col("rarity") * (BM25_K1 + 1) * col("uses") / (col("uses") + length_norm)
    )
    scores = (
        postings.join(weights, "term")
        .groupBy("question_no", key)
        .agg(round_six_decimals(F.sum(term_score)).alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("question_no").orderBy(desc("score"), key)
    )
    return scores.select("question_no", rank.alias("rank"), key, "score").filter(
        col("rank") <= top_k
    )
