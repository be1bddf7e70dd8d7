"""Detect training documents that contain benchmark passages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sort_array

from brewline.llm.corpus import (
    attach,
    merge_spans,
    array_or_empty,
    require_integer_ids,
    collect_sorted_spans,
    total_span_length,
)
from brewline.llm.phrase_index import build_index, indexed_documents, search
from brewline.sources.scratch import snapshot, working_space


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    slop: int = 0,
    min_percent: int = 5,
) -> DataFrame:
    """Index the corpus, search for every window of ``benchmark`` (``item_id``, ``text``), and flag contamination.

    ``phrase_index.search`` defines words, windows and ``slop``. A hit is a word inside any window match.
    Adds ``n_words``, ``hit_spans`` (0-based ``[start, end)`` word offsets), ``n_hit``, ``item_ids`` (sorted
    strings) and ``contaminated``, which is true if hits exist and cover at least ``min_percent`` of the words.

    Null and empty texts have no words: such documents are clean and such items match nothing. Item
    ids are deduplicated. An item with a null id produces hits but is not listed. An empty benchmark
    leaves every document clean. Otherwise the conventions in ``corpus`` apply.
    """
    require_integer_ids(docs)
    with working_space(docs.sparkSession) as store:
        index = store(build_index(docs))
        matches = search(index, benchmark, window_words, slop, store=store)
        hits = (
            merge_spans(matches, ["document"])
            .groupBy("document")
            .agg(collect_sorted_spans().alias("hit_spans"))
        )
        matched_items = matches.groupBy("document").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        n_hit = col("n_hit")
        results = snapshot(
            indexed_documents(index)
            .join(hits.join(matched_items, "document"), "document", "left")
            .withColumns(
                {
                    "hit_spans": array_or_empty("hit_spans"),
                    "item_ids": array_or_empty("item_ids"),
                }
            )
            .withColumns(
                {
                    "n_words": col("n_words").cast("bigint"),
                    "n_hit": total_span_length(col("hit_spans")),
                }
            )
            .withColumn(
                "contaminated",
                (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words")),
            )
        )
    return attach(docs, results)
