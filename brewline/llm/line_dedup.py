"""Line-level deduplication to remove boilerplate shared across documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    length,
    lit,
    posexplode_outer,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    substring,
    transform,
    unhex,
    when,
)

from brewline.functions.columns import bind_once
from brewline.llm.corpus import (
    WHITESPACE,
    attach,
    document_key,
    lower_ascii,
    array_or_empty,
    require_integer_ids,
    text_or_empty,
)
from brewline.operators.joins import lookup_join
from brewline.sources.scratch import snapshot, working_space


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Collect ``positions`` per ``document`` and 128-bit ``line_hash``, skipping trimmed lines under ``min_length``."""
    lines = docs.select(document_key().alias("document"), "text").select(
        "document", posexplode_outer(_split_lines()).alias("position", "line")
    )
    trimmed = btrim("line", lit(WHITESPACE))
    line_hash = substring(unhex(sha2(lower_ascii(trimmed), 256)), 1, 16)
    grouped = lines.filter(length(trimmed) >= min_length).groupBy(
        "document", line_hash.alias("line_hash")
    )
    return grouped.agg(collect_set("position").alias("positions"))


def dedup_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Deduplicate lines found in at least ``min_documents`` documents, keeping them only in the highest ``doc_id``.

    Text is split on line feeds. Lines are compared by hash after trimming ASCII whitespace and
    lowercasing A-Z. Lines under ``min_length`` code points after trimming are always kept. Adds
    ``n_lines``, ``dropped_lines`` (zero-based positions) and ``kept_text`` (the remaining lines, unchanged).

    Only hashes and positions are aggregated and joined, so a line can occur in any fraction of the corpus.

    Null or empty text counts as one empty line, and dropping every line yields an empty string. Null
    IDs sort lowest; documents tied for the highest ID all keep the line. Otherwise, the conventions
    in ``corpus`` apply.
    """
    require_integer_ids(docs)
    with working_space(docs.sparkSession) as store:
        lines = store(_hash_lines(docs, min_length))
        max_doc_id = F.max("document.doc_id").alias("keeper")
        line_stats = lines.groupBy("line_hash").agg(
            count("*").alias("holders"), max_doc_id
        )
        duplicates = lookup_join(
            lines,
            line_stats.filter(col("holders") >= min_documents),
            "line_hash",
            "inner",
        )
        lines_to_drop = duplicates.filter(
            ~col("document.doc_id").eqNullSafe(col("keeper"))
        ).groupBy("document")
        dropped_positions = snapshot(
            lines_to_drop.agg(
                sort_array(flatten(collect_list("positions"))).alias("dropped_lines")
            )
        )

    def join_kept_lines(all_lines: Column) -> Column:
        kept_positions = array_except(
            sequence(lit(0), size(all_lines) - 1), "dropped_lines"
        )
        return array_join(
            transform(kept_positions, lambda position: all_lines[position]), "\n"
        )

    kept_text = when(col("dropped_lines").isNull(), text_or_empty()).otherwise(
        bind_once(_split_lines(), join_kept_lines)
    )
    return attach(docs, dropped_positions).withColumns(
        {
            "dropped_lines": array_or_empty("dropped_lines"),
            "n_lines": size(_split_lines()).cast("bigint"),
            "kept_text": kept_text,
        }
    )
