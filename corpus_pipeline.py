"""From raw documents to training shards: language, near duplicates, contamination, mixing, sharding.

    python corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER

Each stage consumes the full output of the previous one. Its result is materialized as Parquet in the
shared folder, so losing an executor recomputes at most part of one stage. Every stage accepts empty
input and nulls in any column, passes extra columns of any name through unchanged, and processes
texts of any length without truncation.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, first, md5, struct, to_json, xxhash64

from brewline.llm.decontamination import find_contamination
from brewline.llm.language import has_letter, identify_language, train_language_model
from brewline.llm.mixing import cyclic_weights, mix_sources, repeat_rows
from brewline.llm.queries import MAX_EPOCHS, SHARDS, SOURCE_WEIGHTS
from brewline.llm.sharding import assign_shards, write_shards
from brewline.llm.simhash import drop_near_duplicates
from brewline.operators.frames import expand_by_count
from brewline.session import build_session
from brewline.sources.scratch import working_space

# Keep a document only if one language accounts for at least half of its total score.
MIN_LANGUAGE_SCORE = 0.5


def _with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns, plus the full row as a ``row`` struct so added columns cannot overwrite it."""
    return docs.select(*columns, struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the language labels, and drop documents with no letters or no confident prediction.

    Null and empty texts are dropped, and duplicate rows are kept or dropped together. If there are no
    labels, every document that contains a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter())
    predictions = identify_language(_with_row_struct(docs, "text"), model)
    return predictions.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate group to one row with the smallest ID. Texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark 13-grams cover at least 5% of the words. Texts without words are kept."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    checked_docs = find_contamination(
        _with_row_struct(docs, "doc_id", "text"), benchmark
    )
    return checked_docs.filter(~col("contaminated")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match source weights that cycle through 5, 2, 1 (null source last)."""
    weights = cyclic_weights(docs, SOURCE_WEIGHTS)
    mixed_docs = mix_sources(
        _with_row_struct(docs, "doc_id", "text", "source"),
        weights,
        max_epochs=MAX_EPOCHS,
    )
    return repeat_rows(mixed_docs).select("row.*")


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row a ``shard`` and a ``slot``, replacing existing columns with those names. No row is dropped.

    Each copy of a row gets its own position on the hash ring, so a trainer does not read the copies consecutively.
    """
    rows = _with_row_struct(docs.drop("shard", "slot"), "doc_id")
    duplicate_groups = rows.groupBy("doc_id", md5(to_json("row")).alias("values"))
    distinct_rows = duplicate_groups.agg(
        first("row").alias("row"), count("*").alias("copies")
    )
    repeated_rows = expand_by_count(distinct_rows, "copies", "repetition")
    sharded_rows = assign_shards(
        repeated_rows.select(xxhash64("doc_id", "repetition").alias("doc_id"), "row"),
        SHARDS,
    )
    return sharded_rows.select("row.*", "shard", "slot")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a data folder, and return the sharded training set."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with working_space(spark) as materialize:
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        # The sharding stage materializes its own sorted rows, outside the working space.
        return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    options = parser.parse_args()
    write_shards(run(build_session(), options.data), options.output)
