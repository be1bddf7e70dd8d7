"""Queries that run each corpus operator on a data directory's ``documents``, returning digests instead of full text."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from brewline.llm.corpus import text_or_empty
from brewline.llm.decontamination import find_contamination
from brewline.llm.fill_in_middle import fill_in_middle, restore_text
from brewline.llm.importance import importance_resample
from brewline.llm.language import identify_language, train_language_model
from brewline.llm.license_templates import BASE_PHRASES
from brewline.llm.licenses import scan_licenses
from brewline.llm.line_dedup import dedup_lines
from brewline.llm.mixing import cyclic_weights, mix_sources
from brewline.llm.sharding import assign_shards
from brewline.llm.simhash import near_duplicate_groups
from brewline.llm.suffix_dedup import remove_repeats
from brewline.llm.token_files import read_token_files, write_token_files
from brewline.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SHARDS = 40
# Bytes each record occupies in a shard in addition to its text.
RECORD_OVERHEAD_BYTES = 16
TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed = mix_sources(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after deduplicating lines of 20+ characters shared by at least three documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return dedup_lines(docs).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("bigint").alias("n_dropped"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's three-word shingle SimHash and connected component (Hamming distance at most 3)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark's word 13-grams, and flag coverage of 5% or more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of record sizes, checksums and slots for 40 shards whose row counts differ by at most one."""
    text_bytes = text_or_empty().cast("binary")
    record_size = octet_length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    records = docs.select(
        "doc_id", record_size.alias("size"), crc32(text_bytes).alias("text_crc32")
    )
    return assign_shards(records, SHARDS).select(
        *records.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings that also occur earlier in the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeats(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents ``held_out`` from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_language(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate mentions of the four base licenses in each document, and list the labels of all detected licenses."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scanned = scan_licenses(docs)
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span["template"] < len(BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").cast("bigint").alias("first_word"),
        array_max("base.start").cast("bigint").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def token_export(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files in ID order, then read the files back and summarize each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        docs,
        output_dir,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER),
        END_ID,
    )
    exported = read_token_files(spark, output_dir, packed=True)
    return exported.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight based on the benchmark's words, and its rank if in the 10% sample."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return importance_resample(docs, benchmark).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points, with digests of the example and the restored text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return fill_in_middle(docs).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(col("output"), col("form")), 256).alias("restored_sha256"),
    )
