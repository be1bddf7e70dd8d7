"""Weighted MinHash fingerprints that estimate the generalised Jaccard similarity of two texts' word counts.

That similarity is the sum over all words of the smaller count, divided by the sum of the larger.
The method is consistent weighted sampling (Ioffe, "Improved Consistent Sampling, Weighted Minhash
and L1 Sketching", 2010). For each sample and each word with count S, r and c are drawn from Gamma(2, 1)
and b from U(0, 1), all seeded by a hash of the word. The weighted hash a (the ``bid`` column) is given by

    ln a = ln c - r (t - b + 1),  where  t = floor(ln S / r + b).

Each sample keeps the minimum weighted hash. It identifies the pair (word, t), and two texts have the
same minimum with a probability equal to their similarity.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    exp,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    log,
    lower,
    lpad,
    pmod,
    posexplode_outer,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from brewline.llm.corpus import NON_WHITESPACE_PATTERN, text_or_empty, extract_words
from brewline.sources.scratch import snapshot, working_space

# Limits the number of key hash buckets collected to the driver to prefilter the second pass.
KEY_SLOTS = 4096


def _word_counts(docs: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per distinct word hash ``term`` with its ``count``, plus one null-count row per text.

    Words are counted by sorting them within their row, which avoids a shuffle.
    """
    terms, starts = col("terms"), col("starts")
    hashes = transform(
        extract_words(col("text"), NON_WHITESPACE_PATTERN), lambda word: xxhash64(word)
    )
    run_starts = F.filter(
        sequence(lit(0), size(terms)),
        lambda i: ~get(terms, i).eqNullSafe(get(terms, i - 1)),
    )
    return (
        docs.select(*key_cols, sort_array(hashes).alias("terms"))
        .withColumn("starts", run_starts)
        .select("*", posexplode_outer(starts).alias("number", "start"))
        .select(
            *key_cols,
            size(terms).alias("n_words"),
            get(terms, col("start")).alias("term"),
            (get(starts, col("number") + 1) - col("start")).alias("count"),
        )
    )


def _uniform_pair(stream: int) -> tuple[Column, Column]:
    """Derive two independent uniform values in (0, 1) from a row's ``term`` and its sample's ``salt``."""
    bits = xxhash64(col("term").bitwiseXOR(col("salt")).bitwiseXOR(stream))
    return (shiftrightunsigned(bits, 32) + 0.5) * 2.0**-32, (
        bits.bitwiseAND(2**32 - 1) + 0.5
    ) * 2.0**-32


def _compute_fingerprints(
    texts: DataFrame, key_cols: Sequence[str], n_samples: int, seed: int, cutoff: float
) -> DataFrame:
    """Compute each text's ``fingerprint`` from the weighted hashes up to ``cutoff`` times the expected minimum.

    ``is_whole`` is true if every sample had a hash within the cutoff, in which case the minimums are exact.
    Higher hashes can be pruned without computing logarithms.
    """
    sample_ids = [lit(sample) for sample in range(n_samples)]
    salts = [
        struct(sample_id.alias("sample"), xxhash64(lit(seed), sample_id).alias("salt"))
        for sample_id in sample_ids
    ]
    (u1, u2), (u3, u4), (b, _) = map(_uniform_pair, range(3))
    count, r = col("count"), col("r")
    # A weighted hash is at least c exp(-r) / count, where exp(-r) = u1 u2 and c = -ln(u3 u4) >= 1 - u3 u4.
    is_candidate = u1 * u2 * (1 - u3 * u4) * col("n_words") <= cutoff * count
    candidates = (
        _word_counts(texts, key_cols)
        .select("*", inline(array(*salts)))
        .filter(coalesce(is_candidate, col("sample") == 0))
        .withColumns({"r": -log(u1 * u2), "c": -log(u3 * u4), "b": b})
        .withColumn(
            "t", when(count == 1, 0).otherwise(floor(log(count) / r + col("b")))
        )
        # Exploding a single value keeps the filter below from evaluating this expression a second time.
        .withColumn(
            "bid", explode(array(col("c") * exp(-r * (col("t") - col("b") + 1))))
        )
        .filter(count.isNull() | (col("bid") * col("n_words") <= cutoff))
    )
    min_hashes = [
        expr(f"min(bid) FILTER (WHERE sample = {sample})")
        for sample in range(n_samples)
    ]
    is_complete = (array_size(array_compact(array(*min_hashes))) == n_samples) | (
        col("n_words") == 0
    )
    grouped = candidates.groupBy(*key_cols, "n_words")
    return grouped.agg(
        array(*map(F.hash, min_hashes)).alias("fingerprint"),
        is_complete.alias("is_whole"),
    ).drop("n_words")


def _filter_by_owners(texts: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Semi-join ``texts`` to ``doc_keys``.

    Prefiltering on the first key lets Spark skip other texts before computing or shuffling them.
    """
    bucket = pmod(xxhash64(doc_keys.columns[0]), KEY_SLOTS)
    prefiltered = texts.filter(
        bucket.isin([row[0] for row in doc_keys.select(bucket).distinct().collect()])
    )
    return prefiltered.join(doc_keys.select("digest"), "digest", "left_semi")


def weighted_fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    n_samples: int = 64,
    seed: int = 42,
    cutoff: float = 16.0,
) -> DataFrame:
    """Return the ``keys`` columns and each text's ``fingerprint``, an array of ``n_samples`` integers.

    Words are split on whitespace, with A-Z lowercased. A fingerprint depends only on its text, and
    only fingerprints are shuffled. Compare them with ``fingerprint_similarity``.

    In a text of n words the minimum weighted hash is exponential with mean 1/n. The first pass considers
    only hashes up to ``cutoff`` times that mean, and the few texts left with an empty sample are
    recomputed without a cutoff. The cutoff therefore affects cost but not results.

    Null, empty and blank texts share one fingerprint. Rows are deduplicated by keys and text; null keys
    are treated like any other value. Columns other than ``keys`` and ``text`` are ignored, whatever their
    names. Texts are never truncated, and an empty input returns no rows.
    """
    key_aliases = {f"key_{i}": key for i, key in enumerate(keys)}
    key_cols = [*key_aliases, "digest"]
    aliased_keys = [col(key).alias(alias) for alias, key in key_aliases.items()]
    texts = docs.select(
        *aliased_keys, xxhash64("text").alias("digest"), text_or_empty().alias("text")
    )
    with working_space(docs.sparkSession) as store:
        fingerprints = snapshot(
            _compute_fingerprints(texts, key_cols, n_samples, seed, cutoff)
        )
        incomplete_keys = store(fingerprints.filter(~col("is_whole")).select(*key_cols))
        if not incomplete_keys.isEmpty():
            recomputed = snapshot(
                _compute_fingerprints(
                    _filter_by_owners(texts, incomplete_keys),
                    key_cols,
                    n_samples,
                    seed,
                    math.inf,
                )
            )
            fingerprints = fingerprints.filter(col("is_whole")).unionByName(recomputed)
    return fingerprints.select(
        *[col(alias).alias(key) for alias, key in key_aliases.items()], "fingerprint"
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate text similarity as the fraction of samples on which two fingerprints match."""
    return size(F.filter(left, lambda sample, i: sample == right[i])) / size(left)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as eight lowercase hex digits per sample."""
    hex_samples = transform(
        fingerprint, lambda sample: lpad(F.hex(sample.bitwiseAND(2**32 - 1)), 8, "0")
    )
    return lower(array_join(hex_samples, ""))
