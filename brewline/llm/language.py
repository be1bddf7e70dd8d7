"""Language identification with a string kernel.

The blended-spectrum presence kernel of two texts counts the character n-grams, of all lengths up to
a limit, that occur in both, and divides by the geometric mean of their own counts. One-versus-rest
kernel ridge regression is fitted on a Nystroem approximation of it: a text is represented by its kernel
values with a few hundred landmark texts.

A score is then ``k(text, landmarks) @ coefficients``. The kernel is itself a product of presence
matrices, so the landmarks are multiplied by the coefficients once, and a batch of texts is scored
by a single product of its sparse presence matrix with the result.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    row_number,
    xxhash64,
)

from brewline.llm.batches import slice_by_size, sorted_distinct
from brewline.llm.corpus import text_or_empty, unique_column_name
from brewline.operators.joins import lookup_join
from brewline.sources.scratch import working_space

UNDETERMINED = "und"
# N-grams are hashed to this many bits, which bounds the size of a text's features and of a model.
FEATURE_BITS = 20
# An odd multiplier near 2^32 divided by the golden ratio.
GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
CHARACTERS_PER_BATCH = 2**18
FEATURES_PER_BATCH = 2**14
TRAINING_TASKS = 8


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier: the landmarks' sorted n-gram ``features`` and one row of ``weights`` per language."""

    languages: tuple[str, ...]
    longest_gram: int
    features: np.ndarray
    weights: np.ndarray


def has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def hash_ngrams(text: str, max_ngram: int) -> np.ndarray:
    """Return the sorted, distinct n-gram hashes of the lowercased text, padded with a space at each end."""
    padded = f" {text.lower()} "
    features = np.zeros(0, np.uint32)
    for start in range(0, len(padded), CHARACTERS_PER_BATCH):
        chunk = padded[start : start + CHARACTERS_PER_BATCH + max_ngram - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        hashes = np.ones(len(code_points) + 1, np.uint32)
        ngrams = [features]
        for shift in range(max_ngram):
            hashes = (
                (hashes[:-1] ^ hashes[:-1] >> 15) + code_points[shift:]
            ) * GOLDEN_RATIO_32
            ngrams.append(hashes >> (32 - FEATURE_BITS))
        features = sorted_distinct(np.concatenate(ngrams))
    return features


def _build_feature_index(features: np.ndarray) -> np.ndarray:
    """Map every possible feature hash to its index in ``features``, or to ``len(features)`` if absent."""
    feature_index = np.full(2**FEATURE_BITS, len(features), np.int32)
    feature_index[features] = np.arange(len(features))
    return feature_index


class _LandmarkMatrix:
    """A bit-packed presence matrix with one row per n-gram that occurs in any landmark."""

    def __init__(self, spectra: Sequence[np.ndarray]):
        self.spectra = spectra
        self.norms = np.sqrt([len(spectrum) for spectrum in spectra])
        self.features = sorted_distinct(np.concatenate(spectra))
        self.rows = _build_feature_index(self.features)
        self.bits = np.zeros(
            (len(self.features) + 1, (len(spectra) + 7) // 8), np.uint8
        )
        for i, spectrum in enumerate(spectra):
            self.bits[self.rows[spectrum], i // 8] |= 128 >> i % 8

    def kernel(self, features: np.ndarray) -> np.ndarray:
        """Compute the kernel value between an n-gram spectrum and each landmark."""
        overlap_counts = np.zeros(len(self.norms))
        for start in range(0, len(features), FEATURES_PER_BATCH):
            bits = self.bits[self.rows[features[start : start + FEATURES_PER_BATCH]]]
            overlap_counts += np.unpackbits(
                bits, axis=1, count=len(overlap_counts)
            ).sum(axis=0, dtype=np.uint16)
        return overlap_counts / (self.norms * np.sqrt(len(features)))

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        """Multiply by ``coefficients`` (one row per landmark), returning one row of feature weights per language."""
        weights = np.zeros((len(self.features), coefficients.shape[1]))
        for spectrum, scaled in zip(self.spectra, coefficients / self.norms[:, None]):
            weights[self.rows[spectrum]] += scaled
        return weights.T.astype(np.float32)


def _training_sample(docs: DataFrame, max_per_language: int, seed: int) -> DataFrame:
    """Sample up to ``max_per_language`` distinct texts per language, with their seeded random rank as ``turn``."""
    labelled = docs.filter(col("lang").isNotNull() & has_letter()).select(
        col("lang").cast("string"), "text", xxhash64(lit(seed), "text").alias("draw")
    )
    # Downsample to about twice the required size first, to avoid sorting all texts of a language.
    fractions = labelled.groupBy("lang").agg(
        (2 * max_per_language / approx_count_distinct("draw")).alias("share")
    )
    sampled = lookup_join(
        labelled, docs.sparkSession.createDataFrame(fractions.toArrow()), "lang"
    )
    sampled = sampled.filter(col("draw") / 2.0**64 + 0.5 <= col("share")).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return sampled.select("lang", "text", rank.alias("turn")).filter(
        col("turn") <= max_per_language
    )


def _normal_equations(
    sample: DataFrame, spectra: list[np.ndarray], languages: list[str], max_ngram: int
) -> np.ndarray:
    """Compute ``K'[K Y]``, where K is the sample-landmark kernel matrix and Y holds the one-versus-rest targets."""
    spectra_bc = sample.sparkSession.sparkContext.broadcast(spectra)
    shape = (len(spectra), len(spectra) + len(languages))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = _LandmarkMatrix(spectra_bc.value)
        total = np.zeros(shape)
        for batch in batches:
            kernel = np.array(
                [
                    landmarks.kernel(hash_ngrams(text.as_py(), max_ngram))
                    for text in batch["text"]
                ]
            )
            targets = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()[
                :, None
            ] == np.arange(len(languages))
            total += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        sample.repartition(TRAINING_TASKS)
        .mapInArrow(sum_partition, "total binary")
        .collect()
    )
    return sum(np.frombuffer(row.total).reshape(shape) for row in partial_sums)


def train_language_model(
    docs: DataFrame,
    max_per_language: int = 1000,
    n_landmarks: int = 256,
    max_ngram: int = 4,
    ridge: float = 0.1,
    seed: int = 42,
) -> LanguageModel:
    """Train a classifier on the ``text`` of at most ``max_per_language`` documents for each non-null ``lang``.

    The ``n_landmarks`` are split evenly across languages, with at least one each. Texts that are null or
    have no letter are excluded, and duplicate texts count once. With no training data, the model has no
    languages. Only one row per language, the landmarks' spectra and a few partial sums are collected.
    """

    @arrow_udf("binary")
    def compute_spectra(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hash_ngrams(text.as_py(), max_ngram).tobytes() for text in texts],
            pa.binary(),
        )

    with working_space(docs.sparkSession) as store:
        sample = store(_training_sample(docs, max_per_language, seed))
        languages = sorted(
            row.lang for row in sample.select("lang").distinct().collect()
        )
        if not languages:
            return LanguageModel(
                (), max_ngram, np.zeros(0, np.uint32), np.zeros((0, 0), np.float32)
            )
        landmarks = sample.filter(
            col("turn") <= max(n_landmarks // len(languages), 1)
        ).select(compute_spectra("text"))
        spectra = [
            np.frombuffer(packed, np.uint32)
            for (packed,) in sorted(landmarks.collect())
        ]
        gram, moments = np.hsplit(
            _normal_equations(sample, spectra, languages, max_ngram), [len(spectra)]
        )

    basis = _LandmarkMatrix(spectra)
    eigenvalues, eigenvectors = np.linalg.eigh(
        [basis.kernel(spectrum) for spectrum in spectra]
    )
    # Nystroem features are kernel values times the inverse square root of the landmark kernel matrix.
    is_nonzero = eigenvalues > 1e-8 * eigenvalues.max()
    whiten = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    solution = np.linalg.solve(
        whiten.T @ gram @ whiten + ridge * np.eye(whiten.shape[1]), whiten.T @ moments
    )
    return LanguageModel(
        tuple(languages), max_ngram, basis.features, basis.times(whiten @ solution)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language with the highest output, and ``score``, its share of the positive outputs.

    Only ``text`` is read, without truncation or a shuffle. A text that is null or has no letter gets
    ``und`` and score 0, as does every text if the model has no languages. Ties go to the first language
    in code point order. Duplicate rows are kept, and the conventions in ``corpus`` apply to other columns.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast((model.features, model.weights))
    labels = pa.array([*model.languages, UNDETERMINED])
    max_ngram = model.longest_gram

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features, weights = model_bc.value
        feature_index = _build_feature_index(features)
        weights = np.pad(weights, [(0, 0), (0, 1)])
        for batch in batches:
            # The last row is the "undetermined" class, predicted only if there are no letters or no languages.
            outputs = np.full((len(labels), len(batch)), -np.inf)
            for row_slice in slice_by_size(
                pc.binary_length(batch).to_numpy(), CHARACTERS_PER_BATCH
            ):
                texts = batch[row_slice].to_pylist()
                spectra = [hash_ngrams(text, max_ngram) for text in texts]
                sizes = np.array([len(spectrum) for spectrum in spectra])
                feature_ids = feature_index[np.concatenate(spectra)]
                for lang_index, lang_weights in enumerate(weights):
                    sums = np.add.reduceat(
                        lang_weights[feature_ids],
                        np.cumsum(sizes) - sizes,
                        dtype=np.float64,
                    )
                    outputs[lang_index, row_slice] = sums / np.sqrt(sizes)
                outputs[-1, row_slice] = [
                    -np.inf if any(map(str.isalpha, text)) else np.inf for text in texts
                ]
            best = outputs.argmax(axis=0)
            positive = np.nan_to_num(outputs, posinf=0).clip(0)
            scores = positive[best, np.arange(len(best))] / np.maximum(
                positive.sum(axis=0), 1e-300
            )
            yield pa.StructArray.from_arrays(
                [labels.take(best), scores.round(6)], ["lang_pred", "score"]
            )

    prediction_col = unique_column_name(docs, "_verdict")
    predicted = docs.withColumn(
        prediction_col, predict(make_valid_utf8(text_or_empty()))
    )
    return predicted.withColumns(
        {name: col(prediction_col)[name] for name in ("lang_pred", "score")}
    ).drop(prediction_col)
