"""Lightweight supervised models that are trained and scored as Spark jobs."""

from collections.abc import Iterable, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log,
    transform,
    try_divide,
    zeroifnull,
    zip_with,
)

from brewline.functions.columns import stable_argmax, round_six_decimals
from brewline.functions.text import char_trigrams, words
from brewline.operators.joins import lookup_join
from brewline.sources.scratch import checkpoint, new_scratch_path

# Interpolation weight of the background trigram model. It caps the penalty for a single unseen trigram.
BACKGROUND_SHARE = 0.25


def linear_score(
    features: Sequence[Column], coefficients: Iterable[float], intercept: float
) -> Column:
    """Return a fitted linear model's score as a native column expression."""
    return sum(
        (feature * float(weight) for feature, weight in zip(features, coefficients)),
        lit(intercept),
    )


def fit_logistic(train_df: DataFrame, **options) -> LogisticRegressionModel:
    """Fit a logistic regression of ``label`` on ``features``, passing ``options`` to the Spark ML estimator."""
    # Save and reload the model to drop its reference to the training session, which is not always serializable.
    path = new_scratch_path(train_df.sparkSession, "model")
    LogisticRegression(maxIter=50, tol=1e-4, **options).fit(train_df).save(path)
    return LogisticRegressionModel.load(path)


def with_probability(
    train_df: DataFrame, df: DataFrame, output_col: str, penalty: float = 0.01
) -> DataFrame:
    """Fit a logistic regression of a 0/1 ``label`` on the ``features`` vector and add its probability to ``df``.

    If the training data does not contain both classes, no model is fitted and every row gets the
    Laplace-smoothed positive rate.
    """
    train_df = checkpoint(
        train_df.select("features", col("label").cast("double")).hint("rebalance")
    )
    total_count, positive_count = train_df.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()
    if positive_count in (0, total_count):
        return df.withColumn(output_col, lit((positive_count + 1) / (total_count + 2)))
    model = fit_logistic(train_df, regParam=penalty)
    return model.transform(df).select(
        *df.columns,
        round_six_decimals(vector_to_array("probability")[1]).alias(output_col)
    )


def predict_labels(train_df: DataFrame, texts: DataFrame, key: str) -> DataFrame:
    """Predict a ``label`` for each ``text`` by weighted word voting, trained on labelled texts.

    Each word votes for its most frequent label, weighted by the square of that label's share of its
    occurrences. Stop words occur with every label and get little weight, which makes this more accurate
    than naive Bayes on small training sets. The model is a table with one row per word, joined to the
    texts, so vocabulary size is unbounded. Texts with no in-vocabulary words are omitted.
    """
    word = explode(array_distinct(words("text"))).alias("word")
    word_counts = train_df.select("label", word).groupBy("word", "label").count()
    # Smooth the denominator by 0.5 so that a word seen only once does not get full weight.
    confidence = F.max("count") / (F.sum("count") + 0.5)
    model = word_counts.groupBy("word").agg(
        stable_argmax(col("count"), "label"), (confidence * confidence).alias("weight")
    )

    votes = lookup_join(texts.select(key, word), model, "word", "inner").groupBy(
        key, "label"
    )
    label_scores = votes.agg(round_six_decimals(F.sum("weight")).alias("weight"))
    return label_scores.groupBy(key).agg(stable_argmax(col("weight"), "label"))


def train_trigram_model(
    train_df: DataFrame, background: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Return one row per character trigram, ``gram``, with an array of per-label ``weights``.

    ``train_df`` has ``label`` and ``text`` columns. ``background`` is a general corpus of distinct texts,
    including the training texts, with their frequency in ``uses``. Each label gets a trigram language model
    interpolated with the background model. A weight is the log-likelihood ratio of that mixture to the background.
    """
    trigram = explode(char_trigrams("text")).alias("gram")
    corpus = (
        train_df.select("label", "text")
        .distinct()
        .unionByName(background, allowMissingColumns=True)
    )
    count_by_label = array(*[count_if(col("label") == label) for label in labels])
    trigrams = corpus.select("label", "uses", trigram)
    counts = checkpoint(
        trigrams.groupBy("gram").agg(
            count_by_label.alias("seen"), F.sum("uses").alias("uses")
        )
    )

    label_indices = range(len(labels))
    label_counts = col("seen")
    scales = counts.agg(
        array(
            *[try_divide(F.sum("uses"), F.sum(label_counts[i])) for i in label_indices]
        )
    ).scalar()
    lifts = zip_with(
        label_counts,
        "scales",
        lambda count, scale: zeroifnull(count * scale) / col("uses"),
    )
    weights = transform(
        lifts, lambda lift: log((1 - BACKGROUND_SHARE) * lift + BACKGROUND_SHARE)
    )
    return (
        counts.filter(col("uses") > 0)
        .withColumn("scales", scales)
        .select("gram", weights.alias("weights"))
    )


def score_with_trigram_model(
    texts: DataFrame, model: DataFrame, num_labels: int
) -> DataFrame:
    """Score each distinct ``text`` with a model from ``train_trigram_model``. Positive ``scores`` indicate likely labels."""
    unseen_weight = log(lit(BACKGROUND_SHARE))
    scores = array(
        *[
            round_six_decimals(F.sum(coalesce(col("weights")[i], unseen_weight)))
            for i in range(num_labels)
        ]
    )
    trigrams = texts.select("text", explode(char_trigrams("text")).alias("gram"))
    return (
        lookup_join(trigrams, model, "gram").groupBy("text").agg(scores.alias("scores"))
    )
