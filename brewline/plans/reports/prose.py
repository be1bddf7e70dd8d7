"""Extract the seven report fields from free text using distant supervision.

The ``candidates`` module finds every possible field value in a letter. Some are false matches, such as a
working machine, a long-resolved fault code or an installation date, and only their context distinguishes
them. There are no manual labels, so labels are derived from the fault log (Mintz et al., "Distant
Supervision for Relation Extraction without Labeled Data", 2009): if a letter mentions a machine and a code
that were logged together shortly before it was received, those candidates are positive examples and the
competing candidates in that letter are negative. Context features are counted for both classes, and the
resulting weights rank the candidates of any letter, whether or not it is linked to the log.

Each letter is a row with a unique ``letter`` key, a ``body`` and a ``received`` timestamp.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    log,
    reverse,
    sequence,
    struct,
    transform,
    upper,
    when,
    zeroifnull,
)

from brewline.functions.calendar import utc_day
from brewline.functions.columns import clamp, round_six_decimals
from brewline.operators.joins import lookup_join
from brewline.plans.reports.candidates import (
    CODE,
    CONTACT,
    FIELD_NAMES,
    ISSUE,
    LOCATION,
    MACHINE,
    MODEL,
    REPORT_DATE,
    train_spelling_model,
    generate_candidates,
    extract_segments,
)
from brewline.plans.reports.extraction import extract_fields
from brewline.plans.reports.mentions import context_words
from brewline.sources.scratch import snapshot
from brewline.sources.warehouse import Warehouse

# A letter is linked to faults logged on the day it was received or up to this many days earlier.
LINK_DAYS = 7
CONTEXT_WORDS = 5
# Maximum absolute weight of a single feature, in natural log-odds.
MAX_FEATURE_WEIGHT = 3.0
# A candidate is a false match if its mean feature weight is below this. Unseen features count as 0,
# so a single negative feature in an unfamiliar sentence does not discard a value.
FALSE_MATCH_THRESHOLD = -0.8


class ProseModel(NamedTuple):
    """Model tables: per-field spelling weights by character ``gram``, and context ``weight`` by ``field`` and ``clue``."""

    spellings: DataFrame
    contexts: DataFrame


def split_by_style(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readable reports into those with labelled values (fields extracted) and those without (as letters)."""
    readable = texts.select("source_file", "modification_time", "raw_text").filter(
        col("raw_text") != ""
    )
    reports = snapshot(extract_fields(readable))
    is_prose = coalesce(*FIELD_NAMES).isNull()
    letters = reports.filter(is_prose).select(
        "source_file", "raw_text", "modification_time"
    )
    return reports.filter(~is_prose), letters.toDF("letter", "body", "received")


def _with_context_features(candidates: DataFrame) -> DataFrame:
    """Explode to one row per feature (``clue``): the adjacent unigram, bigram and nearby words on each side."""

    def build_features(side: str) -> Column:
        adjacent_ngrams = [
            concat_ws(" ", lit(f"{side}{n}"), F.slice(side, 1, n)) for n in (1, 2)
        ]
        nearby_words = transform(
            F.slice(side, 1, CONTEXT_WORDS), lambda word: concat(lit(f"{side} "), word)
        )
        return array_union(array(*adjacent_ngrams), nearby_words)

    with_context = candidates.withColumns(
        {"left": reverse(context_words("before")), "right": context_words("after")}
    )
    return with_context.withColumn(
        "clue", explode_outer(concat(build_features("left"), build_features("right")))
    ).drop("left", "right")


def _lookup_logged_values(
    candidates: DataFrame, letters: DataFrame, events: DataFrame, machines: DataFrame
) -> DataFrame:
    """Return every confirmed ``field`` and upper-case value (``fact``) for each letter linked to the fault log."""
    mention_aggs = [
        collect_set(when(col("field") == name, upper("value"))).alias(name)
        for name in (MACHINE, CODE)
    ]
    mentions = (
        candidates.groupBy("letter")
        .agg(*mention_aggs)
        .join(letters.select("letter", "received"), "letter")
    )
    lookback_days = sequence(utc_day("received") - LINK_DAYS, utc_day("received"))
    mentions = mentions.withColumn(MACHINE, explode(MACHINE)).withColumn(
        "day", explode(lookback_days)
    )

    # Pre-aggregate to one row per machine and day to avoid join fan-out on machines with many events.
    machine_days = events.groupBy(
        upper(MACHINE).alias(MACHINE), utc_day("event_ts").alias("day")
    )
    logged_codes = machine_days.agg(collect_set(upper(CODE)).alias("logged"))
    links = lookup_join(mentions, logged_codes, [MACHINE, "day"], "inner")
    links = links.withColumn(CODE, explode(array_intersect(CODE, "logged")))
    links = lookup_join(
        links, machines.select(upper(MACHINE).alias(MACHINE), MODEL, LOCATION), MACHINE
    )
    links = links.withColumn(
        REPORT_DATE, explode(sequence("day", utc_day("received")).cast("array<string>"))
    )
    logged_values = links.unpivot(
        "letter", [MACHINE, CODE, MODEL, LOCATION, REPORT_DATE], "field", "fact"
    )
    return logged_values.withColumn("fact", upper("fact")).distinct()


def label_candidates(
    candidates: DataFrame, letters: DataFrame, events: DataFrame, machines: DataFrame
) -> DataFrame:
    """Label candidates with ``is_right``, keeping only the (letter, field) groups that have a positive example.

    No table records a letter's author, so a contact name is positive if it appears in a self-introduction or signature.
    """
    logged_values = _lookup_logged_values(
        candidates, letters, events, machines
    ).withColumn("is_logged", lit(True))
    joined = candidates.withColumn("fact", upper("value")).join(
        logged_values, ["letter", "field", "fact"], "left"
    )
    is_positive = when(col("field") == CONTACT, col("is_cued")).otherwise(
        col("is_logged").isNotNull()
    )
    has_positive = F.max(is_positive).over(Window.partitionBy("letter", "field"))
    labelled = joined.withColumns(
        {"is_right": is_positive, "is_settled": has_positive}
    ).filter(col("is_settled"))
    return labelled.select(*candidates.columns, "is_right")


def train_context_weights(labelled: DataFrame) -> DataFrame:
    """Compute a log-odds weight for each ``field`` and context feature (``clue``) from labelled candidates."""
    positive_count = count_if("is_right")
    negative_count = count_if(~col("is_right"))
    field_priors = (
        labelled.groupBy("field")
        .agg((positive_count / count("*")).alias("usual"))
        .filter(col("usual") < 1)
    )
    feature_counts = (
        _with_context_features(labelled)
        .groupBy("field", "clue")
        .agg(positive_count.alias("right"), negative_count.alias("wrong"))
    )
    # Smooth with one pseudo-count, split by the field's class prior, so rare features are not overweighted.
    likelihood_ratio = (col("right") / col("usual") + 1) / (
        col("wrong") / (1 - col("usual")) + 1
    )
    weight = clamp(log(likelihood_ratio), -MAX_FEATURE_WEIGHT, MAX_FEATURE_WEIGHT)
    return feature_counts.join(broadcast(field_priors), "field").select(
        "field", "clue", weight.alias("weight")
    )


def train_prose_model(
    letters: DataFrame,
    labelled_reports: DataFrame,
    events: DataFrame,
    machines: DataFrame,
) -> ProseModel:
    """Train spelling weights on ``labelled_reports`` and context weights on all letters linked to the fault log.

    If no letter can be linked, the model cannot detect false matches and prefers sentences with several values.
    """
    segments = snapshot(extract_segments(letters))
    spellings = snapshot(train_spelling_model(segments, labelled_reports))
    candidates = snapshot(
        generate_candidates(segments, spellings).filter(col("field") != ISSUE)
    )
    return ProseModel(
        spellings,
        snapshot(
            train_context_weights(
                label_candidates(candidates, letters, events, machines)
            )
        ),
    )


def load_or_train_prose_model(
    warehouse: Warehouse, train: Callable[[], ProseModel]
) -> ProseModel:
    """Load the model from the warehouse, training and saving it first if it is missing."""
    table_names = [f"prose_{part}" for part in ProseModel._fields]
    if not all(warehouse.has("models", name) for name in table_names):
        for name, table in zip(table_names, train()):
            warehouse.materialize("models", name, table)
    return ProseModel(*(warehouse.read("models", name) for name in table_names))


def extract_from_prose(letters: DataFrame, model: ProseModel) -> DataFrame:
    """Extract the seven fields for each ``letter``; a field is null if it is absent or has only false matches.

    Each result depends only on the model and that letter.
    """
    candidates = generate_candidates(
        snapshot(extract_segments(letters)), model.spellings
    )
    features = lookup_join(
        _with_context_features(candidates), model.contexts, ["field", "clue"]
    )
    scored = features.groupBy(*candidates.columns).agg(
        round_six_decimals(avg(zeroifnull("weight"))).alias("context")
    )

    rank_key = struct(
        "tier",
        "context",
        when(col("field") != ISSUE, col("company")),
        "merit",
        -col("sentence"),
    )
    best_value_aggs = [
        F.max(when(col("field") == name, struct(rank_key, "value")))["value"].alias(
            name
        )
        for name in FIELD_NAMES
    ]
    extracted = (
        scored.filter(col("context") >= FALSE_MATCH_THRESHOLD)
        .groupBy("letter")
        .agg(*best_value_aggs)
    )
    return letters.select("letter").join(extracted, "letter", "left")
