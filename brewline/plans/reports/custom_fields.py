"""Extract user-defined fields from letters, given only a name and example sentences for each.

An example such as "The last service was on [March 3, 2025]." defines a template and a value format.
Following Agichtein and Gravano ("Snowball", 2000), sentences that match the template exactly are the
seeds, and further matches are bootstrapped from the letters. Another value in the same format is accepted if

- its nearby words overlap enough with an example's, each weighted by how specific it is to the seeds,
- or it is adjacent to the words in the field name,
- or its context pattern consistently yields the same value as a seed in the same letter.

A context pattern that consistently disagrees with the seed is a likely false positive and must meet a much
higher similarity threshold. Fields are extracted independently, so adding one does not affect the others.
"""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_max,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    sort_array,
    struct,
    when,
)

from brewline.functions.columns import null_if_empty
from brewline.functions.pii import FUNCTION_WORDS
from brewline.functions.text import matches
from brewline.operators.frames import union_with_label
from brewline.operators.joins import lookup_join
from brewline.operators.sizing import repartition_if_small
from brewline.plans.reports.mentions import (
    DATE_PATTERN,
    GREETING,
    NAME_PHRASE_PATTERN,
    context_words,
    find_mentions,
    split_sentences,
)
from brewline.sources.scratch import snapshot

# Captures the stem of a content word. The pattern behaves the same in Python and Java.
STEM_PATTERN = rf"(?<![\w'’-])(?!(?:{FUNCTION_WORDS})\b)([^\W\d_]{{3,}}?)(?:ing|ed|es|e|s)?(?![\w-])"
# Words in a field name that only describe the value type.
VALUE_TYPE_WORDS = {"name", "date", "day", "code", "id", "number"}
CONTEXT_STEMS = 4
# A cue's weight decays with its distance from the value, and is halved if it appears on the opposite side.
FADING, OTHER_SIDE = 0.9, 0.5
# Base weight for a cue with zero specificity, and for a function word directly before the value.
COMMON_CUE_THRESHOLD = 0.25
# A value must match this weighted fraction of an example's cues, including one close to the maximum weight.
MIN_SHARE = 0.45
MIN_SHARE_OF_LOOK_ALIKE = 0.8
DISTINCTIVE = 0.8
# Seed co-occurrences needed to evaluate a context pattern, and the agreement or disagreement rate to classify it.
MIN_MEETINGS, RELIABLY = 3, 0.8


class Example(NamedTuple):
    """An example sentence split into its value and the text before and after it."""

    before: str
    value: str
    after: str

    @classmethod
    def parse(cls, sentence: str) -> "Example":
        match = re.fullmatch(
            r"([^\[\]]*)\[([^\[\]]+)\]([^\[\]]*?)[.!?\s]*", sentence.lstrip()
        )
        if not match or not re.search(r"\w", match[1] + match[3]):
            raise ValueError(
                f"an example needs one value in brackets and some words beside it: {sentence!r}"
            )
        return cls(*match.groups())

    def cues(self) -> list[tuple[str, int, str]]:
        """Return ``(side, distance, stem)`` for each content word near the value."""
        stems_by_side = {
            "left": re.findall(STEM_PATTERN, self.before.lower())[::-1],
            "right": re.findall(STEM_PATTERN, self.after.lower()),
        }
        return [
            (side, *cue)
            for side, stems in stems_by_side.items()
            for cue in enumerate(stems[:CONTEXT_STEMS])
        ]

    def form(self) -> str | None:
        """Return a regex for this value's format (date, name, code or quantity), or None for free text."""
        if re.fullmatch(DATE_PATTERN, self.value):
            return DATE_PATTERN
        if not re.search(r"\d", self.value.split()[0]):
            return rf"(?=\p{{Lu}}){NAME_PHRASE_PATTERN}" if self.is_name() else None
        tokens = re.findall(r"(\d+(?:[.,]\d+)?)|([A-Z]+)|(.)", self.value)
        token_patterns = [
            (
                r"\d+(?:[.,]\d+)?"
                if digits
                else f"[a-z]{{{len(letters)}}}" if letters else re.escape(other)
            )
            for digits, letters, other in tokens
        ]
        return rf"(?<![\w-])(?i:{''.join(token_patterns)})(?![\w-])"

    def is_name(self) -> bool:
        words = self.value.split()
        return (
            words[0][0].isupper()
            and not words[-1].islower()
            and not re.search(rf"\A\S*\d|{DATE_PATTERN}", self.value)
        )

    def value_in(self, sentence: Column) -> Column:
        """Extract the value from a sentence matching this template, ignoring case. Prefer a value in the same format."""
        before, after = (
            r"\s+".join(map(re.escape, re.split(r"\s+", side)))
            for side in (self.before, self.after)
        )
        before, after = (re.sub("['’]", "['’]", side) for side in (before, after))
        patterns = (
            [rf"({self.form()})(?iu:{after})(?![\p{{L}}\d])"] if self.form() else []
        )
        if self.before or not patterns:
            patterns.append(
                rf"(.+?)(?iu:{after})(?![\p{{L}}\d])" if after else r"(.*[^.!?\s])"
            )
        extracted = [
            regexp_extract(sentence, rf"(?<![\p{{L}}\d])(?iu:{before}){pattern}", 1)
            for pattern in patterns
        ]
        return when(
            sentence.rlike(f"(?iu){after or before}"),
            coalesce(*map(null_if_empty, extracted)),
        )


def _extract_stems(text: Column) -> Column:
    return matches(lower(regexp_replace(text, GREETING, "")), f"(?U){STEM_PATTERN}", 1)


def _cue_specificity(sentences: DataFrame, stems: set[str]) -> dict[str, float]:
    """Return, for each cue, the smoothed fraction of sentences containing it that are seeds."""
    matched_stem = explode(
        array_intersect("stems", lit(sorted(stems)).cast("array<string>"))
    ).alias("stem")
    seed_rates = (
        sentences.select("seed", matched_stem)
        .groupBy("stem")
        .agg(count("seed") / (count("*") + 1))
    )
    return dict(seed_rates.collect())


def _cue_similarity(example: Example, specificity: Mapping[str, float]) -> Column:
    """Return the weighted fraction of an example's cues found near a mention, or 0 if no match is distinctive."""
    weights, cue_scores = [], []
    for side, distance, stem in example.cues():
        weights.append(
            FADING**distance
            * (
                COMMON_CUE_THRESHOLD
                + (1 - COMMON_CUE_THRESHOLD) * specificity.get(stem, 0)
            )
        )
        in_context = array_contains(concat("left", "right"), stem)
        cue_scores.append(
            weights[-1]
            * when(array_contains(side, stem), 1.0)
            .when(in_context, OTHER_SIDE)
            .otherwise(0.0)
        )
    if not weights:
        return lit(0.0)
    is_distinctive = array_max(array(*cue_scores)) >= DISTINCTIVE * max(weights)
    if function_word := re.search(
        rf"\b(?:{FUNCTION_WORDS})(?=\s+\Z)", example.before.lower()
    ):
        weights.append(COMMON_CUE_THRESHOLD)
        cue_scores.append(
            when(
                col("before").rlike(rf"(?i)\b{function_word[0]}\s+\z"),
                COMMON_CUE_THRESHOLD,
            ).otherwise(0.0)
        )
    return when(is_distinctive, sum(cue_scores) / sum(weights)).otherwise(0.0)


def _find_non_seed_candidates(
    sentences: DataFrame, field_name: str, examples: Sequence[Example]
) -> DataFrame:
    """Find values matching the field's format in non-seed sentences.

    Each row includes the value's context pattern (``wording``) and its similarity to the field (``closeness``).
    """
    name_stems = re.findall(
        STEM_PATTERN,
        " ".join(
            word
            for word in re.split(r"[\W_]", field_name.lower())
            if word not in VALUE_TYPE_WORDS
        ),
    )
    cues = {stem for example in examples for _, _, stem in example.cues()}
    # A cue or function word may be capitalized at the start of a sentence, but is not part of the name after it.
    cue_exclusion = rf"(?!(?i:(?:{'|'.join([FUNCTION_WORDS, *sorted(cues), *name_stems])})(?:ing|ed|es|e|s)?) )"
    value_patterns = sorted({example.form() or "(?!)" for example in examples})
    non_seed_sentences = sentences.filter(col("seed").isNull()).select(
        "letter", "sentence", "text"
    )
    mentions = find_mentions(
        non_seed_sentences, rf"{cue_exclusion}(?:{'|'.join(value_patterns)})"
    )

    stems_by_side = {
        "left": reverse(_extract_stems(col("before"))),
        "right": _extract_stems(col("after")),
    }
    mentions = mentions.withColumns(
        {
            side: F.slice(stems, 1, CONTEXT_STEMS)
            for side, stems in stems_by_side.items()
        }
    )
    is_next_to_field_name = lit(False)
    for side in stems_by_side if name_stems else ():
        is_next_to_field_name |= sort_array(F.slice(side, 1, len(name_stems))) == lit(
            sorted(name_stems)
        )
    if all(example.is_name() for example in examples):
        # Avoid false positives: names after a preposition ("A technician to Larkfen Quay") and lone sentence-initial words.
        is_next_to_field_name &= ~col("before").rlike(
            r"(?i)\b(?:at|for|from|in|on|to)\s+\z"
        )
        mentions = mentions.filter(col("value").contains(" ") | (col("before") != ""))

    specificity = _cue_specificity(sentences, cues)
    similarity = greatest(
        is_next_to_field_name.cast("double"),
        *[_cue_similarity(example, specificity) for example in examples],
    )
    left = F.slice(reverse(context_words("before")), 1, 2)
    right = F.slice(context_words("after"), 1, 1)
    context_pattern = concat_ws(" ", left, lit("_"), right).alias("wording")
    return mentions.select(
        "letter",
        "sentence",
        "number",
        "value",
        context_pattern,
        similarity.alias("closeness"),
    )


def _filter_candidates(candidates: DataFrame) -> DataFrame:
    """Keep seeds (null ``wording``) and candidates that meet the seed agreement or similarity threshold."""
    is_seed = col("wording").isNull()
    similarity = col("closeness")
    agreement = col("agreement")
    seed_values = collect_set(when(is_seed, lower("value"))).over(
        Window.partitionBy("field_name", "letter")
    )
    cooccurrences = candidates.withColumn("stated", seed_values).filter(
        ~is_seed & (size("stated") > 0)
    )
    matches_seed = array_contains("stated", lower("value")).cast("int")
    agreement_rate = when(count("*") >= MIN_MEETINGS, avg(matches_seed)).alias(
        "agreement"
    )
    pattern_stats = cooccurrences.groupBy("field_name", "wording").agg(agreement_rate)
    min_similarity = when(agreement >= RELIABLY, 0).when(
        agreement <= 1 - RELIABLY, MIN_SHARE_OF_LOOK_ALIKE
    )
    enriched = lookup_join(candidates, pattern_stats, ["field_name", "wording"])
    return enriched.filter(
        is_seed | (similarity >= min_similarity.otherwise(MIN_SHARE))
    )


def extract_custom_fields(
    letters: DataFrame, fields: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Extract the first matching ``value`` from ``body`` for each unique ``letter`` and each ``field_name``.

    ``fields`` maps each field name to example sentences with the value in brackets. Values are returned
    verbatim, or null if not found. Unlike dates, names, codes and quantities, free text is only extracted
    from sentences that match an example's template. The same applies to names in all-lowercase letters.
    """
    if not fields or not all(fields.values()):
        raise ValueError("give at least one field, and at least one example for each")
    examples_by_field = {
        name: [Example.parse(sentence) for sentence in examples]
        for name, examples in fields.items()
    }
    text = col("text")
    seeds = array(
        *[
            coalesce(*[example.value_in(text) for example in examples])
            for examples in examples_by_field.values()
        ]
    )
    sentences = repartition_if_small(letters).select(
        "letter", posexplode(split_sentences(col("body"))).alias("sentence", "text")
    )
    sentences = snapshot(
        sentences.withColumns({"seeds": seeds, "stems": _extract_stems(text)})
    )

    def find_candidates(index: int, name: str) -> DataFrame:
        field_sentences = sentences.withColumn("seed", col("seeds")[index])
        seed_candidates = field_sentences.select(
            "letter", "sentence", col("seed").alias("value")
        ).dropna(subset="value")
        return _find_non_seed_candidates(
            field_sentences, name, examples_by_field[name]
        ).unionByName(seed_candidates, allowMissingColumns=True)

    candidates = union_with_label(
        {
            name: find_candidates(index, name)
            for index, name in enumerate(examples_by_field)
        },
        "field_name",
    )
    first_value = F.min(struct("sentence", "number", "value"))["value"].alias("value")
    values = (
        _filter_candidates(snapshot(candidates))
        .groupBy("letter", "field_name")
        .agg(first_value)
    )
    letter_fields = letters.select(
        "letter", explode(lit(list(examples_by_field))).alias("field_name")
    )
    return letter_fields.join(values, ["letter", "field_name"], "left")
