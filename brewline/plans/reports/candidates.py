"""Generate candidate values for report fields from free-text letters.

Labelled reports are used to train a spelling model (character trigrams) for each field. Each letter is
split into sentences, and its phrases of capitalized words and numbers into word n-grams. Each segment is
assigned to the field whose model scores it highest. If no model recognizes a phrase, the preceding cue
words determine the field: "this is ..." indicates the contact and "at ..." a location. Dates are
extracted by regex.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from brewline.operators.joins import lookup_join
from brewline.operators.learning import train_trigram_model, score_with_trigram_model
from brewline.operators.sizing import repartition_if_small
from brewline.plans.reports.extraction import REPORT_FIELDS
from brewline.plans.reports.mentions import (
    DATE_PATTERN,
    GREETING,
    NAME_PHRASE_PATTERN,
    find_mentions,
    split_sentences,
    parse_date,
)

FIELD_NAMES = [field.name for field in REPORT_FIELDS]
MACHINE, MODEL, CODE, ISSUE, LOCATION, CONTACT, REPORT_DATE = FIELD_NAMES
SPELLING_MODEL_FIELDS = [MACHINE, MODEL, CODE, ISSUE, LOCATION, CONTACT]
# Minimum total and per-character scores for a segment to match a field's model.
MIN_SCORE, MIN_SCORE_PER_CHARACTER = 4.0, 0.7
# Maximum n-gram length for matching on spelling alone. Full phrases and suffixes after a cue can be any length.
MAX_NGRAM_WORDS = 5

_SIGN_OFF = r"regards|thanks|thank you|wishes|sincerely|cheers|best|yours"
COURTESY_PATTERN = rf"(?i)\A(?:\w+ )?(?:{_SIGN_OFF})\b|\A(?:please|could|can|sent)\b"
CLAUSE_BREAK = r"; | (?:but|although|while|whereas) "
# In an all-lowercase letter, any word sequence up to the next punctuation mark may contain a value.
_ANY_WORD = r"(?:\p{L}\.(?= )|[\p{L}\d][\p{L}\d'’-]*+)"
PHRASE_PATTERN = rf"{_ANY_WORD}(?: (?:{_ANY_WORD}|\(\p{{L}}++\)))*+"

# Per field: a pattern for the cue words that precede a value, and a pattern the value must match.
_TAG = r"[A-Za-z]+-?\d[\w-]*"
CUES = {
    CONTACT: (
        rf"this is|i am|i['’]m|name is|ask for(?: me,)?|contact|signed|reported by|(?:{_SIGN_OFF})[,!]?(?: -)?",
        r"(?!.*\b(?:and|at|from|not|the)\b)[\p{L}\p{M}'’. -]+",
    ),
    CODE: (r"code|error|fault|show(?:s|n|ed|ing)|says|displays|flash(?:es|ing)", _TAG),
    MACHINE: (r"machine|unit|tag|serial|id", _TAG),
    MODEL: (r"model(?: is)?|is an?|, an?|our", r"\p{Lu}.* .*"),
    LOCATION: (r"at(?: the)?|writing from|here in", r"\p{Lu}\p{Ll}.*"),
}


def _distinct_sentences(text: Column) -> Column:
    """Split text into distinct single-line sentences with greetings removed."""
    sentences = split_sentences(regexp_replace(text, r", *[\r\n]\s*", ", "))
    return array_except(
        transform(sentences, lambda sentence: regexp_replace(sentence, GREETING, "")),
        lit([""]),
    )


def _is_preceded_by(cue_pattern: str) -> Column:
    return col("before").rlike(rf"(?i)(?:\b|(?=,))(?:{cue_pattern}):? \z")


def _extract_phrase_ngrams(phrases: DataFrame) -> DataFrame:
    """Explode phrases into word n-grams, each with its ``text``, context and the field its ``cue`` suggests."""
    start = col("start")
    length = col("length")
    remaining = size("words") - col("start")

    def slice_words(offset: Column, count: Column | int) -> Column:
        return F.slice("words", offset + 1, count)

    positions = phrases.withColumn("words", split("value", " "))
    positions = positions.withColumn(
        "start", explode(sequence(lit(0), size("words") - 1))
    )
    preceding_words = slice_words(
        greatest(start - MAX_NGRAM_WORDS, lit(0)), least(start, lit(MAX_NGRAM_WORDS))
    )
    positions = positions.withColumn(
        "before", concat("before", concat_ws(" ", preceding_words, lit("")))
    )

    lengths = sequence(lit(1), least(remaining, lit(MAX_NGRAM_WORDS)))
    can_exceed_max = (remaining > MAX_NGRAM_WORDS) & (
        (start == 0) | _is_preceded_by("|".join(cue for cue, _ in CUES.values()))
    )
    ngrams = positions.withColumn(
        "length",
        explode(
            when(can_exceed_max, array_append(lengths, remaining)).otherwise(lengths)
        ),
    )
    after = concat_ws(" ", slice_words(start + length, MAX_NGRAM_WORDS), "after")
    ngrams = ngrams.withColumns(
        {"text": array_join(slice_words(start, length), " "), "after": after}
    )
    cues = [
        when(_is_preceded_by(cue) & col("text").rlike(rf"\A{pattern}\z"), name)
        for name, (cue, pattern) in CUES.items()
    ]
    return ngrams.withColumn("cue", when(length == remaining, coalesce(*cues)))


def extract_segments(letters: DataFrame) -> DataFrame:
    """Split each ``letter`` into one row per sentence, phrase n-gram and date.

    Sentences and n-grams are returned in ``text`` and dates in ``day``. ``run`` identifies the source
    phrase within its ``sentence`` and is null for full sentences.
    """
    body = col("body")
    sentences = repartition_if_small(letters).select(
        "letter",
        "received",
        body.rlike(r"\p{Lu}").alias("has_capitals"),
        posexplode(_distinct_sentences(body)).alias("sentence", "text"),
    )
    clause = posexplode(split("text", CLAUSE_BREAK)).alias("clause", "text")
    clauses = sentences.select("letter", "received", "has_capitals", "sentence", clause)
    context_cols = [
        "letter",
        "sentence",
        struct("clause", "number").alias("run"),
        "before",
        "after",
    ]
    phrases = find_mentions(
        clauses,
        when(col("has_capitals"), NAME_PHRASE_PATTERN).otherwise(PHRASE_PATTERN),
    )
    ngrams = _extract_phrase_ngrams(phrases).select(
        *context_cols, "start", "text", "cue"
    )
    dates = find_mentions(clauses, DATE_PATTERN).select(
        *context_cols, parse_date("value", "received").alias("day")
    )
    full_sentences = sentences.select("letter", "sentence", "text")
    return ngrams.unionByName(dates, allowMissingColumns=True).unionByName(
        full_sentences, allowMissingColumns=True
    )


def train_spelling_model(segments: DataFrame, labelled: DataFrame) -> DataFrame:
    """Train a trigram model on the field values in ``labelled``, using ``segments`` as the background corpus."""
    # Keep only the first sentence of a labelled issue; the rest is additional remarks.
    values = labelled.withColumn(ISSUE, get(_distinct_sentences(col(ISSUE)), 0))
    examples = values.unpivot([], SPELLING_MODEL_FIELDS, "label", "text").dropna()
    # Count each distinct text once, and downweight the many overlapping n-grams.
    texts = segments.dropna(subset="text").select(
        "text", col("run").isNull().alias("whole")
    )
    texts = texts.union(examples.select("text", lit(True)))
    background = texts.groupBy("text").agg(
        when(F.max("whole"), 1.0).otherwise(0.01).alias("uses")
    )
    return train_trigram_model(examples, background, SPELLING_MODEL_FIELDS)


def _with_spelling_scores(segments: DataFrame, spelling_model: DataFrame) -> DataFrame:
    """Add each segment's predicted field (``spelled``, null if none matches), top ``score`` and ``issue_score``."""
    score, text = array_max("scores"), col("text")
    field = get(
        lit(SPELLING_MODEL_FIELDS), array_position("scores", score).cast("int") - 1
    )
    meets_threshold = score >= greatest(
        lit(MIN_SCORE), MIN_SCORE_PER_CHARACTER * F.length(text)
    )
    has_valid_format = when(field.isin(MACHINE, CODE), ~text.contains(" ")).otherwise(
        field != ISSUE
    )
    predictions = score_with_trigram_model(
        segments.select(text).dropna().distinct(),
        spelling_model,
        len(SPELLING_MODEL_FIELDS),
    ).select(
        text,
        score.alias("score"),
        when(meets_threshold & has_valid_format, field).alias("spelled"),
        col("scores")[SPELLING_MODEL_FIELDS.index(ISSUE)].alias("issue_score"),
    )
    return lookup_join(segments, predictions, "text")


def generate_candidates(segments: DataFrame, spelling_model: DataFrame) -> DataFrame:
    """Return each candidate ``value`` per ``letter`` and ``field``, with its ``sentence``, context and ranking features.

    ``is_cued`` flags values preceded by cue words, ``tier`` and ``merit`` rank confidence in the match, and
    ``company`` counts the distinct fields that have values in the same sentence.
    """
    predicted_field = col("spelled")
    cue = col("cue")
    text = col("text")
    is_phrase = col("run").isNotNull()
    sentence_window = Window.partitionBy("letter", "sentence")
    phrase_window = Window.partitionBy("letter", "sentence", "run")
    # All windows and aggregations below stay within one letter, so this is the only shuffle they need.
    scored = _with_spelling_scores(segments, spelling_model).repartition("letter")
    scored = scored.withColumn(
        "known_as",
        collect_set(when(predicted_field != CONTACT, predicted_field)).over(
            phrase_window
        ),
    )
    scored = scored.withColumn(
        "cue", when(forall("known_as", lambda known_field: known_field == cue), cue)
    )
    field = when(col("day").isNotNull(), REPORT_DATE).when(
        is_phrase, coalesce(cue, predicted_field)
    )
    scored = scored.withColumn(
        "company", size(collect_set(field).over(sentence_window))
    )

    # To cover symptoms unseen in training, sentences with no other field values are also issue candidates.
    issue_likelihood = col("issue_score") / F.length(text)
    is_issue = (
        ~is_phrase
        & text.rlike(r" .* ")
        & ~text.rlike(COURTESY_PATTERN)
        & ((issue_likelihood > 0) | (col("company") == 0))
    )
    candidates = scored.withColumn(
        "field", coalesce(field, when(is_issue, ISSUE))
    ).dropna(subset="field")

    # Cues outrank spelling for contact names, which vary too much, and for partly recognized models and locations.
    is_cue_confirmed = cue.isin(MODEL, LOCATION) & (size("known_as") > 0)
    tier = (
        when((cue == CONTACT) | is_cue_confirmed, 3).when(cue.isNull(), 2).otherwise(1)
    )
    rank_score = (
        when(~is_phrase, issue_likelihood)
        .when(cue.isNull(), zeroifnull("score"))
        .otherwise(F.length(text))
    )
    ranking_cols = [
        tier.alias("tier"),
        rank_score.alias("merit"),
        coalesce("day", text).alias("value"),
    ]
    candidate = struct(
        *ranking_cols, cue.isNotNull().alias("is_cued"), "company", "before", "after"
    )
    # A phrase's n-grams overlap, so keep only the best per field. Single-word fields keep one per position.
    word_position = when(col("field").isin(MACHINE, CODE), col("start"))
    top_candidates = candidates.groupBy(
        "letter", "sentence", "run", "field", word_position
    ).agg(F.max(candidate).alias("offer"))
    return top_candidates.select("letter", "sentence", "field", "offer.*")
