"""Find mentions of potential field values in free text, along with their surrounding context."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    left,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    transform,
    trim,
    try_to_date,
    when,
    year,
)

from brewline.functions.calendar import utc_day
from brewline.functions.pii import NAME_PARTICLES
from brewline.operators.frames import evaluate_once

# Characters of context kept on each side of a mention. Matching still covers the full text.
CONTEXT_CHARACTERS = 80

GREETING = r"(?i)\A(?:hi|hello|hey|dear|good (?:morning|afternoon|evening))\b[^,.!:]{0,30}(?:[,.!:]\s*|\z)"
# A period after an initial or title is not a sentence boundary, nor is a line break after a comma.
SENTENCE_BREAK = r"(?<=[.!?])(?<!(?<!\S)(?i:\p{L}|dr|mr|ms|mrs|st)\.) +(?![\d ])|(?<![,\r\n])(?<!, )[\r\n]+"

_NAME_PART = r"(?:\p{Lu}\.|[\p{Lu}\d][\p{L}\p{M}\d'’-]*+)"
NAME_PHRASE_PATTERN = rf"(?<![\p{{L}}\d'’])(?!I\b(?!\.)){_NAME_PART}(?: (?:(?:(?:{NAME_PARTICLES}) )*{_NAME_PART}|\({_NAME_PART}\)))*+"

_MONTH = r"(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)(?:uary|ruary|ch|il|e|y|ust|t|tember|ober|ember)?"
_DAY = r"(\d\d?)(?:st|nd|rd|th)?"
# Supported dates as (regex, replacement that reorders its groups, date format of the result).
DATE_FORMATS = [
    (r"(\d{4}-\d\d-\d\d)", "$1", "y-M-d"),
    (r"(\d\d?/\d\d?/\d{4})", "$1", "M/d/y"),
    (r"(\d\d?\.\d\d?\.\d{4})", "$1", "d.M.y"),
    (rf"{_MONTH}\.? {_DAY},? (\d{{4}})", "$1 $2 $3", "MMM d y"),
    (rf"{_DAY} (?:of )?{_MONTH}\.?,? (\d{{4}})", "$2 $1 $3", "MMM d y"),
]
DATE_FORMATS_WITHOUT_YEAR = [
    (r"(\d\d?/\d\d?)", "$1", "M/d"),
    (rf"{_MONTH}\.? {_DAY}", "$1 $2", "MMM d"),
    (rf"{_DAY} (?:of )?{_MONTH}", "$2 $1", "MMM d"),
]
DATE_PATTERN = rf"(?<![\w/-])(?i:{'|'.join(pattern for pattern, _, _ in DATE_FORMATS + DATE_FORMATS_WITHOUT_YEAR)})(?![\w/-])"


def parse_date(text_col: str, upload_ts_col: str) -> Column:
    """Extract a date as yyyy-MM-dd. If it has no year, use its latest occurrence on or before the upload date."""

    def extract_first_match(pattern: str, replacement: str) -> Column:
        match = regexp_extract(text_col, rf"(?i)(?<![\w/-]){pattern}(?![\w/-])", 0)
        return regexp_replace(match, f"(?i){pattern}\\z", replacement)

    upload_day = utc_day(upload_ts_col)
    parsed_dates = [
        try_to_date(extract_first_match(pattern, replacement), fmt)
        for pattern, replacement, fmt in DATE_FORMATS
    ]
    for pattern, replacement, fmt in DATE_FORMATS_WITHOUT_YEAR:
        this_year, last_year = (
            try_to_date(
                concat(
                    extract_first_match(pattern, replacement),
                    lit(" "),
                    year(upload_day) - offset,
                ),
                f"{fmt} y",
            )
            for offset in (0, 1)
        )
        parsed_dates.append(
            when(this_year <= upload_day, this_year).otherwise(last_year)
        )
    return coalesce(*parsed_dates).cast("string")


def split_sentences(text: Column) -> Column:
    """Split text into non-empty sentences, trimming only leading and trailing spaces."""
    return array_remove(
        transform(split(text, SENTENCE_BREAK), lambda sentence: trim(sentence)), ""
    )


def find_mentions(df: DataFrame, pattern: str | Column) -> DataFrame:
    """Explode ``text`` into one row per match, with its index (``number``), ``value`` and ``before``/``after`` context."""
    index = col("number")
    context_length = lit(CONTEXT_CHARACTERS)
    with_matches = evaluate_once(
        df, "values", regexp_extract_all("text", lit(pattern), 0)
    )
    with_gaps = evaluate_once(
        with_matches.filter(size("values") > 0), "gaps", split("text", lit(pattern))
    )
    preceding = [
        get(column, index - offset)
        for offset in (2, 1)
        for column in ("gaps", "values")
    ] + [get("gaps", index)]
    following = [
        get(column, index + offset)
        for offset in (1, 2)
        for column in ("gaps", "values")
    ] + [get("gaps", index + 3)]
    context_cols = {
        "before": right(concat_ws("", *preceding), context_length),
        "after": left(concat_ws("", *following), context_length),
    }
    mentions = with_gaps.select("*", posexplode("values").alias("number", "value"))
    return mentions.withColumns(context_cols).drop("text", "values", "gaps")


def context_words(text_col: str) -> Column:
    """Tokenize a mention's context into lowercase words, replacing any word that contains a digit with "#"."""
    masked_text = regexp_replace(lower(text_col), r"[\p{L}-]*+\d[\p{L}\d/-]*+", "#")
    return regexp_extract_all(masked_text, lit(r"[\p{L}'’]+|#"), 0)
