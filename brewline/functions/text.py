"""Text and JSON helpers whose results are independent of the locale and Java version."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    json_array_length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    translate,
    try_validate_utf8,
    when,
)

from brewline.functions.columns import ColumnOrLiteral, as_column, bind_once

# ASCII word boundaries. In some Java versions, \b treats accented letters as word characters.
WORD_START = r"(?<!\w)"
WORD_END = r"(?!\w)"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_malformed",
}
# A non-string value parsed as a string yields its raw JSON, so actual strings are prefixed with a marker
# that raw JSON never starts with. The variant type would also distinguish them, but it rejects duplicate keys.
STRING_MARKER = "~"
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_NEXT_STRING_VALUE = (
    rf'\G((?:[^"]++|"{_REST_OF_STRING}(?=\s*+:))*+")({_REST_OF_STRING})'
)


def ascii_lower(text: ColumnOrLiteral) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(as_column(text), string.ascii_uppercase, string.ascii_lowercase)


def matches(text: ColumnOrLiteral, pattern: str, group: int = 0) -> Column:
    """Extract all matches of ``pattern``, from left to right."""
    return regexp_extract_all(as_column(text), lit(pattern), group)


def words(text: ColumnOrLiteral) -> Column:
    """Tokenize ``text`` into lowercase runs of letters."""
    return matches(lower(as_column(text)), r"\p{L}+")


def char_trigrams(text: ColumnOrLiteral) -> Column:
    """Return the character trigrams of the space-padded text, lowercased and with digits normalized to 0."""
    normalized = regexp_replace(lower(as_column(text)), r"\d", "0")
    return matches(concat(lit(" "), normalized, lit(" ")), r"(?s)(?=(...)).", 1)


def contains_phrase(text: ColumnOrLiteral, phrases: Sequence[str]) -> Column:
    """Check whether ``text`` contains any phrase as whole words, ignoring ASCII case and whitespace differences."""
    patterns = [
        r"[ \t\r\n]+".join(map(re.escape, phrase.split())) for phrase in phrases
    ]
    if not all(patterns) or not patterns:
        raise ValueError("give at least one phrase, and no empty ones")
    return as_column(text).rlike(f"(?i){WORD_START}(?:{'|'.join(patterns)}){WORD_END}")


def utf8_text(content: ColumnOrLiteral) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(as_column(content).cast("string"))


def parse_json_object(text: ColumnOrLiteral, schema: str) -> Column:
    """Parse ``text`` using ``schema`` (a DDL column list). Return null unless it is exactly one JSON object.

    Declare leaf fields as ``string`` and read them with ``json_string``. For duplicate keys,
    the last value is used.
    """
    text = as_column(text)
    # Spark stops parsing after the first value. Wrap the text in an array to detect trailing content.
    is_single_value = json_array_length(concat(lit("["), text, lit(",0]"))) == 2
    marked_json = regexp_replace(text, _NEXT_STRING_VALUE, f"$1{STRING_MARKER}$2")
    parsed = when(
        is_single_value,
        from_json(marked_json, f"{schema}, _malformed string", STRICT_JSON_OPTIONS),
    )
    return bind_once(parsed, lambda value: when(value["_malformed"].isNull(), value))


def json_member(value: Column, name: str) -> Column:
    """Return the field ``name`` of a value from ``parse_json_object``, or null if the value is not an object."""
    return when(value.startswith("{"), from_json(value, f"{name} string")[name])


def json_string(value: Column) -> Column:
    """Return the text of a string value from ``parse_json_object``, or null for any other JSON type."""
    return when(value.startswith(STRING_MARKER), substr(value, lit(2)))
