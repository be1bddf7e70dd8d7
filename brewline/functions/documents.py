"""Extract text from document bytes and labelled values from text. Invalid input returns null and never raises."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    decode,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    trim,
    when,
)

from brewline.functions.columns import (
    ColumnOrLiteral,
    as_column,
    bind_once,
    null_if_empty,
)
from brewline.functions.text import (
    json_member,
    parse_json_object,
    json_string,
    matches,
    utf8_text,
)

# (?d) makes the line feed the only line terminator, so carriage returns count as text.
PDF_TEXT_LINE = r"(?dm)^\((.*)\) Tj T\*$"

# Matches an element and its content. If it is unclosed, group 2 consumes the remaining text to stop further matching.
HTML_HIDDEN = r"(?is)(?=<({names})[\s/>])(?:<[^>]*+>.*?</\1(?=[\s/>])[^>]*+>|(.++))"
HTML_BREAK = r"(?i)</?(?:p|div|br|h1)(?=[\s/>])[^>]*+>"
# An unclosed "<" is literal text. It is captured and substituted back to avoid rescanning the remaining input.
HTML_TAG = r"<[^>]*+>|(<[^>]*+)"
# Decode the ampersand last to avoid double decoding.
HTML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&amp;": "&"}


def pdf_text(content: ColumnOrLiteral) -> Column:
    """Extract text from a complete, uncompressed PDF with one string per line. Return null for other input."""
    source = decode(as_column(content), "ISO-8859-1")
    is_readable = (
        source.startswith("%PDF-")
        & source.contains("%%EOF")
        & source.rlike(PDF_TEXT_LINE)
    )
    escaped = array_join(matches(source, PDF_TEXT_LINE, 1), "\n")
    return when(is_readable, regexp_replace(escaped, r"(?d)\\(.)", "$1"))


def _transform_up_to_last_tag(
    text: Column, transform: Callable[[Column], Column]
) -> Column:
    """Apply ``transform`` to the text up to its last ">", so a regex scan for the end of a tag always succeeds."""

    def transform_prefix(full_text: Column) -> Column:
        suffix = substring_index(full_text, ">", -1)
        return concat(
            bind_once(left(full_text, length(full_text) - length(suffix)), transform),
            suffix,
        )

    return bind_once(text, transform_prefix)


def _strip_hidden_elements(text: Column) -> Column:
    """Remove script and style elements. After an unclosed element, only those of the other type are removed."""

    def strip_other_type(remainder: Column) -> Column:
        without_styles, without_scripts = (
            regexp_replace(remainder, HTML_HIDDEN.format(names=name), "$2")
            for name in ("style", "script")
        )
        return when(remainder.rlike(r"(?i)\A<script"), without_styles).otherwise(
            without_scripts
        )

    pattern = HTML_HIDDEN.format(names="script|style")
    return concat(
        regexp_replace(text, pattern, ""),
        bind_once(array_join(matches(text, pattern, 2), ""), strip_other_type),
    )


def html_text(content: ColumnOrLiteral) -> Column:
    """Extract visible text from a UTF-8 HTML form, with a newline per block tag. Linear time even if malformed."""
    text = _transform_up_to_last_tag(utf8_text(content), _strip_hidden_elements)
    text = _transform_up_to_last_tag(
        text, lambda prefix: regexp_replace(prefix, HTML_BREAK, "\n")
    )
    text = regexp_replace(text, HTML_TAG, "$1")
    for entity, character in HTML_ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return text


def parse_layout_elements(content: ColumnOrLiteral) -> Column:
    """Return the ``content`` string of each element in a JSON layout tree, with null where it is missing.

    The array itself is null unless the input is valid JSON with an array at ``document.elements``.
    """
    tree = parse_json_object(
        utf8_text(content), "document struct<elements: array<string>>"
    )
    elements = tree["document"]["elements"]
    return F.transform(
        elements, lambda element: json_string(json_member(element, "content"))
    )


def flatten_elements(elements: Column) -> Column:
    """Join element contents with newlines, preserving order and skipping nulls."""
    return array_join(elements, "\n")


def layout_text(content: ColumnOrLiteral) -> Column:
    """Extract the text of a JSON layout tree."""
    return flatten_elements(parse_layout_elements(content))


def non_blank_lines(text: ColumnOrLiteral) -> Column:
    """Return the non-blank lines, trimmed of leading and trailing spaces and tabs."""
    return matches(text, r"[^ \t\r\n](?:[^\r\n]*[^ \t\r\n])?")


def extract_labelled_value(text: ColumnOrLiteral, label: str) -> Column:
    """Return the value on the first line starting with ``label:`` (case-insensitive), or null if empty or missing."""
    return null_if_empty(
        trim(
            regexp_extract(as_column(text), rf"(?dim)^ *+{re.escape(label)} *+:(.*)", 1)
        )
    )
