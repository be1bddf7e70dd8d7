"""Feature extraction for the redaction model: the shape and word class of each token and its neighbours."""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, transform, when

from brewline.functions.pii import (
    ADDRESS,
    FUNCTION_WORDS,
    GIVEN_NAMES,
    NAME_PARTICLES,
    PII_KINDS,
    STREET_WORDS,
    UNIT_WORDS,
)
from brewline.functions.text import matches
from brewline.operators.tagging import NUM_FEATURES, OUTSIDE_TAG, Sequences, begin_tag

ENTITY_TYPES = ("NAME", "ADDRESS")
BEGIN_NAME, BEGIN_ADDRESS = map(begin_tag, range(len(ENTITY_TYPES)))

TITLES = "mr|mrs|ms|mx|miss|dr|prof|sir"
_CLITIC = r"['’](?i:s|m|re|ve|ll|d)(?!\p{L})"
_IDENTIFIER = "|".join(kind.pattern for kind in PII_KINDS)
_WORD = rf"[\p{{L}}\d][\p{{L}}\p{{M}}\d]*+(?:(?!{_CLITIC})['’-]\p{{L}}++)*+"
_BASIC_TOKEN = rf"(?i:{TITLES})\.|\p{{L}}\.(?= )|{_CLITIC}|{_WORD}|\S"
# Tokens include their leading whitespace, so concatenating them restores the text except for trailing whitespace.
TOKEN = rf"\G\s*+(?:{_BASIC_TOKEN})"
TOKEN_OR_PATTERN = rf"\G\s*+(?:{_IDENTIFIER}|{ADDRESS.pattern}|{_BASIC_TOKEN})"
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Words in the same class share features, so weights learned for "Mr." also apply to "Prof.".
WORD_CLASSES = {
    "title": rf"(?:{TITLES})\.?",
    "particle": NAME_PARTICLES,
    "street": STREET_WORDS,
    "unit": UNIT_WORDS,
    "salute": "dear|hi|hello|hey|thanks|regards|cheers|sincerely|wishes",
    "day": "(?:mon|tues|wednes|thurs|fri|satur|sun|to|yester)day|tomorrow",
    "month": "january|february|march|july|august|september|october|november|december",
    "possessive": "['’]s",
    "be": "['’](?:m|re|ve|ll|d)|am|is|are",
    "function": FUNCTION_WORDS,
    "number": r"\d{1,4}",
    "postal_code": r"\d{5}",
    "initial": r"[^\W\d]\.",
    "code": r"(?=\D*\d)\w+",
    "sign": r"\W",
    "identifier": r".*[\d@].*",
}
_WORD_CLASS = re.compile(
    "|".join(f"(?P<{name}>{pattern})" for name, pattern in WORD_CLASSES.items())
)
_INFLECTION = re.compile(r"(?:s|es|ed|d|ing|ly)\Z")
_ORDINARY_ENDING = re.compile(
    r"[a-z]{3}(?:ing|ed|ly|tions?|ity|ments?|ical|ness|ous|ive|able|ful|ize)\Z"
)

# Lexicon bit flags, which combine for words outside WORD_CLASSES: "Mark" is both a common word and a given name.
UNKNOWN = 0
ORDINARY = 1
GIVEN_NAME = 2
IN_CLASS = 4
LOWER, CAPITALIZED, UPPER = range(3)

# Each template defines one feature as a list of (column, offset from the current token) pairs.
FEATURE_TEMPLATES = [
    *[[(column, offset)] for column in ("term", "kind") for offset in range(-2, 3)],
    *[[("kind", 0), ("term", offset)] for offset in (-2, -1, 1, 2)],
    *[[("kind", offset), ("kind", offset + 1)] for offset in (-1, 0)],
    *[
        [("kind", offset), ("kind", offset + 1), ("kind", offset + 2)]
        for offset in (-2, -1, 0)
    ],
    *[
        [("kind", 0), (column, 0)]
        for column in ("opens", "ending", "lead_in", "follower", "pattern")
    ],
    [("word_class", 0)],
    [("knowledge", 0)],
    [("kind", 0), ("opens", 1)],
    [("kind", 0), ("opens", 0), ("kind", 1)],
    [("kind", -1), ("opens", 0), ("kind", 0)],
    [("term", -1), ("kind", 0), ("kind", 1)],
    [("term", -2), ("term", -1), ("kind", 0)],
    [("term", 0), ("ending", 1)],
]


class TokenBatch(NamedTuple):
    """Flattened token attributes for a batch of texts. Offsets are in code points from the start of each text."""

    lengths: np.ndarray
    start: np.ndarray
    end: np.ndarray
    pattern: np.ndarray
    opens: np.ndarray
    term: np.ndarray
    ending: np.ndarray
    word_class: np.ndarray
    case: np.ndarray
    knowledge: np.ndarray


def tokenize(text: Column) -> Column:
    """Split text into token groups: one per address match, otherwise one per token. An identifier is one token."""

    def to_token_group(segment: Column) -> Column:
        is_address = segment.rlike(r"\S\s") & segment.rlike(ADDRESS.pattern)
        return when(is_address, matches(segment, TOKEN)).otherwise(array(segment))

    return transform(matches(coalesce(text, lit("")), TOKEN_OR_PATTERN), to_token_group)


def _hash_text(text: str) -> int:
    return zlib.crc32(text.encode())


def _token_attributes(
    raw_token: str, ordinary_words: frozenset[str]
) -> tuple[int, ...]:
    token = raw_token.lstrip(WHITE_SPACE)
    word = token.lower()
    case = (
        LOWER
        if token == word
        else UPPER if token.isupper() and len(token) > 1 else CAPITALIZED
    )
    if match := _WORD_CLASS.fullmatch(word):
        word_class = word if match.lastgroup == "sign" else match.lastgroup
        lexicon_flags = IN_CLASS
        suffix = ""
        term = (
            word if match.lastgroup in ("function", "sign") else f"<{match.lastgroup}>"
        )
    else:
        in_vocabulary = all(
            {part, _INFLECTION.sub("", part)} & ordinary_words
            for part in word.split("-")
        )
        is_ordinary = in_vocabulary or (
            case == LOWER and bool(_ORDINARY_ENDING.search(word))
        )
        word_class = ""
        lexicon_flags = ORDINARY * is_ordinary + GIVEN_NAME * (word in GIVEN_NAMES)
        term = word
        suffix = word[-3:] if lexicon_flags == UNKNOWN else ""
    hashes = map(_hash_text, (term, suffix, word_class))
    return (
        len(token),
        "\n" in raw_token,
        word in (".", "!", "?"),
        *hashes,
        case,
        lexicon_flags,
    )


def _neighbour_values(
    values: np.ndarray, indices: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Look up ``values`` at ``indices``, padding with 1 where an index falls outside the token's own text."""
    clipped = np.clip(indices, 0, len(values) - 1)
    return np.where(
        (clipped == indices) & (text_ids[clipped] == text_ids), values[clipped], 1
    )


def build_token_batch(groups: pa.Array, ordinary_words: frozenset[str]) -> TokenBatch:
    """Build a ``TokenBatch`` from ``tokenize`` output, computing attributes once per distinct token."""
    group_sizes = groups.flatten().value_lengths().to_numpy()
    text_ids = np.repeat(
        np.repeat(np.arange(len(groups)), groups.value_lengths()), group_sizes
    )
    lengths = np.bincount(text_ids, minlength=len(groups))
    raw_tokens = groups.flatten().flatten()
    encoded = raw_tokens.dictionary_encode()
    attrs = np.array(
        [
            _token_attributes(token, ordinary_words)
            for token in encoded.dictionary.to_pylist()
        ],
        np.int64,
    )
    token_length, starts_line, ends_sentence, *lexical_attrs = attrs.reshape(-1, 8)[
        encoded.indices.to_numpy()
    ].T

    offsets = np.append(0, np.cumsum(pc.utf8_length(raw_tokens).to_numpy()))
    end = offsets[1:] - offsets[np.cumsum(lengths) - lengths][text_ids]
    pattern_tags = np.repeat(
        np.where(group_sizes > 1, BEGIN_ADDRESS + 1, OUTSIDE_TAG), group_sizes
    )
    pattern_tags[(np.cumsum(group_sizes) - group_sizes)[group_sizes > 1]] = (
        BEGIN_ADDRESS
    )
    boundary = np.where(
        _neighbour_values(ends_sentence, np.arange(len(text_ids)) - 1, text_ids),
        1,
        2 * starts_line,
    )
    return TokenBatch(
        lengths, end - token_length, end, pattern_tags, boundary, *lexical_attrs
    )


def to_sequences(tokens: TokenBatch) -> Sequences:
    """Build each token's features: the tag from the address regex, followed by the hashed ``FEATURE_TEMPLATES``."""
    text_ids = np.repeat(np.arange(len(tokens.lengths)), tokens.lengths)
    indices = np.arange(len(text_ids))
    # Use the tokens on either side of a candidate name span as context, regardless of the span's length.
    is_candidate = (tokens.knowledge != IN_CLASS) & (
        (tokens.knowledge != ORDINARY) | (tokens.case != LOWER)
    )
    is_candidate &= (tokens.opens == 0) | (tokens.knowledge != ORDINARY)
    left_idx = np.maximum.accumulate(np.where(is_candidate, -1, indices))
    right_idx = np.minimum.accumulate(
        np.where(is_candidate, len(indices), indices)[::-1]
    )[::-1]
    columns = tokens._asdict() | {
        "kind": tokens.word_class << 8 | tokens.knowledge << 4 | tokens.case << 1,
        "lead_in": _neighbour_values(tokens.term, left_idx, text_ids),
        "follower": _neighbour_values(tokens.term, right_idx, text_ids),
    }
    keys = {key for template in FEATURE_TEMPLATES for key in template}
    shifted = {
        (name, offset): _neighbour_values(
            columns[name], indices + offset, text_ids
        ).astype(np.uint64)
        for name, offset in keys
    }
    features = [tokens.pattern]
    for template_id, template in enumerate(FEATURE_TEMPLATES, 1):
        hashes = np.full(len(indices), template_id << 48, np.uint64)
        for key in template:
            hashes = (hashes ^ hashes >> 29 ^ shifted[key]) * np.uint64(
                0x9E3779B97F4A7C15
            )
        features.append((hashes >> 40).astype(np.int64) % NUM_FEATURES)
    return Sequences(np.stack(features, axis=1), tokens.lengths)


def annotations_to_tags(
    tokens: TokenBatch, annotations: list[list[dict]]
) -> np.ndarray:
    """Return each token's ground-truth BIO tag. A token belongs to the span containing its last character."""
    tags = np.full(len(tokens.end), OUTSIDE_TAG)
    offset = 0
    for length, spans in zip(tokens.lengths, annotations):
        for span in spans:
            bounds = [span["start"], span["start"] + span["length"]]
            start, stop = offset + np.searchsorted(
                tokens.end[offset : offset + length], bounds
            )
            if start < stop and not tags[start:stop].any():
                tags[start] = begin_tag(ENTITY_TYPES.index(span["kind"]))
                tags[start + 1 : stop] = tags[start] + 1
        offset += length
    return tags


def augment_tokens(
    tokens: TokenBatch, tags: np.ndarray, chance: np.random.Generator
) -> TokenBatch:
    """Randomly augment training examples to simulate different wording and different names.

    Most examples get word dropout and function word substitution to mimic unseen wording. Some names are
    changed to start with a known given name, sometimes followed by a common word, as in "Mark Price". Some
    capitalized phrases get an out-of-vocabulary first word to mimic a brand name. Some texts are split so
    that a name, or the word or salutation before it, starts a sentence.
    """

    def random_mask(probability: float | np.ndarray) -> np.ndarray:
        return chance.random(len(tags)) < probability

    is_open_class = tokens.knowledge != IN_CLASS
    is_name = is_open_class & np.isin(tags, [BEGIN_NAME, BEGIN_NAME + 1])
    dropout_rate = np.repeat(
        chance.uniform(-0.4, 1.3, len(tokens.lengths)), tokens.lengths
    )
    is_given_name = is_name & (tags == BEGIN_NAME) & random_mask(0.35)
    is_surname = is_name & np.roll(is_given_name, 1)
    may_be_word = (tokens.case != LOWER) & (is_surname | np.roll(is_surname, -1))

    lexicon_flags = np.where(
        is_given_name | (is_surname & random_mask(0.1)), GIVEN_NAME, tokens.knowledge
    )
    lexicon_flags |= ORDINARY * (may_be_word & random_mask(0.35))
    is_ordinary = (tags == OUTSIDE_TAG) & (lexicon_flags == ORDINARY)
    is_proper_noun = is_ordinary & (tokens.case == CAPITALIZED) & (tokens.opens == 0)
    lexicon_flags[is_ordinary & (tokens.case == LOWER) & random_mask(0.06)] = UNKNOWN
    lexicon_flags[is_proper_noun & np.roll(is_proper_noun, -1) & random_mask(0.4)] = (
        UNKNOWN
    )
    is_replaced = (
        (tokens.word_class == _hash_text("function"))
        & (tags == OUTSIDE_TAG)
        & random_mask(dropout_rate / 4)
    )
    lexicon_flags[is_replaced] = ORDINARY
    is_changed = lexicon_flags != tokens.knowledge
    is_dropped = is_changed | random_mask(
        np.where(is_open_class, dropout_rate, dropout_rate / 5)
    )
    term = np.where(
        is_dropped | is_name, chance.integers(2**32, size=len(tags)), tokens.term
    )
    suffix = np.where(
        is_dropped, chance.integers(2**32, size=len(tags)), tokens.ending
    ) * (lexicon_flags == UNKNOWN)
    is_lead_in = (
        np.roll(tags == BEGIN_NAME, -1)
        & (lexicon_flags == ORDINARY)
        & (tags == OUTSIDE_TAG)
        & random_mask(0.2)
    )
    is_split_point = is_lead_in | ((tags == BEGIN_NAME) & random_mask(0.1))
    is_salutation = is_lead_in & random_mask(0.3)
    lexicon_flags[is_salutation], term[is_salutation] = IN_CLASS, _hash_text("<salute>")
    return tokens._replace(
        lengths=np.diff(
            np.union1d(np.flatnonzero(is_split_point), np.cumsum(tokens.lengths)),
            prepend=0,
        ),
        opens=np.where(is_split_point, 1, tokens.opens),
        term=term,
        ending=suffix,
        word_class=np.select(
            [is_salutation, is_replaced],
            [_hash_text("salute"), _hash_text("")],
            tokens.word_class,
        ),
        case=np.where(is_lead_in, CAPITALIZED, tokens.case),
        knowledge=lexicon_flags,
    )


def lessons(
    ordinary_words: frozenset[str], examples: pa.Table, chance: np.random.Generator
) -> Iterator[tuple[Sequences, np.ndarray]]:
    """Yield freshly augmented (features, tags) batches indefinitely from examples with ``tokens`` and ``marks``."""
    tokens = build_token_batch(examples["tokens"].combine_chunks(), ordinary_words)
    tags = annotations_to_tags(tokens, examples["marks"].to_pylist())
    while True:
        yield to_sequences(augment_tokens(tokens, tags, chance)), tags
