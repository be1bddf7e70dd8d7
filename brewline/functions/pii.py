"""Regex patterns for detecting personally identifiable information (PII)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, when

from brewline.functions.columns import ColumnOrLiteral, as_column, true_condition_names
from brewline.functions.text import WORD_END, WORD_START


@dataclass(frozen=True)
class PiiKind:
    """A PII type and its regex. ``clue`` is a substring prefilter: the regex only runs on texts that contain it."""

    name: str
    plural: str
    pattern: str
    clue: str = ""

    @property
    def tag(self) -> str:
        return f"[{self.name.upper()}]"

    def found_in(self, text: Column) -> Column:
        return text.contains(self.clue) & text.rlike(self.pattern)

    def count_in(self, text: Column) -> Column:
        return when(
            text.contains(self.clue), regexp_count(text, lit(self.pattern))
        ).otherwise(0)


_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
# Checking for a digit first avoids the slower lookbehind at nearly every position.
_NUMBER_START = rf"(?=\d){WORD_START}"
_AREA_CODE = rf"(?:\(\d{{3}}\) |{WORD_START}\d{{3}}-)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"

# Anchor email matches to the start of a run of local-part characters or the end of the previous match.
# This finds the same addresses as an unanchored search but takes linear time on long runs.
EMAIL = PiiKind(
    "email",
    "emails",
    rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}",
    "@",
)
CARD = PiiKind(
    "card", "cards", rf"{_NUMBER_START}\d{{4}}(?:[ -]?\d{{4}}){{3}}{WORD_END}"
)
SSN = PiiKind("ssn", "ssns", rf"{_NUMBER_START}\d{{3}}-\d{{2}}-\d{{4}}{WORD_END}", "-")
PHONE = PiiKind(
    "phone",
    "phones",
    rf"(?=[+(\d])(?:\+\d )?{_AREA_CODE}\d{{3}}-\d{{4}}{WORD_END}",
    "-",
)
IP = PiiKind("ip", "ips", rf"{_NUMBER_START}(?:{_OCTET}\.){{3}}{_OCTET}{WORD_END}", ".")

PII_KINDS = (EMAIL, CARD, SSN, PHONE, IP)

# English stop words that are never part of a name, followed by street suffixes and unit designators.
FUNCTION_WORDS = (
    "a|about|after|all|an|and|any|are|as|at|be|because|been|before|but|by|could|did|does|down|each|every|for|from|had|"
    "has|have|her|here|him|his|how|i|if|in|into|is|it|its|me|my|no|not|of|on|one|or|our|over|per|please|she|should|"
    "that|the|their|them|then|there|these|they|this|to|up|us|was|we|were|what|when|where|which|who|why|with|would|"
    "you|your"
)
STREET_WORDS = (
    "street|st|avenue|ave|boulevard|blvd|road|rd|lane|ln|drive|dr|court|ct|place|pl|way|close|terrace|crescent|"
    "square|parkway|pkwy|highway|hwy|circle|alley|gardens|grove|mews"
)
UNIT_WORDS = "apartment|apt|flat|suite|ste|unit|floor"
# Surname particles and common given names, including names that are also English words.
NAME_PARTICLES = "al|bin|da|de|del|den|der|di|dos|du|el|ibn|la|le|ter|van|von"
GIVEN_NAMES = frozenset("""
    adam ahmed alan alex ali alice amanda amber amy ana andrew angela ann anna anthony april barbara ben bill bob brian
    carlos carol charles chris christopher cliff daisy dan daniel david dawn dean don drew earl edward elena elizabeth
    emily emma eric eve faith fatima frank gary gene george grace grant guy hans harry hazel heather helen henry holly
    hope hunter iris ivan ivy jack jacob jade james jane jason jean jennifer jessica jim joe john jose joseph joshua joy
    juan julia june karen kate kevin kim laura lee lily linda lisa luis maria mark mary mason matt matthew max may
    michael michelle mike miles mohammed nancy nick noah olga olive olivia omar pat patricia patrick paul pearl penny
    peter pierre rachel ray rebecca rich richard rob robert robin rose ruby ryan sam sandra sandy sarah scott sofia
    stephen steve steven sue susan thomas tim tom victor violet wade will william
    """.split())

# A postal address: house number and street or a PO box, with an optional unit, town and US or UK postal code.
# Less accurate than the five patterns above.
_UNIT = rf"(?:(?i:{UNIT_WORDS})\.? #?|#)\d{{1,4}}[A-Za-z]?"
_PLACE_WORD = rf"(?!(?i:{FUNCTION_WORDS}){WORD_END})(?:[NSEW]\.|\d+(?:st|nd|rd|th)|\p{{L}}[\p{{L}}'’-]*+)"
_STREET = rf"\d{{1,5}}[A-Za-z]? (?:{_PLACE_WORD} ){{1,3}}(?i:{STREET_WORDS})(?: [NS][EW])?{WORD_END}"
_BOX = r"(?i:p\.? ?o\.? box) \d+"
_POSTAL_CODE = r"(?i:(?:[a-z]{2} )?\d{5}(?:-\d{4})?|[a-z]{1,2}\d[a-z\d]? \d[a-z]{2})"
_TOWN = rf"(?:\.?,\s|\s)(?:{_PLACE_WORD},? ){{1,3}}{_POSTAL_CODE}|,(?: (?=\p{{Lu}}){_PLACE_WORD}){{1,2}}"
ADDRESS = PiiKind(
    "address",
    "addresses",
    rf"{WORD_START}(?:{_UNIT},? )?(?:{_STREET}|{_BOX})(?:\.?,? {_UNIT})?(?:{_TOWN})?{WORD_END}",
)


def detect_pii_kinds(
    text: ColumnOrLiteral, kinds: Sequence[PiiKind] = PII_KINDS
) -> Column:
    """Return the comma-separated PII types found in ``text``, or null if there are none."""
    return true_condition_names(
        {kind.name: kind.found_in(as_column(text)) for kind in kinds}
    )
