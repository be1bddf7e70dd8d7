"""Small synthetic corpora for the tests."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that collide with the operators' internal columns, plus some that need quoting.
CLASHING_COLUMNS = [
    *"document _document _document_ _copy row point values origin position words key start end run owner".split(),
    *"_owner _source _plan _verdict draw digest order content seed rank lines weight path value number".split(),
    "a.b",
    "two words",
]


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=n_words)
    )


def edge_case_rows(text: str) -> list[tuple]:
    """Build rows from ``text`` that cover null, duplicate, shared and extreme IDs, and null, empty and blank texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, text),
        (9004, text),
        (9005, f"ÉÀ İ ß 😀 漢字 x\x00y z {text.upper()}"),
        (None, f"{text} without an id"),
        (None, None),
        (2**63 - 1, f"last {text}"),
        (-(2**63), "first"),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame with ``doc_id``, ``text``, the ``extra_schema`` columns and ``CLASHING_COLUMNS``."""
    docs = make_df(
        spark,
        ", ".join(filter(None, ["doc_id bigint, text string", extra_schema])),
        rows,
    ).repartition(3)
    return docs.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


def assert_preserves_columns(result: DataFrame) -> None:
    assert result.select(
        *[f"`{name}`" for name in CLASHING_COLUMNS]
    ).distinct().collect() == [("mine",) * len(CLASHING_COLUMNS)]


def spans(span_structs: Sequence) -> list[tuple[int, int]]:
    return [(span["start"], span["end"]) for span in span_structs]


def contiguous_spans(positions: set[int]) -> list[tuple[int, int]]:
    """Merge a set of positions into maximal ``[start, end)`` spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
