import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from brewline.llm.chunk_memo import (
    LONGEST_CHUNK,
    ChunkedTexts,
    ChunkCache,
    find_chunk_boundaries,
)
from brewline.llm.fill_in_middle import Sentinels, fill_in_middle, restore_text
from tests.llm.samples import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    random_text,
)

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)\S+\s*|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}


def make_chunked_texts(texts, cache):
    return ChunkedTexts(pa.array([text.encode() for text in texts], pa.binary()), cache)


def reference_fill_in_middle(doc_id, text, unit, sentinels):
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    split_draw_a, split_draw_b, fim_draw, order_draw = (
        int(digest[pos : pos + 8], 16) for pos in range(0, 32, 8)
    )
    if (
        not text
        or fim_draw % 100 >= 90
        or any(sentinel in text for sentinel in sentinels)
    ):
        return len(units), "plain", None, None, text
    start, end = sorted(
        draw % (len(units) + 1) for draw in (split_draw_a, split_draw_b)
    )
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    context = [sentinels.prefix + prefix, sentinels.suffix + suffix]
    form, context = (
        ("spm", context[::-1]) if order_draw % 100 < 20 else ("psm", context)
    )
    return (
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join([*context, sentinels.middle, middle]),
    )


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
@pytest.mark.parametrize(
    "options",
    [{}, {"capacity": 0}, {"digest": len}],
    ids=["usual", "forgetful", "colliding"],
)
def test_chunk_summaries_map_units_to_code_point_offsets(unit, options):
    rng = random.Random(1)
    cache = ChunkCache(unit, **options)
    passages = [
        "".join(rng.choices("ab é漢😀\n\t", k=size))
        for size in (0, 1, 2, 40, 700, 700, 3000)
    ] + ["😀" * 3000]
    for _ in range(20):
        texts = [
            "".join(rng.choices(passages, k=rng.randrange(4)))
            for _ in range(rng.randrange(1, 12))
        ]
        units_per_text, chunked = [
            re.findall(UNIT_PATTERNS[unit], text) for text in texts
        ], make_chunked_texts(texts, cache)
        assert chunked.n_units.tolist() == list(map(len, units_per_text))
        for fraction in (0, rng.random(), rng.random(), 1):
            counts = [round(fraction * len(units)) for units in units_per_text]
            expected = [
                len("".join(units[:count]))
                for units, count in zip(units_per_text, counts)
            ]
            assert chunked.code_points_in(np.array(counts)).tolist() == expected


def test_repeated_passage_hits_cache_regardless_of_offset():
    passage = random_text(1, 5000)
    cache = ChunkCache("code_point")
    n_chunks = (
        len(
            find_chunk_boundaries(
                np.frombuffer(passage.encode(), np.uint8), np.array([0, len(passage)])
            )
        )
        - 1
    )
    make_chunked_texts([passage], cache)
    assert cache.hits == 0
    make_chunked_texts([f"é{random_text(2, 77)}{passage} and more"], cache)
    assert n_chunks > 50 and cache.hits >= n_chunks - 3


def test_chunk_size_is_bounded_for_constant_input():
    assert (
        np.diff(
            find_chunk_boundaries(np.zeros(50_000, np.uint8), np.array([0, 50_000]))
        ).max()
        <= LONGEST_CHUNK
    )


@pytest.mark.parametrize(
    "unit, sentinels",
    [
        ("code_point", Sentinels()),
        ("word", Sentinels("[pre]", "[suf]", "§")),
        ("line", Sentinels()),
    ],
)
def test_edge_case_rows_match_reference_and_round_trip(spark, unit, sentinels):
    rng = random.Random(2)
    given = [
        (n, "".join(rng.choices("<PSM> é\n", k=n % 30))) for n in range(300)
    ] + edge_case_rows("a few\nwords")
    given += [
        (400, f"has {sentinels.middle} inside"),
        (401, random_text(1, 100_000).replace("7 ", "😀\n")),
    ]
    result = fill_in_middle(
        documents(spark, given).withColumn("form", lit("replaced")),
        unit,
        sentinels=sentinels,
    )
    assert_preserves_columns(result)
    actual = result.withColumn(
        "restored", restore_text(col("output"), col("form"), sentinels)
    ).collect()
    assert len(actual) == len(given) and {row.form for row in actual} == {
        "plain",
        "psm",
        "spm",
    }
    assert any(row.middle_chars == 0 for row in actual)
    for row in actual:
        example = (
            row.n_units,
            row.form,
            row.prefix_chars,
            row.middle_chars,
            row.output,
        )
        assert example == reference_fill_in_middle(
            row.doc_id, row.text or "", unit, sentinels
        )
        assert row.restored == (row.text or "")


def test_handles_empty_corpus(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "sentinels", [("p", "p", "m"), ("", "s", "m"), ("|p|", "s", "m"), ("ab", "bc", "d")]
)
def test_rejects_sentinels_that_can_overlap(spark, sentinels):
    with pytest.raises(ValueError, match="sentinel"):
        fill_in_middle(documents(spark, []), sentinels=Sentinels(*sentinels))
