import re

import pytest
from pyspark.sql.functions import lit

from brewline.llm.decontamination import find_contamination
from brewline.llm.phrase_index import build_index, search
from brewline.sources.scratch import snapshot
from tests.llm.samples import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    random_text,
    contiguous_spans,
    spans,
)
from tests.support import make_df, rows

ITEMS_SCHEMA = "item_id bigint, text string"


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_matching_words(text, item_text, ngram_size, slop):
    """Return the matched word positions by brute force, trying every n-gram of the item at every position in the text."""
    doc_words = words(text)
    item_words = words(item_text)
    hit_positions = set()
    for ngram in {
        tuple(item_words[pos : pos + ngram_size])
        for pos in range(max(len(item_words) - ngram_size + 1, 1))
    } - {()}:
        for start in (pos for pos, word in enumerate(doc_words) if word == ngram[0]):
            n_matched = 0
            for pos, word in enumerate(
                doc_words[start : start + len(ngram) + slop], start
            ):
                n_matched += word == ngram[n_matched]
                if n_matched == len(ngram):
                    hit_positions.update(range(start, pos + 1))
                    break
    return hit_positions


def test_postings_contain_all_term_positions(spark):
    index = build_index(
        make_df(
            spark, "doc_id bigint, text string", [(1, "To be, or_not"), (2, "to BÉ")]
        ).coalesce(1)
    )
    postings = rows(index.filter("term IS NOT NULL").select("term", "positions"))
    assert postings == [
        ("be", [1]),
        ("bÉ", [5]),
        ("not", [3]),
        ("or", [2]),
        ("to", [0, 4]),
    ]


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force(spark, slop):
    given = [(n, random_text(n, n % 60, vocabulary=5)) for n in range(120)]
    items = [(n, random_text(-n - 1000, n, vocabulary=5)) for n in (0, 1, 3, 5, 9)] + [
        (20, "w0 w0 w0"),
        (21, "absent w1"),
    ]
    index = snapshot(build_index(documents(spark, given), segment_bytes=2000))
    actual = {}
    for match in search(
        index, make_df(spark, ITEMS_SCHEMA, items), 5, slop, block_windows=4
    ).collect():
        actual.setdefault((match.document.doc_id, int(match.item_id)), set()).update(
            range(match.start, match.end)
        )
    expected = {
        (doc_id, item_id): find_matching_words(text, item_text, 5, slop)
        for doc_id, text in given
        for item_id, item_text in items
    }
    assert actual == {
        pair: hit_positions for pair, hit_positions in expected.items() if hit_positions
    }


def test_proximity_search_respects_word_order_and_document_boundaries(spark):
    given = [
        (1, "a b c"),
        (2, "x a b x c"),
        (3, "a x b x c"),
        (4, "b a c a"),
        (5, "b c"),
    ]
    index = build_index(make_df(spark, "doc_id bigint, text string", given).coalesce(1))
    matches = search(index, make_df(spark, ITEMS_SCHEMA, [(7, "a b c")]), slop=1)
    assert rows(matches.select("document.doc_id", "start", "end", "is_exact")) == [
        (1, 0, 3, True),
        (2, 1, 5, False),
    ]


def test_large_benchmark_does_not_add_index_scans(spark):
    index = snapshot(
        build_index(
            make_df(spark, "doc_id bigint, text string", [(1, random_text(7, 30))])
        )
    )
    scans = []
    index_folder = index.inputFiles()[0].rpartition("/")[0]

    def snapshot_spy(df):
        scans.append(any(file.startswith(index_folder) for file in df.inputFiles()))
        return snapshot(df)

    matches = search(
        index,
        make_df(spark, ITEMS_SCHEMA, [(n, random_text(n, 150)) for n in range(3000)]),
        store=snapshot_spy,
    )
    assert (
        rows(matches.select("item_id", "start", "end")) == [("7", 0, 30)]
        and sum(scans) == 2
    )


def test_rejects_non_integer_doc_ids(spark):
    with pytest.raises(TypeError, match="doc_id must be an integer"):
        find_contamination(
            make_df(spark, "doc_id string, text string", [("urn:a", "a")]),
            make_df(spark, ITEMS_SCHEMA, []),
        )


def test_flags_contamination_in_edge_case_rows(spark, many_tasks):
    passage = random_text(1, 13)
    items = [
        (10, f"intro {passage} outro"),
        (9, passage),
        (9, passage),
        (None, "first"),
        (3, None),
        (4, "?!"),
    ]
    given = [
        (1, f"{passage} {random_text(2, 247)}"),
        (2, f"{passage} {random_text(2, 248)}"),
        (3, passage.rpartition(" ")[0]),
    ]
    given += [(4, f"{random_text(3, 100_000)} {passage}"), *edge_case_rows(passage)]
    benchmark = make_df(spark, ITEMS_SCHEMA, items).repartition(2)
    result = find_contamination(
        documents(spark, given).withColumn("n_hit", lit("x")), benchmark
    )
    assert_preserves_columns(result)
    actual = result.collect()
    assert len(actual) == len(given)
    for row in actual:
        hit_positions = set().union(
            *[find_matching_words(row.text, item_text, 13, 0) for _, item_text in items]
        )
        assert (row.n_words, row.n_hit, spans(row.hit_spans)) == (
            len(words(row.text)),
            len(hit_positions),
            contiguous_spans(hit_positions),
        )
    results_by_id = {row.doc_id: (row.contaminated, row.item_ids) for row in actual}
    assert [results_by_id[n] for n in (1, 2, 3, 9001)] == [
        (True, ["10", "9"]),
        (False, ["10", "9"]),
        *[(False, [])] * 2,
    ]
    assert results_by_id[-(2**63)] == (True, [])


@pytest.mark.parametrize(
    "given, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_inputs_report_no_contamination(spark, given, items):
    result = find_contamination(
        documents(spark, given), make_df(spark, ITEMS_SCHEMA, items)
    )
    assert [row.contaminated for row in result.collect()] == [False] * len(given)
