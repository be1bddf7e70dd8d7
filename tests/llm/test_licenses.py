import random
import re
from difflib import SequenceMatcher

import pytest

from brewline.llm.license_templates import BASE_PHRASES, NOTICES
from brewline.llm.licenses import scan_licenses
from brewline.llm.queries import license_scan
from tests.llm.samples import documents, edge_case_rows, random_text, spans
from tests.support import data_dir, read_records, rows

NOTICE = dict(NOTICES)


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def test_base_phrases_match_brute_force_search(spark, tmp_path):
    data = [
        (row["doc_id"], row["text"])
        for row in read_records(data_dir("sf0.001"), "documents")
    ]
    data += [
        (5001, "cc by CC-BY cc cc by"),
        (5002, "submit license, mit licenses, écc by, gnu general public"),
    ]
    data += [(5003, f"{random_text(1, 100_000)} Apache\nLicense")]
    data += edge_case_rows("see the GNU General Public License; MIT_license")
    documents(spark, data).write.parquet(str(tmp_path / "documents.parquet"))

    expected = []
    phrases = [(label, words(phrase)) for label, phrase in BASE_PHRASES]
    for doc_id, text in data:
        tokens = words(text)
        positions = range(len(tokens))
        matches = [
            (i, label)
            for label, phrase in phrases
            for i in positions
            if tokens[i : i + len(phrase)] == phrase
        ]
        starts = [i for i, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(tokens),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    result = license_scan(spark, str(tmp_path)).collect()
    assert sorted((tuple(row)[:6] for row in result), key=repr) == sorted(
        expected, key=repr
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in result
    )
    assert all(row.score == (row.n_base > 0) for row in result)


def test_edited_notice_merges_adjacent_diagonals_into_one_span(spark, many_tasks):
    mit = [word.decode() for word in words(NOTICE["mit"])]
    edited = [*mit[:15], "three", "more", "words", *mit[15:40], *mit[42:]]
    fragmented = " ".join(
        f"{' '.join(mit[i : i + 20])} {random_text(i, 30)}"
        for i in range(0, len(mit), 20)
    )
    data = [
        (1, f"{random_text(1, 10)} {' '.join(edited)} {random_text(2, 10)}"),
        (2, fragmented),
        (3, " ".join(mit * 2)),
    ]
    actual = {
        row.doc_id: row for row in scan_licenses(documents(spark, data)).collect()
    }
    assert (spans(actual[1].spans), actual[1].labels) == (
        [(10, 10 + len(edited))],
        ["mit"],
    )
    assert actual[1].score == pytest.approx((len(mit) - 2) / len(edited))
    assert (actual[2].spans, actual[2].score) == ([], 0)
    assert spans(actual[3].spans) == [(0, len(mit)), (len(mit), 2 * len(mit))]


def test_distinguishes_notices_of_related_licenses(spark):
    data = [*enumerate(NOTICE.values()), (99, "Licensed under CC BY-NC 4.0.")]
    actual = rows(scan_licenses(documents(spark, data)).select("doc_id", "labels"))
    assert [labels for _, labels in actual] == [
        *[[label] for label in NOTICE],
        ["cc-by", "cc-by-nc"],
    ]


def test_detects_spdx_identifiers(spark):
    texts = [
        "// SPDX-License-Identifier: Apache-2.0",
        "license = 'GPL-3.0-or-later'",
        "LGPL-2.1-only",
        "Apache 2.4",
    ]
    actual = rows(
        scan_licenses(documents(spark, list(enumerate(texts)))).select(
            "doc_id", "labels"
        )
    )
    assert [labels for _, labels in actual] == [["apache"], ["gpl"], ["lgpl"], []]


def test_scores_match_reference_alignment_and_ties_keep_both_labels(spark):
    rng = random.Random(1)
    notice = [f"n{i}" for i in range(80)]
    edited_notices = []
    for _ in range(30):
        edited = list(notice)
        for offset in (60, 40, 20):
            edited[offset : offset + rng.randrange(4)] = ["other"] * rng.randrange(4)
        edited_notices.append(edited)
    docs = documents(
        spark, [(n, " ".join(edited)) for n, edited in enumerate(edited_notices)]
    )
    actual = sorted(
        scan_licenses(docs, [(label, " ".join(notice)) for label in "ab"]).collect()
    )
    for row, edited in zip(actual, edited_notices, strict=True):
        n_aligned = sum(
            block.size
            for block in SequenceMatcher(None, notice, edited).get_matching_blocks()
        )
        assert (row.labels, row.score) == (
            ["a", "b"],
            pytest.approx(n_aligned / max(len(notice), len(edited))),
        )


def test_handles_custom_templates_and_empty_corpus(spark):
    docs = documents(
        spark, [(1, "All rights reserved."), (2, "all rights are reserved")]
    )
    result = scan_licenses(docs, [("closed", "all rights reserved")])
    assert rows(result.select("doc_id", "labels")) == [(1, ["closed"]), (2, [])]
    assert scan_licenses(documents(spark, [])).collect() == []
