"""Tests for report file parsing, extraction and search. All reports and letters are fictional."""

import math
import random
import re
import time
import zlib
from datetime import date

import pytest

from brewline.functions.documents import html_text
from brewline.operators.search import bm25_search
from brewline.plans.reports import parsing
from tests.builders import pdf, report_file
from tests.support import evaluate, make_df, rows, table


def files(spark, **contents):
    records = [
        report_file(name.replace("_", "."), content)
        for name, content in contents.items()
    ]
    return table(spark, "fault_report_files", records)


def test_unparseable_file_produces_error_row(spark):
    # The second text file is deliberately not UTF-8.
    files_df = files(
        spark,
        a_TXT=b" one\t\r\n\r\ntwo ",
        b_txt=b"\xff",
        c_PDF=pdf("", " x "),
        d_tmp=b"text",
        e_html=b"<p>",
    )
    assert rows(parsing.parse_documents(files_df)) == [
        ("a.TXT", 1, "one", None),
        ("a.TXT", 2, "two", None),
        ("b.txt", 0, None, "unreadable"),
        ("c.PDF", 1, "x", None),
        ("d.tmp", 0, None, "unsupported"),
        ("e.html", 0, None, "unreadable"),
    ]


def test_parse_documents_accepts_custom_decoder(spark):
    decoders = {".tmp": lambda content: content.cast("string")}
    assert rows(parsing.parse_documents(files(spark, d_tmp=b"text"), decoders)) == [
        ("d.tmp", 1, "text", None)
    ]


def test_decoder_runs_once_per_file_and_failures_are_isolated(spark, tmp_path):
    call_log = tmp_path / "calls"

    def decompress(content: bytes) -> str:
        with call_log.open("a") as log:
            log.write("x")
        return zlib.decompress(content).decode()

    # The second archive is deliberately corrupt.
    files_df = files(
        spark,
        a_z=zlib.compress(b"one\ntwo"),
        b_Z=b"junk",
        c_z=zlib.compress(b""),
        d_txt=b"plain",
    )
    parsed = rows(
        parsing.parse_documents(
            files_df.coalesce(1),
            {**parsing.DECODERS, ".z": parsing.FileDecoder(decompress)},
        )
    )
    assert parsed.pop(2)[3].startswith("unreadable: error('Error -3")
    assert [row[2:] for row in parsed] == [
        ("one", None),
        ("two", None),
        (None, "unreadable"),
        ("plain", None),
    ]
    assert call_log.read_text() == "xxx"


def test_malformed_html_parsing_matches_reference_and_runs_in_linear_time(spark):
    def reference_html_text(page: str) -> str:
        page = re.sub(
            r"(?is)<(script|style)(?=[\s/>])[^>]*>.*?</\1(?=[\s/>])[^>]*>", "", page
        )
        return re.sub(
            r"<[^>]*>",
            "",
            re.sub(r"(?i)</?(?:p|div|br|h1)(?=[\s/>])[^>]*>", "\n", page),
        )

    # All these pages are deliberately malformed.
    rng = random.Random(3)
    fragments = [
        "<script>",
        "</script>",
        "<STYLE a>",
        "</style >",
        "<script ",
        "</script ",
        "<p ",
        "<b>",
        "<",
        ">",
        "é",
    ]
    pages = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)]
    texts = evaluate(
        spark, "page binary", [page.encode() for page in pages], html_text("page")
    )
    assert texts == list(map(reference_html_text, pages))

    repeats, start_time = 100_000, time.monotonic()
    pages = [
        "<script>" * repeats + "a<style>b</style>",
        "<p " * repeats + "<style></style>",
        "<style>" + "</style " * repeats,
    ]
    texts = evaluate(
        spark, "page binary", [page.encode() for page in pages], html_text("page")
    )
    assert (
        texts == ["a", "<p " * repeats, "</style " * repeats]
        and time.monotonic() - start_time < 20
    )


def test_search_scores_by_bm25_and_breaks_ties_by_name(spark):
    records = [
        ("b", "Pump PR-21 pump"),
        ("a", "pump pr-21, PUMP"),
        ("c", "PR-22 valve"),
        ("d", ""),
        ("e", None),
    ]
    documents = make_df(spark, "name string, text string", records)
    pump_score = math.log(2) * 4.4 / (2 + 1.2 * (0.25 + 0.75 * 3 / 2))
    assert rows(
        bm25_search(
            documents, "name", "text", ["pump? Pump!", "?", "the valve or pump"], 2
        )
    ) == [
        (1, 1, "a", pytest.approx(pump_score)),
        (1, 2, "b", pytest.approx(pump_score)),
        (3, 1, "c", pytest.approx(math.log(1 + 3.5 / 1.5))),
        (3, 2, "a", pytest.approx(pump_score)),
    ]
    assert rows(bm25_search(documents.limit(0), "name", "text", ["pump"], 2)) == []
