"""Unit tests for calendar, money, demand, text and document column expressions."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, length, struct

from brewline.functions import calendar, demand, documents, text
from brewline.functions.columns import exact_sum
from brewline.functions.money import line_amounts
from tests.builders import pdf
from tests.support import evaluate, make_df, utc


def test_fiscal_year_is_labelled_by_end_year(spark):
    days = [date(2023, 5, 31), date(2023, 6, 1), None]
    assert evaluate(spark, "d date", days, calendar.fiscal_year("d")) == [
        2023,
        2024,
        None,
    ]
    assert evaluate(
        spark, "d date", days, calendar.fiscal_year("d", start_month=1)
    ) == [2023, 2023, None]


def test_timestamps_truncate_in_utc_before_and_after_epoch(spark):
    timestamps = [utc("2026-03-01 00:59:59.999999"), utc("1969-12-31 23:30")]
    truncated = struct(
        calendar.utc_hour("t"), calendar.utc_day("t"), calendar.utc_month("t")
    )
    assert [
        tuple(row.values())
        for row in evaluate(spark, "t timestamp", timestamps, truncated)
    ] == [
        (utc("2026-03-01"), date(2026, 3, 1), date(2026, 3, 1)),
        (utc("1969-12-31 23:00"), date(1969, 12, 31), date(1969, 12, 1)),
    ]


def test_parse_iso_date_accepts_only_valid_iso_dates(spark):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-29\r",
        "0000-01-01",
        "07/04/2024",
        None,
    ]
    assert (
        evaluate(spark, "t string", texts, calendar.parse_iso_date("t"))
        == [date(2024, 2, 29)] + [None] * 7
    )


def test_event_progress_has_no_upper_bound(spark):
    start, end = date(2020, 1, 11), date(2020, 1, 21)
    cases = [
        (date(2020, 1, 10), end),
        (start, end),
        (date(2020, 1, 31), end),
        (end, start),
        (end, None),
    ]
    assert evaluate(
        spark, "d date, e date", cases, calendar.event_progress("d", start, "e")
    ) == [None, 0, 2, 10, None]


def test_net_plus_vat_does_not_equal_gross(spark):
    amounts = array(*line_amounts("price", "cost", "tax", "n").values())
    cases = [(4.5, 1.1, 0.08625, 2), (4.5, None, -1.0, -1)]
    typical, edge_case = evaluate(
        spark, "price double, cost double, tax double, n int", cases, amounts
    )
    assert typical == pytest.approx([9.0, 2.2, 8.285386, 0.77625])
    assert edge_case == [-4.5, None, None, 4.5]


def test_missing_weekday_weights_fall_back_to_weekday_default(spark):
    tuesday = date(2026, 1, 6)
    cases = [
        (tuesday, [5.0, -2.0]),
        (tuesday, [5.0]),
        (tuesday, [5.0, None]),
        (tuesday, None),
        (None, [5.0]),
    ]
    factors = evaluate(
        spark, "d date, w array<double>", cases, demand.weekday_factor("d", "w")
    )
    assert factors == [-2.0, 1.0, 1.0, 1.0, None]


def test_growth_compounds_by_calendar_month(spark):
    days = [date(2009, 12, 31), date(2010, 1, 31), date(2011, 1, 1)]
    assert evaluate(spark, "d date", days, demand.growth_factor("d")) == pytest.approx(
        [1.0, 1.0, 1.126825]
    )


def test_launch_ramp(spark):
    open_date = date(2024, 1, 31)
    cases = [
        (date(2023, 12, 1), open_date, 6),
        (open_date, open_date, 6),
        (date(2024, 6, 1), open_date, 6),
    ]
    cases += [
        (open_date, None, 6),
        (open_date, open_date, 0),
        (open_date, open_date, None),
    ]
    factors = evaluate(
        spark, "d date, o date, m int", cases, demand.launch_ramp("d", "o", "m")
    )
    assert factors == pytest.approx([1, 1 / 6, 1, 1, 1, 1])


def test_shock_impact_peaks_on_start_date_and_is_clamped(spark):
    start = demand.SHOCK_START
    cases = [
        (date(2020, 2, 29), None),
        (start, None),
        (date(2020, 6, 9), None),
        (start, 5.0),
        (start, -5.0),
    ]
    factors = evaluate(
        spark,
        "d date, depth double",
        cases,
        demand.shock_factor("d", depth="depth", sigma=0),
    )
    assert factors == pytest.approx([1.0, 0.2, 0.514775, 0.1, 1.2])


def test_factors_are_null_for_null_date(spark):
    factors = array(
        demand.weekday_factor("d"),
        demand.season_factor("d"),
        demand.growth_factor("d"),
        demand.launch_ramp("d", date(2020, 1, 1), 6),
        demand.shock_factor("d"),
        length(calendar.season("d")),
    )
    assert evaluate(spark, "d date", [None], factors) == [[None] * 6]


def test_planned_volume_truncates_toward_zero(spark):
    cases = [(1, 1.0), (10, 0.99999999999), (-3, None), (None, 1.0), (2**31 - 1, 2.0)]
    volume = demand.planned_volume("base", demand.combine_factors(["factor"]))
    assert evaluate(spark, "base int, factor double", cases, volume) == [
        0,
        9,
        -2,
        None,
        None,
    ]


def test_phrases_match_on_ascii_word_boundaries(spark):
    texts = [
        "DROP \t\r\nTable x",
        "backdrop table",
        "drop table_1",
        "édrop tableé",
        "drop table",
        None,
    ]
    actual = evaluate(
        spark, "t string", texts, text.contains_phrase("t", ["drop table"])
    )
    assert actual == [True, False, False, True, False, None]


def test_parse_json_object_requires_single_valid_object(spark):
    valid = {
        '{"a": "x"}': "x",
        ' {"a": 1} ': None,
        "{}": None,
        '{"A": "x"}': None,
        '{"a": "y", "a": "z"}': "z",
    }
    invalid = [
        '{"a": "x"} tail',
        '{"a": "x"}{}',
        "{'a': 'x'}",
        '[{"a": "x"}]',
        '{"a": "x"',
        '"a"',
        "null",
        "",
        None,
    ]
    parsed = text.parse_json_object("t", "a string")
    result_col = struct(
        parsed.isNotNull().alias("valid"), text.json_string(parsed["a"]).alias("a")
    )
    actual = [
        tuple(row.values())
        for row in evaluate(spark, "t string", [*valid, *invalid], result_col)
    ]
    assert actual == [(True, value) for value in valid.values()] + [
        (False, None)
    ] * len(invalid)


def test_json_parsing_tolerates_duplicate_keys_in_other_fields(spark):
    texts = [
        '{"a":"A","b":{"k":1,"k":2}}',
        r'{"b" : "~x\\", "a" : "say \":\""}',
        '{"a": {"k": "v"}, "b": ""}',
    ]
    parsed = text.parse_json_object("t", "a string, b string")
    actual = evaluate(
        spark,
        "t string",
        texts,
        array(*[text.json_string(parsed[name]) for name in "ab"]),
    )
    assert actual == [["A", None], ['say ":"', "~x\\"], [None, ""]]

    layout = rb'{"document":{"elements":[{"content":"a","id":1,"id":2},"{\"content\":\"~no\"}",{"content":"b"}]}}'
    assert evaluate(
        spark, "c binary", [layout], documents.parse_layout_elements("c")
    ) == [["a", None, "b"]]


def test_exact_sum_ignores_nulls_and_preserves_precision(spark):
    assert evaluate(
        spark, "amount double", [1e17, 0.01, None, -1e17], exact_sum("amount")
    ) == [0.01]


@pytest.mark.parametrize("amount", [float("nan"), float("inf"), float("-inf"), 1e21])
def test_exact_sum_raises_on_non_finite_or_out_of_range_amount(spark, amount):
    with pytest.raises(SparkRuntimeException, match="to an exact total"):
        make_df(spark, "amount double", [1.0, amount]).agg(
            exact_sum("amount")
        ).collect()


def test_pdf_text_round_trips(spark):
    lines = ["Café (open) \\ closed", "", "carriage\rreturn\x85", "x" * 100_000]
    # The truncated and headerless files are deliberately corrupted for the test.
    files = [pdf(*lines), pdf(""), pdf(), pdf("cut")[:-8], pdf("headerless")[1:], b""]
    assert (
        evaluate(spark, "c binary", files, documents.pdf_text("c"))
        == ["\n".join(lines), ""] + [None] * 4
    )


def test_html_text_extracts_only_visible_text(spark):
    page = b'<SCRIPT a=1>"</p>"</script ><style>p{}</style><H1>A</h1>'
    page += b"<pre>b</pre><BR/>&amp;lt; <b>c</b> &nbsp;<p-x>1 < 2"
    texts = evaluate(spark, "c binary", [page, b"\xff"], documents.html_text("c"))
    assert texts == ["\nA\nb\n&lt; c &nbsp;1 < 2", None]


def test_layout_text_skips_elements_without_string_content(spark):
    elements = '[{"content": "a"}, {"content": null}, 7, ["x"], {"content": 1}, '
    elements += '{"content": ""}, null, {"content": "b"}]'
    layouts = [
        f'{{"document": {{"elements": {value}}}}}'.encode()
        for value in (elements, "[]", '"no"', "{}", "null")
    ]
    texts = evaluate(
        spark,
        "c binary",
        [*layouts, b"{}", b'{"document": 1}', b"\xff"],
        documents.layout_text("c"),
    )
    assert texts == ["a\n\nb", ""] + [None] * 6


def test_extract_labelled_value_uses_first_full_label_match(spark):
    texts = [
        "  mODEL  :  A: b \nModel: c",
        "Model:\nModel: c",
        "Old Model: a\nModel no: b",
        "Model:\ta\r",
        None,
    ]
    values = evaluate(
        spark, "t string", texts, documents.extract_labelled_value("t", "Model")
    )
    assert values == ["A: b", None, None, "\ta\r", None]
