"""Tests for extracting the seven report fields and custom fields from free text. All letters and people are fictional."""

import re
from statistics import fmean

import pytest

from brewline.plans.reports import queries
from brewline.plans.reports.custom_fields import extract_custom_fields
from brewline.plans.reports.mentions import parse_date
from brewline.plans.reports.prose import extract_from_prose, load_or_train_prose_model
from brewline.sources.warehouse import Warehouse
from tests import held_out_letters
from tests.support import (
    data_dir,
    create_data_folder,
    dirtiest_data_dir,
    evaluate,
    make_df,
    read_records,
    rows,
    utc,
)


@pytest.fixture(scope="module")
def location(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def mailed(spark, location):
    return queries.fault_letter_extract(spark, data_dir("sf0.01"), location).collect()


@pytest.fixture(scope="module")
def model(spark, location, mailed):
    return load_or_train_prose_model(
        Warehouse(spark, location, name="later_session"),
        lambda: pytest.fail("trained again"),
    )


def make_letters_df(spark, texts):
    records = [
        (letter_id, text, utc("2026-01-05")) for letter_id, text in enumerate(texts)
    ]
    return make_df(spark, "letter int, body string, received timestamp", records)


def test_date_without_year_resolves_to_latest_occurrence_as_of_upload(spark):
    texts = [
        "since 1/5.",
        "since 12/30",
        "on 2024-02-03",
        "on 2/3/2024",
        "since 13/45",
        "part 1/2/3",
        None,
    ]
    cases = [(text, utc("2026-01-05")) for text in texts]
    parsed = evaluate(spark, "t string, up timestamp", cases, parse_date("t", "up"))
    assert parsed == [
        "2026-01-05",
        "2025-12-30",
        "2024-02-03",
        "2024-02-03",
        None,
        None,
        None,
    ]


def test_parse_date_supports_month_names(spark):
    texts = [
        "March 3, 2025.",
        "on 3rd of march 2025",
        "Mar. 3 2025",
        "03.03.2025",
        "since March 3",
        "I may 3x it",
    ]
    parsed = evaluate(
        spark,
        "t string, up timestamp",
        [(t, utc("2026-01-05")) for t in texts],
        parse_date("t", "up"),
    )
    assert parsed == ["2025-03-03"] * 5 + [None]


LETTERS = {
    "Hi, this is Maria Garcia at Larkfen Quay. Machine ESM-0000003 shows PR-21 since March 3, 2025. "
    "The pressure drops during extraction. Thanks": (
        ("ESM-0000003", None, "PR-21", "The pressure drops during extraction."),
        ("Larkfen Quay", "Maria Garcia", "2025-03-03"),
    ),
    "Good evening,\nError WF-33 appeared on 12 June 2025 on our Kaldrix K40, serial ESM-0000127. Water pools "
    "under the drip tray. ESM-0000128 works fine.\nKind regards,\nT. Okafor": (
        ("ESM-0000127", "Kaldrix K40", "WF-33", "Water pools under the drip tray."),
        (None, "T. Okafor", "2025-06-12"),
    ),
    "My name is Wei Zhang and I work at Harbour Market. Unit XK-204, a Lunaro Duo, says E-55. It was installed on "
    "2024-01-09. The milk never gets hot.": (
        ("XK-204", "Lunaro Duo", "E-55", "The milk never gets hot."),
        ("Harbour Market", "Wei Zhang", None),
    ),
    "esm-0000042 at larkfen quay keeps flashing gr-14 since 12/30. the burrs lock up. cheers, priya patel": (
        ("esm-0000042", None, "gr-14", "the burrs lock up."),
        ("larkfen quay", "priya patel", "2025-12-30"),
    ),
    "": ((None,) * 4, (None,) * 3),
    None: ((None,) * 4, (None,) * 3),
}


def test_extracts_all_stated_fields_from_unseen_phrasings(spark, model):
    extracted = rows(extract_from_prose(make_letters_df(spark, LETTERS), model))
    assert [(row[1:5], row[5:]) for row in extracted] == list(LETTERS.values())


@pytest.mark.parametrize("has_links", [True, False])
def test_distractor_keywords_do_not_suppress_valid_values(spark, model, has_links):
    service_request = "Please send a technician for machine ESM-0000003"
    long_name = "Maria Teresa Fernanda Lucia Garcia Lopez"
    expected = {
        f"{service_request}, it shows PR-21 since March 3, 2025.": (
            3,
            "2025-03-03",
            None,
        ),
        "Our newly installed machine ESM-0000003 shows PR-21.": (3, None, None),
        "Machine ESM-0000004 is OK. Machine ESM-0000123 shows PR-21.": (
            123,
            None,
            None,
        ),
        f"My name is {long_name}. We have a PR-21 problem. Please check ESM-0000007.": (
            7,
            None,
            long_name,
        ),
    }
    model_variant = (
        model if has_links else model._replace(contexts=model.contexts.limit(0))
    )
    extracted = sorted(
        extract_from_prose(make_letters_df(spark, expected), model_variant).collect()
    )
    assert [
        (row.machine_id, row.fault_code, row.report_date, row.contact_name)
        for row in extracted
    ] == [
        (f"ESM-{machine:07}", "PR-21", day, contact)
        for machine, day, contact in expected.values()
    ]


def test_per_field_accuracy_on_held_out_letters(spark, model):
    annotations = [
        dict(re.findall(r"{(\w+):([^}]*)}", letter))
        for letter in held_out_letters.LETTERS
    ]
    texts = [
        re.sub(r"{\w+:([^}|]*)[^}]*}", r"\1", letter)
        for letter in held_out_letters.LETTERS
    ]
    extracted = sorted(
        extract_from_prose(make_letters_df(spark, texts), model).collect()
    )
    accuracy = {
        field: fmean(
            (row[field] or "") == labels.get(tag, "").split("|")[-1]
            for row, labels in zip(extracted, annotations)
        )
        for tag, field in held_out_letters.FIELDS.items()
    }
    assert min(accuracy.values()) >= 0.7, accuracy


def test_fault_letter_extraction_ignores_distractors(mailed):
    distractor_patterns = {
        "machine_id": r"(?:other machine,|need to check) (\S+),",
        "fault_code": r"(?:the old|year's) (\S+)",
        "contact_name": r"technician (.+?) knows|done by ([^.]+)",
    }
    bodies = {
        row["letter_id"]: row["body"] or ""
        for row in read_records(data_dir("sf0.01"), "fault_letters")
    }
    for field, pattern in distractor_patterns.items():
        matches = [
            (row, match[match.lastindex])
            for row in mailed
            for match in re.finditer(pattern, bodies[row.letter_id])
        ]
        single_mentions = [
            (row[field], distractor)
            for row, distractor in matches
            if bodies[row.letter_id].count(distractor) == 1
        ]
        assert (
            len(single_mentions) > 30
            and sum(value == distractor for value, distractor in single_mentions) <= 1
        )


def test_fault_letter_fields_match_registry(mailed):
    folder = data_dir("sf0.01")
    registry = {row["machine_id"]: row for row in read_records(folder, "machines")}
    assert len(mailed) == len(
        {row["letter_id"] for row in read_records(folder, "fault_letters")}
    )
    for column in ("machine_model", "location_name"):
        matched = [
            letter
            for letter in mailed
            if letter[column] and letter.machine_id in registry
        ]
        assert len(matched) >= 0.6 * len(mailed)
        assert sum(
            letter[column] == registry[letter.machine_id][column] for letter in matched
        ) >= 0.9 * len(matched)


def test_report_prose_fields_match_registry(spark, location):
    folder = data_dir("sf0.01")
    registry = {row["machine_id"]: row for row in read_records(folder, "machines")}
    letters = queries.report_prose_extract(spark, folder, location).collect()
    assert len(letters) > 20
    assert sum(None not in letter for letter in letters) >= 0.9 * len(letters)
    for column in ("machine_model", "location_name"):
        pairs = [
            (letter[column], registry.get(letter.machine_id, {}).get(column))
            for letter in letters
        ]
        assert sum(
            extracted == expected for extracted, expected in pairs
        ) >= 0.85 * len(letters)


def test_fault_letter_custom_fields_match_stated_values(spark):
    folder = dirtiest_data_dir()
    field_patterns = {
        "technician_name": r"done by ((?:\w\. |[^.\s]+ )*[^.\s]+)\.|your technician (.+?) knows the way",
        "last_service_date": r"last service was on (.+?)\.(?!\d)",
        "earlier_fault_code": r"not the old (\S+) problem|last year's (\S+) was fixed",
    }
    expected = {
        (row["letter_id"], name, match and match[match.lastindex])
        for row in read_records(folder, "fault_letters")
        for name, pattern in field_patterns.items()
        for match in [re.search(pattern, row["body"] or "", re.IGNORECASE)]
    }
    extracted = rows(queries.prose_custom_field_extract(spark, folder))
    assert set(extracted) == expected and len(extracted) == len(expected)


def test_custom_fields_are_extracted_independently_from_unseen_phrasings(
    spark, tmp_path
):
    technician, service, code = queries.HISTORY_FIELDS
    expected = {
        "The last repair was carried out by Ann van Lee. Regards, Bo Chan": {
            technician: "Ann van Lee"
        },
        "Technician Ann Lee came by. YOUR TECHNICIAN B. CHAN KNOWS THE WAY.": {
            technician: "Ann Lee"
        },
        "Send a technician to Larkfen Quay. It last worked on May 3. We have a PR-21 problem.": {},
        "Hello service team, it was installed on 1/2/2024. Last serviced on 4 May 2025.": {
            service: "4 May 2025"
        },
        "It shows PR-21, although the old WF-33 is gone.": {code: "WF-33"},
        "The gauge reads 8 bar. What we need is a new seal!": {
            "reading": "8 bar",
            "wish": "a new seal",
        },
        "Today the gauge only reads 6.5 bar, and the limit is 12 bar.": {
            "reading": "6.5 bar"
        },
        # These three letters are the only evidence that the last letter's phrasing refers to a reading.
        **{
            f"The gauge reads {n} bar. So, just {n} bar!": {"reading": f"{n} bar"}
            for n in range(3)
        },
        "So, just 7 bar!": {"reading": "7 bar"},
    }
    letters = [
        {"letter_id": key, "received_ts": utc("2026-01-05"), "body": body}
        for key, body in enumerate(expected)
    ]
    folder = create_data_folder(
        tmp_path,
        fault_letters=letters + read_records(data_dir("sf0.01"), "fault_letters"),
    )
    extra_fields = {
        "reading": ["The gauge reads [9.5 bar]."],
        "wish": ["What we need is [another pump]."],
    }
    extracted = rows(
        queries.prose_custom_field_extract(
            spark, folder, {**queries.HISTORY_FIELDS, **extra_fields}
        )
    )
    by_letter = [
        {name: value for key, name, value in extracted if key == letter_id and value}
        for letter_id in range(len(letters))
    ]
    assert dict(zip(expected, by_letter)) == expected
    assert rows(queries.prose_custom_field_extract(spark, folder, extra_fields)) == [
        row for row in extracted if row[1] in extra_fields
    ]


@pytest.mark.parametrize(
    "fields",
    [{}, {"a": []}, {"a": ["no value"]}, {"a": ["[alone]."]}, {"a": ["[1] or [2]"]}],
)
def test_custom_fields_require_valid_examples(spark, fields):
    with pytest.raises(ValueError, match="example"):
        extract_custom_fields(make_letters_df(spark, []), fields)
