"""Tests for traces with multiple roots, orphan spans, cycles and deep nesting. Questions and answers are synthetic."""

import random

import pytest

from brewline.plans.catalog import load_sql_statement
from brewline.plans.traces import queries, ratings, spans
from tests.builders import span
from tests.support import assert_matches_sql, create_data_folder, make_df, rows, table


def make_edge_case_spans() -> list[dict]:
    rng = random.Random(10)
    outputs = [
        None,
        "",
        "PR-21 at 7.5 bar",
        "éPR-21, PRT-12345",
        "PR-215 x7.5 bar 1.2.3 bar",
        "17.5 bar pr-21",
    ]
    random_spans = [
        span(
            span_id,
            span_id % 40,
            rng.choice(
                [
                    None,
                    span_id - 40,
                    span_id - 40,
                    span_id - 80,
                    span_id + 40,
                    span_id,
                    span_id - 1,
                ]
            ),
            start=rng.choice([0, 0, 5, 70_000, -70_000]),
            end_ms=rng.choice([None, 3, 90_000]),
            state=rng.choice(["OK", "ERROR", "ERROR", None]),
            input=rng.choice([None, "question"]),
            output=rng.choice(outputs),
            tool=rng.choice(["", "search", f"tool{span_id}"]),
        )
        for span_id in range(320)
    ]
    nested_spans = [
        span(1000 + depth, 99, 999 + depth if depth else None, start=depth)
        for depth in range(70)
    ]
    return random_spans + random_spans[:30] + nested_spans


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return create_data_folder(
        tmp_path_factory.mktemp("traces"), trace_spans=make_edge_case_spans()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.trace_summary,
        queries.error_trace_causes,
        queries.span_waterfall,
        queries.tool_time_profile,
        queries.answer_grounding_check,
    ],
)
def test_queries_match_reference_sql_on_edge_case_traces(
    spark, folder, many_tasks, query
):
    assert_matches_sql(
        query(spark, folder),
        folder,
        load_sql_statement("brewline.plans.traces", query.__name__),
    )


def test_trace_summary_filters_by_state(spark, folder):
    assert {
        row.state
        for row in queries.trace_summary(spark, folder, state="ERROR").collect()
    } == {"ERROR"}


def test_vote_counts_use_custom_label_schema(spark):
    votes = [
        ("a", "tone", "Warm", "x"),
        ("a", "tone", "Warm", "y"),
        ("a", "tone", "Cold", None),
    ]
    votes += [(None, "tone", "warm", None), ("a", "?", "Warm", None)] + [
        (None, "tone", None, None)
    ] * 2
    assessments = [
        dict(zip(("reviewer", "name", "value", "comment"), row), trace_id=1)
        for row in votes
    ]
    counts_df = ratings.attach_assessments(
        make_df(spark, "trace_id bigint", [1, 2]),
        table(spark, "trace_assessments", assessments),
        {"tone": {"Warm": "warm", "Cold": "cold"}},
    )
    assert counts_df.columns == ["trace_id", "warm", "cold", "invalid"]
    assert rows(counts_df) == [(1, 1, 1, 3), (2, 0, 0, 0)]


@pytest.mark.parametrize(
    "children, own_ms",
    [
        ([(1010, 1070)] * 2, 40),
        (
            [
                (990, 1020),
                (1010, 1015),
                (1020, 1030),
                (1090, 1200),
                (1200, 1300),
                (1050, None),
            ],
            60,
        ),
    ],
)
def test_self_time_excludes_child_span_intervals(spark, children, own_ms):
    span_rows = [span(1, 1, None, 1000, end_ms=1100)]
    span_rows += [
        span(span_id, 1, 1, start, end_ms=end)
        for span_id, (start, end) in enumerate(children, 2)
    ]
    assert (
        spans.profile_tools(table(spark, "trace_spans", span_rows))
        .filter("tool = 'tool1'")
        .first()
        .own_ms
        == own_ms
    )


def test_rating_agreement_requires_distinct_reviewers(spark):
    def compute_agreement(*votes):
        assessments = [
            dict(zip(("trace_id", "reviewer", "value"), vote), name="answer_quality")
            for vote in votes
        ]
        return rows(
            ratings.rating_agreement(table(spark, "trace_assessments", assessments))
        )

    single_reviewer_votes = [(1, "a", "Good"), (1, "a", "Poor"), (1, None, "Good")]
    assert compute_agreement(*single_reviewer_votes) == []
    # Observed agreement is 0.5 for trace 1 and 1.0 for trace 2. Chance agreement over all six vote pairs is 1.5 / 6.
    result = compute_agreement(
        *single_reviewer_votes, (1, "b", "Good"), (2, "a", "Fair"), (2, "b", "Fair")
    )
    assert result == [("answer_quality", 4, 0.75, pytest.approx((0.75 - 0.25) / 0.75))]


def test_spans_in_same_millisecond_are_split_into_chunks(spark, many_tasks):
    span_rows = [
        span(0, 1, None),
        *[span(span_id, 1, 0, tool=f"t{span_id}") for span_id in range(1, 1000)],
    ]
    spans_df = table(spark, "trace_spans", span_rows * 2)
    assert (
        max(len(row.calls) for row in spans.collect_call_chunks(spans_df).collect())
        < 400
    )
    summary = spans.trace_summary(spans_df).first()
    assert (summary.span_count, summary.tools) == (
        1000,
        ",".join(f"t{span_id}" for span_id in range(1, 1000)),
    )
