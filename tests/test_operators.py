"""Tests comparing the generic operators with brute-force results, with rows spread across multiple partitions."""

import random
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc_nulls_last,
    lit,
    when,
)

from brewline.operators import dates, frames, ordering, rules
from brewline.operators.joins import flag_matches
from brewline.operators.similarity import pairs_by_band, find_similar_peers
from tests.builders import START
from tests.support import final_plan, make_df, ordered_rows, rows, settings

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_union_aligns_columns_by_name(spark):
    feeds = {
        "a": make_df(spark, "x int, y int", [(1, 2), (1, 2)]),
        "b": make_df(spark, "z int, x int", [(3, 4)]),
    }
    assert rows(frames.union_with_label(feeds, "feed")) == [
        ("a", 1, 2, None),
        ("a", 1, 2, None),
        ("b", 4, None, 3),
    ]
    with pytest.raises(ValueError, match="no feeds"):
        frames.union_by_name([])


def test_select_dimension_columns_rejects_missing_columns(spark):
    with pytest.raises(ValueError, match="lacks y"):
        frames.select_dimension_columns(make_df(spark, "x int", [1]), ["x", "y"])


def test_split_top_n_breaks_ties_at_cutoff(spark):
    df = make_df(spark, "id int, value int", list(enumerate([5, None, 1, 5, 5])))
    top_df, remaining_df = frames.split_top_n(df, 2, [asc_nulls_last("value")], ["id"])
    assert (rows(top_df), rows(remaining_df)) == (
        [(0, 5), (2, 1)],
        [(1, None), (3, 5), (4, 5)],
    )


def test_expand_by_count_splits_large_counts_into_blocks(spark):
    counts = [None, -1, 0, 1, 3, 3, 4, 6, 10]
    expanded = frames.expand_by_count(
        make_df(spark, "n int", counts), "n", "seq", block=3
    )
    assert rows(expanded) == sorted(
        (n, seq) for n in counts if n for seq in range(1, n + 1)
    )


def test_rows_are_numbered_across_partitions(spark):
    values = random.Random(1).sample(range(10_000), 500)
    numbered = ordering.number_rows(
        make_df(spark, "v int", [*values, None]), [desc_nulls_last("v")]
    )
    assert ordered_rows(numbered) == list(
        enumerate([*sorted(values, reverse=True), None], start=1)
    )
    assert ordering.number_rows(make_df(spark, "v int", []), ["v"]).count() == 0


def test_ties_share_rank_across_partitions(spark):
    values = [7] * 200 + list(range(100))
    ranked = ordering.rank_rows(
        make_df(spark, "id int, v int", list(enumerate(values))), "v", "id"
    )
    assert rows(ranked) == [
        (key, v, 1 + sum(other > v for other in values)) for key, v in enumerate(values)
    ]


def test_running_totals_accumulate_across_partitions_for_skewed_key(spark):
    rng = random.Random(2)
    records = [
        (rng.choice("hhhhhabz"), step, rng.choice([None, -3, 1, 5]))
        for step in range(600)
    ]
    totals, expected = Counter(), []
    for key, step, amount in records:
        totals[key] += amount or 0
        expected.append((key, step, amount, totals[key]))
    df = make_df(spark, "key string, step int, amount int", records)
    assert rows(
        ordering.running_totals(df, ["key"], ["step"], {"total": col("amount")})
    ) == sorted(expected)


def test_rolling_counts_include_window_bounds_and_tied_timestamps(spark):
    rng, window = random.Random(3), timedelta(hours=5)
    offsets = [timedelta(0), timedelta(0), timedelta(microseconds=1)]
    events = [
        (
            rng.choice("hhhab"),
            START + timedelta(hours=rng.randrange(60)) + rng.choice(offsets),
        )
        for _ in range(400)
    ]
    expected = [
        (key, ts, count, sum(k == key and ts - window <= t <= ts for k, t in events))
        for (key, ts), count in Counter(events).items()
    ]
    counts_df = ordering.rolling_counts(
        make_df(spark, "key string, at timestamp", events), ["key"], "at", window
    )
    assert rows(counts_df) == sorted(expected)


def test_flag_matches_supports_aqe_skew_join(spark):
    skewed_df = spark.range(60_000).select(
        when(col("id") % 3 == 0, 7).otherwise(col("id")).alias("key"), "id"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    with settings(spark, skew_join_conf):
        flagged_df = flag_matches(
            skewed_df, make_df(spark, "key bigint", [7, 7, 8]), "key", "known"
        )
        counts_df = flagged_df.agg(count_if("known"), F.max("id"))
        assert "skew=true" in final_plan(counts_df)
        assert counts_df.first()[0] == 20_002


def test_null_rule_result_counts_as_violation(spark):
    checks = {"positive": col("v") > 0, "small": col("v") < 5, "any": lit(True)}
    audit = rules.audit_rows(make_df(spark, "v int", [1, -1, 9, None]), checks)
    assert rows(audit.good) == [(1,)]
    assert rows(audit.bad) == [(-1, "positive"), (9, "small"), (None, "positive,small")]
    assert rows(audit.violations) == [
        ("any", 4, 0),
        ("positive", 4, 2),
        ("small", 4, 2),
    ]


def test_policy_applies_first_matching_rule(spark):
    df = make_df(spark, "v int", [1, 6, 20, None])
    policy = [
        rules.PolicyRule("huge", "DENY", col("v") > 10),
        rules.PolicyRule("big", "ASK", col("v") > 5),
    ]
    expected = [
        (1, "ALLOW", None),
        (6, "ASK", "big"),
        (20, "DENY", "huge"),
        (None, "ALLOW", None),
    ]
    assert rows(rules.apply_policy(df, policy)) == expected
    with pytest.raises(ValueError, match="unknown decision"):
        rules.apply_policy(df, [rules.PolicyRule("odd", "MAYBE", lit(True))])


def test_date_dimension_accepts_holiday_dataframe(spark):
    new_year = date(2021, 1, 1)
    dim_date = dates.date_dimension(
        spark,
        new_year,
        date(2021, 1, 2),
        make_df(spark, "date date", [new_year, new_year]),
    )
    assert rows(dim_date) == [
        (20210101, new_year, 2021, 1, 1, 53, 5, "Fri", False, "winter", True),
        (20210102, date(2021, 1, 2), 2021, 1, 2, 53, 6, "Sat", True, "winter", False),
    ]
    assert (
        not dates.date_dimension(spark, new_year, new_year).first().is_us_public_holiday
    )


def test_holiday_dates_are_computed_for_given_year():
    days = [(day.month, day.day) for day in dates.holiday_dates(2027, 2027)]
    assert days == [(1, 1), (3, 28), (5, 31), (7, 4), (9, 6), (11, 25), (12, 25)]


def test_active_date_ranges_are_inclusive(spark):
    first, second, third = (date(2027, 1, day) for day in (1, 2, 3))
    ranges = [
        (1, None, None),
        (2, second, second),
        (3, third, first),
        (4, date(2028, 1, 1), None),
    ]
    days = dates.explode_active_days(
        make_df(spark, "id int, opened date, closed date", ranges),
        "opened",
        "closed",
        first,
        third,
    )
    assert rows(days.select("id", "date")) == [
        (1, first),
        (1, second),
        (1, third),
        (2, second),
    ]
    assert rows(
        dates.filter_active_rows(days, "date", start=third).select("id", "date")
    ) == [(1, third)]


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(3, 5)])
def test_find_similar_peers_matches_brute_force(spark, threshold):
    rng = random.Random(4)
    sets = [set(rng.sample(range(24), rng.randint(1, 20))) for _ in range(150)]
    # Add pairs that differ by more items than a core subset omits, and pairs too large to have core subsets.
    for offset, size, extra in (
        (100, 12, 3),
        (200, 16, 4),
        (300, 11, 3),
        (400, 64, 1),
        (500, 100, 25),
        (700, 100, 26),
    ):
        sets += [
            set(range(offset, offset + size)),
            set(range(offset, offset + size + extra)),
        ]

    def exact_jaccard(a: int, b: int) -> Fraction:
        return Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))

    set_ids = range(len(sets))
    df = make_df(
        spark,
        "id int, items array<int>",
        [(set_id, list(sets[set_id])) for set_id in set_ids],
    )
    matches = rows(find_similar_peers(df, "id", "items", threshold))
    assert [row[0] for row in matches] == [
        a
        for a in set_ids
        if any(a != b and exact_jaccard(a, b) >= threshold for b in set_ids)
    ]
    assert all(
        a != b
        and exact_jaccard(a, b) >= threshold
        and jaccard == float(exact_jaccard(a, b))
        for a, b, jaccard in matches
    )


def test_approximate_search_on_dense_sets_has_linear_comparisons_and_high_recall(spark):
    rng = random.Random(5)
    sets = [rng.sample(range(24), rng.randint(12, 16)) for _ in range(2000)]
    df = make_df(
        spark,
        "owner int, items array<int>, alone boolean",
        [(*entry, True) for entry in enumerate(sets)],
    )
    assert pairs_by_band(df, Fraction(4, 5), bands=20).count() < 2 * 20 * len(sets)

    bitmasks = [sum(1 << item for item in items) for items in sets]
    match_counts = [
        sum(5 * (a & b).bit_count() >= 4 * (a | b).bit_count() for b in bitmasks)
        for a in bitmasks
    ]
    expected_ids = {set_id for set_id, count in enumerate(match_counts) if count > 1}
    matched_ids = {
        row.owner
        for row in find_similar_peers(df, "owner", "items", exact=False).collect()
    }
    assert matched_ids <= expected_ids and len(matched_ids) >= 0.99 * len(expected_ids)


def test_exact_search_has_full_recall_for_small_vocabularies_and_large_sets(
    spark, monkeypatch
):
    monkeypatch.setattr("brewline.operators.similarity.BANDS_PER_ROUND", ())
    rng, sets = random.Random(6), []
    for vocab_size, sizes in [(40, range(12, 30))] * 300 + [(400, range(60, 130))] * 60:
        items = rng.sample(range(vocab_size), rng.choice(sizes))
        perturbed = {
            *items[rng.randrange(len(items) // 5 + 1) :],
            *rng.sample(range(vocab_size), len(items) // 6),
        }
        sets += [items, list(perturbed)]
    bitmasks = [sum(1 << item for item in items) for items in sets]
    match_counts = [
        sum(5 * (a & b).bit_count() >= 4 * (a | b).bit_count() for b in bitmasks)
        for a in bitmasks
    ]
    matches = rows(
        find_similar_peers(
            make_df(spark, "owner int, items array<int>", list(enumerate(sets))),
            "owner",
            "items",
        )
    )
    assert [row[0] for row in matches] == [
        set_id for set_id, count in enumerate(match_counts) if count > 1
    ]
    assert 0.3 < len(matches) / len(sets) < 0.95
