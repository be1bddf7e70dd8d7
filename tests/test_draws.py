"""Tests for deterministic hash-based sampling against a pure Python reference implementation."""

import math
import struct
from datetime import date
from itertools import accumulate

import pytest

from brewline.plans.demand.queries import (
    demand_plan,
    keyed_demand_jitter,
    what_if_demand_plan,
)
from brewline.plans.sales import queries
from tests.builders import calendar, line, store
from tests.support import create_data_folder, rows

DAY = date(2026, 1, 1)
UINT32_MASK = 0xFFFFFFFF
CUSTOMERS = [*range(-5, 1500), 2**63 - 1, -(2**63)]
MIXES = {
    1: [(7, 0.25), (8, None), (9, 0.25)],
    2: [(7, 2.0), (8, 1.0)],
    3: [(None, 0.5), (8, -0.25), (9, 0.5), (10, 0.0)],
    4: [],
}
NOISE = {1: None, 2: 0.0, 3: 0.3, 4: 9.0}
STORES = [
    store(
        key,
        noise_stddev=NOISE[key],
        product_mix=[{"product_key": p, "weight": w} for p, w in mix],
    )
    for key, mix in MIXES.items()
] + [store(5, close_date=date(2025, 1, 1))]
SALE_STORE_KEYS = [1, 2, 3, 4, 5, 2**62, None]
LINES = [
    line(
        None if key % 50 == 0 else DAY,
        store_key=SALE_STORE_KEYS[key % 7],
        customer_key=key,
        txn_seq=key % 997,
    )
    for key in CUSTOMERS + CUSTOMERS[:40]
] + [line(DAY)]


def murmur3(data: bytes, state: int) -> int:
    def rotate_left(word: int, bits: int) -> int:
        return (word << bits | word >> (32 - bits)) & UINT32_MASK

    for (block,) in struct.iter_unpack("<I", data):
        state ^= (
            rotate_left(block * 0xCC9E2D51 & UINT32_MASK, 15) * 0x1B873593 & UINT32_MASK
        )
        state = (rotate_left(state, 13) * 5 + 0xE6546B64) & UINT32_MASK
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & UINT32_MASK
    return state


def uniform(seed: int, *long_keys: int | None, then: int | None = None) -> float:
    state = 42
    for fmt, value in [*[("<q", key) for key in long_keys], ("<i", then), ("<i", seed)]:
        if value is not None:
            state = murmur3(struct.pack(fmt, value), state)
    signed_hash = state - (1 << 32) * (state >> 31)
    return signed_hash % (2**31 - 1) / (2**31 - 1)


def sort_nulls_last(records):
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return create_data_folder(
        tmp_path_factory.mktemp("draws"),
        fact_coffee_sales=LINES,
        dim_store=STORES,
        dim_date=calendar(DAY, date(2026, 3, 31)),
        dim_customer=[{"customer_key": key} for key in CUSTOMERS + CUSTOMERS[:9]],
    )


def test_sample_includes_all_lines_for_sampled_customers(spark, folder):
    keys = [row["customer_key"] for row in LINES if "customer_key" in row]
    expected = [(key, uniform(1, key)) for key in keys if uniform(1, key) < 0.1]
    assert rows(
        queries.keyed_customer_sample(spark, folder).select("customer_key", "draw")
    ) == sorted(expected)


def test_bucket_assignment_matches_reference(spark, folder):
    def get_bucket(key: int) -> int:
        draw = uniform(42, key)
        return (
            1
            if draw < 0.8
            else (
                2
                if draw < 0.95
                else 3 if draw < 0.99 else math.floor(2 * uniform(73, key) + 4)
            )
        )

    assert rows(queries.customer_bucket_assign(spark, folder)) == sorted(
        (key, get_bucket(key)) for key in CUSTOMERS
    )
    assert {get_bucket(key) for key in CUSTOMERS} == {1, 2, 3, 4, 5}


def test_tiered_pool_hashes_non_null_keys_and_returns_null_on_overflow(spark, folder):
    expected = []
    for row in LINES:
        keys = row["store_key"], row["date_key"]
        tier_draw, slot_draw = (
            uniform(seed, *keys, then=row["txn_seq"]) for seed in (4321, 9876)
        )
        slot = (
            int(slot_draw * 80) + 1 if tier_draw < 0.65 else int(slot_draw * 1920) + 81
        )
        pool_key = (row["store_key"] or 0) * 100_000 + slot
        expected.append(
            (*keys, row["txn_seq"], slot, pool_key if pool_key < 2**63 else None)
        )
    assert rows(queries.tiered_pool_assign(spark, folder)) == sort_nulls_last(expected)


def test_product_assignment_uses_cumulative_weights(spark, folder, many_tasks):
    def assign_product(store_key: int | None, customer_key: int) -> int | None:
        mix = MIXES.get(store_key) or [(11001, 0.5), (12001, 0.3), (16001, 0.2)]
        cum_weights = accumulate(weight or 0.0 for _, weight in mix)
        return next(
            (
                key
                for (key, _), bound in zip(mix, cum_weights)
                if bound >= uniform(1234, customer_key)
            ),
            mix[-1][0],
        )

    pairs = {
        (row["store_key"], row["customer_key"])
        for row in LINES
        if "customer_key" in row
    }
    assert rows(queries.weighted_product_assign(spark, folder)) == sort_nulls_last(
        (*pair, assign_product(*pair)) for pair in pairs
    )


def test_jitter_is_gaussian_and_clamped(spark, folder):
    actual = rows(keyed_demand_jitter(spark, folder))
    assert len(actual) == 4 * 90
    for store_key, date_key, factor in actual:
        u1, u2 = (uniform(seed, store_key, date_key) for seed in (1, 7920))
        z = math.sqrt(-2 * math.log(max(u1, 1e-10))) * math.cos(2 * math.pi * u2)
        assert factor == pytest.approx(
            min(max(1 + [0.05, 0.0, 0.3, 9.0][store_key - 1] * z, 0.1), 2.0)
        )


def test_what_if_plan_truncates_daily_volumes_before_summing(spark, tmp_path):
    days = calendar(DAY, date(2026, 1, 31))
    folder = create_data_folder(
        tmp_path, dim_store=[store(1, base_volume=7, noise_stddev=0.5)], dim_date=days
    )
    plan = rows(
        demand_plan(spark, folder).join(
            keyed_demand_jitter(spark, folder), ["store_key", "date_key"]
        )
    )
    scenarios = [
        (volume, int(7 * factor * noise * 0.9), int(7 * factor / 0.95 * 0.9))
        for *_, factor, volume, noise in plan
    ]
    assert rows(what_if_demand_plan(spark, folder, without="season_factor")) == [
        (1, 2026, *map(sum, zip(*scenarios)))
    ]
