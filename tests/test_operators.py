"""Operators against brute-force versions on small made-up rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.operators.asof import asof_backward, asof_carried
from touchline.operators.topk import top_k_array, top_k_mean

BASE = dt.datetime(2024, 1, 1)


def _brute_asof(left, right):
    out = []
    for lid, t in left:
        best = None
        if t is not None:
            for s, label in right:
                if s <= t and (best is None or s > best[0]):
                    best = (s, label)
        out.append((lid, best[1] if best else None))
    return sorted(out, key=str)


@settings(max_examples=8, deadline=None)
@given(
    lefts=st.lists(st.one_of(st.none(), st.integers(0, 2000)), min_size=0, max_size=30),
    starts=st.lists(st.integers(0, 2000), min_size=0, max_size=8, unique=True),
)
def test_asof_matches_brute_force(spark, lefts, starts):
    left = [(i, None if h is None else BASE + dt.timedelta(hours=h * 7)) for i, h in enumerate(lefts)]
    right = [(BASE + dt.timedelta(hours=h * 7), f"s{h}") for h in starts]
    ldf = spark.createDataFrame(left, "id int, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "start timestamp_ntz, label string")
    expected = _brute_asof(left, right)
    got = asof_backward(ldf, rdf, "t", "start", ["label"]).select("id", "label").collect()
    assert sorted(((r.id, r.label) for r in got), key=str) == expected


def test_asof_with_group_keys(spark):
    left = spark.createDataFrame(
        [("a", BASE + dt.timedelta(days=d)) for d in (0, 5, 10)] + [("b", BASE + dt.timedelta(days=3)), (None, BASE)],
        "g string, t timestamp_ntz",
    )
    right = spark.createDataFrame(
        [("a", BASE + dt.timedelta(days=1), 1), ("a", BASE + dt.timedelta(days=6), 2), ("b", BASE, 9)],
        "g string, start timestamp_ntz, n int",
    )
    got = asof_backward(left, right, "t", "start", ["n"], by=["g"]).collect()
    expected = [("a", 1, None), ("a", 6, 1), ("a", 11, 2), ("b", 4, 9), (None, 1, None)]
    assert sorted(((r.g, r.t.day, r.n) for r in got), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("span", ["year", "week"])
def test_carried_asof_equals_the_interval_join(spark, span):
    """One hot key with most rows, equal times on both sides, null keys and times, and payloads that are null."""
    rng = random.Random(3)

    def rows(n: int, days: int) -> list[tuple]:
        return [(rng.choice(["hot"] * 6 + ["a", "b", None]), BASE + dt.timedelta(days=rng.randrange(days)), i) for i in range(n)]

    left = spark.createDataFrame([*rows(400, 1500), ("a", None, -1), ("none", BASE, -2)], "g string, t timestamp_ntz, id int")
    unique = {(g, t): None if n % 7 == 0 else n for g, t, n in rows(150, 1400)}
    right = spark.createDataFrame([(*k, n) for k, n in unique.items()], "g string, start timestamp_ntz, n int")
    expected = asof_backward(left, right, "t", "start", ["n"], by=["g"])
    got = asof_carried(left, right, "t", "start", ["n"], by=["g"], span=span)
    assert got.columns == expected.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    with pytest.raises(ValueError, match="keys"):
        asof_carried(left, right, "t", "start", ["n"], by=[])


def test_carried_asof_takes_the_greatest_of_equal_times_and_shuffles_once(spark):
    left = spark.createDataFrame([("a", BASE + dt.timedelta(days=d)) for d in (0, 400)], "g string, t timestamp_ntz")
    right = spark.createDataFrame([("a", BASE, n) for n in (3, 9, None, 5)], "g string, start timestamp_ntz, n int")
    got = asof_carried(left, right, "t", "start", ["n"], by=["g"])
    assert [r.n for r in got.collect()] == [9, 9]
    assert "ReusedExchange" in got._jdf.queryExecution().executedPlan().toString()


def test_top_k_mean_equals_mean_of_top_array(spark):
    rows = [("hot", i, float(i % 97)) for i in range(3000)] + [("small", 1, 5.0), ("small", 2, None), ("nulls", 1, None)]
    df = spark.createDataFrame(rows, "club string, player int, v double")
    means = {r.club: r.m for r in top_k_mean(df, ["club"], "v", 23, "m").collect()}
    arrays = {r.club: r.a for r in top_k_array(df, ["club"], "v", 23, "a").collect()}
    assert arrays["hot"] == sorted([float(i % 97) for i in range(3000)], reverse=True)[:23]
    assert means["hot"] == sum(arrays["hot"]) / 23
    assert arrays["small"] == [5.0, None] and means["small"] is None
    assert means["nulls"] is None
    skip = {r.club: r.m for r in top_k_mean(df, ["club"], "v", 23, "m", skip_nulls=True).collect()}
    assert skip["small"] == 5.0 and skip["nulls"] is None and skip["hot"] == means["hot"]


@pytest.mark.parametrize("skip_nulls", [False, True])
def test_top_k_mean_by_step(spark, skip_nulls):
    rng = random.Random(5)
    rows = [("many", rng.choice((None, *range(9))), first, first + rng.randrange(-1, 6)) for first in range(1, 9) for _ in range(12)]
    rows += [("gap", 4, 2, 2), ("gap", None, 4, 5), ("gap", 6, 5, 5), ("never", 1, 3, 2)]
    df = spark.createDataFrame(rows, "club string, v bigint, step int, last int")
    expected = {}
    for club in ("many", "gap"):
        spans = [r for r in rows if r[0] == club and r[2] <= r[3]]
        for step in range(min(r[2] for r in spans), max(r[3] for r in spans) + 1):
            top = sorted((r[1] for r in spans if r[2] <= step <= r[3]), key=lambda v: (v is None, -(v or 0)))[:7]
            top = [v for v in top if v is not None] if skip_nulls else top
            expected[club, step] = sum(top) / len(top) if top and None not in top else None
    found = top_k_mean(df, ["club"], "v", 7, "m", skip_nulls, steps=("step", "last")).collect()
    assert len(found) == len(expected) and {(r.club, r.step): r.m for r in found} == expected


def test_array_mean(spark):
    from touchline.functions.arrays import array_mean

    df = spark.createDataFrame([([1, 2, 3],), ([],), ([4, None],), (None,)], "a array<bigint>")
    assert [r.m for r in df.select(array_mean("a").alias("m")).collect()] == [2.0, None, None, None]
