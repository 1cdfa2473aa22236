"""Approximate aggregates stay inside their stated error against exact answers."""

from __future__ import annotations

import os

import pytest

from touchline import jobs


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_quantiles_rank_error(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    valued = jobs.valuation_seasons(spark, path).where("season IS NOT NULL AND market_value_in_eur IS NOT NULL")
    values: dict[str, list[int]] = {}
    for r in valued.select("season", "market_value_in_eur").collect():
        values.setdefault(r.season, []).append(r.market_value_in_eur)
    for r in jobs.approx_valuation_quantiles(spark, path).collect():
        xs = sorted(values[r.season])
        n = len(xs)
        assert r.n_values == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = xs.index(v) + 1
            hi = n - xs[::-1].index(v)
            # Some rank held by v lies within 1% of n of q * n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_distinct_players_error(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    vals = spark.read.parquet(os.path.join(path, "player_valuations.parquet"))
    exact = {r.current_club_name: r["count"] for r in vals.groupBy("current_club_name").count().collect()}
    distinct = {
        r.current_club_name: r.c
        for r in vals.where("player_id IS NOT NULL").select("current_club_name", "player_id").distinct()
        .groupBy("current_club_name").count().withColumnRenamed("count", "c").collect()
    }
    got = jobs.approx_distinct_players(spark, path).collect()
    assert len(got) == len(exact)
    within_5 = 0
    for r in got:
        assert r.n_rows == exact[r.current_club_name]
        truth = distinct.get(r.current_club_name, 0)
        if truth <= 100:
            assert r.players_estimate == truth
        err = abs(r.players_estimate - truth) / max(truth, 1)
        assert err <= 0.20
        within_5 += err <= 0.05
    assert within_5 >= 0.95 * len(got)
