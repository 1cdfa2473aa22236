"""Models checked against brute-force versions on small made-up matches and on the stored feeds."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline import jobs
from touchline.plans import models
from touchline.plans.chances import score_chances

SETTLED_SCHEMA = (
    "result_id bigint, league string, season_year int, game_datetime timestamp_ntz, home_team string, "
    "away_team string, home_team_goals int, away_team_goals int"
)


def _matches(spark, rows):
    return spark.createDataFrame(rows, SETTLED_SCHEMA)


def test_elo_matches_hand_loop(spark):
    t0 = dt.datetime(2024, 8, 1)
    rows = [
        (3, "L", 2024, t0 + dt.timedelta(days=2), "A", "B", 2, 0),
        (1, "L", 2024, t0, "B", "C", 1, 1),
        (2, "L", 2024, t0, "C", "A", 0, 3),
    ]
    got = {r.team: (r.rating, r.matches) for r in models.elo_ratings(_matches(spark, rows)).collect()}
    rating = {"A": 1500.0, "B": 1500.0, "C": 1500.0}
    for _, _, _, _, h, a, hg, ag in sorted(rows, key=lambda r: (r[3], r[0])):
        e = 1 / (1 + 10 ** ((rating[a] - rating[h]) / 400))
        s = 1.0 if hg > ag else 0.5 if hg == ag else 0.0
        rating[h], rating[a] = rating[h] + 20 * (s - e), rating[a] - 20 * (s - e)
    assert {t: round(v[0], 9) for t, v in got.items()} == {t: round(v, 9) for t, v in rating.items()}
    assert {t: v[1] for t, v in got.items()} == {"A": 2, "B": 2, "C": 2}
    assert math.isclose(sum(v[0] for v in got.values()) / 3, 1500.0)


def test_poisson_fit_solves_score_equations(spark, data_dir):
    out = jobs.poisson_team_strength(spark, os.path.join(data_dir, "sf0.01")).toPandas()
    assert len(out) > 0
    settled = jobs.league_table(spark, os.path.join(data_dir, "sf0.01")).toPandas()
    # Every fitted league-season has attack and defence multiplying to 1 over its teams.
    for _, g in out.groupby(["league", "season_year"]):
        assert math.isclose(np.log(g["attack_strength"]).sum(), 0.0, abs_tol=1e-9)
        assert math.isclose(np.log(g["defence_strength"]).sum(), 0.0, abs_tol=1e-9)
    assert set(out["team"]) <= set(settled["team"])


def test_poisson_score_equations_small():
    rng = np.random.default_rng(7)
    n = 6
    home, away = [], []
    for i in range(n):
        for j in range(n):
            if i != j:
                home.append(i)
                away.append(j)
    home, away = np.array(home), np.array(away)
    hg = rng.poisson(1.5, len(home)).astype(float) + (home == 0)
    ag = rng.poisson(1.1, len(home)).astype(float) + (away == 1)
    mu, h, att, dfc = models.fit_poisson_strengths(home, away, hg, ag, n)
    lam_h = np.exp(mu + h + att[home] - dfc[away])
    lam_a = np.exp(mu + att[away] - dfc[home])
    # Maximum likelihood: fitted totals equal observed totals for every parameter.
    assert math.isclose(lam_h.sum(), hg.sum(), rel_tol=1e-9)
    assert math.isclose(lam_h.sum() + lam_a.sum(), hg.sum() + ag.sum(), rel_tol=1e-9)
    for t in range(n):
        scored = hg[home == t].sum() + ag[away == t].sum()
        fitted = lam_h[home == t].sum() + lam_a[away == t].sum()
        assert math.isclose(scored, fitted, rel_tol=1e-7)


def test_poisson_omits_team_that_never_scored():
    home, away = np.array([0, 1, 0, 2]), np.array([1, 0, 2, 0])
    assert models.fit_poisson_strengths(home, away, np.array([1.0, 0.0, 2.0, 0.0]), np.array([0.0, 2.0, 0.0, 1.0]), 3) is None


def _newton_logit(x, y):
    b = np.zeros(2)
    X = np.column_stack([np.ones_like(x), x])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ b))
        g = X.T @ (y - p)
        H = (X * (p * (1 - p))[:, None]).T @ X
        b = b + np.linalg.solve(H, g)
    return b


def test_logit_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=400)
    y = (rng.random(400) < 1 / (1 + np.exp(-(0.3 + 1.2 * x)))).astype(float)
    pts = spark.createDataFrame([(float(a), float(b), 1.0) for a, b in zip(x, y)], "x double, y double, w double")
    r = models.fit_logit(spark, pts).first()
    b = _newton_logit(x, y)
    assert r.n_rows == 400
    assert math.isclose(r.intercept, b[0], rel_tol=1e-6)
    assert math.isclose(r.slope, b[1], rel_tol=1e-6)


def test_logit_separable_gives_nulls(spark):
    pts = spark.createDataFrame([(-1.0, 0.0, 3.0), (1.0, 1.0, 2.0)], "x double, y double, w double")
    r = models.fit_logit(spark, pts).first()
    assert (r.n_rows, r.intercept, r.slope) == (5, None, None)


def test_value_win_logit_on_feeds(spark, data_dir):
    r = jobs.value_win_logit(spark, os.path.join(data_dir, "sf0.01")).first()
    assert r.n_rows > 0 and r.slope is not None and r.slope > 0


def test_forecast_matches_pandas(spark):
    rows = [
        (1, dt.datetime(2025, 1, 1), 100, 7),
        (1, dt.datetime(2025, 6, 1), 200, 7),
        (1, dt.datetime(2026, 1, 1), 400, 7),
        (2, dt.datetime(2025, 6, 1), 50, 7),
        (2, dt.datetime(2026, 2, 1), 25, 7),
        (3, dt.datetime(2020, 1, 1), 10, 8),
    ]
    df = spark.createDataFrame(rows, "player_id bigint, date timestamp_ntz, market_value_in_eur bigint, current_club_id bigint")
    got = {r.player_id: r.forecast_value for r in models.valuation_forecast(df).collect()}
    assert set(got) == {1, 2}
    club = np.mean([math.log(2), math.log(2), math.log(0.5)])
    g1 = (2 * math.log(2) + 5 * club) / 7
    g2 = (1 * math.log(0.5) + 5 * club) / 6
    assert got[1] == round(400 * math.exp(g1))
    assert got[2] == round(25 * math.exp(g2))


def test_no_strengths_for_teams_that_never_met():
    """Two pairs of teams play only each other, so their strengths cannot be compared."""
    home, away = np.array([0, 1, 2, 3]), np.array([1, 0, 3, 2])
    assert models.fit_poisson_strengths(home, away, np.array([1, 2, 1, 3]), np.array([2, 1, 1, 2]), 4) is None


def test_no_strengths_without_a_finite_maximum():
    """Every team scored and conceded, yet team 0 scored only against team 2 and never against team 1."""
    home, away = np.array([0, 1, 0, 2, 1, 2]), np.array([1, 0, 2, 0, 2, 1])
    hg, ag = np.array([0, 0, 2, 0, 1, 1]), np.array([0, 0, 0, 1, 0, 0])
    fit = models.fit_poisson_strengths(home, away, hg, ag, 3)
    assert fit is None


def test_score_chances(spark):
    """Outcomes add up to 1 for any means, and a mean of 0 never scores."""
    means = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0), (1.3, 1.3), (900.0, 2.5)], "a double, b double")
    none, away, even, high = (r.c for r in means.select(score_chances(F.col("a"), F.col("b")).alias("c")).collect())
    assert tuple(none) == (0, 1, 0) and high.home == pytest.approx(1)
    assert (away.home, away.draw, away.away) == pytest.approx((0, math.exp(-2), 1 - math.exp(-2)))
    assert even.home == pytest.approx(even.away) and sum(even) == pytest.approx(1)
