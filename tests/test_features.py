"""Features before kickoff and the season-by-season model test, on small made-up seasons."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from touchline.plans.features import match_features, win_model_backtest

SETTLED = (
    "result_id bigint, season_year int, game_datetime timestamp_ntz, home_team string, away_team string, "
    "home_team_goals int, away_team_goals int, home_team_xg double, away_team_xg double"
)
UPCOMING = "competition_code string, position int, season string, game_datetime timestamp_ntz, home_team string, away_team string"
VALUED = "season string, player_id bigint, date timestamp_ntz, current_club_name string, market_value_in_eur bigint"


def test_equal_kickoffs_do_not_see_each_other(spark):
    first, second = dt.datetime(2024, 8, 10, 15), dt.datetime(2024, 8, 17, 3)
    settled = spark.createDataFrame(
        [
            (1, 2024, first, "A", "B", 2, 0, 1.5, None),
            (2, 2024, first, "C", "A", 1, 1, 0.5, 0.7),  # A is listed twice at one time
            (3, 2024, second, "B", "A", 0, 3, 0.2, 2.5),
            (4, 2023, first, "A", "B", 9, 9, 9.0, 9.0),  # another season
            (5, 2024, None, "A", "B", 9, 9, 9.0, 9.0),
        ],
        SETTLED,
    )
    upcoming = spark.createDataFrame([("X", i, "2024-2025", second, "A", None) for i in range(2)], UPCOMING)
    values = [("2024-2025", 7, first, "A", 50), ("2024-2025", 7, dt.datetime(2024, 8, 1), "A", 10), ("2024-2025", 8, second, "A", 99)]
    aliases = spark.createDataFrame([], "alias_id bigint, feed string, alias string, canonical string")
    rows = match_features(settled, upcoming, spark.createDataFrame(values, VALUED), aliases).collect()
    by_id = {r.result_id: r for r in rows if r.result_id}
    assert sorted(by_id) == [1, 2, 3, 4]
    none = (0, None, None, None, None, None, None)
    for i, value in ((1, 10.0), (4, None)):
        assert tuple(by_id[i][6:14]) == (*none, value) and by_id[i].away_played == 0
    # A won 2:0 and drew 1:1 six and a half days before; only values dated before kickoff count.
    record = (2, 2.0, 1.5, 0.5, pytest.approx(1.1), 0.5, 6.5, 50.0)
    assert by_id[3].outcome == "away" and tuple(by_id[3][14:22]) == record
    fixtures = [r for r in rows if r.result_id is None]
    assert len(fixtures) == 2 and all(tuple(r[5:14]) == (None, *record) and r.away_played == 0 for r in fixtures)


def log_loss(points, a, b):
    return sum(math.log1p(math.exp(-(a + b * x) if y else a + b * x)) for x, y in points) / len(points)


def test_backtest_fits_earlier_seasons_only(spark):
    rng = random.Random(8)
    points = {2020: [(1.0, 1), (2.0, 1), (-1.0, 0)], 2021: [], 2022: [], 2023: []}
    for year in (2021, 2022, 2023):
        for _ in range(60):
            x = rng.choice((-6.0, -1.0, -0.25, 0.0, 0.5, 5.0))
            points[year].append((x, int(rng.random() < 1 / (1 + math.exp(-0.3 - 1.2 * x)))))
    rows = [(year, x, y) for year, own in points.items() for x, y in own]
    results = [(i, year, y, 0) for i, (year, _, y) in enumerate(rows)] + [(900, 2020, None, 0), (901, 2019, 1, 0)]
    values = [(i, math.exp(x), 1.0) for i, (_, x, _) in enumerate(rows)] + [(900, 1.0, 1.0), (901, 0.0, 1.0)]
    found = win_model_backtest(
        spark.createDataFrame(results, "result_id bigint, season_year int, home_team_goals int, away_team_goals int"),
        spark.createDataFrame(values, "result_id bigint, home_value_before double, away_value_before double"),
    )
    found = {r.season_year: r for r in found.collect()}
    assert [(y, found[y].n_train, found[y].n_test) for y in sorted(found)] == [(2020, 0, 3), (2021, 3, 60), (2022, 63, 60), (2023, 123, 60)]
    assert (found[2020].log_loss, found[2020].baseline_log_loss) == (None, None)
    # 2020 is parted by value, so that no curve is the best one; its home-win rate is still a baseline.
    assert found[2021].log_loss is None
    assert found[2021].baseline_log_loss == pytest.approx(log_loss(points[2021], math.log(2), 0))
    for year in (2022, 2023):
        train = [p for y, own in points.items() if y < year for p in own]
        a, b, size = 0.0, 0.0, 1.0
        while size > 1e-9:  # a plain search downhill
            moves = [(a + size, b), (a - size, b), (a, b + size), (a, b - size)]
            best = min(moves, key=lambda c: log_loss(train, *c))
            if log_loss(train, *best) < log_loss(train, a, b):
                a, b = best
            else:
                size /= 2
        assert found[year].log_loss == pytest.approx(log_loss(points[year], a, b), abs=1e-6)
