"""A hand-checked example through squad value, match_data and unplayed_games.

All team names, dates and values below are made up for the test; they
exercise the edge rules: valuations before the first season, the season start
at the first kickoff time, open-ended last season, null clubs, short squads
with a missing value, two spellings of one club, null join keys and the
first-listed matchday.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchline import jobs
from touchline.functions.default_aliases import default_alias_table
from touchline.plans import enriched, results, squads, stats, valuations
from touchline.sources.tables import FEED_TABLES, read_table, table_path

T = dt.datetime
RESULTS_SCHEMA = (
    "league string, season_year int, fetched_at timestamp_ntz, result_id bigint, datetime string, "
    "h struct<id:string,title:string,short_title:string>, a struct<id:string,title:string,short_title:string>, "
    "goals struct<h:string,a:string>, xG struct<h:string,a:string>"
)
STATS_SCHEMA = "League string, Date string, Time string, Season string, home_team string, away_team string, " + ", ".join(
    f"{c} double"
    for c in [
        "Home_Team_Shots", "Away_Team_Shots", "Home_Team_Shotsontarget", "Away_Team_Shotsontarget",
        "Home_Team_Possession", "Away_Team_Possession", "Home_Team_Fouls", "Away_Team_Fouls",
        "Home_Team_Offside", "Away_Team_Offside",
    ]
)
VALUATION_SCHEMA = (
    "player_id bigint, date timestamp_ntz, market_value_in_eur bigint, current_club_id bigint, "
    "current_club_name string, player_club_domestic_competition_id string"
)
FIXTURE_SCHEMA = (
    "response_id bigint, competition_code string, requested_at timestamp_ntz, http_status int, "
    "matches array<struct<id:bigint,utcDate:string,status:string,matchday:int,"
    "season:struct<startDate:string,endDate:string>,homeTeam:struct<id:bigint,name:string>,"
    "awayTeam:struct<id:bigint,name:string>>>"
)


def _team(name):
    return None if name is None else ("1", name, name[:3])


@pytest.fixture(scope="module")
def feeds(spark):
    fetch = {2023: T(2024, 6, 1), 2024: T(2024, 9, 1)}
    res = [
        (2023, 1, "2023-08-11 19:00:00", "Burnley", "Manchester City"),
        (2023, 2, "2024-05-19 15:00:00", "Arsenal", "Burnley"),
        (2024, 3, "2024-08-16 19:00:00", "Leeds", "Arsenal"),
        (2024, 4, "2024-08-17 14:00:00", "West Ham", "Arsenal"),
        (2024, 5, "2024-08-18 13:00:00", None, "Arsenal"),
    ]
    match_results = spark.createDataFrame(
        [("EPL", y, fetch[y], rid, d, _team(h), _team(a), ("1", "0"), ("1.5", "0.5")) for y, rid, d, h, a in res],
        RESULTS_SCHEMA,
    )

    def stat(league, date, home, away, shots):
        return (league, date, "15:00", "2023/24", home, away, float(shots), *([1.0] * 9))

    match_stats = spark.createDataFrame(
        [
            stat("Premier League", "2023-08-11", "Burnley", "Man City", 6),
            stat("Championship", "2024-05-19", "Arsenal", "Burnley", 7),
            stat("Premier League", "2024-08-16", "Leeds", "Arsenal", 9),
            stat("Premier League", "2024-08-18", None, "Arsenal", 4),
        ],
        STATS_SCHEMA,
    )
    vals = [
        (1, T(2023, 7, 1), 999, "Arsenal FC"),
        (1, T(2023, 9, 1), 50, "Arsenal FC"),
        (1, T(2024, 7, 1), 70, "Arsenal FC"),
        (2, T(2024, 8, 16), 30, "Arsenal FC"),
        (1, T(2024, 8, 17), 80, "Arsenal FC"),
        (3, T(2024, 9, 1), 10, "Leeds United"),
        (4, T(2024, 9, 1), 20, "West Ham United"),
        (5, T(2024, 9, 1), 40, "West Ham United FC"),
        (6, T(2023, 10, 1), 12, "Burnley FC"),
        (7, T(2023, 10, 1), None, "Burnley FC"),
        (8, T(2023, 10, 1), 500, None),
    ] + [(100 + i, T(2023, 10, 1), i, "Manchester City FC") for i in range(1, 26)]
    player_valuations = spark.createDataFrame([(p, d, v, 10, c, "GB1") for p, d, v, c in vals], VALUATION_SCHEMA)
    season = ("2024-08-16", "2025-05-25")
    fx = [
        (1, "2024-09-14T11:30:00Z", "SCHEDULED", 3, season, (1, "Arsenal FC"), (2, "Leeds United FC")),
        (2, "2024-09-07T11:30:00Z", "SCHEDULED", 2, season, (3, "Chelsea FC"), (1, "Arsenal FC")),
        (3, "2024-09-14T14:00:00Z", "SCHEDULED", 3, season, (4, "Burnley FC"), (3, "Chelsea FC")),
    ]
    fixture_responses = spark.createDataFrame([(1, "PL", T(2024, 9, 2), 200, fx)], FIXTURE_SCHEMA)
    competitions = spark.createDataFrame(
        [(1, "EPL", "Premier League", "PL", "England", [2023, 2024])],
        "competition_id bigint, results_league string, stats_league string, fixtures_code string, country string, seasons array<int>",
    )
    return dict(
        match_results=match_results,
        match_stats=match_stats,
        player_valuations=player_valuations,
        fixture_responses=fixture_responses,
        competitions=competitions,
        aliases=default_alias_table(spark),
    )


def _squad(feeds, **kw):
    clean = results.clean_results(feeds["match_results"])
    cal = valuations.season_calendar(clean)
    peaks = valuations.player_season_peaks(valuations.valuation_seasons(feeds["player_valuations"], cal))
    return squads.squad_value(peaks, feeds["aliases"], **kw)


def test_squad_value(feeds):
    got = sorted((r.season, r.team, r.avg_squad_value) for r in _squad(feeds).collect())
    assert got == sorted(
        [
            ("2023-2024", "Arsenal", 50.0),
            ("2023-2024", "Manchester City", 14.0),
            ("2023-2024", "Burnley", None),
            ("2024-2025", "Arsenal", 80.0),
            ("2024-2025", "Leeds", 10.0),
            ("2024-2025", "West Ham", 20.0),
            ("2024-2025", "West Ham", 40.0),
        ],
        key=str,
    )


def test_squad_value_options(feeds):
    skip = {(r.season, r.team): r.avg_squad_value for r in _squad(feeds, skip_nulls=True).collect()}
    assert skip[("2023-2024", "Burnley")] == 12.0
    clean = results.clean_results(feeds["match_results"])
    valued = valuations.valuation_seasons(feeds["player_valuations"], valuations.season_calendar(clean))
    pooled = squads.squad_value_alias_first(valued, feeds["aliases"]).collect()
    west_ham = [r.avg_squad_value for r in pooled if r.team == "West Ham"]
    assert west_ham == [30.0]


def test_match_data(feeds):
    clean = results.clean_results(feeds["match_results"])
    cstats = stats.clean_match_stats(feeds["match_stats"], feeds["competitions"], feeds["aliases"])
    rows = enriched.match_data(clean, cstats, _squad(feeds)).collect()
    got = sorted(
        ((r.home_team, r.away_team, r.home_team_shots, r.home_team_avg_squad_value, r.away_team_avg_squad_value) for r in rows),
        key=str,
    )
    assert got == sorted(
        [
            ("Burnley", "Manchester City", 6.0, None, 14.0),
            ("Arsenal", "Burnley", None, 50.0, None),
            ("Leeds", "Arsenal", None, 10.0, 80.0),
            ("West Ham", "Arsenal", None, 20.0, 80.0),
            ("West Ham", "Arsenal", None, 40.0, 80.0),
            (None, "Arsenal", 4.0, None, 80.0),
        ],
        key=str,
    )
    assert [f.name for f in enriched.match_data(clean, cstats, _squad(feeds)).schema.fields] == enriched.MATCH_DATA_COLUMNS


def test_new_valuations_count_in_the_same_session(spark, data_dir, tmp_path):
    """A job run again after new rows landed sees them."""
    folder = str(tmp_path)

    def land(name: str, df) -> None:
        df.write.mode("overwrite").parquet(table_path(folder, name))

    def values() -> dict:
        return {(r.season, r.team): r.avg_squad_value for r in jobs.squad_value(spark, folder).collect()}

    for name in FEED_TABLES:
        land(name, read_table(spark, f"{data_dir}/sf0.001", name))
    before = values()
    doubled = read_table(spark, f"{data_dir}/sf0.001", "player_valuations")
    land("player_valuations", doubled.withColumn("market_value_in_eur", F.col("market_value_in_eur") * 2))
    assert values() == {k: v and 2 * v for k, v in before.items()}
