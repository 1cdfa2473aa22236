"""Meetings of two teams: their record against each other and what became of listed fixtures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.names import recode_names


def head_to_head(settled: DataFrame) -> DataFrame:
    """Record of every pair of teams over all leagues, seasons and grounds.

    ``team_a`` is the lower name by code point, so a pair has one row. A team's
    match against itself is left out.
    """
    home_is_a = F.col("home_team") < F.col("away_team")
    goals_a = F.when(home_is_a, F.col("home_team_goals")).otherwise(F.col("away_team_goals"))
    goals_b = F.when(home_is_a, F.col("away_team_goals")).otherwise(F.col("home_team_goals"))
    meetings = settled.where(F.col("home_team") != F.col("away_team")).select(
        F.least("home_team", "away_team").alias("team_a"),
        F.greatest("home_team", "away_team").alias("team_b"),
        "season_year",
        "game_datetime",
        goals_a.alias("a"),
        goals_b.alias("b"),
    )
    return meetings.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_distinct("season_year").alias("seasons"),
        F.count_if(F.col("a") > F.col("b")).alias("team_a_wins"),
        F.count_if(F.col("a") == F.col("b")).alias("draws"),
        F.count_if(F.col("a") < F.col("b")).alias("team_b_wins"),
        F.sum("a").alias("team_a_goals"),
        F.sum("b").alias("team_b_goals"),
        F.max("game_datetime").alias("last_meeting"),
    )


def fixture_outcomes(listed: DataFrame, upserted: DataFrame, competitions: DataFrame, aliases: DataFrame) -> DataFrame:
    """The last listing of every fixture beside its played result, null where there is none.

    A result belongs to a fixture by competition, season and both team names, not
    by date, so a moved match is found too. Of several the latest counts.
    """
    kept = ["competition_code", "kickoff_utc", "status", "season_start", "home_team", "away_team"]
    order = F.struct("requested_at", "response_id", -F.col("position"))
    last = listed.where(F.col("fixture_id").isNotNull()).groupBy("fixture_id").agg(
        F.max_by(F.struct("requested_at", *kept), order).alias("l")
    )
    last = recode_names(last.select("fixture_id", "l.*"), ["home_team", "away_team"], aliases, "fixtures")
    codes = competitions.select(F.col("fixtures_code").alias("r_code"), F.col("results_league").alias("league")).distinct()
    played = (
        upserted.join(codes, "league")
        .groupBy("r_code", F.col("season_year").alias("r_year"), F.col("home_team").alias("r_home"), F.col("away_team").alias("r_away"))
        .agg(F.max(F.struct("game_datetime", "result_id", "home_team_goals", "away_team_goals")).alias("r"))
    )
    same = (
        (F.col("competition_code") == F.col("r_code"))
        & (F.year("season_start") == F.col("r_year"))
        & (F.col("home_team") == F.col("r_home"))
        & (F.col("away_team") == F.col("r_away"))
    )
    return last.join(played, same, "left").select(
        "fixture_id",
        "competition_code",
        F.col("requested_at").alias("last_listed_at"),
        "kickoff_utc",
        "status",
        "home_team",
        "away_team",
        "r.result_id",
        "r.game_datetime",
        "r.home_team_goals",
        "r.away_team_goals",
    )


# --- reference SQL (DuckDB) ----------------------------------------------------------


def head_to_head_sql(settled_sql: str) -> str:
    return f"""
WITH sides AS (
  SELECT home_team AS team_a, away_team AS team_b, home_team_goals AS a, away_team_goals AS b, season_year, game_datetime
  FROM ({settled_sql})
  UNION ALL
  SELECT away_team, home_team, away_team_goals, home_team_goals, season_year, game_datetime FROM ({settled_sql})
)
SELECT team_a, team_b, count(*) AS matches, count(DISTINCT season_year) AS seasons,
  count(*) FILTER (a > b) AS team_a_wins, count(*) FILTER (a = b) AS draws, count(*) FILTER (a < b) AS team_b_wins,
  CAST(sum(a) AS BIGINT) AS team_a_goals, CAST(sum(b) AS BIGINT) AS team_b_goals, max(game_datetime) AS last_meeting
FROM sides WHERE team_a < team_b GROUP BY team_a, team_b
"""


def fixture_outcomes_sql(ingest_sql: str, upsert_sql: str, alias_map_sql: str) -> str:
    return f"""
WITH am AS ({alias_map_sql}),
listed AS (
  SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY requested_at DESC, response_id DESC, position) AS rn
  FROM ({ingest_sql}) WHERE fixture_id IS NOT NULL
),
last AS (
  SELECT l.* EXCLUDE (home_team, away_team), coalesce(h.canonical, l.home_team) AS home_team,
    coalesce(a.canonical, l.away_team) AS away_team
  FROM listed l
  LEFT JOIN am h ON h.feed = 'fixtures' AND h.alias = l.home_team
  LEFT JOIN am a ON a.feed = 'fixtures' AND a.alias = l.away_team
  WHERE rn = 1
),
found AS (
  SELECT l.fixture_id, u.*, row_number() OVER (PARTITION BY l.fixture_id ORDER BY u.game_datetime DESC, u.result_id DESC) AS rn
  FROM last l JOIN ({upsert_sql}) u
    ON u.home_team = l.home_team AND u.away_team = l.away_team AND u.season_year = year(l.season_start)
   AND u.league IN (SELECT results_league FROM competitions c WHERE c.fixtures_code = l.competition_code)
)
SELECT l.fixture_id, l.competition_code, l.requested_at AS last_listed_at, l.kickoff_utc, l.status, l.home_team, l.away_team,
  f.result_id, f.game_datetime, f.home_team_goals, f.away_team_goals
FROM last l LEFT JOIN found f ON f.fixture_id = l.fixture_id AND f.rn = 1
"""
