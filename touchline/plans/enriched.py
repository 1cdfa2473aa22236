"""The two published tables, ``match_data`` and ``unplayed_games``, and views over them.

``match_data`` is cleaned results, left-joined to the statistics on (date,
home, away) with null matching null, then to the squad values once per side.
The squad-value table is small (one row per season and club spelling); it is
broadcast after a row-count check, and the statistics join shuffles both
sides on the three keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.lookup import null_safe_left_join, role_lookup
from touchline.plans.results import CLEAN_RESULTS_COLUMNS
from touchline.plans.stats import STAT_COLUMNS

JOIN_KEYS = ["game_date", "home_team", "away_team"]
VALUE_COLUMNS = ["home_team_avg_squad_value", "away_team_avg_squad_value"]
MATCH_DATA_COLUMNS = [*CLEAN_RESULTS_COLUMNS, *STAT_COLUMNS, *VALUE_COLUMNS]
UNPLAYED_COLUMNS = [
    "season",
    "game_datetime",
    "game_date",
    "game_time",
    "home_team",
    "away_team",
    *VALUE_COLUMNS,
]


def results_with_stats(clean_results: DataFrame, clean_stats: DataFrame, null_safe: bool = True) -> DataFrame:
    """Each result with every statistics row of the same date and teams (one null row when none)."""
    joined = null_safe_left_join(clean_results, clean_stats.select(*JOIN_KEYS, *STAT_COLUMNS), JOIN_KEYS, null_safe)
    return joined.select(*CLEAN_RESULTS_COLUMNS, *STAT_COLUMNS)


def with_squad_values(matches: DataFrame, squad_values: DataFrame) -> DataFrame:
    """Both teams' season squad values; repeated (season, team) keys multiply rows."""
    dim = squad_values.select("season", "team", "avg_squad_value")
    return role_lookup(
        matches,
        dim,
        shared_keys=["season"],
        dim_key="team",
        value="avg_squad_value",
        roles={"home_team": "home_team_avg_squad_value", "away_team": "away_team_avg_squad_value"},
    )


def match_data(clean_results: DataFrame, clean_stats: DataFrame, squad_values: DataFrame) -> DataFrame:
    """Played matches with their statistics and both squad values, in the published column order."""
    return with_squad_values(results_with_stats(clean_results, clean_stats), squad_values).select(*MATCH_DATA_COLUMNS)


def unplayed_games(upcoming: DataFrame, squad_values: DataFrame) -> DataFrame:
    """Next-matchday fixtures with both squad values; a season without results yet gives nulls."""
    return with_squad_values(upcoming, squad_values).select(*UNPLAYED_COLUMNS)


def match_data_coverage(clean_results: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per season: result rows, enriched rows, and enriched rows lacking statistics or values."""
    res = clean_results.groupBy("season").agg(F.count(F.lit(1)).alias("results_rows"))
    no_stats = F.lit(True)
    for c in STAT_COLUMNS:
        no_stats = no_stats & F.col(c).isNull()
    out = enriched.groupBy("season").agg(
        F.count(F.lit(1)).alias("output_rows"),
        F.count_if(no_stats).alias("without_stats"),
        F.count_if(F.col("home_team_avg_squad_value").isNull()).alias("without_home_value"),
        F.count_if(F.col("away_team_avg_squad_value").isNull()).alias("without_away_value"),
    )
    joined = res.join(out.withColumnRenamed("season", "__s"), res["season"].eqNullSafe(F.col("__s")), "left")
    return joined.select(
        "season",
        "results_rows",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["output_rows", "without_stats", "without_home_value", "without_away_value"]],
    )


def team_sides(enriched: DataFrame) -> DataFrame:
    """``match_data`` unpivoted to one row per team side, with that side's own columns."""
    sides = []
    for side, other in (("home", "away"), ("away", "home")):
        sides.append(
            enriched.select(
                "season",
                F.col(f"{side}_team").alias("team"),
                F.col(f"{side}_team_goals").alias("goals"),
                F.col(f"{side}_team_xg").alias("xg"),
                F.col(f"{side}_team_shots").alias("shots"),
                F.col(f"{side}_team_shotsontarget").alias("shots_on_target"),
                F.col(f"{side}_team_possession").alias("possession"),
                F.col(f"{side}_team_fouls").alias("fouls"),
                F.col(f"{side}_team_offside").alias("offsides"),
            )
        )
    return sides[0].unionByName(sides[1])


def team_season_stats(enriched: DataFrame) -> DataFrame:
    """Per season and team: rows as written and the mean of each non-null statistic."""
    return (
        team_sides(enriched)
        .where(F.col("team").isNotNull())
        .groupBy("season", "team")
        .agg(
            F.count(F.lit(1)).alias("team_rows"),
            F.avg("shots").alias("avg_shots"),
            F.avg("shots_on_target").alias("avg_shots_on_target"),
            F.avg("possession").alias("avg_possession"),
            F.avg("fouls").alias("avg_fouls"),
            F.avg("offsides").alias("avg_offsides"),
        )
    )


def shot_conversion(enriched: DataFrame) -> DataFrame:
    """Goals per shot on target and xG per shot, over sides with all four figures known."""
    s = team_sides(enriched).where(
        F.col("goals").isNotNull() & F.col("xg").isNotNull() & F.col("shots").isNotNull() & F.col("shots_on_target").isNotNull()
    )
    agg = s.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("sides"),
        F.sum("goals").cast("bigint").alias("goals"),
        F.sum("shots").alias("shots"),
        F.sum("shots_on_target").alias("shots_on_target"),
        F.sum("xg").alias("xg"),
    )
    return agg.select(
        "season",
        "team",
        "sides",
        "goals",
        "shots",
        "shots_on_target",
        "xg",
        F.when(F.col("shots_on_target") != 0, F.try_divide(F.col("goals"), F.col("shots_on_target"))).alias("goals_per_shot_on_target"),
        F.when(F.col("shots") != 0, F.try_divide(F.col("xg"), F.col("shots"))).alias("xg_per_shot"),
    )


def value_gap_outcomes(enriched: DataFrame) -> DataFrame:
    """Outcome counts by the clamped base-2 log of the home-to-away squad value ratio."""
    rows = enriched.where(
        F.col("home_team_goals").isNotNull()
        & F.col("away_team_goals").isNotNull()
        & (F.col("home_team_avg_squad_value") > 0)
        & (F.col("away_team_avg_squad_value") > 0)
    )
    ratio = F.col("home_team_avg_squad_value") / F.col("away_team_avg_squad_value")
    bucket = F.least(F.lit(3), F.greatest(F.lit(-3), F.floor(F.log2(ratio)))).cast("int")
    hg, ag = F.col("home_team_goals"), F.col("away_team_goals")
    agg = rows.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(hg > ag).alias("home_wins"),
        F.count_if(hg == ag).alias("draws"),
        F.count_if(hg < ag).alias("away_wins"),
    )
    return agg.withColumn("home_win_share", F.col("home_wins") / F.col("matches"))


# --- reference SQL (DuckDB) ----------------------------------------------------------

_STATS_LIST = ", ".join(f"s.{c}" for c in STAT_COLUMNS)


def results_with_stats_sql(results_sql: str, stats_sql: str, null_safe: bool = True) -> str:
    eq = "IS NOT DISTINCT FROM" if null_safe else "="
    return f"""
SELECT r.*, {_STATS_LIST}
FROM ({results_sql}) r LEFT JOIN ({stats_sql}) s
  ON r.game_date {eq} s.game_date AND r.home_team {eq} s.home_team AND r.away_team {eq} s.away_team
"""


def match_data_sql(results_sql: str, stats_sql: str, squad_sql: str) -> str:
    return f"""
WITH sv AS ({squad_sql})
SELECT m.*, hv.avg_squad_value AS home_team_avg_squad_value, av.avg_squad_value AS away_team_avg_squad_value
FROM ({results_with_stats_sql(results_sql, stats_sql)}) m
LEFT JOIN sv hv ON hv.season = m.season AND hv.team = m.home_team
LEFT JOIN sv av ON av.season = m.season AND av.team = m.away_team
"""


def unplayed_games_sql(upcoming_sql: str, squad_sql: str) -> str:
    return f"""
WITH sv AS ({squad_sql})
SELECT u.season, u.game_datetime, u.game_date, u.game_time, u.home_team, u.away_team,
       hv.avg_squad_value AS home_team_avg_squad_value, av.avg_squad_value AS away_team_avg_squad_value
FROM ({upcoming_sql}) u
LEFT JOIN sv hv ON hv.season = u.season AND hv.team = u.home_team
LEFT JOIN sv av ON av.season = u.season AND av.team = u.away_team
"""


def match_data_coverage_sql(results_sql: str, match_data_sql_text: str) -> str:
    no_stats = " AND ".join(f"{c} IS NULL" for c in STAT_COLUMNS)
    return f"""
WITH r AS (SELECT season, count(*) AS results_rows FROM ({results_sql}) GROUP BY season),
m AS (SELECT season, count(*) AS output_rows, count(*) FILTER (WHERE {no_stats}) AS without_stats,
             count(*) FILTER (WHERE home_team_avg_squad_value IS NULL) AS without_home_value,
             count(*) FILTER (WHERE away_team_avg_squad_value IS NULL) AS without_away_value
      FROM ({match_data_sql_text}) GROUP BY season)
SELECT r.season, r.results_rows, coalesce(m.output_rows, 0) AS output_rows, coalesce(m.without_stats, 0) AS without_stats,
       coalesce(m.without_home_value, 0) AS without_home_value, coalesce(m.without_away_value, 0) AS without_away_value
FROM r LEFT JOIN m ON r.season IS NOT DISTINCT FROM m.season
"""


def _sides_sql(match_data_sql_text: str) -> str:
    parts = []
    for side in ("home", "away"):
        parts.append(
            f"""SELECT season, {side}_team AS team, {side}_team_goals AS goals, {side}_team_xg AS xg,
  {side}_team_shots AS shots, {side}_team_shotsontarget AS shots_on_target, {side}_team_possession AS possession,
  {side}_team_fouls AS fouls, {side}_team_offside AS offsides FROM md"""
        )
    return f"WITH md AS ({match_data_sql_text}) " + " UNION ALL ".join(parts)


def team_season_stats_sql(match_data_sql_text: str) -> str:
    return f"""
SELECT season, team, count(*) AS team_rows, avg(shots) AS avg_shots, avg(shots_on_target) AS avg_shots_on_target,
       avg(possession) AS avg_possession, avg(fouls) AS avg_fouls, avg(offsides) AS avg_offsides
FROM ({_sides_sql(match_data_sql_text)}) WHERE team IS NOT NULL GROUP BY season, team
"""


def shot_conversion_sql(match_data_sql_text: str) -> str:
    return f"""
SELECT season, team, count(*) AS sides, sum(goals)::BIGINT AS goals, sum(shots) AS shots,
       sum(shots_on_target) AS shots_on_target, sum(xg) AS xg,
       CASE WHEN sum(shots_on_target) <> 0 THEN sum(goals) / sum(shots_on_target) END AS goals_per_shot_on_target,
       CASE WHEN sum(shots) <> 0 THEN sum(xg) / sum(shots) END AS xg_per_shot
FROM ({_sides_sql(match_data_sql_text)})
WHERE goals IS NOT NULL AND xg IS NOT NULL AND shots IS NOT NULL AND shots_on_target IS NOT NULL
GROUP BY season, team
"""


def value_gap_outcomes_sql(match_data_sql_text: str) -> str:
    return f"""
SELECT CAST(least(3, greatest(-3, floor(log2(home_team_avg_squad_value / away_team_avg_squad_value)))) AS INTEGER) AS bucket,
       count(*) AS matches, count(*) FILTER (WHERE home_team_goals > away_team_goals) AS home_wins,
       count(*) FILTER (WHERE home_team_goals = away_team_goals) AS draws,
       count(*) FILTER (WHERE home_team_goals < away_team_goals) AS away_wins,
       count(*) FILTER (WHERE home_team_goals > away_team_goals) / count(*) AS home_win_share
FROM ({match_data_sql_text})
WHERE home_team_goals IS NOT NULL AND away_team_goals IS NOT NULL
  AND home_team_avg_squad_value > 0 AND away_team_avg_squad_value > 0
GROUP BY 1
"""
