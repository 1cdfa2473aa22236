"""Squad value: the mean of a club's most valuable per-player season peaks.

Plan shape (checked with ``explain``): the valuations are joined to the
broadcast season intervals map-side, partially aggregated to one peak per
(season, club, player), shuffled on those keys, cut to ``k`` rows per
(season, club) by a partial ``WindowGroupLimit`` before the second shuffle and
a final one after it, then averaged. Club names are recoded only at the end,
on the small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.names import recode_names
from touchline.functions.parsing import parse_kickoff, previous_season_label, season_label
from touchline.operators.asof import asof_backward
from touchline.operators.topk import top_k_array, top_k_mean, top_k_per_group
from touchline.plans.results import latest_fetch_rows
from touchline.plans.valuations import player_season_peaks
from touchline.sources.stored import StoredTable

SQUAD_SIZE = 23
SQUAD_VALUE_COLUMNS = ["season", "team", "avg_squad_value"]


def squad_value_by_spelling(peaks: DataFrame, aliases: DataFrame, k: int = SQUAD_SIZE, skip_nulls: bool = False) -> DataFrame:
    """Squad value per (season, club spelling), with the recoded ``team`` alongside."""
    means = top_k_mean(peaks, ["season", "current_club_name"], "peak_value", k, "avg_squad_value", skip_nulls=skip_nulls)
    return recode_names(
        means.withColumn("team", F.col("current_club_name")), ["team"], aliases, "valuations"
    ).select("season", "current_club_name", "team", "avg_squad_value")


def squad_value(peaks: DataFrame, aliases: DataFrame, k: int = SQUAD_SIZE, skip_nulls: bool = False) -> DataFrame:
    """Average squad value per season and team.

    The ``k`` largest peaks per (season, club) are averaged (nulls rank last; a
    kept null makes the mean null unless ``skip_nulls``), then the club name is
    recoded to the results spelling. Two spellings that recode to one team stay
    two rows. Values cover the whole season, so this is not a point-in-time
    feature.
    """
    return squad_value_by_spelling(peaks, aliases, k, skip_nulls).select(*SQUAD_VALUE_COLUMNS)


def refresh_stored_squad_values(
    peaks: StoredTable, values: StoredTable, new_peaks: DataFrame, aliases: DataFrame, k: int = SQUAD_SIZE
) -> None:
    """Merge new per-player peaks into the stored ones and recompute the squad values of their seasons.

    Both tables are divided by season, and parts without new peaks keep their files.
    A job that stops between the two merges is run again with the same peaks.
    """
    spark = new_peaks.sparkSession
    keys = ["season", "current_club_name", "player_id"]
    new_peaks = new_peaks.select(*keys, "peak_value").where("season IS NOT NULL")

    def greatest(stored: DataFrame, new: DataFrame) -> DataFrame:
        return stored.unionByName(new).groupBy(*keys).agg(F.max("peak_value").alias("peak_value"))

    peaks.merge(new_peaks, "season", greatest)
    touched = new_peaks.select("season").distinct()
    held = peaks.read(spark)
    if held is None:
        return
    fresh = squad_value(held.join(touched, "season", "left_semi"), aliases, k)
    values.merge(fresh, "season", lambda stored, new: stored.join(touched, "season", "left_anti").unionByName(new))


def squad_value_alias_first(valued: DataFrame, aliases: DataFrame, k: int = SQUAD_SIZE) -> DataFrame:
    """Squad value with club names recoded before the per-player peak, so spellings pool."""
    recoded = recode_names(valued, ["current_club_name"], aliases, "valuations")
    peaks = player_season_peaks(recoded)
    means = top_k_mean(peaks, ["season", "current_club_name"], "peak_value", k, "avg_squad_value")
    return means.select("season", F.col("current_club_name").alias("team"), "avg_squad_value")


def squad_top_values(peaks: DataFrame, k: int = SQUAD_SIZE) -> DataFrame:
    """Each club's ``k`` highest peaks of a season as a descending list, with the squad size."""
    keys = ["season", "current_club_name"]
    tops = top_k_array(peaks, keys, "peak_value", k, "top_values")
    sizes = peaks.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_players"))
    return tops.join(sizes, keys).select(*keys, "top_values", "n_players")


def squad_depth(peaks: DataFrame, k: int = SQUAD_SIZE) -> DataFrame:
    """Players valued per season and club, and whether the squad is shorter than ``k``."""
    return peaks.groupBy("season", "current_club_name").agg(
        F.count(F.lit(1)).alias("n_players"),
        F.count("peak_value").alias("n_valued"),
        (F.count(F.lit(1)) < k).alias("short_squad"),
    )


def squad_name_collisions(by_spelling: DataFrame) -> DataFrame:
    """(season, team) keys that several club spellings recode to, with those spellings."""
    return (
        by_spelling.groupBy("season", "team")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("current_club_name")).alias("spellings"))
        .where(F.col("n_rows") > 1)
    )


def richest_squads(values: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest squad values of every season, ties by team name."""
    top = top_k_per_group(
        values.where(F.col("avg_squad_value").isNotNull()),
        ["season"],
        "avg_squad_value",
        n,
        tiebreak=["team"],
        rank_col="rank",
    )
    return top.select("season", F.col("rank").cast("int").alias("rank"), "team", "avg_squad_value")


def club_value_trend(values: DataFrame) -> DataFrame:
    """Squad value of each uniquely keyed team next to its value one season earlier."""
    counted = values.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy("season", "team")))
    unique = counted.where(F.col("__n") == 1).drop("__n")
    prev = unique.select(
        F.col("season").alias("__p_season"), F.col("team").alias("__p_team"), F.col("avg_squad_value").alias("previous_value")
    )
    joined = unique.join(
        prev,
        (previous_season_label(unique["season"]) == prev["__p_season"]) & (unique["team"] == prev["__p_team"]),
        "left",
    )
    change = F.col("avg_squad_value") - F.col("previous_value")
    return joined.select(
        "season",
        "team",
        "avg_squad_value",
        "previous_value",
        change.alias("change"),
        F.when(F.col("previous_value") != 0, F.try_divide(change, F.col("previous_value"))).alias("pct_change"),
    )


def league_season_starts(match_results: DataFrame) -> DataFrame:
    """(league, start, season): first kickoff of every season in each league's own calendar."""
    rows = latest_fetch_rows(match_results).select("league", season_label("season_year").alias("season"), parse_kickoff("datetime").alias("kickoff"))
    seasons = rows.where(F.col("season").isNotNull()).groupBy("league", "season").agg(F.min("kickoff").alias("start"))
    return seasons.where(F.col("start").isNotNull()).groupBy("league", "start").agg(F.max("season").alias("season"))


def squad_value_by_league(
    valuations: DataFrame, leagues: DataFrame, competitions: DataFrame, starts: DataFrame, aliases: DataFrame, k: int = SQUAD_SIZE
) -> DataFrame:
    """Squad value per competition, season and club spelling, by each league's own calendar.

    ``leagues`` says which code the valuations use for a competition; valuations
    under other codes drop out. ``starts`` is that of ``league_season_starts``.
    """
    codes = leagues.join(competitions, "competition_id").select(
        "competition_id", F.col("results_league").alias("league"), F.col("valuations_league").alias("code")
    )
    own = valuations.join(codes, valuations["player_club_domestic_competition_id"] == codes["code"]).select(
        "competition_id", "league", "player_id", "date", "current_club_name", "market_value_in_eur"
    )
    valued = asof_backward(own, starts, left_time="date", right_time="start", payload=["season"], by=["league"])
    keys = ["competition_id", "league", "season", "current_club_name"]
    peaks = valued.dropna(subset=["season", "current_club_name", "player_id"]).groupBy(*keys, "player_id").agg(
        F.max("market_value_in_eur").alias("peak_value")
    )
    means = top_k_mean(peaks, keys, "peak_value", k, "avg_squad_value").withColumnRenamed("current_club_name", "team")
    return recode_names(means, ["team"], aliases, "valuations").select("competition_id", "league", "season", "team", "avg_squad_value")


# --- reference SQL (DuckDB) ----------------------------------------------------------


def squad_value_sql(peaks_sql: str, alias_map_sql: str, k: int = SQUAD_SIZE, skip_nulls: bool = False, with_spelling: bool = False) -> str:
    mean = "avg(peak_value)" if skip_nulls else "CASE WHEN count(peak_value) = count(*) THEN avg(peak_value) END"
    spelling = "m.current_club_name, " if with_spelling else ""
    return f"""
WITH am AS ({alias_map_sql}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY season, current_club_name ORDER BY peak_value DESC NULLS LAST) AS rn
  FROM ({peaks_sql})
), means AS (
  SELECT season, current_club_name, {mean} AS avg_squad_value FROM ranked WHERE rn <= {k}
  GROUP BY season, current_club_name
)
SELECT m.season, {spelling}coalesce(a.canonical, m.current_club_name) AS team, m.avg_squad_value
FROM means m LEFT JOIN am a ON a.feed = 'valuations' AND a.alias = m.current_club_name
"""


def squad_value_alias_first_sql(valued_sql: str, alias_map_sql: str, k: int = SQUAD_SIZE) -> str:
    return f"""
WITH am AS ({alias_map_sql}),
v AS (SELECT x.season, x.player_id, x.market_value_in_eur, coalesce(a.canonical, x.current_club_name) AS team
      FROM ({valued_sql}) x LEFT JOIN am a ON a.feed = 'valuations' AND a.alias = x.current_club_name),
p AS (SELECT season, team, player_id, max(market_value_in_eur) AS peak_value FROM v
      WHERE season IS NOT NULL AND team IS NOT NULL AND player_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY season, team ORDER BY peak_value DESC NULLS LAST) AS rn FROM p)
SELECT season, team, CASE WHEN count(peak_value) = count(*) THEN avg(peak_value) END AS avg_squad_value
FROM r WHERE rn <= {k} GROUP BY season, team
"""


def squad_top_values_sql(peaks_sql: str, k: int = SQUAD_SIZE) -> str:
    return f"""
WITH p AS ({peaks_sql}),
r AS (SELECT *, row_number() OVER (PARTITION BY season, current_club_name ORDER BY peak_value DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY season, current_club_name) AS n_players FROM p)
SELECT season, current_club_name, list(peak_value ORDER BY rn) AS top_values, max(n_players)::BIGINT AS n_players
FROM r WHERE rn <= {k} GROUP BY season, current_club_name
"""


def squad_depth_sql(peaks_sql: str, k: int = SQUAD_SIZE) -> str:
    return f"""
SELECT season, current_club_name, count(*) AS n_players, count(peak_value) AS n_valued, count(*) < {k} AS short_squad
FROM ({peaks_sql}) GROUP BY season, current_club_name
"""


def squad_name_collisions_sql(by_spelling_sql: str) -> str:
    return f"""
SELECT season, team, count(*) AS n_rows, list_sort(list(DISTINCT current_club_name)) AS spellings
FROM ({by_spelling_sql}) GROUP BY season, team HAVING count(*) > 1
"""


def richest_squads_sql(squad_sql: str) -> str:
    return f"""
SELECT season, rank, team, avg_squad_value FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY season ORDER BY avg_squad_value DESC, team) AS INTEGER) AS rank
  FROM ({squad_sql}) WHERE avg_squad_value IS NOT NULL
) WHERE rank <= 20
"""


def club_value_trend_sql(squad_sql: str) -> str:
    return f"""
WITH s AS ({squad_sql}),
u AS (SELECT season, team, any_value(avg_squad_value) AS avg_squad_value FROM s GROUP BY season, team HAVING count(*) = 1)
SELECT u.season, u.team, u.avg_squad_value, p.avg_squad_value AS previous_value,
       u.avg_squad_value - p.avg_squad_value AS change,
       CASE WHEN p.avg_squad_value <> 0 THEN (u.avg_squad_value - p.avg_squad_value) / p.avg_squad_value END AS pct_change
FROM u LEFT JOIN u p ON p.team = u.team
  AND p.season = CAST(CAST(substr(u.season, 1, 4) AS INTEGER) - 1 AS VARCHAR) || '-' || substr(u.season, 1, 4)
"""


def squad_value_by_league_sql(alias_map_sql: str, k: int = SQUAD_SIZE) -> str:
    return f"""
WITH am AS ({alias_map_sql}),
r AS (
  SELECT league, CAST(season_year AS VARCHAR) || '-' || CAST(season_year + 1 AS VARCHAR) AS season,
    try_strptime(datetime, '%Y-%m-%d %H:%M:%S') AS kickoff
  FROM match_results m WHERE fetched_at = (SELECT max(fetched_at) FROM match_results x WHERE x.league = m.league AND x.season_year = m.season_year)
),
cal AS (SELECT league, season, min(kickoff) AS start FROM r GROUP BY ALL),
starts AS (SELECT league, start, max(season) AS season FROM cal WHERE start IS NOT NULL GROUP BY ALL),
v AS (
  SELECT c.competition_id, c.results_league AS league, p.*
  FROM player_valuations p
  JOIN valuation_leagues l ON l.valuations_league = p.player_club_domestic_competition_id
  JOIN competitions c ON c.competition_id = l.competition_id
),
peaks AS (
  SELECT v.competition_id, v.league, s.season, v.current_club_name, v.player_id, max(v.market_value_in_eur) AS peak
  FROM v ASOF JOIN starts s ON v.league = s.league AND v.date >= s.start
  WHERE v.current_club_name IS NOT NULL AND v.player_id IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY competition_id, season, current_club_name ORDER BY peak DESC NULLS LAST) AS rn FROM peaks
),
means AS (
  SELECT competition_id, league, season, current_club_name, CASE WHEN count(peak) = count(*) THEN avg(peak) END AS avg_squad_value
  FROM ranked WHERE rn <= {k} GROUP BY ALL
)
SELECT competition_id, league, season, coalesce(a.canonical, current_club_name) AS team, avg_squad_value
FROM means LEFT JOIN am a ON a.feed = 'valuations' AND a.alias = current_club_name
"""
