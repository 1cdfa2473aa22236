"""Audit of team-name reconciliation across the feeds.

Every spelling each feed uses is counted, resolved through that feed's alias
list and checked against the results feed's vocabulary. Name cells are
counted with map-side partial aggregation before anything is joined, so a
hot name (one club holding a tenth of all valuations) costs one row per map
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.names import recode_names


def team_name_resolution(
    match_stats: DataFrame,
    competitions: DataFrame,
    valuations: DataFrame,
    responses: DataFrame,
    aliases: DataFrame,
    clean_results: DataFrame,
) -> DataFrame:
    """One row per feed and raw name: occurrences, resolved name and whether results know it."""
    leagues = competitions.select(F.col("stats_league").alias("__league")).distinct()
    stats = match_stats.join(leagues, match_stats["League"] == leagues["__league"], "left_semi")
    stat_cells = stats.select(F.explode(F.array("home_team", "away_team")).alias("raw_name"))
    elements = responses.where(F.col("matches").isNotNull()).select(F.explode("matches").alias("m"))
    fixture_cells = elements.select(F.explode(F.array("m.homeTeam.name", "m.awayTeam.name")).alias("raw_name"))
    value_cells = valuations.select(F.col("current_club_name").alias("raw_name"))

    def counted(cells: DataFrame, feed: str) -> DataFrame:
        c = cells.where(F.col("raw_name").isNotNull()).groupBy("raw_name").agg(F.count(F.lit(1)).alias("occurrences"))
        c = c.withColumn("resolved_name", F.col("raw_name"))
        return recode_names(c, ["resolved_name"], aliases, feed).select(
            F.lit(feed).alias("feed"), "raw_name", "resolved_name", "occurrences"
        )

    names = counted(stat_cells, "stats").unionByName(counted(value_cells, "valuations")).unionByName(
        counted(fixture_cells, "fixtures")
    )
    known = clean_results.select(F.explode(F.array("home_team", "away_team")).alias("__known"))
    known = known.where(F.col("__known").isNotNull()).distinct()
    out = names.join(known, names["resolved_name"] == known["__known"], "left")
    return out.select("feed", "raw_name", "resolved_name", F.col("__known").isNotNull().alias("known"), "occurrences")


def _appearances(matches: DataFrame, date: str) -> DataFrame:
    """Distinct (date, side, team, opponent) of both sides of each match, all known."""
    sides = [("home", "home_team", "away_team"), ("away", "away_team", "home_team")]
    home, away = (
        matches.select(F.col(date).alias("date"), F.lit(side).alias("side"), F.col(own).alias("team"), F.col(other).alias("opponent"))
        for side, own, other in sides
    )
    return home.union(away).dropna().distinct()


def alias_suggestions(clean_results: DataFrame, clean_stats: DataFrame, listed: DataFrame, aliases: DataFrame) -> DataFrame:
    """For team names that the results don't know, the results team that played in their stead.

    Each match of an unknown team votes for the team that the results have on the
    same day and side against the same opponent. Most votes win, then the lower name.
    """
    fixtures = recode_names(
        listed.select(F.col("kickoff_utc").cast("date").alias("date"), "home_team", "away_team"), ["home_team", "away_team"], aliases, "fixtures"
    )
    seen = _appearances(clean_stats, "game_date").select(F.lit("stats").alias("feed"), "*")
    seen = seen.union(_appearances(fixtures, "date").select(F.lit("fixtures").alias("feed"), "*"))
    known = clean_results.select(F.explode(F.array("home_team", "away_team")).alias("team")).distinct()
    unknown = seen.join(known, "team", "left_anti")
    played = _appearances(clean_results, "game_date").withColumnRenamed("team", "candidate")
    votes = unknown.join(played, ["date", "side", "opponent"]).groupBy("feed", "team", "candidate").agg(F.count(F.lit(1)).alias("votes"))
    best = votes.groupBy("feed", "team").agg(F.min(F.struct((-F.col("votes")).alias("v"), "candidate")).alias("b"))
    counts = unknown.groupBy("feed", "team").agg(F.count(F.lit(1)).alias("appearances"))
    return counts.join(best, ["feed", "team"], "left").select(
        "feed", "team", "appearances", F.col("b.candidate").alias("suggestion"), F.coalesce(-F.col("b.v"), F.lit(0)).cast("bigint").alias("votes")
    )


def team_name_resolution_sql(results_sql: str, alias_map_sql: str) -> str:
    """DuckDB reference for :func:`team_name_resolution`."""
    return f"""
WITH am AS ({alias_map_sql}),
cells AS (
  SELECT 'stats' AS feed, home_team AS raw_name FROM match_stats WHERE League IN (SELECT stats_league FROM competitions)
  UNION ALL SELECT 'stats', away_team FROM match_stats WHERE League IN (SELECT stats_league FROM competitions)
  UNION ALL SELECT 'valuations', current_club_name FROM player_valuations
  UNION ALL SELECT 'fixtures', struct_extract(struct_extract(m, 'homeTeam'), 'name')
            FROM (SELECT unnest(matches) AS m FROM fixture_responses WHERE matches IS NOT NULL)
  UNION ALL SELECT 'fixtures', struct_extract(struct_extract(m, 'awayTeam'), 'name')
            FROM (SELECT unnest(matches) AS m FROM fixture_responses WHERE matches IS NOT NULL)
), c AS (SELECT feed, raw_name, count(*) AS occurrences FROM cells WHERE raw_name IS NOT NULL GROUP BY ALL),
r AS (SELECT c.*, coalesce(a.canonical, c.raw_name) AS resolved_name FROM c
      LEFT JOIN am a ON a.feed = c.feed AND a.alias = c.raw_name),
k AS (SELECT home_team AS n FROM ({results_sql}) UNION SELECT away_team FROM ({results_sql}))
SELECT feed, raw_name, resolved_name, resolved_name IN (SELECT n FROM k WHERE n IS NOT NULL) AS known, occurrences FROM r
"""


def alias_suggestions_sql(results_sql: str, stats_sql: str, ingest_sql: str, alias_map_sql: str) -> str:
    return f"""
WITH am AS ({alias_map_sql}),
res AS (
  SELECT game_date AS d, 'home' AS s, home_team AS t, away_team AS o FROM ({results_sql})
  UNION SELECT game_date, 'away', away_team, home_team FROM ({results_sql})
),
seen AS (
  SELECT 'stats' AS feed, game_date AS d, home_team AS h, away_team AS a FROM ({stats_sql})
  UNION ALL
  SELECT 'fixtures', CAST(f.kickoff_utc AS DATE), coalesce(h.canonical, f.home_team), coalesce(a.canonical, f.away_team)
  FROM ({ingest_sql}) f
  LEFT JOIN am h ON h.feed = 'fixtures' AND h.alias = f.home_team
  LEFT JOIN am a ON a.feed = 'fixtures' AND a.alias = f.away_team
),
app AS (
  SELECT * FROM (SELECT feed, d, 'home' AS s, h AS t, a AS o FROM seen UNION SELECT feed, d, 'away', a, h FROM seen)
  WHERE d IS NOT NULL AND t IS NOT NULL AND o IS NOT NULL AND t NOT IN (SELECT t FROM res WHERE t IS NOT NULL)
),
votes AS (
  SELECT app.feed, app.t, res.t AS candidate, count(*) AS votes FROM app JOIN res ON res.d = app.d AND res.s = app.s AND res.o = app.o
  WHERE res.t IS NOT NULL GROUP BY ALL
),
best AS (SELECT *, row_number() OVER (PARTITION BY feed, t ORDER BY votes DESC, candidate) AS rn FROM votes)
SELECT app.feed, app.t AS team, count(*) AS appearances, any_value(best.candidate) AS suggestion, coalesce(any_value(best.votes), 0) AS votes
FROM app LEFT JOIN best ON best.feed = app.feed AND best.t = app.t AND best.rn = 1 GROUP BY app.feed, app.t
"""
