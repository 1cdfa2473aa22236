"""Results feed: cleaning, validated ingest, upsert by match id and fetch audits.

The feed is fetched per (league, season_year); every fetch repeats all matches
published so far, so a match recurs in many fetches and may change between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.parsing import (
    DECIMAL_PATTERN,
    KICKOFF_PATTERN,
    WHOLE_NUMBER_PATTERN,
    date_part,
    is_blank,
    parse_kickoff,
    season_label,
    text_to_double,
    text_to_int,
    time_part,
)
from touchline.operators.asof import asof_backward
from touchline.sources.stored import StoredTable

RAW_COLUMNS = ["league", "season_year", "fetched_at", "result_id", "datetime", "h", "a", "goals", "xG"]

CLEAN_RESULTS_COLUMNS = [
    "season",
    "game_datetime",
    "game_date",
    "game_time",
    "home_team",
    "away_team",
    "home_team_goals",
    "away_team_goals",
    "home_team_xg",
    "away_team_xg",
]

RESULTS_TABLE_COLUMNS = [
    "league",
    "season_year",
    "fetched_at",
    "result_id",
    "game_datetime",
    "home_team_id",
    "home_team",
    "away_team_id",
    "away_team",
    "home_team_goals",
    "away_team_goals",
    "home_team_xg",
    "away_team_xg",
]

UPSERT_COLUMNS = ["result_id", *[c for c in RESULTS_TABLE_COLUMNS if c != "result_id"]]


def latest_fetch_rows(match_results: DataFrame) -> DataFrame:
    """Rows of the latest fetch of each (league, season_year); earlier fetches are ignored.

    The latest fetch time per league-season is a tiny aggregate (one row per
    league-season), semi-joined back by broadcast once its size is checked.
    """
    latest = match_results.groupBy("league", "season_year").agg(F.max("fetched_at").alias("__latest"))
    cond = (
        (match_results["league"] == latest["league"])
        & (match_results["season_year"] == latest["season_year"])
        & (match_results["fetched_at"] == latest["__latest"])
    )
    return match_results.join(latest, cond, "left_semi")


def clean_results(match_results: DataFrame) -> DataFrame:
    """Flat, season-labelled results of the latest fetch of every league-season.

    Kickoff text becomes a naive timestamp plus its date and ``HH:mm:ss`` time;
    goals and xG text become numbers (null when not numeric). The league is not
    output: all leagues share one season calendar. Repeats are kept.
    """
    rows = latest_fetch_rows(match_results)
    ts = parse_kickoff("datetime")
    return rows.select(
        season_label("season_year").alias("season"),
        ts.alias("game_datetime"),
        date_part(ts).alias("game_date"),
        time_part(ts).alias("game_time"),
        F.col("h.title").alias("home_team"),
        F.col("a.title").alias("away_team"),
        text_to_int("goals.h").alias("home_team_goals"),
        text_to_int("goals.a").alias("away_team_goals"),
        text_to_double("xG.h").alias("home_team_xg"),
        text_to_double("xG.a").alias("away_team_xg"),
    )


def flat_results(match_results: DataFrame) -> DataFrame:
    """Every row of every fetch in typed columns; what can't be read is null and no row is rejected."""
    return match_results.select(
        "league",
        "season_year",
        "fetched_at",
        "result_id",
        parse_kickoff("datetime").alias("game_datetime"),
        F.col("h.title").alias("home_team"),
        F.col("a.title").alias("away_team"),
        text_to_int("goals.h").alias("home_team_goals"),
        text_to_int("goals.a").alias("away_team_goals"),
        text_to_double("xG.h").alias("home_team_xg"),
        text_to_double("xG.a").alias("away_team_xg"),
    )


# --- validated ingest -------------------------------------------------------


def _bad_goal(t: Column) -> Column:
    return t.isNotNull() & ~t.rlike(WHOLE_NUMBER_PATTERN)


def _bad_xg(t: Column) -> Column:
    return t.isNotNull() & ~t.rlike(DECIMAL_PATTERN)


def results_rejection_reason() -> Column:
    """First rule a raw results row breaks, or null for a valid row."""
    dt = F.col("datetime")
    return (
        F.when(dt.isNull(), F.lit("missing_datetime"))
        .when(~dt.rlike(KICKOFF_PATTERN) | parse_kickoff(dt).isNull(), F.lit("bad_datetime"))
        .when(F.col("h").isNull() | is_blank("h.title"), F.lit("missing_home"))
        .when(F.col("a").isNull() | is_blank("a.title"), F.lit("missing_away"))
        .when(_bad_goal(F.col("goals.h")) | _bad_goal(F.col("goals.a")), F.lit("bad_goals"))
        .when(_bad_xg(F.col("xG.h")) | _bad_xg(F.col("xG.a")), F.lit("bad_xg"))
    )


def _with_reason(match_results: DataFrame) -> DataFrame:
    return match_results.select(*RAW_COLUMNS, results_rejection_reason().alias("reason"))


def results_quarantine(match_results: DataFrame) -> DataFrame:
    """Rejected results rows with the first rule each breaks; repeats kept."""
    return (
        _with_reason(match_results)
        .where(F.col("reason").isNotNull())
        .select("league", "season_year", "fetched_at", "result_id", "datetime", "reason")
    )


def results_ingest(match_results: DataFrame) -> DataFrame:
    """Accepted results rows as a typed table; rows equal in every input column appear once."""
    return typed_results(match_results, dedupe=True)


def typed_results(match_results: DataFrame, dedupe: bool = False) -> DataFrame:
    """Accepted results rows, typed; with ``dedupe`` exact repeats appear once."""
    accepted = _with_reason(match_results).where(F.col("reason").isNull()).drop("reason")
    if dedupe:
        accepted = accepted.dropDuplicates(RAW_COLUMNS)
    return accepted.select(
        "league",
        "season_year",
        "fetched_at",
        "result_id",
        parse_kickoff("datetime").alias("game_datetime"),
        F.col("h.id").alias("home_team_id"),
        F.col("h.title").alias("home_team"),
        F.col("a.id").alias("away_team_id"),
        F.col("a.title").alias("away_team"),
        text_to_int("goals.h").alias("home_team_goals"),
        text_to_int("goals.a").alias("away_team_goals"),
        text_to_double("xG.h").alias("home_team_xg"),
        text_to_double("xG.a").alias("away_team_xg"),
    )


# --- latest version per match ----------------------------------------------


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per ``result_id``: greatest ``fetched_at``, then greatest row column by column.

    ``max`` over a struct compares field by field with nulls lowest, which is
    the tie rule; it is an ordinary hash aggregate with map-side partial
    aggregation, so no match's versions are ever sorted together.
    """
    ordered = F.struct(F.col("fetched_at").alias("__k"), *[F.col(c) for c in UPSERT_COLUMNS])
    return rows.groupBy("result_id").agg(F.max(ordered).alias("__v")).select(
        *[F.col(f"__v.{c}").alias(c) for c in UPSERT_COLUMNS]
    )


def results_upsert(match_results: DataFrame) -> DataFrame:
    """Each match's latest published version, keyed by ``result_id``."""
    return latest_versions(results_ingest(match_results))


def merge_results(table: StoredTable, incoming: DataFrame) -> int:
    """Merge accepted rows into the stored table of latest versions; returns the number of parts written anew.

    Stored and incoming versions compete by the same rule, so an older version never
    replaces a newer one and merging the same rows twice changes nothing.
    """
    latest = latest_versions(incoming)
    return table.merge(latest, "result_id", lambda stored, new: latest_versions(stored.unionByName(new)))


def settled_matches(upserted: DataFrame) -> DataFrame:
    """Upserted matches with both teams and both goals known."""
    return upserted.where(
        F.col("home_team").isNotNull()
        & F.col("away_team").isNotNull()
        & F.col("home_team_goals").isNotNull()
        & F.col("away_team_goals").isNotNull()
    )


# --- fetch audits ------------------------------------------------------------


def results_fetch_summary(match_results: DataFrame) -> DataFrame:
    """Per stored fetch: rows, distinct matches, matches new since earlier fetches, matches dropped since the previous."""
    keys = ["league", "season_year"]
    pairs = match_results.select(*keys, "fetched_at", "result_id").distinct()
    per_fetch = match_results.groupBy(*keys, "fetched_at").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("result_id").alias("matches")
    )
    first_seen = pairs.groupBy(*keys, "result_id").agg(F.min("fetched_at").alias("fetched_at"))
    new = first_seen.groupBy(*keys, "fetched_at").agg(F.count(F.lit(1)).alias("new_matches"))
    fetches = per_fetch.select(*keys, "fetched_at")
    nxt = fetches.withColumn(
        "next_fetched_at", F.lead("fetched_at").over(Window.partitionBy(*keys).orderBy("fetched_at"))
    ).where(F.col("next_fetched_at").isNotNull())
    carried = pairs.join(nxt, [*keys, "fetched_at"]).select(
        *keys, F.col("next_fetched_at").alias("fetched_at"), "result_id"
    )
    dropped = (
        carried.join(pairs, [*keys, "fetched_at", "result_id"], "left_anti")
        .groupBy(*keys, "fetched_at")
        .agg(F.count(F.lit(1)).alias("dropped_matches"))
    )
    return (
        per_fetch.join(new, [*keys, "fetched_at"], "left")
        .join(dropped, [*keys, "fetched_at"], "left")
        .select(
            *keys,
            "fetched_at",
            "n_rows",
            "matches",
            F.coalesce("new_matches", F.lit(0)).cast("bigint").alias("new_matches"),
            F.coalesce("dropped_matches", F.lit(0)).cast("bigint").alias("dropped_matches"),
        )
    )


def late_results(match_results: DataFrame) -> DataFrame:
    """Matches missing from at least one fetch made 48 hours or more after kickoff.

    Instead of pairing every match with every fetch of its league-season, each
    fetch gets its 1-based position; the fetches in ``[kickoff + 48h,
    first_fetched_at)`` are then a difference of two positions, one of them
    found by an as-of lookup.
    """
    keys = ["league", "season_year"]
    acc = results_ingest(match_results)
    first = acc.groupBy("result_id").agg(
        F.min(F.struct("fetched_at", "league", "season_year")).alias("__f")
    ).select("result_id", F.col("__f.fetched_at").alias("first_fetched_at"), "__f.league", "__f.season_year")
    kick = (
        acc.join(first.select("result_id", F.col("first_fetched_at").alias("fetched_at")), ["result_id", "fetched_at"])
        .groupBy("result_id")
        .agg(F.min("game_datetime").alias("kickoff"))
    )
    fetches = acc.select(*keys, "fetched_at").distinct()
    fetches = fetches.withColumn(
        "fetch_no", F.row_number().over(Window.partitionBy(*keys).orderBy("fetched_at"))
    )
    m = first.join(kick, "result_id").where(F.col("kickoff").isNotNull())
    m = m.join(fetches.withColumnRenamed("fetched_at", "first_fetched_at"), [*keys, "first_fetched_at"])
    # Fetches strictly before kickoff + 48h: as-of at one microsecond earlier.
    m = m.withColumn("__cut", F.col("kickoff") + F.expr("INTERVAL 48 HOURS") - F.expr("INTERVAL 1 MICROSECOND"))
    before = asof_backward(
        m,
        fetches.select(*keys, F.col("fetched_at").alias("__f_at"), F.col("fetch_no").alias("__before")),
        left_time="__cut",
        right_time="__f_at",
        payload=["__before"],
        by=keys,
    )
    out = before.withColumn(
        "missed_fetches",
        F.greatest(F.lit(0), F.col("fetch_no") - 1 - F.coalesce(F.col("__before"), F.lit(0))).cast("bigint"),
    ).where(F.col("missed_fetches") > 0)
    return out.select(
        "result_id",
        "league",
        "season_year",
        "kickoff",
        "first_fetched_at",
        "missed_fetches",
        (F.timestamp_diff("SECOND", F.col("kickoff"), F.col("first_fetched_at")) / 3600.0).alias("delay_hours"),
    )


def xg_revisions(match_results: DataFrame) -> DataFrame:
    """Fetches at which a match's expected-goals pair differs from its previous fetch."""
    acc = results_ingest(match_results)
    per_fetch = acc.groupBy("result_id", "fetched_at").agg(
        F.max(F.struct("home_team_xg", "away_team_xg")).alias("__xg")
    )
    w = Window.partitionBy("result_id").orderBy("fetched_at")
    seq = per_fetch.select(
        "result_id",
        "fetched_at",
        F.lag("fetched_at").over(w).alias("previous_fetched_at"),
        F.lag("__xg").over(w).alias("__old"),
        F.col("__xg").alias("__new"),
    )
    changed = F.col("previous_fetched_at").isNotNull() & ~(
        F.col("__old.home_team_xg").eqNullSafe(F.col("__new.home_team_xg"))
        & F.col("__old.away_team_xg").eqNullSafe(F.col("__new.away_team_xg"))
    )
    return seq.where(changed).select(
        "result_id",
        "fetched_at",
        "previous_fetched_at",
        F.col("__old.home_team_xg").alias("old_home_xg"),
        F.col("__old.away_team_xg").alias("old_away_xg"),
        F.col("__new.home_team_xg").alias("new_home_xg"),
        F.col("__new.away_team_xg").alias("new_away_xg"),
    )


# --- reference SQL (DuckDB) ----------------------------------------------------------
# Independent formulations over the stored feed tables, used by the tests to
# check the DataFrame plans above row for row.

_INT_TEXT = "CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS INTEGER) END"
_KICKOFF_SQL = "try_strptime(datetime, '%Y-%m-%d %H:%M:%S')"

CLEAN_RESULTS_SQL = f"""
WITH latest AS (
  SELECT league, season_year, max(fetched_at) AS latest FROM match_results GROUP BY league, season_year
), rows AS (
  SELECT r.* FROM match_results r
  JOIN latest l ON r.league = l.league AND r.season_year = l.season_year AND r.fetched_at = l.latest
)
SELECT
  CAST(season_year AS VARCHAR) || '-' || CAST(season_year + 1 AS VARCHAR) AS season,
  {_KICKOFF_SQL} AS game_datetime,
  CAST({_KICKOFF_SQL} AS DATE) AS game_date,
  strftime({_KICKOFF_SQL}, '%H:%M:%S') AS game_time,
  struct_extract(h, 'title') AS home_team,
  struct_extract(a, 'title') AS away_team,
  {_INT_TEXT.format(x="struct_extract(goals, 'h')")} AS home_team_goals,
  {_INT_TEXT.format(x="struct_extract(goals, 'a')")} AS away_team_goals,
  TRY_CAST(struct_extract(xG, 'h') AS DOUBLE) AS home_team_xg,
  TRY_CAST(struct_extract(xG, 'a') AS DOUBLE) AS away_team_xg
FROM rows
"""

_REASON_SQL = """
CASE
  WHEN datetime IS NULL THEN 'missing_datetime'
  WHEN NOT regexp_full_match(datetime, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
       OR try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_datetime'
  WHEN h IS NULL OR struct_extract(h, 'title') IS NULL OR trim(struct_extract(h, 'title')) = '' THEN 'missing_home'
  WHEN a IS NULL OR struct_extract(a, 'title') IS NULL OR trim(struct_extract(a, 'title')) = '' THEN 'missing_away'
  WHEN (struct_extract(goals, 'h') IS NOT NULL AND NOT regexp_full_match(struct_extract(goals, 'h'), '[0-9]+'))
    OR (struct_extract(goals, 'a') IS NOT NULL AND NOT regexp_full_match(struct_extract(goals, 'a'), '[0-9]+')) THEN 'bad_goals'
  WHEN (struct_extract(xG, 'h') IS NOT NULL AND NOT regexp_full_match(struct_extract(xG, 'h'), '[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'))
    OR (struct_extract(xG, 'a') IS NOT NULL AND NOT regexp_full_match(struct_extract(xG, 'a'), '[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')) THEN 'bad_xg'
END
"""

RESULTS_QUARANTINE_SQL = f"""
SELECT league, season_year, fetched_at, result_id, datetime, reason
FROM (SELECT *, {_REASON_SQL} AS reason FROM match_results)
WHERE reason IS NOT NULL
"""

RESULTS_INGEST_SQL = f"""
SELECT league, season_year, fetched_at, result_id,
  {_KICKOFF_SQL} AS game_datetime,
  struct_extract(h, 'id') AS home_team_id, struct_extract(h, 'title') AS home_team,
  struct_extract(a, 'id') AS away_team_id, struct_extract(a, 'title') AS away_team,
  {_INT_TEXT.format(x="struct_extract(goals, 'h')")} AS home_team_goals,
  {_INT_TEXT.format(x="struct_extract(goals, 'a')")} AS away_team_goals,
  TRY_CAST(struct_extract(xG, 'h') AS DOUBLE) AS home_team_xg,
  TRY_CAST(struct_extract(xG, 'a') AS DOUBLE) AS away_team_xg
FROM (SELECT DISTINCT league, season_year, fetched_at, result_id, datetime, h, a, goals, xG
      FROM match_results WHERE {_REASON_SQL} IS NULL)
"""

RESULTS_UPSERT_SQL = f"""
WITH acc AS ({RESULTS_INGEST_SQL}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY result_id
    ORDER BY fetched_at DESC, league DESC NULLS LAST, season_year DESC NULLS LAST, game_datetime DESC NULLS LAST,
             home_team_id DESC NULLS LAST, home_team DESC NULLS LAST, away_team_id DESC NULLS LAST,
             away_team DESC NULLS LAST, home_team_goals DESC NULLS LAST, away_team_goals DESC NULLS LAST,
             home_team_xg DESC NULLS LAST, away_team_xg DESC NULLS LAST) AS rn
  FROM acc
)
SELECT result_id, league, season_year, fetched_at, game_datetime, home_team_id, home_team, away_team_id,
       away_team, home_team_goals, away_team_goals, home_team_xg, away_team_xg
FROM ranked WHERE rn = 1
"""

SETTLED_SQL = f"""
SELECT * FROM ({RESULTS_UPSERT_SQL})
WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND home_team_goals IS NOT NULL AND away_team_goals IS NOT NULL
"""

RESULTS_FETCH_SUMMARY_SQL = """
WITH fetches AS (
  SELECT league, season_year, fetched_at, count(*) AS n_rows, count(DISTINCT result_id) AS matches
  FROM match_results GROUP BY ALL
), pairs AS (
  SELECT DISTINCT league, season_year, fetched_at, result_id FROM match_results
), chain AS (
  SELECT league, season_year, fetched_at,
         lag(fetched_at) OVER (PARTITION BY league, season_year ORDER BY fetched_at) AS prev_at
  FROM fetches
)
SELECT f.league, f.season_year, f.fetched_at, f.n_rows, f.matches,
  (SELECT count(*) FROM pairs p WHERE p.league = f.league AND p.season_year = f.season_year
     AND p.fetched_at = f.fetched_at
     AND NOT EXISTS (SELECT 1 FROM pairs q WHERE q.league = p.league AND q.season_year = p.season_year
                     AND q.result_id = p.result_id AND q.fetched_at < p.fetched_at)) AS new_matches,
  (SELECT count(*) FROM pairs p WHERE p.league = f.league AND p.season_year = f.season_year
     AND p.fetched_at = c.prev_at
     AND NOT EXISTS (SELECT 1 FROM pairs q WHERE q.league = p.league AND q.season_year = p.season_year
                     AND q.result_id = p.result_id AND q.fetched_at = f.fetched_at)) AS dropped_matches
FROM fetches f JOIN chain c USING (league, season_year, fetched_at)
"""

LATE_RESULTS_SQL = f"""
WITH acc AS ({RESULTS_INGEST_SQL}),
first AS (
  SELECT result_id, arg_min(league, (fetched_at, league, season_year)) AS league,
         arg_min(season_year, (fetched_at, league, season_year)) AS season_year,
         min(fetched_at) AS first_fetched_at
  FROM acc GROUP BY result_id
), kick AS (
  SELECT f.*, (SELECT min(game_datetime) FROM acc a WHERE a.result_id = f.result_id
                 AND a.fetched_at = f.first_fetched_at) AS kickoff
  FROM first f
), fetches AS (SELECT DISTINCT league, season_year, fetched_at FROM acc),
counted AS (
  SELECT k.*, (SELECT count(*) FROM fetches x WHERE x.league = k.league AND x.season_year = k.season_year
                 AND x.fetched_at >= k.kickoff + INTERVAL 48 HOUR AND x.fetched_at < k.first_fetched_at) AS missed_fetches
  FROM kick k WHERE kickoff IS NOT NULL
)
SELECT result_id, league, season_year, kickoff, first_fetched_at, missed_fetches,
       date_diff('second', kickoff, first_fetched_at) / 3600.0 AS delay_hours
FROM counted WHERE missed_fetches > 0
"""

XG_REVISIONS_SQL = f"""
WITH acc AS ({RESULTS_INGEST_SQL}),
per_fetch AS (
  SELECT result_id, fetched_at,
         arg_max(home_team_xg, (coalesce(home_team_xg, -1e308), home_team_xg IS NOT NULL,
                                coalesce(away_team_xg, -1e308), away_team_xg IS NOT NULL)) AS hx,
         arg_max(away_team_xg, (coalesce(home_team_xg, -1e308), home_team_xg IS NOT NULL,
                                coalesce(away_team_xg, -1e308), away_team_xg IS NOT NULL)) AS ax
  FROM acc GROUP BY result_id, fetched_at
), seq AS (
  SELECT *, lag(fetched_at) OVER w AS previous_fetched_at, lag(hx) OVER w AS old_home_xg, lag(ax) OVER w AS old_away_xg
  FROM per_fetch WINDOW w AS (PARTITION BY result_id ORDER BY fetched_at)
)
SELECT result_id, fetched_at, previous_fetched_at, old_home_xg, old_away_xg, hx AS new_home_xg, ax AS new_away_xg
FROM seq
WHERE previous_fetched_at IS NOT NULL
  AND (old_home_xg IS DISTINCT FROM hx OR old_away_xg IS DISTINCT FROM ax)
"""
