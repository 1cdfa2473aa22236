"""Match statistics file: binding by name, cleaning, validated ingest and audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.names import recode_names
from touchline.functions.parsing import is_blank, nan_to_null, parse_match_date

STAT_COLUMNS = [
    "home_team_shots",
    "away_team_shots",
    "home_team_shotsontarget",
    "away_team_shotsontarget",
    "home_team_possession",
    "away_team_possession",
    "home_team_fouls",
    "away_team_fouls",
    "home_team_offside",
    "away_team_offside",
]

CLEAN_STATS_COLUMNS = ["game_date", "home_team", "away_team", *STAT_COLUMNS]

_FILE_COLUMNS = ["league", "date", "time", "season", "home_team", "away_team", *STAT_COLUMNS]


def bind_by_name(df: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    """Columns of ``df`` looked up by lower-cased name, whatever their case or order in the file.

    Names absent from the file raise, rather than binding silently by position.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [n for n in names if n.lower() not in by_lower]
    if missing:
        raise ValueError(f"statistics file lacks columns {missing}")
    return {n: F.col(f"`{by_lower[n.lower()]}`") for n in names}


def _file_view(match_stats: DataFrame) -> DataFrame:
    """The statistics file with lower-case names and NaN turned into null."""
    cols = bind_by_name(match_stats, _FILE_COLUMNS)
    return match_stats.select(
        *[cols[c].alias(c) for c in _FILE_COLUMNS if c not in STAT_COLUMNS],
        *[nan_to_null(cols[c].cast("double")).alias(c) for c in STAT_COLUMNS],
    )


def clean_match_stats(match_stats: DataFrame, competitions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Statistics of the configured leagues with parsed dates and results-spelling team names.

    Rows whose ``Date`` is neither ``yyyy-MM-dd`` nor ``dd/MM/yyyy`` drop; all
    repeats are kept.
    """
    v = _file_view(match_stats)
    leagues = competitions.select(F.col("stats_league").alias("__league")).distinct()
    v = v.join(leagues, v["league"] == leagues["__league"], "left_semi")
    v = v.withColumn("game_date", parse_match_date("date")).where(F.col("game_date").isNotNull())
    v = recode_names(v, ["home_team", "away_team"], aliases, "stats")
    return v.select(*CLEAN_STATS_COLUMNS)


def stats_rejection_reason() -> Column:
    """First rule a statistics row breaks, or null for a valid row."""
    bad_stat = None
    for c in STAT_COLUMNS:
        term = F.col(c) < 0
        if "possession" in c:
            term = term | (F.col(c) > 100)
        term = F.coalesce(term, F.lit(False))
        bad_stat = term if bad_stat is None else bad_stat | term
    return (
        F.when(is_blank("league"), F.lit("missing_league"))
        .when(is_blank("home_team") | is_blank("away_team"), F.lit("missing_team"))
        .when(F.col("date").isNull(), F.lit("missing_date"))
        .when(parse_match_date("date").isNull(), F.lit("bad_date"))
        .when(bad_stat, F.lit("bad_statistic"))
    )


def stats_quarantine(match_stats: DataFrame) -> DataFrame:
    """Rejected statistics rows with the first rule each breaks; repeats kept."""
    v = _file_view(match_stats).withColumn("reason", stats_rejection_reason())
    return v.where(F.col("reason").isNotNull()).select(
        F.col("league").alias("League"), F.col("date").alias("Date"), "home_team", "away_team", "reason"
    )


def stats_ingest(match_stats: DataFrame) -> DataFrame:
    """Accepted statistics rows of all leagues; rows equal in every input column appear once."""
    v = _file_view(match_stats)
    accepted = v.where(stats_rejection_reason().isNull()).dropDuplicates(_FILE_COLUMNS)
    return accepted.select(
        "league",
        parse_match_date("date").alias("game_date"),
        F.col("time").alias("match_time"),
        F.col("season").alias("season_label"),
        "home_team",
        "away_team",
        *STAT_COLUMNS,
    )


def stats_conflicting_repeats(ingested: DataFrame) -> DataFrame:
    """Match keys listed with more than one distinct tuple of statistics."""
    keys = ["league", "game_date", "home_team", "away_team"]
    return (
        ingested.groupBy(*keys)
        .agg(
            F.count_distinct(F.struct(*STAT_COLUMNS)).alias("versions"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("versions") > 1)
    )


def stats_without_results(clean_stats: DataFrame, clean_results: DataFrame) -> DataFrame:
    """Distinct statistics keys equal (null equal to null) to no cleaned result."""
    keys = ["game_date", "home_team", "away_team"]
    counted = clean_stats.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    res = clean_results.select(*[F.col(k).alias(f"__r_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        t = counted[k].eqNullSafe(res[f"__r_{k}"])
        cond = t if cond is None else cond & t
    return counted.join(res, cond, "left_anti")


# --- reference SQL (DuckDB) ----------------------------------------------------------

ALIAS_MAP_SQL = """
SELECT feed, alias, min(canonical) AS canonical FROM team_aliases
GROUP BY feed, alias HAVING count(DISTINCT canonical) = 1
"""

_DATE_SQL = """CASE
  WHEN regexp_full_match({d}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({d}, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match({d}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN CAST(try_strptime({d}, '%d/%m/%Y') AS DATE)
END"""

_STATS_NAN_SQL = ",\n  ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in STAT_COLUMNS)

CLEAN_MATCH_STATS_SQL = f"""
WITH m AS ({ALIAS_MAP_SQL}),
s AS (
  SELECT {_DATE_SQL.format(d="Date")} AS game_date, home_team, away_team,
  {_STATS_NAN_SQL}
  FROM match_stats WHERE League IN (SELECT stats_league FROM competitions)
)
SELECT s.game_date, coalesce(mh.canonical, s.home_team) AS home_team, coalesce(ma.canonical, s.away_team) AS away_team,
  {", ".join("s." + c for c in STAT_COLUMNS)}
FROM s
LEFT JOIN m mh ON mh.feed = 'stats' AND mh.alias = s.home_team
LEFT JOIN m ma ON ma.feed = 'stats' AND ma.alias = s.away_team
WHERE s.game_date IS NOT NULL
"""

def _no_nan(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


_BAD_STAT_SQL = " OR ".join(
    f"coalesce({_no_nan(c)} < 0{' OR ' + _no_nan(c) + ' > 100' if 'possession' in c else ''}, false)"
    for c in STAT_COLUMNS
)

_STATS_REASON_SQL = f"""CASE
  WHEN League IS NULL OR trim(League) = '' THEN 'missing_league'
  WHEN home_team IS NULL OR trim(home_team) = '' OR away_team IS NULL OR trim(away_team) = '' THEN 'missing_team'
  WHEN Date IS NULL THEN 'missing_date'
  WHEN ({_DATE_SQL.format(d="Date")}) IS NULL THEN 'bad_date'
  WHEN {_BAD_STAT_SQL} THEN 'bad_statistic'
END"""

STATS_QUARANTINE_SQL = f"""
SELECT League, Date, home_team, away_team, reason
FROM (SELECT *, {_STATS_REASON_SQL} AS reason FROM match_stats) WHERE reason IS NOT NULL
"""

STATS_INGEST_SQL = f"""
SELECT League AS league, {_DATE_SQL.format(d="Date")} AS game_date, Time AS match_time, Season AS season_label,
  home_team, away_team,
  {_STATS_NAN_SQL}
FROM (SELECT DISTINCT * FROM match_stats WHERE ({_STATS_REASON_SQL}) IS NULL)
"""

def stats_without_results_sql(stats_sql: str, results_sql: str) -> str:
    return f"""
WITH s AS ({stats_sql}), r AS ({results_sql})
SELECT game_date, home_team, away_team, count(*) AS n_rows FROM s
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.game_date IS NOT DISTINCT FROM s.game_date
                  AND r.home_team IS NOT DISTINCT FROM s.home_team AND r.away_team IS NOT DISTINCT FROM s.away_team)
GROUP BY game_date, home_team, away_team
"""


STATS_CONFLICTING_REPEATS_SQL = f"""
WITH acc AS ({STATS_INGEST_SQL}),
v AS (SELECT league, game_date, home_team, away_team, {", ".join(STAT_COLUMNS)}, count(*) AS c
      FROM acc GROUP BY ALL)
SELECT league, game_date, home_team, away_team, count(*) AS versions, sum(c)::BIGINT AS n_rows
FROM v GROUP BY league, game_date, home_team, away_team HAVING count(*) > 1
"""
