"""Player valuations: validated ingest, the season calendar, season assignment and player-level views.

``player_valuations`` is the largest feed and is skewed: the ``Without Club``
group alone holds about a tenth of all rows. Every aggregation here groups by
keys that include ``player_id`` first, or uses map-side partial aggregation, so
no single task ever receives a whole club. Where nearly all groups are single rows,
the rows are dealt out by player and date first: a partial aggregation would hold
all rows of a file block in memory and merge hardly any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.parsing import previous_season_label
from touchline.operators.asof import asof_backward
from touchline.operators.topk import top_k_per_group

VALUATION_COLUMNS = [
    "player_id",
    "date",
    "market_value_in_eur",
    "current_club_id",
    "current_club_name",
    "player_club_domestic_competition_id",
]

# Club id of the catch-all ``Without Club`` entry.
WITHOUT_CLUB_ID = 1


# --- validated ingest ----------------------------------------------------------


def valuation_rejection_reason() -> Column:
    """First rule a valuation row breaks, or null; a zero value is valid."""
    v = F.col("market_value_in_eur")
    return (
        F.when(v.isNull(), F.lit("no_value"))
        .when(v < 0, F.lit("bad_value"))
        .when(F.col("current_club_name").isNull() & F.col("current_club_id").isNull(), F.lit("no_club"))
    )


def valuations_quarantine(valuations: DataFrame) -> DataFrame:
    """Rejected valuation rows with the first rule each breaks; repeats kept."""
    return (
        valuations.select(*VALUATION_COLUMNS, valuation_rejection_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .select("player_id", "date", "market_value_in_eur", "current_club_id", "current_club_name", "reason")
    )


def valuations_ingest(valuations: DataFrame) -> DataFrame:
    """Accepted valuation rows, each distinct row once (any difference, even a trailing space, keeps both)."""
    accepted = valuations.select(*VALUATION_COLUMNS).where(valuation_rejection_reason().isNull())
    if not accepted.isStreaming:
        accepted = accepted.repartition("player_id", "date")
    return accepted.dropDuplicates(VALUATION_COLUMNS)


def duplicate_valuations(valuations: DataFrame) -> DataFrame:
    """Rows that occur more than once, all six columns compared with null equal to null."""
    return (
        valuations.select(*VALUATION_COLUMNS)
        .repartition("player_id", "date")
        .groupBy(*VALUATION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


# --- season calendar and as-of season assignment --------------------------------


def season_calendar(clean_results: DataFrame) -> DataFrame:
    """First and last non-null kickoff of every non-null season across all leagues."""
    return (
        clean_results.where(F.col("season").isNotNull())
        .groupBy("season")
        .agg(F.min("game_datetime").alias("game_datetime_min"), F.max("game_datetime").alias("game_datetime_max"))
    )


def season_starts(calendar: DataFrame) -> DataFrame:
    """One row per distinct season start; between equal starts the greater label wins."""
    return (
        calendar.where(F.col("game_datetime_min").isNotNull())
        .groupBy("game_datetime_min")
        .agg(F.max(F.struct("season", "game_datetime_max")).alias("__s"))
        .select("game_datetime_min", F.col("__s.season").alias("season"), F.col("__s.game_datetime_max").alias("season_end"))
    )


def valuation_seasons(valuations: DataFrame, calendar: DataFrame, bounded: bool = False) -> DataFrame:
    """Every valuation with the season in force at its date (backward as-of on season starts).

    Timestamps are compared, so a midnight valuation on an opening day falls in
    the previous season. Season ends are ignored unless ``bounded``, in which
    case a valuation after its season's last kickoff gets no season.
    """
    base = valuations.select("player_id", "date", "current_club_name", "market_value_in_eur")
    joined = asof_backward(
        base,
        season_starts(calendar),
        left_time="date",
        right_time="game_datetime_min",
        payload=["season", "season_end"],
    )
    season = F.col("season")
    if bounded:
        season = F.when(F.col("date") <= F.col("season_end"), season)
    return joined.select("player_id", "date", "current_club_name", "market_value_in_eur", season.alias("season"))


def player_season_peaks(valued: DataFrame, club_col: str = "current_club_name") -> DataFrame:
    """Highest (not latest) valuation per season, club and player; null if all are null.

    Rows with a null season, club or player are dropped, as a grouping by them
    would otherwise keep null groups.
    """
    return (
        valued.where(F.col("season").isNotNull() & F.col(club_col).isNotNull() & F.col("player_id").isNotNull())
        .groupBy("season", club_col, "player_id")
        .agg(F.max("market_value_in_eur").alias("peak_value"))
    )


# --- player-level views -----------------------------------------------------------


def player_peaks_all_clubs(valued: DataFrame) -> DataFrame:
    """A player's greatest value per season over all clubs."""
    return (
        valued.where(F.col("season").isNotNull() & F.col("market_value_in_eur").isNotNull())
        .groupBy("player_id", "season")
        .agg(F.max("market_value_in_eur").alias("peak_value"))
    )


def player_value_trajectory(valued: DataFrame) -> DataFrame:
    """Per player and season: peak, the peak of the season one year earlier, and the change."""
    peaks = player_peaks_all_clubs(valued)
    w = Window.partitionBy("player_id").orderBy("season")
    prev_season = F.lag("season").over(w)
    prev_peak = F.lag("peak_value").over(w)
    out = peaks.select(
        "player_id",
        "season",
        "peak_value",
        F.when(prev_season == previous_season_label(F.col("season")), prev_peak).alias("previous_peak"),
    )
    return out.withColumn("change", F.col("peak_value") - F.col("previous_peak"))


def top_players_per_season(valued: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most valuable players of each season by peak value, ties by player id."""
    peaks = player_peaks_all_clubs(valued)
    top = top_k_per_group(peaks, ["season"], "peak_value", n, tiebreak=["player_id"], rank_col="rank")
    return top.select("season", F.col("rank").cast("int").alias("rank"), "player_id", "peak_value")


def player_club_tenures(valuations: DataFrame) -> DataFrame:
    """Per player and club id: first and last valuation date, number of valuations, peak value."""
    return (
        valuations.where(F.col("current_club_id").isNotNull())
        .groupBy("player_id", "current_club_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("n_valuations"),
            F.max("market_value_in_eur").alias("peak_value"),
        )
    )


def player_transfers(valuations: DataFrame) -> DataFrame:
    """Club changes read from each player's dated valuations (club ids only; spellings never count).

    A repeated row directly follows its copy, at the same club, and so is never a change.
    """
    rows = valuations.where(F.col("current_club_id").isNotNull()).select("player_id", "date", "current_club_id")
    w = Window.partitionBy("player_id").orderBy("date", "current_club_id")
    seq = rows.select(
        "player_id",
        F.lag("current_club_id").over(w).alias("from_club_id"),
        F.col("current_club_id").alias("to_club_id"),
        F.lag("date").over(w).alias("last_date_from"),
        F.col("date").alias("first_date_to"),
    )
    return seq.where(F.col("from_club_id").isNotNull() & (F.col("from_club_id") != F.col("to_club_id")))


def latest_player_value(valuations: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Each player's latest valued row at or before ``as_of`` (default: the table's latest date).

    Ties on the date go to the greater value, then the smaller club name, nulls
    last. The default instant is a one-row aggregate joined by broadcast, never
    collected to the Spark driver.
    """
    rows = valuations.where(F.col("market_value_in_eur").isNotNull())
    if as_of is None:
        cutoff = valuations.agg(F.max("date").alias("__t"))
        rows = rows.crossJoin(F.broadcast(cutoff)).where(F.col("date") <= F.col("__t")).drop("__t")
    else:
        rows = rows.where(F.col("date") <= as_of)
    w = Window.partitionBy("player_id").orderBy(
        F.desc("date"), F.desc("market_value_in_eur"), F.asc_nulls_last("current_club_name")
    )
    return (
        rows.withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") == 1)
        .select("player_id", "date", "market_value_in_eur", "current_club_id", "current_club_name")
    )


# --- distribution views -------------------------------------------------------------


def valuation_quantiles(valued: DataFrame, percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Exact nearest-rank percentiles per season: the smallest v with at least q*n values <= v.

    Values are first counted per (season, value), so the window that forms the
    running count only sees distinct values, and the threshold test is done
    in integers (``100 * running >= p * n``).
    """
    rows = valued.where(F.col("season").isNotNull() & F.col("market_value_in_eur").isNotNull())
    counts = rows.groupBy("season", "market_value_in_eur").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy("season").orderBy("market_value_in_eur").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select(
        "season",
        "market_value_in_eur",
        F.sum("__c").over(w).alias("__run"),
        F.sum("__c").over(Window.partitionBy("season")).alias("n_values"),
    )
    aggs = [
        F.min(F.when(F.col("__run") * 100 >= F.col("n_values") * p, F.col("market_value_in_eur"))).alias(f"p{p}")
        for p in percents
    ]
    return cum.groupBy("season").agg(F.first("n_values").alias("n_values"), *aggs).select(
        "season", F.col("n_values").cast("bigint").alias("n_values"), *[f"p{p}" for p in percents]
    )


def approx_valuation_quantiles(valued: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 per season, rank error at most n / ``accuracy``.

    ``percentile_approx`` keeps a bounded-size summary per group and merges
    summaries map-side, so it suits seasons of any size.
    """
    rows = valued.where(F.col("season").isNotNull() & F.col("market_value_in_eur").isNotNull())
    agg = rows.groupBy("season").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("market_value_in_eur", [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return agg.select(
        "season",
        "n_values",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
    )


def approx_distinct_players(valuations: DataFrame, rsd: float = 0.01, exact_below: int = 1_000) -> DataFrame:
    """Rows and estimated distinct players per club name (null name as its own group).

    HyperLogLog++ sketches (``approx_count_distinct``) estimate large groups in
    one pass with bounded memory. Groups whose estimate is below
    ``exact_below`` are recounted exactly with a two-level distinct count, so
    small clubs are never approximated.
    """
    est = valuations.groupBy("current_club_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("player_id", rsd).alias("__est")
    )
    small = est.where(F.col("__est") < exact_below).select(F.col("current_club_name").alias("__club"))
    exact = (
        valuations.join(small, valuations["current_club_name"].eqNullSafe(small["__club"]), "left_semi")
        .select("current_club_name", "player_id")
        .where(F.col("player_id").isNotNull())
        .distinct()
        .groupBy("current_club_name")
        .agg(F.count(F.lit(1)).alias("__exact"))
        .withColumnRenamed("current_club_name", "__club")
    )
    out = est.join(exact, est["current_club_name"].eqNullSafe(exact["__club"]), "left")
    return out.select(
        "current_club_name",
        "n_rows",
        F.when(F.col("__est") < exact_below, F.coalesce(F.col("__exact"), F.lit(0))).otherwise(F.col("__est")).cast("bigint").alias("players_estimate"),
    )


def valuation_activity(valuations: DataFrame) -> DataFrame:
    """Monthly rows, distinct players, missing values and the share of ``Without Club`` rows."""
    month = F.trunc(F.col("date").cast("date"), "month")
    return (
        valuations.groupBy(month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("player_id").alias("n_players"),
            F.count_if(F.col("market_value_in_eur").isNull()).alias("n_null_values"),
            F.avg(F.when(F.col("current_club_id") == WITHOUT_CLUB_ID, 1.0).otherwise(0.0)).alias("hot_share"),
        )
    )


# --- reference SQL (DuckDB) ----------------------------------------------------------


def season_calendar_sql(clean_results_sql: str) -> str:
    return f"""
SELECT season, min(game_datetime) AS game_datetime_min, max(game_datetime) AS game_datetime_max
FROM ({clean_results_sql}) WHERE season IS NOT NULL GROUP BY season
"""


def valuation_seasons_sql(clean_results_sql: str, bounded: bool = False) -> str:
    season = "CASE WHEN v.date <= s.season_end THEN s.season END" if bounded else "s.season"
    return f"""
WITH cal AS ({season_calendar_sql(clean_results_sql)}),
starts AS (
  SELECT game_datetime_min AS start, arg_max(season, season) AS season,
         arg_max(game_datetime_max, season) AS season_end
  FROM cal WHERE game_datetime_min IS NOT NULL GROUP BY game_datetime_min
)
SELECT v.player_id, v.date, v.current_club_name, v.market_value_in_eur, {season} AS season
FROM player_valuations v ASOF LEFT JOIN starts s ON v.date >= s.start
"""


def player_season_peaks_sql(valued_sql: str) -> str:
    return f"""
SELECT season, current_club_name, player_id, max(market_value_in_eur) AS peak_value
FROM ({valued_sql})
WHERE season IS NOT NULL AND current_club_name IS NOT NULL AND player_id IS NOT NULL
GROUP BY season, current_club_name, player_id
"""


def player_peaks_sql(valued_sql: str) -> str:
    return f"""
SELECT player_id, season, max(market_value_in_eur) AS peak_value
FROM ({valued_sql}) WHERE season IS NOT NULL AND market_value_in_eur IS NOT NULL
GROUP BY player_id, season
"""


def player_value_trajectory_sql(valued_sql: str) -> str:
    return f"""
WITH p AS ({player_peaks_sql(valued_sql)})
SELECT p.player_id, p.season, p.peak_value, q.peak_value AS previous_peak, p.peak_value - q.peak_value AS change
FROM p LEFT JOIN p q ON q.player_id = p.player_id
  AND q.season = CAST(CAST(substr(p.season, 1, 4) AS INTEGER) - 1 AS VARCHAR) || '-' || substr(p.season, 1, 4)
"""


def top_players_per_season_sql(valued_sql: str) -> str:
    return f"""
SELECT season, rank, player_id, peak_value FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY season ORDER BY peak_value DESC, player_id) AS INTEGER) AS rank
  FROM ({player_peaks_sql(valued_sql)})
) WHERE rank <= 10
"""


def valuation_quantiles_sql(valued_sql: str) -> str:
    return f"""
WITH v AS (SELECT season, market_value_in_eur AS x FROM ({valued_sql})
           WHERE season IS NOT NULL AND market_value_in_eur IS NOT NULL),
r AS (SELECT season, x, row_number() OVER (PARTITION BY season ORDER BY x) AS rn, count(*) OVER (PARTITION BY season) AS n FROM v)
SELECT season, max(n)::BIGINT AS n_values,
  min(CASE WHEN rn * 100 >= n * 50 THEN x END) AS p50,
  min(CASE WHEN rn * 100 >= n * 90 THEN x END) AS p90,
  min(CASE WHEN rn * 100 >= n * 99 THEN x END) AS p99
FROM r GROUP BY season
"""


VALUATIONS_QUARANTINE_SQL = """
SELECT player_id, date, market_value_in_eur, current_club_id, current_club_name, reason FROM (
  SELECT *, CASE WHEN market_value_in_eur IS NULL THEN 'no_value'
                 WHEN market_value_in_eur < 0 THEN 'bad_value'
                 WHEN current_club_name IS NULL AND current_club_id IS NULL THEN 'no_club' END AS reason
  FROM player_valuations
) WHERE reason IS NOT NULL
"""

VALUATIONS_INGEST_SQL = """
SELECT DISTINCT player_id, date, market_value_in_eur, current_club_id, current_club_name, player_club_domestic_competition_id
FROM player_valuations
WHERE market_value_in_eur IS NOT NULL AND market_value_in_eur >= 0
  AND NOT (current_club_name IS NULL AND current_club_id IS NULL)
"""

DUPLICATE_VALUATIONS_SQL = """
SELECT player_id, date, market_value_in_eur, current_club_id, current_club_name,
       player_club_domestic_competition_id, count(*) AS copies
FROM player_valuations GROUP BY ALL HAVING count(*) > 1
"""

PLAYER_CLUB_TENURES_SQL = """
SELECT player_id, current_club_id, min(date) AS first_date, max(date) AS last_date,
       count(*) AS n_valuations, max(market_value_in_eur) AS peak_value
FROM player_valuations WHERE current_club_id IS NOT NULL GROUP BY player_id, current_club_id
"""

PLAYER_TRANSFERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM player_valuations WHERE current_club_id IS NOT NULL),
s AS (SELECT player_id, lag(current_club_id) OVER w AS from_club_id, current_club_id AS to_club_id,
             lag(date) OVER w AS last_date_from, date AS first_date_to
      FROM r WINDOW w AS (PARTITION BY player_id ORDER BY date, current_club_id))
SELECT * FROM s WHERE from_club_id IS NOT NULL AND from_club_id <> to_club_id
"""

LATEST_PLAYER_VALUE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY date DESC, market_value_in_eur DESC,
                                current_club_name ASC NULLS LAST) AS rn
  FROM player_valuations
  WHERE market_value_in_eur IS NOT NULL AND date <= (SELECT max(date) FROM player_valuations)
)
SELECT player_id, date, market_value_in_eur, current_club_id, current_club_name FROM r WHERE rn = 1
"""

VALUATION_ACTIVITY_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_rows, count(DISTINCT player_id) AS n_players,
       count(*) FILTER (WHERE market_value_in_eur IS NULL) AS n_null_values,
       avg(CASE WHEN current_club_id = 1 THEN 1.0 ELSE 0.0 END) AS hot_share
FROM player_valuations GROUP BY 1
"""
