"""Every published version of each match, with the time it held.

A row holds from ``valid_from`` until just before ``valid_to``; the newest has no end. The
results as published at any instant are the rows that hold then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.plans.results import RESULTS_INGEST_SQL, RESULTS_TABLE_COLUMNS, results_ingest
from touchline.sources.stored import StoredTable

SEASON = ["league", "season_year"]
VERSION = [c for c in RESULTS_TABLE_COLUMNS if c not in (*SEASON, "fetched_at", "result_id")]
HISTORY_COLUMNS = [*SEASON, "result_id", "valid_from", "valid_to", *VERSION]


def fetched_versions(match_results: DataFrame) -> DataFrame:
    """Each match's version in each fetch, as a history row that holds from the fetch on.

    Rows of one match that differ within a fetch leave the greatest. A row without a
    ``result_id`` stands for each fetch itself, which may hold no accepted match at all.
    """
    version = F.max(F.struct(*VERSION)).alias("v")
    versions = results_ingest(match_results).groupBy(*SEASON, "result_id", F.col("fetched_at").alias("valid_from")).agg(version)
    found = versions.select(*SEASON, "result_id", "valid_from", F.lit(None).cast("timestamp_ntz").alias("valid_to"), "v.*")
    fetches = match_results.select(*SEASON, F.col("fetched_at").alias("valid_from")).distinct()
    return found.unionByName(fetches, allowMissingColumns=True)


def with_fetches(history: DataFrame, fetched: DataFrame) -> DataFrame:
    """``history`` continued by the fetches of ``fetched`` that are later than its last change.

    A version ends when the next fetch of its season has another one or lacks the match.
    Fetches are to come in time order. One that comes again changes nothing: it is either
    earlier than the last change or equal to what holds now.
    """
    changed = history.groupBy(*SEASON).agg(F.max(F.greatest("valid_from", "valid_to")).alias("changed"))
    new = fetched.join(changed, SEASON, "left").where("changed IS NULL OR valid_from > changed").drop("changed")
    in_order = Window.partitionBy(*SEASON).orderBy("valid_from")
    fetches = new.where("result_id IS NULL").select(*SEASON, "valid_from", F.row_number().over(in_order).alias("n"))

    # What holds now is continued as if it were fetch 0.
    held = history.where("valid_to IS NULL").withColumn("n", F.lit(0))
    seen = held.unionByName(new.where("result_id IS NOT NULL").join(fetches, [*SEASON, "valid_from"]))
    seen = seen.select(*SEASON, "result_id", "valid_from", "n", F.struct(*VERSION).alias("v"))
    match = Window.partitionBy(*SEASON, "result_id").orderBy("n")
    goes_on = (F.lag("n").over(match) == F.col("n") - 1) & F.lag("v").over(match).eqNullSafe(F.col("v"))
    runs = seen.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("starts").over(match))
    runs = runs.groupBy(*SEASON, "result_id", "run").agg(
        F.min("valid_from").alias("valid_from"), (F.max("n") + 1).alias("n"), F.first("v").alias("v")
    )
    ended = runs.join(fetches.withColumnRenamed("valid_from", "valid_to"), [*SEASON, "n"], "left")
    return history.where("valid_to IS NOT NULL").unionByName(ended.select(*SEASON, "result_id", "valid_from", "valid_to", "v.*"))


def add_fetches(table: StoredTable, match_results: DataFrame) -> int:
    """Continue the stored history by raw fetches; returns the number of parts written anew."""
    return table.merge(fetched_versions(match_results), SEASON, with_fetches)


RESULTS_HISTORY_SQL = f"""
WITH fetches AS (
  SELECT *, row_number() OVER w AS n, lead(fetched_at) OVER w AS next_at
  FROM (SELECT DISTINCT league, season_year, fetched_at FROM match_results)
  WINDOW w AS (PARTITION BY league, season_year ORDER BY fetched_at)
), versions AS (
  SELECT *, row_number() OVER (PARTITION BY league, season_year, result_id, fetched_at
                               ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in VERSION)}) AS place
  FROM ({RESULTS_INGEST_SQL})
), islands AS (
  SELECT v.*, n, next_at,
         n - row_number() OVER (PARTITION BY league, season_year, result_id, {", ".join(VERSION)} ORDER BY n) AS island
  FROM versions v JOIN fetches USING (league, season_year, fetched_at) WHERE place = 1
)
SELECT league, season_year, result_id, min(fetched_at) AS valid_from, last(next_at ORDER BY n) AS valid_to, {", ".join(VERSION)}
FROM islands GROUP BY league, season_year, result_id, island, {", ".join(VERSION)}
"""
