"""Structured Streaming jobs over feed files arriving in a folder.

Each job reads new Parquet files of one feed with a declared schema, keeps
its state in the checkpoint folder (so a stopped job resumes where it left
off, and replayed micro-batches rewrite the same output) and writes:

* results: the latest version per ``result_id``, merged into a stored table of
  which only the parts with new versions are rewritten (an older fetch arriving
  late never wins), and the league table derived from it; rejected rows go to a
  quarantine sink;
* valuations: each distinct valid row once across all time (streaming
  de-duplication keeps the seen rows in the state store) and a quarantine;
  squad values refreshed per micro-batch for the seasons it touched;
* fixtures: the latest successful reply per competition and its next matchday;
  failed requests go to their own sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from touchline.plans import fixtures as fx
from touchline.plans import results as rs
from touchline.plans import squads as sq
from touchline.plans import standings as st
from touchline.plans import valuations as vs
from touchline.sources.stored import StoredTable

_TEAM = T.StructType([T.StructField(n, T.StringType()) for n in ("id", "title", "short_title")])
_PAIR = T.StructType([T.StructField("h", T.StringType()), T.StructField("a", T.StringType())])

MATCH_RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("league", T.StringType()),
        T.StructField("season_year", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("result_id", T.LongType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("h", _TEAM),
        T.StructField("a", _TEAM),
        T.StructField("goals", _PAIR),
        T.StructField("xG", _PAIR),
    ]
)

PLAYER_VALUATIONS_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("market_value_in_eur", T.LongType()),
        T.StructField("current_club_id", T.LongType()),
        T.StructField("current_club_name", T.StringType()),
        T.StructField("player_club_domestic_competition_id", T.StringType()),
    ]
)

_NAMED = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
FIXTURE_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("competition_code", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField(
            "matches",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("utcDate", T.StringType()),
                        T.StructField("status", T.StringType()),
                        T.StructField("matchday", T.IntegerType()),
                        T.StructField(
                            "season",
                            T.StructType([T.StructField("startDate", T.StringType()), T.StructField("endDate", T.StringType())]),
                        ),
                        T.StructField("homeTeam", _NAMED),
                        T.StructField("awayTeam", _NAMED),
                    ]
                )
            ),
        ),
    ]
)


def _read(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    # Landing folders often nest files by day or by fetch, so look into subfolders too.
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _file_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _batch_sink(df: DataFrame, fn, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def results_latest_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    with_league_table: bool = False,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Keep ``<out>/latest`` (one row per match, newest fetch wins) current as fetches arrive.

    With ``with_league_table`` the standings of the current versions are
    rewritten to ``<out>/league_table`` after every micro-batch, so a
    corrected match is recounted rather than added twice.
    """
    raw = _read(spark, source, MATCH_RESULTS_SCHEMA, max_files_per_trigger)
    q_bad = _file_sink(rs.results_quarantine(raw), f"{out}/quarantine", f"{checkpoint}/quarantine", available_now)
    latest = StoredTable(f"{out}/latest")
    standings = StoredTable(f"{out}/league_table")

    def write(batch: DataFrame, _: int) -> None:
        if rs.merge_results(latest, batch) and with_league_table:
            standings.replace(st.league_table(rs.settled_matches(latest.read(batch.sparkSession))))

    q_latest = _batch_sink(rs.typed_results(raw), write, f"{checkpoint}/latest", "append", available_now)
    return [q_bad, q_latest]


def valuations_ingest_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Append each distinct valid valuation once to ``<out>/valuations``; rejects to ``<out>/quarantine``.

    De-duplication has no watermark on purpose: valuation dates arrive out of
    order and a copy may come any time later, so every seen row stays in the
    (checkpointed) state store and no row is dropped for being late.
    """
    raw = _read(spark, source, PLAYER_VALUATIONS_SCHEMA, max_files_per_trigger)
    q_bad = _file_sink(vs.valuations_quarantine(raw), f"{out}/quarantine", f"{checkpoint}/quarantine", available_now)
    q_ok = _file_sink(vs.valuations_ingest(raw), f"{out}/valuations", f"{checkpoint}/valuations", available_now)
    return [q_bad, q_ok]


def squad_value_stream(
    spark: SparkSession,
    source: str,
    calendar: DataFrame,
    aliases: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Keep ``<out>/squad_value`` equal to squad value over all valuations seen so far.

    Valuations get their season from the static calendar (broadcast as-of
    join), and each micro-batch merges its per-player peaks into the stored ones
    and recomputes only the seasons they belong to. The stored peaks are all that has
    to be kept: merged again after a stop, a batch changes nothing.
    """
    raw = _read(spark, source, PLAYER_VALUATIONS_SCHEMA, max_files_per_trigger)
    valued = vs.valuation_seasons(raw, calendar)
    peaks_table, values_table = StoredTable(f"{out}/peaks"), StoredTable(f"{out}/squad_value")

    def write(batch: DataFrame, _: int) -> None:
        # The batch's peaks are read again for each table; they are few next to its valuations.
        peaks = vs.player_season_peaks(batch).persist()
        sq.refresh_stored_squad_values(peaks_table, values_table, peaks, aliases)
        peaks.unpersist()

    return [_batch_sink(valued, write, f"{checkpoint}/peaks", "append", available_now)]


def next_matchday_stream(
    spark: SparkSession,
    source: str,
    aliases: DataFrame,
    out: str,
    checkpoint: str,
    pick: str = "first",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Keep ``<out>/next_matchday`` at the next matchday of each competition's latest successful reply."""
    raw = _read(spark, source, FIXTURE_RESPONSES_SCHEMA, max_files_per_trigger)
    q_bad = _file_sink(fx.fixtures_failed_requests(raw), f"{out}/failed_requests", f"{checkpoint}/failed", available_now)
    latest = (
        fx.successful_replies(raw)
        .groupBy("competition_code")
        .agg(F.max(F.struct("requested_at", "response_id", "matches")).alias("__r"))
        .select("competition_code", F.col("__r.response_id").alias("response_id"), F.col("__r.matches").alias("matches"))
    )
    table = StoredTable(f"{out}/next_matchday")

    def write(batch: DataFrame, _: int) -> None:
        table.replace(fx.next_matchday(batch, aliases, pick))

    return [q_bad, _batch_sink(latest, write, f"{checkpoint}/latest", "complete", available_now)]


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
