"""Readers for the feeds as they arrive: JSON result lists, fixture replies, CSV files and zip archives.

All readers declare their schema instead of inferring it, bind CSV columns by
name (in any case and order) rather than by position, and turn the usual
missing-value tokens into SQL NULL. Archives are unpacked on executors, many at
a time, and each is read in chunks.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.csv as arrow_csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.session import ship_package
from touchline.streaming.feeds import MATCH_RESULTS_SCHEMA

# One results record as the results feed sends it.
RESULT_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("datetime", T.StringType()),
        *[f for f in MATCH_RESULTS_SCHEMA.fields if f.name in ("h", "a", "goals", "xG")],
    ]
)

# Text that means "missing" in the CSV files.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL",
    "NaN", "None", "n/a", "nan", "null",
]

# What a number or date must look like; Spark's own casts also take texts such as "1d" or "2024".
_TYPED_TEXT = {
    T.DoubleType(): r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$",
    T.LongType(): r"^\s*[+-]?[0-9]+\s*$",
    T.TimestampNTZType(): r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$",
}


def results_from_records(records: DataFrame, league: str = "league", season_year: str = "season_year", fetched_at: str = "fetched_at") -> DataFrame:
    """Result records (one struct column ``r`` per record) to ``match_results`` rows."""
    return records.select(
        F.col(league).alias("league"),
        F.col(season_year).cast("int").alias("season_year"),
        F.col(fetched_at).cast("timestamp_ntz").alias("fetched_at"),
        F.col("r.id").try_cast("bigint").alias("result_id"),
        F.col("r.datetime").alias("datetime"),
        F.col("r.h").alias("h"),
        F.col("r.a").alias("a"),
        F.col("r.goals").alias("goals"),
        F.col("r.xG").alias("xG"),
    )


def read_results_json(spark: SparkSession, root: str) -> DataFrame:
    """Stored result fetches ``<root>/league=<L>/season_year=<Y>/fetched_at=<time>/<file>.json``, each a JSON array.

    League, season and fetch time come from the folder names, so copying or
    touching files changes nothing, and only the folders of a filter are listed.
    """
    fetch = [T.StructField(name, T.StringType()) for name in ("league", "season_year", "fetched_at")]
    raw = spark.read.schema(T.StructType([*RESULT_RECORD_SCHEMA.fields, *fetch])).option("multiLine", True).json(root)
    record = F.struct(*[F.col(f.name) for f in RESULT_RECORD_SCHEMA.fields])
    return results_from_records(raw.select("league", "season_year", "fetched_at", record.alias("r")))


def results_from_bodies(replies: DataFrame, body: str = "body") -> DataFrame:
    """API replies (league, season_year, fetched_at, body text) to ``match_results`` rows."""
    records = replies.select(
        "league", "season_year", "fetched_at", F.explode(F.from_json(F.col(body), T.ArrayType(RESULT_RECORD_SCHEMA))).alias("r")
    )
    return results_from_records(records)


def fixture_replies_from_bodies(replies: DataFrame, body: str = "body") -> DataFrame:
    """Fixtures API replies (response_id, competition_code, requested_at, http_status, body) to stored replies.

    A reply without a ``matches`` key (or a failed request) keeps a null list.
    """
    from touchline.streaming.feeds import FIXTURE_RESPONSES_SCHEMA

    envelope = T.StructType([FIXTURE_RESPONSES_SCHEMA["matches"]])
    parsed = replies.select("*", F.from_json(F.col(body), envelope).alias("__e"))
    return parsed.select(
        F.col("response_id").cast("bigint").alias("response_id"),
        "competition_code",
        F.col("requested_at").cast("timestamp_ntz").alias("requested_at"),
        F.col("http_status").cast("int").alias("http_status"),
        F.when(F.col("http_status") == 200, F.col("__e.matches")).alias("matches"),
    )


def _typed(text: Column, name: str, dtype: T.DataType) -> Column:
    """``text`` as ``dtype``; text that is no such value fails the job."""
    value = F.when(text.rlike(_TYPED_TEXT[dtype]), text.try_cast(dtype))
    malformed = F.raise_error(F.concat(F.lit(f"malformed {name}: "), text)).cast(dtype)
    return F.when(text.isNotNull(), F.coalesce(value, malformed))


def bind_csv(df: DataFrame, columns: Sequence[tuple[str, T.DataType]]) -> DataFrame:
    """Select ``columns`` by case-insensitive name from an all-text table and cast them.

    Missing tokens become null. A column absent from the file raises, and so does
    a number or date that can't be read.
    """
    by_lower = {c.lower(): c for c in df.columns}
    texts = []
    for name, _ in columns:
        src = by_lower.get(name.lower())
        if src is None:
            raise ValueError(f"CSV file lacks column {name}")
        c = F.col(f"`{src}`")
        texts.append(F.when(~c.isin(MISSING_TOKENS), c).alias(name))
    # A step of its own, so that each text is compared with the missing tokens once.
    return df.select(*texts).select(
        *[(F.col(name) if isinstance(dtype, T.StringType) else _typed(F.col(name), name, dtype)).alias(name) for name, dtype in columns]
    )


# A line of whole fields, each without quotes or quoted from end to end. A record can't go on after it.
_WHOLE_RECORD = r'^(?!\s+$)(?:[^",\r]*+|"(?:[^"\r]++|"")*+")(?:,(?:[^",\r]*+|"(?:[^"\r]++|"")*+"))*+$'


def _files_by_header(spark: SparkSession, path: str) -> list[tuple[bool, list[str]]]:
    """The files under ``path`` in groups with the same header line; empty files are left out.

    Each group comes with whether every line of its files is a record of its own.
    """
    # Lines are numbered in the order in which they are read, so a file's first line has the least number.
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("number")
    )
    first = F.min_by(F.regexp_extract("value", r"^[^\r]*", 0), F.when(F.col("file_block_start") == 0, F.col("number")))
    files = lines.groupBy(F.col("file_path").alias("file")).agg(first.alias("header"), F.bool_and(F.col("value").rlike(_WHOLE_RECORD)).alias("whole"))
    groups = files.groupBy("header", "whole").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header", "whole").collect()
    return [(group.whole, [unquote(file) for file in group.files]) for group in groups]


def read_csv(spark: SparkSession, path: str, columns: Sequence[tuple[str, T.DataType]]) -> DataFrame:
    """A headed CSV file, or a folder of them, read as text and bound by name.

    Files may differ in their headers: those with the same one are read together, and each
    group is bound by its own. Telling the groups apart takes a pass over the files' text.
    Files without line breaks inside fields are read in pieces, the others by one task each.
    """
    reader = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
    )
    groups = _files_by_header(spark, path) or [(False, [path])]
    return reduce(DataFrame.unionAll, [bind_csv(reader.option("multiLine", not whole).csv(files), columns) for whole, files in groups])


def _unpack(member: str, columns: Sequence[tuple[str, T.DataType]], chunk_bytes: int):
    names = [name for name, _ in columns]

    def rows(archive: zipfile.ZipFile, inner: str) -> Iterator[pa.RecordBatch]:
        with archive.open(inner) as file:
            header = next(filter(None, csv.reader(io.TextIOWrapper(file, "utf-8-sig", newline=""))), [])
        by_lower = {c.lower(): c for c in header}
        if missing := [name for name in names if name.lower() not in by_lower]:
            raise ValueError(f"{inner} lacks column {missing[0]}")
        found = [by_lower[name.lower()] for name in names]
        short: list[str] = []

        def keep_short(row: arrow_csv.InvalidRow) -> str:
            if row.actual_columns > row.expected_columns:
                return "error"
            short.append(row.text)
            return "skip"

        def filled() -> Iterator[pa.RecordBatch]:
            """The rows that end before the last column, with null for what they lack."""
            texts = [dict(zip(header, fields)) for text in short if text.strip() for fields in csv.reader(io.StringIO(text, newline=""))]
            short.clear()
            if texts:
                yield pa.RecordBatch.from_arrays([pa.array([t.get(c) for t in texts], pa.string()) for c in found], names)

        with archive.open(inner) as file:
            chunks = arrow_csv.open_csv(
                file,
                arrow_csv.ReadOptions(block_size=chunk_bytes, use_threads=False),
                arrow_csv.ParseOptions(newlines_in_values=True, invalid_row_handler=keep_short),
                arrow_csv.ConvertOptions(column_types=dict.fromkeys(header, pa.string()), include_columns=found),
            )
            for chunk in chunks:
                yield pa.RecordBatch.from_arrays(chunk.columns, names)
                yield from filled()
        yield from filled()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in chain.from_iterable(batch.column("content") for batch in batches):
            with zipfile.ZipFile(io.BytesIO(content.as_py())) as archive:
                for inner in archive.namelist():
                    if inner.rsplit("/", 1)[-1] == member:
                        yield from rows(archive, inner)

    return run


def unpack_csv(archives: DataFrame, member: str, columns: Sequence[tuple[str, T.DataType]], chunk_bytes: int = 16_000_000) -> DataFrame:
    """Rows of the CSV file ``member`` in every zip archive of the binary column ``content``.

    Archives are unpacked in parallel, each as a stream of ``chunk_bytes`` at a time; a longer row fails the job.
    Columns bind by name in any case; an archive without ``member`` adds no rows.
    """
    ship_package(archives.sparkSession)
    text_schema = T.StructType([T.StructField(name, T.StringType()) for name, _ in columns])
    return bind_csv(archives.select("content").mapInArrow(_unpack(member, columns, chunk_bytes), text_schema), columns)


def read_zip_member(spark: SparkSession, archives: str, member: str, columns: Sequence[tuple[str, T.DataType]]) -> DataFrame:
    """Rows of the CSV file ``member`` inside every zip archive (of 2 GB at most) under ``archives``.

    Zip files can't be split, so the rows of each are dealt out anew for later stages to use the whole cluster.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(archives)
    return unpack_csv(files, member, columns).repartition(spark.sparkContext.defaultParallelism)


STATS_CSV_COLUMNS: list[tuple[str, T.DataType]] = [
    ("League", T.StringType()),
    ("Date", T.StringType()),
    ("Time", T.StringType()),
    ("Season", T.StringType()),
    ("home_team", T.StringType()),
    ("away_team", T.StringType()),
    *[
        (f"{side}_Team_{stat}", T.DoubleType())
        for stat in ("Shots", "Shotsontarget", "Possession", "Fouls", "Offside")
        for side in ("Home", "Away")
    ],
]

VALUATIONS_CSV_COLUMNS: list[tuple[str, T.DataType]] = [
    ("player_id", T.LongType()),
    ("date", T.TimestampNTZType()),
    ("market_value_in_eur", T.LongType()),
    ("current_club_id", T.LongType()),
    ("current_club_name", T.StringType()),
    ("player_club_domestic_competition_id", T.StringType()),
]
