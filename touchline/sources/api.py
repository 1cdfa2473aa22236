"""Fetching feed replies from remote services as a Spark data source.

Each request (one results league-season, or one fixtures competition) is one
input partition, so requests run in parallel on executors instead of one at a
time. ``base + path`` is fetched over HTTP with an optional token header.
``replay`` answers the same requests from a table of stored replies. Replies are
returned raw (status and body text); ``keep_replies`` stores them before they are
parsed, since a task retry repeats its request, and fails on any HTTP error.

Request options are JSON: ``requests`` is a list of objects with a ``path``
and any key columns (for example league and season_year) that are copied to
the output row.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

from touchline.session import ship_package
from touchline.sources.stored import StoredTable

REPLY_SCHEMA = StructType(
    [
        StructField("request", StringType()),
        StructField("requested_at", StringType()),
        StructField("http_status", StringType()),
        StructField("body", StringType()),
    ]
)


class _Request(InputPartition):
    def __init__(self, spec: dict):
        super().__init__(json.dumps(spec, sort_keys=True))
        self.spec = spec


def fetch(base: str, path: str, token: str | None, retries: int) -> tuple[int, str]:
    """One request; returns (status, body)."""
    import urllib.error
    import urllib.request

    headers = {"X-Auth-Token": token} if token else {}
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(urllib.request.Request(base + path, headers=headers), timeout=60) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            if e.code in (429, 500, 502, 503) and attempt < retries:
                time.sleep(2**attempt)
                continue
            return e.code, e.read().decode("utf-8", "replace")
    return 599, ""


class FeedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.requests = json.loads(options.get("requests", "[]"))
        self.base = options.get("base", "")
        self.token = options.get("token")
        self.retries = int(options.get("retries", "0"))

    def partitions(self):
        return [_Request(r) for r in self.requests]

    def read(self, partition: _Request) -> Iterator[tuple]:
        spec = partition.spec
        at = datetime.now(timezone.utc).replace(tzinfo=None).isoformat(sep=" ", timespec="seconds")
        status, body = fetch(self.base, spec["path"], self.token, self.retries)
        yield (json.dumps(spec, sort_keys=True), at, str(status), body)


class FeedApiDataSource(DataSource):
    """``spark.read.format("feed_api")``: one partition per request, raw replies out."""

    @classmethod
    def name(cls) -> str:
        return "feed_api"

    def schema(self):
        return REPLY_SCHEMA

    def reader(self, schema):
        return FeedApiReader(self.options)


def fetch_replies(
    spark: SparkSession,
    requests: list[dict],
    base: str,
    token: str | None = None,
    retries: int = 0,
) -> DataFrame:
    """Raw replies of ``requests``, fetched in parallel; the token never appears in the output."""
    ship_package(spark)
    spark.dataSource.register(FeedApiDataSource)
    reader = (
        spark.read.format("feed_api")
        .option("requests", json.dumps(requests))
        .option("base", base)
        .option("retries", str(retries))
    )
    if token:
        reader = reader.option("token", token)
    return reader.load()


def replay(spark: SparkSession, requests: list[dict], stored: DataFrame) -> DataFrame:
    """Answers to ``requests`` from ``stored`` (path, body) in the form of :func:`fetch_replies`; 404 where there is none."""
    asked = spark.createDataFrame([(json.dumps(r, sort_keys=True), r["path"]) for r in requests], "request string, path string")
    answers = stored.select(F.col("path").alias("__path"), F.coalesce("body", F.lit("")).alias("__body"))
    return asked.join(answers, asked["path"] == answers["__path"], "left").select(
        "request",
        F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss").alias("requested_at"),
        F.when(F.col("__body").isNull(), "404").otherwise("200").alias("http_status"),
        F.coalesce("__body", F.lit("")).alias("body"),
    )


def keep_replies(replies: DataFrame, table: StoredTable) -> DataFrame:
    """Add raw replies to ``table`` before anything parses them, and return them as stored.

    A request that was answered with an error fails the job; its reply is in the
    table all the same.
    """
    spark = replies.sparkSession
    before = set(table.folders(spark))
    table.append(replies)
    (new,) = set(table.folders(spark)) - before
    kept = spark.read.schema(replies.schema).parquet(new)
    failed = kept.where("http_status <> '200'").select("http_status", "request").orderBy("request")
    if rows := failed.take(5):
        raise RuntimeError(f"{failed.count()} requests failed: " + "; ".join(f"{r.http_status} for {r.request}" for r in rows))
    return kept


def results_requests(competitions: list[dict]) -> list[dict]:
    """One request per configured (league, season) of the results feed."""
    return [
        {"path": f"results/{c['results_league']}/{y}.json", "league": c["results_league"], "season_year": y}
        for c in competitions
        for y in c["seasons"]
    ]


def fixtures_requests(competitions: list[dict]) -> list[dict]:
    """One scheduled-matches request per distinct competition of the fixtures API."""
    codes = sorted({c["fixtures_code"] for c in competitions})
    return [{"path": f"competitions/{code}/matches?status=SCHEDULED", "competition_code": code} for code in codes]
