"""Texts with very many matches or lines. All addresses and numbers are made up for the tests."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from touchline.llm.lines import without_repeated_lines
from touchline.llm.personal import find_personal_data


def test_time_follows_the_number_of_matches(spark):
    def seconds(n: int) -> float:
        text = " ".join(f"10.{i % 200}.{i % 250}.7" for i in range(n))
        docs = spark.createDataFrame([(text,)], "text string")
        begin = time.monotonic()
        row = find_personal_data(docs).select(F.size("ip_spans").alias("n"), F.col("ip_spans")[n - 1]["end"].alias("end")).first()
        assert tuple(row) == (n, len(text))
        return time.monotonic() - begin

    seconds(100)  # compiles the expressions
    assert seconds(40_000) < 4 * seconds(10_000) + 5


def test_context_words_count_only_from_their_start(spark):
    texts = ["classname 123-45-6789", "ssn 123-45-6789", "SSNs: 123-45-6789, 234-56-7890"]
    found = find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert [r[0] for r in found.select(F.size("ssn_spans")).collect()] == [0, 1, 2]


def test_time_follows_the_number_of_lines(spark):
    def seconds(n: int) -> float:
        text = "\n".join(f"line {i} of a long list" for i in range(n))
        docs = spark.createDataFrame([(1, text), (2, f"{text}\nan end of its own")], "doc_id bigint, text string")
        begin = time.monotonic()
        rows = without_repeated_lines(docs).orderBy("doc_id").collect()
        assert [(r.text, r.n_removed, r.n_runs) for r in rows] == [(text, 0, 0), ("an end of its own", n, 1)]
        return time.monotonic() - begin

    seconds(100)  # compiles the expressions
    times = seconds(10_000), seconds(40_000)
    assert times[1] < 4 * times[0] + 5
