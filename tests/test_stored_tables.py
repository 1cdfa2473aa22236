"""Stored tables: whole replacement, merging by parts, and restarts after a stop."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from touchline import jobs
from touchline.plans import history, results, squads
from touchline.sources.stored import StoredTable
from touchline.sources.tables import read_table


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def broken(df):
    """``df`` with one more column value that fails when rows are written, as a lost disk would."""
    return df.withColumn(df.columns[0], F.when(F.rand() < 2, F.raise_error(F.lit("made to fail"))).cast(df.dtypes[0][1]))


def test_failed_writes_leave_the_table(spark, tmp_path):
    table = StoredTable(str(tmp_path / "t"))
    assert table.read(spark) is None
    first = spark.range(5)
    assert table.replace(first) == 5
    for write in (table.replace, table.append, lambda df: table.merge(df, "id", lambda old, new: old.union(new))):
        with pytest.raises(Exception, match="made to fail"):
            write(broken(spark.range(9)))
        assert rows(table.read(spark)) == rows(first)
    assert table.append(spark.range(5, 7)) == 2
    assert rows(table.read(spark)) == rows(spark.range(7))
    # A table can be replaced by what is made from it.
    assert table.replace(table.read(spark).where("id > 3")) == 3
    assert rows(table.read(spark)) == [(4,), (5,), (6,)]


def test_ingest_stopped_midway_and_restarted(spark, data_dir, tmp_path, monkeypatch):
    folder, root = os.path.join(data_dir, "odd"), str(tmp_path / "results")
    whole = rows(jobs.results_ingest(spark, folder, str(tmp_path / "once")))
    replace = StoredTable.replace

    def stopping(self, df, partition_by=()):
        return replace(self, broken(df) if self.root.endswith("accepted") else df, partition_by)

    monkeypatch.setattr(StoredTable, "replace", stopping)
    with pytest.raises(Exception, match="made to fail"):
        jobs.results_ingest(spark, folder, root)
    monkeypatch.setattr(StoredTable, "replace", replace)
    for _ in range(2):
        assert rows(jobs.results_ingest(spark, folder, root)) == whole
    rejected = StoredTable(f"{root}/rejected").read(spark)
    assert rows(rejected) == rows(jobs.results_quarantine(spark, folder)) and rejected.count()
    (accepted,) = StoredTable(f"{root}/accepted").folders(spark)
    assert any(name.startswith("league=") for name in os.listdir(accepted))


def test_fetches_merged_in_any_order(spark, data_dir, tmp_path):
    raw = read_table(spark, os.path.join(data_dir, "sf0.001"), "match_results")
    accepted = results.results_ingest(raw).withColumn("batch", F.pmod(F.xxhash64("fetched_at"), F.lit(3))).persist()
    expected = rows(results.latest_versions(accepted.drop("batch")))
    order = [0, 1, 2]
    random.Random(4).shuffle(order)
    for name, batches in (("up", [0, 1, 2]), ("mixed", [*order, order[0]])):
        table = StoredTable(str(tmp_path / name))
        for batch in batches:
            results.merge_results(table, accepted.where(F.col("batch") == batch).drop("batch"))
        assert rows(table.read(spark)) == expected
    before = set(table.folders(spark))
    one = table.read(spark).limit(1).withColumn("fetched_at", F.expr("fetched_at + INTERVAL 1 DAY"))
    assert results.merge_results(table, one) == 1
    assert len(before & set(table.folders(spark))) == len(before) - 1
    accepted.unpersist()


def test_squad_values_of_other_seasons_keep_their_files(spark, tmp_path):
    aliases = spark.createDataFrame([], "alias_id bigint, feed string, alias string, canonical string")
    columns = "season string, current_club_name string, player_id bigint, peak_value bigint"
    old = spark.createDataFrame([("2019-2020", "A", 1, 10), ("2020-2021", "A", 1, 20), ("2020-2021", "B", 2, 6)], columns)
    new = spark.createDataFrame([("2020-2021", "A", 1, 15), ("2020-2021", "A", 3, 40)], columns)
    peaks, values = StoredTable(str(tmp_path / "peaks")), StoredTable(str(tmp_path / "values"))
    squads.refresh_stored_squad_values(peaks, values, old, aliases)
    before = set(values.folders(spark))
    for _ in range(2):
        squads.refresh_stored_squad_values(peaks, values, new, aliases)
        assert rows(values.read(spark)) == [("2019-2020", "A", 10.0), ("2020-2021", "A", 30.0), ("2020-2021", "B", 6.0)]
    assert len(before & set(values.folders(spark))) == 1


def test_history_grows_fetch_by_fetch(spark, data_dir, tmp_path):
    """Fetches added one by one, some twice, give the table of one run."""
    whole = read_table(spark, os.path.join(data_dir, "odd"), "match_results")
    season = whole.groupBy("league", "season_year").agg(F.count_distinct("fetched_at").alias("n")).orderBy(F.desc("n")).first()
    own = whole.where((F.col("league") == season.league) & (F.col("season_year") == season.season_year))
    times = sorted(r[0] for r in own.select("fetched_at").distinct().collect())
    at_once, grown = StoredTable(str(tmp_path / "once")), StoredTable(str(tmp_path / "grown"))
    history.add_fetches(at_once, own)
    for time in [*times[:4], times[1], times[3]]:
        history.add_fetches(grown, own.where(F.col("fetched_at") == time))
    history.add_fetches(grown, own)
    columns = history.HISTORY_COLUMNS
    assert rows(grown.read(spark).select(*columns)) == rows(at_once.read(spark).select(*columns))


def test_versions_end_when_replaced_or_dropped(spark):
    """Made-up fetches 1 to 4: match 1 is revised and reverts, match 2 vanishes and returns; fetch 5 has no match at all."""
    seen = {1: [(1, 0), (2, 0)], 2: [(1, 3), (2, 0)], 3: [(1, 0)], 4: [(1, 0), (2, 0)], 5: []}
    types = "league string, season_year int, result_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, home_team_goals int"
    at = {n: dt.datetime(2024, 9, n) for n in seen}
    fetched = [("L", 2024, i, at[n], None, goals) for n, found in seen.items() for i, goals in [*found, (None, None)]]
    others = [F.lit(None).cast("string").alias(c) for c in history.VERSION if c != "home_team_goals"]
    fetched = spark.createDataFrame(fetched, types).select("*", *others)
    got = history.with_fetches(fetched.limit(0), fetched).select("result_id", "home_team_goals", "valid_from", "valid_to")
    expected = [(1, 0, 1, 2), (1, 3, 2, 3), (1, 0, 3, 5), (2, 0, 1, 3), (2, 0, 4, 5)]
    assert rows(got) == sorted(((i, g, at[a], at[b]) for i, g, a, b in expected), key=str)
