"""Table sinks round-trip in every mode; physical plans keep their scale properties."""

from __future__ import annotations

import os

import pytest

from touchline import jobs
from touchline.plans import  valuations
from touchline.sources.sinks import FolderTarget, JdbcTarget, read_back, write_table


def _small(spark):
    return spark.createDataFrame([(1, "a", None), (2, None, 1.5)], "id bigint, name string, v double")


def test_jdbc_round_trip_on_embedded_derby(spark, tmp_path):
    url = f"jdbc:derby:{tmp_path / 'db'};create=true"
    target = JdbcTarget(url, {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    df = _small(spark)
    assert write_table(df, target, "SMALL", "replace") == 2
    assert write_table(df, target, "SMALL", "append") == 2
    assert read_back(spark, target, "SMALL").count() == 4
    assert write_table(df, target, "SMALL", "replace") == 2
    assert sorted(r[0] for r in read_back(spark, target, "SMALL").collect()) == [1, 2]
    with pytest.raises(Exception):
        write_table(df, target, "SMALL", "fail")


def test_refresh_all_reports_rows(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    target = FolderTarget(str(tmp_path / "pub"))
    report = {r.table_name: r.rows_written for r in jobs.refresh_all(spark, folder, target).collect()}
    assert report["match_data"] == jobs.match_data(spark, folder).count()
    assert report["unplayed_games"] == jobs.unplayed_games(spark, folder).count()
    again = {r.table_name: r.rows_written for r in jobs.refresh_all(spark, folder, target).collect()}
    assert again == report
    assert read_back(spark, target, "match_data").count() == report["match_data"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_squad_value_plan(spark, data_dir):
    plan = _plan(jobs.squad_value(spark, os.path.join(data_dir, "sf0.01")))
    assert "WindowGroupLimit" in plan
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns(spark, data_dir):
    df = jobs.valuation_seasons(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(df)
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "player_valuations" in line]
    assert scans and all("current_club_id" not in s.split("ReadSchema")[-1] for s in scans)


def _aggregates_first(df) -> bool:
    """Whether rows are aggregated where they are read, before any is dealt out."""
    return "Aggregate" in _plan(df).split("Exchange")[-1]


@pytest.fixture
def one_valuation(spark):
    # A made-up valuation.
    return spark.sql("SELECT 7L, timestamp_ntz'2024-01-05', 100L, 1L, 'Club A', 'GB1' FROM range(1)").toDF(*valuations.VALUATION_COLUMNS)


def test_repeated_valuations_are_counted_after_the_shuffle(one_valuation):
    assert not _aggregates_first(valuations.duplicate_valuations(one_valuation))


def test_transfers_take_one_shuffle(one_valuation):
    plan = _plan(valuations.player_transfers(one_valuation))
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan


def test_valuations_lose_repeats_after_the_shuffle(one_valuation):
    assert not _aggregates_first(valuations.valuations_ingest(one_valuation))


def test_squad_values_before_kickoff_aggregate_peaks_after_the_shuffle(spark, data_dir):
    plan = _plan(jobs.point_in_time_squad_value(spark, os.path.join(data_dir, "sf0.001")))
    below = plan.split("partial_max(market_value_in_eur")[1]
    assert "REPARTITION_BY_COL" in below.split("Exchange")[1]


def test_players_are_ranked_without_a_copy_for_each_match(spark, data_dir):
    plan = _plan(jobs.point_in_time_squad_value(spark, os.path.join(data_dir, "sf0.001")))
    assert "explode(sequence(" not in plan.split("WindowGroupLimit", 1)[1]
