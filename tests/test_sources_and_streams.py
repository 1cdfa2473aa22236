"""Feed readers on small made-up files, and a streaming job stopped and restarted midway."""

from __future__ import annotations

import io
import json
import os
import urllib.error
import urllib.request
import zipfile

import pytest

from tests.rows import same_rows
from touchline import jobs
from touchline.plans import results, valuations
from touchline.sources import api, feeds
from touchline.sources.tables import Feeds, read_table
from touchline.streaming import feeds as streams
from touchline.sources.stored import StoredTable
from pyspark.sql import types as T


def test_results_json_and_api_bodies(spark, tmp_path):
    # Made-up records in the results feed's JSON shape; the second has a non-object home team.
    records = [
        {"id": "11", "datetime": "2024-08-16 19:00:00", "h": {"id": "1", "title": "Leeds"}, "a": {"id": "2", "title": "Arsenal"},
         "goals": {"h": "1", "a": "2"}, "xG": {"h": "0.5", "a": "1.25"}},
        {"id": "12", "datetime": "2024-08-18 13:00:00", "h": None, "a": {"id": "2", "title": "Arsenal"},
         "goals": {"h": "0", "a": "0"}, "xG": {"h": "0.1", "a": "0.2"}},
    ]
    d = tmp_path / "results" / "league=EPL" / "season_year=2024" / "fetched_at=2024-09-01 07%3A00%3A00"
    d.mkdir(parents=True)
    (d / "fetch.json").write_text(json.dumps(records))
    rows = feeds.read_results_json(spark, str(tmp_path / "results"))
    clean = results.clean_results(rows).collect()
    got = {(r.season, r.home_team, r.away_team, r.home_team_goals, r.away_team_xg) for r in clean}
    assert got == {("2024-2025", None, "Arsenal", 0, 0.2), ("2024-2025", "Leeds", "Arsenal", 1, 1.25)}

    # The fetch time is the folder's, whenever the file was written or touched.
    os.utime(d / "fetch.json", (0, 0))
    assert {str(r.fetched_at) for r in rows.collect()} == {"2024-09-01 07:00:00"}


def test_failed_requests_fail_the_job_but_are_kept(spark, tmp_path):
    requests = api.fixtures_requests([{"fixtures_code": c} for c in ("PL", "BL", "PL")])
    assert [r["path"] for r in requests] == [f"competitions/{c}/matches?status=SCHEDULED" for c in ("BL", "PL")]
    stored = spark.createDataFrame([(r["path"], '{"matches": []}') for r in requests], "path string, body string")
    table = StoredTable(str(tmp_path / "raw"))
    assert api.keep_replies(api.replay(spark, requests, stored), table).count() == 2
    with pytest.raises(RuntimeError, match="1 requests failed: 404 .*PL"):
        api.keep_replies(api.replay(spark, requests, stored.where("path LIKE '%BL%'")), table)
    assert sorted(r.http_status for r in table.read(spark).collect()) == ["200", "200", "200", "404"]


def test_requests_carry_filter_and_token(monkeypatch):
    """The web is replaced by a function that notes what it is asked."""
    asked = []

    def answer(request, timeout):
        asked.append((request.full_url, dict(request.header_items())))
        raise urllib.error.HTTPError(request.full_url, 403, "no", {}, io.BytesIO(b"forbidden"))

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    (request,) = api.fixtures_requests([{"fixtures_code": "PL"}])
    reader = api.FeedApiReader({"requests": json.dumps([request]), "base": "https://feed.example/", "token": "made-up"})
    ((_, _, status, body),) = [row for part in reader.partitions() for row in reader.read(part)]
    assert (status, body) == ("403", "forbidden")
    assert asked == [("https://feed.example/competitions/PL/matches?status=SCHEDULED", {"X-auth-token": "made-up"})]


def test_csv_binds_by_name_in_any_case_and_order(spark, tmp_path):
    path = tmp_path / "vals.csv"
    # Made-up valuation rows; columns reordered, one extra, mixed case, missing tokens.
    path.write_text(
        "Current_Club_Name,extra,MARKET_VALUE_IN_EUR,date,player_id,current_club_id,player_club_domestic_competition_id\n"
        "Club A ,x,100,2024-01-05,7,1,GB1\n"
        "NA,y,NaN,2024-02-01 10:30:00,8,,\n"
    )
    df = feeds.read_csv(spark, str(path), feeds.VALUATIONS_CSV_COLUMNS)
    assert [f.name for f in df.schema.fields] == [n for n, _ in feeds.VALUATIONS_CSV_COLUMNS]
    got = sorted(df.collect(), key=lambda r: r.player_id)
    assert (got[0].current_club_name, got[0].market_value_in_eur, got[0].current_club_id) == ("Club A ", 100, 1)
    assert (got[1].current_club_name, got[1].market_value_in_eur, got[1].current_club_id) == (None, None, None)
    assert got[1].date.hour == 10


def test_results_stream_survives_restart(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    src = tmp_path / "arriving"
    table = read_table(spark, folder, "match_results")
    fetches = sorted(r.fetched_at for r in table.select("fetched_at").distinct().collect())
    cut = fetches[len(fetches) // 2]
    # Newer fetches arrive first, older ones after the restart.
    table.where(table.fetched_at >= cut).repartition(2).write.parquet(str(src / "a"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    streams.run_to_end(streams.results_latest_stream(spark, str(src), out, ckpt, max_files_per_trigger=1))
    table.where(table.fetched_at < cut).repartition(3).write.parquet(str(src / "b"))
    streams.run_to_end(streams.results_latest_stream(spark, str(src), out, ckpt, max_files_per_trigger=1))
    final = StoredTable(f"{out}/latest").read(spark).select(*results.UPSERT_COLUMNS)
    assert same_rows(final.collect(), jobs.results_upsert(spark, folder).collect())


def test_fixture_bodies(spark):
    body = json.dumps({"matches": [{"id": 1, "utcDate": "2024-09-14T11:30:00Z", "status": "SCHEDULED", "matchday": 3,
                                    "season": {"startDate": "2024-08-16", "endDate": "2025-05-25"},
                                    "homeTeam": {"id": 1, "name": "Arsenal FC"}, "awayTeam": {"id": 2, "name": "Leeds United FC"}}]})
    replies = spark.createDataFrame(
        [(1, "PL", "2024-09-02 07:00:00", 200, body), (2, "PL", "2024-09-09 07:00:00", 429, "")],
        T.StructType(
            [
                T.StructField("response_id", T.LongType()),
                T.StructField("competition_code", T.StringType()),
                T.StructField("requested_at", T.StringType()),
                T.StructField("http_status", T.IntegerType()),
                T.StructField("body", T.StringType()),
            ]
        ),
    )
    stored = feeds.fixture_replies_from_bodies(replies).collect()
    by_id = {r.response_id: r for r in stored}
    assert by_id[1].matches[0].homeTeam.name == "Arsenal FC"
    assert by_id[2].matches is None


def test_malformed_csv_values_and_missing_columns_fail(spark, tmp_path):
    # Made-up rows: a number and a date that can't be read, and a file without a needed column.
    columns = feeds.VALUATIONS_CSV_COLUMNS
    header = ",".join(n for n, _ in columns)
    for i, row in enumerate(["7,2024-01-05,12x,1,Club A,GB1", "7,5 May,12,1,Club A,GB1"]):
        (tmp_path / f"{i}.csv").write_text(f"{header}\n{row}\n")
        with pytest.raises(Exception, match="malformed"):
            feeds.read_csv(spark, str(tmp_path / f"{i}.csv"), columns).collect()
    (tmp_path / "short.csv").write_text("player_id,date\n7,2024-01-05\n")
    with pytest.raises(ValueError, match="lacks column"):
        feeds.read_csv(spark, str(tmp_path / "short.csv"), columns)


def test_csv_files_with_different_headers_load_as_one_table(spark, tmp_path):
    # Made-up valuation rows in files with other column orders, cases and further columns; one file is empty.
    columns = feeds.VALUATIONS_CSV_COLUMNS
    names = [n for n, _ in columns]
    value = dict(zip(names, ["7", "2024-01-05", "12", "1", '"Club, ""A""\nB"', "GB1"]))
    folder = tmp_path / "a folder"
    folder.mkdir()
    orders = [names, names[::-1], [*names[3:], "extra", *names[:3]], names]
    for i, order in enumerate(orders):
        header = ",".join(n.upper() if i == 1 else n for n in order)
        (folder / f"part {i}.csv").write_text(f"{header}\n{','.join(value.get(n, 'x') for n in order)}\n")
    (folder / "empty.csv").write_text("")
    got = feeds.read_csv(spark, str(folder), columns)
    assert [tuple(r) for r in got.drop("date").collect()] == [(7, 12, 1, 'Club, "A"\nB', "GB1")] * 4


def test_archives_are_read_by_member(spark, tmp_path):
    # Made-up archives: two hold the file with different column orders, one lacks it, one lacks a column.
    columns = [("Name", T.StringType()), ("goals", T.LongType())]

    def pack(name: str, members: dict[str, str]) -> None:
        with zipfile.ZipFile(tmp_path / name, "w") as archive:
            for member, text in members.items():
                archive.writestr(member, text)

    pack("a.zip", {"x/data.csv": "name,goals\nA,1\nNA,\n", "other.csv": "k\n1\n"})
    pack("b.zip", {"data.csv": 'GOALS,more,NAME\n2,x,"B\nC"\n'})
    pack("c.zip", {"other.csv": "k\n1\n"})
    rows = feeds.read_zip_member(spark, str(tmp_path), "data.csv", columns).collect()
    assert sorted(map(tuple, rows), key=str) == [("A", 1), ("B\nC", 2), (None, None)]
    pack("d.zip", {"data.csv": "name\nA\n"})
    with pytest.raises(Exception, match="lacks column goals"):
        feeds.read_zip_member(spark, str(tmp_path), "data.csv", columns).collect()


def test_archived_rows_may_lack_their_last_fields(spark):
    # Made-up file with a blank line and rows that end early, one of them in quotes.
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        archive.writestr("data.csv", 'name,goals,place\nA,1,x\n\n"B, ""b"""\nC,2\n')
    archives = spark.createDataFrame([(bytearray(packed.getvalue()),)], "content binary")
    columns = [("place", T.StringType()), ("name", T.StringType()), ("goals", T.LongType())]
    rows = feeds.unpack_csv(archives, "data.csv", columns)
    assert sorted(map(tuple, rows.collect()), key=lambda r: r[1]) == [("x", "A", 1), (None, 'B, "b"', None), (None, "C", 2)]
    assert "MapInArrow" in rows._jdf.queryExecution().executedPlan().toString()


def test_large_csv_files_are_read_in_pieces_unless_fields_span_lines(spark, tmp_path):
    # Made-up names: with a comma and a quote, and in the second file with a line break too.
    columns = [("name", T.StringType()), ("goals", T.LongType())]
    rows = [('"A, ""B"""', 'A, "B"'), ('"C\nD"', "C\nD")]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        for i, (written, name) in enumerate(rows):
            (tmp_path / f"{i}.csv").write_text("name,goals\n" + "".join(f"{written},{n}\n" for n in range(2000)))
            got = feeds.read_csv(spark, str(tmp_path / f"{i}.csv"), columns)
            assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == [(name, n) for n in range(2000)]
            assert (got.rdd.getNumPartitions() > 1) == (i == 0)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_squad_value_stream_keeps_its_state_in_the_stored_tables(spark, data_dir, tmp_path):
    f = Feeds(spark, os.path.join(data_dir, "sf0.001"))
    f.player_valuations.write.parquet(str(tmp_path / "arriving"))
    calendar = valuations.season_calendar(results.clean_results(f.match_results))
    started = streams.squad_value_stream(spark, str(tmp_path / "arriving"), calendar, f.team_aliases, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    streams.run_to_end(started)
    assert not any(progress["stateOperators"] for progress in started[0].recentProgress)
