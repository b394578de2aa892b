"""Streaming jobs on hand-made monthly files: restarts, late rows, repeats,
and a file that arrives twice."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, rows_of
from test_edge_cases import ZONE_DDL, raw, trip
from triplake.functions.columns import hour_start
from triplake.operators.conform import trusted_trips
from triplake.operators.joins import Dimension
from triplake.operators.marts import summarized_trip_cost, trip_peak_zones
from triplake.operators.quality import evaluate
from triplake.schemas import YELLOW
from triplake.streaming import jobs

JAN = "yellow_tripdata_2024-01.parquet"
FEB = "yellow_tripdata_2024-02.parquet"


def month_rows():
    jan = [
        trip(file=JAN, pickup=dt.datetime(2024, 1, 5, 9, 15), do=1),
        trip(file=JAN, pickup=dt.datetime(2024, 1, 5, 9, 15), do=1),  # exact repeat
        trip(file=JAN, pickup=dt.datetime(2024, 1, 6, 10, 0), pu=2, total=-3.0),
        trip(file=JAN, pickup=dt.datetime(2024, 1, 7, 11, 0), pu=9),
    ]
    feb = [
        trip(file=FEB, pickup=dt.datetime(2024, 2, 1, 0, 5), do=2),
        trip(file=FEB, pickup=dt.datetime(2024, 1, 5, 9, 40), do=1),  # late row for a January hour
        trip(file=FEB, pickup=dt.datetime(2024, 1, 5, 9, 15), do=1),  # same trip as in January, other file
        trip(file=FEB, pickup=dt.datetime(2024, 2, 2, 7, 0), passengers=None),
    ]
    return {JAN: jan, FEB: feb}


@pytest.fixture
def zones(spark):
    rows = [(1, "Queens", "Alpha", "Airports"), (2, "Brooklyn", "Beta", "Boro Zone"), (2, "Brooklyn", "Beta", "Boro Zone")]
    return Dimension(spark.createDataFrame(rows, ZONE_DDL))


def write_file(spark, folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    df = raw(spark, rows)
    table = pa.Table.from_pandas(df.toPandas(), preserve_index=False)
    pq.write_table(table, os.path.join(folder, name), coerce_timestamps="us", allow_truncated_timestamps=True)


def schema(spark):
    return raw(spark, [trip()]).schema


def all_raw(spark):
    rows = month_rows()
    return raw(spark, rows[JAN] + rows[FEB])


def test_trusted_load_resumes_and_skips_a_file_arriving_twice(spark, zones, tmp_path):
    watched, out = str(tmp_path / "in"), str(tmp_path / "trusted")
    paths = jobs.StreamPaths(str(tmp_path / "cp"), out)
    rows = month_rows()
    write_file(spark, watched, JAN, rows[JAN])
    jobs.stream_trusted_load(spark, jobs.file_stream(spark, watched, schema(spark)), zones, paths)
    write_file(spark, watched, FEB, rows[FEB])
    got = jobs.stream_trusted_load(spark, jobs.file_stream(spark, watched, schema(spark)), zones, paths)
    expected = trusted_trips(all_raw(spark), zones, YELLOW)
    cols = expected.columns
    assert_same_rows(rows_of(got.select(*cols)), rows_of(expected))
    # the January file arrives again under the same name: nothing is loaded twice
    write_file(spark, watched, JAN, rows[JAN])
    again = jobs.stream_trusted_load(spark, jobs.file_stream(spark, watched, schema(spark)), zones, paths)
    assert again.count() == expected.count()


def test_hourly_state_takes_late_rows(spark, tmp_path):
    watched = str(tmp_path / "in")
    paths = jobs.StreamPaths(str(tmp_path / "cp"), str(tmp_path / "out"))
    rows = month_rows()
    write_file(spark, watched, JAN, rows[JAN])
    first = {r.window_start: r.n_trips for r in jobs.stream_hourly_pickups(spark, jobs.file_stream(spark, watched, schema(spark)), paths).collect()}
    assert first[dt.datetime(2024, 1, 5, 9)] == 2
    write_file(spark, watched, FEB, rows[FEB])
    got = rows_of(jobs.stream_hourly_pickups(spark, jobs.file_stream(spark, watched, schema(spark)), paths))
    batch = all_raw(spark).groupBy(hour_start("tpep_pickup_datetime")).count()
    assert_same_rows(got, rows_of(batch))
    assert dict(got)[dt.datetime(2024, 1, 5, 9)] == 4


def test_watermark_drops_rows_later_than_the_bound(spark, tmp_path):
    watched = str(tmp_path / "in")
    paths = jobs.StreamPaths(str(tmp_path / "cp"), str(tmp_path / "out"))
    rows = month_rows()
    write_file(spark, watched, JAN, rows[JAN])
    jobs.stream_watermarked_hourly(spark, jobs.file_stream(spark, watched, schema(spark)), paths, "1 hour")
    write_file(spark, watched, FEB, rows[FEB])
    got = {r.window_start: r.n_trips for r in jobs.stream_watermarked_hourly(
        spark, jobs.file_stream(spark, watched, schema(spark)), paths, "1 hour").collect()}
    # January windows closed before February arrived; February's late January rows are dropped
    assert got[dt.datetime(2024, 1, 5, 9)] == 2
    assert dt.datetime(2024, 2, 2, 7) not in got  # still open when the stream stopped


def test_watermark_counts_rows_ahead_of_their_file(spark, tmp_path):
    watched = str(tmp_path / "in")
    paths = jobs.StreamPaths(str(tmp_path / "cp"), str(tmp_path / "out"))
    ahead = [dt.datetime(2024, 3, 9, 8, 5), dt.datetime(2024, 3, 9, 8, 50), dt.datetime(2031, 1, 1)]
    write_file(spark, watched, JAN, month_rows()[JAN] + [trip(file=JAN, pickup=t) for t in ahead])
    got = {r.window_start: r for r in jobs.stream_watermarked_hourly(spark, jobs.file_stream(spark, watched, schema(spark)), paths).collect()}
    assert got[dt.datetime(2024, 3, 9, 8)].n_trips == 2 and got[dt.datetime(2031, 1, 1)].n_trips == 1
    assert got[dt.datetime(2024, 3, 9, 8)].window_end == dt.datetime(2024, 3, 9, 9)
    assert got[dt.datetime(2024, 1, 5, 9)].n_trips == 2  # closed by the file's own rows


def test_dedupe_keeps_one_copy_per_file(spark, tmp_path):
    watched = str(tmp_path / "in")
    paths = jobs.StreamPaths(str(tmp_path / "cp"), str(tmp_path / "out"))
    rows = month_rows()
    write_file(spark, watched, JAN, rows[JAN])
    jobs.stream_dedupe(spark, jobs.file_stream(spark, watched, schema(spark)), paths)
    write_file(spark, watched, FEB, rows[FEB])
    got = jobs.stream_dedupe(spark, jobs.file_stream(spark, watched, schema(spark)), paths)
    expected = all_raw(spark).dropDuplicates()
    assert_same_rows(rows_of(got.select(*expected.columns)), rows_of(expected))
    assert expected.count() == 7


def test_dedupe_removes_repeats_that_arrive_in_another_batch(spark, tmp_path):
    watched = str(tmp_path / "in")
    paths = jobs.StreamPaths(str(tmp_path / "cp"), str(tmp_path / "out"))
    rows = month_rows()
    no_month = trip(file="trips.parquet", passengers=None)
    write_file(spark, watched, "part1-" + JAN, rows[JAN][:1] + rows[FEB][3:] + [no_month])
    jobs.stream_dedupe(spark, jobs.file_stream(spark, watched, schema(spark)), paths)
    write_file(spark, watched, "part2-" + JAN, rows[JAN][1:] + rows[FEB] + [no_month])
    got = jobs.stream_dedupe(spark, jobs.file_stream(spark, watched, schema(spark)), paths)
    expected = raw(spark, rows[JAN] + rows[FEB] + [no_month]).dropDuplicates()
    assert_same_rows(rows_of(got.select(*expected.columns)), rows_of(expected))


def test_quality_keeps_all_rows_of_a_month_without_a_given_store(spark, zones, tmp_path):
    watched = str(tmp_path / "in")
    rows = month_rows()[JAN]
    paths = jobs.StreamPaths(str(tmp_path / "cp"), str(tmp_path / "quality"))
    for part in (rows[:2], rows[2:]):
        write_file(spark, watched, f"part{len(os.listdir(watched)) if os.path.isdir(watched) else 0}-" + JAN, part)
        got = jobs.stream_quality_by_file(spark, jobs.file_stream(spark, watched, schema(spark)), zones, paths)
    expected = evaluate(trusted_trips(raw(spark, rows), zones, YELLOW), by=["partition_dt"])
    assert_same_rows(rows_of(got), rows_of(expected.select(*got.columns)))


def test_quality_and_marts_per_arriving_file_equal_batch(spark, zones, tmp_path):
    watched = str(tmp_path / "in")
    rows = month_rows()
    write_file(spark, watched, JAN, rows[JAN])
    q_paths = jobs.StreamPaths(str(tmp_path / "qcp"), str(tmp_path / "quality"))
    jobs.stream_quality_by_file(spark, jobs.file_stream(spark, watched, schema(spark)), zones, q_paths)
    marts = jobs.stream_incremental_marts(
        spark, jobs.file_stream(spark, watched, schema(spark)), zones,
        str(tmp_path / "trusted"), str(tmp_path / "marts"), str(tmp_path / "mcp"),
    )
    write_file(spark, watched, FEB, rows[FEB])
    quality = jobs.stream_quality_by_file(spark, jobs.file_stream(spark, watched, schema(spark)), zones, q_paths)
    marts = jobs.stream_incremental_marts(
        spark, jobs.file_stream(spark, watched, schema(spark)), zones,
        str(tmp_path / "trusted"), str(tmp_path / "marts"), str(tmp_path / "mcp"),
    )
    trusted = trusted_trips(all_raw(spark), zones, YELLOW)
    expected_q = evaluate(trusted, by=["partition_dt"]).select("partition_dt", "ruleset", "column", "n_evaluated", "n_failed", "passed")
    assert_same_rows(rows_of(quality), rows_of(expected_q))
    cost = marts["summarized_trip_cost"]
    expected_cost = summarized_trip_cost(trusted)
    assert_same_rows(rows_of(cost.select(*expected_cost.columns)), rows_of(expected_cost))
    zones_mart = marts["trip_peak_zones"]
    expected_zones = trip_peak_zones(trusted)
    assert_same_rows(rows_of(zones_mart.select(*expected_zones.columns)), rows_of(expected_zones))


def test_quality_stays_exact_when_a_month_arrives_in_two_files(spark, zones, tmp_path):
    watched = str(tmp_path / "in")
    rows = month_rows()
    jan_a, jan_b = rows[JAN][:2], rows[JAN][2:]
    q_paths = jobs.StreamPaths(str(tmp_path / "qcp"), str(tmp_path / "quality"))
    trusted_store = str(tmp_path / "trusted")
    # the January file is published in two parts, arriving in separate batches
    write_file(spark, watched, "part1-" + JAN, jan_a)
    jobs.stream_quality_by_file(spark, jobs.file_stream(spark, watched, schema(spark)), zones, q_paths, trusted_store)
    write_file(spark, watched, "part2-" + JAN, jan_b)
    got = jobs.stream_quality_by_file(spark, jobs.file_stream(spark, watched, schema(spark)), zones, q_paths, trusted_store)
    trusted = trusted_trips(raw(spark, rows[JAN]), zones, YELLOW)
    expected = evaluate(trusted, by=["partition_dt"]).select("partition_dt", "ruleset", "column", "n_evaluated", "n_failed", "passed")
    assert_same_rows(rows_of(got), rows_of(expected))
