"""Hand-written rows for the semantics that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from triplake.functions.columns import hour_label, minutes_between, money_avg, money_sum, period_from_file
from triplake.operators import marts as om
from triplake.operators.conform import trusted_trips
from triplake.operators.joins import Dimension
from triplake.operators.requests import validate_requests
from triplake.schemas import YELLOW

RAW_DDL = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count double, "
    "trip_distance double, RatecodeID double, store_and_fwd_flag string, PULocationID int, DOLocationID int, "
    "payment_type bigint, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double, Airport_fee double, source_file string"
)
ZONE_DDL = "locationid int, borough string, zone string, service_zone string"
T0 = dt.datetime(2024, 1, 10, 8, 30)


def trip(pu=1, do=2, pickup=T0, minutes=10, total=10.0, passengers=1.0, file="yellow_tripdata_2024-01.parquet", **kw):
    row = dict(
        VendorID=1, tpep_pickup_datetime=pickup,
        tpep_dropoff_datetime=None if minutes is None else pickup + dt.timedelta(minutes=minutes),
        passenger_count=passengers, trip_distance=1.0, RatecodeID=1.0, store_and_fwd_flag="N",
        PULocationID=pu, DOLocationID=do, payment_type=1, fare_amount=8.0, extra=0.5, mta_tax=0.5,
        tip_amount=1.0, tolls_amount=0.0, improvement_surcharge=0.3, total_amount=total,
        congestion_surcharge=None, Airport_fee=0.0, source_file=file,
    )
    row.update(kw)
    return row


@pytest.fixture
def zones(spark):
    rows = [(1, "Queens", "Alpha", "Boro Zone"), (2, "Brooklyn", "Beta", "Boro Zone"), (2, "Brooklyn", "Beta 2", "Boro Zone")]
    return Dimension(spark.createDataFrame(rows, ZONE_DDL))


def raw(spark, rows):
    cols = [c.split()[0] for c in RAW_DDL.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], RAW_DDL)


def test_period_comes_from_the_file_not_the_pickup(spark, zones):
    rows = [trip(pickup=dt.datetime(2023, 12, 31, 23, 50), do=1)]
    t = trusted_trips(raw(spark, rows), zones, YELLOW).collect()
    assert [r.partition_dt for r in t] == ["2024-01"]
    names = spark.createDataFrame(
        [("yellow_tripdata_2024-03.parquet",), ("green_tripdata_2019-12.parquet",), ("x.parquet",), ("2024-03.csv",), (None,)],
        "source_file string",
    )
    assert [r.p for r in names.select(period_from_file().alias("p")).collect()] == ["2024-03", "2019-12", None, None, None]


def test_zone_joins_drop_unknown_and_multiply_repeated_ids(spark, zones):
    rows = [trip(pu=1, do=1), trip(pu=1, do=2), trip(pu=2, do=2), trip(pu=None, do=1), trip(pu=9, do=1), trip(pu=1, do=None)]
    got = trusted_trips(raw(spark, rows), zones, YELLOW).groupBy("dropoff_zone", "pickup_zone").count().collect()
    counts = {(r.pickup_zone, r.dropoff_zone): r["count"] for r in got}
    assert counts == {
        ("Alpha", "Alpha"): 1,
        ("Alpha", "Beta"): 1,
        ("Alpha", "Beta 2"): 1,
        ("Beta", "Beta"): 1,
        ("Beta", "Beta 2"): 1,
        ("Beta 2", "Beta"): 1,
        ("Beta 2", "Beta 2"): 1,
    }


def test_marts_keep_different_trips(spark, zones):
    rows = [
        trip(do=1, total=0.0),
        trip(do=1, total=-5.0),
        trip(do=1, total=None),
        trip(do=1, minutes=0, total=7.0),
        trip(do=1, minutes=-3, total=7.0),
        trip(do=1, minutes=None, total=7.0),
    ]
    t = trusted_trips(raw(spark, rows), zones, YELLOW)
    cost = om.summarized_trip_cost(t).collect()
    assert len(cost) == 1 and cost[0].sum_total_amount == 21.0
    assert cost[0].sum_congestion_surcharge is None
    time = om.trip_peak_time(t).collect()
    assert [(r.trip_hour, r.trips_per_hour) for r in time] == [("08:00:00", 3)]


def test_integer_codes_truncate_and_never_fail(spark, zones):
    rows = [
        trip(do=1, passengers=1.9),
        trip(do=1, passengers=float("nan")),
        trip(do=1, passengers=3e10),
        trip(do=1, passengers=-2.7),
    ]
    got = sorted(
        (r.passenger_count for r in trusted_trips(raw(spark, rows), zones, YELLOW).collect()), key=lambda v: (v is None, v)
    )
    assert got == [-2, 1, None, None]


def test_hours_and_durations_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 3, 30))], "a timestamp_ntz, b timestamp_ntz"
    )
    r = df.select(hour_label("a").alias("h"), minutes_between("a", "b").alias("m")).collect()[0]
    assert (r.h, r.m) == ("02:00:00", 60.0)


def test_money_rounds_true_ties_away_from_zero(spark):
    df = spark.createDataFrame([(1.0, "a"), (1.005, "b"), (2.995, "c"), (-2.995, "d")], "v double, k string")
    got = {r.k: r.s for r in df.groupBy("k").agg(money_sum("v").alias("s")).collect()}
    assert got == {"a": 1.0, "b": 1.01, "c": 3.0, "d": -3.0}
    # 12 tips whose true mean is 2.995
    tips = [2.99] * 6 + [3.0] * 6
    avg = spark.createDataFrame([(t,) for t in tips], "v double").agg(money_avg("v").alias("a")).collect()[0].a
    assert avg == 3.0
    nulls = spark.createDataFrame([(None,)], "v double").agg(money_sum("v").alias("s")).collect()[0].s
    assert nulls is None
    nan = spark.createDataFrame([(1.0,), (float("nan"),)], "v double").agg(money_sum("v").alias("s")).collect()[0].s
    assert nan != nan


def test_job_arguments(spark):
    # Made-up requests covering the argument rules of each job.
    rows = [
        (1, "trip_ingestion", "yellow_tripdata", "2024", None, None),
        (2, "trip_ingestion", "Yellow_tripdata", "2024", None, None),
        (3, "trip_ingestion", "fhv_tripdata", "24", "03", None),
        (4, "trip_ingestion", "fhv_tripdata", "2024", "3", None),
        (5, "trusted", None, None, "2024-13", None),
        (6, "trusted", None, None, "2024-03", None),
        (7, "delivery", None, None, "full", " trip_peak_time , trip_peak_zones"),
        (8, "delivery", None, None, "full", "trip_peak_time,,trip_peak_zones"),
        (9, "delivery", None, None, "2024/03", None),
        (10, "delivery", None, None, "full", "TRIP_PEAK_TIME"),
        (11, "geo_ingestion", None, None, None, None),
        (12, "cleanup", None, None, None, None),
        (13, "trusted", None, None, "2024-03\n", None),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, job string, trip_type string, year string, month string, tables string")
    got = {r.request_id: r.valid for r in validate_requests(df).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False, 6: True, 7: True, 8: False, 9: False, 10: False, 11: True, 12: False, 13: False}


def test_mart_names_and_months_are_checked():
    assert om.select_marts("trip_peak_time, trip_peak_zones") == ["trip_peak_time"]


def test_single_role_join_and_period_stamp(spark, zones):
    from triplake.operators.conform import join_zone, stamp_period

    rows = raw(spark, [trip(pu=1, do=2), trip(pu=2, do=9), trip(pu=None, do=1)])
    joined = join_zone(stamp_period(rows, "2030-01"), zones, "PULocationID", "pickup")
    got = sorted((r.pickup_zone, r.partition_dt) for r in joined.collect())
    assert got == [("Alpha", "2030-01"), ("Beta", "2030-01"), ("Beta 2", "2030-01")]
    assert {"pickup_neighborhood", "pickup_service_zone", "DOLocationID"} <= set(joined.columns)
