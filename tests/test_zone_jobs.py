"""Cab positions, travel times between zones, and new editions of the zone lookup."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from compare import assert_matches_sql, assert_same_rows, duck_for, rows_of
from triplake.operators.marts import MARTS, TRIP_PEAK_ZONES_SQL
from triplake.operators.positions import CAB_POSITIONS_SQL, cab_positions
from triplake.operators.travel import travel_time_matrix
from triplake.plans import zones as pz
from triplake.plans.context import Lake, Sources, ensure_checkpoint_dir
from triplake.plans.marts import build_marts
from triplake.plans.reports import run_cab_positions, run_travel_time_matrix
from triplake.plans.trusted import build_trusted_backfill

TRIP_SCHEMA = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID bigint, DOLocationID bigint"


def made_up_trips(n: int, zones: list[int | None], seed: int) -> list[tuple]:
    """Invented trips over two days, some reversed, some lasting past midnight."""
    rng = random.Random(seed)
    start = dt.datetime(2024, 3, 9, 22)
    trips = []
    for _ in range(n):
        begin = start + dt.timedelta(minutes=rng.randrange(0, 300))
        trips.append((begin, begin + dt.timedelta(minutes=rng.randrange(-5, 90)), rng.choice(zones), rng.choice(zones)))
    return trips


def simulated_positions(trips: list[tuple]) -> list[tuple]:
    """Tries ever larger starting stocks until every pickup of the day finds a cab."""
    events = defaultdict(list)
    for begin, end, origin, target in trips:
        if end > begin:
            events[begin.date(), origin].append((begin, 1))
            events[end.date(), target].append((end, 0))
    found = []
    for (date, zone), changes in events.items():
        if zone is None:
            continue
        needed, served = -1, False
        while not served:
            needed += 1
            stock, served = needed, True
            for _, leaves in sorted(changes):
                stock += -1 if leaves else 1
                served &= stock >= 0
        pickups = sum(leaves for _, leaves in changes)
        found.append((date, zone, pickups, len(changes) - pickups, needed, stock))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_cab_positions_match_a_simulation(spark, seed):
    trips = made_up_trips(300, [1, 2, 3, None], seed)
    assert_same_rows(rows_of(cab_positions(spark.createDataFrame(trips, TRIP_SCHEMA))), simulated_positions(trips))
    assert cab_positions(spark.createDataFrame([], TRIP_SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cab_positions_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(run_cab_positions(spark, path), duck_for(path), CAB_POSITIONS_SQL)


def plain_matrix(trips: list[tuple], zones: list[tuple]) -> list[tuple]:
    """Sorted medians, then shortest paths through each zone in turn."""
    unreal = {i for i, borough in zones if borough in (None, "Unknown", "N/A")}
    real = {i for i, _ in zones if i is not None} - unreal
    minutes = defaultdict(list)
    for begin, end, origin, target in trips:
        if end > begin and origin != target and {origin, target} <= real:
            minutes[origin, target].append((end - begin) / dt.timedelta(minutes=1))
    own = {pair: sorted(values)[(len(values) + 1) // 2 - 1] for pair, values in minutes.items()}
    best = dict(own)
    for via in real:
        into = [(a, m) for (a, b), m in best.items() if b == via]
        onward = [(b, m) for (a, b), m in best.items() if a == via]
        for a, first in into:
            for b, second in onward:
                if a != b:
                    best[a, b] = min(best.get((a, b), float("inf")), first + second)
    return [(*pair, len(minutes.get(pair, [])), own.get(pair, chain)) for pair, chain in best.items()]


def test_travel_times_bridge_missing_pairs(spark):
    ensure_checkpoint_dir(spark)
    # A made-up line of ten zones, with one that is no real place and one that is listed twice.
    zones = [(i, "Queens") for i in range(10)] + [(10, "Unknown"), (11, "Bronx"), (11, None)]
    noon = dt.datetime(2024, 3, 10, 12)
    trips = [(noon, noon + dt.timedelta(minutes=i + 1), i, i + 1) for i in range(11)] * 2 + made_up_trips(12, [2, 3, 5, 10, 11, None], 3)
    lookup = spark.createDataFrame(zones, "locationid int, borough string")
    got = rows_of(travel_time_matrix(spark.createDataFrame(trips, TRIP_SCHEMA), lookup))
    assert_same_rows(got, plain_matrix(trips, zones))
    assert (0, 9, 0) in {r[:3] for r in got}
    assert travel_time_matrix(spark.createDataFrame([], TRIP_SCHEMA), lookup).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_travel_times_of_the_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck_for(path)
    trips = con.execute("SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID FROM yellow_trips").fetchall()
    zones = con.execute("SELECT locationid, borough FROM taxi_zones").fetchall()
    assert_same_rows(rows_of(run_travel_time_matrix(spark, path)), plain_matrix(trips, zones))


def busy_zones(path: str, zones: pa.Table | None = None) -> dict[tuple, int]:
    """The busy-zone mart by DuckDB, over another zone table if one is given."""
    con = duck_for(path)
    if zones is not None:
        con.register("edition", zones)
        con.execute("CREATE OR REPLACE VIEW taxi_zones AS SELECT * FROM edition")
    return {(month, *names): n for *names, n, month in con.execute(TRIP_PEAK_ZONES_SQL).fetchall()}


def stored_files(folder: str) -> set[str]:
    return {os.path.join(base, name) for base, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_adopting_rewrites_only_months_of_changed_zones(spark, sf0001):
    sources, lake = Sources(spark, sf0001), Lake.isolated(spark, "edition")
    trusted = build_trusted_backfill(spark, sf0001, lake)
    build_marts(spark, trusted, lake, mode="replace")
    zones = sources.table("taxi_zones").select(*pz.ZONE_COLUMNS)
    pz.replace_zone_table(spark, zones, lake)
    raw, folder = sources.family("yellow"), lake.table_path(lake.trusted_db, pz.TRUSTED_TABLE)
    files = stored_files(folder)

    def landed(*editions: str):
        """Invented lookup files, each fetched a day after the one before."""
        rows = [(i, "zones.csv", dt.datetime(2024, 1, 1 + i), text.encode()) for i, text in enumerate(editions)]
        return spark.createDataFrame(rows, "file_id bigint, file_name string, fetched_at timestamp_ntz, content binary")

    lines = zones.toPandas().sample(frac=1, random_state=1)[["zone", "locationid", "service_zone", "borough"]]
    same = lines.to_csv(index=False)
    assert pz.adopt_zone_lookup(spark, raw, landed(), lake).count() == 0
    assert pz.adopt_zone_lookup(spark, raw, landed("LocationID\n1\n", same), lake).count() == 0
    assert stored_files(folder) == files

    first = trusted.groupBy("pickup_zone").count().orderBy("count", "pickup_zone").first().pickup_zone
    renamed = lines.assign(zone=lines["zone"].replace(first, "A new name")).to_csv(index=False)
    changes = pz.adopt_zone_lookup(spark, raw, landed(same, renamed), lake).collect()
    assert {r.pickup_zone for r in changes} == {first, "A new name"}
    stored = spark.table(lake.qualified(lake.trusted_db, pz.TRUSTED_TABLE))
    assert stored.where(stored.pickup_zone == first).count() == 0
    for name, build in MARTS.items():
        assert_same_rows(rows_of(spark.table(lake.qualified(lake.analytics_db, name))), rows_of(build(stored)))
    assert files & stored_files(folder)
    assert pz.adopt_zone_lookup(spark, raw, landed(same, renamed), lake).count() == 0
