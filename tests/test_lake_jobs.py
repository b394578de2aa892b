"""Jobs over the stored lake, each against a plain version: busy instants, settled voids,
repairs, the quality gate and replayed requests."""

from __future__ import annotations

import bisect
import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, assert_same_rows, rows_of
from triplake.operators.concurrency import PEAK_CONCURRENT_TRIPS_SQL, peak_concurrent_trips
from triplake.operators.quality import evaluate
from triplake.operators.requests import validate_requests
from triplake.operators.settlement import TRIP_IDENTITY, settle_voided_trips
from triplake.plans import publish, repair, replay, summaries
from triplake.plans.catalog import write_table
from triplake.plans.compaction import compact_trusted
from triplake.plans.context import Lake, Sources
from triplake.plans.marts import MARTS
from triplake.plans.reports import run_peak_concurrent_trips
from triplake.plans.trusted import build_trusted_backfill
from triplake.schemas import TRUSTED_TABLE


def test_peaks_equal_a_minute_by_minute_count(spark):
    rng = random.Random(4)
    start = dt.datetime(2024, 3, 1)
    trips = []
    for _ in range(300):
        begin = start + dt.timedelta(minutes=rng.choice([0, rng.randrange(3000), rng.randrange(60), 1440]))
        trips.append((begin, begin + dt.timedelta(minutes=rng.choice([-5, 0, 1, 30, 30, 4000]))))
    trips.append((dt.datetime(2088, 1, 2, 12), dt.datetime(2088, 1, 5, 1)))
    spans = [(a, b) for a, b in trips if b > a]
    expected = []
    for day in sorted({a.date() for a, _ in spans}):
        minutes = [dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=m) for m in range(1440)]
        counts = [sum(a <= m < b for a, b in spans) for m in minutes]
        expected.append((day, max(counts), minutes[counts.index(max(counts))]))
    got = peak_concurrent_trips(spark.createDataFrame(trips, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"))
    assert_same_rows(rows_of(got), expected)


@pytest.mark.parametrize("folder", ["001", "_odd"])
def test_peaks_match_sql(spark, request, folder):
    path = request.getfixturevalue("sf001" if folder == "001" else "odd")
    assert_matches_sql(run_peak_concurrent_trips(spark, path), request.getfixturevalue(f"duck{folder}"), PEAK_CONCURRENT_TRIPS_SQL)


def test_voids_cancel_as_many_charges_as_possible(spark):
    rng = random.Random(8)
    when = dt.datetime(2024, 1, 1)
    totals = [10.0, -10.0, 7.25, -7.25, 0.0, None, float("nan"), -3.0]
    rows = [
        (f"yellow_tripdata_2024-0{rng.randrange(1, 3)}.parquet", rng.choice([1, None]), when, when, rng.choice([4, None]), 5, rng.choice(totals))
        for _ in range(400)
    ] + [("yellow_tripdata_2024-07.parquet", 1, when, when, 1, 1, None)]
    left, out = {}, {}
    for row in rows:
        month, total = row[0][16:23], row[-1]
        sums = out.setdefault(month, [0, 0, 0, 0.0, 0.0])
        if total is not None and total > 0:
            sums[0] += 1
            sums[3] += total
            sums[4] += total
            left[row[:-1], total] = left.get((row[:-1], total), 0) + 1
        sums[1] += total is not None and total < 0
    for row in rows:
        if row[-1] is not None and row[-1] < 0 and left.get((row[:-1], -row[-1]), 0):
            left[row[:-1], -row[-1]] -= 1
            out[row[0][16:23]][2] += 1
            out[row[0][16:23]][4] += row[-1]
    kinds = ["string", "int", "timestamp_ntz", "timestamp_ntz", "int", "int"]
    schema = ", ".join(f"{c} {k}" for c, k in zip(TRIP_IDENTITY, kinds)) + ", total_amount double"
    assert_same_rows(rows_of(settle_voided_trips(spark.createDataFrame(rows, schema))), [(m, *v) for m, v in out.items()])


def test_repair_restores_damaged_months_only(spark, sf0001):
    lake = Lake.isolated(spark, "repair-test")
    name = lake.qualified(lake.trusted_db, TRUSTED_TABLE)
    build_trusted_backfill(spark, sf0001, lake)
    rows = Sources(spark, sf0001).trusted()
    expected = Counter(map(str, rows_of(rows)))
    per_month = Counter(r.partition_dt for r in rows.select("partition_dt").collect())
    write_table(spark, rows.where("partition_dt = '2024-03'"), lake, lake.trusted_db, TRUSTED_TABLE)
    write_table(spark, rows.where("partition_dt = '2024-08' AND vendorid = 2"), lake, lake.trusted_db, TRUSTED_TABLE, mode="replace")
    write_table(spark, rows.where("partition_dt = '2024-05'").withColumn("partition_dt", F.lit("1999-01")), lake, lake.trusted_db, TRUSTED_TABLE)
    files = {r.f for r in spark.table(name).select(F.input_file_name().alias("f")).distinct().collect()}
    found = {r.partition_dt: r for r in repair.repair_trusted(spark, sf0001, lake).collect()}
    assert found["2024-03"].n_surplus == per_month["2024-03"] and found["2024-03"].n_missing == 0
    assert found["2024-08"].n_missing == per_month["2024-08"] - found["2024-08"].n_stored > 0
    assert found["1999-01"].n_rows == 0 and found["1999-01"].n_surplus == per_month["2024-05"]
    assert all(r.n_rows == r.n_stored + r.n_missing - r.n_surplus == per_month.get(m, 0) for m, r in found.items())
    assert Counter(map(str, rows_of(spark.table(name)))) == expected
    after = {r.f for r in spark.table(name).select(F.input_file_name().alias("f")).distinct().collect()}
    damaged = ("2024-03", "2024-08", "1999-01")
    assert {f for f in files if not any(m in f for m in damaged)} == {f for f in after if not any(m in f for m in damaged)}
    again = repair.repair_trusted(spark, sf0001, lake)
    assert again.where("n_missing > 0 OR n_surplus > 0").count() == 0


@pytest.mark.parametrize("limit", [0, 45])
def test_months_are_published_or_held_whole(spark, sf001, limit):
    lake = Lake.isolated(spark, "publish-test")
    verdicts = {r.partition_dt: r for r in publish.publish_checked_months(spark, sf001, lake, limit).collect()}
    trusted = Sources(spark, sf001).trusted()
    expected = {}
    for r in evaluate(trusted, by=["partition_dt"]).collect():
        expected.setdefault(r.partition_dt, [])
        if 1000 * r.n_failed > limit * r.n_evaluated:
            expected[r.partition_dt].append(f"{r.ruleset}.{r.column}")
    assert {m: r.failed_rules for m, r in verdicts.items()} == {m: sorted(v) for m, v in expected.items()}
    sizes = {r[0]: r[1] for r in trusted.groupBy("partition_dt").count().collect()}
    for table, published in ((TRUSTED_TABLE, True), (publish.HELD_TABLE, False)):
        stored = spark.table(lake.qualified(lake.trusted_db, table)).groupBy("partition_dt").count().collect()
        assert {r[0]: r[1] for r in stored} == {m: n for m, n in sizes.items() if verdicts[m].published is published}
    if limit:
        assert {r.published for r in verdicts.values()} == {True, False}
    for mart in MARTS:
        months = spark.table(lake.qualified(lake.analytics_db, mart)).select("partition_dt").distinct().collect()
        assert {r[0] for r in months} == {m for m, r in verdicts.items() if r.published}


def test_rules_observed_during_a_load_equal_a_scan(spark, sf001):
    assert_same_rows(rows_of(publish.run_trusted_load_report(spark, sf001)), rows_of(evaluate(Sources(spark, sf001).trusted())))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_replay_equals_running_requests_in_turn(spark, request, folder):
    path = request.getfixturevalue(folder)
    sources = Sources(spark, path)
    trusted = sources.trusted()
    rows = {r[0]: r[1] for r in trusted.groupBy("partition_dt").count().collect()}
    marts = {m: Counter(r.partition_dt for r in build(trusted, "full").select("partition_dt").collect()) for m, build in MARTS.items()}
    files = {r[0][16:23] for r in sources.family("yellow").select("source_file").distinct().collect()}
    valid = {r.request_id: r.valid for r in validate_requests(sources.table("job_requests")).collect()}
    loaded, expected = set(), []
    for r in sorted(sources.table("job_requests").collect(), key=lambda r: (r.requested_at, r.request_id)):
        if r.job not in ("trusted", "delivery"):
            continue
        status, n = "done", 0
        if not valid[r.request_id]:
            status = "rejected"
        elif r.job == "trusted" and r.month not in files:
            status = "failed"
        elif r.job == "trusted":
            loaded.add(r.month)
            n = rows.get(r.month, 0)
        else:
            named = set(marts if r.tables is None else r.tables.split(","))
            n = sum(c for m, counts in marts.items() if m in named for dt_, c in counts.items() if dt_ in loaded and r.month in ("full", dt_))
        expected.append((r.request_id, r.job, status, n))
    assert_same_rows(rows_of(replay.run_replay_job_requests(spark, path)), expected)


def test_merged_loads_equal_marts_over_all_trips(spark, sf001):
    trusted = Sources(spark, sf001).trusted()
    lake = Lake.isolated(spark, "merge-test")
    for load in range(2):
        summaries.add_load(spark, trusted.where(F.pmod(F.hash("pickup_datetime"), F.lit(2)) == load), lake)
    for mart, build in MARTS.items():
        assert_same_rows(rows_of(summaries.merged_mart(spark, lake, mart)), rows_of(build(trusted, "full")))


def test_rolling_year_is_within_its_errors(spark, sf001):
    rows = Sources(spark, sf001).trusted().collect()
    got = {r.partition_dt: r for r in summaries.run_rolling_year_report(spark, sf001).collect()}
    months = sorted({r.partition_dt for r in rows})
    assert sorted(got) == months
    for i, month in enumerate(months):
        year = [r for r in rows if r.partition_dt in months[max(0, i - 11) : i + 1]]
        charged = [r.total_amount for r in year if r.total_amount is not None and r.total_amount > 0]
        routes = len({tuple(r[c] for c in summaries.ROUTE) for r in year})
        times = sorted((r.dropoff_datetime - r.pickup_datetime).total_seconds() / 60 for r in year if r.dropoff_datetime > r.pickup_datetime)
        row = got[month]
        assert (row.n_months, row.n_charged, row.n_timed) == (min(i + 1, 12), len(charged), len(times))
        assert abs(row.revenue - sum(charged)) < 0.006 and abs(row.avg_total - sum(charged) / len(charged)) < 0.006
        assert abs(row.n_routes - routes) <= max(1, 0.05 * routes)
        for q, value in ((0.5, row.p50_minutes), (0.9, row.p90_minutes)):
            low, high = bisect.bisect_left(times, value), bisect.bisect_right(times, value)
            assert low - 0.01 * len(times) <= q * len(times) <= high + 0.01 * len(times) + 1


def test_compaction_keeps_rows_and_sound_months(spark, sf0001):
    lake = Lake.isolated(spark, "compaction-test")
    rows = Sources(spark, sf0001).trusted()
    name = lake.qualified(lake.trusted_db, TRUSTED_TABLE)
    build_trusted_backfill(spark, sf0001, lake)
    write_table(spark, rows.where("partition_dt = '2024-03'").repartition(6), lake, lake.trusted_db, TRUSTED_TABLE, mode="replace")
    before = Counter(map(str, rows_of(spark.table(name))))
    files = {r.f for r in spark.table(name).select(F.input_file_name().alias("f")).distinct().collect()}
    got = {r.partition_dt: r for r in compact_trusted(spark, lake, 1000).collect()}
    assert got["2024-03"].n_files_before == 6 and got["2024-03"].n_files == 1
    after = {r.f for r in spark.table(name).select(F.input_file_name().alias("f")).distinct().collect()}
    assert {f for f in files if "2024-03" not in f} < after and Counter(map(str, rows_of(spark.table(name)))) == before
    small = {r.partition_dt: r for r in compact_trusted(spark, lake, 10).collect()}
    assert all(r.max_file_rows <= 10 and r.n_files < 2 * -(-r.n_rows // 10) for r in small.values())
    assert Counter(map(str, rows_of(spark.table(name)))) == before
