"""Jobs that write tables: trusted loads, replace mode, the mart job, green
conformance; and listing coverage and schema drift reports."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, assert_same_rows, rows_of
from test_ingest import parse_hrefs
from triplake.operators import conform as oc
from triplake.operators.marts import MARTS
from triplake.plans import ingest as ig
from triplake.plans import marts as pm
from triplake.plans import reports as pr
from triplake.plans import trusted as pt
from triplake.plans.catalog import write_table
from triplake.plans.context import Lake, Sources
from triplake.schemas import TRUSTED_TABLE


def test_trusted_month_reads_only_its_file(spark, sf001, duck001):
    df = pt.run_build_trusted_month(spark, sf001, "2024-03")
    sql = f"SELECT * FROM ({oc.TRUSTED_ROWS_SQL}) WHERE partition_dt = '2024-03'"
    assert_matches_sql(df, duck001, sql)


def test_trusted_month_appends_on_rerun_and_rejects_missing_months(spark, sf001):
    lake = Lake.isolated(spark, "t")
    once = pt.build_trusted(spark, sf001, lake, "2024-01").count()
    twice = pt.build_trusted(spark, sf001, lake, "2024-01").count()
    assert twice == 2 * once
    with pytest.raises(FileNotFoundError):
        pt.build_trusted(spark, sf001, lake, "1999-01")
    with pytest.raises(ValueError):
        pt.build_trusted(spark, sf001, lake, "")
    assert spark.table(lake.qualified(lake.trusted_db, TRUSTED_TABLE)).count() == twice


def test_backfill_matches_sql(spark, odd, duck_odd):
    assert_matches_sql(pt.run_build_trusted_backfill(spark, odd), duck_odd, oc.TRUSTED_ROWS_SQL)


def test_replace_month_keeps_counts_and_empty_result_clears(spark, sf001, duck001):
    counts = rows_of(pt.run_replace_trusted_month(spark, sf001, "2024-03"))
    expected = duck001.execute(f"SELECT partition_dt, CAST(count(*) AS BIGINT) FROM ({oc.TRUSTED_ROWS_SQL}) GROUP BY 1").fetchall()
    assert_same_rows(counts, expected)
    lake = Lake.isolated(spark, "r")
    pt.build_trusted_backfill(spark, sf001, lake)
    table = lake.qualified(lake.trusted_db, TRUSTED_TABLE)
    before = {r.partition_dt: r.n for r in spark.table(table).groupBy("partition_dt").agg(F.count("*").alias("n")).collect()}
    empty = Sources(spark, sf001).trusted().limit(0)
    write_table(spark, empty, lake, lake.trusted_db, TRUSTED_TABLE, mode="replace", month="2024-03")
    after = {r.partition_dt: r.n for r in spark.table(table).groupBy("partition_dt").agg(F.count("*").alias("n")).collect()}
    assert "2024-03" not in after
    assert after == {k: v for k, v in before.items() if k != "2024-03"}


def test_mart_job_reports_rows_and_appends(spark, sf001):
    trusted = Sources(spark, sf001).trusted()
    lake = Lake.isolated(spark, "m")
    report = pm.build_marts(spark, trusted, lake)
    got = {(r.mart, r.partition_dt): r.n_rows for r in report.collect()}
    for name, fn in MARTS.items():
        stored = spark.table(lake.qualified(lake.analytics_db, name))
        per_month = {r.partition_dt: r.n for r in stored.groupBy("partition_dt").agg(F.count("*").alias("n")).collect()}
        assert per_month == {dt: n for (m, dt), n in got.items() if m == name}
        assert stored.count() == fn(trusted, "full").count()
    pm.build_marts(spark, trusted, lake, month="2024-02", tables="trip_peak_time,unknown")
    stored = spark.table(lake.qualified(lake.analytics_db, "trip_peak_time"))
    assert stored.where("partition_dt = '2024-02'").count() == 2 * got[("trip_peak_time", "2024-02")]
    empty = pm.build_marts(spark, trusted, lake, month="1999-01")
    assert empty.count() == 0
    assert pm.build_marts(spark, trusted, lake, month="2024/02").count() == 0


def test_green_conformance_matches_sql(spark, sf001, duck001):
    assert_matches_sql(pt.run_conform_green_month(spark, sf001), duck001, oc.GREEN_TRUSTED_ROWS_SQL)


def test_listing_coverage_against_python(spark, sf001):
    pages = pq.read_table(os.path.join(sf001, "listing_pages.parquet")).to_pylist()
    pat = re.compile(r"^.+/(yellow|green|fhv|fhvhv)_tripdata_(\d{4}-\d{2})\.parquet$")
    seen = {}
    for p in pages:
        for h in parse_hrefs(p["html"]):
            m = pat.match(h.strip())
            if m:
                seen.setdefault((m.group(1), m.group(2)), {})[p["page_id"]] = p["fetched_at"]
    expected = [(f, per, len(ps), min(ps.values()), max(ps.values())) for (f, per), ps in seen.items()]
    assert_same_rows(rows_of(ig.run_listing_coverage(spark, sf001)), expected)


def test_schema_drift_report_lists_every_stored_column(spark, sf001):
    got = {(r.family, r.column): (r.lower_name, r.dtype, r.mapped) for r in pr.run_schema_drift_report(spark, sf001).collect()}
    yellow = pq.read_schema(os.path.join(sf001, "yellow_trips.parquet"))
    assert {c for f, c in got if f == "yellow"} == set(yellow.names)
    assert got[("yellow", "Airport_fee")] == ("airport_fee", "double", True)
    assert got[("yellow", "source_file")][2] is False
    assert got[("fhv", "PUlocationID")] == ("pulocationid", "double", True)
    assert got[("green", "lpep_pickup_datetime")][2] is False


def test_mart_job_report_matches_sql(spark, sf001, duck001):
    from compare import assert_matches_sql
    from triplake.operators.marts import BUILD_MARTS_SQL

    assert_matches_sql(pm.run_build_marts(spark, sf001), duck001, BUILD_MARTS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fhv_trusted_load_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck001" if folder == "sf001" else "duck_odd")
    assert_matches_sql(pt.run_fhv_trusted_load(spark, path), con, oc.FHV_TRUSTED_ROWS_SQL)


def test_mart_freshness_flags_marts_of_a_reloaded_month(spark, sf001):
    rows = pm.run_mart_freshness(spark, sf001, "2024-03").collect()
    months = {r.partition_dt for r in rows}
    assert len(rows) == 3 * len(months) and len(months) == 24
    stale = {(r.mart, r.partition_dt) for r in rows if r.stale}
    assert stale == {(m, "2024-03") for m in MARTS}
    assert all(r.trusted_loaded_at is not None and r.mart_built_at is not None for r in rows)


def test_marts_never_built_are_stale(spark, sf0001):
    lake = Lake.isolated(spark, "fresh")
    pt.build_trusted_backfill(spark, sf0001, lake)
    rows = pm.mart_freshness(spark, lake).collect()
    assert rows and all(r.stale and r.mart_built_at is None and r.trusted_loaded_at is not None for r in rows)
