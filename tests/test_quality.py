"""Quality rules, profiles and raw-file readers."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, rows_of
from triplake.operators import quality as oq
from triplake.plans import quality as pq_
from triplake.plans.trusted import run_trusted_rows

RULE_CASES = {
    "quality_completeness": (pq_.run_quality_completeness, oq.QUALITY_COMPLETENESS_SQL),
    "quality_anomalies": (pq_.run_quality_anomalies, oq.QUALITY_ANOMALIES_SQL),
    "quality_by_period": (pq_.run_quality_by_period, oq.QUALITY_BY_PERIOD_SQL),
    "quality_trend": (pq_.run_quality_trend, oq.QUALITY_TREND_SQL),
}


@pytest.mark.parametrize("name", sorted(RULE_CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rule_reports_match_sql(spark, request, folder, name):
    run, sql = RULE_CASES[name]
    path = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck001" if folder == "sf001" else "duck_odd")
    assert_matches_sql(run(spark, path), con, sql)


def test_rulesets_have_twenty_five_rules():
    assert len(oq.COMPLETENESS) == 20 and len(oq.ANOMALIES) == 5


def test_rules_pass_on_empty_input(spark, odd):
    empty = run_trusted_rows(spark, odd).limit(0)
    report = oq.evaluate(empty).collect()
    assert len(report) == 25 and all(r.passed and r.n_failed == 0 for r in report)


def test_null_fails_code_rules_but_not_bound_rules(spark):
    rows = spark.createDataFrame(
        [(None, None, None, None, None), (1, 2.0, 1, 1, 1), (2, -1.0, 5, 7, 9)],
        "passenger_count int, total_amount double, vendorid int, rate_code_id int, payment_type int",
    )
    got = {r.column: (r.n_evaluated, r.n_failed) for r in oq.evaluate(rows, ["anomalies"]).collect()}
    assert got == {
        "passenger_count": (2, 0),
        "total_amount": (2, 1),
        "vendorid": (3, 2),
        "rate_code_id": (3, 2),
        "payment_type": (3, 2),
    }


def test_quarantine_and_clean_make_up_the_trusted_rows(spark, odd):
    trusted = run_trusted_rows(spark, odd)
    clean, quarantine = oq.split_anomalies(trusted)
    assert clean.count() + quarantine.count() == trusted.count()
    bad = quarantine.where(F.size("failed_rules") == 0).count()
    assert bad == 0
    sample = quarantine.select("failed_rules").collect()
    assert all(list(r.failed_rules) == sorted(r.failed_rules) for r in sample)


def test_quarantine_job_writes_both_tables(spark, odd):
    out = pq_.run_quarantine_anomalies(spark, odd)
    assert out.count() == oq.split_anomalies(run_trusted_rows(spark, odd))[1].count()


def test_profile_counts_non_null_like_arrow(spark, odd):
    got = {(r.family, r.column): (r.dtype, r.n_rows, r.n_non_null) for r in pq_.run_profile_columns(spark, odd).collect()}
    for family, table in [("yellow", "yellow_trips"), ("green", "green_trips"), ("fhv", "fhv_trips")]:
        t = pq.read_table(f"{odd}/{table}.parquet")
        for name in t.column_names:
            col = t.column(name)
            assert got[(family, name)][1:] == (t.num_rows, t.num_rows - col.null_count)
    assert got[("yellow", "payment_type")][0] == "bigint"
    assert got[("yellow", "tpep_pickup_datetime")][0] == "timestamp_ntz"


def test_read_month_keeps_file_rows_only(spark, sf001, duck001):
    df = pq_.run_read_month(spark, sf001, "2023-07")
    sql = (
        "SELECT * EXCLUDE (source_file, Airport_fee), Airport_fee AS airport_fee, '2023-07' AS partition_dt "
        "FROM yellow_trips WHERE source_file = 'yellow_tripdata_2023-07.parquet'"
    )
    assert df.columns[-2:] == ["airport_fee", "partition_dt"]
    assert_matches_sql(df, duck001, sql)


def test_missing_month_is_an_error(spark, sf001):
    with pytest.raises(FileNotFoundError):
        pq_.run_read_month(spark, sf001, "1999-01")
    with pytest.raises(ValueError):
        pq_.run_read_month(spark, sf001, "2024-3")


def test_read_family_month(spark, sf001, duck001):
    df = pq_.run_read_family_month(spark, sf001, "fhv", "2024-02")
    sql = (
        "SELECT * EXCLUDE (source_file), '2024-02' AS partition_dt FROM fhv_trips "
        "WHERE source_file = 'fhv_tripdata_2024-02.parquet'"
    )
    assert_matches_sql(df, duck001, sql)


def test_preview_is_the_earliest_rows(spark, sf001, duck001):
    got = rows_of(pq_.run_preview_rows(spark, sf001))
    assert len(got) == 5
    earliest = duck001.execute(
        "SELECT tpep_pickup_datetime FROM yellow_trips WHERE source_file = 'yellow_tripdata_2024-01.parquet' "
        "ORDER BY 1 LIMIT 5"
    ).fetchall()
    assert sorted(r[1] for r in got) == [r[0] for r in earliest]


def test_raw_table_registers_once(spark, sf001, duck001):
    df = pq_.run_raw_trips_table(spark, sf001)
    sql = (
        "SELECT * EXCLUDE (source_file, Airport_fee), Airport_fee AS airport_fee, "
        "regexp_extract(source_file, '(\\d{4}-\\d{2})\\.parquet$', 1) AS partition_dt FROM yellow_trips"
    )
    assert_matches_sql(df, duck001, sql)
