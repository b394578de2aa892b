"""Raw-file reports and trusted-trip analytics against their SQL statements run by DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_matches_sql
from triplake.operators import analytics as an
from triplake.operators import reports as rp
from triplake.plans import reports as pr

CASES = {
    "unmatched_trips_report": (pr.run_unmatched_trips_report, rp.UNMATCHED_TRIPS_REPORT_SQL),
    "trusted_reconciliation": (pr.run_trusted_reconciliation, rp.TRUSTED_RECONCILIATION_SQL),
    "unmatched_zone_ids": (pr.run_unmatched_zone_ids, rp.UNMATCHED_ZONE_IDS_SQL),
    "duplicate_trip_report": (pr.run_duplicate_trip_report, rp.DUPLICATE_TRIP_REPORT_SQL),
    "dedupe_raw_trips": (pr.run_dedupe_raw_trips, rp.DEDUPE_RAW_TRIPS_SQL),
    "late_trip_report": (pr.run_late_trip_report, rp.LATE_TRIP_REPORT_SQL),
    "amount_consistency_check": (pr.run_amount_consistency_check, rp.AMOUNT_CONSISTENCY_CHECK_SQL),
    "void_trip_summary": (pr.run_void_trip_summary, rp.VOID_TRIP_SUMMARY_SQL),
    "zone_dimension_check": (pr.run_zone_dimension_check, rp.ZONE_DIMENSION_CHECK_SQL),
    "multi_family_monthly_volume": (pr.run_multi_family_monthly_volume, rp.MULTI_FAMILY_MONTHLY_VOLUME_SQL),
    "airport_trip_summary": (pr.run_airport_trip_summary, an.AIRPORT_TRIP_SUMMARY_SQL),
    "vendor_share_by_month": (pr.run_vendor_share_by_month, an.VENDOR_SHARE_BY_MONTH_SQL),
    "revenue_by_borough_month": (pr.run_revenue_by_borough_month, an.REVENUE_BY_BOROUGH_MONTH_SQL),
    "trip_duration_stats": (pr.run_trip_duration_stats, an.TRIP_DURATION_STATS_SQL),
    "passenger_distribution": (pr.run_passenger_distribution, an.PASSENGER_DISTRIBUTION_SQL),
    "zone_hourly_heatmap": (pr.run_zone_hourly_heatmap, an.ZONE_HOURLY_HEATMAP_SQL),
    "zone_month_over_month": (pr.run_zone_month_over_month, an.ZONE_MONTH_OVER_MONTH_SQL),
    "zone_pair_flows": (pr.run_zone_pair_flows, an.ZONE_PAIR_FLOWS_SQL),
    "trips_by_weekday_hour": (pr.run_trips_by_weekday_hour, an.TRIPS_BY_WEEKDAY_HOUR_SQL),
    "daily_trip_series": (pr.run_daily_trip_series, an.DAILY_TRIP_SERIES_SQL),
    "rolling_7day_trips": (pr.run_rolling_7day_trips, an.ROLLING_7DAY_TRIPS_SQL),
    "top_pickup_zones": (pr.run_top_pickup_zones, an.TOP_PICKUP_ZONES_SQL),
    "tip_rate_by_payment": (pr.run_tip_rate_by_payment, an.TIP_RATE_BY_PAYMENT_SQL),
    "fare_per_mile_by_zone": (pr.run_fare_per_mile_by_zone, an.FARE_PER_MILE_BY_ZONE_SQL),
    "average_speed_by_hour": (pr.run_average_speed_by_hour, an.AVERAGE_SPEED_BY_HOUR_SQL),
    "fhv_base_activity": (pr.run_fhv_base_activity, an.FHV_BASE_ACTIVITY_SQL),
    "fhv_affiliation_mismatch": (pr.run_fhv_affiliation_mismatch, an.FHV_AFFILIATION_MISMATCH_SQL),
    "family_zone_comparison": (pr.run_family_zone_comparison, an.FAMILY_ZONE_COMPARISON_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, sf001, duck001, name):
    run, sql = CASES[name]
    assert_matches_sql(run(spark, sf001), duck001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_on_odd_rows(spark, odd, duck_odd, name):
    run, sql = CASES[name]
    assert_matches_sql(run(spark, odd), duck_odd, sql)


def test_reconciliation_never_loses_rows(spark, odd):
    rows = pr.run_trusted_reconciliation(spark, odd).collect()
    assert rows and all(r.n_extra >= 0 for r in rows)


def test_dedupe_is_idempotent(spark, odd):
    from triplake.operators.reports import distinct_rows

    once = pr.run_dedupe_raw_trips(spark, odd)
    assert distinct_rows(once).count() == once.count()


def test_unmatched_ids_add_up_to_the_unmatched_report(spark, odd):
    from pyspark.sql import functions as F

    ids = pr.run_unmatched_zone_ids(spark, odd).groupBy("partition_dt").agg(F.sum("n_trips").alias("n"))
    report = pr.run_unmatched_trips_report(spark, odd)
    per_end = report.select(
        "partition_dt", F.when(F.col("reason") == "both", 2 * F.col("n_trips")).otherwise(F.col("n_trips")).alias("n")
    ).groupBy("partition_dt").agg(F.sum("n").alias("n"))
    assert sorted(map(tuple, ids.collect())) == sorted(map(tuple, per_end.collect()))
