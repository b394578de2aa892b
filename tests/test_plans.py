"""Physical plans: broadcast zone joins, pruned scans, one scan per report,
partition pruning on the stored tables, and no single-partition windows."""

from __future__ import annotations

import pytest

from triplake.operators.marts import trip_peak_time
from triplake.operators.quality import evaluate
from triplake.plans import marts as pm
from triplake.plans import reports as pr
from triplake.plans.context import Lake, Sources
from triplake.plans.trusted import build_trusted_backfill


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def physical(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_zone_joins_are_broadcast_and_scan_is_pruned(spark, sf001):
    p = physical(pm.run_trip_peak_time(spark, sf001))
    assert p.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in p
    scan = [line for line in p.splitlines() if "FileScan parquet" in line and "yellow_trips" in line]
    assert len(scan) == 1
    assert "fare_amount" not in scan[0] and "tpep_pickup_datetime" in scan[0]
    assert "PushedFilters: [IsNotNull(tpep_dropoff_datetime), IsNotNull(tpep_pickup_datetime)" in scan[0]


def test_a_ruleset_report_scans_the_trips_once(spark, sf001):
    p = physical(evaluate(Sources(spark, sf001).trusted()))
    assert sum(1 for line in p.splitlines() if "FileScan parquet" in line and "yellow_trips" in line) == 1
    assert p.count("HashAggregate") >= 1


def test_single_month_reads_only_its_partition(spark, sf001):
    lake = Lake.isolated(spark, "plan")
    stored = build_trusted_backfill(spark, sf001, lake)
    p = physical(trip_peak_time(stored, "2024-02"))
    assert "PartitionFilters: [isnotnull(partition_dt" in p and "2024-02" in p


def test_reports_need_no_single_partition_window(spark, sf001):
    for run in (pr.run_rolling_7day_trips, pr.run_trip_duration_stats, pr.run_fare_outliers):
        p = physical(run(spark, sf001))
        assert "SinglePartition" not in p


def test_money_and_counts_stay_in_generated_code(spark, sf001):
    p = plan_of(pm.run_summarized_trip_cost(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


@pytest.mark.parametrize(
    "run",
    [pr.run_trip_duration_stats, pr.run_fare_outliers, pr.run_zone_month_over_month, pr.run_rolling_7day_trips, pr.run_heavy_hitter_pickup_zones],
)
def test_reports_compute_the_trips_once(spark, sf0001, run):
    """Every further use of the aggregated trips reads the shuffle of the first."""
    df = run(spark, sf0001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") - final.count("taxi_zones.parquet") == 1
