"""The trusted rows and the three marts against their SQL statements run by DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, rows_of
from triplake.operators import marts as om
from triplake.plans import marts as pm
from triplake.plans.trusted import run_trusted_rows

MART_CASES = [
    (pm.run_summarized_trip_cost, om.SUMMARIZED_TRIP_COST_SQL),
    (pm.run_trip_peak_time, om.TRIP_PEAK_TIME_SQL),
    (pm.run_trip_peak_zones, om.TRIP_PEAK_ZONES_SQL),
]


@pytest.mark.parametrize("run, sql", MART_CASES, ids=["cost", "time", "zones"])
def test_marts_match_sql(spark, sf001, duck001, run, sql):
    assert_matches_sql(run(spark, sf001), duck001, sql)


@pytest.mark.parametrize("run, sql", MART_CASES, ids=["cost", "time", "zones"])
def test_marts_match_sql_on_odd_rows(spark, odd, duck_odd, run, sql):
    assert_matches_sql(run(spark, odd), duck_odd, sql)


def test_trusted_rows_match_sql(spark, odd, duck_odd):
    assert_matches_sql(run_trusted_rows(spark, odd), duck_odd, om.TRUSTED_ROWS_SQL)


def test_peak_marts_have_equal_monthly_totals(spark, sf001):
    time = pm.run_trip_peak_time(spark, sf001).groupBy("partition_dt").agg(F.sum("trips_per_hour").alias("n"))
    zones = pm.run_trip_peak_zones(spark, sf001).groupBy("partition_dt").agg(F.sum("trips_per_zone").alias("n"))
    assert sorted(rows_of(time)) == sorted(rows_of(zones))


def test_full_equals_union_of_months(spark, sf001):
    full = pm.run_summarized_trip_cost(spark, sf001)
    months = [r.partition_dt for r in full.select("partition_dt").collect()]
    one = pm.run_summarized_trip_cost(spark, sf001, months[0]).collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in full.where(F.col("partition_dt") == months[0]).collect()]


def test_a_month_that_matches_nothing_gives_no_rows(spark, sf001):
    assert pm.run_trip_peak_time(spark, sf001, "1999-01").count() == 0
    assert pm.run_trip_peak_time(spark, sf001, "2024-13").count() == 0


def test_select_marts_reads_names_exactly():
    assert om.select_marts(None) == list(om.MARTS)
    assert om.select_marts("trip_peak_zones,summarized_trip_cost") == ["summarized_trip_cost", "trip_peak_zones"]
    assert om.select_marts(" trip_peak_time,unknown,") == []


OPERATOR_CASES = [
    (pm.run_charged_trips, "CHARGED_TRIPS_SQL"),
    (pm.run_positive_duration, "POSITIVE_DURATION_SQL"),
    (pm.run_scope_month, "SCOPE_MONTH_SQL"),
    (pm.run_join_pickup_zone, "JOIN_PICKUP_ZONE_SQL"),
    (pm.run_parameterised_sql, "PARAMETERISED_COST_MART_SQL"),
]


@pytest.mark.parametrize("run, sql_name", OPERATOR_CASES, ids=[n for _, n in OPERATOR_CASES])
def test_single_operators_match_sql(spark, sf001, duck001, run, sql_name):
    from triplake.operators import conform

    assert_matches_sql(run(spark, sf001), duck001, getattr(conform, sql_name))


def test_parameters_are_bound_not_pasted(spark, sf001):
    from triplake.operators.sql import COST_MART_PARAM_SQL, query
    from triplake.plans.context import Sources

    views = {"t_param": Sources(spark, sf001).trusted()}
    hostile = "2024-03' OR '1'='1"  # made-up injection attempt
    assert query(spark, COST_MART_PARAM_SQL, views, {"trusted": "t_param", "month": hostile}).count() == 0
    assert query(spark, COST_MART_PARAM_SQL, views, {"trusted": "t_param", "month": "full"}).count() == 24


GREEN_CASES = [
    (pm.run_green_summarized_trip_cost, om.GREEN_SUMMARIZED_TRIP_COST_SQL),
    (pm.run_green_trip_peak_time, om.GREEN_TRIP_PEAK_TIME_SQL),
    (pm.run_green_trip_peak_zones, om.GREEN_TRIP_PEAK_ZONES_SQL),
]


@pytest.mark.parametrize("run, sql", GREEN_CASES, ids=["cost", "time", "zones"])
def test_green_marts_match_sql(spark, sf001, duck001, run, sql):
    assert_matches_sql(run(spark, sf001), duck001, sql)
