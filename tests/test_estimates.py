"""Sketches, samples and models: exact where stated, within bounds otherwise."""

from __future__ import annotations

import math

import pytest

from compare import assert_matches_sql
from triplake.operators import analytics as an
from triplake.operators import estimates as es
from triplake.plans import reports as pr


@pytest.mark.parametrize(
    "run, sql",
    [
        (pr.run_heavy_hitter_pickup_zones, es.HEAVY_HITTER_PICKUP_ZONES_SQL),
        (pr.run_fare_model, es.FARE_MODEL_SQL),
        (pr.run_fare_outliers, es.FARE_OUTLIERS_SQL),
    ],
    ids=["heavy_hitters", "fare_model", "fare_outliers"],
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_exact_estimates_match_sql(spark, request, folder, run, sql):
    path = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck001" if folder == "sf001" else "duck_odd")
    assert_matches_sql(run(spark, path), con, sql, places=6)


def _sorted_minutes(con):
    rows = con.execute(
        "WITH t AS (" + an.TRUSTED_ROWS_SQL + ") SELECT partition_dt, "
        "list(date_diff('microsecond', pickup_datetime, dropoff_datetime) / 60000000.0 ORDER BY 1) "
        "FROM t WHERE dropoff_datetime > pickup_datetime GROUP BY 1"
    ).fetchall()
    return {k: v for k, v in rows}


def _rank_ok(values, v, q, slack):
    n = len(values)
    target = math.ceil(q * n)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return lo - slack <= target <= hi + slack


def test_approx_duration_percentiles_within_rank_bound(spark, sf001, duck001):
    exact = _sorted_minutes(duck001)
    for r in pr.run_approx_duration_percentiles(spark, sf001).collect():
        values = exact[r.partition_dt]
        assert r.n_trips == len(values)
        slack = 0.01 * len(values)
        assert _rank_ok(values, r.p50_minutes, 0.5, slack)
        assert _rank_ok(values, r.p90_minutes, 0.9, slack)


def test_approx_distinct_pairs_within_five_percent(spark, sf001, duck001):
    exact = dict(
        duck001.execute(
            "SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})\\.parquet$', 1), count(DISTINCT (PULocationID, DOLocationID)) "
            "FROM yellow_trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    for r in pr.run_approx_distinct_zone_pairs(spark, sf001).collect():
        assert abs(r.n_pairs_est - exact[r.partition_dt]) <= 0.05 * exact[r.partition_dt]


def test_approx_median_fare_within_rank_bound(spark, sf001, duck001):
    rows = duck001.execute(
        "WITH t AS (" + an.TRUSTED_ROWS_SQL + ") SELECT pickup_neighborhood, pickup_zone, list(fare_amount ORDER BY fare_amount) "
        "FROM t WHERE fare_amount > 0 GROUP BY 1, 2"
    ).fetchall()
    exact = {(a, b): v for a, b, v in rows}
    for r in pr.run_approx_median_fare_by_zone(spark, sf001).collect():
        values = exact[(r.pickup_neighborhood, r.pickup_zone)]
        assert r.n_trips == len(values)
        assert _rank_ok(values, r.median_fare, 0.5, max(1, 0.01 * len(values)))


def test_sampled_revenue_with_full_fraction_is_exact(spark, sf001, duck001):
    exact = dict(
        duck001.execute(
            "WITH t AS (" + an.TRUSTED_ROWS_SQL + ") SELECT partition_dt, sum(total_amount) FILTER (WHERE total_amount > 0) "
            "FROM t GROUP BY 1"
        ).fetchall()
    )
    full = es.sampled_monthly_revenue(pr._trusted(spark, sf001), fraction=1.0).collect()
    assert {r.partition_dt for r in full} == set(exact)
    for r in full:
        assert r.est_revenue == pytest.approx(exact[r.partition_dt], abs=0.01)
        assert r.std_error == 0


def test_sample_sizes_follow_the_fraction(spark, sf001, duck001):
    counts = dict(
        duck001.execute("WITH t AS (" + an.TRUSTED_ROWS_SQL + ") SELECT partition_dt, count(*) FROM t GROUP BY 1").fetchall()
    )
    rows = pr.run_sampled_monthly_revenue(spark, sf001).collect()
    for r in rows:
        n = counts[r.partition_dt]
        assert abs(r.n_sampled - 0.1 * n) <= 5 * math.sqrt(n * 0.1 * 0.9)
    again = {r.partition_dt: r.est_revenue for r in pr.run_sampled_monthly_revenue(spark, sf001).collect()}
    assert again == {r.partition_dt: r.est_revenue for r in rows}
