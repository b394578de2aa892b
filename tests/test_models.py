"""Learned reports: scored on held-out rows against simple baselines."""

from __future__ import annotations

from collections import defaultdict

from triplake.operators import analytics as an
from triplake.plans import reports as pr


def test_tip_classifier_beats_or_matches_the_majority_guess(spark, sf001):
    r = pr.run_tip_classifier(spark, sf001).collect()[0]
    assert r.n_train > 0 and r.n_test > 0
    assert 0.0 <= r.accuracy <= 1.0 and 0.0 <= r.auc <= 1.0
    assert r.accuracy >= r.baseline_accuracy - 0.01
    assert r.auc > 0.5


def test_duration_model_learns_a_known_signal(spark):
    import datetime as dt
    import random

    from triplake.operators.models import trip_duration_model
    from triplake.plans.context import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    # Made-up trips: minutes = 4 + 2.5 * miles + a zone effect + noise.
    rng = random.Random(3)
    zones = [("Queens", f"Z{i}", 4.0 * (i % 5)) for i in range(12)]
    rows = []
    t0 = dt.datetime(2024, 1, 1)
    for i in range(4000):
        nb, z, effect = zones[i % len(zones)]
        miles = rng.uniform(0.5, 10)
        minutes = 4 + 2.5 * miles + effect + rng.gauss(0, 2)
        start = t0 + dt.timedelta(minutes=7 * i)
        rows.append((nb, z, nb, z, start, start + dt.timedelta(minutes=minutes), miles, float(i % 50)))
    df = spark.createDataFrame(
        rows,
        "pickup_neighborhood string, pickup_zone string, dropoff_neighborhood string, dropoff_zone string, "
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_distance double, total_amount double",
    )
    r = trip_duration_model(df).collect()[0]
    assert r.n_train + r.n_test == 4000
    assert r.rmse < 0.5 * r.baseline_rmse
    assert r.rmse < 3.0


def test_duration_model_on_the_trip_tables(spark, sf001):
    r = pr.run_trip_duration_model(spark, sf001).collect()[0]
    assert r.n_train > 0 and r.n_test > 0
    assert r.rmse > 0 and r.mae > 0 and r.baseline_rmse > 0


def test_clusters_cover_every_zone_once(spark, sf001, duck001):
    rows = pr.run_zone_demand_clusters(spark, sf001).collect()
    zones = duck001.execute(
        "WITH t AS (" + an.TRUSTED_ROWS_SQL + ") SELECT pickup_neighborhood, pickup_zone, count(*) FROM t GROUP BY ALL"
    ).fetchall()
    assert sorted((r.pickup_neighborhood or "", r.pickup_zone or "", r.n_trips) for r in rows) == sorted(
        (a or "", b or "", c) for a, b, c in zones
    )
    clusters = {r.cluster for r in rows if r.cluster is not None}
    assert 1 <= len(clusters) <= 4
    assert all(r.cluster is None for r in rows if r.n_trips < 20)


def test_forecast_is_the_mean_of_the_last_months(spark, sf001, duck001):
    counts = duck001.execute(
        "WITH t AS (" + an.TRUSTED_ROWS_SQL + ") SELECT pickup_neighborhood, pickup_zone, hour(pickup_datetime), partition_dt, "
        "count(*) FROM t GROUP BY ALL"
    ).fetchall()
    months = sorted({c[3] for c in counts})
    recent = months[-3:]
    expected = defaultdict(float)
    for nb, z, h, m, n in counts:
        if m in recent:
            expected[(nb, z, h)] += n / 3
    got = pr.run_demand_forecast_zone_hour(spark, sf001).collect()
    assert {r.forecast_month for r in got} == {"2025-01"}
    for r in got:
        assert abs(r.forecast_trips - expected.get((r.pickup_neighborhood, r.pickup_zone, r.hour), 0.0)) < 1e-9
