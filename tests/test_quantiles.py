"""Exact nearest-rank quantiles against sorting each group in Python."""

from __future__ import annotations

import math
import random

from triplake.operators.quantiles import exact_quantiles


def nearest_rank(values, q):
    s = sorted(values)
    return s[math.ceil(q * len(s)) - 1]


def test_quantiles_equal_sorted_groups(spark):
    rng = random.Random(17)
    rows = []
    for key in ["a", "b", None, "c"]:
        n = rng.choice([1, 2, 7, 500])
        for _ in range(n):
            v = rng.choice([rng.uniform(-50, 50), float(rng.randint(-3, 3)), 2.5])
            rows.append((key, v))
        rows.append((key, None))
    df = spark.createDataFrame(rows, "k string, v double")
    qs = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    got = {r.k: r for r in exact_quantiles(df, ["k"], "v", qs).collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, values in groups.items():
        r = got[k]
        assert r.n == len(values) and r.min == min(values) and r.max == max(values)
        for name, q in qs.items():
            assert r[name] == nearest_rank(values, q), (k, name)


def test_quantiles_with_one_huge_group_and_custom_buckets(spark):
    rng = random.Random(5)
    values = [round(rng.lognormvariate(2, 1), 2) for _ in range(20000)]
    df = spark.createDataFrame([("m", v) for v in values], "k string, v double")
    from pyspark.sql import functions as F

    got = exact_quantiles(df, ["k"], "v", {"p50": 0.5, "p99": 0.99}, bucket=F.floor(F.log2(F.col("v") + 1) * 8)).collect()[0]
    assert got.p50 == nearest_rank(values, 0.5) and got.p99 == nearest_rank(values, 0.99)
