"""Zone PageRank against a dense power iteration solved to the fixed point."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq

from triplake.operators import graph as gr
from triplake.plans import reports as pr


def dense_pagerank(nodes, edges, d=0.85):
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (u, v), c in edges.items():
        w[idx[u], idx[v]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        flow = np.zeros(n)
        has = out > 0
        flow = (r[has] / out[has]) @ w[has]
        dangling = r[~has].sum()
        new = (1 - d) / n + d * (flow + dangling / n)
        if np.abs(new - r).sum() < 1e-15:
            r = new
            break
        r = new
    return {v: r[idx[v]] for v in nodes}


def test_pagerank_matches_dense_solution(spark, sf001):
    zones = pq.read_table(os.path.join(sf001, "taxi_zones.parquet")).to_pylist()
    nodes = sorted({z["locationid"] for z in zones})
    trips = pq.read_table(os.path.join(sf001, "yellow_trips.parquet"), columns=["PULocationID", "DOLocationID"]).to_pylist()
    edges = {}
    node_set = set(nodes)
    for t in trips:
        u, v = t["PULocationID"], t["DOLocationID"]
        if u in node_set and v in node_set:
            edges[(u, v)] = edges.get((u, v), 0) + 1
    expected = dense_pagerank(nodes, edges)
    got = {r.locationid: r.rank for r in pr.run_zone_pagerank(spark, sf001).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-10


def test_pagerank_spreads_dangling_mass(spark):
    # Made-up three-node graph: 3 has no outgoing trips.
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "node int")
    edges = spark.createDataFrame([(1, 2, 2), (2, 3, 1), (2, 1, 1)], "src int, dst int, w bigint")
    from triplake.plans.context import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    got = {r.node: r.rank for r in gr.pagerank(nodes, edges).collect()}
    expected = dense_pagerank([1, 2, 3], {(1, 2): 2, (2, 3): 1, (2, 1): 1})
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-10
