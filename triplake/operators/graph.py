"""Zone importance in the trip flow graph (PageRank).

Trips are first aggregated into weighted directed edges between zones, so the
graph is bounded by the zone count squared however many trips there are.
Each power-iteration step is a join of the edge table with the current ranks
and an aggregation by destination; the mass of zones without outgoing trips
arrives through a scalar subquery. Every few steps the ranks are
checkpointed to the cluster's checkpoint folder, which cuts the lineage and
lets the loop measure its change. Iteration stops when ranks move less than
``tol`` in total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import to_int


def flow_edges(raw: DataFrame, nodes: DataFrame) -> DataFrame:
    """(src, dst, w): trips from zone to zone, both ends listed in ``nodes``
    (column ``node``); repeats count, self-loops are kept."""
    pairs = raw.select(to_int("PULocationID").alias("src"), to_int("DOLocationID").alias("dst"))
    pairs = pairs.join(nodes.select(F.col("node").alias("src")), "src", "left_semi")
    pairs = pairs.join(nodes.select(F.col("node").alias("dst")), "dst", "left_semi")
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 1000,
) -> DataFrame:
    """Ranks (``node``, ``rank``) of the weighted directed graph; they sum to 1.

    r(v) = (1 - d) / N + d * (sum over u of r(u) w(u, v) / W(u) + D / N),
    with D the rank held by nodes without outgoing weight. Each step's ranks
    are checkpointed; one small aggregation per step returns the change and
    the next D to the loop, so no step recomputes an earlier one.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    transitions = (
        edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p")).checkpoint()
    )
    flagged = nodes.join(out_weight.select(F.col("src").alias("node"), F.lit(True).alias("_has_out")), "node", "left")
    ranks = flagged.select(
        "node", F.coalesce("_has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank")
    ).checkpoint()
    dangling = ranks.agg(F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0))).first()[0]
    for _ in range(max_iter):
        flow = (
            transitions.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = (
            ranks.select("node", "has_out", F.col("rank").alias("_old"))
            .join(flow.select(F.col("dst").alias("node"), "_in"), "node", "left")
            .select(
                "node",
                "has_out",
                (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"),
                "_old",
            )
            .checkpoint()
        )
        change, dangling = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = new.drop("_old")
        if change < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {change} after {max_iter} steps")
