"""Connected components of a link table, by alternating star contractions.

Every round lowers each node's label to the smallest of its neighbourhood with
one aggregation and one join, so a node with very many links is combined before
the shuffle and its join partition can be split. Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import Workspace


# Shuffle partitions whose edges are written as one file.
EDGE_PARTITIONS = 8


def connected_components(links: DataFrame, work: Workspace, name: str = "components") -> DataFrame:
    """``links`` (a, b: long) to (node, root): every linked node with the smallest
    node it can reach. Nulls and self-links are ignored; an empty table gives none."""
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def gathered(edges: DataFrame) -> DataFrame:
        """Distinct edges in few files: they are two numbers each."""
        return edges.distinct().coalesce(parts // EDGE_PARTITIONS + 1)

    pairs = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high <> low")
    edges = work.keep_for_joins(gathered(pairs), f"{name}-links")
    there, back = F.struct(F.col("high").alias("u"), F.col("low").alias("v")), F.struct(F.col("low").alias("u"), F.col("high").alias("v"))
    both_ways = F.inline(F.array(there, back))
    while True:
        # every larger neighbour now points to the smallest node of the neighbourhood
        least = edges().select(both_ways).groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = edges().select(both_ways).where("v > u").join(least, "u")
        stars = work.keep_for_joins(gathered(larger.select(F.col("v").alias("high"), F.col("m").alias("low"))), f"{name}-stars")
        # and every smaller neighbour too
        least = stars().groupBy("high").agg(F.min("low").alias("m"))
        other = F.when(F.col("low") == F.col("m"), F.col("high")).otherwise(F.col("low"))
        smaller = stars().join(least, "high").select(other.alias("high"), F.col("m").alias("low"))
        edges = work.keep_for_joins(gathered(smaller.where("high <> low")), f"{name}-round")
        # done when each node has one edge, to a root: a node without an edge of its own
        onward = edges().join(edges().select(F.col("high").alias("low")), "low", "left_semi").select("high")
        if onward.union(edges().groupBy("high").count().where("count > 1").select("high")).isEmpty():
            roots = edges().select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            return edges().select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots)
