"""Typical travel times between all zones, bridged where no trip was made.

Durations are whole microseconds, so sums along a chain are exact and don't depend on the
order of addition. After the medians, everything is bounded by the number of zone pairs,
however many trips there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import seconds_between_sql, to_int
from .quantiles import exact_quantiles

# Boroughs that stand for no real place.
NO_PLACE = ("Unknown", "N/A")
MICROS_PER_MINUTE = 60_000_000


def real_zones(zones: DataFrame) -> DataFrame:
    """Ids (``zone``) of the lookup that are a place a trip can pass through."""
    real = F.col("borough").isNotNull() & ~F.col("borough").isin(*NO_PLACE)
    places = zones.where("locationid IS NOT NULL").groupBy(F.col("locationid").alias("zone")).agg(F.bool_and(real).alias("real"))
    return places.where("real").select("zone")


def pair_medians(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Per ordered pair of different real zones with trips: their number and the
    nearest-rank median duration (``micros``)."""
    seconds = seconds_between_sql("CAST(tpep_pickup_datetime AS timestamp_ntz)", "CAST(tpep_dropoff_datetime AS timestamp_ntz)")
    trips = raw.select(
        to_int("PULocationID").alias("from_zone"),
        to_int("DOLocationID").alias("to_zone"),
        F.expr(f"CAST(1000000 * {seconds} AS bigint)").alias("micros"),
    ).where("micros > 0 AND from_zone <> to_zone")
    for end in ("from_zone", "to_zone"):
        trips = trips.join(zones.select(F.col("zone").alias(end)), end, "left_semi")
    medians = exact_quantiles(trips, ["from_zone", "to_zone"], "micros", {"median": 0.5}, F.floor(F.col("micros") / MICROS_PER_MINUTE))
    return medians.select("from_zone", "to_zone", F.col("n").alias("n_trips"), F.col("median").alias("micros"))


def quickest_chains(pairs: DataFrame) -> DataFrame:
    """The least sum of ``micros`` along any chain of ``pairs`` between two different zones.

    Each step joins the chains found so far end to end, which doubles their length, so the
    number of steps grows with the logarithm of the longest chain. Chains are spread over all
    tasks before they are joined, since a small table would be joined by one. Steps are
    checkpointed.
    """
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    best = pairs.select("from_zone", "to_zone", "micros").checkpoint()
    known = None
    while known != (known := best.agg(F.count("*"), F.sum(F.col("micros").cast("decimal(38, 0)"))).first()):
        onward = best.select(F.col("from_zone").alias("via"), F.col("to_zone").alias("end"), F.col("micros").alias("more"))
        stay = best.select("to_zone", "to_zone", F.lit(0).cast("long")).distinct()
        chains = best.withColumnRenamed("to_zone", "via").repartition(tasks, "from_zone")
        joined = chains.join(onward.union(stay), "via").where("from_zone <> end")
        best = joined.groupBy("from_zone", F.col("end").alias("to_zone")).agg(F.min(F.col("micros") + F.col("more")).alias("micros")).checkpoint()
    return best


def travel_time_matrix(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Minutes from every zone to every other that a trip or a chain of trips reaches: the
    median of the pair's own trips, else the quickest chain of such medians (``n_trips`` 0)."""
    pairs = pair_medians(raw, real_zones(zones)).checkpoint()
    own = pairs.withColumnRenamed("micros", "median")
    matrix = quickest_chains(pairs).join(own, ["from_zone", "to_zone"], "left")
    minutes = F.coalesce("median", "micros") / MICROS_PER_MINUTE
    return matrix.select("from_zone", "to_zone", F.coalesce("n_trips", F.lit(0)).alias("n_trips"), minutes.alias("minutes"))
