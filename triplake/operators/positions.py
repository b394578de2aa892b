"""How many cabs each zone must hold for its trips, and where the cabs end up.

A pickup takes a cab out of its zone and a drop-off brings one, so a zone's stock over a day
is a running number. Changes at the same instant are added up before they are shuffled. Each
hour is then reduced to its total and its lowest point, and a day combines at most 24 of
those, so no task sees more than one zone's hour however busy the zone is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import to_int


def stock_changes(raw: DataFrame) -> DataFrame:
    """Per zone and instant, the pickups and drop-offs of trips with a positive duration.
    An end without a zone id is left out; the trip's other end still counts."""
    trips = raw.selectExpr("CAST(tpep_pickup_datetime AS timestamp_ntz) AS left_at", "CAST(tpep_dropoff_datetime AS timestamp_ntz) AS came_at", "PULocationID", "DOLocationID")
    trips = trips.where("came_at > left_at").select("left_at", "came_at", to_int("PULocationID").alias("origin"), to_int("DOLocationID").alias("target"))
    ends = F.expr("inline(array(struct(origin AS zone, left_at AS at, 1L AS pickups, 0L AS dropoffs), struct(target AS zone, came_at AS at, 0L AS pickups, 1L AS dropoffs)))")
    return trips.select(ends).where("zone IS NOT NULL").groupBy("zone", "at").agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))


def cab_positions(raw: DataFrame) -> DataFrame:
    """Per date and zone with a pickup or drop-off: both counts, ``cabs_needed``, the fewest
    cabs standing there at midnight with which every pickup finds one, and ``cabs_left``,
    those standing there at the day's end after such a start. A cab can leave again at the
    instant at which it arrives."""
    hour = ["trip_date", "zone", "hour"]
    changes = stock_changes(raw).select("*", F.to_date("at").alias("trip_date"), F.hour("at").alias("hour"))
    stock = F.sum(F.col("dropoffs") - F.col("pickups")).over(Window.partitionBy(*hour).orderBy("at"))
    hours = changes.withColumn("stock", stock).groupBy(*hour).agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"), F.min("stock").alias("lowest")
    )
    earlier = Window.partitionBy("trip_date", "zone").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("dropoffs") - F.col("pickups")).over(earlier), F.lit(0))
    days = hours.withColumn("lowest", before + F.col("lowest")).groupBy("trip_date", "zone").agg(
        F.sum("pickups").alias("n_pickups"), F.sum("dropoffs").alias("n_dropoffs"), F.greatest(-F.min("lowest"), F.lit(0)).alias("cabs_needed")
    )
    return days.withColumn("cabs_left", F.expr("cabs_needed + n_dropoffs - n_pickups"))


CAB_POSITIONS_SQL = """
WITH t AS (SELECT * FROM yellow_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
ends AS (
  SELECT CAST(PULocationID AS INTEGER) AS zone, tpep_pickup_datetime AS moment, 1 AS p, 0 AS d FROM t
  UNION ALL SELECT CAST(DOLocationID AS INTEGER), tpep_dropoff_datetime, 0, 1 FROM t),
running AS (
  SELECT CAST(moment AS DATE) AS trip_date, zone, p, d,
    sum(d - p) OVER (PARTITION BY CAST(moment AS DATE), zone ORDER BY moment RANGE UNBOUNDED PRECEDING) AS stock
  FROM ends WHERE zone IS NOT NULL)
SELECT trip_date, zone, CAST(sum(p) AS BIGINT) AS n_pickups, CAST(sum(d) AS BIGINT) AS n_dropoffs,
  CAST(greatest(-min(stock), 0) AS BIGINT) AS cabs_needed, CAST(greatest(-min(stock), 0) + sum(d) - sum(p) AS BIGINT) AS cabs_left
FROM running GROUP BY trip_date, zone
"""
