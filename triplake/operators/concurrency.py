"""How many trips are under way at the same time.

Pickups and drop-offs are changes of one running number. Changes at the same instant are
added up before they are shuffled; the running number is then taken hour by hour, each
starting from what all earlier hours left, so no task sees more than an hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .conform import TRUSTED_ROWS_SQL
from .filters import positive_duration


def concurrency_changes(trusted: DataFrame) -> DataFrame:
    """Per instant (``at``), by how much the number of trips under way changes, and whether
    a trip starts on its date. A trip counts from its pickup until just before its drop-off.
    Midnight of each date with a pickup is listed too, as trips may last from earlier."""
    events = F.expr("""inline(array(
        struct(pickup_datetime AS at, 1L AS change, true AS starts),
        struct(dropoff_datetime AS at, -1L AS change, false AS starts),
        struct(CAST(to_date(pickup_datetime) AS timestamp_ntz) AS at, 0L AS change, true AS starts)))""")
    return positive_duration(trusted).select(events).groupBy("at").agg(F.sum("change").alias("change"), F.max("starts").alias("starts"))


def peak_concurrent_trips(trusted: DataFrame) -> DataFrame:
    """Per date with a pickup: the most trips under way at once, and the first instant of
    the date with that many. Trips with a positive duration count, however long they last.

    The changes are checkpointed, since the hours' sums and the running numbers both read
    them. The only window over everything is over one row for each clock hour.
    """
    hour = [F.to_date("at").alias("trip_date"), F.hour("at").alias("hour")]
    changes = concurrency_changes(trusted).select(*hour, "at", "change", "starts").checkpoint()
    hours = changes.groupBy("trip_date", "hour").agg(F.sum("change").alias("total"))
    earlier = Window.orderBy("trip_date", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("trip_date", "hour", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum("change").over(Window.partitionBy("trip_date", "hour").orderBy("at"))
    running = changes.withColumn("so_far", so_far).join(hours, ["trip_date", "hour"])
    running = running.withColumn("trips", F.col("before") + F.col("so_far"))
    peak = F.min(F.struct((-F.col("trips")).alias("less"), "at")).alias("peak")
    dates = running.groupBy("trip_date").agg(peak, F.max("starts").alias("starts")).where("starts")
    return dates.select("trip_date", (-F.col("peak.less")).alias("max_trips"), F.col("peak.at").alias("peak_at"))


PEAK_CONCURRENT_TRIPS_SQL = f"""
WITH t AS (SELECT pickup_datetime AS p, dropoff_datetime AS d FROM ({TRUSTED_ROWS_SQL}) WHERE dropoff_datetime > pickup_datetime),
events AS (SELECT p AS moment, 1 AS change FROM t UNION ALL SELECT d, -1 FROM t UNION ALL SELECT CAST(CAST(p AS DATE) AS TIMESTAMP), 0 FROM t),
changes AS (SELECT moment, sum(change) AS change FROM events GROUP BY moment),
running AS (SELECT moment, sum(change) OVER (ORDER BY moment) AS trips FROM changes)
SELECT CAST(moment AS DATE) AS trip_date, CAST(max(trips) AS BIGINT) AS max_trips, arg_min(moment, (-trips, moment)) AS peak_at
FROM running WHERE CAST(moment AS DATE) IN (SELECT CAST(p AS DATE) FROM t) GROUP BY 1
"""
