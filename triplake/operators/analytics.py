"""Monthly analytics over trusted trips.

Each report is a hash aggregation over the trusted rows (one scan, both zone
joins broadcast, partial aggregation before the single shuffle). Windows run
only over already aggregated rows whose count is bounded by zones or dates,
never over raw trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (
    base_licence,
    iso_weekday,
    minutes_between,
    money_avg,
    money_sum,
    money_sum_sql,
    period_from_file,
    seconds_between_sql,
    to_int,
)
from .conform import TRUSTED_ROWS_SQL
from .filters import charged_trips, positive_duration
from .quantiles import exact_quantiles

AIRPORTS = "Airports"


def _n() -> F.Column:
    return F.count(F.lit(1)).alias("n_trips")


def _charged_revenue() -> F.Column:
    """Sum of positive totals rounded to cents; 0 when there are none."""
    return F.expr(f"coalesce({money_sum_sql('CASE WHEN total_amount > 0 THEN total_amount END')}, 0D)")


def airport_trip_summary(trusted: DataFrame) -> DataFrame:
    """Trips from and to airport zones per month, with charged revenue and
    airport fees."""
    direction = F.when(F.col("pickup_service_zone") == AIRPORTS, "from_airport").when(
        F.col("dropoff_service_zone") == AIRPORTS, "to_airport"
    )
    return (
        trusted.select("partition_dt", direction.alias("direction"), "total_amount", "airport_fee")
        .where(F.col("direction").isNotNull())
        .groupBy("partition_dt", "direction")
        .agg(_n(), _charged_revenue().alias("revenue"), money_sum("airport_fee").alias("airport_fees"))
    )


def vendor_share_by_month(trusted: DataFrame) -> DataFrame:
    """Each provider's trips and share of the month's trusted trips."""
    counts = trusted.groupBy("partition_dt", "vendorid").agg(_n())
    month_total = F.sum("n_trips").over(Window.partitionBy("partition_dt"))
    return counts.select("partition_dt", "vendorid", "n_trips", (F.col("n_trips") / month_total).alias("share"))


def revenue_by_borough_month(trusted: DataFrame) -> DataFrame:
    """Charged trips, revenue and mean tip per month and pickup borough."""
    return (
        charged_trips(trusted)
        .groupBy("partition_dt", "pickup_neighborhood")
        .agg(_n(), money_sum("total_amount").alias("revenue"), money_avg("tip_amount").alias("avg_tip"))
    )


def trip_duration_stats(trusted: DataFrame) -> DataFrame:
    """Exact duration distribution per month: count, min, nearest-rank median
    and 90th percentile, max, in minutes."""
    minutes = positive_duration(trusted).select(
        "partition_dt", minutes_between("pickup_datetime", "dropoff_datetime").alias("minutes")
    )
    q = exact_quantiles(minutes, ["partition_dt"], "minutes", {"p50_minutes": 0.5, "p90_minutes": 0.9})
    return q.select(
        "partition_dt",
        F.col("n").alias("n_trips"),
        F.col("min").alias("min_minutes"),
        "p50_minutes",
        "p90_minutes",
        F.col("max").alias("max_minutes"),
    )


def passenger_distribution(trusted: DataFrame) -> DataFrame:
    """Trips per passenger count per month; a missing count is its own group."""
    return trusted.groupBy("partition_dt", "passenger_count").agg(_n())


def zone_hourly_heatmap(trusted: DataFrame) -> DataFrame:
    """Trips with a positive duration per month, pickup zone and hour of day."""
    return (
        positive_duration(trusted)
        .groupBy("partition_dt", "pickup_neighborhood", "pickup_zone", F.hour("pickup_datetime").alias("hour"))
        .agg(_n())
    )


def zone_month_over_month(trusted: DataFrame) -> DataFrame:
    """Pickups per zone and month with the previous calendar month's count and
    the relative growth."""
    keys = ["pickup_neighborhood", "pickup_zone"]
    counts = trusted.groupBy(*keys, "partition_dt").agg(_n())
    months = Window.partitionBy(*keys).orderBy("partition_dt")
    month_before = F.date_format(F.add_months(F.to_date(F.concat(F.col("partition_dt"), F.lit("-01"))), -1), "yyyy-MM")
    prev_trips = F.when(F.lag("partition_dt").over(months) == month_before, F.lag("n_trips").over(months))
    growth = (F.col("n_trips") - F.col("prev_trips")).cast("double") / F.col("prev_trips")
    return counts.withColumn("prev_trips", prev_trips).select(*keys, "partition_dt", "n_trips", "prev_trips", growth.alias("growth"))


def zone_pair_flows(trusted: DataFrame) -> DataFrame:
    """Origin-destination matrix per month with the mean distance."""
    return trusted.groupBy(
        "partition_dt", "pickup_neighborhood", "pickup_zone", "dropoff_neighborhood", "dropoff_zone"
    ).agg(_n(), F.expr("avg(trip_distance)").alias("avg_distance"))


def trips_by_weekday_hour(trusted: DataFrame) -> DataFrame:
    """Trips with a positive duration per month, ISO weekday and hour."""
    return (
        positive_duration(trusted)
        .groupBy(
            "partition_dt",
            iso_weekday("pickup_datetime").alias("weekday"),
            F.hour("pickup_datetime").alias("hour"),
        )
        .agg(_n())
    )


def daily_trip_series(trusted: DataFrame) -> DataFrame:
    """Trips and charged revenue per pickup calendar date, across months."""
    return trusted.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        _n(), _charged_revenue().alias("revenue")
    )


def rolling_7day(daily: DataFrame) -> DataFrame:
    """Seven-day trailing trip count for each date present in ``daily``.

    Each day's count is sent to the seven dates it contributes to and summed
    per target date; only dates that received their own count are kept. This
    spreads the work over all tasks instead of running one global window.
    """
    spread = daily.where("pickup_date IS NOT NULL").select(
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_k"), "pickup_date", "n_trips"
    ).select(F.date_add("pickup_date", F.col("_k")).alias("pickup_date"), "n_trips", "_k")
    summed = spread.groupBy("pickup_date").agg(
        F.sum("n_trips").alias("trips_7d"), F.count(F.lit(1)).cast("int").alias("days_present"), F.min("_k").alias("_k")
    )
    return summed.where("_k = 0").select("pickup_date", "trips_7d", "days_present")


def top_pickup_zones(trusted: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones per month, ties at the cut included."""
    counts = trusted.groupBy("partition_dt", "pickup_neighborhood", "pickup_zone").agg(_n())
    rank = F.rank().over(Window.partitionBy("partition_dt").orderBy(F.col("n_trips").desc()))
    return counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)


def tip_rate_by_payment(trusted: DataFrame) -> DataFrame:
    """Mean tip as a percentage of the fare per month and payment type."""
    kept = trusted.where((F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull())
    return kept.groupBy("partition_dt", "payment_type").agg(
        _n(), F.expr("avg(100 * tip_amount / fare_amount)").alias("avg_tip_pct")
    )


def fare_per_mile_by_zone(trusted: DataFrame) -> DataFrame:
    """Fare per mile by pickup zone over all months."""
    kept = trusted.where((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0))
    return kept.groupBy("pickup_neighborhood", "pickup_zone", "pickup_service_zone").agg(
        _n(), F.expr(f"(sum(fare_amount)) / (sum(trip_distance))").alias("fare_per_mile")
    )


def average_speed_by_hour(trusted: DataFrame) -> DataFrame:
    """Miles per hour per month and pickup hour: total distance over total time."""
    kept = positive_duration(trusted).where(F.col("trip_distance") > 0)
    seconds = seconds_between_sql("pickup_datetime", "dropoff_datetime")
    mph = f"(sum(trip_distance)) * 3600 / (sum({seconds}))"
    return kept.groupBy("partition_dt", F.hour("pickup_datetime").alias("hour")).agg(_n(), F.expr(mph).alias("avg_mph"))


def fhv_base_activity(fhv: DataFrame) -> DataFrame:
    """For-hire dispatches per month and base, with shared rides and missing
    pickup zones."""
    return fhv.groupBy(
        period_from_file().alias("partition_dt"),
        base_licence("dispatching_base_num").alias("base"),
    ).agg(
        _n(),
        F.count_if(F.col("SR_Flag") == 1).alias("n_shared"),
        F.count_if(F.col("PUlocationID").isNull()).alias("n_no_pickup_zone"),
    )


def fhv_affiliation_mismatch(fhv: DataFrame) -> DataFrame:
    """For-hire trips whose affiliated base is missing or differs from the
    dispatching base, per month and base."""
    base = base_licence("dispatching_base_num")
    affiliated = base_licence("Affiliated_base_number")
    return fhv.groupBy(
        period_from_file().alias("partition_dt"), base.alias("base")
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(affiliated.isNull()).alias("n_missing"),
        F.count_if(affiliated.isNotNull() & (affiliated != base)).alias("n_differs"),
    )


def whole_zone_id(c: str) -> F.Column:
    """A zone id stored as a number, as int when it is a whole number, else NULL."""
    as_int = to_int(F.col(c))
    return F.when(as_int.cast("double") == F.col(c).cast("double"), as_int)


def family_zone_comparison(yellow: DataFrame, green: DataFrame, fhv: DataFrame) -> DataFrame:
    """Raw pickups per zone and month for the three families side by side."""
    period = period_from_file()
    parts = [
        yellow.select(period.alias("partition_dt"), whole_zone_id("PULocationID").alias("zone"), F.lit("yellow").alias("f")),
        green.select(period.alias("partition_dt"), whole_zone_id("PULocationID").alias("zone"), F.lit("green").alias("f")),
        fhv.select(period.alias("partition_dt"), whole_zone_id("PUlocationID").alias("zone"), F.lit("fhv").alias("f")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("zone").isNotNull())
    return rows.groupBy("partition_dt", "zone").agg(
        F.count_if(F.col("f") == "yellow").alias("n_yellow"),
        F.count_if(F.col("f") == "green").alias("n_green"),
        F.count_if(F.col("f") == "fhv").alias("n_fhv"),
    )


# Each report above stated as SQL for DuckDB over the raw source tables; tests
# check the Spark results against them.
def _over_trusted(body: str) -> str:
    return f"WITH t AS ({TRUSTED_ROWS_SQL})\n{body.strip()}\n"


AIRPORT_TRIP_SUMMARY_SQL = _over_trusted("""
SELECT partition_dt, direction, CAST(count(*) AS BIGINT) AS n_trips,
       CAST(round(coalesce(sum(CAST(total_amount AS DECIMAL(18, 6))) FILTER (WHERE total_amount > 0), 0), 2) AS DOUBLE) AS revenue,
       CAST(round(sum(CAST(airport_fee AS DECIMAL(18, 6))), 2) AS DOUBLE) AS airport_fees
FROM (SELECT *, CASE WHEN pickup_service_zone = 'Airports' THEN 'from_airport'
                     WHEN dropoff_service_zone = 'Airports' THEN 'to_airport' END AS direction FROM t)
WHERE direction IS NOT NULL
GROUP BY partition_dt, direction
""")

VENDOR_SHARE_BY_MONTH_SQL = _over_trusted("""
SELECT partition_dt, vendorid, n_trips, n_trips / sum(n_trips) OVER (PARTITION BY partition_dt) AS share
FROM (SELECT partition_dt, vendorid, CAST(count(*) AS BIGINT) AS n_trips FROM t GROUP BY ALL)
""")

REVENUE_BY_BOROUGH_MONTH_SQL = _over_trusted("""
SELECT partition_dt, pickup_neighborhood, CAST(count(*) AS BIGINT) AS n_trips,
       CAST(round(sum(CAST(total_amount AS DECIMAL(18, 6))), 2) AS DOUBLE) AS revenue, CAST(round(avg(CAST(tip_amount AS DECIMAL(18, 6))), 2) AS DOUBLE) AS avg_tip
FROM t WHERE total_amount > 0 GROUP BY ALL
""")

TRIP_DURATION_STATS_SQL = _over_trusted("""
SELECT partition_dt, CAST(max(n) AS BIGINT) AS n_trips, min(minutes) AS min_minutes,
       min(minutes) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_minutes,
       min(minutes) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90_minutes,
       max(minutes) AS max_minutes
FROM (SELECT partition_dt, minutes,
             row_number() OVER (PARTITION BY partition_dt ORDER BY minutes) AS rn,
             count(*) OVER (PARTITION BY partition_dt) AS n
      FROM (SELECT partition_dt, date_diff('microsecond', pickup_datetime, dropoff_datetime) / 60000000.0 AS minutes
            FROM t WHERE dropoff_datetime > pickup_datetime))
GROUP BY partition_dt
""")

PASSENGER_DISTRIBUTION_SQL = _over_trusted("""
SELECT partition_dt, passenger_count, CAST(count(*) AS BIGINT) AS n_trips FROM t GROUP BY ALL
""")

ZONE_HOURLY_HEATMAP_SQL = _over_trusted("""
SELECT partition_dt, pickup_neighborhood, pickup_zone, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS n_trips
FROM t WHERE dropoff_datetime > pickup_datetime GROUP BY ALL
""")

ZONE_MONTH_OVER_MONTH_SQL = _over_trusted("""
, c AS (SELECT pickup_neighborhood, pickup_zone, partition_dt, CAST(count(*) AS BIGINT) AS n_trips FROM t GROUP BY ALL)
SELECT c.pickup_neighborhood, c.pickup_zone, c.partition_dt, c.n_trips, p.n_trips AS prev_trips,
       (c.n_trips - p.n_trips) / p.n_trips AS growth
FROM c LEFT JOIN c p
  ON c.pickup_neighborhood IS NOT DISTINCT FROM p.pickup_neighborhood
 AND c.pickup_zone IS NOT DISTINCT FROM p.pickup_zone
 AND p.partition_dt = strftime(CAST(c.partition_dt || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
""")

ZONE_PAIR_FLOWS_SQL = _over_trusted(f"""
SELECT partition_dt, pickup_neighborhood, pickup_zone, dropoff_neighborhood, dropoff_zone,
       CAST(count(*) AS BIGINT) AS n_trips, avg(trip_distance) AS avg_distance
FROM t GROUP BY ALL
""")

TRIPS_BY_WEEKDAY_HOUR_SQL = _over_trusted("""
SELECT partition_dt, CAST(isodow(pickup_datetime) AS INTEGER) AS weekday,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n_trips
FROM t WHERE dropoff_datetime > pickup_datetime GROUP BY ALL
""")

DAILY_TRIP_SERIES_SQL = _over_trusted("""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS n_trips,
       CAST(round(coalesce(sum(CAST(total_amount AS DECIMAL(18, 6))) FILTER (WHERE total_amount > 0), 0), 2) AS DOUBLE) AS revenue
FROM t GROUP BY ALL
""")

ROLLING_7DAY_TRIPS_SQL = _over_trusted("""
, d AS (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS n_trips FROM t GROUP BY ALL)
SELECT a.pickup_date, CAST(sum(b.n_trips) AS BIGINT) AS trips_7d, CAST(count(*) AS INTEGER) AS days_present
FROM d a JOIN d b ON b.pickup_date BETWEEN a.pickup_date - 6 AND a.pickup_date
GROUP BY a.pickup_date
""")

TOP_PICKUP_ZONES_SQL = _over_trusted("""
SELECT * FROM (
  SELECT partition_dt, pickup_neighborhood, pickup_zone, n_trips,
         CAST(rank() OVER (PARTITION BY partition_dt ORDER BY n_trips DESC) AS INTEGER) AS rank
  FROM (SELECT partition_dt, pickup_neighborhood, pickup_zone, CAST(count(*) AS BIGINT) AS n_trips FROM t GROUP BY ALL))
WHERE rank <= 10
""")

TIP_RATE_BY_PAYMENT_SQL = _over_trusted(f"""
SELECT partition_dt, payment_type, CAST(count(*) AS BIGINT) AS n_trips, avg(100 * tip_amount / fare_amount) AS avg_tip_pct
FROM t WHERE fare_amount > 0 AND tip_amount IS NOT NULL GROUP BY ALL
""")

FARE_PER_MILE_BY_ZONE_SQL = _over_trusted(f"""
SELECT pickup_neighborhood, pickup_zone, pickup_service_zone, CAST(count(*) AS BIGINT) AS n_trips,
       (sum(fare_amount)) / (sum(trip_distance)) AS fare_per_mile
FROM t WHERE trip_distance > 0 AND fare_amount > 0 GROUP BY ALL
""")

AVERAGE_SPEED_BY_HOUR_SQL = _over_trusted(f"""
SELECT partition_dt, CAST(hour(pickup_datetime) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n_trips,
       (sum(trip_distance)) * 3600
       / (sum(date_diff('microsecond', pickup_datetime, dropoff_datetime) / 1000000.0)) AS avg_mph
FROM t WHERE dropoff_datetime > pickup_datetime AND trip_distance > 0 GROUP BY ALL
""")

FHV_BASE_ACTIVITY_SQL = """
SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})\\.parquet$', 1) AS partition_dt,
       upper(trim(dispatching_base_num)) AS base, CAST(count(*) AS BIGINT) AS n_trips,
       CAST(count(*) FILTER (WHERE SR_Flag = 1) AS BIGINT) AS n_shared,
       CAST(count(*) FILTER (WHERE PUlocationID IS NULL) AS BIGINT) AS n_no_pickup_zone
FROM fhv_trips GROUP BY ALL
"""

FHV_AFFILIATION_MISMATCH_SQL = """
SELECT partition_dt, base, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE aff IS NULL) AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE aff IS NOT NULL AND aff <> base) AS BIGINT) AS n_differs
FROM (SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})\\.parquet$', 1) AS partition_dt,
             upper(trim(dispatching_base_num)) AS base, upper(trim(Affiliated_base_number)) AS aff FROM fhv_trips)
GROUP BY ALL
"""

FAMILY_ZONE_COMPARISON_SQL = """
WITH r AS (
  SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})\\.parquet$', 1) AS partition_dt, PULocationID AS zone, 'yellow' AS f FROM yellow_trips
  UNION ALL
  SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})\\.parquet$', 1), PULocationID, 'green' FROM green_trips
  UNION ALL
  SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})\\.parquet$', 1),
         CASE WHEN PUlocationID = trunc(PUlocationID) THEN TRY_CAST(PUlocationID AS INTEGER) END, 'fhv' FROM fhv_trips)
SELECT partition_dt, CAST(zone AS INTEGER) AS zone,
       CAST(count(*) FILTER (WHERE f = 'yellow') AS BIGINT) AS n_yellow,
       CAST(count(*) FILTER (WHERE f = 'green') AS BIGINT) AS n_green,
       CAST(count(*) FILTER (WHERE f = 'fhv') AS BIGINT) AS n_fhv
FROM r WHERE zone IS NOT NULL GROUP BY ALL
"""
