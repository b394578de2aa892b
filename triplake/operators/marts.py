"""The three monthly marts built from trusted trips.

Each is one hash aggregation keyed by ``partition_dt`` (plus the mart's own
keys): Spark combines partial aggregates inside every map task before the
shuffle, so a hot month or zone never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import hour_label, money_avg, money_sum
from .conform import GREEN_TRUSTED_ROWS_SQL, TRUSTED_ROWS_SQL
from .filters import FULL, charged_trips, positive_duration, scope_month

# Charges summed by the cost mart, in output order; airport_fee is not summed.
COST_SUM_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "total_amount",
]


def summarized_trip_cost(trusted: DataFrame, month: str = FULL) -> DataFrame:
    """Per period, over charged trips: each charge summed and the mean total,
    rounded to 2 places after aggregating (exact decimal sums, see
    ``money_sum``)."""
    kept = scope_month(charged_trips(trusted), month)
    aggs = [money_sum(c).alias(f"sum_{c}") for c in COST_SUM_COLUMNS]
    aggs.append(money_avg("total_amount").alias("avg_total_amount"))
    return kept.groupBy("partition_dt").agg(*aggs).select(*[f"sum_{c}" for c in COST_SUM_COLUMNS], "avg_total_amount", "partition_dt")


def trip_peak_time(trusted: DataFrame, month: str = FULL) -> DataFrame:
    """Per period and pickup hour of day (``HH:00:00``), trips with a positive
    duration. Hours without trips are absent."""
    kept = scope_month(positive_duration(trusted), month)
    return (
        kept.groupBy(hour_label("pickup_datetime").alias("trip_hour"), "partition_dt")
        .agg(F.count(F.lit(1)).alias("trips_per_hour"))
        .select("trip_hour", "trips_per_hour", "partition_dt")
    )


def trip_peak_zones(trusted: DataFrame, month: str = FULL) -> DataFrame:
    """Per period and pickup borough, zone and service zone names, trips with a
    positive duration. Ids sharing all three names merge; NULL is a group."""
    kept = scope_month(positive_duration(trusted), month)
    keys = ["pickup_neighborhood", "pickup_zone", "pickup_service_zone"]
    return (
        kept.groupBy("partition_dt", *keys)
        .agg(F.count(F.lit(1)).alias("trips_per_zone"))
        .select(*keys, "trips_per_zone", "partition_dt")
    )


# Marts by name, in the order the mart job builds them.
MARTS: dict[str, Callable[[DataFrame, str], DataFrame]] = {
    "summarized_trip_cost": summarized_trip_cost,
    "trip_peak_time": trip_peak_time,
    "trip_peak_zones": trip_peak_zones,
}


def select_marts(tables: str | None) -> list[str]:
    """Mart names chosen by a comma-separated list, in build order.

    Items are compared exactly, without trimming, and unknown items are
    ignored. ``None`` means all three.
    """
    if tables is None:
        return list(MARTS)
    items = set(tables.split(","))
    return [name for name in MARTS if name in items]


# The marts stated as SQL for DuckDB over the raw source tables; tests check
# the Spark results against them.
SUMMARIZED_TRIP_COST_SQL = f"""
WITH t AS ({TRUSTED_ROWS_SQL})
SELECT
  CAST(round(sum(CAST(fare_amount AS DECIMAL(18, 6))), 2) AS DOUBLE) AS sum_fare_amount,
  CAST(round(sum(CAST(extra AS DECIMAL(18, 6))), 2) AS DOUBLE) AS sum_extra,
  CAST(round(sum(CAST(mta_tax AS DECIMAL(18, 6))), 2) AS DOUBLE) AS sum_mta_tax,
  CAST(round(sum(CAST(tip_amount AS DECIMAL(18, 6))), 2) AS DOUBLE) AS sum_tip_amount,
  CAST(round(sum(CAST(tolls_amount AS DECIMAL(18, 6))), 2) AS DOUBLE) AS sum_tolls_amount,
  CAST(round(sum(CAST(improvement_surcharge AS DECIMAL(18, 6))), 2) AS DOUBLE) AS sum_improvement_surcharge,
  CAST(round(sum(CAST(congestion_surcharge AS DECIMAL(18, 6))), 2) AS DOUBLE) AS sum_congestion_surcharge,
  CAST(round(sum(CAST(total_amount AS DECIMAL(18, 6))), 2) AS DOUBLE) AS sum_total_amount,
  CAST(round(avg(CAST(total_amount AS DECIMAL(18, 6))), 2) AS DOUBLE) AS avg_total_amount,
  partition_dt
FROM t WHERE total_amount > 0
GROUP BY partition_dt
"""

TRIP_PEAK_TIME_SQL = f"""
WITH t AS ({TRUSTED_ROWS_SQL})
SELECT strftime(pickup_datetime, '%H:00:00') AS trip_hour,
       CAST(count(*) AS BIGINT) AS trips_per_hour,
       partition_dt
FROM t WHERE dropoff_datetime > pickup_datetime
GROUP BY 1, partition_dt
"""

TRIP_PEAK_ZONES_SQL = f"""
WITH t AS ({TRUSTED_ROWS_SQL})
SELECT pickup_neighborhood, pickup_zone, pickup_service_zone,
       CAST(count(*) AS BIGINT) AS trips_per_zone,
       partition_dt
FROM t WHERE dropoff_datetime > pickup_datetime
GROUP BY partition_dt, pickup_neighborhood, pickup_zone, pickup_service_zone
"""

# Rows the mart job writes per mart and period, for all periods.
BUILD_MARTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS mart, partition_dt, CAST(count(*) AS BIGINT) AS n_rows FROM ({sql}) GROUP BY partition_dt"
    for name, sql in [
        ("summarized_trip_cost", SUMMARIZED_TRIP_COST_SQL),
        ("trip_peak_time", TRIP_PEAK_TIME_SQL),
        ("trip_peak_zones", TRIP_PEAK_ZONES_SQL),
    ]
)

# The marts over green trips, stated the same way.
GREEN_SUMMARIZED_TRIP_COST_SQL = SUMMARIZED_TRIP_COST_SQL.replace(TRUSTED_ROWS_SQL, GREEN_TRUSTED_ROWS_SQL)
GREEN_TRIP_PEAK_TIME_SQL = TRIP_PEAK_TIME_SQL.replace(TRUSTED_ROWS_SQL, GREEN_TRUSTED_ROWS_SQL)
GREEN_TRIP_PEAK_ZONES_SQL = TRIP_PEAK_ZONES_SQL.replace(TRUSTED_ROWS_SQL, GREEN_TRUSTED_ROWS_SQL)
