"""From raw trips to trusted trips.

The trusted table is the raw monthly rows, typed and renamed, with the pickup
and drop-off zones attached. Two facts decide its row count:

* The zone joins are inner joins. A NULL or unknown zone id at either end drops
  the trip; an id listed twice in the lookup doubles it.
* The period is the month of the file a row came from, never its pickup time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import PERIOD_FROM_FILE_SQL, base_licence, period_from_file
from ..schemas import TRUSTED_COLUMNS, TRUSTED_NAMES, YELLOW, ZONE_ATTRIBUTES, ZONE_COLUMNS, FamilyMapping
from .joins import Dimension

_INT_COLUMNS = {name for name, dtype in TRUSTED_COLUMNS if dtype == "int"}


def conform_sql(trusted: str, raw: str | None, dtype: str, source: str = "") -> str:
    """SQL for one trusted column from its raw source, typed without failing on
    bad values: integer codes truncate toward zero and NaN, infinities or
    out-of-range values become NULL."""
    if raw is None:
        return f"CAST(NULL AS {dtype}) AS `{trusted}`"
    ref = f"{source}`{raw}`"
    if dtype == "timestamp_ntz":
        return f"CAST({ref} AS timestamp_ntz) AS `{trusted}`"
    return f"TRY_CAST({ref} AS {dtype}) AS `{trusted}`"


def stamp_period(df: DataFrame, month: str | None = None, file_col: str = "source_file") -> DataFrame:
    """Adds ``partition_dt``: the given month, or the month in each row's file name."""
    period = F.lit(month) if month is not None else period_from_file(file_col)
    return df.withColumn("partition_dt", period)


def join_zone(trips: DataFrame, zones: Dimension, key: str, role: str) -> DataFrame:
    """Inner equi-join of a trip location id with the zone lookup.

    Adds ``{role}_neighborhood`` (the borough), ``{role}_zone`` and
    ``{role}_service_zone``. The key is read as an int, as the lookup stores it.
    """
    side = zones.for_join(zones.df.select(*ZONE_COLUMNS)).alias(f"_{role}")
    joined = trips.alias("_t").join(side, F.expr(f"TRY_CAST(_t.`{key}` AS int) = _{role}.locationid"), "inner")
    renamed = [f"_{role}.`{src}` AS `{role}_{name}`" for name, src in ZONE_ATTRIBUTES]
    return joined.selectExpr("_t.*", *renamed)


def trusted_trips(raw: DataFrame, zones: Dimension, mapping: FamilyMapping = YELLOW, month: str | None = None) -> DataFrame:
    """Typed, zone-enriched trips in trusted column order.

    ``raw`` holds one family's raw rows with ``source_file`` (or
    ``partition_dt`` already set and ``month`` not given). Both roles join the
    same projection of the zone lookup, so when Spark broadcasts it the
    exchange is built once and reused; the plan reads each raw row once and
    shuffles nothing. The conformance is one projection of SQL expressions.
    """
    side = zones.for_join(zones.df.select(*ZONE_COLUMNS))
    pu, do = side.alias("_pu"), side.alias("_do")
    r = raw.alias("_r")
    joined = r.join(pu, F.expr(f"TRY_CAST(_r.`{mapping.pickup_location}` AS int) = _pu.locationid"), "inner").join(
        do, F.expr(f"TRY_CAST(_r.`{mapping.dropoff_location}` AS int) = _do.locationid"), "inner"
    )
    if month is not None:
        period = f"'{month}' AS partition_dt"
    elif "partition_dt" in raw.columns:
        period = "_r.partition_dt AS partition_dt"
    else:
        period = f"{PERIOD_FROM_FILE_SQL.format(col='_r.source_file')} AS partition_dt"
    exprs = []
    for name, dtype in TRUSTED_COLUMNS:
        if name == "partition_dt":
            exprs.append(period)
        elif name in mapping.columns:
            exprs.append(conform_sql(name, mapping.columns[name], dtype, "_r."))
        else:
            role, _, attr = name.partition("_")
            src = dict(ZONE_ATTRIBUTES)[attr]
            alias = "_pu" if role == "pickup" else "_do"
            exprs.append(f"{alias}.`{src}` AS `{name}`")
    return joined.selectExpr(*exprs)


def fhv_trusted_trips(fhv: DataFrame, zones: Dimension) -> DataFrame:
    """For-hire dispatches typed and enriched: bases trimmed and upper-cased,
    zone ids as ints when they are whole numbers, zone names attached at both
    ends, the shared-ride flag as a boolean, and the file month.

    Most for-hire rows carry no pickup zone, so the zone joins are left joins:
    a row without a known zone keeps NULL names instead of being dropped (a
    zone id listed twice in the lookup still matches twice).
    """
    side = zones.for_join(zones.df.select(*ZONE_COLUMNS))
    whole = "CASE WHEN TRY_CAST({c} AS int) = {c} THEN TRY_CAST({c} AS int) END"
    typed = fhv.select(
        base_licence("dispatching_base_num").alias("dispatching_base"),
        base_licence("Affiliated_base_number").alias("affiliated_base"),
        F.expr("CAST(pickup_datetime AS timestamp_ntz)").alias("pickup_datetime"),
        F.expr("CAST(dropOff_datetime AS timestamp_ntz)").alias("dropoff_datetime"),
        F.expr(whole.format(c="PUlocationID")).alias("pickup_zone_id"),
        F.expr(whole.format(c="DOlocationID")).alias("dropoff_zone_id"),
        F.expr("coalesce(SR_Flag = 1, false)").alias("shared_ride"),
        F.expr(PERIOD_FROM_FILE_SQL.format(col="source_file")).alias("partition_dt"),
    )
    pu, do = side.alias("_pu"), side.alias("_do")
    joined = (
        typed.alias("_r")
        .join(pu, F.expr("_r.pickup_zone_id = _pu.locationid"), "left")
        .join(do, F.expr("_r.dropoff_zone_id = _do.locationid"), "left")
    )
    return joined.selectExpr(
        "_r.dispatching_base", "_r.affiliated_base", "_r.pickup_datetime", "_r.dropoff_datetime",
        "_r.pickup_zone_id", "_pu.borough AS pickup_neighborhood", "_pu.zone AS pickup_zone",
        "_pu.service_zone AS pickup_service_zone", "_r.dropoff_zone_id", "_do.borough AS dropoff_neighborhood",
        "_do.zone AS dropoff_zone", "_do.service_zone AS dropoff_service_zone", "_r.shared_ride", "_r.partition_dt",
    )


# The trusted rows stated as SQL for DuckDB over the raw source tables:
# integer codes truncate toward zero and bad values become NULL.
TRUSTED_ROWS_SQL = """
SELECT
  TRY_CAST(trunc(y.VendorID) AS INTEGER) AS vendorid,
  y.tpep_pickup_datetime AS pickup_datetime,
  y.tpep_dropoff_datetime AS dropoff_datetime,
  TRY_CAST(trunc(y.passenger_count) AS INTEGER) AS passenger_count,
  y.trip_distance,
  TRY_CAST(trunc(y.RatecodeID) AS INTEGER) AS rate_code_id,
  y.store_and_fwd_flag,
  pz.borough AS pickup_neighborhood, pz.zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
  dz.borough AS dropoff_neighborhood, dz.zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone,
  TRY_CAST(trunc(y.payment_type) AS INTEGER) AS payment_type,
  y.fare_amount, y.extra, y.mta_tax, y.tip_amount, y.tolls_amount, y.improvement_surcharge,
  y.total_amount, y.congestion_surcharge, y.Airport_fee AS airport_fee,
  regexp_extract(y.source_file, '(\\d{4}-\\d{2})\\.parquet$', 1) AS partition_dt
FROM yellow_trips y
JOIN taxi_zones pz ON pz.locationid = y.PULocationID
JOIN taxi_zones dz ON dz.locationid = y.DOLocationID
"""

CHARGED_TRIPS_SQL = f"SELECT * FROM ({TRUSTED_ROWS_SQL}) WHERE total_amount > 0"
POSITIVE_DURATION_SQL = f"SELECT * FROM ({TRUSTED_ROWS_SQL}) WHERE dropoff_datetime > pickup_datetime"
SCOPE_MONTH_SQL = f"SELECT * FROM ({TRUSTED_ROWS_SQL}) WHERE partition_dt = '2024-03'"
JOIN_PICKUP_ZONE_SQL = """
SELECT y.*, z.borough AS pickup_neighborhood, z.zone AS pickup_zone, z.service_zone AS pickup_service_zone
FROM yellow_trips y JOIN taxi_zones z ON z.locationid = y.PULocationID
"""
PARAMETERISED_COST_MART_SQL = f"""
SELECT {", ".join(f"CAST(round(sum(CAST({c} AS DECIMAL(18, 6))), 2) AS DOUBLE)" for c in (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "congestion_surcharge", "total_amount"))},
       CAST(round(avg(CAST(total_amount AS DECIMAL(18, 6))), 2) AS DOUBLE), partition_dt
FROM ({TRUSTED_ROWS_SQL}) WHERE total_amount > 0 AND partition_dt = '2024-03' GROUP BY partition_dt
"""

TRUSTED_MONTH_SQL = f"SELECT * FROM ({TRUSTED_ROWS_SQL}) WHERE partition_dt = '2024-03'"
TRUSTED_MONTH_COUNTS_SQL = f"SELECT partition_dt, CAST(count(*) AS BIGINT) AS n_rows FROM ({TRUSTED_ROWS_SQL}) GROUP BY 1"

# The same conformance over green trips: lpep times, no airport fee.
GREEN_TRUSTED_ROWS_SQL = (
    TRUSTED_ROWS_SQL.replace("yellow_trips y", "green_trips y")
    .replace("y.tpep_", "y.lpep_")
    .replace("y.Airport_fee AS airport_fee", "CAST(NULL AS DOUBLE) AS airport_fee")
)


__all__ = [
    "CHARGED_TRIPS_SQL",
    "FHV_TRUSTED_ROWS_SQL",
    "fhv_trusted_trips",
    "GREEN_TRUSTED_ROWS_SQL",
    "JOIN_PICKUP_ZONE_SQL",
    "PARAMETERISED_COST_MART_SQL",
    "POSITIVE_DURATION_SQL",
    "SCOPE_MONTH_SQL",
    "TRUSTED_MONTH_COUNTS_SQL",
    "TRUSTED_MONTH_SQL",
    "TRUSTED_ROWS_SQL",
    "TRUSTED_NAMES",
    "join_zone",
    "stamp_period",
    "trusted_trips",
]

FHV_TRUSTED_ROWS_SQL = """
WITH r AS (
  SELECT upper(regexp_replace(dispatching_base_num, '^\\s+|\\s+$', '', 'g')) AS dispatching_base,
         upper(regexp_replace(Affiliated_base_number, '^\\s+|\\s+$', '', 'g')) AS affiliated_base,
         pickup_datetime, dropOff_datetime AS dropoff_datetime,
         CASE WHEN PUlocationID = trunc(PUlocationID) THEN TRY_CAST(PUlocationID AS INTEGER) END AS pickup_zone_id,
         CASE WHEN DOlocationID = trunc(DOlocationID) THEN TRY_CAST(DOlocationID AS INTEGER) END AS dropoff_zone_id,
         coalesce(SR_Flag = 1, false) AS shared_ride,
         regexp_extract(source_file, '(\\d{4}-\\d{2})\\.parquet$', 1) AS partition_dt
  FROM fhv_trips)
SELECT r.dispatching_base, r.affiliated_base, r.pickup_datetime, r.dropoff_datetime,
       r.pickup_zone_id, pz.borough, pz.zone, pz.service_zone,
       r.dropoff_zone_id, dz.borough, dz.zone, dz.service_zone, r.shared_ride, r.partition_dt
FROM r LEFT JOIN taxi_zones pz ON pz.locationid = r.pickup_zone_id
       LEFT JOIN taxi_zones dz ON dz.locationid = r.dropoff_zone_id
"""
