"""Reports on raw trip files: losses, repeats, late rows, amounts, schemas.

All are single aggregations over one scan (plus a broadcast of the small zone
id list where zones matter). Grouping on every column keeps NULLs equal to
NULLs, and partial aggregation collapses repeated rows inside each map task,
so even a row repeated millions of times never reaches one reducer whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import PERIOD_FROM_FILE_SQL, money_sum_sql, period_from_file, seconds_between_sql, strip_ws, to_int
from ..schemas import FAMILY_PICKUP_TIME, YELLOW_RAW_COLUMNS
from .joins import Dimension


def zone_multiplicity(zones: Dimension) -> DataFrame:
    """Zone id -> number of lookup rows listing it (at most one row per id)."""
    return zones.df.groupBy("locationid").agg(F.count(F.lit(1)).alias("n"))


def with_zone_matches(raw: DataFrame, zones: Dimension, pickup: str = "PULocationID", dropoff: str = "DOLocationID") -> DataFrame:
    """Adds ``pu_n`` and ``do_n``: how many zone rows each end matches (0 for a
    NULL or unknown id). Their product is the number of trusted rows the raw row
    becomes, found without materialising the multiplied rows."""
    counts = zone_multiplicity(zones)
    pu = zones.for_join(counts.select(F.col("locationid").alias("_pu_id"), F.col("n").alias("_pu_n")))
    do = zones.for_join(counts.select(F.col("locationid").alias("_do_id"), F.col("n").alias("_do_n")))
    out = raw.join(pu, to_int(F.col(pickup)) == F.col("_pu_id"), "left")
    out = out.join(do, to_int(F.col(dropoff)) == F.col("_do_id"), "left")
    return out.select(
        "*",
        F.coalesce("_pu_n", F.lit(0)).alias("pu_n"),
        F.coalesce("_do_n", F.lit(0)).alias("do_n"),
    ).drop("_pu_id", "_pu_n", "_do_id", "_do_n")


def unmatched_trips(raw: DataFrame, zones: Dimension) -> DataFrame:
    """Raw rows the zone joins drop, per period and reason (pickup, dropoff or
    both)."""
    m = with_zone_matches(raw.select("PULocationID", "DOLocationID", "source_file"), zones)
    reason = (
        F.when((m.pu_n == 0) & (m.do_n == 0), "both")
        .when(m.pu_n == 0, "pickup")
        .when(m.do_n == 0, "dropoff")
    )
    return (
        m.select(period_from_file().alias("partition_dt"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("partition_dt", "reason")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )


def unmatched_zone_ids(raw: DataFrame, zones: Dimension) -> DataFrame:
    """Per period, end (``pickup`` or ``dropoff``) and zone id, the raw rows
    whose id names no zone (NULL ids appear as a NULL ``zone_id``). Each end
    is counted on its own, so a row unknown at both ends appears twice."""
    m = with_zone_matches(raw.select("PULocationID", "DOLocationID", "source_file"), zones)
    ends = F.array(
        F.struct(F.lit("pickup").alias("end"), to_int("PULocationID").alias("zone_id"), (m.pu_n == 0).alias("miss")),
        F.struct(F.lit("dropoff").alias("end"), to_int("DOLocationID").alias("zone_id"), (m.do_n == 0).alias("miss")),
    )
    return (
        m.select(period_from_file().alias("partition_dt"), F.inline(ends))
        .where(F.col("miss"))
        .groupBy("partition_dt", "end", "zone_id")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )


def reconciliation(raw: DataFrame, zones: Dimension) -> DataFrame:
    """Raw, unmatched and trusted row counts per period, and the rows added by
    zone ids listed more than once."""
    m = with_zone_matches(raw.select("PULocationID", "DOLocationID", "source_file"), zones)
    unmatched = (m.pu_n == 0) | (m.do_n == 0)
    counted = m.groupBy(period_from_file().alias("partition_dt")).agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(unmatched).alias("n_unmatched"),
        F.sum((m.pu_n * m.do_n).cast("long")).alias("n_trusted"),
    )
    return counted.select(
        "partition_dt",
        "n_raw",
        "n_unmatched",
        "n_trusted",
        (F.col("n_trusted") - (F.col("n_raw") - F.col("n_unmatched"))).alias("n_extra"),
    )


def evenly_dealt(raw: DataFrame) -> DataFrame:
    """The same rows in tasks of a size that doesn't depend on how the input was cut. A task
    that groups whole rows holds all the distinct ones it reads, so it must not read more as
    files grow. Copies of a row meet, but a partition of many copies is still split."""
    return raw.withColumn("_row", F.xxhash64(*raw.columns)).hint("rebalance", "_row").drop("_row")


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Each distinct row occurring two or more times in the same monthly file,
    with its number of copies."""
    cols = raw.columns
    return evenly_dealt(raw).groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") > 1)


def distinct_rows(raw: DataFrame) -> DataFrame:
    """One copy of every distinct row, all columns compared."""
    return evenly_dealt(raw).dropDuplicates()


def late_trips(raw: DataFrame, family: str, pickup: str | None = None) -> DataFrame:
    """Rows whose pickup lies before or after their file's month, per period and
    direction, with the largest lag in whole days."""
    ts = f"CAST(`{pickup or FAMILY_PICKUP_TIME[family]}` AS TIMESTAMP_NTZ)"
    start = f"to_timestamp_ntz(concat({PERIOD_FROM_FILE_SQL.format(col='source_file')}, '-01 00:00:00'))"
    end = f"({start} + INTERVAL 1 MONTH)"
    direction = F.expr(f"CASE WHEN {ts} < {start} THEN 'before' WHEN {ts} >= {end} THEN 'after' END")
    lag_secs = f"CASE WHEN {ts} < {start} THEN {seconds_between_sql(ts, start)} ELSE {seconds_between_sql(end, ts)} END"
    lag_days = F.expr(f"CAST(floor({lag_secs} / 86400) AS BIGINT)")
    return (
        raw.select(period_from_file().alias("partition_dt"), direction.alias("direction"), lag_days.alias("lag_days"))
        .where(F.col("direction").isNotNull())
        .groupBy("partition_dt", "direction")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("lag_days").alias("max_lag_days"))
        .select(F.lit(family).alias("family"), "partition_dt", "direction", "n_rows", "max_lag_days")
    )


# Charge components that add up to a yellow trip's total.
TOTAL_COMPONENTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
]


def amount_consistency(raw: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per period, rows whose total is NULL or differs from the sum of its
    components by more than ``tolerance``, and the absolute gap of the
    non-NULL ones."""
    expected = " + ".join(f"coalesce(`{c}`, 0D)" for c in TOTAL_COMPONENTS)
    gap = f"abs(total_amount - ({expected}))"
    flagged = F.expr(f"total_amount IS NULL OR {gap} > {tolerance}D")
    flagged_gap = f"CASE WHEN total_amount IS NOT NULL AND {gap} > {tolerance}D THEN {gap} END"
    return raw.groupBy(period_from_file().alias("partition_dt")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(flagged).alias("n_flagged"),
        F.expr(f"coalesce({money_sum_sql(flagged_gap)}, 0D)").alias("flagged_amount"),
    )


def void_trips(raw: DataFrame) -> DataFrame:
    """Per period: all rows, voids (negative totals) with their value, and zero
    charges."""
    total = F.col("total_amount")
    return raw.groupBy(period_from_file().alias("partition_dt")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(total < 0).alias("n_voids"),
        F.expr(f"coalesce({money_sum_sql('CASE WHEN total_amount < 0 THEN total_amount END')}, 0D)").alias("void_amount"),
        F.count_if(total == 0).alias("n_zero"),
    )


def zone_problems(zones: DataFrame) -> DataFrame:
    """Zone ids with repeated rows, names shared with another id, NULL names or
    names padded with whitespace. Ids without a problem are absent."""
    names = ["borough", "zone", "service_zone"]
    # Ids per exact name triple (NULLs equal), to see which triples are shared.
    triples = zones.groupBy(*names).agg(F.count_distinct("locationid").alias("_ids"))
    triples = triples.select(*[F.col(n).alias(f"_t_{n}") for n in names], "_ids")
    cond = [F.col(n).eqNullSafe(F.col(f"_t_{n}")) for n in names]
    tagged = zones.join(triples, cond, "left").select("locationid", *names, "_ids")
    padded_any = F.lit(False)
    null_any = F.lit(False)
    for n in names:
        padded_any = padded_any | F.coalesce(F.col(n) != strip_ws(n), F.lit(False))
        null_any = null_any | F.col(n).isNull()
    per_id = tagged.groupBy("locationid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.col("_ids") > 1).alias("shares_names"),
        F.max(null_any).alias("has_null"),
        F.max(padded_any).alias("padded"),
    )
    out = per_id.select(
        "locationid",
        "n_rows",
        (F.col("n_rows") > 1).alias("repeated"),
        "shares_names",
        "has_null",
        "padded",
    )
    return out.where(F.col("repeated") | F.col("shares_names") | F.col("has_null") | F.col("padded"))


def schema_rows(df: DataFrame, family: str) -> list[tuple]:
    """(family, column, lower_name, dtype, mapped) for each stored column."""
    mapped = {c.lower() for c in YELLOW_RAW_COLUMNS}
    return [
        (family, f.name, f.name.lower(), f.dataType.simpleString(), f.name.lower() in mapped)
        for f in df.schema.fields
    ]


def family_volume(raw: DataFrame, family: str) -> DataFrame:
    """Per period, raw rows and distinct rows (all columns compared)."""
    per_row = evenly_dealt(raw).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(period_from_file().alias("partition_dt")).agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    ).select(F.lit(family).alias("family"), "partition_dt", "n_rows", "n_distinct")


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Each report above stated as SQL for DuckDB over the raw source tables; tests
# check the Spark results against them.
_PERIOD_SQL = "regexp_extract(source_file, '(\\d{4}-\\d{2})\\.parquet$', 1)"

UNMATCHED_TRIPS_REPORT_SQL = f"""
WITH m AS (
  SELECT {_PERIOD_SQL} AS partition_dt,
         PULocationID IN (SELECT locationid FROM taxi_zones) IS NOT TRUE AS pu_miss,
         DOLocationID IN (SELECT locationid FROM taxi_zones) IS NOT TRUE AS do_miss
  FROM yellow_trips)
SELECT partition_dt,
       CASE WHEN pu_miss AND do_miss THEN 'both' WHEN pu_miss THEN 'pickup' ELSE 'dropoff' END AS reason,
       CAST(count(*) AS BIGINT) AS n_trips
FROM m WHERE pu_miss OR do_miss GROUP BY ALL
"""

UNMATCHED_ZONE_IDS_SQL = f"""
WITH m AS (
  SELECT {_PERIOD_SQL} AS partition_dt, PULocationID, DOLocationID,
         PULocationID IN (SELECT locationid FROM taxi_zones) IS NOT TRUE AS pu_miss,
         DOLocationID IN (SELECT locationid FROM taxi_zones) IS NOT TRUE AS do_miss
  FROM yellow_trips)
SELECT partition_dt, 'pickup' AS "end", PULocationID AS zone_id, CAST(count(*) AS BIGINT) AS n_trips
FROM m WHERE pu_miss GROUP BY ALL
UNION ALL
SELECT partition_dt, 'dropoff', DOLocationID, CAST(count(*) AS BIGINT) FROM m WHERE do_miss GROUP BY ALL
"""

TRUSTED_RECONCILIATION_SQL = f"""
WITH z AS (SELECT locationid, count(*) AS n FROM taxi_zones GROUP BY locationid),
m AS (
  SELECT {_PERIOD_SQL} AS partition_dt, coalesce(pz.n, 0) AS pu_n, coalesce(dz.n, 0) AS do_n
  FROM yellow_trips y LEFT JOIN z pz ON pz.locationid = y.PULocationID LEFT JOIN z dz ON dz.locationid = y.DOLocationID)
SELECT partition_dt, n_raw, n_unmatched, n_trusted, n_trusted - (n_raw - n_unmatched) AS n_extra
FROM (SELECT partition_dt, CAST(count(*) AS BIGINT) AS n_raw,
             CAST(count(*) FILTER (WHERE pu_n = 0 OR do_n = 0) AS BIGINT) AS n_unmatched,
             CAST(sum(pu_n * do_n) AS BIGINT) AS n_trusted
      FROM m GROUP BY partition_dt)
"""

DUPLICATE_TRIP_REPORT_SQL = """
SELECT *, CAST(count(*) AS BIGINT) AS n_copies FROM yellow_trips GROUP BY ALL HAVING count(*) > 1
"""

DEDUPE_RAW_TRIPS_SQL = "SELECT DISTINCT * FROM yellow_trips"


def _late_sql(family: str, table: str, pickup: str) -> str:
    return f"""
SELECT '{family}' AS family, partition_dt, direction, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(max(lag_days) AS BIGINT) AS max_lag_days
FROM (SELECT partition_dt,
             CASE WHEN ts < s THEN 'before' WHEN ts >= s + INTERVAL 1 MONTH THEN 'after' END AS direction,
             CASE WHEN ts < s THEN floor(date_diff('microsecond', ts, s) / 86400000000.0)
                  ELSE floor(date_diff('microsecond', s + INTERVAL 1 MONTH, ts) / 86400000000.0) END AS lag_days
      FROM (SELECT {_PERIOD_SQL} AS partition_dt, {pickup} AS ts,
                   CAST({_PERIOD_SQL} || '-01' AS TIMESTAMP) AS s FROM {table}))
WHERE direction IS NOT NULL GROUP BY ALL
"""


LATE_TRIP_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _late_sql("yellow", "yellow_trips", "tpep_pickup_datetime"),
        _late_sql("green", "green_trips", "lpep_pickup_datetime"),
        _late_sql("fhv", "fhv_trips", "pickup_datetime"),
    ]
)

AMOUNT_CONSISTENCY_CHECK_SQL = f"""
SELECT partition_dt, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE flagged) AS BIGINT) AS n_flagged,
       CAST(round(coalesce(sum(CAST(gap AS DECIMAL(18, 6))) FILTER (WHERE flagged AND total_amount IS NOT NULL), 0), 2) AS DOUBLE) AS flagged_amount
FROM (SELECT {_PERIOD_SQL} AS partition_dt, total_amount, gap, total_amount IS NULL OR gap > 0.005 AS flagged
      FROM (SELECT *, abs(total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
                   + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
                   + coalesce(congestion_surcharge, 0) + coalesce(Airport_fee, 0))) AS gap FROM yellow_trips))
GROUP BY partition_dt
"""

VOID_TRIP_SUMMARY_SQL = f"""
SELECT {_PERIOD_SQL} AS partition_dt, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) AS n_voids,
       CAST(round(coalesce(sum(CAST(total_amount AS DECIMAL(18, 6))) FILTER (WHERE total_amount < 0), 0), 2) AS DOUBLE) AS void_amount,
       CAST(count(*) FILTER (WHERE total_amount = 0) AS BIGINT) AS n_zero
FROM yellow_trips GROUP BY ALL
"""

ZONE_DIMENSION_CHECK_SQL = """
WITH s AS (SELECT borough, zone, service_zone, count(DISTINCT locationid) AS ids FROM taxi_zones GROUP BY ALL),
z AS (
  SELECT z.locationid, s.ids,
         z.borough IS NULL OR z.zone IS NULL OR z.service_zone IS NULL AS has_null,
         coalesce(regexp_matches(z.borough, '^\\s|\\s$'), FALSE) OR coalesce(regexp_matches(z.zone, '^\\s|\\s$'), FALSE)
           OR coalesce(regexp_matches(z.service_zone, '^\\s|\\s$'), FALSE) AS padded
  FROM taxi_zones z JOIN s ON z.borough IS NOT DISTINCT FROM s.borough AND z.zone IS NOT DISTINCT FROM s.zone
                           AND z.service_zone IS NOT DISTINCT FROM s.service_zone)
SELECT * FROM (
  SELECT locationid, CAST(count(*) AS BIGINT) AS n_rows, count(*) > 1 AS repeated, bool_or(ids > 1) AS shares_names,
         bool_or(has_null) AS has_null, bool_or(padded) AS padded
  FROM z GROUP BY locationid)
WHERE repeated OR shares_names OR has_null OR padded
"""

MULTI_FAMILY_MONTHLY_VOLUME_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{family}' AS family, partition_dt, CAST(sum(c) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct
FROM (SELECT {_PERIOD_SQL} AS partition_dt, c FROM (SELECT *, count(*) AS c FROM {table} GROUP BY ALL))
GROUP BY partition_dt
"""
    for family, table in [("yellow", "yellow_trips"), ("green", "green_trips"), ("fhv", "fhv_trips")]
)

HOURLY_PICKUPS_SQL = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, CAST(count(*) AS BIGINT) AS n_trips
FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
"""
