"""Approximate and model-based reports over trips.

Sketches (``percentile_approx``, ``approx_count_distinct``) merge per task,
so their memory is fixed however large a month or zone is. The fare model is
fitted from mergeable moments (means, variances, covariances) in one
aggregation; no rows are gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import minutes_between, period_from_file, to_int
from .conform import TRUSTED_ROWS_SQL
from .filters import positive_duration
from .quantiles import quantiles_of_counts, value_counts

# Sketch accuracy for percentile_approx: rank error at most 1/accuracy of n.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_duration_percentiles(trusted: DataFrame) -> DataFrame:
    """Per month, exact trip count and sketched median and 90th percentile of
    the duration in minutes (rank error about 0.01% of the month)."""
    minutes = minutes_between("pickup_datetime", "dropoff_datetime")
    q = F.percentile_approx(minutes, [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        positive_duration(trusted)
        .groupBy("partition_dt")
        .agg(F.count(F.lit(1)).alias("n_trips"), q.alias("_q"))
        .select("partition_dt", "n_trips", F.col("_q")[0].alias("p50_minutes"), F.col("_q")[1].alias("p90_minutes"))
    )


def approx_distinct_zone_pairs(raw: DataFrame) -> DataFrame:
    """Per month, rows with both zone ids and the sketched number of distinct
    (pickup, drop-off) id pairs."""
    kept = raw.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    pair = F.struct(to_int("PULocationID"), to_int("DOLocationID"))
    return kept.groupBy(period_from_file().alias("partition_dt")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.approx_count_distinct(pair, DISTINCT_RSD).alias("n_pairs_est")
    )


def heavy_hitter_zones(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup zone ids taking at least ``share`` of a month's rows.

    Counts per (month, zone) come from a hash aggregation that combines
    partial counts in every task and spills when memory runs short, so memory
    stays bounded; the counts are exact, well inside any sketch's error bound.
    """
    kept = raw.where(F.col("PULocationID").isNotNull()).select(
        period_from_file().alias("partition_dt"), to_int("PULocationID").alias("zone")
    )
    counts = kept.groupBy("partition_dt", "zone").agg(F.count(F.lit(1)).alias("est_trips"))
    joined = counts.withColumn("_n", F.sum("est_trips").over(Window.partitionBy("partition_dt")))
    return joined.where(F.col("est_trips") >= F.lit(share) * F.col("_n")).select(
        "partition_dt", "zone", "est_trips", (F.col("est_trips") / F.col("_n")).alias("share_est")
    )


def approx_median_fare_by_zone(trusted: DataFrame) -> DataFrame:
    """Per pickup zone over all months: exact trip count and sketched median
    fare."""
    return (
        trusted.where(F.col("fare_amount") > 0)
        .groupBy("pickup_neighborhood", "pickup_zone")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.percentile_approx("fare_amount", 0.5, PERCENTILE_ACCURACY).alias("median_fare"),
        )
    )


def sampled_monthly_revenue(trusted: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Monthly charged revenue estimated from a Bernoulli sample of trusted
    trips, with the estimator's standard error.

    Each row is kept with probability ``fraction``; the Horvitz-Thompson
    estimate is the sampled sum divided by ``fraction``, and its variance
    estimate is (1 - p) / p^2 times the sampled sum of squares.
    """
    p = float(fraction)
    total = F.col("total_amount")
    charged = F.when(total > 0, total).otherwise(F.lit(0.0))
    sample = trusted.sample(withReplacement=False, fraction=p, seed=seed)
    return sample.groupBy("partition_dt").agg(
        F.count(F.lit(1)).alias("n_sampled"),
        F.lit(p).alias("fraction"),
        F.round(F.sum(charged) / p, 2).alias("est_revenue"),
        F.round(F.sqrt(F.sum(charged * charged) * (1 - p) / (p * p)), 2).alias("std_error"),
        (F.count(F.lit(1)) / p).alias("est_trips"),
    )


def fare_model(trusted: DataFrame) -> DataFrame:
    """Least-squares fit of fare = b0 + b1 * distance + b2 * minutes.

    One aggregation gathers means, variances and covariances (each merged
    stably across tasks); the 2x2 normal equations of the centred problem are
    then solved as column expressions, so the fit never leaves Spark.
    """
    minutes = minutes_between("pickup_datetime", "dropoff_datetime")
    kept = trusted.select(
        F.col("fare_amount").alias("y"), F.col("trip_distance").alias("x1"), minutes.alias("x2")
    ).where((F.col("y") > 0) & (F.col("x1") > 0) & (F.col("x1") <= 100) & (F.col("x2") > 0) & (F.col("x2") <= 180))
    m = kept.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"),
        F.avg("x1").alias("m1"),
        F.avg("x2").alias("m2"),
        F.covar_pop("x1", "x1").alias("v11"),
        F.covar_pop("x2", "x2").alias("v22"),
        F.covar_pop("x1", "x2").alias("v12"),
        F.covar_pop("x1", "y").alias("c1"),
        F.covar_pop("x2", "y").alias("c2"),
    )
    det = F.col("v11") * F.col("v22") - F.col("v12") * F.col("v12")
    b1 = (F.col("c1") * F.col("v22") - F.col("c2") * F.col("v12")) / det
    b2 = (F.col("c2") * F.col("v11") - F.col("c1") * F.col("v12")) / det
    coef = m.select("n", "my", "m1", "m2", b1.alias("b1"), b2.alias("b2"))
    b0 = F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")
    # Coefficients to 9 decimals: the moments are merged across tasks in
    # whatever order they finish, which moves only the last bits.
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), F.round(b0, 9).alias("coefficient")),
        F.struct(F.lit("trip_distance").alias("term"), F.round("b1", 9).alias("coefficient")),
        F.struct(F.lit("minutes").alias("term"), F.round("b2", 9).alias("coefficient")),
    )
    return coef.select(F.inline(terms), F.col("n").alias("n_rows"))


def fare_outliers(trusted: DataFrame, k: float = 3.0) -> DataFrame:
    """Per month, nearest-rank quartiles of positive fares, the fences
    q1 - k*IQR and q3 + k*IQR, and how many fares fall outside them."""
    fares = trusted.where(F.col("fare_amount") > 0).select("partition_dt", "fare_amount")
    counts = value_counts(fares, ["partition_dt"], "fare_amount")
    q = quantiles_of_counts(counts, ["partition_dt"], "fare_amount", {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(
        F.col("partition_dt").alias("_dt"),
        "q1",
        "q3",
        (F.col("q1") - F.lit(k) * iqr).alias("low"),
        (F.col("q3") + F.lit(k) * iqr).alias("high"),
    )
    flagged = counts.join(fences, F.col("partition_dt").eqNullSafe(F.col("_dt")))
    out = (F.col("fare_amount") < F.col("low")) | (F.col("fare_amount") > F.col("high"))
    return flagged.groupBy("partition_dt", "q1", "q3", "low", "high").agg(
        F.sum("_c").alias("n_rows"), F.sum(F.when(out, F.col("_c")).otherwise(0)).alias("n_outliers")
    ).select("partition_dt", "q1", "q3", "low", "high", "n_rows", "n_outliers")


# The exact reports stated as SQL for DuckDB over the raw source tables.
def _over_trusted(body: str) -> str:
    return f"WITH t AS ({TRUSTED_ROWS_SQL})\n{body.strip()}\n"


HEAVY_HITTER_PICKUP_ZONES_SQL = """
WITH c AS (SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})\\.parquet$', 1) AS partition_dt, PULocationID AS zone
           FROM yellow_trips WHERE PULocationID IS NOT NULL),
z AS (SELECT partition_dt, zone, CAST(count(*) AS BIGINT) AS est_trips FROM c GROUP BY ALL),
n AS (SELECT partition_dt, count(*) AS n FROM c GROUP BY ALL)
SELECT z.partition_dt, z.zone, z.est_trips, z.est_trips / n.n AS share_est
FROM z JOIN n USING (partition_dt) WHERE z.est_trips >= 0.01 * n.n
"""

FARE_MODEL_SQL = _over_trusted("""
, k AS (SELECT fare_amount AS y, trip_distance AS x1,
               date_diff('microsecond', pickup_datetime, dropoff_datetime) / 60000000.0 AS x2 FROM t),
m AS (SELECT count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2,
             covar_pop(x1, x1) AS v11, covar_pop(x2, x2) AS v22, covar_pop(x1, x2) AS v12,
             covar_pop(x1, y) AS c1, covar_pop(x2, y) AS c2
      FROM k WHERE y > 0 AND x1 > 0 AND x1 <= 100 AND x2 > 0 AND x2 <= 180),
b AS (SELECT n, my, m1, m2, (c1 * v22 - c2 * v12) / (v11 * v22 - v12 * v12) AS b1,
             (c2 * v11 - c1 * v12) / (v11 * v22 - v12 * v12) AS b2 FROM m)
SELECT 'intercept' AS term, round(my - b1 * m1 - b2 * m2, 9) AS coefficient, CAST(n AS BIGINT) AS n_rows FROM b
UNION ALL SELECT 'trip_distance', round(b1, 9), CAST(n AS BIGINT) FROM b
UNION ALL SELECT 'minutes', round(b2, 9), CAST(n AS BIGINT) FROM b
""")

FARE_OUTLIERS_SQL = _over_trusted("""
, f AS (SELECT partition_dt, fare_amount FROM t WHERE fare_amount > 0),
r AS (SELECT partition_dt, fare_amount, row_number() OVER (PARTITION BY partition_dt ORDER BY fare_amount) AS rn,
             count(*) OVER (PARTITION BY partition_dt) AS n FROM f),
q AS (SELECT partition_dt, min(fare_amount) FILTER (WHERE rn >= ceil(0.25 * n)) AS q1,
             min(fare_amount) FILTER (WHERE rn >= ceil(0.75 * n)) AS q3 FROM r GROUP BY partition_dt),
fe AS (SELECT partition_dt, q1, q3, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high FROM q)
SELECT fe.partition_dt, q1, q3, low, high, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE fare_amount < low OR fare_amount > high) AS BIGINT) AS n_outliers
FROM f JOIN fe USING (partition_dt) GROUP BY ALL
""")
