"""Marts and yearly figures kept up to date from what each load adds, never from stored trips.

Every load appends a few rows per month: sums and counts that add up, and sketches that merge
(distinct routes, trip durations). A further file, for a new month or a stored one, is
summarised alone. Any range of months is answered by merging its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import minutes_between, money_ratio_sql, money_sum
from ..operators.filters import charged_trips
from ..operators.marts import COST_SUM_COLUMNS, trip_peak_time, trip_peak_zones
from .catalog import PARTITION_COLUMN, ensure_layers, write_table
from .context import Lake, Sources

SUMMARY_TABLE = "monthly_summary"

# Routes: standard error below 1%. Durations: rank error below half a percent.
ROUTE_SKETCH_BITS = 14
DURATION_SKETCH_SIZE = 800

ROUTE = ["pickup_neighborhood", "pickup_zone", "dropoff_neighborhood", "dropoff_zone"]


def month_summary(trusted: DataFrame) -> DataFrame:
    """What a load adds to each month's figures."""
    minutes = F.when(F.col("dropoff_datetime") > F.col("pickup_datetime"), minutes_between("pickup_datetime", "dropoff_datetime"))
    # a NULL name is a value of its own
    route = F.concat(*[F.coalesce(F.concat(F.length(c), F.lit(":"), c), F.lit("-")) for c in ROUTE])
    charge = F.when(F.col("total_amount") > 0, F.col("total_amount"))
    return trusted.groupBy(PARTITION_COLUMN).agg(
        F.count(charge).alias("n_charged"),
        F.sum(charge).alias("revenue"),
        F.hll_sketch_agg(route, ROUTE_SKETCH_BITS).alias("routes"),
        F.count(minutes).alias("n_timed"),
        F.kll_sketch_agg_double(minutes, DURATION_SKETCH_SIZE).alias("durations"),
    )


def cost_parts(trusted: DataFrame) -> DataFrame:
    """What a load adds to the cost mart: sums before rounding, and the number of trips."""
    sums = [F.sum(c).alias(c) for c in COST_SUM_COLUMNS]
    return charged_trips(trusted).groupBy(PARTITION_COLUMN).agg(*sums, F.count("total_amount").alias("n_charged"))


def merge_cost(parts: DataFrame) -> DataFrame:
    mean = F.expr(money_ratio_sql("total_amount", "n_charged"))
    merged = parts.groupBy(PARTITION_COLUMN).agg(*[money_sum(c).alias(f"sum_{c}") for c in COST_SUM_COLUMNS], mean.alias("avg_total_amount"))
    return merged.select(*[f"sum_{c}" for c in COST_SUM_COLUMNS], "avg_total_amount", PARTITION_COLUMN)


def merge_counts(parts: DataFrame) -> DataFrame:
    [count] = [c for c in parts.columns if c.startswith("trips_per_")]
    return parts.groupBy(*[c for c in parts.columns if c != count]).agg(F.sum(count).alias(count)).select(*parts.columns)


# For each mart, what a load adds to it and how the parts are merged.
MERGED_MARTS = {
    "summarized_trip_cost": (cost_parts, merge_cost),
    "trip_peak_time": (trip_peak_time, merge_counts),
    "trip_peak_zones": (trip_peak_zones, merge_counts),
}


def add_load(spark: SparkSession, loaded: DataFrame, lake: Lake) -> None:
    """Appends what ``loaded``, the trusted rows of new files only, adds to all marts and
    figures."""
    ensure_layers(spark, lake)
    write_table(spark, month_summary(loaded), lake, lake.analytics_db, SUMMARY_TABLE)
    for mart, (part, _) in MERGED_MARTS.items():
        write_table(spark, part(loaded), lake, lake.analytics_db, f"{mart}_parts")


def merged_mart(spark: SparkSession, lake: Lake, mart: str) -> DataFrame:
    """A mart over all loads so far."""
    return MERGED_MARTS[mart][1](spark.table(lake.qualified(lake.analytics_db, f"{mart}_parts")))


def rolling_year(summaries: DataFrame) -> DataFrame:
    """For each month, the figures of the twelve months that end with it. Each summary row
    goes to the twelve years that it belongs to."""
    month = F.to_date(F.concat("month", F.lit("-01")))
    ends = F.transform(F.sequence(F.lit(0), F.lit(11)), lambda i: F.date_format(F.add_months(month, i), "yyyy-MM"))
    rows = summaries.withColumnRenamed(PARTITION_COLUMN, "month")
    years = rows.withColumn(PARTITION_COLUMN, F.explode(ends)).groupBy(PARTITION_COLUMN).agg(
        F.max("month").alias("latest"),
        F.count_distinct("month").cast("int").alias("n_months"),
        F.sum("n_charged").alias("n_charged"),
        money_sum("revenue").alias("revenue"),
        F.expr(money_ratio_sql("revenue", "n_charged")).alias("avg_total"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("n_routes"),
        F.sum("n_timed").alias("n_timed"),
        F.kll_merge_agg_double(F.when(F.col("n_timed") > 0, F.col("durations"))).alias("durations"),
    )
    quantiles = [
        F.when(F.col("n_timed") > 0, F.kll_sketch_get_quantile_double("durations", F.lit(q))).alias(name)
        for q, name in ((0.5, "p50_minutes"), (0.9, "p90_minutes"))
    ]
    figures = ["n_months", "n_charged", "revenue", "avg_total", "n_routes", "n_timed"]
    return years.where(F.col("latest") == F.col(PARTITION_COLUMN)).select(PARTITION_COLUMN, *figures, *quantiles)


def run_rolling_year_report(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.isolated(spark, "rolling-year")
    ensure_layers(spark, lake)
    summaries = month_summary(Sources(spark, source_dir).trusted())
    return rolling_year(spark.table(write_table(spark, summaries, lake, lake.analytics_db, SUMMARY_TABLE)))


def run_merged_cost_mart(spark: SparkSession, source_dir: str, late: str = "2024-12") -> DataFrame:
    """The cost mart after two loads: all months up to ``late``, then the rest."""
    lake = Lake.isolated(spark, "merged-marts")
    trusted = Sources(spark, source_dir).trusted()
    add_load(spark, trusted.where(F.col(PARTITION_COLUMN) < late), lake)
    add_load(spark, trusted.where(F.col(PARTITION_COLUMN) >= late), lake)
    return merged_mart(spark, lake, "summarized_trip_cost")
