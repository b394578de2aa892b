"""Report jobs over the source tables: each takes (spark, source_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics as an
from ..operators import estimates as es
from ..operators import graph as gr
from ..operators import models as ml
from ..operators import reports as rp
from ..operators.concurrency import peak_concurrent_trips
from ..operators.positions import cab_positions
from ..operators.travel import travel_time_matrix
from .context import Sources, ensure_checkpoint_dir

FAMILIES = ("yellow", "green", "fhv")


def _trusted(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).trusted("yellow")


# Raw-file reports.

def run_unmatched_trips_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return rp.unmatched_trips(s.family("yellow"), s.zones)


def run_unmatched_zone_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return rp.unmatched_zone_ids(s.family("yellow"), s.zones)


def run_trusted_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return rp.reconciliation(s.family("yellow"), s.zones)


def run_duplicate_trip_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.repeated_rows(Sources(spark, source_dir).family("yellow"))


def run_dedupe_raw_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.distinct_rows(Sources(spark, source_dir).family("yellow"))


def run_late_trip_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return rp.union_all([rp.late_trips(s.family(f), f) for f in FAMILIES])


def run_amount_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.amount_consistency(Sources(spark, source_dir).family("yellow"))


def run_void_trip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.void_trips(Sources(spark, source_dir).family("yellow"))


def run_cab_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    return cab_positions(Sources(spark, source_dir).family("yellow"))


def run_travel_time_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    s = Sources(spark, source_dir)
    return travel_time_matrix(s.family("yellow"), s.table("taxi_zones"))


def run_peak_concurrent_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return peak_concurrent_trips(_trusted(spark, source_dir))


def run_zone_dimension_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.zone_problems(Sources(spark, source_dir).table("taxi_zones"))


def run_schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored columns of each family against the names the trusted load reads.

    Only table schemas (footer metadata) are inspected, so this reads no rows.
    """
    s = Sources(spark, source_dir)
    rows = [r for f in FAMILIES for r in rp.schema_rows(s.family(f), f)]
    return spark.createDataFrame(rows, "family string, column string, lower_name string, dtype string, mapped boolean")


def run_multi_family_monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return rp.union_all([rp.family_volume(s.family(f), f) for f in FAMILIES])


# Trusted-trip analytics.

def run_airport_trip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.airport_trip_summary(_trusted(spark, source_dir))


def run_vendor_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.vendor_share_by_month(_trusted(spark, source_dir))


def run_revenue_by_borough_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.revenue_by_borough_month(_trusted(spark, source_dir))


def run_trip_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.trip_duration_stats(_trusted(spark, source_dir))


def run_passenger_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.passenger_distribution(_trusted(spark, source_dir))


def run_zone_hourly_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.zone_hourly_heatmap(_trusted(spark, source_dir))


def run_zone_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.zone_month_over_month(_trusted(spark, source_dir))


def run_zone_pair_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.zone_pair_flows(_trusted(spark, source_dir))


def run_trips_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.trips_by_weekday_hour(_trusted(spark, source_dir))


def run_daily_trip_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.daily_trip_series(_trusted(spark, source_dir))


def run_rolling_7day_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.rolling_7day(an.daily_trip_series(_trusted(spark, source_dir)))


def run_top_pickup_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.top_pickup_zones(_trusted(spark, source_dir))


def run_tip_rate_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.tip_rate_by_payment(_trusted(spark, source_dir))


def run_fare_per_mile_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.fare_per_mile_by_zone(_trusted(spark, source_dir))


def run_average_speed_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.average_speed_by_hour(_trusted(spark, source_dir))


def run_fhv_base_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.fhv_base_activity(Sources(spark, source_dir).family("fhv"))


def run_fhv_affiliation_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.fhv_affiliation_mismatch(Sources(spark, source_dir).family("fhv"))


def run_family_zone_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return an.family_zone_comparison(s.family("yellow"), s.family("green"), s.family("fhv"))


# Sketches, samples and models.

def run_approx_duration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return es.approx_duration_percentiles(_trusted(spark, source_dir))


def run_approx_distinct_zone_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return es.approx_distinct_zone_pairs(Sources(spark, source_dir).family("yellow"))


def run_heavy_hitter_pickup_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return es.heavy_hitter_zones(Sources(spark, source_dir).family("yellow"))


def run_approx_median_fare_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    return es.approx_median_fare_by_zone(_trusted(spark, source_dir))


def run_sampled_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return es.sampled_monthly_revenue(_trusted(spark, source_dir))


def run_fare_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return es.fare_model(_trusted(spark, source_dir))


def run_fare_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return es.fare_outliers(_trusted(spark, source_dir))


def run_zone_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of zones over all raw yellow trips between listed zones."""
    ensure_checkpoint_dir(spark)
    s = Sources(spark, source_dir)
    nodes = s.table("taxi_zones").select(F.col("locationid").alias("node")).distinct()
    ranks = gr.pagerank(nodes, gr.flow_edges(s.family("yellow"), nodes))
    return ranks.select(F.col("node").alias("locationid"), "rank")


# Learned reports.

def run_tip_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    return ml.tip_classifier(_trusted(spark, source_dir))


def run_trip_duration_model(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return ml.trip_duration_model(_trusted(spark, source_dir))


def run_zone_demand_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return ml.zone_demand_clusters(_trusted(spark, source_dir))


def run_demand_forecast_zone_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return ml.demand_forecast(_trusted(spark, source_dir))
