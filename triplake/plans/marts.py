"""The mart job: trusted trips to the monthly marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.filters import FULL
from ..operators.marts import MARTS, select_marts, summarized_trip_cost, trip_peak_time, trip_peak_zones
from .catalog import ensure_layers, write_table
from ..schemas import TRUSTED_TABLE
from .context import Lake, Sources, ensure_checkpoint_dir


def build_marts(
    spark: SparkSession,
    trusted: DataFrame,
    lake: Lake,
    month: str = FULL,
    tables: str | None = None,
    mode: str = "append",
) -> DataFrame:
    """Builds the named marts for one period or all, writes each to its own
    table, and reports the rows written per mart and period.

    Marts run in the order cost, busy hours, busy zones. Each is a separate
    narrow scan of the trusted table (three columns for the busy-hour mart)
    with the period filter pruning partitions; the trusted table is never
    cached whole.
    """
    ensure_layers(spark, lake)
    ensure_checkpoint_dir(spark)
    reports = []
    for name in select_marts(tables):
        # Computed once, then written and counted; the count is checkpointed so
        # the cached mart can be released before the next one.
        mart = MARTS[name](trusted, month).persist()
        write_table(spark, mart, lake, lake.analytics_db, name, mode=mode, month=None if month == FULL else month)
        counted = mart.groupBy("partition_dt").agg(F.count(F.lit(1)).alias("n_rows"))
        reports.append(counted.select(F.lit(name).alias("mart"), "partition_dt", "n_rows").checkpoint())
        mart.unpersist()
    if not reports:
        return spark.createDataFrame([], "mart string, partition_dt string, n_rows bigint")
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# Query entries over the trusted rows rebuilt from the source tables.

def run_summarized_trip_cost(spark: SparkSession, source_dir: str, month: str = FULL) -> DataFrame:
    return summarized_trip_cost(Sources(spark, source_dir).trusted(), month)


def run_trip_peak_time(spark: SparkSession, source_dir: str, month: str = FULL) -> DataFrame:
    return trip_peak_time(Sources(spark, source_dir).trusted(), month)


def run_trip_peak_zones(spark: SparkSession, source_dir: str, month: str = FULL) -> DataFrame:
    return trip_peak_zones(Sources(spark, source_dir).trusted(), month)


def run_build_marts(spark: SparkSession, source_dir: str, month: str = FULL, tables: str | None = None) -> DataFrame:
    """Loads the trusted table and builds the marts from what it stores."""
    from .trusted import build_trusted_backfill

    lake = Lake.isolated(spark, "marts")
    return build_marts(spark, build_trusted_backfill(spark, source_dir, lake), lake, month, tables)


def run_parameterised_sql(spark: SparkSession, source_dir: str, month: str = "2024-03") -> DataFrame:
    """The cost mart for one month through SQL text with bound parameters:
    per period, charged-trip charge sums and mean total rounded to 2 places."""
    from ..operators.sql import COST_MART_PARAM_SQL, private_view_name, query

    view = private_view_name("trusted")
    result = query(spark, COST_MART_PARAM_SQL, {view: Sources(spark, source_dir).trusted()}, {"trusted": view, "month": month})
    # The result is analysed already; the private view is no longer needed.
    spark.catalog.dropTempView(view)
    return result


def run_charged_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trusted trips with a positive total, as the cost mart counts them."""
    from ..operators.filters import charged_trips

    return charged_trips(Sources(spark, source_dir).trusted())


def run_positive_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trusted trips whose drop-off is after the pickup, as the busy marts count them."""
    from ..operators.filters import positive_duration

    return positive_duration(Sources(spark, source_dir).trusted())


def run_scope_month(spark: SparkSession, source_dir: str, month: str = "2024-03") -> DataFrame:
    """Trusted trips of one period."""
    from ..operators.filters import scope_month

    return scope_month(Sources(spark, source_dir).trusted(), month)


def run_join_pickup_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw yellow rows with their pickup zone attached (inner join on the id)."""
    from ..operators.conform import join_zone

    s = Sources(spark, source_dir)
    return join_zone(s.family("yellow"), s.zones, "PULocationID", "pickup")


# The same marts over green trips.

def run_green_summarized_trip_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return summarized_trip_cost(Sources(spark, source_dir).trusted("green"))


def run_green_trip_peak_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_peak_time(Sources(spark, source_dir).trusted("green"))


def run_green_trip_peak_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_peak_zones(Sources(spark, source_dir).trusted("green"))


def mart_freshness(spark: SparkSession, lake: Lake) -> DataFrame:
    """Per mart and trusted month: when the month's trusted rows were last
    written, when the mart was last built for it, and whether the mart is
    stale (never built, or built before the latest trusted load).

    Read from the lake's load audit, a few rows per job run; a write limited to
    one month counts for that month, an unlimited one for every month.
    """
    from .catalog import audit_path

    loads = spark.read.parquet(audit_path(lake))
    periods = spark.table(lake.qualified(lake.trusted_db, TRUSTED_TABLE)).select("partition_dt").distinct()

    def last_written(table: str, alias: str) -> DataFrame:
        rows = loads.where(F.col("table_name") == table)
        everywhere = rows.where(F.col("month").isNull()).agg(F.max("written_at")).scalar()
        per_month = rows.where(F.col("month").isNotNull()).groupBy(F.col("month").alias("partition_dt")).agg(
            F.max("written_at").alias("_at")
        )
        return periods.join(per_month, "partition_dt", "left").select(
            "partition_dt", F.greatest(F.col("_at"), everywhere).alias(alias)
        )

    trusted = last_written(TRUSTED_TABLE, "trusted_loaded_at")
    parts = []
    for name in MARTS:
        built = last_written(name, "mart_built_at")
        joined = trusted.join(built, "partition_dt")
        parts.append(
            joined.select(
                F.lit(name).alias("mart"),
                "partition_dt",
                "trusted_loaded_at",
                "mart_built_at",
                (F.col("mart_built_at").isNull() | (F.col("mart_built_at") < F.col("trusted_loaded_at"))).alias("stale"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_mart_freshness(spark: SparkSession, source_dir: str, reload_month: str = "2024-03") -> DataFrame:
    """Loads every month, builds all marts, then reloads one month: that
    month's marts are reported stale, the others fresh."""
    from .trusted import build_trusted, build_trusted_backfill

    lake = Lake.isolated(spark, "freshness")
    trusted = build_trusted_backfill(spark, source_dir, lake, mode="replace")
    build_marts(spark, trusted, lake, mode="replace")
    build_trusted(spark, source_dir, lake, reload_month, mode="replace")
    return mart_freshness(spark, lake)
