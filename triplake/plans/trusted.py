"""The trusted-load jobs: raw monthly trips to the trusted trips table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.conform import trusted_trips
from ..operators.joins import Dimension
from ..schemas import GREEN, TRUSTED_TABLE, YELLOW, YELLOW_RAW_COLUMNS
from ..sources.tables import read_family_month, read_landed_month, read_landed_months, validate_month
from .catalog import ensure_layers, write_table
from .context import Lake, Sources


def build_trusted(
    spark: SparkSession, source_dir: str, lake: Lake, month: str, mode: str = "append"
) -> DataFrame:
    """Loads one month's raw yellow file into the trusted table.

    Only that month's file is read; a row keeps the file's month even when its
    pickup lies in another. A month with no file (or a malformed month) fails
    before anything is written. Returns the trusted rows of that month as stored.
    """
    validate_month(month)
    sources = Sources(spark, source_dir)
    raw = read_family_month(spark, source_dir, "yellow", month)
    rows = trusted_trips(raw, sources.zones, YELLOW, month=month)
    ensure_layers(spark, lake)
    name = write_table(spark, rows, lake, lake.trusted_db, TRUSTED_TABLE, mode=mode, month=month)
    return spark.table(name).where(F.col("partition_dt") == month)


def build_trusted_backfill(spark: SparkSession, source_dir: str, lake: Lake, mode: str = "replace") -> DataFrame:
    """Loads every raw yellow monthly file into the trusted table in one pass.

    One scan of the raw table feeds both broadcast zone joins and the
    partitioned write, balanced by month; the period of each row comes from its file name.
    """
    sources = Sources(spark, source_dir)
    ensure_layers(spark, lake)
    name = write_table(spark, sources.trusted("yellow"), lake, lake.trusted_db, TRUSTED_TABLE, mode=mode, balanced=True)
    return spark.table(name)


def conform_green(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Green trips under the trusted schema, optionally written as their own
    trusted table."""
    sources = Sources(spark, source_dir)
    rows = trusted_trips(sources.family("green"), sources.zones, GREEN)
    if lake is None:
        return rows
    ensure_layers(spark, lake)
    name = write_table(spark, rows, lake, lake.trusted_db, "green_tripdata", mode="replace")
    return spark.table(name)


def replace_month_counts(spark: SparkSession, source_dir: str, lake: Lake, reload_month: str) -> DataFrame:
    """Loads every month in replace mode, then reloads ``reload_month``; returns
    the stored row count of each month, which a reload leaves unchanged."""
    build_trusted_backfill(spark, source_dir, lake, mode="replace")
    build_trusted(spark, source_dir, lake, reload_month, mode="replace")
    table = spark.table(lake.qualified(lake.trusted_db, TRUSTED_TABLE))
    return table.groupBy("partition_dt").agg(F.count(F.lit(1)).alias("n_rows"))


def build_trusted_from_landing(
    spark: SparkSession, landing_root: str, zones: DataFrame, lake: Lake, month: str, mode: str = "append"
) -> DataFrame:
    """The trusted load for one month read from where trip ingestion lands it
    (``{landing_root}/yellow_tripdata/{month}.parquet``); zones are the typed
    zone table (``locationid``, ``borough``, ``zone``, ``service_zone``)."""
    raw = read_landed_month(spark, landing_root, "yellow_tripdata", month).drop("partition_dt")
    rows = trusted_trips(raw, Dimension(zones), YELLOW, month=month)
    ensure_layers(spark, lake)
    name = write_table(spark, rows, lake, lake.trusted_db, TRUSTED_TABLE, mode=mode, month=month)
    return spark.table(name).where(F.col("partition_dt") == month)


def build_trusted_backfill_from_landing(
    spark: SparkSession, landing_root: str, zones: DataFrame, lake: Lake, months: list[str], mode: str = "replace"
) -> DataFrame:
    """Loads several landed yellow months in one pass although their stored
    types may differ: months are read grouped by schema and combined by name,
    then conformed, joined to the zones and written partitioned by month."""
    raw = read_landed_months(spark, landing_root, "yellow_tripdata", months, YELLOW_RAW_COLUMNS)
    rows = trusted_trips(raw, Dimension(zones), YELLOW)
    ensure_layers(spark, lake)
    name = write_table(spark, rows, lake, lake.trusted_db, TRUSTED_TABLE, mode=mode, months=months, balanced=True)
    return spark.table(name).where(F.col("partition_dt").isin(months))


# Query entries: each takes (spark, source_dir) and writes into a lake of its
# own under the cluster's shared folder.

def run_build_trusted_month(spark: SparkSession, source_dir: str, month: str = "2024-03") -> DataFrame:
    return build_trusted(spark, source_dir, Lake.isolated(spark, "trusted-month"), month, mode="append")


def run_build_trusted_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_trusted_backfill(spark, source_dir, Lake.isolated(spark, "trusted-backfill"))


def run_replace_trusted_month(spark: SparkSession, source_dir: str, month: str = "2024-03") -> DataFrame:
    return replace_month_counts(spark, source_dir, Lake.isolated(spark, "trusted-replace"), month)


def run_conform_green_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform_green(spark, source_dir, Lake.isolated(spark, "trusted-green"))


def run_trusted_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trusted rows of every yellow file, computed without writing."""
    return Sources(spark, source_dir).trusted("yellow")


def run_fhv_trusted_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """For-hire trips conformed and enriched, written as their own trusted
    table partitioned by month."""
    from ..operators.conform import fhv_trusted_trips

    s = Sources(spark, source_dir)
    lake = Lake.isolated(spark, "trusted-fhv")
    ensure_layers(spark, lake)
    name = write_table(spark, fhv_trusted_trips(s.family("fhv"), s.zones), lake, lake.trusted_db, "fhv_tripdata", mode="replace")
    return spark.table(name)
