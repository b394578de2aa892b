"""Adopts a new edition of the zone lookup across the lake.

Stored trips carry zone names instead of ids, so a new edition doesn't reach them by itself.
The zones whose rows changed are found first; only months with trips to or from those zones
are conformed again and rewritten, and only those months of the marts. The lake's own zone
table is replaced last, so an adoption that stops halfway is done again in full by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import to_int
from ..operators.conform import stamp_period, trusted_trips
from ..operators.joins import Dimension
from ..operators.landed import csv_files, parse_zone_csv
from ..operators.marts import MARTS
from ..schemas import TRUSTED_TABLE, ZONE_COLUMNS
from .catalog import PARTITION_COLUMN, write_table
from .context import Lake, Sources, ensure_checkpoint_dir
from .marts import build_marts
from .trusted import build_trusted_backfill

ZONE_TABLE = "taxi_zones"
PEAK_ZONE_KEYS = [PARTITION_COLUMN, "pickup_neighborhood", "pickup_zone", "pickup_service_zone"]
CHANGES_SCHEMA = ", ".join(f"{k} string" for k in PEAK_ZONE_KEYS) + ", trips_before bigint, trips_after bigint"


def newest_edition(landed: DataFrame) -> DataFrame | None:
    """Rows of the zone lookup fetched last (ties: larger ``file_id``), or None if none landed."""
    lookups = csv_files(landed)
    newest = lookups.agg(F.max(F.struct("fetched_at", "file_id")).alias("newest")).first().newest
    if newest is None:
        return None
    return parse_zone_csv(lookups.where(F.col("file_id") == newest.file_id)).select(*ZONE_COLUMNS)


def changed_zones(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids (``zone``) whose rows differ between two editions, repeats counted and NULLs equal."""
    rows = old.select(*ZONE_COLUMNS, F.lit(1).alias("n")).union(new.select(*ZONE_COLUMNS, F.lit(-1).alias("n")))
    differing = rows.groupBy(*ZONE_COLUMNS).agg(F.sum("n").alias("n")).where("n <> 0")
    return differing.where("locationid IS NOT NULL").select(F.col("locationid").alias("zone")).distinct()


def months_touching(raw: DataFrame, zones: DataFrame) -> list[str]:
    """Months with a trip that starts or ends in one of ``zones``."""
    ends = stamp_period(raw).select(PARTITION_COLUMN, F.explode(F.array(to_int("PULocationID"), to_int("DOLocationID"))).alias("zone"))
    found = ends.distinct().join(zones, "zone", "left_semi").select(PARTITION_COLUMN).distinct()
    return sorted(r[0] for r in found.collect())


def replace_zone_table(spark: SparkSession, zones: DataFrame, lake: Lake) -> None:
    """Stores an edition of the lookup as the lake's zone table."""
    name = lake.qualified(lake.raw_db, ZONE_TABLE)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in zones.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{lake.table_path(lake.raw_db, ZONE_TABLE)}'")
    zones.write.mode("overwrite").insertInto(name)


def adopt_zone_lookup(spark: SparkSession, raw: DataFrame, landed: DataFrame, lake: Lake) -> DataFrame:
    """Brings the trusted table, the marts and the zone table to the newest landed lookup.

    ``raw`` holds the raw yellow trips that the trusted table was loaded from. Returns the
    groups of the busy-zone mart whose number of trips changed, with the numbers before and
    after (0: the group is absent). The same edition again, or none, changes nothing.
    """
    ensure_checkpoint_dir(spark)
    nothing = spark.createDataFrame([], CHANGES_SCHEMA)
    edition = newest_edition(landed)
    if edition is None:
        return nothing
    months = months_touching(raw, changed_zones(spark.table(lake.qualified(lake.raw_db, ZONE_TABLE)), edition))
    if not months:
        replace_zone_table(spark, edition, lake)
        return nothing
    chosen = F.col(PARTITION_COLUMN).isin(months)
    mart = lake.qualified(lake.analytics_db, "trip_peak_zones")
    before = spark.table(mart).where(chosen).checkpoint()
    restated = trusted_trips(stamp_period(raw).where(chosen), Dimension(edition))
    write_table(spark, restated, lake, lake.trusted_db, TRUSTED_TABLE, mode="replace", months=months, balanced=True)
    stored = spark.table(lake.qualified(lake.trusted_db, TRUSTED_TABLE)).where(chosen)
    for name, build in MARTS.items():
        write_table(spark, build(stored), lake, lake.analytics_db, name, mode="replace", months=months)
    replace_zone_table(spark, edition, lake)
    none = F.lit(0).cast("long")
    both = before.select(*PEAK_ZONE_KEYS, F.col("trips_per_zone").alias("trips_before"), none.alias("trips_after")).union(
        spark.table(mart).where(chosen).select(*PEAK_ZONE_KEYS, none, "trips_per_zone")
    )
    changes = both.groupBy(*PEAK_ZONE_KEYS).agg(F.sum("trips_before").alias("trips_before"), F.sum("trips_after").alias("trips_after"))
    return changes.where("trips_before <> trips_after")


def run_adopt_zone_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads a lake with the zone table, then adopts the newest landed lookup."""
    sources = Sources(spark, source_dir)
    lake = Lake.isolated(spark, "zone-edition")
    build_marts(spark, build_trusted_backfill(spark, source_dir, lake), lake, mode="replace")
    replace_zone_table(spark, sources.table("taxi_zones").select(*ZONE_COLUMNS), lake)
    return adopt_zone_lookup(spark, sources.family("yellow"), sources.table("landed_files"), lake)
