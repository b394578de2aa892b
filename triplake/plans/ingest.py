"""Ingestion jobs: listing pages to landed trip files, landed files to the raw
layer, zone lookups, and job request checks."""

from __future__ import annotations

from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import landed as ld
from ..operators import links as lk
from ..operators import requests as rq
from ..schemas import TRIP_DATASETS
from .catalog import ensure_layers
from .context import Lake, Sources, ensure_checkpoint_dir


def _pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).table("listing_pages")


def _links(spark: SparkSession, source_dir: str, keep: list[str] | None = None) -> DataFrame:
    return lk.extract_links(_pages(spark, source_dir), keep)


def run_extract_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return _links(spark, source_dir)


def run_select_period_links(
    spark: SparkSession, source_dir: str, trip_type: str = "fhv_tripdata", year: str = "2019", month: str | None = None
) -> DataFrame:
    return lk.select_period_links(_links(spark, source_dir), trip_type, year, month)


def run_filter_links(spark: SparkSession, source_dir: str, suffix: str = ".parquet", contains: str = "yellow") -> DataFrame:
    return lk.filter_links(_links(spark, source_dir), suffix, contains)


def run_landing_keys(
    spark: SparkSession, source_dir: str, trip_type: str = "yellow_tripdata", year: str = "2024", month: str | None = None
) -> DataFrame:
    return lk.landing_keys(lk.select_period_links(_links(spark, source_dir), trip_type, year, month), trip_type)


def run_first_link(
    spark: SparkSession, source_dir: str, trip_type: str = "green_tripdata", year: str = "2023", month: str | None = None
) -> DataFrame:
    return lk.first_link(lk.select_period_links(_links(spark, source_dir), trip_type, year, month))


def run_listing_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return lk.listing_coverage(_links(spark, source_dir, ["fetched_at"]))


def trip_file_manifest(pages: DataFrame, trip_type: str, year: str, month: str | None = None) -> DataFrame:
    """The trip files to land: one row per key with the url and page it comes
    from. No matching link gives an empty manifest, not an error."""
    selected = lk.select_period_links(lk.extract_links(pages, ["fetched_at"]), trip_type, year, month)
    return lk.latest_link_per_key(lk.landing_keys(selected, trip_type, ["fetched_at"]))


def open_url(url: str, timeout: float = 60.0) -> BinaryIO:
    """A stream of the bytes at ``url``: http, https, or anything that storage is reached by;
    any failure raises."""
    from urllib.request import Request, urlopen

    if not url.startswith(("http://", "https://", "file://")):
        from pyarrow import fs

        filesystem, path = fs.FileSystem.from_uri(url)
        return filesystem.open_input_stream(path)
    return urlopen(Request(url, headers={"User-Agent": "triplake"}), timeout=timeout)


# Tasks that fetch files. Their number is fixed, so Spark doesn't merge them however small
# the manifest is.
LANDING_TASKS = 32


def land_files(manifest: DataFrame, root: str, tasks: int = LANDING_TASKS, mirror: str | None = None) -> DataFrame:
    """Fetches each manifest url on the executors and copies its bytes unchanged to
    ``root/key``; returns (``key``, ``url``, ``n_bytes``) receipts.

    With a ``mirror``, a folder or address that holds the files under their published names,
    they are fetched from there. Keys are unique in the manifest, so tasks never race on an
    object; a failed fetch fails its task and so the run, and a retry rewrites the same
    object through a fresh temporary name.
    """
    import pandas as pd

    def land(batches):
        for pdf in batches:
            sizes = []
            for key, url in zip(pdf["key"], pdf["url"]):
                with open_url(f"{mirror.rstrip('/')}/{url.rsplit('/', 1)[-1]}" if mirror else url) as source:
                    sizes.append(ld.write_stream(root, key, source))
            yield pd.DataFrame({"key": pdf["key"], "url": pdf["url"], "n_bytes": sizes})

    return manifest.select("key", "url").repartition(tasks, "key").mapInPandas(land, "key string, url string, n_bytes bigint")


def receipts_path(root: str) -> str:
    return f"{root.rstrip('/')}/_receipts"


def ingest_trip_files(
    spark: SparkSession, pages: DataFrame, trip_type: str, year: str, month: str | None, root: str, mirror: str | None = None
) -> DataFrame:
    """Lands the requested monthly files found on ``pages`` under ``root`` and returns the
    manifest of what was landed."""
    ensure_checkpoint_dir(spark)
    manifest = trip_file_manifest(pages, trip_type, year, month).checkpoint()
    land_files(manifest, root, mirror=mirror).write.mode("append").parquet(receipts_path(root))
    return manifest


def resume_trip_ingestion(
    spark: SparkSession, pages: DataFrame, trip_type: str, year: str, root: str, mirror: str | None = None
) -> DataFrame:
    """Finishes a trip ingestion that was interrupted: lands the files that are not yet under
    ``root``. Returns the whole manifest; ``landed`` tells what was there before."""
    ensure_checkpoint_dir(spark)
    done = landed_keys(spark, root)
    manifest = trip_file_manifest(pages, trip_type, year).join(done, "key", "left")
    manifest = manifest.select("key", "url", "page_id", F.coalesce("landed", F.lit(False)).alias("landed")).checkpoint()
    land_files(manifest.where("not landed"), root, mirror=mirror).write.mode("append").parquet(receipts_path(root))
    return manifest


def catch_up_ingestion(spark: SparkSession, pages: DataFrame, held: DataFrame, root: str, mirror: str | None = None) -> DataFrame:
    """Lands every monthly file that the pages offer and the lake lacks, and returns them.

    ``held`` (``source_file``) names the files whose trips the lake has. A file already under
    ``root`` isn't fetched again, so a run after a failed fetch lands only the rest. Each
    landed file leaves a receipt.
    """
    ensure_checkpoint_dir(spark)
    offered = lk.offered_files(lk.extract_links(pages, ["fetched_at"]), TRIP_DATASETS)
    name = F.concat("trip_type", F.lit("_"), "period", F.lit(".parquet"))
    missing = offered.withColumn("source_file", name).join(held.select("source_file").distinct(), "source_file", "left_anti")
    missing = missing.drop("source_file").join(landed_keys(spark, root), "key", "left_anti").checkpoint()
    land_files(missing, root, mirror=mirror).write.mode("append").parquet(receipts_path(root))
    return missing


def held_files(sources: Sources) -> DataFrame:
    """The monthly files whose trips are in the source tables."""
    yellow, green, fhv = (sources.family(f).select("source_file").distinct() for f in ("yellow", "green", "fhv"))
    return yellow.union(green).union(fhv)


def landed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the objects already under ``root`` (temporary names excluded),
    listed with Spark's binary file source; only paths are read, never bytes. An empty
    object isn't listed, so it is fetched again."""
    from urllib.parse import urlparse

    from pyarrow import fs

    filesystem, base = fs.FileSystem.from_uri(root)
    if filesystem.get_file_info(base).type == fs.FileType.NotFound:
        return spark.createDataFrame([], "key string, landed boolean")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path")
    root_path = (urlparse(root).path or root).rstrip("/")
    after_root = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/]*)?\Q" + root_path + r"\E/(.+)$"
    key = F.regexp_extract(F.col("path"), after_root, 1)
    return files.select(key.alias("key"), F.lit(True).alias("landed")).where(~F.col("key").contains(".tmp-"))


# Landed files.

def _landed(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).table("landed_files")


def run_zone_lookup_csv(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Parses every landed lookup CSV and registers the result as the zone
    table of the raw layer."""
    zones = ld.parse_zone_csv(ld.csv_files(_landed(spark, source_dir)))
    lake = lake or Lake.isolated(spark, "zones")
    ensure_layers(spark, lake)
    name = lake.qualified(lake.raw_db, "taxi_zone_lookup")
    zones.write.mode("overwrite").format("parquet").option("path", lake.table_path(lake.raw_db, "taxi_zone_lookup")).saveAsTable(name)
    return spark.table(name)


def run_explode_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    members, _ = ld.split_members(ld.explode_archive_rows(ld.zip_files(_landed(spark, source_dir))))
    return members


def bad_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed archives that cannot be read, by ``file_id``."""
    _, bad = ld.split_members(ld.explode_archive_rows(ld.zip_files(_landed(spark, source_dir))))
    return bad


def ingest_geo_files(
    spark: SparkSession,
    landed: DataFrame,
    root: str,
    lookup_name: str = "taxi_zone_lookup.csv",
    archive_name: str = "taxi_zones.zip",
) -> DataFrame:
    """Lands the lookup CSV, then every file member of the shape archive.

    The lookup is written and confirmed before the archive is opened. An
    unreadable archive fails the run. Returns one receipt per object.
    """
    lookup = landed.where(F.col("file_name") == lookup_name).select(
        F.concat(F.lit("taxi_zone_lookup/"), F.col("file_name")).alias("key"), "file_id", "content"
    )
    first = ld.land_objects_df(lookup, root).checkpoint()
    rows = ld.explode_archive_rows(landed.where(F.col("file_name") == archive_name)).checkpoint()
    members, bad = ld.split_members(rows)
    failure = bad.limit(1).collect()
    if failure:
        raise ValueError(f"archive {archive_name} cannot be read: {failure[0].error}")
    written = ld.land_objects_df(members.select("key", "file_id", "content"), root).checkpoint()
    return first.unionByName(written).select("key", F.col("file_id").alias("source_file_id"), "n_bytes")


def run_ingest_geo_files(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    root = Lake.isolated(spark, "landing").root
    return ingest_geo_files(spark, _landed(spark, source_dir), root)


def land_objects(spark: SparkSession, landed: DataFrame, root: str) -> DataFrame:
    """Copies every landed object to its raw-layer key under ``root``; one
    receipt per key."""
    return ld.land_objects_df(ld.object_keys(landed), root).checkpoint()


def run_land_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return land_objects(spark, _landed(spark, source_dir), Lake.isolated(spark, "landing").root)


def zone_lookup_changes(files: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows whose count differs between each landed lookup file and the zone
    table, compared as multisets with NULLs equal.

    Counts are taken per (file, row) and per table row, combined by one
    aggregation per row; the short list of file ids arrives as a scalar
    subquery, so files missing a table row are found without a cross join.
    """
    cols = ["locationid", "borough", "zone", "service_zone"]
    file_ids = files.agg(F.collect_set("file_id").alias("ids")).scalar()
    in_files = files.groupBy("file_id", *cols).agg(F.count(F.lit(1)).alias("n"))
    in_table = zones.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_table"))
    per_row = (
        in_files.select(*cols, F.create_map(F.col("file_id"), F.col("n")).alias("m"), F.lit(0).cast("long").alias("n_table"))
        .unionByName(in_table.select(*cols, F.create_map().cast("map<bigint,bigint>").alias("m"), "n_table"))
        .groupBy(*cols)
        .agg(F.map_from_entries(F.flatten(F.collect_list(F.map_entries("m")))).alias("m"), F.sum("n_table").alias("n_table"))
    )
    spread = per_row.select(*cols, "m", "n_table", F.explode(file_ids).alias("file_id"))
    n_file = F.coalesce(F.element_at(F.col("m"), F.col("file_id")), F.lit(0)).cast("long")
    return spread.select("file_id", *cols, n_file.alias("n_file"), F.col("n_table").cast("long").alias("n_table")).where(
        F.col("n_file") != F.col("n_table")
    )


def run_zone_lookup_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    files = ld.parse_zone_csv(ld.csv_files(s.table("landed_files")))
    return zone_lookup_changes(files, s.table("taxi_zones"))


# Job requests.

def run_validate_job_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return rq.validate_requests(Sources(spark, source_dir).table("job_requests"))


def run_job_request_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return rq.run_plan(Sources(spark, source_dir).table("job_requests"))
