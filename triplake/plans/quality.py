"""Quality reports, profiles and raw-file inspection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import evaluate, profile, quality_trend, split_anomalies
from ..schemas import YELLOW_RAW_COLUMNS
from ..sources.tables import FAMILY_TABLES, read_family_month, table_path, with_period
from .catalog import ensure_layers, register_external, write_table
from .context import Lake, Sources


def run_quality_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """The completeness ruleset on all trusted trips: NULL counts per column."""
    return evaluate(Sources(spark, source_dir).trusted(), ["completeness"])


def run_quality_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The anomaly ruleset on all trusted trips: bounds and allowed codes."""
    return evaluate(Sources(spark, source_dir).trusted(), ["anomalies"])


def run_quality_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both rulesets per trusted month from one aggregation keyed by period."""
    report = evaluate(Sources(spark, source_dir).trusted(), by=["partition_dt"])
    return report.select("partition_dt", "ruleset", "column", "n_evaluated", "n_failed", "passed")


def run_quality_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rule's monthly failure rate against its trailing three-month mean."""
    return quality_trend(evaluate(Sources(spark, source_dir).trusted(), by=["partition_dt"]))


def quarantine_anomalies(spark: SparkSession, trusted: DataFrame, lake: Lake) -> DataFrame:
    """Writes trusted rows that pass every anomaly rule to a clean table and the
    rest, tagged with the rules they break, to a quarantine table. Returns the
    stored quarantine."""
    clean, quarantine = split_anomalies(trusted)
    ensure_layers(spark, lake)
    write_table(spark, clean, lake, lake.trusted_db, "yellow_tripdata_clean", mode="replace", balanced=True)
    q_name = lake.qualified(lake.trusted_db, "yellow_tripdata_quarantine")
    q_path = lake.table_path(lake.trusted_db, "yellow_tripdata_quarantine")
    quarantine.write.mode("overwrite").format("parquet").option("path", q_path).saveAsTable(q_name)
    return spark.table(q_name)


def run_quarantine_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarantine_anomalies(spark, Sources(spark, source_dir).trusted(), Lake.isolated(spark, "quarantine"))


def run_profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, row count and non-NULL count of every stored column of the yellow,
    green and for-hire tables."""
    sources = Sources(spark, source_dir)
    parts = [profile(sources.family(f), f) for f in ("yellow", "green", "fhv")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def preview_rows(raw: DataFrame, file_name: str, n: int = 5) -> DataFrame:
    """The ``n`` rows of one monthly file with the earliest pickup.

    ``orderBy`` followed by ``limit`` plans as a distributed top-k: each task
    keeps its own ``n`` best rows and only those reach the final merge.
    """
    cols = [
        "VendorID",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "PULocationID",
        "DOLocationID",
        "total_amount",
        "source_file",
    ]
    return raw.where(F.col("source_file") == file_name).select(*cols).orderBy("tpep_pickup_datetime").limit(n)


def run_preview_rows(
    spark: SparkSession, source_dir: str, file_name: str = "yellow_tripdata_2024-01.parquet", n: int = 5
) -> DataFrame:
    return preview_rows(Sources(spark, source_dir).family("yellow"), file_name, n)


def raw_month(spark: SparkSession, source_dir: str, month: str) -> DataFrame:
    """One raw yellow monthly file under its own column names, tagged with its
    period; a month without a file is an error."""
    rows = read_family_month(spark, source_dir, "yellow", month)
    cols = [F.col(c).alias(c) for c in YELLOW_RAW_COLUMNS]
    return rows.select(*cols, "partition_dt")


def run_read_month(spark: SparkSession, source_dir: str, month: str = "2023-07") -> DataFrame:
    return raw_month(spark, source_dir, month)


def run_read_family_month(spark: SparkSession, source_dir: str, family: str = "fhv", month: str = "2024-02") -> DataFrame:
    """One month of the green or for-hire family with its stored columns."""
    return read_family_month(spark, source_dir, family, month)


def raw_trips_table(spark: SparkSession, source_dir: str, lake: Lake) -> DataFrame:
    """Registers the raw yellow files as a catalog table under their own column
    names (a no-op when it exists) and exposes it with the file period."""
    ensure_layers(spark, lake)
    name = lake.qualified(lake.raw_db, "yellow_tripdata")
    location = table_path(source_dir, FAMILY_TABLES["yellow"])
    stored = spark.read.parquet(location).schema
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.fields)
    register_external(spark, name, ddl, location)
    table = with_period(spark.table(name))
    cols = [F.col(c).alias(c) for c in YELLOW_RAW_COLUMNS]
    return table.select(*cols, "partition_dt")


def run_raw_trips_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_trips_table(spark, source_dir, Lake.isolated(spark, "raw"))


# The raw readers stated as SQL for DuckDB over the source tables.
_RAW_COLUMNS_SQL = "* EXCLUDE (source_file, Airport_fee), Airport_fee AS airport_fee"
READ_MONTH_SQL = (
    f"SELECT {_RAW_COLUMNS_SQL}, '2023-07' AS partition_dt FROM yellow_trips "
    "WHERE source_file = 'yellow_tripdata_2023-07.parquet'"
)
RAW_TRIPS_TABLE_SQL = (
    f"SELECT {_RAW_COLUMNS_SQL}, regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})\\.parquet$', 1) AS partition_dt "
    "FROM yellow_trips"
)
READ_FAMILY_MONTH_SQL = (
    "SELECT * EXCLUDE (source_file), '2024-02' AS partition_dt FROM fhv_trips "
    "WHERE source_file = 'fhv_tripdata_2024-02.parquet'"
)
