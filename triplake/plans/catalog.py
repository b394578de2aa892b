"""Catalog and table sinks of the lake.

Tables are Snappy Parquet partitioned by ``partition_dt`` and registered in the
session catalog. Two write modes exist:

* ``append`` adds rows; loading the same month twice doubles it.
* ``replace`` overwrites exactly the partitions being loaded. A single month is
  replaced with ``INSERT OVERWRITE ... PARTITION (partition_dt = m)``, which
  also clears the month when the new result is empty.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .context import Lake

PARTITION_COLUMN = "partition_dt"


def ensure_layers(spark: SparkSession, lake: Lake) -> list[str]:
    """Creates the raw, trusted and analytics databases if absent."""
    names = [lake.raw_db, lake.trusted_db, lake.analytics_db]
    for name in names:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{lake.database_path(name)}'")
    return names


def _ddl_columns(df: DataFrame, skip: str | None = None) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != skip)


def create_partitioned_table(spark: SparkSession, df: DataFrame, name: str, path: str) -> None:
    """Registers an empty Parquet table with ``df``'s schema, partitioned by
    ``partition_dt``; does nothing when the table exists."""
    cols = _ddl_columns(df, skip=PARTITION_COLUMN)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}, `{PARTITION_COLUMN}` string) "
        f"USING parquet OPTIONS (compression 'snappy') PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{path}'"
    )


def audit_path(lake: Lake) -> str:
    return f"{lake.root}/_audit/loads"


def record_load(spark: SparkSession, lake: Lake, table: str, mode: str, month: str | None) -> None:
    """Appends one audit row for a finished write: table, mode, the month it
    was limited to (NULL when any month may have been written) and when."""
    row = spark.createDataFrame([(table, mode, month)], "table_name string, mode string, month string")
    stamped = row.withColumn("written_at", F.current_timestamp())
    stamped.write.mode("append").parquet(audit_path(lake))


def clear_months(spark: SparkSession, name: str, months: Iterable[str]) -> None:
    """Empties months of a table."""
    columns = [c for c in spark.table(name).columns if c != PARTITION_COLUMN]
    nothing = ", ".join(f"NULL AS `{c}`" for c in columns)
    for month in sorted(months):
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({PARTITION_COLUMN} = '{month}') SELECT {nothing} WHERE false")


def replace_months(spark: SparkSession, ordered: DataFrame, name: str, months: list[str]) -> None:
    """Overwrites exactly the months in ``ordered``, and empties those of ``months``
    that it has no rows for."""
    if months:
        clear_months(spark, name, set(months) - {r[0] for r in ordered.select(PARTITION_COLUMN).distinct().collect()})
    # inserting into a table follows the session's setting, not the writer's option
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        ordered.write.mode("overwrite").insertInto(name)
    finally:
        spark.conf.set(setting, before)


def write_table(
    spark: SparkSession,
    df: DataFrame,
    lake: Lake,
    database: str,
    table: str,
    mode: str = "append",
    month: str | None = None,
    months: list[str] | None = None,
    balanced: bool = False,
) -> str:
    """Writes ``df`` to ``database.table`` partitioned by ``partition_dt``.

    The table is created and registered on first use. A load of one month adds no shuffle.
    One of many months can be ``balanced``: rows are brought together by month, with small
    months merged into one task and large ones split, so that the number of files doesn't
    depend on how the input was cut. Each finished write is recorded in
    the lake's load audit (``month`` names the single month written, if any).

    ``replace`` overwrites the months that ``df`` holds and leaves all others as
    they are; ``months`` names the months being loaded, so that one without rows
    ends up empty.
    """
    name = lake.qualified(database, table)
    path = lake.table_path(database, table)
    create_partitioned_table(spark, df, name, path)
    ordered = df.select(*[c for c in df.columns if c != PARTITION_COLUMN], PARTITION_COLUMN)
    if balanced:
        ordered = ordered.hint("rebalance", PARTITION_COLUMN)
    if mode == "append":
        ordered.write.mode("append").insertInto(name)
    elif mode == "replace" and month is not None:
        view = f"_triplake_replace_{lake.tag or 'lake'}_{table}"
        ordered.where(ordered[PARTITION_COLUMN] == month).drop(PARTITION_COLUMN).createOrReplaceTempView(view)
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({PARTITION_COLUMN} = '{month}') SELECT * FROM `{view}`")
        spark.catalog.dropTempView(view)
    elif mode == "replace":
        replace_months(spark, ordered, name, months or [])
    else:
        raise ValueError(f"mode must be 'append' or 'replace', got {mode!r}")
    record_load(spark, lake, table, mode, month)
    return name


def register_external(spark: SparkSession, name: str, schema_ddl: str, location: str, partitioned: bool = False) -> None:
    """Exposes Parquet files already in place as a catalog table; does nothing
    if the table exists."""
    part = f" PARTITIONED BY ({PARTITION_COLUMN})" if partitioned else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet{part} LOCATION '{location}'")
    if partitioned:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
