"""Reading the lake's source tables.

A source directory holds one Parquet dataset per table (``<dir>/<name>.parquet``,
a file or a folder of files). Trip tables carry ``source_file``, the name of the
published monthly file each row came from; the period of a row is always taken
from that name, never from its timestamps.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import period_from_file
from ..schemas import FAMILY_PICKUP_TIME

# Stored table name of each trip family.
FAMILY_TABLES = {"yellow": "yellow_trips", "green": "green_trips", "fhv": "fhv_trips"}

# File-name prefix of each family's monthly files.
FAMILY_FILE_PREFIX = {"yellow": "yellow_tripdata", "green": "green_tripdata", "fhv": "fhv_tripdata"}


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table with its stored schema."""
    return spark.read.parquet(table_path(source_dir, name))


def read_family(spark: SparkSession, source_dir: str, family: str) -> DataFrame:
    """All raw rows of a trip family (``yellow``, ``green`` or ``fhv``)."""
    if family not in FAMILY_TABLES:
        raise ValueError(f"unknown trip family {family!r}; expected one of {sorted(FAMILY_TABLES)}")
    return read_table(spark, source_dir, FAMILY_TABLES[family])


def with_period(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Adds ``partition_dt``, the ``YYYY-MM`` of each row's monthly file."""
    return df.withColumn("partition_dt", period_from_file(file_col))


def monthly_file_name(family: str, month: str) -> str:
    return f"{FAMILY_FILE_PREFIX[family]}_{month}.parquet"


def read_family_month(
    spark: SparkSession, source_dir: str, family: str, month: str, require: bool = True
) -> DataFrame:
    """The rows of one monthly file of a family, stored columns unchanged, plus
    ``partition_dt``.

    The filter on ``source_file`` is pushed into the Parquet scan, so only row
    groups that can hold the file are read. A month with no file is an error
    when ``require`` is set.
    """
    validate_month(month)
    rows = read_family(spark, source_dir, family).where(
        F.col("source_file") == monthly_file_name(family, month)
    )
    if require and rows.select("source_file").isEmpty():
        raise FileNotFoundError(f"no {family} file for month {month}")
    return rows.drop("source_file").withColumn("partition_dt", F.lit(month))


def validate_month(month: str | None) -> str:
    """Checks a ``YYYY-MM`` period argument and returns it."""
    if month is None or not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"month must be YYYY-MM, got {month!r}")
    return month


def pickup_column(family: str) -> str:
    return FAMILY_PICKUP_TIME[family]


def landed_month_path(root: str, trip_type: str, month: str) -> str:
    """Where trip ingestion lands a monthly file: ``{root}/{trip_type}/{YYYY-MM}.parquet``."""
    return f"{root.rstrip('/')}/{trip_type}/{validate_month(month)}.parquet"


def read_landed_month(spark: SparkSession, root: str, trip_type: str, month: str) -> DataFrame:
    """One landed monthly file with its own stored schema, tagged with its
    period and its published file name (``source_file``). A missing file is an
    error."""
    df = spark.read.parquet(landed_month_path(root, trip_type, month))
    return df.withColumn("source_file", F.lit(f"{trip_type}_{month}.parquet")).withColumn("partition_dt", F.lit(month))


# Raw columns that older monthly files were published without.
OPTIONAL_COLUMNS = {"airport_fee", "congestion_surcharge"}


def read_landed_months(
    spark: SparkSession, root: str, trip_type: str, months: list[str], columns: list[str]
) -> DataFrame:
    """Several landed months as one DataFrame although their stored types may
    differ (a column int64 in one month and double in the next).

    Months are grouped by identical stored schema; each group is read in one
    scan and its ``columns`` cast to double-compatible common types by name,
    then the groups are combined with ``unionByName``. Column names match
    case-insensitively, so ``Airport_fee`` and ``airport_fee`` meet. The plan
    has one branch per distinct schema, not one per month.
    """
    groups: dict[str, list[str]] = {}
    for m in months:
        schema = spark.read.parquet(landed_month_path(root, trip_type, m)).schema
        groups.setdefault(schema.simpleString(), []).append(m)
    parts = []
    for group in groups.values():
        paths = [landed_month_path(root, trip_type, m) for m in group]
        df = spark.read.parquet(*paths)
        lower = {f.name.lower(): f for f in df.schema.fields}
        cols = []
        for c in columns:
            field = lower.get(c.lower())
            if field is None and c.lower() not in OPTIONAL_COLUMNS:
                raise ValueError(f"landed months {', '.join(group)} of {trip_type} have no column {c}")
            if field is None:
                cols.append(F.lit(None).cast("double").alias(c))
            elif field.dataType.typeName() in ("integer", "long", "short", "byte", "float", "double", "decimal"):
                cols.append(F.col(f"`{field.name}`").cast("double").alias(c))
            else:
                cols.append(F.col(f"`{field.name}`").alias(c))
        # Landed names end in YYYY-MM.parquet; read the month by position.
        period = F.substring(F.col("_metadata.file_path"), -15, 7)
        parts.append(
            df.select(*cols, F.concat(F.lit(f"{trip_type}_"), period, F.lit(".parquet")).alias("source_file"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
