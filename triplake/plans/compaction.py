"""Merges the small files that repeated appends leave in a table's months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import TRUSTED_TABLE
from .catalog import PARTITION_COLUMN, write_table
from .context import Lake, ensure_checkpoint_dir

ROWS_PER_FILE = 100_000

# Full files that a task writes; each task may add one that isn't full.
FILES_PER_TASK = 8


def month_files(table: DataFrame) -> DataFrame:
    """Per month: rows, files, and the rows of its largest file."""
    files = table.groupBy(PARTITION_COLUMN, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n"))
    return files.groupBy(PARTITION_COLUMN).agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_files"), F.max("n").alias("max_file_rows"))


def month_tasks(months: DataFrame) -> DataFrame:
    """How many tasks write each month (``needed`` full files), and the number of its first:
    no task has rows of two months, so that none holds more than its files."""
    tasks = months.select(PARTITION_COLUMN, F.ceil(F.col("needed") / FILES_PER_TASK).alias("tasks"))
    earlier = Window.orderBy(PARTITION_COLUMN).rowsBetween(Window.unboundedPreceding, -1)
    return tasks.withColumn("first", F.coalesce(F.sum("tasks").over(earlier), F.lit(0)))


def compact_trusted(spark: SparkSession, lake: Lake, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrites the months whose files are too many or too large; returns each month's rows,
    its files before and after, and the rows of its largest file afterwards.

    A month needs its rows divided by ``rows_per_file``, rounded up, and is left alone while
    it has fewer than twice as many files, none of them larger. The rows to be rewritten are
    checkpointed first, as a table can't be read and overwritten at once.
    """
    ensure_checkpoint_dir(spark)
    name = lake.qualified(lake.trusted_db, TRUSTED_TABLE)
    before = month_files(spark.table(name)).withColumn("needed", F.ceil(F.col("n_rows") / rows_per_file)).checkpoint()
    uneven = before.where((F.col("max_file_rows") > rows_per_file) | (F.col("n_files") >= 2 * F.col("needed")))
    months = [r[0] for r in uneven.select(PARTITION_COLUMN).collect()]
    if months:
        tasks = month_tasks(uneven)
        stored = spark.table(name).where(F.col(PARTITION_COLUMN).isin(months))
        columns = stored.columns
        task = (F.col("first") + F.pmod(F.xxhash64(*columns), F.col("tasks"))).cast("int")
        total = int(tasks.agg(F.sum("tasks")).first()[0])
        rows = stored.join(tasks, PARTITION_COLUMN).repartitionById(total, task).select(*columns).checkpoint()
        setting = "spark.sql.files.maxRecordsPerFile"
        held = spark.conf.get(setting)
        spark.conf.set(setting, rows_per_file)
        try:
            write_table(spark, rows, lake, lake.trusted_db, TRUSTED_TABLE, mode="replace")
        finally:
            spark.conf.set(setting, held)
    after = month_files(spark.table(name)).select(PARTITION_COLUMN, "n_files", "max_file_rows")
    return before.select(PARTITION_COLUMN, "n_rows", F.col("n_files").alias("n_files_before")).join(after, PARTITION_COLUMN)
