"""A quality gate before the trusted table: months are staged, judged, and published or held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import evaluate, observed_counts, observed_report
from ..schemas import TRUSTED_TABLE
from .catalog import PARTITION_COLUMN, clear_months, ensure_layers, write_table
from .context import Lake, Sources, ensure_checkpoint_dir
from .marts import build_marts

HELD_TABLE = "held_tripdata"


def judge_months(staged: DataFrame, limit: int = 0) -> DataFrame:
    """Per month: its rows, whether it may be published, and the rules it fails
    (``ruleset.column``, sorted). ``limit`` is the number of failures allowed per thousand
    evaluated rows; each month is judged on its own rows."""
    report = evaluate(staged, by=[PARTITION_COLUMN])
    fails: Column = F.col("n_failed") * 1000 > F.col("n_evaluated") * limit
    failed = F.array_sort(F.collect_list(F.when(fails, F.concat_ws(".", "ruleset", "column"))))
    months = report.groupBy(PARTITION_COLUMN).agg(F.max("n_evaluated").alias("n_rows"), failed.alias("failed_rules"))
    return months.select(PARTITION_COLUMN, "n_rows", (F.size("failed_rules") == 0).alias("published"), "failed_rules")


def publish_checked_months(spark: SparkSession, source_dir: str, lake: Lake, limit: int = 0) -> DataFrame:
    """Loads every raw month behind the quality rules and returns the judgement.

    All months are written to the table of held months, and judged as stored there. Months
    that pass move to the trusted table, whole, and the marts are built from them. A month
    that fails stays held; an earlier version that was published is left as it is.
    """
    ensure_layers(spark, lake)
    ensure_checkpoint_dir(spark)
    held = write_table(spark, Sources(spark, source_dir).trusted(), lake, lake.trusted_db, HELD_TABLE, mode="replace", balanced=True)
    verdicts = judge_months(spark.table(held), limit).checkpoint()
    passed = [r[0] for r in verdicts.where("published").select(PARTITION_COLUMN).collect()]
    rows = spark.table(held).where(F.col(PARTITION_COLUMN).isin(passed))
    trusted = write_table(spark, rows, lake, lake.trusted_db, TRUSTED_TABLE, mode="replace", balanced=True)
    clear_months(spark, held, passed)
    build_marts(spark, spark.table(trusted).where(F.col(PARTITION_COLUMN).isin(passed)), lake, mode="replace")
    return verdicts


def load_with_report(spark: SparkSession, source_dir: str, lake: Lake) -> DataFrame:
    """Loads every month into the trusted table and returns the report of both rulesets,
    counted on the rows as they were written: no second scan.

    The load has a session of its own, since a session that has observed anything can no
    longer be sent along with MLlib's tasks.
    """
    own = spark.newSession()
    ensure_layers(own, lake)
    seen = Observation()
    rows = Sources(own, source_dir).trusted().observe(seen, *observed_counts())
    write_table(own, rows, lake, lake.trusted_db, TRUSTED_TABLE, mode="replace", balanced=True)
    return observed_report(spark, seen.get)


def run_publish_checked_months(spark: SparkSession, source_dir: str, limit: int = 0) -> DataFrame:
    return publish_checked_months(spark, source_dir, Lake.isolated(spark, "publish"), limit)


def run_trusted_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_with_report(spark, source_dir, Lake.isolated(spark, "observed-load"))
