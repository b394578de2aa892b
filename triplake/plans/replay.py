"""Runs submitted trusted and delivery requests as if one after the other.

What a request writes depends only on which months were loaded before it, and a month that is
loaded again gives the same rows. So the log of a whole history follows from when each
month was first loaded and from the size of each month's marts, and every month and mart
is computed once however often it was asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.filters import FULL
from ..operators.marts import MARTS
from ..operators.requests import request_errors
from ..schemas import TRUSTED_TABLE
from ..sources.tables import with_period
from .catalog import PARTITION_COLUMN, ensure_layers, write_table
from .context import Lake, Sources, ensure_checkpoint_dir

REPLAYED_JOBS = ["trusted", "delivery"]


def judge_requests(requests: DataFrame, files: DataFrame) -> DataFrame:
    """The requests of the replayed jobs with their place in time (``turn``) and ``status``.
    ``files`` lists the months (``partition_dt``) that have a raw file."""
    chosen = requests.where(F.col("job").isin(REPLAYED_JOBS)).withColumn("invalid", request_errors(requests).isNotNull())
    offered = files.select(F.col(PARTITION_COLUMN).alias("month"), F.lit(True).alias("has_file"))
    missing = (F.col("job") == "trusted") & F.col("has_file").isNull()
    status = F.when(F.col("invalid"), "rejected").when(missing, "failed").otherwise("done")
    turn = F.struct("requested_at", "request_id").alias("turn")
    return chosen.join(offered, "month", "left").select("request_id", "job", "month", "tables", turn, status.alias("status"))


def deliveries(done: DataFrame, months: list[str]) -> DataFrame:
    """A row for each mart and month that a delivery request names. Mart names are matched as
    the mart job matches them: exactly, once each, all if none are given."""
    marts = F.array(*[F.lit(m) for m in MARTS])
    named = F.when(F.col("tables").isNull(), marts).otherwise(F.array_intersect(F.split("tables", ","), marts))
    every = F.array(*[F.lit(m) for m in months]).cast("array<string>")
    asked = F.when(F.col("month") == FULL, every).otherwise(F.array("month"))
    rows = done.where("job = 'delivery'").select("request_id", "turn", asked.alias("months"), F.explode(named).alias("mart"))
    return rows.select("request_id", "turn", "mart", F.explode("months").alias(PARTITION_COLUMN))


def replay_requests(spark: SparkSession, source_dir: str, lake: Lake) -> DataFrame:
    """Replays all trusted and delivery requests on an empty lake; returns how each ended and
    the rows it wrote.

    Afterwards the trusted table holds each month that was loaded, and each mart the months
    that were delivered after their load. A rejected or failed request changes nothing.
    """
    ensure_layers(spark, lake)
    ensure_checkpoint_dir(spark)
    sources = Sources(spark, source_dir)
    files = with_period(sources.family("yellow").select("source_file").distinct()).select(PARTITION_COLUMN).distinct()
    judged = judge_requests(sources.table("job_requests"), files).checkpoint()
    done = judged.where("status = 'done'")
    loads = done.where("job = 'trusted'").groupBy(F.col("month").alias(PARTITION_COLUMN)).agg(F.min("turn").alias("loaded"))
    months = sorted(r[0] for r in loads.collect())

    wanted = F.col(PARTITION_COLUMN).isin(months)
    name = write_table(spark, sources.trusted().where(wanted), lake, lake.trusted_db, TRUSTED_TABLE, mode="replace")
    trusted = spark.table(name)
    sizes = trusted.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("n"))

    asked = deliveries(done, months).join(loads, PARTITION_COLUMN).where("loaded < turn").checkpoint()
    written = loads.join(sizes, PARTITION_COLUMN, "left").select(F.lit("").alias("mart"), PARTITION_COLUMN, "n")
    for mart, build in MARTS.items():
        due = asked.where(F.col("mart") == mart).select(PARTITION_COLUMN).distinct()
        rows = build(trusted, FULL).join(due, PARTITION_COLUMN, "left_semi")
        stored = spark.table(write_table(spark, rows, lake, lake.analytics_db, mart, mode="replace"))
        counted = stored.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("n"))
        written = written.union(counted.select(F.lit(mart), PARTITION_COLUMN, "n"))

    loaded = done.where("job = 'trusted'").select("request_id", F.lit("").alias("mart"), F.col("month").alias(PARTITION_COLUMN))
    parts = loaded.union(asked.select("request_id", "mart", PARTITION_COLUMN)).join(written, ["mart", PARTITION_COLUMN])
    totals = parts.groupBy("request_id").agg(F.sum("n").alias("n"))
    return judged.join(totals, "request_id", "left").select("request_id", "job", "status", F.coalesce("n", F.lit(0)).alias("n_rows"))


def run_replay_job_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return replay_requests(spark, source_dir, Lake.isolated(spark, "replay"))
