"""Incremental jobs over raw trip files arriving in a folder.

Each job reads the folder with Structured Streaming's file source, which
records the files it has taken in its checkpoint: a restart resumes after the
last committed micro-batch, and a file arriving again under the same name is
not read again. ``maxFilesPerTrigger`` bounds a micro-batch. A month may arrive
as several files in different micro-batches, so jobs whose result depends on a
whole month also read what earlier batches have stored for it.

Sinks are exactly-once:

* Spark's own Parquet sink, whose commit log lists the files of committed
  batches, for the trusted table.
* ``foreachBatch`` writers that overwrite a folder or partitions determined
  by the batch itself. A replayed batch holds the same files as the first
  attempt, so rewriting it changes nothing.

Jobs run with ``trigger(availableNow=True)``: they process what has arrived
and stop, which suits scheduled runs and tests; the same code runs
continuously with a processing-time trigger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..functions.columns import clock_as_utc_instant, hour_start, period_from_file, utc_instant_as_clock
from ..operators.conform import trusted_trips
from ..operators.joins import Dimension
from ..operators.marts import MARTS
from ..operators.quality import evaluate
from ..operators.reports import distinct_rows, evenly_dealt
from ..schemas import YELLOW


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and its output."""

    checkpoint: str
    output: str


def file_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Raw trip rows from the Parquet files arriving under ``folder``.

    ``source_file`` is kept when the files carry it, else taken from the name
    of the file each row was read from.
    """
    stream = (
        spark.readStream.format("parquet")
        .schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    if "source_file" not in schema.fieldNames():
        stream = stream.withColumn("source_file", F.col("_metadata.file_name"))
    return stream


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Starts a streaming write that processes every file present, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Hourly pickups with state kept for every hour.

def hourly_pickups(stream: DataFrame) -> DataFrame:
    """Running pickup counts per clock hour; every row counts, however late."""
    hour = hour_start("tpep_pickup_datetime")
    return (
        stream.where(F.col("tpep_pickup_datetime").isNotNull())
        .groupBy(hour.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )


def stream_hourly_pickups(spark: SparkSession, stream: DataFrame, paths: StreamPaths) -> DataFrame:
    """Keeps a table of pickups per hour current as files arrive.

    The aggregation state (one count per hour seen) lives in the checkpoint,
    so late rows in later files still update their hour. Each micro-batch
    emits the whole table (complete mode, a few thousand hours per year) as a
    snapshot in its own folder; a replayed batch rewrites only its own
    snapshot, and readers take the latest one, so they never see a partly
    written table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{paths.output}/batch={batch_id}")

    writer = hourly_pickups(stream).writeStream.outputMode("complete").foreachBatch(write)
    run_until_caught_up(writer, paths.checkpoint)
    return latest_snapshot(spark, paths.output)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest ``batch=<id>`` snapshot under ``folder``."""
    snapshots = spark.read.parquet(folder)
    newest = snapshots.agg(F.max("batch")).scalar()
    return snapshots.where(F.col("batch") == newest).drop("batch")


# Hourly pickups that close after a lateness bound.

def ahead_of_file(lateness: str) -> Column:
    """Whether a pickup is later than its file's month plus the lateness, or the file
    names no month. Such a time may be corrupt and must not move the watermark."""
    clock = F.col("tpep_pickup_datetime").cast("timestamp_ntz")
    period_end = F.add_months(F.to_date(F.concat(period_from_file(), F.lit("-01"))), 1).cast("timestamp_ntz")
    return F.coalesce(clock >= period_end + F.expr(f"INTERVAL {lateness}"), F.lit(True))


def watermarked_hourly_pickups(stream: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Pickups per clock-hour window, emitted once the watermark (latest pickup
    seen minus ``lateness``) passes the window's end; rows older than the
    watermark when they arrive are dropped.

    Rows ``ahead_of_file`` would drag the watermark forward and are counted
    apart by ``stream_watermarked_hourly``.
    """
    ts = clock_as_utc_instant("tpep_pickup_datetime")
    return (
        stream.where(~ahead_of_file(lateness))
        .select(ts.alias("pickup"))
        .where(F.col("pickup").isNotNull())
        .withWatermark("pickup", lateness)
        .groupBy(F.window("pickup", "1 hour"))
        .agg(F.count(F.lit(1)).alias("n_trips"))
        .select(
            utc_instant_as_clock("window.start").alias("window_start"),
            utc_instant_as_clock("window.end").alias("window_end"),
            "n_trips",
        )
    )


def stream_watermarked_hourly(spark: SparkSession, stream: DataFrame, paths: StreamPaths, lateness: str = "2 hours") -> DataFrame:
    """Appends each closed hour window once to Spark's Parquet sink.

    Rows ``ahead_of_file`` are counted by hour in a side output, which needs no
    watermark, and added to the result; only rows behind the watermark are dropped.
    """
    writer = (
        watermarked_hourly_pickups(stream, lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", paths.output)
    )
    run_until_caught_up(writer, paths.checkpoint)
    side = StreamPaths(f"{paths.checkpoint}-ahead", f"{paths.output}-ahead")
    ahead = stream_hourly_pickups(spark, stream.where(ahead_of_file(lateness)), side)
    ahead = ahead.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "n_trips")
    windows = spark.read.parquet(paths.output).unionByName(ahead)
    return windows.groupBy("window_start", "window_end").agg(F.sum("n_trips").alias("n_trips"))


# Trusted load.

def stream_trusted_load(spark: SparkSession, stream: DataFrame, zones: Dimension, paths: StreamPaths) -> DataFrame:
    """Appends the trusted rows of each arriving file to the trusted table,
    partitioned by ``partition_dt``, through Spark's exactly-once Parquet sink.

    The zone lookup is a static, broadcast side of a stream-static join.
    """
    rows = trusted_trips(stream, zones, YELLOW)
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", paths.output).partitionBy("partition_dt")
    run_until_caught_up(writer, paths.checkpoint)
    return spark.read.parquet(paths.output)


# Deduplication.

def stream_dedupe(spark: SparkSession, stream: DataFrame, paths: StreamPaths) -> DataFrame:
    """Loads each distinct raw row once.

    Equal rows share their ``source_file`` and so its month, but may arrive in
    different batches. Each batch therefore leaves out the rows that earlier
    batches have stored for the months it touches. It overwrites its own folder
    and reads only those of earlier batches, so a replay changes nothing.
    """
    month = F.coalesce(period_from_file(), F.lit("none"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("file_month", month)
        fresh = distinct_rows(rows)
        if batch_id:
            touched = [r.file_month for r in rows.select("file_month").distinct().collect()]
            stored = spark.read.schema(StructType([*rows.schema, StructField("batch", LongType())])).parquet(paths.output)
            stored = stored.where((F.col("batch") < batch_id) & F.col("file_month").isin(touched))
            both = rows.withColumn("known", F.lit(False)).unionByName(stored.select(*rows.columns, F.lit(True).alias("known")))
            fresh = evenly_dealt(both).groupBy(*rows.columns).agg(F.max("known").alias("known")).where("NOT known").drop("known")
        fresh.hint("rebalance", "file_month").write.mode("overwrite").partitionBy("file_month").parquet(f"{paths.output}/batch={batch_id}")

    run_until_caught_up(stream.writeStream.foreachBatch(write), paths.checkpoint)
    return spark.read.parquet(paths.output).drop("batch", "file_month")


# Trusted rows kept by batch, for jobs that look at whole periods.

def store_batch(spark: SparkSession, batch: DataFrame, batch_id: int, trusted_path: str) -> DataFrame:
    """Writes a batch's trusted rows to a folder of its own, brought together by period in
    tasks of limited size; returns all rows stored for the periods that it touches."""
    rows = batch.hint("rebalance", "partition_dt")
    rows.write.mode("overwrite").partitionBy("partition_dt").parquet(f"{trusted_path}/batch={batch_id}")
    stored = spark.read.parquet(trusted_path)
    touched = stored.where(F.col("batch") == batch_id).select("partition_dt").distinct()
    return stored.drop("batch").join(touched, "partition_dt", "left_semi")


# Quality per arriving file.

def stream_quality_by_file(
    spark: SparkSession, stream: DataFrame, zones: Dimension, paths: StreamPaths, trusted_path: str | None = None
) -> DataFrame:
    """Writes both rulesets' report for each period as its files arrive.

    The batch's trusted rows are kept under ``trusted_path`` (one folder per
    batch; beside the output if not given) and each touched period is evaluated
    over all rows stored for it, so the report stays exact when a period arrives
    as several files in different batches. A finished file is never read again
    after a restart.
    """
    trusted_path = trusted_path or f"{paths.output}-trusted"
    report_cols = ["partition_dt", "ruleset", "column", "n_evaluated", "n_failed", "passed"]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = store_batch(spark, batch, batch_id, trusted_path)
        report = evaluate(rows, by=["partition_dt"]).select(*report_cols)
        (
            report.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("partition_dt")
            .parquet(paths.output)
        )

    rows = trusted_trips(stream, zones, YELLOW)
    run_until_caught_up(rows.writeStream.foreachBatch(write), paths.checkpoint)
    return spark.read.parquet(paths.output).select(*report_cols)


# Marts rebuilt for touched periods.

def stream_incremental_marts(
    spark: SparkSession, stream: DataFrame, zones: Dimension, trusted_path: str, marts_path: str, checkpoint: str
) -> dict[str, DataFrame]:
    """Loads each arriving file into the trusted table, then recomputes the
    three marts for the periods that batch touched only.

    Trusted rows of batch ``b`` go to their own folder (``batch=b``), which a
    replay overwrites. The periods in the batch are then rebuilt from every
    stored trusted row of those periods and replace only those partitions of
    each mart; untouched periods are never read.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        stored = store_batch(spark, batch, batch_id, trusted_path)
        for name, build in MARTS.items():
            (
                build(stored).write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("partition_dt")
                .parquet(f"{marts_path}/{name}")
            )

    rows = trusted_trips(stream, zones, YELLOW)
    run_until_caught_up(rows.writeStream.foreachBatch(write), checkpoint)
    return {name: spark.read.parquet(f"{marts_path}/{name}") for name in MARTS}
