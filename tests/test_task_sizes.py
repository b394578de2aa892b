"""Loads and whole-row reports deal their rows out themselves, however the input is cut."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from triplake.operators import reports
from triplake.plans.compaction import month_tasks
from triplake.plans.context import Lake, Sources
from triplake.plans.publish import load_with_report, publish_checked_months
from triplake.plans.quality import quarantine_anomalies
from triplake.streaming import jobs


@pytest.fixture(scope="module")
def cut(spark, sf0001, tmp_path_factory):
    """The test trips in four files that each hold a part of every month."""
    folder = str(tmp_path_factory.mktemp("cut"))
    sources = Sources(spark, sf0001)
    sources.family("yellow").repartition(4).write.parquet(f"{folder}/yellow_trips.parquet")
    sources.table("taxi_zones").write.parquet(f"{folder}/taxi_zones.parquet")
    return folder


def most_files(table):
    """The files of the month that has most."""
    return table.groupBy("partition_dt").agg(F.count_distinct("_metadata.file_path").alias("n")).agg(F.max("n")).first()[0]


def stored(spark, lake, name):
    return spark.read.parquet(lake.table_path(lake.trusted_db, name))


def test_observed_load_brings_months_together(spark, cut):
    lake = Lake.isolated(spark, "sizes")
    load_with_report(spark, cut, lake)
    assert most_files(stored(spark, lake, "yellow_tripdata")) == 1


def test_checked_months_are_brought_together(spark, cut):
    lake = Lake.isolated(spark, "sizes")
    publish_checked_months(spark, cut, lake, limit=1000)
    assert most_files(stored(spark, lake, "yellow_tripdata")) == 1


def test_clean_rows_are_brought_together(spark, cut):
    lake = Lake.isolated(spark, "sizes")
    quarantine_anomalies(spark, Sources(spark, cut).trusted(), lake)
    assert most_files(stored(spark, lake, "yellow_tripdata_clean")) == 1


def test_stored_batches_bring_periods_together(spark, cut, tmp_path):
    got = jobs.store_batch(spark, Sources(spark, cut).trusted(), 0, str(tmp_path / "trusted"))
    assert got.count() == Sources(spark, cut).trusted().count()
    assert most_files(spark.read.parquet(str(tmp_path / "trusted"))) == 1


def dealt_out(report):
    return "REBALANCE_PARTITIONS_BY_COL" in report._jdf.queryExecution().executedPlan().toString()


def test_distinct_rows_are_dealt_out_before_they_are_grouped(spark, cut):
    assert dealt_out(reports.distinct_rows(Sources(spark, cut).family("yellow")))


def test_repeated_rows_are_dealt_out_before_they_are_counted(spark, cut):
    raw = Sources(spark, cut).family("yellow")
    assert dealt_out(reports.repeated_rows(raw)) and dealt_out(reports.family_volume(raw, "yellow"))


def test_months_are_rewritten_by_tasks_of_their_own(spark):
    months = spark.createDataFrame([("2024-02", 3), ("2024-01", 17), ("2024-03", 8)], "partition_dt string, needed long")
    assert sorted(map(tuple, month_tasks(months).collect())) == [("2024-01", 3, 0), ("2024-02", 1, 3), ("2024-03", 1, 4)]
