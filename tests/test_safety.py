"""Loads touch only their own months, and damaged or odd input loses nothing else."""

from __future__ import annotations

import io
import zipfile

from triplake.operators import links
from triplake.plans.catalog import ensure_layers, write_table
from triplake.plans.context import Lake
from triplake.schemas import TRUSTED_NAMES


def hrefs(spark, html):
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    return [r.href for r in links.extract_links(pages).orderBy("pos").collect()]


def test_markup_that_hides_or_imitates_links(spark):
    assert hrefs(spark, "<script>'<!--'</script><a href='a'>x</a><!-- <a href='b'> --><a href=c>") == ["a", "c"]
    assert hrefs(spark, """<a title="see href='no'" href="yes">""") == ["yes"]
    assert hrefs(spark, f"<a {'x' * 30000}><a href='after'>") == ["after"]
    assert hrefs(spark, "<a " + "b=1 " * 2000 + "href='far'>") == ["far"]


def test_one_trailing_blank_at_most(spark):
    found = [("/t_2024-01.parquet ",), ("/t_2024-01.parquet \n",), ("/t_2024-01.parquet\n",)]
    given = spark.createDataFrame([(1, i, h[0]) for i, h in enumerate(found)], "page_id long, pos int, href string")
    assert sorted(r.pos for r in links.select_period_links(given, "t", "2024").collect()) == [0, 2]


def test_replacing_some_months_keeps_the_others(spark, sf0001, tmp_path):
    from triplake.plans.trusted import run_trusted_rows

    lake = Lake(root=str(tmp_path / "lake"), raw_db="r_rep", trusted_db="t_rep", analytics_db="a_rep")
    ensure_layers(spark, lake)
    rows = run_trusted_rows(spark, sf0001).select(*TRUSTED_NAMES)
    three = rows.where("partition_dt in ('2024-01', '2024-02', '2024-03')")
    name = write_table(spark, three, lake, lake.trusted_db, "yellow_tripdata")
    before = {r.partition_dt: r["count"] for r in spark.table(name).groupBy("partition_dt").count().collect()}
    write_table(spark, rows.where("partition_dt = '2024-01'"), lake, lake.trusted_db, "yellow_tripdata", mode="replace", months=["2024-01", "2024-03"])
    after = {r.partition_dt: r["count"] for r in spark.table(name).groupBy("partition_dt").count().collect()}
    assert after == {m: before[m] for m in ("2024-01", "2024-02")}
