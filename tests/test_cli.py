"""The command-line entry: argument checks and one run per job."""

from __future__ import annotations

import pytest

from triplake.__main__ import run


def test_invalid_arguments_stop_before_any_work(spark, sf0001, tmp_path):
    with pytest.raises(SystemExit, match="month is not YYYY-MM"):
        run(spark, ["trusted", "--source", sf0001, "--lake", str(tmp_path), "--month", "2024-3"])
    with pytest.raises(SystemExit, match="unknown or empty mart"):
        run(spark, ["delivery", "--source", sf0001, "--lake", str(tmp_path), "--tables", "trip_peak_time,,x"])


def test_trusted_then_delivery(spark, sf0001, tmp_path):
    lake = str(tmp_path / "lake")
    out = run(spark, ["trusted", "--source", sf0001, "--lake", lake, "--month", "2024-03", "--mode", "replace"])
    assert out["job"] == "trusted" and out["rows"] > 0
    marts = run(spark, ["delivery", "--source", sf0001, "--lake", lake, "--month", "2024-03", "--tables", "trip_peak_time"])
    assert set(marts["rows"]) == {"trip_peak_time"} and marts["rows"]["trip_peak_time"] > 0


def test_geo_ingestion(spark, sf0001, tmp_path):
    out = run(spark, ["geo_ingestion", "--source", sf0001, "--lake", str(tmp_path / "geo")])
    assert out == {"job": "geo_ingestion", "objects": 8}
