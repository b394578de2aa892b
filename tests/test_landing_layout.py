"""Monthly files read from the landing layout, with types that drift by month."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from triplake.plans.context import Lake
from triplake.plans.trusted import build_trusted_backfill_from_landing, build_trusted_from_landing
from triplake.schemas import YELLOW_RAW_COLUMNS
from triplake.sources.tables import read_landed_month, read_landed_months


def write_month(root, month, passenger_type, fee_name, drop=()):
    folder = os.path.join(root, "yellow_tripdata")
    os.makedirs(folder, exist_ok=True)
    t0 = dt.datetime.fromisoformat(f"{month}-03 10:00:00")
    cols = {
        "VendorID": pa.array([1, 2], pa.int32()),
        "tpep_pickup_datetime": pa.array([t0, t0], pa.timestamp("us")),
        "tpep_dropoff_datetime": pa.array([t0 + dt.timedelta(minutes=9)] * 2, pa.timestamp("us")),
        "passenger_count": pa.array([1, 2], passenger_type),
        "trip_distance": pa.array([1.5, 2.5]),
        "RatecodeID": pa.array([1.0, 1.0]),
        "store_and_fwd_flag": pa.array(["N", "N"]),
        "PULocationID": pa.array([1, 2], pa.int32()),
        "DOLocationID": pa.array([2, 1], pa.int32()),
        "payment_type": pa.array([1, 2], pa.int64()),
        "fare_amount": pa.array([9.0, 12.0]),
        "extra": pa.array([0.5, 0.5]),
        "mta_tax": pa.array([0.5, 0.5]),
        "tip_amount": pa.array([1.0, 0.0]),
        "tolls_amount": pa.array([0.0, 0.0]),
        "improvement_surcharge": pa.array([0.3, 0.3]),
        "total_amount": pa.array([11.3, 13.3]),
        "congestion_surcharge": pa.array([2.5, 2.5]),
        fee_name: pa.array([0.0, 1.75]),
    }
    for name in drop:
        cols.pop(name)
    pq.write_table(pa.table(cols), os.path.join(folder, f"{month}.parquet"))


def test_months_with_drifting_types_read_together(spark, tmp_path):
    root = str(tmp_path / "landing")
    write_month(root, "2024-01", pa.int64(), "airport_fee")
    write_month(root, "2024-02", pa.float64(), "Airport_fee")
    write_month(root, "2024-03", pa.float64(), "Airport_fee")
    df = read_landed_months(spark, root, "yellow_tripdata", ["2024-01", "2024-02", "2024-03"], YELLOW_RAW_COLUMNS)
    rows = df.collect()
    assert len(rows) == 6
    assert {r.source_file for r in rows} == {f"yellow_tripdata_2024-0{m}.parquet" for m in (1, 2, 3)}
    assert sorted(r.passenger_count for r in rows) == [1.0, 1.0, 1.0, 2.0, 2.0, 2.0]
    assert sorted(r.airport_fee for r in rows) == [0.0, 0.0, 0.0, 1.75, 1.75, 1.75]
    with pytest.raises(Exception):
        read_landed_month(spark, root, "yellow_tripdata", "2024-04").count()


def test_trusted_load_from_the_landing_layout(spark, tmp_path):
    root = str(tmp_path / "landing")
    write_month(root, "2024-05", pa.int64(), "Airport_fee")
    zones = spark.createDataFrame([(1, "Queens", "A", "Airports"), (2, "Bronx", "B", "Boro Zone")], "locationid int, borough string, zone string, service_zone string")
    lake = Lake(root=str(tmp_path / "lake"), raw_db="r_landing", trusted_db="t_landing", analytics_db="a_landing")
    got = build_trusted_from_landing(spark, root, zones, lake, "2024-05").collect()
    assert len(got) == 2 and {r.partition_dt for r in got} == {"2024-05"}
    assert sorted(r.passenger_count for r in got) == [1, 2]
    assert sorted(r.pickup_zone for r in got) == ["A", "B"]


def test_a_column_missing_from_a_month_reads_as_null(spark, tmp_path):
    root = str(tmp_path / "landing")
    write_month(root, "2024-06", pa.float64(), "Airport_fee")
    write_month(root, "2024-07", pa.float64(), "Airport_fee", drop=("congestion_surcharge",))
    df = read_landed_months(spark, root, "yellow_tripdata", ["2024-06", "2024-07"], YELLOW_RAW_COLUMNS)
    got = sorted((r.source_file, r.congestion_surcharge) for r in df.collect())
    assert got == [
        ("yellow_tripdata_2024-06.parquet", 2.5),
        ("yellow_tripdata_2024-06.parquet", 2.5),
        ("yellow_tripdata_2024-07.parquet", None),
        ("yellow_tripdata_2024-07.parquet", None),
    ]


def test_backfill_from_landing_across_drifting_months(spark, tmp_path):
    root = str(tmp_path / "landing")
    write_month(root, "2024-08", pa.int64(), "airport_fee")
    write_month(root, "2024-09", pa.float64(), "Airport_fee", drop=("congestion_surcharge",))
    zones = spark.createDataFrame([(1, "Queens", "A", "Airports"), (2, "Bronx", "B", "Boro Zone")], "locationid int, borough string, zone string, service_zone string")
    lake = Lake(root=str(tmp_path / "lake"), raw_db="r_back", trusted_db="t_back", analytics_db="a_back")
    got = build_trusted_backfill_from_landing(spark, root, zones, lake, ["2024-08", "2024-09"]).collect()
    assert sorted((r.partition_dt, r.passenger_count, r.congestion_surcharge) for r in got) == [
        ("2024-08", 1, 2.5), ("2024-08", 2, 2.5), ("2024-09", 1, None), ("2024-09", 2, None),
    ]
    assert sorted(r.airport_fee for r in got) == [0.0, 0.0, 1.75, 1.75]


def test_a_missing_required_column_is_an_error(spark, tmp_path):
    root = str(tmp_path / "landing")
    write_month(root, "2024-08", pa.float64(), "Airport_fee", drop=("PULocationID",))
    with pytest.raises(ValueError, match="PULocationID"):
        read_landed_months(spark, root, "yellow_tripdata", ["2024-08"], YELLOW_RAW_COLUMNS)
