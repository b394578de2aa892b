"""Schemas and column mappings of the trip lake.

The trusted trip table has 24 columns in a fixed order. Each raw family maps
its own stored names onto them; the mapping is data, so the same operators
conform yellow and green trips.
"""

from __future__ import annotations

from dataclasses import dataclass

# Trusted trip columns in output order with their Spark types.
TRUSTED_COLUMNS: list[tuple[str, str]] = [
    ("vendorid", "int"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("rate_code_id", "int"),
    ("store_and_fwd_flag", "string"),
    ("pickup_neighborhood", "string"),
    ("pickup_zone", "string"),
    ("pickup_service_zone", "string"),
    ("dropoff_neighborhood", "string"),
    ("dropoff_zone", "string"),
    ("dropoff_service_zone", "string"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
    ("partition_dt", "string"),
]
TRUSTED_NAMES = [name for name, _ in TRUSTED_COLUMNS]

# The charge columns of a trip, in trusted order.
AMOUNT_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]

# Zone attributes copied for each join role: trusted suffix -> zone column.
ZONE_ATTRIBUTES = [("neighborhood", "borough"), ("zone", "zone"), ("service_zone", "service_zone")]
ZONE_COLUMNS = ["locationid", "borough", "zone", "service_zone"]


@dataclass(frozen=True)
class FamilyMapping:
    """How one raw trip family maps onto the trusted columns.

    ``columns`` maps a trusted column (other than the zone attributes and
    ``partition_dt``) to the raw column that feeds it, or to ``None`` when the
    family has no such column and the trusted value is NULL.
    """

    family: str
    file_prefix: str
    pickup_time: str
    dropoff_time: str
    pickup_location: str
    dropoff_location: str
    columns: dict[str, str | None]


YELLOW = FamilyMapping(
    family="yellow",
    file_prefix="yellow_tripdata",
    pickup_time="tpep_pickup_datetime",
    dropoff_time="tpep_dropoff_datetime",
    pickup_location="PULocationID",
    dropoff_location="DOLocationID",
    columns={
        "vendorid": "VendorID",
        "pickup_datetime": "tpep_pickup_datetime",
        "dropoff_datetime": "tpep_dropoff_datetime",
        "passenger_count": "passenger_count",
        "trip_distance": "trip_distance",
        "rate_code_id": "RatecodeID",
        "store_and_fwd_flag": "store_and_fwd_flag",
        "payment_type": "payment_type",
        "fare_amount": "fare_amount",
        "extra": "extra",
        "mta_tax": "mta_tax",
        "tip_amount": "tip_amount",
        "tolls_amount": "tolls_amount",
        "improvement_surcharge": "improvement_surcharge",
        "total_amount": "total_amount",
        "congestion_surcharge": "congestion_surcharge",
        "airport_fee": "airport_fee",
    },
)

GREEN = FamilyMapping(
    family="green",
    file_prefix="green_tripdata",
    pickup_time="lpep_pickup_datetime",
    dropoff_time="lpep_dropoff_datetime",
    pickup_location="PULocationID",
    dropoff_location="DOLocationID",
    columns={
        **YELLOW.columns,
        "pickup_datetime": "lpep_pickup_datetime",
        "dropoff_datetime": "lpep_dropoff_datetime",
        "airport_fee": None,
    },
)

# Raw column names the yellow trusted load reads, as published.
YELLOW_RAW_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]

# Trip families by their short name, with the pickup time column of each.
FAMILY_PICKUP_TIME = {
    "yellow": "tpep_pickup_datetime",
    "green": "lpep_pickup_datetime",
    "fhv": "pickup_datetime",
}

# Dataset names offered on the listing pages.
TRIP_DATASETS = ["yellow_tripdata", "green_tripdata", "fhv_tripdata", "fhvhv_tripdata"]

# Layer databases of the lake: raw landing, typed trusted trips, analytics marts.
RAW_DATABASE = "tlc_trip"
TRUSTED_DATABASE = "trusted_tlc_trip"
ANALYTICS_DATABASE = "analytics_tlc_trip"
TRUSTED_TABLE = "yellow_tripdata"
