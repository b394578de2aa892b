"""Lake paths on shared storage and landing keys that stay inside the root."""

from __future__ import annotations
from triplake.plans.context import Lake


def test_lake_paths_on_object_storage_and_local_disk():
    s3 = Lake(root="s3://bucket/lake")
    assert s3.table_path(s3.trusted_db, "yellow_tripdata") == "s3://bucket/lake/trusted_tlc_trip/yellow_tripdata"
    local = Lake(root="/data/lake")
    assert local.database_path(local.analytics_db) == "/data/lake/analytics_tlc_trip"
    assert local.qualified("db", "t") == "`db`.`t`"
