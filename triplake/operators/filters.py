"""Row filters the marts apply to trusted trips.

The marts keep different trips: the cost mart ignores duration and the two
busy-time marts ignore the amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FULL = "full"


def charged_trips(df: DataFrame) -> DataFrame:
    """Trips with ``total_amount > 0``; zero, negative and NULL totals go."""
    return df.where(F.col("total_amount") > 0)


def positive_duration(df: DataFrame) -> DataFrame:
    """Trips whose drop-off is strictly after the pickup; equal, reversed or
    NULL times go."""
    return df.where(F.col("dropoff_datetime") > F.col("pickup_datetime"))


def scope_month(df: DataFrame, month: str = FULL) -> DataFrame:
    """One period, or every period when ``month`` is ``full``.

    The comparison is on the bare partition column, so a partitioned table is
    pruned to that month's folder. A month that matches nothing gives no rows.
    """
    if month == FULL:
        return df
    return df.where(F.col("partition_dt") == month)
