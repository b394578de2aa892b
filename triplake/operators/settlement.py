"""Revenue after voids: which charges a later negative row takes back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import PERIOD_FROM_FILE_SQL, money_sum_sql

# Columns in which a void equals the charge it reverses.
TRIP_IDENTITY = ["source_file", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]


def settle_voided_trips(raw: DataFrame) -> DataFrame:
    """Per period: charges, voids, charges cancelled by a void, and revenue before and after.

    A void cancels one charge of the same trip (NULLs equal) and the same amount. Within
    such a group any void fits any charge, so the most that can be cancelled is the lesser
    of the two counts, and no rows need to be paired. The groups are counted before the
    shuffle. Totals that are zero, NULL or NaN are neither charges nor voids.
    """
    total = F.when(~F.isnan("total_amount"), F.col("total_amount"))
    rows = raw.select(*TRIP_IDENTITY, F.abs(total).alias("amount"), (total > 0).alias("charge"), (total < 0).alias("void"))
    groups = rows.groupBy(*TRIP_IDENTITY, "amount").agg(F.count_if("charge").alias("charges"), F.count_if("void").alias("voids"))
    fits = F.col("amount") < float("inf")
    groups = groups.withColumn("cancelled", F.when(fits, F.least("charges", "voids")).otherwise(0))
    gross = "CASE WHEN charges > 0 THEN amount * charges END"
    net = "CASE WHEN charges > cancelled THEN amount * (charges - cancelled) END"
    return groups.groupBy(F.expr(PERIOD_FROM_FILE_SQL.format(col="source_file")).alias("partition_dt")).agg(
        F.sum("charges").alias("n_charges"),
        F.sum("voids").alias("n_voids"),
        F.sum("cancelled").cast("long").alias("n_cancelled"),
        F.expr(f"coalesce({money_sum_sql(gross)}, 0D)").alias("gross_revenue"),
        F.expr(f"coalesce({money_sum_sql(net)}, 0D)").alias("net_revenue"),
    )
