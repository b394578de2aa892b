"""Restores trusted months that reruns doubled or broken loads left incomplete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TRUSTED_NAMES, TRUSTED_TABLE
from .catalog import PARTITION_COLUMN, write_table
from .context import Lake, Sources, ensure_checkpoint_dir

# Two independent row hashes; their sums tell whether two months hold the same rows.
HASH_SEEDS = (1, 2)


def month_signatures(rows: DataFrame) -> DataFrame:
    """Per month, its number of rows and sums of row hashes. Equal months, in any row
    order, have equal signatures; they are added up before the shuffle."""
    hashes = [F.sum(F.xxhash64(F.lit(seed), *TRUSTED_NAMES).cast("decimal(20, 0)")).alias(f"hash_{seed}") for seed in HASH_SEEDS]
    return rows.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("n"), *hashes)


def compare_months(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Per month, the rows that ``stored`` lacks and those it has beyond ``expected``, as
    multisets in which NULL equals NULL and NaN equals NaN."""
    both = stored.select(*TRUSTED_NAMES, F.lit(1).alias("n")).union(expected.select(*TRUSTED_NAMES, F.lit(-1).alias("n")))
    rows = both.groupBy(*TRUSTED_NAMES).agg(F.sum("n").alias("n"))
    return rows.groupBy(PARTITION_COLUMN).agg(
        F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("n_missing"), F.sum(F.greatest("n", F.lit(0))).alias("n_surplus")
    )


def repair_trusted(spark: SparkSession, source_dir: str, lake: Lake) -> DataFrame:
    """Makes every month of the trusted table equal to one load of its raw file.

    Months are first compared by signature, which moves no rows. Only months that differ
    are compared row by row and written anew; the files of sound months stay as they are.
    A month without a raw file ends up empty. Returns, per month, its rows before, the
    rows it lacked, those it had too many, and its rows after.
    """
    ensure_checkpoint_dir(spark)
    expected = Sources(spark, source_dir).trusted()
    name = lake.qualified(lake.trusted_db, TRUSTED_TABLE)
    stored = spark.table(name)
    before, wanted = month_signatures(stored).alias("b"), month_signatures(expected).alias("w")
    same = F.col("b.n").eqNullSafe(F.col("w.n"))
    for seed in HASH_SEEDS:
        same = same & F.col(f"b.hash_{seed}").eqNullSafe(F.col(f"w.hash_{seed}"))
    months = before.join(wanted, PARTITION_COLUMN, "full").select(PARTITION_COLUMN, F.coalesce("b.n", F.lit(0)).alias("n_stored"), same.alias("sound"))
    months = months.checkpoint()
    damaged = [r[0] for r in months.where("not sound").select(PARTITION_COLUMN).collect()]
    if not damaged:
        none = F.lit(0).cast("long")
        return months.select(PARTITION_COLUMN, "n_stored", none.alias("n_missing"), none.alias("n_surplus"), F.col("n_stored").alias("n_rows"))
    chosen = F.col(PARTITION_COLUMN).isin(damaged)
    found = compare_months(stored.where(chosen), expected.where(chosen)).checkpoint()
    write_table(spark, expected.where(chosen), lake, lake.trusted_db, TRUSTED_TABLE, mode="replace", months=damaged)
    after = spark.table(name).groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("n_rows"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_missing", "n_surplus", "n_rows")]
    return months.join(found, PARTITION_COLUMN, "left").join(after, PARTITION_COLUMN, "left").select(PARTITION_COLUMN, "n_stored", *counts)
