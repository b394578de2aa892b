"""Exact nearest-rank quantiles without gathering a group in one task.

The nearest-rank q-quantile of a group of n values is the smallest value v
with at least ceil(q * n) values <= v. Sorting a whole group (as the exact
``percentile`` aggregate does) puts every value of, say, a month in one task.
Instead:

1. Values are counted per distinct value (partial aggregation shrinks repeats
   map-side), then per coarse bucket ``floor(value)``.
2. Running bucket counts locate, for each group and quantile, the one bucket
   holding the target rank. This runs over the bucket histogram, which is far
   smaller than the rows.
3. Only the distinct values inside those target buckets are ranked to find the
   exact value.

The value histogram feeds two branches of one plan; Spark reuses its shuffle
instead of recomputing it. Each group's count, minimum and maximum travel
with the bucket rows, so no further join is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    conds = [left[k].eqNullSafe(right[k]) for k in keys]
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """How often (``_c``) each non-NULL value occurs in each group of ``keys``."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))


def exact_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    quantiles: dict[str, float],
    bucket: Column | None = None,
) -> DataFrame:
    """Per group of ``keys``: ``n``, ``min``, ``max`` and one column per entry of
    ``quantiles`` (name -> q in (0, 1]) holding the nearest-rank quantile of
    the non-NULL values of ``value``."""
    return quantiles_of_counts(value_counts(df, keys, value), keys, value, quantiles, bucket)


def quantiles_of_counts(
    counts: DataFrame,
    keys: list[str],
    value: str,
    quantiles: dict[str, float],
    bucket: Column | None = None,
) -> DataFrame:
    """``exact_quantiles`` of values already counted by ``value_counts``."""
    hist = counts.withColumn("_b", F.floor(F.col(value)) if bucket is None else bucket)
    buckets = hist.groupBy(*keys, "_b").agg(
        F.sum("_c").alias("_bc"), F.min(value).alias("_bmin"), F.max(value).alias("_bmax")
    )
    w_keys = Window.partitionBy(*keys)
    w_run = w_keys.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = buckets.select(
        *keys,
        "_b",
        "_bc",
        F.sum("_bc").over(w_run).alias("_cum"),
        F.sum("_bc").over(w_keys).alias("_n"),
        F.min("_bmin").over(w_keys).alias("_min"),
        F.max("_bmax").over(w_keys).alias("_max"),
    )
    qs = F.array(*[F.struct(F.lit(name).alias("_q"), F.lit(float(q)).alias("_qv")) for name, q in quantiles.items()])
    targets = (
        cum.select("*", F.inline(qs))
        .withColumn("_rank", F.ceil(F.col("_qv") * F.col("_n")))
        .where((F.col("_cum") - F.col("_bc") < F.col("_rank")) & (F.col("_rank") <= F.col("_cum")))
        .select(*keys, "_b", "_q", "_rank", (F.col("_cum") - F.col("_bc")).alias("_before"), "_n", "_min", "_max")
    )
    t = targets.alias("t")
    h = hist.alias("h")
    # a plain equality would filter one use of the histogram, and Spark would compute it twice
    cond = _null_safe_on(h, t, [*keys, "_b"])
    inside = h.join(t, cond, "inner").select(
        *[h[k].alias(k) for k in keys],
        h[value].alias("_v"),
        h["_c"],
        t["_q"],
        t["_rank"],
        t["_before"],
        t["_n"],
        t["_min"],
        t["_max"],
    )
    w_in = Window.partitionBy(*keys, "_q").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("_run", F.col("_before") + F.sum("_c").over(w_in))
    picked = ranked.where(F.col("_run") >= F.col("_rank")).groupBy(*keys, "_q").agg(
        F.min("_v").alias("_qval"), F.first("_n").alias("_n"), F.first("_min").alias("_min"), F.first("_max").alias("_max")
    )
    return picked.groupBy(*keys).agg(
        F.first("_n").alias("n"),
        F.first("_min").alias("min"),
        F.first("_max").alias("max"),
        *[F.max(F.when(F.col("_q") == name, F.col("_qval"))).alias(name) for name in quantiles],
    )
