"""Learned reports on trusted trips, with Spark MLlib.

Features are built with DataFrame expressions; fitting runs on the executors
(MLlib's optimisers aggregate gradients across partitions), so no training
set is gathered on the driver. Each report holds out a deterministic share
of the rows, chosen by a hash of the row's own values, and reports the model's
score on it next to a simple baseline, so a reader can see whether the model
earns its keep.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import minutes_between
from .filters import positive_duration

# Share of rows held out for scoring, by row hash.
HOLDOUT_PERCENT = 20
# Card payments carry recorded tips; cash tips are not recorded.
CARD_PAYMENT = 1


def _holdout(df: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by a hash of ``cols``: the same row always lands on
    the same side, whatever the partitioning."""
    bucket = F.pmod(F.xxhash64(*cols), F.lit(100))
    tagged = df.withColumn("_holdout", bucket < HOLDOUT_PERCENT)
    return tagged.where(~F.col("_holdout")).drop("_holdout"), tagged.where(F.col("_holdout")).drop("_holdout")


def _zone_key(role: str) -> F.Column:
    return F.concat_ws("|", F.coalesce(F.col(f"{role}_neighborhood"), F.lit("?")), F.coalesce(F.col(f"{role}_zone"), F.lit("?")))


def tip_classifier(trusted: DataFrame) -> DataFrame:
    """Logistic model of whether a card-paid trip is tipped, from pickup zone,
    hour, distance and fare. One row of held-out scores: accuracy, area under
    the ROC curve, and the accuracy of always predicting the majority class."""
    rows = trusted.where(
        (F.col("payment_type") == CARD_PAYMENT)
        & F.col("tip_amount").isNotNull()
        & F.col("fare_amount").isNotNull()
        & F.col("trip_distance").isNotNull()
    ).select(
        _zone_key("pickup").alias("zone"),
        F.hour("pickup_datetime").cast("double").alias("hour"),
        F.col("trip_distance").cast("double").alias("distance"),
        F.col("fare_amount").cast("double").alias("fare"),
        (F.col("tip_amount") > 0).cast("double").alias("label"),
        "pickup_datetime",
        "dropoff_datetime",
        "total_amount",
    )
    train, test = _holdout(rows, ["pickup_datetime", "dropoff_datetime", "zone", "fare", "total_amount", "distance"])
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="zone", outputCol="zone_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["zone_ix"], outputCols=["zone_vec"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["hour"], outputCols=["hour_vec"], handleInvalid="keep", dropLast=False),
            VectorAssembler(inputCols=["zone_vec", "hour_vec", "distance", "fare"], outputCol="features", handleInvalid="skip"),
            LogisticRegression(maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    majority = train.agg(F.when(F.avg("label") >= 0.5, 1.0).otherwise(0.0)).scalar()
    return (
        scored.agg(
            F.count(F.lit(1)).alias("n_test"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg((majority == F.col("label")).cast("double")).alias("baseline_accuracy"),
        )
        .select(
            F.lit(train.count()).alias("n_train"),
            "n_test",
            "accuracy",
            F.lit(auc).alias("auc"),
            "baseline_accuracy",
        )
    )


# Pseudo-count that shrinks an effect toward zero when its group is small.
SHRINKAGE = 50.0


def _shrunk_effect(rows: DataFrame, key: str, residual: F.Column, name: str) -> DataFrame:
    """Per ``key``: the residual mean shrunk toward 0 by ``SHRINKAGE``."""
    return rows.groupBy(key).agg((F.sum(residual) / (F.count(F.lit(1)) + F.lit(SHRINKAGE))).alias(name))


def trip_duration_model(trusted: DataFrame) -> DataFrame:
    """Additive model of trip minutes: mean + pickup-zone effect + drop-off-zone
    effect + hour effect (each a residual mean shrunk toward 0 for small
    groups, fitted in turn) + a linear distance term on what is left.

    Every effect is one aggregation over the training rows; the effect tables
    are bounded by zones and hours and join back by key. One row of held-out
    errors: the model's RMSE and MAE and the RMSE of predicting the training
    mean.
    """
    minutes = minutes_between("pickup_datetime", "dropoff_datetime")
    rows = (
        positive_duration(trusted)
        .select(
            _zone_key("pickup").alias("pu"),
            _zone_key("dropoff").alias("do"),
            F.hour("pickup_datetime").alias("hour"),
            F.coalesce(F.col("trip_distance").cast("double"), F.lit(0.0)).alias("distance"),
            minutes.alias("label"),
            "pickup_datetime",
            "total_amount",
        )
    )
    train, test = _holdout(rows, ["pickup_datetime", "pu", "do", "distance", "total_amount"])
    mu = train.agg(F.avg("label")).first()[0]

    def with_effects(df: DataFrame, effects: list[tuple[str, DataFrame, str]]) -> DataFrame:
        for key, table, name in effects:
            df = df.join(table, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0.0)))
        return df

    effects: list[tuple[str, DataFrame, str]] = []
    fitted = train
    partial = F.lit(mu)
    for key, name in (("pu", "b_pu"), ("do", "b_do"), ("hour", "b_hour")):
        table = _shrunk_effect(fitted, key, F.col("label") - partial, name).checkpoint()
        effects.append((key, table, name))
        fitted = fitted.join(table, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0.0)))
        partial = partial + F.col(name)
    slope_row = fitted.agg(
        F.covar_pop(F.col("label") - partial, "distance").alias("c"), F.var_pop("distance").alias("v"), F.avg("distance").alias("m")
    ).first()
    slope = (slope_row.c / slope_row.v) if slope_row.v else 0.0
    mean_distance = slope_row.m or 0.0
    scored = with_effects(test, effects)
    prediction = F.lit(mu) + F.col("b_pu") + F.col("b_do") + F.col("b_hour") + F.lit(slope) * (
        F.col("distance") - F.lit(mean_distance)
    )
    err = prediction - F.col("label")
    base_err = F.lit(mu) - F.col("label")
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(base_err * base_err)).alias("baseline_rmse"),
    ).select(F.lit(train.count()).alias("n_train"), "n_test", "rmse", "mae", "baseline_rmse")


def hourly_profiles(trusted: DataFrame) -> DataFrame:
    """Per pickup zone: trips in total and the share of them starting in each
    hour of the day (24 columns h00..h23)."""
    counts = trusted.groupBy("pickup_neighborhood", "pickup_zone", F.hour("pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    wide = counts.groupBy("pickup_neighborhood", "pickup_zone").pivot("hour", list(range(24))).agg(F.first("n"))
    hours = [str(h) for h in range(24)]
    total = sum((F.coalesce(F.col(f"`{h}`"), F.lit(0)) for h in hours), F.lit(0))
    return wide.select(
        "pickup_neighborhood",
        "pickup_zone",
        total.cast("long").alias("n_trips"),
        *[(F.coalesce(F.col(f"`{h}`"), F.lit(0)) / total).alias(f"h{int(h):02d}") for h in hours],
    )


def zone_demand_clusters(trusted: DataFrame, k: int = 4, min_trips: int = 20) -> DataFrame:
    """Pickup zones grouped by the shape of their hourly demand (k-means on the
    24 hourly shares). The groups are learnt from zones with at least
    ``min_trips`` trips, whose shape is reliable, or from all if fewer than ``k``
    have that many; every zone is then assigned to one. One row per zone with its
    trip count and cluster."""
    profiles = hourly_profiles(trusted)
    cols = [f"h{h:02d}" for h in range(24)]
    vectors = VectorAssembler(inputCols=cols, outputCol="features").transform(profiles)
    busy = vectors.where(F.col("n_trips") >= min_trips)
    model = KMeans(k=k, seed=5, maxIter=50).fit(busy if busy.count() >= k else vectors)
    return model.transform(vectors).select(
        "pickup_neighborhood", "pickup_zone", "n_trips", F.col("prediction").cast("int").alias("cluster")
    )


def demand_forecast(trusted: DataFrame, history: int = 3) -> DataFrame:
    """Next month's pickups per zone and hour of day: the mean of the same
    zone-hour over the latest ``history`` months before it.

    Counts per (zone, hour, month) are aggregated first; the forecast is a
    window over each zone-hour's few monthly counts. Each row also carries
    the backtest error of the same rule on the latest month with data.
    """
    keys = ["pickup_neighborhood", "pickup_zone", "hour"]
    monthly = trusted.groupBy(
        "pickup_neighborhood", "pickup_zone", F.hour("pickup_datetime").alias("hour"), "partition_dt"
    ).agg(F.count(F.lit(1)).alias("n"))
    month_ix = F.expr("year(to_date(concat(partition_dt, '-01'))) * 12 + month(to_date(concat(partition_dt, '-01')))")
    monthly = monthly.withColumn("_m", month_ix)
    with_last = monthly.withColumn("_last", monthly.agg(F.max("_m")).scalar()).withColumn("_first", monthly.agg(F.min("_m")).scalar())

    def mean_of(lo, hi, alias):
        in_window = (F.col("_m") >= F.col("_last") + lo) & (F.col("_m") <= F.col("_last") + hi)
        # a shorter history is averaged over the months there are
        months = F.greatest(F.lit(1), F.least(F.lit(history), F.first("_last") + hi - F.first("_first") + 1))
        return (F.sum(F.when(in_window, F.col("n")).otherwise(0)) / months).alias(alias)

    per_key = with_last.groupBy(*keys).agg(
        mean_of(-history + 1, 0, "forecast_trips"),
        mean_of(-history, -1, "_backtest"),
        F.sum(F.when(F.col("_m") == F.col("_last"), F.col("n")).otherwise(0)).alias("_actual_last"),
        F.first("_last").alias("_last"),
    )
    next_month = F.date_format(
        F.add_months(
            F.make_date(F.floor((F.col("_last") - 1) / 12).cast("int"), ((F.col("_last") - 1) % 12 + 1).cast("int"), F.lit(1)),
            1,
        ),
        "yyyy-MM",
    )
    return per_key.select(
        *keys,
        next_month.alias("forecast_month"),
        "forecast_trips",
        F.abs(F.col("_backtest") - F.col("_actual_last")).alias("backtest_abs_error"),
    )

