"""Prepares a corpus for training: toxic documents go, one document of each group of near
duplicates stays, personal data is masked, and what is left is packed into sequences.

Each stage reads what the stage before it has written. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm import jaccard, packing, personal, toxicity
from triplake.llm.storage import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold; rows without an id stay."""
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.keep_clean(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, rows without an id last.

    Ids may be missing or repeated, so each row is written with a key of its own first.
    """
    keyed = docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("document"))
    keyed = Workspace(spark, "keyed-documents").keep(keyed, "rows")
    ids = keyed.select("key", F.col("document.doc_id").alias("doc_id"))
    classes = jaccard.near_duplicate_classes(keyed.select(F.col("key").alias("doc_id"), "document.text"))
    classes = classes.select(F.col("doc_id").alias("key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    kept = ids.join(classes, "key").groupBy("component_id").agg(F.min_by("key", order).alias("key"))
    return keyed.join(kept, "key", "left_semi").select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with personal data replaced by its kind."""
    masked = docs.withColumn("text", personal.masked(F.col("text"), personal.train_spans(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir), name)
    return docs
