"""Intermediate tables in the cluster's shared folder.

A step that several later steps read is written once as Parquet, which also cuts
its lineage: a lost executor costs at most the tasks it was running.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..plans.context import ensure_checkpoint_dir


class Workspace:
    """A fresh folder under ``spark.checkpoint.dir`` for one run of an operator."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        root = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
        self.root = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
        self.made: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Writes ``df`` and returns it as read back."""
        return self.keep_for_joins(df, name)()

    def keep_for_joins(self, df: DataFrame, name: str) -> Callable[[], DataFrame]:
        """As ``keep``, for a table joined with itself: every call reads it anew, so
        that its columns differ from those of the other readings."""
        path = f"{self.root}/{name}-{len(self.made)}"
        df.write.parquet(path)
        self.made[path] = name
        return lambda: self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Deletes the tables this run has kept under ``name``, once nothing reads them."""
        jvm = self.spark.sparkContext._jvm
        for path in [p for p, n in self.made.items() if n == name]:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
            self.made[path] = ""
