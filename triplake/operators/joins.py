"""Dimension joins.

Dimensions are joined without a broadcast hint. Spark's planner broadcasts a
side whose estimated size (from file statistics) is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a shuffle join,
which adaptive execution can still turn into a broadcast, or split when a
key is skewed, once real sizes are known. The size check therefore always
happens, costs no extra job, and a dimension that grows past the threshold
is never shipped whole to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Dimension:
    """A lookup table joined to facts in one or more roles."""

    df: DataFrame

    def for_join(self, df: DataFrame | None = None) -> DataFrame:
        """``df`` (a projection of this dimension, default the whole table)
        as the build side of a join."""
        return self.df if df is None else df
