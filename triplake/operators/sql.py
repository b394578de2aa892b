"""Running SQL text over named DataFrames with bound parameters.

Values are passed as named parameters (``:month``) and table names through
``IDENTIFIER(:table)``, so no argument is ever pasted into the SQL text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def query(spark: SparkSession, sql: str, views: dict[str, DataFrame], params: dict | None = None) -> DataFrame:
    """Registers each DataFrame of ``views`` as a temporary view under its key
    and runs ``sql`` with ``params`` bound. Returns the lazy result."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=params or {})


def private_view_name(prefix: str) -> str:
    """A view name no other caller uses, for views that must not collide."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _cost_mart_param_sql() -> str:
    from ..functions.columns import money_avg_sql, money_sum_sql
    from .marts import COST_SUM_COLUMNS

    sums = ",\n  ".join(f"{money_sum_sql(c)} AS sum_{c}" for c in COST_SUM_COLUMNS)
    return (
        f"SELECT\n  {sums},\n  {money_avg_sql('total_amount')} AS avg_total_amount,\n  partition_dt\n"
        "FROM IDENTIFIER(:trusted)\n"
        "WHERE total_amount > 0 AND (:month = 'full' OR partition_dt = :month)\n"
        "GROUP BY partition_dt"
    )


# The monthly cost mart as parameterised SQL: the trusted view is named by
# :trusted and the period by :month ('full' for all periods); charges are
# summed exactly, as the cost mart does.
COST_MART_PARAM_SQL = _cost_mart_param_sql()
