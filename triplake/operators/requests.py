"""Job argument checks: which submitted requests may run, and the run plan.

Every check is a column expression, so a table of millions of requests is
validated in one scan; the plan folds retries with one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import TRIP_DATASETS
from .marts import MARTS

# Whole-text patterns; \z (not $) so that a trailing newline does not pass.
MONTH_RE = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
YEAR_RE = r"^[0-9]{4}\z"
MONTH_OF_YEAR_RE = r"^(0[1-9]|1[0-2])\z"


def _fails(c: Column, pattern: str) -> Column:
    """True when ``c`` is NULL or does not match ``pattern``."""
    return F.coalesce(~c.rlike(pattern), F.lit(True))


def _first_error(checks: list[tuple[Column, str]]) -> Column:
    """The message of the first failing check, NULL when all pass."""
    expr = F.lit(None).cast("string")
    for failed, message in reversed(checks):
        expr = F.when(failed, F.lit(message)).otherwise(expr)
    return expr


def _mart_list_ok(tables: Column) -> Column:
    items = F.transform(F.split(tables, ","), lambda s: F.regexp_replace(s, r"^[ \t]+|[ \t]+$", ""))
    allowed = F.array(*[F.lit(m) for m in MARTS])
    return F.forall(items, lambda s: F.array_contains(allowed, s))


def request_errors(requests: DataFrame) -> Column:
    """Why a request is invalid, or NULL when it may run. Checks read the text
    as given; only mart list items are trimmed of blanks."""
    job = F.col("job")
    trip_type, year, month, tables = F.col("trip_type"), F.col("year"), F.col("month"), F.col("tables")
    trip = _first_error(
        [
            (~F.coalesce(trip_type.isin(TRIP_DATASETS), F.lit(False)), "trip_type is not a known dataset"),
            (_fails(year, YEAR_RE), "year is not four digits"),
            (month.isNotNull() & _fails(month, MONTH_OF_YEAR_RE), "month is not two digits 01-12"),
        ]
    )
    trusted = _first_error([(_fails(month, MONTH_RE), "month is not YYYY-MM")])
    delivery = _first_error(
        [
            (~F.coalesce(month == "full", F.lit(False)) & _fails(month, MONTH_RE), "month is neither 'full' nor YYYY-MM"),
            (tables.isNotNull() & ~F.coalesce(_mart_list_ok(tables), F.lit(False)), "tables names an unknown or empty mart"),
        ]
    )
    return (
        F.when(job == "geo_ingestion", F.lit(None).cast("string"))
        .when(job == "trip_ingestion", trip)
        .when(job == "trusted", trusted)
        .when(job == "delivery", delivery)
        .otherwise(F.lit("unknown job"))
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request: ``valid`` and, when invalid, the ``error``."""
    error = request_errors(requests)
    return requests.select("request_id", "job", error.isNull().alias("valid"), error.alias("error"))


PLAN_KEYS = ["job", "trip_type", "year", "month", "tables"]


def run_plan(requests: DataFrame) -> DataFrame:
    """One entry per distinct valid argument set (NULLs equal): the first
    request by time (ties: smaller id), how many were submitted, and the first
    and last submission times."""
    valid = requests.where(request_errors(requests).isNull())
    first = F.min_by("request_id", F.struct("requested_at", "request_id"))
    return valid.groupBy(*PLAN_KEYS).agg(
        first.alias("first_request_id"),
        F.count(F.lit(1)).alias("n_requests"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )


def _requests_sql() -> str:
    datasets = ", ".join(f"'{d}'" for d in TRIP_DATASETS)
    marts = ", ".join(f"'{m}'" for m in MARTS)
    month = "regexp_full_match(coalesce(month, ''), '[0-9]{4}-(0[1-9]|1[0-2])')"
    items = f"list_transform(string_split(tables, ','), lambda s: regexp_replace(s, '^[ \\t]+|[ \\t]+$', '', 'g'))"
    error = f"""CASE
      WHEN job = 'geo_ingestion' THEN NULL
      WHEN job = 'trip_ingestion' THEN CASE
        WHEN NOT coalesce(trip_type IN ({datasets}), FALSE) THEN 'trip_type is not a known dataset'
        WHEN NOT regexp_full_match(coalesce(year, ''), '[0-9]{{4}}') THEN 'year is not four digits'
        WHEN month IS NOT NULL AND NOT regexp_full_match(month, '0[1-9]|1[0-2]') THEN 'month is not two digits 01-12'
      END
      WHEN job = 'trusted' THEN CASE WHEN NOT {month} THEN 'month is not YYYY-MM' END
      WHEN job = 'delivery' THEN CASE
        WHEN NOT coalesce(month = 'full', FALSE) AND NOT {month} THEN 'month is neither ''full'' nor YYYY-MM'
        WHEN tables IS NOT NULL AND NOT list_bool_and(list_transform({items}, lambda s: s IN ({marts})))
          THEN 'tables names an unknown or empty mart'
      END
      ELSE 'unknown job' END"""
    return f"SELECT *, ({error}) AS error FROM job_requests"


_CHECKED_SQL = _requests_sql()
VALIDATE_JOB_REQUESTS_SQL = f"SELECT request_id, job, error IS NULL AS valid, error FROM ({_CHECKED_SQL})"
JOB_REQUEST_PLAN_SQL = f"""
SELECT job, trip_type, year, month, tables,
       arg_min(request_id, (requested_at, request_id)) AS first_request_id,
       CAST(count(*) AS BIGINT) AS n_requests, min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM ({_CHECKED_SQL}) WHERE error IS NULL
GROUP BY job, trip_type, year, month, tables
"""
