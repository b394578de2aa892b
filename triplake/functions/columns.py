"""Column expressions shared by the operators.

Everything here builds a ``Column`` from ``pyspark.sql.functions`` so that it
stays inside whole-stage code generation; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The monthly period inside a published file name such as
# ``yellow_tripdata_2024-03.parquet``.
PERIOD_IN_FILE_NAME = r"(\d{4}-\d{2})\.parquet$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ``YYYY-MM`` of a monthly file name ending ``YYYY-MM.parquet``, else NULL.
# Read by position and checked character by character rather than with a
# regular expression: it runs once per trip row.
PERIOD_FROM_FILE_SQL = (
    "CASE WHEN endswith({col}, '.parquet') AND length({col}) >= 15"
    " AND substring({col}, -11, 1) = '-'"
    " AND translate(substring({col}, -15, 7), '0123456789', '') = '-'"
    " THEN substring({col}, -15, 7) END"
)


def period_from_file(file_col: str = "source_file") -> Column:
    """``YYYY-MM`` taken from a monthly file name; NULL when the name has none."""
    return F.expr(PERIOD_FROM_FILE_SQL.format(col=f"`{file_col}`"))


def to_int(c: str | Column) -> Column:
    """Integer code from any numeric column: truncates toward zero.

    NaN, infinities and values outside the int range become NULL instead of
    failing the job, whatever the session's ANSI setting.
    """
    return col(c).try_cast("int")


def hour_label(ts: str | Column) -> Column:
    """Hour of the stored clock time as ``HH:00:00``.

    Built from ``hour()`` rather than ``date_format`` so that the label never
    depends on the session time zone.
    """
    return F.concat(F.lpad(F.hour(col(ts)).cast("string"), 2, "0"), F.lit(":00:00"))


def iso_weekday(ts: str | Column) -> Column:
    """Day of week of the stored clock time, 1 for Monday to 7 for Sunday."""
    return (F.weekday(col(ts)) + 1).cast("int")


def seconds_between_sql(start: str, end: str) -> str:
    """SQL: exact seconds from ``start`` to ``end`` (``TIMESTAMP_NTZ`` SQL
    expressions) as a decimal, negative when reversed.

    Subtracting two ``TIMESTAMP_NTZ`` values gives a day-time interval on the
    wall clock, whatever the session time zone; clock times that do not exist
    in that zone (a spring-forward hour) are still measured as written.
    """
    return f"CAST(CAST(({end}) - ({start}) AS INTERVAL SECOND) AS DECIMAL(18, 6))"


def _quoted(name: str) -> str:
    """SQL reference to a (possibly nested, dot-separated) column name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def _ref(c: str | Column) -> str:
    if not isinstance(c, str):
        raise TypeError("pass a column name")
    return f"CAST({_quoted(c)} AS TIMESTAMP_NTZ)"


def minutes_between(start: str, end: str) -> Column:
    """Fractional minutes from column ``start`` to column ``end``."""
    return F.expr(f"CAST({seconds_between_sql(_ref(start), _ref(end))} AS DOUBLE) / 60D")


def strip_ws(c: str | Column) -> Column:
    """Removes surrounding Unicode whitespace (including no-break spaces).

    ``F.trim`` only removes ASCII spaces, so a regex with Unicode classes is used.
    """
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def last_segment(c: str | Column, sep: str) -> Column:
    """Text after the last ``sep``; the whole text when ``sep`` is absent."""
    return F.substring_index(col(c), sep, -1)


def base_licence(c: str | Column) -> Column:
    """A for-hire base licence without surrounding blanks, upper-cased."""
    return F.upper(strip_ws(c))


def _sql_of(c: str | Column) -> str:
    """SQL text of a column reference given by name."""
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("money aggregates take a column name or SQL text via money_sum_sql")


def _rounded_money(total: str, places: int) -> str:
    """SQL: a double total rounded half away from zero. The noise of adding
    doubles lies far below a millionth and is removed first, so a true tie such
    as 2.995 rounds up. What no decimal holds (NaN, infinite) is shown as it is."""
    exact = f"CAST(round(TRY_CAST(round({total}, 6) AS DECIMAL(38, 6)), {places}) AS DOUBLE)"
    return f"coalesce({exact}, {total})"


def money_sum_sql(expr: str, places: int = 2) -> str:
    """SQL aggregate: sum of money expression ``expr`` rounded to ``places``,
    half away from zero. An all-NULL column sums to NULL."""
    return _rounded_money(f"sum({expr})", places)


def money_avg_sql(expr: str, places: int = 2) -> str:
    """SQL aggregate: mean of money expression ``expr``, rounded likewise."""
    return _rounded_money(f"avg({expr})", places)


def money_ratio_sql(expr: str, count: str, places: int = 2) -> str:
    """SQL aggregate: mean of money from partial sums and their counts, rounded likewise."""
    return _rounded_money(f"(sum({expr}) / sum({count}))", places)


def money_sum(c: str, places: int = 2) -> Column:
    """Aggregate Column: see ``money_sum_sql``; ``c`` is a column name."""
    return F.expr(money_sum_sql(_sql_of(c), places))


def money_avg(c: str, places: int = 2) -> Column:
    """Aggregate Column: see ``money_avg_sql``; ``c`` is a column name."""
    return F.expr(money_avg_sql(_sql_of(c), places))


_EPOCH_NTZ = "1970-01-01 00:00:00"


def clock_as_utc_instant(ts: str) -> Column:
    """A ``TIMESTAMP_NTZ`` clock reading as the instant with that UTC clock.

    Event-time operators (watermarks, windows) need instants; reading the
    clock as UTC keeps them independent of the session time zone.
    """
    secs = seconds_between_sql(f"TIMESTAMP_NTZ '{_EPOCH_NTZ}'", _ref(ts))
    return F.expr(f"timestamp_micros(CAST({secs} * 1000000 AS BIGINT))")


def utc_instant_as_clock(ts: str) -> Column:
    """The inverse of ``clock_as_utc_instant``."""
    secs = f"CAST(unix_micros({_quoted(ts)}) AS DECIMAL(18, 0)) / 1000000"
    return F.expr(f"TIMESTAMP_NTZ '{_EPOCH_NTZ}' + make_dt_interval(0, 0, 0, {secs})")


def hour_start(ts: str | Column) -> Column:
    """Start of the clock hour of a ``TIMESTAMP_NTZ``, with no zone shift.

    (``date_trunc`` would return a zone-dependent ``TIMESTAMP``.)
    """
    c = col(ts).cast("timestamp_ntz")
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
