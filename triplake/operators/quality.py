"""Declarative data-quality rules evaluated as Spark aggregates.

A rule names a column, a condition and a scope. ``evaluate`` runs a whole
ruleset in one aggregation (one scan, partial counts combined per task) and
returns one report row per rule. A rule passes when no row in its scope fails,
so every rule passes on empty input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TRUSTED_NAMES
from .conform import TRUSTED_ROWS_SQL

REPORT_COLUMNS = ["ruleset", "rule", "column", "n_evaluated", "n_failed", "passed"]


@dataclass(frozen=True)
class Rule:
    """A column rule: rows in scope fail when ``failed`` holds.

    The conditions are kept as SQL text, so the same rule is evaluated by Spark
    (``scope``/``failed`` build Columns from the text) and can be cross-checked
    by another engine.
    """

    name: str
    column: str
    scope_sql: str
    failed_sql: str

    @property
    def scope(self) -> Column:
        return F.expr(self.scope_sql)

    @property
    def failed(self) -> Column:
        return F.expr(self.failed_sql)


def is_complete(column: str) -> Rule:
    """Every row has a value; NaN counts as a value."""
    return Rule(f"IsComplete {column}", column, "TRUE", f"`{column}` IS NULL")


def greater_than(column: str, bound: float) -> Rule:
    """Every non-NULL value exceeds ``bound``; NULL rows are out of scope."""
    return Rule(
        f"ColumnValues {column} > {bound:g} where not null",
        column,
        f"`{column}` IS NOT NULL",
        f"NOT (`{column}` > {bound:g})",
    )


def in_set(column: str, values: list[int]) -> Rule:
    """Every value is one of ``values``; NULL fails."""
    listed = ", ".join(str(v) for v in values)
    return Rule(
        f"ColumnValues {column} in [{listed}]",
        column,
        "TRUE",
        f"NOT coalesce(`{column}` IN ({listed}), FALSE)",
    )


# Trusted columns the completeness ruleset leaves out.
NOT_CHECKED_FOR_COMPLETENESS = {"store_and_fwd_flag", "improvement_surcharge", "congestion_surcharge", "airport_fee"}

COMPLETENESS = [is_complete(c) for c in TRUSTED_NAMES if c not in NOT_CHECKED_FOR_COMPLETENESS]

# Allowed codes of the anomaly ruleset: provider, rate code and payment type.
ALLOWED_VENDORS = [1, 2, 6, 7]
ALLOWED_RATE_CODES = [1, 2, 3, 4, 5, 6, 99]
ALLOWED_PAYMENT_TYPES = [0, 1, 2, 3, 4, 5, 6]

ANOMALIES = [
    greater_than("passenger_count", 0),
    greater_than("total_amount", 0),
    in_set("vendorid", ALLOWED_VENDORS),
    in_set("rate_code_id", ALLOWED_RATE_CODES),
    in_set("payment_type", ALLOWED_PAYMENT_TYPES),
]

RULESETS: dict[str, list[Rule]] = {"completeness": COMPLETENESS, "anomalies": ANOMALIES}


def _count_columns(rules: list[tuple[str, Rule]]) -> tuple[list[Column], Column]:
    aggs = []
    structs = []
    for i, (ruleset, rule) in enumerate(rules):
        aggs.append(F.count_if(rule.scope).alias(f"_e{i}"))
        aggs.append(F.count_if(rule.scope & rule.failed).alias(f"_f{i}"))
        structs.append(
            F.struct(
                F.lit(ruleset).alias("ruleset"),
                F.lit(rule.name).alias("rule"),
                F.lit(rule.column).alias("column"),
                F.col(f"_e{i}").alias("n_evaluated"),
                F.col(f"_f{i}").alias("n_failed"),
                (F.col(f"_f{i}") == 0).alias("passed"),
            )
        )
    return aggs, F.array(*structs)


def evaluate(df: DataFrame, rulesets: list[str] | None = None, by: list[str] | None = None) -> DataFrame:
    """Report of the named rulesets (default both) over ``df``.

    All rules are counted in a single aggregation, so the table is scanned once
    however many rules there are. With ``by`` the counts are per group (for
    example per ``partition_dt``); without it there is one global row, and an
    empty input still reports every rule as passed.
    """
    names = rulesets or list(RULESETS)
    rules = [(name, rule) for name in names for rule in RULESETS[name]]
    aggs, report = _count_columns(rules)
    keys = by or []
    counted = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    return counted.select(*keys, F.inline(report)).select(*keys, *REPORT_COLUMNS)


def _all_rules() -> list[tuple[str, Rule]]:
    return [(name, rule) for name, rules in RULESETS.items() for rule in rules]


def observed_counts() -> list[Column]:
    """The counts behind both rulesets, for ``DataFrame.observe``: they are taken while the
    rows pass by on their way to a table."""
    return _count_columns(_all_rules())[0]


def observed_report(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """The report of ``evaluate`` from observed counts; nothing was evaluated where no row
    passed by."""
    rows = []
    for i, (ruleset, rule) in enumerate(_all_rules()):
        evaluated, failed = counts.get(f"_e{i}") or 0, counts.get(f"_f{i}") or 0
        rows.append((ruleset, rule.name, rule.column, evaluated, failed, failed == 0))
    return spark.createDataFrame(rows, "ruleset string, rule string, column string, n_evaluated long, n_failed long, passed boolean")


def failed_rules(rules: list[Rule] = ANOMALIES) -> Column:
    """Array of the columns whose rule a row breaks, sorted ascending."""
    flags = [F.when(r.scope & r.failed, F.lit(r.column)) for r in rules]
    return F.array_sort(F.array_compact(F.array(*flags)))


def split_anomalies(trusted: DataFrame, rules: list[Rule] = ANOMALIES) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``failed_rules``); together they are
    the input as a multiset."""
    tagged = trusted.withColumn("failed_rules", failed_rules(rules))
    quarantine = tagged.where(F.size("failed_rules") > 0)
    clean = tagged.where(F.size("failed_rules") == 0).drop("failed_rules")
    return clean, quarantine


def profile(df: DataFrame, label: str | None = None) -> DataFrame:
    """Each column's type, the row count and its non-NULL count (NaN counts),
    computed in one aggregation."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(df.schema.fields)]
    entries = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("dtype"),
            F.col("_n").alias("n_rows"),
            F.col(f"_c{i}").alias("n_non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    out = df.agg(*aggs).select(F.inline(F.array(*entries)))
    if label is not None:
        out = out.select(F.lit(label).alias("family"), "*")
    return out


def quality_trend(report: DataFrame, months: int = 3) -> DataFrame:
    """Each rule's failure rate per month next to its mean over the previous
    ``months`` calendar months that have a report.

    ``report`` is a per-period rule report (``evaluate(..., by=["partition_dt"])``).
    The window runs per rule over that rule's monthly rows only, a few dozen
    rows each, never over trips.
    """
    from pyspark.sql import Window

    month_ix = F.expr("year(to_date(concat(partition_dt, '-01'))) * 12 + month(to_date(concat(partition_dt, '-01')))")
    rates = report.select(
        "partition_dt",
        "ruleset",
        "column",
        F.when(F.col("n_evaluated") > 0, F.col("n_failed") / F.col("n_evaluated")).alias("failure_rate"),
        month_ix.alias("_m"),
    )
    trailing = Window.partitionBy("ruleset", "column").orderBy("_m").rangeBetween(-months, -1)
    return rates.select(
        "partition_dt",
        "ruleset",
        "column",
        "failure_rate",
        F.avg("failure_rate").over(trailing).alias("trailing_mean"),
    ).withColumn("delta", F.col("failure_rate") - F.col("trailing_mean"))


def _ruleset_sql(ruleset: str, by_period: bool) -> str:
    keys = "partition_dt, " if by_period else ""
    group = " GROUP BY partition_dt" if by_period else ""
    parts = []
    for r in RULESETS[ruleset]:
        scope = r.scope_sql.replace("`", '"')
        failing = f"({scope}) AND ({r.failed_sql.replace('`', '"')})"
        parts.append(
            f"SELECT {keys}'{ruleset}' AS ruleset, '{r.name}' AS rule, '{r.column}' AS \"column\", "
            f"CAST(count(*) FILTER (WHERE {scope}) AS BIGINT) AS n_evaluated, "
            f"CAST(count(*) FILTER (WHERE {failing}) AS BIGINT) AS n_failed, "
            f"count(*) FILTER (WHERE {failing}) = 0 AS passed FROM t{group}"
        )
    return "\nUNION ALL\n".join(parts)


def _with_trusted(body: str) -> str:
    return f"WITH t AS ({TRUSTED_ROWS_SQL})\n{body}"


# The rule reports stated as SQL for DuckDB, generated from the same rule objects.
QUALITY_COMPLETENESS_SQL = _with_trusted(_ruleset_sql("completeness", False))
QUALITY_ANOMALIES_SQL = _with_trusted(_ruleset_sql("anomalies", False))
QUALITY_BY_PERIOD_SQL = _with_trusted(
    "SELECT partition_dt, ruleset, \"column\", n_evaluated, n_failed, passed FROM ("
    + _ruleset_sql("completeness", True)
    + "\nUNION ALL\n"
    + _ruleset_sql("anomalies", True)
    + ")"
)


def _quarantine_sql() -> str:
    flags = ", ".join(
        f"CASE WHEN ({r.scope_sql.replace('`', '\"')}) AND ({r.failed_sql.replace('`', '\"')}) THEN '{r.column}' END"
        for r in ANOMALIES
    )
    return _with_trusted(
        f"SELECT * FROM (SELECT *, list_sort(list_filter([{flags}], lambda x: x IS NOT NULL)) AS failed_rules FROM t) "
        "WHERE len(failed_rules) > 0"
    )


QUARANTINE_ANOMALIES_SQL = _quarantine_sql()

QUALITY_TREND_SQL = f"""
WITH r AS ({QUALITY_BY_PERIOD_SQL}),
x AS (SELECT partition_dt, ruleset, "column",
             CASE WHEN n_evaluated > 0 THEN n_failed / n_evaluated END AS failure_rate,
             year(CAST(partition_dt || '-01' AS DATE)) * 12 + month(CAST(partition_dt || '-01' AS DATE)) AS m
      FROM r)
SELECT partition_dt, ruleset, "column", failure_rate, trailing_mean, failure_rate - trailing_mean AS delta
FROM (SELECT *, avg(failure_rate) OVER (PARTITION BY ruleset, "column" ORDER BY m
                                        RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING) AS trailing_mean FROM x)
"""
