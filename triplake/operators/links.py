"""Links on fetched listing pages: extraction, selection and landing keys.

Pages arrive as a table (``page_id``, ``html``, ``fetched_at``), so every step
runs on the executors: comments and script elements are removed, anchor start
tags are found and their ``href`` read with JVM regular expressions, and one
row is produced per anchor. Only entity decoding of ``href`` values runs in
Python, as an Arrow-batched pandas UDF that touches only values holding ``&``.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import last_segment, strip_ws

# HTML comments and script elements, whichever begins first; each hides what it holds.
HIDDEN_RE = r"(?is)<!--.*?-->|<script\b[^>]*+>.*?</script\s*>"
# An <a> start tag; quoted attribute values may hold '>'. Runs are possessive, so a
# long tag needs no deep recursion.
ANCHOR_RE = r"""(?i)<a(?:\s(?:[^>"']++|"[^"]*+"|'[^']*+')*+)?>"""
# The first href attribute of a tag, double-, single- or un-quoted, after whole other
# attributes: what looks like one inside another's value is not one.
HREF_RE = (
    r"""(?i)^<a(?:[\s/]++(?!href\s*=)[^\s=>"'/]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>]++))?|["'=])*+"""
    r"""[\s/]*+href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
)


@F.pandas_udf(T.StringType())
def unescape_entities(values: pd.Series) -> pd.Series:
    """Decodes HTML character references (``&amp;``, ``&#47;``, ...)."""
    return values.map(lambda v: html.unescape(v) if isinstance(v, str) and "&" in v else v)


def extract_links(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per anchor with an ``href``: ``page_id``, ``pos`` (0-based among
    the page's anchors with an href, in document order) and ``href``.

    Anchors inside comments or scripts are ignored; duplicates are kept and
    relative links are not resolved. ``keep`` names extra page columns to carry.
    """
    cleaned = F.regexp_replace("html", HIDDEN_RE, "")
    tags = F.regexp_extract_all(cleaned, F.lit(ANCHOR_RE), 0)
    with_href = F.filter(tags, lambda t: t.rlike(HREF_RE))
    extra = keep or []
    exploded = pages.select("page_id", *extra, F.posexplode(with_href).alias("pos", "_tag"))
    raw_href = F.concat(*[F.regexp_extract(F.col("_tag"), HREF_RE, i) for i in (1, 2, 3)])
    return exploded.select(
        "page_id", F.col("pos").cast("int").alias("pos"), unescape_entities(raw_href).alias("href"), *extra
    )


def period_link_pattern(trip_type: str, year: str, month: str | None = None) -> str:
    """Regex a monthly file link must match: at least one character before the
    dataset name, nothing after ``.parquet`` but one optional whitespace
    character (Unicode). Arguments are matched literally."""
    m = r"\d{2}" if month is None else re.escape(month)
    return rf"(?U)^.+{re.escape(trip_type)}_{re.escape(year)}-{m}\.parquet\s?\z"


def select_period_links(links: DataFrame, trip_type: str, year: str, month: str | None = None) -> DataFrame:
    """Links naming a dataset's monthly file for a year (and month), with
    surrounding whitespace removed into ``url``. Duplicates are kept."""
    kept = links.where(F.col("href").rlike(period_link_pattern(trip_type, year, month)))
    others = [c for c in links.columns if c not in ("page_id", "pos", "href")]
    return kept.select("page_id", "pos", strip_ws("href").alias("url"), *others)


def filter_links(links: DataFrame, suffix: str = ".parquet", contains: str = "yellow") -> DataFrame:
    """Links ending in ``suffix`` and containing ``contains``, both exact and
    without trimming."""
    href = F.col("href")
    return links.where(href.endswith(suffix)).where(href.contains(contains))


def landing_keys(selected: DataFrame, trip_type: str, keep: list[str] | None = None) -> DataFrame:
    """File name, period file name and landing key of each selected link:
    ``{trip_type}/{text after the file name's last '_'}``. ``keep`` names extra columns to carry."""
    file_name = last_segment("url", "/")
    period = last_segment(file_name, "_")
    return selected.select(
        "page_id",
        "pos",
        "url",
        file_name.alias("file_name"),
        period.alias("period"),
        F.concat(F.lit(trip_type), F.lit("/"), period).alias("key"),
        *(keep or []),
    )


def first_link(selected: DataFrame) -> DataFrame:
    """The first selected link (smallest ``pos``) of each page."""
    return selected.groupBy("page_id").agg(F.min_by("url", "pos").alias("url"))


def latest_link_per_key(keyed: DataFrame) -> DataFrame:
    """One row per landing key: the link from the most recently fetched page
    listing it (ties: larger ``page_id``), last matching anchor on that page.

    A single aggregation keyed by ``key``; ``max_by`` keeps one row per key
    so two tasks never land the same object.
    """
    order = F.struct("fetched_at", "page_id", "pos")
    return keyed.groupBy("key").agg(
        F.max_by(F.struct("url", "page_id"), order).alias("_w")
    ).select("key", F.col("_w.url").alias("url"), F.col("_w.page_id").alias("page_id"))


def offered_files(links: DataFrame, trip_types: list[str]) -> DataFrame:
    """Every monthly file of the datasets that ``links`` (with ``fetched_at``) offer: key,
    dataset, period, and the url and page of the latest offer."""
    names = "|".join(re.escape(t) for t in trip_types)
    pattern = rf"(?U)^.+({names})_([0-9]{{4}}-[0-9]{{2}})\.parquet\s?\z"
    offers = links.where(F.col("href").rlike(pattern)).select(
        F.regexp_extract("href", pattern, 1).alias("trip_type"),
        F.regexp_extract("href", pattern, 2).alias("period"),
        strip_ws("href").alias("url"),
        "page_id",
        F.struct("fetched_at", "page_id", "pos").alias("order"),
    )
    latest = offers.groupBy("trip_type", "period").agg(F.max_by(F.struct("url", "page_id"), "order").alias("latest"))
    key = F.concat("trip_type", F.lit("/"), "period", F.lit(".parquet"))
    return latest.select(key.alias("key"), "trip_type", "period", "latest.url", "latest.page_id")


# Listing links that offer a family's monthly file: family and YYYY-MM.
OFFER_RE = r"^.+/(yellow|green|fhv|fhvhv)_tripdata_(\d{4}-\d{2})\.parquet$"


def listing_coverage(links: DataFrame) -> DataFrame:
    """Per offered (family, period): pages offering it and the first and last
    fetch time of those pages. ``links`` must carry ``fetched_at``."""
    url = strip_ws("href")
    offers = links.select(
        "page_id",
        "fetched_at",
        F.regexp_extract(url, OFFER_RE, 1).alias("family"),
        F.regexp_extract(url, OFFER_RE, 2).alias("period"),
    ).where(F.col("family") != "")
    return offers.groupBy("family", "period").agg(
        F.count_distinct("page_id").alias("n_pages"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
