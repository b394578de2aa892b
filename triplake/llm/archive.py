"""WARC derivatives: a metadata and a plain-text conversion record for each response.

Both records name the response they refer to, its target and its payload's digest, and
the metadata record keeps the source's headers. Record ids are derived from what a record
holds, so a repeated run gives the same ones.

Input rows are responses: ``page_id``, ``url``, ``html``, and optionally ``record_id``,
``date`` (a WARC date) and ``headers`` (a string of HTTP header lines). Without them the
id is derived from the row, the date is ``UNDATED``, and there are no headers. Defined
results: a null page is an empty payload with an empty conversion; a null url is an empty
target; repeated rows give the same records again; an empty table gives none.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDATED = "1970-01-01T00:00:00Z"

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
BREAKS = re.compile(r"<(?:/?(?:p|div|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|blockquote|pre|title)|br|hr)\b[^>]*>", re.I)
TAGS = re.compile(r"</?[a-zA-Z!?][^>]*>")
TITLE = re.compile(r"<title\b[^>]*>", re.I)
TITLE_END = re.compile(r"</title", re.I)

RECORD_SCHEMA = "page_id long, type string, record_id string, refers_to string, target_uri string, source_digest string, block_digest string, text string, record binary"


def without_tags(page: str) -> str:
    """The page with block tags as line breaks and without the others. Nothing after the last
    ``>`` can be a tag; leaving that out keeps the time in proportion to the length."""
    end = page.rfind(">") + 1
    return TAGS.sub("", BREAKS.sub("\n", page[:end])) + page[end:]


def title_of(page: str) -> str:
    """What the first title element holds; without an end it holds nothing."""
    begin = TITLE.search(page, 0, page.rfind(">") + 1)
    end = begin and TITLE_END.search(page, begin.end())
    return one_line(html.unescape(TAGS.sub("", page[begin.end() : end.start()]))) if end else ""


def plain_text(page: str) -> str:
    """Visible text, a line per block element, without blank lines."""
    shown = html.unescape(without_tags(re.sub(r"\s+", " ", HIDDEN.sub(" ", page))))
    return "\n".join(filter(None, (" ".join(line.split()) for line in shown.split("\n"))))


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def one_line(value: str) -> str:
    return " ".join(value.split())


def warc_record(fields: dict[str, str], block: bytes) -> bytes:
    """One WARC 1.1 record."""
    lines = ["WARC/1.1", *(f"{k}: {one_line(v)}" for k, v in fields.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def derive(page_id: int | None, url: str, page: str, record_id: str | None, date: str | None, headers: str | None) -> Iterator[tuple]:
    """The metadata and the conversion record of one response."""
    payload = page.encode("utf-8", "surrogatepass")
    source = digest(payload)
    refers_to = record_id or f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {source}')}>"
    about = {
        "title": title_of(page),
        "source-payload-digest": source,
        "source-length": str(len(payload)),
        **{f"source-header-{k.strip().lower()}": one_line(v) for k, _, v in (h.partition(":") for h in (headers or "").splitlines()) if k.strip()},
    }
    metadata = "".join(f"{k}: {v}\r\n" for k, v in about.items())
    kinds = (("metadata", "application/warc-fields", metadata), ("conversion", "text/plain; charset=utf-8", plain_text(page)))
    for kind, content_type, text in kinds:
        block = text.encode("utf-8", "surrogatepass")
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind} {digest(block)}')}>"
        fields = {
            "WARC-Type": kind,
            "WARC-Record-ID": own,
            "WARC-Date": date or UNDATED,
            "WARC-Target-URI": url,
            "WARC-Refers-To": refers_to,
            "WARC-Block-Digest": digest(block),
            "Content-Type": content_type,
        }
        yield page_id, kind, own, refers_to, url, source, digest(block), text, warc_record(fields, block)


def derive_records(responses: DataFrame) -> DataFrame:
    """Two linked records for each response."""
    given = [F.col(c).cast("string") if c in responses.columns else F.lit(None).cast("string") for c in ("record_id", "date", "headers")]
    rows = responses.select(F.col("page_id").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("url", "html")), *given)
    rows = rows.toDF("page_id", "url", "html", "record_id", "date", "headers")
    names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
    types = [pa.int64(), *[pa.string()] * 7, pa.binary()]

    def records(batches):
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                made = [r for row in zip(*(c.to_pylist() for c in part.columns)) for r in derive(*row)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), types)], names=names)

    return rows.mapInArrow(records, RECORD_SCHEMA)


def page_derivatives(spark, source_dir: str) -> DataFrame:
    """Metadata and conversion records of all pages."""
    return derive_records(spark.read.parquet(f"{source_dir}/pages.parquet"))
