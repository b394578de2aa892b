"""Personal data and secrets in texts: fixed rules plus a learnt span classifier.

E-mail addresses, network addresses, payment cards and phone numbers have exact rules.
For other identifiers (keys, tokens, account codes) there are no marked examples, so
several weak labelers vote on every candidate: a regular expression, a gazetteer of words
that announce a secret, the context, and how random the characters look. Expectation
maximisation over the counts of vote patterns of all documents estimates how reliable each
labeler is; the resulting probabilities train a logistic classifier on features of the
span, which then decides. Only pattern counts reach the driver, and their number is fixed.

Positions are code points, the end exclusive. Defined results: a null or empty text has no
span; repeated rows and null ids are kept; an empty table gives none; without candidates no
learnt span is added; columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LEARNT = "secret"

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
NETWORK = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DIGIT = re.compile("[0-9]")
CANDIDATE = re.compile(r"[A-Za-z0-9_+/=.-]{8,}")

# Words that announce a key, credential or account.
ANNOUNCING = re.compile(r"\b(account|api|auth|bearer|credential|iban|key|login|passport|passwd|password|pwd|secret|ssn|token)\b", re.I)
KEY_SHAPE = re.compile(r"[0-9a-f]{32,}|[0-9A-F]{32,}|[A-Za-z0-9+/_-]{24,}=*|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
ASSIGNED = re.compile(r"[=:]\s*[\"']?\Z")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """The payment card checksum."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """From every ``@`` backwards, so that long runs of letters are read once."""
    done = 0
    for at in re.finditer("@", text):
        domain = DOMAIN.match(text, at.start())
        if domain and at.start() >= done:
            start = at.start()
            while start > done and LOCAL.match(text[start - 1]):
                start -= 1
            if start < at.start():
                done = domain.end()
                yield start, done


def rule_spans(text: str) -> list[Span]:
    """What the fixed rules find, by kind and then start."""
    found = [("email", *s) for s in emails(text)] if "@" in text else []
    if not DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in NETWORK.finditer(text) if all(len(p) < 4 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split(".")))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return found


def candidates(text: str, known: list[Span]) -> Iterator[tuple[int, int, tuple[int, ...], tuple[int, ...]]]:
    """Other spans with a digit: position, the labelers' votes (1, 0, or -1 for none),
    and the classifier's features."""
    for m in CANDIDATE.finditer(text) if DIGIT.search(text) else ():
        start, end = m.span()
        if not DIGIT.search(m[0]) or any(start < e and s < end for _, s, e in known):
            continue
        span, before = m[0], text[max(0, start - 24) : start]
        letters = sum(c.isalpha() for c in span)
        variety = len(set(span)) / min(len(span), 16)
        announced, assigned = bool(ANNOUNCING.search(before)), bool(ASSIGNED.search(before))
        votes = (
            1 if KEY_SHAPE.fullmatch(span) else 0,
            1 if announced else -1,
            1 if assigned else 0 if before[-1:].isspace() else -1,
            1 if variety > 0.6 and letters and letters < len(span) else 0,
        )
        size = min(len(span) // 8, 5)
        share = min(4 * (len(span) - letters) // len(span), 3)
        features = (*(int(size == i) for i in range(1, 6)), *(int(share == i) for i in range(4)), int(announced), int(assigned), int(variety > 0.6))
        yield start, end, votes, features


def estimate_votes(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The probability that candidates of each vote pattern are secrets, by expectation
    maximisation over the labelers' reliabilities."""
    belief = np.clip((votes == 1).mean(axis=1), 0.05, 0.95)
    for _ in range(100):
        log_odds = np.log((counts @ belief + 1) / (counts @ (1 - belief) + 1)) * np.ones(len(votes))
        for v in votes.T:
            for said in (0, 1):
                chosen, spoke = v == said, v >= 0
                right = (counts[chosen] @ belief[chosen] + 1) / (counts[spoke] @ belief[spoke] + 2)
                wrong = (counts[chosen] @ (1 - belief[chosen]) + 1) / (counts[spoke] @ (1 - belief[spoke]) + 2)
                log_odds += chosen * np.log(right / wrong)
        belief = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return belief


@dataclass(frozen=True)
class SpanClassifier:
    weights: tuple[float, ...] = ()

    def accepts(self, features: tuple[int, ...]) -> bool:
        return bool(self.weights) and self.weights[0] + np.dot(self.weights[1:], features) > 0


def train_spans(docs: DataFrame) -> SpanClassifier:
    """Learns from the candidates of all documents."""

    def count(batches):
        seen = Counter()
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or ""
                seen.update((v, f) for _, _, v, f in candidates(text, rule_spans(text)))
        rows = [(list(v), list(f), n) for (v, f), n in seen.items()]
        columns, types = list(zip(*rows)) or [[]] * 3, [pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["votes", "features", "n"])

    text = docs.select(F.col("text").cast("string").alias("text"))
    found = text.mapInArrow(count, "votes array<int>, features array<int>, n long")
    rows = found.groupBy("votes", "features").agg(F.sum("n").alias("n")).orderBy("votes", "features").collect()
    if not rows:
        return SpanClassifier()
    counts = np.array([r.n for r in rows], float)
    belief = estimate_votes(np.array([r.votes for r in rows]), counts)
    inputs = np.array([[1, *r.features] for r in rows], float)
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = (inputs * (counts * p * (1 - p))[:, None]).T @ inputs + np.eye(len(weights))
        weights -= np.linalg.solve(curve, inputs.T @ (counts * (p - belief)) + weights)
    return SpanClassifier(tuple(weights.tolist()))


def all_spans(text: str, classifier: SpanClassifier) -> list[Span]:
    known = rule_spans(text)
    return known + [(LEARNT, a, b) for a, b, _, features in candidates(text, known) if classifier.accepts(features)]


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """``docs`` (doc_id, text) to (doc_id, spans): kind, start and end of each span."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(batches):
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in all_spans(t.as_py() or "", classifier)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], names=["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(find, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def masked(text: Column, classifier: SpanClassifier) -> Column:
    """The text with every span replaced by its kind in brackets; null stays null."""

    def mask(value: str | None) -> str | None:
        done, out = 0, []
        for kind, start, end in sorted(all_spans(value or "", classifier), key=lambda s: (s[1], -s[2])):
            if start >= done:
                out += [value[done:start], f"[{kind.upper()}]"]
            done = max(done, end)
        return "".join([*out, value[done:]]) if out else value

    @F.pandas_udf("string")
    def mask_all(texts: pd.Series) -> pd.Series:
        return texts.map(mask, na_action="ignore")

    return mask_all(text)


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark, source_dir: str) -> DataFrame:
    """Counts and positions of personal data in all documents."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = find_personal_data(docs, train_spans(docs))
    by_rule = F.filter("spans", lambda s: s["kind"] != LEARNT)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
