"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text. A
window (a word or a phrase with its blanks) is compressed with each; one that is shorter
by ``MARGINS`` bytes under the toxic dictionary speaks for toxicity. How many words and
how many phrases of a whole text pass each margin, as a count and as a share, is turned
into a probability by a calibration fitted on labelled documents.

Most text of toxic documents is ordinary, so the toxic dictionary takes the windows
that significantly more toxic than ordinary documents have, all of them. A phrase is
compressed only where the dictionary has one with the same first two words; elsewhere
its words speak for it.

Training reads about ``SAMPLE_DOCUMENTS`` labelled documents of each class; the score
reads every text whole. Defined results: a null or empty text has no window and scores
as the calibration says for none; without any toxic example every score is 0; repeated
rows score alike; conflicting labels of a document count as toxic; columns besides
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .text import blocks, shingle_sets
from .vocabulary import Remembered

SAMPLE_DOCUMENTS = 4000

# Words of the phrases that are windows too.
PHRASES = (2, 3)

ORDINARY_BYTES = 1 << 16

# Standard errors by which a window's share of toxic documents must exceed its share
# of ordinary ones, and the toxic documents it must occur in.
SIGNIFICANCE = 5.5
LEAST_DOCUMENTS = 5

MARGINS = (2, 3, 4, 5)
THRESHOLD = 0.3


def windows(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "surrogatepass").split()


def phrases(words: list[bytes]) -> Iterator[bytes]:
    """All runs of as many words as ``PHRASES`` says."""
    for n in PHRASES:
        yield from map(b" ".join, zip(*(words[i:] for i in range(n))))


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Compresses with a dictionary into frames without headers."""
    bare = zstandard.ZstdCompressionParameters.from_level(
        3, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False, write_dict_id=False
    )
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(content) >= 8 else None
    return zstandard.ZstdCompressor(dict_data=known, compression_params=bare)


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] = ()
    # the first two words of the toxic dictionary's phrases
    starts: frozenset[tuple[bytes, bytes]] = frozenset()

    def scorer(self) -> Remembered:
        """Bytes that the toxic dictionary saves on each window."""
        toxic, ordinary = compressor(self.toxic), compressor(self.ordinary)

        def saved(window: bytes) -> int:
            padded = b" " + window + b" "
            return len(ordinary.compress(padded)) - len(toxic.compress(padded))

        return Remembered(saved)


def features(text: str | None, scorer: Remembered, starts: frozenset[tuple[bytes, bytes]]) -> list[float]:
    """Calibration inputs of a whole text."""
    words = windows(text)
    begins = [i for i, pair in enumerate(zip(words, words[1:])) if pair in starts] if starts else []
    longer = [b" ".join(words[i : i + n]) for i in begins for n in PHRASES if i + n <= len(words)]
    inputs = [1.0, np.log1p(len(words)) / 5]
    for found in (words, longer):
        saved = np.fromiter(map(scorer.__getitem__, found), np.int64, len(found))
        passed = [int((saved >= m).sum()) for m in MARGINS]
        share = [100 * p / (len(words) + 1) for p in passed]
        inputs += [*np.log1p(passed), *np.log1p(share), min(int(saved.max(initial=0)), 8) / 4]
    return inputs


def probability(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))


def calibrate(inputs: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic weights by Newton's method; ``counts`` are the documents each row stands for."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        p = probability(inputs, weights)
        slope = inputs.T @ (counts * (p - toxic)) + weights
        curve = (inputs * (counts * p * (1 - p))[:, None]).T @ inputs + np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


@F.pandas_udf(LongType())
def least_passage(texts: pd.Series) -> pd.Series:
    """The smallest shingle hash of each text, which near copies mostly share."""
    found = [int(s[0].view(np.int64)) if len(s) else 0 for _, raws in blocks(texts.tolist()) for s in shingle_sets(raws)]
    return pd.Series(found, dtype="int64")


def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and ordinary documents (columns toxic, text) each window is."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = windows(text)
            counts[toxic].update({*words, *phrases(words)})
    found = list(counts[0].keys() | counts[1].keys())
    columns = [pa.array(found, pa.binary()), *(pa.array([c[w] for w in found], pa.int64()) for c in counts[::-1])]
    yield pa.RecordBatch.from_arrays(columns, names=["window", "toxic", "ordinary"])


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learns from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1)."""
    marked = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if not sizes.get(1):
        return ToxicityModel(b"", b"")
    rates = {k: min(1.0, sample / n) for k, n in sizes.items()}
    rate = F.when(F.col("toxic") == 1, rates[1]).otherwise(rates.get(0, 0.0))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < rate * 1_000_000)
    # about twice ``sample`` ids at most
    read = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    # near copies of a document are no further evidence for its windows
    apart = read.withColumn("passage", least_passage("text")).dropDuplicates(["toxic", "passage"]).select("toxic", "text")
    counted = apart.mapInArrow(count_windows, "window binary, toxic long, ordinary long")
    counted = counted.groupBy("window").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    found = {r.toxic: r["count"] for r in apart.groupBy("toxic").count().collect()}
    n_toxic, n_ordinary = (max(1.0, float(found.get(k, 0))) for k in (1, 0))
    a, b = F.col("toxic"), F.col("ordinary")
    share = (a + b) / (n_toxic + n_ordinary)
    error = F.sqrt(share * F.greatest(1 - share, F.lit(1e-9)) * (1 / n_toxic + 1 / n_ordinary))
    counted = counted.withColumn("excess", (a / n_toxic - b / n_ordinary) / error)

    def dictionary(found: list) -> bytes:
        """A dictionary of the windows, the first ones last."""
        return b"".join(b" " + bytes(r.window) + b" " for r in found[::-1])

    # a matter of the sample's size, as each is in several of its documents
    significant = (F.col("excess") >= SIGNIFICANCE) & (a >= LEAST_DOCUMENTS)
    typical = counted.where(significant).orderBy(F.desc("excess"), "window").select("window").collect()
    single = F.instr(F.col("window").cast("string"), " ") == 0
    common = counted.where((b >= 2) & single & ~significant).orderBy(F.desc("ordinary"), "window").limit(ORDINARY_BYTES // 3).select("window").collect()
    starts = frozenset(tuple(w[:2]) for r in typical if len(w := bytes(r.window).split(b" ")) > 1)
    model = ToxicityModel(dictionary(typical), dictionary(common)[-ORDINARY_BYTES:], starts=starts)

    def measure(batches):
        scorer = model.scorer()
        for batch in batches:
            inputs = [features(t, scorer, model.starts) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(inputs, pa.list_(pa.float64()))], names=["toxic", "inputs"])

    rows = read.mapInArrow(measure, "toxic int, inputs array<double>").collect()
    if not rows:
        return ToxicityModel(b"", b"")
    marks = np.array([r.toxic for r in rows])
    stands_for = np.array([1 / rates[m] for m in marks.tolist()])
    return replace(model, weights=tuple(calibrate(np.array([r.inputs for r in rows]), marks, stands_for)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (doc_id, text) to (doc_id, score): the probability that a text is toxic."""

    def score(batches):
        scorer, weights = model.scorer(), np.array(model.weights)
        for batch in batches:
            inputs = np.array([features(t.as_py(), scorer, model.starts) for t in batch.column(1)]).reshape(len(batch), -1)
            found = probability(inputs, weights) if len(weights) and len(batch) else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double")


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below the threshold, with all their columns."""

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        if not len(texts) or not model.weights:
            return pd.Series([True] * len(texts))
        scorer = model.scorer()
        return pd.Series(probability(np.array([features(t, scorer, model.starts) for t in texts]), np.array(model.weights)) < threshold)

    return docs.where(clean("text"))


def in_fold(parts: int, fold: int) -> Column:
    """Whether a document belongs to one of ``parts`` folds by its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == fold, F.lit(False))


def document_toxicity(spark, source_dir: str) -> DataFrame:
    """Scores of all documents, learnt from the labels of three folds of four."""
    docs, labels = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = train_toxicity(docs, labels.where(~in_fold(4, 2)))
    return score_toxicity(docs, model).select(
        "doc_id", in_fold(4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
