"""A hierarchical Pitman-Yor language model of words in the context of the word before.

Each context is a restaurant whose customers are the words that followed it. Customers choose
tables by the Chinese restaurant process; a new table orders its dish, a word, from the parent
restaurant, which all contexts share, and whose own new tables order from a uniform choice
among the known words and one for all others. Gibbs sweeps seat the customers anew given
everyone else's tables, and a word's probability is averaged over several seatings.

A text's tokens are its words in lower case and one end, which also precedes its first word.
Counts of word pairs are dealt out by word, so that a word's customers in all contexts, and
every text that needs them, meet in one task. What a sweep needs to know of other tasks is
how many tables each context has. Contexts fall into ``2 ** CLASS_BITS`` classes by hash, so
these totals have a fixed size however many words there are; words that share a class share
a restaurant, and the probabilities of all words in it still add up to 1.

A bucket of words is worked on as a whole: ``spark.sql.shuffle.partitions`` sets their number,
to be chosen so that a bucket's share of the word pairs fits a task.

Defined results: a null or empty text is the end alone; repeated rows and null ids are scored
each on their own; a null id counts as training text; without training text every token has
probability 1; an empty table gives none; columns besides ``doc_id``, ``text`` and the training
flag are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import Workspace
from .text import blocks, mix64, split_words
from .toxicity import in_fold

SWEEPS = 5
KEPT_SWEEPS = 2
ROOT_STRENGTH = 1.0
SEED = 11

CLASS_BITS = 18
END = mix64(np.array([2], np.uint64))[0]

# Tokens that a task packs together.
TOKENS_AT_ONCE = 1_000_000

TOKENS = "batch long, bucket int, pairs binary, places binary, ids array<long>"
SUMS = "batch long, sums binary, ids array<long>"


def pack(*arrays: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, the first bytes of all numbers first."""
    planes = [np.ascontiguousarray(a.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes() for a in arrays]
    return np.array([len(arrays), *map(len, arrays)], np.int64).tobytes() + zstandard.compress(b"".join(planes), 1)


def unpack(payload: bytes) -> list[np.ndarray]:
    sizes = np.frombuffer(payload, np.int64, int(np.frombuffer(payload, np.int64, 1)[0]), 8)
    planes, out, at = np.frombuffer(zstandard.decompress(payload[8 + 8 * len(sizes) :]), np.uint8), [], 0
    for size in sizes.tolist():
        out.append(np.ascontiguousarray(planes[at : at + 8 * size].reshape(8, -1).T).view(np.uint64).ravel())
        at += 8 * size
    return out


def context_class(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - CLASS_BITS)).astype(np.int64)


def token_stream(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of some texts, and each text's number of tokens."""
    words = split_words(raws)
    return np.insert(words.hashes, words.offsets[1:], END), np.diff(words.offsets) + 1


def runs(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal rows begin."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def pack_tokens(tokens: np.ndarray, doc: np.ndarray, trains: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes, bytes]]:
    """For each bucket of words its pairs (words, contexts of each, classes, training counts)
    and where they occur (times, texts). Every text follows an end."""
    before = context_class(np.concatenate(([END], tokens[:-1])))
    order = np.lexsort((doc, before, tokens))
    tokens, before, doc = tokens[order], before[order], doc[order]
    pairs = runs(tokens, before)
    trained = np.add.reduceat(trains[doc], pairs)
    times = np.diff(np.append(pairs, len(tokens)))
    word = runs(tokens[pairs])
    contexts = np.diff(np.append(word, len(pairs)))
    names = tokens[pairs[word]]
    bucket = ((names >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.append(runs(bucket), len(names)).tolist()
    pairs, word = np.append(pairs, len(tokens)), np.append(word, len(before[pairs]))
    for a, b in zip(cuts[:-1], cuts[1:]):
        part = slice(word[a], word[b])
        own = pack(np.diff(names[a:b], prepend=np.uint64(0)), contexts[a:b], before[pairs[part]], trained[part])
        yield int(bucket[a]), own, pack(times[part], doc[pairs[word[a]] : pairs[word[b]]])


def deal_tokens(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Texts (doc_id, trains, text) packed by bucket of the word, and a row with their ids and
    lengths for each batch."""
    batch_id = TaskContext.get().partitionId() << 32
    names = [f.split()[0] for f in TOKENS.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64())]

    def dealt(held: list[tuple[np.ndarray, np.ndarray]], ids: list, trains: list) -> pa.RecordBatch:
        tokens, lengths = (np.concatenate(a) for a in zip(*held))
        doc = np.repeat(np.arange(len(ids)), lengths)
        rows = [(batch_id, None, pack(lengths), None, ids)]
        rows += [(batch_id, *packed, None) for packed in pack_tokens(tokens, doc, np.array(trains, np.int64), buckets)]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    held, ids, trains = [], [], []
    for batch in batches:
        all_ids, flags = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for first, raws in blocks(batch.column(2).to_pylist()):
            held.append(token_stream(raws))
            ids += all_ids[first : first + len(raws)]
            trains += flags[first : first + len(raws)]
            if sum(len(t) for t, _ in held) >= TOKENS_AT_ONCE:
                yield dealt(held, ids, trains)
                held, ids, trains, batch_id = [], [], [], batch_id + 1
    if ids:
        yield dealt(held, ids, trains)


@dataclass
class Pairs:
    """The training pairs of a bucket: its words, and for each pair the place of its word,
    its context's class and its count. Pairs are in order of word and class."""

    words: np.ndarray
    word: np.ndarray
    context: np.ndarray
    count: np.ndarray

    @classmethod
    def read(cls, payload: bytes) -> Pairs:
        steps, contexts, context, count = unpack(payload)
        word = np.repeat(np.arange(len(steps)), contexts.astype(np.int64))
        return cls(np.cumsum(steps, dtype=np.uint64), word, context.astype(np.int64), count.astype(np.int64))


def merge_pairs(tokens: pa.Table) -> pa.Table:
    """The pairs of a bucket, counted over all batches."""
    parts = [Pairs.read(p) for p in tokens["pairs"].to_pylist()]
    words = np.concatenate([p.words[p.word][p.count > 0] for p in parts])
    context, count = (np.concatenate([getattr(p, f)[p.count > 0] for p in parts]) for f in ("context", "count"))
    order = np.lexsort((context, words))
    words, context, count = words[order], context[order], count[order]
    first = runs(words, context)
    word = runs(words[first])
    steps = np.diff(words[first][word], prepend=np.uint64(0))
    total = np.add.reduceat(count, first) if len(first) else count
    packed = pack(steps, np.diff(np.append(word, len(first))), context[first], total)
    return pa.table({"bucket": tokens["bucket"][:1], "pairs": pa.array([packed], pa.binary())})


@dataclass
class Totals:
    """What all tasks share of a seating: customers and tables of each context, the tables of
    the parent restaurant, and each level's discount and strength."""

    customers: np.ndarray
    tables: np.ndarray
    parent_tables: float
    distinct: int
    discount: float
    parent_discount: float
    strength: float

    def parent(self, served: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """The parent restaurant's probabilities of words that it has served so often."""
        opening = (ROOT_STRENGTH + self.parent_discount * self.parent_tables) / (self.distinct + 1)
        return (served - self.parent_discount * tables + opening) / (ROOT_STRENGTH + self.tables.sum())

    def opening(self, context: np.ndarray) -> np.ndarray:
        """The weight of a new table in a context."""
        return self.strength + self.discount * self.tables[context]


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables that the customers of each dish take, seated in turn; ``opening`` is the
    weight of a new table. Many customers are seated in steps of a sixteenth."""
    tables, seated = (customers > 0).astype(float), (customers > 0).astype(float)
    active = np.flatnonzero(customers > seated)
    while len(active):
        have, n = tables[active], seated[active]
        step = np.minimum(np.maximum(1, n // 16), customers[active] - n)
        chance = opening[active] / (opening[active] + n - discount * have)
        tables[active] += random.binomial(step.astype(np.int64), np.clip(chance, 0, 1))
        seated[active] += step
        active = active[customers[active] > seated[active]]
    return tables


def seatings(pairs: Pairs, history: list[Totals]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The tables of each pair, and those of each word in the parent restaurant, in every
    sweep so far and the next. At first everyone has a table alone."""
    random = np.random.default_rng([SEED, int(pairs.words[0] >> np.uint64(1)) if len(pairs.words) else 0])
    tables = pairs.count.astype(float)
    above = np.bincount(pairs.word, tables, len(pairs.words))
    yield tables, above
    for totals in history:
        shares = totals.parent(np.bincount(pairs.word, tables, len(pairs.words)), above)
        tables = seat(pairs.count, totals.opening(pairs.context) * shares[pairs.word], totals.discount, random)
        served = np.bincount(pairs.word, tables, len(pairs.words))
        opening = (ROOT_STRENGTH + totals.parent_discount * totals.parent_tables) / (totals.distinct + 1)
        above = seat(served, np.full(len(served), opening), totals.parent_discount, random)
        yield tables, above


FIGURES = ("parent_tables", "distinct", "once", "twice", "words_once", "words_twice")


def count_tables(batches: Iterator[pa.RecordBatch], history: list[Totals]) -> Iterator[pa.RecordBatch]:
    """Customers and tables of each class of contexts after the next sweep, and, in a row
    without a class, the figures that tell the discounts."""
    size = 1 << CLASS_BITS
    customers, tables, figures = np.zeros(size), np.zeros(size), np.zeros(len(FIGURES))
    for batch in batches:
        for payload in batch.column(0).to_pylist():
            pairs = Pairs.read(payload)
            for seated, above in seatings(pairs, history):
                pass
            customers += np.bincount(pairs.context, pairs.count, size)
            tables += np.bincount(pairs.context, seated, size)
            count = np.bincount(pairs.word, pairs.count, len(pairs.words))
            seen = [(c == n).sum() for c in (pairs.count, count) for n in (1, 2)]
            figures += [above.sum(), len(pairs.words), *seen]
    step = size >> 4
    rows = [(i, np.stack([customers, tables])[:, i * step : (i + 1) * step].astype(np.int64)) for i in range(16)]
    rows = [(i, pack(*part)) for i, part in rows] + [(-1, pack(figures, figures))]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["part", "held"])


def add_up(parts: pa.Table) -> pa.Table:
    held = [np.stack(unpack(p)) for p in parts["held"].to_pylist()]
    return pa.table({"part": parts["part"][:1], "held": [pack(*np.sum(held, axis=0))]})


def digamma(x: np.ndarray | float) -> np.ndarray | float:
    """The derivative of the logarithm of the gamma function, for ``x`` of 1 or more."""
    y = x + 3.0
    return np.log(y) - 1 / (2 * y) - 1 / (12 * y * y) - 1 / x - 1 / (x + 1) - 1 / (x + 2)


def fit_strength(customers: np.ndarray, tables: np.ndarray, discount: float, strength: float) -> float:
    """The strength under which so many tables are to be expected, by the usual auxiliary
    variables for each context and table, in their means."""
    many = customers > 1
    customers, tables = customers[many], tables[many]
    for _ in range(50):
        opened = strength / discount * (digamma(strength / discount + tables) - digamma(strength / discount + 1.0))
        spread = digamma(strength + customers) - digamma(strength + 1.0)
        strength = float((1 + opened.sum()) / (1 + spread.sum()))
    return max(strength, discount)


def discount_of(once: float, twice: float) -> float:
    return min(0.95, max(0.05, once / max(1.0, once + 2 * twice)))


def share(pairs: DataFrame, history: list[Totals]) -> Callable[[], list[Totals]]:
    """Sends totals to all tasks, as plain arrays, and returns what reads them there."""
    sent = pairs.sparkSession.sparkContext.broadcast([vars(totals) for totals in history])
    return lambda: [Totals(**fields) for fields in sent.value]


def next_totals(pairs: DataFrame, history: list[Totals]) -> Totals:
    """One more sweep over all buckets, and what it leads to."""
    shared = share(pairs, history)
    found = pairs.select("pairs").mapInArrow(lambda b: count_tables(b, shared()), "part long, held binary")
    held = {r.part: unpack(r.held) for r in found.groupBy("part").applyInArrow(add_up, "part long, held binary").collect()}
    figures = dict(zip(FIGURES, held.pop(-1)[0].astype(float))) if held else dict.fromkeys(FIGURES, 0.0)
    customers, tables = np.hstack([held[i] for i in range(16)]).astype(float) if held else np.zeros((2, 1 << CLASS_BITS))
    discount = discount_of(figures["once"], figures["twice"])
    strength = fit_strength(customers, tables, discount, history[-1].strength if history else 100.0)
    parent_discount = discount_of(figures["words_once"], figures["words_twice"])
    return Totals(customers, tables, figures["parent_tables"], int(figures["distinct"]), discount, parent_discount, strength)


class Bucket:
    """Scores of a bucket's words in any context."""

    def __init__(self, pairs: Pairs, history: list[Totals]):
        self.pairs, self.kept = pairs, history[-KEPT_SWEEPS:]
        self.count = np.append(np.bincount(pairs.word, pairs.count, len(pairs.words)), 0)
        self.key = pairs.word << CLASS_BITS | pairs.context
        self.states = []
        states = list(seatings(pairs, history[:-1]))[-KEPT_SWEEPS:]
        for totals, (tables, above) in zip(self.kept, states):
            shares = totals.parent(np.append(np.bincount(pairs.word, tables, len(pairs.words)), 0), np.append(above, 0))
            self.states.append((np.append(pairs.count - totals.discount * tables, 0), shares))

    def find(self, words: np.ndarray) -> np.ndarray:
        """The places of words, the last place for unknown ones."""
        if not len(self.pairs.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.pairs.words, words), len(self.pairs.words) - 1)
        return np.where(self.pairs.words[at] == words, at, len(self.pairs.words))

    def chances(self, word: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Probabilities of words, given by place, after a context of each class."""
        key = word << CLASS_BITS | context
        at = np.searchsorted(self.key, key)
        at = np.where(np.append(self.key, -1)[at] == key, at, len(self.key))
        total = np.zeros(len(key))
        for totals, (own, shares) in zip(self.kept, self.states):
            total += (own[at] + totals.opening(context) * shares[word]) / (totals.strength + totals.customers[context])
        return total / len(self.kept)


def score_tokens(batches: Iterator[pa.RecordBatch], history: list[Totals]) -> Iterator[pa.RecordBatch]:
    """What each bucket adds to the texts of each batch. Rows (bucket, batch, pairs, places)
    come in order; a bucket's training pairs come first, without a batch."""
    at, bucket = None, None
    for batch in batches:
        out = []
        for number, batch_id, packed, places in zip(*(c.to_pylist() for c in batch.columns)):
            if number != at:
                none = np.empty(0, np.int64)
                at = number
                bucket = Bucket(Pairs.read(packed) if batch_id is None else Pairs(none.astype(np.uint64), none, none, none), history)
            if batch_id is None:
                continue
            asked = Pairs.read(packed)
            times, docs = (a.astype(np.int64) for a in unpack(places))
            word = bucket.find(asked.words)[asked.word]
            count = bucket.count[word]
            values = [count > 0, np.log10(count + 0.1), np.log10(bucket.chances(word, asked.context))]
            sums = np.stack([np.bincount(docs, np.repeat(v, times)) for v in values])
            out.append((batch_id, sums.tobytes()))
        ids, sums = zip(*out) if out else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sums, pa.binary())], names=["batch", "sums"])


def sum_texts(parts: pa.Table) -> pa.Table:
    """The texts of a batch with the sums of all buckets."""
    rows = parts.to_pylist()
    [(ids, lengths)] = [(r["ids"], unpack(r["sums"])[0].astype(np.int64)) for r in rows if r["ids"] is not None]
    total = np.zeros((3, len(ids)))
    for row in rows:
        if row["ids"] is None:
            sums = np.frombuffer(row["sums"]).reshape(3, -1)
            total[:, : sums.shape[1]] += sums
    known = pa.array(total[0].round().astype(np.int64))
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_tokens": lengths, "n_known": known, "base": total[1], "score": total[2]})


def score_texts(docs: DataFrame, trains: Column) -> DataFrame:
    """``docs`` (doc_id, text) to (doc_id, n_tokens, n_known, train_tokens, base_score,
    score): log10 probabilities under the unigram baseline and the model, both learnt from
    the rows for which ``trains`` holds."""
    spark = docs.sparkSession
    work, parts = Workspace(spark, "language-model"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(trains, F.lit(True)).cast("int"), F.col("text").cast("string"))
    tokens = work.keep(rows.mapInArrow(lambda b: deal_tokens(b, parts), TOKENS), "tokens")
    dealt = tokens.where("bucket is not null")
    pairs = work.keep(dealt.select("bucket", "pairs").groupBy("bucket").applyInArrow(merge_pairs, "bucket int, pairs binary"), "pairs")
    history = []
    for _ in range(SWEEPS):
        history.append(next_totals(pairs, history))
    total, distinct = int(history[-1].customers.sum()), history[-1].distinct

    shared = share(pairs, history)
    nothing = F.lit(None)
    asked = pairs.select("bucket", nothing.cast("long").alias("batch"), "pairs", nothing.cast("binary").alias("places"))
    asked = asked.union(dealt.select("bucket", "batch", "pairs", "places")).repartition(parts, "bucket").sortWithinPartitions("bucket", "batch")
    sums = asked.mapInArrow(lambda b: score_tokens(b, shared()), "batch long, sums binary")
    texts = tokens.where("bucket is null").select("batch", F.col("pairs").alias("sums"), "ids")
    parts_of_texts = sums.select("batch", "sums", nothing.cast("array<long>").alias("ids")).union(texts).groupBy("batch")
    found = parts_of_texts.applyInArrow(sum_texts, "doc_id long, n_tokens long, n_known long, base double, score double")
    whole = float(np.log10(total + 0.1 * (distinct + 1)))
    return found.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * whole).alias("base_score"), "score",
    )


def scored_documents(spark, source_dir: str) -> DataFrame:
    """Scores of all documents, learnt from nine folds of ten."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = score_texts(docs, ~in_fold(10, 0))
    return found.select("doc_id", in_fold(10, 0).alias("held_out"), *found.columns[1:])
