"""Removes passages that occurred before, in the same text or another.

A window is ``WINDOW`` consecutive words. A word goes if any window over it has the same
words as one that starts earlier: in a row with a smaller id, or farther ahead in the same
text. What is removed are thus the maximal spans beyond the length threshold.

The reference for these matches is the corpus itself, so it is held in shards, and each
shard's suffix automaton meets only the text that can match it:

1. The *anchor* of a window is the run of ``ANCHOR`` words in it with the least hash.
   Equal windows have equal anchors. Consecutive windows mostly share theirs; together
   they are a *stretch* of text. Stretches whose anchor occurs once cannot match.
2. Equal stretches are reduced to the earliest. Of the later ones every window is known.
3. What is left differs but shares an anchor. These stretches are divided into shards by
   anchor. Each shard is built into a suffix automaton, in order of occurrence, and its
   stretches are streamed through it: wherever the longest match reaches the threshold, the
   automaton tells where those words occurred first.
4. An anchor common to more than ``SHARD_STRETCHES`` different stretches, such as a phrase in
   every page's footer, would overfill its shard. Its windows are grouped by digest.

Defined results: null and empty texts have no words and keep none; texts shorter than a window
are kept whole; rows without an id come first; of different texts with one id the order is
fixed but arbitrary; rows equal in id and text count as one and get the same result; an
empty table gives an empty one; columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .membership import is_member, share_members
from .storage import Workspace
from .text import Words, blocks, rolled_hashes, split_words

WINDOW = 20
ANCHOR = 8
SHARD_STRETCHES = 1000

MEMBER_BITS = 28
CHANGED_BITS = 26


def find_stretches(words: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of a block of texts: the hash of the anchor, the first window's first word,
    and the number of windows."""
    n, width = len(words.hashes), window - anchor + 1
    if n < window:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    runs = rolled_hashes(words.hashes, anchor)
    # the least hash of each window, the earliest of equal ones, by doubling the reach
    least = (runs & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(runs), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(place), bool)
    for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        inside[a : max(a, b - window + 1)] = True
    at = np.flatnonzero(inside)
    if not len(at):
        return np.empty(0, np.uint64), at, at
    new = np.concatenate(([True], (place[at[1:]] != place[at[:-1]]) | (at[1:] != at[:-1] + 1)))
    first = np.flatnonzero(new)
    return runs[place[at[first]]], at[first], np.diff(np.concatenate((first, [len(at)])))


def count_anchors(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_stretches(split_words(raws, lower=False), window, anchor)[0] for _, raws in blocks(batch.column(0).to_pylist())]
        values, n = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], names=["anchor", "n"])


STRETCHES = "anchor long, words string, id long, tag long, start long"


def list_stretches(batches: Iterator[pa.RecordBatch], repeated: np.ndarray, window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """The stretches (columns id, tag, text) whose anchor may occur elsewhere too."""
    for batch in batches:
        for begin, raws in blocks(batch.column(2).to_pylist()):
            words = split_words(raws, lower=False)
            anchors, first, n = find_stretches(words, window, anchor)
            kept = is_member(repeated, anchors)
            anchors, first, n = anchors[kept], first[kept], n[kept]
            held = words.data.tobytes()
            spans = zip(words.starts[first].tolist(), words.ends[first + n + window - 2].tolist())
            texts = [b" ".join(held[a:b].split()) for a, b in spans]
            owner = np.searchsorted(words.offsets, first, side="right") - 1
            rows = pa.array(owner + begin)
            columns = [pa.array(anchors.view(np.int64)), pa.array(texts, pa.binary()).cast(pa.string())]
            columns += [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(first - words.offsets[owner])]
            yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in STRETCHES.split(", ")])


class SuffixAutomaton:
    """All runs of words of some texts, each with the place where it first ended.

    Texts are added in order; a place is a pair of the text's number and a position."""

    def __init__(self):
        self.onward: list[dict[str, int]] = [{}]
        self.length, self.shorter, self.place = [0], [-1], [(-1, -1)]

    def _state(self, onward: dict[str, int], length: int, shorter: int, place: tuple[int, int]) -> int:
        self.onward.append(onward)
        self.length.append(length)
        self.shorter.append(shorter)
        self.place.append(place)
        return len(self.length) - 1

    def _step(self, state: int, word: str) -> int:
        """Where ``word`` leads, after splitting off a state for runs no longer than those
        of ``state`` with that word."""
        into = self.onward[state][word]
        if self.length[into] == self.length[state] + 1:
            return into
        split = self._state(dict(self.onward[into]), self.length[state] + 1, self.shorter[into], self.place[into])
        self.shorter[into] = split
        while state >= 0 and self.onward[state].get(word) == into:
            self.onward[state][word] = split
            state = self.shorter[state]
        return split

    def add(self, number: int, words: list[str]) -> None:
        last = 0
        for i, word in enumerate(words):
            if word in self.onward[last]:
                last = self._step(last, word)
                continue
            new, state = self._state({}, self.length[last] + 1, 0, (number, i)), last
            while state >= 0 and word not in self.onward[state]:
                self.onward[state][word] = new
                state = self.shorter[state]
            if state >= 0:
                self.shorter[new] = self._step(state, word)
            last = new

    def first_places(self, words: list[str], window: int) -> Iterator[tuple[int, int] | None]:
        """For each word, where the ``window`` words up to it first ended, or None where the
        longest match is shorter."""
        state, matched = 0, 0
        for word in words:
            while state and word not in self.onward[state]:
                state = self.shorter[state]
                matched = self.length[state]
            if word in self.onward[state]:
                state, matched = self.onward[state][word], matched + 1
            while state and self.length[self.shorter[state]] >= window:
                state = self.shorter[state]
                matched = self.length[state]
            yield self.place[state] if matched >= window else None


def new_windows(shard: pa.Table, window: int) -> pa.Table:
    """Of a shard's stretches (id, tag, start, words), the windows that did not occur before."""
    order = shard.sort_by([("id", "ascending"), ("tag", "ascending"), ("start", "ascending")])
    texts = [words.split(" ") for words in order["words"].to_pylist()]
    reference = SuffixAutomaton()
    for number, words in enumerate(texts):
        reference.add(number, words)
    rows, starts = [], []
    for number, words in enumerate(texts):
        for i, place in enumerate(reference.first_places(words, window)):
            if place == (number, i):
                rows.append(number)
                starts.append(i - window + 1)
    own = order.select(["id", "tag", "start"]).take(pa.array(rows, pa.int64()))
    start = pa.array(own["start"].to_numpy() + np.array(starts, np.int64))
    return pa.table({"id": own["id"], "tag": own["tag"], "start": start, "n": pa.array(np.ones(len(rows), np.int64))})


def find_new(firsts: DataFrame, work: Workspace, window: int, most: int) -> DataFrame:
    """Runs of windows (id, tag, start, n) that did not occur before, of the earliest of
    equal stretches (anchor, words, id, tag, start)."""
    sizes = work.keep(firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "sizes")
    windows = (F.size(F.split("words", " ")) - (window - 1)).cast("long")
    alone = firsts.join(sizes, "anchor", "left_anti").select("id", "tag", "start", windows.alias("n"))
    mixed = firsts.join(sizes, "anchor")
    shards = int(sizes.where(F.col("size") <= most).agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]) // most + 1

    def compare(shard: pa.Table) -> pa.Table:
        return new_windows(shard, window)

    small = mixed.where(F.col("size") <= most).withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    small = small.select("shard", "id", "tag", "start", "words").groupBy("shard").applyInArrow(compare, "id long, tag long, start long, n long")
    each = F.explode(F.sequence(F.lit(0), windows.cast("int") - 1)).alias("i")
    large = mixed.where(F.col("size") > most).select("id", "tag", "start", F.split("words", " ").alias("words"), each)
    digest = F.unhex(F.md5(F.array_join(F.slice("words", F.col("i") + 1, window), " ")))
    large = large.groupBy(digest.alias("digest")).agg(F.min(F.struct("id", "tag", (F.col("start") + F.col("i")).alias("start"))).alias("at"))
    return alone.union(small).union(large.select("at.id", "at.tag", "at.start", F.lit(1).cast("long").alias("n")))


def keep_new_words(text: str | None, marks: list[dict] | None, window: int) -> tuple[int, str]:
    """The number of a text's words, and those left after its known windows are gone.
    ``marks`` are runs of windows (start, n, new); windows without a mark are new."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if marks:
        known = np.zeros(len(words) + 1, bool)
        for new in (False, True):
            for m in marks:
                if m["new"] is new:
                    known[m["start"] : m["start"] + m["n"]] = not new
        starts = np.flatnonzero(known)
        depth = np.zeros(len(words) + window + 1, np.int64)
        depth[starts] += 1
        depth[starts + window] -= 1
        gone = np.cumsum(depth)[: len(words)] > 0
        return len(words), b" ".join(w for w, g in zip(words, gone.tolist()) if not g).decode("utf-8", "surrogatepass")
    return len(words), b" ".join(words).decode("utf-8", "surrogatepass")


def without_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, most: int = SHARD_STRETCHES) -> DataFrame:
    """``docs`` (doc_id, text) to (doc_id, n_words, kept): each text's number of words and
    those that are left, joined by one space."""
    work = Workspace(docs.sparkSession, "repeats")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("tag", F.xxhash64("text"))
    docs = docs.withColumn("id", F.coalesce("doc_id", F.lit(-(2**63)).cast("long")))
    anchors = docs.select("text").mapInArrow(lambda b: count_anchors(b, window, anchor), "anchor long, n long")
    anchors = anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    repeated = share_members(anchors.select("anchor"), MEMBER_BITS)
    listed = docs.select("id", "tag", "text").mapInArrow(lambda b: list_stretches(b, repeated.value, window, anchor), STRETCHES)
    listed = work.keep(listed, "stretches")
    firsts = listed.groupBy("anchor", "words").agg(F.min(F.struct("id", "tag", "start")).alias("at"))
    firsts = work.keep(firsts.select("anchor", "words", "at.*"), "firsts")
    new = find_new(firsts, work, window, most).withColumn("new", F.lit(True))
    windows = (F.size(F.split("words", " ")) - (window - 1)).cast("long")
    marks = listed.select("id", "tag", "start", windows.alias("n"), F.lit(False).alias("new")).union(new)
    known = F.sum(F.when(F.col("new"), -F.col("n")).otherwise(F.col("n")))
    marks = marks.groupBy("id", "tag").agg(known.alias("known"), F.collect_list(F.struct("start", "n", "new")).alias("marks"))
    marks = work.keep(marks.where("known > 0").select("id", "tag", "marks"), "marks")
    changed = share_members(marks.select("tag"), CHANGED_BITS)

    @F.pandas_udf("boolean")
    def may_change(tag: pd.Series) -> pd.Series:
        return pd.Series(is_member(changed.value, tag.to_numpy().view(np.uint64)))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [keep_new_words(t, m, window) for t, m in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            counts, texts = zip(*kept) if kept else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(texts, pa.string())], names=["doc_id", "n_words", "kept"])

    # only texts that lose words travel to their marks
    docs = docs.withColumn("changes", may_change("tag"))
    marked = docs.where("changes").join(marks, ["id", "tag"], "left").select("doc_id", "text", "marks")
    whole = docs.where("not changes").select("doc_id", "text", F.lit(None).cast(marks.schema["marks"].dataType).alias("marks"))
    return marked.union(whole).mapInArrow(finish, "doc_id long, n_words long, kept string")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of all documents: words before and removed, and a digest of the rest."""
    left = without_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    n_kept = F.when(F.col("kept") == "", 0).otherwise(F.size(F.split("kept", " "))).cast("long")
    return left.select("doc_id", "n_words", (F.col("n_words") - n_kept).alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
