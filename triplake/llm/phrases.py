"""Phrases that occur together more often than their parts would by chance.

Texts are paths through a graph whose nodes are phrases one word shorter than the longest,
and whose edges are phrases of ``LONGEST`` words. Only the edges are counted. A shorter
phrase occurs once for each edge that begins with it, and once for each piece of text that
ends too soon for such an edge; those shorter ends are counted with the edges. A node with
a single way on occurs as often as the phrase that the way leads to: such unary paths are
compacted to their longest phrase.

Only frequent phrases are wanted, and all runs of words in them are frequent too. Passes over
the texts find the frequent words, pairs and triples, each from those before; elsewhere a
piece ends for the purpose of counting. These sets have a fixed size in each task (see
``membership``); what they let through too much is dropped after exact counting.

Edges are counted by names of 64 bits, so a phrase that many tasks meet is written out only
once: from the text with the smallest place among those that have it.

Defined results: null texts are empty; a null language is ``und``; repeated rows count each
time; equal scores are ordered by count and then by phrase; without frequent phrases, or
rows, the result is empty; columns besides ``text`` and ``lang`` are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .membership import is_member, share_members
from .storage import Workspace
from .text import Words, blocks, mix64, rolled_hashes, split_words

LONGEST = 5
LEAST_COUNT = 100
REPORTED = 2000

# Bytes that end a piece of text, and those that end a word.
BREAKS = b".,;:!?\n\v\f\r"
GAPS = BREAKS + b" \t"

# Runs of up to so many words are counted by hash before whole phrases are.
COUNTED = 3
HASH_BITS = 40
MEMBER_BITS = 26
BUCKETS_PER_PARTITION = 4

# A text's place is a hash of so many bits.
PLACE_BITS = 32


def language_seed(lang: str) -> np.uint64:
    return np.frombuffer(hashlib.blake2b(lang.encode("utf-8", "surrogatepass"), digest_size=8).digest(), np.uint64)[0]


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, Words, np.ndarray]]:
    """The words of a batch (lang, text), language by language, and the rows they are from;
    hashes differ between languages."""
    texts, rows = batch.column(1).to_pylist(), {}
    for row, lang in enumerate(batch.column(0).to_pylist()):
        rows.setdefault(lang, []).append(row)
    for lang, members in rows.items():
        for first, raws in blocks([texts[row] for row in members]):
            words = split_words(raws, GAPS)
            yield lang, words._replace(hashes=mix64(words.hashes ^ language_seed(lang))), np.array(members[first : first + len(raws)])


def joined_pairs(words: Words) -> np.ndarray:
    """Whether each word and the next are in one piece."""
    breaks = np.zeros(256, bool)
    breaks[list(BREAKS)] = True
    seen = np.cumsum(breaks[words.data])[words.starts]
    return seen[1:] == seen[:-1]


def pack_tally(hashes: np.ndarray, buckets: int) -> list[tuple[int, bytes]]:
    """How often each hash occurs, for each bucket: sorted hashes of ``HASH_BITS`` bits as
    compressed differences, which take about three bytes each."""
    values, n = np.unique(hashes >> np.uint64(64 - HASH_BITS), return_counts=True)
    return pack_sorted(((values * np.uint64(buckets)) >> np.uint64(HASH_BITS)).astype(np.int64), values, n)


def pack_sorted(bucket: np.ndarray, values: np.ndarray, *more: np.ndarray) -> list[tuple[int, bytes]]:
    """Sorted values, and others that belong to them, compressed for each bucket."""
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(values) else np.zeros(1, np.int64)
    out = []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        table = np.stack([np.diff(values[a:b], prepend=np.uint64(0)), *(m[a:b].astype(np.uint64) for m in more)])
        planes = np.ascontiguousarray(table.view(np.uint8).reshape(-1, 8).T)
        out.append((int(bucket[a]), zstandard.compress(planes.tobytes(), 1)))
    return out


def unpack_tally(payload: bytes, columns: int = 2) -> tuple[np.ndarray, ...]:
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(8, -1)
    steps, *more = np.ascontiguousarray(planes.T).view(np.uint64).reshape(columns, -1)
    return np.cumsum(steps, dtype=np.uint64), *(m.astype(np.int64) for m in more)


def frequent_hashes(tallies: pa.Table, least: int) -> pa.Table:
    """The hashes of a bucket that occur at least ``least`` times."""
    found = [unpack_tally(payload) for payload in tallies["payload"].to_pylist()]
    values, at = np.unique(np.concatenate([v for v, _ in found]), return_inverse=True)
    total = np.bincount(at, weights=np.concatenate([n for _, n in found]))
    return pa.table({"hash": values[total >= least].view(np.int64)})


def frequent_runs(words: Words, sets: list[np.ndarray]) -> list[np.ndarray]:
    """For each length, from one word on, whether the run that begins at each word may be
    frequent: it is in the set for its length, and so are the runs in it. The last entry
    is for runs one word longer than the last set's."""
    runs = [np.ones(len(words.hashes), bool)]
    for k, known in enumerate(sets, 1):
        hashes = rolled_hashes(words.hashes, k)
        runs[-1][: len(hashes)] &= is_member(known, hashes >> np.uint64(64 - HASH_BITS))
        longer = runs[-1].copy()
        longer[:-1] &= runs[-1][1:]
        longer[-1:] = False
        if k == 1:
            longer[:-1] &= joined_pairs(words)
        runs.append(longer)
    return runs


def count_runs(batches: Iterator[pa.RecordBatch], sets: list[np.ndarray], buckets: int) -> Iterator[pa.RecordBatch]:
    """Packed counts of the runs of words one longer than those of the last set."""
    for batch in batches:
        found = [np.empty(0, np.uint64)]
        for _, words, _ in by_language(batch):
            hashes = rolled_hashes(words.hashes, len(sets) + 1)
            found.append(hashes[frequent_runs(words, sets)[-1][: len(hashes)]])
        rows = pack_tally(np.concatenate(found), buckets)
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], names=["bucket", "payload"])


def named_edges(words: Words, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The phrases of up to ``LONGEST`` words that begin at frequent words: the first word's
    position, the last one's, and the phrase's name."""
    n, runs = len(words.hashes), frequent_runs(words, sets)
    for _ in range(len(runs), LONGEST):
        longer = runs[-1].copy()
        longer[:-1] &= runs[-1][1:]
        longer[-1:] = False
        runs.append(longer)
    length = np.sum(runs, axis=0)
    name = mix64(words.hashes)
    following = np.concatenate((words.hashes, np.zeros(LONGEST, np.uint64)))
    for k in range(1, LONGEST):
        name = np.where(length > k, mix64(name + following[k : k + n]), name)
    at = np.flatnonzero(length)
    return at, at + length[at] - 1, name[at]


def add_up(names: np.ndarray, counts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct names in order, each with the sum of its counts and its smallest place."""
    order = np.argsort(names, kind="stable")
    names = names[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(names)), bool), names[1:] != names[:-1])))
    if not len(first):
        return names, counts, places
    return names[first], np.add.reduceat(counts[order], first), np.minimum.reduceat(places[order], first)


def count_edges(batches: Iterator[pa.RecordBatch], sets: list[np.ndarray], buckets: int) -> Iterator[pa.RecordBatch]:
    """Packed counts of the phrases that begin at frequent words, with the smallest place of
    a text that has them (columns lang, text, place). The number of all words of a language is
    counted under the language's seed."""
    for batch in batches:
        places, found = batch.column(2).to_numpy(), []
        for lang, words, rows in by_language(batch):
            at, _, names = named_edges(words, sets)
            owners = np.repeat(places[rows], np.diff(words.offsets))
            found.append(add_up(names, np.ones(len(at), np.int64), owners[at]))
            found.append((language_seed(lang)[None], np.array([len(words.hashes)]), places[rows].min(keepdims=True)))
        packed = []
        if found:
            names, counts, least = add_up(*map(np.concatenate, zip(*found)))
            packed = pack_sorted((((names >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64), names, counts, least)
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in packed], pa.int64()), pa.array([r[1] for r in packed], pa.binary())], names=["bucket", "payload"])


def add_edges(tallies: pa.Table) -> pa.Table:
    """The counts of a bucket's phrases (name, n, place)."""
    found = [unpack_tally(payload, 3) for payload in tallies["payload"].to_pylist()]
    names, counts, places = add_up(*map(np.concatenate, zip(*found)))
    return pa.table({"name": names.view(np.int64), "n": counts, "place": places})


def write_out(batches: Iterator[pa.RecordBatch], sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The phrases of texts whose names are asked for (columns lang, text, names); the name of
    a language has a null phrase."""
    for batch in batches:
        asked, out = batch.column(2).to_pylist(), []
        for lang, words, rows in by_language(batch):
            wanted = np.array([name for row in rows.tolist() for name in asked[row]], np.int64).view(np.uint64)
            if language_seed(lang) in wanted:
                out.append((int(language_seed(lang).view(np.int64)), lang, None))
            firsts, lasts, names = named_edges(words, sets)
            names, at = np.unique(names, return_index=True)
            at = at[np.isin(names, wanted)]
            held = words.data.tobytes()
            spans = zip(words.starts[firsts[at]].tolist(), words.ends[lasts[at]].tolist())
            found = names[np.isin(names, wanted)].view(np.int64).tolist()
            out += [(name, lang, b" ".join(held[a:b].split())) for name, (a, b) in zip(found, spans)]
        names, langs, phrases = zip(*out) if out else ((), (), ())
        columns = [pa.array(names, pa.int64()), pa.array(langs, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["name", "lang", "phrase"])


def part(words: str, first: int | str, length: str) -> str:
    return f"array_join(slice({words}, {first}, {length}), ' ')"


def find_frequent(docs: DataFrame, least: int) -> list[Broadcast]:
    """Sets of the runs of one to ``COUNTED`` words that occur at least ``least`` times."""
    buckets = BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def keep(tallies: pa.Table) -> pa.Table:
        return frequent_hashes(tallies, least)

    def count(sets: list[Broadcast]) -> DataFrame:
        return docs.mapInArrow(lambda b: count_runs(b, [s.value for s in sets], buckets), "bucket long, payload binary")

    sets = []
    for _ in range(COUNTED):
        sets.append(share_members(count(list(sets)).groupBy("bucket").applyInArrow(keep, "hash long"), MEMBER_BITS))
    return sets


def count_phrases(docs: DataFrame, work: Workspace, least: int = LEAST_COUNT) -> DataFrame:
    """``docs`` (lang, text) to the phrases of 1 to ``LONGEST`` words that occur at least
    ``least`` times (lang, phrase, n), and the number of all words (null phrase)."""
    sets = find_frequent(docs, least)
    buckets = BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("lang", "text", F.pmod(F.xxhash64("lang", "text"), F.lit(1 << PLACE_BITS)).alias("place"))
    tallies = docs.mapInArrow(lambda b: count_edges(b, [s.value for s in sets], buckets), "bucket long, payload binary")
    counted = work.keep(tallies.groupBy("bucket").applyInArrow(add_edges, "name long, n long, place long"), "edges")
    asked = counted.groupBy("place").agg(F.collect_list("name").alias("names"))
    places = share_members(asked.select("place"), MEMBER_BITS)

    def having(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(is_member(places.value, batch.column(2).to_numpy().view(np.uint64))))

    texts = docs.mapInArrow(having, "lang string, text string, place long").distinct().join(asked, "place").select("lang", "text", "names")
    written = texts.mapInArrow(lambda b: write_out(b, [s.value for s in sets]), "name long, lang string, phrase string").distinct()
    edges = counted.join(written, "name").select("lang", "phrase", "n", F.split("phrase", " ").alias("words"))
    begun = F.explode_outer(F.expr(f"transform(sequence(1, size(words)), k -> {part('words', 1, 'k')})"))
    phrases = edges.select("lang", begun.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return work.keep(phrases.where((F.col("n") >= least) | F.col("phrase").isNull()), "phrases")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, reported: int = REPORTED) -> DataFrame:
    """The best phrases of two words or more of each language.

    A phrase of count ``a`` is cut in two parts of counts ``l`` and ``r``, where that gives
    the lowest score ``1000 * a * n / (l * r)``, rounded down; ``n`` counts all words.
    """
    work = Workspace(docs.sparkSession, "phrases")
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = count_phrases(docs, work, least)
    totals = counted.where("phrase is null").select("lang", "n")
    phrases = counted.where("phrase is not null")
    held = phrases.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    candidates = held.where("size > 1").withColumnRenamed("n", "a")
    # a phrase that always goes on in the same way is a part of a longer one
    inner = F.expr(f"explode(array({part('words', 1, 'size - 1')}, {part('words', 2, 'size - 1')}))")
    onward = candidates.where("size > 2").select("lang", inner.alias("phrase"), "a")
    compacted = candidates.join(onward.distinct(), ["lang", "phrase", "a"], "left_anti")
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    cuts = compacted.withColumn("cut", cut).select(
        "lang", "phrase", "a", "cut", F.expr(part("words", 1, "cut")).alias("left"), F.expr(part("words", "cut + 1", "size - cut")).alias("right")
    )
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]).join(totals, "lang")
    wide = {c: f"cast({c} as decimal(19, 0))" for c in ("a", "l", "r", "n")}
    score = F.expr(f"({wide['a']} * {wide['n']} * 1000) div ({wide['l']} * {wide['r']})").alias("score")
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score, "cut", "l", "r")).alias("best"))
    best = best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return collocations(spark.read.parquet(f"{source_dir}/documents.parquet"))
