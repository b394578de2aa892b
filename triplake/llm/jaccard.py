"""Exact near-duplicate join on word shingles in the Jaccard metric space.

Two documents link when ``100 * |A & B| >= percent * |A | B|`` over their distinct
five-word shingles, that is when their Jaccard distance is at most
``r = 1 - percent / 100``. Distance is a metric, so pivots can divide the work:

1. The first pivots are single shingles. A document is nearest to the pivots it
   contains, and documents within ``r`` of each other always share one among the
   first ``n - ceil(percent * n / 100) + 1`` of their shingles in any common
   order. Each document therefore joins the regions of just those pivots, known
   common shingles last.
2. Within a region, a document is placed by its *profile*: how much of it lies in each
   of 256 fixed pivot sets that divide all shingles, or of more and smaller ones if the
   document is long: large counts of unrelated texts are much alike. By the triangle inequality two
   profiles can differ no more than the documents do, so most documents that share
   only a passage are told apart without their texts. The rest form neighbourhoods.
   A large neighbourhood is divided by document pivots into Voronoi cells; a document
   also enters every cell whose pivot is at most ``2r`` farther than its own (the
   window), so no close pair is separated. Cells are divided again while that helps;
   a cell that cannot be divided is joined in pairs of blocks.
3. Inside a cell, all shared shingles are counted exactly, as products of a
   document-by-shingle matrix taken a few thousand shingles at a time.

The links found connect exactly the documents that all links would connect; links
implied by others are not listed.

Defined results: documents with the same shingles (exact copies, repeated rows) are
one class; a text without words, or null, has no shingle and links with nothing; a
row without an id keeps a null class unless others share its shingles; empty tables
give empty results; columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .membership import is_member, share_members
from .storage import Workspace
from .text import blocks, mix64, set_fingerprint, shingle_sets

PERCENT = 80

# Documents compared in one task at a time; larger neighbourhoods are divided.
CELL_DOCUMENTS = 1000
PIVOTS_PER_CELL = 8
SHINGLES_AT_ONCE = 4096

# Shingles of a cell's documents that are sorted at a time, and rows unpacked at a time.
SORTED_AT_ONCE = 1 << 18
ROWS_AT_ONCE = 500

# Documents looked at to learn which shingles are common. This only orders the
# pivots: the result is the same whatever is learnt.
ORDER_SAMPLE = 4096

# Sets that divide all shingles, at least; a longer document has more, so that each
# holds no more than this many of its shingles on average.
PIVOT_SETS = 256
SHINGLES_PER_SET = 16

# Size of the table of ids whose texts are compared (a power of two, in bits).
MEMBER_BITS = 26

SKETCH_SCHEMA = "doc_id long, n_shingles long, shape long, profile binary, bucket int, payload binary"


def prefix_length(n: int, percent: int) -> int:
    return n - (percent * n + 99) // 100 + 1


def profile_of(members: np.ndarray) -> bytes:
    """How many shingles lie in each pivot set, 255 at most."""
    sets = PIVOT_SETS
    while len(members) > SHINGLES_PER_SET * sets:
        sets *= 2
    counts = np.bincount((members & np.uint64(sets - 1)).astype(np.int64), minlength=sets)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def sketch(batches: Iterator[pa.RecordBatch], common: np.ndarray, buckets: int, percent: int) -> Iterator[pa.RecordBatch]:
    """A row per document with its set size, shape (set fingerprint) and profile, and
    each batch's region entries (pivot, shape), packed by bucket."""
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.binary()]
    names = [f.split()[0] for f in SKETCH_SCHEMA.split(", ")]
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        rows, entries = [], {}
        for first, raws in blocks(texts):
            for i, members in enumerate(shingle_sets(raws), first):
                n = len(members)
                if not n:
                    rows.append((ids[i], 0, None, None, None, None))
                    continue
                shape = set_fingerprint(members)
                rows.append((ids[i], n, shape, profile_of(members), None, None))
                if shape not in entries:
                    if len(common):
                        at = np.minimum(np.searchsorted(common, members), len(common) - 1)
                        known = common[at] == members
                        members = np.concatenate((members[~known], members[known]))
                    entries[shape] = members[: prefix_length(n, percent)].copy()
        if entries:
            pivots = np.concatenate(list(entries.values()))
            owners = np.repeat(np.fromiter(entries, np.int64, len(entries)), [len(v) for v in entries.values()])
            where = (pivots % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(where, kind="stable")
            where, packed = where[order], np.stack([pivots[order].view(np.int64), owners[order]], axis=1)
            cuts = np.flatnonzero(np.concatenate(([True], where[1:] != where[:-1], [True])))
            rows += [(None, None, None, None, int(where[a]), packed[a:b].tobytes()) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 6, kinds)], names=names)


def shared_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The member lists of a partition's regions that hold several shapes. Regions
    with the same members are one, named by a hash of the list."""
    held = [np.empty((0, 2), np.int64)]
    for batch in batches:
        held += [np.frombuffer(payload, np.int64).reshape(-1, 2) for payload in batch.column(0).to_pylist()]
    packed = np.concatenate(held)
    packed = packed[np.lexsort((packed[:, 1], packed[:, 0]))]
    if len(packed):
        packed = packed[np.concatenate(([True], (packed[1:] != packed[:-1]).any(axis=1)))]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(packed)), bool), packed[1:, 0] != packed[:-1, 0])))
    sizes = np.diff(np.concatenate((first, [len(packed)])))
    found = {}
    for a, n in zip(first[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
        members = packed[a : a + n, 1]
        found.setdefault(set_fingerprint(members.view(np.uint64)), members.tobytes())
    yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())], names=["region", "members"])


def list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each member of each region."""
    for batch in batches:
        members = [np.frombuffer(m, np.int64) for m in batch.column(1).to_pylist()]
        regions = np.repeat(batch.column(0).to_numpy(), [len(m) for m in members])
        yield pa.RecordBatch.from_arrays([pa.array(regions), pa.array(np.concatenate([np.empty(0, np.int64), *members]))], names=["region", "shape"])


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, a few at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(first, ROWS_AT_ONCE)


def spanning_links(shapes: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links enough to connect what ``near(i, others)`` links, found breadth first."""
    links, waiting, queue = [], np.arange(len(shapes)), []
    while len(waiting):
        if not queue:
            queue, waiting = [int(waiting[0])], waiting[1:]
            continue
        i = queue.pop()
        close = near(i, waiting)
        links += [(int(shapes[i]), int(j)) for j in shapes[waiting[close]]]
        queue += waiting[close].tolist()
        waiting = waiting[~close]
    return links


def folded(profiles: list[bytes], sets: int) -> np.ndarray:
    """Profiles as they are with fewer, larger pivot sets."""
    if all(len(p) == sets for p in profiles):
        return np.frombuffer(b"".join(profiles), np.uint8).reshape(-1, sets).astype(np.int16)
    rows = [np.minimum(np.frombuffer(p, np.uint8).reshape(-1, sets).sum(axis=0), 255) for p in profiles]
    return np.array(rows, np.int16)


def tie_profiles(shapes: np.ndarray, sizes: np.ndarray, profiles: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Ties that connect all members of a region whose profiles leave room for a link. Two
    profiles are compared by the sets of the shorter one."""
    lengths = np.array([len(p) for p in profiles])
    counts, row = {}, {}
    for sets in sorted(set(lengths.tolist())):
        longer = np.flatnonzero(lengths >= sets)
        counts[sets], row[sets] = folded([profiles[i] for i in longer], sets), np.cumsum(lengths >= sets) - 1

    def close(i: int, others: np.ndarray) -> np.ndarray:
        apart, shorter = np.zeros(len(others), np.int64), np.minimum(lengths[others], lengths[i])
        for sets in set(shorter.tolist()):
            at = np.flatnonzero(shorter == sets)
            apart[at] = np.abs(counts[sets][row[sets][others[at]]] - counts[sets][row[sets][i]]).sum(axis=1)
        return (100 + percent) * apart <= (100 - percent) * (sizes[others] + sizes[i])

    return spanning_links(shapes, close)


def tie_regions(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Ties of all regions of a partition sorted by region (columns region, shape,
    size, profile)."""
    ties, region, held = set(), None, []

    def close_region():
        if len(held) > 1:
            shapes, sizes, profiles = zip(*held)
            ties.update(tie_profiles(np.array(shapes), np.array(sizes), profiles, percent))

    for batch in batches:
        for key, *member in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if key != region:
                close_region()
                region, held = key, []
            held.append(member)
    close_region()
    found = np.array(sorted(ties), np.int64).reshape(-1, 2)
    yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])


def count_shared(shared: np.ndarray, sets: list[np.ndarray]) -> None:
    """Adds to ``shared`` how many shingles each two sets have in common."""
    _, shingle, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, common = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), counts[shingle] > 1
    number = np.cumsum(counts > 1) - 1
    owner, shingle = owner[common], number[shingle[common]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    kinds = int((counts > 1).sum())
    for first in range(0, kinds, SHINGLES_AT_ONCE):
        a, b = np.searchsorted(shingle, (first, first + SHINGLES_AT_ONCE))
        has = np.zeros((len(sets), min(SHINGLES_AT_ONCE, kinds - first)), np.float32)
        has[owner[a:b], shingle[a:b] - first] = 1
        shared += has @ has.T


def link_cell(shapes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect every pair of the cell within the distance."""
    if len(shapes) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    shared = np.zeros((len(sets), len(sets)), np.float32)
    # hashes are spread evenly, so equal ranges of them hold about as many shingles each
    ranges = int(sizes.sum()) // SORTED_AT_ONCE + 1
    starts = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)
    cuts = [np.append(np.searchsorted(s, starts), len(s)) for s in sets]
    for i in range(ranges):
        count_shared(shared, [s[c[i] : c[i + 1]] for s, c in zip(sets, cuts)])

    def near(i: int, others: np.ndarray) -> np.ndarray:
        both = shared[i, others].astype(np.int64)
        return 100 * both >= percent * (sizes[i] + sizes[others] - both)

    return spanning_links(np.asarray(shapes, np.int64), near)


def link_cells(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links of all cells of a partition sorted by cell (columns cell, shape, text)."""

    def rows():
        for batch in in_slices(batches):
            shapes, texts = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            cells = batch.column(0).to_pylist()
            for first, raws in blocks(texts):
                for i, members in enumerate(shingle_sets(raws), first):
                    if len(members) and set_fingerprint(members) == shapes[i]:
                        yield cells[i], shapes[i], members

    def links():
        cell, held = None, {}
        for key, shape, members in rows():
            if key != cell:
                yield from link_cell(np.fromiter(held, np.int64, len(held)), list(held.values()), percent)
                cell, held = key, {}
            held[shape] = members.copy()
        yield from link_cell(np.fromiter(held, np.int64, len(held)), list(held.values()), percent)

    found = list(links())
    a, b = zip(*found) if found else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


ASSIGN_SCHEMA = "parent string, cell string, shape long, distance double, pivot long, near boolean"


def assign_cells(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Each document's own Voronoi cell and those its window reaches, for a partition
    sorted by cell, its pivots first (columns cell, shape, text, is_pivot)."""
    radius, cell, pivots = 1 - percent / 100, None, {}
    for batch in in_slices(batches):
        cells, shapes, texts, chosen = (batch.column(i).to_pylist() for i in range(4))
        out = []
        for first, raws in blocks(texts):
            for i, members in enumerate(shingle_sets(raws), first):
                if not len(members) or set_fingerprint(members) != shapes[i]:
                    continue
                if cells[i] != cell:
                    cell, pivots = cells[i], {}
                if chosen[i]:
                    pivots[shapes[i]] = members
                    continue
                measured = []
                for shape, p in pivots.items():
                    at = np.minimum(np.searchsorted(p, members), len(p) - 1)
                    shared = int((p[at] == members).sum())
                    union = len(p) + len(members) - shared
                    measured.append((1 - shared / union, 100 * shared >= percent * union, shape))
                reach = min(measured)[0] + 2 * radius + 1e-9
                out += [(cells[i], f"{cells[i]}/{p}", shapes[i], d, p, near) for d, near, p in measured if d <= reach]
        columns = list(zip(*out)) or [[]] * 6
        kinds = [pa.string(), pa.string(), pa.int64(), pa.float64(), pa.int64(), pa.bool_()]
        names = [f.split()[0] for f in ASSIGN_SCHEMA.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles that at least three of a few thousand documents have (sorted hashes,
    of the lower half, where the first pivots come from)."""

    def low(batches):
        for batch in batches:
            found = [s[s < np.uint64(1 << 63)] for _, raws in blocks(batch.column(0).to_pylist()) for s in shingle_sets(raws)]
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(found).tobytes()] if found else [], pa.binary())], names=["payload"])

    rate = min(1.0, ORDER_SAMPLE / max(1, docs.count()))
    chosen = docs.where((F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(rate * 1_000_000)) & F.col("text").isNotNull())
    held = [np.frombuffer(r.payload, np.uint64) for r in chosen.select("text").mapInArrow(low, "payload binary").collect()]
    values, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *held]), return_counts=True)
    return values[counts >= 3]


def divide_cells(texts: DataFrame, cells: DataFrame, work: Workspace, percent: int, most: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Divides cells (cell, shape) of more than ``most`` documents; ``texts`` has each
    shape's text. Returns tables of cells small enough to compare, and of links."""
    done, links = [], []
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        sizes = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("size"))
        large = sizes.where(F.col("size") > most)
        done.append(cells.join(large, "cell", "left_anti").select("cell", "shape"))
        large = work.keep(large, "large")
        if large.isEmpty():
            return done, links
        # each task gets about ``most`` documents of a cell, and the cell's pivots once
        cells = cells.join(large.select("cell", F.ceil(F.col("size") / most).cast("int").alias("shares")), "cell")
        slot = F.pmod(F.xxhash64("shape", "cell"), F.lit(PIVOTS_PER_CELL))
        pivots = cells.groupBy("cell", "shares", slot.alias("slot")).agg(F.min("shape").alias("shape"))
        pivots = pivots.select("cell", "shape", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.lit(True).alias("is_pivot"))
        share = F.pmod(F.xxhash64("shape"), F.col("shares")).cast("int")
        placed = cells.select("cell", "shape", share.alias("share"), F.lit(False).alias("is_pivot")).union(pivots).join(texts, "shape")
        placed = placed.repartition(parts, "cell", "share").sortWithinPartitions("cell", "share", F.desc("is_pivot"))
        placed = placed.select("cell", "shape", "text", "is_pivot")
        placed = work.keep(placed.mapInArrow(lambda b: assign_cells(b, percent), ASSIGN_SCHEMA), "placed")
        links.append(placed.where("near and shape <> pivot").select(F.col("pivot").alias("a"), F.col("shape").alias("b")))
        # a document near its pivot is needed only where one beyond the distance may be near it
        beyond = placed.where("not near").groupBy("cell").agg(F.min("distance").alias("edge"))
        needed = placed.join(beyond, "cell").where(f"not near or distance >= edge - {1 - percent / 100} - 1e-9")
        shrunk = needed.groupBy("parent", "cell").agg(F.count(F.lit(1)).alias("left"))
        worst = shrunk.groupBy("parent").agg(F.max("left").alias("left"))
        fate = large.join(worst, large["cell"] == worst["parent"]).select("parent", "size", (F.col("left") < 0.7 * F.col("size")).alias("helps"))
        fate = work.keep(fate, "fate")
        stuck = fate.where("not helps").select(F.col("parent").alias("cell"), F.ceil(F.col("size") * 2 / most).cast("int").alias("parts"))
        block = F.pmod(F.xxhash64("shape"), F.col("parts")).cast("int")
        pairs = cells.join(stuck, "cell").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        done.append(pairs.select(F.concat_ws("|", "cell", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "shape"))
        cells = needed.join(fate.where("helps").select("parent"), "parent").select("cell", "shape")
        cells = work.keep(cells, "cells")


def texts_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The texts of ``members`` (doc_id, shape, cell), as (cell, shape, text). Most documents
    have no neighbour, so their texts are left out before the join."""
    tag = F.xxhash64("doc_id")
    asked = share_members(members.select(tag.alias("tag")), MEMBER_BITS)

    @F.pandas_udf("boolean")
    def may_be_asked(tags: pd.Series) -> pd.Series:
        return pd.Series(is_member(asked.value, tags.to_numpy().view(np.uint64)))

    return docs.where(may_be_asked(tag)).join(members, "doc_id").select("cell", "shape", "text")


def near_duplicate_classes(docs: DataFrame, percent: int = PERCENT, cell_documents: int = CELL_DOCUMENTS) -> DataFrame:
    """``docs`` (doc_id, text) to (doc_id, n_shingles, component_id): a row per
    document with the smallest doc_id that links reach from it."""
    spark = docs.sparkSession
    work = Workspace(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    common = spark.sparkContext.broadcast(common_shingles(docs))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    made = work.keep(docs.mapInArrow(lambda b: sketch(b, common.value, 8 * parts, percent), SKETCH_SCHEMA), "sketch")
    rows = made.where("bucket is null").select("doc_id", "n_shingles", "shape")
    packed = made.where("bucket is not null").repartition(parts, "bucket").select("payload")
    regions = packed.mapInArrow(shared_regions, "region long, members binary").groupBy("region").agg(F.first("members").alias("members"))
    profiles = made.where("shape is not null").groupBy("shape").agg(F.first(F.struct("n_shingles", "profile")).alias("is"))
    placed = regions.mapInArrow(list_members, "region long, shape long").join(profiles, "shape")
    placed = placed.select("region", "shape", "is.n_shingles", "is.profile").repartition(parts, "region").sortWithinPartitions("region")
    near = connected_components(placed.mapInArrow(lambda b: tie_regions(b, percent), "a long, b long"), work, "ties")
    near = work.keep(near, "neighbourhoods")
    # the region entries are the largest table of all, and done with
    rows = work.keep(rows, "shapes")
    work.drop("sketch")

    first = rows.where("shape is not null").groupBy("shape").agg(F.min("doc_id").alias("doc_id"))
    members = near.join(first, near["node"] == first["shape"]).select("doc_id", "shape", F.col("root").cast("string").alias("cell"))
    texts = texts_of(docs, work.keep(members, "members"))
    large = near.groupBy(F.col("root").cast("string").alias("cell")).count().where(F.col("count") > cell_documents)
    large = work.keep(large.select("cell"), "large-neighbourhoods")
    links = []
    if not large.isEmpty():
        texts = work.keep(texts, "texts")
        divided = work.keep(texts.join(large, "cell", "left_semi"), "divided")
        plain = divided.select("shape", "text")
        done, links = divide_cells(plain, divided.select("cell", "shape"), work, percent, cell_documents)
        cells = done[0]
        for more in done[1:]:
            cells = cells.union(more)
        # the texts of smaller neighbourhoods need no second join
        texts = texts.join(large, "cell", "left_anti").union(cells.join(plain, "shape").select("cell", "shape", "text"))
    inside = texts.repartition(parts, "cell").sortWithinPartitions("cell")
    found = inside.mapInArrow(lambda b: link_cells(b, percent), "a long, b long")
    for more in links:
        found = found.union(more)
    classes = connected_components(found, work, "links").withColumnRenamed("node", "shape")

    joined = rows.join(classes, "shape", "left").withColumn("class", F.coalesce("root", "shape"))
    least = joined.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("least"))
    return joined.join(least, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )


def near_duplicates(spark, source_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicate_classes(spark.read.parquet(f"{source_dir}/documents.parquet"))
