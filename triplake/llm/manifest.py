"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

Every row is a leaf. The leaves of a group (a source) form a tree in which up to ``FAN``
consecutive nodes share a parent, until one node is left; the groups' roots form one more
tree. A changed, lost or added row changes the root.

Trees are stored as blocks: aligned subtrees of at most ``BLOCK`` leaves. The roots of a
tree's blocks are the leaves of its next, smaller level of blocks, and so on, so no task
holds more than a block. A block's digests lie in van Emde Boas order: the subtree is split
at half its height, the top half comes first and the bottom subtrees follow, each laid out
alike. A node and its children are thus close together whatever the size of a cache line
or a page, and ``address`` finds any node by arithmetic, for building as for proofs.

Defined results: null values count as ``-``; repeated rows are leaves of their own; rows
without a group or an id come first; rows that tie are ordered by digest; an empty table
has no root and gives no rows; columns other than those named are ignored.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import Workspace

FAN = 16
HEIGHT = 3
BLOCK = FAN**HEIGHT
DIGEST = 32

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: list[Column]) -> Column:
    """SHA-256 (binary) of a row's values, each with its length in bytes."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def digest_of(nodes: str) -> str:
    return hashlib.sha256(nodes.encode("ascii")).hexdigest()


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of a depth lie in a stored subtree of so many levels."""
    if levels == 1:
        return np.zeros_like(index)
    top = levels // 2
    if depth < top:
        return address(top, depth, index)
    subtree, inner = np.divmod(index, FAN ** (depth - top))
    before = (FAN**top - 1) // (FAN - 1)
    size = (FAN ** (levels - top) - 1) // (FAN - 1)
    return before + subtree * size + address(levels - top, depth - top, inner)


def block_height(size: int) -> int:
    """Edges from a block's root to its leaves, in a tree whose blocks have ``size`` leaves together."""
    height = 0
    while FAN**height < size and height < HEIGHT:
        height += 1
    return height


def pack_block(leaves: list[bytes], height: int) -> bytes:
    """The stored form of a subtree, cut after its last node."""
    depths = [leaves]
    for _ in range(height):
        below = [d.hex() for d in depths[-1]]
        runs = ("".join(below[i : i + FAN]) for i in range(0, len(below), FAN))
        depths.append([hashlib.sha256(r.encode("ascii")).digest() for r in runs])
    places = [address(height + 1, d, np.arange(len(nodes))) for d, nodes in enumerate(reversed(depths))]
    stored = np.zeros((max(int(p[-1]) for p in places) + 1, DIGEST), np.uint8)
    for place, nodes in zip(places, reversed(depths)):
        stored[place] = np.frombuffer(b"".join(nodes), np.uint8).reshape(-1, DIGEST)
    return stored.tobytes()


def block_paths(stored: bytes, height: int, n: int, above: str) -> list[str]:
    """For each of a block's ``n`` leaves its siblings at every level, from the leaf up to
    the tree's root: ``before,after`` for each level, joined by ``;``. ``above`` is the
    path of the block's root."""
    paths = [above]
    for depth in range(1, height + 1):
        count = -(-n // FAN ** (height - depth))
        nodes = [stored[a : a + DIGEST].hex() for a in (address(height + 1, depth, np.arange(count)) * DIGEST).tolist()]
        made = []
        for i in range(count):
            first = i - i % FAN
            own = "".join(nodes[first:i]) + "," + "".join(nodes[i + 1 : first + FAN])
            made.append(f"{own};{paths[i // FAN]}" if paths[i // FAN] else own)
        paths = made
    return paths


def fold(node: str, path: str, known: dict[tuple[str, str], str]) -> str:
    """The root that a node and its siblings lead to; ``known`` keeps what was folded."""
    if not path:
        return node
    own, _, rest = path.partition(";")
    before, after = own.split(",")
    parent = digest_of(before + node + after)
    if (parent, rest) not in known:
        known[parent, rest] = fold(parent, rest, known)
    return known[parent, rest]


def in_order(rows: DataFrame, by: list[str], work: Workspace) -> DataFrame:
    """Adds each row's ``position`` in its tree and the tree's ``size``. Trees are cut into
    ranges of any place, so a tree may hold any share of the rows."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, "tree", *by).sortWithinPartitions("tree", *by)
    placed = work.keep(ranged.withColumn("row", F.monotonically_increasing_id()), "ordered")
    placed = placed.withColumn("range", F.shiftright("row", 33))
    ranges = placed.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("tree")
    earlier = F.sum("n").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    shift = (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift")
    ranges = ranges.select("tree", "range", shift, F.sum("n").over(whole).alias("size"))
    return placed.join(ranges, ["tree", "range"]).withColumn("position", F.col("row") + F.col("shift")).drop("row", "range", "shift")


def with_block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("position") / BLOCK))


def build_blocks(nodes: DataFrame, work: Workspace) -> list[DataFrame]:
    """Stores ``nodes`` (tree, position, size, digest) as blocks, and their roots as
    blocks, until each tree has a single one. A table for each level."""

    def build(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        leaves, size = group["digest"].to_pylist(), group["size"][0].as_py()
        stored = pack_block(leaves, block_height(size))
        return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "size": [size], "n": [len(leaves)], "nodes": [stored]})

    levels = []
    while True:
        made = with_block(nodes.select("tree", "position", "size", "digest")).groupBy("tree", "block")
        levels.append(work.keep(made.applyInArrow(build, "tree string, block long, size long, n long, nodes binary"), "blocks"))
        more = levels[-1].where(F.col("size") > BLOCK)
        if more.isEmpty():
            return levels
        size = F.ceil(F.col("size") / BLOCK).alias("size")
        nodes = more.select("tree", F.col("block").alias("position"), size, root_of("nodes").alias("digest"))


def root_of(nodes: str) -> Column:
    return F.substring(nodes, 1, DIGEST)


def tree_roots(levels: list[DataFrame]) -> DataFrame:
    """The root of each tree: that of its only block at its highest level."""
    tops = [level.where(F.col("size") <= BLOCK).select("tree", root_of("nodes").alias("digest")) for level in levels]
    out = tops[0]
    for top in tops[1:]:
        out = out.union(top)
    return out


def place_blocks(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest blocks with the path of their roots; ``above`` (tree, path) has the path
    of each tree's root."""

    def expand(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        row = group.to_pylist()[0]
        paths = block_paths(row["nodes"], block_height(row["size"]), row["n"], row["path"])
        first = row["block"] * BLOCK
        return pa.table({"tree": [row["tree"]] * len(paths), "block": range(first, first + len(paths)), "path": paths})

    below = None
    for level in reversed(levels):
        placed = level.where(F.col("size") <= BLOCK).join(above, "tree")
        if below is not None:
            placed = placed.unionByName(level.where(F.col("size") > BLOCK).join(below, ["tree", "block"]))
        below = placed.groupBy("tree", "block").applyInArrow(expand, "tree string, block long, path string")
    return placed


def prove_rows(rows: DataFrame) -> DataFrame:
    """A proof for each row. ``rows``: tree (string: its group), doc_id, digest (binary)
    and found (binary: the digest of the row as found later, which the proof is to judge)."""
    work = Workspace(rows.sparkSession, "manifest")
    rows = work.keep(in_order(rows, ["doc_id", "digest"], work), "leaves")
    levels = build_blocks(rows, work)
    groups = work.keep(in_order(tree_roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"], work), "groups")
    upper = build_blocks(groups, work)
    root = tree_roots(upper).select("tree", F.lower(F.hex("digest")).alias("root"))
    tops = place_blocks(upper, root.select("tree", F.lit("").alias("path"))).join(root, "tree")

    def place_groups(key: tuple[pa.Scalar, ...], members: pa.Table, tops: pa.Table) -> pa.Table:
        top, members = tops.to_pylist()[0], members.sort_by("position")
        paths = block_paths(top["nodes"], block_height(top["size"]), top["n"], top["path"])
        subroots = [d.hex() for d in members["digest"].to_pylist()]
        return pa.table({"tree": members["group"], "path": paths, "subroot": subroots, "root": [top["root"]] * len(paths)})

    members = with_block(groups).groupBy("tree", "block")
    above = members.cogroup(tops.groupBy("tree", "block")).applyInArrow(place_groups, "tree string, path string, subroot string, root string")
    above = work.keep(above, "above")

    def prove(key: tuple[pa.Scalar, ...], members: pa.Table, blocks: pa.Table) -> pa.Table:
        block, members = blocks.to_pylist()[0], members.sort_by("position")
        paths = block_paths(block["nodes"], block_height(block["size"]), block["n"], block["path"])
        known, root = {}, block["root"]
        folded = [fold(found.hex(), path, known) for found, path in zip(members["found"].to_pylist(), paths)]
        out = {
            "doc_id": members["doc_id"],
            "leaf": [d.hex() for d in members["digest"].to_pylist()],
            "subroot": [block["subroot"]] * len(paths),
            "root": [root] * len(paths),
            "proof_sha256": [digest_of(p.replace(",", "").replace(";", "")) for p in paths],
            "folded_root": folded,
            "verified": [f == root for f in folded],
        }
        return pa.table(out)

    blocks = place_blocks(levels, above.select("tree", "path")).join(above.select("tree", "subroot", "root"), "tree")
    members = with_block(rows).groupBy("tree", "block")
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return members.cogroup(blocks.groupBy("tree", "block")).applyInArrow(prove, schema)


def document_proofs(docs: DataFrame) -> DataFrame:
    """Proofs for documents, one group for each source. With a column ``found_text``, the
    proof judges the row with that text in place of ``text``."""
    given = [F.col(c) for c in DOCUMENT_FIELDS]
    changed = [F.col("found_text") if c == "text" and "found_text" in docs.columns else F.col(c) for c in DOCUMENT_FIELDS]
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    return prove_rows(docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), row_digest(given).alias("digest"), row_digest(changed).alias("found")))


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def dataset_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manifest of all documents, judging a copy in which a fifth of the texts, drawn by
    a checksum of their ids, lost their capitals. Their proofs must fail."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    drawn = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return document_proofs(docs.withColumn("found_text", F.when(drawn, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))))
