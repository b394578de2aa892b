"""Nearest neighbours by largest inner product, with one-bit vector codes.

Each vector's direction is rotated by one random rotation and kept as the signs of its
components, with a correction: the inner product of the direction with its own code.
A query's inner product with the code, divided by the correction, estimates that with
the vector, and its error is bounded with high probability by how far the code is from
the direction. The vectors with the best estimates are scored exactly first; of the others,
only those whose upper bound reaches the k-th best of these scores are.

Queries and vectors are packed into blocks, and every block of queries meets every block
of vectors, so a task holds two blocks whatever the table's size.

Defined results: vectors that are null, empty, zero, or hold a null or non-finite value take
no part; only vectors of the query's length are compared with it; a repeated query id is
searched once, with its least vector; repeated candidate rows are each found; rows with the
query's own id are not candidates; equal scores rank by id; empty tables give none; columns
besides ``vec_id`` and ``embedding`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 4096

# Standard errors within which an estimate is trusted. A true neighbour is missed when its
# estimate is too low by more than that, about one time in fifty at most.
BOUND = 2.0
SEED = 7

# Vectors scored before the bounds are used, in parts of k.
FIRST = 8

BLOCK_SCHEMA = "size int, ids binary, vectors binary, codes binary, fits binary"


def rotation(size: int) -> np.ndarray:
    """The random rotation shared by all vectors of one length."""
    return np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, size)))[0]


def pack_block(ids: list[int], vectors: np.ndarray) -> tuple:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = (vectors / norms) @ rotation(vectors.shape[1])
    fits = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
    return vectors.shape[1], np.array(ids, np.int64).tobytes(), vectors.tobytes(), np.packbits(turned > 0, axis=1).tobytes(), fits.tobytes()


def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors of one length (columns vec_id, embedding)."""
    held: dict[int, tuple[list, list]] = {}

    def packed(found: list[tuple[list, list]]) -> pa.RecordBatch:
        rows = [pack_block(ids, np.array(vectors)) for ids, vectors in found if ids]
        types = [pa.int32(), *[pa.binary()] * 4]
        names = [f.split()[0] for f in BLOCK_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, types)], names=names)

    for batch in batches:
        for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids, vectors = held.setdefault(len(vector), ([], []))
            ids.append(vec_id)
            vectors.append(vector.values.to_numpy().astype(np.float64))
            if len(ids) == BLOCK_VECTORS:
                yield packed([held.pop(len(vector))])
    yield packed(list(held.values()))


def search_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` of a block of vectors for each query of a block of queries
    (the queries' columns first)."""
    for batch in batches:
        found = []
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            size, query_ids, queries = row[0], np.frombuffer(row[1], np.int64), np.frombuffer(row[2]).reshape(-1, row[0])
            if row[5] != size:
                continue
            ids, vectors = np.frombuffer(row[6], np.int64), np.frombuffer(row[7]).reshape(-1, size)
            bits = np.unpackbits(np.frombuffer(row[8], np.uint8).reshape(len(ids), -1), axis=1, count=size)
            signs, fits = (2.0 * bits - 1) / np.sqrt(size), np.frombuffer(row[9])
            norms = np.linalg.norm(vectors, axis=1)
            estimates = (queries @ rotation(size)) @ signs.T / fits * norms
            doubt = BOUND * np.sqrt(np.maximum(0, 1 - fits**2) / fits**2 / max(1, size - 1)) * norms
            for query_id, query, estimate in zip(query_ids.tolist(), queries, estimates):
                error = doubt * np.linalg.norm(query)
                other = ids != query_id
                highest = np.where(other, estimate, -np.inf)
                first = np.argpartition(highest, -FIRST * k)[-FIRST * k :] if len(ids) > FIRST * k else np.arange(len(ids))
                scores = np.where(other[first], (vectors[first] * query).sum(axis=1), -np.inf)
                worst = np.partition(scores, -k)[-k] if len(first) > k else -np.inf
                chosen = np.flatnonzero(other & ((highest + error >= worst) | (highest >= highest[first].min())))
                scores = (vectors[chosen] * query).sum(axis=1)
                best = np.lexsort((ids[chosen], -scores))[:k]
                found += zip([query_id] * len(best), ids[chosen[best]].tolist(), scores[best].tolist())
        columns = list(zip(*found)) or [[]] * 3
        types = [pa.int64(), pa.int64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["query_id", "vec_id", "score"])


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector can be compared."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query; both tables
    have (vec_id, embedding). Returns (query_id, rank, vec_id, score)."""
    asked = usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    asked = asked.mapInArrow(pack_blocks, BLOCK_SCHEMA)
    blocks = usable(vectors).mapInArrow(pack_blocks, BLOCK_SCHEMA)
    met = asked.crossJoin(blocks.toDF(*(f"with_{c}" for c in blocks.columns)))
    found = met.mapInArrow(lambda b: search_blocks(b, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, source_dir: str) -> DataFrame:
    """The 20 nearest of every twentieth embedding."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)
