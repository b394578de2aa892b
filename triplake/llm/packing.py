"""Hierarchical packing of documents into full training sequences of several lengths.

Documents are tokenised and end with ``END``. Pieces as long as the longest context
are sequences of their own. What is left of each document goes to the tier of the
smallest context that holds it. Tiers are packed from the longest: a window takes one
piece of its tier, its gap takes whole pieces of shorter tiers that fit, and the rest
of the gap is filled by cutting one more piece. So every window is exactly as long as
its tier. What remains at the end of a task is cut into sequences whose lengths are
powers of two, so nothing is padded.

Sequences of one context length form step groups of ``STEP_TOKENS`` tokens each: steps
of long and of short sequences cost the same number of tokens.

Defined results: a null or empty text is the end id alone; repeated rows are packed each
on their own; a null id stays null; an empty table gives no piece; columns besides
``doc_id`` and ``text`` are ignored. Documents never leave their task, so packing needs
no shuffle, and a task holds at most ``HELD_TOKENS`` tokens and one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vocabulary import ByteLevelEncoder, packed_ids, tokenizer_file

CONTEXTS = (2048, 1024, 512, 256)
END = 1
STEP_TOKENS = 1 << 15
HELD_TOKENS = 1 << 20

PIECE_SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, context int, step_group long"

# A piece: document id, start, its ids, and the document's length in tokens.
Piece = tuple[int | None, int, np.ndarray, int]


class Packer:
    """Packs the pieces of one task."""

    def __init__(self, contexts: tuple[int, ...], task: int):
        self.contexts = sorted(contexts, reverse=True)
        self.tiers: dict[int, list[Piece]] = {c: [] for c in self.contexts}
        self.next_id, self.held = task << 32, 0
        self.filled = dict.fromkeys(self.contexts, 0)
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        longest, whole = self.contexts[0], len(ids) - len(ids) % self.contexts[0]
        for start in range(0, whole, longest):
            self.emit([(doc_id, start, ids[start : start + longest], len(ids))])
        if whole < len(ids):
            self.keep((doc_id, whole, ids[whole:].copy(), len(ids)))

    def keep(self, piece: Piece) -> None:
        self.tiers[min(c for c in self.contexts if c >= len(piece[2]))].append(piece)
        self.held += len(piece[2])

    def take(self, tier: int, most: int) -> Piece:
        """The tier's last piece, cut if it is longer than ``most``."""
        doc_id, start, ids, total = self.tiers[tier].pop()
        self.held -= len(ids)
        if len(ids) > most:
            self.keep((doc_id, start + most, ids[most:], total))
        return doc_id, start, ids[:most], total

    def pack(self) -> None:
        """Fills windows until the pieces left cannot fill another one."""
        for context in self.contexts:
            while self.tiers[context] and self.held >= context:
                window = [self.take(context, context)]
                gap = context - len(window[0][2])
                for shorter in self.contexts:
                    while gap and shorter < context and self.tiers[shorter] and len(self.tiers[shorter][-1][2]) <= gap:
                        window.append(self.take(shorter, gap))
                        gap -= len(window[-1][2])
                while gap:
                    tier = next(c for c in [*(c for c in self.contexts if c < context), *self.contexts[::-1]] if self.tiers[c])
                    window.append(self.take(tier, gap))
                    gap -= len(window[-1][2])
                self.emit(window)

    def finish(self) -> None:
        self.pack()
        while self.held:
            size = 1 << (self.held.bit_length() - 1)
            window, gap = [], size
            while gap:
                window.append(self.take(next(c for c in self.contexts if self.tiers[c]), gap))
                gap -= len(window[-1][2])
            self.emit(window)

    def emit(self, window: list[Piece]) -> None:
        size = sum(len(p[2]) for p in window)
        context = min(c for c in self.contexts if c >= size)
        rank = self.contexts.index(context)
        group = (self.next_id >> 32 << 32) + self.filled[context] // STEP_TOKENS * len(self.contexts) + rank
        self.filled[context] += size
        offset = 0
        for doc_id, start, ids, total in window:
            self.rows.append((doc_id, start, ids.tobytes(), total, self.next_id, offset, context, group))
            offset += len(ids)
        self.next_id += 1

    def batches(self) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        names = [f.split()[0] for f in PIECE_SCHEMA.split(", ")]
        rows, self.rows = self.rows, []
        for i in range(0, len(rows), 5000):
            columns = zip(*rows[i : i + 5000])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def pack_task(batches: Iterator[pa.RecordBatch], source: str, contexts: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    end = packed_ids([END])
    encoder, packer = ByteLevelEncoder(source), Packer(contexts, TaskContext.get().partitionId())
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            packer.add(doc_id, np.frombuffer(encoder.encode(text.as_py() or "") + end, "<u4"))
            if packer.held > HELD_TOKENS:
                packer.pack()
            if len(packer.rows) >= 5000:
                yield from packer.batches()
    packer.finish()
    yield from packer.batches()


def pack_documents(docs: DataFrame, tokenizer: str, contexts: tuple[int, ...] = CONTEXTS) -> DataFrame:
    """``docs`` (doc_id, text) to one row per piece with its ids (little-endian
    unsigned 32-bit), its place in its document and in its sequence, and the
    sequence's context length and step group. ``tokenizer`` is the contents of a
    byte-level BPE tokenizer file."""
    source = docs.sparkSession.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(lambda b: pack_task(b, source.value, contexts), PIECE_SCHEMA)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of each document went, with a checksum of its ids."""
    pieces = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset", "context", "step_group",
    )


def packed_sequences(spark, source_dir: str) -> DataFrame:
    """The packing of all documents."""
    return packed_pieces(spark.read.parquet(f"{source_dir}/documents.parquet"))
