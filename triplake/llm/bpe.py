"""Exact BPE encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has one encoding, and so one last token. An automaton of the
vocabulary finds the tokens that end at each position; the one that is compatible with
the last token of the prefix before it is the prefix's last token. Following these back
from the end of the word gives its ids without running the merges.

Two tokens are compatible when encoding their joined text gives them back: going back in
time through the merges that made them, the neighbours at their border must never have
been due to merge before one of them merged away from the border.

Defined results: a null or empty text has no ids and decodes to an empty text; rows are
encoded one by one, so repeated rows and null ids are kept; an empty table gives none;
columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import json
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .vocabulary import Remembered, packed_ids, tokenizer_file

WORD_END = "</w>"
# Stands for the word end inside the automaton; no byte's letter is this character.
MARK = "\ue000"

# The tokenizer's own split, for ASCII without white space.
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class PrefixEncoder:
    """Encodes words with the merges of a word-end BPE tokenizer file."""

    def __init__(self, source: str):
        known = json.loads(source)
        self.library = Tokenizer.from_str(source)
        vocabulary = known["model"]["vocab"]
        self.names = {i: t for t, i in vocabulary.items()} | {t["id"]: t["content"] for t in known["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in known["added_tokens"]}
        self.merges, self.parts, self.rank = {}, {}, dict.fromkeys(vocabulary.values(), -1)
        for when, pair in enumerate(known["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, made = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.merges[a, b], self.parts[made], self.rank[made] = when, (a, b), when
        self.automaton = ahocorasick.Automaton()
        self.sizes, whole = {}, set()
        for token, i in sorted(vocabulary.items(), key=lambda x: self.rank[x[1]]):
            # a token that its own text does not encode to never occurs
            if i not in self.parts or (whole.issuperset(self.parts[i]) and self.compatible(*self.parts[i], self.rank[i])):
                whole.add(i)
                shown = token.removesuffix(WORD_END) + MARK if token.endswith(WORD_END) else token
                self.automaton.add_word(shown, i)
                self.sizes[i] = len(shown)
        self.automaton.make_automaton()
        self.pairs = Remembered(lambda pair: self.compatible(pair >> 20, pair & 0xFFFFF))
        self.splitter = re.compile(f"({'|'.join(map(re.escape, self.special))})")
        self.words = Remembered(self.encode_word)
        self.chunks = Remembered(self.encode_chunk)

    def compatible(self, a: int, b: int, limit: float = float("inf")) -> bool:
        """Whether neighbours ``a`` and ``b`` stay apart until the merge ``limit``."""
        while True:
            if self.merges.get((a, b), limit) < limit:
                return False
            if self.rank[a] > self.rank[b]:
                limit, a = self.rank[a], self.parts[a][1]
            elif b in self.parts:
                # of equal merges the left one comes first, so here the pair would have won
                limit, b = self.rank[b] + 0.5, self.parts[b][0]
            else:
                return True

    def encode_word(self, word: str) -> tuple[bytes, str]:
        """Packed ids and decoded text of one word in byte letters."""
        size = len(word) + 1
        last, sizes, pairs = [-1] * (size + 1), self.sizes, self.pairs
        for end, token in self.automaton.iter(word + MARK):
            if last[end + 1] < 0:
                start = end + 1 - sizes[token]
                if not start or last[start] >= 0 and pairs[last[start] << 20 | token]:
                    last[end + 1] = token
        ids = []
        while size:
            ids.append(last[size])
            size -= sizes[last[size]]
        ids.reverse()
        return packed_ids(ids), self.decode(ids)

    def encode_chunk(self, chunk: bytes) -> tuple[bytes, str]:
        """The same for a run of bytes without ASCII white space."""
        found, text = [], chunk.decode("utf-8")
        for part in self.splitter.split(text) if b"<|" in chunk else (text,):
            if part in self.special:
                found.append((packed_ids([self.special[part]]), part))
            elif part.isascii() and part.isprintable():
                # such characters are their own byte letters
                found += map(self.words.__getitem__, WORDS.findall(part.lower()))
            else:
                clean = self.library.normalizer.normalize_str(part)
                found += (self.words[word] for word, _ in self.library.pre_tokenizer.pre_tokenize_str(clean))
        if len(found) == 1:
            return found[0]
        return b"".join(ids for ids, _ in found), " ".join(shown for _, shown in found)

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.names.__getitem__, ids))

    def encode(self, text: str) -> tuple[bytes, str]:
        """A whole text's ids, little-endian unsigned 32-bit, and what they decode to."""
        found = list(map(self.chunks.__getitem__, text.encode("utf-8").split()))
        return b"".join(ids for ids, _ in found), " ".join(shown for ids, shown in found if ids)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` (doc_id, text) to (doc_id, ids, decoded). ``tokenizer`` is the contents
    of a word-end BPE tokenizer file."""
    source = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches):
        encoder = PrefixEncoder(source.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                made = [encoder.encode(t.as_py() or "") for t in part.column(1)]
                columns = [part.column(0), pa.array([m[0] for m in made], pa.binary()), pa.array([m[1] for m in made], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids binary, decoded string")


def encoded_digests(spark, source_dir: str) -> DataFrame:
    """Digests of the ids and the decoded text of every document."""
    made = encode_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
    return made.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
