"""Vectorised word and shingle hashing over batches of texts.

A word is a maximal run of bytes other than space and ``\\t``-``\\r``; ``A``-``Z``
are lower-cased first. Every function works on whole texts: a batch is cut into
blocks of whole documents so that the working arrays stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Texts are hashed in blocks of about this many bytes (one text at least).
BLOCK_BYTES = 1 << 20

SHINGLE_WORDS = 5

# Bytes that separate words.
BLANKS = b"\t\n\v\f\r "


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit values."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def blocks(texts: list[str | None], size: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of whole UTF-8 texts with the position of their first one; a null text is empty."""
    first, held, total = 0, [], 0
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        if held and total + len(raw) > size:
            yield first, held
            first, held, total = i, [], 0
        held.append(raw)
        total += len(raw)
    if held:
        yield first, held


class Words(NamedTuple):
    """The words of several texts: where each lies in ``data``, its hash, and each text's
    first position among them (one entry more than texts)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def split_words(raws: list[bytes], gaps: bytes = BLANKS, lower: bool = True) -> Words:
    """Finds and hashes all words: runs of bytes that are not in ``gaps``, which must hold
    the line feed. ``lower`` lower-cases ``A``-``Z``."""
    letters = np.arange(256, dtype=np.uint8)
    if lower:
        letters[65:91] += 32
    data = letters[np.frombuffer(b"\n".join(raws) + b"\n", dtype=np.uint8)]
    between = np.zeros(256, dtype=bool)
    between[list(gaps)] = True
    gap = between[data]
    before = np.concatenate(([True], gap[:-1]))
    starts = np.flatnonzero(before & ~gap)
    ends = np.flatnonzero(gap & ~before)
    text_starts = np.concatenate(([0], np.cumsum([len(r) + 1 for r in raws])))
    offsets = np.searchsorted(starts, text_starts)
    if not len(starts):
        return Words(data, starts, ends, np.empty(0, np.uint64), offsets)
    lengths = ends - starts
    inside = np.flatnonzero(~gap)
    firsts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(len(inside), dtype=np.int64) - np.repeat(firsts, lengths)
    weights = mix64(np.arange(1, int(lengths.max()) + 1, dtype=np.uint64)) | np.uint64(1)
    codes = mix64(np.arange(256, dtype=np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    values = codes[data[inside]] * weights[place]
    sums = np.add.reduceat(values, firsts)
    return Words(data, starts, ends, mix64(sums + mix64(lengths.astype(np.uint64))), offsets)


def word_hashes(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each text's first position among them
    (one entry more than texts)."""
    words = split_words(raws)
    return words.hashes, words.offsets


def rolled_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words."""
    factors = mix64(np.arange(11, 11 + width, dtype=np.uint64)) | np.uint64(1)
    rolled = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for i in range(width):
        rolled += words[i : len(words) - width + 1 + i] * factors[i] if len(rolled) else rolled
    return mix64(rolled)


def shingle_sets(raws: list[bytes], width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words as sorted hashes. A text
    of fewer words has one shingle, all its words; one without words has none."""
    words, offsets = word_hashes(raws)
    factors = mix64(np.arange(11, 11 + width, dtype=np.uint64)) | np.uint64(1)
    rolled = rolled_hashes(words, width)
    out = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(rolled[a : b - width + 1]))
        elif b > a:
            short = words[a:b] * factors[: b - a]
            out.append(mix64(np.array([short.sum() + np.uint64(b - a)], dtype=np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def set_fingerprint(shingles: np.ndarray) -> int:
    """A signed 64-bit fingerprint of a sorted hash set; equal sets have equal ones."""
    folded = mix64(np.append(shingles, np.uint64(len(shingles)))).sum(keepdims=True)
    return int(mix64(folded).view(np.int64)[0])
