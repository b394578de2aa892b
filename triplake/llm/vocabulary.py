"""Token ids of whole texts from public tokenizer files.

A file is read where the job is planned and sent with the tasks: a vocabulary's
size is fixed. Texts are encoded piece by piece, and the ids of pieces seen before
are remembered up to a fixed number of pieces.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from typing import Any

import tiktoken
from tokenizers import Tokenizer

# Pieces remembered by one task before it starts afresh.
REMEMBERED = 400_000

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The contents of a tokenizer file in ``folder``, by default the one that
    ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


# Runs of white space that overstrain the fast splitter's regular expressions.
LONG_GAP = 10_000
GAP = re.compile(rf"\s{{{LONG_GAP}}}")


class Whole(Exception):
    """A piece that cannot be encoded apart from its text."""


class Remembered(dict):
    """Results for pieces of text, each made on first use."""

    def __init__(self, make: Callable[[Any], Any]):
        super().__init__()
        self.make = make

    def __missing__(self, piece: Any) -> Any:
        made = self.make(piece)
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = made
        return made


def packed_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class ByteLevelEncoder:
    """Ids of a byte-level BPE tokenizer file, as its own library gives them without
    added tokens; a special token's string inside a text becomes that token."""

    def __init__(self, source: str):
        known = json.loads(source)
        self.library = Tokenizer.from_str(source)
        self.special = [t["content"] for t in known["added_tokens"]]
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in t): i for t, i in known["model"]["vocab"].items() if t not in self.special}
        self.ranks = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.after_space = Remembered(self.encode_after_space)

    def encode_after_space(self, piece: str) -> bytes:
        if not piece or piece[0].isspace():
            raise Whole
        return packed_ids(self.ranks.encode_ordinary(" " + piece))

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.special) or len(text) > LONG_GAP and GAP.search(text):
            return packed_ids(self.library.encode(text, add_special_tokens=False).ids)
        # a space before anything but white space always begins a piece, so such a
        # text is its pieces' ids in a row
        first, *pieces = text.split(" ")
        try:
            later = b"".join(map(self.after_space.__getitem__, pieces))
        except Whole:
            return packed_ids(self.ranks.encode_ordinary(text))
        return packed_ids(self.ranks.encode_ordinary(first)) + later
