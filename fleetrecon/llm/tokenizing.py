"""Encoding texts with a byte-level BPE tokenizer file, fast.

The tokenizer splits a text into pieces (a word with the space before it, a number, punctuation)
and encodes each piece by itself.  :class:`PieceEncoder` remembers the pieces it has encoded, so
a frequent word costs one look-up.  It splits a text itself only if all of its characters belong
to a set for which the split is certain; any other text goes to the tokenizer whole.  The ids are
the tokenizer's own in both cases.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

ID_TYPE = np.dtype("<u4")
END_ID = 0
REMEMBERED = 300_000  # pieces kept by a Python worker, about 60 MB

_LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
_CERTAIN = re.compile("[\n -~À-ɏ]*")
_PIECE = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[0-9]+| ?[^\s{_LETTER}0-9]+|\s+(?!\S)|\s+"
)


def default_tokenizer() -> str:
    """The file byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file.  It is read on the driver and goes to the tasks with
    their code, so executors need no copy of the file."""
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return file.read()


class PieceEncoder(dict):
    """Ids of the pieces met so far, as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        split = parts["pre_tokenizer"] or {}
        self.by_piece = (
            parts["normalizer"] is None and parts["post_processor"] is None
            and split.get("type") == "ByteLevel" and split["use_regex"]
            and not split["add_prefix_space"]
        )
        self.added = [x["content"] for x in parts["added_tokens"]]
        self.model = self.tokenizer.model
        self.bytes_as_text = _byte_alphabet()

    def __missing__(self, piece: str) -> bytes:
        shown = piece.encode("utf-8").decode("latin-1").translate(self.bytes_as_text)
        ids = np.array([t.id for t in self.model.tokenize(shown)], ID_TYPE).tobytes()
        if len(self) < REMEMBERED:
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text without special tokens, and the end id after them."""
        text = text or ""
        if self.by_piece and _CERTAIN.fullmatch(text) and not any(x in text for x in self.added):
            ids = b"".join(map(self.__getitem__, _PIECE.findall(text)))
        else:
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = np.array(found, ID_TYPE).tobytes()
        return ids + END_ID.to_bytes(ID_TYPE.itemsize, "little")


def _byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself if it
    is printable in Latin-1, else the next free one from U+0100 on."""
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    free = iter(range(0x100, 0x200))
    return {b: chr(b) if chr(b) in alphabet else chr(next(free)) for b in range(256)}


@lru_cache(maxsize=1)
def encoder(definition: str) -> PieceEncoder:
    """The encoder of this Python worker, kept from one task to the next."""
    return PieceEncoder(definition)
