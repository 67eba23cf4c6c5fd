"""Token ids of texts by way of the distinct pieces between their spaces."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

from grainlens.llm.arrow import ragged

# Pieces that a Python worker remembers, about 190 MB; beyond it the table starts anew, and words that are met again are encoded again.
MOST_PIECES = 700_000

# A space between two characters that aren't white space: byte-level BPE starts a new match at each.
_BREAK = re.compile(r"(?<=\S) (?=\S)")


class _Places(dict):
    """Piece -> its number; new pieces are numbered and listed.

    A key that ends in a space is a text and that space; any other stands for a space and the word after it.
    A word that is empty or has white space at an end gets -1: the spaces around it may belong together.
    """

    def __init__(self) -> None:
        self.new: list[str] = []
        self.count = 0

    def __missing__(self, piece: str) -> int:
        first = piece[-1:] == " "
        if not first and (not piece or piece.strip() != piece):
            self[piece] = -1
            return -1
        self[piece] = number = self.count
        self.new.append(piece[:-1] if first else " " + piece)
        self.count = number + 1
        return number


class PieceTable:
    """Encodes each distinct piece once for a task, with ``encode_many`` (pieces -> ids of each).

    Right for tokenizers that never join across a space between two words, and keep that space with the word after it.
    """

    def __init__(self, encode_many: Callable[[list[str]], list[list[int]]]) -> None:
        self.encode_many = encode_many
        self._restart()

    def _restart(self) -> None:
        self.places, self.flat, self.lengths = _Places(), np.empty(0, np.int32), np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        if len(self.places) > MOST_PIECES:
            self._restart()
        places, find, used = self.places, self.places.__getitem__, []
        for text in texts:
            if not text:
                used.append(np.empty(0, np.int64))
                continue
            first, *rest = text.split(" ")
            own = np.fromiter(map(find, [first + " ", *rest]), np.int64, len(rest) + 1)
            if own.min() < 0 or first[-1:].isspace():
                first, *rest = _BREAK.split(text)
                own = np.fromiter(map(find, [first + " ", *(f" {p} " if " " in p or p[-1].isspace() else p for p in rest)]), np.int64, len(rest) + 1)
            used.append(own)
        if places.new:
            ids = self.encode_many(places.new)
            self.lengths = np.concatenate([self.lengths, np.fromiter(map(len, ids), np.int64, len(ids))])
            self.flat = np.concatenate([self.flat, np.array([x for own in ids for x in own], np.int32)])
            places.new = []
        every = np.concatenate(used) if used else np.empty(0, np.int64)
        starts = np.cumsum(self.lengths) - self.lengths
        sizes = self.lengths[every]
        sums = np.concatenate(([0], np.cumsum(sizes)))
        ends = np.cumsum([len(u) for u in used], dtype=np.int64)
        return self.flat[ragged(starts[every], sizes)], np.diff(sums[np.concatenate(([0], ends))])
