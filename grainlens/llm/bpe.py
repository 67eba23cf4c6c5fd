"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid: those of two neighbouring parts join into that of the
whole by encoding a window around their boundary again. Two neighbouring tokens are
stable if their joined bytes encode to just these two. An encoding is right if all
its neighbours are stable, so the window grows only until its edges are. Long runs
without a split, such as a page of one letter, take n log n steps instead of n squared.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from grainlens.llm.arrow import map_batches, octets, slices
from grainlens.llm.pieces import PieceTable

#: The split pattern of the 50k byte-level vocabularies; each match is encoded by itself.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LEAF = 24


def encode_texts(docs: DataFrame, ranks_file: str, split: str = SPLIT) -> DataFrame:
    """Add ``ids array<int>``, the BPE token ids of ``text``, to all columns of ``docs``.

    ``ranks_file`` lists a base64 token and its rank per line. Texts are encoded whole, without
    special tokens; a null or empty text has no ids. An existing column ``ids`` is replaced.
    """
    with open(ranks_file, "rb") as file:
        data = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop("ids").withColumn("text", F.col("text").cast("string"))
    schema = docs.withColumn("ids", F.lit(None).cast("array<int>")).schema
    return map_batches(docs, lambda batches: _encoded(batches, data.value, split), schema)


def decode_ids(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Replace ``ids`` by ``decoded binary``, the bytes of the tokens one after another; null ids give no bytes.

    An id outside the vocabulary fails the job.
    """
    with open(ranks_file, "rb") as file:
        data = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = docs.drop("ids", "decoded").withColumn("decoded", F.lit(None).cast("binary")).schema
    return map_batches(docs.drop("decoded"), lambda batches: _decoded(batches, data.value), schema)


class Bpe:
    """Encoder and decoder of one vocabulary (bytes of each token -> rank)."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = [b""] * (1 + max(ranks.values(), default=-1))
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.stable: Callable[[bytes, bytes], bool] = lru_cache(1 << 16)(lambda a, b: self.merged(a + b) == [a, b])

    def merged(self, text: bytes) -> list[bytes]:
        """Tokens of a short text: join the neighbours of lowest rank, leftmost first, until none can be joined."""
        if text in self.ranks:
            return [text]
        find, none, cuts = self.ranks.get, len(self.tokens), list(range(len(text) + 1))
        ranks = [find(text[i : i + 2], none) for i in range(len(text) - 1)]
        while ranks and (least := min(ranks)) < none:
            i = ranks.index(least)
            del cuts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = find(text[cuts[i - 1] : cuts[i + 1]], none)
            if i < len(ranks):
                ranks[i] = find(text[cuts[i] : cuts[i + 2]], none)
        return [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def encode(self, text: bytes) -> list[bytes]:
        """Tokens of a text without split points: both halves, joined."""
        if len(text) <= _LEAF or text in self.ranks:
            return self.merged(text)
        half = len(text) // 2
        return self.join(self.encode(text[:half]), self.encode(text[half:]))

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of both texts together."""
        i = j = 1
        while True:
            window = self.merged(b"".join(left[-i:] + right[:j]))
            left_ok = i >= len(left) or self.stable(left[-i - 1], window[0])
            right_ok = j >= len(right) or self.stable(window[-1], right[j])
            if left_ok and right_ok:
                return left[:-i] + window + right[j:]
            i, j = i + (not left_ok), j + (not right_ok)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of both halves of the ids, joined."""
        if len(ids) <= 4096:
            return b"".join(map(self.tokens.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def read_ranks(data: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


@lru_cache(maxsize=1)
def _piece_table(data: bytes, split: str) -> PieceTable:
    """Kept between the tasks of a Python worker, so that each encodes a word once."""
    bpe, find = Bpe(read_ranks(data)), regex.compile(split).findall

    @lru_cache(maxsize=1 << 16)
    def ids(match: str) -> list[int]:
        return [bpe.ranks[t] for t in bpe.encode(match.encode())]

    return PieceTable(lambda pieces: [[x for match in find(p) for x in ids(match)] for p in pieces])


def _encoded(batches: Iterator[pa.RecordBatch], data: bytes, split: str) -> Iterator[pa.RecordBatch]:
    table = _piece_table(data, split)
    for batch in slices(batches, limit=2 << 20):
        flat, counts = table.encode([t.decode() for t in octets(batch.column("text"))])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(flat, pa.int32()))
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], data: bytes) -> Iterator[pa.RecordBatch]:
    bpe = Bpe(read_ranks(data))
    for batch in batches:
        names = [n for n in batch.schema.names if n != "ids"]
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            lists = part.column("ids")
            flat, ends = lists.flatten().to_numpy().tolist(), np.cumsum(lists.value_lengths().fill_null(0).to_numpy()).tolist()
            texts = [bpe.decode(flat[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), pa.array(texts, pa.binary())], [*names, "decoded"])
