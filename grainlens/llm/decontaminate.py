"""Search for benchmark passages in documents by the Wu-Manber method.

All passages are searched for at once. A table over blocks of bytes tells how far
the search may skip; where it may not, the passages that end their first part in
this block are compared with the text directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from grainlens.llm.arrow import map_batches, octets, slices, written

# Benchmark text, in bytes, that one pass over the documents searches for; more text takes more passes.
PASS_BYTES = 16 << 20
BLOCK = 12

# Bytes of words (digits, letters and all non-ASCII bytes) in lower case, all others as a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, with_text: bool = False) -> DataFrame:
    """Mark the words of ``docs(doc_id, text)`` that repeat ``window`` consecutive words of ``items(item_id, text)``.

    Returns ``doc_id, n_words, n_hit, items`` (distinct ids of the items found, as
    strings in ascending order) and, if asked for, ``text``; one row per input row, with a doc_id of any type as it is. Words are runs of ASCII
    letters and digits and of non-ASCII characters, with A-Z lower-cased. An item
    with fewer words is one window; items and texts without words match nothing.
    Windows of an item without an id count as hits but name no item.
    """
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES))
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    found = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.lit(None).cast("binary").alias("hit"), F.array().cast("array<string>").alias("items"))
    kind = dict(docs.dtypes)["doc_id"]
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        patterns = docs.sparkSession.sparkContext.broadcast(Patterns([((r.text or "").encode(), r.item_id) for r in own], window))
        found = map_batches(found, lambda batches, patterns=patterns: _searched(batches, patterns.value), f"doc_id {kind}, text string, hit binary, items array<string>, n_words long, n_hit long")
        if part < parts - 1:
            found = written(found.drop("n_words", "n_hit"), "passages")
    return found.select("doc_id", "n_words", "n_hit", F.array_sort(F.array_distinct("items")).alias("items"), *["text"] * with_text)


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class Patterns:
    """Search tables for the word windows of all items; each pattern is its words with a space before and after each."""

    def __init__(self, items: list[tuple[bytes, str | None]], window: int) -> None:
        owners: dict[bytes, set[str]] = defaultdict(set)
        for text, item in items:
            words = normal_words(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners[b" " + b" ".join(words[i : i + window]) + b" "] |= {item} - {None}
        self.owners = {k: sorted(v) for k, v in owners.items()}
        lengths: dict[int, list[bytes]] = defaultdict(list)
        for pattern in self.owners:  # short patterns would shorten every skip, so each range of lengths has its own tables
            lengths[len(pattern).bit_length()].append(pattern)
        self.tables = [_tables(patterns) for _, patterns in sorted(lengths.items())]

    def search(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Every place in the text where a pattern starts, with the pattern."""
        for first, block, skips, ends in self.tables:
            farthest, skip, at, stop = first - block + 1, skips.get, first - block, len(text) - block
            while at <= stop:
                jump = skip(text[at : at + block], farthest)
                if jump:
                    at += jump
                    continue
                start = at - first + block
                for pattern in ends[text[at : at + block]]:
                    if text.startswith(pattern, start):
                        yield start, pattern
                at += 1


def _tables(patterns: list[bytes]) -> tuple[int, int, dict[bytes, int], dict[bytes, list[bytes]]]:
    """Over the first part, as long as the shortest pattern: the distance of each block from its end, and patterns by last block."""
    first = min(map(len, patterns))
    block = min(BLOCK, first)
    skips: dict[bytes, int] = {}
    ends: dict[bytes, list[bytes]] = defaultdict(list)
    for pattern in patterns:
        for i in range(first - block + 1):
            piece = pattern[i : i + block]
            skips[piece] = min(skips.get(piece, first), first - block - i)
        ends[pattern[first - block : first]].append(pattern)
    return first, block, skips, dict(ends)


def _searched(batches: Iterator[pa.RecordBatch], patterns: Patterns) -> Iterator[pa.RecordBatch]:
    """Search whole texts; ``hit`` holds a bit for each word where an earlier pass or this one found a passage."""
    for batch in slices(batches):
        before, hits, items, n_words, n_hit = batch.column("hit").to_pylist(), [], [], [], []
        for text, old, names in zip(octets(batch.column("text")), before, batch.column("items").to_pylist(), strict=True):
            words = normal_words(text)
            line = b" " + b" ".join(words) + b" "
            found, marks = set(names), None if old is None else np.unpackbits(np.frombuffer(old, np.uint8), count=len(words))
            places = None
            for start, pattern in patterns.search(line):
                if marks is None:
                    marks = np.zeros(len(words), np.uint8)
                if places is None:
                    places = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
                word = int(np.searchsorted(places, start))
                marks[word : word + pattern.count(b" ") - 1] = 1
                found.update(patterns.owners[pattern])
            hits.append(None if marks is None else np.packbits(marks).tobytes())
            items.append(list(found))
            n_words.append(len(words))
            n_hit.append(0 if marks is None else int(marks.sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text"), pa.array(hits, pa.binary()), pa.array(items, pa.list_(pa.string())), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64())],
            ["doc_id", "text", "hit", "items", "n_words", "n_hit"],
        )
