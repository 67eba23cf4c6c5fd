"""Packing of documents into training sequences by best-two-fit.

A sequence is filled greedily with the longest documents that fit. Then its smallest
document gives way to two others, if these fill the gap that it leaves more
tightly. Lengths are bounded by the capacity, so documents of one length are
interchangeable: the plan needs only how many there are of each length, and a
filled sequence is repeated as often as the documents last. Spark numbers the documents
of each length, which gives each its place in the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.functions import arrow_udf

from grainlens.llm.arrow import map_batches, octets, slices, written
from grainlens.llm.token_files import piece_table


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and place every document in a sequence of at most ``capacity`` tokens.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library; texts are encoded whole, without added
    special tokens, and ``end_id`` closes each document (a null or empty text is only that). Documents longer than
    ``capacity`` are cut into pieces of that length, of which the first may be shorter; no other document is cut.

    Returns one row per piece: ``doc_id`` (of any type, as it is), ``piece`` (from 0), ``start`` (its document's
    tokens before it), ``length``, ``ids``, ``ids_crc32`` (checksum of the ids as little-endian 32-bit
    integers), ``sequence_id`` (from 0, none left out) and ``offset`` in the sequence. Rows that share a doc_id, or
    have none, are documents of their own.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids array<int>, ids_crc32 long, part int, nth long"
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    pieces = written(map_batches(texts, lambda batches: _pieces(batches, model.value, capacity, end_id), schema), "pieces")

    amounts = pieces.groupBy("part", "length").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    amounts = written(amounts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "amounts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in amounts.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most one row per length
        counts[row.length] = row.n
    slots = plan(counts)

    @arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(list(map(pa.array, locate(slots, length.to_numpy(), rank.to_numpy()))), ["sequence_id", "offset"])

    placed = pieces.join(amounts.drop("count"), ["part", "length"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "ids_crc32", "place.sequence_id", "place.offset")


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, ids, doc_ids``: the token ids of each packed sequence, and its documents in order."""
    parts = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids"))


def plan(counts: np.ndarray) -> np.ndarray:
    """Where documents go, given how many there are of each length (``counts[length]``); the capacity is the largest length.

    Returns slots, ascending by length and rank: ``length, rank, copies, sequence, offset``. The documents of this length from
    ``rank`` on go to consecutive sequences, ``copies`` to each, side by side from ``offset`` on.
    """
    left, used, sequence, slots = counts.copy(), np.zeros_like(counts), 0, []
    while left.any():
        chosen = fill(left)
        times, offset = min(int(left[size]) // n for size, n in chosen.items()), 0
        for size, n in chosen.items():
            slots.append((size, int(used[size]), n, sequence, offset))
            offset += size * n
            used[size] += n * times
            left[size] -= n * times
        sequence += times
    return np.array(sorted(slots), np.int64).reshape(-1, 5)


def fill(left: np.ndarray) -> Counter[int]:
    """The lengths that share the next sequence, and how many documents of each."""
    sizes, chosen, gap = np.flatnonzero(left), Counter(), len(left) - 1
    while (at := int(np.searchsorted(sizes, gap, "right"))) and gap:
        size = int(sizes[at - 1])
        chosen[size] = min(gap // size, int(left[size]))
        gap -= size * chosen[size]
        sizes = sizes[: at - 1]
    smallest = min(chosen)
    pair = _pair(left, chosen, gap + smallest) if gap else (0, 0)
    if sum(pair) > smallest:
        chosen.subtract([smallest])
        chosen.update(pair)
    return +chosen


def _pair(left: np.ndarray, chosen: Counter[int], gap: int) -> tuple[int, int]:
    """The two documents left that fill the gap best; of equally good pairs the one with the longest document."""
    rest = left[: gap + 1].copy()
    for size, n in chosen.items():
        if size <= gap:
            rest[size] -= n
    sizes = np.flatnonzero(rest)
    other = np.searchsorted(sizes, gap - sizes, "right") - 1
    own = np.arange(len(sizes))
    other -= (other == own) & (rest[sizes] < 2)
    fits = other >= 0
    if not fits.any():
        return 0, 0
    sums = np.where(fits, sizes + sizes[other], 0)
    best = len(sums) - 1 - int(np.argmax(sums[::-1]))
    return int(sizes[best]), int(sizes[other[best]])


def locate(slots: np.ndarray, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the ``rank``-th document of each length."""
    size, first, copies, sequence, offset = slots.T
    step = first.max(initial=0) + 1  # sets the lengths apart by more than any rank at which a slot starts
    at = np.searchsorted(size * step + first, length * step + np.minimum(rank, step - 1), "right") - 1
    nth = rank - first[at]
    return sequence[at] + nth // copies[at], offset[at] + nth % copies[at] * size[at]


def _pieces(batches: Iterator[pa.RecordBatch], model: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    table, seen, part = piece_table(model), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
    for batch in slices(batches, limit=2 << 20):
        ids, counts = table.encode([t.decode() for t in octets(batch.column("text"))])
        ids, sizes = np.insert(ids, np.cumsum(counts), end_id), counts + 1
        amounts = -(-sizes // capacity)
        row = np.repeat(np.arange(len(sizes)), amounts)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(amounts) - amounts, amounts)
        first = sizes - (amounts - 1) * capacity
        lengths = np.where(piece == 0, first[row], capacity)
        starts = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
        nth = np.empty(len(row), np.int64)
        order = np.argsort(lengths, kind="stable")
        found, begins, n = np.unique(lengths[order], return_index=True, return_counts=True)
        nth[order] = np.arange(len(row)) - np.repeat(begins - seen[found], n)
        seen[found] += n
        ends = np.concatenate(([0], np.cumsum(lengths)))
        data = ids.astype("<u4")
        sums = [zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
        columns = [
            batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())), pa.array(sums, pa.int64()), pa.array(np.full(len(row), part), pa.int32()), pa.array(nth),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids", "ids_crc32", "part", "nth"])
