"""Removal of repeated passages by looking up word windows in an index of earlier text.

Documents, in ascending id order, are cut into reference blocks. Each block sends
the hashes of all its word windows to a shared index, which tells it the ones that
start in an earlier block too. The words of those, and of windows that start further
up in the block itself, are cut. Every window is looked up, so a passage that
continues from another source is not missed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from grainlens.llm.arrow import bucket_cuts, octets, pack_sorted, run_hashes, shuffle_partitions, unpack_sorted, word_hashes, written
from grainlens.session import ship_package

# Text bytes of one reference block; a task holds one block at a time.
BLOCK_BYTES = 8 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def remove_repeats(docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES, others: Sequence[str] = ()) -> DataFrame:
    """Cut every passage of at least ``window`` words that also starts earlier out of ``docs(doc_id, text)``.

    Returns ``doc_id, text, n_words, n_removed`` and the columns named in ``others``,
    which stay with their row; one row per input row. Earlier
    means a smaller doc_id, or the same document further left; rows that share an
    id (and those without one, which come first) are ordered by their text. Words
    are runs of non-white-space. The words that stay keep the white space around
    them. A null or empty text has no words and comes back as it is. Windows are
    compared by 64-bit hashes.

    Only hashes travel: each block sends every distinct window once, so a passage
    in a third of all documents costs at most one entry per block. The index is done,
    and its files are gone, before texts are cut.
    """
    ship_package(docs.sparkSession)
    rest = [F.struct(*others).alias("rest")] if others else []
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *rest)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, -(-size // block_bytes))
    cuts = np.unique(np.array(docs.approxQuantile("doc_id", [i / n_blocks for i in range(1, n_blocks)], 0.2 / n_blocks) if n_blocks > 1 else [], dtype=np.int64))

    @arrow_udf("int")
    def block_of(ids: pa.Array) -> pa.Array:
        known = ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(cuts, known, "right").astype(np.int32))

    blocks = docs.withColumn("block", block_of("doc_id"))
    buckets = 2 * shuffle_partitions(docs.sparkSession)

    def index(table: pa.Table) -> pa.Table:
        _, _, hashes, _ = _parsed(table, window)
        distinct = np.unique(hashes)
        at = bucket_cuts(distinct, buckets)
        kept = np.flatnonzero(np.diff(at))
        return pa.table({"bucket": pa.array(kept, pa.int32()), "block": pa.array(np.full(len(kept), table["block"][0].as_py()), pa.int32()), "windows": pa.array([pack_sorted(distinct[at[i] : at[i + 1]]) for i in kept], pa.binary())})

    known = blocks.groupBy("block").applyInArrow(index, "bucket int, block int, windows binary").groupBy("bucket").applyInArrow(_earlier, "block int, bucket int, n int, seen binary")
    known = written(known, "earlier-windows")

    def cut(table: pa.Table, seen: pa.Table) -> pa.Table:
        return _cut(table, seen, window)

    schema = "doc_id long, text string, n_words long, n_removed long" + "".join(f", {name} {kind}" for name, kind in docs.dtypes[2:])
    found = blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(cut, schema)
    return found.select("doc_id", "text", "n_words", "n_removed", "rest.*") if others else found


def _parsed(table: pa.Table, window: int) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """The block in document order, words of each text, hashes of all windows within texts, and the word each starts at."""
    if table.num_rows > 1:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]) if not table["doc_id"].null_count else _nulls_first(table)
    words, counts = word_hashes(octets(table["text"].combine_chunks()))
    runs = run_hashes(words, window)
    ends = np.repeat(np.cumsum(counts), counts)[: len(runs)]
    starts = np.flatnonzero(np.arange(len(runs)) + window <= ends)
    return table, counts, runs[starts], starts


def _nulls_first(table: pa.Table) -> pa.Table:
    order = sorted(range(table.num_rows), key=lambda i: ((d := table["doc_id"][i].as_py()) is not None, d or 0, table["text"][i].as_py() or ""))
    return table.take(order)


def _earlier(table: pa.Table) -> pa.Table:
    """One range of the index: which windows of each block also occur in an earlier block."""
    table = table.sort_by("block")
    parts = [unpack_sorted(x) for x in table["windows"].to_pylist()]
    every = np.concatenate(parts)
    order = np.argsort(every, kind="stable")
    ranked = every[order]
    seen = np.zeros(len(every), bool)
    seen[order[1:]] = ranked[1:] == ranked[:-1]
    bits = [np.packbits(x).tobytes() for x in np.split(seen, np.cumsum([len(p) for p in parts])[:-1])]
    return pa.table({"block": table["block"], "bucket": table["bucket"], "n": pa.array([len(p) for p in parts], pa.int32()), "seen": pa.array(bits, pa.binary())})


def _cut(table: pa.Table, known: pa.Table, window: int) -> pa.Table:
    table, counts, hashes, starts = _parsed(table, window)
    gone = np.zeros(int(counts.sum()) + 1, np.int32)
    if len(hashes):
        known = known.sort_by("bucket")
        earlier = np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(known["seen"].to_pylist(), known["n"].to_pylist(), strict=True)]).astype(bool)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        again = starts[earlier[which] | (first[which] != np.arange(len(hashes)))]
        np.add.at(gone, again, 1)
        np.add.at(gone, again + window, -1)
    gone = np.cumsum(gone)[:-1] > 0
    ends = np.cumsum(counts)
    removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[np.concatenate(([0], ends))])
    texts = table["text"].to_pylist()
    for i in np.flatnonzero(removed):
        texts[i] = _without(texts[i].encode(), gone[ends[i] - counts[i] : ends[i]])
    rest = {"rest": table["rest"]} if "rest" in table.column_names else {}
    return pa.table({"doc_id": table["doc_id"], "text": pa.array(texts, pa.string()), "n_words": counts, "n_removed": removed} | rest)


def _without(text: bytes, gone: np.ndarray) -> str:
    """``text`` without the marked words; each takes the white space after it along."""
    space = _SPACE[np.frombuffer(text, np.uint8)]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    edges = np.flatnonzero(np.diff(np.concatenate(([1], gone.astype(np.int8), [1]))))
    begins = np.append(starts, len(text))[edges]
    return b"".join(text[a:b] for a, b in begins.reshape(-1, 2)).decode()
