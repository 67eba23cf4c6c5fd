"""Corpora of token ids in compact binary files, written and read by Spark tasks.

A file holds blocks. Each block ranks its own ids by frequency and stores the rank of
every token in 1 to 4 bytes; two control bits per token, kept apart from the data,
tell how many. Readers turn a control byte into four lengths with one table lookup.

Layout of a block (little-endian): ``magic, documents, ids, distinct ids`` as 4 unsigned 64-bit
integers, then doc_id (int64) and token count (uint32) of each document, the ids by rank (uint32),
control bytes, and the length of the data (uint64) with the data.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress
from typing import TYPE_CHECKING, BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from grainlens.llm.arrow import map_batches, octets, shuffle_partitions, slices, written
from grainlens.llm.pieces import PieceTable

if TYPE_CHECKING:
    from tokenizers import Tokenizer

MAGIC = 0x314B4C42444B4F54
_LENGTHS = np.array([[(c >> 2 * i & 3) + 1 for i in range(4)] for c in range(256)], np.uint8)
# Text of Latin letters, digits and marks: matches of the split pattern start where the kind of character changes, and no token reaches across.
# Left out are the apostrophe (its endings are matches of their own) and "<", which opens special tokens.
_PLAIN = re.compile(r" ?[!-&(-;=-~\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+(?:\n[!-&(-;=-~\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+)*")
# Bytes of such text, and places within it where the kind changes: letter, digit, mark, line feed, or a space that isn't first.
_PLAIN_BYTES = re.compile(rb"[\x80-\xBF]?(?:[ \n!-&(-;=-~]|[\xC3-\xC9][\x80-\xBF])*[\xC3-\xC9]?")
_CHANGE = re.compile(rb"(?:[A-Za-z\x80-\xFF](?![A-Za-z\x80-\xFF])|[0-9](?![0-9])|[!-&(-/:;=-@\[-`{-~](?![!-&(-/:;=-@\[-`{-~])|\n(?!\n))(?!$)")
# Byte-level vocabularies spell white space, control bytes and the soft hyphen with the characters from 256 on, in order.
_SPELLED = np.arange(256, dtype="<u4")
_SPELLED[[*range(33), *range(127, 161), 173]] = 256 + np.arange(68)
_FILES = "path string, part int, blocks int, documents long, n_tokens long"


def write_corpus(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs(doc_id, text)`` in ascending doc_id order into token files under ``folder``.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library; texts are encoded whole, without added
    special tokens, and ``end_id`` closes each document (a null or empty text is only that). ``folder`` is a
    path or URI that pyarrow can write to from every executor. Returns one row per file, ``path, part, blocks, documents,
    n_tokens, start`` (tokens in all files before it); a file that isn't listed was left by a task that was run again.
    Rows without a doc_id come first and are stored with the smallest 64-bit integer as id.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    ordered = docs.select(ids.alias("doc_id"), F.col("text").cast("string").alias("text")).repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    files = written(map_batches(ordered, lambda batches: _write_file(batches, model.value, folder, end_id), _FILES), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_corpus(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` of every document in the listed files (as ``write_corpus`` returns them)."""
    dealt = files.select("path", "start").repartition(shuffle_partitions(spark), "path")
    return map_batches(dealt, _read_files, "doc_id long, start long, ids array<int>")


def write_block(out: BinaryIO, doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
    amounts = np.bincount(ids)
    ranked = np.argsort(-amounts, kind="stable")[: np.count_nonzero(amounts)]
    rank = np.zeros(len(amounts), np.uint32)
    rank[ranked] = np.arange(len(ranked))
    values = rank[ids]
    sizes = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.concatenate([sizes, np.zeros(-len(sizes) % 4, np.uint8)]).reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= sizes[:, None]]
    out.write(np.array([MAGIC, len(doc_ids), len(ids), len(ranked)], "<u8").tobytes())
    for part in (doc_ids.astype("<i8"), counts.astype("<u4"), ranked.astype("<u4"), control, np.array([len(data)], "<u8"), data):
        out.write(part.tobytes())


def read_block(file: BinaryIO) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Document ids, token counts and all token ids of the next block; None at the end of the file."""

    def take(n: int, kind: str) -> np.ndarray:
        size = n * np.dtype(kind).itemsize
        if len(data := file.read(size)) != size:
            raise ValueError("the token file ends within a block")
        return np.frombuffer(data, kind)

    if not (head := file.read(32)):
        return None
    magic, documents, n, distinct = np.frombuffer(head, "<u8").tolist()
    if magic != MAGIC:
        raise ValueError("this is no token file")
    doc_ids, counts, ranked, control = take(documents, "<i8"), take(documents, "<u4"), take(distinct, "<u4"), take(-(-n // 4), "u1")
    data = np.concatenate([take(int(take(1, "<u8")[0]), "u1"), np.zeros(3, np.uint8)])
    lengths = _LENGTHS[control].ravel()[:n]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    ranks = data[starts].astype(np.uint32)
    for byte in (1, 2, 3):
        more = np.flatnonzero(lengths > byte)
        ranks[more] |= data[starts[more] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return doc_ids, counts, ranked[ranks]


@lru_cache(maxsize=1)
def piece_table(model: str) -> PieceTable:
    """Kept between the tasks of a Python worker, so that each encodes a word once."""
    from tokenizers import Tokenizer

    return PieceTable(_WordEncoder(Tokenizer.from_str(model)))


class _WordEncoder:
    """Ids of each piece. Plain ones go straight to the tokenizer's BPE model, which takes a third of the time."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.merge = tokenizer, tokenizer.model.tokenize
        self.match = _PLAIN.fullmatch if tokenizer.normalizer is None and _splits_itself(tokenizer.get_vocab(with_added_tokens=False)) else lambda piece: None

    def __call__(self, pieces: list[str]) -> list[list[int]]:
        plain = [self.match(p) is not None for p in pieces]
        spelled = iter(_spell("\x7f".join(compress(pieces, plain))).split(_spell("\x7f")))
        others = iter(self.tokenizer.encode_batch_fast([p for p, own in zip(pieces, plain, strict=True) if not own], add_special_tokens=False))
        merge = self.merge
        return [[t.id for t in merge(next(spelled))] if own else next(others).ids for own in plain]


def _spell(text: str) -> str:
    return _SPELLED[np.frombuffer(text.encode(), np.uint8)].tobytes().decode("utf-32-le")


def _splits_itself(vocabulary: Iterable[str]) -> bool:
    """Whether no token that plain text can hold reaches across a change of kind, so that such text needs no splitting."""
    byte = {chr(c): b for b, c in enumerate(_SPELLED.tolist())}
    tokens = (bytes(byte[c] for c in t) for t in vocabulary if all(c in byte for c in t))
    return not any(_PLAIN_BYTES.fullmatch(t) and (_CHANGE.search(t) or b" " in t.lstrip(b" ")) for t in tokens)


def _write_file(batches: Iterator[pa.RecordBatch], model: str, folder: str, end_id: int) -> Iterator[pa.RecordBatch]:
    table = piece_table(model)
    out = path = None
    part = blocks = documents = tokens = 0
    try:
        for batch in slices(batches, limit=4 << 20):
            if out is None:
                system, root = FileSystem.from_uri(folder)
                system.create_dir(root, recursive=True)
                part, name = batch.column("part")[0].as_py(), uuid.uuid4().hex
                path = f"{folder.rstrip('/')}/{part:06d}-{name}.tokens"
                out = system.open_output_stream(f"{root.rstrip('/')}/{part:06d}-{name}.tokens")
            ids, counts = table.encode([t.decode() for t in octets(batch.column("text"))])
            ids = np.insert(ids, np.cumsum(counts), end_id)
            write_block(out, batch.column("doc_id").to_numpy(), counts + 1, ids)
            blocks, documents, tokens = blocks + 1, documents + batch.num_rows, tokens + len(ids)
    finally:
        if out is not None:
            out.close()
    if path:
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([part], pa.int32()), pa.array([blocks], pa.int32()), pa.array([documents]), pa.array([tokens])], ["path", "part", "blocks", "documents", "n_tokens"])


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
            system, place = FileSystem.from_uri(path)
            with system.open_input_stream(place) as file:
                while (block := read_block(file)) is not None:
                    doc_ids, counts, ids = block
                    ends = np.cumsum(counts, dtype=np.int64)
                    lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(ids.astype(np.int32)))
                    yield pa.RecordBatch.from_arrays([pa.array(doc_ids), pa.array(start + ends - counts), lists], ["doc_id", "start", "ids"])
                    start += int(ends[-1])
