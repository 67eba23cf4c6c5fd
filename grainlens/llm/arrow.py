"""Helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession

from grainlens.session import new_scratch, ship_package

# Text bytes that one step of a task holds in memory at a time (a longer text is a step of its own).
SLICE_BYTES = 8 << 20
# Rows that the session may send to Python at once: Spark holds such a batch several times, outside its heap. A lower setting stays.
BATCH_ROWS, _BATCH_SETTING = 2000, "spark.sql.execution.arrow.maxRecordsPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors, and batches of whole texts that leave them memory to work in."""
    ship_package(df.sparkSession)
    if not 0 < int(df.sparkSession.conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        df.sparkSession.conf.set(_BATCH_SETTING, BATCH_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        give_back_memory()

    return df.mapInArrow(run, schema)


def map_groups(groups: GroupedData, function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """``applyInArrow`` for groups that take much memory to work on."""

    def run(table: pa.Table) -> pa.Table:
        result = function(table)
        give_back_memory()
        return result

    return groups.applyInArrow(run, schema)


def give_back_memory() -> None:
    """Return freed memory to the system: Python workers wait for the next task with all that they keep."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries keep freed memory and can give it back
        trim(0)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back: cuts lineage, survives lost executors.

    The shuffle files of the write are deleted at its end; Spark would keep them until its driver collects garbage.
    """
    spark, path = df.sparkSession, new_scratch(df.sparkSession, label)
    before = spark.conf.get(_CLEANUP_SETTING, "false")
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes of ``column`` each; every row comes once, whole."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def octets(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """Combine two 64-bit hashes, in order, into one."""
    x = a * _MULTIPLY + b
    x ^= x >> np.uint64(32)
    x *= _SPREAD
    x ^= x >> np.uint64(29)
    return x


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (runs of bytes other than ASCII white space), and the number of words of each text."""
    words = [t.split() for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.empty(int(counts.sum()), dtype=object)
    flat[:] = list(chain.from_iterable(words))
    return (pd.util.hash_array(flat, categorize=False) if len(flat) else np.empty(0, np.uint64)), counts


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words, built by doubling; empty if there are fewer words."""
    if len(words) < width:
        return np.empty(0, np.uint64)
    done, out, power, span = 0, None, words, 1
    while True:
        if width & span:
            out = power if out is None else mix(out[: len(power) - done], power[done:])
            done += span
        if done == width:
            return out[: len(words) - width + 1]
        power = mix(power[: len(power) - span], power[span:])
        span *= 2


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending 64-bit integers as byte planes of their differences, which shuffle compression shrinks well."""
    return np.diff(values, prepend=values.dtype.type(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def pack(values: np.ndarray) -> bytes:
    """64-bit integers as byte planes."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def bucket_cuts(values: np.ndarray, buckets: int) -> np.ndarray:
    """Where each of ``buckets`` equal ranges of the 64-bit space starts and ends in sorted ``values``."""
    edges = (np.arange(1, buckets, dtype=np.float64) / buckets * 2.0**64).astype(np.uint64)
    return np.concatenate(([0], np.searchsorted(values, edges), [len(values)]))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i] - 1`` for all i, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(int(ends[-1]) if len(ends) else 0)
