"""Exact top-k inner products in three phases with a uniform threshold.

The dimensions of all vectors are dealt into lists. First every task takes the
best entries of each of its lists and scores them in full; the k-th best score
over all tasks is a cutoff that no answer falls below. An answer then has at least
the mean share, cutoff / lists, in one of the lists, so the entries that reach it are
sufficient. Their remaining scores are resolved exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from grainlens.llm.arrow import map_batches

# Queries that are searched for in one pass over the vectors, and query-row scores that a task holds at a time.
PASS_QUERIES, HELD_SCORES = 16384, 1 << 20
LISTS = 4


def top_products(vectors: DataFrame, is_query: str, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each query row of ``vectors(vec_id, embedding)``, the ``k`` other vectors with the highest inner product.

    ``is_query`` is a SQL condition on vec_id. Components x become floor(scale * x), so scores are exact
    integers; equal scores go to the smaller vec_id. Returns ``query_id, rank, vec_id, score``. Rows without an
    id, or whose vector is null or holds a null or non-finite component, take no part; vectors of another length
    than the query's are no candidates. Identical rows count once among the queries, each among the candidates.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null and embedding is not null")
    rows = rows.where("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    queries = rows.where(is_query).distinct()
    passes, out = max(1, math.ceil(queries.count() / PASS_QUERIES)), None
    for part in range(passes):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == part).toPandas()
        found = _answers(rows, [(int(i), np.floor(np.asarray(v, float) * scale)) for i, v in zip(own.vec_id, own.embedding, strict=True)], k, scale)
        out = found if out is None else out.unionByName(found)
    return out


def _answers(rows: DataFrame, queries: list[tuple[int, np.ndarray]], k: int, scale: int) -> DataFrame:
    context, schema = rows.sparkSession.sparkContext, "query int, query_id long, vec_id long, score long"
    groups: dict[int, list[int]] = {}
    for n, (_, vector) in enumerate(queries):
        groups.setdefault(len(vector), []).append(n)
    asked = context.broadcast({size: (np.array(own), np.array([queries[n][0] for n in own]), np.array([queries[n][1] for n in own]).reshape(len(own), size)) for size, own in groups.items()})
    place = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")

    lists = map_batches(rows, lambda batches: _search(batches, asked.value, None, k, scale), schema)
    kth = lists.withColumn("rank", F.row_number().over(place)).where(F.col("rank") == k).select("query", "score").toPandas()
    cutoffs = np.full(len(queries), -np.inf)
    cutoffs[kth["query"].to_numpy(int)] = kth["score"]
    cutoff = context.broadcast(cutoffs)
    enough = map_batches(rows, lambda batches: _search(batches, asked.value, cutoff.value, k, scale), schema)
    return enough.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(batches: Iterator[pa.RecordBatch], asked: dict, cutoff: np.ndarray | None, k: int, scale: int) -> Iterator[pa.RecordBatch]:
    """The task's best entries for each query: by list if there is no cutoff yet, else all that can reach it."""
    best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    names = {}
    for batch in batches:
        ids, sizes = batch.column("vec_id").to_numpy(), batch.column("embedding").value_lengths().to_numpy()
        flat = np.floor(batch.column("embedding").flatten().to_numpy() * scale)
        starts = np.cumsum(sizes) - sizes
        for size in np.unique(sizes).tolist():
            if size not in asked:
                continue
            chosen = np.flatnonzero(sizes == size)
            block = flat[starts[chosen][:, None] + np.arange(size)]
            numbers, query_ids, vectors = asked[size]
            for q in range(0, len(numbers), 1024):
                for r in range(0, len(chosen), HELD_SCORES // 1024):
                    some, mine = block[r : r + HELD_SCORES // 1024], ids[chosen[r : r + HELD_SCORES // 1024]]
                    cut = None if cutoff is None else cutoff[numbers[q : q + 1024]]
                    for i, rows, scores in _entries(vectors[q : q + 1024], some, cut, k):
                        n = int(numbers[q + i])
                        names[n] = int(query_ids[q + i])
                        other = mine[rows] != names[n]
                        old = best.get(n, (np.empty(0, np.int64), np.empty(0, np.int64)))
                        found, scores = np.concatenate([old[0], mine[rows][other]]), np.concatenate([old[1], scores[other]])
                        order = np.lexsort((found, -scores))[:k]
                        best[n] = found[order], scores[order]
    for n, (found, scores) in best.items():
        yield pa.RecordBatch.from_arrays([pa.array([n] * len(found), pa.int32()), pa.array([names[n]] * len(found), pa.int64()), pa.array(found), pa.array(scores)], ["query", "query_id", "vec_id", "score"])


def _entries(queries: np.ndarray, rows: np.ndarray, cutoff: np.ndarray | None, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, rows that are among the best of a list or reach their share of the cutoff, with whole scores."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, rows.shape[1])
    if bound >= 2.0**53:  # doubles would round: 64-bit integers stay exact
        queries, rows = queries.astype(np.int64), rows.astype(np.int64)
    lists = [queries[:, c] @ rows[:, c].T for c in np.array_split(np.arange(rows.shape[1]), LISTS)]
    whole = sum(lists)
    if cutoff is None:
        most = min(k + 1, len(rows))  # one more, as the query itself may be among them
        top = np.concatenate([np.argpartition(-x, most - 1, axis=1)[:, :most] for x in lists], axis=1)
        for i, found in enumerate(top):
            found = np.unique(found)
            yield i, found, whole[i, found].astype(np.int64)
        return
    near = np.maximum.reduce(lists) * LISTS >= cutoff[:, None]
    near &= whole >= cutoff[:, None]
    for i in np.flatnonzero(near.any(axis=1)):
        found = np.flatnonzero(near[i])
        yield i, found, whole[i, found].astype(np.int64)
