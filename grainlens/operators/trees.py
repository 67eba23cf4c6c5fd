"""Boosted regression trees that grow from histograms summed by Spark.

Every input column is cut into at most ``BINS`` ranges once. A tree then grows level by
level: tasks sum targets and rows per node, column and range, and the best cut of each node
follows from those sums. All fits grow their next level in the same job, as they read the same rows,
and only the smaller child of a node is summed: its sibling has the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, functions as F

from grainlens.session import scratch_root, ship_package

BINS = 32
# Rows from which the cuts of a column are chosen; exact up to this number.
CUT_ROWS = 10_000
BLOCK_ROWS = 32_768
# Trees after which the state of the rows is saved, so that a lost executor doesn't repeat all of them.
SAVE_EVERY = 25

_NODE = np.dtype([("feature", "i8"), ("cut", "f8"), ("child", "i8"), ("value", "f8"), ("rows", "f8")])


class Fit(NamedTuple):
    """One model to grow: the number of its target, and its settings."""

    target: int
    trees: int
    rate: float
    depth: int


class BoostedTrees:
    """A fitted model: input columns with the values that replace missing ones, and weighted trees.

    ``trees`` maps a tree's number to its nodes: id -> (value, rows, left, right, feature, threshold), with -1 as children of a leaf.
    """

    def __init__(self, means: dict[str, float], trees: dict[int, dict[int, tuple]], weights: list[float]) -> None:
        self.means, self.trees, self.weights = means, trees, weights

    @cached_property
    def _arrays(self) -> list[np.ndarray]:
        out = []
        for nodes in self.trees.values():
            tree = _sprout(max(nodes) + 1)
            for i, (value, rows, left, _, feature, threshold) in nodes.items():
                tree[i] = (feature, threshold, left, value, rows) if left >= 0 else (0, np.inf, i, value, rows)
            out.append(tree)
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the input vector ``features`` and ``prediction``."""
        trees, weights = self._arrays, self.weights

        @F.arrow_udf("double")
        def predict(inputs: pa.Array) -> pa.Array:
            known = inputs.flatten().to_numpy(zero_copy_only=False).reshape(len(inputs), -1)
            total = np.zeros(len(inputs))
            for tree, weight in zip(trees, weights, strict=True):
                total += weight * tree["value"][_leaves(known, tree)]
            return pa.array(total)

        ship_package(df.sparkSession)
        inputs = F.array(*[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(mean)) for c, mean in self.means.items()])
        return df.withColumn("features", array_to_vector(inputs)).withColumn("prediction", predict(inputs))


def fit_trees(rows: DataFrame, targets: list[str], means: list[dict[str, float]], fits: list[Fit]) -> list[BoostedTrees]:
    """Fit all models on the rows that have their target, with ``means[target]`` in place of missing inputs.

    The first tree fits the target. Each later one fits what is left of it, the gradient of the squared error being twice that.
    """
    ship_package(rows.sparkSession)
    scratch_root(rows.sparkSession)
    cuts = [_cuts(rows.where(F.col(t).isNotNull()), own) for t, own in zip(targets, means, strict=True)]
    state, before, grown = _blocks(rows, targets, means, cuts, fits), None, [[] for _ in fits]
    for step in range(max((f.trees for f in fits), default=0)):
        growing = {k: f for k, f in enumerate(fits) if step < f.trees}
        trees = _grown(state, growing, [len(m) for m in means])
        for k, tree in trees.items():
            grown[k].append(tree)
        if before:
            before.unpersist()
        before, state = state, state.map(partial(_advanced, fits=growing, trees=trees, first=not step)).persist(StorageLevel.MEMORY_AND_DISK)
        if step % SAVE_EVERY == SAVE_EVERY - 1:
            state.checkpoint()
    for done in (before, state):
        if done:
            done.unpersist()
    return [BoostedTrees(means[f.target], {t: _nodes(tree, cuts[f.target]) for t, tree in enumerate(own)}, [1.0] + [2 * f.rate] * (f.trees - 1)) for f, own in zip(fits, grown, strict=True)]


def column_cuts(values: np.ndarray) -> np.ndarray:
    """Ascending thresholds halfway between neighbouring values, which part them into at most BINS ranges of about equal size."""
    found, counts = np.unique(values, return_counts=True)
    between = (found[:-1] + found[1:]) / 2
    if len(between) < BINS:
        return between
    share, kept, done = len(values) / BINS, [], np.cumsum(counts)
    for i, (before, after) in enumerate(zip(done, done[1:], strict=False)):
        wanted = share * (len(kept) + 1)
        if abs(before - wanted) < abs(after - wanted):
            kept.append(between[i])
    return np.array(kept[: BINS - 1])


def _cuts(rows: DataFrame, means: dict[str, float]) -> list[np.ndarray]:
    n = rows.count()
    some = rows.select(*means) if n <= CUT_ROWS else rows.select(*means).sample(CUT_ROWS / n, seed=42)
    values = some.select(*[F.col(c).cast("double") for c in means]).toPandas()
    return [column_cuts(values[c].astype(float).fillna(mean).to_numpy()) for c, mean in means.items()]


def _blocks(rows: DataFrame, targets: list[str], means: list[dict[str, float]], cuts: list[list[np.ndarray]], fits: list[Fit]) -> RDD:
    """Blocks ``(target, ranges, values, predictions)`` of rows: the range of each input (rows x inputs, as a row's inputs are read together), and a prediction per fit of the target."""

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t, name in enumerate(targets):
                known = batch.filter(batch.column(name).is_valid())
                if not known.num_rows:
                    continue
                ranges = np.empty((known.num_rows, len(means[t])), np.uint8)
                for i, (column, mean) in enumerate(means[t].items()):
                    values = known.column(column).to_numpy(zero_copy_only=False).astype(float)
                    ranges[:, i] = np.searchsorted(cuts[t][i], np.where(np.isnan(values), mean, values))
                yield pa.RecordBatch.from_pydict({"target": pa.array([t], pa.int32()), "ranges": [ranges.tobytes()], "values": [known.column(name).to_numpy().tobytes()]})

    def merged(parts: Iterable) -> Iterator[tuple]:
        held: dict[int, list] = {}
        for part in parts:
            values = np.frombuffer(part["values"])
            held.setdefault(part["target"], []).append((np.frombuffer(part["ranges"], np.uint8).reshape(len(values), -1), values))
            if sum(len(v) for _, v in held[part["target"]]) >= BLOCK_ROWS:
                yield block(part["target"], held.pop(part["target"]))
        for target, own in held.items():
            yield block(target, own)

    def block(target: int, own: list) -> tuple:
        values = np.concatenate([v for _, v in own])
        return target, np.concatenate([r for r, _ in own]), values, {k: np.zeros(len(values)) for k, f in enumerate(fits) if f.target == target}

    inputs = dict.fromkeys(c for own in means for c in own)
    plain = rows.select(*[F.col(c).cast("double").alias(c) for c in [*inputs, *targets]])
    parts = plain.mapInArrow(binned, "target int, ranges binary, values binary")
    return parts.repartition(rows.sparkSession.sparkContext.defaultParallelism).rdd.mapPartitions(merged).persist(StorageLevel.MEMORY_AND_DISK)


def _sprout(size: int) -> np.ndarray:
    """Nodes without cuts: each leads to itself."""
    tree = np.zeros(size, _NODE)
    tree["cut"], tree["child"] = np.inf, np.arange(size)
    return tree


def _leaves(inputs: np.ndarray, tree: np.ndarray, levels: int | None = None) -> np.ndarray:
    """The node that each row ends in, or is in after some ``levels``; ``inputs`` holds rows x inputs."""
    flat, at = inputs.ravel(), np.arange(len(inputs)) * inputs.shape[1]
    node, feature, cut, child = np.zeros(len(at), np.int64), tree["feature"].copy(), tree["cut"].copy(), tree["child"].copy()
    for _ in range(len(tree).bit_length() - 1 if levels is None else levels):
        node = child.take(node) + (flat.take(feature.take(node) + at) > cut.take(node))
    return node


def _grown(state: RDD, fits: dict[int, Fit], widths: list[int]) -> dict[int, np.ndarray]:
    """The next tree of each fit."""
    trees = {k: _sprout(2 ** (f.depth + 1) - 1) for k, f in fits.items()}
    asked, sums = {k: [0] for k in fits}, {}
    while asked:
        job = partial(_summed, fits=fits, trees=trees, asked=asked, widths=widths)
        parts = state.getNumPartitions()
        found, above, sums = state.mapPartitions(job).treeReduce(_added, 1 if parts <= 16 else 2), sums, {}
        for k, nodes in asked.items():
            for i, node in enumerate(nodes):
                sums[k, node] = found[k][:, :, i]
                if node:
                    sums[k, node - 1 if node % 2 == 0 else node + 1] = above[k, (node - 1) // 2] - found[k][:, :, i]
        asked = {}
        for (k, node), own in sums.items():
            tree = trees[k]
            if not node:
                tree["rows"][0] = own[1, 0].sum()
                tree["value"][0] = own[0, 0].sum() / tree["rows"][0]
            if _cut(tree, node, own) and 2 * node + 2 < len(tree) // 2:
                left = 2 * node + 1
                asked.setdefault(k, []).append(left if tree["rows"][left] <= tree["rows"][left + 1] else left + 1)
    return trees


def _summed(blocks: Iterable[tuple], fits: dict[int, Fit], trees: dict, asked: dict[int, list[int]], widths: list[int]) -> Iterator[dict]:
    """Sums of targets and numbers of rows by input, node asked for and range: fit -> (2, inputs, nodes, BINS)."""
    out = {k: np.zeros((2, widths[fits[k].target], len(nodes), BINS)) for k, nodes in asked.items()}
    for _, ranges, values, predictions in blocks:
        own = {k: values - predictions[k] for k in asked.keys() & predictions.keys()}
        if all(asked[k] == [0] for k in own):
            _add_sums(out, ranges, 0, own)
            continue
        for k, left in own.items():
            place = np.full(len(trees[k]), -1)
            place[asked[k]] = np.arange(len(asked[k])) * BINS
            at = place.take(_leaves(ranges, trees[k], (asked[k][0] + 1).bit_length() - 1))
            kept = np.flatnonzero(at >= 0)
            _add_sums(out, ranges.take(kept, 0), at.take(kept), {k: left.take(kept)})
    yield out


def _add_sums(out: dict[int, np.ndarray], ranges: np.ndarray, at: np.ndarray | int, left: dict[int, np.ndarray]) -> None:
    """Add rows, of which each belongs to the node with sums from ``at`` on, to the sums of all fits in ``left``."""
    for i, column in enumerate(np.ascontiguousarray(ranges.T)):
        key, rows = np.add(column, at, dtype=np.int64), None
        for k, values in left.items():
            size = out[k][0, i].size
            rows = np.bincount(key, minlength=size).reshape(-1, BINS) if rows is None else rows
            out[k][0, i] += np.bincount(key, values, size).reshape(-1, BINS)
            out[k][1, i] += rows


def _added(a: dict, b: dict) -> dict:
    return {k: a[k] + b[k] for k in a}


def _cut(tree: np.ndarray, node: int, sums: np.ndarray) -> bool:
    """Cut a node where the squared error falls most (the first such input and range), if it falls at all."""
    total, rows = sums[0, 0].sum(), sums[1, 0].sum()
    left, n = np.cumsum(sums, axis=2)[:, :, :-1]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where((n > 0) & (n < rows), left**2 / n + (total - left) ** 2 / (rows - n), -np.inf) - total**2 / rows
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    if not gain[i, j] > 1e-12 * (1 + total**2 / rows):
        return False
    child = 2 * node + 1
    tree["feature"][node], tree["cut"][node], tree["child"][node] = i, j, child
    tree["value"][child : child + 2] = left[i, j] / n[i, j], (total - left[i, j]) / (rows - n[i, j])
    tree["rows"][child : child + 2] = n[i, j], rows - n[i, j]
    return True


def _advanced(block: tuple, fits: dict[int, Fit], trees: dict[int, np.ndarray], first: bool) -> tuple:
    target, ranges, values, predictions = block
    new = {k: p + (1 if first else 2 * fits[k].rate) * trees[k]["value"][_leaves(ranges, trees[k])] for k, p in predictions.items() if k in fits}
    return target, ranges, values, new


def _nodes(tree: np.ndarray, cuts: list[np.ndarray]) -> dict[int, tuple]:
    out, todo = {}, [0]
    while todo:
        i = todo.pop()
        feature, cut, child, value, rows = tree[i].tolist()
        if child == i:
            out[i] = (value, rows, -1, -1, -1, None)
        else:
            out[i] = (value, rows, child, child + 1, feature, float(cuts[feature][int(cut)]))
            todo += [child, child + 1]
    return out
