"""Merkle manifest of a table: digests that prove each row's place in one root digest.

Rows are the leaves of one binary hash tree per group, and the groups' roots are the leaves of
a last tree. A leaf's rank is written as digits. Grouping the lowest digit away nests 16 neighbours in
their parent, the next digit nests those, until a row is a block of the tree with all
its leaves. Proofs are then read out of the nested structs. Block roots are leaves of
the tree above them, which is rolled up in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from grainlens.llm.arrow import shuffle_partitions, written

# Levels of the tree that grouping one digit away takes, and digits that are nested in one block.
LEVELS, DIGITS = 4, 3


def manifest(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """Add ``proof, subroot, root`` to ``rows``; existing columns of these names are replaced.

    ``leaf`` names the column of leaf digests, ``group`` that of the groups and ``order`` that by which leaves ascend
    in their group (nulls first, equal ones by digest). While more than one node remains, every two consecutive ones become the
    digest of both, and a last one left over the digest of itself. The last node is the group's ``subroot``. The
    subroots, ascending by group (null first), give the ``root`` in the same way.

    ``proof`` is an array of ``struct<digest string, left boolean>``: from the leaf up to the root, the other node of each
    pair and whether it stands to the left; its digest is empty where there is none. See ``fold``.
    """
    rows = rows.drop("proof", "subroot", "root")
    leaves = rows.select(F.col(group).alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("node"), F.struct(*rows.columns).alias("row"))
    proofs, tops = _proved(_ranked(leaves))
    groups, _ = _proved(_ranked(tops.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "node", F.struct(F.col("tree").alias("own")).alias("row"))))
    groups = groups.select("row.own", F.col("proof").alias("above"), F.col("top").alias("root"))
    found = proofs.join(groups, proofs.tree.eqNullSafe(groups.own))
    return found.select("row.*", F.concat("proof", "above").alias("proof"), F.col("top").alias("subroot"), "root")


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of values, each with its length in bytes before it (a null is ``-``), so that no two rows look alike."""
    texts = [p.cast("string") for p in parts]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest leads to along its proof; the row is unchanged if that is the known root."""
    return F.aggregate(proof, leaf, lambda own, other: F.sha2(F.when(other.left, F.concat(other.digest, own)).otherwise(F.concat(own, other.digest)), 256))


def _ranked(nodes: DataFrame) -> DataFrame:
    """Add the rank of each node in its tree, and how many levels the tree has above its leaves.

    Rows are sorted over all tasks, so a tree may hold most of them; tasks only exchange how many rows of each tree they have.
    """
    by = [F.col("tree").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("node")]
    nodes = written(nodes, "leaves")  # sampling for the ranges would compute the digests again
    placed = nodes.repartitionByRange(shuffle_partitions(nodes.sparkSession), *by).sortWithinPartitions(*by).withColumn("place", F.monotonically_increasing_id())
    placed = written(placed.withColumn("part", F.shiftright("place", 33)), "ranked")
    parts = placed.groupBy(F.col("tree").alias("of"), F.col("part").alias("in")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("of")
    before = F.coalesce(F.sum("n").over(tree.orderBy("in").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("of", "in", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    levels = F.when(F.col("size") == 1, 0).otherwise(F.length(F.bin(F.col("size") - 1)))
    joined = placed.join(parts, placed.tree.eqNullSafe(parts["of"]) & (placed.part == parts["in"]))
    return joined.select("tree", (F.col("place") + F.col("shift")).alias("rank"), levels.alias("levels"), "node", "row")


def _proved(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``tree, row, proof, top`` of every node, and ``tree, node`` of every tree's last node."""
    blocks = written(_blocks(nodes), "blocks")
    height = blocks.agg(F.max("levels")).first()[0] or 0
    nested = "tree", "block", "inner"
    if height <= LEVELS * DIGITS:
        tops = blocks.select("tree", "node")
        blocks = blocks.select(*nested, F.col("node").alias("top"), F.slice(_others(F.col("inner"), F.lit(0)), 1, 0).alias("above"))
    else:
        upper, tops = _proved(blocks.select("tree", F.col("block").alias("rank"), F.greatest(F.col("levels") - LEVELS * DIGITS, F.lit(0)).alias("levels"), "node", F.struct("block").alias("row")))
        upper = upper.select(F.col("tree").alias("of"), F.col("row.block").alias("at"), "top", F.col("proof").alias("above"))
        blocks = blocks.join(upper, blocks.tree.eqNullSafe(upper["of"]) & (blocks.block == upper["at"])).select(*nested, "top", "above")
    leaves = blocks.select("tree", "top", F.explode(_leaves(F.col("inner"), DIGITS - 1, F.col("above"))).alias("leaf"))
    return leaves.select("tree", "leaf.row", "leaf.proof", "top"), tops


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per block of the trees: ``tree, levels, block, node`` and ``inner``, the nested structs of all nodes below.

    All groupings keep the block, so the rows are shuffled once.
    """
    digits = [f"digit{i}" for i in range(DIGITS)]
    places = [F.shiftright("rank", LEVELS * i).bitwiseAND(2**LEVELS - 1).cast("int").alias(d) for i, d in enumerate(digits)]
    rolled = nodes.select("tree", "levels", F.shiftright("rank", LEVELS * DIGITS).alias("block"), *places, "node", F.col("row").alias("inner")).repartition("tree", "block")
    for i, digit in enumerate(digits):
        rolled = rolled.groupBy("tree", "levels", "block", *digits[i + 1 :]).agg(F.array_sort(F.collect_list(F.struct(F.col(digit).alias("digit"), "node", "inner"))).alias("nodes"))
        rolled = rolled.withColumn("tiers", _tiers(F.col("nodes.node"), F.col("levels") - LEVELS * i))
        rolled = rolled.withColumn("node", F.element_at(F.element_at("tiers", -1), 1)).withColumn("inner", F.struct("tiers", "nodes")).drop("tiers", "nodes")
    return rolled


def _tiers(nodes: Column, levels: Column) -> Column:
    """The nodes, and those of each level above them, up to ``LEVELS`` or as many as the tree has left."""
    steps = F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), F.greatest(F.lit(0), F.least(F.lit(LEVELS), levels)))

    def parents(below: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.size(below) - 1, F.lit(2))
        return F.transform(firsts, lambda i: F.sha2(F.concat(F.get(below, i), F.coalesce(F.get(below, i + 1), F.lit(""))), 256))

    return F.aggregate(steps, F.array(nodes), lambda tiers, _: F.concat(tiers, F.array(parents(F.element_at(tiers, -1)))))


def _others(inner: Column, digit: Column) -> Column:
    """The other node of each pair from the node at ``digit`` upwards."""

    def other(tier: Column, level: Column) -> Column:
        place = F.call_function("shiftright", digit, level)
        return F.struct(F.coalesce(F.get(tier, place.bitwiseXOR(F.lit(1))), F.lit("")).alias("digest"), (place.bitwiseAND(F.lit(1)) == 1).alias("left"))

    return F.transform(F.slice(inner.tiers, F.lit(1), F.size(inner.tiers) - 1), other)


def _leaves(inner: Column, digit: int, above: Column) -> Column:
    """All rows nested in a struct, each with its proof."""
    if digit:
        return F.flatten(F.transform(inner.nodes, lambda x: _leaves(x.inner, digit - 1, F.concat(_others(inner, x.digit), above))))
    return F.transform(inner.nodes, lambda x: F.struct(x.inner.alias("row"), F.concat(_others(inner, x.digit), above).alias("proof")))
