"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, functions as F

from grainlens.llm.arrow import written


def components(edges: DataFrame) -> DataFrame:
    """``(a, b)`` id pairs -> ``(id, component)``: the smallest id reachable, for each id other than that smallest.

    Every round hangs the neighbours of each node on the smallest of them. All
    work is joins and aggregations with partial combine, so a node with very
    many edges is split by the engine, and the driver sees only two numbers a round.
    Ids without edges, nulls and self-loops are left out.
    """
    now, before = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), None
    while True:
        seen = Observation()
        now = written(now.observe(seen, F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("sum")), "edges")
        state = (seen.get["n"], seen.get["sum"])
        if state == before or not state[0]:
            return now.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = state
        now = _small_star(_large_star(now))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    rest = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return rest.unionByName(least.withColumnRenamed("m", "v")).distinct()
