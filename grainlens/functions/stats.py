"""Distributed order statistics.

Spark's exact ``percentile`` aggregate merges every distinct value of a group in
one task. Here an exact percentile is found from a distributed sort instead:
rows are range-partitioned and sorted, each row's rank is its partition's
offset plus its position in the partition, and only the rows at the wanted
ranks are kept. Nothing but per-partition counts reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from grainlens.session import scratch_root


def _label(p: float) -> str:
    return "p" + (f"{p:.6f}".rstrip("0").rstrip(".").replace(".", "_"))


def exact_percentiles(df: DataFrame, value: str, probs, groups=()) -> DataFrame:
    """Exact percentiles with linear interpolation at position p * (n - 1).

    Returns one row per group with ``n`` and one column per probability named by
    ``percentile_column(p)``; null values are ignored and an empty group is absent.
    """
    groups = list(groups)
    v = df.select(*groups, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    # The row id breaks ties, so a value repeated in a third of the rows still
    # spreads over several range partitions instead of landing in one task.
    v = v.withColumn("_tb", F.monotonically_increasing_id())
    ranked = v.orderBy(*groups, "_v", "_tb").select(
        *groups, "_v", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    )
    ranked = ranked.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    # Partition ids and positions are read twice below; a reliable checkpoint in
    # the shared scratch folder pins them, so a lost executor cannot shift them.
    scratch_root(df.sparkSession)
    ranked = ranked.checkpoint(eager=True)
    parts = ranked.groupBy(*groups, "_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first"))
    wg = Window.partitionBy(*groups).orderBy("_pid") if groups else Window.orderBy("_pid")
    offsets = parts.select(
        *groups, "_pid", "_first",
        (F.sum("_cnt").over(wg.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
        F.sum("_cnt").over(wg.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n"),
    ).fillna(0, subset=["_before"])
    pos = ranked.join(F.broadcast(offsets), [*groups, "_pid"]).select(
        *groups, "_v", "n", (F.col("_before") + F.col("_local") - F.col("_first")).alias("_rank")
    )
    wanted = None
    for p in probs:
        lo = F.floor(F.lit(p) * (F.col("n") - 1))
        hi = F.ceil(F.lit(p) * (F.col("n") - 1))
        cond = (F.col("_rank") == lo) | (F.col("_rank") == hi)
        wanted = cond if wanted is None else (wanted | cond)
    picked = pos.where(wanted)
    aggs = []
    for p in probs:
        x = F.lit(p) * (F.col("n") - 1)
        lo_v = F.max(F.when(F.col("_rank") == F.floor(x), F.col("_v")))
        hi_v = F.max(F.when(F.col("_rank") == F.ceil(x), F.col("_v")))
        frac = F.first(x - F.floor(x))
        aggs.append((lo_v + (hi_v - lo_v) * frac).alias(_label(p)))
    return picked.groupBy(*groups, "n").agg(*aggs)


def percentile_column(p: float) -> str:
    return _label(p)


def global_row_number(df: DataFrame, order, name: str = "row_number") -> DataFrame:
    """Number the rows 1..n in ``order`` (a list of sort columns) without a single-task window.

    The rows are range-partitioned and sorted across the cluster; each row's number
    is the count of rows in earlier partitions plus its position in its own. Only
    the per-partition counts are combined in one place.
    """
    ranked = df.orderBy(*order).withColumns({
        "_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id(),
    })
    ranked = ranked.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    # Partition ids and positions are read twice below; a reliable checkpoint in
    # the shared scratch folder pins them, so a lost executor cannot shift them.
    scratch_root(df.sparkSession)
    ranked = ranked.checkpoint(eager=True)
    parts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first"))
    offsets = parts.select(
        "_pid", "_first",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    out = ranked.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_before") + F.col("_local") - F.col("_first") + 1).cast("bigint")
    )
    return out.drop("_pid", "_mid", "_local", "_first", "_before")
