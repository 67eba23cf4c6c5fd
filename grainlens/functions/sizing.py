"""Join-strategy helpers: broadcast only what is proven small."""

from pyspark.sql import DataFrame, functions as F

# Rows a dimension may hold and still be broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, bound: DataFrame | None = None) -> DataFrame:
    """Return ``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The count is a cheap scan of a dimension-sized input. ``bound``, when given,
    is a table known to have at least as many rows as ``df`` (for example the
    fetch log behind one verdict per fetch); it is counted instead, so ``df``
    itself is not computed twice. Larger inputs are returned unhinted, so the
    planner (and AQE at run time) chooses a shuffle join.
    """
    probe = df if bound is None else bound
    if probe.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread(df: DataFrame, spark_parallelism: int | None = None) -> DataFrame:
    """Spread a coarse scan over all task slots before per-row heavy work.

    A file with few row groups scans as few partitions; when the scan has fewer
    partitions than the cluster has slots, rows are redistributed round-robin.
    On large inputs (many files) the scan is already wide and this is a no-op.
    """
    slots = spark_parallelism or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
