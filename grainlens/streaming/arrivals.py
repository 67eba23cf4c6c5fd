"""Price alerts raised while market fetches land.

A price is judged once, when it arrives, by the prices of its market that were known then. Each micro-batch
adds its new prices to a price table and its alerts to an alert table, both under the number of the batch. A batch that is
replayed after a stop overwrites its own rows and reads only those of earlier batches, so no alert is lost or repeated.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from grainlens.operators.cleaning import clean_market, market_candidates
from grainlens.operators.features import SERIES
from grainlens.session import ship_package
from grainlens.streaming.sync import record_stream

ARRIVAL = ["fetched_at", "fetch_id", "position"]
_PRICES = "date date, state string, district string, market string, fetched_at timestamp, fetch_id long, position int, price double"
_ALERTS = (
    "date date, state string, district string, market string, fetch_id long, fetched_at timestamp, price double, "
    "baseline_mean double, baseline_count long, spike_score double, warning_level string"
)


class ArrivalAlerts:
    """``foreachBatch`` handler that keeps the price table and the alert table below ``root``.

    A price is compared with the ``baseline`` latest earlier days of its market that arrived before it. The first row to
    arrive for a market day stands for it, also if it has no price or a suspicious one; such rows are never judged and never
    part of a baseline. Fetches have to land in the order in which they were made; within a batch any order will do.
    """

    def __init__(self, fetch_log: DataFrame, states: DataFrame, root: str, warning: float = 1.2, high: float = 2.0, baseline: int = 30):
        self.fetch_log, self.states, self.root = fetch_log, states, root.rstrip("/")
        self.judge = _judge(warning, high, baseline)

    def _table(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        try:
            return spark.read.schema(f"{schema}, batch long").parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], f"{schema}, batch long")  # no batch yet

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = self.fetch_log.select("fetch_id", "feed", (F.lower(F.trim("outcome")) == "success").alias("valid"), "fetched_at")
        rows = clean_market(market_candidates(batch, log, self.states, fetch_log=self.fetch_log), keep=tuple(ARRIVAL))
        known = self._table(spark, "prices", _PRICES).where(F.col("batch") < batch_id).drop("batch")
        new = rows.join(known, ["date", *SERIES], "left_anti").select(
            "date", *SERIES, *ARRIVAL, F.when(~F.col("is_suspicious"), F.col("price_rs_per_qtl")).alias("price")
        )
        own = f"{self.root}/prices/batch={batch_id}"
        new.write.mode("overwrite").parquet(own)

        new = spark.read.schema(_PRICES).parquet(own).where("price is not null")
        before = known.where("price is not null").join(new.select(*SERIES).distinct(), SERIES, "left_semi")
        judged = before.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
        ship_package(spark)
        alerts = judged.groupBy(*SERIES).applyInPandas(self.judge, _ALERTS)  # a market has one row a day
        alerts.write.mode("overwrite").parquet(f"{self.root}/alerts/batch={batch_id}")

    def alerts(self, spark: SparkSession) -> DataFrame:
        """All alerts so far."""
        return self._table(spark, "alerts", _ALERTS).drop("batch")


def _judge(warning: float, high: float, baseline: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def judge(prices: pd.DataFrame) -> pd.DataFrame:
        """Alerts for the new prices of one market, which are gone through as they arrived."""
        prices, known, found = prices.sort_values(ARRIVAL), [], []
        for row in prices.itertuples(index=False):
            at = bisect_left(known, (row.date,))
            if row.is_new and at > 1:
                past = np.array([price for _, price in known[max(0, at - baseline) : at]])
                if past.min() < past.max():
                    mean = past.mean()
                    score = (row.price - mean) / past.std(ddof=1)
                    if score >= warning:
                        level = "HIGH RISK" if score >= high else "WARNING"
                        found.append((row.date, row.state, row.district, row.market, row.fetch_id, row.fetched_at, row.price, mean, len(past), score, level))
            insort(known, (row.date, row.price))
        return pd.DataFrame(found, columns=[column.split()[0] for column in _ALERTS.split(", ")])

    return judge


def run_arrival_alerts(spark: SparkSession, landing: str, fetch_log: DataFrame, states: DataFrame, root: str,
                       max_files_per_trigger: int | None = None, **limits: float) -> DataFrame:
    """Judge the prices of all record files of ``landing`` that no earlier run with this ``root`` has seen; return all alerts.

    ``states`` maps folded state names to canonical ones; ``limits`` are the levels and baseline length of ``ArrivalAlerts``.
    """
    sink = ArrivalAlerts(fetch_log, states, root, **limits)
    stream = record_stream(spark, landing, max_files_per_trigger)
    stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{sink.root}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    return sink.alerts(spark)
