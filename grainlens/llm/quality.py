"""Quality classifier: regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from grainlens.llm.arrow import map_batches, octets, slices, written

#: Transformed statistics of one text: log sizes, and square roots of shares, which are closer to normal than the shares.
STATISTICS = ("bytes", "word_length", "capitals", "digits", "marks", "symbols", "accents", "lines", "distinct_words", "distinct_lines", "repeated_marks", "short_words")
# Weights of the pooled covariance and of a round one in each class covariance.
POOLED, ROUND = 0.2, 0.02

_MARKS, _WORDS = b".,;:!?'\"()-", np.zeros(256, bool)
_WORDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), 9, 10, 11, 12, 13, 32, *_MARKS]] = True


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """Probability that a text is good, for each row of ``docs(doc_id, text)``.

    ``labels(doc_id, quality)`` marks some documents 1 or 0; rows where ``learn``, a
    condition on doc_id, holds are learned from, all of them. Returns ``doc_id, score`` with one
    row per input row. Null and empty texts have all statistics 0 and are scored like any other. Of
    several labels of a document the highest counts; labels without a document or a quality are left
    out. With labels of one class only, or none, every score is that class's share (0.5 without labels).
    """
    columns = ", ".join(f"{c} double" for c in STATISTICS)
    kind = dict(docs.dtypes)["doc_id"]
    stats = written(map_batches(docs.select("doc_id", F.col("text").cast("string").alias("text")), _measured, f"doc_id {kind}, {columns}"), "text-statistics")
    marked = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    moments = [F.avg(c).alias(f"m_{c}") for c in STATISTICS]
    moments += [F.covar_pop(a, b).alias(f"c_{i}_{j}") for i, a in enumerate(STATISTICS) for j, b in enumerate(STATISTICS) if j <= i]
    classes = {r["quality"]: r for r in stats.where(learn).join(marked, "doc_id").groupBy("quality").agg(F.count("*").alias("n"), *moments).collect()}
    if len(classes) < 2:
        return stats.select("doc_id", F.lit(float(next(iter(classes), 0.5))).alias("score"))
    model = fit([(classes[k]["n"], np.array([classes[k][f"m_{c}"] for c in STATISTICS]), _covariance(classes[k])) for k in (0, 1)])

    @arrow_udf("double")
    def probability(*columns: pa.Array) -> pa.Array:
        return pa.array(score(model, np.stack([c.to_numpy(zero_copy_only=False) for c in columns], axis=1)))

    return stats.select("doc_id", probability(*STATISTICS).alias("score"))


def fit(classes: list[tuple[int, np.ndarray, np.ndarray]]) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """``(rows, mean, covariance)`` of each class -> log weight, mean and inverse Cholesky factor of its shrunken covariance."""
    total = sum(n for n, _, _ in classes)
    pooled = sum(n * c for n, _, c in classes) / total
    spread = np.diag(np.maximum(np.diag(pooled), 1e-6))
    model = []
    for n, mean, covariance in classes:
        factor = np.linalg.cholesky((1 - POOLED - ROUND) * covariance + POOLED * pooled + ROUND * spread)
        model.append((np.log(n / total) - np.log(np.diag(factor)).sum(), mean, np.linalg.inv(factor)))
    return model


def score(model: list[tuple[float, np.ndarray, np.ndarray]], rows: np.ndarray) -> np.ndarray:
    """Posterior probability of the second class from the difference of the log densities."""
    bad, good = (weight - 0.5 * (((rows - mean) @ inverse.T) ** 2).sum(axis=1) for weight, mean, inverse in model)
    return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def _covariance(row) -> np.ndarray:
    size = range(len(STATISTICS))
    return np.array([[row[f"c_{max(i, j)}_{min(i, j)}"] for j in size] for i in size])


def statistics(text: bytes) -> list[float]:
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), [x for x in text.split(b"\n") if x]
    size, n = max(1, len(text)), max(1, len(words))
    ends = sum(map(text.count, (b"!!", b"??", b"***", b"###", b"$$$", b"%%%", b"&&&", b" | ")))
    shares = [
        counts[65:91].sum() / size, counts[48:58].sum() / size, counts[list(_MARKS)].sum() / size, counts[~_WORDS].sum() / size, counts[195:].sum() / size,
        len(lines) / n, len(set(words)) / n, len(set(lines)) / max(1, len(lines)), ends / n, sum(len(w) < 4 for w in words) / n,
    ]
    return [float(np.log1p(len(text))), float(np.log1p(len(text) / n)), *np.sqrt(shares).tolist()]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = np.array([statistics(t) for t in octets(batch.column("text"))], float).reshape(-1, len(STATISTICS))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, np.ascontiguousarray(rows.T))], ["doc_id", *STATISTICS])
