"""Language identification by the nearest of several centroids per language.

A text is a unit vector of TF-IDF weights over its letter trigrams, hashed into a
fixed number of dimensions. Clusters of such vectors give each language a few centroids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from grainlens.llm.arrow import map_batches, octets, slices

DIMENSIONS = 4096
# Centroids are clustered from about this many labelled texts per language; document frequencies come from all of them.
SAMPLE_TEXTS, CENTROIDS = 400, 3
# A text is rejected if its cosine with the nearest centroid is below this share of what the sample's lowest percent has.
REJECT = 0.25
UNKNOWN = "und"
# Texts whose vectors are held at a time, however short the texts are.
HELD_VECTORS = 256

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def identify_language(docs: DataFrame, learn: Column, with_text: bool = False) -> DataFrame:
    """Predict the language of each text of ``docs(doc_id, text, lang)``.

    Rows where ``learn`` (a condition on the columns) holds and ``lang`` is known are
    learned from; predictions see only the text. Returns ``doc_id, lang_pred, score, rejected`` (and ``text``, if asked for),
    one row per input row, with a doc_id of any type as it is: the language of the nearest centroid, their cosine, and whether it is too low for
    any known language. A null text or one without a letter is ``und`` with score 0, and rejected; so is every
    text if there is nothing to learn from. Equal cosines go to the language that sorts first.
    """
    kind = dict(docs.dtypes)["doc_id"]
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    known = docs.where(learn & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    every = map_batches(known.select("text"), _document_counts, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(DIMENSIONS)
    counts[[r["place"] for r in every]] = [r["n"] for r in every]
    weights = np.log((1 + sum(sizes.values())) / (1 + counts)) + 1
    sample = map_batches(known.where(in_sample(sizes)), lambda batches: _vectors(batches, weights), "lang string, vector binary").collect()
    model = docs.sparkSession.sparkContext.broadcast(_centroids(sorted((r["lang"], bytes(r["vector"])) for r in sample)))
    schema = f"doc_id {kind}, lang_pred string, score double, rejected boolean" + ", text string" * with_text
    return map_batches(docs.select("doc_id", "text"), lambda batches: _predicted(batches, weights, model.value, with_text), schema)


def in_sample(sizes: dict[str, int]) -> Column:
    """Whether a row of ``doc_id, text, lang`` is drawn: about ``SAMPLE_TEXTS`` of each language, however many texts it has.

    The text counts for the draw too, so rows without an id are not all drawn or all left out.
    """
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit("sample")), 11) / F.lit(2.0**53)
    shares = [F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_TEXTS / n))]
    return draw < F.create_map(*shares)[F.col("lang")] if shares else F.lit(False)


def has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(c.isalpha() for c in text.decode())


def trigram_counts(text: bytes) -> np.ndarray:
    """Occurrences of letter trigrams, with one space between words, by hashed place."""
    x = np.frombuffer(b" " + b" ".join(text.translate(_LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    code = x[:-2] * np.uint32(0x9E3779B1) + x[1:-1] * np.uint32(0x85EBCA6B) + x[2:] * np.uint32(0xC2B2AE35)
    return np.bincount((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(20), minlength=DIMENSIONS)


def unit_vectors(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    rows = np.zeros((len(texts), DIMENSIONS), np.float32)
    for i, text in enumerate(texts):
        rows[i] = trigram_counts(text)
    rows = np.log1p(rows) * weights.astype(np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of the task each trigram place occurs."""
    counts = np.zeros(DIMENSIONS, np.int64)
    for batch in slices(batches):
        for text in octets(batch.column("text")):
            counts += trigram_counts(text) > 0
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS), pa.int32()), pa.array(counts)], ["place", "n"])


def _vectors(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=1 << 20):
        texts = octets(batch.column("text"))
        kept = [i for i, t in enumerate(texts) if has_letter(t)]
        vectors = unit_vectors([texts[i] for i in kept], weights).astype(np.float16)
        yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(kept, pa.int32())), pa.array([v.tobytes() for v in vectors], pa.binary())], ["lang", "vector"])


def _centroids(sample: list[tuple[str, bytes]]) -> tuple[list[str], np.ndarray, float]:
    """Spherical k-means in each language, started from the texts farthest from one another."""
    names, centres, nearest = [], [], []
    for lang in sorted({x for x, _ in sample}):
        rows = np.stack([np.frombuffer(v, np.float16) for x, v in sample if x == lang]).astype(np.float32)
        chosen = [rows.mean(axis=0)]
        while len(chosen) < min(CENTROIDS, len(rows)):
            chosen.append(rows[np.argmin(np.max(rows @ np.stack(chosen).T, axis=1))])
        centre = np.stack(chosen)
        for _ in range(10):
            own = np.argmax(rows @ centre.T, axis=1)
            centre = np.stack([rows[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centre)])
            centre /= np.maximum(np.linalg.norm(centre, axis=1, keepdims=True), 1e-9)
        names += [lang] * len(centre)
        centres.append(centre)
        nearest.append(np.max(rows @ centre.T, axis=1))
    if not names:
        return [], np.zeros((0, DIMENSIONS), np.float32), 0.0
    return names, np.concatenate(centres), REJECT * float(np.quantile(np.concatenate(nearest), 0.01))


def _predicted(batches: Iterator[pa.RecordBatch], weights: np.ndarray, model: tuple[list[str], np.ndarray, float], with_text: bool) -> Iterator[pa.RecordBatch]:
    names, centres, least = model
    for batch in slices(batches, limit=2 << 20):
        texts = octets(batch.column("text"))
        known = np.array([bool(names) and has_letter(t) for t in texts], bool)
        near = np.concatenate([unit_vectors(texts[i : i + HELD_VECTORS], weights) @ centres.T for i in range(0, len(texts), HELD_VECTORS)]) if names else np.zeros((len(texts), 1))
        best, score = np.argmax(near, axis=1), np.where(known, np.clip(np.max(near, axis=1), 0, 1), 0.0).astype(float)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], pa.string()), pa.array(score), pa.array(~known | (score < least)), *[batch.column("text")] * with_text],
            ["doc_id", "lang_pred", "score", "rejected", *["text"] * with_text],
        )
