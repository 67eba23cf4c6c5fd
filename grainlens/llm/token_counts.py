"""Token counts through a cache keyed by digests of content and tokenizer.

A text is encoded once for each tokenizer version, however often it occurs and
however many runs ask for it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from grainlens.llm.arrow import map_batches, octets, slices

CACHE_SCHEMA = "tokenizer string, content string, n_tokens long"


def count_tokens(docs: DataFrame, model: str, cache: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` to ``docs(doc_id, text)``.

    ``model`` is a SentencePiece model file on the machine that submits the job;
    ``cache`` is a folder, shared by the cluster, of earlier counts, to which the
    missing ones are appended. Returns ``doc_id, n_bytes, n_tokens``, one row per
    input row. A null text counts as an empty one (0 tokens). Texts are encoded
    whole, without begin, end or padding tokens.

    Copies are found by digest before any text moves; only the texts to encode are shuffled.
    """
    spark = docs.sparkSession
    with open(model, "rb") as file:
        data = file.read()
    version = hashlib.sha256(data).hexdigest()
    shared = spark.sparkContext.broadcast(data)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("content"))

    missing = docs.groupBy("content").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("one"))
    if _exists(spark, cache):
        missing = missing.join(_counts(spark, cache, version), "content", "left_anti")
    missing = missing.select(F.col("content").alias("missed"), F.col("one.doc_id").alias("one"))
    # Rows that share an id and a text are encoded once for each; the cache holds the count once.
    misses = docs.join(missing.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("one")) & (F.col("content") == F.col("missed"))).select("content", "text")
    fresh = map_batches(misses, lambda batches: _encoded(batches, shared.value), "content string, n_tokens long")
    fresh.select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache)

    return docs.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes")).join(_counts(spark, cache, version), "content").select("doc_id", "n_bytes", "n_tokens")


def _counts(spark, cache: str, version: str) -> DataFrame:
    """Counts of one tokenizer version; runs that append at the same time may store a count twice."""
    return spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version).groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))


def _exists(spark, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def _encoded(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    from sentencepiece import SentencePieceProcessor

    encoder = SentencePieceProcessor(model_proto=model)
    for batch in slices(batches, limit=1 << 20):
        counts = [len(x) for x in encoder.encode([t.decode() for t in octets(batch.column("text"))], num_threads=1)]
        yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], ["content", "n_tokens"])
