"""Cleaning of a text corpus in five stages, from raw documents to token ids.

Every stage is a function ``(spark, docs, folder) -> DataFrame``. Its result is written as
Parquet and read back as the next stage's documents, so a lost executor never
repeats an earlier stage. All stages but the last return the columns of ``docs``.
Stages judge rows, not ids: rows may share a doc_id or have none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from grainlens.llm import bpe, decontaminate, jaccard, language, substring
from grainlens.llm.arrow import written

# A benchmark item is searched for as a whole if it is short. With fewer words than this, it also occurs in texts that never saw the benchmark.
LEAST_ITEM_WORDS = 5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the languages that the labelled documents are in."""
    rows = docs.select(F.struct(*docs.drop("text").columns).alias("doc_id"), "text", "lang")
    return language.identify_language(rows, F.lit(True), with_text=True).where("not rejected").select("doc_id.*", "text").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each class of near copies (five-word shingles, similarity of 0.8 or more): that of the smallest doc_id.

    Rows are compared under numbers of their own. They are written with them, as numbers given anew could differ.
    """
    rows = written(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    classes = jaccard.similar_documents(rows.select(F.col("row").alias("doc_id"), "doc.text"), width=5, similarity=(80, 100))
    members = rows.select("row", "doc.doc_id").join(classes.select(F.col("doc_id").alias("row"), "component_id"), "row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")).select("first.row")
    return rows.join(first.hint("shuffle_hash"), "row", "left_semi").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that occur earlier; documents without any other words go."""
    names = {f"other{i}": c for i, c in enumerate(c for c in docs.columns if c not in ("doc_id", "text"))}
    rows = docs.select("doc_id", "text", *(F.col(c).alias(other) for other, c in names.items()))
    kept = substring.remove_repeats(rows, window=50, others=list(names)).where("n_words > n_removed or n_words = 0")
    kept = kept.select("doc_id", "text", *(F.col(other).alias(c) for other, c in names.items()))
    # The reference blocks are few and uneven; the next stages get even parts.
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns).hint("rebalance")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str, least_words: int = LEAST_ITEM_WORDS) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; items of fewer than ``least_words`` words prove nothing."""
    rows = docs.select(F.struct(*docs.drop("text").columns).alias("doc_id"), "text")
    items = spark.read.parquet(f"{folder}/benchmark.parquet").where(F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")) >= least_words)
    return decontaminate.find_passages(rows, items, with_text=True).where("n_hit = 0").select("doc_id.*", "text").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document; those that don't decode to its text would fail the job.

    The ids are written before they are decoded: in one stage, each task would hold the Python workers of both steps at once.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = written(bpe.encode_texts(docs.select("doc_id", "text"), ranks), "encoded")
    decoded = bpe.decode_ids(encoded.withColumn("tokens", F.col("ids")), ranks)
    same = F.assert_true(F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary"), F.lit("the ids do not decode to the text"))
    return decoded.select("doc_id", F.coalesce(same.cast("array<int>"), "tokens").alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark texts", drop_benchmark_texts),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
