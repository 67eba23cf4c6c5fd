"""Each operator applied to a folder of landed tables (``<table>.parquet``), with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from grainlens.llm import bpe, decontaminate, jaccard, language, merkle, packing, phrases, quality, substring, token_counts, token_files, topk, url_rules
from grainlens.llm.arrow import map_batches
from grainlens.session import new_scratch

URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(divisor: int) -> Column:
    """Splits documents for learning and testing by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def text_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens has each document, and does it exceed a context of 4096? The cache starts empty."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"), new_scratch(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be crawled? Pages whose document is labelled toxic or of low quality are what rules are mined from."""
    pages = _table(spark, folder, "pages")
    blocked = _table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("blocked"))
    labelled = pages.select("page_id", "url").join(blocked, "page_id").select("url", "blocked")
    return url_rules.judge_urls(pages, URL_RULES, labelled)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words?"""
    found = decontaminate.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return topk.top_products(_table(spark, folder, "embeddings"), "vec_id % 100 = 0", k=10, scale=1024)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document of good quality? A fifth of the documents is held out from learning."""
    scores = quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), _remainder(5) != 0)
    return scores.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier in the corpus?"""
    kept = substring.remove_repeats(_table(spark, folder, "documents"), window=20)
    words = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce(words, F.lit("")), 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose three-word shingles agree to 90 percent or more."""
    return jaccard.similar_documents(_table(spark, folder, "documents"), width=3, similarity=(90, 100))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a quarter of the documents is held out from learning."""
    found = language.identify_language(_table(spark, folder, "documents"), _remainder(4) != 2)
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids, and of the text that they decode to."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    encoded = bpe.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), "ids")
    return bpe.decode_ids(digests, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document starts in the written token files, with its length and checksum as read back."""
    files = token_files.write_corpus(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), new_scratch(spark, "corpus"))
    return map_batches(token_files.read_corpus(spark, files), _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which training sequence of 2048 tokens does each piece of a document go to, and where does it start there?"""
    placed = packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), capacity=2048)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of up to four words that hold together best in each language."""
    found = phrases.mine_phrases(_table(spark, folder, "documents"), least=30, longest=4)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(best).cast("long")).where("rank <= 2000").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digests that prove each document's place in the corpus, and whether a change to some of them is noticed.

    The audit changes n_chars of about a seventh of the documents, chosen by a checksum of the id, and folds
    each document's digest with its proof: the result is the root only if nothing changed.
    """
    docs = _table(spark, folder, "documents")
    leaf = lambda n_chars: merkle.digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    docs = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), F.when(_remainder(7) == 0, leaf(F.col("n_chars") + 1)).alias("changed"))
    proved = merkle.manifest(docs, "leaf", "lang", "doc_id").withColumn("folded_root", merkle.fold(F.coalesce("changed", "leaf"), F.col("proof")))
    siblings = F.sha2(F.array_join("proof.digest", ""), 256)
    return proved.select("doc_id", "leaf", "subroot", "root", siblings.alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def _checksums(batches):
    import zlib

    import numpy as np
    import pyarrow as pa

    for batch in batches:
        ids = batch.column("ids")
        flat, lengths = ids.flatten().to_numpy().astype("<u4"), ids.value_lengths().to_numpy()
        ends = np.cumsum(lengths)
        sums = [zlib.crc32(flat[b - n : b]) for b, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
