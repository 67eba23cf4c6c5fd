"""Mining of word collocations by sorting suffixes.

Every word starts a suffix. Words are numbered first, which counts them; a suffix ends before
a word that is too rare to be in a frequent phrase. Suffixes are routed by their leading words, so
that all occurrences of a phrase meet in one task. There, a multikey quicksort splits pointers to
them into smaller, equal and greater ones by one word at a time, and goes on to the next word with the equal ones.
The weight of such a partition is the count of its phrase; a partition that is too light is left unsorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from grainlens.llm.arrow import map_batches, mix, octets, shuffle_partitions, slices, written

# Occurrences up to which all suffixes that start with a word may go to one task; those of a more common word are dealt by the words after it.
COMMON = 2_000_000
# The kind of each byte: part of a word, white space between words, or the end of a piece, which no phrase crosses.
_KINDS = np.zeros(256, np.uint8)
_KINDS[[9, 32]], _KINDS[[*b".,;:!?\n\v\f\r"]] = 1, 2
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_UNITS = "unit long, lang string, n long, codes binary, ends binary, bucket int, words array<binary>, amounts binary"
_WORDS = "unit long, bucket int, ids binary, id long, lang string, word string, n long"


def mine_phrases(docs: DataFrame, least: int = 30, longest: int = 4, cover: tuple[int, int] = (80, 100), scale: int = 2_000_000, common: int = COMMON) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur ``least`` times or more in ``docs(lang, text)``, with their cohesion.

    Languages are mined apart; a null lang is ``und``. A-Z are lower-cased, pieces end at ``. , ; : ! ?`` and line ends, and words are
    separated by spaces and tabs. All occurrences count, overlapping ones too. Returns ``lang, phrase, a, l, r, n,
    score``: the phrase with one space between its words, its count, those of its two parts, all words of the
    language, and ``floor(scale * a / (l + r))``, for the cut into two parts that scores lowest (of equal ones, the first).
    A phrase is left out if a longer one that holds it occurs at least ``cover`` (numerator, denominator) times as often.
    Words that occur more than ``common`` times are dealt to several tasks; that changes no result.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")).where("text is not null")
    buckets = 2 * shuffle_partitions(docs.sparkSession)
    units = written(map_batches(docs, lambda batches: _coded(batches, buckets), _UNITS), "coded")
    lists = units.where("words is not null").select("unit", "bucket", "words", "amounts")
    known = written(lists.groupBy("bucket").applyInArrow(lambda table: _numbered(table, least, buckets, common), _WORDS), "words")

    ids = known.where("ids is not null").select("unit", "bucket", "ids")
    texts = units.where("codes is not null").select("unit", "codes", "ends")
    parts = "bucket int, suffixes array<binary>, weights binary"
    dealt = texts.groupBy("unit").cogroup(ids.groupBy("unit")).applyInArrow(lambda text, own: _suffixes(text, own, longest, buckets), parts)
    found = dealt.groupBy("bucket").applyInArrow(lambda table: _counted(table, least), "ids array<long>, n long")
    # Only phrases of common words come from several tasks.
    counts = written(found.groupBy("ids").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "counts")

    words = known.where("id is not null").select("id", "lang", "word", "n")
    spelled = counts.select("ids", F.posexplode("ids").alias("at", "id")).join(words.drop("n"), "id").groupBy("ids").agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("parts"))
    phrases = spelled.join(counts, "ids").select("lang", F.col("parts.word").alias("words"), "n")
    phrases = written(phrases.unionByName(words.select("lang", F.array("word").alias("words"), "n")), "phrases")
    sizes = units.where("codes is not null").groupBy("lang").agg(F.sum("n").alias("n"))
    return _scored(phrases, cover, scale).join(sizes, "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def _scored(phrases: DataFrame, cover: tuple[int, int], scale: int) -> DataFrame:
    text = lambda words: F.array_join(words, " ")
    longer = phrases.where(F.size("words") > 1)
    counts = phrases.select("lang", text(F.col("words")).alias("part"), F.col("n").alias("count"))
    cuts = longer.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("first", text(F.slice("words", F.lit(1), F.col("cut")))).withColumn("rest", text(F.slice("words", F.col("cut") + 1, F.size("words"))))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("part").alias(part), F.col("count").alias(name)), ["lang", part])
    score = F.expr(f"cast(cast({scale} as decimal(18, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r) as long)")
    best = cuts.groupBy("lang", text(F.col("words")).alias("phrase")).agg(F.min(F.struct(score.alias("score"), "cut", "a", "l", "r")).alias("best")).select("lang", "phrase", "best.*")

    starts = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("start")
    inner = longer.where(F.size("words") > 2).select("lang", "words", "n", starts)
    inner = inner.select("lang", "words", "n", "start", F.explode(F.sequence(F.lit(2), F.least(F.size("words") - F.col("start") + 1, F.size("words") - 1))).alias("length"))
    inner = inner.groupBy("lang", text(F.slice("words", F.col("start"), F.col("length"))).alias("phrase")).agg(F.max("n").alias("held"))
    covered = F.col("held").isNotNull() & (F.col("held").cast("decimal(19, 0)") * cover[1] >= F.col("a").cast("decimal(19, 0)") * cover[0])
    return best.join(inner, ["lang", "phrase"], "left").where(~covered)


def squeeze(values: np.ndarray) -> bytes:
    """Integers from 0 on, in as few bytes each as the largest needs, one plane after another."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return bytes([width]) + values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def expand(data: bytes) -> np.ndarray:
    out = np.zeros(((len(data) - 1) // data[0], 8), np.uint8)
    out[:, : data[0]] = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1).T
    return out.view("<i8").ravel()


def _coded(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Per slice of texts and language: the words as numbers, and lists of the distinct words by bucket, in the order of their numbers."""
    from pyspark import TaskContext

    schema, unit = _arrow(_UNITS), TaskContext.get().partitionId() << 32
    for batch in slices(batches):
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            own = batch.column("text").filter(pa.array(langs.indices.to_numpy() == code))
            words, ends = split_words(b"\n".join(octets(own)))
            found = words.dictionary_encode()
            distinct = found.dictionary.to_pylist()
            hashes = pd.util.hash_array(np.array([*distinct, None], dtype=object)[:-1], categorize=False) if distinct else np.empty(0, np.uint64)
            place = (hashes % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(place, kind="stable")
            number = np.empty(len(order), np.int64)
            number[order] = np.arange(len(order))
            codes = number[found.indices.to_numpy()]
            amounts, prefix = np.bincount(codes, minlength=len(order)), lang.encode() + b"\t"
            yield _row(schema, unit=[unit], lang=[lang], n=[len(codes)], codes=[squeeze(codes)], ends=[np.packbits(ends).tobytes()])
            cuts = np.searchsorted(place[order], np.arange(buckets + 1))
            full = np.flatnonzero(np.diff(cuts)).tolist()
            lists = [[prefix + distinct[i] for i in order[cuts[b] : cuts[b + 1]]] for b in full]
            yield _row(schema, unit=[unit] * len(full), bucket=full, words=lists, amounts=[squeeze(amounts[cuts[b] : cuts[b + 1]]) for b in full])
            unit += 1


def split_words(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """The words of a text, and whether each is the last of its piece."""
    data = np.frombuffer(text.translate(_LOWER), np.uint8)
    kinds = _KINDS[data]
    inside = kinds == 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    starts, stops = edges[::2], edges[1::2]
    pieces = np.cumsum(kinds == 2)[starts]
    offsets = np.concatenate(([0], np.cumsum(stops - starts))).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return words, np.append(pieces[1:] != pieces[:-1], True)[: len(starts)]


def _numbered(table: pa.Table, least: int, buckets: int, common: int) -> pa.Table:
    """One bucket of words: give those that are frequent enough an id, and tell every unit the ids of its words.

    Ids count from 1, and 0 stands for a rare word. The lowest bit of an id says whether the word is common.
    """
    bucket, lists = table["bucket"][0].as_py(), table["words"].combine_chunks()
    found = lists.flatten().dictionary_encode()
    codes = found.indices.to_numpy()
    totals = np.zeros(len(found.dictionary), np.int64)
    np.add.at(totals, codes, np.concatenate([expand(x) for x in table["amounts"].to_pylist()]))
    kept = np.flatnonzero(totals >= least)
    ids = np.zeros(len(totals), np.int64)
    ids[kept] = 2 * (1 + np.arange(len(kept)) * buckets + bucket) + (totals[kept] > common)
    own = np.split(ids[codes], np.cumsum(lists.value_lengths().to_numpy())[:-1])
    names = [x.decode().rpartition("\t") for x in found.dictionary.take(pa.array(kept)).to_pylist()]
    schema = _arrow(_WORDS)
    answers = _row(schema, unit=table["unit"].to_pylist(), bucket=[bucket] * len(own), ids=[squeeze(x) for x in own])
    words = _row(schema, id=ids[kept].tolist(), lang=[x for x, _, _ in names], word=[x for _, _, x in names], n=totals[kept].tolist())
    return pa.Table.from_batches([answers, words])


def _suffixes(text: pa.Table, own: pa.Table, longest: int, buckets: int) -> pa.Table:
    """The suffixes of one unit that start with two frequent words, equal ones merged, by the bucket of their leading words."""
    ids = np.concatenate([expand(x) for x in own.sort_by("bucket")["ids"].to_pylist()] or [np.empty(0, np.int64)])
    words = ids[expand(text["codes"][0].as_py())] if len(ids) else ids
    ends = np.unpackbits(np.frombuffer(text["ends"][0].as_py(), np.uint8), count=len(words)).astype(bool)
    goes_on = np.append((words[1:] > 0) & (words[:-1] > 0) & ~ends[:-1], [False] * longest)
    at = np.flatnonzero(goes_on)
    parts, alive = [words[at]], np.ones(len(at), bool)
    for depth in range(1, longest):
        alive &= goes_on[at + depth - 1]
        parts.append(np.where(alive, words[np.minimum(at + depth, len(words) - 1)], 0))
    order = np.lexsort(parts[::-1])
    parts = [p[order] for p in parts]
    first = np.flatnonzero(np.concatenate(([True] * bool(len(at)), np.any([p[1:] != p[:-1] for p in parts], axis=0))))
    weights = np.diff(np.append(first, len(at)))
    parts = [p[first] for p in parts]

    # Two leading words decide where a suffix goes; while all of them are common, the next one does too.
    route, common = mix(parts[0].astype(np.uint64), parts[1].astype(np.uint64)), (parts[0] & parts[1] & 1).astype(bool)
    for part in parts[2:]:
        route = np.where(common, mix(route, part.astype(np.uint64)), route)
        common &= (part & 1).astype(bool)
    place = (route % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    cuts = np.searchsorted(place[order], np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(cuts))
    groups = [order[cuts[b] : cuts[b + 1]] for b in full]
    return pa.table({"bucket": pa.array(full, pa.int32()), "suffixes": pa.array([[squeeze(p[g]) for p in parts] for g in groups], pa.list_(pa.binary())), "weights": pa.array([squeeze(weights[g]) for g in groups], pa.binary())})


def _counted(table: pa.Table, least: int) -> pa.Table:
    """Frequent phrases of one bucket. Of phrases that are all common words, other buckets may hold more, so all of those are returned."""
    parts = [np.concatenate([expand(x) for x in column]) for column in zip(*table["suffixes"].to_pylist(), strict=True)]
    weights = np.concatenate([expand(x) for x in table["weights"].to_pylist()])
    shared = (parts[0] & parts[1] & 1).astype(bool)
    ids, counts = [], []
    for rows, enough in ((np.flatnonzero(~shared), least), (np.flatnonzero(shared), 1)):
        for row, length, n in frequent_prefixes(parts, weights, rows, enough):
            phrase = [int(p[row]) for p in parts[:length]]
            if n >= least or length < len(parts) and all(x & 1 for x in phrase):
                ids.append(phrase)
                counts.append(n)
    return pa.table({"ids": pa.array(ids, pa.list_(pa.int64())), "n": pa.array(counts, pa.int64())})


def frequent_prefixes(parts: list[np.ndarray], weights: np.ndarray, rows: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey quicksort of pointers to suffixes (``parts[depth][row]``; 0 ends one).

    Yields a row, a length from 2 on and a weight for each prefix whose rows weigh ``least`` or more. Lighter partitions are not sorted.
    """
    todo = [(rows, 0)] if weights[rows].sum() >= least else []
    while todo:
        rows, depth = todo.pop()
        values = parts[depth][rows]
        pivot = values[len(values) // 2]
        for side in (values < pivot, values > pivot):
            other = rows[side]
            if len(other) and weights[other].sum() >= least:
                todo.append((other, depth))
        same = rows[values == pivot]
        n = int(weights[same].sum())
        if not pivot or n < least:
            continue
        if depth:
            yield int(same[0]), depth + 1, n
        if depth + 1 < len(parts):
            todo.append((same, depth + 1))


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "array<binary>": pa.list_(pa.binary())}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in schema.split(", "))])


def _row(schema: pa.Schema, **columns: list) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)
