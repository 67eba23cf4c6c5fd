"""Exact Jaccard self-join of word-shingle sets by partitioning the universe.

Two sets that are similar enough differ in at most H shingles. Hashing all
shingles into H + 1 segments therefore leaves one segment in which both sets
agree (the pigeonhole principle), so equal segment contents find every partner.
A segment whose one-deletion neighbourhood is indexed as well tolerates one
difference and counts for two. How many segments of either kind a size band
gets is chosen by expected cost. Candidates are verified on the whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from grainlens.llm.arrow import bucket_cuts, map_batches, map_groups, mix, octets, pack, pack_sorted, ragged, run_hashes, shuffle_partitions, slices, unpack, unpack_sorted, word_hashes, written
from grainlens.llm.graph import components

# Shingles that one verification task compares at a time; larger families are dealt over pairs of parts.
PART_SHINGLES = 2_000_000
# Text bytes, and bytes of shingle sets, whose words or keys a task works out at a time: both take many times that memory.
HELD_BYTES = 1 << 20
# Smallest hashes of a set that stand for it in a first comparison (up to SAMPLE shingles the sample is the set), the largest
# share of them that similar sets are asked to have in common, and the probability that such sets have fewer.
SAMPLE, CLOSE, MISSED = 108, 0.5, 1e-12
# Expected cost, in index entries, of a key made of a segment with 0, 1, 2, ... shingles: unrelated sets share those.
LIGHT_COST = (2000.0, 60.0, 4.0)

_RESULT = "doc_id long, size long, print long, sample binary, a long, b long, bucket int, keys binary, owners binary"


def similar_documents(docs: DataFrame, width: int = 5, similarity: tuple[int, int] = (80, 100)) -> DataFrame:
    """Classes of documents linked by similarity, from ``docs(doc_id, text)``.

    Returns ``doc_id, n_shingles, component_id``, one row per input row. Words are
    runs of non-white-space with A-Z lower-cased; a set holds the distinct runs of
    ``width`` words, or all words as one shingle if there are fewer. Two documents
    link if intersection / union is at least ``similarity`` (numerator,
    denominator); component_id is the smallest id reachable over links. A text
    without words (or null) has an empty set and links with nothing. Rows that
    share a doc_id are one node. Rows without a doc_id get no component.

    A link is missed with a probability below ``MISSED``, where samples of the sets have too little in common.

    Copies are folded into one representative before any comparison; compared
    families are split into bounded parts, and only links that join two classes leave a task.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    buckets = 2 * shuffle_partitions(docs.sparkSession)
    keys = map_batches(docs, lambda batches: _signatures(batches, width, similarity, buckets), _RESULT)
    found = written(map_groups(keys.groupBy("bucket"), _candidates, "doc_id long, size long, print long, sample binary, a long, b long"), "signatures")

    sets = found.where("size is not null").select("doc_id", "size", "print", "sample")
    first = sets.where("size > 0 and doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = written(sets.join(first.select("print", "first"), "print").where("doc_id <> first").select("doc_id", "first").distinct(), "copies")
    pairs = found.where("a is not null").select("a", "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(copies.select(F.col("doc_id").alias(side), "first"), side, "left").withColumn(side, F.coalesce("first", side)).drop("first")
    if close_share(similarity):
        met = pairs.where("a <> b").select(F.explode(F.array("a", "b")).alias("id")).distinct()
        pairs = _refined(met, sets, similarity)
    families = _with_roots(components(pairs))
    links = _verified(docs, families, sets, width, similarity)
    classes = components(links.unionByName(copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))))
    return sets.join(classes, sets.doc_id == classes.id, "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def _with_roots(found: DataFrame) -> DataFrame:
    return found.unionByName(found.select(F.col("component").alias("id"), "component").distinct())


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """The distinct shingles of each text, as ascending 64-bit hashes."""
    words, counts = word_hashes([t.lower() for t in texts])
    runs, out, at = run_hashes(words, width), [], 0
    for n in counts.tolist():
        if n >= width:
            out.append(np.unique(runs[at : at + n - width + 1]))
        else:
            out.append(mix(run_hashes(words[at : at + n], n), np.uint64(n)) if n else np.empty(0, np.uint64))
        at += n
    return out


def most_different(total: int, similarity: tuple[int, int]) -> int:
    """The largest symmetric difference of two similar sets with ``total`` elements together."""
    p, q = similarity
    return total - 2 * -(-p * total // (p + q))


@lru_cache(maxsize=None)
def close_share(similarity: tuple[int, int]) -> float:
    """The share of the smaller sample that two similar sets have in common; 0 if none is safe to ask for.

    Of the SAMPLE smallest hashes of the union, those in both sets are in both samples. Each is in both
    with a probability of at least the similarity, so their number is bounded by a binomial tail.
    """
    p, fewer, least = similarity[0] / similarity[1], 0.0, 0
    while least < CLOSE * SAMPLE:
        fewer += math.comb(SAMPLE, least) * p**least * (1 - p) ** (SAMPLE - least)
        if fewer > MISSED:
            break
        least += 1
    return least / SAMPLE


@lru_cache(maxsize=None)
def band_edges(similarity: tuple[int, int], most: int) -> np.ndarray:
    """Smallest set size of each band; similar sets lie in one band or in neighbouring ones."""
    edges = [1]
    while edges[-1] <= most:
        edges.append(edges[-1] * similarity[1] // similarity[0] + 1)
    return np.array(edges + [edges[-1] * similarity[1] // similarity[0] + 1])


@lru_cache(maxsize=None)
def allocation(size: int, similarity: tuple[int, int]) -> tuple[int, int, int, int]:
    """Segments, how many of them tolerate one deletion, and (light, spare): up to ``spare`` segments of at most
    ``light`` shingles may stay out of the index. Chosen for sets of up to ``size`` by expected cost.

    Similar sets agree in more than ``spare`` segments. If all of those are light, both sets have more than
    ``spare`` light segments, and such sets index them all; so no pair is lost.
    """
    differ = max(most_different(2 * size, similarity), most_different(2 * size - 1, similarity))
    if not differ:
        return 0, 0, 0, 0
    best = (math.inf, 1, 0, 0, 0)
    for deletions in range(1, min(8, (differ + 1) // 2) + 1):
        n = max(deletions, differ + 1 - deletions)
        mean = size / n
        crowd = n * math.exp(-mean) * sum(c * mean**i / math.factorial(i) for i, c in enumerate(LIGHT_COST))
        best = min(best, (n + deletions * mean + crowd, n, deletions, 0, 0))
    for light in range(len(LIGHT_COST)):
        spare = 0
        while spare <= 8 + differ:
            n = differ + 1 + spare
            mean = size / n
            weight = [math.exp(-mean) * mean**i / math.factorial(i) for i in range(len(LIGHT_COST))]
            expected = n * sum(weight[: light + 1])
            over = 1 - sum(math.exp(-expected) * expected**i / math.factorial(i) for i in range(min(spare, 100))) if expected < 60 else float(spare < expected + 4 * math.sqrt(expected))
            crowd = n * sum(w * c * (max(over, 0) if i <= light else 1) for i, (w, c) in enumerate(zip(weight, LIGHT_COST, strict=True)))
            best = min(best, (n + crowd, n, 0, light, spare))
            spare += 1 + spare // 8
    return best[1:]


def segment_keys(sets: list[np.ndarray], similarity: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of all sets and the position of the set each belongs to."""
    sizes = np.array([len(s) for s in sets])
    if not sizes.sum():
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    edges, every = band_edges(similarity, 1 << int(sizes.max()).bit_length()), np.concatenate(sets)
    owner, spread = np.repeat(np.arange(len(sets)), sizes), mix(every, np.uint64(7))
    keys, owners = [], []
    for step in (0, 1):
        band = np.searchsorted(edges, sizes, "right") - 1 + step
        plan = np.array([allocation(int(edges[b + 1]) - 1, similarity) if n else (0, 0, 0, 0) for b, n in zip(band, sizes, strict=True)])
        segments, deletions, light, spare = plan.T
        base = np.cumsum(segments) - segments
        used = segments[owner] > 0
        who, content = owner[used], spread[used]
        place = (every[used] % segments[who].astype(np.uint64)).astype(np.int64)
        at = base[who] + place
        total = np.zeros(int(segments.sum()), np.uint64)
        np.add.at(total, at, content)
        count = np.bincount(at, minlength=len(total))
        segment_owner = np.repeat(np.arange(len(sets)), segments)
        name = mix(np.arange(len(total)).astype(np.uint64) - base[segment_owner].astype(np.uint64), band[segment_owner].astype(np.uint64))
        thin = (deletions[segment_owner] == 0) & (count <= light[segment_owner])
        kept = ~thin | (np.bincount(segment_owner, thin, len(sets)) > spare)[segment_owner]
        less = place < deletions[who]
        keys += [mix(total, name)[kept], mix(total[at[less]] - content[less], name[at[less]])]
        owners += [segment_owner[kept], who[less]]
    return np.concatenate(keys), np.concatenate(owners)


def _keys_in_steps(sets: list[np.ndarray], similarity: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """``segment_keys`` with its working arrays held for some sets at a time."""
    step = np.cumsum([len(s) for s in sets]) * 8 // HELD_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(sets)]
    found = [(keys, owners + a) for a, b in zip(cuts, cuts[1:], strict=False) for keys, owners in [segment_keys(sets[a:b], similarity)]]
    return np.concatenate([k for k, _ in found]), np.concatenate([o for _, o in found])


def _signatures(batches: Iterator[pa.RecordBatch], width: int, similarity: tuple[int, int], buckets: int) -> Iterator[pa.RecordBatch]:
    """Per slice of texts: each document's size and set hash, and the sorted index keys cut into ranges."""
    schema = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("print", pa.int64()), ("sample", pa.binary()), ("a", pa.int64()), ("b", pa.int64()), ("bucket", pa.int32()), ("keys", pa.binary()), ("owners", pa.binary())])
    for batch in slices(batches, limit=2 * HELD_BYTES):
        sets = [own for part in slices([batch], limit=HELD_BYTES) for own in shingle_sets(octets(part.column("text")), width)]
        prints = np.array([mix(np.array([mix(s, np.uint64(3)).sum(dtype=np.uint64)]), np.uint64(len(s)))[0] for s in sets], np.uint64)
        ids = batch.column("doc_id")
        known = np.flatnonzero(ids.is_valid().to_numpy(zero_copy_only=False))
        numbers = ids.fill_null(0).to_numpy(zero_copy_only=False)
        _, first = np.unique(prints[known], return_index=True)
        own = known[first]
        keys, owners = _keys_in_steps([sets[i] for i in own], similarity)
        order = np.argsort(keys)
        keys, owners = keys[order], numbers[own][owners[order]] if len(own) else owners
        at = bucket_cuts(keys, buckets)
        full = np.flatnonzero(np.diff(at))
        rows = {
            "bucket": pa.array(full, pa.int32()),
            "keys": pa.array([pack_sorted(keys[at[i] : at[i + 1]]) for i in full], pa.binary()),
            "owners": pa.array([pack(owners[at[i] : at[i + 1]]) for i in full], pa.binary()),
        }
        yield _batch(schema, len(full), rows)
        yield _batch(schema, len(sets), {"doc_id": ids, "size": pa.array([len(s) for s in sets], pa.int64()), "print": pa.array(prints.view(np.int64)), "sample": pa.array([_sample(s) if len(s) else None for s in sets], pa.binary()), "bucket": pa.array(np.abs(numbers) % buckets, pa.int32())})


def _sample(hashes: np.ndarray) -> bytes:
    spread = mix(hashes, np.uint64(11))
    return np.unique((np.partition(spread, SAMPLE)[:SAMPLE] if len(spread) > SAMPLE else spread) >> np.uint64(32)).astype(np.uint32).tobytes()


def _batch(schema: pa.Schema, n: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)


def _candidates(table: pa.Table) -> pa.Table:
    """One key range: documents pass through, and each key's owners are tied to the smallest of them.

    Ties to the smallest owner keep every family together with one pair per member;
    all pairs of a family are compared later, in memory.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("print", pa.int64()), ("sample", pa.binary()), ("a", pa.int64()), ("b", pa.int64())])
    held = table["keys"].is_valid()
    docs, index = table.filter(pc.invert(held)), table.filter(held)
    a = b = np.empty(0, np.int64)
    if index.num_rows:
        keys = np.concatenate([unpack_sorted(x) for x in index["keys"].to_pylist()])
        owners = np.concatenate([unpack(x, np.int64) for x in index["owners"].to_pylist()])
        order = np.lexsort((owners, keys))
        keys, owners = keys[order], owners[order]
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        least = np.repeat(owners[starts], np.diff(np.append(starts, len(keys))))
        tied = least != owners
        if tied.any():
            a, b = np.unique(np.stack([least[tied], owners[tied]]), axis=1)
    pairs = {"a": pa.array(a), "b": pa.array(b)}
    return pa.concat_tables([docs.select(schema.names), pa.Table.from_batches([_batch(schema, len(a), pairs)])])


def _refined(members: DataFrame, sets: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Pairs ``(a, b)`` that tie the documents ``members(id)`` whose samples are close: the others may share only a passage.

    Few documents with a passage in common share rare elements too, so only those are compared with each other.
    """
    samples = sets.where("sample is not null").select(F.col("doc_id").alias("id"), "sample")
    nearer = _with_roots(components(_sharing_rare_elements(members.select("id").join(samples, "id"), similarity)))
    dealt = _dealt(nearer.join(samples, "id").withColumn("weight", F.lit(SAMPLE)), ["id", "sample"])
    return map_groups(dealt.groupBy("component", "low", "high"), lambda table: _close(table, similarity), "a long, b long")


def _sharing_rare_elements(members: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Pairs ``(a, b)`` that tie all members whose samples may be close, from ``members(id, sample)``.

    Close samples share ``least`` elements or more. The rarest of those has ``least - 1`` others after it in both
    samples, in order of frequency, so the samples meet before their last ``least - 1`` elements. Elements of one member
    only come first and tie nothing: a sample with fewer than ``least`` others is close to none.
    """
    elements = map_batches(members.select("id", "sample"), lambda batches: _elements(batches, similarity), "id long, least int, element int")
    same = Window.partitionBy("element")
    common = elements.withColumn("n", F.count("*").over(same)).where("n > 1")
    ranked = common.groupBy("id").agg(F.min("least").alias("least"), F.array_sort(F.collect_set(F.struct("n", "element"))).alias("known"))
    rare = ranked.where("size(known) >= least").select("id", F.explode(F.slice("known", 1, F.size("known") - F.col("least") + 1)).alias("known"))
    return rare.select("id", "known.element").select(F.min("id").over(same).alias("a"), F.col("id").alias("b")).where("a <> b").distinct()


def _elements(batches: Iterator[pa.RecordBatch], similarity: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """Each element of each sample, and how many of them a close sample has at least."""
    for batch in batches:
        samples = [np.frombuffer(x, np.int32) for x in batch.column("sample").to_pylist()]
        sizes = np.array([len(x) for x in samples], np.int64)
        if len(samples):
            least = np.repeat(_least_close(sizes, similarity).astype(np.int32), sizes)
            yield pa.RecordBatch.from_pydict({"id": np.repeat(batch.column("id").to_numpy(), sizes), "least": least, "element": np.concatenate(samples)})


def _least_close(sizes: np.ndarray, similarity: tuple[int, int]) -> np.ndarray:
    """Elements that a sample shares with any close one: a share of its own size, as the similar set may be smaller."""
    return np.ceil(close_share(similarity) * similarity[0] / similarity[1] * sizes - 1e-9)


def _verified(docs: DataFrame, families: DataFrame, sets: DataFrame, width: int, similarity: tuple[int, int]) -> DataFrame:
    """Links ``(a, b)`` between documents of one family that join all its classes."""
    weights = sets.groupBy(F.col("doc_id").alias("id")).agg(F.sum("size").alias("weight"))
    member = _dealt(families.join(weights, "id"), ["id"]).hint("shuffle_hash")
    dealt = docs.join(member, docs.doc_id == member.id).select("id", "text", "component", "low", "high")
    return map_groups(dealt.groupBy("component", "low", "high"), lambda table: _links(table, width, similarity), "a long, b long")


def _dealt(members: DataFrame, columns: list[str]) -> DataFrame:
    """Deal the members of each family into parts of bounded weight, and each part to all pairs of parts it is in."""
    parts = members.groupBy("component").agg(F.ceil(F.sum("weight") / PART_SHINGLES).cast("int").alias("parts"))
    placed = members.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return pairs.select(*columns, "component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))


def _close(table: pa.Table, similarity: tuple[int, int]) -> pa.Table:
    close = close_share(similarity)
    sets = [np.frombuffer(x, np.uint32) for x in table["sample"].to_pylist()]
    return _forest(table["id"], sets, lambda n: _least_close(n, similarity), lambda shared, a, b: shared >= close * np.minimum(a, b))


def _links(table: pa.Table, width: int, similarity: tuple[int, int]) -> pa.Table:
    p, q = similarity
    sets = [own for batch in slices(table.select(["text"]).combine_chunks().to_batches()) for own in shingle_sets(octets(batch.column("text")), width)]
    return _forest(table["id"], sets, lambda n: -(-n * p // q), lambda shared, a, b: q * shared >= p * (a + b - shared))


def _forest(ids: pa.ChunkedArray, sets: list[np.ndarray], least: Callable, enough: Callable) -> pa.Table:
    """Pairs that tie each set to the smallest id of its class of similar sets, as classes of few steps join fastest later.

    ``least(size)`` elements at least are shared with any similar set, so two similar
    sets meet among the rarest ``size - least + 1`` elements of each. Sets that are in one class already are not compared again.
    """
    ids, sizes = ids.to_numpy(), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, common = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    met_again = common[element] > 1  # the others, often most, only count as the rarest elements of their set
    element, owner = element[met_again], owner[met_again]
    held = np.bincount(owner, minlength=len(sets))
    begins = np.concatenate(([0], np.cumsum(held)))
    whole = _postings(element, owner, len(common))
    rare = np.lexsort((element, common[element], owner))
    place = (sizes - held - begins[:-1])[owner] + np.arange(len(element))
    rare = rare[place < (sizes - least(sizes) + 1)[owner]]
    first = _postings(element[rare], owner[rare], len(common))
    own, starts = element[rare], np.searchsorted(owner[rare], np.arange(len(sets) + 1))
    label = np.arange(len(sets))
    for i in np.flatnonzero(np.diff(starts)):
        met = np.unique(_owners(first, own[starts[i] : starts[i + 1]]))
        met = met[(met < i) & (label[met] != label[i])]
        if not len(met):
            continue
        if len(met) < 16:
            shared = np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for j in met])
        else:
            shared = np.bincount(_owners(whole, element[begins[i] : begins[i + 1]]), minlength=len(sets))[met]
        for j in met[enough(shared, sizes[i], sizes[met])].tolist():
            if label[i] != label[j]:
                label[label == label[i]] = label[j]
    smallest = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(smallest, label, ids)
    tied = smallest[label] != ids
    return pa.table({"a": pa.array(smallest[label][tied], pa.int64()), "b": pa.array(ids[tied], pa.int64())})


def _postings(element: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Owners by element, and where those of each element start."""
    return owner[np.argsort(element, kind="stable")], np.concatenate(([0], np.cumsum(np.bincount(element, minlength=n))))


def _owners(postings: tuple[np.ndarray, np.ndarray], elements: np.ndarray) -> np.ndarray:
    owners, starts = postings
    return owners[ragged(starts[elements], starts[elements + 1] - starts[elements])]
