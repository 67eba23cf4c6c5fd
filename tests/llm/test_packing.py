"""Packing of made-up documents: every token is placed once, and few sequences are used."""

import os
import random
import zlib

import numpy as np
import pytest

from grainlens.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_hold_all_tokens_and_fill_their_sequences(spark):
    from tokenizers import Tokenizer

    draw = random.Random(1)
    texts = [(i, " ".join(draw.choices(["the", "naïve", "of", "x1"], k=draw.randint(0, 90)))) for i in range(200)] + [(200, None), (201, ""), (7, "the same"), (7, "the same"), (None, "no id"), (202, "a " * 1000)]
    docs = spark.createDataFrame([(i, t, 1, 2, 3) for i, t in texts], "doc_id long, text string, part int, nth int, count int").repartition(5)
    placed = packing.pack_documents(docs, TOKENIZER, capacity=64)
    rows = placed.collect()
    library = Tokenizer.from_file(TOKENIZER)
    expected = sorted((i or -1, [*library.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in texts)

    found, own = [], []
    for r in sorted(rows, key=lambda r: (r.doc_id or -1, r.doc_id == 7 and r.sequence_id, r.doc_id == 7 and r.offset, r.piece)):
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        if r.piece == 0:
            own = []
            found.append((r.doc_id or -1, own))
        else:
            assert r.length == 64
        assert r.start == len(own)
        own += r.ids
    assert sorted(found) == expected

    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and sorted(ends) == list(range(len(ends)))
    assert len(ends) <= 1 + -(-sum(ends.values()) // 64)
    packed = {r.sequence_id: r for r in packing.sequences(placed).collect()}
    assert {n: len(r.ids) for n, r in packed.items()} == ends and sum(len(r.doc_ids) for r in packed.values()) == len(rows)
    assert packing.pack_documents(docs.limit(0), TOKENIZER).count() == 0


def test_two_documents_take_the_place_of_the_smallest():
    counts = np.bincount([60, 39, 25, 15], minlength=101)
    assert packing.fill(counts) == {60: 1, 25: 1, 15: 1}


@pytest.mark.parametrize("sizes", [(1, 100), (30, 60), (30, 37), (100, 100), (1, 1)])
def test_a_plan_repeats_what_one_sequence_at_a_time_would_give(sizes):
    draw = np.random.default_rng(2)
    lengths = np.sort(draw.integers(sizes[0], sizes[1] + 1, 3000))
    counts = np.bincount(lengths, minlength=101)
    sequence, offset = packing.locate(packing.plan(counts), lengths, np.arange(3000) - np.searchsorted(lengths, lengths))
    order = np.lexsort((offset, sequence))
    same = np.diff(sequence[order]) == 0
    ends = (offset + lengths)[order]
    assert ends.max() <= 100 and (offset[order][1:] == np.where(same, ends[:-1], 0)).all()
    n = 0
    while counts.any():
        for size, amount in packing.fill(counts).items():
            counts[size] -= amount
        n += 1
    assert len(np.unique(sequence)) == n == sequence.max() + 1
