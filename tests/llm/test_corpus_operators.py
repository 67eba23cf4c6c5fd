"""Corpus operators against brute-force versions and library calls, on small rows made up here."""

from __future__ import annotations

import base64
import os
import random
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from grainlens.llm import bpe, decontaminate, jaccard, language, quality, queries, substring, token_counts, token_files, topk, url_rules
from grainlens.llm.arrow import written

TEXTS = "doc_id long, text string, lang string, rank int, block int, content string, ids string"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def rows(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, None, 1, 2, "x", "y") for i, t in texts], TEXTS)


def sentences(seed, n=30):
    """Made-up texts: some share passages, some are near copies, some are empty or null."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 4)))
    shared = " ".join(word() for _ in range(25))
    texts = []
    for i in range(n):
        own = [word() for _ in range(draw.randint(0, 60))]
        if i % 3 == 0:
            own[len(own) // 2 : len(own) // 2] = shared.split()
        texts.append((i, draw.choice([" ", "\n", "  "]).join(own)))
    near = texts[0][1].split()
    texts += [(n, " ".join(near)), (n + 1, " ".join([*near, "end"])), (n + 2, None), (n + 3, ""), (n + 4, " \n "), (n + 5, "one"), (n + 6, "ONE"), (n + 7, "w " * 3000)]
    return texts


@pytest.mark.parametrize("block_bytes", [500, 1 << 20])
def test_repeats_match_a_scan_of_all_earlier_windows(spark, block_bytes):
    texts, seen, expected = sentences(1), set(), {}
    for i, text in texts:
        words = (text or "").split()
        gone = [False] * len(words)
        for at in range(len(words) - 4):
            window = tuple(words[at : at + 5])
            if window in seen:
                gone[at : at + 5] = [True] * 5
            seen.add(window)
        expected[i] = (len(words), sum(gone), [w for w, g in zip(words, gone, strict=True) if not g])
    found = substring.remove_repeats(rows(spark, texts), window=5, block_bytes=block_bytes).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, (r.text or "").split()) for r in found} == expected


def test_repeats_keep_the_white_space_of_the_rest(spark):
    docs = rows(spark, [(1, "a b c d"), (2, "x\n a b c d\ty  z"), (None, None), (3, "p\tq")])
    found = {r.doc_id: r.text for r in substring.remove_repeats(docs, window=4).collect()}
    assert found == {1: "a b c d", 2: "x\n y  z", None: None, 3: "p\tq"}


def test_written_results_leave_no_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = lambda: {f.name for folder in folders for f in Path(folder).rglob("shuffle_*.data")}
    before = files()
    found = written(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count(), "counts")
    for _ in range(100):  # files are deleted in the background
        if not files() - before:
            break
        time.sleep(0.1)
    assert not files() - before and found.count() == 7


def test_repeats_are_looked_up_before_texts_are_cut(spark, capsys):
    """Files of the index and of the cut texts are never needed at the same time."""
    found = substring.remove_repeats(rows(spark, sentences(1)), window=5, block_bytes=500)
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("FlatMapCoGroupsInArrow") == 1 and "FlatMapGroupsInArrow" not in plan


@pytest.mark.parametrize(("width", "similarity"), [(3, (90, 100)), (2, (80, 100)), (1, (80, 100))])
def test_classes_match_all_pairs(spark, width, similarity):
    draw, texts = random.Random(width), sentences(2)
    for i in range(40, 80):  # near copies of one text, each with some words changed
        words = [f"w{k}" for k in range(60)]
        for _ in range(draw.randint(0, 6)):
            words[draw.randrange(60)] = f"v{draw.randrange(9)}"
        texts.append((i, " ".join(words)))
    sets = {}
    for i, text in texts:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and similarity[1] * len(sets[a] & sets[b]) >= similarity[0] * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = jaccard.similar_documents(rows(spark, texts), width, similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}


def test_long_texts_link_with_those_that_hold_them(spark):
    texts = []
    for i in range(0, 40, 2):  # each second text is the first half of the one before it
        words = [f"w{i}x{k}" for k in range(600)]
        texts += [(i, " ".join(words)), (i + 1, " ".join(words[:300]))]
    found = jaccard.similar_documents(rows(spark, texts), 1, (50, 100)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in texts}
    assert [jaccard.close_share(x) for x in ((80, 100), (90, 100), (100, 100), (10, 100))] == [0.5, 0.5, 0.5, 0]
    assert 0 < jaccard.close_share((50, 100)) < 0.25


def test_only_members_with_rare_elements_in_common_are_compared(spark, monkeypatch):
    """Made-up texts that all share a passage are one family; only the near copies among them are worth a comparison."""
    passage = [f"shared{k}" for k in range(60)]
    texts = [(i, " ".join([*passage, *(f"own{i}x{k}" for k in range(240))])) for i in range(30)]
    texts += [(100 + i, f"{texts[i][1]} end") for i in range(3)] + [(200, " ".join(f"far{k}" for k in range(300)))]
    docs, compared, dealt = rows(spark, texts), [], jaccard._dealt
    monkeypatch.setattr(jaccard, "_dealt", lambda members, columns: compared.append({r.id for r in members.select("id").collect()}) or dealt(members, columns))
    sets = spark.createDataFrame([(i, bytearray(jaccard._sample(jaccard.shingle_sets([t.encode()], 1)[0]))) for i, t in texts], "doc_id long, sample binary")
    families = docs.select(F.col("doc_id").alias("id"), F.lit(0).cast("long").alias("component"))
    found = {(min(r), max(r)) for r in jaccard._refined(families, sets, (80, 100)).collect()}
    assert found == {(i, 100 + i) for i in range(3)}
    assert compared == [{0, 1, 2, 100, 101, 102}]


def test_classes_are_joined_in_few_passes(spark, monkeypatch):
    """Each search for components shuffles all links several times, so there are no more than needed, over links of one step."""
    texts = [(i, " ".join(f"w{k}" for k in range(i, i + 100))) for i in range(9, 0, -1)]
    searched, find = [], jaccard.components
    monkeypatch.setattr(jaccard, "components", lambda links: searched.append({(r.a, r.b) for r in links.collect()}) or find(links))
    found = jaccard.similar_documents(rows(spark, texts), 1, (90, 100)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict.fromkeys(range(1, 10), 1)
    assert len(searched) == 3
    assert searched[-1] == {(1, i) for i in range(2, 10)}


def test_segments_lose_no_similar_pair():
    draw = np.random.default_rng(3)
    for similarity in ((90, 100), (80, 100)):
        for size in (10, 19, 40, 150, 900):
            for _ in range(20):
                one = np.unique(draw.integers(0, 2**63, size).astype(np.uint64))
                change = jaccard.most_different(2 * len(one), similarity) // 2
                other = np.unique(np.concatenate([one[change:], draw.integers(0, 2**63, change).astype(np.uint64)]))
                keys, owners = jaccard.segment_keys([one, other], similarity)
                assert change == 0 or set(keys[owners == 0]) & set(keys[owners == 1])


def test_passages_are_found_across_passes_and_lengths(spark, monkeypatch):
    items = spark.createDataFrame([(1, "The quick, brown fox"), (2, "jumps over"), (3, "x"), (4, None), (None, "lazy dog sleeps"), (10, "THE QUICK BROWN")], "item_id long, text string")
    docs = rows(spark, [(1, "see the Quick brown FOX jumps; over"), (2, "x-ray"), (3, None), (4, ""), (5, "the lazy dog sleeps."), (6, "quick brown")])
    expected = {1: (7, 6, ["1", "10", "2"]), 2: (2, 1, ["3"]), 3: (0, 0, []), 4: (0, 0, []), 5: (4, 3, []), 6: (2, 0, [])}
    for size in (decontaminate.PASS_BYTES, 20):
        monkeypatch.setattr(decontaminate, "PASS_BYTES", size)
        found = decontaminate.find_passages(docs, items, window=3).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected
    assert decontaminate.find_passages(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_products_are_exact_with_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in draw.integers(-3, 4, 6)]) for i in range(60)] + [(60, None), (61, [1.0, None] * 3), (62, [float("nan")] * 6), (63, [1.0]), (None, [1.0] * 6)]
    found = topk.top_products(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"), "vec_id % 20 = 0", k=4, scale=10).collect()
    valid = {i: [int(10 * x) for x in v] for i, v in vectors[:60]}
    expected = set()
    for q in (0, 20, 40):
        scores = sorted((-sum(a * b for a, b in zip(valid[q], v, strict=True)), i) for i, v in valid.items() if i != q)[:4]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in found} == expected


def test_counts_come_from_the_cache_on_the_second_run(spark, tmp_path):
    from sentencepiece import SentencePieceProcessor

    model, cache = os.path.join(TOKENIZERS, "piece_bpe_32k.model"), str(tmp_path / "cache")
    texts = [*sentences(5), (1, "again"), (1, "again"), (None, "no id")]
    encoder = SentencePieceProcessor(model_file=model)
    expected = sorted((i or -1, len((t or "").encode()), len(encoder.encode(t or ""))) for i, t in texts)
    for _ in range(2):
        found = token_counts.count_tokens(rows(spark, texts), model, cache)
        assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in found.collect()) == expected
        stored = spark.read.parquet(cache)
        assert stored.select("content").distinct().count() == len({t or "" for _, t in texts})


def test_encoding_matches_the_library_and_decodes(spark):
    import tiktoken

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(6)
    texts = [(i, "".join(draw.choices(["a", "the", " ", "  ", "\n", "é", "'s", "'r", "12", "!", "-" * 9, "中", "🙂", "\0", "<|endoftext|>"], k=12))) for i in range(300)]
    texts += [(300, "a" * 5000), (301, " " * 900), (302, None), (303, ""), (304, "ab" * 2000)]
    encoded = bpe.encode_texts(rows(spark, texts), path)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode_ordinary(t or "") for i, t in texts}
    assert {r.doc_id: bytes(r.decoded) for r in bpe.decode_ids(encoded, path).collect()} == {i: (t or "").encode() for i, t in texts}


def test_token_files_hold_all_documents_in_order(spark, tmp_path):
    from tokenizers import Tokenizer

    path, texts = os.path.join(TOKENIZERS, "byte_bpe_50k.json"), sentences(7)
    draw = random.Random(8)
    parts = ["Word", "naïve", "ŉa", "ɏ", "µ", "×", "÷", "\u00ad", " ", " ", "  ", "\n", ".", ",", "?!", "....", "'s", "7", "中", "<|endoftext|>"]
    texts += [(len(texts) + i, "".join(draw.choices(parts, k=15))) for i in range(300)]
    files = token_files.write_corpus(rows(spark, texts[::-1]), path, f"file://{tmp_path}/corpus")
    found = {r.doc_id: (r.start, r.ids) for r in token_files.read_corpus(spark, files).collect()}
    library, start = Tokenizer.from_file(path), 0
    for i, text in texts:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert found[i] == (start, ids)
        start += len(ids)
    assert len(found) == len(texts)


def test_languages_are_learned_and_odd_texts_rejected(spark):
    words = {"aa": ["bana", "nabu", "bun"], "bb": ["kloz", "zork", "zklo"]}
    draw = random.Random(8)
    known = [(i, " ".join(draw.choices(words[x], k=20)), x, 1, 2, "x", "y") for i, x in enumerate(["aa", "bb"] * 40)]
    odd = [(100, None, "aa", 1, 2, "x", "y"), (101, "12 ?!", "bb", 1, 2, "x", "y"), (102, "Zork ZORK kloz", None, 1, 2, "x", "y"), (103, "фыва йцук", None, 1, 2, "x", "y")]
    docs = spark.createDataFrame(known + odd, TEXTS)
    found = {r.doc_id: r for r in language.identify_language(docs, F.col("doc_id") < 60).collect()}
    assert all(found[i].lang_pred == x for i, _, x, *_ in known)
    assert [(found[i].lang_pred, found[i].rejected) for i in (100, 101, 102)] == [("und", True), ("und", True), ("bb", False)]
    assert found[103].rejected and all(0 <= r.score <= 1 for r in found.values())
    assert language.identify_language(docs, F.lit(False)).where("lang_pred <> 'und'").count() == 0


def test_the_sample_of_a_language_does_not_shrink_with_its_texts(spark):
    texts = spark.range(50_000_000).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("doc_id"), F.col("id").cast("string").alias("text"), F.lit("aa").alias("lang"))
    for n in (50_000_000, 500_000_000):  # of the larger number, a tenth is looked at
        expected = language.SAMPLE_TEXTS * 50_000_000 / n
        assert abs(texts.where(language.in_sample({"aa": n, "bb": 3})).count() - expected) < 4 * expected**0.5
    assert texts.limit(50).where(language.in_sample({"aa": 50})).count() == 50


def test_quality_separates_held_out_texts(spark):
    draw = random.Random(9)
    good = lambda: " ".join("".join(draw.choices("aeioltr", k=draw.randint(2, 8))) for _ in range(draw.randint(10, 80))) + "."
    texts = [(i, good() if i % 2 else good().upper().replace(" ", "!! ")) for i in range(200)] + [(200, None), (201, "")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (5, None), (5, 1)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in quality.score_quality(rows(spark, texts), labels, F.col("doc_id") < 150).collect()}
    assert len(found) == 202 and all(0 <= s <= 1 for s in found.values())
    assert all((found[i] >= 0.5) == bool(i % 2) for i in range(150, 200))
    assert quality.score_quality(rows(spark, texts), labels.limit(0), F.lit(True)).where("score <> 0.5").count() == 0


def test_urls_follow_given_rules_then_mined_ones(spark):
    labelled = [(f"http://s{i}.org/{'ads' if i % 2 else 'news'}/{i}", bool(i % 2)) for i in range(40)] + [(None, True), ("http://x.org/", None)]
    pages = spark.createDataFrame([(1, "HTTP://A.B.Net/x?y"), (2, "http://example.net/en/1"), (3, "http://q.org/ads/7"), (4, "http://q.org/news/7"), (5, None), (6, "nohost/ads"), (7, "http://net"), (8, "http://planet/"), (3, "http://q.org/ads/7")], "page_id long, url string")
    given = [("block", "net/"), ("allow", "example.net/en/")]
    found = url_rules.judge_urls(pages, given, spark.createDataFrame(labelled, "url string, blocked boolean"), support=0.1).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in found) == [
        (1, "a.b.net", "/x", "net/", "block"), (2, "example.net", "/en/1", "example.net/en/", "allow"), (3, "q.org", "/ads/7", None, "block"), (3, "q.org", "/ads/7", None, "block"),
        (4, "q.org", "/news/7", None, "allow"), (5, "", "", None, "allow"), (6, "", "", None, "allow"), (7, "net", "", None, "allow"), (8, "planet", "/", None, "allow"),
    ]


def test_a_few_urls_make_no_rule(spark):
    labelled = spark.createDataFrame([(f"http://s{i}.org/{'ads' if i < 9 else 'news'}", i < 9) for i in range(60)], "url string, blocked boolean")
    assert url_rules.mine_rules(labelled).count() == 0
    assert [r.tokens for r in url_rules.mine_rules(labelled, fewest=9).collect()] == [["path=ads"]]


def test_page_columns_may_be_named_like_those_of_labels(spark, tmp_path):
    spark.createDataFrame([(1, "http://a.net/x", 5, 6, "u")], "page_id long, url string, quality int, toxic int, doc_id string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([(1, 0, 1, "v")], "doc_id long, quality int, toxic int, url string").write.parquet(f"{tmp_path}/labels.parquet")
    assert [tuple(r) for r in queries.url_verdicts(spark, str(tmp_path)).collect()] == [(1, "a.net", "/x", "net/", "block")]


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs, path = rows(spark, []), os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        substring.remove_repeats(docs), jaccard.similar_documents(docs), decontaminate.find_passages(docs, items), language.identify_language(docs, F.lit(True)), quality.score_quality(docs, labels, F.lit(True)),
        topk.top_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true"), token_counts.count_tokens(docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model"), str(tmp_path / "counts")),
        token_files.write_corpus(docs, path, f"file://{tmp_path}/files"), bpe.encode_texts(docs, os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")),
        url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string"), [("block", "net/")], spark.createDataFrame([], "url string, blocked boolean")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
