"""Mined phrases against a count of all runs of words, on texts made up here."""

import random
import re
from collections import Counter

import pytest

from grainlens.llm import phrases


@pytest.mark.parametrize("common", [phrases.COMMON, 40])
def test_phrases_match_a_count_of_all_runs(spark, common):
    draw = random.Random(4)
    texts = []
    for lang, words in (("en", ["the", "Of", "new", "york", "city x", "é", "a\x00b"]), (None, ["x", "y", "z"]), ("und", ["x", "Y"]), ("a\tb", ["of", "the"])):
        for _ in range(60):
            text = [draw.choice(words) for _ in range(draw.randint(0, 40))]
            text[5:5] = ["New", "York", "City"] if draw.random() < 0.8 else []
            texts.append((lang, "".join(w + draw.choice([" ", " ", " ", "\t ", ". ", ",", "\n"]) for w in text)))
    texts += [("en", None), ("en", ""), ("fr", " .\n"), ("fr", "ab " * 4000), ("en", "of the " * 50)]
    docs = spark.createDataFrame([(x, t, 1, 2) for x, t in texts], "lang string, text string, n int, unit int").repartition(3)
    found = {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in phrases.mine_phrases(docs, least=12, common=common).collect()}

    counts, sizes = Counter(), Counter()
    for lang, text in texts:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= 12}
    expected = {}
    for (lang, words), a in frequent.items():
        held = [n for (x, other), n in frequent.items() if x == lang and len(other) > len(words) and any(other[i : i + len(words)] == words for i in range(len(other)))]
        if not any(100 * n >= 80 * a for n in held):
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            expected[lang, " ".join(words)] = (a, left, right, sizes[lang], score)
    assert len(expected) > 50 and found == expected


def test_no_texts_have_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
