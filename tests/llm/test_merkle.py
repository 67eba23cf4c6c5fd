"""Manifests against a plain computation of the same trees, on rows made up here."""

import hashlib

import pytest
from pyspark.sql import functions as F

from grainlens.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The last node, and for each first node the others on its way up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            other = place ^ 1
            proofs[i].append(nodes[other] if other < len(nodes) else "")
            at[i] = place // 2
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


@pytest.mark.parametrize("digits", [1, 3])
def test_proofs_match_a_plain_tree(spark, monkeypatch, digits):
    monkeypatch.setattr(merkle, "DIGITS", digits)
    sizes = {None: 1, "a": 2, "b": 17, "é": 300, "z": 5}
    rows = [(i * 3, lang, f"text {i}" if i % 5 else None, "x", 7) for i, lang in enumerate(x for x, n in sizes.items() for _ in range(n))]
    rows += [(None, "z", "no id", "x", 7), (9000, "z", "twice", "x", 7), (9000, "z", "twice", "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, tree string, rank int").repartition(7)
    docs = docs.withColumn("leaf", merkle.digest(F.col("doc_id"), F.col("text")))
    found = merkle.manifest(docs, "leaf", "lang", "doc_id")
    assert found.columns == [*docs.columns, "proof", "subroot", "root"]
    seen = sorted((r.lang or "", r.doc_id or -1, r.leaf, r.subroot, r.root, [x.digest for x in r.proof]) for r in found.collect())

    part = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    trees = {}
    for i, lang, text, *_ in rows:
        trees.setdefault(lang or "", []).append((i or -1, h(part(i), part(text))))
    expected, tops = [], {}
    for lang, leaves in trees.items():
        leaves.sort()
        tops[lang], proofs = climb([x for _, x in leaves])
        expected += [(lang, i, leaf, tops[lang], proof) for (i, leaf), proof in zip(leaves, proofs, strict=True)]
    root, above = climb([tops[x] for x in sorted(tops)])
    above = dict(zip(sorted(tops), above, strict=True))
    assert seen == sorted((lang, i, leaf, top, root, proof + above[lang]) for lang, i, leaf, top, proof in expected)
    folded = found.select(merkle.fold(F.col("leaf"), F.col("proof")).alias("kept"), merkle.fold(F.lit("other"), F.col("proof")).alias("changed"), "root")
    assert folded.where("kept <> root or changed = root").count() == 0


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "doc_id long, lang string, leaf string")
    row = merkle.manifest(docs, "leaf", "lang", "doc_id").first()
    assert (row.root, row.subroot, row.proof) == ("x", "x", [])
    assert merkle.manifest(docs.limit(0), "leaf", "lang", "doc_id").count() == 0
