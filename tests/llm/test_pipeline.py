"""The corpus pipeline on the smallest tables."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_pass_on_their_decisions(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        found = found.cache()
        assert 0 < found.count() <= docs.count()
        docs = found
    assert docs.count() < before
    assert corpus_pipeline.encode_documents(spark, docs, folder).where("n_tokens = size(ids)").count() == docs.count()


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(start, n=60):
    return " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(start, start + n))


def left(stage, spark, rows, folder=""):
    """Ids and sources of the made-up documents that a stage keeps."""
    docs = spark.createDataFrame([(i, text, "en", source, len(text)) for i, text, source in rows], DOCUMENTS)
    found = stage(spark, docs, folder).collect()
    assert all(r.n_chars == len(r.text) and r.lang == "en" for r in found)
    return sorted((r.doc_id or 0, r.source) for r in found)


def test_passages_are_cut_from_rows_without_an_id_or_with_a_shared_one(spark):
    rows = [(None, words(0), "a"), (None, words(100), "b"), (7, words(200, 9), "c"), (7, words(200, 9), "d"), (7, words(300), "e"), (8, words(0), "f")]
    assert left(corpus_pipeline.cut_repeated_passages, spark, rows) == [(0, "a"), (0, "b"), (7, "c"), (7, "d"), (7, "e")]


def test_languages_and_benchmark_passages_are_judged_by_row(spark, tmp_path):
    rows = [(None, words(0), "a"), (None, "12 ?!", "b"), (7, words(100), "c"), (7, "34", "d")]
    assert left(corpus_pipeline.keep_known_languages, spark, rows) == [(0, "a"), (7, "c")]
    spark.createDataFrame([(1, words(200, 12))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, words(0), "a"), (None, words(190), "b"), (7, words(100), "c"), (7, words(195), "d")]
    assert left(corpus_pipeline.drop_benchmark_texts, spark, rows, str(tmp_path)) == [(0, "a"), (7, "c")]


def test_one_row_of_each_class_of_near_copies_stays(spark):
    rows = [(None, words(0), "a"), (7, words(100), "b"), (7, words(100), "b"), (7, words(200), "c"), (7, words(0) + " end", "d"), (9, words(200), "e"), (None, words(300), "f"), (None, words(300), "f"), (3, "", "g"), (3, "", "g")]
    assert left(corpus_pipeline.keep_one_of_similar, spark, rows) == [(0, "f"), (3, "g"), (3, "g"), (7, "b"), (7, "c"), (7, "d")]


def test_benchmark_items_of_a_few_words_drop_nothing(spark, tmp_path):
    items = [(1, words(0, 1)), (2, words(10, 4)), (3, words(100, 5)), (4, "é, ü; " + words(200, 3)), (5, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, words(0), "a"), (2, words(90), "b"), (3, "é ü " + words(200), "c")]
    assert left(corpus_pipeline.drop_benchmark_texts, spark, rows, str(tmp_path)) == [(1, "a")]


def test_columns_of_any_name_pass_through_all_stages(spark, tmp_path):
    names = ["row", "n_words", "n_removed", "others", "rest", "hit", "items", "rejected", "score", "component_id", "block", "first", "doc", "key"]
    spark.createDataFrame([(1, words(600, 12))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(i, words(100 * i), "en", "s", 7, *(f"{n}{i}" for n in names)) for i in range(3)], DOCUMENTS + "".join(f", {n} string" for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        assert sorted([r.doc_id, *(r[n] for n in names)] for r in found.collect()) == [[i, *(f"{n}{i}" for n in names)] for i in range(3)]


def test_the_whole_pipeline_runs_on_few_rows_and_on_none(spark, tmp_path):
    spark.createDataFrame([(1, words(600, 12))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, words(0), "en", "s", 7), (2, words(0) + " more", "en", "s", 7), (3, words(590), "en", "s", 7), (4, "12", "en", "s", 7), (5, words(300), "en", "s", 7)], DOCUMENTS)
    for rows, kept in ((docs, [1, 5]), (docs.limit(0), [])):
        rows.write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
        assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == kept


def test_ids_are_encoded_and_decoded_by_different_stages(spark, capsys):
    docs = spark.createDataFrame([(1, "a text", "en", "s", 6), (2, None, "en", "s", None)], DOCUMENTS)
    found = corpus_pipeline.encode_documents(spark, docs, "")
    found.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert {r.doc_id: r.n_tokens > 0 for r in found.collect()} == {1: True, 2: False}
