from grainlens.operators.quality import lineage_rows


def test_rows_that_share_a_key_give_the_same_tags_in_any_order(spark):
    rows = [(1, "B", "live"), (1, "A", "old"), (2, "0", "0")]
    for some in (rows, rows[::-1]):
        table = spark.createDataFrame(some, "id int, primary_source string, data_status string").repartition(3)
        assert {(r.primary_source, r.data_status) for r in lineage_rows("t", table, ["id"]).collect()} == {("A", "old")}
