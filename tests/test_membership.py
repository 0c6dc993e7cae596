"""The filter of wanted keys: nothing wanted is lost, and its size has a bound."""

from pyspark.sql import functions as F

from lotline.operators.membership import key_filter, possibly_among


def test_wanted_keys_pass_and_most_others_do_not(spark):
    rows = spark.range(20_000).select(F.concat(F.lit("page/"), "id").alias("url"), "id")
    wanted = key_filter(rows.where("id % 100 = 0"), "url")
    passed = {row.id for row in possibly_among(rows, F.col("url"), wanted).collect()}
    assert set(range(0, 20_000, 100)) <= passed
    assert len(passed) < 400


def test_size_is_bounded_and_a_full_filter_lets_all_pass(spark):
    rows = spark.range(20_000)
    wanted = key_filter(rows, "id", words=16)
    assert wanted.count() == 16
    assert possibly_among(rows, F.col("id"), wanted, words=16).count() == 20_000


def test_null_is_a_key_and_no_keys_let_nothing_pass(spark):
    rows = spark.createDataFrame([(None, 1), ("a", 2)], "key string, word int")
    assert [row.word for row in possibly_among(rows, F.col("key"), key_filter(rows.limit(1), "key")).collect()] == [1]
    assert possibly_among(rows, F.col("key"), key_filter(rows.limit(0), "key")).isEmpty()
