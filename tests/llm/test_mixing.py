"""Targets against a step-by-step resharing, and mixes that come near them."""

import random

import pytest
from pyspark.sql import functions as F

from lotline.llm import mixing


def reshared(sizes, weights, share, epochs):
    """Share out by weight, fix what exceeds its limit, and share the excess again."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    target, left = {}, share * sum(sizes.values())
    while True:
        free = [name for name in names if name not in target]
        rate = left / sum(weight[name] for name in free) if free else 0
        over = [name for name in free if rate * weight[name] > epochs * sizes[name]]
        if not over:
            return target | {name: rate * weight[name] for name in free}
        for name in over:
            target[name] = epochs * sizes[name]
            left -= target[name]


@pytest.mark.parametrize("seed", range(6))
def test_targets_equal_repeated_resharing(spark, seed):
    choose = random.Random(seed)
    sizes = {f"s{i}": choose.choice([0, 5, 50, 5000]) for i in range(choose.randint(1, 9))} | {None: 40}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    found = {row.source: row.target for row in mixing.source_targets(table, [3, 1, 2], 1.5, 2).collect()}
    assert found == pytest.approx(reshared(sizes, [3, 1, 2], 1.5, 2))


@pytest.fixture(scope="module")
def docs(spark):
    """Source ``big`` has two thirds of all words; ``low`` texts are full of symbols."""
    text = F.repeat(F.when(F.col("doc_id") % 4 == 0, F.lit("w### ")).otherwise(F.lit("word ")), (F.col("doc_id") % 50 + 10).cast("int"))
    source = F.when(F.col("doc_id") % 3 > 0, "big").otherwise(F.concat(F.lit("s"), F.col("doc_id") % 7))
    return spark.range(6000).withColumnRenamed("id", "doc_id").select("doc_id", text.alias("text"), source.alias("source"))


def test_taken_words_come_near_the_targets(docs):
    mixed = mixing.mix_documents(docs)
    longest = mixed.agg(F.max("size")).first()[0]
    taken = mixed.groupBy("doc.source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert len(taken) == 8
    assert all(abs(row.taken - row.target) <= longest for row in taken)
    assert mixed.agg(F.max("copies")).first()[0] <= 2


def test_better_documents_are_taken_first_and_reruns_agree(docs):
    mixed = mixing.mix_documents(docs, share=0.5).where("target < source_size")
    shares = {row.low: row.share for row in mixed.groupBy((F.col("doc.doc_id") % 4 == 0).alias("low")).agg(F.avg("copies").alias("share")).collect()}
    assert shares[False] > 2 * shares[True]
    again = mixing.mix_documents(docs.repartition(7), share=0.5).where("target < source_size")
    assert sorted(mixed.collect()) == sorted(again.collect())


@pytest.mark.parametrize("weight", [0.05, 1])
def test_bands_stay_small_whatever_the_weight(spark, weight):
    keys = spark.range(200_000).select((-F.ln(F.rand(1)) / weight).alias("key"))
    assert keys.groupBy(mixing.band(F.col("key"))).count().agg(F.max("count")).first()[0] < 200


def test_documents_without_an_id_draw_their_own_keys(spark):
    """Half the words of 400 texts without an id are wanted, so about half the texts are taken."""
    docs = spark.range(400).select(F.lit(None).cast("bigint").alias("doc_id"), F.concat(F.lit("word "), "id").alias("text"), F.lit("a").alias("source"))
    mixed = mixing.mix_documents(docs, share=0.5)
    assert mixed.agg(F.sum("copies")).first()[0] == 200
    again = mixing.mix_documents(docs.repartition(5), keep=["text"], share=0.5)
    assert sorted(r.doc.text for r in mixed.where("copies > 0").collect()) == sorted(r.doc.text for r in again.where("copies > 0").collect())


def test_odd_rows(odd_docs):
    mixed = mixing.mix_documents(odd_docs)
    assert mixed.count() == odd_docs.count()
    assert mixed.where("size is null or target is null or copies is null").isEmpty()
    assert {(r.doc.doc_id, r.size) for r in mixed.collect() if r.doc.doc_id in (4, 5, 6, 9)} == {(4, 0), (5, 0), (6, 0), (9, 1)}
    assert mixing.mix_documents(odd_docs.limit(0)).isEmpty()
