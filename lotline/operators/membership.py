"""Tell cheaply which rows may have a wanted key, before anything wide is shuffled.

``key_filter`` folds any number of keys into a Bloom filter: 64-bit words, in each of which a key sets
three bits. The words are built and merged by a grouped aggregate on the cluster. A filter never has
more than ``words`` rows, so it is safe to broadcast however many keys there are.

``possibly_among`` keeps the rows whose key may be among them. All wanted rows pass. Some others do too,
and more the fuller the filter gets, so an exact join on narrow columns has to follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 18


def _place(key: Column, words: int) -> tuple[Column, Column]:
    """The word that a key belongs to, and its bits in there."""
    digest = F.xxhash64(key)
    position = lambda at: F.shiftrightunsigned(digest, at).bitwiseAND(F.lit(63)).cast("int")
    a, b, c = (F.call_function("shiftleft", F.lit(1).cast("bigint"), position(at)) for at in (40, 46, 52))
    return F.pmod(digest, F.lit(words)), a.bitwiseOR(b).bitwiseOR(c)


def key_filter(keys: DataFrame, key: str, words: int = WORDS) -> DataFrame:
    """The filter of all values of column ``key``: ``word`` and ``bits``, at most ``words`` rows.

    A null is a key like any other.
    """
    word, mask = _place(F.col(key), words)
    placed = keys.select(word.alias("word"), mask.alias("mask"))
    return placed.groupBy("word").agg(F.bit_or("mask").alias("bits"))


def possibly_among(df: DataFrame, key: Column, wanted: DataFrame, words: int = WORDS) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be in the filter ``wanted``, made with the same ``words``."""
    word, mask = _place(key, words)
    placed = df.select("*", word.alias("_word"), mask.alias("_mask"))
    held = F.broadcast(wanted.select(F.col("word").alias("_held"), F.col("bits").alias("_bits")))
    hit = (F.col("_word") == F.col("_held")) & (F.col("_bits").bitwiseAND(F.col("_mask")) == F.col("_mask"))
    return placed.join(held, hit, "left_semi").select(*df.columns)
