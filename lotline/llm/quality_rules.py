"""Quality rules whose thresholds adapt to each language and source.

Fixed cutoffs misjudge whole sources: a forum has short words and many symbols by nature. Here
every document is measured once; mergeable KLL quantile sketches then describe each measure per
language and source, and a document fails when one of its measures lies far outside what is
usual for its own group.

Each measure is a rate with one added to both of its counts, (symbols + 1) / (characters + 1) say. So
a source without any symbols still has a spread of rates, which comes from the lengths of its texts.
A group's fence lies ``SPREADS`` times as far above its median as its lower decile lies below, in
ratios. Both points lie in the clean half of a group, so junk moves the fence only once it is the
majority. Copies of one text may make up most of a group and leave it no spread; a group's spread
therefore counts as at least half of the average one. No limit is fixed in advance. What is
held against the fence is a document's count less its standard error, so one symbol is never too many.

Groups of fewer than ``min_group`` documents are judged by their language's merged sketch, and rare
languages by that of all documents.
"""

from __future__ import annotations

import functools
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.llm.texts import add_text_columns, pack, unpack
from lotline.sources.storage import checkpointed, stored
from lotline.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, n_repeat_words bigint"

SPREADS = 3.0


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text; null and empty texts measure zero.

    Words are runs of characters other than ASCII white space. A line counts if it has a word, and
    is repeated if an earlier line equals it. ``n_repeat_words`` are the words inside three-word
    windows that the text holds at least twice.
    """
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces = sum(map(data.count, (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r")))
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    repeated = 0
    if len(counts) < len(windows):
        covered = -1  # last word already counted
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 2 - max(covered, i - 1)
                covered = i + 2
    symbols = sum(map(data.count, SYMBOLS.encode()))
    return n, len(text or "") - spaces, symbols, len(lines), len(lines) - len(set(lines)), repeated


#: Rate -> the two counts that it divides.
RATES = {
    "symbol_rate": ("n_symbols", "word_chars"),
    "dup_line_rate": ("n_dup_lines", "n_lines"),
    "repeat_rate": ("n_repeat_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
}


def smoothed(name: str) -> Column:
    """One of the ``RATES`` with one added to both counts."""
    part, whole = RATES[name]
    return (F.col(part) + 1) / (F.col(whole) + 1)


def certain(name: str) -> Column:
    """One of the ``RATES`` with its first count lowered by that count's standard error."""
    part, whole = RATES[name]
    return (F.col(part) - F.sqrt(part)) / (F.col(whole) + 1)


def measure_documents(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """The columns of ``docs``, without ``text`` unless kept, followed by ``MEASURES``."""
    return add_text_columns(docs, "text", MEASURES, lambda texts: list(zip(*map(measure, texts))), keep_text)


def fences(measured: DataFrame, min_group: int) -> DataFrame:
    """Upper fence of every rate for each (lang, source), null keys included."""
    groups = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(smoothed(name)).alias(name) for name in RATES]
    )
    in_lang = F.sum("n").over(Window.partitionBy("lang"))
    level = F.when(F.col("n") >= min_group, 0).when(in_lang >= min_group, 1).otherwise(2)
    groups = checkpointed(groups.withColumn("level", level))
    none = F.lit(None).cast("string")
    lang, source = F.col("lang").cast("string"), F.col("source").cast("string")
    keys = [(lang, source), (lang, none), (none, none)]
    pool = F.array(*[F.struct(F.lit(i).alias("level"), a.alias("lang"), b.alias("source")) for i, (a, b) in enumerate(keys)])
    merged = [F.kll_merge_agg_double(name).alias(name) for name in RATES]
    pools = groups.select(F.explode(pool).alias("pool"), *RATES).groupBy("pool").agg(*merged)
    points = {name: F.kll_sketch_get_quantile_double(name, F.array(F.lit(0.1), F.lit(0.5))) for name in RATES}
    pools = pools.select("pool", *[point.alias(name) for name, point in points.items()])
    groups = groups.select("lang", "source", "n", pool[F.col("level")].alias("pool")).join(pools, "pool")
    spreads = {name: F.ln(F.col(name)[1] / F.col(name)[0]) for name in RATES}
    groups = checkpointed(groups.withColumns({f"spread_{name}": spread for name, spread in spreads.items()}))
    average = groups.agg(*[(F.sum(F.col("n") * F.col(f"spread_{name}")) / F.sum("n")).alias(name) for name in RATES]).first()
    limits = [
        (F.col(name)[1] * F.exp(SPREADS * F.greatest(f"spread_{name}", F.lit(average[name]) / 2))).alias(f"max_{name}")
        for name in RATES
    ]
    return groups.select("lang", "source", *limits)


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` with its group's fences and the verdicts ``base_failed`` and ``kept``."""
    limits = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    own_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    usual = functools.reduce(Column.__and__, [certain(name) <= F.col(f"max_{name}") for name in RATES])
    judged = measured.join(limits, own_group).drop("_lang", "_source")
    return judged.withColumns({"base_failed": base_failed, "kept": ~base_failed & usual})


def judge_documents(docs: DataFrame, min_group: int = 200) -> DataFrame:
    """``doc_id``, the measures, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored. A null
    or empty text has no words and fails the base rules (under 50 words, or over half of the words
    in repeated three-word windows). Repeated rows are judged alike, null languages and sources
    form groups of their own, and an empty table gives no rows.
    """
    measured = checkpointed(measure_documents(docs.select("doc_id", "lang", "source", "text")))
    return judge(measured, fences(measured, min_group)).select(
        *["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
        *[smoothed(name).alias(name) for name in RATES],
        *[f"max_{name}" for name in RATES],
    )


def keep_good_documents(docs: DataFrame, min_group: int = 200) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, as they are.

    Texts are measured twice rather than shuffled to meet their verdicts.
    """
    measured = measure_documents(docs.select("lang", "source", "text"))
    limits = stored(fences(measured, min_group), "fences")
    again = measure_documents(pack(docs, "lang", "source"), keep_text=True)
    return unpack(judge(again, limits).where("kept"), docs.columns)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document of the ``documents`` table."""
    return judge_documents(read_table(spark, tables_dir, "documents"))
