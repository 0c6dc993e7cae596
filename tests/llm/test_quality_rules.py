"""Measures against a plain count, and verdicts that follow each group's own habits."""

import re

import pytest

from lotline.llm import quality_rules

TEXTS = [
    "a b c a b c",
    "x\nx\n\n\nx y\nx",
    "a a a a a",
    "#hash & <b>bold</b> | é*é x",
    "one\x0btwo\x0cthree\x1cfour",
    "",
    None,
    "a b c d a b c e a b",
]


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    copies = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), copies, len(repeated)


@pytest.mark.parametrize("text", TEXTS)
def test_measures_equal_a_plain_count(text):
    assert quality_rules.measure(text) == counted(text)


def prose(i):
    return " ".join(f"word{i}n{k}" for k in range(80))


def test_symbols_are_judged_by_the_habits_of_the_source(spark):
    """Half the words of source ``code`` end in symbols, which is usual there and nowhere else."""
    marked = lambda i: " ".join(f"w{i}n{k}#" if k % 2 else f"w{i}n{k}" for k in range(80))
    rows = [(i, prose(i), "en", "news") for i in range(60)] + [(100 + i, marked(i), "en", "code") for i in range(60)]
    rows += [(999, marked(999), "en", "news"), (998, "few words", "en", "news")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {row.doc_id: row.kept for row in quality_rules.judge_documents(docs, min_group=20).collect()}
    assert {i for i in kept if not kept[i]} == {998, 999}


def test_small_groups_share_their_languages_fence(spark):
    rows = [(i, prose(i), "en", f"s{i}") for i in range(40)] + [(99, prose(99), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = quality_rules.judge_documents(docs, min_group=20)
    assert judged.where("kept").count() == 41
    assert judged.select("max_symbol_rate").distinct().count() <= 2


def test_equal_medians_with_other_spreads_give_other_limits(spark):
    """Both sources have 12 symbols in 80 words at the median; only in ``mixed`` does the number vary."""
    text = lambda i, n: " ".join(f"w{i + 100}n{k + 10}" + "#" * (k < n) for k in range(80))
    rows = [(i, text(i, 12), "en", "even") for i in range(50)] + [(100 + i, text(i, 3 * i % 27), "en", "mixed") for i in range(54)]
    rows += [(998, text(1, 75), "en", "even"), (999, text(2, 75), "en", "mixed")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = {row.doc_id: row for row in quality_rules.judge_documents(docs, min_group=20).collect()}
    assert judged[999].max_symbol_rate > 2 * judged[998].max_symbol_rate
    assert {i for i in judged if not judged[i].kept} == {998}


def test_copies_do_not_narrow_the_fence(spark):
    """Two thirds of a source are one text, which leaves no distance between its quantiles."""
    varied = lambda i: " ".join(f"w{i + 100}n{k + 100}" for k in range(60 + 37 * i % 300))
    rows = [(i, varied(i), "en", "news") for i in range(100)]
    rows += [(200 + i, varied(7), "en", "blog") for i in range(40)] + [(300 + i, varied(i), "en", "blog") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert quality_rules.judge_documents(docs, min_group=20).where("not kept").isEmpty()


def test_small_groups_do_not_set_their_own_fence(spark):
    """A small source and a lone document, both full of symbols, beside a large clean source."""
    marked = lambda i: " ".join(f"w{i}n{k}##" for k in range(80))
    rows = [(i, prose(i), "en", "news") for i in range(60)] + [(100 + i, marked(i), "en", "junk") for i in range(15)]
    rows += [(999, marked(999), "fr", "blog"), (998, prose(998), "fr", "news")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {row.doc_id for row in quality_rules.judge_documents(docs, min_group=20).where("kept").collect()}
    assert kept == {*range(60), 998}


def test_odd_rows(odd_docs):
    judged = quality_rules.judge_documents(odd_docs)
    assert judged.count() == odd_docs.count()
    assert judged.where("n_words = 0 and kept").isEmpty()
    kept = quality_rules.keep_good_documents(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [0, 1, 2, 2, 3]
    assert quality_rules.keep_good_documents(odd_docs.limit(0)).isEmpty()
