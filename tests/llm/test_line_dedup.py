"""Repeated passages go, wherever they stand, and nothing else does."""

import pytest

from lotline.llm.line_dedup import dedup_lines, remove_passages


def line(name, n=20):
    return " ".join(f"{name}{i}" for i in range(n))


PASSAGE = [line("p"), line("q"), line("r"), line("s")]


@pytest.fixture(scope="module")
def cleaned(spark):
    long = [line(f"long{i}") for i in range(60)]
    edited = [*long[:30], line("edit"), *long[31:]]
    texts = {
        1: [line("a"), *PASSAGE, line("b")],
        2: [*PASSAGE, line("c")],
        3: [line("d"), line("e"), line("f"), *PASSAGE],
        4: [line("g"), "Contents", line("h")],
        5: [line("i"), "Contents", line("j")],
        6: long,
        7: edited,
        8: [line("k"), line("single", 60), ""],
        9: [line("l"), line("single", 60)],
        10: [line("p"), line("m"), line("q")],
    }
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in texts.items()], "doc_id long, text string")
    return texts, {row.doc_id: row.text.split("\n") for row in dedup_lines(docs).collect()}


def test_the_first_copy_stays_and_others_go(cleaned):
    texts, left = cleaned
    assert left[1] == texts[1]
    assert left[2] == [line("c")]
    assert left[3] == [line("d"), line("e"), line("f")]


def test_short_shared_lines_stay(cleaned):
    texts, left = cleaned
    assert all(left[i] == texts[i] for i in (4, 5, 10))


def test_a_changed_line_is_all_that_stays_of_a_copy(cleaned):
    texts, left = cleaned
    assert left[6] == texts[6]
    assert left[7] == [line("edit")]


def test_one_long_line_is_a_passage(cleaned):
    texts, left = cleaned
    assert left[8] == texts[8]
    assert left[9] == [line("l")]


def test_passages_of_different_documents_side_by_side(spark):
    texts, expected = [], []
    for i in range(20):
        one, other = [line(f"{i}a"), line(f"{i}b")], [line(f"{i}c"), line(f"{i}d")]
        texts += [one, other, [*one, *other, f"end{i}"]]
        expected += [one, other, [f"end{i}"]]
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in enumerate(texts)], "doc_id long, text string")
    left = {row.doc_id: row.text.split("\n") for row in dedup_lines(docs).collect()}
    assert left == dict(enumerate(expected))


def test_no_python_in_the_plan(spark, odd_docs):
    plan = remove_passages(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_odd_rows(odd_docs):
    left = dedup_lines(odd_docs)
    assert left.columns == odd_docs.columns
    texts = sorted((row.doc_id or 0, row.text is None, len(row.text or "")) for row in left.collect())
    before = sorted((row.doc_id or 0, row.text is None, len(row.text or "")) for row in odd_docs.collect())
    assert [row for row in before if row[0] != 3] == [row for row in texts if row[0] != 3]
    assert [row for row in texts if row[0] == 3] == [(3, False, 0)]
    assert dedup_lines(odd_docs.limit(0)).isEmpty()
