"""Every stage of the pipeline takes effect on a small corpus, and odd rows pass through it."""

import pytest

import corpus_pipeline


def prose(name, n=120):
    return "\n".join(" ".join(f"{name}{i}n{k}" for k in range(12)) for i in range(n // 12))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    passage = prose("shared", 60)
    item = prose("item", 24)
    near = prose("near", 120).replace("near0n0", "changed", 1)
    rows = [(i, prose(f"d{i}"), "en", f"s{i % 3}", 0) for i in range(30)] + [
        (100, "too short", "en", "s0", 0),
        (101, f"{prose('x')}\n{passage}", "en", "s1", 0),
        (102, f"{passage}\n{prose('y')}", "en", "s2", 0),
        (103, prose("near").replace("\n", " "), "en", "s0", 0),
        (104, near.replace("\n", " "), "en", "s0", 0),
        (105, f"{prose('z')}\n{item}", "en", "s1", 0),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_take_effect(spark, folder):
    docs, texts = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        texts[name] = {row.doc_id: row.text for row in docs.collect()}
    assert 100 not in texts["quality_rules"] and len(texts["quality_rules"]) == 35
    assert "shared" in texts["line_dedup"][101] and "shared" not in texts["line_dedup"][102]
    assert set(texts["line_dedup"]) - set(texts["near_duplicates"]) <= {104}
    assert "item" in texts["near_duplicates"][105] and "item" not in texts["decontamination"][105]
    assert set(texts["source_mix"]) <= set(texts["decontamination"])
    assert corpus_pipeline.run(spark, folder).count() == docs.count()


def test_odd_rows(spark, folder, odd_docs):
    for _, stage in corpus_pipeline.STAGES:
        for docs in (odd_docs, odd_docs.limit(0)):
            result = stage(spark, docs, folder)
            assert result.columns == docs.columns
            result.count()


def test_long_benchmark_passages_leave_long_documents(spark, tmp_path):
    """One item of 100 words in 3,000 made-up ones, and one of 20, which is too little to count."""
    item, short, own = (" ".join(f"{letter}{i}" for i in range(n)) for letter, n in (("i", 100), ("s", 20), ("o", 3000)))
    spark.createDataFrame([("1", item), ("2", short)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, f"{own} {item} end"), (2, f"{own} {short} end")], "doc_id long, text string")
    left = {row.doc_id: row.text.split() for row in corpus_pipeline.remove_benchmark_passages(spark, docs, str(tmp_path)).collect()}
    assert left == {1: [*own.split(), "end"], 2: [*own.split(), *short.split(), "end"]}
