"""Both classifiers on labelled documents that the tests make up, judged on a held-out fold."""

import random

import numpy as np
import pytest

from lotline.llm import quality_classifier, toxicity
from lotline.llm.labels import held_out

SYLLABLES = "ka lo mi ru te sa no vi pe du".split()


def prose(choose, n=60):
    words = ["".join(choose.choices(SYLLABLES, k=choose.randint(1, 3))) for _ in range(n)]
    return " ".join(word + (". " if i % 9 == 8 else "") for i, word in enumerate(words))


def tables(spark, change, label):
    """600 labelled documents; ``change`` alters the text of every fourth."""
    choose, rows, labels = random.Random(4), [], []
    for i in range(600):
        text = prose(choose)
        rows.append((i, change(text, choose) if i % 4 == 0 else text))
        labels.append((i, int((i % 4 == 0) == (label == "toxic"))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("held_out", held_out(5, 0))
    return docs, spark.createDataFrame(labels, f"doc_id long, {label} int")


def accuracy(scored, labels, label):
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 60
    return np.mean([row.predicted == row[label] for row in rows])


def test_quality_of_held_out_documents(spark):
    """Junk is made up here: words that end in symbols."""
    docs, labels = tables(spark, lambda text, _: text.replace(" ", "### "), "quality")
    assert accuracy(quality_classifier.classify(docs, labels, "quality"), labels, "quality") > 0.95


#: Invented insults for the test; held-out documents hold forms that the training rows lack.
INSULTS = ["zorgblat", "fripnak", "quonzle"]


def insult(text, choose):
    word = choose.choice(INSULTS)
    at = choose.randint(2, len(word) - 2)
    form = choose.choice([word, word + "s", word[:at] + "*" + word[at:], word[:at] + word[at] + word[at:], word.upper()])
    words = text.split(" ")
    words.insert(choose.randint(0, len(words)), form)
    return " ".join(words)


def test_toxicity_of_held_out_documents(spark):
    docs, labels = tables(spark, insult, "toxic")
    assert accuracy(toxicity.classify_toxicity(docs, labels), labels, "toxic") > 0.95


def test_inserted_characters_keep_most_of_the_similarity():
    kernel = toxicity.SubsequenceKernel(["fripnak"])
    plain, gapped, other = kernel.similarities(["fripnak", "frip*nak", "kaloteru"])[:, 0]
    assert plain == pytest.approx(1) and 0.05 < gapped < 1 and other == 0


def test_scripts_with_many_letters():
    """Made-up words of 600 Chinese characters and 40 beyond the first 65,536."""
    letters = [chr(0x4E00 + 7 * i) for i in range(600)] + [chr(0x20000 + i) for i in range(40)]
    words = ["".join(letters[i : i + 5]) for i in range(0, len(letters), 5)]
    similar = toxicity.SubsequenceKernel(words).similarities(words)
    assert similar == pytest.approx(np.eye(len(words)), abs=0.01)


@pytest.mark.parametrize("classify, label", [(quality_classifier.classify, "quality"), (toxicity.classify_toxicity, "toxic")])
def test_odd_rows(spark, odd_docs, classify, label):
    docs = odd_docs.withColumn("held_out", held_out(5, 0))
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1), (4, 1), (77, 0)], f"doc_id long, {label} int")
    for known in (labels, labels.limit(0)):
        scored = classify(docs, known, label)
        assert scored.count() == odd_docs.count()
        assert scored.where("score is null or not score between 0 and 1").isEmpty()
    assert classify(docs.limit(0), labels, label).isEmpty()


def test_word_vectors_sum_their_neighbours(monkeypatch):
    """Also where a block of words ends."""
    monkeypatch.setattr(quality_classifier, "BLOCK", 7)
    index, slots = quality_classifier.index_vectors(), np.random.default_rng(1).integers(0, 9, 40)
    sums = np.zeros((quality_classifier.SLOTS, quality_classifier.WIDTH), np.int64)
    quality_classifier.add_contexts(sums, index, slots)
    plain = np.zeros_like(sums)
    for i, slot in enumerate(slots):
        for j in range(max(0, i - 2), min(len(slots), i + 3)):
            plain[slot] += index[slots[j]] * (i != j)
    assert (sums == plain).all()


def test_word_vectors_do_not_depend_on_how_rows_are_split(spark):
    choose = random.Random(8)
    texts = spark.createDataFrame([(prose(choose, choose.randint(0, 9)),) for _ in range(60)] + [(None,)], "text string")
    together, apart = (quality_classifier.word_vectors(texts.repartition(n)) for n in (1, 9))
    assert together.any() and (together == apart).all()


def test_words_that_share_one_half_differ_in_the_other():
    words = [f"w{i}" for i in range(40_000)]
    first, second = quality_classifier.word_slots([" ".join(words)])[0]
    assert len(set(first)) < len(words) // 1.5
    assert len(set(zip(first, second))) > 0.999 * len(words)
