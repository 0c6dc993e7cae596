"""Scores equal those of the textbook formulas, and chances add up to one."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from lotline.llm import kneser_ney

TEXTS = [" ".join(random.Random(i).choices("a b c d e f g h".split(), [40, 20, 9, 6, 4, 2, 1, 1], k=i % 23)) for i in range(80)]


def discount(n):
    y = n[1] / (n[1] + 2 * n[2])
    return [0, 1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]]


class Plain:
    """Interpolated modified Kneser-Ney for pairs of words, with dictionaries."""

    def __init__(self, texts):
        steps = [list(zip(["<s>", *t.split()], [*t.split(), "</s>"])) for t in texts]
        self.pairs = Counter(pair for some in steps for pair in some)
        self.tokens = Counter(word for some in steps for _, word in some)
        self.total, self.after, self.types = Counter(), defaultdict(Counter), Counter()
        for (left, right), n in self.pairs.items():
            self.total[left] += n
            self.after[left][min(n, 3)] += 1
            self.types[right] += 1
        self.cut = kneser_ney.discounts(*(sum(n == k for n in self.pairs.values()) for k in (1, 2, 3, 4)))
        self.word_cut = kneser_ney.discounts(*(sum(n == k for n in self.types.values()) for k in (1, 2, 3, 4)))

    def lower(self, word):
        n, spared = self.types[word], sum(self.word_cut[min(n, 3)] for n in self.types.values())
        return ((n - self.word_cut[min(n, 3)]) + spared / (len(self.tokens) + 1)) / len(self.pairs)

    def chance(self, left, right):
        if not self.total[left]:
            return self.lower(right)
        n, spared = self.pairs[left, right], sum(self.cut[k] * m for k, m in self.after[left].items())
        return (n - self.cut[min(n, 3)] + spared * self.lower(right)) / self.total[left]


@pytest.fixture(scope="module")
def trained(spark):
    return kneser_ney.train(spark.createDataFrame([(t,) for t in TEXTS], "text string").repartition(3)), Plain(TEXTS)


def test_scores_equal_the_formulas(trained):
    model, plain = trained
    texts = [*TEXTS[:30], "a new word", "new new", "", None, "A  B\tc\n"]
    steps, known, base, score = model.score(texts)
    for i, text in enumerate(texts):
        words = [*(text or "").lower().split(), "</s>"]
        assert (steps[i], known[i]) == (len(words), sum(word in plain.tokens for word in words))
        size = model.tokens + len(plain.tokens) + 1
        assert base[i] == pytest.approx(sum(math.log10((plain.tokens[word] + 1) / size) for word in words))
        assert score[i] == pytest.approx(sum(math.log10(plain.chance(*pair)) for pair in zip(["<s>", *words], words)))


def test_more_text_has_more_shards_and_the_same_scores(spark, trained, monkeypatch):
    monkeypatch.setattr(kneser_ney, "SHARD_BYTES", 50)
    model = kneser_ney.train(spark.createDataFrame([(t,) for t in TEXTS], "text string"))
    assert model.shards == math.ceil(sum(map(len, TEXTS)) / 50) > trained[0].shards
    for one, other in zip(model.score(TEXTS), trained[0].score(TEXTS)):
        assert list(one) == pytest.approx(list(other))


@pytest.mark.parametrize("left", ["<s>", "a", "h", "never seen"])
def test_chances_add_up_to_one(trained, left):
    plain = trained[1]
    assert sum(plain.chance(left, word) for word in [*plain.tokens, "unknown"]) == pytest.approx(1)


def test_counting_words_takes_little_memory():
    rng = np.random.default_rng(0)
    previous, following = rng.integers(0, 50_000, (2, 500_000), dtype=np.uint64)
    counts = rng.integers(1, 5, 500_000)
    tracemalloc.start()
    words, sums = kneser_ney.word_sums(previous, following, counts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 * len(previous)
    first = previous == words[7]
    wanted = [counts[following == words[7]].sum(), (following == words[7]).sum(), *(sum(first & (counts == n)) for n in (1, 2))]
    assert sums[7].tolist() == [*wanted, sum(first & (counts > 2))]


def test_discounts():
    n = [0, 50, 20, 9, 5]
    assert list(kneser_ney.discounts(*n[1:])) == pytest.approx(discount(n))


def test_odd_rows(odd_docs):
    docs = odd_docs.select("doc_id", "text")
    for model in (kneser_ney.train(docs), kneser_ney.train(docs.limit(0))):
        scored = kneser_ney.score_texts(docs, model)
        assert scored.count() == odd_docs.count()
        assert scored.where("score is null or score > 0 or isnan(score)").isEmpty()
