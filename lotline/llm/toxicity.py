"""Find toxic documents with a string-kernel support vector machine.

Insults are written with extra characters, gaps and endings, so words are compared by the
subsequences they share. The kernel counts common subsequences of ``LENGTH`` letters that span at most
``SPAN`` letters, each gap costing a factor of ``DECAY``; that of two sentences is the sum over their
words. Nyström's method turns it into a few numbers per word: its similarity to fixed landmarks,
letter runs of which half are typical of toxic documents and half their nearest look-alikes in clean
ones. A linear machine on these numbers gives every word a weight, and a sentence the sum of its
words' weights.

Labels are given for documents, not sentences. A sentence of a toxic document counts as toxic at
first if it has a typical letter run, and later if the machine says so; all sentences of other
documents are clean. How a document's sentences make up its probability is learnt last, from its
highest sentence and the number of sentences near or beyond the margin.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.labels import held_out, labelled_sample
from lotline.llm.texts import add_text_columns
from lotline.sources.tables import read_table

#: Letters of a landmark, word ends included.
FRAGMENT = 6
LENGTH, SPAN, DECAY = 4, 6, 0.6
#: Letters of a word that are compared; longer words are cut into overlapping parts of this size.
WIDTH = 24
POWER = 4
LANDMARKS = 96
#: Landmarks share less than this part of their subsequences.
ALIKE = 0.4
#: Labelled documents to learn from, at most.
SAMPLE = 5_000
#: Clean sentences to learn from, at most.
CLEAN_SENTENCES = 20_000
REMEMBERED = 800_000
#: Subsequences are told apart by a code below this.
CODES = 1 << 22

_EDGES = b"".join(bytes([b]) for b in range(33, 127) if not chr(b).isalnum())
#: Three or more single characters in a row are one spaced-out word.
_SPACED = re.compile(r"(?<!\S)\w(?:[ .*_-]\w){2,}(?!\w)")
_GAPS = [(0, *rest) for rest in combinations(range(1, SPAN), LENGTH - 1)]


def tokens(text: str | None) -> list[bytes]:
    """Lower-case words with their punctuation; spaced-out words are closed up."""
    closed = _SPACED.sub(lambda match: re.sub(r"[\W_]", "", match[0]), text or "")
    return closed.lower().encode().split()


def parts(word: bytes) -> list[str]:
    """A word without outer punctuation, its ends marked, in pieces of at most ``WIDTH`` letters."""
    letters = f"^{word.strip(_EDGES).decode()}$"
    return [letters[at : at + WIDTH] for at in range(0, max(1, len(letters) - SPAN), WIDTH - SPAN)]


def letter_matrix(words: list[str]) -> np.ndarray:
    """One row of code points per word, with zeros for at least ``SPAN`` places after each."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    rows = np.zeros((len(words), sizes.max(initial=0) + SPAN), np.uint32)
    row = np.repeat(np.arange(len(words)), sizes)
    column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows[row, column] = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return rows


class SubsequenceKernel:
    """Similarity of words to fixed landmark words.

    All letters of the landmarks are told apart, in any script; subsequences with any other letter
    have no part in a landmark.
    """

    def __init__(self, landmarks: list[str]):
        letters = sorted(map(ord, set("".join(landmarks))))
        self.letter = np.zeros(max(letters, default=0) + 2, np.int32)  # the last place is for all higher letters
        self.letter[letters] = np.arange(1, len(letters) + 1)
        self.row_of = np.zeros(CODES, np.int32)
        found = list(self._subsequences(letter_matrix(landmarks)))
        known = np.unique(np.concatenate([codes.ravel() for codes, _ in found]))
        known = known[known > 0]
        self.row_of[known] = np.arange(1, len(known) + 1)
        self.table = np.zeros((len(known) + 1, len(landmarks)), np.float32)
        for codes, weight in found:
            word, place = np.nonzero(codes)
            np.add.at(self.table, (self.row_of[codes[word, place]], word), weight)
        self.table /= np.maximum((self.table**2).sum(axis=0), 1e-6)

    def _subsequences(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """For each pattern of gaps: codes of the subsequences in each row, and their weight.

        A code is 0 if one of its letters is in no landmark.
        """
        ids = self.letter[np.minimum(rows, len(self.letter) - 1)]
        width = ids.shape[1] - SPAN
        for places in _GAPS:
            letters = [ids[:, place : place + width] for place in places]
            code = functools.reduce(lambda codes, letter: codes * 173 + letter, letters) % CODES
            all_known = functools.reduce(np.logical_and, letters)
            yield code * all_known, DECAY ** (places[-1] + 1 - LENGTH)

    def similarities(self, words: list[str]) -> np.ndarray:
        """Kernel of each word with each landmark, 1 if the landmark is inside, to the power of ``POWER``."""
        result = np.zeros((len(words), self.table.shape[1]), np.float32)
        by_size = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
        for at in range(0, len(words), 4096):
            some = by_size[at : at + 4096]
            for codes, weight in self._subsequences(letter_matrix([words[i] for i in some])):
                found = self.row_of[codes]
                word, place = np.nonzero(found)
                if len(word):
                    first = np.flatnonzero(np.diff(word, prepend=-1))
                    result[some[word[first]]] += weight * np.add.reduceat(self.table[found[word, place]], first, axis=0)
        return np.minimum(result, 1) ** POWER


def fragments(words: list[bytes]) -> set[str]:
    """All runs of ``FRAGMENT`` letters in some words; a shorter word is its own fragment."""
    found = {part[i : i + FRAGMENT] for word in set(words) for part in parts(word) for i in range(max(1, len(part) - FRAGMENT + 1))}
    return {fragment for fragment in found if len(fragment) >= LENGTH}


def telling_fragments(toxic: Counter, clean: Counter, n_toxic: int, n_clean: int) -> list[str]:
    """Fragments that far more toxic documents have than chance explains, best first."""
    rated = []
    for word, n in toxic.items():
        expected = n_toxic * (n + clean[word]) / (n_toxic + n_clean)
        score = (n - expected) / expected**0.5
        if n >= 3 and score > 4 and n * n_clean > 4 * clean[word] * n_toxic:
            rated.append((score, word))
    return [word for _, word in sorted(rated, reverse=True)]


def fit_line(inputs: np.ndarray, labels: np.ndarray, hinge: bool, rounds: int = 300, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last is the bias) that minimise hinge or logistic loss, both labels weighing the same
    for the hinge. Gradient descent with Adam's step sizes on all rows."""
    x = np.hstack([inputs, np.ones((len(inputs), 1))])
    sign = np.where(labels == 1, 1.0, -1.0)
    share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (labels == 0).sum()))
    share = share if hinge else np.full(len(x), 1 / max(1, len(x)))
    w, m, v = np.zeros(x.shape[1]), np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for step in range(1, rounds + 1):
        margin = sign * (x @ w)
        pull = (margin < 1).astype(float) if hinge else 1 / (1 + np.exp(np.clip(margin, -50, 50)))
        slope = -(share * sign * pull) @ x + decay * w
        m += 0.1 * (slope - m)
        v += 0.01 * (slope**2 - v)
        w -= 0.1 * (1 - step / (rounds + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return w


class ToxicityModel:
    """Learns from ``texts`` and 0/1 ``labels``; ``score`` gives probabilities of label 1."""

    def __init__(self, texts: list[str | None], labels: np.ndarray):
        self._forget()
        self.kernel, self.bias, self.outer = None, 0.0, np.array([0.0, 0.0, 0.0, -3.0])
        once: dict[bytes, bytes] = {}  # keeps each word in memory once
        split = [[once.setdefault(word, word) for word in tokens(text)] for text in texts]
        toxic, clean = Counter(), Counter()
        for words, label in zip(split, labels):
            (toxic if label else clean).update(fragments(words))
        telling = telling_fragments(toxic, clean, int(labels.sum()), int((labels == 0).sum()))
        if telling:
            common = sorted(word for word, n in clean.items() if n > 2)
            toxic.clear(), clean.clear()
            landmarks = self._landmarks(telling, common)
            self._fit_sentences(split, labels, set(telling[: 8 * LANDMARKS]), landmarks)
        if len(texts):
            features = np.array(self._features(split))
            self.outer = fit_line(features, labels, hinge=False, rounds=3000, decay=1e-6)

    def _forget(self) -> None:
        """Start anew with remembered words: their places in the arrays of weights and sentence ends."""
        self.place: dict[bytes, int] = {}
        self.worth, self.ends = np.zeros(0, np.float32), np.zeros(0, bool)

    def _remember(self, words: list[bytes]) -> None:
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        worth = [self._word_inputs(words[i : i + 50_000]) @ self.line for i in range(0, len(words), 50_000)]
        self.worth = np.concatenate([self.worth, *worth])
        self.ends = np.concatenate([self.ends, [word[-1:] in b".!?" for word in words]])

    @staticmethod
    def _unlike(words: list[str], limit: int) -> list[str]:
        """Of ``words``, in order, those that differ from all before; ``limit`` at most."""
        close = SubsequenceKernel(words).similarities(words) > ALIKE**POWER
        chosen, covered = [], np.zeros(len(words), bool)
        for i, word in enumerate(words):
            if not covered[i] and len(chosen) < limit:
                chosen.append(word)
                covered |= close[:, i]
        return chosen

    def _landmarks(self, telling: list[str], clean: list[str]) -> list[str]:
        """Half telling fragments, half those of clean documents that are most like them."""
        toxic = self._unlike(telling[: 8 * LANDMARKS], LANDMARKS // 2)
        likeness = SubsequenceKernel(toxic).similarities(clean).max(axis=1, initial=0)
        nearest = [clean[i] for i in np.argsort(-likeness, kind="stable")[: 8 * LANDMARKS]]
        return toxic + self._unlike(nearest, LANDMARKS // 2)

    def _fit_sentences(self, split: list[list[bytes]], labels: np.ndarray, telling: set[str], landmarks: list[str]) -> None:
        self.kernel = SubsequenceKernel(landmarks)
        values, vectors = np.linalg.eigh(self.kernel.similarities(landmarks).astype(float))
        self.whiten = (vectors / np.sqrt(np.maximum(values, 1e-3))).astype(np.float32)

        sentences, toxic_doc, marked = [], [], []
        for words, label in zip(split, labels):
            ends = [i + 1 for i, word in enumerate(words) if word[-1:] in b".!?"]
            for start, end in zip([0, *ends], [*ends, len(words)]):
                if start < end:
                    sentences.append(words[start:end])
                    toxic_doc.append(bool(label))
                    marked.append(bool(label) and not telling.isdisjoint(fragments(words[start:end])))
        toxic_doc, marked = np.array(toxic_doc), np.array(marked)
        clean = np.flatnonzero(~toxic_doc)
        if len(clean) > CLEAN_SENTENCES:
            clean = np.random.default_rng(3).choice(clean, CLEAN_SENTENCES, replace=False)
        rows = np.concatenate([clean, np.flatnonzero(toxic_doc)])
        words = sorted({word for row in rows for word in sentences[row]})
        place = {word: i for i, word in enumerate(words)}
        similar = self._word_inputs(words)
        inputs = np.array([similar[[place[word] for word in sentences[row]]].sum(0) for row in rows])
        is_toxic = marked[rows]
        for _ in range(3):
            used = is_toxic | ~toxic_doc[rows]
            line = fit_line(inputs[used], is_toxic[used].astype(int), hinge=True)
            is_toxic = toxic_doc[rows] & (inputs @ line[:-1] + line[-1] > 0)
            if not is_toxic.any():
                break
        self.line, self.bias = line[:-1], line[-1]

    def _word_inputs(self, words: list[bytes]) -> np.ndarray:
        """Nyström features of words; a long word is the sum of its parts."""
        pieces = [parts(word) for word in words]
        owner = np.repeat(np.arange(len(words)), list(map(len, pieces)))
        similar = self.kernel.similarities([part for some in pieces for part in some])
        return np.add.reduceat(similar, np.flatnonzero(np.diff(owner, prepend=-1)), axis=0) @ self.whiten

    def _features(self, split: list[list[bytes]]) -> list[list[float]]:
        """Per document: its highest sentence, and the number and share of sentences near or beyond the margin."""
        if self.kernel is None:
            return [[0.0] * 3] * len(split)
        if len(self.place) > REMEMBERED:
            self._forget()
        new = list(set().union(*split).difference(self.place))
        if new:
            self._remember(new)
        features = []
        for words in split:
            if not words:
                features.append([-1.0, 0.0, 0.0])
                continue
            places = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
            starts = np.flatnonzero(np.concatenate([[True], self.ends[places[:-1]]]))
            sentences = np.add.reduceat(self.worth[places], starts) + self.bias
            near = np.clip(sentences + 1, 0, 2).sum()
            features.append([float(np.clip(sentences.max(), -1, 1)), np.log1p(near), near / len(sentences)])
        return features

    def score(self, texts: list[str | None]) -> np.ndarray:
        features = np.array(self._features([tokens(text) for text in texts])).reshape(len(texts), 3)
        return 1 / (1 + np.exp(-np.clip(features @ self.outer[:-1] + self.outer[-1], -50, 50)))


def classify_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``held_out``; labels of held-out rows are never read. The
    model learns from ``SAMPLE`` labelled documents at most. Null and empty texts have no toxic
    sentence. Without toxic examples, every score is low.
    """
    docs = docs.select("doc_id", "held_out", "text")
    rows = labelled_sample(docs, labels, label, SAMPLE).select("text", "label").toPandas()
    model = docs.sparkSession.sparkContext.broadcast(ToxicityModel(rows["text"].tolist(), rows["label"].to_numpy(int)))
    scored = add_text_columns(docs, "text", "score double", lambda texts: [model.value.score(texts)])
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all ``documents``, learnt from ``labels`` outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out(4, 2))
    return classify_toxicity(docs, read_table(spark, tables_dir, "labels"))
