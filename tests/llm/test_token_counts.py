"""Counts equal those of encoding the whole text, however it is cut."""

import os
import random

import pytest
from tokenizers import Tokenizer

from lotline.llm.token_counts import TokenCounter, count_tokens

#: Pieces that make cuts hard: runs of spaces, contractions, special strings, long words.
PIECES = ["a", " the", " ", "  ", "\n\n", "é", "漢字", "'s", "12", "<|endoftext|>", "<|endo", "...", " ", "\x1c", "😀", "x" * 60, "\r\n", "\t"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


def whole(tokenizer, text):
    return len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("seed", range(5))
def test_spliced_chunks_equal_the_whole_text(tokenizer, seed):
    choose = random.Random(seed)
    texts = ["".join(choose.choices(PIECES, k=choose.randint(1, 400))) for _ in range(60)]
    expected = [whole(tokenizer, text) for text in texts]
    assert TokenCounter(tokenizer).count_all(texts) == expected
    assert TokenCounter(tokenizer, chunk=130, overlap=90).count_all(texts) == expected


def test_a_word_longer_than_the_overlap_widens_the_chunk(tokenizer):
    text = "start " + "ab" * 500 + " end of it"
    assert TokenCounter(tokenizer, chunk=150, overlap=80).count_all([text]) == [whole(tokenizer, text)]


def test_odd_rows(odd_docs, path, tokenizer):
    rows = count_tokens(odd_docs, path).collect()
    texts = {row.doc_id: row.text or "" for row in odd_docs.collect() if row.doc_id}
    assert len(rows) == odd_docs.count()
    for row in rows:
        if row.doc_id:
            text = texts[row.doc_id]
            assert (row.n_bytes, row.n_tokens) == (len(text.encode()), whole(tokenizer, text))
            assert row.over_limit == (row.n_tokens > 512)
    assert count_tokens(odd_docs.limit(0), path).isEmpty()
