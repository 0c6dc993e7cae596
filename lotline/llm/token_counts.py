"""Exact token counts for texts of any length, in bounded memory.

Encoding a huge text in one call needs memory many times its size, and cutting it anywhere
changes the tokens at the cut. Huge texts are therefore encoded in overlapping chunks, and
neighbouring chunks are spliced where both begin a word at the same offset.

Why such a boundary is safe: a byte-level tokenizer splits a text into words from left to right,
each match depending only on the text from its start on, and merges bytes within words only.
Once two encodings begin a word at the same place, they agree from there until one of them runs
out of text. The last ``MARGIN`` characters of a chunk are never used, since words there may be
cut. Without a common boundary (one word spans the whole overlap), the chunk is widened and
encoded again, up to the rest of the text.

Texts of a single chunk are counted piece by piece. A piece is white space followed by what is
not white space; no word crosses from one piece to the next, so a piece has the same tokens alone
as in its text. Counts of recent pieces are remembered.
"""

from __future__ import annotations

import os
import re
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.texts import add_text_columns
from lotline.sources.tables import read_table

CHUNK = 32_768
OVERLAP = 512
MARGIN = 64
REMEMBERED = 1_000_000

#: Unicode white space, as tokenizers see it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


class TokenCounter:
    """Counts tokens as ``tokenizer.encode(text, add_special_tokens=False)`` gives them."""

    def __init__(self, tokenizer, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.tokenizer, self.chunk, self.overlap = tokenizer, chunk, overlap
        self.known: dict[str, int] = {}

    def count_all(self, texts: list[str | None]) -> list[int]:
        """Token counts of several texts; null has none."""
        pieces = [PIECES.findall(text) if text and len(text) <= self.chunk else () for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*pieces).difference(self.known))
        self.known.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        small = [sum(map(self.known.__getitem__, parts)) for parts in pieces]
        return [self.count_huge(t) if t and len(t) > self.chunk else n for t, n in zip(texts, small)]

    def encode(self, text: str, start: int, end: int):
        return self.tokenizer.encode(text[start:end], add_special_tokens=False)

    @staticmethod
    def word_starts(encoded, start: int, low: int, high: int) -> dict[int, int]:
        """Offsets from ``low`` to ``high`` where a word begins -> tokens of the chunk before it.

        ``start`` is the chunk's own offset in the text.
        """
        token = encoded.char_to_token(low - start) or 0
        starts, last = {}, encoded.token_to_word(token - 1) if token else None
        while token < len(encoded) and (at := start + encoded.token_to_chars(token)[0]) <= high:
            word = encoded.token_to_word(token)
            if word != last:
                starts[at] = token
            last = word
            token += 1
        return starts

    def count_huge(self, text: str) -> int:
        total, size = 0, self.chunk
        start, end = 0, min(size, len(text))
        here, first = self.encode(text, start, end), 0  # first: tokens of this chunk counted before
        while end < len(text):
            begin = max(start + 1, end - self.overlap)
            following = min(begin + self.chunk, len(text))
            there = self.encode(text, begin, following)
            ours = self.word_starts(here, start, begin, end - MARGIN)
            theirs = self.word_starts(there, begin, begin, end - MARGIN)
            common = [at for at in theirs if at > begin and ours.get(at, -1) > first]
            if common:
                at = max(common)
                total += ours[at] - first
                start, end, here, first, size = begin, following, there, theirs[at], self.chunk
            else:  # widen this chunk, so that the next overlap lies elsewhere
                size *= 2
                end = min(start + size, len(text))
                here = self.encode(text, start, end)
        return total + len(here) - first


@cache
def load_counter(path: str) -> TokenCounter:
    """The counter of a tokenizer file, loaded once in each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return TokenCounter(tokenizer)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    The tokenizer must be a byte-level BPE file at a path that exists on every executor. Null and
    empty texts have no bytes and no tokens; repeated rows each keep their own row.
    """

    def compute(texts):
        return [[len((t or "").encode()) for t in texts], load_counter(tokenizer_path).count_all(texts)]

    counted = add_text_columns(docs.select("doc_id", "text"), "text", "n_bytes bigint, n_tokens bigint", compute)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document; the tokenizer folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
