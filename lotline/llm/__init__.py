"""Operators that prepare text for training language models: quality, deduplication, counting, mixing."""
