import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words string, doc int, copies int"


def sentence(seed: int, n: int = 60) -> str:
    """Made-up words that differ between seeds."""
    return " ".join(f"w{seed}x{i * 7919 % 1000}" for i in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and long texts, repeated rows, and columns named like added ones."""
    rows = [
        (1, sentence(1), "en", "a", 5, "own", 1, 9),
        (2, sentence(2), "en", "a", 5, "own", 1, 9),
        (2, sentence(2), "en", "a", 5, "own", 1, 9),
        (3, sentence(1), None, "b", None, None, None, None),
        (4, None, "en", None, None, "own", 1, 9),
        (5, "", "de", "b", 0, "own", 1, 9),
        (6, " \n\t ", "de", "b", 3, "own", 1, 9),
        (None, sentence(7), "de", "b", 3, "own", 1, 9),
        (None, None, None, None, None, None, None, None),
        (8, sentence(8, 40_000), "de", "b", 3, "own", 1, 9),
        (9, "one", "de", "b", 3, "own", 1, 9),
    ]
    return spark.createDataFrame(rows, COLUMNS)
