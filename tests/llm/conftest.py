import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, split int, keys string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) or (doc_id, text, source); the last columns have awkward names."""
    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", None, "big", 7, "k") for r in rows]
        return spark.createDataFrame(full, DOCS)
    return make


@pytest.fixture(scope="session")
def prose():
    """Invented prose: ``words`` random words from a vocabulary of 2,000."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeghiknorstuv", k=rng.randint(2, 9))) for _ in range(2000)]
    return lambda words, seed: " ".join(random.Random(seed).choices(vocabulary, k=words))


@pytest.fixture(scope="session")
def odd_rows(prose):
    """Null, empty, blank, one-word and very long texts, null ids and repeated rows."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, prose(60_000, 5)), (None, prose(80, 6)),
            (7, prose(80, 7)), (7, prose(80, 7)), (8, "naïve Ωmega x \U0001f600 " * 30)]
