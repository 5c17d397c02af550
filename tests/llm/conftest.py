import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, pos int"


def prose(seed: int, words: int) -> str:
    """Made-up text for the tests: random words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioumnrst") for _ in range(rng.randint(2, 9))) for _ in range(words))


@pytest.fixture()
def documents(spark):
    """Make a documents table from texts, with two extra columns that have awkward names."""
    def make(texts, ids=None):
        rows = [(i, t, "en", "a" if k % 3 else None, len(t or ""), "extra", k)
                for k, (i, t) in enumerate(zip(ids or range(1, len(texts) + 1), texts))]
        return spark.createDataFrame(rows, SCHEMA)
    return make
