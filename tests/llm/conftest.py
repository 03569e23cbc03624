import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def prose():
    """Makes texts of invented words, made up for the tests."""
    def make(seed, words=60, line=15):
        draw = random.Random(seed)
        parts = ["".join(draw.choice(["ba", "ke", "lo", "mi", "nu", "ra", "so", "ti"]) for _ in range(draw.randint(1, 4))) for _ in range(words)]
        return "\n".join(" ".join(parts[i:i + line]) for i in range(0, words, line))
    return make


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, item string, row string, key long"


@pytest.fixture
def documents(spark):
    """A documents table from (doc_id, text) pairs, with more columns whose names operators might use themselves."""
    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "en", r[3] if len(r) > 3 else "s", len(r[1] or ""), "x", "y", 7) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(3)
    return make
