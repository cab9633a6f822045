import random
import uuid

import pytest

from adfeeds.session import checkpoint_root

WORDS = [a + b for a in ("ba", "de", "fi", "go", "lu", "ma", "ne") for b in ("ra", "so", "tu", "vi", "xo", "")]


@pytest.fixture()
def docs_of(spark):
    """A table of texts, with ids from 0 and columns whose names the operators use inside."""

    def make(texts):
        rows = [(i, t, "x", 1, "y") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, part string, total int, value string")

    return make


@pytest.fixture()
def staging(spark):
    return f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"


@pytest.fixture()
def prose():
    """Invented sentences, the same for the same seed."""

    def make(seed, n=80):
        picked = random.Random(seed).choices(WORDS, k=n)
        return " ".join(w.capitalize() if i % 9 == 0 else w + "." * (i % 9 == 8) for i, w in enumerate(picked))

    return make
