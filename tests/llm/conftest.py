import os
import random

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a table of documents from rows (doc_id, text, lang, source), with an extra column."""
    def make(rows):
        full = [(*row, *(None,) * (4 - len(row)), "x") for row in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, copy string")
    return make


@pytest.fixture
def words():
    """Made-up words, the same in every run."""
    rng = random.Random(5)

    def draw(n, seed=None):
        own = random.Random(seed) if seed is not None else rng
        return ["".join(own.choices("aeioulnrst", k=own.randint(2, 8))) for _ in range(n)]
    return draw


@pytest.fixture(scope="session")
def odd_documents(spark, data_root):
    """Documents with nulls and repeated rows."""
    return spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
