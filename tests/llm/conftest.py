import os

import pytest
from pyspark.sql import functions as F

ODD_TEXTS = [None, "", " \t\n", "a", "A", "one two", "…", "\x00", "é" * 3, "<|endoftext|>", "word " * 30_000, "x" * 200_000]


@pytest.fixture(scope="session")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls in every column, repeated rows and ids, and columns named like results."""
    rows = [(i, text, "en" if i % 3 else None, ["b", "a", None, "é"][i % 4], 7, "clash", 1) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[5], rows[5], (5, "another text under a used id", "de", "a", 1, "x", 2), (None, "one two", None, None, None, None, None)]
    rows += [(None, None, None, None, None, None, None)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, size int"
    ).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter(F.lit(False))
