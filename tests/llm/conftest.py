"""Made-up documents with everything that raw tables have wrong with them."""

from __future__ import annotations

import os

import pytest

PASSAGE = " ".join(f"word{i} of the shared passage" for i in range(12))
COLUMNS = "doc_id long, text string, source string, n_chars long, hash long, line long, shard int, gone string, kept boolean, length int, size int"


def document(doc_id, text, source="web"):
    return doc_id, text, source, None if text is None else len(text), 1, 2, 3, "x", True, 4, None


ODD_DOCUMENTS = [
    document(1, f"First {PASSAGE} end one.\nA line of nine words that stands here only once."),
    document(2, f"Second start {PASSAGE} other end.\nShort line."),
    document(3, None),
    document(4, ""),
    document(5, " \n\t "),
    document(6, "long " * 30_000 + "tail"),
    document(7, f"Copy of {PASSAGE} twice.\nÉté über  日本語 \x1c x"),
    document(7, f"Copy of {PASSAGE} twice.\nÉté über  日本語 \x1c x"),
    document(8, f"Copy of {PASSAGE} twice.\nÉté über  日本語 \x1c x", None),
    document(None, f"No name {PASSAGE} at all.", None),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with nulls, empty and long texts, repeated rows and columns that operators use themselves."""
    return spark.createDataFrame(ODD_DOCUMENTS, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
