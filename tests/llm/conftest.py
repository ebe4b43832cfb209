"""Small made-up corpora that hold the odd cases every operator must survive."""

from __future__ import annotations

import os
import random

import pytest


def tokenizer_path(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def sentence(rng: random.Random, words: int, vocabulary: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple]:
    """(doc_id, text) rows: nulls, empty and white texts, repeated rows, one very long text."""
    rng = random.Random(7)
    base = sentence(rng, 120)
    rows = [(i, sentence(rng, rng.randrange(1, 60))) for i in range(40)]
    rows += [(40, None), (41, ""), (42, " \n\t "), (43, "one"), (44, "One"), (45, "a\x01b \x02 ünïcode 漢字 𝒳  two  spaces\n\n\nend "),
             (46, sentence(rng, 30_000)), (47, base), (48, base), (None, base), (None, None), (47, base)]
    rows += [(50 + i, " ".join(base.split()[:i] + ["changed"] + base.split()[i + 1:])) for i in (3, 60, 110)]
    return rows


@pytest.fixture(scope="session")
def documents(spark, odd_texts):
    """The odd texts as a table with columns whose names clash with those of results."""
    rows = [(i, t, "en", 1, "x") for i, t in odd_texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key int, found string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")
