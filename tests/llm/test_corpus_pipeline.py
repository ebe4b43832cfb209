"""Corpus stages decide row by row, whatever the ids."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tests.llm.conftest import sentence

COLUMNS = "doc_id long, text string"


def rows_of(df) -> Counter:
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(5)
    twice, blank, near, shared, other = (sentence(rng, 80) for _ in range(5))
    rows = [(1, twice), (1, twice), (1, twice), (None, blank), (None, blank), (None, near), (3, f"{near} end"), (2, f"{near} stop"),
            (4, shared), (5, shared), (5, other), (None, None)]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    assert rows_of(kept) == Counter([(1, twice), (None, blank), (2, f"{near} stop"), (4, shared), (5, other), (None, None)])


def test_only_contaminated_rows_go(spark, tmp_path):
    rng = random.Random(6)
    item, clean, other = (sentence(rng, 30) for _ in range(3))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"so {item}"), (1, clean), (None, item), (None, other), (None, None), (2, clean)]
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert rows_of(kept) == Counter([(1, clean), (None, other), (None, None), (2, clean)])
