"""Searches equal those that look at every candidate."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from gridspark.llm import top_k
from gridspark.llm.contamination import benchmark_matches
from gridspark.llm.top_k import scaled, top_k_inner_product
from tests.llm.conftest import sentence


@pytest.mark.parametrize("shard_rows", [90, 16_384])
def test_top_k_equals_full_scan(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(top_k, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(top_k, "LEAF", 16)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 20)
    rng = random.Random(5)
    common = [0.25, -0.5, 0.125, 0.0]
    rows = [(i, common if i % 3 == 0 else [rng.gauss(0, 1) for _ in range(4)]) for i in range(400)]
    rows += [(400, None), (401, [1.0, None, 0.0, 0.0]), (402, [math.nan, 0.0, 0.0, 0.0]), (403, [math.inf, 0.0, 0.0, 0.0]),
             (None, common), (404, []), (0, common)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    vectors = table.select("vec_id", scaled(F.col("embedding")).alias("vector"))
    found = top_k_inner_product(vectors, F.col("vec_id") % 20 == 0, 7).collect()

    sound = {i: [math.floor(64 * x) for x in v] for i, v in rows[:400]}
    expected = []
    for query in range(0, 400, 20):
        scores = sorted((-sum(a * b for a, b in zip(sound[query], v)), i) for i, v in sound.items() if i != query)
        expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:7])]
    assert sorted(map(tuple, found)) == expected
    few = top_k_inner_product(vectors.where("vec_id < 4"), F.col("vec_id") == 0, 7)
    assert few.count() == 3
    assert top_k_inner_product(vectors.where("false"), F.lit(True), 7).count() == 0


def plain_words(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_matches(text: str | None, items: list[tuple]) -> tuple:
    found, hit, held = plain_words(text), set(), set()
    for item_id, item in items:
        words = plain_words(item)
        width = min(13, len(words))
        for start in range(len(words) - width + 1 if words else 0):
            for at in range(len(found) - width + 1):
                if found[at:at + width] == words[start:start + width]:
                    hit.update(range(at, at + width))
                    held.add(str(item_id))
    return len(found), len(hit), sorted(held)


def test_benchmark_matches_equal_full_scan(spark, documents, odd_texts, no_documents):
    rng = random.Random(11)
    items = [(i, sentence(rng, n, 40)) for i, n in enumerate((1, 3, 12, 13, 14, 30, 45))]
    items += [(7, None), (8, "?!"), (9, "Same same SAME same"), (10, odd_texts[47][1][:200])]
    texts = [(100 + i, f"{sentence(rng, 9)}. {items[i % 7][1].upper()}! {sentence(rng, 5, 40)}") for i in range(14)]
    texts += [(200, " ".join(items[6][1].split()[10:24])), (201, " ".join(items[6][1].split()[10:22])),
              (202, "same " * 9), (203, items[5][1] + " " + items[5][1]), (204, items[4][1].replace(" ", " new ", 1))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    made = spark.createDataFrame(texts, "doc_id long, text string").unionByName(documents.select("doc_id", "text"))
    rows = benchmark_matches(made, benchmark).collect()
    found = sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["items"]) for r in rows)
    assert found == sorted((str(d), *plain_matches(t, items)) for d, t in texts + odd_texts)
    near = {r["doc_id"]: r["near_items"] for r in rows}
    assert "4" in near[204]
    assert benchmark_matches(no_documents, benchmark).count() == 0
    assert {r["n_hit"] for r in benchmark_matches(documents, benchmark.where("false")).collect()} == {0}
