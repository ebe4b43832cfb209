"""Fingerprints and their groups equal those of plain computations over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from gridspark.llm.fingerprints import _dealt, _links, fingerprint, near_pairs, similar_fingerprints
from tests.llm.conftest import sentence


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(fingerprints: list[int]) -> list[int]:
    """For each place, the first place that it is connected with."""
    bits = np.array(fingerprints, np.uint64)
    root = np.arange(len(bits))
    near = np.bitwise_count(bits[:, None] ^ bits) <= 2
    while True:
        least = np.where(near, root, len(bits)).min(axis=1)
        if (least == root).all():
            return root.tolist()
        root = least


def test_whole_result(spark, documents, odd_texts, no_documents):
    found = [plain_fingerprint(text) for _, text in odd_texts]
    ids: dict = {}
    for (doc_id, _), root in zip(odd_texts, components(found)):
        if doc_id is not None:
            ids[root] = min(doc_id, ids.get(root, doc_id))
    expected = sorted((str(d), f"{f:016x}", ids.get(r)) for (d, _), f, r in zip(odd_texts, found, components(found)))
    got = sorted((str(r["doc_id"]), r["fingerprint"], r["component_id"]) for r in similar_fingerprints(documents).collect())
    assert got == expected
    assert similar_fingerprints(no_documents).count() == 0


def test_shingles_are_hashed_as_in_sql(spark):
    assert spark.sql("SELECT xxhash64('one two ünï')").first()[0] % 2**64 == fingerprint("One\ttwo ünï")


def test_near_copies_and_chains(spark):
    rng = random.Random(12)
    texts = []
    for _ in range(40):
        words = sentence(rng, 700).split()
        for _ in range(12):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    rng.shuffle(texts)
    expected = components([plain_fingerprint(t) for t in texts])
    got = similar_fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5))
    assert [r["component_id"] for r in got.orderBy("doc_id").collect()] == expected
    assert 40 <= len(set(expected)) < 300


@pytest.mark.parametrize("spread", [6, 16, 64])
def test_near_pairs(spread):
    """Crowded and sparse fingerprints, in three groups."""
    rng = np.random.default_rng(spread)
    bits = np.unique(rng.integers(0, 2**min(spread, 63), 1_500, dtype=np.uint64))
    group = np.sort(rng.integers(0, 3, len(bits)))
    near = (np.bitwise_count(bits[:, None] ^ bits) <= 2) & (group[:, None] == group)
    expected = {(i, j) for i, j in zip(*np.nonzero(near)) if i < j}
    assert {(min(p), max(p)) for p in zip(*map(np.ndarray.tolist, near_pairs(bits, group)))} == expected


def test_crowded_fingerprints_across_batches(spark):
    """A cube of 4,096 fingerprints around one text is one component, from links that grow with its size."""
    cube = [(int(i) << 3 | 1 << 40,) for i in range(4_096)] + [(i << 50,) for i in (3, 12, 63)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    try:
        links = (spark.createDataFrame(cube, "bits long").mapInArrow(_dealt, "way byte, part long, bits long")
                 .repartition(3, "way", "part").sortWithinPartitions("way", "part").mapInArrow(_links, "a long, b long")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(links) <= 28 * len(cube)
    root = {b: b for b, in cube}
    for _ in range(20):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert set(root.values()) == {1 << 40, 3 << 50, 12 << 50, 63 << 50}
