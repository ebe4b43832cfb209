"""Groups of near duplicates equal those of comparing all pairs."""

from __future__ import annotations

import random
import re

import pytest

from gridspark.llm import near_duplicates
from gridspark.llm.components import connected_components
from gridspark.llm.near_duplicates import near_duplicate_groups
from gridspark.llm.storage import staged
from tests.llm.conftest import sentence


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def groups_by_all_pairs(rows: list[tuple]) -> list[tuple]:
    sets = [shingle_set(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if a and sets[j] and 100 * shared >= 75 * (len(a) + len(sets[j]) - shared):
                root[find(i)] = find(j)
    least: dict[int, int] = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted((str(d), len(s), str(least.get(find(i)))) for i, ((d, _), s) in enumerate(zip(rows, sets)))


def result(df) -> list[tuple]:
    return sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in near_duplicate_groups(df).collect())


def test_odd_rows(documents, odd_texts, no_documents):
    assert result(documents) == groups_by_all_pairs(odd_texts)
    assert near_duplicate_groups(no_documents).count() == 0


def test_near_copy_without_id_links(spark):
    """The outer two texts are linked only through the one without an id."""
    words = sentence(random.Random(11), 60).split()
    rows = [(1, " ".join(words)), (None, " ".join(words[6:])), (2, " ".join(words[14:]))]
    expected = groups_by_all_pairs(rows)
    assert {r[2] for r in expected} == {"1"}
    assert result(spark.createDataFrame(rows, "doc_id long, text string")) == expected


@pytest.mark.parametrize("least", [3, 1_000])
def test_chains_and_common_passages(spark, monkeypatch, least):
    """Copies of copies, short texts around one common passage, and pairs at the threshold."""
    monkeypatch.setattr(near_duplicates, "COMMON_IN_BATCH", least)
    rng = random.Random(3)
    passage, texts = sentence(rng, 22), []
    for _ in range(60):
        texts.append(f"{sentence(rng, rng.randrange(0, 5))} {passage} {sentence(rng, rng.randrange(0, 5))}")
    for size in (9, 14, 40, 90, 200):
        words = sentence(rng, size).split()
        for _ in range(18):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randrange(1, max(2, size // 40 + 2))):
                words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    expected = groups_by_all_pairs(rows)
    assert result(df) == expected
    assert len({r[2] for r in expected}) < len(rows) - 20


def test_distance_bound():
    rng = random.Random(8)
    for _ in range(200):
        a = sentence(rng, rng.randrange(5, 400)).split()
        b = a[rng.randrange(len(a)):] + sentence(rng, rng.randrange(1, 300)).split()
        one, other = (near_duplicates.shingles(" ".join(x)) for x in (a, b))
        shared = len(set(one.tolist()) & set(other.tolist()))
        bound = near_duplicates.least_distance(near_duplicates.bitmap(one), len(one), near_duplicates.bitmap(other), len(other))
        assert bound <= 1 - shared / (len(one) + len(other) - shared) + 1e-12


def test_components(spark):
    path = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (101, 100), (205, 200), (205, 203)]
    random.Random(1).shuffle(path)
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 200: 200, 203: 200, 205: 200}


def test_comparisons_grow_with_the_group_not_with_its_pairs(spark, monkeypatch):
    """Two thousand near copies of one text, many of them too far from all others: few pairs are looked at."""
    rng = random.Random(21)
    text, rows = sentence(rng, 120).split(), []
    for i in range(2_000):
        words = list(text)
        for _ in range(i % 9):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
        rows.append((i, " ".join(words)))
    looked_at = []

    def counted(df, name):
        out = staged(df, name)
        if name == "bounded":
            looked_at.append(out.count())
        return out

    monkeypatch.setattr(near_duplicates, "staged", counted)
    found = dict(r[::2] for r in result(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)))
    assert sum(looked_at) < 10 * len(rows)
    sets = [shingle_set(text) for _, text in rows]

    def near(a, b):
        return 4 * len(a & b) >= 3 * len(a | b)

    whole = sets[0]
    alone = [i for i, s in enumerate(sets) if not near(s, whole)]
    assert len(alone) > 300 and all(found[str(i)] == "0" for i in range(2_000) if i not in set(alone))
    for i in alone[:100]:
        assert (found[str(i)] == str(i)) == (not any(near(sets[i], s) for j, s in enumerate(sets) if j != i))
