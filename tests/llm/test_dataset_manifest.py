"""Manifests equal those of hashing whole levels in memory."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gridspark.llm.dataset_manifest import Parent, check_rows
from gridspark.llm.queries import manifest_checks

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def root_and_siblings(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The last node, and for each first node its siblings from the bottom up."""
    found, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(above):
            found[i] += [nodes[j] for j in range(place - place % 2, min(place - place % 2 + 2, len(nodes))) if j != place]
            above[i] = place // 2
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], found


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for name in names:
        group = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        trees.append((group, *root_and_siblings([leaf(*r) for r in group])))
    root, upper = root_and_siblings([subroot for _, subroot, _ in trees])
    out = []
    for (group, subroot, lower), above in zip(trees, upper):
        for row, below in zip(group, lower):
            touched = row[0] is not None and row[4] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            out.append((row[0], leaf(*row), subroot, root, h(*below, *above), not touched))
    return sorted(out, key=str)


def test_whole_result(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, f"text {i} ünï", rng.choice(["en", "en", "en", "de", "é", None, ""]), rng.choice(["a", None]), rng.choice([None, i]))
            for i in range(70)]
    rows += [(500, None, "xx", None, None), (None, None, None, None, None), (None, "", "en", "", 0), (3, "again", "en", "a", 2),
             (3, "again", "en", "a", 2), (501, "long " * 50_000, "de", "a", 250_000)]
    # Further columns, some with the names of results, change nothing.
    spark.createDataFrame(rows, COLUMNS).repartition(3).withColumns({"root": F.lit(1), "place": F.lit(2)}).write.parquet(
        f"{tmp_path}/documents.parquet")
    got = manifest_checks(spark, str(tmp_path)).collect()
    assert sorted(((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in got), key=str) == expected(rows)
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in got)


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_blocks_of_any_size(spark, levels):
    """Blocks of two nodes need a layer for each level; the usual ones need one here."""
    rows = [(i, "ab"[i % 3 == 0], h(str(i)), h(f"{i}{'!' * (i % 5 == 0)}")) for i in range(40)]
    roots = [root_and_siblings([r[2] for r in rows if r[1] == g]) for g in "ab"]
    root, upper = root_and_siblings([r for r, _ in roots])
    siblings = {r[0]: (*below, *above) for g, (_, each), above in zip("ab", roots, upper)
                for r, below in zip([r for r in rows if r[1] == g], each)}
    got = check_rows(spark.createDataFrame(rows, "id long, lang string, leaf string, present string"), "lang", "id", levels)
    assert {r["id"]: (r["root"], r["proof_sha256"], r["verified"]) for r in got.collect()} == {
        i: (root, h(*siblings[i]), i % 5 != 0) for i in siblings}


@pytest.mark.parametrize("count", [0, 1])
def test_few_rows(spark, count):
    df = spark.createDataFrame([(7, "g", "aa", "ab")][:count], "id long, lang string, leaf string, present string")
    got = check_rows(df, "lang", "id").collect()
    assert [(r["subroot"], r["root"], r["folded_root"], r["proof_sha256"], r["verified"]) for r in got] == [
        ("aa", "aa", "ab", h(), False)][:count]


def test_folding_equals_hashing_anew():
    run = [h(str(i)) for i in range(5)]
    for slot in range(5):
        changed = [*run[:slot], "new", *run[slot + 1:]]
        assert Parent.of(run).fold(slot, "new") == Parent.of(changed).digest == h(*changed)
