"""Positions in sorted groups equal those of sorting in memory."""

from __future__ import annotations

import random

from gridspark.operators.ranks import numbered


def test_places_in_groups(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "b", "b", "b", None]), rng.choice([None, *range(500)]), i) for i in range(2_000)]
    df = spark.createDataFrame(rows, "g string, v int, place_before int").repartition(5)
    found = numbered(df, ["g"], ["v", "place_before"]).collect()
    for group in ("a", "b", None):
        expected = sorted((r for r in rows if r[0] == group), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        got = sorted((r for r in found if r["g"] == group), key=lambda r: r["place"])
        assert [r["place"] for r in got] == list(range(len(expected)))
        assert [r["place_before"] for r in got] == [r[2] for r in expected]
        assert {r["places"] for r in got} == {len(expected)}


def test_one_group_ties_and_no_rows(spark):
    df = spark.createDataFrame([(1,)] * 50, "v int").repartition(3)
    assert sorted(r["place"] for r in numbered(df, [], ["v"]).collect()) == list(range(50))
    assert numbered(df.where("false"), [], ["v"]).count() == 0
