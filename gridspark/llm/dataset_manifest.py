"""A Merkle manifest of a dataset: one root digest, and checks of single rows against it.

Rows are leaves.  Within a group, every run of ``WIDTH`` neighbouring nodes has
a parent, level by level, until one node is left; the groups' last nodes form a
tree of their own, up to the root.  A digest is the SHA-256, as lowercase hex,
of its inputs' text one after another.

A parent keeps a copy of its hash state before each child.  To check a changed
row, folding resumes the state before its slot with the new digest and the
siblings to its right; those to its left aren't hashed again.

The tree is built in blocks of neighbouring nodes, each small enough for one
task.  The blocks' roots are the nodes of the next layer, so a few layers serve
any number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.storage import staged
from gridspark.operators.ranks import numbered

WIDTH = 2
BLOCK_LEVELS = 12
PATHS = "family string, place long, path array<struct<slot: int, run: array<string>>>"


@dataclass
class Parent:
    """A run of children, with a copy of the hash state before each of them."""

    run: list[str]
    states: list
    digest: str

    @classmethod
    def of(cls, run: Iterable[str]) -> Parent:
        run, states, state = list(run), [], sha256()
        for child in run:
            states.append(state.copy())
            state.update(child.encode())
        return cls(run, states, state.hexdigest())

    def fold(self, slot: int, replacement: str) -> str:
        """The digest with another child in ``slot``."""
        state = self.states[slot].copy()
        state.update("".join([replacement, *self.run[slot + 1:]]).encode())
        return state.hexdigest()

    def siblings(self, slot: int) -> str:
        return "".join(self.run[:slot] + self.run[slot + 1:])


def levels_of(block: pd.DataFrame, most: int) -> list[list[Parent]]:
    """All parents above one block, sorted by place, within ``most`` levels; lowest level first."""
    levels, nodes, places = [], block["digest"].tolist(), int(block["places"].iloc[0])
    while places > 1 and len(levels) < most:
        levels.append([Parent.of(nodes[i:i + WIDTH]) for i in range(0, len(nodes), WIDTH)])
        nodes = [parent.digest for parent in levels[-1]]
        places = -(-places // WIDTH)
    return levels


def _climb(levels: list[list[Parent]], place: int):
    """Each parent above a node of the block, with the slot it is reached from."""
    for level in levels:
        place, slot = divmod(place, WIDTH)
        yield level[place], slot


def _block_root(block: pd.DataFrame, most: int) -> pd.DataFrame:
    block = block.sort_values("place")
    levels, size = levels_of(block, most), WIDTH ** most
    return pd.DataFrame({"family": [block["family"].iloc[0]], "place": [block["place"].iloc[0] // size],
                         "places": [-(-block["places"].iloc[0] // size)],
                         "digest": [levels[-1][0].digest if levels else block["digest"].iloc[0]]})


def _block_paths(block: pd.DataFrame, above: pd.DataFrame, most: int) -> pd.DataFrame:
    """For each node, the runs between it and the root."""
    block = block.sort_values("place")
    levels = levels_of(block, most)
    rest = [{"slot": step["slot"], "run": list(step["run"])} for step in above["path"].iloc[0]]
    paths = [[{"slot": slot, "run": parent.run} for parent, slot in _climb(levels, i)] + rest for i in range(len(block))]
    return pd.DataFrame({"family": block["family"], "place": block["place"], "path": paths})


def _checked(block: pd.DataFrame, above: pd.DataFrame, most: int) -> pd.DataFrame:
    """For each row, the digest of its siblings and the root with its present digest."""
    block = block.sort_values("place")
    levels = levels_of(block, most)
    upper = [(Parent.of(step["run"]), step["slot"]) for step in above["path"].iloc[0]]
    proofs, roots = [], []
    for i, digest in enumerate(block["present"]):
        proof = sha256()
        for parent, slot in (*_climb(levels, i), *upper):
            proof.update(parent.siblings(slot).encode())
            digest = parent.fold(slot, digest)
        proofs.append(proof.hexdigest())
        roots.append(digest)
    return block[["row"]].assign(proof_sha256=proofs, folded_root=roots)


class Tree:
    """The layers above ``nodes`` (family, place, places, digest), up to one node for each family."""

    def __init__(self, nodes: DataFrame, block_levels: int):
        self.most, self.block = block_levels, F.floor(F.col("place") / WIDTH ** block_levels).alias("block")
        self.layers = [nodes, self._roots(nodes)]
        while (self.layers[-1].agg(F.max("places")).first()[0] or 0) > 1:
            self.layers.append(self._roots(self.layers[-1]))

    def _roots(self, nodes: DataFrame) -> DataFrame:
        most = self.most
        return staged(nodes.select("family", "place", "places", "digest").groupBy("family", self.block)
                      .applyInPandas(lambda block: _block_root(block, most),
                                     "family string, place long, places long, digest string"), "block-roots")

    def _with_above(self, nodes: DataFrame, above: DataFrame, function, schema: str) -> DataFrame:
        """Apply ``function`` to each block of ``nodes`` and the path from its root upwards."""
        most = self.most
        return staged(nodes.groupBy("family", self.block).cogroup(above.groupBy("family", "place"))
                      .applyInPandas(lambda block, path: function(block, path, most), schema), "paths")

    def climbed(self, tops: DataFrame, function, schema: str) -> DataFrame:
        """Apply ``function`` to the lowest blocks, given the paths (family, place, path) of each family's last node."""
        for layer in self.layers[-2:0:-1]:
            tops = self._with_above(layer, tops, _block_paths, PATHS)
        return self._with_above(self.layers[0], tops, function, schema)


def digest_of(*values: Column) -> Column:
    """SHA-256 of values as text: ``-`` for null, else the text's UTF-8 length, a colon and the text."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)).cast("binary"), 256)


def check_rows(rows: DataFrame, group: str, order: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``rows`` and check each row's present digest against it.

    ``rows`` has ``leaf``, the digest when the manifest was made, and
    ``present``, the digest now; other columns are kept.  Leaves ascend by
    ``order`` within each ``group`` (rows that tie, by leaf), groups by name;
    nulls come first in both.  Adds ``subroot`` (of the row's group), ``root``,
    ``proof_sha256`` (of all siblings on the way to the root, from left to
    right and from the bottom up), ``folded_root`` (the root that follows from
    ``present``) and ``verified``.  An empty table has no rows and no root.
    """
    # Family names are never null and keep the groups' order.
    family = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    placed = staged(numbered(rows.withColumn("family", family), ["family"], [order, "leaf"])
                    .withColumn("row", F.monotonically_increasing_id()), "leaves")
    trees = Tree(placed.select("row", "family", "place", "places", F.col("leaf").alias("digest"), "present"), block_levels)
    subroots = trees.layers[-1].select("family", F.col("digest").alias("subroot"))
    # The groups' trees are the leaves of one more.
    ends = staged(numbered(subroots, [], ["family"]), "subroots")
    forest = Tree(ends.select(F.lit("").alias("family"), "place", "places", F.col("subroot").alias("digest")), block_levels)
    last = forest.layers[-1]
    top = last.first()
    paths = forest.climbed(last.select("family", "place", F.array().cast(PATHS.split("path ")[1]).alias("path")),
                           _block_paths, PATHS).drop("family")
    paths = ends.join(paths, "place").select("family", F.lit(0).cast("long").alias("place"), "path")
    checked = trees.climbed(paths, _checked, "row long, proof_sha256 string, folded_root string")
    return (placed.drop("place", "places").join(subroots, "family").join(checked, "row")
            .withColumn("root", F.lit(top["digest"] if top else None).cast("string"))
            .withColumn("verified", F.col("folded_root") == F.col("root"))
            .drop("row", "family"))
