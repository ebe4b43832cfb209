"""Near duplicates by SimHash: fingerprints of 64 bits that differ in at most two of them.

1. Each text becomes a fingerprint; texts with equal ones form one class.
2. Classes are dealt into groups.  A fingerprint has eight bytes, so two that
   differ in two bits still agree in six bytes; each of the 28 ways to pick six
   bytes puts such a pair into one group.  Fingerprints of a group differ in
   two bytes only, so no group has more than 65,536 of them, however many
   near copies a text has.
3. Within a group, a table holds each fingerprint's Hamming distances to fixed
   reference fingerprints, the pivots.  By the triangle inequality two
   fingerprints are at least as far apart as any of these distances differ, so
   only pairs whose largest difference is within the limit are compared.
4. Each group reports a link from every fingerprint to the least one that it is
   connected with, not every pair.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.components import connected_components
from gridspark.llm.storage import releasing, staged

WORDS = 3
SEED = 42
MOST_BITS = 2
HASHES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 20
# For each pair of bytes, a mask of the other six.
MASKS = np.array([~(0xFF << 8 * i | 0xFF << 8 * j) & (1 << 64) - 1 for i, j in combinations(range(8), 2)], np.uint64)
PIVOTS = np.array([xxhash.xxh64_intdigest(f"pivot {i}") for i in range(24)], np.uint64)


def fingerprint(text: str | None) -> int:
    """A bit is set if it is set in more than half the hashes of the text's three-word shingles.

    Words are split at ASCII white space, A-Z in lower case; repeated shingles
    count each time.  A text of fewer words has one shingle of them all; one
    without words has fingerprint zero.
    """
    words = text.encode("utf-8").lower().split() if text else []
    if not words:
        return 0
    width = min(WORDS, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    counts, total = np.zeros(64, np.int64), len(words) - width + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, total)
    for first in range(0, total, HASHES_AT_ONCE):
        part = hashes[first:first + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def _fingerprints(batches):
    for batch in batches:
        found = np.array([fingerprint(text.as_py()) for text in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "bits"])


def _dealt(batches):
    """Each fingerprint once for every mask, with its group."""
    for batch in batches:
        bits = batch.column(0).to_numpy().view(np.uint64)
        for way, mask in enumerate(MASKS):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(bits), way, np.int8)), pa.array((bits & mask).view(np.int64)),
                                              batch.column(0)], names=["way", "part", "bits"])


def near_pairs(bits: np.ndarray, group: np.ndarray, most: int = MOST_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs within a group that differ in at most ``most`` bits.

    ``group`` must be sorted.  Rows are compared with those 1, 2, 3, ... places
    further on in their group; within groups, rows ascend by their distance to the
    first pivot, so a row is done once that distance differs by more than ``most``.
    """
    table = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], group))
    bits, group, table = bits[order], group[order], table[order]
    left, right, active, step = [], [], np.arange(len(bits)), 0
    while len(active):
        step += 1
        active = active[active + step < len(bits)]
        other = active + step
        active = active[(group[active] == group[other]) & (table[other, 0] - table[active, 0] <= most)]
        for first in range(0, len(active), PAIRS_AT_ONCE):
            one = active[first:first + PAIRS_AT_ONCE]
            for pivot in range(1, len(PIVOTS)):
                one = one[np.abs(table[one, pivot] - table[one + step, pivot]) <= most]
            one = one[np.bitwise_count(bits[one] ^ bits[one + step]) <= most]
            left.append(order[one])
            right.append(order[one + step])
    return np.concatenate([*left, np.empty(0, int)]), np.concatenate([*right, np.empty(0, int)])


def least_reachable(bits: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each fingerprint the least one it is connected with."""
    least = bits.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, left, before[right])
        np.minimum.at(least, right, before[left])
        if (least == before).all():
            return least


def _links(batches):
    """Links within the groups of rows sorted by group; a group may span batches."""
    def linked(table: pa.Table):
        way, part = table["way"].to_numpy(), table["part"].to_numpy()
        fresh = np.r_[True, (way[1:] != way[:-1]) | (part[1:] != part[:-1])]
        alone = fresh & np.r_[fresh[1:], True]
        bits, group = table["bits"].to_numpy().view(np.uint64)[~alone], np.cumsum(fresh)[~alone]
        least = least_reachable(bits, *near_pairs(bits, group))
        moved = least != bits
        return pa.RecordBatch.from_arrays([pa.array(bits[moved].view(np.int64)), pa.array(least[moved].view(np.int64))],
                                          names=["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        way, part = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        last = int(np.argmax((way == way[-1]) & (part == part[-1])))  # where the batch's last group starts
        if last:
            yield linked(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        elif held and (held[0].column(0)[0].as_py(), held[0].column(1)[0].as_py()) != (way[0], part[0]):
            yield linked(pa.Table.from_batches(held))
            held = []
        held.append(batch.slice(last))
    if held:
        yield linked(pa.Table.from_batches(held))


def similar_fingerprints(documents: DataFrame) -> DataFrame:
    """For every row: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable by links.

    Null and blank texts have fingerprint zero and link like any other.  A row
    with a null doc_id takes part; its component is null only if no member has
    an id.  Repeated rows come back as often as they occur.  Columns besides
    doc_id and text are not read.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    marked = staged(rows.mapInArrow(releasing(_fingerprints), "doc_id long, bits long"), "fingerprints")
    classes = staged(marked.groupBy("bits").agg(F.min("doc_id").alias("least")), "fingerprint-classes")
    groups = (classes.select("bits").mapInArrow(_dealt, "way byte, part long, bits long")
              .repartition("way", "part").sortWithinPartitions("way", "part"))
    links = groups.mapInArrow(releasing(_links), "a long, b long")
    roots = connected_components(links)
    placed = (classes.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
              .withColumn("root", F.coalesce("root", "bits")))
    smallest = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = placed.join(smallest, "root").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
