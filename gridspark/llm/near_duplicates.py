"""Exact similarity join of documents on their sets of five-word shingles.

Two documents link when their sets' Jaccard similarity reaches the threshold.

1. Documents with the same set form one class; only classes are compared.
2. Each class orders its shingles, rare ones first, and indexes a prefix so long
   that two similar sets must share a shingle of it.  In short documents, where
   a common passage can fill the prefix, the prefix grows by one shingle;
   similar sets then share two, so common shingles are indexed only in pairs
   while rare ones stay single.
3. Classes that meet in the index are compared with one of them, the pivot:
   that with the fewest rare shingles, which is nearest to what they share.
   Jaccard distance is a metric, so the distances to the pivot rule out many
   other pairs.  A class with a common shingle in its prefix has all its rare
   ones there too.  Under a common term, two classes thus need no look if they
   could only be similar by sharing a rare one: they meet again under that.
   What is left open is compared too.  No link is lost, and a large group of
   near copies needs few comparisons.
4. Before texts are compared, small bitmaps of the sets give an upper bound of
   their similarity, which settles nearly all pairs that only share a passage.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.llm.components import connected_components
from gridspark.llm.storage import releasing, staged

WORDS = 5
PERCENT = 75
SHORT = 64
ROWS_AT_ONCE = 4_000
COMMON_IN_BATCH = 2
MOST_COMMON = 300_000
LEAST_SEEN = 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles.

    Words are split at ASCII white space, A-Z in lower case.  A text of fewer
    words has one shingle of them all; one without words has none.
    """
    words = text.encode("utf-8").lower().split() if text else ()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = mixed(total + hashes[i:len(hashes) - width + 1 + i])
    return np.unique(total)


def class_key(found: np.ndarray) -> int:
    """Names a set of shingles; equal sets have equal keys."""
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def bitmap(found: np.ndarray) -> bytes:
    """A bit for each hash bin that the set occupies, with two to four bins for each shingle."""
    bins = np.zeros(max(64, 2 << int(len(found)).bit_length()), bool)
    bins[(found & np.uint64(len(bins) - 1)).astype(np.int64)] = True
    return np.packbits(bins).tobytes()


def least_distance(one: bytes, size: int, other: bytes, other_size: int) -> float:
    """A lower bound of the Jaccard distance of two sets: a bin that only one occupies holds a shingle of its own."""
    a, b = np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)
    while len(a) > len(b):
        a = a[:len(a) // 2] | a[len(a) // 2:]
    while len(b) > len(a):
        b = b[:len(b) // 2] | b[len(b) // 2:]
    shared = min(size - int(np.bitwise_count(a & ~b).sum()), other_size - int(np.bitwise_count(b & ~a).sum()))
    return 1 - shared / (size + other_size - shared)


def index_terms(found: np.ndarray, common: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray, int]:
    """The terms under which a set is indexed, flags of those made of common shingles, and how many of its shingles are rare.

    Any two similar sets share a term.
    """
    size = len(found)
    prefix = size - -(-percent * size // 100) + 1
    place = np.searchsorted(common, found)
    often = common[np.minimum(place, len(common) - 1)] == found if len(common) else np.zeros(size, bool)
    head = np.argsort(often, kind="stable")[:prefix + 1]
    terms, flags = [], []
    if size <= SHORT:
        rare, frequent = found[head[~often[head]]], found[head[often[head]]]
        one, other = np.triu_indices(len(frequent), 1)
        terms += [rare, mixed(frequent[one] + mixed(frequent[other]))]
        flags += [np.zeros(len(rare), bool), np.ones(len(one), bool)]
    if 100 * size > percent * SHORT:
        terms.append(found[head[:prefix]])
        flags.append(often[head[:prefix]])
    terms, first = np.unique(np.concatenate(terms), return_index=True)
    return terms, np.concatenate(flags)[first], size - int(often.sum())


def _parts(batches):
    """Batches cut so small that the shingles of one fit in memory many times over."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(first, ROWS_AT_ONCE)


def _describe(batches):
    """A row for each document, and for each batch its common shingles with their counts."""
    for batch in _parts(batches):
        doc_ids, sizes, keys, bitmaps, sets = batch.column(0), [], [], [], {}
        for text in batch.column(1):
            found = shingles(text.as_py())
            sizes.append(len(found))
            keys.append(class_key(found))
            bitmaps.append(bitmap(found))
            sets[keys[-1]] = found
        values, counts = np.unique(np.concatenate([*sets.values(), np.empty(0, np.uint64)]), return_counts=True)
        often = counts >= COMMON_IN_BATCH
        rows, extra = len(sizes), int(often.sum())
        blank = pa.nulls(extra, pa.int64())
        yield pa.RecordBatch.from_arrays([
            pa.concat_arrays([doc_ids, blank]), pa.concat_arrays([pa.array(sizes, pa.int64()), blank]),
            pa.concat_arrays([pa.array(keys, pa.int64()), blank]),
            pa.concat_arrays([pa.nulls(rows, pa.int64()), pa.array(values[often].view(np.int64))]),
            pa.concat_arrays([pa.nulls(rows, pa.int64()), pa.array(counts[often], pa.int64())]),
            pa.concat_arrays([pa.array(bitmaps, pa.binary()), pa.nulls(extra, pa.binary())]),
        ], names=["doc_id", "size", "key", "shingle", "seen", "bits"])


def _indexer(common: np.ndarray):
    def index(batches):
        for batch in _parts(batches):
            terms, flags, keys, sizes, rare, seen = [], [], [], [], [], set()
            for text in batch.column(0):
                found = shingles(text.as_py())
                key = class_key(found)
                if len(found) and key not in seen:
                    seen.add(key)
                    for column, value in zip((terms, flags, rare), index_terms(found, common)):
                        column.append(value)
                    keys.append(key)
                    sizes.append(len(found))
            if keys:
                each = [len(x) for x in terms]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(terms).view(np.int64)), pa.array(np.repeat(np.array(keys, np.int64), each)),
                    pa.array(np.repeat(np.array(sizes, np.int32), each)), pa.array(np.repeat(np.array(rare, np.int32), each)),
                    pa.array(np.concatenate(flags))], names=["term", "key", "size", "rare", "often"])
    return index


def _shared(batches):
    """Of rows sorted by term, rare shingles and key, those whose term has several keys, with the first as pivot."""
    def several(table):
        term, key = table["term"].to_numpy(), table["key"].to_numpy()
        first = np.flatnonzero(np.r_[True, term[1:] != term[:-1]])
        count = np.diff(np.r_[first, len(term)])
        fresh = np.r_[True, (term[1:] != term[:-1]) | (key[1:] != key[:-1])]
        mixed_keys = np.repeat(np.add.reduceat(fresh.astype(np.int64), first) > 1, count)
        keep = pa.array(fresh & mixed_keys)
        return table.append_column("pivot", pa.array(np.repeat(key[first], count))).filter(keep)

    # A term's rows may span batches: what follows the last full term waits; of
    # a term longer than a batch only the pivot has to be remembered.
    held, pivot = None, None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        if pivot is not None:
            table = pa.concat_tables([pivot, table])
        elif held is not None:
            table = pa.concat_tables([held, table])
        term = table["term"].to_numpy()
        cut = int(np.searchsorted(term, term[-1]))
        if cut:
            out = several(table.slice(0, cut))
            yield from out.to_batches()
            held, pivot = table.slice(cut), None
        elif table.num_rows > 50_000:
            out = several(table)
            first = table.slice(0, 1)
            if pivot is not None:
                out = out.filter(pa.array(out["key"].to_numpy() != first["key"][0].as_py()))
            yield from out.to_batches()
            held, pivot = None, first
        else:
            held, pivot = table, None
    last = pivot if pivot is not None else held
    if last is not None and last.num_rows > 1:
        yield from several(last).to_batches()


def _compare(batches):
    recent = lru_cache(maxsize=64)(shingles)
    for batch in batches:
        distances = []
        for one, other in zip(batch.column(2), batch.column(3)):
            a, b = recent(one.as_py()), recent(other.as_py())
            shared = len(np.intersect1d(a, b, assume_unique=True))
            union = len(a) + len(b) - shared
            distances.append((shared, union))
        shared, union = zip(*distances) if distances else ((), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(shared, pa.int32()),
                                          pa.array(union, pa.int32())], names=["a", "b", "shared", "total"])


def _bound(batches):
    for batch in batches:
        a, b, *sets = (column.to_pylist() for column in batch.columns)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(
            [least_distance(*pair) for pair in zip(*sets)], pa.float64())], names=["a", "b", "least"])


def _named(batches):
    for batch in batches:
        keys = [class_key(shingles(text.as_py())) for text in batch.column(0)]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), batch.column(0)], names=["key", "text"])


def near_duplicate_groups(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """For every row: doc_id, n_shingles, and component_id, the smallest doc_id reachable by links.

    Texts without words link with nothing.  A row with a null doc_id takes part;
    its component is null only if no member has an id.  Repeated rows come back
    as often as they occur.  Columns besides doc_id and text are not read.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = staged(rows.mapInArrow(
        releasing(_describe), "doc_id long, size long, key long, shingle long, seen long, bits binary"), "shingle-sets")
    members = described.where("key is not null").select("doc_id", F.col("size").alias("n_shingles"), "key")
    # This list only steers the order of shingles; any list gives the same links.
    counted = (described.where("shingle is not null").groupBy("shingle").agg(F.sum("seen").alias("seen"))
               .where(F.col("seen") >= LEAST_SEEN).orderBy(F.desc("seen"), "shingle").limit(MOST_COMMON).select("shingle").toPandas())
    common = np.sort(counted["shingle"].to_numpy(np.int64).view(np.uint64))

    fields = "term long, key long, size int, rare int, often boolean"
    index = (rows.select("text").mapInArrow(releasing(_indexer(common)), fields)
             .repartition("term").sortWithinPartitions("term", "rare", "key"))
    shared = staged(index.mapInArrow(releasing(_shared), f"{fields}, pivot long"), "shared-terms")
    met = shared.select("key").distinct()
    leaders = staged(described.where("key is not null").join(met, "key", "left_semi").groupBy("key")
                     .agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("bits").alias("bits")),
                     "class-bitmaps")

    def bounded(pairs: DataFrame) -> DataFrame:
        """Pairs with a lower bound of their distance."""
        one = leaders.select(F.col("key").alias("a"), F.col("bits").alias("bits_a"), F.col("size").alias("size_a"))
        other = leaders.select(F.col("key").alias("b"), F.col("bits").alias("bits_b"), F.col("size").alias("size_b"))
        full = pairs.join(other, "b").join(one, "a").select("a", "b", "bits_a", "size_a", "bits_b", "size_b")
        return staged(full.mapInArrow(releasing(_bound), "a long, b long, least double"), "bounded")

    reach = 1 - percent / 100 + 1e-9

    def compared(pairs: DataFrame) -> DataFrame:
        """Exact counts of shared and all shingles for pairs that may be similar."""
        pairs = pairs.where(F.col("least") <= reach).select("a", "b")
        keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        ids = leaders.join(keys, "key", "left_semi").select(F.col("doc_id").alias("leader")).distinct()
        texts = staged(rows.join(ids, F.col("doc_id").eqNullSafe(F.col("leader")), "left_semi").select("text").mapInArrow(releasing(_named), "key long, text string")
                       .join(keys, "key", "left_semi").dropDuplicates(["key"]), "compared-texts")
        one = texts.select(F.col("key").alias("a"), F.col("text").alias("text_a"))
        other = texts.select(F.col("key").alias("b"), F.col("text").alias("text_b"))
        full = pairs.join(other, "b").join(one, "a").select("a", "b", "text_a", "text_b")
        return staged(full.mapInArrow(releasing(_compare), "a long, b long, shared int, total int"), "compared")

    similar = 100 * F.col("shared") >= percent * F.col("total")
    first_pairs = bounded(shared.where("key != pivot").select(F.col("pivot").alias("a"), F.col("key").alias("b")).distinct())
    to_pivot = compared(first_pairs)
    links = to_pivot.where(similar).select("a", "b")
    groups = connected_components(links)

    # The distance to the pivot lies between near and far; the pivot itself is done.
    exact = 1 - F.col("shared") / F.col("total")
    distances = first_pairs.join(to_pivot, ["a", "b"], "left").select(
        F.col("a").alias("pivot"), F.col("b").alias("key"), F.coalesce(exact, "least").alias("near"),
        F.coalesce(exact, F.lit(1.0)).alias("far"))
    shared = staged(shared.join(distances, ["pivot", "key"], "left").where("far > 0")
                    .select("term", "key", "size", "rare", "often", "near", "far"), "distances")

    def still_apart() -> DataFrame:
        """Rows of terms that span several components; of terms with the same members, one."""
        placed = (shared.join(groups.withColumnRenamed("node", "key"), "key", "left")
                  .withColumn("root", F.coalesce("root", "key")))
        terms = (placed.groupBy("term").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"),
                                            F.bit_xor(F.xxhash64("key")).alias("members"),
                                            F.sum(F.hash("key")).alias("check"))
                 .where("low < high").groupBy("n", "members", "check").agg(F.min("term").alias("term")))
        return staged(placed.join(terms.select("term"), "term", "left_semi"), "open-terms")

    def pairs_within(rows: DataFrame) -> DataFrame:
        """Pairs within a term and between components that neither sizes nor distances rule out.

        A pair is taken under the first rare term and the first common term that it shares.
        """
        before = Window.partitionBy("key", "often").orderBy("term").rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("earlier", F.collect_list("term").over(before))
        columns = ("key", "size", "rare", "often", "near", "far", "root", "earlier")
        one, other = (rows.select("term", *(F.col(c).alias(f"{c}_{side}") for c in columns)) for side in ("a", "b"))
        common_a, common_b = F.col("size_a") - F.col("rare_a"), F.col("size_b") - F.col("rare_b")
        without_rare = 100 * F.least(common_a, common_b) >= percent * (F.greatest(common_a, common_b) + F.col("rare_a") + F.col("rare_b"))
        return (one.join(other, "term")
                .where((F.col("key_a") < F.col("key_b")) & (F.col("root_a") != F.col("root_b"))
                       & (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
                       & (~F.col("often_a") | without_rare)
                       & (F.col("near_a") - F.col("far_b") <= reach) & (F.col("near_b") - F.col("far_a") <= reach)
                       & ~F.arrays_overlap("earlier_a", "earlier_b"))
                .select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct())

    found = compared(bounded(pairs_within(still_apart()))).where(similar).select("a", "b")
    if not found.isEmpty():
        groups = connected_components(links.unionByName(found))

    ids = members.groupBy("key").agg(F.min("doc_id").alias("least"))
    ids = ids.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    smallest = ids.groupBy("root").agg(F.min("least").alias("component_id"))
    named = ids.join(smallest, "root").select("key", "component_id")
    return (members.join(named, "key")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))
