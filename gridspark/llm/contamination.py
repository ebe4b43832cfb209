"""Find benchmark passages in a corpus with a positional inverted index.

The rarest words of each benchmark passage are its search terms.  The index
stores, for each such word, where it stands in which text.  Shifting every
place by the word's place in the benchmark item lines exact copies up at one
offset, so intersecting the shifted lists finds them; the words between are
then compared.  Search words that stand within a few places of their expected
distance count as a proximity match.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.storage import releasing, staged

WINDOW = 13
ANCHORS = 2
SLOP = 5
BLOCK_BYTES = 32 << 20

# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))


def words(text: str | None) -> list[bytes]:
    return text.encode("utf-8").translate(WORD_BYTES).split() if text else []


def search_terms(item: list[bytes], counts: dict[bytes, int], window: int = WINDOW) -> set[int]:
    """Places of the rarest words of every window of an item."""
    width = min(window, len(item))
    rank = sorted(range(len(item)), key=lambda i: (counts.get(item[i], 0), i))
    order = {place: r for r, place in enumerate(rank)}
    chosen: set[int] = set()
    for start in range(len(item) - width + 1):
        chosen.update(sorted(range(start, start + width), key=order.__getitem__)[:ANCHORS])
    return chosen


def covered_words(text: list[bytes], item: list[bytes], offsets: list[int], window: int = WINDOW) -> set[int]:
    """Places in ``text`` inside a full window of ``item`` that starts at one of the offsets."""
    width, hit = min(window, len(item)), set()
    for offset in offsets:
        run = 0
        for i in range(max(0, -offset), min(len(item), len(text) - offset)):
            run = run + 1 if item[i] == text[i + offset] else 0
            if run >= width:
                hit.update(range(i + offset - run + 1 if run == width else i + offset, i + offset + 1))
    return hit


def _word_counts(vocabulary: frozenset[bytes]):
    """Word counts of texts, and for each task how many texts hold each benchmark word."""
    def count(batches):
        seen: Counter = Counter()
        names = ["doc_id", "text_key", "n_words", "word", "texts"]
        for batch in batches:
            sizes = []
            for text in batch.column(2):
                found = words(text.as_py())
                sizes.append(len(found))
                seen.update(vocabulary.intersection(found))
            rows = len(sizes)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                                              pa.nulls(rows, pa.binary()), pa.nulls(rows, pa.int64())], names=names)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(seen), pa.int64())] * 3 + [
            pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=names)
    return count


def _postings(terms: frozenset[bytes]):
    def post(batches):
        for batch in batches:
            keys, found_terms, places = [], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = words(text.as_py())
                here: dict[bytes, list[int]] = {}
                if not terms.isdisjoint(found):
                    for i, word in enumerate(found):
                        if word in terms:
                            here.setdefault(word, []).append(i)
                keys += [key] * len(here)
                found_terms += here
                places += here.values()
            yield pa.RecordBatch.from_arrays([pa.array(found_terms, pa.binary()), pa.array(keys, pa.int64()),
                                              pa.array(places, pa.list_(pa.int32()))], names=["word", "text_key", "places"])
    return post


def _verify(batches):
    for batch in batches:
        keys, hits, items = [], [], []
        for key, text, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            place = words(text.as_py())
            hit, held = set(), []
            for match in found.as_py():
                covered = covered_words(place, words(match["item"]), match["offsets"])
                if covered:
                    hit |= covered
                    held.append(match["item_id"])
            keys.append(key)
            hits.append(len(hit))
            items.append(sorted(set(held)))
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(hits, pa.int64()),
                                          pa.array(items, pa.list_(pa.string()))], names=["text_key", "n_hit", "items"])


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every document: doc_id, n_words, n_hit, items and near_items.

    ``n_hit`` counts words inside a window of 13 words that a benchmark item
    also has in a row (all of an item with fewer); ``items`` lists those items'
    ids as sorted strings, ``near_items`` also those with a proximity match.
    Null and empty texts have no words and no matches; items without words match
    nothing.  Repeated rows come back as often as they occur.  The benchmark's
    words are sent to the tasks in blocks of bounded size.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string")).alias("text_key"),
                             F.col("text").cast("string"))
    items = (benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string").alias("item"))
             .where("item_id is not null and item is not null").distinct())
    size = items.agg(F.sum(F.octet_length("item"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    sizes, aligned = None, None
    for block in range(blocks):
        rows = items.where(F.pmod(F.hash("item_id"), F.lit(blocks)) == block).collect()  # at most about BLOCK_BYTES
        split = [(row["item_id"], words(row["item"])) for row in rows]
        counted = staged(texts.mapInArrow(
            releasing(_word_counts(frozenset(w for _, item in split for w in item))),
            "doc_id long, text_key long, n_words long, word binary, texts long"), "word-counts")
        sizes = sizes or counted.where("n_words is not null").select("doc_id", "text_key", "n_words")
        counts = {bytes(r["word"]): r["n"] for r in counted.where("word is not null").groupBy("word")
                  .agg(F.sum("texts").alias("n")).collect()}
        sought = [(item[i], item_id, i, min(ANCHORS, len(item))) for item_id, item in split
                  for i in sorted(search_terms(item, counts)) if item[i] in counts]
        if not sought:
            continue
        index = staged(texts.select("text_key", "text").mapInArrow(
            releasing(_postings(frozenset(word for word, *_ in sought))), "word binary, text_key long, places array<int>"), "postings")
        terms = documents.sparkSession.createDataFrame(
            sought, "word binary, item_id string, item_place int, least int")
        shifted = (index.join(terms, "word").select("text_key", "item_id", "least", "item_place",
                                                    F.explode("places").alias("place"))
                   .select("text_key", "item_id", "least",
                           F.struct((F.col("place") - F.col("item_place")).alias("offset"), "item_place").alias("at")))
        found = shifted.groupBy("text_key", "item_id").agg(
            F.max("least").alias("least"), F.sort_array(F.collect_set("at")).alias("at"))
        found = found.where(F.size("at") >= F.col("least"))
        aligned = found if aligned is None else aligned.unionByName(found)

    none = F.array().cast("array<string>")
    if aligned is None:
        return sizes.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), none.alias("items"),
                            none.alias("near_items"))
    # Neighbours in offset order: at the same offset they are two search terms of an exact match.
    steps = F.zip_with(F.expr("slice(at, 1, size(at) - 1)"), F.expr("slice(at, 2, size(at) - 1)"), lambda a, b: F.struct(
        a["offset"].alias("offset"), (b["offset"] - a["offset"]).alias("gap"),
        (a["item_place"] != b["item_place"]).alias("differ")))
    aligned = staged(
        aligned.withColumn("steps", steps)
        .select("text_key", "item_id",
                F.when(F.col("least") < ANCHORS, F.transform("at", lambda x: x["offset"])).otherwise(
                    F.array_distinct(F.transform(F.filter("steps", lambda s: s["gap"] == 0), lambda s: s["offset"])))
                .alias("offsets"),
                ((F.col("least") < ANCHORS) | F.exists("steps", lambda s: s["differ"] & (s["gap"] <= SLOP))).alias("near"))
        .where("near"), "aligned")
    near = aligned.groupBy("text_key").agg(F.sort_array(F.collect_set("item_id")).alias("near_items"))
    candidates = (aligned.where(F.size("offsets") > 0).join(items, "item_id").groupBy("text_key")
                  .agg(F.collect_list(F.struct("item_id", "item", "offsets")).alias("found")))
    exact = (texts.select("text_key", "text").join(candidates, "text_key").select("text_key", "text", "found")
             .mapInArrow(releasing(_verify), "text_key long, n_hit long, items array<string>").dropDuplicates(["text_key"]))
    return (sizes.join(exact, "text_key", "left").join(near, "text_key", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items")))
