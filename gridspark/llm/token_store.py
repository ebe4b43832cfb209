"""Store a corpus as token ids, compressed with a grammar (Re-Pair).

Documents are written in ascending doc_id order.  Each shard repeatedly
replaces its frequent pairs of neighbouring ids by new ids (nonterminals) and
keeps their rules and expansion lengths.  Pairs never span two documents, so
one document can be decoded without its neighbours.

A shard file holds NumPy arrays one after another: rules (left and right id),
the first nonterminal of each replacement round, expansion lengths, doc ids,
flags of null doc ids, token starts, places in the sequence, the sequence.
"""

from __future__ import annotations

import io
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.llm.encoding import piece_encoder, spaced_pieces
from gridspark.llm.storage import open_input, open_output, shared_url, staged

SHARD_TOKENS = 4 << 20
ROUNDS = 4
PAIRS_A_ROUND = 2_048
LEAST_COUNT = 16
HASH_BITS = 18
BREAK = np.uint32(0xFFFFFFFF)  # stands for a document's end id within a sequence


def frequent_pairs(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent pairs, and each place where one occurs with the pair's number there."""
    slot = sequence[:-1] * np.uint32(2654435761)
    slot ^= sequence[1:] * np.uint32(2246822519)
    slot >>= np.uint32(32 - HASH_BITS)
    slot = slot.astype(np.intp)
    ends = np.flatnonzero(sequence == BREAK)
    slot[ends[ends < len(slot)]] = 0
    slot[ends[ends > 0] - 1] = 0
    counts = np.bincount(slot, minlength=1 << HASH_BITS)
    counts[0] = 0
    least = max(LEAST_COUNT, np.partition(counts, -PAIRS_A_ROUND)[-PAIRS_A_ROUND])
    used = np.flatnonzero(counts >= least)
    order = np.full(1 << HASH_BITS, -1, np.int32)
    order[used] = np.arange(len(used))
    number = order.take(slot, mode="clip")
    places = np.flatnonzero(number >= 0)
    number = number.take(places)
    keys = sequence.take(places).astype(np.uint64)
    keys <<= np.uint64(32)
    keys |= sequence.take(places + 1)
    # Most slots hold one pair only, which needs no sorting.
    one = np.zeros(len(used), np.uint64)
    one[number] = keys
    others = np.flatnonzero(one.take(number) != keys)
    more, number_of_others = np.unique(keys[others], return_inverse=True)
    number[others] = number_of_others + len(used)
    counts = np.bincount(number, minlength=len(used) + len(more))
    often = counts >= LEAST_COUNT
    kept = np.flatnonzero(often.take(number))
    return np.concatenate([one, more])[often], places.take(kept), (np.cumsum(often) - 1).take(number.take(kept))


def compress(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortened sequence, its rules as rows of left and right id, and each round's first nonterminal."""
    ids = sequence[sequence != BREAK]
    free = int(ids.max()) + 1 if len(ids) else 0
    firsts, rules = [free], [np.empty((0, 2), np.uint32)]
    for _ in range(ROUNDS):
        if len(sequence) < 2:
            break
        pairs, places, number = frequent_pairs(sequence)
        if not len(pairs):
            break
        # Where pairs overlap, every second one from the left is replaced.
        order = np.arange(len(places))
        run = np.maximum.accumulate(np.where(np.diff(places, prepend=-2) != 1, order, 0))
        chosen = (order - run) % 2 == 0
        sequence = sequence.copy()
        sequence[places[chosen]] = number[chosen] + free
        keep = np.ones(len(sequence), bool)
        keep[places[chosen] + 1] = False
        sequence = sequence[keep]
        rules.append(np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        free += len(pairs)
        firsts.append(free)
    return sequence, np.concatenate(rules), np.array(firsts, np.uint32)


def expand(sequence: np.ndarray, rules: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Undo ``compress``, the last round first."""
    for first in firsts[:-1][::-1]:
        known = (sequence >= first) & (sequence != BREAK)
        at = np.cumsum(known + 1) - 1
        rule = rules[sequence[known] - firsts[0]]
        longer = np.empty(int(at[-1]) + 1 if len(at) else 0, np.uint32)
        longer[at] = sequence
        longer[at[known] - 1], longer[at[known]] = rule[:, 0], rule[:, 1]
        sequence = longer
    return sequence


def expansion_lengths(rules: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """How many ids each nonterminal stands for."""
    lengths = np.ones(len(rules), np.int64)
    for low, high in zip(firsts[:-1].astype(int) - int(firsts[0]), firsts[1:].astype(int) - int(firsts[0])):
        sides = rules[low:high].astype(np.int64) - int(firsts[0])
        lengths[low:high] = np.where(sides >= 0, lengths[np.maximum(sides, 0)], 1).sum(axis=1)
    return lengths


@dataclass
class TokenShard:
    """One shard file in memory, still compressed."""

    rules: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    doc_ids: np.ndarray
    null_ids: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    sequence: np.ndarray

    @classmethod
    def build(cls, doc_ids: list, texts_ids: list[bytes]) -> TokenShard:
        """From each document's ids without its end id."""
        mark = BREAK.tobytes()
        sequence, rules, firsts = compress(np.frombuffer(b"".join(x + mark for x in texts_ids), np.uint32))
        ends = np.flatnonzero(sequence == BREAK) + 1
        sizes = np.array([len(x) // 4 + 1 for x in texts_ids], np.int64)
        return cls(rules, firsts, expansion_lengths(rules, firsts),
                   np.array([x or 0 for x in doc_ids], np.int64), np.array([x is None for x in doc_ids], bool),
                   np.concatenate([[0], np.cumsum(sizes)]), np.concatenate([[0], ends]).astype(np.int64), sequence)

    def write(self, url: str) -> None:
        buffer = io.BytesIO()
        for part in vars(self).values():
            np.save(buffer, part)
        with open_output(url) as out:
            out.write(buffer.getbuffer())

    @classmethod
    def read(cls, url: str) -> TokenShard:
        with open_input(url) as source:
            buffer = io.BytesIO(source.read())
        return cls(*(np.load(buffer) for _ in cls.__dataclass_fields__))

    def documents(self, first: int, last: int, end_id: int) -> np.ndarray:
        """The ids of documents ``first`` to ``last - 1``, end ids included."""
        part = self.sequence[self.places[first]:self.places[last]]
        ids = expand(part, self.rules, self.firsts)
        return np.where(ids == BREAK, np.uint32(end_id), ids)


def write_token_shards(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every text, write shards in doc_id order; one row for each shard file.

    A null text counts as empty.  Rows with a null doc_id come first; repeated
    doc_ids follow each other in text order.  Files of failed task attempts are
    not listed.
    """
    folder = shared_url(documents, "tokens")

    def write(batches):
        encoder = piece_encoder(tokenizer_file, spaced_pieces)
        partition, number, doc_ids, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def flush():
            url = f"{folder}/{partition:06d}-{number:04d}-{uuid.uuid4().hex[:8]}.tokens"
            TokenShard.build(doc_ids, held).write(url)
            return pa.RecordBatch.from_pydict({
                "partition": pa.array([partition], pa.int32()), "number": pa.array([number], pa.int32()),
                "url": [url], "tokens": [size], "documents": [len(held)]})

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                held.append(encoder.text_ids(text.as_py()))
                size += len(held[-1]) // 4 + 1
                if size >= SHARD_TOKENS:
                    yield flush()
                    number, doc_ids, held, size = number + 1, [], [], 0
        if held:
            yield flush()

    ordered = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return staged(ordered.mapInArrow(
        write, "partition int, number int, url string, tokens long, documents long"), "token-shards")


def read_token_shards(shards: DataFrame, end_id: int = 0) -> DataFrame:
    """Decode shard files: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` holds little-endian unsigned 32-bit ids with the end id last.
    """
    def read(batches):
        for batch in batches:
            for url, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shard = TokenShard.read(url)
                for first in range(0, len(shard.doc_ids), 500):
                    last = min(first + 500, len(shard.doc_ids))
                    ids = shard.documents(first, last, end_id)
                    cuts = shard.starts[first:last + 1] - shard.starts[first]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(shard.doc_ids[first:last], mask=shard.null_ids[first:last]),
                        "start": before + shard.starts[first:last],
                        "n_tokens": np.diff(cuts),
                        "ids": pa.array([ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})

    # The window runs over one row for each shard, not over documents.
    before = F.sum("tokens").over(Window.orderBy("partition", "number").rowsBetween(
        Window.unboundedPreceding, -1))
    placed = shards.select("url", F.coalesce(before, F.lit(0)).alias("before"))
    return (placed.repartition(max(1, shards.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
