"""Pack documents into training sequences of several context sizes.

A document is cut into full windows of the longest context; what is left is
routed to the smallest context size (tier) that holds it.  Each tier is packed
from its own pieces, and the gap behind a piece is filled from the shorter
tiers: whole pieces where they fit, else the head of one.  Sequences of one
context size are numbered into step groups that hold equally many tokens, so
that training steps cost the same.

Every task packs its own partition, with a bounded buffer and no shuffle.  At
most one sequence for each task is padded.
"""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.encoding import bare_pieces, piece_encoder

TIERS = (2048, 1024, 512, 256)
STEP_TOKENS = 32_768
BUFFERED_TOKENS = 1 << 20
ROWS_OUT = 2_000

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ("context", pa.int32()), ("step_group", pa.int64()),
])


class TierPacker:
    """Packs pieces ``(doc_id, start, ids, doc_tokens)``; ``rows`` collects the result."""

    def __init__(self, first_id: int, tiers=TIERS, step_tokens: int = STEP_TOKENS):
        self.tiers, self.step_tokens = tiers, step_tokens
        self.next_sequence = self.next_group = first_id
        self.open_groups: dict[int, list[int]] = {}
        self.pools = defaultdict(deque)
        self.waiting = 0
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        longest = self.tiers[0]
        whole = len(ids) - len(ids) % longest
        for start in range(0, whole, longest):
            self._emit([(doc_id, start, ids[start:start + longest], len(ids))], longest)
        self._route((doc_id, whole, ids[whole:], len(ids)))
        if self.waiting >= BUFFERED_TOKENS:
            self.pack()

    def _route(self, piece) -> None:
        if len(piece[2]):
            self.pools[min(t for t in self.tiers if t >= len(piece[2]))].append(piece)
            self.waiting += len(piece[2])

    def _take(self, tier: int):
        piece = self.pools[tier].popleft()
        self.waiting -= len(piece[2])
        return piece

    def _filler(self, room: int):
        """A piece of at most ``room`` tokens: a whole one if the next of some tier fits, else a head."""
        filled = [t for t in self.tiers if self.pools[t]]
        for tier in filled:
            if len(self.pools[tier][0][2]) <= room:
                return self._take(tier)
        if not filled:
            return None
        doc_id, start, ids, total = self._take(filled[-1])
        self._route((doc_id, start + room, ids[room:], total))
        return doc_id, start, ids[:room], total

    def pack(self) -> None:
        """Pack what waits; a last, unfilled sequence goes back to wait."""
        for tier in self.tiers:
            while self.pools[tier]:
                members, room = [self._take(tier)], tier
                room -= len(members[0][2])
                while room and (piece := self._filler(room)):
                    members.append(piece)
                    room -= len(piece[2])
                if room:
                    for piece in members:
                        self._route(piece)
                    return
                self._emit(members, tier)

    def finish(self) -> None:
        """Pack all that waits: full shorter contexts first, then one sequence with padding."""
        self.pack()
        rest = [self._take(t) for t in self.tiers for _ in range(len(self.pools[t]))]
        left = sum(len(piece[2]) for piece in rest)
        for tier in self.tiers:
            while left >= tier or left and tier == self.tiers[-1]:
                members, room = [], min(tier, left)
                left -= room
                while room:
                    doc_id, start, ids, total = rest.pop(0)
                    members.append((doc_id, start, ids[:room], total))
                    if len(ids) > room:
                        rest.insert(0, (doc_id, start + room, ids[room:], total))
                    room -= len(members[-1][2])
                self._emit(members, tier)

    def _emit(self, members, tier: int) -> None:
        group = self.open_groups.get(tier)
        if not group or group[1] + tier > self.step_tokens:
            group = self.open_groups[tier] = [self.next_group, 0]
            self.next_group += 1
        group[1] += tier
        offset = 0
        for doc_id, start, ids, total in members:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), total, self.next_sequence, offset, tier,
                              group[0]))
            offset += len(ids)
        self.next_sequence += 1


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """One row for each piece of a document in a sequence, with its ids.

    ``ids`` holds little-endian unsigned 32-bit ids.  A null or empty text is
    its end id alone; a null doc_id stays null; repeated rows are packed as
    often as they occur; an empty table gives no rows.  Other columns are not
    read.  ``context`` is the sequence's size class.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches):
        encoder = piece_encoder(tokenizer_file, bare_pieces)
        packer = TierPacker(TaskContext.get().partitionId() << 36)

        def ready(least: int):
            while len(packer.rows) >= least:
                rows, packer.rows = packer.rows[:ROWS_OUT], packer.rows[ROWS_OUT:]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, np.frombuffer(encoder.text_ids(text.as_py()) + end, dtype="<u4"))
                yield from ready(ROWS_OUT)
        packer.finish()
        yield from ready(1)

    schema = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
              "context int, step_group long")
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, schema)
