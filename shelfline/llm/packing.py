"""Packing documents into training sequences by minimum bin slack.

A document's token ids are cut into whole windows and a remainder. Remainders wait by length. For
each window, a subset-sum bitset over the waiting lengths finds the multiset that fills it closest
to capacity, always with the longest one; its counts come from walking the bitset back, and the
same multiset is used as long as the waiting pieces last. A gap that no multiset fills is filled by
cutting a waiting piece, so only the last sequence of a partition has padding.

Every task packs its own partition in bounded memory: nothing is shuffled, and a lost task repeats.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shelfline.llm.bpe import encoder

WAITING_WINDOWS = 4096  # waiting remainders, in windows of tokens, before a task packs them


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` best, the longest one among them."""
    longest = max(counts)
    reach, steps = 1 << longest, []  # bit n: n tokens can be filled
    within = (1 << capacity + 1) - 1
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length] - (length == longest), (capacity - longest) // length)):
            grown = (reach | reach << length) & within
            if grown == reach or reach >> capacity:
                break
            steps.append((length, reach))
            reach = grown
    fill, chosen = reach.bit_length() - 1, defaultdict(int, {longest: 1})
    for length, before in reversed(steps):
        if not before >> fill & 1:
            chosen[length] += 1
            fill -= length
    return dict(chosen)


class Packer:
    """Waiting pieces ``(doc_id, start, ids, doc_tokens)`` and the sequences made of them."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.tokens = 0
        self.rows: list[tuple] = []

    def add(self, piece: tuple) -> None:
        length = len(piece[2]) // 4
        self.waiting[length].append(piece)
        self.tokens += length

    def take(self, length: int) -> tuple:
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length]
        self.tokens -= length
        return piece

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            length = len(ids) // 4
            self.rows.append((doc_id, start, length, doc_tokens, self.sequence, offset, ids))
            offset += length
        self.sequence += 1

    def pack(self, last: bool = False) -> None:
        """Fill windows while the waiting tokens allow it; at the end also the one that stays short."""
        while self.waiting and (last or self.tokens >= self.capacity):
            counts = {n: len(p) for n, p in self.waiting.items()}
            chosen = fullest(counts, self.capacity)
            gap = self.capacity - sum(n * k for n, k in chosen.items())
            for _ in range(1 if gap else min(counts[n] // k for n, k in chosen.items())):
                pieces = [self.take(n) for n, k in chosen.items() for _ in range(k)]
                if gap and self.waiting:  # all that wait are longer than the gap
                    doc_id, start, ids, doc_tokens = self.take(min(self.waiting))
                    pieces.append((doc_id, start, ids[: 4 * gap], doc_tokens))
                    self.add((doc_id, start + gap, ids[4 * gap :], doc_tokens))
                self.emit(pieces)

    def drain(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.record_batch([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(PACKED)], schema=PACKED)


PACKED = pa.schema(
    [(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())]
)


def pack_documents(documents: DataFrame, definition: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    Each document is encoded and closed with ``end_id``, so an empty or null text is one token.
    ``start`` counts the document's ids before the piece, ``offset`` those before it in its
    sequence; ``ids`` holds little-endian unsigned 32-bit numbers. Documents up to ``capacity``
    stay whole unless a gap is left that no waiting piece fits.
    """
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(definition)
        packer = Packer(capacity, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = coder.encode(text.as_py() or "") + end
                total = len(ids) // 4
                whole = total - total % capacity
                for start in range(0, whole, capacity):
                    packer.emit([(doc_id, start, ids[4 * start : 4 * (start + capacity)], total)])
                if whole < total:
                    packer.add((doc_id, whole, ids[4 * whole :], total))
                if packer.tokens > WAITING_WINDOWS * capacity:
                    packer.pack()
                if len(packer.rows) > 2 * WAITING_WINDOWS:
                    yield packer.drain()
            coder.forget()
        packer.pack(last=True)
        yield packer.drain()

    return documents.select("doc_id", "text").mapInArrow(
        packed, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
