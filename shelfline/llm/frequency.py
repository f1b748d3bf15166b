"""How often hashed items occur in all documents, in one array of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfline.llm.textscan import text_slices

PART = 1 << 12  # cells that travel together


def cell_levels(documents: DataFrame, items: Callable[[np.ndarray, np.ndarray], np.ndarray], bits: int) -> np.ndarray:
    """Per hash cell, a number that grows by 2 each time its items occur twice as often (once: 1, never: 0).

    ``items`` gives the hashes of the items in the bytes and text starts of some documents; their highest
    ``bits`` name the cell. Every document counts. However many there are, a task holds one counter per
    cell and the driver gets one byte.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch, "text"):
                total += np.bincount((items(data, offsets) >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
        parts = total.reshape(-1, PART)
        used = np.flatnonzero(parts.any(1))
        # The narrowest numbers that hold a part's counts; their width follows from its length.
        packed = [parts[i].astype(np.min_scalar_type(parts[i].max())).tobytes() for i in used]
        yield pa.record_batch([pa.array(used), pa.array(packed, pa.binary())], names=["part", "counts"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                total[part] = total.get(part, 0) + np.frombuffer(counts, f"u{len(counts) // PART}").astype(np.int64)
        levels = [np.where(n > 0, 2 * np.log2(np.maximum(n, 1)) + 1, 0).astype(np.uint8).tobytes() for n in total.values()]
        yield pa.record_batch([pa.array(list(total), pa.int64()), pa.array(levels, pa.binary())], names=["part", "levels"])

    counts = documents.select("text").mapInArrow(counted, "part long, counts binary").repartition("part")
    levels = np.zeros(((1 << bits) // PART, PART), np.uint8)
    for row in counts.mapInArrow(summed, "part long, levels binary").collect():
        levels[row.part] = np.frombuffer(row.levels, np.uint8)
    return levels.ravel()
