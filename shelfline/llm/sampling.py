"""Which rows models learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARES = 1_000_000


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document belongs to the quarter that models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 4 == 2, F.lit(False))


def about(rows: DataFrame, most: int, total: int, key: str = "doc_id") -> DataFrame:
    """All rows, or an even choice by the hash of ``key`` of about ``most`` where there are more."""
    if total <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(key), F.lit(SHARES)) < int(SHARES * most / total))
