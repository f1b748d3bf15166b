"""Keep the first record per key in source order.

The first row wins whole (NULLs included) and NULL keys form one group. The winner is the minimum of
``struct(order..., payload...)`` per key, a plain aggregate: each map task already reduces its rows
to one per key before the shuffle, so a key holding a third of all rows costs one row per task in
the exchange, and the result never depends on partitioning. Rows that tie on the order columns are
copies, so the tie-break among them is irrelevant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.spec import ORDER_COLUMNS


def first_row_per_key(
    df: DataFrame,
    keys: Sequence[str] | str,
    order: Sequence[str] = ORDER_COLUMNS,
) -> DataFrame:
    """One row per distinct key value: the row that comes first by ``order``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = list(order)
    order = [c for c in order if c not in keys]
    payload = [c for c in df.columns if c not in keys and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order + payload])).alias("_first")
    return df.groupBy(*keys).agg(first).select(
        *[F.col(k) for k in keys], *[F.col(f"_first.{c}").alias(c) for c in order + payload]
    ).select(*df.columns)
