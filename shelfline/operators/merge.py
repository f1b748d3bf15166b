"""Merges into the warehouse tables: upserts with audit stamps, load statistics and cascades.

Parquet has no MERGE, so an upsert is one full outer join of the stored table with the batch on the
key, with a presence flag on each side. Both sides hold one row per key, so the join cannot explode
and no key is hot. The merged frame is written as a new table version (see ``sources.tables``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.spec import PRODUCTS, TableSpec


def clock_literal(clock: str | dt.datetime) -> Column:
    """The load clock as a TIMESTAMP_NTZ literal: one value for a whole load, injectable for tests."""
    if isinstance(clock, dt.datetime):
        clock = clock.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(clock)).cast("timestamp_ntz")


def upsert(
    target: DataFrame,
    batch: DataFrame,
    spec: TableSpec,
    clock,
    insert_clock: str | None = None,
) -> DataFrame:
    """The table after merging ``batch`` (typed, one row per key) into ``target`` on ``spec.key``.

    New keys insert; matched keys take every batch value, NULLs included; stored rows the batch
    does not mention are unchanged. ``updated_at`` is the clock for every batch row. ``created_at``
    keeps the stored value for matched keys; on insert it is the clock, or the batch's own value when
    ``spec.created_from_batch``. The extra column ``_change`` is 'insert', 'update' or NULL (untouched).

    ``clock`` is one load clock, or the name of a batch column holding each row's clock (a replay
    of many loads at once); ``insert_clock`` optionally names the batch column that holds the clock
    of the load that first inserted the key.
    """
    key = spec.key
    extra = [c for c in (clock, insert_clock) if isinstance(c, str) and c in batch.columns]
    now = F.col(f"b.{clock}") if clock in extra else clock_literal(clock)
    first = F.col(f"b.{insert_clock}") if insert_clock in extra else now
    t = target.select(*spec.names, F.lit(True).alias("_in_table"))
    b = batch.select(*spec.batch_names, *extra, F.lit(True).alias("_in_batch"))
    j = t.alias("t").join(b.alias("b"), on=key, how="full")
    in_t, in_b = F.col("_in_table").isNotNull(), F.col("_in_batch").isNotNull()
    out = []
    for name in spec.names:
        if name == key:
            out.append(F.col(key))
        elif name == "updated_at":
            out.append(F.when(in_b, now).otherwise(F.col("t.updated_at")).alias(name))
        elif name == "created_at":
            inserted = F.col("b.created_at") if spec.created_from_batch else first
            out.append(F.when(in_t, F.col("t.created_at")).otherwise(inserted).alias(name))
        else:
            out.append(F.when(in_b, F.col(f"b.{name}")).otherwise(F.col(f"t.{name}")).alias(name))
    change = F.when(in_b & ~in_t, F.lit("insert")).when(in_b, F.lit("update"))
    return j.select(*out, change.alias("_change"))


def stamp_audit(batch: DataFrame, stored: DataFrame, spec: TableSpec, clock) -> DataFrame:
    """``(table_name, key, created_at, updated_at)`` per batch key, as the upsert will stamp them."""
    now = clock_literal(clock)
    key = spec.key
    if spec.created_from_batch:
        created = F.col("created_at")
        keyed = batch.select(key, "created_at")
    else:
        known = stored.select(key, F.col("created_at").alias("_stored_created"), F.lit(True).alias("_known"))
        keyed = batch.select(key).join(known, key, "left")
        created = F.when(F.coalesce(F.col("_known"), F.lit(False)), F.col("_stored_created")).otherwise(now)
    return keyed.select(
        F.lit(spec.name).alias("table_name"),
        F.col(key).alias("key"),
        created.alias("created_at"),
        now.alias("updated_at"),
    )


def cascade_delete(
    stores: DataFrame, products: DataFrame, store_ids: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove the stores in ``store_ids`` and every product of theirs.

    Returns ``(stores_after, products_after, removed)``; ``removed`` has one row per removed row:
    ``table_name, row_key, store_id``. The delete set is reduced to distinct ids first.
    """
    doomed = store_ids.select("store_id").where(F.col("store_id").isNotNull()).distinct()
    stores_after = stores.join(doomed, "store_id", "left_anti")
    products_after = products.join(doomed, "store_id", "left_anti")
    removed = stores.join(doomed, "store_id", "left_semi").select(
        F.lit("stores").alias("table_name"), F.col("store_id").alias("row_key"), "store_id"
    ).unionByName(
        products.join(doomed, "store_id", "left_semi").select(
            F.lit("products").alias("table_name"), F.col("id").alias("row_key"), "store_id"
        )
    )
    return stores_after, products_after, removed


def apply_rekeys(
    stores: DataFrame, products: DataFrame, final_ids: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Move stores to their final ids and carry the move to their products.

    ``final_ids`` holds ``store_id, final_store_id`` for stores that move (see ``resolve_rekeys``).
    Returns ``(stores_after, products_after, changed)``; ``changed`` has one row per changed row:
    ``table_name, row_key, old_store_id, new_store_id``.
    """
    moves = final_ids.select("store_id", "final_store_id")
    s = stores.join(moves, "store_id", "left")
    stores_after = s.withColumn("store_id", F.coalesce("final_store_id", "store_id")).drop("final_store_id")
    p = products.join(moves, "store_id", "left")
    products_after = p.withColumn("store_id", F.coalesce("final_store_id", "store_id")).drop("final_store_id")
    changed = (
        stores.join(moves, "store_id")
        .select(
            F.lit("stores").alias("table_name"),
            F.col("store_id").alias("row_key"),
            F.col("store_id").alias("old_store_id"),
            F.col("final_store_id").alias("new_store_id"),
        )
        .unionByName(
            products.join(moves, "store_id").select(
                F.lit("products").alias("table_name"),
                F.col("id").alias("row_key"),
                F.col("store_id").alias("old_store_id"),
                F.col("final_store_id").alias("new_store_id"),
            )
        )
    )
    return stores_after.select(*stores.columns), products_after.select(*products.columns), changed


def change_capture(batch: DataFrame, stored: DataFrame, spec: TableSpec = PRODUCTS) -> DataFrame:
    """Per batch key: 'insert', 'update' (naming the changed columns, sorted) or 'unchanged'.

    Columns compared are all but the key and the audit columns; NULL equals NULL.
    """
    key = spec.key
    compared = [n for n in spec.names if n not in (key, "created_at", "updated_at")]
    b = batch.select(key, *compared).alias("b")
    s = stored.select(key, *compared).withColumn("_stored", F.lit(True)).alias("s")
    j = b.join(s, key, "left")
    diffs = F.array(*[F.when(~F.col(f"b.{c}").eqNullSafe(F.col(f"s.{c}")), F.lit(c)) for c in sorted(compared)])
    changed = F.filter(diffs, lambda x: x.isNotNull())
    is_new = F.col("_stored").isNull()
    return j.select(
        F.col(key).alias(key),
        F.when(is_new, F.lit("insert")).when(F.size(changed) > 0, F.lit("update")).otherwise(F.lit("unchanged")).alias("change"),
        F.when(is_new, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )


def changed_rows(before: DataFrame, after: DataFrame, spec: TableSpec, name: str) -> DataFrame:
    """Rows of ``before`` that ``after`` lacks ('removed') or holds with other values ('restored').

    ``table_name, row_key, change`` and the new ``name``, ``created_at`` and ``updated_at``, NULL for removed rows.
    """
    state = F.struct(*spec.names)
    old, new = before.select(spec.key, state.alias("old")), after.select(spec.key, state.alias("new"))
    changed = old.join(new, spec.key, "left").where(~F.col("old").eqNullSafe(F.col("new")))
    return changed.select(
        F.lit(spec.name).alias("table_name"),
        F.col(spec.key).alias("row_key"),
        F.when(F.col("new").isNull(), "removed").otherwise("restored").alias("change"),
        F.col(f"new.{name}").alias("name"),
        "new.created_at",
        "new.updated_at",
    )


def _micros_of_day(t: Column) -> Column:
    return (
        F.hour(t).cast("bigint") * 3_600_000_000
        + F.minute(t).cast("bigint") * 60_000_000
        + F.second(t).cast("bigint") * 1_000_000
        + F.date_format(t, "SSSSSS").cast("bigint")
    )


def seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` on wall clocks, with no time zone involved."""
    micros = F.datediff(F.to_date(later), F.to_date(earlier)).cast("bigint") * 86_400_000_000 + (
        _micros_of_day(later) - _micros_of_day(earlier)
    )
    return (micros / 1_000_000).cast("bigint")


def stale_overwrites(batch: DataFrame, stored: DataFrame, key: str = "id") -> DataFrame:
    """Batch rows whose crawl is older than the stored one, which a last-load-wins merge would apply."""
    s = stored.select(key, F.col("crawled_at").alias("stored_crawled_at"))
    b = batch.select(key, F.col("crawled_at").alias("batch_crawled_at"))
    return (
        b.join(s, key)
        .where(F.col("batch_crawled_at") < F.col("stored_crawled_at"))
        .select(
            key,
            "stored_crawled_at",
            "batch_crawled_at",
            seconds_between(F.col("batch_crawled_at"), F.col("stored_crawled_at")).alias("lag_seconds"),
        )
    )
