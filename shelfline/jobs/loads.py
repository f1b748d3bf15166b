"""Loads, merges and table changes on the warehouse tables.

Jobs that write take an optional ``out_dir``; by default they write under a fresh folder of the
session's checkpoint directory. The input tables are never modified: the first published version
of each warehouse table is written next to them, and the inputs stay the starting point.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.constraints import cast_to_target
from shelfline.operators.graph import rekey_conflicts, resolve_rekeys
from shelfline.operators.merge import apply_rekeys, cascade_delete, change_capture, changed_rows, stale_overwrites, stamp_audit
from shelfline.operators.normalize import clean_products, clean_stores, day_batch
from shelfline.operators.reports import validation_report
from shelfline.plans.history import daily_inventory, lost_prices, product_versions, quarantine_days, with_prices
from shelfline.plans.loads import Warehouse, load_batch, load_parent_then_child, merge_table, stats_frame
from shelfline.plans.replay import DailyBatches, replay_days, tables_after
from shelfline.session import job_dir
from shelfline.sources.catalog import create_table, default_value
from shelfline.sources.files import read_feed_files
from shelfline.sources.tables import read_table
from shelfline.spec import PRODUCTS, STORES

log = logging.getLogger(__name__)

DEFAULT_DAY = "2026-01-20"
DEFAULT_CLOCK = "2026-03-01 00:00:00"


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _warehouse(spark: SparkSession, tables_dir: str, job: str, out_dir: str | None) -> Warehouse:
    return Warehouse.open(
        spark, out_dir or job_dir(spark, job), _path(tables_dir, "stores_current"), _path(tables_dir, "products_current")
    )


def _day_feed(spark: SparkSession, tables_dir: str, day: str) -> DataFrame:
    return day_batch(read_table(spark, tables_dir, "listing_feed"), day)


def feed_to_warehouse_daily_load(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, clock: str = DEFAULT_CLOCK, out_dir: str | None = None
) -> DataFrame:
    """Load one landing day: split, deduplicate, clean, check, upsert stores then products, validate.

    A violation anywhere in the day's batch fails the job (naming rule and column) before any write.
    Returns the load statistics of both tables.
    """
    wh = _warehouse(spark, tables_dir, "daily_load", out_dir)
    stats = load_batch(wh, _day_feed(spark, tables_dir, day), clock)
    report = validation_report(wh.stores.read(), wh.products.read()).first()
    log.info("after load of %s: %s", day, report.asDict())
    if report["orphaned_products"]:
        log.warning("%d orphaned products after load of %s", report["orphaned_products"], day)
    return stats_frame(spark, stats)


def parent_then_child_load(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, clock: str = DEFAULT_CLOCK, out_dir: str | None = None
) -> DataFrame:
    """Load a day's stores, then its products; report the validation counts of the resulting tables."""
    wh = _warehouse(spark, tables_dir, "parent_then_child", out_dir)
    return load_parent_then_child(wh, _day_feed(spark, tables_dir, day), clock)


def replay_feed_history(
    spark: SparkSession,
    tables_dir: str,
    first_day: str = "2026-01-20",
    last_day: str = "2026-02-18",
    out_dir: str | None = None,
) -> DataFrame:
    """Catch up on every feed day in order (clock: the next midnight), rejecting bad days whole.

    Writes the final stores and products tables and returns one row per day with rows.
    """
    wh = _warehouse(spark, tables_dir, "replay", out_dir)
    return _replay(wh, read_table(spark, tables_dir, "listing_feed"), first_day, last_day)


def _replay(wh: Warehouse, feed: DataFrame, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    stores_after, products_after, per_day, batches = replay_days(
        feed, wh.stores.read(), wh.products.read(), first_day, last_day
    )
    try:
        summary = per_day.cache()
        summary.count()
        wh.stores.publish(stores_after.drop("_change"))
        wh.products.publish(products_after.drop("_change"))
    finally:
        batches.release()
    return summary


def load_with_quarantine(
    spark: SparkSession,
    tables_dir: str,
    first_day: str = "2026-01-20",
    last_day: str = "2026-02-18",
    out_dir: str | None = None,
) -> DataFrame:
    """Load the good rows of every feed day; return the bad ones with their reasons.

    Where ``replay_feed_history`` rejects a whole day for one bad row, this sets the row aside. Writes both
    tables, and the set-aside rows next to them in ``set_aside``.
    """
    out = out_dir or job_dir(spark, "quarantine")
    wh = _warehouse(spark, tables_dir, "quarantine", out)
    batches = DailyBatches.from_feed(read_table(spark, tables_dir, "listing_feed"), first_day, last_day)
    try:
        stores_after, products_after, set_aside = quarantine_days(batches, wh.stores.read(), wh.products.read())
        set_aside.write.parquet(f"{out}/set_aside")
        wh.stores.publish(stores_after.drop("_change"))
        wh.products.publish(products_after.drop("_change"))
    finally:
        batches.release()
    return spark.read.parquet(f"{out}/set_aside")


def product_version_history(
    spark: SparkSession,
    tables_dir: str,
    first_day: str = "2026-01-20",
    last_day: str = "2026-02-18",
    out_dir: str | None = None,
) -> DataFrame:
    """Write and return every version of every product over the daily loads, with its period of validity.

    ``plans.history.products_as_of`` picks the versions of one moment.
    """
    out = out_dir or job_dir(spark, "product-versions")
    batches = DailyBatches.from_feed(read_table(spark, tables_dir, "listing_feed"), first_day, last_day)
    try:
        product_versions(batches, read_table(spark, tables_dir, "products_current")).write.parquet(f"{out}/versions")
    finally:
        batches.release()
    return spark.read.parquet(f"{out}/versions")


def daily_inventory_value(
    spark: SparkSession,
    tables_dir: str,
    first_day: str = "2026-01-20",
    last_day: str = "2026-02-18",
    out_dir: str | None = None,
) -> DataFrame:
    """Write and return how many goods each store had in stock, and their value, at the end of every feed day."""
    out = out_dir or job_dir(spark, "inventory")
    batches = DailyBatches.from_feed(read_table(spark, tables_dir, "listing_feed"), first_day, last_day)
    try:
        daily_inventory(batches, read_table(spark, tables_dir, "products_current"), first_day, last_day).write.parquet(f"{out}/inventory")
    finally:
        batches.release()
    return spark.read.parquet(f"{out}/inventory")


def restore_lost_prices(
    spark: SparkSession,
    tables_dir: str,
    first_day: str = "2026-01-20",
    last_day: str = "2026-02-18",
    out_dir: str | None = None,
) -> DataFrame:
    """Load all feed days, put back the last known price where a load left none, and list those prices.

    Writes the products table with the restored prices, and the list next to it in ``restored``.
    """
    out = out_dir or job_dir(spark, "restored-prices")
    wh, before = _warehouse(spark, tables_dir, "restored-prices", out), read_table(spark, tables_dir, "products_current")
    feed = read_table(spark, tables_dir, "listing_feed")
    _, products_after, _, batches = replay_days(feed, wh.stores.read(), before, first_day, last_day)
    try:
        lost_prices(batches, before).write.parquet(f"{out}/restored")
        restored = spark.read.parquet(f"{out}/restored")
        wh.products.publish(with_prices(products_after.drop("_change"), restored))
    finally:
        batches.release()
    return restored


def withdraw_feed_day(
    spark: SparkSession,
    tables_dir: str,
    day: str = "2026-02-07",
    first_day: str = "2026-01-20",
    last_day: str = "2026-02-18",
    out_dir: str | None = None,
) -> DataFrame:
    """Take a feed day back out of both tables, as if it had never been loaded; list the rows that change.

    The first published version of each table holds all days, the second all but this one. A row that only
    this day brought is 'removed', any other that changes is 'restored'.
    """
    wh = _warehouse(spark, tables_dir, "withdraw_day", out_dir)
    feed, initial = read_table(spark, tables_dir, "listing_feed"), (wh.stores.read(), wh.products.read())
    versions, batches = [], DailyBatches.from_feed(feed, first_day, last_day)
    try:  # a day is checked and deduplicated on its own, so both versions come from the same batches
        rejected = batches.rejected_days()
        for loaded in (batches, batches.without(day)):
            stores_after, products_after = tables_after(loaded, rejected, *initial)
            paths = wh.stores.publish(stores_after.drop("_change")), wh.products.publish(products_after.drop("_change"))
            versions.append([spark.read.parquet(p) for p in paths])
    finally:
        batches.release()
    changes = [changed_rows(*tables, spec, name) for *tables, spec, name in zip(*versions, (STORES, PRODUCTS), ("store_name", "name"))]
    return changes[0].unionByName(changes[1])


def load_landing_files(
    spark: SparkSession,
    landing: str,
    tables_dir: str,
    first_day: str | None = None,
    last_day: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the JSON and CSV files of a landing folder, day by day, into the stores and products tables.

    All days found load, or those from ``first_day`` to ``last_day``, as in ``replay_feed_history``: one with any violation is rejected whole. Columns bind by
    name and others are ignored; a malformed file, or one without a feed column, fails the job before
    any write. Missing-value tokens become NULL in CSV files only. Returns the key, name and last
    update of every row of both tables.
    """
    records = read_feed_files(spark, landing, "json", complete=True).unionByName(
        read_feed_files(spark, landing, "csv", csv_missing_as_null=True)
    )
    parsed = job_dir(spark, "landed-records")  # so that every file is parsed once
    records.withColumnRenamed("record_pos", "feed_pos").write.parquet(parsed)
    wh = _warehouse(spark, tables_dir, "landing_load", out_dir)
    _replay(wh, spark.read.parquet(parsed), first_day, last_day)
    stores, products = wh.stores.read(), wh.products.read()
    log.info("after loading %s: %s", landing, validation_report(stores, products).first().asDict())
    rows = lambda table, spec, name: table.select(
        F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("row_key"), "store_id", F.col(name).alias("name"), "updated_at"
    )
    return rows(stores, STORES, "store_name").unionByName(rows(products, PRODUCTS, "name"))


def reset_warehouse_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None, prefix: str = "shop_") -> DataFrame:
    """Publish both warehouse tables empty and create their catalog tables anew; list the columns.

    Later loads write to the same versions, and ``point_table_at`` moves the catalog tables to them.
    """
    wh, columns = _warehouse(spark, tables_dir, "reset_tables", out_dir), []
    for spec in (STORES, PRODUCTS):
        versions, table = wh.table(spec), f"{prefix}{spec.name}"
        create_table(spark, spec, table, versions.publish(versions.read().where("false")), replace=True)
        types = {f.name: f.dataType.simpleString() for f in spark.table(table).schema}
        columns += [
            (spec.name, i, c.name, types[c.name], c.max_length, c.not_null, default_value(c))
            for i, c in enumerate(spec.columns, 1)
        ]
    return spark.createDataFrame(
        columns,
        "table_name string, position int, column_name string, data_type string, max_length int, required boolean, default_value string",
    )


def upsert_stores(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, clock: str = DEFAULT_CLOCK, out_dir: str | None = None
) -> DataFrame:
    """Merge a day's clean stores into the stores table; write and return the merged table."""
    wh = _warehouse(spark, tables_dir, "upsert_stores", out_dir)
    merge_table(wh, STORES, cast_to_target(clean_stores(_day_feed(spark, tables_dir, day)), STORES), clock)
    return wh.stores.read()


def upsert_products(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, clock: str = DEFAULT_CLOCK, out_dir: str | None = None
) -> DataFrame:
    """Merge a day's clean products into the products table; write and return the merged table."""
    wh = _warehouse(spark, tables_dir, "upsert_products", out_dir)
    merge_table(wh, PRODUCTS, cast_to_target(clean_products(_day_feed(spark, tables_dir, day)), PRODUCTS), clock)
    return wh.products.read()


def load_statistics(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Rows that merging a day's batch inserts and updates in each table, from the keys alone."""
    feed, counts = _day_feed(spark, tables_dir, day), []
    for spec, clean in ((STORES, clean_stores), (PRODUCTS, clean_products)):
        stored = read_table(spark, tables_dir, f"{spec.name}_current").select(spec.key, F.lit(True).alias("known"))
        batch = clean(feed).select(spec.key).join(stored, spec.key, "left")
        total, updated = F.count(F.lit(1)), F.count("known")
        counts.append(
            batch.agg(total.alias("total"), (total - updated).alias("inserted"), updated.alias("updated")).select(
                F.lit(spec.name).alias("table_name"), "total", "inserted", "updated"
            )
        )
    return counts[0].unionByName(counts[1])


def stamp_audit_columns(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, clock: str = DEFAULT_CLOCK
) -> DataFrame:
    """The audit stamps a day's load would set, from one injected clock."""
    feed = _day_feed(spark, tables_dir, day)
    stores = cast_to_target(clean_stores(feed), STORES)
    products = cast_to_target(clean_products(feed), PRODUCTS)
    stored = read_table(spark, tables_dir, "stores_current")
    return stamp_audit(stores, stored, STORES, clock).unionByName(stamp_audit(products, None, PRODUCTS, clock))


def cast_to_target_schema(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """A day's clean products cast to the warehouse types; a value that does not fit fails the job."""
    products = cast_to_target(clean_products(_day_feed(spark, tables_dir, day)), PRODUCTS)
    return products.select("id", "rating", "stocks", "sold_count", "discount_percentage", "favorited_count")


def cascade_delete_closed_stores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove closed stores and all their products; write both tables; list the removed rows."""
    wh = _warehouse(spark, tables_dir, "cascade_delete", out_dir)
    closures = read_table(spark, tables_dir, "store_closures")
    stores_after, products_after, removed = cascade_delete(wh.stores.read(), wh.products.read(), closures)
    wh.stores.publish(stores_after)
    wh.products.publish(products_after)
    return removed


def resolve_rekey_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored store's final id after following renames in time order (moved stores only)."""
    return resolve_rekeys(read_table(spark, tables_dir, "store_rekeys"), read_table(spark, tables_dir, "stores_current"))


def store_rekey_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store renames that following renames in time order skips, and why."""
    return rekey_conflicts(read_table(spark, tables_dir, "store_rekeys"), read_table(spark, tables_dir, "stores_current"))


def cascade_rekey_stores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply store renames to stores and carry them to their products; write both; list changed rows."""
    wh = _warehouse(spark, tables_dir, "cascade_rekey", out_dir)
    final_ids = resolve_rekeys(read_table(spark, tables_dir, "store_rekeys"), wh.stores.read()).checkpoint()
    stores_after, products_after, changed = apply_rekeys(wh.stores.read(), wh.products.read(), final_ids)
    wh.stores.publish(stores_after)
    wh.products.publish(products_after)
    return changed


def atomic_table_replace(
    spark: SparkSession,
    tables_dir: str,
    day: str = DEFAULT_DAY,
    clock: str = DEFAULT_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the upserted products table as one new version; on failure the old one stays current.

    Returns the products table as a reader sees it after the job.
    """
    wh = _warehouse(spark, tables_dir, "atomic_replace", out_dir)
    try:
        batch = clean_products(_day_feed(spark, tables_dir, day))
        merge_table(wh, PRODUCTS, cast_to_target(batch, PRODUCTS), clock)
    except Exception as err:  # the old version stays current; report what a reader sees
        log.warning("products replace failed, previous version kept: %s", err)
    return wh.products.read()


def product_change_capture(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Classify each product of a day's batch as insert, update (naming columns) or unchanged."""
    batch = cast_to_target(clean_products(_day_feed(spark, tables_dir, day)), PRODUCTS)
    return change_capture(batch, read_table(spark, tables_dir, "products_current"))


def stale_overwrite_report(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Products of a day's batch whose crawl is older than the stored one."""
    batch = cast_to_target(clean_products(_day_feed(spark, tables_dir, day)), PRODUCTS)
    return stale_overwrites(batch, read_table(spark, tables_dir, "products_current"))
