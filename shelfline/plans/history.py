"""Loads of many feed days that keep more than the last state: set-aside rows and product versions.

Both give what loading day after day would give, but in one pass over all days (see ``replay``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions import is_decimal_number, lenient_whole_number
from shelfline.operators.constraints import BROKEN
from shelfline.operators.merge import upsert
from shelfline.plans.replay import DAY, DailyBatches, day_clock, last_and_first, on_loaded_days
from shelfline.spec import PRICE_COLUMNS, PRODUCTS, STORES

# The product columns whose changes start a new version.
VERSIONED = ("store_id", "category", "discounted_price")


def _without_store(products: DataFrame, good_stores: DataFrame, stored: DataFrame) -> DataFrame:
    """``_day, store_id`` of batch products whose store is neither stored nor loaded by their day.

    A store is known from the first day that brings a good row of it. Days and ids are made distinct
    before the join, so a store with a third of all products costs one row per day.
    """
    never = F.lit("0001-01-01").cast("date")
    since = stored.select("store_id", never.alias(DAY)).unionByName(good_stores.select("store_id", DAY))
    since = since.groupBy("store_id").agg(F.min(DAY).alias("_since"))
    named = products.where(F.col("store_id").isNotNull()).select(DAY, "store_id").distinct()
    return named.join(since, "store_id", "left").where(F.col("_since").isNull() | (F.col("_since") > F.col(DAY))).select(DAY, "store_id")


def quarantine_days(batches: DailyBatches, stores: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the good rows of every day and set the bad ones aside.

    Returns ``(stores_after, products_after, set_aside)``. A row is bad if it breaks a row rule, or is a
    product whose store is not in the stores table once its day's stores are loaded. ``set_aside`` has
    one row per bad row and broken rule: ``feed_date, table_name, row_key, column_name, rule``.
    """
    good = F.size(BROKEN) == 0
    good_stores = batches.stores.where(good)
    lost = _without_store(batches.products, good_stores, stores).withColumn("_lost", F.lit(True))
    checked = batches.products.join(lost, [DAY, "store_id"], "left")
    orphans = checked.where("_lost").select(
        DAY,
        F.lit("foreign_key").alias("rule"),
        F.lit(PRODUCTS.name).alias("table_name"),
        F.lit("store_id").alias("column_name"),
        F.col("id").alias("row_key"),
    )
    set_aside = batches.broken().unionByName(orphans).select(
        F.col(DAY).alias("feed_date"), "table_name", "row_key", "column_name", "rule"
    )
    stores_after = upsert(stores, last_and_first(good_stores, STORES), STORES, "_clock", insert_clock="_first_clock")
    good_products = checked.where(good & F.col("_lost").isNull()).drop("_lost")
    return stores_after, upsert(products, last_and_first(good_products, PRODUCTS), PRODUCTS, "_clock"), set_aside


def product_versions(batches: DailyBatches, products: DataFrame, columns: Sequence[str] = VERSIONED) -> DataFrame:
    """Every version of every product: ``id, valid_from, valid_to`` and ``columns``, whose changes start versions.

    ``products`` is the table before the first day; its versions have no ``valid_from``. A version ends
    where the next one starts, and the latest has no ``valid_to``. Days with a broken rule change nothing.
    """
    loaded = on_loaded_days(batches.products, batches.rejected_days())
    states = products.select("id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), *columns).unionByName(
        loaded.select("id", day_clock().alias("valid_from"), *columns)
    )
    in_time = Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first())
    state = F.struct(*columns)
    started = states.withColumn("_new", ~state.eqNullSafe(F.lag(state).over(in_time))).where("_new")
    return started.select("id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), *columns)


def products_as_of(versions: DataFrame, moment: str) -> DataFrame:
    """The versions that were valid at a moment (``YYYY-MM-DD HH:MM:SS``): one per product known then."""
    at = F.lit(moment).cast("timestamp_ntz")
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return versions.where(started & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def daily_inventory(batches: DailyBatches, products: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``feed_date, store_id, products, units, value``: each store's stock at the end of every day.

    A version adds its stock on the day it starts and takes it away on the day it ends. Those changes are
    summed per store and day before running totals are made, so no product is repeated for every day. A total
    holds until the store's next change; only the finished totals are repeated for the days between.
    """
    versions = product_versions(batches, products, ("store_id", "stocks", "discounted_price"))
    start, end = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    stocks, price = (F.coalesce(c, F.lit(0)).cast("decimal(19,0)") for c in ("stocks", "discounted_price"))
    loaded_on = lambda clock: F.greatest(F.coalesce(F.date_sub(F.to_date(clock), 1), start), start)  # clocks are the next midnight
    change = lambda clock, sign: versions.where(F.lit(True) if sign > 0 else F.col(clock).isNotNull()).select(
        "store_id", loaded_on(clock).alias("changed_on"), F.lit(sign).cast("bigint").alias("products"),
        (sign * stocks).cast("decimal(20,0)").alias("units"), (sign * stocks * price).cast("decimal(38,0)").alias("value"),
    )
    sums = ("products", "units", "value")
    changes = change("valid_from", 1).unionByName(change("valid_to", -1)).where(F.col("changed_on") <= end)
    changes = changes.groupBy("store_id", "changed_on").agg(*[F.sum(c).alias(c) for c in sums])
    in_time = Window.partitionBy("store_id").orderBy("changed_on")
    until = F.coalesce(F.date_sub(F.lead("changed_on").over(in_time), 1), end).alias("until")
    totals = changes.select("store_id", "changed_on", until, *[F.sum(c).over(in_time).alias(c) for c in sums]).where("products > 0")
    return totals.select(
        F.explode(F.sequence("changed_on", "until")).alias("feed_date"), "store_id",
        F.col("products").cast("bigint"), F.col("units").cast("bigint"), F.col("value").cast("decimal(38,0)"),
    )


def lost_prices(batches: DailyBatches, products: DataFrame) -> DataFrame:
    """``id, column_name, price, priced_at``: prices that the last load of a product left without a number.

    ``price`` is the one the latest earlier load brought, at the clock ``priced_at``; failing that, the one in
    ``products``, the table before the first day; failing that, NULL. A price whose text says 0 is not lost.
    """
    loaded = on_loaded_days(batches.source.where(F.col("side") == PRODUCTS.name), batches.rejected_days())
    number = lambda c: F.when(is_decimal_number(f"p.{c}"), lenient_whole_number(f"p.{c}"))
    each = F.array(*[F.struct(F.lit(c).alias("column_name"), number(c).alias("price")) for c in PRICE_COLUMNS])
    brought = loaded.select(DAY, F.col("p.id").alias("id"), F.explode(each).alias("b")).select(DAY, "id", "b.*")
    last = F.max(F.struct(DAY, "price"))
    per_price = brought.groupBy("id", "column_name").agg(
        last.alias("last"), F.max(F.when(F.col("price").isNotNull(), F.struct(DAY, "price"))).alias("known")
    ).where("last.price is null")
    stored = products.select("id", F.create_map(*[x for c in PRICE_COLUMNS for x in (F.lit(c), F.col(c))]).alias("stored"))
    return per_price.join(stored, "id", "left").select(
        "id", "column_name", F.coalesce("known.price", F.col("stored")[F.col("column_name")]).alias("price"), day_clock(f"known.{DAY}").alias("priced_at")
    )


def with_prices(products: DataFrame, restored: DataFrame) -> DataFrame:
    """``products`` with the prices of ``lost_prices`` put back where there is one."""
    found = restored.groupBy("id").agg(*[F.max(F.when(F.col("column_name") == c, F.col("price"))).alias(f"_{c}") for c in PRICE_COLUMNS])
    joined = products.join(found, "id", "left")
    return joined.select(*[F.coalesce(f"_{c}", c).alias(c) if c in PRICE_COLUMNS else c for c in products.columns])
