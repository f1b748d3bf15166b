"""Split a flat feed into clean store and product batches.

Rules, in order: project, rename, deduplicate on the raw key (first row in source order wins), fill
NULLs, clean text, upper-case labels, convert numbers and timestamps. Deduplication comes before any
conversion, so junk in a dropped duplicate never fails a strict conversion.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfline.functions import (
    clean_text,
    count_or_null,
    fill_null,
    lenient_timestamp,
    lenient_whole_number,
    rating_or_null,
    strict_decimal_double,
    strict_whole_number,
    upper_label,
)
from shelfline.operators.dedup import first_row_per_key
from shelfline.spec import (
    ORDER_COLUMNS,
    PRICE_COLUMNS,
    PRODUCT_COUNT_COLUMNS,
    PRODUCT_RENAMES,
    PRODUCT_SOURCE_COLUMNS,
    PRODUCT_TIMESTAMP_COLUMNS,
    STORE_RENAMES,
    STORE_SOURCE_COLUMNS,
    STORE_TIMESTAMP_COLUMNS,
    UNCATEGORIZED,
    UNKNOWN,
)


class MissingColumnError(ValueError):
    """A required feed column is absent from the input."""


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnError(f"required feed column(s) missing: {', '.join(missing)}")


def _project(df: DataFrame, source: Sequence[str], renames: dict, keep: Sequence[str]) -> DataFrame:
    require_columns(df, source)
    extra = [c for c in keep if c in df.columns and c not in source]
    return df.select(*extra, *[F.col(c).alias(renames.get(c, c)) for c in source])


def project_store_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 15 store columns, raw, with ``store_store_creted_at`` renamed to ``store_created_at``."""
    return _project(df, STORE_SOURCE_COLUMNS, STORE_RENAMES, keep)


def project_product_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 24 product columns, raw, with ``crawled`` renamed to ``crawled_at``."""
    return _project(df, PRODUCT_SOURCE_COLUMNS, PRODUCT_RENAMES, keep)


def _count(name: str, strict: bool):
    return (strict_whole_number(name, name) if strict else count_or_null(name)).alias(name)


def store_rules(df: DataFrame, keep: Sequence[str] = (), strict: bool = True) -> DataFrame:
    """Per-row store cleaning on projected, deduplicated rows.

    A count that is no number fails the job, or without ``strict`` becomes NULL.
    """
    return df.select(*keep, *_store_columns(strict))


# The rule columns are built once and serve every batch: a stream loads file after file, and building
# them takes longer than loading a small file.
@cache
def _store_columns(strict: bool) -> tuple[Column, ...]:
    c = F.col
    return (
        c("store_id"),
        c("store_url"),
        upper_label(clean_text(fill_null("store_name", UNKNOWN))).alias("store_name"),
        clean_text("store_description").alias("store_description"),
        _count("store_active_product_count", strict),
        fill_null("store_location_province", UNKNOWN).alias("store_location_province"),
        fill_null("store_location_city", UNKNOWN).alias("store_location_city"),
        c("store_location_latitude"),
        c("store_location_longitude"),
        clean_text("store_terms_condition").alias("store_terms_condition"),
        c("store_image_avatar"),
        c("store_image_header"),
        *[lenient_timestamp(t).alias(t) for t in STORE_TIMESTAMP_COLUMNS],
        _count("store_count", strict),
    )


def product_rules(df: DataFrame, keep: Sequence[str] = (), strict: bool = True) -> DataFrame:
    """Per-row product cleaning on projected, deduplicated rows.

    A count or rating that is no number fails the job, or without ``strict`` becomes NULL.
    """
    return df.select(*keep, *_product_columns(strict))


@cache
def _product_columns(strict: bool) -> tuple[Column, ...]:
    c = F.col
    counts = {k: _count(k, strict) for k in PRODUCT_COUNT_COLUMNS}
    prices = {k: lenient_whole_number(k).alias(k) for k in PRICE_COLUMNS}
    times = {k: lenient_timestamp(k).alias(k) for k in PRODUCT_TIMESTAMP_COLUMNS}
    rules = {
        "id": c("id"),
        "store_id": c("store_id"),
        "name": clean_text(fill_null("name", UNKNOWN)).alias("name"),
        "description": clean_text("description").alias("description"),
        "category": upper_label(fill_null("category", UNCATEGORIZED)).alias("category"),
        "main_category": upper_label(fill_null("main_category", UNCATEGORIZED)).alias("main_category"),
        "url": fill_null("url", "").alias("url"),
        "image_large": c("image_large"),
        "image_small": c("image_small"),
        "rating": (strict_decimal_double("rating", "rating") if strict else rating_or_null("rating")).alias("rating"),
        "favorited_count": c("favorited_count"),
        "item_condition": upper_label("item_condition").alias("item_condition"),
        "source": c("source"),
        **counts,
        **prices,
        **times,
    }
    names = [PRODUCT_RENAMES.get(n, n) for n in PRODUCT_SOURCE_COLUMNS]
    return tuple(rules[n] for n in names)


def clean_stores(feed: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """The clean store batch: first row per ``per + store_id`` in source order, then the store rules.

    ``per`` names extra grouping columns (``feed_file`` makes every landing file a batch of its own).
    """
    per = list(per)
    raw = project_store_columns(feed, keep=list(dict.fromkeys(per + list(ORDER_COLUMNS))))
    kept = first_row_per_key(raw, per + ["store_id"])
    return store_rules(kept, keep=per)


def clean_products(feed: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """The clean product batch: first row per ``per + id`` in source order, then the product rules."""
    per = list(per)
    raw = project_product_columns(feed, keep=list(dict.fromkeys(per + list(ORDER_COLUMNS))))
    kept = first_row_per_key(raw, per + ["id"])
    return product_rules(kept, keep=per)


def day_batch(feed: DataFrame, day: str, prefix: str = "landing/") -> DataFrame:
    """The feed rows of one landing day: files under ``<prefix><day>/``; pushed into the scan."""
    return feed.where(F.col("feed_file").startswith(f"{prefix}{day}/"))


def feed_date(feed_file: str = "feed_file"):
    """The day folder of a landing path (``.../YYYY-MM-DD/...``) as a DATE, also of files in folders below it."""
    return F.regexp_extract(F.col(feed_file), r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).try_cast("date")



def _text_struct(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


@cache
def _sides() -> Column:
    """A record as two rows ``t``: one for its store and one for its product."""
    store_t, product_t = _text_struct(STORE_SOURCE_COLUMNS), _text_struct(PRODUCT_SOURCE_COLUMNS)
    store, product = F.struct(*STORE_SOURCE_COLUMNS), F.struct(*PRODUCT_SOURCE_COLUMNS)
    sides = F.array(
        F.struct(F.lit("stores").alias("side"), F.col("store_id").alias("key"), store.alias("s"), F.lit(None).cast(product_t).alias("p")),
        F.struct(F.lit("products").alias("side"), F.col("id").alias("key"), F.lit(None).cast(store_t).alias("s"), product.alias("p")),
    )
    return F.explode(sides).alias("t")


def split_source(feed: DataFrame, per: Sequence[str] = (), parts: int | None = None) -> DataFrame:
    """First raw row per side and key from one scan and one shuffle of the feed.

    Each record is tagged twice: as a store row keyed by ``store_id`` and as a product row keyed by
    ``id``. One aggregate keeps the first row per ``(per..., side, key)`` in source order. Its map-side
    partial step folds repeats, so the shuffle carries at most one row per side, key and task, and a
    hot store or product costs no more than any other key. With ``parts``, the rows of a small feed are dealt
    to that many tasks before the aggregate instead of to all shuffle partitions.

    Columns: ``per..., side ('stores' or 'products'), s (raw store columns), p (raw product columns)``.
    """
    per = list(per)
    require_columns(feed, list(dict.fromkeys(STORE_SOURCE_COLUMNS + PRODUCT_SOURCE_COLUMNS)))
    order = [c for c in ORDER_COLUMNS if c not in per]
    tagged = feed.select(*per, *order, _sides()).select(*per, *order, "t.*")
    if parts is not None:
        tagged = tagged.repartition(parts, *per, "side", "key")
    first = F.min(F.struct(*[F.col(c) for c in order], F.col("s"), F.col("p"))).alias("_first")
    return tagged.groupBy(*per, "side", "key").agg(first).select(*per, "side", "_first.s", "_first.p")


@cache
def _raw_columns(side: str) -> tuple[Column, ...]:
    columns, renames = (STORE_SOURCE_COLUMNS, STORE_RENAMES) if side == "s" else (PRODUCT_SOURCE_COLUMNS, PRODUCT_RENAMES)
    return tuple(F.col(f"{side}.{c}").alias(renames.get(c, c)) for c in columns)


def stores_from_split(split: DataFrame, per: Sequence[str] = (), strict: bool = True) -> DataFrame:
    """The clean store batch from ``split_source`` rows."""
    raw = split.where(F.col("side") == "stores").select(
        *per, *_raw_columns("s")
    )
    return store_rules(raw, keep=list(per), strict=strict)


def products_from_split(split: DataFrame, per: Sequence[str] = (), strict: bool = True) -> DataFrame:
    """The clean product batch from ``split_source`` rows."""
    raw = split.where(F.col("side") == "products").select(
        *per, *_raw_columns("p")
    )
    return product_rules(raw, keep=list(per), strict=strict)
