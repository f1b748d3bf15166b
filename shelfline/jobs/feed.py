"""Jobs over the raw feed ``listing_feed``: projection, deduplication, cleaning and profiles."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions import (
    clean_text,
    fill_null,
    lenient_timestamp,
    lenient_whole_number,
    strict_whole_number,
    upper_label,
)
from shelfline.operators import profiles
from shelfline.operators.dedup import first_row_per_key as _first_row_per_key
from shelfline.operators.normalize import (
    clean_products as _clean_products,
    clean_stores as _clean_stores,
    project_product_columns as _project_product_columns,
    project_store_columns as _project_store_columns,
    products_from_split,
    split_source,
    stores_from_split,
)
from shelfline.session import job_dir
from shelfline.spec import PRODUCT_COUNT_COLUMNS, RAW_COLUMNS, UNCATEGORIZED, UNKNOWN
from shelfline.sources.tables import read_table


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_feed")


def clean_text_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean free text of every document: line breaks and literal backslash-n to spaces, runs collapsed."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", clean_text("text").alias("text"))


def project_store_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 raw store columns of every feed record."""
    return _project_store_columns(_feed(spark, tables_dir))


def project_product_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 24 raw product columns of every feed record."""
    return _project_product_columns(_feed(spark, tables_dir))


def first_row_per_key(spark: SparkSession, tables_dir: str, key: str = "id") -> DataFrame:
    """Per distinct raw key value, the position of its first record in source order."""
    feed = _feed(spark, tables_dir).select("feed_file", "feed_pos", key)
    return _first_row_per_key(feed, key).select(F.col(key).alias("key_value"), "feed_file", "feed_pos")


def clean_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean, deduplicated store table of the whole feed."""
    return _clean_stores(_feed(spark, tables_dir))


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean, deduplicated product table of the whole feed."""
    return _clean_products(_feed(spark, tables_dir))


def split_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalise the feed into store and product tables from one read, write both, report their shape.

    One scan and one shuffle deduplicate both sides together; only the deduplicated rows are
    persisted (memory, spilling to disk) for the two writes, and a lost block is recomputed.
    """
    out = out_dir or job_dir(spark, "split_feed")
    source = split_source(_feed(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stores_from_split(source).write.mode("overwrite").parquet(f"{out}/stores")
        products_from_split(source).write.mode("overwrite").parquet(f"{out}/products")
    finally:
        source.unpersist()
    stores = spark.read.parquet(f"{out}/stores")
    products = spark.read.parquet(f"{out}/products")
    used = products.select("store_id").where(F.col("store_id").isNotNull()).distinct()
    empty = stores.join(used, "store_id", "left_anti").count()
    shape = stores.agg(F.lit("stores").alias("table_name"), F.count(F.lit(1)).alias("row_count")).unionByName(
        products.agg(F.lit("products").alias("table_name"), F.count(F.lit(1)).alias("row_count"))
    )
    return shape.withColumn("empty_stores", F.lit(empty).cast("bigint"))


def strict_integer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count columns of the kept records as integers; junk in a kept record fails the job."""
    feed = _feed(spark, tables_dir).select("feed_file", "feed_pos", "id", *PRODUCT_COUNT_COLUMNS)
    kept = _first_row_per_key(feed, "id")
    return kept.select("id", *[strict_whole_number(c, c).alias(c) for c in PRODUCT_COUNT_COLUMNS])


def lenient_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both price columns of every record as whole numbers; junk and NULL give 0."""
    feed = _feed(spark, tables_dir)
    return feed.select(
        "feed_file",
        "feed_pos",
        lenient_whole_number("original_price").alias("original_price"),
        lenient_whole_number("discounted_price").alias("discounted_price"),
    )


def lenient_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timestamp columns of every record parsed leniently to wall-clock TIMESTAMP_NTZ."""
    feed = _feed(spark, tables_dir)
    return feed.select(
        "feed_file",
        "feed_pos",
        lenient_timestamp("product_created_at").alias("product_created_at"),
        lenient_timestamp("product_updated_at").alias("product_updated_at"),
        lenient_timestamp("crawled").alias("crawled_at"),
        lenient_timestamp("store_last_active").alias("store_last_active"),
    )


def fill_null_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs of the filled text columns replaced by their defaults; other values unchanged."""
    feed = _feed(spark, tables_dir)
    return feed.select(
        "feed_file",
        "feed_pos",
        fill_null("store_name", UNKNOWN).alias("store_name"),
        fill_null("store_location_province", UNKNOWN).alias("store_location_province"),
        fill_null("store_location_city", UNKNOWN).alias("store_location_city"),
        fill_null("category", UNCATEGORIZED).alias("category"),
        fill_null("main_category", UNCATEGORIZED).alias("main_category"),
        fill_null("url", "").alias("url"),
    )


def upper_case_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw label values with their Unicode upper case (NULL stays NULL)."""
    feed = _feed(spark, tables_dir)
    labels = ("item_condition", "category", "main_category")
    long = feed.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in labels])).alias("kv")
    ).select("kv.column_name", "kv.raw_value")
    return long.distinct().select("column_name", "raw_value", upper_label("raw_value").alias("upper_value"))


def feed_stage_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the raw feed and of the clean store and product tables built from it."""
    feed = _feed(spark, tables_dir)
    raw = feed.agg(F.lit("raw").alias("stage"), F.count(F.lit(1)).alias("row_count"), F.lit(len(feed.columns)).alias("column_count"))
    stores = _clean_stores(feed)
    products = _clean_products(feed)
    return raw.unionByName(
        stores.agg(F.lit("stores").alias("stage"), F.count(F.lit(1)).alias("row_count"), F.lit(len(stores.columns)).alias("column_count"))
    ).unionByName(
        products.agg(F.lit("products").alias("stage"), F.count(F.lit(1)).alias("row_count"), F.lit(len(products.columns)).alias("column_count"))
    ).select("stage", "row_count", F.col("column_count").cast("int"))


def feed_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs, blanks, distinct values and longest value of every raw feed column."""
    return profiles.column_profile(_feed(spark, tables_dir))


def duplicate_listing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: records dropped by deduplication, split into identical and conflicting ones."""
    return profiles.duplicate_listing_profile(_feed(spark, tables_dir).select("feed_file", "feed_pos", *RAW_COLUMNS))


def store_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores whose feed records disagree on name or city."""
    return profiles.store_attribute_conflicts(_feed(spark, tables_dir))


def late_crawl_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed day, records crawled before that day."""
    return profiles.late_crawl_records(_feed(spark, tables_dir), read_table(spark, tables_dir, "feed_files"))


def feed_manifest_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing listing matched against the records read."""
    return profiles.feed_manifest_reconcile(read_table(spark, tables_dir, "feed_files"), _feed(spark, tables_dir))


def daily_product_price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and feed day, the lowest and highest observed final price."""
    return profiles.daily_price_series(_feed(spark, tables_dir))


def orphan_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store id, clean feed products whose store the warehouse does not know."""
    products = _clean_products(_feed(spark, tables_dir)).select("store_id")
    known = read_table(spark, tables_dir, "stores_current").select("store_id").distinct()
    # Count per store id first (map-side), then test each distinct id against the warehouse.
    per_store = products.groupBy("store_id").agg(F.count(F.lit(1)).alias("orphan_products"))
    return per_store.join(known, "store_id", "left_anti")


def products_moved_between_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products the feed lists under another store than the warehouse holds."""
    feed_side = _clean_products(_feed(spark, tables_dir)).select("id", F.col("store_id").alias("new_store_id"))
    stored = read_table(spark, tables_dir, "products_current").select("id", F.col("store_id").alias("old_store_id"))
    return (
        feed_side.join(stored, "id")
        .where(~F.col("new_store_id").eqNullSafe(F.col("old_store_id")))
        .select("id", "old_store_id", "new_store_id")
    )


def new_stores_in_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean feed stores the warehouse does not hold yet, with their clean product counts."""
    feed = _feed(spark, tables_dir)
    stores = _clean_stores(feed).select("store_id", "store_name")
    known = read_table(spark, tables_dir, "stores_current").select("store_id").distinct()
    new = stores.join(known, "store_id", "left_anti")
    counts = _clean_products(feed).groupBy("store_id").agg(F.count(F.lit(1)).alias("products"))
    # NULL store ids must meet their own count, so join null-safe.
    j = new.join(counts, new["store_id"].eqNullSafe(counts["store_id"]), "left")
    return j.select(new["store_id"], "store_name", F.coalesce("products", F.lit(0)).cast("bigint").alias("products"))
