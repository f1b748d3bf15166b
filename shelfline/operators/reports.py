"""Reports over the warehouse tables (stores 1:N products).

Wherever a report only needs per-store figures, products are aggregated by store_id *before* the
join: the partial aggregate runs map-side, so a store holding a third of all products costs one row
per task in the shuffle, and the join then pairs one row per store on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def products_per_store(products: DataFrame) -> DataFrame:
    """``store_id, n``: product rows per store id (NULL store ids excluded)."""
    return products.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(F.count(F.lit(1)).alias("n"))


def store_product_counts(stores: DataFrame, products: DataFrame) -> DataFrame:
    """Products per store name; stores sharing a name merge; a store with no products adds 0."""
    per_store = stores.select("store_id", "store_name").join(products_per_store(products), "store_id", "left")
    return per_store.groupBy("store_name").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("product_count"))


def top_stores_by_product_count(stores: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` store names with most products, ties by name (binary order); ``rank`` 1..k."""
    top = store_product_counts(stores, products).orderBy(F.desc("product_count"), F.asc("store_name")).limit(k)
    order = Window.orderBy(F.desc("product_count"), F.asc("store_name"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "store_name", "product_count")


def top_stores_demo(stores: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The demo's form of the top list: ``store_name, products``, no rank."""
    return (
        store_product_counts(stores, products)
        .orderBy(F.desc("product_count"), F.asc("store_name"))
        .limit(k)
        .select("store_name", F.col("product_count").alias("products"))
    )


def stores_left_join_products(stores: DataFrame, products: DataFrame) -> DataFrame:
    """Every store with each of its products; stores without products once, with NULL product columns.

    Written as products joined to stores (products lead, so adaptive execution can split the
    partition of a store holding a third of all products and copy its one store row to each
    piece), plus the stores that no product names (an anti join against distinct store ids).
    A plain ``stores LEFT JOIN products`` could not split the hot side.
    """
    s = stores.select("store_id", "store_name")
    p = products.select("store_id", "id", "name", "discounted_price")
    matched = p.join(s, "store_id").select("store_id", "store_name", "id", "name", "discounted_price")
    used = p.select("store_id").where(F.col("store_id").isNotNull()).distinct()
    empty = s.join(used, "store_id", "left_anti").select(
        "store_id",
        "store_name",
        F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("bigint").alias("discounted_price"),
    )
    return matched.unionByName(empty)


def orphan_count(products: DataFrame, stores: DataFrame) -> DataFrame:
    """``orphaned_products``: products whose store_id matches no store (a NULL store_id counts).

    Products are counted per store id first, so the anti join sees one row per id.
    """
    per_store = products.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"))
    orphans = per_store.join(stores.select("store_id").distinct(), "store_id", "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphaned_products"))


def one_row(**metrics: DataFrame) -> DataFrame:
    """Combine one-row, one-column aggregates into a single row, by name, without a cross join."""
    parts = [df.select(F.lit(name).alias("metric"), F.col(df.columns[0]).cast("bigint").alias("value")) for name, df in metrics.items()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.agg(*[F.max(F.when(F.col("metric") == name, F.col("value"))).alias(name) for name in metrics])


def validation_report(stores: DataFrame, products: DataFrame) -> DataFrame:
    """One row: ``stores_count, products_count, orphaned_products``. Orphans are reported, not an error."""
    return one_row(
        stores_count=stores.agg(F.count(F.lit(1))),
        products_count=products.agg(F.count(F.lit(1))),
        orphaned_products=orphan_count(products, stores),
    )


def labelled_table_counts(stores: DataFrame, products: DataFrame) -> DataFrame:
    """``table_name, total`` for 'Stores' and 'Products'."""
    return stores.agg(F.lit("Stores").alias("table_name"), F.count(F.lit(1)).alias("total")).unionByName(
        products.agg(F.lit("Products").alias("table_name"), F.count(F.lit(1)).alias("total"))
    )


def store_preview(stores: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` stores with the smallest store_id: name and city as stored."""
    return stores.orderBy("store_id").limit(n).select("store_id", "store_name", "store_location_city")


def products_with_null_column(products: DataFrame, column: str = "favorited_count") -> DataFrame:
    """Products whose ``column`` is NULL (an empty string is not NULL)."""
    if column not in products.columns:
        raise ValueError(f"unknown products column: {column}")
    return products.where(F.col(column).isNull()).select("id", "store_id")


def stores_without_products(stores: DataFrame, products: DataFrame) -> DataFrame:
    """Stores whose store_id no product carries."""
    used = products.select("store_id").where(F.col("store_id").isNotNull()).distinct()
    return stores.join(used, "store_id", "left_anti").select("store_id", "store_name", "updated_at")


def store_name_collisions(stores: DataFrame) -> DataFrame:
    """Store names held by two or more stores, with their ids sorted.

    Collecting ids per name is bounded by the stores sharing one name, not by products.
    """
    return (
        stores.groupBy("store_name")
        .agg(F.count(F.lit(1)).alias("stores"), F.sort_array(F.collect_list("store_id")).alias("store_ids"))
        .where("stores >= 2")
    )


def store_summary(stores: DataFrame, products: DataFrame) -> DataFrame:
    """Per store: product count, total stock and sales, mean rating and latest crawl of its products."""
    per_store = (
        products.where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            F.sum("stocks").alias("total_stocks"),
            F.sum("sold_count").alias("total_sold"),
            F.avg(F.col("rating").cast("double")).alias("avg_rating"),
            F.max("crawled_at").alias("last_crawled_at"),
        )
    )
    return stores.select("store_id", "store_name", "store_location_city").join(per_store, "store_id", "left").select(
        "store_id",
        "store_name",
        "store_location_city",
        F.coalesce("product_count", F.lit(0)).cast("bigint").alias("product_count"),
        F.coalesce("total_stocks", F.lit(0)).cast("bigint").alias("total_stocks"),
        F.coalesce("total_sold", F.lit(0)).cast("bigint").alias("total_sold"),
        F.col("avg_rating").cast("double").alias("avg_rating"),
        "last_crawled_at",
    )


def products_by_price_range(products: DataFrame, lo: int = 100_000, hi: int = 500_000) -> DataFrame:
    """Products with ``lo <= discounted_price <= hi``; the range reaches the Parquet scan."""
    return products.where(F.col("discounted_price").between(lo, hi)).select("id", "store_id", "discounted_price")


def products_by_category(products: DataFrame, main_category: str = "ELEKTRONIK", category: str | None = None) -> DataFrame:
    """Products of one main category, optionally of one category; exact text, pushed to the scan."""
    cond = F.col("main_category") == F.lit(main_category)
    if category is not None:
        cond = cond & (F.col("category") == F.lit(category))
    return products.where(cond).select("id", "store_id", "category", "name")


def stores_by_location(stores: DataFrame, products: DataFrame) -> DataFrame:
    """Stores and their products per (province, city), NULL a value of its own."""
    per_store = stores.select("store_id", "store_location_province", "store_location_city").join(
        products_per_store(products), "store_id", "left"
    )
    return per_store.groupBy("store_location_province", "store_location_city").agg(
        F.count(F.lit(1)).alias("stores"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("products")
    )


def top_rated_products(products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-rated products per main category (rating, then reviews, both NULLs last; then id).

    The rank filter lets Spark plan a partial per-group limit before the shuffle, so a dominant
    category sends at most ``k`` rows per task.
    """
    w = Window.partitionBy("main_category").orderBy(
        F.col("rating").desc_nulls_last(), F.col("total_review").desc_nulls_last(), F.col("id").asc()
    )
    return (
        products.select("main_category", "id", "rating", "total_review")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("main_category", "rank", "id", "rating", "total_review")
    )
