"""Reports over the current warehouse tables ``stores_current`` and ``products_current``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import reports
from shelfline.session import job_dir
from shelfline.sources.tables import read_table

# The top list in SQL, as a check on the DataFrame version (tables registered under their names).
TOP_STORES_BY_PRODUCT_COUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY product_count DESC, store_name) AS INT) AS rank, store_name, product_count
FROM (
  SELECT s.store_name, CAST(COUNT(p.id) AS BIGINT) AS product_count
  FROM stores_current s LEFT JOIN products_current p ON s.store_id = p.store_id
  GROUP BY s.store_name
  ORDER BY product_count DESC, s.store_name
  LIMIT 10
) t
"""

STORE_PRODUCT_COUNTS_SQL = """
SELECT s.store_name, CAST(COUNT(p.id) AS BIGINT) AS product_count
FROM stores_current s LEFT JOIN products_current p ON s.store_id = p.store_id
GROUP BY s.store_name
"""

TOP3_STORES_DEMO_SQL = """
SELECT s.store_name, CAST(COUNT(p.id) AS BIGINT) AS products
FROM stores_current s LEFT JOIN products_current p ON s.store_id = p.store_id
GROUP BY s.store_name ORDER BY products DESC, s.store_name LIMIT 3
"""

WAREHOUSE_VALIDATION_REPORT_SQL = """
SELECT (SELECT COUNT(*) FROM stores_current) AS stores_count,
       (SELECT COUNT(*) FROM products_current) AS products_count,
       (SELECT COUNT(*) FROM products_current p LEFT JOIN stores_current s ON p.store_id = s.store_id
         WHERE s.store_id IS NULL) AS orphaned_products
"""

LABELLED_TABLE_COUNTS_SQL = """
SELECT 'Stores' AS table_name, COUNT(*) AS total FROM stores_current
UNION ALL
SELECT 'Products' AS table_name, COUNT(*) AS total FROM products_current
"""

STORE_PREVIEW_SQL = """
SELECT store_id, store_name, store_location_city FROM stores_current ORDER BY store_id LIMIT 3
"""

STORES_LEFT_JOIN_PRODUCTS_SQL = """
SELECT s.store_id, s.store_name, p.id, p.name, p.discounted_price
FROM stores_current s LEFT JOIN products_current p ON s.store_id = p.store_id
"""

PRODUCTS_WITH_NULL_COLUMN_SQL = """
SELECT id, store_id FROM products_current WHERE favorited_count IS NULL
"""

STORES_WITHOUT_PRODUCTS_SQL = """
SELECT store_id, store_name, updated_at FROM stores_current s
WHERE NOT EXISTS (SELECT 1 FROM products_current p WHERE p.store_id = s.store_id)
"""

STORE_NAME_COLLISIONS_SQL = """
SELECT store_name, COUNT(*) AS stores, list_sort(list(store_id)) AS store_ids
FROM stores_current GROUP BY store_name HAVING COUNT(*) >= 2
"""

STORE_SUMMARY_MART_SQL = """
SELECT s.store_id, s.store_name, s.store_location_city,
       CAST(COUNT(p.id) AS BIGINT) AS product_count,
       CAST(COALESCE(SUM(p.stocks), 0) AS BIGINT) AS total_stocks,
       CAST(COALESCE(SUM(p.sold_count), 0) AS BIGINT) AS total_sold,
       AVG(CAST(p.rating AS DOUBLE)) AS avg_rating,
       MAX(p.crawled_at) AS last_crawled_at
FROM stores_current s LEFT JOIN products_current p ON s.store_id = p.store_id
GROUP BY s.store_id, s.store_name, s.store_location_city
"""

PRODUCTS_BY_PRICE_RANGE_SQL = """
SELECT id, store_id, discounted_price FROM products_current WHERE discounted_price BETWEEN 100000 AND 500000
"""

PRODUCTS_BY_CATEGORY_LOOKUP_SQL = """
SELECT id, store_id, category, name FROM products_current WHERE main_category = 'ELEKTRONIK'
"""

STORES_BY_LOCATION_SQL = """
SELECT s.store_location_province, s.store_location_city, COUNT(DISTINCT s.store_id) AS stores,
       CAST(COUNT(p.id) AS BIGINT) AS products
FROM stores_current s LEFT JOIN products_current p ON s.store_id = p.store_id
GROUP BY s.store_location_province, s.store_location_city
"""

TOP_RATED_PRODUCTS_SQL = """
SELECT main_category, CAST(rank AS INT) AS rank, id, rating, total_review FROM (
  SELECT main_category, id, rating, total_review,
         row_number() OVER (PARTITION BY main_category
                            ORDER BY rating DESC NULLS LAST, total_review DESC NULLS LAST, id) AS rank
  FROM products_current) t
WHERE rank <= 10
"""


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "stores_current"), read_table(spark, tables_dir, "products_current")


def top_stores_by_product_count(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k store names with the most products (products joined to stores by store_id)."""
    return reports.top_stores_by_product_count(*_tables(spark, tables_dir), k=k)


def top3_stores_demo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demo's top three store names with their product counts."""
    return reports.top_stores_demo(*_tables(spark, tables_dir), k=3)


def store_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products per store name, with empty stores counted as zero."""
    return reports.store_product_counts(*_tables(spark, tables_dir))


def warehouse_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store, product and orphaned-product counts of the warehouse tables."""
    return reports.validation_report(*_tables(spark, tables_dir))


def labelled_table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row totals of the two warehouse tables, labelled 'Stores' and 'Products'."""
    return reports.labelled_table_counts(*_tables(spark, tables_dir))


def store_preview(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Name and city of the n stores with the smallest ids."""
    return reports.store_preview(read_table(spark, tables_dir, "stores_current"), n)


def stores_left_join_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store with each of its products, keeping stores that have none."""
    return reports.stores_left_join_products(*_tables(spark, tables_dir))


def products_with_null_column(spark: SparkSession, tables_dir: str, column: str = "favorited_count") -> DataFrame:
    """Products whose value in ``column`` is missing."""
    return reports.products_with_null_column(read_table(spark, tables_dir, "products_current"), column)


def stores_without_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores that no product refers to."""
    return reports.stores_without_products(*_tables(spark, tables_dir))


def store_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store names shared by several stores (they merge in reports grouped by name)."""
    return reports.store_name_collisions(read_table(spark, tables_dir, "stores_current"))


def store_summary_mart(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-store product summary, written as a reporting table and returned as read back."""
    summary = reports.store_summary(*_tables(spark, tables_dir))
    out = out_dir or job_dir(spark, "store_summary_mart")
    summary.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def products_by_price_range(spark: SparkSession, tables_dir: str, lo: int = 100_000, hi: int = 500_000) -> DataFrame:
    """Products whose final price lies in [lo, hi]."""
    return reports.products_by_price_range(read_table(spark, tables_dir, "products_current"), lo, hi)


def products_by_category_lookup(
    spark: SparkSession, tables_dir: str, main_category: str = "ELEKTRONIK", category: str | None = None
) -> DataFrame:
    """Products of a main category, optionally of one category."""
    return reports.products_by_category(read_table(spark, tables_dir, "products_current"), main_category, category)


def stores_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores and their products per province and city."""
    return reports.stores_by_location(*_tables(spark, tables_dir))


def top_rated_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The best-rated products of each main category."""
    return reports.top_rated_products(read_table(spark, tables_dir, "products_current"), k)
