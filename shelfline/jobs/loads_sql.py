"""The merge jobs stated in SQL (DuckDB dialect) for the default day and clock."""

from shelfline.jobs.feed_sql import clean_products_select, clean_stores_select, first_rows

DAY = "feed_file LIKE 'landing/2026-01-20/%'"
CLOCK = "TIMESTAMP '2026-03-01 00:00:00'"

_STORES = f"""(SELECT store_id, store_name, store_url, store_description,
  CAST(store_active_product_count AS INTEGER) AS store_active_product_count, store_location_province,
  store_location_city, CAST(round(CAST(store_location_latitude AS DECIMAL(38,18)), 8) AS DECIMAL(10,8)) AS store_location_latitude,
  CAST(round(CAST(store_location_longitude AS DECIMAL(38,18)), 8) AS DECIMAL(11,8)) AS store_location_longitude,
  store_terms_condition, store_image_avatar, store_image_header, store_last_active, store_created_at,
  CAST(store_count AS INTEGER) AS store_count
FROM ({clean_stores_select(first_rows('store_id', where=DAY))}))"""

_PRODUCTS = f"""(SELECT id, store_id, name, description, category, main_category, original_price, discounted_price,
  CAST(discount_percentage AS INTEGER) AS discount_percentage, url, image_large, image_small,
  CAST(round(CAST(CAST(rating AS VARCHAR) AS DECIMAL(38,18)), 2) AS DECIMAL(3,2)) AS rating,
  CAST(stocks AS INTEGER) AS stocks, CAST(sold_count AS INTEGER) AS sold_count, CAST(view_count AS INTEGER) AS view_count,
  CAST(round_even(CAST(favorited_count AS DECIMAL(38,18)), 0) AS INTEGER) AS favorited_count,
  CAST(total_review AS INTEGER) AS total_review, item_condition, source, product_created_at, product_updated_at,
  crawled_at, created_at
FROM ({clean_products_select(first_rows('id', where=DAY))}))"""

_STORE_COLS = ["store_name", "store_url", "store_description", "store_active_product_count", "store_location_province",
               "store_location_city", "store_location_latitude", "store_location_longitude", "store_terms_condition",
               "store_image_avatar", "store_image_header", "store_last_active", "store_created_at", "store_count"]
_PRODUCT_COLS = ["store_id", "name", "description", "category", "main_category", "original_price", "discounted_price",
                 "discount_percentage", "url", "image_large", "image_small", "rating", "stocks", "sold_count",
                 "view_count", "favorited_count", "total_review", "item_condition", "source", "product_created_at",
                 "product_updated_at", "crawled_at"]


def _pick(cols):
    return ",\n  ".join(f"CASE WHEN b._in THEN b.{c} ELSE t.{c} END AS {c}" for c in cols)


UPSERT_STORES_SQL = f"""SELECT coalesce(b.store_id, t.store_id) AS store_id,
  {_pick(_STORE_COLS)},
  CASE WHEN t.store_id IS NOT NULL THEN t.created_at ELSE {CLOCK} END AS created_at,
  CASE WHEN b._in THEN {CLOCK} ELSE t.updated_at END AS updated_at
FROM stores_current t FULL JOIN (SELECT *, TRUE AS _in FROM {_STORES}) b ON t.store_id = b.store_id"""

UPSERT_PRODUCTS_SQL = f"""SELECT coalesce(b.id, t.id) AS id,
  {_pick(_PRODUCT_COLS)},
  CASE WHEN t.id IS NOT NULL THEN t.created_at ELSE b.created_at END AS created_at,
  CASE WHEN b._in THEN {CLOCK} ELSE t.updated_at END AS updated_at
FROM products_current t FULL JOIN (SELECT *, TRUE AS _in FROM {_PRODUCTS}) b ON t.id = b.id"""

LOAD_STATISTICS_SQL = f"""SELECT 'stores' AS table_name, COUNT(*) AS total,
  COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM stores_current s WHERE s.store_id = b.store_id)) AS inserted,
  COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM stores_current s WHERE s.store_id = b.store_id)) AS updated
FROM {_STORES} b
UNION ALL SELECT 'products', COUNT(*),
  COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products_current p WHERE p.id = b.id)),
  COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM products_current p WHERE p.id = b.id))
FROM {_PRODUCTS} b"""

FEED_TO_WAREHOUSE_DAILY_LOAD_SQL = f"""SELECT 'stores' AS table_name, COUNT(*) AS batch_rows,
  COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM stores_current s WHERE s.store_id = b.store_id)) AS inserted,
  COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM stores_current s WHERE s.store_id = b.store_id)) AS updated,
  (SELECT COUNT(*) FROM ({UPSERT_STORES_SQL})) AS rows_after
FROM {_STORES} b
UNION ALL SELECT 'products', COUNT(*),
  COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products_current p WHERE p.id = b.id)),
  COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM products_current p WHERE p.id = b.id)),
  (SELECT COUNT(*) FROM ({UPSERT_PRODUCTS_SQL}))
FROM {_PRODUCTS} b"""

PARENT_THEN_CHILD_LOAD_SQL = f"""SELECT (SELECT COUNT(*) FROM ({UPSERT_STORES_SQL})) AS stores_count,
  (SELECT COUNT(*) FROM ({UPSERT_PRODUCTS_SQL})) AS products_count,
  (SELECT COUNT(*) FROM ({UPSERT_PRODUCTS_SQL}) p WHERE NOT EXISTS (
     SELECT 1 FROM ({UPSERT_STORES_SQL}) s WHERE s.store_id = p.store_id)) AS orphaned_products"""

STAMP_AUDIT_COLUMNS_SQL = f"""SELECT 'stores' AS table_name, b.store_id AS key,
  CASE WHEN s.store_id IS NOT NULL THEN s.created_at ELSE {CLOCK} END AS created_at, {CLOCK} AS updated_at
FROM {_STORES} b LEFT JOIN stores_current s ON s.store_id = b.store_id
UNION ALL SELECT 'products', id, created_at, {CLOCK} FROM {_PRODUCTS}"""

CAST_TO_TARGET_SCHEMA_SQL = f"""SELECT id, rating, stocks, sold_count, discount_percentage, favorited_count FROM {_PRODUCTS}"""

_COMPARED = sorted(_PRODUCT_COLS)
PRODUCT_CHANGE_CAPTURE_SQL = f"""SELECT b.id,
  CASE WHEN t.id IS NULL THEN 'insert' WHEN len(list_filter([{", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM t.{c} THEN '{c}' END" for c in _COMPARED)}], lambda x: x IS NOT NULL)) > 0 THEN 'update' ELSE 'unchanged' END AS change,
  CASE WHEN t.id IS NULL THEN []::VARCHAR[] ELSE list_filter([{", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM t.{c} THEN '{c}' END" for c in _COMPARED)}], lambda x: x IS NOT NULL) END AS changed_columns
FROM {_PRODUCTS} b LEFT JOIN products_current t ON t.id = b.id"""

STALE_OVERWRITE_REPORT_SQL = f"""SELECT b.id, t.crawled_at AS stored_crawled_at, b.crawled_at AS batch_crawled_at,
  CAST(trunc(epoch_us(t.crawled_at) / 1000000.0 - epoch_us(b.crawled_at) / 1000000.0) AS BIGINT) AS lag_seconds
FROM {_PRODUCTS} b JOIN products_current t ON t.id = b.id WHERE b.crawled_at < t.crawled_at"""

CASCADE_DELETE_CLOSED_STORES_SQL = """SELECT 'stores' AS table_name, store_id AS row_key, store_id FROM stores_current
WHERE store_id IN (SELECT store_id FROM store_closures)
UNION ALL SELECT 'products', id, store_id FROM products_current WHERE store_id IN (SELECT store_id FROM store_closures)"""

ATOMIC_TABLE_REPLACE_SQL = f"SELECT id, store_id, updated_at FROM ({UPSERT_PRODUCTS_SQL})"
