"""The constraint reports stated in SQL (DuckDB dialect), used to check the DataFrame versions."""

from shelfline.jobs.feed_sql import clean_products_select, clean_stores_select, first_rows, is_num

PER_FILE_STORES = clean_stores_select(first_rows("store_id", "feed_file"), "feed_file")
PER_FILE_PRODUCTS = clean_products_select(first_rows("id", "feed_file"), "feed_file")


def _fit_rows(stores: str, products: str, lead: str) -> str:
    """Column-fit violations as rows ``lead..., table_name, column_name, row_key, value``."""
    parts = []
    for table, src, key, limits in (
        ("stores", stores, "store_id", {"store_id": 50, "store_name": 255, "store_location_province": 100,
                                        "store_location_city": 100}),
        ("products", products, "id", {"id": 50, "store_id": 50, "name": 500, "category": 200,
                                      "main_category": 200, "item_condition": 50, "source": 50}),
    ):
        for col, n in limits.items():
            parts.append(f"SELECT {lead}'{table}' AS table_name, '{col}' AS column_name, {key} AS row_key, "
                         f"CAST({col} AS VARCHAR) AS value FROM {src} WHERE length(rtrim({col}, ' ')) > {n}")
    for col, lim in (("store_location_latitude", 100), ("store_location_longitude", 1000)):
        parts.append(
            f"SELECT {lead}'stores', '{col}', store_id, {col} FROM {stores} WHERE {col} IS NOT NULL AND "
            f"(NOT {is_num(col)} OR abs(round(CAST({col} AS DECIMAL(38,18)), 8)) >= {lim})"
        )
    for col in ("store_active_product_count", "store_count"):
        parts.append(f"SELECT {lead}'stores', '{col}', store_id, CAST({col} AS VARCHAR) FROM {stores} "
                     f"WHERE {col} NOT BETWEEN -2147483648 AND 2147483647")
    for col in ("discount_percentage", "stocks", "sold_count", "view_count", "total_review"):
        parts.append(f"SELECT {lead}'products', '{col}', id, CAST({col} AS VARCHAR) FROM {products} "
                     f"WHERE {col} NOT BETWEEN -2147483648 AND 2147483647")
    parts.append(f"SELECT {lead}'products', 'rating', id, CAST(rating AS VARCHAR) FROM {products} "
                 f"WHERE abs(round(CAST(CAST(rating AS VARCHAR) AS DECIMAL(38,18)), 2)) >= 10")
    parts.append(
        f"SELECT {lead}'products', 'favorited_count', id, favorited_count FROM {products} WHERE favorited_count IS NOT NULL "
        f"AND (NOT {is_num('favorited_count')} OR round_even(CAST(favorited_count AS DECIMAL(38,18)), 0) "
        f"NOT BETWEEN -2147483648 AND 2147483647)"
    )
    return " UNION ALL ".join(parts)


def _not_null_rows(stores: str, products: str, lead: str) -> str:
    return f"""SELECT {lead}'stores' AS table_name, 'store_id' AS column_name, store_id AS row_key FROM {stores} WHERE store_id IS NULL
UNION ALL SELECT {lead}'stores', 'store_name', store_id FROM {stores} WHERE store_name IS NULL
UNION ALL SELECT {lead}'products', 'id', id FROM {products} WHERE id IS NULL
UNION ALL SELECT {lead}'products', 'store_id', id FROM {products} WHERE store_id IS NULL
UNION ALL SELECT {lead}'products', 'name', id FROM {products} WHERE name IS NULL"""


def _fk_rows(stores: str, products: str, lead: str, same: str) -> str:
    return f"""SELECT {lead}id, store_id FROM {products} p WHERE store_id IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM stores_current s WHERE s.store_id = p.store_id)
AND NOT EXISTS (SELECT 1 FROM {stores} b WHERE b.store_id = p.store_id {same})"""


NOT_NULL_VIOLATIONS_SQL = _not_null_rows(f"({PER_FILE_STORES})", f"({PER_FILE_PRODUCTS})", "feed_file, ")

DUPLICATE_KEY_VIOLATIONS_SQL = """SELECT feed_file, 'products' AS table_name, id AS key_value, COUNT(*) AS occurrences
FROM listing_feed WHERE id IS NOT NULL GROUP BY feed_file, id HAVING COUNT(*) > 1
UNION ALL SELECT feed_file, 'stores', store_id, COUNT(*) FROM listing_feed WHERE store_id IS NOT NULL
GROUP BY feed_file, store_id HAVING COUNT(*) > 1"""

COLUMN_FIT_VIOLATIONS_SQL = _fit_rows(f"({PER_FILE_STORES})", f"({PER_FILE_PRODUCTS})", "feed_file, ")

FOREIGN_KEY_VIOLATIONS_SQL = _fk_rows(
    f"({PER_FILE_STORES})", f"({PER_FILE_PRODUCTS})", "feed_file, ", "AND b.feed_file = p.feed_file"
)

REJECTED_FILE_REPORT_SQL = f"""SELECT feed_file, COUNT(*) AS violations, list_sort(list(DISTINCT table_name || '.' || column_name)) AS rules
FROM (SELECT feed_file, table_name, column_name FROM ({NOT_NULL_VIOLATIONS_SQL})
      UNION ALL SELECT feed_file, table_name, column_name FROM ({COLUMN_FIT_VIOLATIONS_SQL})
      UNION ALL SELECT feed_file, 'products', 'store_id' FROM ({FOREIGN_KEY_VIOLATIONS_SQL}))
GROUP BY feed_file"""

_DAY = "feed_file LIKE 'landing/2026-01-27/%'"
_DAY_STORES = f"({clean_stores_select(first_rows('store_id', where=_DAY))})"
_DAY_PRODUCTS = f"({clean_products_select(first_rows('id', where=_DAY))})"

BATCH_CONSTRAINT_REPORT_SQL = f"""SELECT rule, table_name, column_name, COUNT(*) AS violations,
  CASE WHEN bool_or(row_key IS NULL) THEN NULL ELSE min(row_key) END AS first_key
FROM (SELECT 'not_null' AS rule, table_name, column_name, row_key FROM ({_not_null_rows(_DAY_STORES, _DAY_PRODUCTS, "")})
      UNION ALL SELECT 'column_fit', table_name, column_name, row_key FROM ({_fit_rows(_DAY_STORES, _DAY_PRODUCTS, "")})
      UNION ALL SELECT 'foreign_key', 'products', 'store_id', id FROM ({_fk_rows(_DAY_STORES, _DAY_PRODUCTS, "", "")})
      UNION ALL SELECT 'unique', 'stores', 'store_id', store_id FROM {_DAY_STORES} GROUP BY store_id HAVING COUNT(*) > 1
      UNION ALL SELECT 'unique', 'products', 'id', id FROM {_DAY_PRODUCTS} GROUP BY id HAVING COUNT(*) > 1)
GROUP BY rule, table_name, column_name"""
