"""The feed jobs stated in SQL (DuckDB dialect), used to check the DataFrame versions.

Each constant is named for the job whose rows it returns. The fragments at the top spell the
cleaning rules once: clean text, decimal-number text, whole numbers and lenient timestamps.
"""

WS = (
    "[\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
NUM = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"
TS = (
    "([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\\.[0-9]+)?)?)?"
    "(?:Z|[+-][0-9]{2}:[0-9]{2})?"
)


def clean(x: str) -> str:
    return f"trim(regexp_replace(replace(coalesce({x}, ''), '\\n', ' '), '{WS}+', ' ', 'g'), ' ')"


def is_num(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '{NUM}'), false)"


def whole(x: str) -> str:
    plain = f"regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"
    intpart = (
        f"TRY_CAST(regexp_extract({x}, '^([+-]?)', 1) || "
        f"CASE WHEN regexp_extract({x}, '^[+-]?([0-9]*)', 1) = '' THEN '0' "
        f"ELSE regexp_extract({x}, '^[+-]?([0-9]*)', 1) END AS BIGINT)"
    )
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL WHEN {plain} THEN {intpart} "
        f"WHEN {is_num(x)} THEN TRY_CAST(trunc(TRY_CAST({x} AS DOUBLE)) AS BIGINT) END)"
    )


def ts(x: str) -> str:
    day = f"regexp_extract({x}, '^{TS}$', 1)"
    hm = f"regexp_extract({x}, '^{TS}$', 2)"
    sec = f"regexp_extract({x}, '^{TS}$', 3)"
    text = f"{day} || ' ' || (CASE WHEN {hm} = '' THEN '00:00' ELSE {hm} END) || (CASE WHEN {sec} = '' THEN ':00' ELSE {sec} END)"
    return (
        f"(CASE WHEN coalesce(regexp_full_match({x}, '{TS}'), false) "
        f"AND {day} BETWEEN '1677-09-22' AND '2262-04-11' THEN TRY_CAST({text} AS TIMESTAMP) END)"
    )


def first_rows(key: str, per: str = "", where: str = "TRUE") -> str:
    part = f"{per}, {key}" if per else key
    return (
        f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {part} "
        f"ORDER BY feed_file, feed_pos) AS _rn FROM listing_feed WHERE {where}) WHERE _rn = 1)"
    )


def clean_stores_select(src: str, per: str = "") -> str:
    lead = f"{per}, " if per else ""
    return f"""SELECT {lead}store_id, store_url, upper({clean("coalesce(store_name, 'UNKNOWN')")}) AS store_name,
  {clean("store_description")} AS store_description,
  coalesce({whole("store_active_product_count")}, 0) AS store_active_product_count,
  coalesce(store_location_province, 'UNKNOWN') AS store_location_province,
  coalesce(store_location_city, 'UNKNOWN') AS store_location_city,
  store_location_latitude, store_location_longitude, {clean("store_terms_condition")} AS store_terms_condition,
  store_image_avatar, store_image_header, {ts("store_last_active")} AS store_last_active,
  {ts("store_store_creted_at")} AS store_created_at, coalesce({whole("store_count")}, 0) AS store_count
FROM {src}"""


def clean_products_select(src: str, per: str = "") -> str:
    lead = f"{per}, " if per else ""
    return f"""SELECT {lead}id, store_id, {clean("coalesce(name, 'UNKNOWN')")} AS name, {clean("description")} AS description,
  upper(coalesce(category, 'UNCATEGORIZED')) AS category, upper(coalesce(main_category, 'UNCATEGORIZED')) AS main_category,
  coalesce({whole("original_price")}, 0) AS original_price, coalesce({whole("discounted_price")}, 0) AS discounted_price,
  coalesce({whole("discount_percentage")}, 0) AS discount_percentage, coalesce(url, '') AS url,
  image_large, image_small, coalesce(CAST(rating AS DOUBLE), 0.0) AS rating,
  coalesce({whole("stocks")}, 0) AS stocks, coalesce({whole("sold_count")}, 0) AS sold_count,
  coalesce({whole("view_count")}, 0) AS view_count, favorited_count, coalesce({whole("total_review")}, 0) AS total_review,
  upper(item_condition) AS item_condition, source, {ts("product_created_at")} AS product_created_at,
  {ts("product_updated_at")} AS product_updated_at, {ts("crawled")} AS crawled_at, {ts("created_at")} AS created_at
FROM {src}"""


CLEAN_TEXT_DOCUMENTS_SQL = f"SELECT doc_id, {clean('text')} AS text FROM documents"

PROJECT_STORE_COLUMNS_SQL = """SELECT store_id, store_url, store_name, store_description, store_active_product_count,
  store_location_province, store_location_city, store_location_latitude, store_location_longitude, store_terms_condition,
  store_image_avatar, store_image_header, store_last_active, store_store_creted_at AS store_created_at, store_count FROM listing_feed"""

PROJECT_PRODUCT_COLUMNS_SQL = """SELECT id, store_id, name, description, category, main_category, original_price, discounted_price,
  discount_percentage, url, image_large, image_small, rating, stocks, sold_count, view_count, favorited_count, total_review,
  item_condition, source, product_created_at, product_updated_at, crawled AS crawled_at, created_at FROM listing_feed"""

FIRST_ROW_PER_KEY_SQL = f"SELECT id AS key_value, feed_file, feed_pos FROM {first_rows('id')}"

CLEAN_STORES_SQL = clean_stores_select(first_rows("store_id"))

CLEAN_PRODUCTS_SQL = clean_products_select(first_rows("id"))

STRICT_INTEGER_COUNTS_SQL = f"""SELECT id, coalesce({whole('discount_percentage')}, 0) AS discount_percentage,
  coalesce({whole('stocks')}, 0) AS stocks, coalesce({whole('sold_count')}, 0) AS sold_count,
  coalesce({whole('view_count')}, 0) AS view_count, coalesce({whole('total_review')}, 0) AS total_review
FROM {first_rows('id')}"""

LENIENT_PRICES_SQL = f"""SELECT feed_file, feed_pos, coalesce({whole('original_price')}, 0) AS original_price,
  coalesce({whole('discounted_price')}, 0) AS discounted_price FROM listing_feed"""

LENIENT_TIMESTAMPS_SQL = f"""SELECT feed_file, feed_pos, {ts('product_created_at')} AS product_created_at,
  {ts('product_updated_at')} AS product_updated_at, {ts('crawled')} AS crawled_at,
  {ts('store_last_active')} AS store_last_active FROM listing_feed"""

FILL_NULL_DEFAULTS_SQL = """SELECT feed_file, feed_pos, coalesce(store_name, 'UNKNOWN') AS store_name,
  coalesce(store_location_province, 'UNKNOWN') AS store_location_province,
  coalesce(store_location_city, 'UNKNOWN') AS store_location_city,
  coalesce(category, 'UNCATEGORIZED') AS category, coalesce(main_category, 'UNCATEGORIZED') AS main_category,
  coalesce(url, '') AS url FROM listing_feed"""

UPPER_CASE_LABELS_SQL = """SELECT DISTINCT column_name, raw_value, upper(raw_value) AS upper_value FROM (
  SELECT 'item_condition' AS column_name, item_condition AS raw_value FROM listing_feed
  UNION ALL SELECT 'category', category FROM listing_feed
  UNION ALL SELECT 'main_category', main_category FROM listing_feed)"""

FEED_STAGE_SHAPE_SQL = """SELECT 'raw' AS stage, COUNT(*) AS row_count, 40 AS column_count FROM listing_feed
UNION ALL SELECT 'stores', COUNT(DISTINCT coalesce(store_id, '<null>')) + 0 * COUNT(*), 15 FROM listing_feed
UNION ALL SELECT 'products', COUNT(DISTINCT coalesce(id, '<null>')) + 0 * COUNT(*), 24 FROM listing_feed"""

_PROFILE_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM listing_feed"
    for c in ["feed_file", "feed_pos", "store_id", "store_url", "store_name", "store_description",
              "store_active_product_count", "store_location_province", "store_location_city",
              "store_location_latitude", "store_location_longitude", "store_terms_condition",
              "store_image_avatar", "store_image_header", "store_last_active", "store_store_creted_at",
              "store_count", "id", "name", "description", "category", "main_category", "original_price",
              "discounted_price", "discount_percentage", "url", "image_large", "image_small", "rating",
              "stocks", "sold_count", "view_count", "favorited_count", "total_review", "item_condition",
              "source", "product_created_at", "product_updated_at", "crawled", "created_at"]
)

FEED_COLUMN_PROFILE_SQL = f"""SELECT column_name, COUNT(*) FILTER (WHERE value IS NULL) AS nulls,
  COUNT(*) FILTER (WHERE value IS NOT NULL AND regexp_full_match(value, '{WS}*')) AS blanks,
  COUNT(DISTINCT value) AS distinct_values, CAST(MAX(length(value)) AS INT) AS max_length
FROM ({_PROFILE_UNION}) GROUP BY column_name"""

STORE_ATTRIBUTE_CONFLICTS_SQL = f"""SELECT * FROM (
  SELECT store_id, COUNT(*) AS records,
    COUNT(DISTINCT CASE WHEN store_name IS NOT NULL THEN upper({clean('store_name')}) END) AS name_variants,
    COUNT(DISTINCT store_location_city) AS city_variants
  FROM listing_feed WHERE store_id IS NOT NULL GROUP BY store_id)
WHERE name_variants > 1 OR city_variants > 1"""

LATE_CRAWL_RECORDS_SQL = f"""SELECT f.feed_date, COUNT(*) AS records,
  COUNT(*) FILTER (WHERE CAST({ts('l.crawled')} AS DATE) < f.feed_date) AS late_records,
  CAST(MAX(CASE WHEN CAST({ts('l.crawled')} AS DATE) < f.feed_date
       THEN f.feed_date - CAST({ts('l.crawled')} AS DATE) END) AS INT) AS max_days_late,
  COUNT(*) FILTER (WHERE {ts('l.crawled')} IS NULL) AS unparsed
FROM listing_feed l LEFT JOIN feed_files f ON l.feed_file = f.feed_file GROUP BY f.feed_date"""

FEED_MANIFEST_RECONCILE_SQL = """SELECT coalesce(f.feed_file, c.feed_file) AS feed_file, coalesce(c.n, 0) AS records,
  CASE WHEN f.feed_file IS NULL THEN 'unlisted' WHEN f.file_format NOT IN ('json', 'csv') THEN 'unsupported'
       WHEN coalesce(c.n, 0) = 0 THEN 'empty' ELSE 'ok' END AS status,
  CASE WHEN f.feed_file IS NOT NULL THEN CAST(f.landed_at AS DATE) > f.feed_date END AS landed_late
FROM feed_files f FULL JOIN (SELECT feed_file, COUNT(*) AS n FROM listing_feed GROUP BY feed_file) c
  ON f.feed_file = c.feed_file"""

_RAW = ["store_id", "store_url", "store_name", "store_description", "store_active_product_count",
        "store_location_province", "store_location_city", "store_location_latitude", "store_location_longitude",
        "store_terms_condition", "store_image_avatar", "store_image_header", "store_last_active",
        "store_store_creted_at", "store_count", "id", "name", "description", "category", "main_category",
        "original_price", "discounted_price", "discount_percentage", "url", "image_large", "image_small", "rating",
        "stocks", "sold_count", "view_count", "favorited_count", "total_review", "item_condition", "source",
        "product_created_at", "product_updated_at", "crawled", "created_at"]
_SAME_AS_KEPT = " AND ".join(f"r.{c} IS NOT DISTINCT FROM k.{c}" for c in _RAW)

DUPLICATE_LISTING_PROFILE_SQL = f"""WITH r AS (SELECT *, row_number() OVER (PARTITION BY feed_file, id ORDER BY feed_pos) AS rn
  FROM listing_feed), k AS (SELECT * FROM r WHERE rn = 1)
SELECT r.feed_file, COUNT(*) AS records, COUNT(*) FILTER (WHERE r.rn = 1) AS kept,
  COUNT(*) FILTER (WHERE r.rn > 1) AS dropped,
  COUNT(*) FILTER (WHERE r.rn > 1 AND {_SAME_AS_KEPT}) AS identical,
  COUNT(*) FILTER (WHERE r.rn > 1 AND NOT ({_SAME_AS_KEPT})) AS conflicting
FROM r JOIN k ON r.feed_file = k.feed_file AND r.id IS NOT DISTINCT FROM k.id GROUP BY r.feed_file"""

DAILY_PRODUCT_PRICE_SERIES_SQL = f"""SELECT id, CAST(regexp_extract(feed_file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/[^/]*$', 1) AS DATE) AS feed_date,
  COUNT(*) AS records, COUNT(*) FILTER (WHERE {is_num('discounted_price')}) AS priced,
  MIN(CASE WHEN {is_num('discounted_price')} THEN {whole('discounted_price')} END) AS min_price,
  MAX(CASE WHEN {is_num('discounted_price')} THEN {whole('discounted_price')} END) AS max_price
FROM listing_feed WHERE id IS NOT NULL GROUP BY 1, 2"""

ORPHAN_PRODUCTS_SQL = f"""SELECT store_id, COUNT(*) AS orphan_products FROM {first_rows('id')} p
WHERE NOT EXISTS (SELECT 1 FROM stores_current s WHERE s.store_id = p.store_id) GROUP BY store_id"""

PRODUCTS_MOVED_BETWEEN_STORES_SQL = f"""SELECT p.id, c.store_id AS old_store_id, p.store_id AS new_store_id
FROM {first_rows('id')} p JOIN products_current c ON p.id = c.id WHERE p.store_id IS DISTINCT FROM c.store_id"""

NEW_STORES_IN_FEED_SQL = f"""SELECT s.store_id, upper({clean("coalesce(s.store_name, 'UNKNOWN')")}) AS store_name,
  (SELECT COUNT(*) FROM {first_rows('id')} p WHERE p.store_id IS NOT DISTINCT FROM s.store_id) AS products
FROM {first_rows('store_id')} s
WHERE NOT EXISTS (SELECT 1 FROM stores_current c WHERE c.store_id = s.store_id)"""

SPLIT_FEED_SQL = f"""WITH s AS {first_rows('store_id')}, p AS {first_rows('id')},
e AS (SELECT COUNT(*) AS n FROM s WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.store_id = s.store_id))
SELECT 'stores' AS table_name, (SELECT COUNT(*) FROM s) AS row_count, (SELECT n FROM e) AS empty_stores
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM p), (SELECT n FROM e)"""
