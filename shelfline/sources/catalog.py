"""The warehouse tables as catalog tables: DDL with types, defaults and comments, from the specs.

A catalog table points at one published version folder; publishing a new version moves the
pointer with ``ALTER TABLE ... SET LOCATION``, one metadata step, so SQL readers switch versions
at once. Tables are unpartitioned, since partition locations would not follow the table's.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfline.spec import Column, TableSpec

# What each warehouse column holds, for the catalog comments.
COLUMN_COMMENTS = {
    "store_id": "Store key as crawled (exact text)",
    "store_name": "Cleaned, upper-case store name; UNKNOWN when missing",
    "store_url": "Store page URL",
    "store_description": "Cleaned store description",
    "store_active_product_count": "Active products the store reports",
    "store_location_province": "Province as crawled; UNKNOWN when missing",
    "store_location_city": "City as crawled; UNKNOWN when missing",
    "store_location_latitude": "Latitude, 8 decimals",
    "store_location_longitude": "Longitude, 8 decimals",
    "store_terms_condition": "Cleaned terms and conditions",
    "store_image_avatar": "Avatar image URL",
    "store_image_header": "Header image URL",
    "store_last_active": "Last activity, wall clock",
    "store_created_at": "Store creation time, wall clock",
    "store_count": "Store count as crawled",
    "id": "Product key as crawled (exact text)",
    "name": "Cleaned product name; UNKNOWN when missing",
    "description": "Cleaned product description",
    "category": "Upper-case category; UNCATEGORIZED when missing",
    "main_category": "Upper-case main category; UNCATEGORIZED when missing",
    "original_price": "Price before discount, whole units",
    "discounted_price": "Final price, whole units",
    "discount_percentage": "Discount in percent",
    "url": "Product page URL; empty when missing",
    "image_large": "Large image URL",
    "image_small": "Small image URL",
    "rating": "Average rating, 2 decimals",
    "stocks": "Units in stock",
    "sold_count": "Units sold",
    "view_count": "Page views",
    "favorited_count": "Times marked as favourite; NULL when unknown",
    "total_review": "Number of reviews",
    "item_condition": "Upper-case item condition",
    "source": "Crawl source",
    "product_created_at": "Product creation time, wall clock",
    "product_updated_at": "Product update time, wall clock",
    "crawled_at": "Crawl time, wall clock",
    "created_at": "First load of the row",
    "updated_at": "Latest load that touched the row",
}

# Column defaults of the warehouse: counts start at 0, ratings at 0.00, audit stamps at load time.
DEFAULT_ZERO = {
    "store_active_product_count", "store_count", "discount_percentage", "rating", "stocks", "sold_count",
    "view_count", "total_review",
}
DEFAULT_NOW = {"created_at", "updated_at"}


def default_value(column: Column) -> str | None:
    """A warehouse column's default as SQL text."""
    if column.name in DEFAULT_ZERO:
        return "0.00" if column.type.lower().startswith("decimal") else "0"
    return "CURRENT_TIMESTAMP" if column.name in DEFAULT_NOW else None


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_ddl(spec: TableSpec, table: str, location: str) -> str:
    """``CREATE TABLE`` for ``spec`` over ``location``, with defaults and column comments."""
    cols = []
    for c in spec.columns:
        parts = [f"`{c.name}`", c.type.upper()]
        if default_value(c):
            parts.append(f"DEFAULT CAST({default_value(c)} AS {c.type.upper()})")
        if c.name in COLUMN_COMMENTS:
            note = COLUMN_COMMENTS[c.name] + (f" (at most {c.max_length} characters)" if c.max_length else "")
            parts.append(f"COMMENT {_quote(note)}")
        cols.append(" ".join(parts))
    body = ",\n  ".join(cols)
    return (
        f"CREATE TABLE {table} (\n  {body}\n) USING parquet LOCATION {_quote(location)} "
        f"COMMENT {_quote(f'{spec.name}: one row per {spec.key}')}"
    )


def create_table(spark: SparkSession, spec: TableSpec, table: str, location: str, replace: bool = False) -> None:
    """Create (or, with ``replace``, drop and re-create) the catalog table of ``spec`` over ``location``."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(table_ddl(spec, table, location))


def point_table_at(spark: SparkSession, table: str, location: str) -> None:
    """Switch a catalog table to another version folder in one metadata step."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote(location)}")
    spark.catalog.refreshTable(table)
