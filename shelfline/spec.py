"""Table specs: the raw feed layout and the two warehouse tables it is loaded into."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StringType, StructField, StructType

# Source order of a feed: the landing file path, then the record's position in that file.
ORDER_COLUMNS = ("feed_file", "feed_pos")

# The 15 store columns of a raw feed record, in feed order.
STORE_SOURCE_COLUMNS = (
    "store_id", "store_url", "store_name", "store_description", "store_active_product_count",
    "store_location_province", "store_location_city", "store_location_latitude",
    "store_location_longitude", "store_terms_condition", "store_image_avatar", "store_image_header",
    "store_last_active", "store_store_creted_at", "store_count",
)

# The 24 product columns of a raw feed record, in feed order.
PRODUCT_SOURCE_COLUMNS = (
    "id", "store_id", "name", "description", "category", "main_category", "original_price",
    "discounted_price", "discount_percentage", "url", "image_large", "image_small", "rating", "stocks",
    "sold_count", "view_count", "favorited_count", "total_review", "item_condition", "source",
    "product_created_at", "product_updated_at", "crawled", "created_at",
)

# All 38 raw columns (store_id is shared), in the order crawlers write them.
RAW_COLUMNS = STORE_SOURCE_COLUMNS + tuple(c for c in PRODUCT_SOURCE_COLUMNS if c != "store_id")

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])

# Feed columns renamed on the way to the warehouse (the first is misspelt at the source).
STORE_RENAMES = {"store_store_creted_at": "store_created_at"}
PRODUCT_RENAMES = {"crawled": "crawled_at"}

# Integer count columns: NULL -> 0, strict conversion.
STORE_COUNT_COLUMNS = ("store_active_product_count", "store_count")
PRODUCT_COUNT_COLUMNS = ("discount_percentage", "stocks", "sold_count", "view_count", "total_review")
PRICE_COLUMNS = ("original_price", "discounted_price")
STORE_TIMESTAMP_COLUMNS = ("store_last_active", "store_created_at")
PRODUCT_TIMESTAMP_COLUMNS = ("product_created_at", "product_updated_at", "crawled_at", "created_at")

# Default labels used by the NULL fills.
UNKNOWN = "UNKNOWN"
UNCATEGORIZED = "UNCATEGORIZED"


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    max_length: int | None = None
    not_null: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: tuple[Column, ...]
    # Audit columns set by the load itself.
    audit: tuple[str, ...] = ("created_at", "updated_at")
    # True when created_at comes from the batch on insert (products); False when the load clock sets it.
    created_from_batch: bool = False
    foreign_keys: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def batch_names(self) -> list[str]:
        """Columns a cleaned batch carries: everything but the load's own audit stamps."""
        own = set(self.audit) - ({"created_at"} if self.created_from_batch else set())
        return [c.name for c in self.columns if c.name not in own]

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)


STORES = TableSpec(
    name="stores",
    key="store_id",
    columns=(
        Column("store_id", "string", 50, True),
        Column("store_name", "string", 255, True),
        Column("store_url", "string"),
        Column("store_description", "string"),
        Column("store_active_product_count", "int"),
        Column("store_location_province", "string", 100),
        Column("store_location_city", "string", 100),
        Column("store_location_latitude", "decimal(10,8)"),
        Column("store_location_longitude", "decimal(11,8)"),
        Column("store_terms_condition", "string"),
        Column("store_image_avatar", "string"),
        Column("store_image_header", "string"),
        Column("store_last_active", "timestamp_ntz"),
        Column("store_created_at", "timestamp_ntz"),
        Column("store_count", "int"),
        Column("created_at", "timestamp_ntz"),
        Column("updated_at", "timestamp_ntz"),
    ),
)

PRODUCTS = TableSpec(
    name="products",
    key="id",
    columns=(
        Column("id", "string", 50, True),
        Column("store_id", "string", 50, True),
        Column("name", "string", 500, True),
        Column("description", "string"),
        Column("category", "string", 200),
        Column("main_category", "string", 200),
        Column("original_price", "bigint"),
        Column("discounted_price", "bigint"),
        Column("discount_percentage", "int"),
        Column("url", "string"),
        Column("image_large", "string"),
        Column("image_small", "string"),
        Column("rating", "decimal(3,2)"),
        Column("stocks", "int"),
        Column("sold_count", "int"),
        Column("view_count", "int"),
        Column("favorited_count", "int"),
        Column("total_review", "int"),
        Column("item_condition", "string", 50),
        Column("source", "string", 50),
        Column("product_created_at", "timestamp_ntz"),
        Column("product_updated_at", "timestamp_ntz"),
        Column("crawled_at", "timestamp_ntz"),
        Column("created_at", "timestamp_ntz"),
        Column("updated_at", "timestamp_ntz"),
    ),
    created_from_batch=True,
    foreign_keys={"store_id": ("stores", "store_id")},
)

SPECS = {"stores": STORES, "products": PRODUCTS}
