"""Product crawls in time order: sales from growing sold counts, price moves, and texts lost in cleaning.

Crawls reach the feed late and more than once, so they are ordered by their own crawl time, never by
file, and those of equal product and time count as one. Windows run per product and read each
product's crawls as a sorted stream, so they hold no more than the crawls of one product at once and
spill if that is a lot.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions import clean_text, is_blank, is_decimal_number, lenient_timestamp, whole_number
from shelfline.operators.dedup import first_row_per_key
from shelfline.spec import UNCATEGORIZED


def product_crawls(feed: DataFrame, *numbers: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``id, crawled_at, store_id``, ``numbers`` as BIGINT and ``keep`` as they are: one row per product and crawl time.

    Records without an id, a readable crawl time or one of the numbers are left out. Of several with
    equal id and time, the first in source order counts.
    """
    values = [whole_number(n).alias(n) for n in numbers]
    rows = feed.select("feed_file", "feed_pos", "id", lenient_timestamp("crawled").alias("crawled_at"), "store_id", *values, *keep)
    return _first_of_each(rows.dropna(subset=["id", "crawled_at", *numbers]))


def _first_of_each(rows: DataFrame) -> DataFrame:
    return first_row_per_key(rows, ["id", "crawled_at"]).drop("feed_file", "feed_pos")


def priced_crawls(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``id, crawled_at, price`` and ``keep``: as ``product_crawls``, of records with a final price above 0."""
    rows = feed.select(
        "feed_file", "feed_pos", "id", lenient_timestamp("crawled").alias("crawled_at"), whole_number("discounted_price").alias("price"), *keep
    )
    return _first_of_each(rows.where("id is not null and crawled_at is not null and price > 0"))


def monthly_sales(feed: DataFrame) -> DataFrame:
    """``store_id, month, products, units_sold, revenue`` from the growth of the products' sold counts.

    A crawl's units are what its sold count adds to the highest one before it, so a count that drops for a
    while, or an old crawl that arrives late, sells nothing twice. The first crawl of a product sells nothing.
    """
    crawls = product_crawls(feed, "sold_count", "discounted_price")
    before = Window.partitionBy("id").orderBy("crawled_at").rowsBetween(Window.unboundedPreceding, -1)
    grown = F.col("sold_count").cast("decimal(20,0)") - F.max("sold_count").over(before)
    sold = crawls.withColumn("units", F.greatest(F.coalesce(grown, F.lit(0)), F.lit(0)).cast("decimal(20,0)"))
    price = F.col("discounted_price").cast("decimal(19,0)")
    # Per product first, so that a store with a third of all crawls arrives as one row per product.
    per_product = sold.groupBy("store_id", F.trunc("crawled_at", "month").alias("month"), "id").agg(
        F.sum("units").alias("units"), F.sum((F.col("units") * price).cast("decimal(38,0)")).alias("revenue")
    )
    return per_product.groupBy("store_id", "month").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("units").cast("bigint").alias("units_sold"),
        F.sum("revenue").cast("decimal(38,0)").alias("revenue"),
    )


def price_changes(feed: DataFrame, share: float = 0.2) -> DataFrame:
    """Crawls whose final price moved by more than ``share`` of the price in the crawl before it.

    Only readable prices above 0 take part, so a missing or unreadable price is no move. The comparison
    is exact: a move of just ``share`` is left out. ``change`` is negative for a drop.
    """
    in_time = Window.partitionBy("id").orderBy("crawled_at")
    moves = priced_crawls(feed).select(
        "id",
        "crawled_at",
        F.lag("crawled_at").over(in_time).alias("previous_crawled_at"),
        F.lag("price").over(in_time).alias("previous_price"),
        "price",
    )
    moved = F.col("price") - F.col("previous_price")
    allowed = F.lit(Decimal(str(share))) * F.col("previous_price").cast("decimal(19,0)")
    return moves.where(F.abs(moved).cast("decimal(19,0)") > allowed).withColumn(
        "change", moved.cast("double") / F.col("previous_price").cast("double")
    )


def unproven_discounts(feed: DataFrame, days: int = 30) -> DataFrame:
    """Discounted offers whose original price was never asked in the ``days`` before.

    An offer is a crawl with an original price above its price. It has a row if the product was crawled
    in that time, always at a price below the original one: ``highest_price`` of ``past_crawls``.
    """
    past = f"over (partition by id order by crawled_at range between interval '{days} 0:0:0' day to second preceding and interval '0 0:0:0.000001' day to second preceding)"
    crawls = priced_crawls(feed, keep=("original_price",)).select(
        "id", "crawled_at", whole_number("original_price").alias("original_price"), "price",
        F.expr(f"max(price) {past}").alias("highest_price"), F.expr(f"count(1) {past}").alias("past_crawls"),
    )
    return crawls.where("original_price > price and highest_price < original_price")


def category_price_index(feed: DataFrame) -> DataFrame:
    """How prices move per main category from week to week: ``price_change`` and, from 100 on, ``price_index``.

    Only products with a price in both weeks are compared, by the geometric mean of their changes, so a
    changing range of products moves nothing. A product's price and category of a week are those of its last
    crawl in it; weeks begin on Monday.
    """
    category = F.upper(clean_text(F.coalesce("main_category", F.lit(UNCATEGORIZED))))
    crawls = priced_crawls(feed, keep=("main_category",)).withColumns({"week": F.trunc("crawled_at", "week"), "main_category": category})
    last = crawls.groupBy("id", "week").agg(F.max(F.struct("crawled_at", "price", "main_category")).alias("last"))
    in_time = Window.partitionBy("id").orderBy("week")
    before = F.when(F.lag("week").over(in_time) == F.date_sub("week", 7), F.lag("last.price").over(in_time))
    moves = last.select("last.main_category", "week", F.log(F.col("last.price") / before).alias("move"))
    weeks = moves.groupBy("main_category", "week").agg(
        F.count(F.lit(1)).alias("products"), F.count("move").alias("matched_products"), F.avg("move").alias("move")
    )
    so_far = Window.partitionBy("main_category").orderBy("week")
    return weeks.select(
        "main_category", "week", "products", "matched_products", F.exp("move").alias("price_change"),
        (100 * F.exp(F.coalesce(F.sum("move").over(so_far), F.lit(0.0)))).alias("price_index"),
    )


LENIENT_PRICES = ("original_price", "discounted_price")
LENIENT_TIMES = ("product_created_at", "product_updated_at", "crawled", "created_at", "store_last_active", "store_store_creted_at")


def cleaning_losses(feed: DataFrame) -> DataFrame:
    """Per landing file and raw column, the filled values that lenient cleaning turns into 0 or NULL.

    ``feed_file, column_name, filled_values, lost_values, example``; the example is the smallest lost text.
    Equal lost texts are counted together first, so the example costs no sort of the whole feed.
    """
    lost: dict[str, Column] = {c: ~is_decimal_number(c) for c in LENIENT_PRICES}
    lost |= {c: lenient_timestamp(c).isNull() for c in LENIENT_TIMES}
    values = F.array(*[
        F.when(F.col(c).isNotNull() & ~is_blank(c), F.struct(F.lit(c).alias("column_name"), F.when(bad, F.col(c)).alias("lost_text")))
        for c, bad in lost.items()
    ])
    filled = feed.select("feed_file", F.explode(F.array_compact(values)).alias("v")).select("feed_file", "v.*")
    per_text = filled.groupBy("feed_file", "column_name", "lost_text").agg(F.count(F.lit(1)).alias("n"))
    lost_values = F.sum(F.when(F.col("lost_text").isNotNull(), F.col("n")))
    return per_text.groupBy("feed_file", "column_name").agg(
        F.sum("n").alias("filled_values"), lost_values.alias("lost_values"), F.min("lost_text").alias("example")
    ).where("lost_values > 0")
