"""Reports over all crawls of the feed, each with the SQL that states its rows (DuckDB dialect)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs.feed_sql import WS, clean, is_num, ts, whole
from shelfline.operators import crawls
from shelfline.sources.tables import read_table


def store_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold and revenue per store and month, from the growth of the products' sold counts."""
    return crawls.monthly_sales(read_table(spark, tables_dir, "listing_feed"))


def product_price_changes(spark: SparkSession, tables_dir: str, share: float = 0.2) -> DataFrame:
    """Consecutive crawls of a product whose final price moved by more than ``share``, for alerting."""
    return crawls.price_changes(read_table(spark, tables_dir, "listing_feed"), share)


def unproven_discounts(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Discounted offers whose claimed original price was never asked in the ``days`` before."""
    return crawls.unproven_discounts(read_table(spark, tables_dir, "listing_feed"), days)


def category_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How prices move per main category from week to week, over products seen in both weeks."""
    return crawls.category_price_index(read_table(spark, tables_dir, "listing_feed"))


def cleaning_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file, the prices and timestamps that cleaning turns into 0 or NULL."""
    return crawls.cleaning_losses(read_table(spark, tables_dir, "listing_feed"))


def _crawls_sql(*numbers: str, also: str = "TRUE", keep: str = "store_id") -> str:
    values = ", ".join(f"{whole(n)} AS {n}" for n in numbers)
    present = " AND ".join(f"{n} IS NOT NULL" for n in ("id", "crawled_at", *numbers))
    return f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, crawled_at ORDER BY feed_file, feed_pos) AS nth
  FROM (SELECT feed_file, feed_pos, id, {keep}, {ts('crawled')} AS crawled_at, {values} FROM listing_feed)
  WHERE {present} AND {also}) WHERE nth = 1)"""


_PRICED = "discounted_price > 0"


STORE_MONTHLY_SALES_SQL = f"""SELECT store_id, CAST(date_trunc('month', crawled_at) AS DATE) AS month,
  COUNT(DISTINCT id) AS products, CAST(SUM(units) AS BIGINT) AS units_sold,
  CAST(SUM(units * discounted_price::HUGEINT) AS DECIMAL(38,0)) AS revenue
FROM (SELECT *, greatest(0, coalesce(sold_count - max(sold_count) OVER (
    PARTITION BY id ORDER BY crawled_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS units
  FROM {_crawls_sql('sold_count', 'discounted_price')})
GROUP BY ALL"""

PRODUCT_PRICE_CHANGES_SQL = f"""SELECT id, crawled_at, previous_crawled_at, previous_price, discounted_price AS price,
  CAST(discounted_price - previous_price AS DOUBLE) / previous_price AS change
FROM (SELECT *, lag(crawled_at) OVER w AS previous_crawled_at, lag(discounted_price) OVER w AS previous_price
  FROM {_crawls_sql('discounted_price', also=_PRICED)} WINDOW w AS (PARTITION BY id ORDER BY crawled_at))
WHERE abs(discounted_price - previous_price) * 10::HUGEINT > previous_price * 2::HUGEINT"""

UNPROVEN_DISCOUNTS_SQL = f"""SELECT id, crawled_at, original_price, discounted_price AS price, highest_price, past_crawls
FROM (SELECT id, crawled_at, {whole('original_price')} AS original_price, discounted_price,
    max(discounted_price) OVER w AS highest_price, count(*) OVER w AS past_crawls
  FROM {_crawls_sql('discounted_price', also=_PRICED, keep='original_price')}
  WINDOW w AS (PARTITION BY id ORDER BY crawled_at RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
WHERE original_price > discounted_price AND highest_price < original_price"""

CATEGORY_PRICE_INDEX_SQL = f"""WITH weekly AS (
  SELECT id, CAST(date_trunc('week', crawled_at) AS DATE) AS week, arg_max(discounted_price, crawled_at) AS price,
    arg_max(upper({clean("coalesce(main_category, 'UNCATEGORIZED')")}), crawled_at) AS main_category
  FROM {_crawls_sql('discounted_price', also=_PRICED, keep='main_category')} GROUP BY ALL),
changes AS (SELECT a.main_category, a.week, COUNT(*) AS products, COUNT(b.id) AS matched_products, avg(ln(a.price / b.price)) AS move
  FROM weekly a LEFT JOIN weekly b ON a.id = b.id AND b.week = a.week - 7 GROUP BY ALL)
SELECT main_category, week, products, matched_products, exp(move) AS price_change,
  100 * exp(coalesce(sum(move) OVER (PARTITION BY main_category ORDER BY week), 0)) AS price_index FROM changes"""

CLEANING_LOSS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT feed_file, '{c}' AS column_name, COUNT(*) AS filled_values, COUNT(*) FILTER (WHERE {lost}) AS lost_values,
  MIN({c}) FILTER (WHERE {lost}) AS example
FROM listing_feed WHERE NOT regexp_full_match({c}, '{WS}*') GROUP BY feed_file HAVING COUNT(*) FILTER (WHERE {lost}) > 0"""
    for c, lost in [(c, f"NOT {is_num(c)}") for c in crawls.LENIENT_PRICES] + [(c, f"{ts(c)} IS NULL") for c in crawls.LENIENT_TIMES]
)
