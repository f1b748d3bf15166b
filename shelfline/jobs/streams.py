"""Streaming jobs that read the feed table itself as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs.feed_sql import ts, whole
from shelfline.session import job_dir
from shelfline.sources.tables import TableVersions, read_table
from shelfline.streaming.ingest import ANY_AGE
from shelfline.streaming.metrics import start_daily_metrics, start_latest_crawls


def feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``listing_feed`` read as a stream of Parquet files.

    All files that wait make one batch: each batch publishes the whole result anew, so a backlog taken
    file by file would cost the number of files times the size of the result.
    """
    schema = read_table(spark, tables_dir, "listing_feed").schema
    files = f"{tables_dir.rstrip('/')}/listing_feed*.parquet"  # files, or folders of files
    return spark.readStream.schema(schema).option("maxFileAge", ANY_AGE).parquet(files)


def stream_daily_feed_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running per-day counts of files, records, products and stores, over the feed read as a stream."""
    out = out_dir or job_dir(spark, "daily_feed_metrics")
    table = TableVersions(spark, f"{out}/metrics")
    start_daily_metrics(feed_stream(spark, tables_dir), table, f"{out}/checkpoint").awaitTermination()
    return table.read()


def latest_crawl_per_product(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per product, the most recently crawled record, however late it arrives."""
    out = out_dir or job_dir(spark, "latest_crawls")
    table = TableVersions(spark, f"{out}/latest")
    start_latest_crawls(feed_stream(spark, tables_dir), table, f"{out}/checkpoint").awaitTermination()
    return table.read()


# The final results in SQL, as checks on the streams (tables registered under their names).
STREAM_DAILY_FEED_METRICS_SQL = """
SELECT CAST(regexp_extract(feed_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS feed_date,
  COUNT(DISTINCT feed_file) AS files, COUNT(*) AS records, COUNT(DISTINCT id) AS distinct_products,
  COUNT(DISTINCT store_id) AS distinct_stores, COUNT(*) FILTER (WHERE id IS NULL) AS null_ids
FROM listing_feed GROUP BY 1
"""


LATEST_CRAWL_PER_PRODUCT_SQL = f"""
SELECT id, store_id, crawled_at, discounted_price, feed_file FROM (
  SELECT id, store_id, {ts('crawled')} AS crawled_at, coalesce({whole('discounted_price')}, 0) AS discounted_price,
    feed_file, row_number() OVER (PARTITION BY id ORDER BY {ts('crawled')} DESC NULLS LAST, feed_file DESC, feed_pos DESC) AS rn
  FROM listing_feed WHERE id IS NOT NULL) t
WHERE rn = 1
"""
