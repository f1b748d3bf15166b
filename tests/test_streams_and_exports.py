"""Streams (split into many files and batches, with a restart) and exports against SQL."""

import os

import pyarrow.parquet as pq
import pytest

from shelfline.jobs import  streams
from shelfline.sources.tables import TableVersions
from shelfline.streaming.metrics import start_daily_metrics, start_latest_crawls
from tests.conftest import assert_same_as_sql

TABLES = ["listing_feed", "stores_current", "products_current", "feed_files"]


def _split_feed(src_dir, dst, parts):
    """Write listing_feed as ``parts`` files in shuffled file order, so batches arrive in any order."""
    table = pq.read_table(os.path.join(src_dir, "listing_feed.parquet"))
    os.makedirs(dst, exist_ok=True)
    n = table.num_rows
    order = list(range(parts))[::-1]
    for k, i in enumerate(order):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(dst, f"listing_feed-{k:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


@pytest.mark.parametrize("which", ["metrics", "latest"])
def test_stream_survives_restart_and_any_batching(spark, sf01, tmp_path, which):
    landing = str(tmp_path / "landing")
    _split_feed(sf01, landing, 6)
    schema = spark.read.parquet(f"{sf01}/listing_feed.parquet").schema
    table = TableVersions(spark, str(tmp_path / "out"))
    start = start_daily_metrics if which == "metrics" else start_latest_crawls
    checkpoint = str(tmp_path / "checkpoint")

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(landing)
        q = start(stream, table, checkpoint, availableNow=True)
        q.awaitTermination()

    # First run sees only part of the files; the restart continues from the checkpoint.
    hidden = sorted(os.listdir(landing))[3:]
    os.makedirs(str(tmp_path / "later"))
    for f in hidden:
        os.rename(os.path.join(landing, f), str(tmp_path / "later" / f))
    run()
    for f in hidden:
        os.rename(str(tmp_path / "later" / f), os.path.join(landing, f))
    run()
    sql = streams.STREAM_DAILY_FEED_METRICS_SQL if which == "metrics" else streams.LATEST_CRAWL_PER_PRODUCT_SQL
    assert_same_as_sql(table.read(), sql, sf01, TABLES)


@pytest.mark.parametrize("job", [streams.stream_daily_feed_metrics, streams.latest_crawl_per_product])
def test_a_backlog_of_files_is_published_once(spark, sf01, tmp_path, job):
    tables, out = tmp_path / "tables", tmp_path / "out"
    _split_feed(sf01, str(tables / "listing_feed.parquet"), 4)
    query = streams.STREAM_DAILY_FEED_METRICS_SQL if job is streams.stream_daily_feed_metrics else streams.LATEST_CRAWL_PER_PRODUCT_SQL
    assert_same_as_sql(job(spark, str(tables), out_dir=str(out)), query, sf01, TABLES)
    assert len(list(out.glob("*/v=*"))) == 1
