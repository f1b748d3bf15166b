"""Reports over crawls: against their SQL on the tables, and on hand-written crawls."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfline.jobs import crawls as jobs
from shelfline.operators.crawls import category_price_index, monthly_sales, price_changes, unproven_discounts
from tests.conftest import assert_same_as_sql

CASES = [
    (jobs.store_monthly_sales, jobs.STORE_MONTHLY_SALES_SQL),
    (jobs.product_price_changes, jobs.PRODUCT_PRICE_CHANGES_SQL),
    (jobs.cleaning_loss_report, jobs.CLEANING_LOSS_REPORT_SQL),
    (jobs.unproven_discounts, jobs.UNPROVEN_DISCOUNTS_SQL),
    (jobs.category_price_index, jobs.CATEGORY_PRICE_INDEX_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, job, query, scale):
    d = f"{data_root}/{scale}"
    assert_same_as_sql(job(spark, d), query, d, ["listing_feed"])


def _feed(spark, rows):
    """Crawls as ``(file, position, id, crawled, store, sold, price)``, made up for these tests."""
    return spark.createDataFrame(
        rows, "feed_file string, feed_pos long, id string, crawled string, store_id string, sold_count string, discounted_price string"
    )


CRAWLS = [
    ("b", 0, "1", "2026-01-30T08:00:00Z", "s", "10", "100"),
    ("a", 0, "1", "2026-01-31 09:00:00", "s", "15", "120"),  # +5, price up by just 20 %
    ("d", 0, "1", "2026-02-01", "s", "12", "121"),  # dropped: sells nothing
    ("c", 5, "1", "2026-02-02", "s", "18.9", "96.7"),  # +3 over the highest, price down by more than 20 %
    ("c", 6, "1", "2026-02-02", "s", "99", "1"),  # same time, later in the file: ignored
    ("e", 0, "1", "2026-02-02 10:00", "s", "many", "500"),  # no number: ignored for sales only
    ("e", 1, "1", "2026-02-02 11:00", None, "20", "0"),  # price 0 moves no price, and its two units bring nothing
    ("e", 2, None, "2026-02-03", "s", "50", "5"),
    ("e", 3, "2", "never", "s", "50", "5"),
]


def test_monthly_sales_of_late_and_repeated_crawls(spark):
    got = {(r.store_id, r.month): (r.products, r.units_sold, r.revenue) for r in monthly_sales(_feed(spark, CRAWLS + CRAWLS)).collect()}
    assert got == {
        ("s", dt.date(2026, 1, 1)): (1, 5, Decimal(600)),
        ("s", dt.date(2026, 2, 1)): (1, 3, Decimal(288)),
        (None, dt.date(2026, 2, 1)): (1, 2, Decimal(0)),
    }


def test_price_changes_are_exact_and_in_crawl_time(spark):
    got = sorted((r.previous_price, r.price, round(r.change, 6)) for r in price_changes(_feed(spark, CRAWLS + CRAWLS)).collect())
    assert got == [(96, 500, round(404 / 96, 6)), (121, 96, round(-25 / 121, 6))]
    assert len(price_changes(_feed(spark, CRAWLS), share=0.19).collect()) == 3


def test_prices_of_zero_hide_no_crawl_of_the_same_time(spark):
    rows = [("a", 0, "1", "2026-01-01", "s", "1", "100"), ("b", 0, "1", "2026-01-02", "s", "1", "0"), ("b", 1, "1", "2026-01-02", "s", "1", "200")]
    assert [(r.previous_price, r.price) for r in price_changes(_feed(spark, rows)).collect()] == [(100, 200)]


def test_discounts_are_proven_by_the_days_before(spark):
    rows = [
        ("a", 0, "1", "2026-01-01 10:00:00", "s", "1", "100"), ("a", 1, "1", "2026-01-31 10:00:00", "s", "1", "80"),
        ("a", 2, "1", "2026-02-01", "s", "1", "70"), ("a", 3, "2", "2026-02-01", "s", "1", "70"),
    ]
    offers = _feed(spark, rows).withColumn("original_price", F.lit("100.9"))
    got = sorted((r.crawled_at.isoformat(), r.highest_price, r.past_crawls) for r in unproven_discounts(offers).collect())
    assert got == [("2026-02-01T00:00:00", 80, 1)]  # 30 days back to the second, the price of 100 still counts


def test_index_doubles_when_all_prices_double(spark):
    rows = [("a", i, str(i), "2026-01-05", "s", "1", str(10 + i)) for i in range(5)] + [("b", i, str(i), "2026-01-18", "s", "1", str(20 + 2 * i)) for i in range(5)]
    rows += [("b", 9, "new", "2026-01-12", "s", "1", "100000")]
    index = category_price_index(_feed(spark, rows).withColumn("main_category", F.lit(" Toys "))).orderBy("week").collect()
    assert [(r.main_category, r.products, r.matched_products, r.price_change and round(r.price_change, 9), round(r.price_index, 9)) for r in index] == [
        ("TOYS", 5, 0, None, 100), ("TOYS", 6, 5, 2, 200)
    ]
