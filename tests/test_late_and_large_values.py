"""Late files, table folders, nested landing folders and numbers beyond any warehouse column."""

import os
import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfline.jobs import streams
from shelfline.operators.constraints import cast_column, fit_checks
from shelfline.operators.normalize import feed_date
from shelfline.spec import PRODUCTS, STORES


def test_stream_takes_a_much_older_file_after_a_restart(spark, sf001, tmp_path):
    source = os.path.join(sf001, "listing_feed.parquet")
    folder = tmp_path / "tables" / "listing_feed.parquet"  # a table stored as a folder of files
    folder.mkdir(parents=True)
    shutil.copyfile(source, folder / "a.parquet")
    out = str(tmp_path / "out")
    once = {r.feed_date: r.records for r in streams.stream_daily_feed_metrics(spark, str(tmp_path / "tables"), out).collect()}
    shutil.copyfile(source, folder / "b.parquet")
    late = os.path.getmtime(folder / "a.parquet") - 10 * 86400
    os.utime(folder / "b.parquet", (late, late))
    twice = {r.feed_date: r.records for r in streams.stream_daily_feed_metrics(spark, str(tmp_path / "tables"), out).collect()}
    assert once and twice == {day: 2 * n for day, n in once.items()}


def test_day_of_a_nested_file(spark):
    row = spark.createDataFrame([("landing/2026-01-20/sub/x.json",)], "feed_file string").select(feed_date().cast("string").alias("d")).first()
    assert row.d == "2026-01-20"


@pytest.mark.parametrize("spec,column", [(STORES, "store_location_latitude"), (PRODUCTS, "favorited_count")])
def test_numbers_beyond_any_decimal_do_not_fit(spark, spec, column):
    rows = spark.createDataFrame([("1" + "0" * 24,), ("5",), (None,)], f"{column} string")
    violated = next(check for name, check, _ in fit_checks(spec) if name == column)
    assert [r.v for r in rows.select(violated.alias("v")).collect()] == [True, False, False]
    with pytest.raises(PySparkException, match=column):
        rows.select(cast_column(spec, column).cast("string").alias("v")).where(F.col("v") != "").collect()
