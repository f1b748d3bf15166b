"""Physical plans: cleaning stays in the JVM, deduplication combines map-side before shuffling,
reports pre-aggregate products, and filters and column lists reach the Parquet scan."""

from shelfline.jobs import feed, warehouse
from shelfline.operators.normalize import day_batch, split_source


def plan(df) -> str:
    """The physical plan as text, with scan metadata (pushed filters, schemas) printed in full."""
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_cleaning_has_no_python_evaluation(spark, sf01):
    for df in (feed.clean_stores(spark, sf01), feed.clean_products(spark, sf01), feed.lenient_timestamps(spark, sf01)):
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_dedup_combines_before_the_shuffle(spark, sf01):
    text = plan(feed.clean_products(spark, sf01))
    exchange = text.index("Exchange hashpartitioning(id")
    assert "partial_min" in text[exchange:], "the map-side partial aggregate must sit below the exchange"
    both = plan(split_source(spark.read.parquet(f"{sf01}/listing_feed.parquet")))
    assert both.count("Exchange hashpartitioning") == 1


def test_top_stores_counts_products_before_joining(spark, sf01):
    text = plan(warehouse.top_stores_by_product_count(spark, sf01))
    assert "partial_count" in text and "TakeOrderedAndProject" in text


def test_day_filter_and_columns_reach_the_scan(spark, sf01):
    df = day_batch(spark.read.parquet(f"{sf01}/listing_feed.parquet"), "2026-01-20").select("id", "stocks")
    text = plan(df)
    assert "StringStartsWith(feed_file,landing/2026-01-20/)" in text
    assert "ReadSchema: struct<feed_file:string,id:string,stocks:string>" in text


def test_price_range_pushed_down(spark, sf01):
    text = plan(warehouse.products_by_price_range(spark, sf01))
    assert "GreaterThanOrEqual(discounted_price,100000)" in text and "LessThanOrEqual(discounted_price,500000)" in text
    assert "ReadSchema: struct<id:string,store_id:string,discounted_price:bigint>" in text
