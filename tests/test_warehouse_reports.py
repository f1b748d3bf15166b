"""Warehouse reports against the same questions written in SQL and run by DuckDB."""

import pytest

from shelfline.jobs import warehouse as jobs
from tests.conftest import assert_same_as_sql

TABLES = ["stores_current", "products_current"]

CASES = [
    (jobs.top_stores_by_product_count, jobs.TOP_STORES_BY_PRODUCT_COUNT_SQL),
    (jobs.top3_stores_demo, jobs.TOP3_STORES_DEMO_SQL),
    (jobs.store_product_counts, jobs.STORE_PRODUCT_COUNTS_SQL),
    (jobs.warehouse_validation_report, jobs.WAREHOUSE_VALIDATION_REPORT_SQL),
    (jobs.labelled_table_counts, jobs.LABELLED_TABLE_COUNTS_SQL),
    (jobs.store_preview, jobs.STORE_PREVIEW_SQL),
    (jobs.stores_left_join_products, jobs.STORES_LEFT_JOIN_PRODUCTS_SQL),
    (jobs.products_with_null_column, jobs.PRODUCTS_WITH_NULL_COLUMN_SQL),
    (jobs.stores_without_products, jobs.STORES_WITHOUT_PRODUCTS_SQL),
    (jobs.store_name_collisions, jobs.STORE_NAME_COLLISIONS_SQL),
    (jobs.store_summary_mart, jobs.STORE_SUMMARY_MART_SQL),
    (jobs.products_by_price_range, jobs.PRODUCTS_BY_PRICE_RANGE_SQL),
    (jobs.products_by_category_lookup, jobs.PRODUCTS_BY_CATEGORY_LOOKUP_SQL),
    (jobs.stores_by_location, jobs.STORES_BY_LOCATION_SQL),
    (jobs.top_rated_products, jobs.TOP_RATED_PRODUCTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, scale, job, sql):
    tables_dir = f"{data_root}/{scale}"
    assert_same_as_sql(job(spark, tables_dir), sql, tables_dir, TABLES)


def test_top_stores_ties_break_by_name(spark):
    stores = spark.createDataFrame(
        [("1", "B"), ("2", "A"), ("3", "C"), ("4", "A")], "store_id string, store_name string"
    )
    products = spark.createDataFrame(
        [("p1", "1"), ("p2", "2"), ("p3", "3"), ("p4", "3"), ("p5", None)], "id string, store_id string"
    )
    from shelfline.operators.reports import top_stores_by_product_count

    rows = [tuple(r) for r in top_stores_by_product_count(stores, products, k=3).collect()]
    assert rows == [(1, "C", 2), (2, "A", 1), (3, "B", 1)]
