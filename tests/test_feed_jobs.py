"""Feed jobs against the same rules written in SQL and run by DuckDB."""

import pytest

from shelfline.jobs import feed as jobs
from shelfline.jobs import feed_sql as sql
from shelfline.operators.normalize import MissingColumnError
from tests.conftest import assert_same_as_sql, duckdb_rows

TABLES = ["listing_feed", "feed_files", "stores_current", "products_current", "documents"]

CASES = [
    (jobs.clean_text_documents, sql.CLEAN_TEXT_DOCUMENTS_SQL),
    (jobs.project_store_columns, sql.PROJECT_STORE_COLUMNS_SQL),
    (jobs.project_product_columns, sql.PROJECT_PRODUCT_COLUMNS_SQL),
    (jobs.first_row_per_key, sql.FIRST_ROW_PER_KEY_SQL),
    (jobs.clean_stores, sql.CLEAN_STORES_SQL),
    (jobs.clean_products, sql.CLEAN_PRODUCTS_SQL),
    (jobs.strict_integer_counts, sql.STRICT_INTEGER_COUNTS_SQL),
    (jobs.lenient_prices, sql.LENIENT_PRICES_SQL),
    (jobs.lenient_timestamps, sql.LENIENT_TIMESTAMPS_SQL),
    (jobs.fill_null_defaults, sql.FILL_NULL_DEFAULTS_SQL),
    (jobs.upper_case_labels, sql.UPPER_CASE_LABELS_SQL),
    (jobs.feed_stage_shape, sql.FEED_STAGE_SHAPE_SQL),
    (jobs.feed_column_profile, sql.FEED_COLUMN_PROFILE_SQL),
    (jobs.duplicate_listing_profile, sql.DUPLICATE_LISTING_PROFILE_SQL),
    (jobs.store_attribute_conflicts, sql.STORE_ATTRIBUTE_CONFLICTS_SQL),
    (jobs.late_crawl_records, sql.LATE_CRAWL_RECORDS_SQL),
    (jobs.feed_manifest_reconcile, sql.FEED_MANIFEST_RECONCILE_SQL),
    (jobs.daily_product_price_series, sql.DAILY_PRODUCT_PRICE_SERIES_SQL),
    (jobs.orphan_products, sql.ORPHAN_PRODUCTS_SQL),
    (jobs.products_moved_between_stores, sql.PRODUCTS_MOVED_BETWEEN_STORES_SQL),
    (jobs.new_stores_in_feed, sql.NEW_STORES_IN_FEED_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_job_matches_sql(spark, data_root, scale, job, query):
    tables_dir = f"{data_root}/{scale}"
    try:
        assert_same_as_sql(job(spark, tables_dir), query, tables_dir, TABLES)
    except Exception as err:  # a kept record with junk in a count must fail the job, and only then
        if "strict integer column" not in str(err):
            raise
        _, junk = duckdb_rows(KEPT_JUNK_COUNTS_SQL, tables_dir, TABLES)
        assert junk, "the job failed on junk although no kept record holds any"


@pytest.mark.parametrize("job,missing", [(jobs.project_store_columns, "store_url"), (jobs.project_product_columns, "crawled")])
def test_projection_names_a_missing_column(spark, sf01, tmp_path, job, missing):
    spark.read.parquet(f"{sf01}/listing_feed.parquet").drop(missing).write.parquet(f"{tmp_path}/listing_feed.parquet")
    with pytest.raises(MissingColumnError, match=missing):
        job(spark, str(tmp_path))


_COUNT_COLUMNS = ["discount_percentage", "stocks", "sold_count", "view_count", "total_review"]
KEPT_JUNK_COUNTS_SQL = (
    f"SELECT id FROM {sql.first_rows('id')} WHERE "
    + " OR ".join(f"({c} IS NOT NULL AND NOT {sql.is_num(c)})" for c in _COUNT_COLUMNS)
)
