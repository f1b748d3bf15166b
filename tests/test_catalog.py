"""Catalog tables of the warehouse: types, defaults, comments and switching versions."""

from shelfline.jobs.loads import reset_warehouse_tables
from shelfline.operators.normalize import clean_stores
from shelfline.sources.catalog import create_table
from shelfline.spec import PRODUCTS, STORES


def test_defaults_fill_omitted_columns(spark, tmp_path):
    create_table(spark, STORES, "shop_stores_defaults", str(tmp_path / "t"), replace=True)
    spark.sql("INSERT INTO shop_stores_defaults (store_id, store_name) VALUES ('s1', 'A')")
    row = spark.table("shop_stores_defaults").first()
    assert row.store_count == 0 and row.store_active_product_count == 0
    assert row.created_at is not None and row.updated_at is not None


def test_reset_empties_tables_and_lists_their_columns(spark, sf01, tmp_path):
    for _ in range(2):
        columns = {(r.table_name, r.column_name): r for r in reset_warehouse_tables(spark, sf01, str(tmp_path / "w")).collect()}
        assert spark.table("shop_stores").count() == spark.table("shop_products").count() == 0
        assert len(columns) == len(STORES.columns) + len(PRODUCTS.columns)
        assert tuple(columns["products", "rating"])[3:] == ("decimal(3,2)", None, False, "0.00")
        assert columns["stores", "created_at"].default_value == "CURRENT_TIMESTAMP"
        required = {k for k, r in columns.items() if r.required}
        assert required == {("stores", "store_id"), ("stores", "store_name"), ("products", "id"), ("products", "store_id"), ("products", "name")}
