"""Rename resolution, store clusters and merges against brute-force versions on small made-up rows."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from shelfline.jobs import loads
from shelfline.operators.constraints import BatchRejected, batch_violations, raise_if_any
from shelfline.operators.graph import connected_components, resolve_rekeys
from shelfline.operators.merge import apply_rekeys, cascade_delete, upsert
from shelfline.spec import PRODUCTS


def brute_resolve(rekeys, stored):
    current = {s: s for s in stored}
    moves = {}
    for old, new, at in sorted(set(rekeys), key=lambda r: (r[2], r[0], r[1])):
        if old in current and new not in current:
            start = current.pop(old)
            current[new] = start
            moves[start] = moves.get(start, 0) + 1
    return {(start, now, moves[start]) for now, start in current.items() if now != start}


def test_resolve_rekeys_small(spark):
    def t(day):
        return dt.datetime(2026, 1, day)

    rekeys = [
        ("a", "b", t(1)), ("b", "c", t(2)),  # chain a -> b -> c
        ("x", "y", t(1)), ("y", "x", t(2)),  # there and back
        ("p", "q", t(3)),  # q is taken
        ("zz", "w", t(1)),  # unknown old id
        ("a", "b", t(1)),  # exact repeat
        ("m", "n", t(5)), ("n", "o", t(4)),  # out of time order: n -> o first (n unknown then)
    ]
    stored = ["a", "x", "p", "q", "m"]
    rk = spark.createDataFrame(rekeys, "old_store_id string, new_store_id string, changed_at timestamp_ntz")
    st = spark.createDataFrame([(s,) for s in stored], "store_id string")
    got = {tuple(r) for r in resolve_rekeys(rk, st).collect()}
    assert got == brute_resolve(rekeys, stored) == {("a", "c", 2), ("m", "n", 1)}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_resolve_rekeys_tables(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    rk = spark.read.parquet(f"{d}/store_rekeys.parquet")
    st = spark.read.parquet(f"{d}/stores_current.parquet")
    got = {tuple(r) for r in resolve_rekeys(rk, st).collect()}
    expected = brute_resolve([tuple(r) for r in rk.collect()], [r.store_id for r in st.collect()])
    assert got == expected
    finals = [f for _, f, _ in got]
    assert len(finals) == len(set(finals))


def brute_conflicts(rekeys, stored):
    current = set(stored)
    out = set()
    for old, new, at in sorted(set(rekeys), key=lambda r: (r[2], r[0], r[1])):
        if old not in current:
            out.add((old, new, at, "unknown old id"))
        elif new in current:
            out.add((old, new, at, "new id taken"))
        else:
            current.discard(old)
            current.add(new)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_rekey_conflicts_tables(spark, data_root, scale):
    from shelfline.operators.graph import rekey_conflicts

    d = f"{data_root}/{scale}"
    rk = spark.read.parquet(f"{d}/store_rekeys.parquet")
    st = spark.read.parquet(f"{d}/stores_current.parquet")
    got = {tuple(r) for r in rekey_conflicts(rk, st).collect()}
    assert got == brute_conflicts([tuple(r) for r in rk.collect()], [r.store_id for r in st.collect()])
    assert got


def union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_connected_components_chain_and_star(spark):
    pairs = [(str(i), str(i + 1)) for i in range(10, 30)] + [("h", f"s{i}") for i in range(5)] + [("u", "v")]
    df = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == union_find_components(pairs)


def _products(spark, rows):
    base = {n: None for n in PRODUCTS.names}
    full = []
    for r in rows:
        row = dict(base)
        row.update(r)
        full.append(tuple(row[n] for n in PRODUCTS.names))
    schema = ", ".join(f"{c.name} {c.type}" for c in PRODUCTS.columns)
    return spark.createDataFrame(full, schema)


def test_upsert_scenario(spark):
    # Made-up products: p1 changes store, p2 is absent from the batch, p3 is unchanged with a NULL
    # created_at, p4 is new with an explicit NULL created_at.
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    c1, c2, c9 = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 9)
    stored = _products(spark, [
        {"id": "p1", "store_id": "s1", "stocks": 5, "created_at": c1, "updated_at": t1, "name": "a"},
        {"id": "p2", "store_id": "s1", "stocks": 1, "created_at": c2, "updated_at": t1, "name": "b"},
        {"id": "p3", "store_id": "s2", "stocks": 2, "created_at": None, "updated_at": t1, "name": "c"},
    ])
    batch = _products(spark, [
        {"id": "p1", "store_id": "s2", "stocks": 7, "created_at": c9, "name": "a"},
        {"id": "p3", "store_id": "s2", "stocks": 2, "created_at": c9, "name": "c"},
        {"id": "p4", "store_id": "s2", "stocks": 3, "created_at": None, "name": "d"},
    ])
    merged = upsert(stored, batch, PRODUCTS, "2026-01-02 00:00:00")
    got = {r.id: (r.store_id, r.stocks, r.created_at, r.updated_at, r._change) for r in merged.collect()}
    assert got == {
        "p1": ("s2", 7, c1, t2, "update"),
        "p2": ("s1", 1, c2, t1, None),
        "p3": ("s2", 2, None, t2, "update"),
        "p4": ("s2", 3, None, t2, "insert"),
    }
    stores = spark.createDataFrame([("s1",), ("s2",), ("s3",)], "store_id string")
    after_stores, after_products, removed = cascade_delete(stores, merged.drop("_change"), spark.createDataFrame([("s2",)], "store_id string"))
    assert [r.id for r in after_products.collect()] == ["p2"]
    assert {(r.table_name, r.row_key) for r in removed.collect()} == {("stores", "s2"), ("products", "p1"), ("products", "p3"), ("products", "p4")}


def test_rekey_carries_to_products(spark):
    stores = spark.createDataFrame([("s1", "A"), ("s2", "B")], "store_id string, store_name string")
    products = spark.createDataFrame([("p1", "s1"), ("p2", "s2")], "id string, store_id string")
    moves = spark.createDataFrame([("s1", "n1")], "store_id string, final_store_id string")
    s, p, changed = apply_rekeys(stores, products, moves)
    assert sorted(tuple(r) for r in p.collect()) == [("p1", "n1"), ("p2", "s2")]
    assert sorted(r.store_id for r in s.collect()) == ["n1", "s2"]
    assert {(r.table_name, r.row_key, r.new_store_id) for r in changed.collect()} == {("stores", "s1", "n1"), ("products", "p1", "n1")}


def _batch_products(spark, **over):
    # A made-up clean product batch row; fields not given are plain valid values.
    row = {"id": "p1", "store_id": "s1", "name": "x", "description": "", "category": "C", "main_category": "M",
           "original_price": 1, "discounted_price": 1, "discount_percentage": 0, "url": "", "image_large": None,
           "image_small": None, "rating": 4.5, "stocks": 1, "sold_count": 0, "view_count": 0,
           "favorited_count": None, "total_review": 0, "item_condition": None, "source": "s",
           "product_created_at": None, "product_updated_at": None, "crawled_at": None, "created_at": None}
    row.update(over)
    schema = ("id string, store_id string, name string, description string, category string, main_category string, "
              "original_price bigint, discounted_price bigint, discount_percentage bigint, url string, "
              "image_large string, image_small string, rating double, stocks bigint, sold_count bigint, "
              "view_count bigint, favorited_count string, total_review bigint, item_condition string, source string, "
              "product_created_at timestamp_ntz, product_updated_at timestamp_ntz, crawled_at timestamp_ntz, "
              "created_at timestamp_ntz")
    return spark.createDataFrame([tuple(row.values())], schema)


@pytest.mark.parametrize(
    "over,rule,column",
    [
        ({"id": None}, "not_null", "id"),
        ({"store_id": None}, "not_null", "store_id"),
        ({"name": "n" * 501}, "column_fit", "name"),
        ({"id": "9" * 51}, "column_fit", "id"),
        ({"rating": 9.995}, "column_fit", "rating"),
        ({"stocks": 2147483648}, "column_fit", "stocks"),
        ({"favorited_count": "x"}, "column_fit", "favorited_count"),
        ({"store_id": "s404"}, "foreign_key", "store_id"),
    ],
)
def test_bad_batches_are_rejected(spark, over, rule, column):
    known = spark.createDataFrame([("s1",)], "store_id string")
    products = _batch_products(spark, **over)
    with pytest.raises(BatchRejected) as err:
        raise_if_any(batch_violations(None, products, known), "products")
    assert (rule, "products", column) in {(r, t, c) for r, t, c, _ in err.value.summary}


def test_good_batch_passes_and_rating_rounds(spark):
    known = spark.createDataFrame([("s1",)], "store_id string")
    raise_if_any(batch_violations(None, _batch_products(spark, rating=7.5, name="n" * 500), known), "products")


def test_failed_replace_keeps_old_version(spark, sf001, tmp_path):
    tables = str(tmp_path / "tables")
    for name in ("stores_current", "products_current"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    # Made up for the test: a stock count that no warehouse column can hold.
    feed = spark.read.parquet(f"{sf001}/listing_feed.parquet").withColumn("stocks", F.lit("2147483648"))
    feed.write.parquet(f"{tables}/listing_feed.parquet")
    before = spark.read.parquet(f"{tables}/products_current.parquet")
    after = loads.atomic_table_replace(spark, tables, out_dir=str(tmp_path / "wh"))
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0


def test_replace_gives_the_upserted_table(spark, odd_dir, tmp_path):
    replaced = loads.atomic_table_replace(spark, odd_dir, out_dir=str(tmp_path / "a"))
    merged = loads.upsert_products(spark, odd_dir, out_dir=str(tmp_path / "b"))
    assert replaced.exceptAll(merged).count() == 0 and merged.exceptAll(replaced).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(chain)
    assert found.count() == 1001 and found.where("component != 0").count() == 0
