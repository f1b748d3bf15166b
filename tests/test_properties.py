"""Properties: the first row per key does not depend on partitioning or row order; a repeat load
inserts nothing and changes only updated_at; a rejected load leaves every table as it was."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from shelfline.operators.dedup import first_row_per_key
from shelfline.spec import PRODUCTS, STORES

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["f1", "f2", "f3"]),
        st.integers(min_value=0, max_value=6),
        st.one_of(st.none(), st.sampled_from(["k1", "k2", "k3", "k 1", "K1"])),
        st.one_of(st.none(), st.text(alphabet="ab ", max_size=3)),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=7), seed=st.integers(min_value=0, max_value=99))
def test_first_row_does_not_depend_on_partitioning(spark, rows, parts, seed):
    # Rows sharing (file, position) are copies, as in a real feed.
    first_payload = {}
    for f, pos, k, v in rows:
        first_payload.setdefault((f, pos), (k, v))
    rows = [(f, pos, *first_payload[(f, pos)]) for f, pos, _, _ in rows]
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "feed_file string, feed_pos long, k string, v string").repartition(parts)
    got = {r.k: (r.feed_file, r.feed_pos, r.v) for r in first_row_per_key(df, "k").collect()}
    expected = {}
    for f, pos, k, v in sorted(rows, key=lambda r: (r[0], r[1])):
        expected.setdefault(k, (f, pos, v))
    assert got == expected


def _tables(wh):
    return wh.stores.read().select(*STORES.names), wh.products.read().select(*PRODUCTS.names)


def _same(a, b, ignore=()):
    cols = [c for c in a.columns if c not in ignore]
    return a.select(cols).exceptAll(b.select(cols)).count() == 0 and b.select(cols).exceptAll(a.select(cols)).count() == 0
