"""Warehouse constraints, checked on cleaned batches before a load, and the cast to target types.

Parquet tables enforce neither NOT NULL, keys, lengths nor ranges, so each rule here returns the
violating rows as a DataFrame (one row per violation). A load runs all rules in one pass over the
batch and refuses the whole batch when any row comes back.

Rules (per cleaned, deduplicated batch):

- ``not_null``: NULL in a key or a NOT NULL column.
- ``unique``: a key that occurs twice in the batch.
- ``column_fit``: text longer than its column once trailing spaces are cut, a rating that rounds to
  10 or more, a latitude or longitude that rounds past its precision or is not a number, an integer
  outside 32 bits, a favourite count that is not a number.
- ``foreign_key``: a product whose store is neither stored nor in the same batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import decimal_value, is_decimal_number
from shelfline.spec import PRODUCTS, SPECS, STORES, TableSpec

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


class BatchRejected(RuntimeError):
    """A batch broke at least one warehouse constraint; nothing of it was written."""

    def __init__(self, table: str, summary: list[tuple[str, str, str, int]]):
        self.table = table
        self.summary = summary
        self.sizes: dict[str, int] = {}  # rows of the rejected batch by table, where they are known
        detail = "; ".join(f"{rule} on {tbl}.{col}: {n} row(s)" for rule, tbl, col, n in summary)
        super().__init__(f"batch rejected for {table}: {detail}")


def _decimal_overflow(text: Column, precision: int, scale: int) -> Column:
    """True when number text, rounded half away from zero to ``scale``, needs more integer digits."""
    rounded = F.round(decimal_value(text), scale)
    return F.coalesce(F.abs(rounded) >= F.lit(10 ** (precision - scale)), F.lit(True))  # NULL: beyond any decimal


def _int_out_of_range(value: Column) -> Column:
    return (value < F.lit(INT_MIN)) | (value > F.lit(INT_MAX))


def _bad_count(value: Column) -> Column:
    """True beyond 32 bits, and for junk that lenient cleaning left as NULL."""
    return F.coalesce(_int_out_of_range(value), F.lit(True))


def _favorited_value(text: Column) -> Column:
    """Favourite counts round half to even, as a float-to-integer column assignment does."""
    return F.bround(decimal_value(text), 0)


def fit_checks(spec: TableSpec) -> list[tuple[str, Column, Column]]:
    """``(column, violated, value_text)`` per column-fit rule of a cleaned batch of ``spec``."""
    checks: list[tuple[str, Column, Column]] = []
    for col in spec.columns:
        c = F.col(col.name)
        if col.max_length is not None:
            checks.append((col.name, F.length(F.rtrim(c)) > col.max_length, c))
    if spec is STORES:
        for name, (p, s) in (("store_location_latitude", (10, 8)), ("store_location_longitude", (11, 8))):
            c = F.col(name)
            bad = c.isNotNull() & (~is_decimal_number(c) | _decimal_overflow(c, p, s))
            checks.append((name, bad, c))
        for name in ("store_active_product_count", "store_count"):
            checks.append((name, _bad_count(F.col(name)), F.col(name).cast("string")))
    if spec is PRODUCTS:
        rating = F.col("rating")
        checks.append(("rating", F.coalesce(F.abs(F.round(rating, 2)) >= 10, F.lit(True)), rating.cast("string")))
        for name in ("discount_percentage", "stocks", "sold_count", "view_count", "total_review"):
            checks.append((name, _bad_count(F.col(name)), F.col(name).cast("string")))
        fav = F.col("favorited_count")
        bad = fav.isNotNull() & (~is_decimal_number(fav) | _bad_count(_favorited_value(fav)))
        checks.append(("favorited_count", bad, fav))
    return checks


def _explode_checks(batch: DataFrame, spec: TableSpec, checks, per: Sequence[str]) -> DataFrame:
    """One pass over the batch: every ``(rule, column, violated, value)`` check becomes a row per hit."""
    hits = F.array(
        *[
            F.when(
                bad,
                F.struct(
                    F.lit(rule).alias("rule"), F.lit(name).alias("column_name"), value.cast("string").alias("value")
                ),
            )
            for rule, name, bad, value in checks
        ]
    )
    return batch.select(
        *per, F.col(spec.key).alias("row_key"), F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("h")
    ).select(
        *per,
        F.col("h.rule").alias("rule"),
        F.lit(spec.name).alias("table_name"),
        F.col("h.column_name").alias("column_name"),
        "row_key",
        F.col("h.value").alias("value"),
    )


def _not_null_checks(batch: DataFrame, spec: TableSpec):
    present = set(batch.columns)
    return [("not_null", c.name, F.col(c.name).isNull(), F.col(c.name)) for c in spec.columns if c.not_null and c.name in present]


def _fit_checks(batch: DataFrame, spec: TableSpec):
    present = set(batch.columns)
    return [("column_fit", n, bad, v) for n, bad, v in fit_checks(spec) if n in present]


def not_null_violations(batch: DataFrame, spec: TableSpec, per: Sequence[str] = ()) -> DataFrame:
    """Kept rows with NULL in a key or NOT NULL column."""
    return _explode_checks(batch, spec, _not_null_checks(batch, spec), list(per))


def column_fit_violations(batch: DataFrame, spec: TableSpec, per: Sequence[str] = ()) -> DataFrame:
    """Kept rows with a value too long, too large or of the wrong type for its warehouse column."""
    return _explode_checks(batch, spec, _fit_checks(batch, spec), list(per))


def row_violations(batch: DataFrame, spec: TableSpec, per: Sequence[str] = ()) -> DataFrame:
    """Not-null and column-fit violations of a batch, found in a single pass over its rows."""
    return _explode_checks(batch, spec, _not_null_checks(batch, spec) + _fit_checks(batch, spec), list(per))


def unique_violations(batch: DataFrame, spec: TableSpec, per: Sequence[str] = ()) -> DataFrame:
    """Keys occurring more than once; one row per extra occurrence."""
    per = list(per)
    dup = batch.groupBy(*per, spec.key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return dup.select(
        *per,
        F.lit("unique").alias("rule"),
        F.lit(spec.name).alias("table_name"),
        F.lit(spec.key).alias("column_name"),
        F.col(spec.key).alias("row_key"),
        F.col("n").cast("string").alias("value"),
    )


def foreign_key_violations(
    products: DataFrame,
    known_stores: DataFrame,
    batch_stores: DataFrame | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Products whose non-NULL store_id is neither a known store nor (per batch) a batch store.

    The missing store ids are found from distinct ids, so a hot store costs one row, and only those few
    are joined back to the products.
    """
    per = list(per)
    missing = products.where(F.col("store_id").isNotNull()).select(*per, "store_id").distinct()
    missing = missing.join(known_stores.select("store_id"), "store_id", "left_anti")
    if batch_stores is not None:
        missing = missing.join(batch_stores.select(*per, "store_id"), per + ["store_id"], "left_anti")
    return products.join(missing, per + ["store_id"]).select(
        *per,
        F.lit("foreign_key").alias("rule"),
        F.lit("products").alias("table_name"),
        F.lit("store_id").alias("column_name"),
        F.col("id").alias("row_key"),
        F.col("store_id").alias("value"),
    )


def batch_violations(
    stores: DataFrame | None,
    products: DataFrame | None,
    known_stores: DataFrame | None,
    per: Sequence[str] = (),
    include_unique: bool = True,
) -> DataFrame:
    """Every violation of a cleaned batch: columns ``per..., rule, table_name, column_name, row_key, value``."""
    parts = []
    for batch, spec in ((stores, STORES), (products, PRODUCTS)):
        if batch is None:
            continue
        parts.append(row_violations(batch, spec, per))
        if include_unique:
            parts.append(unique_violations(batch, spec, per))
    if products is not None and known_stores is not None:
        parts.append(foreign_key_violations(products, known_stores, stores, per))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def summarize_violations(violations: DataFrame) -> DataFrame:
    """One row per (rule, table, column): the count and the smallest offending key (NULL first)."""
    return violations.groupBy("rule", "table_name", "column_name").agg(
        F.count(F.lit(1)).alias("violations"),
        F.max(F.col("row_key").isNull().cast("int")).alias("_has_null"),
        F.min("row_key").alias("_min_key"),
    ).select(
        "rule",
        "table_name",
        "column_name",
        "violations",
        F.when(F.col("_has_null") == 1, F.lit(None).cast("string")).otherwise(F.col("_min_key")).alias("first_key"),
    )


def raise_if_any(violations: DataFrame, table: str) -> None:
    """Fail with the rules and columns broken; only the small per-rule summary reaches the driver."""
    summary = violations.groupBy("rule", "table_name", "column_name").agg(F.count(F.lit(1)).alias("n")).collect()
    if summary:
        raise BatchRejected(table, sorted((r.rule, r.table_name, r.column_name, r.n) for r in summary))


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(value.cast("string"), F.lit("NULL"))))


def cast_column(spec: TableSpec, name: str) -> Column:
    """The cleaned column ``name`` cast to its warehouse type; a value that does not fit fails the job."""
    col = spec.column(name)
    c = F.col(name)
    where = f"{spec.name}.{name}"
    if col.type == "int":
        value = _favorited_value(c) if name == "favorited_count" else c.cast("decimal(38,0)")
        if name == "favorited_count":
            value = F.when(c.isNull(), F.lit(None)).when(is_decimal_number(c), value).otherwise(
                _fail(f"column_fit {where}: not a number: ", c)
            )
        return (
            F.when(c.isNull(), F.lit(None).cast("int"))
            .when(~_int_out_of_range(value), value.cast("int"))
            .otherwise(_fail(f"column_fit {where}: out of INT range: ", c))
            .alias(name)
        )
    if col.type.startswith("decimal"):
        p, s = (int(x) for x in col.type[8:-1].split(","))
        rounded = F.round(c.try_cast("decimal(38,18)") if name == "rating" else decimal_value(c), s)
        bad_text = c.isNotNull() & rounded.isNull()
        return (
            F.when(c.isNull(), F.lit(None).cast(col.type))
            .when(bad_text, _fail(f"column_fit {where}: not a number: ", c))
            .when(F.abs(rounded) < F.lit(10 ** (p - s)), rounded.cast(col.type))
            .otherwise(_fail(f"column_fit {where}: does not fit {col.type}: ", c))
            .alias(name)
        )
    if col.type == "string" and col.max_length is not None:
        return (
            F.when(c.isNull() | (F.length(F.rtrim(c)) <= col.max_length), c)
            .otherwise(_fail(f"column_fit {where}: longer than {col.max_length}: ", c))
            .alias(name)
        )
    return c.cast(col.type).alias(name)


def cast_to_target(batch: DataFrame, spec: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Cast a cleaned batch to the warehouse types of ``spec`` (audit columns excluded)."""
    return batch.select(*keep, *[cast_column(spec, n) for n in spec.batch_names])


BROKEN = "_broken"


def screen(clean: DataFrame, spec: TableSpec, per: Sequence[str] = ()) -> DataFrame:
    """Leniently cleaned rows in warehouse types, each with the row rules it breaks in ``_broken``.

    ``_broken`` lists ``(rule, column_name)`` and is empty for a row the table can take. Nothing fails
    the job: what does not fit its type is NULL in a row that names the column. Foreign keys are
    not row rules: a feed record holds its store, so a batch brings every store its products name.
    """
    return clean.select(*per, *_screened_columns(spec.name))


@cache
def _screened_columns(table: str) -> tuple[Column, ...]:
    """Built once, as the cleaning rules are."""
    spec = SPECS[table]
    checks = [("not_null", c.name, F.col(c.name).isNull()) for c in spec.columns if c.not_null]
    checks += [("column_fit", name, bad) for name, bad, _ in fit_checks(spec)]
    broken = F.array(*[F.when(bad, F.struct(F.lit(rule).alias("rule"), F.lit(name).alias("column_name"))) for rule, name, bad in checks])
    return *[_fitted(spec, n) for n in spec.batch_names], F.array_compact(broken).alias(BROKEN)


def _fitted(spec: TableSpec, name: str) -> Column:
    kind, c = spec.column(name).type, F.col(name)
    if name == "favorited_count":
        c = _favorited_value(c)
    elif kind.startswith("decimal"):
        scale = int(kind[8:-1].split(",")[1])
        c = F.round(c.try_cast("decimal(38,18)") if name == "rating" else decimal_value(c), scale)
    return (c if kind == "string" else c.try_cast(kind)).alias(name)


def broken_rules(screened: DataFrame, spec: TableSpec, per: Sequence[str] = ()) -> DataFrame:
    """One row per screened row and rule it breaks: ``per..., rule, table_name, column_name, row_key``."""
    hits = screened.select(*per, F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("row_key"), F.explode(BROKEN).alias("b"))
    return hits.select(*per, "b.rule", "table_name", "b.column_name", "row_key")
