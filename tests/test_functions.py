"""Scalar cleaning rules on hand-written values (text, numbers, timestamps, missing tokens)."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfline.functions import (
    clean_text,
    lenient_timestamp,
    lenient_whole_number,
    strict_whole_number,
    upper_label,
)


def one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw,clean",
    [
        ("Line1\\nLine2", "Line1 Line2"),
        ("  text  ", "text"),
        (None, ""),
        ("a\r\n\tb", "a b"),
        ("\u00a0a\u3000\u001fb\u0085", "a b"),
        ("C:\\new", "C: ew"),
        ("a\\tb <i>&", "a\\tb <i>&"),
        ("a\u200bb", "a\u200bb"),
        ("x\u2028\u2029y\u205f\u202fz", "x y z"),
    ],
)
def test_clean_text(spark, raw, clean):
    assert one(spark, clean_text, raw) == clean


@settings(max_examples=30, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab \t\n\\n\u00a0\u3000\u200b")), max_size=20))
def test_clean_text_is_idempotent_and_tidy(spark, text):
    once = one(spark, clean_text, text)
    assert one(spark, clean_text, once) == once
    assert not once.startswith(" ") and not once.endswith(" ") and "  " not in once


@pytest.mark.parametrize("raw,upper", [("Used", "USED"), ("stra\u00dfe", "STRASSE"), (None, None)])
def test_upper_label(spark, raw, upper):
    assert one(spark, upper_label, raw) == upper


@pytest.mark.parametrize("raw,value", [("3.0", 3), ("3.9", 3), (None, 0), ("-7.5", -7), ("1e3", 1000)])
def test_strict_whole_number(spark, raw, value):
    assert one(spark, lambda c: strict_whole_number(c, "stocks"), raw) == value


@pytest.mark.parametrize("junk", ["many", "-", "1.2rb", "N/A", "", " 12"])
def test_strict_whole_number_fails_on_junk(spark, junk):
    with pytest.raises(PySparkException, match="stocks"):
        one(spark, lambda c: strict_whole_number(c, "stocks"), junk)


@pytest.mark.parametrize(
    "raw,value",
    [
        ("12.9", 12),
        ("-12.9", -12),
        ("1e3", 1000),
        ("15.000", 15),
        ("1,000", 0),
        ("Rp15.000", 0),
        ("12d", 0),
        ("9007199254740993", 9007199254740993),
        ("1.250e+05", 125000),
        ("125rb", 0),
        ("+5", 5),
        ("-0.0", 0),
        (".5", 0),
        ("7.", 7),
        ("", 0),
        (None, 0),
    ],
)
def test_lenient_whole_number(spark, raw, value):
    assert one(spark, lenient_whole_number, raw) == value


@pytest.mark.parametrize(
    "raw,value",
    [
        ("2024-01-02", dt.datetime(2024, 1, 2)),
        ("2024-01-02T03:04:05+07:00", dt.datetime(2024, 1, 2, 3, 4, 5)),
        ("2024-01-02 03:04", dt.datetime(2024, 1, 2, 3, 4)),
        ("2024-01-02T03:04:05.25Z", dt.datetime(2024, 1, 2, 3, 4, 5, 250000)),
        ("2024-02-30", None),
        ("0001-01-01T00:00:00Z", None),
        ("1677-09-21 12:00:00", None),
        ("2262-04-12", None),
        ("never", None),
        ("1768900000", None),
        ("02/01/2024", None),
        ("", None),
        (None, None),
    ],
)
def test_lenient_timestamp(spark, raw, value):
    assert one(spark, lenient_timestamp, raw) == value


def test_lenient_timestamp_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
        assert one(spark, lenient_timestamp, "2024-01-02T03:04:05-05:00") == dt.datetime(2024, 1, 2, 3, 4, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_final_line_feed_is_not_part_of_a_number_or_date(spark):
    assert one(spark, lenient_whole_number, "125000\n") == 0
    assert one(spark, lenient_timestamp, "2026-01-01\n") is None
    with pytest.raises(PySparkException):
        one(spark, lambda c: strict_whole_number(c, "stocks"), "5\n")


def test_exponents_move_the_decimal_point_without_rounding(spark):
    from shelfline.functions.numbers import lenient_whole_number

    cases = {"9999999999999999999e-19": 0, "1.250e+05": 125000, "-12.9e0": -12, "0.05e2": 5, "0e99999999999": 0, "1e-99999999999": 0, "9223372036854775807e0": 2**63 - 1, "1e19": 0}
    rows = spark.createDataFrame([(c,) for c in cases], "c string").select("c", lenient_whole_number("c").alias("v")).collect()
    assert {r.c: r.v for r in rows} == cases
