"""Number rules for feed text.

Counts are strict (junk stops the job), prices are lenient (junk becomes 0). Both accept exactly the
text of a plain decimal number and truncate toward zero without going through a float, so values
above 2^53 keep every digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with at most one decimal point, optional exponent; nothing else, no spaces.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The usual form: digits before the point and no exponent.
_WITH_WHOLE_PART = r"^[+-]?[0-9]+(\.[0-9]*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_number(c: Column | str) -> Column:
    return _col(c).rlike(DECIMAL_NUMBER)


def decimal_value(c: Column | str, precision: int = 38, scale: int = 18) -> Column:
    """The exact decimal value of number text, NULL for anything else."""
    c = _col(c)
    return F.when(is_decimal_number(c), c.try_cast(f"decimal({precision},{scale})"))


def whole_number(c: Column | str) -> Column:
    """Number text truncated toward zero as BIGINT; NULL for junk, NULL input or 64-bit overflow.

    All of it works on the digits, so no rounding can creep in: an exponent moves the decimal point.
    """
    c = _col(c)
    return (
        F.when(c.rlike(_WITH_WHOLE_PART), F.substring_index(c, ".", 1).try_cast("bigint"))
        .when(is_decimal_number(c), _moved_point(c).try_cast("bigint"))
    )


def _moved_point(c: Column) -> Column:
    """The integer part of number text with an exponent, as text of at most 20 digits and a sign.

    ``rpad`` both cuts the digits at the moved point and fills them up to it. Twenty digits without a
    leading zero are beyond 64 bits whatever follows, so longer numbers need no more.
    """
    digits = F.regexp_replace(c, r"^[+-]?[0.]*|\.|[eE].*", "")
    decimals = F.length(F.regexp_extract(c, r"\.([0-9]*)", 1))
    exponent = F.coalesce(F.regexp_extract(c, r"[eE](.*)", 1).try_cast("double"), F.lit(0.0))
    point = F.greatest(F.least(F.length(digits) - decimals + exponent, F.lit(20.0)), F.lit(0.0)).cast("int")
    return F.concat(F.when(c.startswith("-"), "-0").otherwise("0"), F.rpad(digits, point, F.lit("0")))


def lenient_whole_number(c: Column | str) -> Column:
    """Prices: number text truncated toward zero; junk, blanks and NULL give 0."""
    return F.coalesce(whole_number(c), F.lit(0).cast("bigint"))


def count_or_null(c: Column | str) -> Column:
    """Counts that may hold junk: NULL gives 0, number text truncates toward zero, any other text gives NULL."""
    c = _col(c)
    return F.coalesce(F.when(c.isNull(), F.lit(0).cast("bigint")), whole_number(c))


def strict_whole_number(c: Column | str, name: str) -> Column:
    """Counts: as ``count_or_null``, but text that is no number fails the job."""
    c = _col(c)
    junk = F.raise_error(F.concat(F.lit(f"strict integer column {name}: not a number: '"), c, F.lit("'")))
    return F.coalesce(count_or_null(c), junk.cast("bigint"))


def rating_or_null(c: Column | str, default: float = 0.0) -> Column:
    """Ratings that may hold junk: NULL gives the default, number text its value, any other text gives NULL."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(default).cast("double")).when(is_decimal_number(c), c.try_cast("double"))


def strict_decimal_double(c: Column | str, name: str, default: float = 0.0) -> Column:
    """Ratings: NULL gives the default, number text its value as DOUBLE, other text fails the job."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(default).cast("double"))
        .when(is_decimal_number(c), c.try_cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit(f"number column {name}: not a number: '"), c, F.lit("'"))))
        .cast("double")
    )
