"""Text rules: cleaning free text, upper-casing labels and filling NULLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's notion of whitespace (the 29 code points that ``str.split`` and ``\s`` treat as space),
# written as one Java regex character class: tab to carriage return, the four information
# separators and space, next line, no-break space, Ogham space mark, the en quad to hair space
# range, line and paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space. Zero-width space (U+200B) is deliberately not in it.
WHITESPACE_CLASS = (
    "[\\x09-\\x0D\\x1C-\\x20\\x85\\xA0\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """NULL -> ''; literal backslash-n and every whitespace run -> one space; trim the ends.

    Idempotent: the result never starts or ends with a space and never holds two in a row.
    """
    s = F.coalesce(_col(c).cast("string"), F.lit(""))
    s = F.replace(s, F.lit("\\n"), F.lit(" "))
    s = F.regexp_replace(s, WHITESPACE_RUN, " ")
    return F.trim(s)


def is_blank(c: Column | str) -> Column:
    """True for non-NULL text that is empty or made only of whitespace (as in ``clean_text``)."""
    return _col(c).isNotNull() & _col(c).rlike("^" + WHITESPACE_CLASS + "*$")


def upper_label(c: Column | str) -> Column:
    """Full Unicode upper case (sharp s becomes SS); NULL stays NULL."""
    return F.upper(_col(c))


def fill_null(c: Column | str, default) -> Column:
    """Replace NULL by a literal default of the column's own type; other values pass unchanged."""
    return F.coalesce(_col(c), F.lit(default))
