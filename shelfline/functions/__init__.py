"""Column expressions used by the cleaning rules. All are built-in Spark expressions (no Python UDFs)."""

from shelfline.functions.numbers import (
    DECIMAL_NUMBER,
    count_or_null,
    decimal_value,
    is_decimal_number,
    lenient_whole_number,
    rating_or_null,
    strict_decimal_double,
    strict_whole_number,
    whole_number,
)
from shelfline.functions.text import WHITESPACE_RUN, clean_text, fill_null, is_blank, upper_label
from shelfline.functions.timestamps import lenient_timestamp

__all__ = [
    "DECIMAL_NUMBER",
    "WHITESPACE_RUN",
    "clean_text",
    "count_or_null",
    "decimal_value",
    "fill_null",
    "is_blank",
    "is_decimal_number",
    "lenient_timestamp",
    "lenient_whole_number",
    "rating_or_null",
    "strict_decimal_double",
    "strict_whole_number",
    "upper_label",
    "whole_number",
]
