"""Lenient timestamp parsing: ISO-like text to a wall-clock TIMESTAMP_NTZ, anything else NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date, then optionally 'T' or one space and HH:MM[:SS[.fraction]], then optionally 'Z' or an
# offset +HH:MM / -HH:MM. The offset is dropped: the written wall clock is kept.
TIMESTAMP_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]+)?)?)?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
# The range a nanosecond-precision 64-bit timestamp can hold, by whole days.
EARLIEST_DATE = "1677-09-22"
LATEST_DATE = "2262-04-11"


def lenient_timestamp(c: Column | str) -> Column:
    """Parse each value on its own; impossible dates, dates out of range, epochs and words give NULL.

    Matching text is rewritten to ``YYYY-MM-DD[ HH:MM[:SS[.fraction]]]`` (the offset dropped) in one
    regex pass and cast to TIMESTAMP_NTZ, which rejects impossible dates; no session time zone
    takes part.
    """
    c = F.col(c) if isinstance(c, str) else c
    wall_clock = F.trim(F.regexp_replace(c, TIMESTAMP_TEXT, "$1 $2$3"))
    day = F.substring(wall_clock, 1, 10)
    in_range = (day >= F.lit(EARLIEST_DATE)) & (day <= F.lit(LATEST_DATE))
    return F.when(c.rlike(TIMESTAMP_TEXT) & in_range, wall_clock.try_cast("timestamp_ntz"))
