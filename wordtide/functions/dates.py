"""Integer time buckets for full and partial dates."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofyear,
    floor,
    get,
    lit,
    month,
    split,
    try_make_timestamp_ntz,
    unix_date,
    when,
)


class TimeBucket(NamedTuple):
    """A time resolution, either absolute or cyclic within an ``aggregate`` period."""

    resolution: str | None
    aggregate: str | None = None

    @property
    def suffix(self) -> str:
        return "_".join(part for part in self if part is not None)


YEAR = TimeBucket("year")
MONTH = TimeBucket("month")
WEEK = TimeBucket("week")
DAY = TimeBucket("day")
DAY_OF_YEAR = TimeBucket("day", "year")
MONTH_OF_YEAR = TimeBucket("month", "year")
DAY_OF_MONTH = TimeBucket("day", "month")
WEEK_OF_YEAR = TimeBucket("week", "year")
BUCKETS = (
    YEAR,
    MONTH,
    WEEK,
    DAY,
    DAY_OF_YEAR,
    MONTH_OF_YEAR,
    DAY_OF_MONTH,
    WEEK_OF_YEAR,
)

# Day number of 1970-01-01 in the two numbering schemes. Days and weeks use 0001-01-01 as day 0.
# Months are identified by their first day, using 0000-01-01 as day 1.
UNIX_EPOCH_AS_DAY = 719_162
UNIX_EPOCH_AS_MONTH = 719_529

_UNVALIDATED_BUCKETS = (YEAR, MONTH_OF_YEAR, DAY_OF_MONTH)
_PARTIAL_DATE_PATTERN = r"\A *[0-9]{1,18} *(?:- *[0-9]{1,18} *)*+\z"


def parse_partial_date(text: Column) -> Column:
    """Parse ``Y``, ``Y-M`` or ``Y-M-D`` into an integer array; null if any part is not numeric."""
    return when(
        text.rlike(_PARTIAL_DATE_PATTERN), split(text, "-").try_cast("array<bigint>")
    )


def time_bucket(parts: Column, bucket: TimeBucket) -> Column:
    """Compute a time bucket value from an array of date parts.

    Year, month of year and day of month are returned without validation. The other buckets require
    a valid date in the years 1 to 9999, so ``2011-02-30`` has a month but a null week.
    """
    if bucket in _UNVALIDATED_BUCKETS:
        return get(parts, _UNVALIDATED_BUCKETS.index(bucket))
    if bucket == MONTH:
        return (
            unix_date(_to_valid_date(parts, lit(1))).cast("long") + UNIX_EPOCH_AS_MONTH
        )
    date = _to_valid_date(parts, get(parts, 2))
    days = dayofyear(date) if bucket.aggregate else unix_date(date) + UNIX_EPOCH_AS_DAY
    if bucket == WEEK:
        return floor(days / 7) * 7
    return floor(days / 7) if bucket == WEEK_OF_YEAR else days.cast("long")


def bucket_ordinal(value: Column, bucket: TimeBucket | None) -> Column:
    """Convert bucket values to ordinals, so that consecutive periods differ by exactly one."""
    if bucket == MONTH:
        month_start = date_from_unix_date((value - UNIX_EPOCH_AS_MONTH).try_cast("int"))
        return (F.year(month_start) * 12 + month(month_start)).cast("long")
    if bucket == WEEK:
        return floor(value / 7)
    return value


def _to_valid_date(parts: Column, day: Column) -> Column:
    year, midnight = get(parts, 0), [lit(0)] * 3
    ymd = (when(year.between(1, 9999), year), get(parts, 1), day)
    timestamp = try_make_timestamp_ntz(
        *(part.try_cast("int") for part in ymd), *midnight
    )
    return timestamp.cast("date")
