"""Purchase days.

A basket's ``date`` is a free string.  It names a day when, after trimming
white space, it reads ``yyyy-MM-dd`` (a real calendar day), optionally
followed by ``T`` or a space and anything else, such as a time of day.
Every other string (``2023/05/06``, ``2023-02-30``, an empty string) names
no day, and the purchase year is null rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leading day in ISO form, then nothing but white space or a 'T'/space suffix.
_DAY_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2})(?:[T ].*|\s*)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def purchase_day(c: Column | str = "date") -> Column:
    """The calendar day a date string names, or null."""
    # The pattern already fixes the yyyy-MM-dd layout, so the plain cast
    # (Spark's fast date parser) only has to reject days such as 02-30.
    head = F.regexp_extract(_col(c), _DAY_PATTERN, 1)
    return F.nullif(head, F.lit("")).try_cast("date")


def purchase_year(c: Column | str = "date") -> Column:
    """The calendar year of a date string, or null when it names no day."""
    return F.year(purchase_day(c))


def month_start(day: Column | str) -> Column:
    """First day of a day's month."""
    return F.trunc(_col(day), "month")
