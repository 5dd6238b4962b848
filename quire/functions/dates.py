"""Reference times and calendar shifts for time-relative reports.

Order dates are local times without a zone (``timestamp_ntz``). A shift keeps
the time of day; a month shift clamps the day to the month's last day, so
2024-08-31 minus 6 months is 2024-02-29.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

AsOf = dt.datetime | dt.date | str | None


def as_of_column(as_of: AsOf) -> Column:
    """The reference time as a ``timestamp_ntz`` literal; the query's start time if None."""
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, dt.datetime):
        text = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(as_of, dt.date):
        text = as_of.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(as_of)
    return F.lit(text).cast("timestamp_ntz")


def days_before(as_of: AsOf, days: int) -> Column:
    """``as_of`` minus ``days`` days, same time of day."""
    return F.timestamp_add("DAY", F.lit(-days), as_of_column(as_of))


def months_before(as_of: AsOf, months: int) -> Column:
    """``as_of`` minus ``months`` calendar months, same time, day clamped to month end."""
    return F.timestamp_add("MONTH", F.lit(-months), as_of_column(as_of))
