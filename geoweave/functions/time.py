"""Calendar helpers that do not depend on the session time zone.

Timestamps are instants; the day and month of an instant are taken in UTC
from its epoch microseconds, so results are the same whatever
``spark.sql.session.timeZone`` a cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """The UTC month of a timestamp written ``YYYY_MM``."""
    return F.date_format(utc_date(ts), "yyyy_MM")


def month_index(period: Column | str) -> Column:
    """Months since year 0 of a ``YYYY_MM`` text, for month arithmetic."""
    p = _col(period)
    return F.substring(p, 1, 4).cast("int") * 12 + F.substring(p, 6, 2).cast("int") - 1
