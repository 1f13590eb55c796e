"""Calendar values of epoch seconds, in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(epoch_seconds: Column | str) -> Column:
    """The UTC calendar date of epoch seconds (day arithmetic, no time zone)."""
    days = F.floor(_col(epoch_seconds) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_year(epoch_seconds: Column | str) -> Column:
    """The UTC calendar year of epoch seconds, as bigint."""
    return F.year(utc_date(epoch_seconds)).cast("bigint")


def utc_date_of_timestamp(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp column."""
    return utc_date(F.unix_seconds(_col(ts)))
