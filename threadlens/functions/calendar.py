"""UTC calendar helpers that do not depend on the session time zone.

Dates are derived from the epoch offset, so results are the same on every
cluster whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from .text import col

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts) -> Column:
    micros = F.unix_micros(col(ts))
    return F.pmod(F.floor(micros / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def iso_weekday(date) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(col(date)) + 1).cast("int")


def months_between_starts(later, earlier) -> Column:
    """Whole calendar months from one month start to another."""
    later, earlier = col(later), col(earlier)
    return ((F.year(later) - F.year(earlier)) * 12
            + F.month(later) - F.month(earlier)).cast("int")
