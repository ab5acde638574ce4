"""Calendar math on instants that does not depend on the session time zone.

Spark renders ``TIMESTAMP`` values in the session time zone, so ``to_date`` on
a timestamp gives the *local* date.  The sales lake is partitioned by the UTC
date, and store times are at a fixed UTC-03:00 offset, so these helpers work
on microseconds since the epoch instead.  They stay plain arithmetic and keep
whole-stage code generation intact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str, offset_minutes: int = 0) -> Column:
    """Calendar date of an instant at a fixed offset from UTC (default UTC)."""
    micros = F.unix_micros(_col(ts)) + F.lit(offset_minutes * 60_000_000)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def local_hour(ts: Column | str, offset_minutes: int = 0) -> Column:
    """Hour of day (0-23) of an instant at a fixed offset from UTC."""
    micros = F.unix_micros(_col(ts)) + F.lit(offset_minutes * 60_000_000)
    return F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def iso_weekday(d: Column | str) -> Column:
    """ISO day of week of a date: 1 = Monday to 7 = Sunday."""
    return (F.pmod(F.dayofweek(_col(d)) + F.lit(5), F.lit(7)) + F.lit(1)).cast("int")


def week_start(d: Column | str) -> Column:
    """Monday of the week holding a date."""
    return F.date_sub(_col(d), iso_weekday(d) - F.lit(1))


def month_start(d: Column | str) -> Column:
    """First day of the month holding a date."""
    return F.trunc(_col(d), "month")


def partition_prefix(ts: Column | str, base: str) -> Column:
    """``<base>/dt=YYYY-MM-DD/``: the lake folder an instant lands in."""
    return F.concat(F.lit(base.rstrip("/") + "/dt="), F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("/"))
