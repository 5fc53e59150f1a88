"""Date and time expressions.

Timestamps are absolute instants; the UTC calendar helpers below work from
epoch microseconds so their result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (negative if ``end`` is earlier); null in, null out."""
    return F.datediff(_col(end), _col(start)).cast("long")


def month_start(d: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(d), "month")


def month_label(d: Column | str) -> Column:
    """The date's month as text ``YYYY-MM``."""
    return F.date_format(_col(d), "yyyy-MM")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR)
    return F.timestamp_micros(micros.cast("long"))
