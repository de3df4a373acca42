"""Time expressions that do not depend on the session time zone.

Stored times are instants (``TIMESTAMP``). A calendar day or month is always
taken in a named zone, converted explicitly, so results are the same whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The business zone of the store: Argentina.
BUSINESS_ZONE = "America/Argentina/Buenos_Aires"

# The clock the reports are run against unless a caller passes another.
DEFAULT_AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def instant(value: dt.datetime | str) -> Column:
    """A timestamp literal for an exact instant (naive datetimes are UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.astimezone(dt.timezone.utc)).cast("timestamp")


def wall_clock(ts: Column | str, zone: str) -> Column:
    """The local wall-clock time of an instant in ``zone`` (as TIMESTAMP_NTZ)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.current_timezone(), F.lit(zone), col.cast("timestamp_ntz"))


def local_date(ts: Column | str, zone: str = BUSINESS_ZONE) -> Column:
    """The calendar day of an instant in ``zone``."""
    return F.to_date(wall_clock(ts, zone))


def utc_date(ts: Column | str) -> Column:
    return local_date(ts, "UTC")


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def iso_utc_text(value: dt.datetime) -> str:
    """ISO-8601 text of an instant in UTC, as the store writes it in notes."""
    return value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
