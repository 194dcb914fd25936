"""UTC calendar helpers that do not depend on the session time zone.

Spark converts timestamps to dates and months in the session time zone.  The
platform's reporting calendar is UTC, so these helpers work on microseconds
since the epoch instead; they stay inside whole-stage codegen.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# The activity period covered by the tables.
ACTIVITY_START = "2026-01-01"
ACTIVITY_END = "2026-07-01"
# Boundary between earlier (training) and later (test) impressions and plays.
TRAIN_TEST_BOUNDARY = "2026-06-01"


def utc_micros(day: str) -> int:
    """Microseconds since the epoch of ``day`` (``YYYY-MM-DD[ HH:MM]``) in UTC."""
    fmt = "%Y-%m-%d %H:%M" if " " in day else "%Y-%m-%d"
    dt = datetime.strptime(day, fmt).replace(tzinfo=timezone.utc)
    return int(dt.timestamp()) * 1_000_000


def utc_ts(day: str) -> Column:
    """A timestamp literal for ``day`` at 00:00 UTC (folded to a constant)."""
    return F.timestamp_micros(F.lit(utc_micros(day)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def date_lit(day: str) -> Column:
    return F.to_date(F.lit(day))
