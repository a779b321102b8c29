"""Key and time expressions over panel event columns.

Times are carried as epoch milliseconds (``bigint``) inside operators, because the
rules compare and subtract them, and are turned back into timestamps on output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
MINUTE_MS = 60_000
DAY_MS = 86_400_000

# Event times before this are treated as clock errors (for example a panel sending
# seconds instead of milliseconds) and skipped by the event-time jobs.
EVENT_TIME_FLOOR = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def epoch_ms(value: dt.datetime | str | int) -> int:
    """Epoch milliseconds of a UTC datetime, an ISO-8601 string or a number."""
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp() * 1000)


def installation_key(event: str = "panelEvent") -> Column:
    """``<idCountry>_<idInstallation>`` built from the payload; a null part reads ``null``."""
    sd = F.col(f"{event}.sdKey")
    return F.format_string("%s_%s", sd["idCountry"], sd["idInstallation"])


def arrival_ms(col: str = "timestamp") -> Column:
    """Arrival time truncated to the millisecond, as epoch milliseconds."""
    return F.unix_millis(F.col(col))


def event_ms(event: str = "panelEvent") -> Column:
    """The panel's event time (``sdKey.timestampEvent``, epoch milliseconds)."""
    return F.col(f"{event}.sdKey.timestampEvent")


def ms_to_ts(col: Column | str) -> Column:
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def floor_to(col: Column | str, size_ms: int) -> Column:
    """Epoch-aligned start of the ``size_ms`` window holding ``col`` (ms)."""
    c = F.col(col) if isinstance(col, str) else col
    return c - F.pmod(c, F.lit(size_ms))
