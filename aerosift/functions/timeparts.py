"""Time bucketing in UTC, independent of the session time zone.

All arithmetic is on microseconds since the epoch, so window bounds are exact
and need no string formatting or time-zone lookups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_SECONDS = 30 * 60
_MICROS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to_seconds(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    micros = F.unix_micros(_col(ts))
    size = F.lit(seconds * _MICROS)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def window_start(ts: Column | str, seconds: int = WINDOW_SECONDS) -> Column:
    """Start of the half-open 30-minute window ``[start, start + 30 min)`` holding ``ts``."""
    return floor_to_seconds(ts, seconds)


def window_end(ts: Column | str, seconds: int = WINDOW_SECONDS) -> Column:
    """End of the window holding ``ts``."""
    return F.timestamp_micros(F.unix_micros(window_start(ts, seconds)) + F.lit(seconds * _MICROS))


def window_index(ts: Column | str, seconds: int = WINDOW_SECONDS) -> Column:
    """Sequence number of the window since the epoch; consecutive windows differ by 1."""
    micros = F.unix_micros(_col(ts))
    return F.floor(micros / F.lit(seconds * _MICROS)).cast("bigint")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400 * _MICROS)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.pmod(F.floor(micros / F.lit(3_600 * _MICROS)), F.lit(24)).cast("int")


def truncate(ts: Column | str, grain: str) -> Column:
    """``ts`` truncated to ``'hour'`` or ``'day'`` in UTC."""
    seconds = {"hour": 3_600, "day": 86_400}.get(grain)
    if seconds is None:
        raise ValueError(f"grain must be 'hour' or 'day', not {grain!r}")
    return floor_to_seconds(ts, seconds)


def epoch_to_utc(seconds: Column | str) -> Column:
    """Epoch seconds (integer or fractional) as a UTC timestamp."""
    return F.timestamp_seconds(_col(seconds))


def utc_to_epoch(ts: Column | str) -> Column:
    """UTC timestamp as whole epoch seconds, rounded down."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS)).cast("bigint")


def month_key(ts: Column | str) -> Column:
    """``yyyymm`` partition value of a timestamp, in UTC."""
    day = utc_date(ts)
    return (F.year(day) * 100 + F.month(day)).cast("int")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(diff / F.lit(_MICROS)).cast("bigint")
