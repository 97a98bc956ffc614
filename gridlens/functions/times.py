"""Time conversions: fractional epoch seconds, timestamps and their text forms."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microseconds since the epoch of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999999Z,
# the range a Spark timestamp holds.
MIN_EPOCH_MICROS = -62_135_596_800_000_000
MAX_EPOCH_MICROS = 253_402_300_799_999_999

# ISO-8601 with six fraction digits and a numeric UTC offset, e.g.
# 2024-03-05T10:15:00.000000+00:00
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
CLOCK_PATTERN = "HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Fractional epoch seconds to a timestamp rounded to the microsecond.

    Null for null or NaN input and for instants outside years 0001-9999.
    """
    s = _col(seconds)
    micros = F.round(s * F.lit(1_000_000.0))
    valid = (~F.isnan(s)) & (micros >= F.lit(float(MIN_EPOCH_MICROS))) & \
        (micros <= F.lit(float(MAX_EPOCH_MICROS)))
    return F.when(valid, F.timestamp_micros(micros.cast("long")))


def millis_to_timestamp(millis: Column | str) -> Column:
    """Epoch milliseconds to a timestamp; null outside years 0001-9999."""
    m = _col(millis)
    valid = (m >= F.lit(MIN_EPOCH_MICROS // 1000)) & (m <= F.lit(MAX_EPOCH_MICROS // 1000))
    return F.when(valid, F.timestamp_millis(m))


def timestamp_to_epoch(ts: Column | str) -> Column:
    """A timestamp back to fractional epoch seconds."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)


def epoch_millis_floor(seconds: Column | str) -> Column:
    """Whole epoch milliseconds of fractional epoch seconds, rounded down."""
    return F.floor(_col(seconds) * F.lit(1000.0)).cast("long")


def as_utc(ts: Column | str) -> Column:
    """Shift an instant so that rendering it in the session zone shows UTC wall time."""
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def iso_text(ts: Column | str) -> Column:
    """UTC ISO-8601 text with six fraction digits and a +00:00 offset."""
    return F.regexp_replace(F.date_format(as_utc(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
                            "$", "+00:00")


def parse_iso(text: Column | str) -> Column:
    """Parse text written by :func:`iso_text` back to the same instant."""
    return F.to_timestamp(_col(text), ISO_PATTERN)


def clock_text(ts: Column | str) -> Column:
    """24-hour HH:mm:ss in UTC."""
    return F.date_format(as_utc(ts), CLOCK_PATTERN)


def bucket_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    step = int(seconds) * 1_000_000
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def epoch_bucket_start(seconds_col: Column | str, seconds: int) -> Column:
    """Bucket start for fractional epoch seconds, computed on the seconds value."""
    return F.timestamp_seconds(F.floor(_col(seconds_col) / F.lit(float(seconds))) * F.lit(seconds))


def to_epoch_seconds(when: datetime | str) -> float:
    """A clock time (aware datetime or ISO text; naive means UTC) as epoch seconds."""
    if isinstance(when, str):
        when = datetime.fromisoformat(when.replace("Z", "+00:00"))
    if when.tzinfo is None:
        when = when.replace(tzinfo=timezone.utc)
    return when.timestamp()


def timestamp_literal(when: datetime | str) -> Column:
    """A clock time as a timestamp literal, independent of the session zone."""
    micros = round(to_epoch_seconds(when) * 1_000_000)
    return F.timestamp_micros(F.lit(micros))
