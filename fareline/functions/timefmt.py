"""Time text formats of the ride data (all UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"
_DATE_AND_TIME = r"^\s*\d{4,}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{1,2}"


def iso_utc_text(ts: Column) -> Column:
    """UTC time as ISO text without offset, e.g. ``2025-03-04T08:15:07.179575``,
    with no fraction when the microseconds are 0.  Needs a UTC session."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = F.when(micros != 0,
                  F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(F.date_format(ts, _SECONDS), F.coalesce(frac, F.lit("")))


def parse_utc_text(text: Column) -> Column:
    """Read ISO time text (with or without a fraction of a second) as a UTC
    timestamp; NULL when it cannot be read or lacks the date or the time of
    day.  Needs a UTC session."""
    return F.when(text.rlike(_DATE_AND_TIME), F.try_to_timestamp(text))


def archive_object_name(ts: Column, prefix: str = "rides/") -> Column:
    """Object name of an archived ride: ``rides/YYYYMMDDTHHMMSS.json``."""
    return F.concat(F.lit(prefix), F.date_format(ts, "yyyyMMdd'T'HHmmss"),
                    F.lit(".json"))
