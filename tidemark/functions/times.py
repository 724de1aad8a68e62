"""Instants, UTC calendar parts and zone-aware text, independent of the
session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS' with an optional written offset '+HH:MM' / '-HH:MM'.
INSTANT_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})([+-]\d{2}:\d{2})?\z"

_MICROS_PER_DAY = 86_400_000_000


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text) -> Column:
    """Text to an instant: a written offset is honoured, none means UTC, any
    other form is null.  Each row is parsed on its own."""
    text = _col(text)
    local = F.regexp_extract(text, INSTANT_PATTERN, 1)
    offset = F.regexp_extract(text, INSTANT_PATTERN, 2)
    iso = F.concat(local, F.coalesce(F.nullif(offset, F.lit("")), F.lit("+00:00")))
    return F.when(local != "", iso.try_cast("timestamp"))


def micros(ts) -> Column:
    """Microseconds since the epoch of an instant."""
    return F.unix_micros(_col(ts))


def _wall(us: Column) -> Column:
    # Microseconds after 1970-01-01 00:00 as a wall-clock TIMESTAMP_NTZ; no
    # session time zone takes part.
    return F.timestamp_add("MICROSECOND", us, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_wall(ts) -> Column:
    """The instant's UTC wall-clock time as TIMESTAMP_NTZ."""
    return _wall(micros(ts))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_weekday(ts) -> Column:
    """UTC weekday, Monday = 0 to Sunday = 6."""
    return F.weekday(utc_date(ts))


def utc_month(ts) -> Column:
    """UTC month, January = 1."""
    return F.month(utc_date(ts))


def utc_text(ts, suffix: str = "+00:00") -> Column:
    """'YYYY-MM-DD HH:MM:SS+00:00' in UTC; fractions of a second are cut."""
    return F.concat(F.date_format(utc_wall(ts), "yyyy-MM-dd HH:mm:ss"), F.lit(suffix))


def _last_sunday_transition(year: Column, month: int) -> Column:
    # Last Sunday of the month at 01:00 UTC, the EU daylight-saving switch.
    last_sunday = F.next_day(F.make_date(year, F.lit(month), F.lit(24)), "Sun")
    return F.unix_micros(F.make_timestamp(year, F.lit(month), F.dayofmonth(last_sunday),
                                          F.lit(1), F.lit(0), F.lit(0), F.lit("UTC")))


def berlin_offset_hours(ts) -> Column:
    """Europe/Berlin UTC offset in hours at the instant: +2 from the last Sunday
    of March 01:00 UTC to the last Sunday of October 01:00 UTC, else +1."""
    us = micros(ts)
    year = F.year(utc_date(ts))
    summer = (us >= _last_sunday_transition(year, 3)) & (us < _last_sunday_transition(year, 10))
    return F.when(summer, F.lit(2)).otherwise(F.lit(1))


def berlin_text(ts) -> Column:
    """Europe/Berlin wall time with its offset, 'YYYY-MM-DD HH:MM:SS+HH:MM'."""
    hours = berlin_offset_hours(ts)
    local = _wall(F.floor(micros(ts) / 1_000_000) * 1_000_000 + hours * F.lit(3_600_000_000))
    return F.concat(F.date_format(local, "yyyy-MM-dd HH:mm:ss"), F.lit("+0"), hours.cast("string"), F.lit(":00"))
