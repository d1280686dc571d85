"""Date and time expressions. None depends on the session time zone, but for
a timestamp given to :func:`format_date`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_CLOCK = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"
_MICROS_PER_DAY = 86_400_000_000


def parse_day_first_date(c: Column) -> Column:
    """``d/M/yyyy`` (1-2, 1-2 and 4 digits) naming a real day, else NULL."""
    year_first = F.concat_ws("-", F.substring_index(c, "/", -1), F.split_part(c, F.lit("/"), F.lit(2)), F.substring_index(c, "/", 1))
    return F.when(c.rlike(_DAY_FIRST), year_first.try_cast("date"))


def parse_clock_seconds(c: Column) -> Column:
    """Seconds since midnight of ``H:m:s`` (1-2 digits each), else NULL."""
    hours, minutes, seconds = [F.split_part(c, F.lit(":"), F.lit(i)).try_cast("int") for i in (1, 2, 3)]
    return F.when(c.rlike(_CLOCK), hours * 3600 + minutes * 60 + seconds)


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def yyyymmdd(d: Column) -> Column:
    """A date as eight digits."""
    return F.date_format(d, "yyyyMMdd")


def hhmmss(ts: Column) -> Column:
    """The UTC time of day of a timestamp as six digits."""
    secs = F.pmod(F.unix_seconds(ts), F.lit(86400))
    digits = F.floor(secs / 3600) * 10_000 + F.floor(secs % 3600 / 60) * 100 + secs % 60
    return F.lpad(digits.cast("string"), 6, "0")


def format_timestamp_millis(ts: Column) -> Column:
    """A timestamp as 17 digits in UTC, to the millisecond (yyyyMMddHHmmssSSS)."""
    millis = F.pmod(F.floor(F.unix_micros(ts) / 1000), F.lit(1000)).cast("int")
    return F.concat(yyyymmdd(utc_date(ts)), hhmmss(ts), F.format_string("%03d", millis))


def format_date(c: Column, pattern: str = "yyyyMMdd") -> Column:
    """Format a date with a datetime pattern. A timestamp is shown in the session time zone."""
    return F.date_format(c, pattern)


def iso_utc(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC."""
    digits = hhmmss(ts)
    clock = F.concat_ws(":", *[F.substring(digits, i, 2) for i in (1, 3, 5)])
    return F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("T"), clock, F.lit("Z"))
