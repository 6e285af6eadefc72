"""Zoneless timestamps: literals, bookmark text, look-back windows and labels.

All times in the widget tables are ``timestamp_ntz``.  Literals are built from text so a
result never depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TimeLike = str | dt.datetime | dt.date

# Text form of a stored bookmark: seven fractional digits, e.g. 2025-03-24 06:00:00.0000000.
BOOKMARK_TEXT = "yyyy-MM-dd HH:mm:ss.fffffff"

# Accepted bookmark text: ISO date and time with up to seven fractional digits, or a
# month/day/year date with one or two digit month and day.
_ISO_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.(\d{1,7}))?$"
_MDY_TEXT = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def to_datetime(value: TimeLike) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def ntz(value: TimeLike) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(to_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def bookmark_text(value: TimeLike) -> str:
    """Format a time as bookmark text, ``yyyy-MM-dd HH:mm:ss`` plus seven digits."""
    return to_datetime(value).strftime("%Y-%m-%d %H:%M:%S.%f") + "0"


def bookmark_text_col(column: Column) -> Column:
    """Column form of :func:`bookmark_text`."""
    return F.concat(F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("0"))


def parse_bookmark(column: Column) -> Column:
    """Read bookmark text as ``timestamp_ntz``; anything else gives NULL.

    ISO text keeps at most six of its fractional digits (truncated, not rounded);
    ``M/d/yyyy`` gives midnight.  Impossible dates such as 2/30/2025 give NULL.
    """
    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(column, pattern, idx).try_cast("int")

    fraction = F.rpad(F.substring(F.regexp_extract(column, _ISO_TEXT, 8), 1, 6), 6, "0")
    seconds = F.concat(F.regexp_extract(column, _ISO_TEXT, 6), F.lit("."), fraction).try_cast(
        "decimal(8,6)"
    )
    seconds = F.when(seconds < 60, seconds)
    iso = F.try_make_timestamp_ntz(
        part(_ISO_TEXT, 1), part(_ISO_TEXT, 2), part(_ISO_TEXT, 3),
        part(_ISO_TEXT, 4), part(_ISO_TEXT, 5), seconds,
    )
    mdy = F.try_make_timestamp_ntz(
        part(_MDY_TEXT, 3), part(_MDY_TEXT, 1), part(_MDY_TEXT, 2),
        F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"),
    )
    return (
        F.when(column.rlike(_ISO_TEXT), iso)
        .when(column.rlike(_MDY_TEXT), mdy)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def lookback_start(start: TimeLike | None, now: TimeLike, days: int = 1) -> dt.datetime:
    """The start of a look-back window: ``start`` when given, else ``days`` before ``now``."""
    if start is not None:
        return to_datetime(start)
    return to_datetime(now) - dt.timedelta(days=days)


def elapsed_ms(start: Column, end: Column) -> Column:
    """Whole milliseconds from ``start`` to ``end``, both truncated to milliseconds first."""
    return F.floor(epoch_micros(end) / 1000) - F.floor(epoch_micros(start) / 1000)


def count_label(text: str, n: Column) -> Column:
    """Text followed by a number right-aligned in ten characters."""
    return F.concat(F.lit(text), F.lpad(n.cast("string"), 10, " "))


def time_of_day_label(column: Column) -> Column:
    """Time of day as ``HH:mm:ss:SSS``."""
    micros = F.pmod(epoch_micros(column), F.lit(86_400_000_000))
    parts = [(3_600_000_000, 24, 2), (60_000_000, 60, 2), (1_000_000, 60, 2), (1_000, 1000, 3)]
    return F.concat_ws(":", *[F.lpad((F.floor(micros / unit) % n).cast("string"), width, "0") for unit, n, width in parts])


def epoch_micros(column: Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, without any time zone.

    Built from the fields, because Spark's difference functions first move a zoneless time
    into the session's zone."""
    seconds = F.unix_date(column.cast("date")).cast("long") * 86_400 + F.hour(column) * 3_600 + F.minute(column) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), column) * 1_000_000).cast("long")
