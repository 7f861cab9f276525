"""Opening-hours text: ``H:m-H:m`` with unpadded fields, possibly past midnight."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day's hours text counts only when it fully matches this pattern:
# open hour, open minute, close hour, close minute.
HOURS_PATTERN = r"^([01]?\d|2[0-3]):([0-5]?\d)-([01]?\d|2[0-3]):([0-5]?\d)\z"

MINUTES_PER_DAY = 1440


def _text(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def open_minute(text: Column | str) -> Column:
    """Minutes after midnight the day opens; NULL unless the text matches."""
    s = _text(text)
    return F.when(
        s.rlike(HOURS_PATTERN),
        F.regexp_extract(s, HOURS_PATTERN, 1).cast("int") * 60
        + F.regexp_extract(s, HOURS_PATTERN, 2).cast("int"),
    )


def close_minute(text: Column | str) -> Column:
    """Minutes after midnight the day closes; NULL unless the text matches."""
    s = _text(text)
    return F.when(
        s.rlike(HOURS_PATTERN),
        F.regexp_extract(s, HOURS_PATTERN, 3).cast("int") * 60
        + F.regexp_extract(s, HOURS_PATTERN, 4).cast("int"),
    )


def hours_between(open_min: Column, close_min: Column) -> Column:
    """Hours open, in (0, 24]: a close at or before the open runs past midnight,
    and equal ends mean round the clock."""
    return (F.pmod(close_min - open_min - 1, F.lit(MINUTES_PER_DAY)) + 1) / F.lit(60.0)


def work_hours(text: Column | str) -> Column:
    """Hours a day's text covers, or NULL for missing or malformed text."""
    return hours_between(open_minute(text), close_minute(text))


def clock_to_seconds(clock: Column, fmt: str = "H:m") -> Column:
    """Seconds after midnight of a time-of-day text such as ``17:30``; NULL when it
    does not parse.  Computed as the difference from midnight parsed the same
    way, so the session time zone cancels out."""
    seconds = F.unix_timestamp(F.try_to_timestamp(clock, F.lit(fmt)))
    midnight = F.unix_timestamp(F.try_to_timestamp(F.lit("00:00:00"), F.lit("HH:mm:ss")))
    return seconds - midnight
