"""Date and time parsing for the text dates the entities carry.

Review, tip and check-in dates are text.  Two readings are used throughout:

* a *day*: the first ten characters, when they form a real YYYY-MM-DD date;
* a *time*: ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DDTHH:MM:SSZ`` (the same clock
  time), without time zone.

Both are built from ``try_`` constructors, so they never raise under ANSI
mode and never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = r"^(\d{4})-(\d{2})-(\d{2})\z"
_TIME = r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2})|T(\d{2}):(\d{2}):(\d{2})Z)\z"
_STRICT_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def _int(s: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(s, pattern, group).cast("int")


def day_of(text: Column | str) -> Column:
    """DATE from the first ten characters of ``text``; NULL unless a real date."""
    s = F.substring(F.col(text) if isinstance(text, str) else text, 1, 10)
    ok = s.rlike(_DAY)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            _int(s, _DAY, 1), _int(s, _DAY, 2), _int(s, _DAY, 3), F.lit(0), F.lit(0), F.lit(0)
        ).cast("date"),
    )


def time_of(text: Column | str) -> Column:
    """TIMESTAMP_NTZ from either accepted clock-time form; NULL otherwise."""
    s = F.col(text) if isinstance(text, str) else text
    ok = s.rlike(_TIME)
    space = F.regexp_extract(s, _TIME, 4) != ""

    def part(a: int, b: int) -> Column:
        return F.when(space, _int(s, _TIME, a)).otherwise(_int(s, _TIME, b))

    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            _int(s, _TIME, 1), _int(s, _TIME, 2), _int(s, _TIME, 3),
            part(4, 7), part(5, 8), part(6, 9),
        ),
    )


def strict_time_of(text: Column | str) -> Column:
    """TIMESTAMP_NTZ from exactly ``YYYY-MM-DD HH:MM:SS`` with a real date and time."""
    s = F.col(text) if isinstance(text, str) else text
    return F.when(
        s.rlike(_STRICT_TIME),
        F.try_make_timestamp_ntz(
            _int(s, _STRICT_TIME, 1), _int(s, _STRICT_TIME, 2), _int(s, _STRICT_TIME, 3),
            _int(s, _STRICT_TIME, 4), _int(s, _STRICT_TIME, 5), _int(s, _STRICT_TIME, 6),
        ),
    )


def epoch_seconds(ntz: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ wall-clock value.

    Built from the calendar date and the clock fields, so no session time
    zone (and no daylight-saving shift) takes part.
    """
    days = F.datediff(ntz.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ntz) * 3600 + F.minute(ntz) * 60 + F.second(ntz)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` for TIMESTAMP_NTZ values, as a double."""
    return (epoch_seconds(later) - epoch_seconds(earlier)).cast("double")


def from_epoch_seconds(seconds: Column) -> Column:
    """The TIMESTAMP_NTZ wall clock ``seconds`` after 1970-01-01 00:00:00
    (inverse of ``epoch_seconds``), built without a time zone."""
    days = F.floor(seconds / 86400).cast("int")
    rest = seconds - days.cast("long") * 86400
    d = F.date_add(F.lit("1970-01-01").cast("date"), days)
    return F.try_make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d),
        F.floor(rest / 3600).cast("int"), F.floor((rest % 3600) / 60).cast("int"), (rest % 60).cast("int"),
    )
