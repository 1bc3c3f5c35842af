"""Time handling.

Booking instants arrive as ISO-8601 text with assorted offsets. Occupancy and
calendars are reckoned on a zone's *wall clock* (every day has 1,440 minutes,
even when the clocks change), while stay lengths use *elapsed* time. Every
helper here is independent of ``spark.sql.session.timeZone``: instants are
handled as microseconds since the epoch and wall clocks as ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LONDON = "Europe/London"

# Accepted ISO-8601 date-time text: date, 'T' or space, hh:mm, optional seconds
# with an optional fraction, optional 'Z' or +hh:mm / +hhmm offset.
ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
    r"(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"
)
_HAS_OFFSET = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 text to an instant; text without an offset is UTC; junk gives null."""
    text = _col(text)
    zoned = F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("+00:00")))
    return F.when(text.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def is_iso_datetime(text: Column | str) -> Column:
    """True when the text is an ISO-8601 date-time that names a real instant."""
    return parse_instant(text).isNotNull()


def text_date(text: Column | str) -> Column:
    """The date written in the first ten characters of a timestamp text, or null."""
    head = F.substring(_col(text), 1, 10)
    return F.when(head.rlike(_ISO_DATE), head.try_cast("date"))


def epoch_ntz() -> Column:
    return F.expr(_EPOCH_NTZ)


def local_clock(ts: Column | str, tz: str = LONDON) -> Column:
    """Wall-clock reading (TIMESTAMP_NTZ) of an instant in zone ``tz``."""
    shifted = F.unix_micros(F.from_utc_timestamp(_col(ts), tz))
    return F.timestamp_add("MICROSECOND", shifted, epoch_ntz())


def clock_text(clock: Column, pattern: str) -> Column:
    """A wall-clock value or date as text in English; ``pattern`` is a date pattern that may end in ``HH:mm``.

    The time is read off the value itself, so the session's time zone can't shift it.
    """
    day = F.date_format(clock.cast("date"), pattern.removesuffix("HH:mm"))
    return F.concat(day, F.substring(clock.cast("string"), 12, 5)) if pattern.endswith("HH:mm") else day


def iso_text(ts: Column | str) -> Column:
    """An instant as ISO-8601 text in UTC with its offset, whatever the session's time zone."""
    return F.concat(F.replace(local_clock(ts, "UTC").cast("string"), F.lit(" "), F.lit("T")), F.lit("+00:00"))


def local_date(ts: Column | str, tz: str = LONDON) -> Column:
    """Calendar date of an instant in zone ``tz``."""
    return local_clock(ts, tz).cast("date")


def ntz_micros(ntz: Column) -> Column:
    """Microseconds of a wall-clock value counted from 1970-01-01 00:00."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), ntz)


def midnight_instant(day: Column | str, tz: str = LONDON) -> Column:
    """The instant at which local midnight starting ``day`` falls in zone ``tz``."""
    utc_wall = F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(day).cast("timestamp_ntz"))
    return F.timestamp_micros(ntz_micros(utc_wall))


def midnight_literal(day: dt.date | str, tz: str = LONDON) -> Column:
    """``midnight_instant`` of a constant date; folds to a literal, so it pushes down."""
    return midnight_instant(F.lit(str(day)).cast("date"), tz)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Real elapsed time in hours; negative when the interval is inverted."""
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_HOUR))


def wall_minutes(a: Column, b: Column) -> Column:
    """Wall-clock minutes from ``a`` to ``b`` (both TIMESTAMP_NTZ)."""
    return F.timestamp_diff("MICROSECOND", a, b) / F.lit(float(MICROS_PER_MINUTE))


def minute_of_day(ntz: Column) -> Column:
    return (F.hour(ntz) * 60 + F.minute(ntz)).cast("int")


def weekday_name(day: Column | str) -> Column:
    """English weekday name of a date, e.g. 'Friday'."""
    return F.date_format(_col(day), "EEEE")


def tax_year_start(day: Column | str) -> Column:
    """Latest 6 April on or before ``day`` (UK tax year start)."""
    day = _col(day)
    year = F.year(day)
    this_year = F.make_date(year, F.lit(4), F.lit(6))
    return F.when(day >= this_year, this_year).otherwise(F.make_date(year - 1, F.lit(4), F.lit(6)))


def tax_year_start_of(as_of: dt.date | str) -> dt.date:
    """Plain-Python tax year start for a parameter date."""
    d = dt.date.fromisoformat(str(as_of))
    start = dt.date(d.year, 4, 6)
    return start if d >= start else dt.date(d.year - 1, 4, 6)


PERIODS = ("day", "week", "month", "quarter", "year")


def period_start(day: Column | str, period: str) -> Column:
    """First date of the day, Monday week, month, calendar quarter or year holding ``day``."""
    day = _col(day)
    if period == "day":
        return day
    return F.trunc(day, period)


def months_touched(first: dt.date | str, last: dt.date | str) -> list[str]:
    """``YYYY-MM`` keys of every month a date range touches (parameter-side helper)."""
    a = dt.date.fromisoformat(str(first))
    b = dt.date.fromisoformat(str(last))
    out = []
    y, m = a.year, a.month
    while (y, m) <= (b.year, b.month):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def day_range(first: dt.date | str, last: dt.date | str) -> Column:
    """Array of every date from ``first`` to ``last`` inclusive (empty when inverted)."""
    a = F.lit(str(first)).cast("date")
    b = F.lit(str(last)).cast("date")
    return safe_sequence(a, b)


def safe_sequence(a: Column, b: Column) -> Column:
    """``sequence(a, b)`` of dates, empty when ``a > b`` (sequence would count down)."""
    return F.when(a <= b, F.sequence(a, b)).otherwise(F.array().cast("array<date>"))
