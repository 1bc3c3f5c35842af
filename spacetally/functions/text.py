"""Text rendering helpers for display-ready output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spacetally.functions.times import local_clock, ntz_micros

# HTML escapes, applied in this order so '&' is escaped once.
HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;"))


def html_escape(text: Column) -> Column:
    out = text
    for raw, escaped in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def or_default(text: Column, default: str) -> Column:
    """``text`` unless null or empty, else ``default``."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))


def money_text(amount: Column) -> Column:
    """'£1,234.50'; negative amounts as '-£1,234.50'."""
    sign = F.when(amount < 0, F.lit("-£")).otherwise(F.lit("£"))
    return F.when(amount.isNotNull(), F.concat(sign, F.format_number(F.abs(amount), 2)))


def duration_text(hours: Column) -> Column:
    """Whole hours (rounded half up, at least 0) as weeks, days and hours, e.g. '1w2d3h';
    zero parts are left out and '0h' is the least."""
    h = F.greatest(F.floor(hours + F.lit(0.5)), F.lit(0)).cast("long")
    w = F.floor(h / 168)
    d = F.floor((h % 168) / 24)
    r = h % 24
    parts = F.concat(
        F.when(w > 0, F.concat(w.cast("string"), F.lit("w"))).otherwise(F.lit("")),
        F.when(d > 0, F.concat(d.cast("string"), F.lit("d"))).otherwise(F.lit("")),
        F.when(r > 0, F.concat(r.cast("string"), F.lit("h"))).otherwise(F.lit("")),
    )
    return F.when(hours.isNotNull(), F.when(parts == "", F.lit("0h")).otherwise(parts))


def percent_text(share: Column) -> Column:
    """A share as a whole percent, rounded half up: 0.125 -> '13%'."""
    return F.when(share.isNotNull(), F.concat(F.floor(share * 100 + F.lit(0.5)).cast("long").cast("string"), F.lit("%")))


# Date display patterns: short date, date with time, chart day and chart month.
SHORT_DATE = "d MMM yyyy"
DATE_TIME = "EEE d MMM, HH:mm"
CHART_DAY = "d MMM"
CHART_MONTH = "MMM yyyy"

# Relative-age units and their size in minutes (a month is 30 days, a year 365).
_MINUTES_IN_DAY = 1440
_MINUTES_IN_MONTH = 43200
_MINUTES_IN_YEAR = 525600


def _unit(n: Column, name: str) -> Column:
    return F.concat(n.cast("string"), F.lit(f" {name}"), F.when(n != 1, F.lit("s")).otherwise(F.lit("")))


def relative_text(ts: Column, now: Column, tz: str) -> Column:
    """Age of an instant against ``now``, e.g. '2 hours ago' or 'in 3 days'.

    The unit is seconds under a minute, minutes under an hour, hours under a
    day, days under 30 days, months under 365 days, else years; the count is
    rounded half up. Day, month and year counts ignore a clock change between
    the two instants (they use the wall-clock distance in zone ``tz``).
    """
    ms = F.abs(F.unix_micros(ts) - F.unix_micros(now)) / F.lit(1000.0)
    wall_ms = F.abs(ntz_micros(local_clock(ts, tz)) - ntz_micros(local_clock(now, tz))) / F.lit(1000.0)
    minutes = ms / 60000.0
    wall_minutes = wall_ms / 60000.0

    def rnd(x: Column) -> Column:
        return F.floor(x + F.lit(0.5)).cast("long")

    months = rnd(wall_minutes / _MINUTES_IN_MONTH)
    body = (
        F.when(minutes < 1, _unit(rnd(ms / 1000.0), "second"))
        .when(minutes < 60, _unit(rnd(minutes), "minute"))
        .when(minutes < _MINUTES_IN_DAY, _unit(rnd(minutes / 60.0), "hour"))
        .when(wall_minutes < _MINUTES_IN_MONTH, _unit(rnd(wall_minutes / _MINUTES_IN_DAY), "day"))
        .when(wall_minutes < _MINUTES_IN_YEAR, F.when(months == 12, F.lit("1 year")).otherwise(_unit(months, "month")))
        .otherwise(_unit(rnd(wall_minutes / _MINUTES_IN_YEAR), "year"))
    )
    future = F.unix_micros(ts) > F.unix_micros(now)
    return F.when(ts.isNotNull(), F.when(future, F.concat(F.lit("in "), body)).otherwise(F.concat(body, F.lit(" ago"))))
