"""Display-ready text for result tables (money, durations, dates) as dashboards show them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetally.functions import times
from spacetally.functions.text import (
    CHART_DAY,
    CHART_MONTH,
    DATE_TIME,
    SHORT_DATE,
    duration_text,
    money_text,
    percent_text,
    relative_text,
)

DATE_STYLES = {"short": SHORT_DATE, "datetime": DATE_TIME, "day": CHART_DAY, "month": CHART_MONTH}


def format_driver_stats(stats: DataFrame, tz: str = times.LONDON) -> DataFrame:
    """Driver statistics as text: '£1,234.50' money, '1w2d3h' mean stay, 'd MMM yyyy' first
    start and 'EEE d MMM, HH:mm' last start on the local clock (English names)."""
    return stats.select(
        "owner_id", "driver_id",
        money_text(F.col("earnings")).alias("earnings_text"),
        money_text(F.col("paid")).alias("paid_text"),
        duration_text(F.col("average_hours")).alias("average_text"),
        times.clock_text(times.local_clock("first_start", tz), "d MMM yyyy").alias("first_text"),
        times.clock_text(times.local_clock("last_start", tz), "EEE d MMM, HH:mm").alias("last_text"),
    )


def format_columns(
    df: DataFrame,
    *,
    money: tuple[str, ...] = (),
    percent: tuple[str, ...] = (),
    duration: tuple[str, ...] = (),
    dates: dict[str, str] | None = None,
    relative: tuple[str, ...] = (),
    as_of=None,
    tz: str = times.LONDON,
    suffix: str = "_text",
) -> DataFrame:
    """Add display text for any result table: ``money`` amounts ('£1,234.50'), ``percent``
    shares ('13%'), ``duration`` hours ('1w2d3h'), ``dates`` as {column: style} with style
    'short', 'datetime', 'day' or 'month' on the local clock, and ``relative`` ages against
    the instant ``as_of`` ('2 hours ago'). New columns are named ``<column><suffix>``."""
    out = {}
    for c in money:
        out[c + suffix] = money_text(F.col(c))
    for c in percent:
        out[c + suffix] = percent_text(F.col(c))
    for c in duration:
        out[c + suffix] = duration_text(F.col(c))
    for c, style in (dates or {}).items():
        clock = F.col(c) if dict(df.dtypes)[c] == "date" else times.local_clock(c, tz)
        out[c + suffix] = times.clock_text(clock, DATE_STYLES[style])
    if relative:
        now = F.lit(str(as_of)).cast("timestamp") if not hasattr(as_of, "_jc") else as_of
        for c in relative:
            out[c + suffix] = relative_text(F.col(c), now, tz)
    return df.withColumns(out)
