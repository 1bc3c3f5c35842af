"""Counts and earnings per key (``by``, normally the owner).

Money is summed as exact 2-decimal amounts, so partitioning can never change a
total. Each active booking's earnings go wholly to the local date of its start.
All sums use partial aggregation, so a key holding a large share of rows is
combined map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetally.functions import times
from spacetally.functions.money import MONEY, money_sum
from spacetally.operators.keys import join_on
from spacetally.sources.exports import is_cancelled, readable

OWNER = ("owner_id",)


def summary(owners: DataFrame, bookings: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Active rows, cancelled rows and distinct non-null active drivers per key.

    ``owners`` lists every key to report (zeros for keys without rows).
    """
    counts = bookings.groupBy(*by).agg(
        F.count_if(F.col("active")).alias("bookings"),
        F.count_if(is_cancelled("status")).alias("cancelled"),
        F.count_distinct(F.when(F.col("active"), F.col("driver_id"))).alias("drivers"),
    )
    return join_on(owners.select(*by).limit(1) if not by else owners.select(*by), counts, by, "left").select(
        *by, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("bookings", "cancelled", "drivers")]
    )


def earnings_totals(
    owners: DataFrame, bookings: DataFrame, as_of: dt.date | str, by: Sequence[str] = OWNER,
    tz: str = times.LONDON,
) -> DataFrame:
    """All-time earnings, earnings since the tax year of ``as_of`` began (no upper bound)
    and active bookings, over active rows with readable start and end."""
    start = F.lit(str(times.tax_year_start_of(as_of))).cast("date")
    rows = readable(bookings).filter("active")
    sums = rows.groupBy(*by).agg(
        money_sum("earnings").alias("total"),
        money_sum(F.when(times.local_date("start", tz) >= start, F.col("earnings"))).alias("tax_year"),
        F.count(F.lit(1)).alias("bookings"),
    )
    zero = F.lit(0).cast(MONEY)
    return join_on(owners.select(*by).limit(1) if not by else owners.select(*by), sums, by, "left").select(
        *by,
        F.coalesce("total", zero).alias("total"),
        F.coalesce("tax_year", zero).alias("tax_year"),
        F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"),
    )


def earnings_by_period(bookings: DataFrame, by: Sequence[str] = OWNER, tz: str = times.LONDON) -> DataFrame:
    """Sparse earnings per key, period ('day', 'week', 'month', 'quarter', 'year') and period start.

    One pass: each row yields its five period keys and a single aggregation sums
    them, so the shared scan and the map-side combine serve all five series.
    """
    rows = readable(bookings).filter("active").withColumn("_day", times.local_date("start", tz))
    keyed = rows.select(
        *by, "earnings",
        F.explode(F.array(*[
            F.struct(F.lit(p).alias("period"), times.period_start(F.col("_day"), p).alias("period_start"))
            for p in times.PERIODS
        ])).alias("k"),
    )
    return keyed.groupBy(*by, "k.period", "k.period_start").agg(money_sum("earnings").alias("value"))


def earnings_by_tax_year(bookings: DataFrame, by: Sequence[str] = OWNER, tz: str = times.LONDON) -> DataFrame:
    """Earnings, paid and active bookings per key and UK tax year of the local start date."""
    rows = readable(bookings).filter("active")
    return rows.groupBy(*by, times.tax_year_start(times.local_date("start", tz)).alias("tax_year_start")).agg(
        money_sum("earnings").alias("earnings"),
        money_sum("paid").alias("paid"),
        F.count(F.lit(1)).alias("bookings"),
    )
