"""Driver and vehicle statistics, leaderboards and highlights.

Input order breaks ties: the driver's *last* row (greatest ``pos``) supplies the
profile, while the *first* row wins a busiest-weekday or longest-stay tie. Rows
are chosen with ``max_by``/``min_by`` on explicit keys, never with ``first``,
``last`` or ``dropDuplicates``, so the answer does not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spacetally.functions import times
from spacetally.functions.money import money_sum, round_half_even_exact, share
from spacetally.operators.keys import join_on
from spacetally.operators.ranking import bucketed_rank
from spacetally.sources.exports import readable

OWNER = ("owner_id",)
#: Size of distinct-count sketches (2^12 registers, about 1.6 % standard error), and the estimate up to which drivers are counted one by one.
SKETCH_BITS, COUNTED_EXACTLY = 12, 20
# Exact hours need more digits than a double carries: microsecond sums are
# divided as decimals and converted to the nearest double once.
_MICROS_SUM = "decimal(24,0)"
_MICROS_DIV = "decimal(20,0)"


def driver_stats(bookings: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Per key and top-level driver: counts, exact money, mean and longest stay (1 decimal),
    first and last active start, and the sorted registrations used. Rows need readable
    start and end."""
    rows = readable(bookings).withColumn("_micros", times.elapsed_micros("start", "end"))
    act = F.col("active")
    agg = rows.groupBy(*by, "driver_id").agg(
        F.count_if(act).alias("bookings"),
        F.count_if(~act).alias("cancelled"),
        money_sum(F.when(act, F.col("earnings"))).alias("earnings"),
        money_sum(F.when(act, F.col("paid"))).alias("paid"),
        F.sum(F.when(act, F.col("_micros"))).alias("_sum"),
        F.max(F.when(act, F.col("_micros"))).alias("_max"),
        F.min(F.when(act, F.col("start"))).alias("first_start"),
        F.max(F.when(act, F.col("start"))).alias("last_start"),
        F.array_sort(F.collect_set("vehicle.data.registration")).alias("vehicles"),
    )
    mean = (F.col("_sum").cast(_MICROS_SUM) / (F.col("bookings") * F.lit(times.MICROS_PER_HOUR)).cast(_MICROS_DIV)).cast("double")
    longest = F.col("_max") / F.lit(float(times.MICROS_PER_HOUR))
    return agg.select(
        *by, "driver_id", "bookings", "cancelled", "earnings", "paid",
        F.when(F.col("bookings") > 0, round_half_even_exact(mean, 1)).otherwise(0.0).alias("average_hours"),
        F.when(F.col("bookings") > 0, round_half_even_exact(longest, 1)).otherwise(0.0).alias("longest_hours"),
        "first_start", "last_start", "vehicles",
    )


def driver_profiles(bookings: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Each driver's profile from their last row in export order, cancelled or not."""
    last = bookings.groupBy(*by, "driver_id").agg(F.max_by(F.col("driver.data"), F.col("pos")).alias("p"))
    return last.select(
        *by, "driver_id",
        F.col("p.name").alias("name"),
        F.col("p.email").alias("email"),
        F.col("p.phone_number").alias("phone"),
        F.col("p.company_name").alias("company"),
        F.col("p.profile_photo").alias("profile_photo"),
        F.col("p.registration_date").alias("registered_at"),
    )


def driver_leaderboard(bookings: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Drivers ranked per key by earnings (descending), then name (nulls last), then first
    appearance; cancelled-only drivers included with zero earnings.

    The rank runs over one row per driver, after aggregation, in whole-pound buckets.
    """
    act = F.col("active")
    per = bookings.groupBy(*by, "driver_id").agg(
        money_sum(F.when(act, F.col("earnings"))).alias("earnings"),
        F.max_by(F.col("driver.data.name"), F.col("pos")).alias("name"),
        F.min("pos").alias("first_pos"),
        F.count_if(act).alias("bookings"),
        F.count_if(~act).alias("cancelled"),
    )
    # Bucket by whole pounds (descending) so an owner with very many drivers is ranked
    # bucket by bucket rather than in one sorted partition.
    bucket = -F.floor(F.col("earnings")).cast("long")
    ranked = bucketed_rank(per, list(by), [F.desc("earnings"), F.asc_nulls_last("name"), F.asc("first_pos")], bucket)
    return ranked.select(*by, "driver_id", "rank", "earnings", "name", "bookings", "cancelled")


def _driver_money(bookings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Active rows, earnings per key and driver (timestamps not read)."""
    return bookings.filter("active").groupBy(*by, "driver_id").agg(
        F.count(F.lit(1)).alias("n"), money_sum("earnings").alias("earnings")
    )


def repeat_drivers(bookings: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Share of active drivers with two or more active rows, and their share of earnings."""
    per = _driver_money(bookings, by)
    rep = F.col("n") >= 2
    agg = per.groupBy(*by).agg(
        F.count(F.lit(1)).alias("drivers"),
        F.count_if(rep).alias("repeaters"),
        F.sum(F.when(rep, F.col("earnings"))).alias("_rep"),
        F.sum("earnings").alias("_all"),
    )
    return agg.select(
        *by, "drivers", "repeaters",
        share(F.col("repeaters"), F.col("drivers")).alias("repeat_rate"),
        share(F.coalesce(F.col("_rep"), F.lit(0)), F.col("_all")).alias("returning_revenue_share"),
    )


def top_revenue_share(bookings: DataFrame, by: Sequence[str] = OWNER, k: int = 3) -> DataFrame:
    """Earnings of the ``k`` highest-earning drivers per key, the total, and their share.

    The per-key top-k is a ``row_number`` filter, which Spark plans as a group
    limit applied before the shuffle.
    """
    per = _driver_money(bookings, by)
    w = Window.partitionBy(*by).orderBy(F.desc("earnings"))
    top = per.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).groupBy(*by).agg(
        F.sum("earnings").alias("top_three")
    )
    total = per.groupBy(*by).agg(F.sum("earnings").alias("total"))
    return join_on(total, top, by).select(
        *by,
        F.col("top_three").cast("decimal(20,2)").alias("top_three"),
        F.col("total").cast("decimal(20,2)").alias("total"),
        share(F.col("top_three"), F.col("total")).alias("share"),
    )


def new_drivers(bookings: DataFrame, as_of: dt.date | str, by: Sequence[str] = OWNER, tz: str = times.LONDON) -> DataFrame:
    """Drivers whose first active local start date is in or after the tax year of ``as_of``."""
    start = F.lit(str(times.tax_year_start_of(as_of))).cast("date")
    firsts = readable(bookings).filter("active").groupBy(*by, "driver_id").agg(
        F.min(times.local_date("start", tz)).alias("first")
    )
    return firsts.groupBy(*by).agg(F.count_if(F.col("first") >= start).alias("new_drivers"))


def _busiest(bookings: DataFrame, key: Column, name: str, by: Sequence[str]) -> DataFrame:
    """Most common ``key`` per group; a tie goes to the key whose earliest row comes first."""
    per = readable(bookings).filter("active").groupBy(*by, key.alias(name)).agg(
        F.count(F.lit(1)).alias("bookings"), F.min("pos").alias("_first")
    )
    best = F.max_by(F.struct(name, "bookings"), F.struct(F.col("bookings"), -F.col("_first")))
    return per.groupBy(*by).agg(best.alias("b")).select(*by, f"b.{name}", "b.bookings")


def busiest_weekday(bookings: DataFrame, by: Sequence[str] = OWNER, tz: str = times.LONDON) -> DataFrame:
    return _busiest(bookings, times.weekday_name(times.local_date("start", tz)), "weekday", by)


def busiest_hour(bookings: DataFrame, by: Sequence[str] = OWNER, tz: str = times.LONDON) -> DataFrame:
    hour = F.format_string("%02d:00", F.hour(times.local_clock("start", tz)))
    return _busiest(bookings, hour, "hour", by)


def longest_stay(bookings: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """The active booking with the longest elapsed stay per key; the smallest pos wins a tie."""
    rows = readable(bookings).filter("active").withColumn("_micros", times.elapsed_micros("start", "end"))
    best = F.max_by(
        F.struct(F.col("id").alias("booking_id"), "pos", F.col("driver.data.name").alias("driver_name"), "_micros", "start_text"),
        F.struct(F.col("_micros"), -F.col("pos")),
    )
    return rows.groupBy(*by).agg(best.alias("b")).select(
        *by, "b.booking_id", "b.pos", "b.driver_name",
        round_half_even_exact(F.col("b._micros") / F.lit(float(times.MICROS_PER_HOUR)), 1).alias("hours"),
        times.text_date(F.col("b.start_text")).alias("date"),
    )


def driver_highlights(bookings: DataFrame, as_of: dt.date | str, by: Sequence[str] = OWNER, tz: str = times.LONDON) -> DataFrame:
    """One record per key that has an active row with readable start and end.

    Two aggregations serve all seven measures: one per driver (counts, earnings,
    first local start day) and one per key, weekday and hour (counts, first pos,
    and the longest stay so far). Each component keeps its own rules: shares
    use every active row, the calendar measures only readable ones.
    """
    keys = list(by)
    start = F.lit(str(times.tax_year_start_of(as_of))).cast("date")
    ok = F.col("start").isNotNull() & F.col("end").isNotNull()
    rows = bookings.filter("active").withColumns({"_ok": ok, "_clock": times.local_clock("start", tz)})

    per_driver = rows.groupBy(*keys, "driver_id").agg(
        F.count(F.lit(1)).alias("n"),
        money_sum("earnings").alias("e"),
        F.min(F.when(F.col("_ok"), F.col("_clock").cast("date"))).alias("first"),
    )
    rep = F.col("n") >= 2
    loyalty = per_driver.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_drivers"),
        F.count_if(rep).alias("_repeaters"),
        F.sum(F.when(rep, F.col("e"))).alias("_rep"),
        F.sum("e").alias("_all"),
        F.count_if(F.col("first") >= start).alias("new_drivers"),
    )
    w = Window.partitionBy(*keys).orderBy(F.desc("e"))
    top = per_driver.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 3).groupBy(*keys).agg(
        F.sum("e").alias("_top")
    )

    longest_key = F.struct(F.col("_micros"), -F.col("pos"))
    longest_val = F.struct("_micros", "pos", F.col("driver.data.name").alias("name"), "start_text")
    cells = (
        rows.filter("_ok")
        .withColumn("_micros", times.elapsed_micros("start", "end"))
        .groupBy(*keys, times.weekday_name(F.col("_clock").cast("date")).alias("wd"), F.hour("_clock").alias("hr"))
        .agg(
            F.count(F.lit(1)).alias("c"), F.min("pos").alias("p"),
            F.max_by(longest_val, longest_key).alias("l"),
        )
    )
    weekday = cells.groupBy(*keys, "wd").agg(F.sum("c").alias("c"), F.min("p").alias("p")).groupBy(*keys).agg(
        F.max_by("wd", F.struct(F.col("c"), -F.col("p"))).alias("weekday")
    )
    hour = cells.groupBy(*keys, "hr").agg(F.sum("c").alias("c"), F.min("p").alias("p")).groupBy(*keys).agg(
        F.max_by("hr", F.struct(F.col("c"), -F.col("p"))).alias("_hr")
    )
    longest = cells.groupBy(*keys).agg(F.max_by("l", F.struct(F.col("l._micros"), -F.col("l.pos"))).alias("l"))

    out = longest
    for part in (loyalty, top, weekday, hour):
        out = join_on(out, part, keys, "left")
    return out.select(
        *keys,
        share(F.col("_repeaters"), F.col("_drivers")).alias("repeat_rate"),
        share(F.coalesce(F.col("_rep"), F.lit(0)), F.col("_all")).alias("returning_revenue_share"),
        share(F.col("_top"), F.col("_all")).alias("top_three_revenue_share"),
        "new_drivers",
        "weekday",
        F.format_string("%02d:00", F.col("_hr")).alias("hour"),
        F.col("l.name").alias("longest_driver"),
        round_half_even_exact(F.col("l._micros") / F.lit(float(times.MICROS_PER_HOUR)), 1).alias("longest_hours"),
        times.text_date(F.col("l.start_text")).alias("longest_date"),
    )


def driver_monthly_history(bookings: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Active bookings per key, driver and month, the month read from the start text itself."""
    month = F.substring("start_date", 1, 7)
    rows = bookings.filter(F.col("active") & month.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"))
    return rows.groupBy(*by, "driver_id", month.alias("month")).agg(F.count(F.lit(1)).alias("bookings"))


def driver_sketches(bookings: DataFrame, by: Sequence[str] = ("listing_id",)) -> DataFrame:
    """A few kilobytes per key that stand for its set of active drivers. Sketches of several tables or days merge
    with ``hll_union_agg`` without counting anyone twice."""
    return bookings.filter(F.col("active")).groupBy(*by).agg(F.hll_sketch_agg("driver_id", SKETCH_BITS).alias("sketch"))


def approx_driver_count(bookings: DataFrame, by: Sequence[str] = ("listing_id",)) -> DataFrame:
    """Distinct active drivers per key, null ids not counted: estimated within a few per cent, exact for small counts.

    Only keys whose estimate is small are counted driver by driver, so what is shuffled is a sketch per key and a handful of ids.
    """
    key = F.struct(F.lit(0).alias("all"), *by)  # equal to itself also where a key is null
    estimates = driver_sketches(bookings, by).select(key.alias("key"), F.hll_sketch_estimate("sketch").alias("estimate"))
    few = estimates.filter(F.col("estimate") <= COUNTED_EXACTLY).select("key")
    ids = bookings.filter(F.col("active") & F.col("driver_id").isNotNull()).select(key.alias("key"), "driver_id")
    exact = ids.join(few, "key", "left_semi").distinct().groupBy("key").agg(F.count(F.lit(1)).alias("exact"))
    small = F.when(F.col("estimate") <= COUNTED_EXACTLY, F.coalesce("exact", F.lit(0)))
    return estimates.join(exact, "key", "left").select(*(f"key.{k}" for k in by), F.coalesce(small, "estimate").cast("long").alias("drivers"))


def driver_retention(bookings: DataFrame, by: Sequence[str] = OWNER) -> DataFrame:
    """Per key and month (of the start text itself), the active drivers and how many were also active the month before."""
    active = driver_monthly_history(bookings, by).filter(F.col("driver_id").isNotNull()).select(*by, "driver_id", "month")
    first = F.to_date(F.concat("month", F.lit("-01")))
    following = F.substring(F.add_months(first, 1).cast("string"), 1, 7)
    before = active.select(*by, "driver_id", following.alias("month"), F.lit(1).alias("kept"))
    return active.join(before, [*by, "driver_id", "month"], "left").groupBy(*by, "month").agg(
        F.count(F.lit(1)).alias("drivers"), F.count("kept").alias("retained")
    )
