"""Jobs over each owner's newest booking export."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetally.functions import times
from spacetally.functions.fingerprint import with_fingerprint
from spacetally.operators import bookings as ops
from spacetally.operators import clashes, drivers, earnings, occupancy, validate
from spacetally.operators.reports import format_driver_stats
from spacetally.plans import defaults
from spacetally.session import staged
from spacetally.sources import exports
from spacetally.sources.tables import Tables

# Grouping keys: per owner, per listing, or () to pool everything.
Keys = Sequence[str]
OWNER = ("owner_id",)
LISTING = ("listing_id",)


def current(spark: SparkSession, root: str, fingerprinted: bool = False) -> DataFrame:
    """Current rows (newest export per owner) with typed booking columns."""
    t = Tables(spark, root)
    items = with_fingerprint(t.booking_items) if fingerprinted else t.booking_items
    return exports.current_bookings(t.snapshots, items)


def owners(spark: SparkSession, root: str) -> DataFrame:
    return exports.latest_exports(Tables(spark, root).snapshots).select("owner_id")


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every item of every landed export as a typed booking row."""
    t = Tables(spark, root)
    return exports.read_snapshot(t.snapshots, t.booking_items)


def latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each owner's newest export, its declared total and its actual item count."""
    t = Tables(spark, root)
    return exports.latest_snapshots(t.snapshots, t.booking_items)


def late_exports(spark: SparkSession, root: str) -> DataFrame:
    """Exports that landed after a newer export of the same owner (they never become current)."""
    return exports.late_exports(Tables(spark, root).snapshots)


def double_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of current bookings that claim the same space at the same time."""
    return clashes.double_bookings(current(spark, root))


def filter_status(spark: SparkSession, root: str) -> DataFrame:
    return ops.filter_status(current(spark, root))


def booking_rows(spark: SparkSession, root: str) -> DataFrame:
    return ops.booking_rows(current(spark, root))


def search_bookings(spark: SparkSession, root: str, q: str = defaults.BOOKING_QUERY) -> DataFrame:
    return ops.search_bookings(current(spark, root), q)


def search_drivers(spark: SparkSession, root: str, q: str = defaults.DRIVER_QUERY) -> DataFrame:
    return ops.search_drivers(current(spark, root), q)


def search_rows(spark: SparkSession, root: str, q: str = defaults.ROW_QUERY) -> DataFrame:
    """Whole-row JSON search over the three dashboard tables: display bookings, drivers
    (profile and statistics) and vehicles. Returns the table name, keys and matched JSON."""
    cur = current(spark, root)
    rows = ops.booking_rows(cur).drop("rank")
    stats = drivers.driver_stats(cur)
    stats = stats.withColumns({c: times.iso_text(c) for c in ("first_start", "last_start")})
    driver_rows = drivers.driver_profiles(cur).join(stats, ["owner_id", "driver_id"], "left")
    vehicle_rows = ops.vehicles(cur)

    def found(df: DataFrame, table: str, key: str) -> DataFrame:
        hits = ops.search_rows(df, q, ["owner_id", key])
        return hits.select(F.lit(table).alias("table"), "owner_id", F.col(key).cast("long").alias("key"), "json")

    return found(rows, "bookings", "id").unionByName(found(driver_rows, "drivers", "driver_id")).unionByName(
        found(vehicle_rows, "vehicles", "vehicle_id")
    )


def upcoming_bookings(spark: SparkSession, root: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    return ops.upcoming_bookings(current(spark, root), as_of)


def booking_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return ops.booking_vehicles(current(spark, root))


def driver_bookings(spark: SparkSession, root: str, suffix: str = defaults.DRIVER_ID_SUFFIX) -> DataFrame:
    """All rows of the drivers chosen by a selection (here: id text ends in ``suffix``)."""
    cur = current(spark, root)
    chosen = cur.select("owner_id", "driver_id").filter(F.col("driver_id").cast("string").endswith(suffix)).distinct()
    return ops.driver_bookings(cur, chosen)


def day_segments(spark: SparkSession, root: str) -> DataFrame:
    return occupancy.day_segments(current(spark, root))


def timeline_segments(
    spark: SparkSession, root: str, first: dt.date = defaults.TIMELINE_FIRST, last: dt.date = defaults.TIMELINE_LAST
) -> DataFrame:
    return occupancy.timeline_segments(current(spark, root), first, last)


def calendar_segments(spark: SparkSession, root: str) -> DataFrame:
    return occupancy.calendar_segments(current(spark, root))


def date_spine(spark: SparkSession, root: str, by: Keys = LISTING) -> DataFrame:
    return occupancy.date_spine(current(spark, root), by)


def merge_intervals(spark: SparkSession, root: str, by: Keys = LISTING) -> DataFrame:
    return occupancy.merge_intervals(occupancy.day_segments(current(spark, root), keys=by), by)


def daily_occupancy(spark: SparkSession, root: str, by: Keys = LISTING, until: dt.date | None = None) -> DataFrame:
    """Occupied minutes, share and flag per key and spine day; ``by=("owner_id",)`` pools an
    owner's spaces, ``by=()`` pools everything; ``until`` ends the spine at that date."""
    cur = current(spark, root)
    merged = occupancy.merge_intervals(occupancy.day_segments(cur, keys=by, until=until), by)
    return occupancy.daily_occupancy(occupancy.date_spine(cur, by, until=until), merged, by)


def rolling_occupancy(spark: SparkSession, root: str, by: Keys = LISTING, until: dt.date | None = None) -> DataFrame:
    """Trailing 7/14/30/90-day occupancy means per listing (the flagship report)."""
    return occupancy.rolling_occupancy(daily_occupancy(spark, root, by, until), by)


def _keys(spark: SparkSession, root: str, by: Keys) -> DataFrame:
    """Every key to report: all owners (empty newest exports included), or the keys seen in
    current rows when grouping by something else."""
    if tuple(by) == OWNER:
        return owners(spark, root)
    return current(spark, root).select(*by).distinct()


def summary(spark: SparkSession, root: str, by: Keys = OWNER) -> DataFrame:
    return earnings.summary(_keys(spark, root, by), current(spark, root), by)


def earnings_totals(spark: SparkSession, root: str, as_of: dt.date = defaults.AS_OF, by: Keys = OWNER) -> DataFrame:
    return earnings.earnings_totals(_keys(spark, root, by), current(spark, root), as_of, by)


def earnings_by_period(spark: SparkSession, root: str, by: Keys = OWNER) -> DataFrame:
    return earnings.earnings_by_period(current(spark, root), by)


def earnings_by_tax_year(spark: SparkSession, root: str, by: Keys = OWNER) -> DataFrame:
    return earnings.earnings_by_tax_year(current(spark, root), by)


def driver_stats(spark: SparkSession, root: str, by: Keys = OWNER) -> DataFrame:
    return drivers.driver_stats(current(spark, root), by)


def driver_profiles(spark: SparkSession, root: str, by: Keys = OWNER) -> DataFrame:
    return drivers.driver_profiles(current(spark, root), by)


def driver_leaderboard(spark: SparkSession, root: str, by: Keys = OWNER) -> DataFrame:
    return drivers.driver_leaderboard(current(spark, root), by)


def repeat_drivers(spark: SparkSession, root: str, by: Keys = OWNER) -> DataFrame:
    return drivers.repeat_drivers(current(spark, root), by)


def new_drivers(spark: SparkSession, root: str, as_of: dt.date = defaults.AS_OF, by: Keys = OWNER) -> DataFrame:
    return drivers.new_drivers(current(spark, root), as_of, by)


def busiest_weekday(spark: SparkSession, root: str, by: Keys = OWNER) -> DataFrame:
    return drivers.busiest_weekday(current(spark, root), by)


def busiest_hour(spark: SparkSession, root: str, by: Keys = OWNER) -> DataFrame:
    return drivers.busiest_hour(current(spark, root), by)


def top_revenue_share(spark: SparkSession, root: str, by: Keys = OWNER) -> DataFrame:
    return drivers.top_revenue_share(current(spark, root), by)


def longest_stay(spark: SparkSession, root: str, by: Keys = OWNER) -> DataFrame:
    return drivers.longest_stay(current(spark, root), by)


def driver_highlights(spark: SparkSession, root: str, as_of: dt.date = defaults.AS_OF, by: Keys = OWNER) -> DataFrame:
    return drivers.driver_highlights(current(spark, root), as_of, by)


def driver_monthly_history(spark: SparkSession, root: str, by: Keys = OWNER) -> DataFrame:
    return drivers.driver_monthly_history(current(spark, root), by)


def driver_retention(spark: SparkSession, root: str, by: Keys = OWNER) -> DataFrame:
    return drivers.driver_retention(current(spark, root), by)


def vehicles(spark: SparkSession, root: str) -> DataFrame:
    return ops.vehicles(current(spark, root))


def approx_driver_count(spark: SparkSession, root: str, by: Keys = LISTING) -> DataFrame:
    return drivers.approx_driver_count(current(spark, root), by)


def time_columns(spark: SparkSession, root: str) -> DataFrame:
    return ops.time_columns(current(spark, root))


def month_events(spark: SparkSession, root: str) -> DataFrame:
    return ops.month_events(current(spark, root))


def format_report(spark: SparkSession, root: str, tz: str = times.LONDON, by: Keys = OWNER) -> DataFrame:
    """Driver statistics as display text: money, durations and dates."""
    return format_driver_stats(drivers.driver_stats(current(spark, root), by), tz)


def validate_bookings(spark: SparkSession, root: str, strict: bool = False, out: str | None = None) -> DataFrame:
    """Violations of every landed booking item; in strict mode the run fails on any.

    With ``out``, the items are also landed apart: ``<out>/valid`` and ``<out>/quarantined``
    (the violations are staged first, so the item table is scanned for them only once)."""
    items = Tables(spark, root).booking_items
    found = validate.violations(items)
    if strict:
        validate.require_valid(found)
    if out is not None:
        found = staged(spark, found)
        valid, quarantined = validate.quarantine(items, found)
        valid.write.mode("errorifexists").parquet(f"{out}/valid")
        quarantined.write.mode("errorifexists").parquet(f"{out}/quarantined")
    return found


def occupancy_by_owner(spark: SparkSession, root: str) -> DataFrame:
    """Daily occupancy with all of an owner's spaces pooled as one (overlaps across spaces
    count once), with trailing 7/14/30/90-day means: the view each owner's dashboard shows.
    Columns: owner_id, day, minutes, ratio, occupied, signal, w7, w14, w30, w90."""
    by = ["owner_id"]
    cur = current(spark, root)
    merged = occupancy.merge_intervals(occupancy.day_segments(cur, keys=by), by)
    daily = occupancy.daily_occupancy(occupancy.date_spine(cur, by), merged, by)
    rolling = occupancy.rolling_occupancy(daily, by)
    return daily.join(rolling, ["owner_id", "day"])
