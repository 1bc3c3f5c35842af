"""Booking exports.

An export (a row of ``snapshots`` plus its ``booking_items``) is always a full
copy of an owner's bookings, never a delta. Reports read each owner's *newest*
export: greatest ``fetched_at``, then greatest ``snapshot_id``; an older export
that lands late never wins. Items keep their position ``pos``: input order
breaks ties throughout (the last row supplies a driver's profile, the first row
wins a busiest-weekday tie), so nothing here relies on row order in a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spacetally.functions.times import parse_instant


def latest_exports(snapshots: DataFrame) -> DataFrame:
    """One row per owner: its newest export (snapshot_id, fetched_at, landed_at, total).

    A plain aggregate with partial aggregation, so an owner with many exports
    never lands whole in one task.
    """
    order = F.struct("fetched_at", "snapshot_id")
    best = F.max_by(F.struct("snapshot_id", "fetched_at", "landed_at", "total"), order)
    return snapshots.groupBy("owner_id").agg(best.alias("s")).select("owner_id", "s.*")


def item_counts(items: DataFrame) -> DataFrame:
    """Items per export, repeats counted."""
    return items.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("items"))


def latest_snapshots(snapshots: DataFrame, items: DataFrame) -> DataFrame:
    """Each owner's newest export with its declared total and its actual item count."""
    latest = latest_exports(snapshots)
    counts = item_counts(items.select("snapshot_id").join(latest.select("snapshot_id"), "snapshot_id", "left_semi"))
    return (
        latest.join(counts, "snapshot_id", "left")
        .select(
            "owner_id", "snapshot_id", "fetched_at", "landed_at", "total",
            F.coalesce("items", F.lit(0)).cast("long").alias("items"),
        )
    )


def current_items(snapshots: DataFrame, items: DataFrame) -> DataFrame:
    """Items of each owner's newest export, with ``owner_id`` and ``fetched_at`` taken from
    the export. The item's own top-level owner id is kept as ``item_owner_id``.

    The join key is ``snapshot_id``; the latest-export side has one row per owner,
    so the planner broadcasts it when its measured size allows and shuffles otherwise.
    """
    latest = latest_exports(snapshots).select("snapshot_id", "owner_id", "fetched_at")
    return items.withColumnRenamed("owner_id", "item_owner_id").join(latest, "snapshot_id")


def is_active(status: Column | str = "status") -> Column:
    """Active means the status is not exactly 'cancelled' (case and spaces matter; null is active)."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s != F.lit("cancelled"), F.lit(True))


def is_cancelled(status: Column | str = "status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s == F.lit("cancelled"), F.lit(False))


def with_booking_columns(rows: DataFrame) -> DataFrame:
    """Add the typed columns reports share: parsed ``start``/``end`` instants, the original
    texts, ``active``, and the money amounts ``earnings`` and ``paid``."""
    return rows.withColumns(
        {
            "start_text": F.col("start_date"),
            "end_text": F.col("end_date"),
            "start": parse_instant("start_date"),
            "end": parse_instant("end_date"),
            "active": is_active("status"),
            "earnings": F.col("space_owner_earnings.data.value"),
            "paid": F.col("driver_price.data.value"),
        }
    )


def current_bookings(snapshots: DataFrame, items: DataFrame) -> DataFrame:
    """Current rows with typed booking columns (all rows, readable or not)."""
    return with_booking_columns(current_items(snapshots, items))


def readable(bookings: DataFrame) -> DataFrame:
    """Rows whose start and end both read as instants."""
    return bookings.filter(F.col("start").isNotNull() & F.col("end").isNotNull())


def read_snapshot(snapshots: DataFrame, items: DataFrame) -> DataFrame:
    """Every item of every landed export as a typed booking row, repeats kept.

    ``fetched_at`` comes from the export's snapshots row (null when it has none).
    """
    stamps = snapshots.select("snapshot_id", "fetched_at")
    rows = with_booking_columns(items.join(stamps, "snapshot_id", "left"))
    return rows.select(
        "snapshot_id", "pos", "fetched_at", "id", "listing_id", "owner_id", "driver_id",
        "vehicle_id", "status", "start", "end", "start_text", "end_text", "earnings", "paid",
    )


def late_exports(snapshots: DataFrame) -> DataFrame:
    """Exports that landed after a newer export (by fetch order) of the same owner had already
    landed: owner_id, snapshot_id, fetched_at, landed_at, newer_landed_at (the earliest landing
    of a newer export) and lag_hours (fetch to landing, elapsed).

    The window runs over one row per export of an owner.
    """
    newer = Window.partitionBy("owner_id").orderBy(F.desc("fetched_at"), F.desc("snapshot_id")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    marked = snapshots.select(
        "owner_id", "snapshot_id", "fetched_at", "landed_at", F.min("landed_at").over(newer).alias("newer_landed_at")
    )
    lag = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(3_600_000_000.0)
    return marked.filter(F.col("newer_landed_at") < F.col("landed_at")).withColumn("lag_hours", lag)
