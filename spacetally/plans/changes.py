"""Jobs that follow bookings across an owner's successive exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spacetally.operators import changes
from spacetally.session import run_dir
from spacetally.sources import booking_store
from spacetally.sources.tables import Tables


def booking_change_log(spark: SparkSession, root: str) -> DataFrame:
    """New, changed, cancelled and removed bookings between consecutive exports."""
    t = Tables(spark, root)
    return changes.booking_change_log(t.snapshots, t.booking_items)


def merge_snapshot_into_bookings(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Upsert every landed export, in fetch order, into a bookings table keyed by owner and
    booking id, and return the table. Passing the same ``store`` again resumes from the
    exports not yet applied."""
    t = Tables(spark, root)
    path = store or run_dir(spark, "bookings")
    booking_store.apply_exports(spark, path, t.snapshots, t.booking_items)
    return booking_store.current_table(spark, path)
