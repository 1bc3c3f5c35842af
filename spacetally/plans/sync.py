"""Calendar sync jobs: fingerprints, event export and the change table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetally.functions.fingerprint import with_fingerprint
from spacetally.operators import sync
from spacetally.plans import defaults
from spacetally.plans.bookings import current, owners
from spacetally.session import run_dir
from spacetally.sources.calendar import calendar_events
from spacetally.sources.tables import Tables


def fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """A content fingerprint for every landed booking item."""
    items = with_fingerprint(Tables(spark, root).booking_items)
    return items.select("snapshot_id", "pos", "id", "fingerprint")


def events_after(spark: SparkSession, root: str, day: dt.date = defaults.AS_OF) -> DataFrame:
    return sync.events_after(calendar_events(Tables(spark, root).calendar_events), day)


def calendar_event_export(spark: SparkSession, root: str) -> DataFrame:
    return sync.calendar_event_export(current(spark, root, fingerprinted=True))


def sync_changes(spark: SparkSession, root: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    events = calendar_events(Tables(spark, root).calendar_events)
    return sync.sync_changes(current(spark, root, fingerprinted=True), owners(spark, root), events, as_of)


def calendar_sync(spark: SparkSession, root: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """Deletes (phase 1) and inserts (phase 2) that make each owner's calendar match its
    upcoming bookings, ordered for application: all deletes before any insert."""
    changes = sync_changes(spark, root, as_of)
    return changes.select("action", "phase", "owner_id", "booking_id", "event_id").orderBy(
        "phase", "owner_id", "booking_id", "event_id"
    )


def calendar_after_sync(spark: SparkSession, root: str, as_of: dt.date = defaults.AS_OF, out: str | None = None) -> DataFrame:
    """Every calendar as it stands after one sync.

    Writes the updated events to ``<out>/events`` and the outcome of every change to ``<out>/outcomes``; returns the events.
    """
    landed, path = Tables(spark, root).calendar_events, out or run_dir(spark, "calendars")
    at = dt.datetime.combine(as_of, dt.time(), dt.timezone.utc)
    calendars, outcomes = sync.apply_changes(landed, sync_changes(spark, root, as_of), current(spark, root, fingerprinted=True), at)
    outcomes.write.parquet(f"{path}/outcomes")
    calendars.write.parquet(f"{path}/events")
    return spark.read.schema(calendars.schema).parquet(f"{path}/events").select(
        "calendar_id", "event_id", F.element_at("extended_properties.private", F.lit("booking_id")).alias("booking_id"),
        "summary", F.col("start.date_time").alias("start"), F.col("end.date_time").alias("end"), "inserted",
    )
