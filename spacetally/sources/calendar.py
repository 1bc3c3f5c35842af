"""Landed calendar events (a copy of what the owners' calendars held when listed)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetally.functions.times import parse_instant


def calendar_events(events: DataFrame) -> DataFrame:
    """Events with parsed ``start``/``end`` instants and their private ``data_hash`` and
    ``booking_id`` (null when the properties are absent)."""
    private = F.col("extended_properties.private")
    return events.select(
        "calendar_id", "event_id", "summary", "updated",
        parse_instant(F.col("start.date_time")).alias("start"),
        parse_instant(F.col("end.date_time")).alias("end"),
        F.element_at(private, F.lit("data_hash")).alias("data_hash"),
        F.element_at(private, F.lit("booking_id")).alias("booking_id"),
    )
