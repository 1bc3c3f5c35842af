"""Bookings that claim the same space at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetally.operators.observations import utc_day

_PLACE = ("start", "snapshot_id", "pos")


def double_bookings(bookings: DataFrame) -> DataFrame:
    """One row per pair of active bookings of a listing that overlap; touching ones don't.

    An export may list a booking again: its last row counts. Rows without id are bookings of their own. The booking that starts first (then
    the smaller snapshot_id and pos) comes first. Of two that overlap, the later one starts inside the earlier one, so
    each booking is looked up on the day it starts among those that run on that day.
    """
    alone = F.when(F.col("id").isNull(), F.col("pos")).alias("alone")
    row = F.struct("pos", F.col("id").alias("booking_id"), "listing_id", "active", "start", "end")
    listed = bookings.groupBy("snapshot_id", "id", alone).agg(F.max_by(row, "pos").alias("row")).select("snapshot_id", "row.*")
    rows = listed.filter(F.col("active") & (F.col("start") < F.col("end")) & F.col("listing_id").isNotNull()).drop("active")
    rows = rows.withColumn("day", utc_day("start"))
    last_start = rows.groupBy("listing_id").agg(F.max("day").alias("last_start"))  # no later day has anything to look up
    end_day = utc_day(F.timestamp_micros(F.unix_micros("end") - 1))
    running = rows.join(last_start, "listing_id").withColumn("day", F.explode(F.sequence("day", F.least(end_day, "last_start"))))
    a, b = running.alias("a"), rows.alias("b")
    earlier, later = (F.struct(*(F.col(f"{side}.{c}") for c in _PLACE)) for side in "ab")
    same_day = (F.col("a.listing_id") == F.col("b.listing_id")) & (F.col("a.day") == F.col("b.day"))
    return a.join(b, same_day & (F.col("b.start") < F.col("a.end")) & (earlier < later)).select(
        "a.listing_id", "a.snapshot_id", "a.pos", "a.booking_id",
        *(F.col(f"b.{c}").alias(f"other_{c}") for c in ("snapshot_id", "pos", "booking_id")),
        F.col("b.start").alias("clash_start"), F.least("a.end", "b.end").alias("clash_end"),
    )
