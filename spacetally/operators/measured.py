"""What sensors saw against what was booked, in elapsed minutes per listing and local day.

A listing's state lasts from one observation to the next. State changes and the edges of bookings
become events of a listing and day; one pass over each listing-day's events in time order then gives the
time in every combination, so overlapping bookings count once and nothing is paired up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spacetally.functions import times
from spacetally.operators.occupancy import active_readable

PARKED = ("occupied", "car entering")
EMPTY = ("vacant", "car leaving")


def _per_day(spans: DataFrame, tz: str) -> DataFrame:
    """Spans [start, end) cut at local midnights, with the ``day`` of each piece and the next midnight."""
    until = times.local_date(F.timestamp_micros(F.unix_micros("end") - 1), tz)
    days = spans.select("*", F.explode(times.safe_sequence(times.local_date("start", tz), until)).alias("day"))
    midnight, following = times.midnight_instant("day", tz), times.midnight_instant(F.date_add("day", 1), tz)
    return days.withColumns({"start": F.greatest("start", midnight), "end": F.least("end", following)})


def _states(observations: DataFrame, tz: str) -> tuple[DataFrame, DataFrame]:
    """Spans of one state each (listing_id, start, end, state), and each listing's observed time.

    Followers are looked up within a day, and from a day's last observation to the next day's first, so no
    listing's observations are sorted whole.
    """
    state = F.when(F.col("status").isin(*PARKED), "parked").when(F.col("status").isin(*EMPTY), "empty").otherwise("unknown")
    rows = observations.select("listing_id", "id", F.col("observed_at").alias("start"), state.alias("state"), times.local_date("observed_at", tz).alias("day"))
    inside = rows.withColumn("end", F.lead("start").over(Window.partitionBy("listing_id", "day").orderBy("start", "id")))
    days = rows.groupBy("listing_id", "day").agg(F.min("start").alias("first"), F.max(F.struct("start", "id", "state")).alias("last"))
    overnight = days.withColumn("end", F.lead("first").over(Window.partitionBy("listing_id").orderBy("day")))
    spans = inside.select("listing_id", "start", "end", "state").unionByName(
        overnight.select("listing_id", F.col("last.start").alias("start"), "end", F.col("last.state").alias("state"))
    )
    observed = days.groupBy("listing_id").agg(F.min("first").alias("first_seen"), F.max("last.start").alias("last_seen"))
    return spans.filter(F.col("start") < F.col("end")), observed


def measured_occupancy(bookings: DataFrame, observations: DataFrame, tz: str = times.LONDON) -> DataFrame:
    """Minutes parked and booked, parked without a booking, and booked but empty, per listing and local day.

    Only the time between a listing's first and last observation counts; each of its days has a row. Days of a
    clock change have 1380 or 1500 minutes.
    """
    spans, observed = _states(observations, tz)
    booked = active_readable(bookings).join(observed, "listing_id").select(
        "listing_id", F.greatest("start", "first_seen").alias("start"), F.least("end", "last_seen").alias("end")
    )
    pieces = _per_day(spans, tz).unionByName(
        _per_day(booked.filter(F.col("start") < F.col("end")).withColumn("state", F.lit("booked")), tz)
    )
    edges = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"))))
    events = pieces.select("listing_id", "day", "state", edges.alias("edge")).select("listing_id", "day", "state", "edge.*")
    order = Window.partitionBy("listing_id", "day").orderBy("at")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    open_now = {state: F.sum(F.when(F.col("state") == state, F.col("step")).otherwise(0)).over(running) > 0 for state in ("parked", "empty", "booked")}
    swept = events.select(
        "listing_id", "day", times.elapsed_micros("at", F.lead("at").over(order)).alias("micros"),
        *(is_open.alias(state) for state, is_open in open_now.items()),
    )

    def minutes(when: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.expr(when), F.col("micros"))), F.lit(0)) / F.lit(float(times.MICROS_PER_MINUTE))

    return swept.groupBy("listing_id", "day").agg(
        minutes("parked and booked").alias("parked_booked"),
        minutes("parked and not booked").alias("parked_unbooked"),
        minutes("empty and booked").alias("empty_booked"),
    )
