"""Parking stays: from a car's arrival to the next observation without it, with the booking it belongs to.

Observations are numbered by stay with running counts inside a day plus the count of earlier days, so no listing's observations are
sorted whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spacetally.functions.times import MICROS_PER_MINUTE
from spacetally.operators.measured import PARKED
from spacetally.operators.observations import booking_days, contains, distinct_observations, with_utc_day
from spacetally.session import dealt, stored

_SEEN = "struct(observed_at, id)"


def numbered_by_stay(observations: DataFrame) -> DataFrame:
    """Parked observations and the one that ends each stay, with ``parked`` and the 1-based ``stay`` of their listing.

    ``day`` is the UTC day of an observation."""
    parked = F.coalesce(F.col("status").isin(*PARKED), F.lit(False))
    rows = observations.select("listing_id", "day", "id", "observed_at", "plate", parked.alias("parked"))
    in_day = Window.partitionBy("listing_id", "day").orderBy("observed_at", "id")
    rows = rows.withColumn("before", F.lag("parked").over(in_day))
    days = rows.groupBy("listing_id", "day").agg(
        F.max(F.when(F.col("before").isNull(), F.col("parked"))).alias("first"),
        F.max_by("parked", F.expr(_SEEN)).alias("last"),
        F.count_if(F.col("parked") & ~F.col("before")).alias("arrivals"),
    )
    by_day = Window.partitionBy("listing_id").orderBy("day")
    days = days.withColumn("overnight", F.coalesce(F.lag("last").over(by_day), F.lit(False)))
    arrivals = F.col("arrivals") + (F.col("first") & ~F.col("overnight")).cast("int")
    earlier = F.coalesce(F.sum(arrivals).over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.join(days.select("listing_id", "day", "overnight", earlier.alias("earlier")), ["listing_id", "day"])
    rows = rows.withColumn("before", F.coalesce("before", "overnight"))
    today = F.count_if(F.col("parked") & ~F.col("before")).over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("stay", F.col("earlier") + today).filter(F.col("parked") | F.col("before")).drop("before", "overnight", "earlier")


def _booked_pieces(days: DataFrame) -> DataFrame:
    """The time in which any booking runs, as disjoint pieces (from, until) in microseconds per listing and UTC day."""
    midnight = F.col("day") * F.lit(86_400_000_000)
    cut = days.select(
        "listing_id", "day", F.greatest(F.unix_micros("start"), midnight).alias("from"),
        F.least(F.unix_micros("end"), midnight + F.lit(86_400_000_000)).alias("until"),
    )
    earlier = Window.partitionBy("listing_id", "day").orderBy("from", "until").rowsBetween(Window.unboundedPreceding, -1)
    return cut.withColumn("from", F.greatest("from", F.max("until").over(earlier))).filter(F.col("from") < F.col("until"))


def _booked_after(stays: DataFrame, days: DataFrame) -> DataFrame:
    """For stays that outlast their booking: the microseconds between its end and the departure in which some booking runs."""
    late = stays.select("listing_id", "arrival_id", F.unix_micros("match.end").alias("ended"), F.unix_micros("departure").alias("left"))
    late = late.filter(F.col("ended") < F.col("left"))
    day = F.lit(86_400_000_000)
    first, last = F.floor(F.col("ended") / day), F.floor((F.col("left") - 1) / day)
    late = late.withColumn("day", F.explode(F.sequence(first.cast("long"), last.cast("long"))))
    shared = F.least("left", "until") - F.greatest("ended", "from")
    return late.join(_booked_pieces(days), ["listing_id", "day"]).groupBy("listing_id", "arrival_id").agg(
        F.sum(F.greatest(shared, F.lit(0))).alias("booked")
    )


def parking_stays(bookings: DataFrame, observations: DataFrame) -> DataFrame:
    """One row per unbroken run of parked observations of a listing.

    ``departure`` is the time of the next observation, null while the car is still there; ``plate`` the first one read. The
    stay belongs to the booking that its earliest observation inside any booking falls in (of several, the one that starts first). ``overstay``
    counts the minutes from that booking's end to the departure in which no booking of the listing runs; it is null without booking or departure.
    Repeated observations count once.
    """
    place = ["listing_id", "day"]
    seen = distinct_observations(dealt(with_utc_day(observations), *place), ["observed_at", "status", "plate"], [*place, "id"])
    o, days = numbered_by_stay(seen).alias("o"), booking_days(bookings, observations)
    b = days.alias("b")
    match = F.when(F.col("b.start").isNotNull(), F.struct("o.observed_at", "o.id", "b.start", "b.pos", "b.snapshot_id", "b.booking_id", "b.end"))
    # Back to one row for each observation where the join has dealt them out, so they are numbered and shuffled once.
    rows = o.join(b, contains(o, b) & F.col("o.parked"), "left").groupBy("o.listing_id", "o.day", "o.id").agg(
        *(F.min(f"o.{c}").alias(c) for c in ("observed_at", "plate", "parked", "stay")), F.min(match).alias("match")
    )
    parked = F.col("parked")
    stays = rows.groupBy("listing_id", "stay").agg(
        F.min(F.when(parked, F.expr(_SEEN))).alias("first"),
        F.min(F.when(~parked, F.col("observed_at"))).alias("departure"),
        F.min(F.when(parked & F.col("plate").isNotNull(), F.struct("observed_at", "id", "plate"))).alias("read"),
        F.count_if(parked).alias("observations"),
        F.min("match").alias("match"),
    ).withColumn("arrival_id", F.col("first.id"))
    stays = stored(observations.sparkSession, stays)  # read twice below, found once
    beyond = F.greatest(F.unix_micros("departure") - F.unix_micros("match.end"), F.lit(0)) - F.coalesce("booked", F.lit(0))
    known = F.col("match").isNotNull() & F.col("departure").isNotNull()
    return stays.join(_booked_after(stays, days), ["listing_id", "arrival_id"], "left").select(
        "listing_id", "arrival_id", F.col("first.observed_at").alias("arrival"), "departure", F.col("read.plate").alias("plate"),
        "observations", "match.snapshot_id", "match.pos", "match.booking_id",
        F.when(known, beyond / F.lit(float(MICROS_PER_MINUTE))).alias("overstay"),
    )
