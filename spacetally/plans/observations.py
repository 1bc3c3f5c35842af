"""Jobs over sensor observations, alone or joined to current bookings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetally.functions import times
from spacetally.operators import observations as obs
from spacetally.operators import measured, occupancy, stays
from spacetally.plans import defaults
from spacetally.plans.bookings import current
from spacetally.session import run_dir
from spacetally.sources import month_documents, observation_table, sensors
from spacetally.sources.tables import Tables


def _counted(spark: SparkSession, root: str, months: list[str] | None = None) -> DataFrame:
    t = Tables(spark, root)
    return sensors.counted_observations(t.observations, sensors.valid_files(t.sensor_files, months))


def read_observations(
    spark: SparkSession, root: str, first: dt.date = defaults.TIMELINE_FIRST, last: dt.date = defaults.TIMELINE_LAST
) -> DataFrame:
    """Observations of the usable files of the months a local date range touches.

    Rows of those files outside the range stay: a file is the unit that is read.
    """
    months = times.months_touched(first, last)
    return _counted(spark, root, months).select(*observation_table.COLUMNS)


def land_observations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every usable sensor month into one table partitioned by month; return it read back."""
    t = Tables(spark, root)
    path = out or run_dir(spark, "observations")
    observation_table.write_months(observation_table.landed_rows(t.sensor_files, t.observations), path)
    return observation_table.read_months(spark, path)


def observations_on_day(spark: SparkSession, root: str, day: dt.date = defaults.SPRING_CHANGE_DAY) -> DataFrame:
    return obs.observations_on_day(Tables(spark, root).observations, day)


def observations_in_bookings(spark: SparkSession, root: str) -> DataFrame:
    return obs.observations_in_bookings(current(spark, root), Tables(spark, root).observations)


def attribute_observations(spark: SparkSession, root: str) -> DataFrame:
    return obs.attribute_observations(current(spark, root), Tables(spark, root).observations)


def unmatched_observations(spark: SparkSession, root: str) -> DataFrame:
    return obs.unmatched_observations(current(spark, root), Tables(spark, root).observations)


def booking_observation_counts(spark: SparkSession, root: str) -> DataFrame:
    return obs.booking_observation_counts(current(spark, root), Tables(spark, root).observations)


def observations_by_day(
    spark: SparkSession, root: str, first: dt.date = defaults.TIMELINE_FIRST, last: dt.date = defaults.TIMELINE_LAST
) -> DataFrame:
    return obs.observations_by_day(_counted(spark, root), first, last)


def observation_bins(
    spark: SparkSession, root: str, first: dt.date = defaults.TIMELINE_FIRST, last: dt.date = defaults.TIMELINE_LAST
) -> DataFrame:
    return obs.observation_bins(_counted(spark, root), first, last)


def timeline_markers(
    spark: SparkSession, root: str, first: dt.date = defaults.TIMELINE_FIRST, last: dt.date = defaults.TIMELINE_LAST
) -> DataFrame:
    """The booking behind every marker (listing, day, 15-minute bin, status) of the observation timeline."""
    return obs.timeline_markers(current(spark, root), _counted(spark, root), first, last)


def unbooked_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles seen at each space while no booking for them ran there."""
    return obs.unbooked_vehicles(current(spark, root), Tables(spark, root).observations)


def measured_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Minutes parked and booked, parked without a booking, and booked but empty, per space and day."""
    return measured.measured_occupancy(current(spark, root), Tables(spark, root).observations)


def parking_stays(spark: SparkSession, root: str) -> DataFrame:
    """Arrival, departure, plate, booking and overstay of every car that parked."""
    return stays.parking_stays(current(spark, root), Tables(spark, root).observations)


def publish_observation_months(spark: SparkSession, root: str, store: str | None = None, generated_at: str | None = None) -> DataFrame:
    """Write one document per listing and local month with every event of a usable file once, and list what was written.

    An event goes where its time belongs, whatever month its file is for.
    """
    path = store or run_dir(spark, "observation_months")
    stamp = generated_at or dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds")
    month_documents.publish(spark, path, obs.distinct_observations(_counted(spark, root)), stamp)
    return month_documents.read_published(spark, path)


def observation_timeline(
    spark: SparkSession, root: str, first: dt.date = defaults.TIMELINE_FIRST, last: dt.date = defaults.TIMELINE_LAST
) -> DataFrame:
    """The observation timeline of a local date window, one row per listing and day.

    Loads only the sensor months the window touches and combines the day view,
    the 15-minute bins, the bookings' whole-minute segments and the attribution
    of observations to bookings: ``observations``, ``ids``, ``bins`` (array of
    bin, status, label, count), ``segments`` (array of booking id, start and end
    minute), ``attributed`` (observations inside a booking) and ``unattributed``. Listings without
    a sensor have a row for each day with a booking.
    """
    months = times.months_touched(first, last)
    seen = _counted(spark, root, months)
    by_day = obs.observations_by_day(seen, first, last)
    bins = obs.observation_bins(seen, first, last).groupBy("listing_id", "day").agg(
        F.array_sort(F.collect_list(F.struct("bin", "status", "label", "observations"))).alias("bins")
    )
    cur = current(spark, root)
    segs = occupancy.timeline_segments(cur, first, last).groupBy("listing_id", "day").agg(
        F.array_sort(F.collect_list(F.struct("start_min", "end_min", F.col("id").alias("booking_id"), "pos"))).alias("segments")
    )
    ranged = obs.in_local_days(seen, first, last)
    attributed = obs.attribute_observations(cur, ranged).withColumn("day", times.local_date("observed_at")).groupBy(
        "listing_id", "day"
    ).agg(
        F.count_if(F.col("booking_id").isNotNull()).alias("attributed"),
        F.count_if(F.col("booking_id").isNull()).alias("unattributed"),
    )
    keys = ["listing_id", "day"]
    return (
        by_day.join(segs, keys, "full").join(bins, keys, "left").join(attributed, keys, "left")
        .select(
            *keys, F.coalesce("observations", F.lit(0)).cast("long").alias("observations"),
            F.coalesce("ids", F.array().cast("array<bigint>")).alias("ids"),
            F.coalesce("bins", F.array().cast("array<struct<bin:int,status:string,label:string,observations:bigint>>")).alias("bins"),
            F.coalesce("segments", F.array().cast("array<struct<start_min:int,end_min:int,booking_id:bigint,pos:bigint>>")).alias("segments"),
            F.coalesce("attributed", F.lit(0)).cast("long").alias("attributed"),
            F.coalesce("unattributed", F.lit(0)).cast("long").alias("unattributed"),
        )
    )
