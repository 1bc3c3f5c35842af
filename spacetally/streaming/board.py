"""A live board of all spaces: the latest status and plate of each, and the status before.

The board keeps each listing's latest event of every status. Of two events the later one stays, so neither the order of arrival nor
repeated events matter, and a batch that runs again after a stop changes nothing. A batch rewrites only the buckets of its listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spacetally.session import run_dir, staged
from spacetally.sources import versioned
from spacetally.streaming.sources import stream_table

LATEST = "listing_id bigint, status string, observed_at timestamp, id bigint, plate string"


def latest_by_status(events: DataFrame) -> DataFrame:
    """Each listing's latest event of every status."""
    latest = F.max(F.struct("observed_at", "id", "plate")).alias("e")
    return events.groupBy("listing_id", "status").agg(latest).select("listing_id", "status", "e.*")


def board(latest: DataFrame) -> DataFrame:
    """One row per listing from its latest events by status. ``previous_status`` is that of the latest event with another status."""
    order = Window.partitionBy("listing_id").orderBy(F.desc("observed_at"), F.desc("id"))
    ranked = latest.select(
        "listing_id", F.col("id").alias("event_id"), "status", "observed_at", "plate", F.lead("status").over(order).alias("previous_status"),
        F.lead("observed_at").over(order).alias("previous_at"), F.row_number().over(order).alias("place"),
    )
    return ranked.filter("place = 1").drop("place")


def update(spark: SparkSession, store: str, events: DataFrame) -> None:
    """Take a batch of events into the board."""
    fresh = staged(spark, latest_by_status(events))
    before, touched = versioned.current(spark, store), versioned.buckets_of(fresh, "listing_id")
    if not touched:
        return
    known = versioned.read(spark, store, before, "latest", LATEST, touched)
    tables = {"latest": latest_by_status(known.unionByName(fresh))}
    written = versioned.write_buckets(spark, store, versioned.new_run(before), before, tables, "listing_id", touched)
    versioned.publish(spark, store, before, written)


def run(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Take in every observation file not yet seen by the checkpoint under ``out``, then stop."""
    query = (
        stream_table(spark, root, "observations", max_files_per_trigger)
        .writeStream.foreachBatch(lambda events, _: update(spark, f"{out}/board", events))
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read(spark: SparkSession, out: str) -> DataFrame:
    """The board as it stands."""
    store = f"{out}/board"
    return board(versioned.read(spark, store, versioned.current(spark, store), "latest", LATEST))


def space_status_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the stream over the landed observations and return the board. Pass the same ``out`` again to resume from its checkpoint."""
    path = out or run_dir(spark, "space_status")
    run(spark, root, path)
    return read(spark, path)
