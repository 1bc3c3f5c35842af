"""Observation bins kept current as sensor events arrive.

A streaming aggregation per (listing, local day, 15-minute wall-clock bin,
status) with no watermark: events of any age update their bin, so the final
table equals the batch over everything landed. The state store holds one row
per bin. In update mode each micro-batch emits the bins it changed with their
full values; those rows are stored per batch id, and reading the table takes
each bin's row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetally.functions import times
from spacetally.operators.observations import bin_columns, bin_label
from spacetally.session import run_dir
from spacetally.sources import versioned
from spacetally.streaming.sources import stream_table

KEYS = ["listing_id", "day", "bin", "status"]
ROWS = "listing_id bigint, day date, bin int, status string, events bigint, first_at timestamp, last_at timestamp, batch_id bigint"
MOST_BATCHES = 64


def bin_counts(events: DataFrame, tz: str = times.LONDON) -> DataFrame:
    """Streaming (or batch) aggregate: events, first_at, last_at per key."""
    cols = bin_columns("observed_at", tz)
    return events.withColumns({"day": cols["day"], "bin": cols["bin"]}).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("events"), F.min("observed_at").alias("first_at"), F.max("observed_at").alias("last_at")
    )


def _latest(rows: DataFrame) -> DataFrame:
    """Each bin's row from the latest batch that changed it."""
    last = F.max_by(F.struct("events", "first_at", "last_at", "batch_id"), "batch_id")
    return rows.groupBy(*KEYS).agg(last.alias("r")).select(*KEYS, "r.*")


def store_updates(spark: SparkSession, store: str, updates: DataFrame, batch_id: int) -> None:
    """Add the bins changed by a micro-batch. A batch that runs again replaces or repeats its own rows, which changes nothing."""
    before = versioned.current(spark, store)
    run, label = versioned.new_run(before), str(batch_id)
    updates.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(f"{store}/{run}/log")
    folders = before.folders.get("bins", {}) | {label: f"{run}/log"}
    sizes = before.notes.get("rows", {}) | {label: spark.read.schema(ROWS).parquet(f"{store}/{run}/log").count()}
    logged = sum(n for name, n in sizes.items() if name != "table")
    if 4 * logged >= sizes.get("table", 0) or len(folders) > MOST_BATCHES:
        everything = versioned.read(spark, store, before._replace(folders={"bins": folders}), "bins", ROWS)
        _latest(everything).write.parquet(f"{store}/{run}/table")
        folders, sizes = {"table": f"{run}/table"}, {"table": spark.read.schema(ROWS).parquet(f"{store}/{run}/table").count()}
    versioned.publish(spark, store, before, {"bins": folders}, {"rows": sizes})


def run(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Process every observation file not yet seen by the checkpoint under ``out``, then stop."""
    events = stream_table(spark, root, "observations", max_files_per_trigger)
    query = (
        bin_counts(events).writeStream.outputMode("update")
        .foreachBatch(lambda updates, batch_id: store_updates(spark, f"{out}/bins", updates, batch_id))
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read(spark: SparkSession, out: str) -> DataFrame:
    """The current bins."""
    rows = versioned.read(spark, f"{out}/bins", versioned.current(spark, f"{out}/bins"), "bins", ROWS)
    return _latest(rows).select(*KEYS, bin_label("bin").alias("label"), "events", "first_at", "last_at")


def observation_bins_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the stream over the landed observations and return the resulting bin table.
    Pass the same ``out`` again to resume from its checkpoint."""
    path = out or run_dir(spark, "observation_bins")
    run(spark, root, path)
    return read(spark, path)
