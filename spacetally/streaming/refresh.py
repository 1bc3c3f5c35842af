"""Dashboards refreshed as booking exports land.

Snapshots are read as a stream in landing order. In each micro-batch an owner's
newest export (greatest fetched_at, then snapshot_id) is published only when it
is newer than the one already published -- an older export landing late
changes nothing, and exports are never combined. The owner's full dashboard document (items of that export only) replaces
the one in ``published/documents``. What is published stands in a table of one row per owner, of which a batch reads and rewrites
the buckets of its owners only. A batch that runs again finds its exports published and changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetally.functions.money import MONEY, money_sum
from spacetally.operators import dashboard as dashboard_ops
from spacetally.plans import dashboard as dashboard_plan
from spacetally.plans import defaults
from spacetally.plans.dashboard import dashboard_inputs
from spacetally.session import run_dir, staged
from spacetally.sources import versioned
from spacetally.sources.exports import is_active, is_cancelled
from spacetally.sources.tables import Tables
from spacetally.streaming.sources import stream_table

ORDER = ("fetched_at", "snapshot_id")
PUBLISHED = (
    "owner_id bigint, snapshot_id bigint, fetched_at timestamp, items bigint, active bigint, cancelled bigint, drivers bigint, earnings decimal(20,2)"
)


def export_summary(exports: DataFrame, items: DataFrame) -> DataFrame:
    """Dashboard headline per chosen export (owner_id, snapshot_id, fetched_at): item count,
    active and cancelled rows, distinct active drivers and exact active earnings."""
    rows = items.select("snapshot_id", "status", "driver_id", F.col("space_owner_earnings.data.value").alias("v"))
    act = is_active("status")
    agg = rows.join(exports.select("snapshot_id"), "snapshot_id", "left_semi").groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(act).alias("active"),
        F.count_if(is_cancelled("status")).alias("cancelled"),
        F.count_distinct(F.when(act, F.col("driver_id"))).alias("drivers"),
        money_sum(F.when(act, F.col("v"))).alias("earnings"),
    )
    zero = F.lit(0).cast("long")
    return exports.join(agg, "snapshot_id", "left").select(
        "owner_id", "snapshot_id", "fetched_at",
        *[F.coalesce(c, zero).alias(c) for c in ("items", "active", "cancelled", "drivers")],
        F.coalesce("earnings", F.lit(0).cast(MONEY)).alias("earnings"),
    )


def refresher(spark: SparkSession, root: str, out: str, as_of: dt.date | str = defaults.AS_OF):
    store = f"{out}/state"

    def process(batch: DataFrame, batch_id: int) -> None:
        items = Tables(spark, root).booking_items  # read anew, as items land after the stream has started
        order = F.struct(*ORDER)
        newest = batch.groupBy("owner_id").agg(F.max(order).alias("n")).select("owner_id", "n.*")
        newest = staged(spark, newest)
        before, touched = versioned.current(spark, store), versioned.buckets_of(newest, "owner_id")
        published = versioned.read(spark, store, before, "published", PUBLISHED, touched)
        shown = published.select("owner_id", order.alias("shown"))
        newest = staged(spark, newest.join(shown, "owner_id", "left").filter(F.col("shown").isNull() | (order > F.col("shown"))).drop("shown"))
        touched = versioned.buckets_of(newest, "owner_id")
        if not touched:
            return
        chosen = newest.select(
            "snapshot_id", "owner_id", "fetched_at",
            F.lit(None).cast("timestamp").alias("landed_at"), F.lit(None).cast("long").alias("total"),
        )
        latest, cur, _ = dashboard_inputs(spark, chosen, items)
        dashboard_plan.write_documents(
            dashboard_ops.fragments(latest, cur, as_of, dashboard_plan.generated_at(as_of)), f"{out}/published"
        )
        others = versioned.read(spark, store, before, "published", PUBLISHED, touched).join(newest.select("owner_id"), "owner_id", "left_anti")
        tables = {"published": others.unionByName(export_summary(newest, items))}
        written = versioned.write_buckets(spark, store, versioned.new_run(before), before, tables, "owner_id", touched)
        versioned.publish(spark, store, before, written)

    return process


def run(
    spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None, as_of: dt.date | str = defaults.AS_OF
) -> None:
    snaps = stream_table(spark, root, "snapshots", max_files_per_trigger)
    query = (
        snaps.writeStream.foreachBatch(refresher(spark, root, out, as_of))
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read(spark: SparkSession, out: str) -> DataFrame:
    """The published state: per owner, the export its dashboard shows."""
    store = f"{out}/state"
    return versioned.read(spark, store, versioned.current(spark, store), "published", PUBLISHED)


def refresh_dashboards_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the refresh stream over landed exports and return the published state.
    Pass the same ``out`` again to resume from its checkpoint."""
    path = out or run_dir(spark, "dashboards_stream")
    run(spark, root, path)
    return read(spark, path)
