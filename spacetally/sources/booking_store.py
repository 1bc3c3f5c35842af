"""A current-bookings table maintained by upserting exports.

The store (see :mod:`spacetally.sources.versioned`) holds two tables in buckets of owners: ``rows``, one row per (owner_id, id) with the
export row that last supplied it, and ``applied``, every export folded in so far. Applying exports rewrites only the buckets of
their owners; the files of all other owners stay as they are.

Folding in fetch order is a ``max_by`` on the supplying export's
(fetched_at, snapshot_id): an id takes its row from the newest export that holds
it. The same fold over (stored rows + new exports) is therefore both an upsert
and idempotent: re-applying an export changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetally.session import staged
from spacetally.sources import versioned

ROWS = "owner_id bigint, id bigint, snapshot_id bigint, fetched_at timestamp, pos bigint, status string"
APPLIED = "owner_id bigint, snapshot_id bigint, fetched_at timestamp"


def apply_exports(spark: SparkSession, store: str, snapshots: DataFrame, items: DataFrame) -> versioned.Manifest:
    """Fold every export not yet applied into the table; returns the store's state afterwards
    (as it was when nothing was new)."""
    before = versioned.current(spark, store)
    applied = versioned.read(spark, store, before, "applied", APPLIED)
    pending = staged(spark, snapshots.select("owner_id", "snapshot_id", "fetched_at").join(applied.select("snapshot_id"), "snapshot_id", "left_anti"))
    touched = versioned.buckets_of(pending, "owner_id")
    if not touched:
        return before
    fresh = (
        items.filter(F.col("id").isNotNull())
        .select("snapshot_id", "id", "pos", "status")
        .join(pending, "snapshot_id")
        .groupBy("owner_id", "id", "snapshot_id", "fetched_at")
        .agg(F.max_by(F.struct("pos", "status"), "pos").alias("r"))
        .select("owner_id", "id", "snapshot_id", "fetched_at", "r.pos", "r.status")
    )
    order = F.struct("fetched_at", "snapshot_id")
    merged = (
        versioned.read(spark, store, before, "rows", ROWS, touched).unionByName(fresh)
        .groupBy("owner_id", "id")
        .agg(F.max_by(F.struct("snapshot_id", "fetched_at", "pos", "status"), order).alias("r"))
        .select("owner_id", "id", "r.snapshot_id", "r.fetched_at", "r.pos", "r.status")
    )
    tables = {"rows": merged, "applied": versioned.read(spark, store, before, "applied", APPLIED, touched).unionByName(pending)}
    written = versioned.write_buckets(spark, store, versioned.new_run(before), before, tables, "owner_id", touched)
    return versioned.publish(spark, store, before, written)


def current_table(spark: SparkSession, store: str) -> DataFrame:
    """The table as it is now: ``removed`` marks bookings that the owner's newest applied export no longer holds."""
    state = versioned.current(spark, store)
    applied = versioned.read(spark, store, state, "applied", APPLIED)
    newest = applied.groupBy("owner_id").agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("n"))
    return versioned.read(spark, store, state, "rows", ROWS).join(newest, "owner_id").select(
        "owner_id", "id", "snapshot_id", "fetched_at", "pos", "status",
        (F.col("snapshot_id") != F.col("n.snapshot_id")).alias("removed"),
    )
