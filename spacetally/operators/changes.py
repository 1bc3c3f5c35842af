"""Change tracking across an owner's successive exports.

Exports are ordered per owner by (fetched_at, snapshot_id). Within an export a
booking id stands for its last row by ``pos``. Comparing each export with the
one before gives a change log; folding all of them in order gives the current
state of every booking ever exported. Both are expressed as joins and
aggregations over (owner, export rank, id), never as a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spacetally.functions.fingerprint import fingerprint
from spacetally.sources.exports import is_cancelled


def export_order(snapshots: DataFrame) -> DataFrame:
    """Exports numbered per owner in fetch order (``seq`` from 1) with the previous export.

    The window runs over one row per export, so it stays small.
    """
    w = Window.partitionBy("owner_id").orderBy("fetched_at", "snapshot_id")
    return snapshots.select(
        "owner_id", "snapshot_id", "fetched_at",
        F.row_number().over(w).alias("seq"),
        F.lag("snapshot_id").over(w).alias("previous_snapshot_id"),
    )


def export_bookings(snapshots: DataFrame, items: DataFrame) -> DataFrame:
    """Per export and booking id, its last row by pos: owner (from the export), seq,
    pos, status and a fingerprint of every field but the position."""
    order = export_order(snapshots)
    fields = [c for c in items.columns if c not in ("snapshot_id", "pos")]
    rows = items.filter(F.col("id").isNotNull()).select(
        "snapshot_id", "pos", "id", "status", fingerprint(fields).alias("fp")
    )
    last = rows.groupBy("snapshot_id", "id").agg(F.max_by(F.struct("pos", "status", "fp"), "pos").alias("r"))
    return last.join(order, "snapshot_id").select(
        "owner_id", "snapshot_id", "fetched_at", "seq", "previous_snapshot_id", "id", "r.pos", "r.status", "r.fp"
    )


def booking_change_log(snapshots: DataFrame, items: DataFrame) -> DataFrame:
    """One row per (export, id) that differs from the owner's previous export:
    'new', 'removed', 'cancelled' or 'changed'. The first export compares with nothing."""
    order = export_order(snapshots)
    eb = export_bookings(snapshots, items)
    cur = eb.select("owner_id", "snapshot_id", "previous_snapshot_id", "id", "status", "fp")
    prev = eb.select(
        "owner_id", F.col("snapshot_id").alias("previous_snapshot_id"), "id",
        F.col("status").alias("p_status"), F.col("fp").alias("p_fp"),
    )
    # Rows present now, compared with the previous export (absent there, or first export: new).
    present = cur.join(prev, ["owner_id", "previous_snapshot_id", "id"], "left")
    was_active = F.coalesce(F.col("p_status") != "cancelled", F.lit(True))
    change = (
        F.when(F.col("p_fp").isNull(), F.lit("new"))
        .when(is_cancelled("status") & was_active, F.lit("cancelled"))
        .when(F.col("fp") != F.col("p_fp"), F.lit("changed"))
    )
    present = present.select("owner_id", "snapshot_id", "previous_snapshot_id", "id", change.alias("change"))
    # Rows of the previous export missing now: removed.
    nxt = order.filter(F.col("previous_snapshot_id").isNotNull()).select("owner_id", "snapshot_id", "previous_snapshot_id")
    gone = (
        prev.join(nxt, ["owner_id", "previous_snapshot_id"])
        .join(cur.select("snapshot_id", "id"), ["snapshot_id", "id"], "left_anti")
        .select("owner_id", "snapshot_id", "previous_snapshot_id", "id", F.lit("removed").alias("change"))
    )
    return present.filter(F.col("change").isNotNull()).unionByName(gone)


def current_state(snapshots: DataFrame, items: DataFrame) -> DataFrame:
    """The result of upserting every export in fetch order into a table keyed by (owner, id):
    the row that last supplied each booking, and ``removed`` when the owner's last export
    (empty ones included) no longer holds it."""
    eb = export_bookings(snapshots, items)
    last_seq = export_order(snapshots).groupBy("owner_id").agg(F.max("seq").alias("last_seq"))
    latest = eb.groupBy("owner_id", "id").agg(
        F.max_by(F.struct("snapshot_id", "fetched_at", "pos", "status", "seq"), "seq").alias("r")
    )
    return latest.join(last_seq, "owner_id").select(
        "owner_id", "id", "r.snapshot_id", "r.fetched_at", "r.pos", "r.status",
        (F.col("r.seq") < F.col("last_seq")).alias("removed"),
    )
