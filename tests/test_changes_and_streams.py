"""Change log, bookings upsert and streaming jobs on hand-made exports."""

import datetime as dt
import os

from spacetally.plans import changes
from spacetally.streaming import bins
from tests.builders import ITEM_SCHEMA, OBS_SCHEMA, SNAPSHOT_SCHEMA, item, snapshot, write_tables

T = [dt.datetime(2026, 1, d) for d in (1, 2, 3, 4)]
S, E = "2026-02-01T09:00:00Z", "2026-02-01T10:00:00Z"


def exports(spark, root):
    items = [
        item(1, 0, 1, S, E), item(1, 1, 2, S, E),
        item(2, 0, 1, S, E, status="cancelled"), item(2, 1, 2, S, "2026-02-01T11:00:00Z"), item(2, 2, 3, S, E),
        item(2, 3, 3, S, E),
        item(4, 0, 3, S, E),
    ]
    snaps = [snapshot(1, 1, T[0], 2), snapshot(2, 1, T[1], 4), snapshot(3, 1, T[2], 0, landed_at=T[3]),
             snapshot(4, 1, T[3], 1, landed_at=T[2])]
    return write_tables(spark, root, snapshots=(snaps, SNAPSHOT_SCHEMA), booking_items=(items, ITEM_SCHEMA))


def test_change_log(spark, tmp_path):
    root = exports(spark, str(tmp_path))
    got = {(r.snapshot_id, r.id, r.change, r.previous_snapshot_id) for r in changes.booking_change_log(spark, root).collect()}
    assert got == {(1, 1, "new", None), (1, 2, "new", None), (2, 1, "cancelled", 1), (2, 2, "changed", 1),
                   (2, 3, "new", 1), (3, 1, "removed", 2), (3, 2, "removed", 2), (3, 3, "removed", 2), (4, 3, "new", 3)}


def files(store):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns for folder, _, names in os.walk(store) for name in names}


def observations_folder(spark, root, rows, name):
    df = spark.createDataFrame(rows, OBS_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(os.path.join(root, "observations.parquet"))


def obs(i, at, status="occupied"):
    return {"id": i, "file_id": 1, "listing_id": 1, "observed_at": at, "status": status, "plate": None, "vehicle_description": None}


def test_bins_stream_equals_batch_and_resumes(spark, tmp_path):
    root = str(tmp_path / "in")
    out = str(tmp_path / "out")
    first = [obs(1, dt.datetime(2026, 3, 1, 9, 1)), obs(2, dt.datetime(2026, 3, 1, 9, 7)), obs(2, dt.datetime(2026, 3, 1, 9, 7))]
    observations_folder(spark, root, first, "a")
    bins.run(spark, root, out)
    late = [obs(3, dt.datetime(2026, 2, 1, 9, 1)), obs(4, dt.datetime(2026, 3, 1, 9, 14), "vacant"), obs(5, dt.datetime(2026, 3, 1, 9, 2))]
    observations_folder(spark, root, late, "b")
    bins.run(spark, root, out)
    bins.run(spark, root, out)
    got = {(r.day, r.bin, r.status): (r.events, r.label) for r in bins.read(spark, out).collect()}
    assert got == {(dt.date(2026, 3, 1), 36, "occupied"): (4, "09:00"), (dt.date(2026, 3, 1), 36, "vacant"): (1, "09:00"),
                   (dt.date(2026, 2, 1), 36, "occupied"): (1, "09:00")}
    batch = bins.bin_counts(spark.read.parquet(os.path.join(root, "observations.parquet")))
    assert sorted(map(tuple, batch.select("day", "bin", "status", "events").collect())) == sorted(
        (k[0], k[1], k[2], v[0]) for k, v in got.items())
