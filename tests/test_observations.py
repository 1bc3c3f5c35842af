"""Observation joins, bins and sensor files on hand-made rows (made up for the tests), checked
against brute force."""

import datetime as dt
import random

from spacetally.plans import observations as plans
from spacetally.sources.tables import Tables
from tests.builders import FILES_SCHEMA, ITEM_SCHEMA, OBS_SCHEMA, SNAPSHOT_SCHEMA, item, snapshot, write_tables


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=None)


def tables(spark, root, items, obs, files=None):
    snaps = [snapshot(1, 1, dt.datetime(2026, 6, 28, 13, 18), len(items))]
    files = files or [{"file_id": 1, "listing_id": 1, "path": "observations/1/2026-03.json", "schema_version": 1,
                       "month": "2026-03", "generated_at": dt.datetime(2026, 4, 1)}]
    return write_tables(spark, root, snapshots=(snaps, SNAPSHOT_SCHEMA), booking_items=(items, ITEM_SCHEMA),
                        observations=(obs, OBS_SCHEMA), sensor_files=(files, FILES_SCHEMA))


def obs_row(i, at, status="occupied", listing=1, file_id=1):
    return {"id": i, "file_id": file_id, "listing_id": listing, "observed_at": ts(at), "status": status,
            "plate": None, "vehicle_description": None}


def test_join_bounds(spark, tmp_path):
    items = [item(1, 0, 10, "2026-03-10T09:00:00Z", "2026-03-10T10:00:00Z")]
    obs = [obs_row(1, "2026-03-10T09:00:00"), obs_row(2, "2026-03-10T10:00:00")]
    root = tables(spark, str(tmp_path), items, obs)
    pairs = plans.observations_in_bookings(spark, root).collect()
    assert [p.observation_id for p in pairs] == [1]
    attributed = {r.observation_id: r.booking_id for r in plans.attribute_observations(spark, root).collect()}
    assert attributed == {1: 10, 2: None}
    assert [r.id for r in plans.unmatched_observations(spark, root).collect()] == [2]


def test_repeated_autumn_hour_shares_a_bin(spark, tmp_path):
    obs = [obs_row(1, "2026-10-25T00:05:00"), obs_row(2, "2026-10-25T01:05:00")]
    files = [{"file_id": 1, "listing_id": 1, "path": "observations/1/2026-10.json", "schema_version": 1,
              "month": "2026-10", "generated_at": dt.datetime(2026, 11, 1)}]
    root = tables(spark, str(tmp_path), [], obs, files)
    got = plans.observation_bins(spark, root, first=dt.date(2026, 10, 25), last=dt.date(2026, 10, 25)).collect()
    assert [(r.bin, r.label, r.observations, r.ids) for r in got] == [(4, "01:00", 2, [1, 2])]


def test_measured_minutes_on_a_day_of_23_hours(spark, tmp_path):
    # Parked from 22:00 on the 28th to 12:00 (11:00 UTC) on the 29th, then empty, then unknown; clocks go forward between.
    seen = [("2026-03-28T22:00:00", "car entering"), ("2026-03-29T11:00:00", "vacant"), ("2026-03-29T13:00:00", "unknown"), ("2026-03-30T01:00:00", "occupied")]
    obs = [obs_row(i, at, status) for i, (at, status) in enumerate(seen)] + [obs_row(0, *seen[0])]
    items = [item(1, 0, 1, "2026-03-01T00:00:00Z", "2026-03-28T23:00:00Z"), item(1, 1, 2, "2026-03-29T10:00:00Z", "2026-03-29T12:00:00Z"),
             item(1, 2, 3, "2026-03-29T10:30:00Z", "2026-03-29T11:30:00Z")]
    got = {str(r.day): tuple(r)[2:] for r in plans.measured_occupancy(spark, tables(spark, str(tmp_path), items, obs)).collect()}
    assert got == {"2026-03-28": (60.0, 60.0, 0.0), "2026-03-29": (60.0, 600.0, 60.0), "2026-03-30": (0.0, 0.0, 0.0)}


def test_bad_sensor_files_give_no_rows(spark, tmp_path):
    files = [
        {"file_id": 1, "listing_id": 1, "path": "observations/1/2026-03.json", "schema_version": 2, "month": "2026-03", "generated_at": None},
        {"file_id": 2, "listing_id": 1, "path": "observations/1/2026-04.json", "schema_version": 1, "month": "2026-03", "generated_at": None},
        {"file_id": 3, "listing_id": 1, "path": "observations/1/2026-04.json", "schema_version": 1, "month": "2026-4", "generated_at": None},
        {"file_id": 4, "listing_id": 1, "path": "observations/1/2026-04.json", "schema_version": None, "month": "2026-04", "generated_at": None},
        {"file_id": 5, "listing_id": 1, "path": "observations/1/2026-04.json", "schema_version": 1, "month": "2026-04", "generated_at": None},
    ]
    obs = [obs_row(i, "2026-04-02T10:00:00", file_id=i) for i in range(1, 6)]
    root = tables(spark, str(tmp_path), [], obs, files)
    assert [r.file_id for r in plans.read_observations(spark, root).collect()] == [5]
    assert [r.file_id for r in plans.land_observations(spark, root).collect()] == [5]


def test_join_matches_brute_force(spark, tmp_path):
    rnd = random.Random(7)
    base = dt.datetime(2026, 3, 1)
    items, obs = [], []
    for k in range(60):
        start = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20))
        end = start + dt.timedelta(minutes=rnd.choice([0, 1, 45, 600, 3000, -30]))
        status = rnd.choice(["confirmed", "cancelled", "pending"])
        items.append(item(1, k, 1000 + k % 50, start.isoformat() + "Z", end.isoformat() + "Z",
                          listing_id=1 + k % 3, status=status))
    for k in range(400):
        at = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 21))
        obs.append(obs_row(k % 350, at.isoformat(), rnd.choice(["occupied", "vacant"]), listing=1 + k % 3))
    root = tables(spark, str(tmp_path), items, obs)
    expect = set()
    for o in obs:
        for b in items:
            s, e = ts(b["start_date"][:-1]), ts(b["end_date"][:-1])
            if b["status"] != "cancelled" and b["listing_id"] == o["listing_id"] and s <= o["observed_at"] < e:
                expect.add((o["id"], o["observed_at"], b["pos"]))
    got = plans.observations_in_bookings(spark, root).collect()
    assert len(got) == sum(1 for o in obs for b in items
                           if b["status"] != "cancelled" and b["listing_id"] == o["listing_id"]
                           and ts(b["start_date"][:-1]) <= o["observed_at"] < ts(b["end_date"][:-1]))
    assert {(r.observation_id, r.observed_at, r.pos) for r in got} == expect
    counts = {r.pos: r.observations for r in plans.booking_observation_counts(spark, root).collect()}
    for b in items:
        if b["status"] != "cancelled":
            s, e = ts(b["start_date"][:-1]), ts(b["end_date"][:-1])
            n = sum(1 for o in obs if o["listing_id"] == b["listing_id"] and s <= o["observed_at"] < e)
            assert counts[b["pos"]] == n


def test_join_plans_have_no_nested_loop(spark, sf001):
    for job in (plans.observations_in_bookings, plans.attribute_observations, plans.unmatched_observations):
        text = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in text and "CartesianProduct" not in text


def test_on_day_sequence_is_exact(spark, sf001):
    df = plans.observations_on_day(spark, sf001).toPandas()
    for _, g in df.groupby("listing_id"):
        g = g.sort_values(["observed_at", "id"])
        assert list(g["seq"]) == list(range(1, len(g) + 1))
    raw = Tables(spark, sf001).observations.toPandas()
    lo, hi = dt.datetime(2026, 3, 29), dt.datetime(2026, 3, 29, 23)
    at = raw["observed_at"].dt.tz_localize(None) if raw["observed_at"].dt.tz is None else raw["observed_at"].dt.tz_convert(None)
    assert len(df) == int(((at >= lo) & (at < hi)).sum())


def test_markers_and_stays_keep_little_in_one_task(spark, sf001):
    markers = plans.timeline_markers(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in markers  # matches are sorted in small partitions
    stays = plans.parking_stays(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    relations = [line for line in stays.splitlines() if "Relation" in line and "vehicle_description" in line]
    assert len(relations) <= 1  # only for the days observed: the stays are stored, not worked out twice
