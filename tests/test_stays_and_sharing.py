"""Parking stays, double bookings, month documents, the live board, fetch checks and shareable copies on small made-up rows."""

import datetime as dt
import json
import os

from spacetally.operators.stand_ins import DRIVER_TEXTS, id_stand_in
from spacetally.plans import bookings, fetch, observations, sharing
from spacetally.sources import snapshot_store
from spacetally.streaming import board
from tests.builders import FILES_SCHEMA, OBS_SCHEMA, export, item, write_tables


def at(hour, minute=0, day=1):
    return dt.datetime(2026, 2, day, hour, minute)


def seen(id, when, status="occupied", plate=None, file_id=1, listing_id=1):
    return {"id": id, "file_id": file_id, "listing_id": listing_id, "observed_at": when, "status": status, "plate": plate, "vehicle_description": None}


def test_stays_cross_midnight_and_overstay_stops_while_others_are_booked(spark, tmp_path):
    root = export(spark, str(tmp_path), [
        item(1, 0, 7, "2026-02-01T20:00:00Z", "2026-02-02T01:00:00Z", listing_id=1),
        item(1, 1, 8, "2026-02-02T02:00:00Z", "2026-02-02T03:00:00Z", listing_id=1),
        item(1, 2, 9, "2026-02-02T02:30:00Z", "2026-02-02T03:30:00Z", listing_id=1),
    ])
    rows = [
        seen(1, at(19), "car entering"), seen(2, at(22), plate="AB12 CDE"), seen(2, at(22), plate="AB12 CDE"), seen(3, at(0, 30, 2), plate="other"),
        seen(4, at(5, 0, 2), "vacant"), seen(5, at(6, 0, 2), "vacant"), seen(6, at(7, 0, 4)),
    ]
    write_tables(spark, root, observations=(rows, OBS_SCHEMA))
    got = sorted(tuple(r) for r in observations.parking_stays(spark, root).collect())
    # from 01:00 to 05:00 the space is booked between 02:00 and 03:30
    assert got == [
        (1, 1, at(19), at(5, 0, 2), "AB12 CDE", 3, 1, 0, 7, 150.0),
        (1, 6, at(7, 0, 4), None, None, 1, None, None, None, None),
    ]


def test_double_bookings_count_the_last_row_of_a_booking_and_no_touching(spark, tmp_path):
    root = export(spark, str(tmp_path), [
        item(1, 0, 1, "2026-02-01T09:00:00Z", "2099-01-01T00:00:00Z"), item(1, 1, 1, "2026-02-01T09:00:00Z", "2026-02-03T09:00:00Z"),
        item(1, 2, 2, "2026-02-03T09:00:00Z", "2026-02-03T10:00:00Z"), item(1, 3, None, "2026-02-03T08:00:00Z", "2026-02-03T09:30:00Z"),
        item(1, 4, 3, "2026-02-01T09:00:00Z", "2026-02-04T10:00:00Z", status="cancelled"), item(1, 5, None, "2026-02-01T09:00:00Z", "2026-02-01T09:01:00Z"),
    ])
    got = {(r.pos, r.other_pos, r.clash_start, r.clash_end) for r in bookings.double_bookings(spark, root).collect()}
    assert got == {(1, 3, at(8, 0, 3), at(9, 0, 3)), (3, 2, at(9, 0, 3), at(9, 30, 3)), (1, 5, at(9), at(9, 1))}


def test_month_documents_hold_every_event_once_where_it_happened(spark, tmp_path):
    files = [{"file_id": f, "listing_id": 1, "path": f"observations/1/{path}.json", "schema_version": 1, "month": month, "generated_at": None}
             for f, path, month in ((1, "2026-03", "2026-03"), (2, "2026-04", "2026-05"))]
    rows = [
        seen(3, dt.datetime(2026, 3, 31, 23, 30), 'odd "text"\n'), seen(2, dt.datetime(2026, 3, 1, 0, 0, 0, 5), plate="AB12"), seen(1, dt.datetime(2026, 3, 1, 0, 0, 0, 5)),
        seen(1, dt.datetime(2026, 3, 1, 0, 0, 0, 5)), seen(9, dt.datetime(2026, 4, 2), file_id=2),
    ]
    root, store = str(tmp_path / "in"), str(tmp_path / "store")
    write_tables(spark, root, sensor_files=(files, FILES_SCHEMA), observations=(rows, OBS_SCHEMA))
    got = {tuple(r) for r in observations.publish_observation_months(spark, root, store, "then").collect()}
    assert got == {(1, "2026-03", "observations/1/2026-03.json", 2, 1, 2, 1), (1, "2026-04", "observations/1/2026-04.json", 1, 3, 3, 0)}
    (run,) = os.listdir(f"{store}/data")
    with open(f"{store}/data/{run}/observations/1/2026-04.json") as f:
        assert json.load(f) == {"schemaVersion": 1, "month": "2026-04", "generatedAt": "then", "observations": [
            {"id": 3, "observedAt": "2026-03-31T23:30:00+00:00", "status": 'odd "text"\n', "plate": None, "vehicleDescription": None}]}
    later = str(tmp_path / "later")
    write_tables(spark, later, sensor_files=(files, FILES_SCHEMA), observations=(rows[:1], OBS_SCHEMA))
    assert [r.month for r in observations.publish_observation_months(spark, later, store).collect()] == ["2026-04"]
    write_tables(spark, later, observations=([], OBS_SCHEMA))
    assert observations.publish_observation_months(spark, later, store).count() == 0


def test_board_takes_late_and_repeated_events_and_resumes(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    land = lambda *rows: spark.createDataFrame(rows, OBS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/observations.parquet")
    land(seen(5, at(12), "vacant"), seen(4, at(11), "vacant"), seen(1, at(8), plate="AB12"), seen(7, at(9), listing_id=2))
    board.run(spark, root, out)
    assert {tuple(r) for r in board.read(spark, out).collect()} == {(1, 5, "vacant", at(12), None, "occupied", at(8)), (2, 7, "occupied", at(9), None, None, None)}
    land(seen(3, at(10), "Vacant"), seen(5, at(12), "vacant"), seen(8, at(9), "vacant", listing_id=2))
    got = {tuple(r) for r in board.space_status_stream(spark, root, out).collect()}
    assert got == {(1, 5, "vacant", at(12), None, "Vacant", at(10)), (2, 8, "vacant", at(9), None, "occupied", at(9))}


def test_incomplete_fetches_leave_the_latest_export_alone(spark, tmp_path):
    schema = "fetch_id bigint, page_no bigint, owner_id bigint, fetched_at timestamp, body string"
    page = lambda fetch, number, body: {"fetch_id": fetch, "page_no": number, "owner_id": 1, "fetched_at": at(fetch), "body": body}
    rows = [
        page(1, 1, '{"data":[{"id":1},{"id":2}],"meta":{"total":3}}'), page(1, 2, '[{"id":2}]'),
        page(2, 1, '{"items":[{"id":4}],"meta":{"total":2}}'), page(3, 1, '[{"id":5}]'), page(3, 3, '{"error":"busy"}'), page(4, 2, None), page(5, 1, "[]"),
    ]
    root, store = str(tmp_path / "in"), str(tmp_path / "store")
    write_tables(spark, root, landed_pages=(rows[:-1], schema))
    got = {r.fetch_id: tuple(r)[3:] for r in fetch.incomplete_fetches(spark, root, store).collect()}
    assert got == {1: (2, 0, 0, 3, 3, True), 2: (1, 0, 0, 1, 2, False), 3: (2, 1, 1, 1, None, False), 4: (1, 1, 1, 0, None, False)}
    assert [(r.fetch_id, r.total) for r in snapshot_store.read_runs(spark, store, "latest").collect()] == [(1, 3)]
    reasons = {r.fetch_id: r.reason for r in snapshot_store.read_set_aside(spark, store).collect()}
    assert reasons == {2: "1 of 2 items", 3: "1 pages missing, 1 pages unusable", 4: "1 pages missing, 1 pages unusable"}
    write_tables(spark, root, landed_pages=(rows[-1:], schema))
    assert [r.complete for r in fetch.incomplete_fetches(spark, root, store).collect()] == [True]


def test_shareable_copy_keeps_equal_values_equal_and_reports_the_same(spark, tmp_path, sf001):
    out = str(tmp_path / "copy")
    made = sharing.shareable_exports(spark, sf001, out, "made up for the test").collect()
    source, copy = (spark.read.parquet(f"{root}/booking_items.parquet") for root in (sf001, out))
    assert source.dtypes == copy.dtypes
    before = {(r.snapshot_id, r.pos): r for r in source.collect()}
    after = {(r.snapshot_id, r.pos): r for r in copy.collect()}
    assert before.keys() == after.keys() and len(made) == source.count()
    ids = lambda kind: [lambda r: r[f"{kind}_id"], lambda r: r[kind] and r[kind].data and r[kind].data.id]
    text = lambda kind, field: [lambda r: r[kind] and r[kind].data and r[kind].data[field]]
    for getters in [ids("driver"), ids("vehicle"), text("vehicle", "registration"), *(text("driver", f) for f in DRIVER_TEXTS)]:
        pairs = {(get(before[k]), get(after[k])) for k in before for get in getters}
        assert len({a for a, _ in pairs}) == len({b for _, b in pairs}) == len(pairs)
        assert {a for a, _ in pairs} & {b for _, b in pairs} <= {None, ""}
    for key, row in before.items():
        same = [c for c in source.columns if c not in ("driver_id", "vehicle_id", "driver", "vehicle")]
        assert all(row[c] == after[key][c] for c in same)
    assert made == sharing.shareable_exports(spark, sf001, None, "made up for the test").collect()
    assert made != sharing.shareable_exports(spark, sf001).collect()


def test_id_stand_ins_never_meet(spark):
    values = [0, 1, 2, (1 << 31) - 1, 1 << 31, 1 << 32, (1 << 63) - 1, -1, -(1 << 63), None, *range(10, 3000)]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = {r.v: r.s for r in df.select("v", id_stand_in(df.v, "made up for the test", "driver").alias("s")).collect()}
    assert got[None] is None and len(set(got.values())) == len(values)
    assert all((v < 0) != (s < 0) for v, s in got.items() if v is not None)
