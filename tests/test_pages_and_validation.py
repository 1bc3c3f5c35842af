"""API page shapes, landing runs, export documents and item validation.

Page bodies, names and bookings are made up for the tests.
"""

import datetime as dt
import json

import pytest

from spacetally.operators import validate
from spacetally.plans import bookings, fetch
from spacetally.sources import snapshot_store
from tests.builders import ITEM_SCHEMA, item, write_tables

PAGES_SCHEMA = "fetch_id bigint, page_no bigint, owner_id bigint, fetched_at timestamp, body string"
T1, T2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)


def page(fetch_id, page_no, body, owner=1, at=T1):
    return {"fetch_id": fetch_id, "page_no": page_no, "owner_id": owner, "fetched_at": at, "body": body}


def test_page_shapes(spark, tmp_path):
    pages = [
        page(1, 1, json.dumps([{"id": 1, "status": "confirmed"}, {"id": "2"}])),
        page(1, 2, json.dumps({"data": [{"id": 3, "status": 5}], "meta": {}})),
        page(1, 3, json.dumps({"data": [], "items": [{"id": 9}]})),
        page(1, 4, json.dumps({"data": {"count": 1}, "items": [{"id": 4.0}, {"id": 5, "title": "Café ü"}]})),
        page(1, 5, "null"),
        page(1, 6, json.dumps({"error": "rate limited"})),
        page(1, 7, json.dumps({"results": [{"id": 6}], "bookings": [{"id": 7}]})),
        page(2, 1, "[]", owner=2),
    ]
    root = write_tables(spark, str(tmp_path), landed_pages=(pages, PAGES_SCHEMA))
    got = [(r.fetch_id, r.page_no, r.idx, r.pos, r.id, r.status) for r in fetch.normalize_pages(spark, root).orderBy("fetch_id", "pos").collect()]
    assert got == [(1, 1, 0, 0, 1, "confirmed"), (1, 1, 1, 1, None, None), (1, 2, 0, 2, 3, None),
                   (1, 4, 0, 3, None, None), (1, 4, 1, 4, 5, None), (1, 7, 0, 5, 6, None)]
    items = {r.pos: json.loads(r.item) for r in fetch.normalize_pages(spark, root).collect()}
    assert items[4] == {"id": 5, "title": "Café ü"}


def test_landing_keeps_archive_and_latest(spark, tmp_path):
    pages = [page(1, 1, "[{\"id\": 1}]", at=T1), page(2, 1, "[{\"id\": 1}, {\"id\": 2}]", at=T2), page(3, 1, "[]", owner=2)]
    root = write_tables(spark, str(tmp_path / "in"), landed_pages=(pages, PAGES_SCHEMA))
    store = str(tmp_path / "store")
    got = {r.fetch_id: (r.total, r.latest) for r in fetch.write_snapshot(spark, root, store=store).collect()}
    assert got == {1: (1, False), 2: (2, True), 3: (0, True)}
    # Landing an older run later keeps the newer latest copy and adds to the archive.
    older = [page(4, 1, "[{\"id\": 5}]", at=dt.datetime(2025, 12, 1))]
    root2 = write_tables(spark, str(tmp_path / "in2"), landed_pages=(older, PAGES_SCHEMA))
    got = {r.fetch_id: (r.total, r.latest) for r in fetch.write_snapshot(spark, root2, store=store).collect()}
    assert got == {1: (1, False), 2: (2, True), 3: (0, True), 4: (1, False)}
    runs = {r.fetch_id: (r.total, r.first_id, r.last_id) for r in fetch.fetch_to_snapshot(spark, root, store=str(tmp_path / "s2")).collect()}
    assert runs == {1: (1, 1, 1), 2: (2, 1, 2), 3: (0, None, None)}


def test_landing_again_replaces_a_run(spark, tmp_path):
    store = str(tmp_path / "store")

    def land(name, *pages):
        root = write_tables(spark, str(tmp_path / name), landed_pages=(list(pages), PAGES_SCHEMA))
        runs = {r.fetch_id: (r.total, r.latest) for r in fetch.write_snapshot(spark, root, store=store).collect()}
        latest = snapshot_store.read_items(spark, store, "latest")
        return runs, sorted((r.fetch_id, r.id, r.total) for r in latest.collect())

    assert land("first", page(1, 1, '[{"id": 1}]', at=T1)) == ({1: (1, True)}, [(1, 1, 1)])
    newer = land("newer", page(2, 1, '[{"id": 1}]', at=T2))
    assert newer == ({1: (1, False), 2: (1, True)}, [(2, 1, 1)])
    corrected = land("corrected", page(2, 1, '[{"id": 1}, {"id": 3}]', at=T2))
    assert corrected == ({1: (1, False), 2: (2, True)}, [(2, 1, 2), (2, 3, 2)])
    assert land("emptied", page(2, 1, "[]", at=T2)) == ({1: (1, False), 2: (0, True)}, [])


def test_violations(spark, tmp_path):
    good = item(1, 0, 1, "2026-01-10T09:00:00Z", "2026-01-10T10:00:00Z")
    bad = item(1, 1, 2, "", None, colour=None, phone=None)
    bad["driver"]["data"]["registration_date"] = "01/02/2025"
    bad["driver"]["data"]["email"] = None
    bad["vehicle"]["data"]["registration"] = ""
    root = write_tables(spark, str(tmp_path), booking_items=([good, bad], ITEM_SCHEMA))
    got = {(r.pos, r.field, r.problem) for r in bookings.validate_bookings(spark, root).collect()}
    assert got == {(1, "start_date", "unreadable"), (1, "end_date", "missing"),
                   (1, "driver.data.registration_date", "unreadable"), (1, "driver.data.email", "missing")}
    try:
        bookings.validate_bookings(spark, root, strict=True)
        raise AssertionError("strict mode should fail")
    except validate.ValidationError:
        pass


def test_export_documents_round_trip(spark, tmp_path):
    from pyspark.sql import functions as F

    from spacetally.sources.export_documents import read_export_documents, write_export_documents
    from tests.builders import SNAPSHOT_SCHEMA, snapshot

    rows = [item(7, 0, 1, "2026-01-10T09:00:00+01:00", "2026-01-10T10:00:00Z", name="Zoë Ñ"),
            item(7, 1, 2, "2026-01-11 09:00:00", None, phone=None, colour=None),
            item(7, 2, 2, "2026-01-11 09:00:00", None, phone=None, colour=None)]
    items = spark.createDataFrame(rows, ITEM_SCHEMA)
    snaps = spark.createDataFrame([snapshot(7, 1, dt.datetime(2026, 6, 28, 13, 18), 3)], SNAPSHOT_SCHEMA)
    path = str(tmp_path / "docs")
    write_export_documents(snaps, items, path)
    s2, i2 = read_export_documents(spark, path)
    got = s2.first()
    assert got.owner_id == 1 and got.total == 3 and got.fetched_at == dt.datetime(2026, 6, 28, 13, 18)
    cols = [c for c in items.columns if c != "snapshot_id"]
    before = sorted(map(tuple, items.select(*cols).collect()), key=repr)
    after = sorted(map(tuple, i2.select(*cols).collect()), key=repr)
    assert before == after
    assert i2.select("snapshot_id").distinct().count() == 1 and i2.filter(F.col("snapshot_id") == got.snapshot_id).count() == 3


def test_quarantine_lands_items_apart(spark, tmp_path):
    good = item(1, 0, 1, "2026-01-10T09:00:00Z", "2026-01-10T10:00:00Z")
    bad = item(1, 1, 2, "TBC", "2026-01-10T10:00:00Z")
    root = write_tables(spark, str(tmp_path / "in"), booking_items=([good, bad], ITEM_SCHEMA))
    out = str(tmp_path / "out")
    found = bookings.validate_bookings(spark, root, out=out)
    assert [(r.pos, r.field) for r in found.collect()] == [(1, "start_date")]
    assert [r.pos for r in spark.read.parquet(f"{out}/valid").collect()] == [0]
    assert [r.pos for r in spark.read.parquet(f"{out}/quarantined").collect()] == [1]
