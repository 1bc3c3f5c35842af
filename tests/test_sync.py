"""Calendar sync outcomes on hand-made bookings and events (all made up for the test)."""

import datetime as dt

from spacetally.operators.sync import apply_changes
from spacetally.plans import sync
from spacetally.plans.bookings import current
from spacetally.sources.calendar import calendar_events
from spacetally.sources.tables import Tables
from tests.builders import EVENT_SCHEMA, ITEM_SCHEMA, SNAPSHOT_SCHEMA, item, snapshot, write_tables

AS_OF = dt.date(2026, 6, 28)


def event(eid, start, end, hash_, booking_id, owner=1, updated=dt.datetime(2026, 6, 1)):
    props = None if hash_ is ... else {"private": ({"booking_id": str(booking_id)} | ({} if hash_ is None else {"data_hash": hash_}))}
    return {"event_id": eid, "calendar_id": owner, "summary": "TE01 STA", "description": "<p>x</p>",
            "start": {"date_time": start, "time_zone": "Europe/London"},
            "end": {"date_time": end, "time_zone": "Europe/London"},
            "extended_properties": props, "updated": updated}


def land(spark, root, items, events):
    snaps = [snapshot(1, 1, dt.datetime(2026, 6, 28, 13, 18), len(items))]
    return write_tables(spark, root, snapshots=(snaps, SNAPSHOT_SCHEMA), booking_items=(items, ITEM_SCHEMA),
                        calendar_events=(events, EVENT_SCHEMA))


def test_sync_outcomes(spark, tmp_path):
    s, e = "2026-07-01T09:00:00+01:00", "2026-07-01T12:00:00+01:00"
    unchanged = item(1, 0, 1, s, e)
    new = item(1, 1, 2, s, e)
    edited = item(1, 2, 3, s, "2026-07-01T13:00:00+01:00")
    cancelled = item(1, 3, 4, s, e, status="cancelled")
    items = [unchanged, new, edited, cancelled]
    root = land(spark, str(tmp_path / "a"), items, [])
    fp = {r.id: r.fingerprint for r in sync.fingerprints(spark, root).collect()}
    events = [
        event("ev1", s, e, fp[1], 1),
        event("ev3", s, e, "old-hash-3", 3),
        event("ev4", s, e, "old-hash-4", 4),
        event("ev5", s, e, "old-hash-5", 5),
        event("ev6", s, e, None, 6),
        event("ev7a", "2026-07-02T09:00:00+01:00", e, "dup", 7),
        event("ev7b", "2026-07-03T09:00:00+01:00", e, "dup", 7),
        event("ev8", "2026-06-01T09:00:00+01:00", "2026-06-01T10:00:00+01:00", "old-hash-8", 8),
    ]
    root = land(spark, str(tmp_path / "b"), items, events)
    changes = {(c.action, c.booking_id, c.event_id, c.phase) for c in sync.calendar_sync(spark, root, AS_OF).collect()}
    assert changes == {
        ("insert", 2, None, 2), ("insert", 3, None, 2),
        ("delete", 3, "ev3", 1), ("delete", 4, "ev4", 1), ("delete", 5, "ev5", 1), ("delete", 7, "ev7b", 1),
    }


def test_repeat_run_after_applying_is_empty(spark, tmp_path):
    s, e = "2026-07-01T09:00:00+01:00", "2026-07-01T12:00:00+01:00"
    items = [item(1, 0, 1, s, e), item(1, 1, 2, s, "2026-07-02T12:00:00+01:00"), item(1, 2, 3, s, e, status="cancelled")]
    root = land(spark, str(tmp_path / "a"), items, [event("ev9", s, e, "stale", 9)])
    changes = sync.sync_changes(spark, root, AS_OF)
    landed = Tables(spark, root).calendar_events
    calendar, outcome = apply_changes(landed, changes, current(spark, root, fingerprinted=True), dt.datetime(2026, 6, 28))
    assert outcome.filter("NOT ok").count() == 0
    rows = calendar.collect()
    root2 = land(spark, str(tmp_path / "b"), items, [r.asDict(recursive=True) for r in rows])
    assert sync.sync_changes(spark, root2, AS_OF).count() == 0


def test_calendars_after_one_sync(spark, tmp_path):
    s, e = "2026-07-01T09:00:00+01:00", "2026-07-01T12:00:00+01:00"
    items = [item(1, 0, 1, s, e), item(1, 1, 1, s, e), item(1, 2, None, s, "2026-07-02T12:00:00Z"), item(1, 3, 3, "TBC", e)]
    events = [event("stale", s, e, "old", 9), event("stale", "2020-01-01T09:00:00Z", "2020-01-01T10:00:00Z", None, 8),
              event(None, s, e, "old too", 7), event("other", s, e, "old", 6, owner=2), event("bare", s, e, ..., 5)]
    root, out = land(spark, str(tmp_path / "a"), items, events), str(tmp_path / "out")
    got = {tuple(r) for r in sync.calendar_after_sync(spark, root, AS_OF, out).collect()}
    assert got == {
        (1, None, "7", "TE01 STA", s, e, False), (2, "other", "6", "TE01 STA", s, e, False), (1, "bare", None, "TE01 STA", s, e, False),
        (1, None, "1", "TE01 STA", s, e, True), (1, None, None, "TE01 STA", s, "2026-07-02T12:00:00Z", True),
    }
    log = {(r.action, r.booking_id, r.ok, r.error) for r in spark.read.parquet(out + "/outcomes").collect()}
    assert log == {("delete", 9, True, None), ("insert", 1, True, None), ("insert", None, True, None),
                   ("insert", 3, False, "start or end is missing or unreadable")}


def test_event_export_text(spark, tmp_path):
    # Made-up driver with characters that need escaping.
    it = item(1, 0, 42, "2026-07-01T09:00:00+01:00", "2026-07-01T12:00:00Z", name="Ann <A&B>", phone="",
              registration="", make=None, model="Focus", colour=None,
              **{"driver_price.data.formatted": "£12.50", "space_owner_earnings.data.formatted": "£10.00"})
    root = land(spark, str(tmp_path), [it], [])
    row = sync.calendar_event_export(spark, root).first()
    assert row.summary == "Parking space booked" and row.time_zone == "Europe/London"
    assert row.description == (
        "<p><strong>Booking ID:</strong> 42</p><p><strong>Driver:</strong> Ann &lt;A&amp;B&gt;</p>"
        "<p><strong>Email:</strong> d1@example.test</p><p><strong>Phone:</strong> N/A</p>"
        "<p><strong>Vehicle:</strong> N/A - N/A Focus (N/A)</p><p><strong>Start:</strong> 2026-07-01 09:00</p>"
        "<p><strong>End:</strong> 2026-07-01 13:00</p><p><strong>Paid:</strong> £12.50</p>"
        "<p><strong>Earnings:</strong> £10.00</p>"
    )


def test_fingerprint_law(spark, tmp_path):
    a = item(1, 0, 1, "2026-07-01T09:00:00Z", "2026-07-01T10:00:00Z")
    b = dict(a, pos=1)
    c = dict(a, pos=2, status="cancelled")
    d = dict(a, pos=3, title=None)
    e = dict(a, pos=4, title="")
    root = land(spark, str(tmp_path), [a, b, c, d, e], [])
    fp = {r.pos: r.fingerprint for r in sync.fingerprints(spark, root).collect()}
    assert fp[0] == fp[1] and len({fp[0], fp[2], fp[3], fp[4]}) == 4
    assert all(len(v) == 32 and v == v.lower() for v in fp.values())


def test_events_after_cut(spark, tmp_path):
    events = [event("a", "2026-06-27T20:00:00+01:00", "2026-06-27T23:30:00+00:00", "h", 1),
              event("b", "2026-06-27T20:00:00+01:00", "2026-06-27T23:00:00+00:00", "h", 2),
              event("c", "junk", "2026-06-29T23:00:00+00:00", "h", 3)]
    root = land(spark, str(tmp_path), [], events)
    assert [r.event_id for r in sync.events_after(spark, root, AS_OF).collect()] == ["a"]
    assert calendar_events(Tables(spark, root).calendar_events).count() == 3


def test_change_table_and_events_are_ordered(spark, sf001):
    phases = [r.phase for r in sync.calendar_sync(spark, sf001, AS_OF).collect()]
    assert phases == sorted(phases) and set(phases) <= {1, 2}
    starts = [r.start for r in sync.events_after(spark, sf001, AS_OF).collect()]
    assert starts == sorted(starts)
