"""Booking reports against values worked out by hand. All bookings are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from spacetally.plans import bookings
from tests.builders import ITEM_SCHEMA, SNAPSHOT_SCHEMA, item, snapshot, write_tables

OLD, NEW = dt.datetime(2026, 6, 1, 9), dt.datetime(2026, 6, 28, 9)


@pytest.fixture
def root(spark, tmp_path):
    """Owner 1 has an old export that landed last, and a new one; owner 2 an empty one."""
    items = [
        item(10, 0, 1, "2026-01-01T09:00:00Z", "2026-01-01T10:00:00Z", name="Only in the old export", driver_id=7),
        item(11, 0, 1, "2026-04-05T22:30:00Z", "2026-04-06T08:00:00Z", driver_id=7, vehicle_id=70, name="Zoë FORD-Hale",
             registration="AB12 CDE", make="Kia", model="", colour=None, earnings=10.005, paid=12.0),
        item(11, 1, 2, "2026-04-05T23:30:00Z", "2026-04-05T23:30:40Z", driver_id=17, vehicle_id=71, name="Sam Low",
             registration="XY_1", make="Fiat", model="500", earnings=None),
        item(11, 2, 3, "2026-04-10 10:00:59", "2026-06-28T00:30:00+05:00", driver_id=7, vehicle_id=70, name="Zoë Hale",
             email="ZOE@example.test", registration="AB12 CDE", make="Kia", model="Ceed", colour="Red", status="cancelled"),
        item(11, 3, 4, "TBC", "2026-06-27T23:30:00-05:00", driver_id=8, vehicle_id=80, name=None, registration="", make=None, model=None),
        item(11, 4, None, None, None, driver_id=27, vehicle_id=90, name="Ann", registration="FO 1"),
    ]
    items[4]["driver"]["data"]["name"] = None
    snapshots = [
        snapshot(10, 1, OLD, 1, landed_at=NEW + dt.timedelta(hours=30)),
        snapshot(11, 1, NEW, 9),
        snapshot(20, 2, OLD, 0),
    ]
    return write_tables(spark, str(tmp_path), snapshots=(snapshots, SNAPSHOT_SCHEMA), booking_items=(items, ITEM_SCHEMA))


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_read_snapshot_keeps_every_item(spark, root):
    got = {(r.snapshot_id, r.pos): r for r in bookings.read_snapshot(spark, root).collect()}
    assert set(got) == {(10, 0), *((11, p) for p in range(5))}
    third, fourth = got[11, 2], got[11, 3]
    assert (third.start, third.end) == (dt.datetime(2026, 4, 10, 10, 0, 59), dt.datetime(2026, 6, 27, 19, 30))
    assert (fourth.start, fourth.start_text, fourth.end) == (None, "TBC", dt.datetime(2026, 6, 28, 4, 30))
    assert (got[11, 0].earnings, got[11, 0].paid, got[11, 1].earnings, got[10, 0].fetched_at) == (10.005, 12.0, None, OLD)


def test_latest_snapshots_ignore_landing_order(spark, root):
    got = rows(bookings.latest_snapshots(spark, root), "owner_id", "snapshot_id", "fetched_at", "total", "items")
    assert got == [(1, 11, NEW, 9, 5), (2, 20, OLD, 0, 0)]


def test_late_exports(spark, root):
    assert rows(bookings.late_exports(spark, root), "owner_id", "snapshot_id") == [(1, 10)]


@pytest.mark.parametrize("q, found", [("fo", [0, 4]), ("FORD-h", [0]), ("kia ceed", []), ("y_1 fiat 500", [1]), ("%", []), ("", [0, 1, 3, 4])])
def test_search_bookings(spark, root, q, found):
    assert rows(bookings.search_bookings(spark, root, q), "pos") == [(p,) for p in found]


@pytest.mark.parametrize("q, found", [("zoe@", [7]), ("ford", []), ("ow", [17]), ("test ab12 cde", [7]), ("ZOË", [7])])
def test_search_drivers_reads_the_last_row(spark, root, q, found):
    assert rows(bookings.search_drivers(spark, root, q), "driver_id") == [(d,) for d in found]


def test_upcoming_bookings_use_the_written_date(spark, root):
    assert rows(bookings.upcoming_bookings(spark, root, dt.date(2026, 6, 28)), "pos", "status") == [(2, "cancelled")]
    assert rows(bookings.upcoming_bookings(spark, root, dt.date(2026, 6, 27)), "pos") == [(2,), (3,)]


def test_booking_vehicles_take_the_current_record(spark, root):
    got = {r.pos: (r.matched, r.colour, r.make_model) for r in bookings.booking_vehicles(spark, root).collect()}
    assert got[0] == got[2] == (True, "Red", "Kia Ceed")
    assert got[1] == (True, "Blue", "Fiat 500") and got[3] == (True, "Blue", "")


def test_driver_bookings_keep_cancelled_rows(spark, root):
    assert rows(bookings.driver_bookings(spark, root, "7"), "driver_id", "pos") == [(17, 1), (27, 4), (7, 0), (7, 2)]


def test_timeline_segments_on_local_days(spark, root):
    # British Summer Time: the first stay runs from 23:30 to 09:00, the second lies inside one minute
    got = rows(bookings.timeline_segments(spark, root), "pos", "day", "start_min", "end_min")
    assert got == [(0, dt.date(2026, 4, 5), 1410, 1440), (0, dt.date(2026, 4, 6), 0, 540)]


def test_tax_years_turn_at_local_midnight(spark, root):
    got = rows(bookings.earnings_by_tax_year(spark, root), "tax_year_start", "earnings", "bookings")
    assert got == [(dt.date(2025, 4, 6), Decimal("10.01"), 1), (dt.date(2026, 4, 6), Decimal("0.00"), 1)]
