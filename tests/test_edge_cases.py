"""Hand-made edge cases: clock changes, merging, rounding, ties and odd rows."""

import datetime as dt
from decimal import Decimal

import pytest
from spacetally.plans import bookings
from tests.builders import export, item


def run(spark, tmp_path, items, job, **kw):
    root = export(spark, str(tmp_path), items)
    return getattr(bookings, job)(spark, root, **kw)


def test_nested_segments_merge_once(spark, tmp_path):
    rows = [item(1, 0, 1, "2026-01-10T09:00:00Z", "2026-01-10T17:00:00Z"),
            item(1, 1, 2, "2026-01-10T10:00:00Z", "2026-01-10T11:00:00Z"),
            item(1, 2, 3, "2026-01-10T12:00:00Z", "2026-01-10T13:00:00Z")]
    merged = run(spark, tmp_path, rows, "merge_intervals").collect()
    assert len(merged) == 1 and merged[0].minutes == 480 and merged[0].parts == 3


def test_touching_segments_merge(spark, tmp_path):
    rows = [item(1, 0, 1, "2026-01-10T09:00:00Z", "2026-01-10T10:00:00Z"),
            item(1, 1, 2, "2026-01-10T10:00:00Z", "2026-01-10T11:00:00Z")]
    merged = run(spark, tmp_path, rows, "merge_intervals").collect()
    assert len(merged) == 1 and merged[0].minutes == 120


def test_midnight_end(spark, tmp_path):
    rows = [item(1, 0, 1, "2026-01-10T22:00:00Z", "2026-01-11T00:00:00Z")]
    root = export(spark, str(tmp_path), rows)
    daily = bookings.daily_occupancy(spark, root).orderBy("day").collect()
    assert [(d.day, d.minutes) for d in daily] == [(dt.date(2026, 1, 10), 120.0), (dt.date(2026, 1, 11), 0.0)]
    assert bookings.month_events(spark, root).first().single_day is True


def test_spring_change_counts_wall_clock(spark, tmp_path):
    rows = [item(1, 0, 1, "2026-03-29T00:30:00Z", "2026-03-29T01:30:00Z")]
    root = export(spark, str(tmp_path), rows)
    assert bookings.day_segments(spark, root).first().minutes == 120
    assert bookings.time_columns(spark, root).first().hours == 1.0


def test_autumn_change_can_count_zero(spark, tmp_path):
    rows = [item(1, 0, 1, "2026-10-25T00:45:00Z", "2026-10-25T01:15:00Z")]
    root = export(spark, str(tmp_path), rows)
    assert bookings.day_segments(spark, root).count() == 0
    daily = bookings.daily_occupancy(spark, root).collect()
    assert [d.minutes for d in daily] == [0.0]
    assert bookings.time_columns(spark, root).first().hours == 0.5


def test_twenty_five_hour_day(spark, tmp_path):
    rows = [item(1, 0, 1, "2026-10-24T23:00:00Z", "2026-10-26T00:00:00Z")]
    root = export(spark, str(tmp_path), rows)
    daily = {d.day: d.minutes for d in bookings.daily_occupancy(spark, root).collect()}
    assert daily[dt.date(2026, 10, 25)] == 1440
    cal = {c.day: (c.start_minutes, c.end_minutes) for c in bookings.calendar_segments(spark, root).collect()}
    assert cal[dt.date(2026, 10, 25)] == (0.0, 1500.0)


def test_own_offset_versus_london_month(spark, tmp_path):
    rows = [item(1, 0, 1, "2026-05-31T23:30:00+00:00", "2026-06-01T02:00:00+00:00")]
    root = export(spark, str(tmp_path), rows)
    months = bookings.earnings_by_period(spark, root).filter("period = 'month'").collect()
    assert [m.period_start for m in months] == [dt.date(2026, 6, 1)]
    assert [h.month for h in bookings.driver_monthly_history(spark, root).collect()] == ["2026-05"]


def test_last_row_supplies_profile(spark, tmp_path):
    rows = [item(1, 0, 1, "2026-01-10T09:00:00Z", "2026-01-10T10:00:00Z", phone="07700 900123"),
            item(1, 1, 2, "2026-01-11T09:00:00Z", "2026-01-11T10:00:00Z", phone=None, status="cancelled")]
    root = export(spark, str(tmp_path), rows)
    assert bookings.driver_profiles(spark, root).first().phone is None


def test_hours_round_like_python(spark, tmp_path):
    rows = [item(1, 0, 1, "2026-01-10T09:00:00Z", "2026-01-10T09:21:00Z", driver_id=1),
            item(1, 1, 2, "2026-01-10T09:00:00Z", "2026-01-10T09:27:00Z", driver_id=2),
            item(1, 2, 3, "2026-01-10T09:00:00Z", "2026-01-10T11:15:00Z", driver_id=3)]
    stats = {s.driver_id: s.longest_hours for s in run(spark, tmp_path, rows, "driver_stats").collect()}
    assert stats == {1: 0.3, 2: 0.5, 3: 2.2}
    assert round(21 / 60, 1) == 0.3 and round(27 / 60, 1) == 0.5 and round(135 / 60, 1) == 2.2


def test_later_tax_year_counts(spark, tmp_path):
    rows = [item(1, 0, 1, "2027-05-01T09:00:00Z", "2027-05-01T10:00:00Z", earnings=12.5)]
    t = run(spark, tmp_path, rows, "earnings_totals").first()
    assert t.tax_year == Decimal("12.50") == t.total


def test_inverted_booking(spark, tmp_path):
    rows = [item(1, 0, 1, "2026-01-12T09:00:00Z", "2026-01-10T09:00:00Z", earnings=5.0)]
    root = export(spark, str(tmp_path), rows)
    assert bookings.earnings_totals(spark, root).first().total == Decimal("5.00")
    assert bookings.time_columns(spark, root).first().hours == -48.0
    assert bookings.day_segments(spark, root).count() == 0
    assert bookings.calendar_segments(spark, root).count() == 0


def test_cancelled_only_driver(spark, tmp_path):
    rows = [item(1, 0, 1, "2026-01-10T09:00:00Z", "2026-01-10T10:00:00Z", driver_id=1),
            item(1, 1, 2, "2026-01-11T09:00:00Z", "2026-01-11T10:00:00Z", driver_id=2, status="cancelled")]
    root = export(spark, str(tmp_path), rows)
    s = {r.driver_id: r for r in bookings.driver_stats(spark, root).collect()}
    assert s[2].bookings == 0 and s[2].cancelled == 1 and s[2].earnings == 0 and s[2].first_start is None
    assert s[2].average_hours == 0.0
    assert bookings.summary(spark, root).first().drivers == 1


def test_zero_revenue_shares(spark, tmp_path):
    rows = [item(1, 0, 1, "2026-01-10T09:00:00Z", "2026-01-10T10:00:00Z", earnings=0.0),
            item(1, 1, 2, "2026-01-11T09:00:00Z", "2026-01-11T10:00:00Z", earnings=0.0)]
    root = export(spark, str(tmp_path), rows)
    assert bookings.repeat_drivers(spark, root).first().returning_revenue_share == 0.0
    assert bookings.top_revenue_share(spark, root).first().share == 0.0


def test_status_is_case_and_space_sensitive(spark, tmp_path):
    rows = [item(1, i, i, "2026-01-10T09:00:00Z", "2026-01-10T10:00:00Z", status=s)
            for i, s in enumerate(["cancelled", "Cancelled", "cancelled ", None, "pending"])]
    active = {r.pos: r.active for r in run(spark, tmp_path, rows, "filter_status").collect()}
    assert active == {0: False, 1: True, 2: True, 3: True, 4: True}


def test_weekday_tie_goes_to_first_seen(spark, tmp_path):
    # Sunday first in export order, then Friday; two each.
    rows = [item(1, 0, 1, "2026-01-11T09:00:00Z", "2026-01-11T10:00:00Z"),
            item(1, 1, 2, "2026-01-09T09:00:00Z", "2026-01-09T10:00:00Z"),
            item(1, 2, 3, "2026-01-16T09:00:00Z", "2026-01-16T10:00:00Z"),
            item(1, 3, 4, "2026-01-18T09:00:00Z", "2026-01-18T10:00:00Z")]
    assert run(spark, tmp_path, rows, "busiest_weekday").first().weekday == "Sunday"


def test_unreadable_times_are_left_out(spark, tmp_path):
    rows = [item(1, 0, 1, "TBC", "2026-01-10T10:00:00Z"), item(1, 1, 2, "", "2026-01-10T10:00:00Z"),
            item(1, 2, 3, "1767225600", "2026-01-10T10:00:00Z"), item(1, 3, 4, "31/02/2026 09:00", "2026-01-10T10:00:00Z"),
            item(1, 4, 5, "2026-01-10 08:00:00", "2026-01-10T10:00:00.000000+00:00")]
    got = run(spark, tmp_path, rows, "booking_rows").collect()
    assert [r.id for r in got] == [5]
    assert got[0].start == dt.datetime(2026, 1, 10, 8, 0)


def test_rank_survives_repartitioning(spark, tmp_path):
    rows = [item(1, i, i, f"2026-01-{10 + i % 5:02d}T09:00:00Z", "2026-02-01T10:00:00Z") for i in range(40)]
    ranks = {r.pos: r.rank for r in run(spark, tmp_path, rows, "booking_rows").collect()}
    expected = sorted(range(40), key=lambda i: (10 + i % 5, i))
    assert [ranks[p] for p in expected] == list(range(1, 41))


@pytest.mark.parametrize("listing_split", [True])
def test_by_listing_equals_each_listing_alone(spark, tmp_path, listing_split):
    rows = [item(1, i, i, f"2026-01-{10 + i % 7:02d}T0{i % 9}:00:00Z", f"2026-01-{11 + i % 7:02d}T03:00:00Z",
                 listing_id=1 + i % 3) for i in range(30)]
    root = export(spark, str(tmp_path / "all"), rows)
    together = {(r.listing_id, r.day): r.minutes for r in bookings.daily_occupancy(spark, root).collect()}
    for lid in (1, 2, 3):
        alone = [dict(r, pos=k) for k, r in enumerate(x for x in rows if x["listing_id"] == lid)]
        root_l = export(spark, str(tmp_path / f"l{lid}"), alone)
        for r in bookings.daily_occupancy(spark, root_l).collect():
            assert together[(lid, r.day)] == r.minutes


def test_owner_pooling_counts_overlap_across_spaces_once(spark, tmp_path):
    rows = [item(1, 0, 1, "2026-01-10T09:00:00Z", "2026-01-10T11:00:00Z", listing_id=1),
            item(1, 1, 2, "2026-01-10T10:00:00Z", "2026-01-10T12:00:00Z", listing_id=2)]
    root = export(spark, str(tmp_path), rows)
    pooled = {r.day: r.minutes for r in bookings.occupancy_by_owner(spark, root).filter("signal = 'days'").collect()}
    assert pooled == {dt.date(2026, 1, 10): 180.0}
    per_listing = sorted(r.minutes for r in bookings.daily_occupancy(spark, root).collect())
    assert per_listing == [120.0, 120.0]


def test_until_clips_open_ended_bookings(spark, tmp_path):
    rows = [item(1, 0, 1, "2026-01-10T22:00:00Z", "2099-12-31T23:59:00+00:00"),
            item(1, 1, 2, "2026-01-11T09:00:00Z", "2026-01-11T10:00:00Z")]
    root = export(spark, str(tmp_path), rows)
    full = {r.day: r.minutes for r in bookings.daily_occupancy(spark, root).collect()}
    clipped = {r.day: r.minutes for r in bookings.daily_occupancy(spark, root, until=dt.date(2026, 1, 20)).collect()}
    assert max(full) == dt.date(2099, 12, 31) and max(clipped) == dt.date(2026, 1, 20)
    assert all(full[d] == m for d, m in clipped.items())
