"""Seven bookings of one space, written out with their expected reports; the clock is fixed at 2026-06-28.

Bookings, names and e-mails are made up for the test.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest

from spacetally.operators import dashboard as sections
from spacetally.plans import bookings, dashboard
from tests.builders import export, item

#: id, driver, start, end (UTC), earnings. Clocks go forward on 29 March.
BOOKED = [
    (31, 11, "2026-03-02T08:00:00Z", "2026-03-02T10:30:00Z", 12.00),
    (32, 12, "2026-03-04T18:00:00Z", "2026-03-04T20:00:00Z", 9.50),
    (33, 11, "2026-03-09T08:00:00Z", "2026-03-09T09:00:00Z", 5.25),
    (34, 13, "2026-03-11T07:15:00Z", "2026-03-11T19:15:00Z", 30.00),
    (35, 12, "2026-04-07T17:00:00Z", "2026-04-08T05:00:00Z", 24.75),
    (36, 14, "2026-04-10T09:00:00Z", "2026-04-10T11:00:00Z", 7.00),  # cancelled
    (37, 14, "2026-05-01T06:30:00Z", "2026-05-01T07:30:00Z", 4.00),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    rows = [
        item(1, pos, id, start, end, driver_id=driver, earnings=value, status="cancelled" if id == 36 else "confirmed")
        for pos, (id, driver, start, end, value) in enumerate(BOOKED)
    ]
    rows[1]["title"] = None  # still counts everywhere
    return export(spark, str(tmp_path_factory.mktemp("sample")), rows, fetched_at=dt.datetime(2026, 6, 28, 7, 45))


def test_summary_and_earnings(spark, root):
    row = bookings.summary(spark, root).first()
    assert (row.bookings, row.cancelled, row.drivers) == (6, 1, 4)
    total = bookings.earnings_totals(spark, root).first()
    assert (total.total, total.tax_year, total.bookings) == (Decimal("85.50"), Decimal("28.75"), 6)
    series = {}
    for r in bookings.earnings_by_period(spark, root).orderBy("period_start").collect():
        series.setdefault(r.period, []).append(str(r.value))
    assert series["week"] == ["21.50", "35.25", "24.75", "4.00"]
    assert series["month"] == ["56.75", "24.75", "4.00"]
    assert series["quarter"] == ["56.75", "28.75"] and series["year"] == ["85.50"] and len(series["day"]) == 6


def test_drivers(spark, root):
    board = bookings.driver_leaderboard(spark, root).orderBy("rank").collect()
    assert [r.driver_id for r in board] == [12, 13, 11, 14]
    hours = {r.driver_id: (r.average_hours, r.longest_hours) for r in bookings.driver_stats(spark, root).collect()}
    assert hours == {11: (1.8, 2.5), 12: (7.0, 12.0), 13: (12.0, 12.0), 14: (1.0, 1.0)}
    kept = {r.month: (r.drivers, r.retained) for r in bookings.driver_retention(spark, root).collect()}
    assert kept == {"2026-03": (3, 0), "2026-04": (1, 1), "2026-05": (1, 0)}


def test_highlights(spark, root):
    h = bookings.driver_highlights(spark, root).first()
    assert (h.weekday, h.hour) == ("Monday", "08:00")  # ties with Wednesday, 07:00 and 18:00; seen first
    assert (h.longest_hours, h.longest_driver, h.longest_date) == (12.0, "Driver 13", dt.date(2026, 3, 11))
    assert h.repeat_rate == 0.5 and h.new_drivers == 1
    assert h.returning_revenue_share == pytest.approx(51.5 / 85.5)
    assert h.top_three_revenue_share == pytest.approx(81.5 / 85.5)


def test_occupancy(spark, root):
    days = bookings.daily_occupancy(spark, root).orderBy("day").collect()
    assert (len(days), days[0].day, days[-1].day) == (61, dt.date(2026, 3, 2), dt.date(2026, 5, 1))
    used = {d.day.isoformat()[5:]: d.minutes for d in days if d.occupied}
    assert used == {"03-02": 150, "03-04": 120, "03-09": 60, "03-11": 720, "04-07": 360, "04-08": 360, "05-01": 60}
    rolling = bookings.rolling_occupancy(spark, root).orderBy("day")
    minutes, shares = (rolling.filter(f"signal = '{s}' and w7 is not null").collect() for s in ("minutes", "days"))
    assert minutes[0].day == dt.date(2026, 3, 8) and all(r.w90 is None for r in minutes)
    assert [minutes[0].w7, minutes[-1].w7] == pytest.approx([270 / 10080, 60 / 10080], abs=1e-6)
    assert [shares[0].w7, shares[-1].w7] == pytest.approx([2 / 7, 1 / 7], abs=1e-6)


def test_tax_year_boundaries():
    from spacetally.functions.times import tax_year_start_of

    assert tax_year_start_of("2026-04-05") == dt.date(2025, 4, 6)
    assert tax_year_start_of("2026-04-06") == dt.date(2026, 4, 6)


def test_empty_export(spark, tmp_path):
    root = export(spark, str(tmp_path), [])
    row = bookings.summary(spark, root).first()
    assert (row.bookings, row.cancelled, row.drivers) == (0, 0, 0)
    assert bookings.earnings_by_period(spark, root).count() == 0
    assert bookings.rolling_occupancy(spark, root).count() == 0
    assert bookings.driver_highlights(spark, root).count() == 0
    doc = dashboard.build_dashboard(spark, root).first()
    assert doc.schemaVersion == 2 and doc.summary.bookings == 0 and doc.driverHighlights is None
    assert doc.occupancy.minutes == [] and all(getattr(doc.earnings.periods, p) == [] for p in ("day", "week", "month", "quarter", "year"))
    assert doc.bookings == doc.drivers == doc.vehicles == []
    out = str(tmp_path / "out")
    dashboard.export_to_dashboard(spark, root, out=out)
    written = json.loads(spark.read.text(f"{out}/documents").first().value)
    assert written["driverHighlights"] == {} and written["drivers"] == written["vehicles"] == written["bookings"] == []


def test_owner_pooled_occupancy_matches_single_space(spark, root):
    pooled = bookings.occupancy_by_owner(spark, root).filter("signal = 'minutes'").orderBy("day").collect()
    single = bookings.daily_occupancy(spark, root).orderBy("day").collect()
    assert [(r.day, r.minutes) for r in pooled] == [(r.day, r.minutes) for r in single]


def test_document_holds_the_reports(spark, root):
    docs = dashboard.build_dashboard(spark, root)
    doc = docs.first()
    assert (doc.summary.bookings, doc.summary.cancelled, doc.earnings.total, doc.earnings.taxYear) == (6, 1, 85.5, 28.75)
    assert [p.value for p in doc.earnings.periods.month] == [56.75, 24.75, 4.0]
    assert [b.id for b in doc.bookings] == [r.id for r in bookings.booking_rows(spark, root).orderBy("rank").collect()]
    assert {b.id: b.start for b in doc.bookings}[35] == "2026-04-07T17:00:00+00:00"
    assert [d.id for d in doc.drivers] == [12, 13, 11, 14] and len(doc.occupancy.minutes) == 61
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert dashboard.build_dashboard(spark, root).first() == doc
        texts = bookings.format_report(spark, root).filter("driver_id = 12").first()
        assert texts.last_text == "Tue 7 Apr, 18:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_published_earnings_equal_the_report(spark, root):
    report = bookings.earnings_by_period(spark, root).select("owner_id", "period", "period_start", "value")
    assert sorted(dashboard.published_earnings(spark, root).collect()) == sorted(report.collect())
