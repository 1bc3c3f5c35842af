"""Display text, approximate counts, the observation timeline and the dashboard round trip."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from spacetally.functions.text import duration_text, money_text
from spacetally.operators import dashboard as dashboard_ops
from spacetally.operators.drivers import driver_sketches
from spacetally.plans import bookings, dashboard, observations
from tests.builders import export, item


def test_money_and_duration_text(spark):
    df = spark.createDataFrame(
        [(Decimal("1234.50"), 219.0), (Decimal("-5.00"), 0.4), (Decimal("0.00"), 0.5), (None, None)],
        "m decimal(20,2), h double",
    )
    got = [(r.a, r.b) for r in df.select(money_text(F.col("m")).alias("a"), duration_text(F.col("h")).alias("b")).collect()]
    assert got == [("£1,234.50", "1w2d3h"), ("-£5.00", "0h"), ("£0.00", "1h"), (None, None)]


def test_format_report_dates(spark, tmp_path):
    rows = [item(1, 0, 1, "2026-03-05T09:30:00Z", "2026-03-05T12:00:00Z", earnings=1234.5),
            item(1, 1, 2, "2026-07-01T08:15:00Z", "2026-07-01T09:00:00Z", driver_id=1, earnings=10.0)]
    root = export(spark, str(tmp_path), rows)
    r = bookings.format_report(spark, root).first()
    assert (r.earnings_text, r.first_text, r.last_text) == ("£1,244.50", "5 Mar 2026", "Wed 1 Jul, 09:15")
    assert r.average_text == "2h"


def test_approx_driver_count_bounds(spark, tmp_path):
    rows = [item(1, i, i, "2026-01-10T09:00:00Z", "2026-01-10T10:00:00Z", driver_id=i % 7, listing_id=1) for i in range(50)]
    rows += [item(1, 50 + i, 50 + i, "2026-01-10T09:00:00Z", "2026-01-10T10:00:00Z", driver_id=1000 + i, listing_id=2)
             for i in range(3000)]
    rows += [item(1, 4000, 4000, "2026-01-10T09:00:00Z", "2026-01-10T10:00:00Z", driver_id=5, listing_id=3, status="cancelled")]
    rows += [item(1, 4001 + i, 4001 + i, "2026-01-10T09:00:00Z", "2026-01-10T10:00:00Z", driver_id=i % 3, listing_id=k) for i in range(6) for k in (4, None)]
    for row in rows:
        if row["listing_id"] == 4:
            row["driver_id"] = None
    root = export(spark, str(tmp_path), rows)
    got = {r.listing_id: r.drivers for r in bookings.approx_driver_count(spark, root).collect()}
    assert abs(got.pop(2) - 3000) <= 300 and got == {1: 7, 4: 0, None: 3}
    assert abs(bookings.approx_driver_count(spark, root, by=()).first().drivers - 3006) <= 300


def test_driver_sketches_merge(spark, tmp_path):
    rows = [item(1, i, i, "2026-01-10T09:00:00Z", "2026-01-10T10:00:00Z", driver_id=i % 600, listing_id=i % 2 + 1) for i in range(900)]
    sketches = driver_sketches(bookings.current(spark, export(spark, str(tmp_path), rows)))
    assert abs(sketches.select(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[0] - 600) <= 60


def test_timeline_agrees_with_its_parts(spark, sf001):
    t = observations.observation_timeline(spark, sf001)
    by_day = observations.observations_by_day(spark, sf001)
    joined = t.join(by_day.withColumnRenamed("observations", "n"), ["listing_id", "day"])
    assert joined.count() == by_day.count()
    segments = bookings.timeline_segments(spark, sf001)
    assert t.agg(F.sum(F.size("segments"))).first()[0] == segments.count()  # listings without a sensor too
    assert joined.filter("observations != n").count() == 0
    assert t.filter("attributed + unattributed > observations").count() == 0
    bins = t.select(F.aggregate("bins", F.lit(0).cast("long"), lambda acc, b: acc + b["observations"]).alias("s"), "observations")
    assert bins.filter("s != observations").count() == 0


def test_dashboard_documents_round_trip(spark, tmp_path):
    rows = [item(1, 0, 1, "2026-01-10T09:00:00Z", "2026-01-10T11:00:00Z", earnings=12.5),
            item(1, 1, 2, "2026-01-12T09:00:00Z", "2026-01-12T10:00:00Z", driver_id=2, status="cancelled")]
    root = export(spark, str(tmp_path / "in"), rows)
    out = str(tmp_path / "out")
    manifest = dashboard.export_to_dashboard(spark, root, out=out).collect()
    assert [(m.owner_id, m.bookings, m.invalid) for m in manifest] == [(1, 2, 0)]
    built = dashboard.build_dashboard(spark, root)
    back = dashboard.read_documents(spark, out)
    a = built.first().asDict(recursive=True)
    b = back.first().asDict(recursive=True)
    assert a == b
    sections = dashboard.read_sections(spark, out)
    assert sections["summary"].first().bookings == 1 and sections["drivers"].count() == 2


def test_percent_dates_and_relative_age(spark):
    from spacetally.operators.reports import format_columns

    now = dt.datetime(2026, 6, 28, 15, 0)
    rows = [(0.125, dt.date(2026, 3, 5), now - dt.timedelta(hours=2)),
            (0.5, dt.date(2026, 12, 1), now - dt.timedelta(seconds=20)),
            (1.0, dt.date(2026, 1, 31), now + dt.timedelta(days=3, hours=2)),
            (0.0, dt.date(2026, 2, 1), now - dt.timedelta(days=45)),
            (0.994, dt.date(2026, 2, 2), now - dt.timedelta(days=400))]
    df = spark.createDataFrame(rows, "s double, d date, t timestamp")
    out = format_columns(df, percent=("s",), dates={"d": "short"}, relative=("t",),
                         as_of=F.lit(now).cast("timestamp"))
    out = format_columns(out, dates={"d": "month"}, suffix="_month")
    got = [(r.s_text, r.d_text, r.d_month, r.t_text) for r in out.collect()]
    assert got == [("13%", "5 Mar 2026", "Mar 2026", "2 hours ago"),
                   ("50%", "1 Dec 2026", "Dec 2026", "20 seconds ago"),
                   ("100%", "31 Jan 2026", "Jan 2026", "in 3 days"),
                   ("0%", "1 Feb 2026", "Feb 2026", "2 months ago"),
                   ("99%", "2 Feb 2026", "Feb 2026", "1 year ago")]


def test_whole_row_search_matches_keys_and_nulls(spark):
    from spacetally.operators.bookings import search_rows

    # Made-up rows for the test.
    df = spark.createDataFrame([(1, "Quarry Road", None), (2, "Mill Lane", "Blue")], "id bigint, street string, colour string")
    hits = lambda q: sorted(r.id for r in search_rows(df, q, ["id"]).collect())
    assert hits("road") == [1]
    assert hits("null") == [1]
    assert hits('"colour"') == [1, 2]
    assert hits("BLUE") == [2]
    assert hits("") == [1, 2]


def test_approx_driver_count_against_exact_counts(spark, sf001, odd):
    from spacetally.plans.bookings import approx_driver_count, current

    for root in (sf001, odd):
        exact = {r.listing_id: r.n for r in current(spark, root).filter("active").groupBy("listing_id").agg(
            F.count_distinct("driver_id").alias("n")).collect()}
        approx = {r.listing_id: r.drivers for r in approx_driver_count(spark, root).collect()}
        assert set(approx) == set(exact)
        for lid, n in exact.items():
            if n <= 10:
                assert approx[lid] == n
            else:
                assert abs(approx[lid] - n) <= 0.1 * n


def test_broken_and_foreign_documents_are_listed_apart(spark, tmp_path):
    rows = [item(1, 0, 1, "2026-01-10T09:00:00Z", "2026-01-10T11:00:00Z")]
    root = export(spark, str(tmp_path / "in"), rows)
    out = str(tmp_path / "out")
    dashboard.export_to_dashboard(spark, root, out=out).collect()
    # documents made up for the test: another version, none, and one that was cut off
    texts = {2: '{"schemaVersion": 3, "bookings": []}', 3: "{}", 4: '{"schemaVersion": 2, "bookings": [{"id": 1'}
    for owner, text in texts.items():
        folder = tmp_path / "out" / "documents" / f"owner_id={owner}"
        folder.mkdir()
        (folder / "part-0.txt").write_text(text)
    sections = dashboard.read_sections(spark, out)
    rejected = {r.owner_id: (r.reason, r.text) for r in sections.pop("rejected").collect()}
    assert rejected == {2: ("version 3", None), 3: ("no version", None), 4: ("unreadable", texts[4])}
    for section in sections.values():
        assert {r.owner_id for r in section.select("owner_id").collect()} <= {1}
    assert [r.owner_id for r in dashboard.read_documents(spark, out).collect()] == [1]


def test_section_tables_hold_flat_rows(spark, tmp_path):
    rows = [item(1, i, i, f"2026-01-{10 + i}T09:00:00Z", f"2026-01-{10 + i}T11:00:00Z", driver_id=i % 3) for i in range(9)]
    out = str(tmp_path / "out")
    dashboard.export_to_dashboard(spark, export(spark, str(tmp_path / "in"), rows), out=out)
    doc = dashboard.read_documents(spark, out).first()
    for name in ("bookings", "drivers", "vehicles"):
        flat = spark.read.parquet(f"{out}/sections/{name}").orderBy("rank").drop("rank", "owner_id").collect()
        assert flat == getattr(doc, name)
    points = spark.read.parquet(f"{out}/sections/earnings_series").filter("period = 'day'").orderBy("rank").select("date", "value").collect()
    assert points == doc.earnings.periods.day
    plan = dashboard_ops.booking_section(bookings.current(spark, str(tmp_path / "in")))._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_list" not in plan


def test_each_owner_has_one_file_in_a_section_table(spark, tmp_path):
    rows = [item(1, i, i, f"2026-01-{10 + i}T09:00:00Z", f"2026-01-{10 + i}T11:00:00Z", driver_id=i) for i in range(12)]
    root, out, joined = export(spark, str(tmp_path / "in"), rows), tmp_path / "out", "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(joined)
    spark.conf.set(joined, "false")  # as with large tables, where no task has all rows
    try:
        dashboard.export_to_dashboard(spark, root, out=str(out))
    finally:
        spark.conf.set(joined, before)
    for name in ("bookings", "drivers", "vehicles", "earnings_series", "occupancy_series"):
        assert len(list((out / "sections" / name).glob("owner_id=1/*.parquet"))) == 1
