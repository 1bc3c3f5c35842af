"""Calendar sync: render bookings as events and diff them against a landed calendar.

The diff is a two-way set difference on fingerprints, per owner. Inserts are
upcoming, non-cancelled bookings whose fingerprint no counted event carries;
deletes are counted events whose hash matches no upcoming booking of any
status -- cancelling a booking changes its fingerprint, which removes its event.
Both sides are anti joins on (owner, hash); the result is a change table with
deletes in phase 1 and inserts in phase 2.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetally.functions import times
from spacetally.functions.text import html_escape, or_default
from spacetally.sources.exports import is_cancelled

DEFAULT_TITLE = "Parking space booked"


def events_after(events: DataFrame, day: dt.date | str, tz: str = times.LONDON, ordered: bool = True) -> DataFrame:
    """Readable events ending after local midnight starting ``day``, in start order."""
    cut = times.midnight_literal(day, tz)
    rows = events.filter(F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("end") > cut)).select(
        "calendar_id", "event_id", "start", "end", "data_hash", "booking_id"
    )
    return rows.orderBy("start", "calendar_id", "event_id") if ordered else rows


def counted_events(events: DataFrame, as_of: dt.date | str, tz: str = times.LONDON) -> DataFrame:
    """Events a sync compares: ending after midnight of ``as_of``, with a non-empty hash, and
    only the last event (by start, updated, event_id) per owner and hash."""
    cut = times.midnight_literal(as_of, tz)
    rows = events.filter(F.col("end").isNotNull() & (F.col("end") > cut))
    rows = rows.filter(F.col("data_hash").isNotNull() & (F.col("data_hash") != ""))
    last = F.max_by(F.struct("event_id", "booking_id"), F.struct("start", "updated", "event_id"))
    return rows.groupBy(F.col("calendar_id").alias("owner_id"), "data_hash").agg(last.alias("e")).select(
        "owner_id", "data_hash", "e.event_id", "e.booking_id"
    )


def upcoming(bookings: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Current rows whose end date, as written, is on or after ``as_of`` (every status)."""
    return bookings.filter(times.text_date("end_date") >= F.lit(str(as_of)).cast("date"))


def sync_changes(
    bookings: DataFrame, owners: DataFrame, events: DataFrame, as_of: dt.date | str, tz: str = times.LONDON
) -> DataFrame:
    """Change table (action, phase, owner_id, booking_id, event_id, data_hash) bringing each
    owner's calendar in line with its upcoming bookings. ``bookings`` carry ``fingerprint``; ``owners``
    (owner_id) are those with an export. Other calendars are left alone."""
    up = upcoming(bookings, as_of).select("owner_id", "id", "status", F.col("fingerprint").alias("data_hash"))
    counted = counted_events(events, as_of, tz).join(owners, "owner_id", "left_semi")
    inserts = (
        up.filter(~is_cancelled("status"))
        .select("owner_id", "data_hash", "id")
        .distinct()
        .join(counted, ["owner_id", "data_hash"], "left_anti")
        .select(
            F.lit("insert").alias("action"), F.lit(2).alias("phase"), "owner_id",
            F.col("id").alias("booking_id"), F.lit(None).cast("string").alias("event_id"), "data_hash",
        )
    )
    deletes = (
        counted.filter(F.col("event_id").isNotNull())
        .join(up.select("owner_id", "data_hash"), ["owner_id", "data_hash"], "left_anti")
        .select(
            F.lit("delete").alias("action"), F.lit(1).alias("phase"), "owner_id",
            F.col("booking_id").try_cast("long").alias("booking_id"), "event_id", "data_hash",
        )
    )
    return deletes.unionByName(inserts)


def _paragraph(label: str, value) -> F.Column:
    return F.concat(F.lit(f"<p><strong>{label}:</strong> "), value, F.lit("</p>"))


def calendar_event_export(
    bookings: DataFrame, tz: str = times.LONDON, title: str = DEFAULT_TITLE, keep: Sequence[str] = ()
) -> DataFrame:
    """Each row as a calendar event: title, nine HTML paragraphs of details, start and end
    text with the zone, booking id and fingerprint. Values are HTML-escaped. Columns in ``keep`` stay."""
    def esc(c):
        return html_escape(F.coalesce(c, F.lit("")))

    def local_text(ts: str):
        return F.coalesce(times.clock_text(times.local_clock(ts, tz), "yyyy-MM-dd HH:mm"), F.lit(""))

    v = "vehicle.data"
    vehicle = F.concat(
        esc(or_default(F.col(f"{v}.registration"), "N/A")), F.lit(" - "),
        esc(or_default(F.col(f"{v}.make"), "N/A")), F.lit(" "),
        esc(F.col(f"{v}.model")), F.lit(" ("),
        esc(or_default(F.col(f"{v}.colour"), "N/A")), F.lit(")"),
    )
    description = F.concat(
        _paragraph("Booking ID", esc(F.col("id").cast("string"))),
        _paragraph("Driver", esc(F.col("driver.data.name"))),
        _paragraph("Email", esc(F.col("driver.data.email"))),
        _paragraph("Phone", esc(or_default(F.col("driver.data.phone_number"), "N/A"))),
        _paragraph("Vehicle", vehicle),
        _paragraph("Start", local_text("start")),
        _paragraph("End", local_text("end")),
        _paragraph("Paid", esc(F.col("driver_price.data.formatted"))),
        _paragraph("Earnings", esc(F.col("space_owner_earnings.data.formatted"))),
    )
    return bookings.select(
        "snapshot_id", "pos", F.col("id").alias("booking_id"),
        or_default(F.col(f"{v}.registration"), title).alias("summary"),
        description.alias("description"),
        F.col("start_date").alias("start_text"),
        F.col("end_date").alias("end_text"),
        F.lit(tz).alias("time_zone"),
        F.col("fingerprint").alias("data_hash"), *keep,
    )


def apply_changes(
    landed: DataFrame, changes: DataFrame, bookings: DataFrame, at: dt.datetime, tz: str = times.LONDON
) -> tuple[DataFrame, DataFrame]:
    """Apply a change table to landed calendars: all deletes, then the inserts.

    A delete removes every event of that calendar with that id. An insert adds one event per owner and fingerprint,
    with the exported title and details, booking id and fingerprint, updated ``at``; its event id is null until the
    calendar gives one. A booking without a readable start and end can't be inserted; the others still are.

    Returns the calendars with a column ``inserted``, and the outcome of every change: the change table with ``ok``
    and ``error``.
    """
    deletes = changes.filter(F.col("action") == "delete")
    kept = landed.join(deletes.select(F.col("owner_id").alias("calendar_id"), "event_id"), ["calendar_id", "event_id"], "left_anti")
    wanted = changes.filter(F.col("action") == "insert")
    exported = calendar_event_export(bookings, tz, keep=("owner_id", "start", "end"))
    rows = exported.groupBy("owner_id", "data_hash").agg(F.max_by(F.struct("*"), F.struct("snapshot_id", "pos")).alias("event"))
    tried = wanted.join(rows, ["owner_id", "data_hash"], "left")
    ok = F.col("event.start").isNotNull() & F.col("event.end").isNotNull()
    when = lambda text: F.struct(F.col(f"event.{text}").alias("date_time"), F.col("event.time_zone").alias("time_zone"))
    private = F.create_map(F.lit("booking_id"), F.col("event.booking_id").cast("string"), F.lit("data_hash"), F.col("data_hash"))
    added = tried.filter(ok).select(
        F.lit(None).cast("string").alias("event_id"), F.col("owner_id").alias("calendar_id"), "event.summary", "event.description",
        when("start_text").alias("start"), when("end_text").alias("end"),
        F.struct(private.alias("private")).alias("extended_properties"), F.lit(at).alias("updated"),
    )
    calendars = kept.withColumn("inserted", F.lit(False)).unionByName(added.withColumn("inserted", F.lit(True)))
    outcome = deletes.select(*changes.columns, F.lit(True).alias("ok")).unionByName(tried.select(*changes.columns, ok.alias("ok")))
    return calendars, outcome.withColumn("error", F.when(~F.col("ok"), "start or end is missing or unreadable"))
