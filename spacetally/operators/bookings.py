"""Row-level booking operators: the status split, display rows, searches, vehicle lookup,
upcoming selection and calendar-feed rows. Inputs are current bookings as built by
:func:`spacetally.sources.exports.current_bookings`."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spacetally.functions import times
from spacetally.operators.ranking import bucketed_rank
from spacetally.sources.exports import is_cancelled, readable



def filter_status(bookings: DataFrame) -> DataFrame:
    """Every current row marked active (status not exactly 'cancelled') or not."""
    return bookings.select("owner_id", "snapshot_id", "pos", "id", "status", "active")


def make_model(vehicle: str = "vehicle.data") -> Column:
    """Non-empty make and model joined by one space; '' when neither."""
    make = F.nullif(F.col(f"{vehicle}.make"), F.lit(""))
    model = F.nullif(F.col(f"{vehicle}.model"), F.lit(""))
    return F.concat_ws(" ", make, model)


def booking_rows(bookings: DataFrame) -> DataFrame:
    """Display rows of the bookings list, cancelled included, ranked per owner by start then pos.

    Rows whose start or end is unreadable are left out. The rank is exact and
    computed with day buckets (see :mod:`spacetally.operators.ranking`).
    """
    rows = readable(bookings).select(
        "owner_id", "snapshot_id", "pos", "id", "start", "end", "status", "title", "booking_type",
        F.col("driver.data.id").alias("driver_id"),
        F.col("vehicle.data.id").alias("vehicle_id"),
        F.col("driver.data.name").alias("driver_name"),
        F.col("driver.data.email").alias("driver_email"),
        F.col("driver.data.phone_number").alias("driver_phone"),
        F.col("vehicle.data.registration").alias("registration"),
        make_model().alias("vehicle"),
        F.col("vehicle.data.colour").alias("vehicle_colour"),
        "earnings", "paid",
    )
    utc_day = F.floor(F.unix_micros("start") / F.lit(86_400_000_000))
    return bucketed_rank(rows, ["owner_id"], [F.col("start"), F.col("pos")], utc_day)


def _contains(haystack: Column, q: str) -> Column:
    """Case-insensitive literal substring test ('%' and '_' are plain characters)."""
    return F.instr(F.lower(haystack), F.lit(q.lower())) > 0 if q else F.lit(True)


def search_bookings(bookings: DataFrame, q: str, include_cancelled: bool = False) -> DataFrame:
    """Rows whose driver name, registration or vehicle contains ``q``, ignoring case."""
    text = F.concat_ws(
        " ",
        F.coalesce(F.col("driver.data.name"), F.lit("")),
        F.coalesce(F.col("vehicle.data.registration"), F.lit("")),
        make_model(),
    )
    rows = bookings if include_cancelled else bookings.filter(~is_cancelled("status"))
    return rows.filter(_contains(text, q)).select("owner_id", "snapshot_id", "pos", "id")


def last_row_struct(value: Column, pos: str = "pos") -> Column:
    """The value of the row with the greatest ``pos`` (the last row in export order)."""
    return F.max_by(value, F.col(pos))


def driver_directory(bookings: DataFrame) -> DataFrame:
    """One row per (owner, top-level driver_id): profile of the last row, registrations used."""
    return bookings.groupBy("owner_id", "driver_id").agg(
        last_row_struct(F.col("driver.data")).alias("profile"),
        F.array_sort(F.collect_set("vehicle.data.registration")).alias("registrations"),
        F.min("pos").alias("first_pos"),
    )


def search_drivers(bookings: DataFrame, q: str) -> DataFrame:
    """Drivers whose name, e-mail or comma-joined registrations contain ``q``, ignoring case."""
    d = driver_directory(bookings)
    text = F.concat_ws(
        " ",
        F.coalesce(F.col("profile.name"), F.lit("")),
        F.coalesce(F.col("profile.email"), F.lit("")),
        F.array_join("registrations", ","),
    )
    return d.filter(_contains(text, q)).select("owner_id", "driver_id")


def row_json(df: DataFrame) -> Column:
    """A row as JSON text with explicit nulls (keys and ``null`` are searchable)."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})


def search_rows(df: DataFrame, q: str, keys: Iterable[str]) -> DataFrame:
    """Rows of any table whose whole JSON text contains ``q``, ignoring case; returns ``keys``
    and the matched JSON text."""
    return df.select(*keys, row_json(df).alias("json")).filter(_contains(F.col("json"), q))


def upcoming_bookings(bookings: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Rows whose end date, as written in its own offset, is on or after ``as_of``; every status."""
    end_day = times.text_date("end_date")
    return bookings.filter(end_day >= F.lit(str(as_of)).cast("date")).select(
        "owner_id", "snapshot_id", "pos", "id", "status", "end_date"
    )


def driver_bookings(bookings: DataFrame, drivers: DataFrame) -> DataFrame:
    """All rows, every status, of the selected ``drivers`` (columns owner_id, driver_id)."""
    chosen = drivers.select("owner_id", "driver_id")
    return bookings.join(chosen, ["owner_id", "driver_id"], "left_semi").select(
        "owner_id", "driver_id", "snapshot_id", "pos", "id", "status"
    )


def vehicle_records(bookings: DataFrame) -> DataFrame:
    """Per owner and top-level vehicle_id: vehicle.data of its last row, and its first pos."""
    return bookings.groupBy("owner_id", "vehicle_id").agg(
        last_row_struct(F.col("vehicle.data")).alias("record"),
        F.max("pos").alias("last_pos"),
        F.min("pos").alias("first_pos"),
    )


def booking_vehicles(bookings: DataFrame) -> DataFrame:
    """Each row with the owner's current record of its vehicle.

    The record is looked up by the nested ``vehicle.data.id``; when several
    records carry that id, the one from the latest row wins. Colour falls back
    to the row's own copy; make and model fall back only when nothing matches.
    """
    records = vehicle_records(bookings)
    by_nested = (
        records.filter(F.col("record.id").isNotNull())
        .groupBy(F.col("owner_id").alias("record_owner"), F.col("record.id").alias("nested_id"))
        .agg(F.max_by("record", "last_pos").alias("record"))
    )
    rows = bookings.select("owner_id", "snapshot_id", "pos", "id", F.col("vehicle.data").alias("own"))
    joined = rows.join(
        by_nested, (F.col("owner_id") == F.col("record_owner")) & (F.col("own.id") == F.col("nested_id")), "left"
    )
    matched = F.col("nested_id").isNotNull()
    own_mm = F.concat_ws(" ", F.nullif(F.col("own.make"), F.lit("")), F.nullif(F.col("own.model"), F.lit("")))
    rec_mm = F.concat_ws(" ", F.nullif(F.col("record.make"), F.lit("")), F.nullif(F.col("record.model"), F.lit("")))
    return joined.select(
        "owner_id", "snapshot_id", "pos", "id",
        matched.alias("matched"),
        F.coalesce(F.col("record.colour"), F.col("own.colour")).alias("colour"),
        F.when(matched, rec_mm).otherwise(own_mm).alias("make_model"),
    )


def vehicles(bookings: DataFrame) -> DataFrame:
    """One row per (owner, vehicle_id) from its last row, ranked by registration then first pos.

    Registration order is code-point order with nulls first.
    """
    recs = vehicle_records(bookings)
    order = [F.col("record.registration").asc_nulls_first(), F.col("first_pos")]
    # Plates share a bucket by their first two characters; prefix order agrees with full
    # code-point order. '0' marks a null plate and '1' prefixes the rest, so nulls come first.
    prefix = F.concat(F.lit("1"), F.substring("record.registration", 1, 2))
    ranked = bucketed_rank(recs, ["owner_id"], order, F.coalesce(prefix, F.lit("0")))
    return ranked.select(
        "owner_id", "vehicle_id",
        F.col("record.id").alias("id"),
        F.col("record.registration").alias("registration"),
        F.col("record.make").alias("make"),
        F.col("record.model").alias("model"),
        F.col("record.colour").alias("colour"),
        F.col("record.is_primary").alias("primary"),
        F.col("record.auto_pay").alias("auto_pay"),
        "rank",
    )


def month_events(bookings: DataFrame, tz: str = times.LONDON) -> DataFrame:
    """Month-calendar feed: title 'REG · NAME', cancelled flag, and whether the stay sits in one
    local day (start's date equals the date of end minus one millisecond)."""
    rows = readable(bookings)
    end_less = F.timestamp_micros(F.unix_micros("end") - F.lit(1000))
    return rows.select(
        "snapshot_id", "pos", "id", "start", "end",
        F.concat(
            F.coalesce(F.col("vehicle.data.registration"), F.lit("")),
            F.lit(" · "),
            F.coalesce(F.col("driver.data.name"), F.lit("")),
        ).alias("title"),
        is_cancelled("status").alias("cancelled"),
        (times.local_date("start", tz) == times.local_date(end_less, tz)).alias("single_day"),
    )


def time_columns(bookings: DataFrame, tz: str = times.LONDON) -> DataFrame:
    """Local calendar columns, period keys, tax-year start and elapsed hours of each readable row."""
    rows = readable(bookings).withColumn("_clock", times.local_clock("start", tz))
    day = F.col("_clock").cast("date")
    return rows.select(
        "snapshot_id", "pos", "id",
        day.alias("local_day"),
        times.minute_of_day(F.col("_clock")).alias("minute_of_day"),
        times.weekday_name(day).alias("weekday"),
        F.hour("_clock").alias("hour"),
        times.period_start(day, "week").alias("week_start"),
        times.period_start(day, "month").alias("month_start"),
        times.period_start(day, "quarter").alias("quarter_start"),
        times.period_start(day, "year").alias("year_start"),
        times.tax_year_start(day).alias("tax_year_start"),
        times.elapsed_hours("start", "end").alias("hours"),
    )
