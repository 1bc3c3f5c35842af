"""Dashboard sections and documents.

Each section is a flat table keyed by ``owner_id`` and, where its order counts, ``rank``. A display document
(version 2) is the text of all sections of one owner, made as fragments with a place in the text, so that
neither an owner's bookings nor a whole document ever has to fit into one row while it is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spacetally.functions import times
from spacetally.operators import bookings as bops
from spacetally.operators import drivers, earnings, occupancy
from spacetally.session import dealt

SCHEMA_VERSION = 2
OWNER = ["owner_id"]
#: Days whose points share a piece of text at most.
RUN_DAYS = 500

POINTS = "array<struct<date:string,value:double>>"
ROLLING = "array<struct<date:string,`7`:double,`14`:double,`30`:double,`90`:double>>"
#: Version-2 documents as Spark reads them.
DOCUMENT_SCHEMA = f"""
schemaVersion int, fetchedAt string, generatedAt string,
summary struct<bookings:bigint,cancelled:bigint,drivers:bigint>,
bookings array<struct<id:bigint,start:string,end:string,status:string,title:string,bookingType:string,driverId:bigint,
  driverName:string,driverEmail:string,driverPhone:string,vehicleId:bigint,registration:string,vehicle:string,
  vehicleColour:string,earnings:double,paid:double>>,
earnings struct<total:double,taxYear:double,bookings:bigint,
  periods:struct<day:{POINTS},week:{POINTS},month:{POINTS},quarter:{POINTS},year:{POINTS}>>,
occupancy struct<windows:array<int>,minutes:{ROLLING},days:{ROLLING}>,
drivers array<struct<id:bigint,name:string,email:string,phone:string,company:string,profilePhoto:string,registeredAt:string,
  bookings:bigint,cancelled:bigint,earnings:double,paid:double,averageHours:double,longestHours:double,
  firstBooking:string,lastBooking:string,vehicles:array<string>>>,
driverHighlights struct<repeatRate:double,returningRevenueShare:double,topThreeRevenueShare:double,newThisTaxYear:bigint,
  busiestWeekday:string,busiestHour:string,longestStay:struct<driver:string,hours:double,date:string>>,
vehicles array<struct<id:bigint,registration:string,make:string,model:string,colour:string,primary:boolean,autoPay:boolean>>
"""


def booking_section(cur: DataFrame) -> DataFrame:
    """Every current booking as the bookings list shows it."""
    return bops.booking_rows(cur).select(
        *OWNER, "rank", "id", times.iso_text("start").alias("start"), times.iso_text("end").alias("end"), "status", "title",
        F.col("booking_type").alias("bookingType"), F.col("driver_id").alias("driverId"),
        F.col("driver_name").alias("driverName"), F.col("driver_email").alias("driverEmail"),
        F.col("driver_phone").alias("driverPhone"), F.col("vehicle_id").alias("vehicleId"), "registration", "vehicle",
        F.col("vehicle_colour").alias("vehicleColour"), "earnings", "paid",
    )


def driver_section(cur: DataFrame) -> DataFrame:
    """Every driver with profile and statistics, in leaderboard order."""
    board = drivers.driver_leaderboard(cur).select(*OWNER, "driver_id", "rank")
    stats = drivers.driver_stats(cur)
    prof = drivers.driver_profiles(cur)
    return board.join(prof, [*OWNER, "driver_id"], "left").join(stats, [*OWNER, "driver_id"], "left").select(
        *OWNER, "rank", F.col("driver_id").alias("id"), "name", "email", "phone", "company", F.col("profile_photo").alias("profilePhoto"),
        F.col("registered_at").alias("registeredAt"), F.coalesce("bookings", F.lit(0)).alias("bookings"),
        F.coalesce("cancelled", F.lit(0)).alias("cancelled"), F.col("earnings").cast("double").alias("earnings"),
        F.col("paid").cast("double").alias("paid"), F.col("average_hours").alias("averageHours"),
        F.col("longest_hours").alias("longestHours"), times.iso_text("first_start").alias("firstBooking"),
        times.iso_text("last_start").alias("lastBooking"), "vehicles",
    )


def vehicle_section(cur: DataFrame) -> DataFrame:
    """Every vehicle, ordered by plate."""
    fields = ["id", "registration", "make", "model", "colour", "primary", F.col("auto_pay").alias("autoPay")]
    return bops.vehicles(cur).select(*OWNER, "rank", *fields)


def earnings_points(cur: DataFrame) -> DataFrame:
    """Points of the five earnings series: period, rank (by date), date, value."""
    return earnings.earnings_by_period(cur).select(
        *OWNER, "period", F.unix_date("period_start").alias("rank"), F.col("period_start").cast("string").alias("date"), F.col("value").cast("double").alias("value")
    )


def occupancy_runs(cur: DataFrame) -> DataFrame:
    """Both rolling series, with an owner's spaces pooled as one: signal, day, until and a mean for each window, which holds on all those days."""
    steady = occupancy.steady_days(cur, OWNER)
    segs = occupancy.day_segments(cur, keys=OWNER, steady=False)
    daily = occupancy.daily_occupancy(occupancy.date_spine(cur, OWNER, without=steady), occupancy.merge_intervals(segs, OWNER), OWNER)
    means = [F.col(f"w{n}").alias(str(n)) for n in occupancy.WINDOWS]
    others = occupancy.rolling_occupancy(daily, OWNER).select(*OWNER, "signal", "day", F.col("day").alias("until"), *means)
    starts = F.explode(F.sequence("day", "until", F.make_interval(days=F.lit(RUN_DAYS)))).alias("day")
    runs = steady.select(*OWNER, starts, "until").select(*OWNER, "day", F.least("until", F.date_add("day", RUN_DAYS - 1)).alias("until"))
    full = [F.lit(1.0).alias(str(n)) for n in occupancy.WINDOWS]
    return others.unionByName(runs.select(*OWNER, F.explode(F.array(F.lit("minutes"), F.lit("days"))).alias("signal"), "day", "until", *full))


def occupancy_points(runs: DataFrame) -> DataFrame:
    """The points of ``occupancy_runs``: signal, rank (by date), date and a mean for each window."""
    means = [f"`{n}`" for n in occupancy.WINDOWS]
    days = runs.select(*OWNER, "signal", F.explode(F.sequence("day", "until")).alias("day"), *means)
    return days.select(*OWNER, "signal", F.unix_date("day").alias("rank"), F.col("day").cast("string").alias("date"), *means)


def highlights(cur: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One record per owner with active bookings."""
    return drivers.driver_highlights(cur, as_of).select(
        *OWNER,
        F.struct(
            F.col("repeat_rate").alias("repeatRate"), F.col("returning_revenue_share").alias("returningRevenueShare"),
            F.col("top_three_revenue_share").alias("topThreeRevenueShare"), F.col("new_drivers").alias("newThisTaxYear"),
            F.col("weekday").alias("busiestWeekday"), F.col("hour").alias("busiestHour"),
            F.struct(
                F.col("longest_driver").alias("driver"), F.col("longest_hours").alias("hours"),
                F.col("longest_date").cast("string").alias("date"),
            ).alias("longestStay"),
        ).alias("highlights"),
    )


def sections(cur: DataFrame) -> dict[str, DataFrame]:
    """All lists of a document as flat tables, the rolling series in runs of days."""
    return {
        "bookings": booking_section(cur),
        "drivers": driver_section(cur),
        "vehicles": vehicle_section(cur),
        "earnings_series": earnings_points(cur),
        "occupancy_series": occupancy_runs(cur),
    }


def _json(*fields: Column | str) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _opened(*fields: Column | str) -> Column:
    """A JSON object to which more members are added."""
    return F.regexp_replace(_json(*fields), r"\}$", ",")


def _frames(latest: DataFrame, cur: DataFrame, as_of: dt.date | str, generated_at: str) -> DataFrame:
    """The text between the lists of a document: one row per owner and place."""
    owners = latest.select(*OWNER)
    summary = earnings.summary(owners, cur).select(*OWNER, F.struct("bookings", "cancelled", "drivers").alias("summary"))
    totals = earnings.earnings_totals(owners, cur, as_of)
    one = latest.select(*OWNER, "fetched_at").join(summary, OWNER, "left").join(totals, OWNER, "left").join(highlights(cur, as_of), OWNER, "left")
    start = _opened(F.lit(SCHEMA_VERSION).alias("schemaVersion"), times.iso_text("fetched_at").alias("fetchedAt"), F.lit(generated_at).alias("generatedAt"), "summary")
    money = _opened(F.col("total").cast("double").alias("total"), F.col("tax_year").cast("double").alias("taxYear"), "bookings")
    first, *others = times.PERIODS
    texts = [
        F.concat(start, F.lit('"bookings":[')),
        F.concat(F.lit('],"earnings":'), money, F.lit(f'"periods":{{"{first}":[')),
        *(F.lit(f'],"{period}":[') for period in others),
        F.lit(f']}}}},"occupancy":{{"windows":[{",".join(map(str, occupancy.WINDOWS))}],"minutes":['),
        F.lit('],"days":['),
        F.lit(']},"drivers":['),
        F.concat(F.lit('],"driverHighlights":'), F.coalesce(F.to_json("highlights", {"ignoreNullFields": "false"}), F.lit("{}")), F.lit(',"vehicles":[')),
        F.lit("]}"),
    ]
    return one.select(*OWNER, F.posexplode(F.array(*texts)).alias("place", "text")).select(*OWNER, (2 * F.col("place")).alias("place"), F.lit(0).alias("rank"), "text")


def fragments(
    latest: DataFrame, cur: DataFrame, as_of: dt.date | str, generated_at: str, lists: dict[str, DataFrame] | None = None
) -> DataFrame:
    """The version-2 document of every owner in ``latest`` (owner_id, fetched_at), in pieces.

    Columns owner_id, place, rank, text, day and until: an owner's texts in order of place and rank are its document. Where there is a ``day``, the text
    is what follows the date in every point from that day to ``until``. Owners whose newest export is empty still get one: zero summary, empty lists and no highlights (an empty record). ``lists`` are the ``sections`` of ``cur`` if they are stored already.
    """
    series = list(times.PERIODS)
    place_of = lambda names, column, first: F.array_position(F.array(*map(F.lit, names)), F.col(column)) * 2 + (first - 2)

    def elements(section: DataFrame, place: Column) -> DataFrame:
        fields = [F.col(f"`{c}`") for c in section.columns if c not in (*OWNER, "rank", "period")]
        return section.select(*OWNER, place.cast("int").alias("place"), F.col("rank").cast("int").alias("rank"), _json(*fields).alias("text"))

    after = 3 + 2 * len(series)
    lists = lists or sections(cur)
    signal = place_of(["minutes", "days"], "signal", after).cast("int")
    means = [F.col(f"`{n}`") for n in occupancy.WINDOWS]
    parts = [
        elements(lists["bookings"], F.lit(1)),
        elements(lists["earnings_series"], place_of(series, "period", 3)),
        lists["occupancy_series"].select(*OWNER, signal.alias("place"), F.unix_date("day").alias("rank"), F.substring(_json(*means), 2, 1_000).alias("text"), "day", "until"),
        elements(lists["drivers"], F.lit(after + 4)),
        elements(lists["vehicles"], F.lit(after + 6)),
    ]
    found = _frames(latest, cur, as_of, generated_at)
    for part in parts:
        found = found.unionByName(part, allowMissingColumns=True)
    return found


def joined_text(pieces: DataFrame) -> DataFrame:
    """Fragments sorted into their documents' order, with commas between the elements of a list; one owner's follow each other."""
    order = Window.partitionBy(*OWNER).orderBy("place", "rank")
    comma = F.when(F.lag("place").over(order) == F.col("place"), F.lit(",")).otherwise("")
    before, after = F.lit('{"date":"'), F.concat(F.lit('",'), "text")
    dates = F.sequence("day", "until").cast("array<string>")
    points = F.concat(before, F.call_function("array_join", dates, F.concat(after, F.lit(","), before)), after)
    return dealt(pieces, *OWNER).select(*OWNER, "place", "rank", F.concat(comma, F.when(F.col("day").isNull(), F.col("text")).otherwise(points)).alias("value"))
