"""Dashboard export: newest export per owner -> validated sections -> one document per owner.

Layout under the output folder:

* ``sections/<name>`` -- each section as a flat table partitioned by owner
  (the form to use for very large owners);
* ``documents`` -- one JSON document per owner (``owner_id=<id>/part-*.txt``),
  nulls written out, no-highlights written as ``{}``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetally.functions import times
from spacetally.operators import dashboard, validate
from spacetally.plans import defaults
from spacetally.session import run_dir, stored
from spacetally.sources import exports
from spacetally.sources.tables import Tables


#: What no section shows or reckons with.
UNUSED = ("item_owner_id", "type", "timezone", "photos", "infinite", "auto_pay", "ev_charging", "driver_price", "space_owner_earnings", "end_text")


def dashboard_inputs(
    spark: SparkSession, snapshots: DataFrame, items: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(newest export per owner, its current bookings, violations of its items).

    Every section leaves out only what it can't read itself, as the flat reports do, so a booking
    without a title still counts. The current rows feed every section, so they are stored once in the
    shared folder, and each reads its own columns only.
    """
    latest = exports.latest_exports(snapshots)
    chosen = items.join(latest.select("snapshot_id"), "snapshot_id", "left_semi")
    found = validate.violations(chosen)
    if strict:
        validate.require_valid(found)
    return latest, stored(spark, exports.current_bookings(snapshots, chosen).drop(*UNUSED)), found


def _inputs(spark: SparkSession, root: str, strict: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = Tables(spark, root)
    return dashboard_inputs(spark, t.snapshots, t.booking_items, strict)


def generated_at(as_of: dt.date | str) -> str:
    return f"{as_of}T00:00:00+00:00"


def write_documents(pieces: DataFrame, out: str) -> None:
    """One text file per owner. A task writes its owners' fragments one after the other with a space between, sorted on disk if need be."""
    (
        dashboard.joined_text(pieces).sortWithinPartitions("owner_id", "place", "rank").select("owner_id", "value")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("lineSep", " ").partitionBy("owner_id").text(f"{out}/documents")
    )


def read_all(spark: SparkSession, path: str) -> DataFrame:
    """Everything under ``documents``, readable or not: the members of ``DOCUMENT_SCHEMA``, owner_id (from the
    folder), file and unreadable (the text where it isn't such a document)."""
    body = f"{dashboard.DOCUMENT_SCHEMA}, unreadable string, owner_id bigint"
    reader = spark.read.schema(body).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "unreadable")
    return reader.json(f"{path}/documents").withColumn("file", F.col("_metadata.file_path"))


def read_documents(spark: SparkSession, path: str, listed: DataFrame | None = None) -> DataFrame:
    """Published documents, one row per owner. Those of another version and unreadable ones are left out; ``rejected_documents`` lists them."""
    good = F.col("unreadable").isNull() & F.coalesce(F.col("schemaVersion") == dashboard.SCHEMA_VERSION, F.lit(False))
    known = F.when(F.to_json("driverHighlights") != "{}", F.col("driverHighlights"))
    found = (listed or read_all(spark, path)).filter(good).drop("unreadable", "file").withColumn("driverHighlights", known)
    return found.select("owner_id", *[c for c in found.columns if c != "owner_id"])


def rejected_documents(spark: SparkSession, path: str, listed: DataFrame | None = None) -> DataFrame:
    """Documents that ``read_documents`` leaves out: owner_id, file, reason and the start of the unreadable text."""
    reason = F.when(F.col("unreadable").isNotNull(), F.lit("unreadable")).when(F.col("schemaVersion").isNull(), F.lit("no version")).when(
        F.col("schemaVersion") != dashboard.SCHEMA_VERSION, F.concat(F.lit("version "), F.col("schemaVersion").cast("string"))
    )
    found = (listed or read_all(spark, path)).select("owner_id", "file", reason.alias("reason"), F.left("unreadable", F.lit(200)).alias("text"))
    return found.filter(F.col("reason").isNotNull())


def _documents(spark: SparkSession, root: str, out: str, as_of: dt.date, strict: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    latest, cur, found = _inputs(spark, root, strict)
    write_documents(dashboard.fragments(latest, cur, as_of, generated_at(as_of)), out)
    return latest, cur, found


def build_dashboard(
    spark: SparkSession, root: str, as_of: dt.date = defaults.AS_OF, strict: bool = False, out: str | None = None
) -> DataFrame:
    """Write the version-2 dashboard document of every owner and return them, one row per owner."""
    path = out or run_dir(spark, "dashboards")
    _documents(spark, root, path, as_of, strict)
    return read_documents(spark, path)


def export_to_dashboard(
    spark: SparkSession, root: str, out: str | None = None, as_of: dt.date = defaults.AS_OF, strict: bool = False
) -> DataFrame:
    """Validate each owner's newest export, compute every section, write the section tables
    and one document per owner; return a manifest per owner (rows, violations, path)."""
    path = out or run_dir(spark, "dashboards")
    latest, cur, found = _inputs(spark, root, strict)
    # Each section is computed once, for the documents and its table. An owner's rows meet before they are written, else every task
    # would write a file for every owner.
    lists = {name: stored(spark, rows) for name, rows in dashboard.sections(cur).items()}
    write_documents(dashboard.fragments(latest, cur, as_of, generated_at(as_of), lists), path)
    for name, rows in (lists | {"occupancy_series": dashboard.occupancy_points(lists["occupancy_series"])}).items():
        writer = rows.hint("rebalance", "owner_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("owner_id").parquet(f"{path}/sections/{name}")
    invalid = found.select("snapshot_id", "pos").distinct().groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("invalid"))
    written = cur.groupBy("owner_id").agg(F.count_if(F.col("start").isNotNull() & F.col("end").isNotNull()).alias("bookings"))
    return latest.select("owner_id", "snapshot_id").join(invalid, "snapshot_id", "left").join(written, "owner_id", "left").select(
        "owner_id", "snapshot_id",
        F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"),
        F.coalesce("invalid", F.lit(0)).cast("long").alias("invalid"),
        F.lit(f"{path}/documents").alias("path"),
    )


def read_sections(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Every section of the published documents as its own table keyed by owner_id, and the rejected documents."""
    listed = read_all(spark, path)  # finding every owner's file takes long, so it is done once
    docs = read_documents(spark, path, listed)
    series = F.array(*(F.struct(F.lit(p).alias("period"), F.col(f"earnings.periods.{p}").alias("points")) for p in times.PERIODS))
    return {
        "summary": docs.select("owner_id", "summary.*"),
        "bookings": docs.select("owner_id", F.inline("bookings")),
        "earnings": docs.select("owner_id", "earnings.total", "earnings.taxYear", "earnings.bookings"),
        "earnings_series": docs.select("owner_id", F.explode(series).alias("s")).select("owner_id", "s.period", F.inline("s.points")).select(
            "owner_id", "period", F.to_date("date").alias("date"), F.col("value").cast("decimal(20,2)").alias("value")
        ),
        "drivers": docs.select("owner_id", F.inline("drivers")),
        "vehicles": docs.select("owner_id", F.inline("vehicles")),
        "occupancy_minutes": docs.select("owner_id", F.inline("occupancy.minutes")),
        "occupancy_days": docs.select("owner_id", F.inline("occupancy.days")),
        "highlights": docs.filter(F.col("driverHighlights").isNotNull()).select("owner_id", "driverHighlights.*"),
        "rejected": rejected_documents(spark, path, listed),
    }


def _publish(spark: SparkSession, root: str, as_of: dt.date) -> dict[str, DataFrame]:
    """Write every owner's document to a new folder and read the documents back as section tables."""
    path = run_dir(spark, "dashboards")
    _documents(spark, root, path, as_of)
    return read_sections(spark, path)


def read_dashboard(spark: SparkSession, root: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """Publish dashboards, then load the documents back as the bookings section
    table (owner_id plus the display booking fields), rejecting documents of other versions."""
    return _publish(spark, root, as_of)["bookings"]


def published_earnings(spark: SparkSession, root: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """Publish dashboards, then read the earnings series of all documents back: owner_id, period, date, value."""
    return _publish(spark, root, as_of)["earnings_series"]
