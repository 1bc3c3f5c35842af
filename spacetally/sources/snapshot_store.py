"""Landing fetch runs as booking exports: an archive of every run, and the latest copy of each owner.

Both lie in one store (see :mod:`spacetally.sources.versioned`) and change in one step:

* the archive gets two new folders with every landing, the runs' items and their headers (fetch_id, owner_id, fetched_at, total).
  Nothing there is ever rewritten; a run that lands again replaces its own former copy for readers;
* the latest copies, items and headers alike, lie in buckets of owners. A landing rewrites only the buckets of owners whose newest run
  (greatest fetched_at, then fetch_id) has changed.

Every copy carries its run's fetch time and item count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetally.session import staged
from spacetally.sources import versioned

RUNS = "fetch_id bigint, owner_id bigint, fetched_at timestamp, total bigint, landing int"
ITEMS = "fetch_id bigint, owner_id bigint, fetched_at timestamp, total bigint, pos bigint, id bigint, status string, item string, landing int"
SET_ASIDE = (
    "fetch_id bigint, owner_id bigint, fetched_at timestamp, pages bigint, missing bigint, unusable bigint, items bigint, declared bigint, "
    "complete boolean, reason string"
)
RUN = ("fetch_id", "owner_id", "fetched_at", "total")
COPY = ("fetch_id", "landing")


def _archived_runs(spark: SparkSession, store: str, state: versioned.Manifest) -> DataFrame:
    runs = versioned.read(spark, store, state, "archive_runs", RUNS)
    return runs.groupBy("fetch_id").agg(F.max_by(F.struct(*RUN, "landing"), "landing").alias("r")).select("r.*")


def read_runs(spark: SparkSession, store: str, which: str = "archive") -> DataFrame:
    """Run headers of the ``archive``, or of the ``latest`` run of each owner."""
    state = versioned.current(spark, store)
    runs = _archived_runs(spark, store, state) if which == "archive" else versioned.read(spark, store, state, "latest_runs", RUNS)
    return runs.select(*RUN)


def read_items(spark: SparkSession, store: str, which: str = "archive") -> DataFrame:
    """Items of these runs."""
    state = versioned.current(spark, store)
    if which == "latest":
        return versioned.read(spark, store, state, "latest_items", ITEMS).drop("landing")
    copies = _archived_runs(spark, store, state).select(*COPY)
    return versioned.read(spark, store, state, "archive_items", ITEMS).join(copies, list(COPY), "left_semi").drop("landing")


def write_runs(spark: SparkSession, store: str, pages: DataFrame, items: DataFrame, runs_of) -> DataFrame:
    """Land fetch runs: first the items (the columns of ``ITEMS`` but for landing), then the headers that
    ``runs_of(pages, items)`` computes from the items just written, so page bodies are parsed once.
    Returns the headers landed by this call, with any further columns of ``runs_of``."""
    before = versioned.current(spark, store)
    run, number = versioned.new_run(before), before.version + 1
    columns = [f.split()[0] for f in ITEMS.split(", ")]
    items.withColumn("landing", F.lit(number)).select(*columns).write.parquet(f"{store}/{run}/archive_items")
    landed = spark.read.schema(ITEMS).parquet(f"{store}/{run}/archive_items")
    runs_of(pages, landed).withColumn("landing", F.lit(number)).write.parquet(f"{store}/{run}/archive_runs")
    archive = {name: before.folders.get(name, {}) | {str(number): f"{run}/{name}"} for name in ("archive_items", "archive_runs")}
    state = before._replace(folders=before.folders | archive)  # as it will be

    newest = _archived_runs(spark, store, state).groupBy("owner_id").agg(F.max_by(F.struct(*RUN, "landing"), F.struct("fetched_at", "fetch_id")).alias("r")).select("r.*")
    shown = versioned.read(spark, store, before, "latest_runs", RUNS)
    changed = staged(spark, newest.join(shown.select(*COPY), list(COPY), "left_anti"))
    touched = versioned.buckets_of(changed, "owner_id")
    landings = [str(r[0]) for r in changed.select("landing").distinct().collect()]  # this one, but for corrected fetch times
    fresh = versioned.read(spark, store, state, "archive_items", ITEMS, landings).join(changed.select(*COPY), list(COPY), "left_semi")
    kept = lambda name, schema: versioned.read(spark, store, before, name, schema, touched).join(changed.select("owner_id"), "owner_id", "left_anti")
    tables = {"latest_items": kept("latest_items", ITEMS).unionByName(fresh), "latest_runs": kept("latest_runs", RUNS).unionByName(changed)}
    latest = versioned.write_buckets(spark, store, run, before, tables, "owner_id", touched)
    versioned.publish(spark, store, before, archive | latest)
    return spark.read.parquet(f"{store}/{run}/archive_runs").drop("landing")


def set_aside(spark: SparkSession, store: str, runs: DataFrame) -> None:
    """Note runs (the columns of ``SET_ASIDE``) that were not landed, beside those noted before."""
    before = versioned.current(spark, store)
    run = versioned.new_run(before)
    runs.write.parquet(f"{store}/{run}/set_aside")
    noted = before.folders.get("set_aside", {}) | {str(before.version + 1): f"{run}/set_aside"}
    versioned.publish(spark, store, before, {"set_aside": noted})


def read_set_aside(spark: SparkSession, store: str) -> DataFrame:
    """Runs that were not landed, with the reason. A run that was checked several times has equal rows once."""
    return versioned.read(spark, store, versioned.current(spark, store), "set_aside", SET_ASIDE).distinct()
