"""Jobs that turn landed API pages into booking exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetally.session import run_dir, staged
from spacetally.sources import pages as page_src
from spacetally.sources import snapshot_store
from spacetally.sources.tables import Tables


def normalize_pages(spark: SparkSession, root: str) -> DataFrame:
    """One ordered item table per fetch run."""
    return page_src.normalize_pages(Tables(spark, root).landed_pages)


def _land(spark: SparkSession, root: str, store: str | None) -> tuple[str, DataFrame]:
    pages = Tables(spark, root).landed_pages
    path = store or run_dir(spark, "snapshots")
    return path, snapshot_store.write_runs(spark, path, pages, page_src.export_items(pages), page_src.fetch_runs)


def fetch_to_snapshot(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Combine each run's pages into one export, write it to the archive and as its owner's latest copy, and
    report per run: owner, fetch time, item count and first and last item id."""
    return _land(spark, root, store)[1]


def write_snapshot(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Land every run and read the archive back: one row per run with its item count and
    whether it is the copy the owner's latest location holds."""
    path, _ = _land(spark, root, store)
    latest = snapshot_store.read_runs(spark, path, "latest").select("fetch_id", F.lit(True).alias("latest"))
    return snapshot_store.read_runs(spark, path, "archive").join(latest, "fetch_id", "left").select(
        "fetch_id", "owner_id", "fetched_at", "total", F.coalesce("latest", F.lit(False)).alias("latest")
    )


def incomplete_fetches(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Check every fetch run and land only the complete ones, so that one that lost pages never replaces its owner's good export.

    The others are set aside with the reason (``snapshot_store.read_set_aside``). Returns the check of every run.
    """
    pages, path = Tables(spark, root).landed_pages, store or run_dir(spark, "snapshots")
    checked = staged(spark, page_src.run_checks(pages))
    snapshot_store.set_aside(spark, path, page_src.objection(checked))
    good = pages.join(checked.filter("complete").select("fetch_id"), "fetch_id", "left_semi")
    snapshot_store.write_runs(spark, path, good, page_src.export_items(good), page_src.fetch_runs)
    return checked
