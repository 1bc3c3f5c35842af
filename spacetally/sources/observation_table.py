"""The landed observation table: every usable sensor month in one Parquet table
partitioned by ``month``, so later reads of a date range prune to its months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spacetally.sources.sensors import counted_observations, valid_files

COLUMNS = ("id", "file_id", "listing_id", "observed_at", "status", "plate", "vehicle_description", "month")
SCHEMA = (
    "id bigint, file_id bigint, listing_id bigint, observed_at timestamp, status string, "
    "plate string, vehicle_description string, month string"
)


def landed_rows(sensor_files: DataFrame, observations: DataFrame) -> DataFrame:
    """Rows of every usable file, text kept byte for byte, with the file's month."""
    return counted_observations(observations, valid_files(sensor_files)).select(*COLUMNS)


def write_months(rows: DataFrame, path: str) -> None:
    """Write rows partitioned by month; months present in ``rows`` replace their old copy,
    other months stay untouched (dynamic partition overwrite)."""
    # No shuffle by month: a month can hold a large share of all rows, so each task writes
    # its own rows, sorted so a month's files are written one after another and row-group
    # statistics on listing and time stay tight for later pruning.
    (
        rows.sortWithinPartitions("month", "listing_id", "observed_at")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )


def read_months(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame:
    """Read the landed table back (``month`` stays text), pruned to ``months`` when given."""
    df = spark.read.schema(SCHEMA).parquet(path)
    if months is not None:
        df = df.filter(df.month.isin(months))
    return df.select(*COLUMNS)
