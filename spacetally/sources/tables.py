"""Locating landed tables.

Every table lives as Parquet under one root folder (``<root>/<name>.parquet``),
on any Hadoop filesystem URI. Readers are lazy, so filters and projections
applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BOOKING_TABLES = ("snapshots", "booking_items")
SENSOR_TABLES = ("sensor_files", "observations")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the landed tables of one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
