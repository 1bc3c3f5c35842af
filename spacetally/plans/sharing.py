"""Copies of the landed tables that may leave the house."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from spacetally.operators.stand_ins import without_personal_data
from spacetally.session import run_dir
from spacetally.sources.tables import Tables, read_table, table_path

SECRET = "spark.spacetally.secret"


def shareable_exports(spark: SparkSession, root: str, out: str | None = None, secret: str | None = None) -> DataFrame:
    """Write a copy of all booking exports without personal data to a new folder and list its rows with their stand-ins.

    Reports on the copy give the same earnings, occupancy and driver figures. The secret is taken from ``spark.spacetally.secret`` unless
    given; without either a random one is used once, and no later copy will match this one.
    """
    path = out or run_dir(spark, "shareable")
    key = secret or spark.conf.get(SECRET, None) or secrets.token_hex(32)
    without_personal_data(Tables(spark, root).booking_items, key).write.parquet(table_path(path, "booking_items"))
    return read_table(spark, path, "booking_items").selectExpr(
        "snapshot_id", "pos", "id", "driver_id", "vehicle_id", "vehicle.data.registration AS registration",
        "driver.data.name AS name", "driver.data.email AS email", "driver.data.phone_number AS phone",
    )
