"""Raw booking export documents: JSON files of the form ``{"fetchedAt", "total", "items": [...]}``.

Reading them gives the same two tables as a landed export: ``snapshots`` (one
row per document) and ``booking_items`` (one row per item, with its position).
Each document is one multi-line JSON value, so one file is read by one task;
a folder of many documents is read in parallel. Unknown fields are ignored.
An export's id is a hash of its file path; its owner is that of its first item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetally.functions.times import parse_instant

# Fields of one exported booking, in export order.
BOOKING_ITEM_FIELDS = (
    "id bigint, start_date string, end_date string, listing_id bigint, owner_id bigint, driver_id bigint, "
    "vehicle_id bigint, type string, status string, timezone string, title string, photos array<string>, "
    "infinite boolean, booking_type string, auto_pay boolean, ev_charging boolean, "
    "vehicle struct<data: struct<id: bigint, make: string, model: string, registration: string, colour: string, "
    "is_primary: boolean, auto_pay: boolean, is_auto_pay_eligible: boolean>>, "
    "driver struct<data: struct<id: bigint, name: string, first_name: string, last_name: string, "
    "profile_photo: string, is_managed: boolean, registration_date: string, email: string, "
    "email_verified: boolean, phone_number: string, phone_number_verified: string, company_name: string>>, "
    "driver_price struct<data: struct<id: string, value: double, pennies: bigint, currency: string, formatted: string>>, "
    "space_owner_earnings struct<data: struct<id: string, value: double, pennies: bigint, currency: string, formatted: string>>"
)
DOCUMENT_SCHEMA = f"fetchedAt string, total bigint, items array<struct<{BOOKING_ITEM_FIELDS}>>"


def read_export_documents(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(snapshots, booking_items) from a file or folder of export documents."""
    docs = (
        spark.read.schema(DOCUMENT_SCHEMA).option("multiLine", True).json(path)
        .select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_modification_time").alias("_landed"))
        .withColumn("snapshot_id", F.xxhash64("_file"))
    )
    snapshots = docs.select(
        "snapshot_id",
        F.element_at("items", 1)["owner_id"].alias("owner_id"),
        parse_instant("fetchedAt").alias("fetched_at"),
        F.col("_landed").alias("landed_at"),
        "total",
    )
    items = docs.select("snapshot_id", F.posexplode("items").alias("pos", "item")).select(
        "snapshot_id", F.col("pos").cast("long").alias("pos"), "item.*"
    )
    return snapshots, items


def write_export_documents(snapshots: DataFrame, items: DataFrame, path: str) -> None:
    """Write each export as one JSON document in its owner's folder (``owner_id=<id>``), items
    in position order and nulls written out, the shape ``read_export_documents`` reads."""
    fields = [c for c in items.columns if c not in ("snapshot_id", "pos")]
    nested = items.groupBy("snapshot_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", F.struct(*fields).alias("v")))).alias("_items")
    )
    docs = snapshots.join(nested, "snapshot_id", "left").select(
        "owner_id", "snapshot_id",
        F.to_json(
            F.struct(
                F.date_format(F.col("fetched_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("fetchedAt"),
                "total",
                F.coalesce(F.transform("_items", lambda x: x["v"]), F.array()).alias("items"),
            ),
            {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
        ).alias("value"),
    )
    docs.repartition("snapshot_id").select("owner_id", "value").write.mode("errorifexists").partitionBy("owner_id").text(path)
