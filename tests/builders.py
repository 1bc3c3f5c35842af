"""Hand-made booking exports for tests. Names, e-mails and plates are made up for the tests."""

from __future__ import annotations

import datetime as dt
import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

ITEM_SCHEMA = (
    "snapshot_id bigint, pos bigint, id bigint, start_date string, end_date string, listing_id bigint, "
    "owner_id bigint, driver_id bigint, vehicle_id bigint, type string, status string, timezone string, "
    "title string, photos array<string>, infinite boolean, booking_type string, auto_pay boolean, "
    "ev_charging boolean, "
    "vehicle struct<data: struct<id: bigint, make: string, model: string, registration: string, colour: string, "
    "is_primary: boolean, auto_pay: boolean, is_auto_pay_eligible: boolean>>, "
    "driver struct<data: struct<id: bigint, name: string, first_name: string, last_name: string, "
    "profile_photo: string, is_managed: boolean, registration_date: string, email: string, "
    "email_verified: boolean, phone_number: string, phone_number_verified: string, company_name: string>>, "
    "driver_price struct<data: struct<id: string, value: double, pennies: bigint, currency: string, formatted: string>>, "
    "space_owner_earnings struct<data: struct<id: string, value: double, pennies: bigint, currency: string, formatted: string>>"
)
SNAPSHOT_SCHEMA = "snapshot_id bigint, owner_id bigint, fetched_at timestamp, landed_at timestamp, total bigint"
OBS_SCHEMA = (
    "id bigint, file_id bigint, listing_id bigint, observed_at timestamp, status string, plate string, "
    "vehicle_description string"
)
FILES_SCHEMA = "file_id bigint, listing_id bigint, path string, schema_version int, month string, generated_at timestamp"
EVENT_SCHEMA = (
    "event_id string, calendar_id bigint, summary string, description string, "
    "start struct<date_time: string, time_zone: string>, end struct<date_time: string, time_zone: string>, "
    "extended_properties struct<private: map<string, string>>, updated timestamp"
)


def iso(t: dt.datetime) -> str:
    return t.isoformat()


@functools.cache
def item_type() -> StructType:
    return StructType.fromDDL(ITEM_SCHEMA)


def filled(kind: DataType, given: dict[str, object], path: str = "") -> object:
    """A value of type ``kind``: what ``given`` says for its dotted path, else a plain one of that type."""
    if path in given:
        return given[path]
    if isinstance(kind, StructType):
        return {f.name: filled(f.dataType, given, f"{path}.{f.name}" if path else f.name) for f in kind}
    return {"array": [], "string": f"some {path}", "bigint": 1, "double": 1.0, "boolean": False}[kind.simpleString().split("<")[0]]


def item(
    snapshot_id: int, pos: int, id: int | None, start: str | None, end: str | None, *, driver_id: int = 1,
    vehicle_id: int | None = None, status: str = "confirmed", earnings: float | None = 10.0, paid: float | None = 12.0,
    name: str | None = None, email: str | None = None, phone: str | None = "07000 000000", registration: str | None = None,
    make: str | None = "Ford", model: str | None = "Focus", colour: str | None = "Blue", **fields: object,
) -> dict:
    """One exported booking. ``fields`` sets others by their dotted paths; what no argument names is filled in by type."""
    vehicle_id = driver_id if vehicle_id is None else vehicle_id
    vehicle = {"id": vehicle_id, "make": make, "model": model, "colour": colour}
    vehicle["registration"] = f"TE{vehicle_id:02d} STA" if registration is None else registration
    driver = {"id": driver_id, "phone_number": phone, "registration_date": "2025-01-01T00:00:00"}
    driver |= {"name": name or f"Driver {driver_id}", "email": email or f"d{driver_id}@example.test"}
    given = {"snapshot_id": snapshot_id, "pos": pos, "id": id, "start_date": start, "end_date": end, "status": status}
    given |= {"driver_id": driver_id, "vehicle_id": vehicle_id, "timezone": "Europe/London"} | fields
    for record, values in {"vehicle": vehicle, "driver": driver, "driver_price": {"value": paid}, "space_owner_earnings": {"value": earnings}}.items():
        given |= {f"{record}.data.{field}": value for field, value in values.items()}
    return filled(item_type(), given)


def snapshot(snapshot_id: int, owner_id: int, fetched_at: dt.datetime, total: int = 0, landed_at: dt.datetime | None = None) -> dict:
    return {"snapshot_id": snapshot_id, "owner_id": owner_id, "fetched_at": fetched_at,
            "landed_at": landed_at or fetched_at, "total": total}


def write_tables(spark: SparkSession, root: str, **tables: tuple[list[dict], str]) -> str:
    """Write hand-made rows as ``<root>/<name>.parquet`` tables."""
    for name, (rows, schema) in tables.items():
        df: DataFrame = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return root


def export(spark: SparkSession, root: str, items: list[dict], fetched_at: dt.datetime | None = None, owner_id: int = 1,
           snapshot_id: int = 1, extra_snapshots: list[dict] | None = None) -> str:
    """One owner's export as landed tables under ``root``."""
    fetched = fetched_at or dt.datetime(2026, 6, 28, 13, 18)
    snaps = [snapshot(snapshot_id, owner_id, fetched, len(items))] + (extra_snapshots or [])
    return write_tables(spark, root, snapshots=(snaps, SNAPSHOT_SCHEMA), booking_items=(items, ITEM_SCHEMA))
