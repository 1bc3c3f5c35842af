"""Validation of exported booking items.

Instead of rejecting a whole export on the first bad item, every violation is
listed -- one row per (snapshot_id, pos, field) -- so bad items can be
quarantined apart from the valid ones. A field is 'missing' when null and
'unreadable' when a date-time text does not read as ISO-8601 (empty text
included). Strict mode turns any violation into a failed run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spacetally.functions.times import is_iso_datetime

# Required fields of a booking item, as dotted paths (leaf fields of nested records).
REQUIRED_TOP = (
    "id", "start_date", "end_date", "listing_id", "owner_id", "driver_id", "vehicle_id", "type", "status",
    "timezone", "title", "photos", "infinite", "booking_type", "auto_pay", "ev_charging",
)
REQUIRED_VEHICLE = ("id", "make", "model", "registration", "is_primary", "auto_pay", "is_auto_pay_eligible")
REQUIRED_DRIVER = (
    "id", "name", "first_name", "last_name", "profile_photo", "is_managed", "registration_date", "email",
    "email_verified", "company_name",
)
REQUIRED_PRICE = ("id", "value", "pennies", "currency", "formatted")
# Fields that must read as ISO-8601 date-times.
DATETIME_FIELDS = ("start_date", "end_date", "driver.data.registration_date")


def required_fields() -> list[str]:
    fields = list(REQUIRED_TOP)
    fields += [f"vehicle.data.{f}" for f in REQUIRED_VEHICLE]
    fields += [f"driver.data.{f}" for f in REQUIRED_DRIVER]
    for price in ("driver_price", "space_owner_earnings"):
        fields += [f"{price}.data.{f}" for f in REQUIRED_PRICE]
    return fields


def _check(path: str) -> Column:
    value = F.col(path)
    problem = F.when(value.isNull(), F.lit("missing"))
    if path in DATETIME_FIELDS:
        problem = problem.when(~is_iso_datetime(value), F.lit("unreadable"))
    return F.when(problem.isNotNull(), F.struct(F.lit(path).alias("field"), problem.alias("problem")))


def violations(items: DataFrame) -> DataFrame:
    """One row per (snapshot_id, pos, field) that is missing or unreadable."""
    checks = F.array_compact(F.array(*[_check(p) for p in required_fields()]))
    return items.select("snapshot_id", "pos", F.explode(checks).alias("v")).select(
        "snapshot_id", "pos", "v.field", "v.problem"
    )


def quarantine(items: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split items into (valid, quarantined) by their violations."""
    keys = found.select("snapshot_id", "pos").distinct()
    return (
        items.join(keys, ["snapshot_id", "pos"], "left_anti"),
        items.join(keys, ["snapshot_id", "pos"], "left_semi"),
    )


class ValidationError(ValueError):
    """Raised in strict mode when an export holds invalid items."""


def require_valid(found: DataFrame) -> None:
    """Fail when any violation exists (looks at one row at most)."""
    if not found.isEmpty():
        raise ValidationError("booking items failed validation; see the violations table")
