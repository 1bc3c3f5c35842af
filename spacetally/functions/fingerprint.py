"""Content fingerprints of booking items.

A fingerprint is the MD5 of the item as canonical JSON: fields in a fixed order,
nulls written out, list order kept, text byte for byte. Two items share a
fingerprint exactly when every fingerprinted field is equal, so any change to
an exported field (a late cancellation, an extension) gives a new one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that locate an item in an export rather than describe the booking.
POSITION_FIELDS = ("snapshot_id", "pos")


def fingerprint(columns: Iterable[str]) -> Column:
    cols = [F.col(c) for c in columns]
    return F.md5(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}))


def with_fingerprint(items: DataFrame, name: str = "fingerprint") -> DataFrame:
    """Add a fingerprint over every column of ``items`` except its position in the export."""
    fields = [c for c in items.columns if c not in POSITION_FIELDS]
    return items.withColumn(name, fingerprint(fields))
