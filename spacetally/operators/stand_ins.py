"""Stand-ins for personal data that keep equal values equal and different ones different.

They follow from a secret, so the same secret gives the same stand-ins, and nobody without it can work them out, not even by trying all
ids or plates. Spark redacts settings whose name contains "secret" from its logs, but query plans hold the secret as a constant: keep event logs of these jobs private.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How a stand-in looks for each text field; {} is its code.
DRIVER_TEXTS = {
    "name": "Driver {}", "first_name": "First {}", "last_name": "Last {}", "profile_photo": "https://photos.invalid/{}",
    "email": "{}@mail.invalid", "phone_number": "tel {}", "company_name": "Company {}",
}
VEHICLE_TEXTS = {"registration": "REG {}"}
_LOW, _HIGH = (1 << 31) - 1, (1 << 32) - 1


def _keyed_hash(secret: str, purpose: str, value: Column) -> Column:
    """SHA-256 of a value under the secret, as hex; hashed twice so that codes of longer texts can't be derived from known ones."""
    inner = F.sha2(F.concat(F.lit(f"{secret}\n{purpose}\n"), value.cast("string")), 256)
    return F.sha2(F.concat(F.lit(f"{secret}\n"), inner), 256)


def text_stand_in(value: Column, secret: str, field: str, pattern: str) -> Column:
    """Another text for every text; null and empty text stay."""
    before, after = pattern.split("{}")
    made = F.concat(F.lit(before), F.left(_keyed_hash(secret, field, value), F.lit(40)), F.lit(after))
    return F.when(value == "", value).otherwise(made)


def id_stand_in(value: Column, secret: str, kind: str) -> Column:
    """Another id for every id, never the same for two: a Feistel network shuffles the 63 value bits and the sign is turned, so stand-ins of
    ids from 0 on are negative and can't be mistaken for real ones."""

    def mixed(half: Column, turn: Column) -> Column:
        code = _keyed_hash(secret, kind, F.concat_ws("/", turn.cast("string"), half.cast("string")))
        return F.conv(F.left(code, F.lit(8)), 16, 10).cast("long")

    def two_turns(halves: Column, turn: Column) -> Column:
        swapped = F.struct(halves["low"].alias("low"), halves["high"].bitwiseXOR(mixed(halves["low"], turn)).alias("high"))
        both = F.transform(F.array(swapped), lambda h: F.struct(
            h["low"].bitwiseXOR(mixed(h["high"], -turn).bitwiseAND(F.lit(_LOW))).alias("low"), h["high"].alias("high")))
        return both[0]

    start = F.struct(value.bitwiseAND(F.lit(_LOW)).alias("low"), F.shiftright(value, 31).bitwiseAND(F.lit(_HIGH)).alias("high"))
    turned = F.when(value >= 0, F.lit(-(1 << 63))).otherwise(F.lit(0))
    joined = F.aggregate(F.array(*map(F.lit, (1, 2, 3, 4))), start, two_turns, lambda h: F.shiftleft(h["high"], 31).bitwiseOR(h["low"]))
    return F.when(value.isNotNull(), joined.bitwiseAND(F.lit((1 << 63) - 1)).bitwiseOR(turned))


def without_personal_data(items: DataFrame, secret: str) -> DataFrame:
    """Exported bookings with stand-ins for driver and vehicle ids, plates, and drivers' names, photos, addresses, numbers and companies.

    All other columns, and the types of all, stay as they are. An id has the same stand-in wherever it occurs.
    """
    if not secret:
        raise ValueError("stand-ins need a secret")

    def replaced(record: str, texts: dict[str, str]) -> Column:
        data = F.col(f"{record}.data")
        made = {field: text_stand_in(data[field], secret, f"{record}.{field}", pattern) for field, pattern in texts.items()}
        made["id"] = id_stand_in(data["id"], secret, record)
        fields = items.schema[record].dataType["data"].dataType.names
        row = F.when(data.isNotNull(), F.struct(*(made.get(field, data[field]).alias(field) for field in fields)))
        return F.when(F.col(record).isNotNull(), F.struct(row.alias("data")))

    return items.withColumns({
        "driver_id": id_stand_in(F.col("driver_id"), secret, "driver"), "vehicle_id": id_stand_in(F.col("vehicle_id"), secret, "vehicle"),
        "driver": replaced("driver", DRIVER_TEXTS), "vehicle": replaced("vehicle", VEHICLE_TEXTS),
    })
