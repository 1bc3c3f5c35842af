"""Raw API response pages of a fetch run, turned into one ordered item table.

A page body yields items when it is a JSON array (its elements) or an object
whose first member among ``data``, ``results``, ``bookings``, ``items`` (in that
order) holding an array gives them -- even an empty one. Anything else (null,
an error object, no array member) yields nothing. Bodies are parsed once into
Spark's VARIANT type, so page shapes are inspected without a schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Members that may hold the item array of an object page, in priority order.
ITEM_MEMBERS = ("data", "results", "bookings", "items")


def page_items(v: Column) -> Column:
    """The item array of a parsed page body (array<variant>), or null when it has none."""
    arrays = [F.try_variant_get(v, "$", "array<variant>")]
    arrays += [F.try_variant_get(v, f"$.{m}", "array<variant>") for m in ITEM_MEMBERS]
    return F.coalesce(*arrays)


def _member(item: Column, name: str, kind: str, cast: str) -> Column:
    member = F.try_variant_get(item, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(member) == kind, F.try_variant_get(item, f"$.{name}", cast))


def normalize_pages(pages: DataFrame) -> DataFrame:
    """One row per item: fetch_id, owner_id, fetched_at, page_no, idx (within the page), pos
    (within the fetch, in page_no then idx order), id (integer id member or null), status
    (string status member or null) and item (the item as JSON text). No deduplication."""
    return export_items(pages).drop("total")


def export_items(pages: DataFrame) -> DataFrame:
    """The rows of ``normalize_pages``, each stamped with the ``total`` number of items of its fetch run.

    ``pos`` adds to ``idx`` the item count of earlier pages, a running sum over one
    row per page, so no fetch run is sorted whole in one task.
    """
    parsed = pages.select("fetch_id", "owner_id", "fetched_at", "page_no", F.try_parse_json("body").alias("_v")).select(
        "fetch_id", "owner_id", "fetched_at", "page_no", page_items(F.col("_v")).alias("arr")
    )
    sizes = parsed.select("fetch_id", "page_no", F.coalesce(F.size("arr"), F.lit(0)).alias("_n"))
    before = Window.partitionBy("fetch_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("_n").over(Window.partitionBy("fetch_id"))
    offsets = sizes.select("fetch_id", "page_no", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"), total.alias("total"))
    items = parsed.select(
        "fetch_id", "owner_id", "fetched_at", "page_no", F.posexplode_outer("arr").alias("idx", "v")
    ).filter(F.col("idx").isNotNull())
    return items.join(offsets, ["fetch_id", "page_no"]).select(
        "fetch_id", "owner_id", "fetched_at", "page_no",
        F.col("idx").cast("long").alias("idx"),
        (F.col("_offset") + F.col("idx")).cast("long").alias("pos"),
        _member(F.col("v"), "id", "BIGINT", "bigint").alias("id"),
        _member(F.col("v"), "status", "STRING", "string").alias("status"),
        F.to_json(F.col("v")).alias("item"),
        "total",
    )


def run_checks(pages: DataFrame) -> DataFrame:
    """One row per fetch run that says whether it got everything.

    ``pages`` it has, how many numbers up to its last page are ``missing``, ``unusable`` pages (without an item array), ``items`` with repeats, the
    greatest ``declared`` total in the pages' ``meta``, and ``complete``: nothing missing or unusable, and no fewer items than declared.
    """
    body = F.try_parse_json("body")
    read = pages.select(
        "fetch_id", "page_no", "owner_id", "fetched_at", F.size(page_items(body)).alias("size"),
        _member(body, "meta.total", "BIGINT", "bigint").alias("declared"),
    )
    none = F.col("size").isNull() | (F.col("size") < 0)
    numbers = F.count_distinct(F.when(F.col("page_no") >= 1, F.col("page_no")))
    runs = read.groupBy("fetch_id").agg(
        F.min_by("owner_id", "page_no").alias("owner_id"), F.min_by("fetched_at", "page_no").alias("fetched_at"),
        F.count(F.lit(1)).alias("pages"), (F.greatest(F.max("page_no"), F.lit(0)) - numbers).alias("missing"),
        F.count_if(none).alias("unusable"), F.sum(F.when(none, 0).otherwise(F.col("size"))).alias("items"), F.max("declared").alias("declared"),
    )
    enough = F.coalesce(F.col("items") >= F.col("declared"), F.lit(True))
    return runs.withColumn("complete", (F.col("missing") == 0) & (F.col("unusable") == 0) & enough)


def objection(checked: DataFrame) -> DataFrame:
    """Why each run of ``run_checks`` that isn't complete may not be used, in words."""
    said = F.concat_ws(
        ", ",
        F.when(F.col("missing") > 0, F.format_string("%d pages missing", "missing")),
        F.when(F.col("unusable") > 0, F.format_string("%d pages unusable", "unusable")),
        F.when(F.col("items") < F.col("declared"), F.format_string("%d of %d items", "items", "declared")),
    )
    return checked.filter(~F.col("complete")).withColumn("reason", said)


def fetch_runs(pages: DataFrame, items: DataFrame) -> DataFrame:
    """One row per fetch run: owner_id, fetched_at (from its pages), total items (0 allowed),
    and the integer ids of its first and last item."""
    runs = pages.groupBy("fetch_id").agg(
        F.min_by("owner_id", "page_no").alias("owner_id"),
        F.min_by("fetched_at", "page_no").alias("fetched_at"),
    )
    counts = items.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.min_by("id", "pos").alias("first_id"),
        F.max_by("id", "pos").alias("last_id"),
    )
    return runs.join(counts, "fetch_id", "left").select(
        "fetch_id", "owner_id", "fetched_at",
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        "first_id", "last_id",
    )
