"""Exact ranking without putting a whole group into one task.

``row_number`` over ``Window.partitionBy(owner)`` sorts every row of an owner in
one task; one owner may hold a large share of all rows. Instead the ordering is
cut into coarse buckets (a day, a minute) that are monotone in the sort key:

    rank = rows of the same group in earlier buckets + row_number inside the bucket

The bucket counts are a small pre-aggregated table, their running sum is a
window over one row per bucket, and the final ``row_number`` only sorts one
bucket. Both the join and the last window hash-partition on (group, bucket),
so they share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_rank(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    name: str = "rank",
) -> DataFrame:
    """Add a 1-based ``name`` column equal to ``row_number()`` over
    ``partition_by`` ordered by ``order_by``. ``bucket`` must never decrease
    along that ordering (e.g. the date of the first sort key) and must never be null;
    ``partition_by`` columns must not be null either (plain equi-join keys keep the
    join and the final window on one hash partitioning)."""
    keys = list(partition_by)
    df = df.withColumn("_bucket", bucket)
    counts = df.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
    return (
        df.join(offsets, [*keys, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.row_number().over(inner)).cast("int"))
        .drop("_bucket", "_offset")
    )
