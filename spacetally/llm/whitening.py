"""Whitening of embeddings, fitted on distinct vectors.

Vectors are brought to whole steps (``scale`` steps a unit) and grouped, so that a vector that comes a
million times is whitened once and, unless ``weighted``, counts once in the fit. The covariance is summed as products of
centred vectors, partition by partition; only matrices of the size of one vector by itself reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spacetally.session import staged

#: Steps beyond this size are held there; sums stay exact below it.
FARTHEST = 1 << 40
#: A vector is common if it makes up at least one row in so many, so there are never more common vectors than this.
COMMON = 1000


class Whitening(NamedTuple):
    """Result of ``whiten``: the rows, and what was fitted."""

    rows: DataFrame
    distinct: int  # weight of the fit list
    explained: list[float]  # share of the variance, by component
    identity_error: float  # how far the whitened vectors' covariance is from the identity


def steps(vector: Column, scale: int) -> Column:
    """The entries of ``vector`` in whole steps; null if the vector or an entry is null or not finite."""
    usable = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) != float("inf")), F.lit(False)))
    whole = lambda c: F.greatest(F.least(F.floor(c.cast("double") * scale), F.lit(FARTHEST)), F.lit(-FARTHEST))
    return F.when(usable, F.transform(vector, whole))


def _matrix(vectors: pa.Array, dtype) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1).astype(dtype)


def products(vectors: DataFrame, column: str, centre: np.ndarray, rows: int | None = None) -> np.ndarray:
    """Weighted sums of the products of all pairs among 1 and the entries of ``column`` less ``centre``.

    ``vectors``: ``column`` and ``weight``. The first row of the result holds the total weight and the weighted sums; ``rows``
    asks for the first rows only. Every partition sends one matrix, and these are added up row by row.
    """
    size = len(centre) + 1
    rows = rows or size

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rows, size))
        for batch in batches:
            if batch.num_rows:
                table = np.hstack([np.ones((batch.num_rows, 1)), _matrix(batch.column(0), float) - centre])
                total += (table[:, :rows] * batch.column(1).to_numpy()[:, None]).T @ table
        yield pa.RecordBatch.from_pydict({"row": np.arange(rows, dtype=np.int32), "sums": list(total)})

    def added(batches: pa.Table) -> pa.Table:
        sums = _matrix(batches["sums"].combine_chunks(), float)
        return pa.table({"row": batches["row"].slice(0, 1), "sums": [sums.sum(axis=0)]})

    schema = "row int, sums array<double>"
    parts = vectors.select(column, F.col("weight").cast("double")).mapInArrow(of_partition, schema)
    found = parts.groupBy("row").applyInArrow(added, schema).collect()  # as many rows as a vector has entries
    result = np.zeros((rows, size))
    for row in found:
        result[row["row"]] = row["sums"]
    return result


def components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues that aren't zero, falling, and their unit eigenvectors as columns."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    real = int((values > max(values[0], 0.0) * len(values) * np.finfo(float).eps).sum())
    return values[: min(most, real)], vectors[:, : min(most, real)]


def deviations(x: np.ndarray, count: int, sums: list[int]) -> list[int | None]:
    """Exact sum over the entries of (count * x - sum)^2 for each row of ``x``; None where it takes more than 64 bits."""
    most = count * max(1, int(np.abs(x).max(initial=0))) + max(map(abs, sums), default=0)
    kind = np.int64 if most * most * len(sums) < 1 << 63 else object
    apart = x.astype(kind) * count - np.array(sums, kind)
    return [v if v < 1 << 63 else None for v in (apart * apart).sum(axis=1).tolist()]


def whiten(embeddings: DataFrame, most: int = 4, scale: int = 256, weighted: bool = False) -> Whitening:
    """Whiten the vectors of ``embeddings`` (vec_id, embedding; other columns are ignored).

    Each row gives vec_id, ``deviation`` (its exact squared distance from the mean, times the squared weight of the fit list) and ``whitened``, its first
    ``most`` whitened components. Each distinct vector has weight one in the fit, or the number of its rows if ``weighted``.

    Rows whose vector is null, empty or holds a null or non-finite entry are left out, and so are vectors of another
    length than most distinct ones have. Repeated rows and ids stay as they are. Directions in which the vectors don't
    differ give no component, so equal vectors, a single one or an empty table give rows without components or no rows.
    """
    spark = embeddings.sparkSession
    known = embeddings.select("vec_id", steps(F.col("embedding"), scale).alias("x")).where("size(x) > 0")
    # two hashes with different starts make 128 bits
    keyed = known.select("vec_id", "x", F.xxhash64("x").alias("a"), F.xxhash64(F.lit(1), "x").alias("b"))
    groups = keyed.groupBy("a", "b").agg(F.any_value("x").alias("x"), F.count(F.lit(1)).alias("copies"))
    groups = staged(spark, groups.withColumn("weight", F.col("copies") if weighted else F.lit(1)))
    length = groups.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return Whitening(spark.createDataFrame([], "vec_id long, deviation long, whitened array<double>"), 0, [], 0.0)
    groups, size = groups.where(F.size("x") == length["length"]), length["length"]

    first = products(groups, "x", np.zeros(size), rows=1)[0]
    count, sums = int(first[0]), [int(s) for s in first[1:]]
    near = np.array([round(s / count) for s in sums])  # whole numbers, so that products stay exact
    second = products(groups, "x", near)
    rest = second[0, 1:] / count
    covariance = second[1:, 1:] / count - np.outer(rest, rest)
    values, vectors = components(covariance, most)
    mean, onto = near + rest, vectors / np.sqrt(values)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"), np.int64)
                made = {"deviation": pa.array(deviations(x, count, sums), pa.int64()), "whitened": pa.array(list((x - mean) @ onto), pa.list_(pa.float64()))}
                yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in ("a", "b", "copies", "weight")} | made)

    schema = "a long, b long, copies long, weight long, deviation long, whitened array<double>"
    done = groups.select("a", "b", "copies", F.col("weight").cast("long"), "x").mapInArrow(of_batches, schema)
    done = staged(spark, done)
    error = 0.0
    if len(values):
        check = products(done, "whitened", np.zeros(len(values)))
        middle = check[0, 1:] / count
        error = float(np.abs(check[1:, 1:] / count - np.outer(middle, middle) - np.eye(len(values))).max())
    explained = (values / np.trace(covariance)).tolist() if len(values) else []
    return Whitening(_joined_back(keyed.select("vec_id", "a", "b"), done), count, explained, error)


def _joined_back(rows: DataFrame, done: DataFrame) -> DataFrame:
    """Every row with its vector's result. Rows of common vectors, at most ``COMMON``, never meet in one task."""
    total = done.agg(F.sum("copies")).first()[0]
    result = [F.col("a"), F.col("b"), "deviation", "whitened"]
    often = F.col("copies") * COMMON >= total
    common, others = F.broadcast(done.where(often).select(*result)), done.where(~often).select(*result)
    spread = rows.join(F.broadcast(done.where(often).select("a", "b")), ["a", "b"], "left_anti").join(others, ["a", "b"])
    return rows.join(common, ["a", "b"]).unionByName(spread).select("vec_id", "deviation", "whitened")
