"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetally.session import staged


class Piece(NamedTuple):
    """Texts ``first`` to ``last - 1`` (or part of one long text) as one run of bytes."""

    first: int
    last: int
    base: int  # where the piece starts in its text; 0 unless the text was cut
    data: np.ndarray
    offsets: np.ndarray  # of each text in ``data``, and the end


def text_pieces(texts: pa.Array, size: int = 1 << 20, overlap: int = 0) -> Iterator[Piece]:
    """Cut an Arrow string array into runs of about ``size`` bytes without copying them.

    Short texts share a piece; a text longer than ``size + overlap`` bytes comes in pieces
    of its own that share ``overlap`` bytes with the next, so memory does not depend on
    the longest text. Nulls count as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, where, raw = texts.buffers()
    count = len(texts)
    if not count:
        return
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + count + 1]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < count:
        start, end = offsets[row], offsets[row + 1]
        if end - start > size + overlap:
            for at in range(0, end - start - overlap, size):
                part = data[start + at : min(end, start + at + size + overlap)]
                yield Piece(row, row + 1, at, part, np.array([0, len(part)]))
            row += 1
            continue
        until = int(np.searchsorted(offsets, start + size + overlap, "right")) - 1
        until = min(max(until, row + 1), count)
        yield Piece(row, until, 0, data[start : offsets[until]], offsets[row : until + 1] - start)
        row = until


def releasing(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``task``, a function for ``mapInArrow``, that gives memory back at its end.

    Arrow keeps freed memory for reuse, and Python workers live on between tasks, where the executor's other work needs it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()

    return run


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers so that every bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def broadcast_if_small(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """Write ``df`` (rows of a few numbers or short texts) to the shared folder and count it;
    broadcast it only up to ``most_rows`` rows. A larger one stays an ordinary join side."""
    df = staged(df.sparkSession, df)
    return F.broadcast(df) if df.count() <= most_rows else df


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
