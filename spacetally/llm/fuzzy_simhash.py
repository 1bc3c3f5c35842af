"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

A document's fingerprint takes, bit by bit, the majority over the hashes of its word shingles.
Documents link when their fingerprints differ in few bits. To find such pairs without comparing
all, the 64 bits are cut into three segments. The Golay code of length 23 covers its space so
that two segments at most two bits apart always lie within four bits of a common codeword; each
segment has one or six such codewords. With at most four differing bits in all, some segment has
at most two of them while at least two of the four halves of the other segments have none. Every
fingerprint is therefore filed under each (codeword of one segment, two halves elsewhere).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from itertools import chain, combinations
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spacetally.llm.common import releasing, shuffle_partitions
from spacetally.llm.components import connected_components
from spacetally.session import staged

MAX_DISTANCE = 4
#: Halves of the three segments: first bit and width of each.
HALVES = ((0, 10), (10, 11), (21, 10), (31, 11), (42, 11), (53, 11))
#: Generator polynomial of the binary Golay code of length 23 and dimension 12.
GOLAY = 0b101011100011
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Fingerprints under one key that are compared with each other; larger groups link through midpoints.
CROWD = 4096


def _fingerprint(text: str | None, shingle: int) -> int:
    words = text.encode("utf-8", "replace").translate(_LOWER).split() if text else []
    if not words:
        return 0
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    size = min(shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    digest, ones, count = xxhash.xxh64_intdigest, np.zeros(64, np.int64), len(words) - size + 1
    for done in range(0, count, 1 << 16):
        some = min(1 << 16, count - done)
        hashes = np.fromiter((digest(joined[a:b], 42) for (a, b), _ in zip(spans, range(some))), np.uint64, some)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle: int = 4) -> Column:
    """The 64-bit fingerprint of a whole text as a signed long.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; shingles of
    ``shingle`` words are joined by single spaces and hashed with XXH64 (seed 42), repeats included.
    A bit is set if more than half of the hashes have it. A shorter text is one shingle; a null or
    blank text has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return fingerprints(text)


def _syndrome(word: int) -> int:
    """Remainder of a word by the generator polynomial."""
    for high in range(22, 10, -1):
        if word >> high & 1:
            word ^= GOLAY << (high - 11)
    return word


@cache
def _errors() -> np.ndarray:
    """For each syndrome the one or six error patterns of up to four bits; unused places repeat the first."""
    single = [_syndrome(1 << bit) for bit in range(23)]
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            found[reduce(xor, (single[b] for b in bits), 0)].append(sum(1 << b for b in bits))
    return np.array([f + f[:1] * (6 - len(f)) for f in found])


@cache
def _high_syndromes() -> np.ndarray:
    """Syndromes of the upper 12 bits of a word; the lower 11 bits are their own."""
    return np.array([_syndrome(high << 11) for high in range(1 << 12)])


def near_codewords(segment: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the codewords within four bits of each word of up to 23 bits, six columns, some alike."""
    return (segment[:, None] ^ _errors()[segment & 2047 ^ _high_syndromes()[segment >> 11]]) >> 11


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            part = batch.slice(at, 4096)
            prints, docs = part["fingerprint"].to_numpy(), part["doc"].to_numpy()
            halves = [(prints >> at) & ((1 << width) - 1) for at, width in HALVES]
            keys = []
            for k in range(3):
                words = near_codewords(halves[2 * k] | halves[2 * k + 1] << HALVES[2 * k][1])
                fresh = np.ones(words.shape, bool)
                fresh[:, 1:] = words[:, 1:] != words[:, :1]
                others = [h for h in range(6) if h // 2 != k]
                for n, (i, j) in enumerate(combinations(others, 2)):
                    rest = (k * 6 + n) << 22 | halves[i] << 11 | halves[j]
                    keys.append(np.where(fresh, words << 27 | rest[:, None], -1))
            keys = np.concatenate(keys, 1)
            rows, columns = np.nonzero(keys >= 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[rows, columns]), pa.array(prints[rows]), pa.array(docs[rows])], ["key", "fingerprint", "doc"]
            )


def _differing(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Number of differing bits; of signed numbers NumPy would count the absolute value's."""
    return np.bitwise_count((one ^ other).view(np.uint64))


def _spanning(prints: np.ndarray, docs: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect what the pairs within ``distance`` connect, fewer than there are fingerprints."""
    left = np.arange(len(prints))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = _differing(prints[left], prints[at]) <= distance
            for other in left[near]:
                yield docs[at], docs[other]
            reached.extend(left[near])
            left = left[~near]


def _linker(distance: int, crowd: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From rows ordered by key, links (a, b) within each key; members of crowded keys as (a, null, fingerprint)."""
        open_run, crowded = np.zeros((3, 0), np.int64), None
        for batch in chain(batches, [None]):
            rows = open_run
            if batch is not None:
                rows = np.concatenate([rows, np.stack([c.to_numpy() for c in batch.columns])], 1)
            more = rows[0] == crowded if crowded is not None else np.zeros(rows.shape[1], bool)
            members, rows = [rows[1:, more]], rows[:, ~more]
            starts = np.flatnonzero(np.diff(rows[0], prepend=-1))
            ends = np.append(starts[1:], rows.shape[1])[: len(starts)]
            open_run = rows[:, :0]
            if batch is not None and len(starts):  # the last key may go on in the next batch
                open_run, starts, ends = rows[:, starts[-1] :], starts[:-1], ends[:-1]
                if open_run.shape[1] > crowd:
                    crowded = open_run[0, 0]
                    members.append(open_run[1:])
                    open_run = rows[:, :0]
            sizes = ends - starts
            pairs = starts[sizes == 2]
            pairs = pairs[_differing(rows[1, pairs], rows[1, pairs + 1]) <= distance]
            links = [np.stack([rows[2, pairs], rows[2, pairs + 1]])]
            for start, end in zip(starts[sizes > 2], ends[sizes > 2]):
                if end - start > crowd:
                    members.append(rows[1:, start:end])
                elif found := list(_spanning(rows[1, start:end], rows[2, start:end], distance)):
                    links.append(np.array(found).T)
            (a, b), (prints, docs) = np.concatenate(links, 1), np.concatenate(members, 1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([a, docs])),
                    pa.concat_arrays([pa.array(b), pa.nulls(len(docs), pa.int64())]),
                    pa.concat_arrays([pa.nulls(len(b), pa.int64()), pa.array(prints)]),
                ],
                ["a", "b", "fingerprint"],
            )

    return link


def _midpoints(radius: int):
    masks = [sum(1 << b for b in bits) for size in range(radius + 1) for bits in combinations(range(64), size)]
    masks = np.array(masks, np.uint64).view(np.int64)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                near = part["fingerprint"].to_numpy()[:, None] ^ masks
                docs = np.repeat(part["a"].to_numpy(), len(masks))
                yield pa.RecordBatch.from_arrays([pa.array(near.ravel()), pa.array(docs)], ["middle", "a"])

    return spread


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all rows of ``prints`` (fingerprint long, doc long; each fingerprint once) whose
    fingerprints differ in at most ``distance`` bits: 0, 2 or 4.

    Fingerprints filed under one key are compared in one task, and a key yields fewer links than it has
    members. Keys with more than ``crowd`` members are not compared pair by pair: two fingerprints four bits
    apart share a midpoint two bits from both, so the members link through the 2,081 words around each.
    """
    if distance not in (0, 2, MAX_DISTANCE):
        raise ValueError("distance must be 0, 2 or 4")
    spark = prints.sparkSession
    keyed = prints.select("fingerprint", "doc").mapInArrow(releasing(_keys), "key long, fingerprint long, doc long")
    link = _linker(distance, crowd)
    ordered = keyed.repartition("key").sortWithinPartitions("key")
    found = staged(spark, ordered.mapInArrow(releasing(link), "a long, b long, fingerprint long").distinct())
    links, crowds = found.where("b is not null").select("a", "b"), found.where("b is null")
    if crowds.isEmpty():
        return links
    spread = crowds.repartition(8 * shuffle_partitions(spark)).mapInArrow(_midpoints(distance // 2), "middle long, a long")
    # a midpoint has at most 2,081 fingerprints around it, all within the distance of each other
    before = F.lag("a").over(Window.partitionBy("middle").orderBy("a"))
    return links.union(spread.withColumn("b", before).where("b is not null").select("a", "b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = MAX_DISTANCE) -> DataFrame:
    """Groups of documents linked by fingerprints that differ in at most ``distance`` bits.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row per row of ``docs``: doc_id,
    fingerprint (signed long), component_id: the smallest doc_id reachable over links, itself included. Documents
    without words share fingerprint 0 and link like any other; rows without doc_id have no component. An empty
    table gives an empty result.
    """
    prints = staged(docs.sparkSession, docs.select("doc_id", simhash(F.col("text"), shingle).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc")).where("doc is not null")
    groups = connected_components(near_links(distinct, distance))
    of = distinct.join(groups, F.col("doc") == F.col("node"), "left").select(
        F.col("fingerprint"), F.coalesce("component", "doc").alias("component_id")
    )
    return prints.join(of, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )
