"""Removing long byte strings that an earlier document already holds, by distributed prefix doubling.

A position's rank stands for the string that starts there: ranks of equal strings are equal. The rank
of a string comes from the ranks of two shorter ones at a growing offset (1, 2, 4, 8, ... bytes).
Up to ``GRAM`` bytes ranks double inside a document. Then Spark brings equal ranks together and drops
those that only one document has; only what is left doubles on to the full length, and is
sorted again to find the strings that an earlier document holds.

Of the short ranks, each full-length string needs only the least one inside it: equal strings have equal
least ranks, and neighbouring strings mostly share theirs. That leaves about one rank for 14 bytes to sort.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spacetally.llm.common import mix64, shuffle_partitions, text_pieces
from spacetally.session import staged

GRAM = 24
#: Stands for a missing doc_id, so that every text has a key to join on.
NO_ID = -(1 << 63)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def ranks(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit ranks of all strings of ``length`` bytes, by prefix doubling."""
    rank, done = data.astype(np.uint64) + np.uint64(1), 1
    while done < length:
        offset = min(done, length - done)  # the last step overlaps
        rank = (rank[:-offset] * _A) ^ ((rank[offset:] + np.uint64(offset)) * _B)
        rank ^= rank >> np.uint64(29)
        done += offset
    return rank


def least_in(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbours."""
    done = 1
    while done < width:
        offset = min(done, width - done)
        values = np.minimum(values[:-offset], values[offset:])
        done += offset
    return values


def _strings(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For all strings of ``length`` bytes inside single texts: text number, start, least short rank, position in the
    last item, a run of bytes."""
    short = min(GRAM, length)
    for p in text_pieces(texts, size=1 << 19, overlap=length - 1):
        if len(p.data) < length:
            continue
        row = np.repeat(np.arange(p.last - p.first), np.diff(p.offsets))[: len(p.data) - length + 1]
        at = np.flatnonzero(np.arange(len(row)) + length <= p.offsets[1:][row])
        row, least = row[at], least_in(ranks(p.data, short), length - short + 1)[at]
        yield row + p.first, at - p.offsets[row] + p.base, least, at, p.data


def _new(*columns: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before, in any column."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _least_and_greatest(rank: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the least and the greatest document with its rank."""
    if not len(rank):
        return doc, doc
    order = np.argsort(rank, kind="stable")
    starts = _new(rank[order])
    sizes, back = np.diff(np.append(starts, len(rank))), np.empty(len(rank), np.int64)
    back[order] = np.arange(len(rank))
    return tuple(np.repeat(f.reduceat(doc[order], starts), sizes)[back] for f in (np.minimum, np.maximum))


def _packed(bucket: np.ndarray, *columns: np.ndarray) -> list[list[bytes]]:
    order = np.argsort(bucket, kind="stable")
    cuts = _new(bucket[order])[1:] if len(bucket) else []
    return [[part.tobytes() for part in np.split(c[order], cuts)] if len(bucket) else [] for c in columns]


def _buckets(batches: Iterator[pa.RecordBatch], *kinds: str) -> Iterator[tuple[int, list[np.ndarray]]]:
    """One bucket after the other with its unpacked columns, from rows ordered by bucket."""
    rows = (tuple(c[at].as_py() for c in batch.columns) for batch in batches for at in range(batch.num_rows))
    for bucket, parts in groupby(rows, lambda row: row[0]):
        columns = list(zip(*parts))[1:]
        yield bucket, [np.frombuffer(b"".join(c), kind) for c, kind in zip(columns, kinds)]


def _ranks_in_runs(data: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the strings in runs of neighbours, whose bytes follow each other in ``data``."""
    ends, found, run, at = np.cumsum(count + length - 1), [], 0, 0
    while run < len(count):
        until = max(run + 1, int(np.searchsorted(ends, at + (1 << 20), "right")))
        sizes = count[run:until]
        within = np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)) * (length - 1), sizes)
        found.append(ranks(data[at : ends[until - 1]], length)[within])
        run, at = until, ends[until - 1]
    return np.concatenate(found)


#: Bytes of text whose strings may meet in one task.
BUCKET = 64 << 20
#: No text is longer than 2 to this power in bytes.
PART = 31
#: Strings that one task works on at a time.
HELD = 1 << 20


def _held(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[list[np.ndarray]]:
    """Join parts until they have ``HELD`` rows."""
    some, size = [], 0
    for part in parts:
        some.append(part)
        size += len(part[0])
        if size >= HELD:
            yield [np.concatenate(c) for c in zip(*some)]
            some, size = [], 0
    if size:
        yield [np.concatenate(c) for c in zip(*some)]


def _short_ranks(length: int, buckets: int):
    """Deals the short ranks of documents out. What is known to be in two documents goes to negative buckets;
    of that, only the first document still stands for the rank elsewhere, so a frequent rank stays a few rows."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            docs = batch["doc_id"].to_numpy()
            for row, _, least, _, _ in _strings(batch["text"], length):
                first = _new(row, least)
                first = first[docs[row[first]] > NO_ID]
                yield least[first], docs[row[first]]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rank, doc in _held(parts(batches)):
            low, high = _least_and_greatest(rank, doc)
            known, stands = low < high, doc == low
            bucket = (rank % np.uint64(buckets)).astype(np.int64)
            bucket = np.concatenate([bucket[stands], -1 - bucket[known]])
            # half a rank will do here: a chance match costs work but removes nothing
            rank, doc = (np.concatenate([c[stands], c[known]]) for c in ((rank >> np.uint64(32)).astype("<u4"), doc))
            packed = _packed(bucket, rank, doc)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(bucket)), *(pa.array(c, pa.binary()) for c in packed)], ["bucket", "ranks", "docs"])

    return deal


def _in_two_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket, (rank, doc) in _buckets(batches, "<u4", "<i8"):
        if bucket >= 0:
            low, high = _least_and_greatest(rank, doc)
            rank, doc = rank[low < high], doc[low < high]
        yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(rank.view(np.int32))], ["doc_id", "rank"])


def _full_ranks(length: int, buckets: int):
    """Deals out the strings whose short rank is in two documents, as runs of neighbours.

    A run is sent as its bytes: they take less room than a rank for each string, and nothing of the ranks is lost."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            docs, base, shared = batch["doc_id"].to_numpy(), batch["base"].to_numpy(), batch["shared"]
            of = np.repeat(np.arange(batch.num_rows), shared.value_lengths().to_numpy()).astype(np.uint64)
            known = np.sort(mix64(shared.flatten().to_numpy().view(np.uint32) + of * _A))
            for row, start, least, at, data in _strings(batch["text"], length):
                key = mix64((least >> np.uint64(32)) + row.astype(np.uint64) * _A)
                found = known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key
                if not found.any():
                    continue
                at = at[found]
                edges = np.zeros(len(data) + 1, np.int32)
                edges[at] += 1
                edges[at + length] -= 1
                # of the bytes only those in found strings stay; a step leads from one string to the next in them
                step = np.minimum(np.diff(at, prepend=at[0] - length), length)
                yield docs[row[found]], base[row[found]] + start[found], least[found], ranks(data, length)[at], step, data[np.cumsum(edges[:-1]) > 0]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, start, least, rank, step, data in _held(parts(batches)):
            repeat = doc > _least_and_greatest(rank, doc)[0]
            bucket = (least % np.uint64(buckets)).astype(np.int64)
            bucket[repeat] = -1 - bucket[repeat]
            at, number = np.cumsum(step) - length, np.arange(len(doc))
            first = _new(doc, start - number, at - number, bucket)
            count = np.diff(np.append(first, len(doc)))
            packed = _packed(bucket[first], doc[first], start[first], count)
            whole, texts = data.tobytes(), {int(b): [] for b in np.unique(bucket)}
            for b, begin, end in zip(bucket[first].tolist(), at[first].tolist(), (at[first] + count + length - 1).tolist()):
                if b >= 0:  # what is known to repeat needs no bytes
                    texts[b].append(whole[begin:end])
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.int64()), *(pa.array(c, pa.binary()) for c in (*packed, [b"".join(t) for t in texts.values()]))],
                ["bucket", "docs", "starts", "counts", "texts"],
            )

    return deal


def _in_earlier_document(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, (doc, start, count, data) in _buckets(batches, "<i8", "<i8", "<i8", "u1"):
            if bucket >= 0:
                rank = _ranks_in_runs(data, count, length)
                begin = np.cumsum(count) - count
                start = np.repeat(start - begin, count) + np.arange(len(rank))
                doc = np.repeat(doc, count)
                repeat = doc > _least_and_greatest(rank, doc)[0]
                doc, start = doc[repeat], start[repeat]
                first = _new(doc, start - np.arange(len(start))) if len(doc) else np.zeros(0, np.int64)
                doc, start, count = doc[first], start[first], np.diff(np.append(first, len(doc)))
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(start + count)], ["doc_id", "first", "last"])

    return find


def _later_copies(texts: DataFrame) -> DataFrame:
    """Texts that a document with a smaller doc_id has as a whole."""
    digests = texts.where(F.col("doc_id") > NO_ID).select("doc_id", "base", F.unhex(F.md5("text")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return digests.join(first, "digest").where("doc_id > first").select(F.col("doc_id").alias("copy_id"), F.col("base").alias("copy_base")).distinct()


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Bytes of each document covered by a string of ``length`` bytes that also starts in a document with a smaller doc_id.

    ``docs`` needs doc_id and text, read as UTF-8; other columns are ignored. Strings never cross documents and are
    judged on the input. Returns one row per row of ``docs``: doc_id, text (null: empty) and spans, an array of
    (first, last) in bytes, ``last`` excluded, that may touch or overlap. Rows without doc_id have no spans and lend none; rows
    with equal doc_ids are parts of one document, so they take nothing from each other. Copies of an earlier whole text are found by digest and not searched.
    """
    # all joins below deal the same columns out by doc_id, so that Spark shuffles the texts once
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # where a text stands in its document: texts under one id get places of their own, by hash
    texts = texts.withColumn("base", F.shiftleft(F.shiftrightunsigned(F.xxhash64("text"), 32), PART))
    held = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(shuffle_partitions(docs.sparkSession), held // BUCKET)  # every task writes a row for each, so no more than needed
    copies = staged(docs.sparkSession, _later_copies(texts))
    copied = (F.col("doc_id") == F.col("copy_id")) & (F.col("base") - F.col("copy_base") == 0)
    searched = texts.join(copies, copied, "left_anti")
    dealt = searched.mapInArrow(_short_ranks(length, buckets), "bucket long, ranks binary, docs binary")
    shared = dealt.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(_in_two_documents, "doc_id long, rank int")
    shared = shared.groupBy("doc_id").agg(F.collect_set("rank").alias("shared"))
    full = texts.join(shared, "doc_id").mapInArrow(
        _full_ranks(length, buckets), "bucket long, docs binary, starts binary, counts binary, texts binary"
    )
    runs = full.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(_in_earlier_document(length), "doc_id long, first long, last long")
    whole = copies.select("copy_id", F.col("copy_base").alias("first"), F.lit(None).cast("long").alias("last"))
    found = runs.select("doc_id", "first", F.col("last") + (length - 1)).union(whole).toDF("doc_id", "first", "last")
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    size = F.octet_length("text").cast("long")
    ours = F.filter("spans", lambda s: F.shiftright(s["first"], PART) == F.shiftright("base", PART))
    ended = F.transform(ours, lambda s: F.struct((s["first"] - F.col("base")).alias("first"), F.coalesce(s["last"] - F.col("base"), size).alias("last")))
    return texts.join(spans, "doc_id", "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "text", F.when((size >= length) & (F.col("doc_id") > NO_ID), ended).alias("spans")
    )


def without_spans(text: Column, spans: Column) -> Column:
    """A text without the given spans: struct n_bytes, n_removed, n_spans (maximal removed runs), kept (binary)
    and kept_sha256 (lowercase hex)."""

    @F.arrow_udf("struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary, kept_sha256: string>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts.cast(pa.binary()), spans):
            data = text.as_py() or b""
            kept, removed, runs, end = [], 0, 0, 0
            for first, last in sorted((s["first"], s["last"]) for s in found.as_py() or ()):
                if first > end or not runs:
                    kept.append(data[end:first])
                    runs += 1
                removed += max(0, last - max(first, end))
                end = max(end, last)
            kept.append(data[end:])
            whole = b"".join(kept)
            digest = hashlib.sha256(whole).hexdigest()
            rows.append({"n_bytes": len(data), "n_removed": removed, "n_spans": runs, "kept": whole, "kept_sha256": digest})
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()), ("kept_sha256", pa.string())]))

    return cut(text, spans)
