"""Token ids of documents as concatenated binary arrays with Elias-Fano document boundaries.

A store is a Parquet folder of blocks. Each block holds the ids of consecutive documents, in
ascending doc_id order, as one little-endian array (16 bits an id if the vocabulary allows, else
32), and two Elias-Fano codes: where each document ends in that array, and the doc_ids. A reader
finds any document by two ``select`` calls, without a table of 64-bit offsets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spacetally.llm import elias_fano
from spacetally.llm.common import releasing

CODE = "struct<count: long, width: int, low: binary, high: binary, samples: binary>"
BLOCK = f"part int, block int, id_bytes int, tokens binary, n_tokens long, ends {CODE}, first_id long, last_id long, ids {CODE}"
#: Distinct words that the tokenizer gets in one call, and those that a Python worker remembers from task to task.
TOGETHER, REMEMBERED = 50_000, 1_000_000
#: Empty words, and words with white space at an end: the tokenizer doesn't split at the spaces around them.
_UNSPLIT = r"^$|^[\pZ\x00-\x20\x{85}]|[\pZ\x00-\x20\x{85}]$"


class TextEncoder:
    """Ids of many texts at once, with every distinct word encoded once.

    Byte-level tokenizers never merge across a single space between two other characters, so
    a text's ids are those of its first word and of each further word with its space. Texts with
    other spaces, and all texts of other tokenizers, are encoded as they are.
    """

    def __init__(self, tokenizer_json: str, dtype: str):
        self.tokenizer, self.dtype = Tokenizer.from_str(tokenizer_json), dtype
        self.by_word = _splits_at_spaces(self.tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values(), default=0) + 1, bool)  # ids that start with a space
        self.opens[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self._forget()

    def _forget(self) -> None:
        self.words, self.pool = pa.array([], pa.string()), np.zeros(0, self.dtype)
        self.starts = self.sizes = np.zeros(0, np.int64)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Places of distinct words in ``starts`` and ``sizes``, which say where in ``pool`` their ids with a space before are."""
        fresh = words.filter(pc.is_null(pc.index_in(words, self.words)))
        if len(self.words) + len(fresh) > REMEMBERED:
            self._forget()
            fresh = words
        spaced = pc.binary_join_element_wise(" ", fresh, "")
        ids = [self.plain(["".join(spaced[at : at + TOGETHER].to_pylist())])[0] for at in range(0, len(spaced), TOGETHER)]
        self.words, self.pool = pa.concat_arrays([self.words, fresh]), np.concatenate([self.pool, *ids])
        self.starts = np.flatnonzero(self.opens[self.pool])
        self.sizes = np.diff(np.append(self.starts, len(self.pool)))
        return pc.index_in(words, self.words).to_numpy()

    def plain(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null is empty."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            yield from (self.plain([text.as_py()])[0] for text in texts)
            return
        split = pc.split_pattern(texts, " ")
        words, cuts = split.flatten().dictionary_encode(), split.offsets.to_numpy() - split.offsets[0].as_py()
        distinct, codes = words.dictionary, words.indices.to_numpy()
        unsplit = pc.match_substring_regex(distinct, _UNSPLIT)
        known = self._look_up(pc.if_else(unsplit, "-", distinct))
        starts, sizes, unsplit = self.starts[known], self.sizes[known], unsplit.to_numpy(zero_copy_only=False)
        for text, first, last in zip(texts, cuts, cuts[1:]):
            further = codes[first + 1 : last]
            if not len(further) or unsplit[codes[first:last]].any():
                yield self.plain([text.as_py()])[0]
                continue
            size = sizes[further]
            places = np.repeat(starts[further] - np.cumsum(size) + size, size) + np.arange(size.sum())
            yield np.concatenate([*self.plain([distinct[codes[first]].as_py()]), self.pool[places]])


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer treats words as ``TextEncoder`` does: plain byte-level splitting of unchanged text."""
    kind, added = type(tokenizer.pre_tokenizer).__name__, tokenizer.get_added_tokens_decoder().values()
    plain = kind == "ByteLevel" and tokenizer.normalizer is None and not tokenizer.pre_tokenizer.add_prefix_space
    return plain and not any(token.lstrip or token.rstrip or " " in token.content for token in added)


@cache
def _encoder(tokenizer_json: str, dtype: str) -> TextEncoder:
    """One for each Python worker."""
    return TextEncoder(tokenizer_json, dtype)


def _packer(tokenizer_json: str, end_id: int, block_tokens: int):
    known = Tokenizer.from_str(tokenizer_json)
    dtype = "<u2" if max(known.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer_json, dtype), np.array([end_id], dtype).tobytes()
        part, block, ids, arrays, held = TaskContext.get().partitionId(), 0, [], [], 0

        def full() -> pa.RecordBatch:
            size = len(end)
            ends = np.cumsum([len(a) // size for a in arrays])
            row = {
                "part": part, "block": block, "id_bytes": size, "tokens": b"".join(arrays), "n_tokens": int(ends[-1]),
                "ends": elias_fano.encode(ends), "first_id": ids[0], "last_id": ids[-1],
                "ids": elias_fano.encode(np.array(ids) - ids[0]),
            }
            return pa.RecordBatch.from_pylist([row], SCHEMA)

        for batch in batches:
            for doc_id, tokens in zip(batch["doc_id"], encoder.encode(batch["text"])):
                arrays.append(tokens.tobytes() + end)
                ids.append(doc_id.as_py())
                held += len(arrays[-1]) // len(end)
                if held >= block_tokens:
                    yield full()
                    block, ids, arrays, held = block + 1, [], [], 0
        if ids:
            yield full()

    return pack


_CODE = pa.struct([("count", pa.int64()), ("width", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary())])
SCHEMA = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("id_bytes", pa.int32()), ("tokens", pa.binary()),
     ("n_tokens", pa.int64()), ("ends", _CODE), ("first_id", pa.int64()), ("last_id", pa.int64()), ("ids", _CODE)]
)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, block_tokens: int = 1 << 20) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the store to ``path``, a new folder.

    A null text is empty and gives only ``end_id``, which ends every document. Repeated doc_ids stay, each row a
    document; rows without doc_id are left out, as the format can't address them. No special tokens are added.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        pack = _packer(f.read(), end_id, block_tokens)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(releasing(pack), BLOCK).write.parquet(path)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            tokens = np.frombuffer(row["tokens"], f"<u{row['id_bytes']}")
            ends = elias_fano.decode(row["ends"])
            starts = np.concatenate([[0], ends[:-1]])
            sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
            columns = [np.full(len(ends), row["part"]), np.full(len(ends), row["block"]), elias_fano.decode(row["ids"]) + row["first_id"],
                       starts, ends - starts, np.array(sums, np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "block", "doc_id", "start", "n_tokens", "ids_crc32"])


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a store back: per document doc_id, start (ids of all documents before it), n_tokens and ids_crc32,
    the CRC-32 of its ids as little-endian unsigned 32-bit integers."""
    blocks = spark.read.parquet(path)
    inside = blocks.select("part", "block", "id_bytes", "tokens", "ends", "first_id", "ids").mapInArrow(
        _unpack, "part long, block long, doc_id long, start long, n_tokens long, ids_crc32 long"
    )
    sizes = blocks.select("part", "block", "n_tokens")
    # parts are as many as the writing job had tasks, so their running sum is small work
    before = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", _before("n", Window.orderBy("part")).alias("earlier"))
    shift = sizes.join(before, "part").select(
        "part", "block", (F.col("earlier") + _before("n_tokens", Window.partitionBy("part").orderBy("block"))).alias("shift")
    )
    return inside.join(shift, ["part", "block"]).select("doc_id", (F.col("start") + F.col("shift")).alias("start"), "n_tokens", "ids_crc32")


def _before(column: str, window) -> F.Column:
    return F.sum(column).over(window) - F.col(column)


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document, once for each row that had its doc_id; only blocks that can hold it are read."""
    found = []
    for row in spark.read.parquet(path).where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id)).toLocalIterator():
        ids, ends = row["ids"].asDict(), row["ends"].asDict()
        low, high = 0, ids["count"]
        while low < high:
            middle = (low + high) // 2
            low, high = (middle + 1, high) if elias_fano.select(ids, middle) + row["first_id"] < doc_id else (low, middle)
        while low < ids["count"] and elias_fano.select(ids, low) + row["first_id"] == doc_id:
            start = elias_fano.select(ends, low - 1) if low else 0
            found.append(np.frombuffer(row["tokens"], f"<u{row['id_bytes']}")[start : elias_fano.select(ends, low)])
            low += 1
    return found
