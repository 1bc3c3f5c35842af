"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighing as often as it occurs. For every sample, each word draws
two gamma numbers and an offset from its own hash, and these and its weight give it a score; the word
with the least score is the sample. Two texts then agree in a sample with a probability equal to
their generalised Jaccard similarity: the sum of the lesser weights over the sum of the greater.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from spacetally.llm.common import mix64, text_pieces

SAMPLES = 128
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Exponential numbers for 16 random bits.
_EXPONENTIAL = -np.log((np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float32)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    ahead, back = np.full(size, _BASE), np.full(size, np.uint64(pow(int(_BASE), -1, 1 << 64)))
    ahead[0] = back[0] = 1
    return np.multiply.accumulate(ahead), np.multiply.accumulate(back)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word between white space: the text it stands in, and a hash of its bytes."""
    word = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], word[:-1]])
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    ends = np.flatnonzero(word & (~np.concatenate([word[1:], [False]]) | edge[1:])) + 1
    ahead, back = _powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * ahead[:-1])])
    return np.searchsorted(offsets, starts, "right") - 1, mix64((sums[ends] - sums[starts]) * back[starts])


def _bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text numbers in order, word hashes and counts, for some whole texts at a time."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def counted() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, word = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((word, row))
        row, word = row[order], word[order]
        first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (word[1:] != word[:-1])]))
        return row[first], word[first], np.diff(np.append(first, len(row)))

    for p in text_pieces(pc.utf8_lower(texts), size=1 << 19):
        if held and not p.base:
            yield counted()
            held = []
        row, word = word_hashes(p.data, p.offsets) if len(p.data) else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        if len(row):
            held.append((row + p.first, word))
    if held:
        yield counted()


def _scores(word: np.ndarray, log_weight: np.ndarray, samples: np.ndarray) -> np.ndarray:
    """Of every word in every sample; a score depends on the weight only through its level there."""
    bits = mix64(word[:, None] ^ samples)
    field = lambda at: _EXPONENTIAL[(bits >> np.uint64(at)) & np.uint64(0xFFFF)]
    step, size = field(0) + field(16), field(32) + field(48)
    offset = ((bits * _BASE) >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
    level = np.floor(log_weight[:, None] / step + offset)
    return np.log(size) - step * (level - offset + np.float32(1))


def signatures(texts: pa.Array, samples: int = SAMPLES) -> np.ndarray:
    """Two bytes for each text and sample; all zero for a text without words."""
    result = np.zeros((len(texts), samples), np.uint16)
    salts = mix64(np.arange(1, samples + 1).astype(np.uint64))
    for row, word, count in _bags(texts):
        weighted, place = np.unique(word ^ mix64(count.astype(np.uint64)), return_index=True, return_inverse=True)[1:]
        logs, starts = np.log(count[weighted]).astype(np.float32), np.flatnonzero(np.diff(row, prepend=-1))
        for at in range(0, samples, 16):
            scores = _scores(word[weighted], logs, salts[at : at + 16])
            least = np.minimum.reduceat(scores[place], starts, axis=0)
            result[row[starts], at : at + 16] = (least.view(np.uint32) * np.uint32(2654435761)) >> np.uint32(16)
    return result


def fingerprints(*texts: Column, samples: int = SAMPLES) -> Column:
    """Fingerprints of some texts of a row, as array of binary of two bytes a sample.

    Words are lower-cased and split at white space. Equal texts have equal fingerprints; null, empty and blank
    texts all have the one of zero bytes. Whole texts are read, in pieces if they are long.
    """

    @F.arrow_udf("array<binary>")
    def sign(*columns: pa.Array) -> pa.Array:
        rows, width = len(columns[0]), len(columns)
        # side by side, so that texts of a row that share words are worked on together
        order = np.arange(rows * width).reshape(width, rows).T.ravel()
        found = signatures(pa.concat_arrays([c.cast(pa.large_string()) for c in columns]).take(pa.array(order)), samples)
        values = pa.array([r.tobytes() for r in found], pa.binary())
        return pa.ListArray.from_arrays(pa.array(np.arange(0, rows * width + 1, width), pa.int32()), values)

    return sign(*texts)


def likeness(one: Column, other: Column) -> Column:
    """The share of samples in which two fingerprints agree: an estimate of the texts' generalised Jaccard similarity,
    0 to 1. Null if either is null."""

    @F.arrow_udf("double")
    def agree(a: pa.Array, b: pa.Array) -> pa.Array:
        both = (None if None in (x, y) else (np.frombuffer(x, np.uint16) == np.frombuffer(y, np.uint16)).mean() for x, y in zip(a.to_pylist(), b.to_pylist()))
        return pa.array(both, pa.float64())

    return agree(one, other)
