"""Elias-Fano coding of ascending integers: near-minimal space with direct access to any of them."""

from __future__ import annotations

import numpy as np

#: One select sample for so many values.
SAMPLE = 256


def encode(values: np.ndarray) -> dict:
    """Code ascending non-negative integers below 2**63; repeats are allowed.

    The lower bits of each value stand packed in ``low``; the upper bits, in ``high``, are as many zero bits as
    they grow by and then a one bit. ``samples`` has where every 256th one bit stands. That takes about
    2 + log2(greatest / count) bits a value.
    """
    values, count = np.asarray(values, np.int64), len(values)
    width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
    low = (values[:, None] >> np.arange(width)) & 1
    ones = (values >> width) + np.arange(count)
    high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
    high[ones] = 1
    return {
        "count": count,
        "width": width,
        "low": np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
        "high": np.packbits(high, bitorder="little").tobytes(),
        "samples": ones[::SAMPLE].astype("<u4").tobytes(),
    }


def select(code: dict, index: int) -> int:
    """The value at ``index``, reading only the bits after the nearest sample."""
    if not 0 <= index < code["count"]:
        raise IndexError(index)
    start = int(np.frombuffer(code["samples"], "<u4")[index // SAMPLE])
    skip, first, size = index % SAMPLE, start // 8, SAMPLE // 8
    high = np.frombuffer(code["high"], np.uint8)
    while True:
        ones = np.flatnonzero(np.unpackbits(high[first : first + size], bitorder="little")) + first * 8
        ones = ones[ones >= start]
        if len(ones) > skip:
            break
        size *= 2
    width, at = code["width"], index * code["width"]
    some = np.frombuffer(code["low"], np.uint8)[at // 8 : (at + width + 7) // 8]
    low = int.from_bytes(some.tobytes(), "little") >> at % 8 & ((1 << width) - 1)
    return int(ones[skip] - index) << width | low


def decode(code: dict) -> np.ndarray:
    """All values."""
    count, width = code["count"], code["width"]
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(code["high"], np.uint8), bitorder="little"))
    bits = np.unpackbits(np.frombuffer(code["low"], np.uint8), count=count * width, bitorder="little")
    low = bits.reshape(count, width).astype(np.int64) @ (1 << np.arange(width, dtype=np.int64))
    return ((ones - np.arange(count)) << width) | low
