"""Language identification with error-correcting output codes.

Every language gets a codeword. For each codeword bit a binary classifier over hashed byte
n-grams says on which side a text lies; the text gets the language whose codeword has the
least weighted loss against all bits, so that single wrong bits are outvoted.

Training is one counting pass over all labelled texts: a bit's n-gram weight is the log-odds
of the n-gram among the languages with that bit set against those without, every language
counting alike however many texts it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetally.llm.common import text_pieces

#: n-gram lengths in bytes, and hash buckets for each length. They bound the model: buckets x lengths x languages.
LENGTHS, BUCKETS = (3, 4), 1 << 15
SLOTS = len(LENGTHS) * BUCKETS
UNKNOWN = "und"
#: Letters and the bytes of non-ASCII characters stay; any other byte reads as a space.
_LETTERS = np.array([b if chr(b).isalpha() or b > 127 else 32 for b in range(256)], np.uint8)
RESULT = "struct<lang_pred: string, score: double, ambiguous: boolean>"


def codewords(languages: int) -> np.ndarray:
    """One row of +1/-1 for each language, at least half of the bits apart where possible.

    Up to seven languages use every way of splitting them in two; more use the best of 200 seeded
    random codes of 10 log2(languages) bits.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 7:
        splits = np.arange(1, 1 << (languages - 1))
        return 1.0 - 2 * ((splits >> np.arange(languages)[:, None]) & 1)
    random, bits = np.random.default_rng(languages), int(np.ceil(10 * np.log2(languages)))

    def apart(code: np.ndarray) -> float:
        likeness = np.abs(code @ code.T)
        return -np.max(likeness - np.diag(np.diag(likeness)))

    return max((random.choice([-1.0, 1.0], (languages, bits)) for _ in range(200)), key=apart)


def _grams(data: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """For each length the slot of the n-gram at every byte; ``SLOTS`` where it would leave its text or has no letter."""
    data = _LETTERS[data].astype(np.uint32)
    for k, length in enumerate(LENGTHS):
        code = np.zeros(len(data), np.uint32)
        for i in range(min(length, len(data))):
            code[: len(data) - i] |= data[i:] << np.uint32(8 * i)
        slots = ((code * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int32) + k * BUCKETS
        slots[code == sum(32 << 8 * i for i in range(length))] = SLOTS
        for back in range(1, length):
            over = ends - back
            slots[over[over >= 0]] = SLOTS
        yield slots


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        lang = batch["lang"].dictionary_encode()
        names, codes = lang.dictionary.to_pylist(), lang.indices.to_numpy()
        for p in text_pieces(pc.utf8_lower(batch["text"])):
            of = np.repeat(codes[p.first : p.last], np.diff(p.offsets)).astype(np.int64)
            for slots in _grams(p.data, p.offsets[1:]):
                found = np.bincount(of * (SLOTS + 1) + slots, minlength=len(names) * (SLOTS + 1))
                for name, row in zip(names, found.reshape(len(names), -1)):
                    counts[name] = counts.get(name, 0) + row[:SLOTS]
    for name, row in counts.items():
        slots = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(slots), pa.string()), pa.array(slots), pa.array(row[slots])], ["lang", "slot", "n"]
        )


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # language x bit, +1 or -1
    weights: np.ndarray  # slot x bit, log-odds; the last row is 0
    scale: np.ndarray  # of each bit: the log-odds of a typical text
    trust: np.ndarray  # language x bit: how surely that bit's classifier tells this language, adding up to 1


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled`` (text, lang). Rows without text or lang are skipped; no rows, no languages.

    What reaches the driver is one count for each language and n-gram slot, whatever the number of texts.
    """
    rows = (
        labelled.where("text is not null and lang is not null")
        .select("text", "lang")
        .mapInArrow(_count, "lang string, slot long, n long")
        .groupBy("lang", "slot")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(set(rows["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((SLOTS + 1, 1), np.float32), np.ones(1), np.zeros((0, 1)))
    counts = np.zeros((len(languages), SLOTS))
    counts[np.searchsorted(languages, rows["lang"].to_pylist()), rows["slot"].to_numpy()] = rows["n"].to_numpy()
    share = 0.99 * counts / np.maximum(counts.sum(1, keepdims=True), 1) + 0.01 / SLOTS
    code = codewords(len(languages))
    weights = np.zeros((SLOTS + 1, code.shape[1]), np.float32)
    for bit in range(code.shape[1]) if len(languages) > 1 else ():
        ours = code[:, bit] > 0
        weights[:SLOTS, bit] = np.log(share[ours].mean(0) / share[~ours].mean(0))
    typical = np.maximum(share @ weights[:SLOTS] * code, 1e-6)
    return LanguageModel(languages, code, weights, typical.mean(0), typical / typical.sum(1, keepdims=True))


def _decide(model: LanguageModel, texts: pa.Array, least_margin: float) -> pa.Array:
    sums, seen = np.zeros((len(texts), model.code.shape[1])), np.zeros(len(texts))
    for p in text_pieces(pc.utf8_lower(texts), size=1 << 19):
        rows = np.flatnonzero(np.diff(p.offsets))
        for slots in _grams(p.data, p.offsets[1:]) if len(rows) else ():
            sums[p.first + rows] += np.add.reduceat(model.weights[slots], p.offsets[rows], axis=0)
            seen[p.first + rows] += np.add.reduceat(slots < SLOTS, p.offsets[rows], dtype=np.int64)
    lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    if not model.languages:
        names, score, unsure = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.ones(len(texts), bool)
    else:
        votes = np.clip(sums / np.maximum(seen, 1)[:, None] / model.scale, -8, 8)
        loss = np.stack([np.exp(-votes * word) @ trust for word, trust in zip(model.code, model.trust)], 1)
        order = np.argsort(loss, axis=1, kind="stable")
        best = np.take_along_axis(loss, order[:, :2], 1)
        score = 1 - best[:, 0] / best[:, 1] if len(model.languages) > 1 else np.ones(len(texts))
        names = np.where(lettered, np.array(model.languages, object)[order[:, 0]], UNKNOWN)
        score = np.where(lettered, score, 0.0)
        unsure = score < least_margin
    return pa.StructArray.from_arrays(
        [pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(unsure)], ["lang_pred", "score", "ambiguous"]
    )


def language(model: LanguageModel, text: Column, least_margin: float = 0.02) -> Column:
    """The language of a whole text as struct (lang_pred, score, ambiguous).

    ``score`` is 0 to 1: how much smaller the loss of the nearest codeword is than that of the next.
    Below ``least_margin`` two languages fit alike and ``ambiguous`` is true. A null text, or one without
    any letter, is ``und`` with score 0.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def decide(texts: pa.Array) -> pa.Array:
        return _decide(shared.value, texts, least_margin)

    return decide(text)
