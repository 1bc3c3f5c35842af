"""Quality rules whose cutoffs come with a guarantee.

Each document is measured (symbols, capitals, repetition and so on). Part of the labelled documents gives, for each stratum, ladders of
cutoffs from loose to strict. On the others, held out, an exact binomial test tells how far a ladder can be
climbed so that, with the given confidence for all strata at once, no more than a given share of good documents is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from spacetally.llm.common import broadcast_if_small
from spacetally.session import staged

SYMBOLS = "#*$%&|<>"
#: What the rules look at. Only high values count against a text.
SIGNALS = ("symbols", "capitals", "marks", "digits", "long_words", "repeated_lines", "repeated_words")
#: Steps of a ladder: the share of good documents that each single signal's cutoff would reject.
LADDER = (0.0005, 0.001, 0.002, 0.003, 0.005, 0.0075, 0.01, 0.015, 0.02, 0.03, 0.05)
#: Texts are read in pieces of so many bytes.
PIECE = 1 << 22
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: np.ndarray) -> int:
    """Words inside runs of three that come more than once; ``words`` holds a number for each word."""
    if len(words) < 4:
        return 0
    size = int(words.max()) + 1
    _, pairs = np.unique(words[:-1] * size + words[1:], return_inverse=True)
    _, runs, often = np.unique(pairs[:-1] * size + words[2:], return_inverse=True, return_counts=True)
    again = np.flatnonzero(often[runs] > 1)
    covered = np.zeros(len(words), bool)
    for step in range(3):
        covered[again + step] = True
    return int(covered.sum())


def measure_text(data: bytes) -> tuple[float, ...]:
    """``COUNTS`` and then ``SIGNALS`` of one text."""
    numbers: dict[bytes, int] = {}
    ids, start = [], 0
    while start < len(data):  # a piece ends before white space, so that no word is cut
        end = start + PIECE
        while end < len(data) and not data[end : end + 1].isspace():
            end += 1
        ids.append(np.array([numbers.setdefault(w, len(numbers)) for w in data[start:end].split()], np.int64))
        start = end
    words = np.concatenate(ids) if ids else np.zeros(0, np.int64)
    kinds = sum((np.bincount(np.frombuffer(data, np.uint8, min(PIECE, len(data) - at), at), minlength=256) for at in range(0, len(data), PIECE)), np.zeros(256, int))
    of = lambda chars: int(kinds[list(chars)].sum())
    seen, lines, doubled = set(), 0, 0
    for line in data.split(b"\n"):
        if line and not line.isspace():
            lines, doubled = lines + 1, doubled + (line in seen)
            seen.add(line)
    n, repeated = len(words), repeated_words(words)
    chars = len(data) - of(range(0x80, 0xC0)) - of(b" \t\n\r\v\f")
    symbols, capitals, digits = of(SYMBOLS.encode()), of(range(65, 91)), of(range(48, 58))
    marks = of(range(33, 127)) - capitals - digits - of(range(97, 123))
    share = lambda part, whole: part / whole if whole else 0.0
    return (
        n, chars, symbols, doubled, repeated,
        share(symbols, n), share(capitals, capitals + of(range(97, 123))), share(marks, n), share(digits, chars), share(chars, n),
        share(doubled, lines), share(repeated, n),
    )


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS] + [StructField(s, DoubleType()) for s in SIGNALS]))
def measured(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Counts and signals of whole texts; a null text is empty."""
    for batch in texts:
        found = [measure_text(text.as_buffer().to_pybytes() if text.is_valid else b"") for text in batch.cast(pa.large_binary())]
        columns = list(zip(*found)) or [()] * (len(COUNTS) + len(SIGNALS))
        types = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(SIGNALS)
        yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*COUNTS, *SIGNALS])


def chance(failures: int, trials: int, rate: float) -> float:
    """Probability of at most ``failures`` in ``trials`` if each fails with probability ``rate``."""
    if failures >= trials:
        return 1.0
    term = math.exp(
        math.lgamma(trials + 1) - math.lgamma(failures + 1) - math.lgamma(trials - failures + 1)
        + failures * math.log(rate) + (trials - failures) * math.log1p(-rate)
    )
    total = 0.0
    for k in range(failures, -1, -1):
        total += term
        if term <= total * 1e-17 and k < trials * rate:
            break
        term *= k * (1 - rate) / ((trials - k + 1) * rate)
    return min(total, 1.0)


def _step(ladder: Column) -> Column:
    """The loosest step of a stratum's ``ladder`` that rejects a document, from 0; ``len(LADDER)`` if none does."""
    first = [F.array_position(F.transform(ladder[s], lambda cut: F.col(s) > cut), True) for s in SIGNALS]
    return F.least(*(F.when(at > 0, at - 1).otherwise(len(LADDER)) for at in first)).cast("int")


def calibrate(labelled: DataFrame, limit: float = 0.05, confidence: float = 0.95) -> DataFrame:
    """Cutoffs for each stratum, from labelled texts: ``stratum``, ``digest`` of the text, ``good`` and the ``SIGNALS``.

    Half of the texts, told by digest, set the ladders: step i cuts each signal where it would reject ``LADDER[i]`` of the good
    ones. The other half tests the steps from the loosest on, up to the first at which a share of ``limit`` of rejected good texts can't be
    ruled out at level (1 - confidence) / number of strata. Steps tested in a fixed order need no further correction, so all strata keep the
    limit together with the given confidence. Among the steps that passed, the one that best parts bad texts from good ones is taken.

    Copies of a text count once, as its worst label. Returns stratum, ladder, step, good and lost (held-out good texts and those rejected);
    step is -1 where too few labels prove nothing, so nothing is rejected there.
    """
    texts = labelled.where("good is not null").groupBy("stratum", "digest").agg(F.min("good").alias("good"), *(F.max(s).alias(s) for s in SIGNALS))
    texts = texts.withColumn("fit", F.pmod(F.xxhash64("digest"), F.lit(2)) == 0)
    quantiles = [1 - share for share in LADDER]
    ladders = texts.where("fit and good").groupBy("stratum").agg(F.struct(*(F.percentile_approx(s, quantiles, 10_000).alias(s) for s in SIGNALS)).alias("ladder"))
    ladders = staged(labelled.sparkSession, ladders.withColumnRenamed("stratum", "of"))
    strata = max(1, ladders.count())
    placed = texts.where("not fit").join(ladders, F.col("stratum").eqNullSafe(F.col("of"))).select("stratum", "good", _step(F.col("ladder")).alias("at"))
    counts = placed.groupBy("stratum", "at").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))

    def choose(key, rows):
        good, bad = np.zeros(len(LADDER) + 1, int), np.zeros(len(LADDER) + 1, int)
        good[rows["at"]], bad[rows["at"]] = rows["good"], rows["bad"]
        lost, caught = good.cumsum()[:-1], bad.cumsum()[:-1]
        risks = [chance(int(k), int(good.sum()), limit) for k in lost]
        proven = next((i for i, risk in enumerate(risks) if risk > (1 - confidence) / strata), len(LADDER))
        gain = caught[:proven] / max(1, bad.sum()) - lost[:proven] / max(1, good.sum())
        step = int(gain.argmax()) if proven else -1
        return rows.head(1)[["stratum"]].assign(step=step, good=int(good.sum()), lost=int(lost[step]) if proven else 0)

    kind = placed.schema["stratum"].dataType.simpleString()
    chosen = counts.groupBy("stratum").applyInPandas(choose, f"stratum {kind}, step int, good long, lost long")  # a dozen rows a group
    return ladders.join(chosen, F.col("of").eqNullSafe(F.col("stratum"))).drop("of")


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", fewest: int = 50, **options) -> DataFrame:
    """Measure every row of ``docs`` (doc_id, text and ``stratum``) and decide whether to keep it.

    ``labels``: doc_id and quality, 0 for bad; a document with several labels counts by its worst. ``base_failed``: fewer than ``fewest`` words, or
    more than half of them repeated. Those go, and so do texts beyond their stratum's cutoffs, see ``calibrate``. A null text has no words;
    null strata form one; a stratum without labels has no cutoffs. Repeated rows stay and are judged alike. Returns doc_id, ``COUNTS``, ``SIGNALS``,
    base_failed, step (of the ladder, from 0, that first rejects the text) and kept.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.col(stratum).alias("stratum"), F.xxhash64("text").alias("digest"), measured("text").alias("m"))
    rows = staged(spark, rows.select("doc_id", "stratum", "digest", "m.*"))
    failed = (F.col("n_words") < fewest) | (2 * F.col("n_repeat_words") > F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    marks = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    cutoffs = calibrate(rows.where("not base_failed").join(marks, "doc_id"), **options)
    cutoffs = broadcast_if_small(cutoffs.where("step >= 0").select(F.col("stratum").alias("of"), "ladder", F.col("step").alias("proven")), 10_000)
    told = rows.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left").withColumn("step", _step(F.col("ladder")))
    kept = ~F.col("base_failed") & F.coalesce(F.col("step") > F.col("proven"), F.lit(True))
    return told.select("doc_id", *COUNTS, *SIGNALS, "base_failed", "step", kept.alias("kept"))
