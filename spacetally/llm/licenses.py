"""Licence notices in texts by a positional index of rare words.

The index lists, for the rarest words of every licence text, where they stand in it. Each of these words in a file votes for the place at which the
licence would start. Where enough votes fall close together, some words apart from each other at most, the licence's key phrase must
stand near its place too. So notices are found that were cut, or reworded around the key phrase.

Short notices that only name a licence are found by their key phrase alone, from its rarest word on.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spacetally.llm.licence_texts import WORDINGS, Wording


class Notice(NamedTuple):
    label: str
    wording: str
    key: str  # part of the wording


#: Usual wordings, as lower-cased words.
NOTICES = (
    Notice("mit", "released under the mit license", "under the mit license"),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
)
#: The notices whose places are counted as certain.
BASE = NOTICES[:3]
PLACES = "array<struct<label:string,word:int,base:boolean,score:double>>"
#: Anything but ASCII letters and digits and non-ASCII characters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased words of a text; none for a null text."""
    return F.coalesce(F.array_remove(F.split(F.lower(text), SEPARATORS), ""), F.array().cast("array<string>"))


def rarity(docs: DataFrame, known: Iterable[str]) -> dict[str, float]:
    """Inverse document frequency, over all of ``docs``, of every word in ``known``."""
    known = sorted(set(known))
    found = F.array_distinct(F.filter(words_of(F.col("text")), lambda w: w.isin(known)))
    counts = docs.select(F.explode(F.array_append(found, "")).alias("word")).groupBy("word").count()
    seen = {row["word"]: row["count"] for row in counts.collect()}  # one row for each known word at most
    total = seen.get("", 0)
    return {w: math.log((total + 1) / (seen.get(w, 0) + 1)) + 0.01 for w in known}


def split_words(text: str) -> list[str]:
    """What ``words_of`` gives, for a text of ASCII letters."""
    return re.sub(SEPARATORS, " ", text.lower()).split()


def _standing(words: Column, phrase: list[str], near: Column, slack: int) -> Column:
    """Whether ``phrase`` stands in ``words`` from ``near`` on, up to ``slack`` words off."""
    start = F.greatest(near - slack, F.lit(0))
    around = F.array_join(F.slice(words, start + 1, len(phrase) + 2 * slack), " ")
    return F.concat(F.lit(" "), around, F.lit(" ")).contains(f" {' '.join(phrase)} ")


def postings(wording: Wording, weight: dict[str, float], rare: int) -> dict[str, int]:
    """The index's words of one licence text, ``rare`` and half of its words at most, and where each first stands."""
    words = split_words(wording.text)
    first = {w: words.index(w) for w in dict.fromkeys(words)}
    return {w: first[w] for w in sorted(first, key=lambda w: (-weight[w], first[w]))[: min(rare, len(first) // 2)]}


def with_licence_texts(split: DataFrame, weight: dict[str, float], wordings: tuple[Wording, ...], rare: int = 24, votes: int = 5, slack: int = 12) -> DataFrame:
    """Adds ``licensed`` to rows with ``words``: the places of licence texts.

    A place needs ``votes`` indexed words, with no more than ``slack`` words put in or left out between. Its score is the share of the indexed words that agree.
    """
    index = [postings(wording, weight, rare) for wording in wordings]
    listed = sorted(set().union(*index))
    hit = F.transform("words", lambda w, at: F.when(w.isin(listed), F.struct(w.alias("word"), at.alias("at"))))
    rows = split.withColumn("hits", F.filter(hit, lambda h: h.isNotNull()))

    # each step is a column of its own, as an expression inside a lambda is worked out again for every element
    def starts(stands: dict[str, int]) -> Column:
        names, places = F.array(*map(F.lit, stands)), F.array(*map(F.lit, stands.values()))
        ours = F.filter("hits", lambda h: h["word"].isin(list(stands)))
        found = F.transform(ours, lambda h: h["at"] - F.get(places, F.array_position(names, h["word"]).cast("int") - 1))
        return F.when(F.size("hits") >= votes, F.array_sort(found)).otherwise(F.array().cast("array<int>"))

    def reach(start: str, many: int):
        return lambda s, i: F.coalesce(F.get(start, i + (many - 1)) - s <= slack, F.lit(False))

    each = range(len(index))
    rows = rows.withColumns({f"start{k}": starts(index[k]) for k in each})
    rows = rows.withColumns({f"crowd{k}": F.filter(f"start{k}", reach(f"start{k}", votes)) for k in each})

    def places(k: int) -> Column:
        wording, size = wordings[k], len(index[k])
        phrase, whole, crowd = wording.key.split(), split_words(wording.text), f"crowd{k}"
        ahead = next(i for i in range(len(whole)) if whole[i : i + len(phrase)] == phrase)
        # of starts that follow each other closely, the first stands for all
        apart = F.filter(crowd, lambda s, i: (i == 0) | (s - F.get(crowd, i - 1) > slack))
        proven = F.filter(apart, lambda s: _standing(F.col("words"), phrase, s + ahead, 2 * slack))
        agree = lambda s: F.size(F.filter(f"start{k}", lambda other: other.between(s, s + slack)))
        place = lambda s: F.struct(
            F.lit(wording.label).alias("label"), F.greatest(s, F.lit(0)).alias("word"), F.lit(False).alias("base"), F.least(agree(s) / size, F.lit(1.0)).alias("score")
        )
        return F.when(F.size(crowd) > 0, F.transform(proven, place)).otherwise(F.array().cast(PLACES))

    return rows.withColumn("licensed", F.concat(*map(places, each)))


def scan(
    docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, base: tuple[Notice, ...] = BASE, wordings: tuple[Wording, ...] = WORDINGS
) -> DataFrame:
    """Licence notices of every row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, n_words and places: an array of (label, word, base, score), for each place where a key phrase of ``notices``
    stands word by word, and each where one of the licence texts in ``wordings`` does. ``word`` is the first word, counted from 0; ``score``
    is how much of the wording stands there, 0 to 1. Null, empty and unlicensed texts have no places; repeated rows are all returned.
    """
    weight = rarity(docs, [w for n in notices for w in n.wording.split()] + [w for wording in wordings for w in split_words(wording.text)])
    anchors = [max(enumerate(n.key.split()), key=lambda at: weight[at[1]]) for n in notices]
    rare = sorted({word for _, word in anchors})
    split = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    positions = F.filter(F.transform("words", lambda w, at: F.when(w.isin(rare), at)), lambda at: at.isNotNull())

    def places(notice: Notice, shift: int) -> Column:
        phrase, wording = notice.key.split(), notice.wording.split()
        ahead = next(i for i in range(len(wording)) if wording[i : i + len(phrase)] == phrase)
        there = lambda first, words, by: [F.coalesce(F.get("words", first + (i - by)) == w, F.lit(False)) for i, w in enumerate(words)]
        firsts = F.filter(F.transform("rare", lambda at: at - shift), lambda first: (first >= 0) & reduce(Column.__and__, there(first, phrase, 0)))
        total = sum(weight[w] for w in wording)
        score = lambda first: sum((F.when(same, weight[w] / total).otherwise(0.0) for same, w in zip(there(first, wording, ahead), wording)), F.lit(0.0))
        return F.transform(
            firsts,
            lambda first: F.struct(
                F.lit(notice.label).alias("label"), first.alias("word"), F.lit(notice in base).alias("base"), F.least(score(first), F.lit(1.0)).alias("score")
            ),
        )

    indexed = with_licence_texts(split.withColumn("rare", positions), weight, wordings)
    named = F.when(F.size("rare") > 0, F.concat(*(places(n, shift) for n, (shift, _) in zip(notices, anchors)))).otherwise(F.array().cast(PLACES))
    return indexed.select("doc_id", F.size("words").cast("long").alias("n_words"), F.concat(named, "licensed").alias("places"))
