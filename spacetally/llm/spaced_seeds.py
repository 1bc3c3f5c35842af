"""Finding benchmark passages in documents with spaced seeds.

A seed is the hash of some of the words in a short window; a fixed mask says which, so that a
substituted word under a gap leaves the seed as it was. Seeds shared by a document and a
benchmark item line both up word by word, and the words around are then compared along that line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spacetally.llm.common import broadcast_if_small

#: Word positions that a seed reads (1) or ignores (0).
MASKS = ("1101101", "11001011")
#: Short items are also looked up by runs of so many words: one is left whole by a substitution in 8 words, or two in 12.
RUN = "1111"
#: Items with fewer words can fall short of the least score by two substitutions.
SHORT = 18
#: Runs of anything but letters, digits and marks separate words.
SEPARATORS = r"[^\p{L}\p{N}\p{M}]+"


def words_of(text: Column) -> Column:
    """Lower-cased words of a text; none for a null text."""
    return F.coalesce(F.array_remove(F.split(F.lower(text), SEPARATORS), ""), F.array().cast("array<string>"))


def seeds(texts: DataFrame, key: str, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """One row for each place where a mask fits into a text: the key, the word position ``at`` and the ``seed``."""
    hashed = texts.select(key, F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    size, places = F.size("words"), F.sequence(F.lit(0), F.size("words") - 1)

    def along(mask: str) -> Column:
        read = [i for i, bit in enumerate(mask) if bit == "1"]
        seed = lambda at: F.xxhash64(F.lit(int(mask, 2)), *(F.get("words", at + i) for i in read))
        return F.transform(places, lambda at: F.when(at <= size - len(mask), seed(at)))

    found = F.posexplode(F.concat(*(along(mask) for mask in masks))).alias("place", "seed")
    rows = hashed.where(size > 0).select(key, size.alias("size"), found).where("seed is not null")
    return rows.select(key, (F.col("place") % F.col("size")).alias("at"), "seed")


def overlaps(
    docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS, least: int = 12, penalty: int = 2, share: float = 0.86
) -> DataFrame:
    """Documents that hold a passage of a benchmark item, up to substituted words.

    ``docs``: doc_id and text; ``benchmark``: item_id and text; other columns are ignored. Along each line that a
    shared seed gives, an equal word counts 1 and a different one takes off ``penalty``; a passage is found if some
    stretch reaches ``least``, or if ``share`` of the item's words are equal, which lets short items differ in a word
    or two. Items of fewer words than ``RUN`` must occur as they are. Rows without id or text match nothing. Returns one row per doc_id and item_id: matched_words (the score of
    the best stretch) and offset (document position of the item's first word along it).
    """
    items = benchmark.where("item_id is not null and text is not null")
    length = F.size(words_of(F.col("text")))
    short = sorted(r[0] for r in items.select(length.alias("n")).where(F.col("n").between(1, SHORT - 1)).distinct().collect())
    known = seeds(items, "item_id", masks)
    if short and short[-1] >= len(RUN):
        known = known.union(seeds(items.where(length < SHORT), "item_id", (RUN,)))
        masks = (*masks, RUN)
    known = broadcast_if_small(known.withColumnRenamed("at", "item_at"))
    named = docs.where("doc_id is not null and text is not null")
    lines = seeds(named, "doc_id", masks).join(known, "seed").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("offset"))
    # a document is split into words once for each item it may hold, however many lines join them
    lines = broadcast_if_small(lines.groupBy("doc_id", "item_id").agg(F.collect_set("offset").alias("offsets")))
    item_words = broadcast_if_small(items.select("item_id", words_of(F.col("text")).alias("theirs")), 20_000)
    pairs = named.join(lines, "doc_id").select("doc_id", "item_id", "offsets", words_of(F.col("text")).alias("ours")).join(item_words, "item_id")

    def along(offset: Column) -> Column:
        from_, to = F.greatest(F.lit(0), -offset), F.least(F.size("theirs"), F.size("ours") - offset) - 1

        def extend(state: Column, at: Column) -> Column:
            same = F.get("ours", at + offset) == F.get("theirs", at)
            now = F.greatest(F.lit(0), state["now"] + F.when(same, 1).otherwise(-penalty))
            return F.struct(now.alias("now"), F.greatest(state["best"], now).alias("best"), (state["equal"] + F.when(same, 1).otherwise(0)).alias("equal"))

        start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("best"), F.lit(0).alias("equal"))
        return F.struct(offset.alias("offset"), F.aggregate(F.sequence(from_, to), start, extend).alias("line"))

    scored = pairs.select("doc_id", "item_id", F.size("theirs").alias("length"), F.explode(F.transform("offsets", along)).alias("found"))
    scored = scored.select("doc_id", "item_id", "length", "found.*")
    passed = scored.where((F.col("line.best") >= least) | (F.col("line.equal") >= share * F.col("length")))
    passed = passed.select("doc_id", "item_id", "offset", F.col("line.best").alias("matched_words"))
    for words in (n for n in short if n < len(RUN)):
        whole = broadcast_if_small(seeds(items.where(length == words), "item_id", ("1" * words,)).select("item_id", "seed"))
        places = seeds(named, "doc_id", ("1" * words,)).join(whole, "seed")
        passed = passed.union(places.select("doc_id", "item_id", F.col("at").alias("offset"), F.lit(words).alias("matched_words")))
    return passed.groupBy("doc_id", "item_id").agg(
        F.max("matched_words").alias("matched_words"), F.max_by("offset", F.struct("matched_words", -F.col("offset"))).alias("offset")
    )


def without_overlaps(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark, with all their columns."""
    found = broadcast_if_small(overlaps(docs, benchmark, **options).select(F.col("doc_id").alias("leak")).distinct())
    return docs.join(found, docs["doc_id"] == found["leak"], "left_anti")
