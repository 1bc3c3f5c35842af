"""Conversations from messages that quote each other, in reply order and without the quotes.

A quoted line starts with ``>``, once for each level. Consecutive lines of one level form a passage,
which blank lines cut into paragraphs. A message answers the one whose own words it quotes at the
first level, found by hashes of the normalised text and of its paragraphs.
"""

from __future__ import annotations

import re
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spacetally.session import staged

_MARKS = re.compile(r"(?:[ \t]*>)*")
PARTS = "struct<own: string, quoted: array<struct<level: int, text: string>>>"


def _part(text: str) -> dict:
    own, quoted = [], []
    lines = ((m := _MARKS.match(line)) and (m[0].count(">"), line[m.end() :].removeprefix(" ") if m[0] else line) for line in text.splitlines())
    for level, some in groupby(lines, lambda line: line[0]):
        passage = "\n".join(line for _, line in some)
        if level:
            quoted.append({"level": level, "text": passage})
        else:
            own.append(passage)
    return {"own": "\n".join(own).strip(), "quoted": quoted}


def parts(text: Column) -> Column:
    """A message's own words without quotes, and its quoted passages with their levels. Null reads as empty."""

    @F.arrow_udf(PARTS)
    def parse(texts: pa.Array) -> pa.Array:
        passage = pa.struct([("level", pa.int32()), ("text", pa.string())])
        return pa.array([_part(t.as_py() or "") for t in texts], pa.struct([("own", pa.string()), ("quoted", pa.list_(passage))]))

    return parse(text)


def paragraph_hashes(passage: Column) -> Column:
    """Hashes of the paragraphs of a passage, lower-cased and with single spaces, as quoting breaks lines anew."""
    plain = F.transform(F.split(passage, r"\n\s*\n"), lambda p: F.lower(F.trim(F.regexp_replace(p, r"\s+", " "))))
    return F.transform(F.filter(plain, lambda p: p != ""), lambda p: F.xxhash64(p))


def _hashes(text: Column) -> Column:
    """Hashes of the distinct paragraphs of a text, and one of the whole text without regard to its paragraphs."""
    single = F.transform(F.array_distinct(paragraph_hashes(text)), lambda p: F.struct(p.alias("hash"), F.lit(False).alias("whole")))
    plain = F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))
    return F.when(plain != "", F.array_append(single, F.struct(F.xxhash64(plain).alias("hash"), F.lit(True).alias("whole"))))


def reply_links(parsed: DataFrame) -> DataFrame:
    """Which message each one answers, from ``parsed`` (conv_id, turn, parts): conv_id, turn, parent (a smaller turn).

    That is the message whose whole text is quoted; else the one with most of the quoted paragraphs that no other
    earlier message holds. Paragraphs that several hold, such as greetings, only decide between equals; then the latest counts.
    Of messages with the same text, and if all that is quoted is held by several, the first author counts.
    """
    own = parsed.select("conv_id", "turn", F.inline(_hashes(F.col("parts.own"))))
    turns = own.groupBy("conv_id", "hash", "whole").agg(F.array_sort(F.collect_set("turn")).alias("turns"))
    authors = turns.select("conv_id", "hash", "whole", F.get("turns", F.lit(0)).alias("parent"), F.get("turns", F.lit(1)).alias("second"))
    first_level = F.transform(F.filter("parts.quoted", lambda q: q["level"] == 1), lambda q: q["text"])
    quoted = parsed.select("conv_id", "turn", F.inline(_hashes(F.array_join(first_level, "\n\n"))))
    alone = ~F.col("whole") & (F.col("second").isNull() | (F.col("second") >= F.col("turn")))
    found = quoted.join(authors, ["conv_id", "hash", "whole"]).where("parent < turn").groupBy("conv_id", "turn", "parent")
    rated = found.agg(F.struct(F.max("whole"), F.count_if(alone)).alias("rate")).groupBy("conv_id", "turn")
    rated = rated.agg(F.max("rate").alias("best"), F.collect_list(F.struct("rate", "parent")).alias("all"))
    equals = F.transform(F.filter("all", lambda c: c["rate"] == F.col("best")), lambda c: c["parent"])
    rated = staged(parsed.sparkSession, rated.select("conv_id", "turn", equals.alias("equals")))
    links = rated.where(F.size("equals") == 1).select("conv_id", "turn", F.col("equals")[0].alias("parent"))
    tied = rated.where(F.size("equals") > 1).select("conv_id", "turn", F.explode("equals").alias("parent"))
    if tied.isEmpty():
        return links
    held = own.withColumnRenamed("turn", "parent")
    shared = tied.join(quoted, ["conv_id", "turn"]).join(held, ["conv_id", "parent", "hash", "whole"])
    shared = shared.groupBy("conv_id", "turn", "parent").agg(F.count_distinct("hash").alias("count"))
    return links.union(shared.groupBy("conv_id", "turn").agg(F.max_by("parent", F.struct("count", "parent")).alias("parent")))


def conversations(messages: DataFrame) -> DataFrame:
    """Every row of ``messages`` (conv_id, turn, text and any other columns) with its place in the reply tree.

    Returns conv_id, turn, parent (the turn answered, or null), thread (the first turn of its chain of replies), depth
    (replies since then) and text without quotes. Order by conv_id, thread, depth, turn to read the conversations.
    Messages without a quote, with unknown quotes, or without conv_id or turn start a thread of their own. Rows
    that repeat a turn share its place. Chains are followed by doubling, so their length adds few passes.
    """
    spark = messages.sparkSession
    parsed = staged(spark, messages.select("conv_id", "turn", parts(F.col("text")).alias("parts")))
    links = staged(spark, reply_links(parsed))
    reach = links.select("conv_id", "turn", F.col("parent").alias("top"), F.lit(1).alias("depth"))
    while True:
        on = reach.select("conv_id", F.col("turn").alias("top"), F.col("top").alias("further"), F.col("depth").alias("more"))
        longer = reach.join(on, ["conv_id", "top"], "left")
        reach = staged(
            spark,
            longer.select(
                "conv_id", "turn", F.coalesce("further", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("more").isNotNull().alias("open")
            ),
        )
        if reach.where("open").isEmpty():
            break
        reach = reach.drop("open")
    placed = links.join(reach, ["conv_id", "turn"])
    return parsed.join(placed, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "parent", F.coalesce("top", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"), F.col("parts.own").alias("text")
    )
