"""Mixing document sources to target weights by repeating or thinning out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spacetally.llm.common import broadcast_if_small
from spacetally.operators.ranking import bucketed_rank
from spacetally.session import staged

#: Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Share the total of all sizes among the sources by weight, none above ``most`` times its own size.

    ``sizes``: one row a source (source, source_size). Sources in code point order, null last, take ``weights`` in
    turn. What a source can't take goes to the others by weight, until none is above its limit. That is the
    same as one level for all, with target = min(limit, weight x level): sources reach their limit in the order
    of limit / weight, so running sums give the level. Returns source, source_size, target.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
    limited = ranked.withColumn("limit", F.col("source_size") * F.lit(float(most))).withColumn("full_at", F.col("limit") / F.col("weight"))
    up_to, everything = Window.orderBy("full_at", F.col("source").isNull(), "source"), Window.partitionBy()
    before = up_to.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = limited.withColumn("level", left / open_weight)
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.least("limit", F.col("weight") * F.coalesce(level, F.lit(float("inf")))).alias("target"))


def _last_drawn(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Which documents come once more than the others, for a rate with a fraction.

    In falling order of size, the documents of a source are drawn evenly: each start of the list has as many drawn ones as the fraction asks for, to
    within one, so the drawn words miss their share by no more than the largest document. Where the series starts is hashed from the source and ``seed``, so each
    document is drawn with the fraction as its probability. Among documents of one size those with the lowest ``draw`` are taken. Returns the highest
    draw taken for each source and size, if any.
    """
    counts = sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("here"))
    larger = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("larger", F.coalesce(F.sum("here").over(larger), F.lit(0)))
    start = F.shiftrightunsigned(F.xxhash64("source", F.lit(seed)), 11) / F.lit(float(1 << 53))
    upto = lambda place: F.floor(start + place * (F.col("rate") - F.floor("rate")))
    wanted = counts.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        F.struct("source", "size").alias("group"), (upto(F.col("larger") + F.col("here")) - upto(F.col("larger"))).alias("wanted")
    )
    grouped = sizes.select(F.struct("source", "size").alias("group"), "draw")
    placed = bucketed_rank(grouped, ["group"], ["draw"], F.shiftright("draw", 52), "place")  # no group of equal sizes is sorted whole
    drawn = placed.join(wanted.where("wanted > 0"), "group").where("place <= wanted").groupBy("group").agg(F.max("draw").alias("last"))
    return drawn.select(F.col("group.source").alias("last_of"), F.col("group.size").alias("last_size"), "last")


def copies(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3, seed: int = 17) -> DataFrame:
    """How often a mix takes each row of ``docs`` (doc_id, text, source and any other columns).

    A source's rate is its target over its size in words; a document comes floor(rate) times, and once more with the rate's
    fraction as its probability, by a draw hashed from doc_id, text and ``seed``. Each source's words come within its largest document of the target.
    Reruns agree, and repeated rows are taken alike. Returns two structs: ``row``, the row itself, and ``mix``: size, source_size, target,
    copies. A null text has size 0; null sources form one source; a source without any word has target 0 and gives no copies.
    """
    sized = docs.select(F.struct("*").alias("row"), "source", word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    sizes = staged(docs.sparkSession, sized.select("source", "size", "draw"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    targets = broadcast_if_small(source_targets(totals, weights, most).withColumn("rate", rate)).withColumnRenamed("source", "of")
    last = broadcast_if_small(_last_drawn(sizes, targets, seed))
    same = F.col("source").eqNullSafe(F.col("last_of")) & (F.col("size") == F.col("last_size"))
    taken = F.floor("rate") + F.coalesce(F.col("draw") <= F.col("last"), F.lit(False)).cast("long")
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("of")), "left").join(last, same, "left")
    return joined.select("row", F.struct("size", "source_size", "target", taken.alias("copies")).alias("mix"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``copies`` says, with the same columns."""
    times = F.array_repeat(F.lit(0), F.col("mix.copies").cast("int"))
    return copies(docs, **options).where("mix.copies > 0").select("row", F.explode(times)).select("row.*")
