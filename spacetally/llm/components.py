"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetally.session import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; edges run from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    rest = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return rest.union(least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """For undirected links (a long, b long) the smallest node that each linked node reaches.

    Returns (node, component) for nodes with a link to another node; nulls and self-links are ignored.
    Every pass is written to the shared folder, so a lost executor repeats one pass at most; the number
    of passes grows with the logarithm of a component's size.
    """
    spark = edges.sparkSession
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    stars, seen = staged(spark, ordered.distinct()), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return stars.toDF("node", "component")
        stars, seen = staged(spark, _small_star(_large_star(stars).distinct()).distinct()), state
