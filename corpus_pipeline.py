"""From raw documents to token files: language, near-duplicates, benchmark leaks, source mix, token ids.

Each stage of ``STAGES`` takes (spark, docs, root) and works on what its predecessor kept; ``run``
writes each result to the shared folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetally.llm import fuzzy_simhash, language_codes, source_mix, spaced_seeds, token_store
from spacetally.llm.common import broadcast_if_small
from spacetally.llm.jobs import END_ID, table, tokenizer_file
from spacetally.session import run_dir, staged


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without any letters (null and empty texts too) and those that fit two languages alike. Repeated rows fare alike."""
    told = language_codes.language(language_codes.fit(docs), F.col("text"))
    judged = docs.select(F.struct("*").alias("row"), told.alias("told"))
    return judged.where((F.col("told.lang_pred") != language_codes.UNKNOWN) & ~F.col("told.ambiguous")).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of every group of near-duplicates.

    Of rows that repeat both doc_id and text one stays. Rows without doc_id belong to no group and stay.
    """
    groups = staged(spark, fuzzy_simhash.near_duplicates(docs).select("doc_id", "component_id"))
    others = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("other")).distinct()
    others = broadcast_if_small(others)
    kept = docs.join(others, docs["doc_id"] == others["other"], "left_anti")
    repeated = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("again")).count().where("count > 1").select("again")
    if repeated.isEmpty():
        return kept
    repeated = broadcast_if_small(repeated)
    once, several = (kept.join(repeated, kept["doc_id"] == repeated["again"], how) for how in ("left_anti", "left_semi"))
    return once.union(several.dropDuplicates(["doc_id", "text"]))


def no_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark. Rows without doc_id or text stay, as do all if the benchmark is empty."""
    return spaced_seeds.without_overlaps(docs, table(spark, root, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats or thins out documents so that the sources come in their target weights. Null sources form one; repeated rows fare alike."""
    return source_mix.mixed(docs)


def token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Writes the token store and returns where each document stands in it. A null text is empty; rows without doc_id are left out."""
    path = run_dir(spark, "corpus_tokens")
    token_store.write_tokens(docs, path, tokenizer_file(), END_ID)
    return token_store.document_index(spark, path)


STAGES = [
    ("language identification", known_language),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", no_benchmark_leaks),
    ("source mix", mixed_sources),
    ("token files", token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table in ``root``."""
    docs, folder = table(spark, root, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
