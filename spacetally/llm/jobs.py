"""Named jobs of ``(spark, root)`` over the text tables in ``root``: documents, benchmark, pages and labels."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetally.llm import (
    fuzzy_simhash,
    language_codes,
    lexical_search,
    licenses,
    quality_rules,
    repeated_spans,
    source_mix,
    spaced_seeds,
    token_store,
    url_rules,
    whitening,
)
from spacetally.session import run_dir
from spacetally.sources.tables import read_table

#: Domain and path list of the URL filter.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Ends each document in token files.
END_ID = 2


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A text table. Python workers on this machine find the package where this process did, installed or not."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return read_table(spark, root, name)


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, left out of training to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that are not held out."""
    docs = table(spark, root, "documents")
    model = language_codes.fit(docs.where(~held_out(F.col("doc_id"))))
    told = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_codes.language(model, F.col("text")).alias("told"))
    return told.select("doc_id", "held_out", "told.lang_pred", "told.score", "told.ambiguous")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's token ids stand in a token store newly written to the shared folder."""
    path = run_dir(spark, "document_tokens")
    token_store.write_tokens(table(spark, root, "documents"), path, tokenizer_file(), END_ID)
    return token_store.document_index(spark, path)


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier document holds."""
    found = repeated_spans.repeated_spans(table(spark, root, "documents"))
    left = found.select("doc_id", repeated_spans.without_spans(F.col("text"), F.col("spans")).alias("left"))
    return left.select("doc_id", "left.n_bytes", "left.n_removed", "left.n_spans", "left.kept_sha256")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item."""
    return spaced_seeds.overlaps(table(spark, root, "documents"), table(spark, root, "benchmark"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    taken = source_mix.copies(table(spark, root, "documents"))
    return taken.select("row.doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict for every page's URL, by the list or by rules learnt from labels.

    A URL ends in the number of its document. It counts as bad if the list blocks it or the document is labelled toxic or
    of low quality, and as good if the list allows it or the labels are good.
    """
    pages, labels = table(spark, root, "pages"), table(spark, root, "labels")
    host, path = url_rules.host_of(F.col("url")), url_rules.path_of(F.col("url"))
    number = F.expr("try_cast(regexp_extract(path, '/([0-9]+)[^/]*/?$', 1) as long)")
    known = pages.select("url", host.alias("host"), path.alias("path")).select("url", number.alias("doc_id"), url_rules.listed(F.col("host"), F.col("path"), URL_RULES).alias("listed"))
    judged = labels.groupBy("doc_id").agg(F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("poor"))
    bad = F.coalesce(F.col("listed.verdict") == "block", "poor")
    return url_rules.judge(pages, known.join(judged, "doc_id", "left").select("url", bad.alias("bad")), URL_RULES)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with like SimHash fingerprints."""
    found = fuzzy_simhash.near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document: counts and places of the certain ones, labels of all."""
    found = licenses.scan(table(spark, root, "documents"))
    certain = F.transform(F.filter("places", lambda p: p["base"]), lambda p: p["word"].cast("long"))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(certain).cast("long").alias("n_base"),
        F.array_min(certain).alias("first_word"),
        F.array_max(certain).alias("last_word"),
        labels(F.filter("places", lambda p: p["base"])).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"),
    )


def whitened_embeddings(spark: SparkSession, root: str, most: int = 4) -> DataFrame:
    """The first whitened components of every usable embedding, a row each, with how well the whitening fits."""
    fit = whitening.whiten(table(spark, root, "embeddings"), most)
    explained = F.get(F.array(*map(F.lit, fit.explained)).cast("array<double>"), F.col("place"))
    return fit.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.distinct).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(fit.identity_error).alias("identity_error"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether its quality is good enough to keep it."""
    found = quality_rules.judge(table(spark, root, "documents"), table(spark, root, "labels"))
    return found.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept", "step")


def benchmark_rankings(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents whose words fit each benchmark item best."""
    return lexical_search.search(table(spark, root, "documents"), table(spark, root, "benchmark"), most=50)
