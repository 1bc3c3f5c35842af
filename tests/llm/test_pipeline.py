"""The corpus pipeline from documents to token files. All texts are made up for the tests."""

import os
import random

import pytest

import corpus_pipeline

SPEECH = {"aa": "lo mi ta reva sulo nepa", "bb": "krag dun hof stark wul brun"}


def speech(lang, seed, words=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(SPEECH[lang].split()) + draw.choice("aeiou") * draw.randrange(4) for _ in range(words))


@pytest.fixture
def tables(spark, tmp_path):
    """Writes documents, with columns named like internal ones, and a benchmark of one item; returns their folder."""

    def write(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, again long, other string")
        docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
        items = spark.createDataFrame([(0, speech("aa", 999, 30)), (None, None)], "item_id long, text string")
        items.write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
        return str(tmp_path)

    return write


def row(doc_id, text, lang=None, source="web"):
    return doc_id, text, lang, source, len(text or ""), "x"


def test_stages_drop_what_they_should_and_nothing_else(spark, tables):
    clean = [row(i, speech("ab"[i % 2] * 2, i), "ab"[i % 2] * 2) for i in range(40)]
    bad = [row(50, None), row(51, ""), row(52, "12 ...")]  # no letters
    copies = [row(60, clean[3][1]), clean[5], clean[5]]
    leak = [row(70, speech("aa", 70) + " " + speech("aa", 999, 30))]
    root = tables(clean + bad + copies + leak)
    docs, left = spark.read.parquet(f"{root}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, root)
        assert docs.columns == ["doc_id", "text", "lang", "source", "again", "other"]
        left.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert left[0] == sorted([*range(40), 5, 5, 60, 70])
    assert left[1] == [*range(40), 70]
    assert left[2] == [*range(40)]


def test_run_gives_a_gapless_token_index(spark, tables):
    rows = [row(i, speech("ab"[i % 2] * 2, i), "ab"[i % 2] * 2, ["web", "books", None][i % 3]) for i in range(60)]
    index = sorted(corpus_pipeline.run(spark, tables(rows)).collect(), key=lambda r: r.start)
    assert index and {r.doc_id for r in index} <= set(range(60))
    assert [r.start for r in index] == [sum(r.n_tokens for r in index[:i]) for i in range(len(index))]


def test_run_on_an_empty_table(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).count() == 0
