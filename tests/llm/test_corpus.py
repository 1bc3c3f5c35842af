"""Corpus operators against brute force, exact round trips and held-out accuracy. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spacetally.llm import elias_fano, fuzzy_simhash, language_codes, licence_texts, licenses, quoted_threads, repeated_spans
from spacetally.llm import source_mix, spaced_seeds, token_store, url_rules, weighted_sampling
from spacetally.llm.components import connected_components
from spacetally.llm.jobs import END_ID, tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"
WORDS = "the river runs past an old mill where two men sold bread and salt to boats from far towns".split()


def made(spark, rows):
    """Documents from (doc_id, text[, lang, source]), with an extra column named like an internal one."""
    full = [(r[0], r[1], *(list(r[2:]) + [None] * 2)[:2], len(r[1] or ""), "x") for r in rows]
    return spark.createDataFrame(full, DOCS)


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(words))


ODD = [(0, None), (1, ""), (2, "  \n "), (3, "..."), (4, "one"), (5, "one"), (5, "one"), (None, "one two"), (7, "é" * 40_000)]


def test_languages_of_held_out_texts(spark):
    speech = {"aa": "lo mi ta reva sulo", "bb": "krag dun hof stark wul", "cc": "çé ïa öü ñe àì"}
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices(words.split(), k=20)), lang) for i, (lang, words) in enumerate(sorted(speech.items()) * 40)]
    model = language_codes.fit(made(spark, rows[:90]))
    told = made(spark, rows[90:]).select("lang", language_codes.language(model, F.col("text")).alias("t")).collect()
    assert all(r.lang == r.t.lang_pred and 0 <= r.t.score <= 1 for r in told)
    odd = {r.doc_id: r.t for r in made(spark, ODD[:5]).select("doc_id", language_codes.language(model, F.col("text")).alias("t")).collect()}
    assert [odd[i].lang_pred for i in range(4)] == ["und"] * 4 and odd[0].score == 0
    assert language_codes.fit(made(spark, [])).languages == []


def test_fingerprint_likeness_estimates_generalised_jaccard(spark):
    texts = [prose(i // 2, 120) + (" " + prose(i + 50, 60) if i % 2 else "") for i in range(20)]
    rows = spark.createDataFrame([(a, b) for a, b in zip(texts, texts[1:])], "a string, b string")
    prints = rows.select("a", "b", weighted_sampling.fingerprints(F.col("a"), F.col("b")).alias("p"))
    for r in prints.select("a", "b", weighted_sampling.likeness(F.col("p")[0], F.col("p")[1]).alias("near")).collect():
        a, b = Counter(r.a.split()), Counter(r.b.split())
        assert abs(r.near - sum((a & b).values()) / sum((a | b).values())) < 0.2
    empty = spark.createDataFrame([(None, " ")], "a string, b string").select(weighted_sampling.fingerprints(F.col("a"), F.col("b")).alias("p"))
    assert set(empty.first().p[0]) == {0} and empty.first().p[0] == empty.first().p[1]


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], list(range(0, 9000, 7)), [1, 2, 1 << 40]])
def test_elias_fano_round_trip(values):
    code = elias_fano.encode(np.array(values, np.int64))
    assert elias_fano.decode(code).tolist() == values == [elias_fano.select(code, i) for i in range(len(values))]


def test_token_store_round_trip(spark, scratch_dir):
    from tokenizers import Tokenizer

    rows = [*ODD, (-4, "a  b\n c "), (900, " lead it's <|endoftext|> 12,5 x")]
    path = os.path.join(scratch_dir, "tokens")
    token_store.write_tokens(made(spark, rows), path, tokenizer_file(), END_ID, block_tokens=3)
    tokenizer, at = Tokenizer.from_file(tokenizer_file()), 0
    index = sorted(token_store.document_index(spark, path).collect(), key=lambda r: r.start)
    for (doc_id, text), found in zip(sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]), index, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        assert (found.doc_id, found.start, found.n_tokens) == (doc_id, at, len(ids))
        assert found.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        assert token_store.read_document(spark, path, doc_id)[0].tolist() == ids
        at += len(ids)


def test_quotes_become_reply_trees(spark):
    first, second = "Shall we meet\non Monday?", "Yes,   gladly.\n\nBring the map."
    rows = [
        (1, 0, first), (1, 1, second + "\n> Shall we meet on\n> Monday?"), (1, 2, "> bring the MAP.\n>> Shall we meet on Monday?\nI will."),
        (1, 3, "> never said\nWhat?"), (2, 0, None), (None, 1, "x"), (2, 1, first),
    ]
    found = quoted_threads.conversations(spark.createDataFrame(rows, "conv_id long, turn long, text string"))
    got = {(r.conv_id, r.turn): (r.parent, r.thread, r.depth) for r in found.collect()}
    assert got[1, 1] == (0, 0, 1) and got[1, 2] == (1, 0, 2) and got[1, 3] == (None, 3, 0) and got[2, 1] == (None, 1, 0)
    assert len(got) == len(rows) and found.where("turn = 2").first().text == "I will."


def test_replies_find_their_message_among_repeated_greetings(spark):
    # mail made up for the test
    hello, bye = "Hello all,", "Best wishes\nKim"
    quote = lambda text: "\n".join("> " + line for line in text.split("\n"))
    first, second = (f"{hello}\n\n{body}\n\n{bye}" for body in ("The hall is booked.", "Who brings chairs?"))
    texts = [first, second, "I do.\n" + quote(second), "Fine.\n" + quote(first), "Me too.\n" + quote(second.replace("Kim", "Kim\n\n(cut)"))]
    texts += ["Both.\n" + quote("The hall is booked.") + "\nand\n" + quote(f"{hello}\n\nI do."), second, "Late.\n" + quote(second)]
    found = quoted_threads.conversations(spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)], "conv_id long, turn long, text string"))
    assert [r.parent for r in found.orderBy("turn").collect()] == [None, None, 1, 0, 1, 0, None, 1]


def test_repeated_spans_match_brute_force(spark):
    shared = prose(1, 30)
    rows = [(9, "intro " + shared), (8, shared[20:90] + " own " + shared[100:155]), (10, prose(2, 40)), (12, prose(2, 40)), (13, "ab" * 60), (14, "ab" * 45 + "c"), (20, shared[:49])]
    rows += ODD[:4]
    left = repeated_spans.without_spans(F.col("text"), F.col("spans"))
    got = {r.doc_id: r.x for r in repeated_spans.repeated_spans(made(spark, rows)).select("doc_id", left.alias("x")).collect()}
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        starts = [i for i in range(len(data) - 49) if data[i : i + 50] in seen]
        gone = {i + j for i in starts for j in range(50)}
        seen |= {data[i : i + 50] for i in range(len(data) - 49)}
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        assert (got[doc_id].n_removed, got[doc_id].kept_sha256) == (len(gone), hashlib.sha256(kept).hexdigest())
        assert got[doc_id].n_spans == sum(i - 1 not in gone for i in gone)


def test_texts_under_one_id_keep_what_only_they_have(spark):
    one, two, three = prose(21, 20), prose(22, 20), prose(23, 20)
    rows = [(1, one), (2, one), (2, two), (3, two + three), (3, three), (3, three), (4, None), (4, one)]
    left = repeated_spans.without_spans(F.col("text"), F.col("spans"))
    found = repeated_spans.repeated_spans(made(spark, rows)).select("doc_id", "text", left.alias("x")).collect()
    got = sorted((r.doc_id, r.text, r.x.n_removed) for r in found)
    size = lambda text: len(text.encode())
    assert got == sorted([(1, one, 0), (2, one, size(one)), (2, two, 0), (3, two + three, size(two)), (3, three, 0), (3, three, 0), (4, "", 0), (4, one, size(one))])


def test_distinct_strings_with_like_ranks_stay(spark):
    # made up for the test: the ranks of each pair differ in their upper 16 bits only
    pairs = """
        fnehqbjzzotcgnptemrjjhtfzxtesxpmxdfddwmohqmyrqmikh isfyqnewzotcgnptemrjjhtfzxtesxpmlenhqsssjagoxnqcjw
        vvqymkedzotcgnptemrjjhtfzxtesxpmyatcfjivkcyxjgnnfe heffijbfzotcgnptemrjjhtfzxtesxpmuxxhkfnspvolcqmgau
        hlurljjjzotcgnptemrjjhtfzxtesxpmuhgiycfzosxmaecbog pdmfvpjszotcgnptemrjjhtfzxtesxpmuwlldmtsjgaqoopmft
        vfajcndpzotcgnptemrjjhtfzxtesxpmjrpcceokoiejfwqnmx spfdfeayzotcgnptemrjjhtfzxtesxpmqfclkkhatxykesitog
    """
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # so that documents meet only after their ranks were dealt out
    try:
        found = repeated_spans.repeated_spans(made(spark, list(enumerate(pairs.split())))).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert len(found) == 8 and not any(r.spans for r in found)


def test_benchmark_passages_survive_substitutions(spark):
    item = prose(7, 30)
    changed = [w if i % 6 else "other" for i, w in enumerate(item.split(), 3)]
    rows = [(1, prose(8, 50) + " " + item.upper()), (2, prose(9, 9) + " " + " ".join(changed)), (3, prose(10, 300)), *ODD[:4], (None, item)]
    benchmark = spark.createDataFrame([(0, item), (1, None), (2, "too short"), (None, item)], "item_id long, text string")
    found = spaced_seeds.overlaps(made(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.offset) for r in found) == [(1, 0, 50), (2, 0, 9)]
    assert spaced_seeds.without_overlaps(made(spark, rows), benchmark).columns == made(spark, []).columns


def test_short_benchmark_items_survive_substitutions(spark):
    def item(n, *changed):
        return " ".join("other" if i in changed else f"w{n}x{i}" for i in range(n))

    leaks = {8: [(i,) for i in range(8)], 11: [(5,)], 14: [(7,)], 15: [(5, 10)], 17: [(5, 11)], 1: [()], 3: [()], 5: [()], 6: [()]}
    rows = [(100 * n + k, f"{prose(n, 9)} {item(n, *c)} {prose(k, 9)}") for n, some in leaks.items() for k, c in enumerate(some)]
    clean = [(9001, item(8, 2, 5)), (9002, item(5, 2)), (9003, item(3, 1))]
    benchmark = spark.createDataFrame([(n, item(n)) for n in leaks], "item_id long, text string")
    found = spaced_seeds.overlaps(made(spark, rows + clean), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.offset) for r in found) == sorted((d, d // 100, 9) for d, _ in rows)


def test_leaks_under_random_substitutions_match_brute_force(spark):
    draw = random.Random(13)
    items = [(i, [f"i{i}w{draw.randrange(60)}" for _ in range(draw.randrange(20, 60))]) for i in range(25)]
    rows = []
    for i, words in items * 4:
        changed = [w if draw.random() > 0.12 else f"x{draw.randrange(99)}" for w in words]
        rows.append((len(rows), prose(len(rows), 9).split() + changed + prose(1, 5).split()))

    def best(ours, theirs, offset):
        now = most = 0
        for k, word in enumerate(theirs):
            now = max(0, now + (1 if 0 <= k + offset < len(ours) and ours[k + offset] == word else -2))
            most = max(most, now)
        return most

    wanted = {(d, i) for d, ours in rows for i, theirs in items if max(best(ours, theirs, o) for o in range(-len(theirs), len(ours))) >= 12}
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    found = spaced_seeds.overlaps(made(spark, [(d, " ".join(w)) for d, w in rows]), benchmark).collect()
    assert wanted <= {(r.doc_id, r.item_id) for r in found} and len(wanted) > 60
    assert all(r.item_id == r.doc_id % 25 for r in found)


def test_leak_search_grows_with_the_document_if_words_repeat(spark):
    benchmark = spark.createDataFrame([(1, "la " * 30)], "item_id long, text string")

    def seconds(words):
        start = time.perf_counter()
        assert spaced_seeds.overlaps(made(spark, [(1, "la " * words)]), benchmark).first().matched_words == 30
        return time.perf_counter() - start

    seconds(500)
    assert seconds(16_000) < 8 * seconds(4_000) + 2


def test_sources_come_near_their_targets(spark):
    rows = [(i, prose(i, 20), None, s) for i, s in enumerate(["a"] * 600 + ["b"] * 300 + [None] * 100)] + [(5000, None, None, "void")]
    mix = source_mix.copies(made(spark, rows))
    got = mix.groupBy("row.source").agg(F.first("mix.target").alias("target"), F.sum(F.col("mix.size") * F.col("mix.copies")).alias("taken")).collect()
    got = {r.source: (r.target, r.taken) for r in got}
    assert sum(t for t, _ in got.values()) == pytest.approx(20_000) and got["void"] == (0, 0)
    assert got[None][0] == pytest.approx(6000) or got[None][0] < 6000  # three times its own size at most
    assert all(abs(taken - target) <= 0.2 * target for target, taken in got.values())
    assert source_mix.mixed(made(spark, rows)).columns == made(spark, []).columns
    assert source_mix.mixed(made(spark, [])).count() == 0


def fair_targets(sizes, weights=(5, 2, 1), most=3):
    """Share all words among the sources by weight; what a full source can't take goes round again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    target, left, rest = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while rest > 1e-6 and left:
        whole = sum(weight[s] for s in left)
        for s in left:
            target[s] += rest * weight[s] / whole
        rest = sum(max(0.0, target[s] - most * sizes[s]) for s in left)
        left = {s for s in left if target[s] < most * sizes[s]}
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
    return target


def test_no_source_misses_its_target_by_more_than_a_document(spark):
    draw = random.Random(11)
    counts = {"a": 3, "b": 40, "c": 700, "d": 1, "e": 25, None: 90, "void": 2}
    lengths = {s: [0 if s == "void" else draw.choice((5, 5, 5, draw.randrange(1, 400))) for _ in range(n)] for s, n in counts.items()}
    rows = [(1000 * k + i, "w " * n, None, s) for k, (s, of) in enumerate(lengths.items()) for i, n in enumerate(of)]
    docs, targets = made(spark, rows), fair_targets({s: sum(of) for s, of in lengths.items()})
    shares = Counter()
    for seed in range(6):
        found = source_mix.copies(docs, seed=seed).select("row.source", "mix.*").collect()
        for source, of in lengths.items():
            ours = [r for r in found if r.source == source]
            assert len(ours) == len(of) and ours[0].target == pytest.approx(targets[source])
            assert abs(sum(r.size * r.copies for r in ours) - targets[source]) <= max(of)
            shares[source] += sum(r.copies for r in ours) / len(ours) / 6
    assert all(abs(shares[s] - targets[s] / sum(lengths[s])) < 0.25 for s in ("b", "c", None))


def test_url_list_and_mined_rules(spark):
    urls = [f"http://h{i}.org/{'casino/bonus' if i % 3 == 0 else 'news/bonus'}/{i}" for i in range(300)]
    labelled = spark.createDataFrame([(u, "casino" in u) for u in urls] + [(None, True)], "url string, bad boolean")
    pages = [(1, "https://x.org/casino/9"), (2, "https://x.org/news/9"), (3, "HTTP://A.Net/es/1?x"), (4, None), (5, "no scheme"), (6, "http://a.net")]
    rules = (("allow", "net/"), ("block", "net/es/"))
    got = {r.page_id: r for r in url_rules.judge(spark.createDataFrame(pages, "page_id long, url string"), labelled, rules).collect()}
    assert [got[i].verdict for i in range(1, 7)] == ["block", "allow", "block", "allow", "allow", "allow"]
    assert (got[3].host, got[3].path, got[3].rule) == ("a.net", "/es/1", "net/es/") and got[6].rule is None and got[5].host == ""


def verdicts(spark, labelled, *urls):
    """Verdicts by mined rules alone."""
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_rules.judge(pages, spark.createDataFrame(labelled, "url string, bad boolean"), (("allow", "listed.example/"),)).collect()
    return [r.verdict for r in sorted(got, key=lambda r: r.page_id)]


def test_url_rules_do_not_depend_on_table_size(spark):
    long = "-".join(f"{a}{b}" for a in "abcdef" for b in "uvwxyz")  # all subsets of its words would never end
    bad = [(f"http://spam.org/{i}", True) for i in range(30)] + [(f"http://mixed.org/{long}/{i}", i % 4 > 0) for i in range(40)]
    good = [(f"http://h{chr(97 + i % 26)}.org/news/{i}", False) for i in range(10_000)]
    assert verdicts(spark, bad + good, "http://spam.org/new", "http://ha.org/new", f"http://x.org/{long}") == ["block", "allow", "block"]


def test_url_rules_when_most_urls_are_bad(spark):
    labelled = [(f"http://spam.org/{i}", True) for i in range(800)] + [(f"http://fine.org/{i}", False) for i in range(200)]
    assert verdicts(spark, labelled, "http://spam.org/new", "http://fine.org/new", "http://other.org/") == ["block", "allow", "allow"]


def test_url_rules_name_hosts_and_words_with_digits(spark):
    labelled = [(f"http://{h}.com/{i}", h == "bet365") for i in range(40) for h in ("bet365", "news24", "shop")]
    labelled += [(f"http://10.0.0.{h}/{w}/{i}", w == "mp3") for i in range(30) for h in (7, 8) for w in ("mp3", "mp4")]
    assert verdicts(spark, labelled, "http://bet365.com/new", "http://news24.com/new", "http://x.org/mp3/1") == ["block", "allow", "block"]
    assert spark.range(1).select(url_rules.tokens(F.lit("http://10.b2.org/a1/22"))).first()[0] == ["host:10", "host:b2", "host:org", "a1"]


def test_components_and_near_duplicates_match_brute_force(spark):
    texts = [prose(i // 6, 300).split() for i in range(60)]
    for i, words in enumerate(texts):
        words[i * 3] = "changed"
    rows = [(i + 100, " ".join(w)) for i, w in enumerate(texts)] + ODD[:7]
    got = fuzzy_simhash.near_duplicates(made(spark, rows)).collect()
    group = {r.doc_id: r.doc_id for r in got}
    for _ in got:
        for a in got:
            group[a.doc_id] = min(group[b.doc_id] for b in got if ((a.fingerprint ^ b.fingerprint) & (1 << 64) - 1).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in got} == group and len(got) == len(rows)


def test_crowded_keys_link_through_midpoints(spark):
    draw = random.Random(3)
    prints = {0x1234567 ^ sum(1 << b for b in draw.sample(range(60), 3)) for _ in range(80)}
    table = spark.createDataFrame([(p, i) for i, p in enumerate(sorted(prints))], "fingerprint long, doc long")
    plain, crowded = (connected_components(fuzzy_simhash.near_links(table, crowd=c)).collect() for c in (4096, 5))
    assert sorted(plain) == sorted(crowded)


def test_licence_places(spark):
    rows = [(1, "Released under the MIT License. under the mit-license"), (2, "Apache License, Version 2"), (3, "mit apache nc by"), *ODD[:1], (8, "CC BY-NC")]
    got = {r.doc_id: r for r in licenses.scan(made(spark, rows)).collect()}
    assert [(p.label, p.word) for p in got[1].places] == [("mit", 1), ("mit", 5)]
    assert [p.label for i in (2, 3, 0, 8) for p in got[i].places] == ["apache-2", "cc-by-nc"]
    assert got[0].n_words == 0 and got[1].n_words == len(re.findall(r"\w+", rows[0][1]))
    assert max(p.score for p in got[1].places) == pytest.approx(1.0)


def test_licence_texts_are_found_when_cut_or_reworded(spark):
    texts = {w.label: w.text for w in licence_texts.WORDINGS}
    cut = " ".join(texts["mit"].split()[:60])
    reworded = texts["bsd"].replace("are permitted provided that", "are fine as long as").replace("must retain", "have to keep all of")
    without_key = texts["mit"].replace("free of charge", "for a fee")
    rows = [(i, f"{prose(i, 70)} {text} {prose(i, 9)}") for i, text in enumerate([cut, reworded, without_key, " ".join(sorted(texts["isc"].split()))])]
    rows += [(10 + i, "// " + text.replace("\n", "\n// ")) for i, text in enumerate(texts.values())] + [(30, texts["isc"] + prose(1, 50) + texts["isc"]), *ODD]
    places = {r.doc_id: sorted((p.word, p.label) for p in r.places if p.score > 0.15) for r in licenses.scan(made(spark, rows)).collect() if r.places}
    found = {i: {label for _, label in p} for i, p in places.items()}
    assert found == {0: {"mit"}, 1: {"bsd"}, 30: {"isc"}} | {10 + i: {label} for i, label in enumerate(texts)}
    size = len(licenses.split_words(prose(1, 70)))
    assert places[0][0][0] == size and len(places[30]) == 2


def test_base_places_match_brute_force(spark):
    draw = random.Random(2)
    pool = "under the mit license apache version 2 cc by nc MIT License, é -".split()
    texts = [" ".join(draw.choices(pool, k=60)) + " under the mit license CC-BY-NC" * (i % 3) for i in range(60)]
    for row in licenses.scan(made(spark, list(enumerate(texts)))).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row.doc_id].lower())
        phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
        wanted = [(i, label) for label, p in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        assert sorted((p.word, p.label) for p in row.places if p.base) == sorted(wanted) and row.n_words == len(words)
