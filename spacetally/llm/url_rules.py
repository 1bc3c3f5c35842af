"""URL filtering: a domain and path list first, then association rules learnt from labelled URLs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spacetally.llm.common import broadcast_if_small
from spacetally.session import staged

#: Verdict, then host and path prefix.
Rule = tuple[str, str]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as struct (verdict, rule), or null.

    A rule such as ``("block", "net/es/")`` fits its host and all subdomains if the path starts with the rule's.
    """

    def fits(place: str) -> Column:
        domain, _, start = place.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)

    longest_first = sorted(rules, key=lambda r: (-len(r[1]), r))
    return F.coalesce(*(F.when(fits(place), F.struct(F.lit(verdict).alias("verdict"), F.lit(place).alias("rule"))) for verdict, place in longest_first))


def tokens(url: Column) -> Column:
    """Distinct tokens of a URL: labels of the host with ``host:`` before them, words of path and query but no numbers."""
    hosts = F.transform(F.split(host_of(url), r"\."), lambda w: F.concat(F.lit("host:"), w))
    rest = F.split(F.lower(F.regexp_replace(url, r"(?s)^.*?://[^/?#]*", "")), r"[^\p{L}\p{N}]+")
    useful = lambda w: (w != "") & (w != "host:") & ~w.rlike(r"^\p{N}+$")
    return F.coalesce(F.array_distinct(F.filter(F.concat(hosts, rest), useful)), F.array().cast("array<string>"))


def mine_rules(labelled: DataFrame, confidence: float = 0.7, lift: float = 1.5, least: int = 20) -> DataFrame:
    """Token combinations that mark bad URLs, mined from all of ``labelled`` (url, bad boolean).

    Kept are combinations in at least ``least`` of the URLs, bad in at least ``confidence`` of their cases and with
    ``lift`` times the odds (bad to good) of URLs in general, which is never out of reach. Rows with a null url or label are skipped; without a bad URL there are no
    rules. Returns items (the rarest token first) and confidence.

    Combinations grow by one token at a time. One that fits the same URLs as a part of it, or that has a part which is
    always bad, says nothing new and is left out, so long URLs that repeat don't yield every subset of their tokens.
    """
    spark = labelled.sparkSession
    known = labelled.where("url is not null and bad is not null").select(F.array_sort(tokens(F.col("url"))).alias("tokens"), "bad")
    urls = known.groupBy("tokens").agg(F.count("*").alias("seen"), F.count_if("bad").alias("bad"))
    urls = staged(spark, urls.withColumn("id", F.monotonically_increasing_id()))
    every, bad = urls.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    enough = max(confidence, lift * bad / max(every - bad + lift * bad, 1))
    none = F.lit(None).cast("struct<seen: long, token: string>")
    single = F.transform("tokens", lambda t: F.struct(F.array(t).alias("items"), F.lit(every + 1).alias("below"), none.alias("rarest")))
    found, rules = urls.select("id", "seen", "bad", F.inline(single)), []
    while True:
        sums = found.groupBy("items").agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad"), F.min("below").alias("below"), F.min("rarest").alias("rarest"))
        sums = sums.where((F.col("seen") >= least) & (F.col("bad") / least >= enough) & (F.col("seen") < F.col("below"))).drop("below")
        own = F.struct("seen", F.col("items")[0].alias("token"))
        sets = staged(spark, sums.withColumn("rarest", F.coalesce("rarest", own)))
        rules.append(sets.select(F.array_union(F.array("rarest.token"), "items").alias("items"), (F.col("bad") / F.col("seen")).alias("confidence")))
        mixed = sets.where("bad < seen")
        if mixed.isEmpty():
            break
        mixed = broadcast_if_small(mixed.select("items", F.struct("items", F.col("seen").alias("below"), "rarest").alias("part")))
        parts = found.select("id", "seen", "bad", "items").join(mixed, "items").groupBy("id", "seen", "bad").agg(F.collect_list("part").alias("parts"))
        found = staged(spark, parts.where(F.size("parts") > 1)).select("id", "seen", "bad", F.inline(_longer(F.col("parts"), len(rules))))
    return reduce(DataFrame.union, rules).where(F.col("confidence") >= enough)


def _longer(parts: Column, size: int) -> Column:
    """Combinations of ``size + 1`` tokens from pairs of sorted ones that differ in their last token."""
    start, end = lambda p: F.slice(p["items"], 1, size - 1), lambda p: p["items"][size - 1]

    def joined(p: Column, q: Column) -> Column:
        items = F.concat(p["items"], F.array(end(q)))
        return F.struct(items.alias("items"), F.least(p["below"], q["below"]).alias("below"), F.least(p["rarest"], q["rarest"]).alias("rarest"))

    fit = lambda p: F.filter(parts, lambda q: (start(p) == start(q)) & (end(p) < end(q)))
    return F.flatten(F.transform(parts, lambda p: F.transform(fit(p), lambda q: joined(p, q))))


def judge(pages: DataFrame, labelled: DataFrame, rules: tuple[Rule, ...], **mining) -> DataFrame:
    """Verdict for every row of ``pages`` (page_id, url; other columns are ignored): the listed rule's, else by mined rules.

    An inverted index files each mined rule under one of its tokens; a URL looks its tokens up there and then checks the
    rest of the rule. Returns page_id, host, path, rule (the listed rule or null), verdict (allow or block) and
    confidence (of the strongest mined rule that fits, or null). Null and malformed URLs have an empty host and path.
    """
    index = broadcast_if_small(mine_rules(labelled, **mining).select(F.col("items")[0].alias("token"), "items", "confidence"))
    urls = pages.select("url").where("url is not null").distinct().select("url", tokens(F.col("url")).alias("tokens"))
    hits = urls.select("url", "tokens", F.explode("tokens").alias("token")).join(index, "token").where(F.size(F.array_except("items", "tokens")) == 0)
    strongest = broadcast_if_small(hits.groupBy("url").agg(F.max("confidence").alias("confidence")))
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    known = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("listed", listed(F.col("host"), F.col("path"), rules))
    mined = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return known.join(strongest, "url", "left").select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"), F.coalesce("listed.verdict", mined).alias("verdict"), "confidence"
    )
