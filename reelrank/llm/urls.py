"""Allow and block verdicts for URLs.

Rules decide the URLs that they fit.  All others are judged by their words: names that
run words together are split by the most probable segmentation (Viterbi over word
frequencies of the page texts), and multinomial naive Bayes weighs the words of host and
path.  Its examples are all URLs, those with a ``BLOCKED_WORDS`` entry being the bad ones.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.plans.output import write_and_read
from reelrank.sources.tables import read_table

#: Verdict by rule; a rule is a host, which stands for its subdomains too, and the start of a path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words that mark a host as one nobody wants to learn from.
BLOCKED_WORDS = ("adult", "ads", "bets", "casino", "gambling", "pills", "porn", "spam", "viagra", "xxx")
LONGEST_WORD = 20
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> list[Column]:
    """The host in lower case and the path; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    return [F.translate(host, CAPITALS, SMALL).alias("host"), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1).alias("path")]


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits columns ``host`` and ``path``, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, slash, start = rule.partition("/")
        fits = ((F.col("host") == site) | F.endswith("host", F.lit("." + site))) & F.startswith("path", F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def word_log_chances(texts: Column, pages: DataFrame, names: DataFrame) -> DataFrame:
    """``(name, words)``: for each name, the log frequency of every word of the page texts that it holds.

    Only parts of names are counted, so the vocabulary grows with the names and is never
    sent to all tasks.
    """
    at = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at")
    size = F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("at") + 1))).alias("size")
    parts = names.select("name", at).select("name", "at", size).select("name", F.expr("substring(name, at, size)").alias("word")).distinct()
    plain = F.regexp_replace(texts, r"<[^>]*>", " ")
    counts = pages.select(F.explode(F.split(F.lower(plain), "[^a-z]+")).alias("word")).where("word <> ''").groupBy("word").count()
    counts = write_and_read(counts, "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 1
    known = parts.join(counts, "word").select("name", "word", F.log(F.col("count") / F.lit(total)).alias("chance"))
    return names.join(known.groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("word", "chance"))).alias("words")), "name", "left")


def segment(name: str, chances: dict[str, float]) -> list[str]:
    """The most probable split of ``name``; an unknown word is ten times rarer with each letter."""
    best, start = [0.0] + [-math.inf] * len(name), [0] * (len(name) + 1)
    for end in range(1, len(name) + 1):
        for begin in range(max(0, end - LONGEST_WORD), end):
            chance = chances.get(name[begin:end], -math.log(10) * (4 + end - begin))
            if best[begin] + chance > best[end]:
                best[end], start[end] = best[begin] + chance, begin
    words, end = [], len(name)
    while end:
        words.append(name[start[end] : end])
        end = start[end]
    return words[::-1]


def _segment_rows(names: pd.Series, words: pd.Series) -> pd.Series:
    known = {w: -5.0 for w in BLOCKED_WORDS}  # as frequent as everyday words
    return pd.Series([segment(name, dict(found or {}) | known) for name, found in zip(names, words)], dtype=object)


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of every row.

    A URL that is null or has no ``://`` has an empty host and path, fits no rule, and is
    judged by the prior alone.
    """
    shape = F.regexp_replace("path", r"[0-9]+", "")
    urls = write_and_read(pages.select("page_id", *host_and_path(F.col("url"))).select("*", fitting_rule(rules).alias("rule"), F.lower(shape).alias("shape")), "urls")
    kinds = urls.groupBy("host", "shape").count()
    hosts = kinds.select("host").distinct()
    names = hosts.select(F.explode(F.split("host", "[^a-z]+")).alias("name")).where("name <> ''").distinct()
    split = word_log_chances(F.coalesce("html", F.lit("")), pages, names).select("name", F.pandas_udf(_segment_rows, "array<string>")("name", "words").alias("words"))
    by_host = hosts.select("host", F.explode(F.split("host", "[^a-z]+")).alias("name")).join(split, "name").select("host", F.explode("words").alias("word"))
    by_path = kinds.select("host", "shape", "count", F.explode(F.split("shape", "[^a-z]+")).alias("word")).where("word <> ''").withColumn("word", F.concat(F.lit("/"), "word"))
    words = write_and_read(kinds.join(by_host, "host").select("host", "shape", "count", "word").unionByName(by_path), "url-words")
    bad = words.groupBy("host", "shape").agg(F.max(F.col("word").isin(*BLOCKED_WORDS).cast("int")).alias("bad"))
    examples = kinds.join(bad, ["host", "shape"], "left").fillna(0, "bad")
    prior = examples.agg(F.coalesce(F.sum(F.col("count") * F.col("bad")), F.lit(0)).alias("bad"), F.coalesce(F.sum("count"), F.lit(0)).alias("all")).first()
    counted = words.join(bad, ["host", "shape"]).groupBy("word").agg(F.sum(F.col("count") * F.col("bad")).alias("in_bad"), F.sum(F.col("count") * (1 - F.col("bad"))).alias("in_good"))
    totals = counted.agg(F.coalesce(F.sum("in_bad"), F.lit(0)).alias("bad"), F.coalesce(F.sum("in_good"), F.lit(0)).alias("good"), F.count(F.lit(1)).alias("words")).first()
    weight = F.log((F.col("in_bad") + 1) / (totals.bad + totals.words)) - F.log((F.col("in_good") + 1) / (totals.good + totals.words))
    scores = words.join(counted.select("word", weight.alias("weight")), "word").groupBy("host", "shape").agg(F.sum("weight").alias("weight"))
    odds = F.coalesce("weight", F.lit(0.0)) + math.log((prior.bad + 1) / (prior["all"] - prior.bad + 1))
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    verdict = F.coalesce(F.try_element_at(by_rule, F.coalesce("rule", F.lit(""))), F.when(odds > 0, "block").otherwise("allow"))
    return urls.join(scores, ["host", "shape"], "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, base, "pages"))
