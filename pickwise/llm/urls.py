"""URL filter: host rules first, then a classifier on segmented host names.

A url that a rule fits gets the rule's verdict. The others are judged by the words in
them. Names in urls run words together (``cheappills``), so every run of letters is cut
into its most probable words by the Viterbi algorithm over unigram counts of the pages'
own text and the list of blocked words. Multinomial naive Bayes then adds up the words' log odds.

The classifier is trained on all urls: one that contains a word of ``BLOCKED_WORDS`` is
an example of what to block, any other of what to allow. It so learns the words that
keep bad company as well.

Only pieces that occur in some url are looked up, by a join, so the vocabulary never
has to fit anywhere. Urls are judged once however often they repeat.

Defined results: a null url, or one without ``://``, has an empty host and path, fits no
rule and is allowed unless the prior alone blocks; repeated rows are judged alike.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from pickwise.llm.tables import corpus_table, stored


class Rule(NamedTuple):
    """Verdict for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
# Words whose presence makes a url an example of what to block.
BLOCKED_WORDS = ("ads", "adult", "bet", "bets", "betting", "casino", "gambling", "malware", "phishing", "pills",
                 "poker", "porn", "sex", "slots", "spam", "viagra", "xxx")
# Longest word that segmentation considers.
LONGEST = 24


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path without query and fragment."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)\z", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """``rule, verdict`` of the longest rule that fits, else null."""
    by_length = sorted(rules, key=lambda r: -len(r.host + r.path))
    return F.coalesce(*[
        F.when(F.concat(F.lit("."), host).endswith("." + r.host) & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in by_length])


def segment(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable words that ``name`` consists of; long unknown words are improbable."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST), end):
            n = counts.get(name[start:end], 0)
            cost = math.log10(total / n) if n else math.log10(max(10, total)) + (end - start)
            options.append((best[start][0] + cost, start))
        best.append(min(options))
    found, end = [], len(name)
    while end:
        found.append(name[best[end][1]:end])
        end = best[end][1]
    return found[::-1]


def letters(text: Column) -> Column:
    """Lower-cased runs of letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))


def segmented(names: DataFrame, texts: DataFrame) -> DataFrame:
    """``name, words`` for distinct ``names``, by the word counts of ``texts`` (column ``text``)."""
    counts = texts.select(F.explode(letters(F.col("text"))).alias("piece")).groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts, "word-counts")
    total = int(counts.agg(F.sum("n")).first()[0] or 0)
    start = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start")
    length = F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST), F.length("name") - F.col("start") + 1)))
    pieces = (names.select("name", start).select("name", "start", length.alias("length"))
              .select("name", F.substring(F.col("name"), F.col("start"), F.col("length")).alias("piece")).distinct())
    known = pieces.join(counts, "piece").groupBy("name").agg(
        F.map_from_entries(F.collect_list(F.struct("piece", "n"))).alias("known"))

    @pandas_udf("array<string>")
    def split(name: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([segment(a, dict(b) if b is not None else {}, total) for a, b in zip(name, known)])

    return names.join(known, "name", "left").select("name", split("name", "known").alias("words"))


def judged(urls: DataFrame, texts: DataFrame, blocked: tuple[str, ...] = BLOCKED_WORDS) -> DataFrame:
    """``host, path, odds`` for distinct ``host, path``; the url is better blocked if ``odds`` is above 0.

    ``n`` counts how often a url occurs.
    """
    names = urls.select("host", "path", "n", F.explode(letters(F.concat_ws("/", "host", "path"))).alias("name"))
    # Names in urls are no evidence for words: they are what is to be cut.
    listed = urls.sparkSession.createDataFrame([(" ".join(blocked),)], "text string")
    words = segmented(names.select("name").distinct(), texts.select("text").union(listed))
    tokens = stored(names.join(words, "name").select("host", "path", "n", F.explode("words").alias("word")), "url-words")
    bad = tokens.where(F.col("word").isin(*blocked)).select("host", "path").distinct().withColumn("bad", F.lit(True))
    marked = urls.join(bad, ["host", "path"], "left").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("bad"), F.col("n"))).alias("b")).first()
    good_urls, bad_urls = (marked["n"] or 0) - (marked["b"] or 0), marked["b"] or 0
    by_word = (tokens.join(bad, ["host", "path"], "left").groupBy("word")
               .agg(F.coalesce(F.sum(F.when(F.col("bad"), F.col("n"))), F.lit(0)).alias("b"), F.sum("n").alias("all")))
    by_word = stored(by_word, "url-word-counts")
    sums = by_word.agg(F.sum("b").alias("b"), F.sum("all").alias("all"), F.count(F.lit(1)).alias("v")).first()
    bad_total, good_total, distinct = sums["b"] or 0, (sums["all"] or 0) - (sums["b"] or 0), sums["v"]
    weight = (F.log((F.col("b") + 1) / F.lit(float(bad_total + distinct + 1)))
              - F.log((F.col("all") - F.col("b") + 1) / F.lit(float(good_total + distinct + 1))))
    odds = (tokens.join(by_word.select("word", weight.alias("weight")), "word")
            .groupBy("host", "path").agg(F.sum("weight").alias("odds")))
    prior = math.log((bad_urls + 1) / (good_urls + 1))
    return (urls.join(odds, ["host", "path"], "left")
            .select("host", "path", (F.coalesce("odds", F.lit(0.0)) + prior).alias("odds")))


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES,
                blocked: tuple[str, ...] = BLOCKED_WORDS) -> DataFrame:
    """``page_id, host, path, rule, verdict, odds`` of every page (``page_id, url, html``)."""
    host, path = host_and_path(F.col("url"))
    places = stored(pages.select("page_id", host.alias("host"), path.alias("path")), "page-urls")
    urls = stored(places.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n")), "distinct-urls")
    texts = pages.select(F.regexp_replace("html", r"<[^>]*>", " ").alias("text"))
    scored = judged(urls, texts, blocked)
    fit = fitting_rule(F.col("host"), F.col("path"), rules)
    learnt = F.when(F.col("odds") > 0, "block").otherwise("allow")
    return (places.join(scored, ["host", "path"]).withColumn("_fit", fit)
            .select("page_id", "host", "path", F.col("_fit.rule").alias("rule"),
                    F.coalesce("_fit.verdict", learnt).alias("verdict"), "odds"))


def corpus_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page."""
    return filter_urls(corpus_table(spark, folder, "pages"))
