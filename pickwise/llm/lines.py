"""Line deduplication by an exact set-similarity join.

A line is the set of its lower-cased words. A line is removed if an earlier line
(smaller document id, then smaller line number) has a Jaccard similarity of at least
``SIMILARITY``. Equal sets are one row from the start; different sets are joined:

* the words of a set are ordered from rare to common, the same way everywhere;
* two similar sets then share a word among their first few (prefix filter);
* sizes that differ too much, or a shared word so placed that too few others can be
  shared, rule a pair out (length and positional filters);
* a small sketch says at least how many words two sets do not share, which rules out
  most of the rest before any row is made for it;
* what is left is verified on the words themselves.

Families of near copies would pair up with each other again and again. So every set is
first compared with the earliest one that has the same rarest words; a set that is
removed this way needs no other partner, and only the others search on.

All of it runs as DataFrame operations, without Python on the executors.

Defined results: a null text stays null; blank lines are kept as they are; a document
that loses every line has an empty text; rows that repeat a document id share the
decisions for it (a line number is removed in all of them); an empty table stays empty.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.tables import corpus_table, places_by_document, stored

SIMILARITY = 0.8
# Words are counted by hash in so many slots; rarity is the slot's count, in half powers of two.
SLOTS = 1 << 17
# Rarest words that must agree for the first comparison.
LEADERS = 2
SPACES = "[ \\t\\x0B\\f\\r]+"


def word_hashes(line: Column) -> Column:
    """Hashes of the lower-cased words of a line."""
    return F.transform(F.array_remove(F.split(F.lower(line), SPACES), ""), lambda w: F.xxhash64(w))


def slot(word: Column) -> Column:
    return word.bitwiseAND(F.lit(SLOTS - 1)).cast("int")


def rarity(docs: DataFrame) -> Column:
    """A constant array: how common the words of each slot are in ``docs``."""
    counted = (docs.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("w"))
               .select(slot(F.xxhash64("w")).alias("slot")).groupBy("slot").count().toArrow())
    levels = np.zeros(SLOTS, int)
    levels[counted.column("slot").to_numpy()] = 2 * np.log2(counted.column("count").to_numpy())
    return F.from_json(F.lit(json.dumps(levels.tolist())), "array<bigint>")


def by_rarity(words: Column, levels: Column) -> Column:
    """The distinct words from rare to common: the rarity in the top bits, then the hash."""
    def placed(w: Column) -> Column:
        return F.shiftleft(F.coalesce(F.get(levels, slot(w)), F.lit(0)), 56).bitwiseOR(F.shiftrightunsigned(w, 8))

    return F.sort_array(F.array_distinct(F.transform(words, placed)))


def sketch(words: Column) -> Column:
    """128 bits in two numbers, each bit the parity of how many words fall on it.

    A word that only one of two sets has changes one bit, so sketches differ in at most
    as many bits as there are such words.
    """
    def half(flip: int) -> Column:
        def add(bits: Column, w: Column) -> Column:
            mine = F.shiftright(w, 6).bitwiseXOR(F.lit(flip)).bitwiseAND(F.lit(1)).cast("bigint")
            return bits.bitwiseXOR(F.call_function("shiftleft", mine, w.bitwiseAND(F.lit(63)).cast("int")))
        return F.aggregate(words, F.lit(0).cast("bigint"), add)

    return F.struct(half(0).alias("odd"), half(1).alias("even"))


def verified(pairs: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The lines ``b`` of ``pairs`` (``a, b``: document id and line number) that are similar to their ``a``."""
    pairs = stored(pairs, "line-pairs")
    wanted = places_by_document(pairs.select(F.col("a").alias("at")).union(pairs.select("b"))
                                .select("at.doc_id", "at.line_no"), "wanted-lines")
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("line_no"), line.alias("line")))
    sets = (docs.join(wanted, F.col("doc_id") == F.col("_doc"))
            .select("doc_id", F.inline(F.filter(numbered, lambda x: F.array_contains("places", x["line_no"]))))
            .select(F.struct("doc_id", "line_no").alias("at"), F.array_distinct(word_hashes(F.col("line"))).alias("words")))
    shared = F.size(F.array_intersect("a_words", "b_words"))
    return (pairs.join(sets.toDF("a", "a_words"), "a").join(sets.toDF("b", "b_words"), "b")
            .where(shared >= threshold * (F.size("a_words") + F.size("b_words") - shared) - 1e-9)
            .select("b").distinct())


def earlier_partners(sets: DataFrame, led: DataFrame, threshold: float) -> DataFrame:
    """``a, b``: lines of ``sets`` that may be similar, ``a`` the earlier one; lines in ``led`` are never ``b``."""
    marked = sets.join(led.withColumn("led", F.lit(1)), F.col("at") == F.col("b"), "left")
    words = F.posexplode(F.slice("first", F.lit(1), F.col("prefix").cast("int"))).alias("place", "word")
    postings = marked.select("at.doc_id", "at.line_no", "n", "sketch.*", F.coalesce("led", F.lit(0)).alias("led"), words)

    def side(name: str) -> DataFrame:
        return postings.select("word", *[F.col(c).alias(f"{name}_{c}") for c in postings.columns if c != "word"])

    least = (F.col("a_n") + F.col("b_n")) * (threshold / (1 + threshold)) - 1e-9
    most = F.least("a_place", "b_place") + F.least(F.col("a_n") - F.col("a_place"), F.col("b_n") - F.col("b_place"))
    apart = sum(F.bit_count(F.col(f"a_{half}").bitwiseXOR(F.col(f"b_{half}"))) for half in ("odd", "even"))
    a, b = (F.struct(F.col(f"{s}_doc_id").alias("doc_id"), F.col(f"{s}_line_no").alias("line_no")) for s in "ab")
    # "b is not led", said with both sides: a filter on one side alone would give each side a shuffle of its own.
    searching = F.col("a_led") + 2 * F.col("b_led") < 2
    return (side("a").join(side("b"), "word").where(a < b).where(searching)
            .where(F.least("a_n", "b_n") >= F.greatest("a_n", "b_n") * threshold - 1e-9)
            .where(most >= least).where(F.col("a_n") + F.col("b_n") - apart >= 2 * least)
            .select(a.alias("a"), b.alias("b")).distinct())


def removed_lines(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``doc_id, line_no`` (from 0) of every line that an earlier line matches."""
    docs = docs.select("doc_id", "text")
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    ordered = lines.select(F.struct("doc_id", "line_no").alias("at"),
                           by_rarity(word_hashes(F.col("line")), rarity(docs)).alias("words"))
    size = F.size("words")
    prefix = (size - F.ceil(size * threshold - 1e-9) + 1).cast("int")
    named = stored(ordered.select(F.xxhash64("words").alias("set"), "at", size.alias("n"),
                                  F.slice("words", F.lit(1), F.greatest(prefix, F.lit(LEADERS))).alias("first"),
                                  prefix.alias("prefix"), sketch(F.col("words")).alias("sketch")), "line-sets").where("n > 0")

    # One row per set, with its earliest line; every other line of the set goes.
    firsts = named.groupBy("set").agg(F.min("at").alias("at"))
    copies = (named.select("set", "at").join(firsts.withColumnRenamed("at", "first_at"), "set")
              .where(F.col("at") > F.col("first_at")).select(F.col("at").alias("b")))
    copies = stored(copies, "copied-lines")
    sets = named.join(copies, F.col("at") == F.col("b"), "left_anti")

    # Against the earliest set with the same rarest words.
    keyed = sets.select("at", F.xxhash64(F.slice("first", 1, LEADERS)).alias("rarest"))
    leaders = keyed.groupBy("rarest").agg(F.min("at").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    led = stored(verified(keyed.join(leaders, "rarest").where(F.col("at") > F.col("a"))
                          .select("a", F.col("at").alias("b")), docs, threshold), "led-lines")

    # The others look for any earlier partner.
    found = verified(earlier_partners(sets, led, threshold), docs, threshold)
    return copies.union(led).union(found).select("b.doc_id", "b.line_no")


def without_repeated_lines(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``docs`` without the lines that an earlier line matches; ``removed`` counts them."""
    gone = places_by_document(removed_lines(docs, threshold), "removed-lines").withColumnRenamed("places", "_gone")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i)), "\n")
    joined = docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
    return (joined.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept))
            .withColumn("removed", F.coalesce(F.size("_gone"), F.lit(0))).drop("_doc", "_gone"))


def corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text after line deduplication and the number of lines removed."""
    return without_repeated_lines(corpus_table(spark, folder, "documents").select("doc_id", "text"))
