"""Toxicity classifier: character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its character n-grams, each hashed to one of ``2**BITS`` slots.
For every slot, the share of toxic labelled texts that hold it is divided by the share
of clean ones; the logarithm of that ratio is the slot's value wherever it occurs. A
logistic regression on these values then learns how far to trust each of them, so
n-grams that only happen to lean one way do not add up over a long text.

A slot counts only if it was seen in ``LEAST_TEXTS`` labelled texts and leans clearly
one way; the few slots that remain are all that the regression sees of a text, and all
that is collected. The model is fitted on about ``SAMPLE`` labelled documents at most,
chosen by a hash of their id, so that labels can go to the texts instead of shuffling
these; scoring reads every document and needs no shuffle.

Defined results: null and empty texts hold no n-gram and score by the bias alone;
labels that are null or whose document is missing are ignored, repeated ones count each
time; unless both labels occur every score is 0.5; repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.tables import corpus_table, stored
from pickwise.llm.text import BYTE_CODES, LOWER, text_blocks

BITS = 18
# Labelled documents that the model is fitted on, about. Where there are fewer, it takes them all.
SAMPLE = 200_000
# Lengths of the character n-grams.
LENGTHS = (3, 4, 5)
# Labelled texts that must hold a slot, and the log-count ratio it must reach, to be a feature.
LEAST_TEXTS = 10
LEAST_RATIO = 1.0
# L2 penalty of the logistic regression.
PENALTY = 1e-3
# Score from which a document counts as toxic.
TOXIC = 0.7
# Odd numbers that tell the places in an n-gram apart.
FACTORS = [np.uint64(pow(0x9E3779B97F4A7C55, place, 1 << 64)) for place in range(max(LENGTHS))]
# Bytes of text handled at once; a longer text still is handled whole.
BLOCK = 1 << 20


def character_ngrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the text index and the slot of every n-gram. None crosses texts."""
    data = LOWER[data]
    inner = (data & 0xC0) == 0x80  # later bytes of a character
    codes = BYTE_CODES[data]
    codes[1:][inner[1:] & inner[:-1]] *= FACTORS[1]
    first = np.flatnonzero(~inner)
    codes = np.add.reduceat(codes, first) if len(first) else codes[:0]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(first, offsets)))
    rolling = codes
    for length in range(2, max(LENGTHS) + 1):
        rolling = rolling[:-1] + codes[length - 1:] * FACTORS[length - 1]
        if length in LENGTHS:
            within = text[:len(rolling)] == text[length - 1:]
            yield text[:len(rolling)][within], (rolling[within] >> np.uint64(64 - BITS)).astype(np.int64)


def distinct_slots(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text index and slot of each slot that a text holds, once; with ``wanted``, only slots marked there."""
    found = [np.zeros(0, np.int64)]
    for text, slots in character_ngrams(data, offsets):
        if wanted is not None:
            keep = wanted[slots]
            text, slots = text[keep], slots[keep]
        found.append(text << BITS | slots)
    both = np.sort(np.concatenate(found))
    both = both[np.append(True, both[1:] != both[:-1])[:len(both)]]
    return both >> BITS, both & ((1 << BITS) - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled texts that hold each slot, by label, for one partition of ``text, label``."""
    counts = np.zeros((2, 1 << BITS), np.int64)
    for batch in batches:
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        for at, offsets, data in text_blocks(batch.column("text"), BLOCK):
            text, slots = distinct_slots(data, offsets)
            toxic = labels[at + text] == 1
            counts[1] += np.bincount(slots[toxic], minlength=1 << BITS)
            counts[0] += np.bincount(slots[~toxic], minlength=1 << BITS)
    held = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[1][held]), pa.array(counts[0][held])],
                                     ["slot", "toxic", "clean"])


def log_count_ratios(texts: DataFrame, toxic: int, clean: int) -> np.ndarray:
    """Each slot's log-count ratio over ``texts`` (``text, label``); 0 where it says too little."""
    counted = (texts.mapInArrow(_count, "slot bigint, toxic bigint, clean bigint")
               .groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .where(F.col("toxic") + F.col("clean") >= LEAST_TEXTS))
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("clean") + 1) / (clean + 2))
    # At most 2**BITS rows.
    kept = counted.select("slot", ratio.alias("ratio")).where(F.abs("ratio") >= LEAST_RATIO).toArrow()
    ratios = np.zeros(1 << BITS)
    ratios[kept.column("slot").to_numpy()] = kept.column("ratio").to_numpy()
    return ratios


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """The weight of each slot, the bias as the last, learnt from ``labels`` (``doc_id, label``) of ``docs``."""
    known = labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("double").alias("label"))
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # About ``sample`` rows of two numbers.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    count = dict(texts.groupBy("label").count().collect())
    weights = np.zeros((1 << BITS) + 1)
    if len(count) < 2:
        return weights
    weights[-1] = np.log(count[1.0] / count[0.0])
    ratios = log_count_ratios(texts, count[1.0], count[0.0])
    chosen = np.flatnonzero(ratios)
    if not len(chosen):
        return weights
    wanted = texts.sparkSession.sparkContext.broadcast(ratios != 0)

    @F.arrow_udf("array<string>")
    def features(texts: pa.Array) -> pa.Array:
        bounds, names = [np.zeros(1, np.int64)], []
        for _, offsets, data in text_blocks(texts, BLOCK):
            text, slots = distinct_slots(data, offsets, wanted.value)
            names.append(slots)
            bounds.append(bounds[-1][-1] + np.searchsorted(text, np.arange(1, len(offsets))))
        slots = pa.array(np.concatenate([np.zeros(0, np.int64), *names])).cast(pa.string())
        return pa.ListArray.from_arrays(pa.array(np.concatenate(bounds).astype(np.int32)), slots)

    # A few slots a text, stored once for all passes of the regression.
    rows = stored(texts.select("label", features("text").alias("slots")), "labelled-slots")
    vectors = CountVectorizerModel.from_vocabulary([str(s) for s in chosen], "slots", "held")
    scale = ElementwiseProduct(scalingVec=Vectors.dense(ratios[chosen]), inputCol="held", outputCol="features")
    model = LogisticRegression(regParam=PENALTY, standardization=False, maxIter=50).fit(
        scale.transform(vectors.setBinary(True).transform(rows)).select("label", "features"))
    weights[chosen] = model.coefficients.toArray() * ratios[chosen]
    weights[-1] = model.intercept
    return weights


def scorer(spark: SparkSession, weights: np.ndarray) -> Callable[[Column | str], Column]:
    """A function that scores a text column with ``weights``, without a shuffle."""
    held = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        w, out = held.value, np.zeros(len(texts))
        for at, offsets, data in text_blocks(texts, BLOCK):
            text, slots = distinct_slots(data, offsets, w[:-1] != 0)
            margin = np.bincount(text, w[slots], len(offsets) - 1) + w[-1]
            out[at:at + len(margin)] = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        return pa.array(out)

    return score


def held_out() -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones that are not held out."""
    docs = corpus_table(spark, folder, "documents")
    labels = corpus_table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    score = scorer(spark, train(docs, labels))
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int"))
