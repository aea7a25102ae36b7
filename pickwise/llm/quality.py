"""Quality classifier: hashed word n-grams, logistic regression by FTRL.

A text is cut into words and runs of punctuation; each of them and each pair of
neighbours is hashed to one of ``2**BITS`` weights. The weights are learnt with
follow-the-regularised-leader updates (FTRL-proximal), one labelled document at a
time, which leaves most weights exactly zero. A score is the sparse dot product of
the document's n-grams with the weights, through the logistic function.

The model is fitted in one task on at most ``SAMPLE`` labelled documents, chosen by
a hash of their id; scoring reads every document and needs no shuffle.

Defined results: null and empty texts have no n-grams and score by the bias alone;
labels that are null or whose document is missing are ignored; without any label
every score is 0.5; repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.tables import corpus_table
from pickwise.llm.text import BYTE_CODES, SPACE, Stretches, mix, runs, sums_by_text, text_blocks

BITS = 18
# Most labelled documents that the model is fitted on.
SAMPLE = 20_000
EPOCHS = 3
# Step size, its smoothing, and the L1 and L2 penalties of FTRL-proximal.
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.3, 1.0
# Bytes of text handled at once; a longer text still is handled whole.
BLOCK = 1 << 20
# Score from which a document counts as good.
GOOD = 0.7

# 1: letters, digits and all of non-ASCII; 2: punctuation; 0: white space and control characters.
KIND = np.full(256, 2, np.uint8)
KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
KIND[:33] = 0
KIND[SPACE] = 0


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight indices of each text's n-grams, and where each text's begin. The pair at a text's end is left out."""
    starts, ends, first = runs(KIND[data], offsets)
    one = Stretches(BYTE_CODES[data]).hash(starts, ends)
    two = mix(one + np.roll(one, -1) * np.uint64(0x9E3779B97F4A7C15))
    both = np.stack([one, two], axis=1) >> np.uint64(64 - BITS)
    both[first[1:][first[1:] > first[:-1]] - 1, 1] = 1 << BITS  # no pair across texts
    return both.reshape(-1).astype(np.int64), first * 2


def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Learn the weights from batches of ``text, label``; gives the non-zero ones, the bias as the last."""
    rows = []
    for batch in batches:
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        for at, offsets, data in text_blocks(batch.column("text"), BLOCK):
            index, bounds = ngrams(data, offsets)
            for i in range(len(offsets) - 1):
                found, count = np.unique(index[bounds[i]:bounds[i + 1]], return_counts=True)
                known = found < 1 << BITS
                rows.append((found[known].astype(np.uint32), count[known].astype(np.uint32),
                             max(1, bounds[i + 1] - bounds[i]), float(labels[at + i])))
    z, n = np.zeros((1 << BITS) + 2), np.zeros((1 << BITS) + 2)

    def weights(index):
        pull = np.maximum(np.abs(z[index]) - L1, 0.0)
        return -np.sign(z[index]) * pull / ((BETA + np.sqrt(n[index])) / ALPHA + L2)

    order = np.random.default_rng(1)
    for _ in range(EPOCHS):
        for r in order.permutation(len(rows)):
            found, count, size, label = rows[r]
            index = np.append(found, np.uint32((1 << BITS) + 1))
            x = np.append(count / np.sqrt(size), 1.0).astype(np.float32)
            w = weights(index)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            more = n[index] + g * g
            z[index] += g - (np.sqrt(more) - np.sqrt(n[index])) / ALPHA * w
            n[index] = more
    final = weights(slice(None))
    kept = np.flatnonzero(final)
    yield pa.RecordBatch.from_arrays([pa.array(kept, pa.int64()), pa.array(final[kept], pa.float64())],
                                     ["index", "weight"])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """The weights fitted to ``labels`` (``doc_id, label``) of ``docs``."""
    chosen = (labels.where(F.col("label").isNotNull()).select("doc_id", F.col("label").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    # At most ``sample`` rows of two numbers.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
    table = np.zeros((1 << BITS) + 2)
    # In a fixed order, so that every run learns the same weights.
    ordered = texts.repartition(1).sortWithinPartitions("doc_id", "label", "text")
    found = ordered.mapInArrow(fit, "index bigint, weight double").toArrow()
    table[found.column("index").to_numpy()] = found.column("weight").to_numpy()
    return table


def scorer(spark: SparkSession, weights: np.ndarray) -> Callable[[Column | str], Column]:
    """A function that scores a text column with ``weights``. Only the text goes to Python, and only the score comes back."""
    held = spark.sparkContext.broadcast(weights.astype(np.float32))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        w, out = held.value, np.zeros(len(texts))
        for at, offsets, data in text_blocks(texts, BLOCK):
            index, bounds = ngrams(data, offsets)
            margin = sums_by_text(w[index].astype(np.float64), bounds) / np.sqrt(np.maximum(1, np.diff(bounds)))
            out[at:at + len(margin)] = 1 / (1 + np.exp(-np.clip(margin + w[-1], -30, 30)))
        return pa.array(out)

    return score


def held_out() -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that are not held out."""
    docs = corpus_table(spark, folder, "documents")
    labels = corpus_table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    score = scorer(spark, train(docs, labels))
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int"))
