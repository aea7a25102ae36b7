"""Toxicity scores on made-up texts, some with invented insults, that the model has not seen."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pickwise.llm import toxicity


def texts(seed: int, count: int):
    """Made-up rows of an id, a text and whether it holds an insult."""
    r = random.Random(seed)
    rows = []
    for i in range(count):
        words = ["".join(r.choice(["an", "der", "ü", "st", "ion", "ou"]) for _ in range(r.randrange(1, 5)))
                 for _ in range(r.randrange(5, 80 if i % 50 else 4000))]
        if i % 4 == 0:
            words[r.randrange(len(words))] = r.choice(["Zorkhead", "blimfool", "GRUMPLE!"])
        rows.append((seed * 10_000 + i, " ".join(words), int(i % 4 == 0)))
    return rows


@pytest.fixture(scope="module")
def weights(spark):
    rows = texts(1, 400)
    docs = spark.createDataFrame([*rows, (-1, None, 1), (-2, "", 0)], "doc_id bigint, text string, extra int")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows] + [(-1, 1), (-2, 0), (-3, 1), (5, None)],
                                   "doc_id bigint, label int")
    return toxicity.train(docs, labels)


def test_unseen_texts_are_told_apart(spark, weights):
    rows = texts(2, 200)
    score = toxicity.scorer(spark, weights)
    got = spark.createDataFrame(rows, "doc_id bigint, text string, label int").select("label", score("text")).collect()
    right = np.mean([(s >= toxicity.TOXIC) == bool(label) for label, s in got])
    assert right >= 0.97
    assert all(s < toxicity.TOXIC for label, s in got if not label)


def test_texts_without_ngrams_score_by_the_bias(spark, weights):
    score = toxicity.scorer(spark, weights)
    rows = [(None,), ("",), ("a",)]
    got = [r[0] for r in spark.createDataFrame(rows, "text string").select(score("text")).collect()]
    assert got == pytest.approx([1 / (1 + np.exp(-weights[-1]))] * 3)


def test_without_both_labels_scores_are_even(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id bigint, label int")
    score = toxicity.scorer(spark, toxicity.train(docs, labels))
    assert docs.select(score("text")).first()[0] == 0.5


def test_distinct_slots():
    data = np.frombuffer("aaaaaaéé".encode() + b"aaa", np.uint8)
    text, slots = toxicity.distinct_slots(data, np.array([0, 10, 13]))
    assert list(text) == sorted(text)
    assert len(set(zip(text, slots))) == len(slots)
    # Three lengths: aaa, aaé, aéé; aaaa, aaaé, aaéé; aaaaa, aaaaé, aaaéé; and aaa again.
    assert list(np.bincount(text)) == [9, 1]
