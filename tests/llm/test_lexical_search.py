"""Ranked search against scores computed document by document."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest

from pickwise.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs, items, count):
    texts = [(doc, Counter(TERM.findall((text or "").translate(ASCII_LOWER)))) for doc, text in docs]
    texts = [(doc, terms) for doc, terms in texts if terms]
    total, length = len(texts), sum(terms.total() for _, terms in texts)
    holders = Counter(term for _, terms in texts for term in terms)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(TERM.findall((text or "").translate(ASCII_LOWER)))
    found = []
    for item, query in queries.items():
        scores = []
        for doc, terms in texts:
            m = 50 + 50 * terms.total() * total // length
            score = sum(floor(1000 * log((2 * total + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * terms[t] // (1000 * terms[t] + 20 * m)) for t in query if t in terms)
            if score > 0:
                scores.append((-score, doc is None, doc))
        found += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:count], 1)]
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with words of very uneven frequency, copies, and null, empty and long texts."""
    r = random.Random(3)

    def text(words):
        return " ".join(r.choice(["Wörd", "w", "W-", "x_"]) + str(int(r.paretovariate(0.6)) % 500) for _ in range(words))

    docs = [(i, text(r.randrange(1, 60))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(80)]
    docs += [(2000, None), (2001, ""), (2002, "?! ..."), (2003, text(20_000)), (None, docs[3][1]), docs[5]]
    items = [(i, text(25)) for i in range(12)] + [(12, text(400)), (13, None), (14, "--"), (15, docs[7][1]), (0, "w1 w2")]
    return docs, items


@pytest.mark.parametrize("chunk", [200, lexical_search.CHUNK])
def test_ranking_equals_brute_force(spark, rows, monkeypatch, chunk):
    monkeypatch.setattr(lexical_search, "CHUNK", chunk)
    docs, items = rows
    got = lexical_search.search(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3),
                                spark.createDataFrame(items, "item_id bigint, text string"), 50)
    assert sorted(tuple(r) for r in got.collect()) == sorted(brute_force(docs, items, 50))


def test_queries_in_several_passes(spark, rows, monkeypatch):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 100)
    docs, items = rows
    got = lexical_search.search(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                spark.createDataFrame(items, "item_id bigint, text string"), 5)
    assert sorted(tuple(r) for r in got.collect()) == sorted(brute_force(docs, items, 5))


def test_nothing_to_search(spark, rows):
    docs, items = (spark.createDataFrame(r, f"{i} bigint, text string") for r, i in zip(rows, ("doc_id", "item_id")))
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
