"""Corpus operators against brute force on small rows that the tests make up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pickwise.llm import (byte_repeats, decontamination, language_model, lines, mixing, quality, search, simhash, urls,
                          word_repeats)

DOCS = "doc_id bigint, text string, source string"


def invented(seed: int, words: int, vocabulary: int = 400) -> str:
    """Text of made-up words."""
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, and null, empty, blank, long and repeated rows."""
    base, passage = invented(1, 120), invented(2, 45)
    changed = base.split()
    changed[60] = "other"
    texts = [base, base, " ".join(changed), f"{invented(3, 30)} {passage} {invented(4, 30)}",
             f"{passage}\n{invented(5, 50)}", None, "", " \n\t ", "a", "Ünï cödé", "x" * 5000,
             f"{invented(6, 12)}\n{invented(6, 12)}\n{invented(7, 12)}", invented(8, 3000), passage]
    found = [(i, t, None if i % 5 == 4 else f"s{i % 3}") for i, t in enumerate(texts)]
    return [*found, found[0]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def windows_gone(texts: dict, length: int, first_stays: bool) -> dict:
    seen = defaultdict(list)
    for i, x in sorted(texts.items()):
        for p in range(len(x) - length + 1):
            seen[x[p:p + length]].append((i, p))
    gone = {i: np.zeros(len(x), bool) for i, x in texts.items()}
    for places in seen.values():
        for i, p in places[first_stays:] if len(places) > 1 else ():
            gone[i][p:p + length] = True
    return gone


@pytest.mark.parametrize("length", [20, 100])
def test_byte_repeats(docs, rows, length):
    texts = {i: (t or "").encode() for i, t, _ in rows}
    gone = windows_gone(texts, length, True)
    found = byte_repeats.cut_repeats(docs, length).collect()
    assert len(found) == len(rows)
    for r in found:
        assert bytes(r["kept"]) == np.frombuffer(texts[r["doc_id"]], np.uint8)[~gone[r["doc_id"]]].tobytes()
        assert r["n_removed"] == gone[r["doc_id"]].sum()


def test_word_repeats(docs, rows):
    texts = {i: tuple((t or "").encode().split()) for i, t, _ in rows}
    gone = windows_gone(texts, 35, False)
    for r in word_repeats.cut_passages(docs).collect():
        kept = b" ".join(w for w, g in zip(texts[r["doc_id"]], gone[r["doc_id"]]) if not g)
        assert r["kept"].encode() == kept and r["n_words"] == len(texts[r["doc_id"]])


def test_lines(docs, rows):
    seen, expected = [], Counter()
    for i, t, _ in sorted(set(rows), key=lambda r: r[0]):
        for line in (t or "").split("\n"):
            words = set(line.lower().split())
            if words:
                expected[i] += any(len(words & w) >= 0.8 * len(words | w) for w in seen)
                seen.append(words)
    got = {r["doc_id"]: r["removed"] for r in lines.without_repeated_lines(docs).collect()}
    assert got == {i: expected[i] for i, _, _ in rows}


def test_lines_share_one_shuffle_of_words(spark, monkeypatch):
    found, partners = [], lines.earlier_partners
    monkeypatch.setattr(lines, "earlier_partners", lambda *given: found.append(partners(*given)) or found[0])
    # Made-up lines: near copies with different rarest words, so that only the search for any partner finds them.
    text = invented(9, 12)
    docs = spark.createDataFrame([(i, f"{text} only{i}", None) for i in range(6)], DOCS)
    assert [r["removed"] for r in lines.without_repeated_lines(docs).orderBy("doc_id").collect()] == [0, 1, 1, 1, 1, 1]
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as with tables too large to broadcast
    try:
        pairs = found[0].select("a", "b")
        pairs.collect()
    finally:
        spark.conf.set(threshold, before)
    assert "ReusedExchange [word" in pairs._jdf.queryExecution().executedPlan().toString()


def test_simhash_groups(spark, docs, rows):
    values = {i: simhash.fingerprint(t) for i, t, _ in rows}
    root = {i: i for i in values}
    for _ in values:
        for i, x in values.items():
            for j, y in values.items():
                if (x ^ y).bit_count() <= simhash.MAX_BITS:
                    root[i] = root[j] = min(root[i], root[j])
    got = simhash.near_duplicates(docs).collect()
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in got} == \
        {(i, f"{v:016x}", root[i]) for i, v in values.items()}
    assert simhash.without_near_duplicates(docs).count() == len(set(root.values()))


def test_crowded_fingerprints_link_alike(spark, monkeypatch):
    r = random.Random(3)
    center = r.getrandbits(63)
    values = sorted({center ^ (1 << r.randrange(63)) ^ (1 << r.randrange(63)) for _ in range(120)} | {r.getrandbits(63) for _ in range(50)})
    table = spark.createDataFrame([(v,) for v in values], "fp bigint")

    def groups():
        found = simhash.components(simhash.links(table)).collect()
        return {(x["node"], x["root"]) for x in found}

    paired = groups()
    monkeypatch.setattr(simhash, "CROWD", 2)
    assert paired and groups() == paired


def test_leaks(spark):
    item = "The quick brown fox jumps over the lazy dog, and then it runs away into the green forest."
    edited = item.replace("lazy", "hazy").upper()
    table = spark.createDataFrame([(1, f"{invented(1, 40)} {item} {invented(2, 9)}"), (2, f"x {edited}"), (3, invented(3, 99)),
                                   (4, item[:40]), (5, None), (6, "")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id bigint, text string")
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in decontamination.leaks(table, benchmark).collect()} == \
        {(1, 7, 0), (2, 7, 1)}
    assert {r["doc_id"] for r in decontamination.without_leaks(table, benchmark).collect()} == {3, 4, 5, 6}


def test_mix_reaches_targets(spark):
    r = random.Random(5)
    table = spark.createDataFrame([(i, ("a", "b", "c", None)[i % 4], r.randrange(200)) for i in range(4000)],
                                  "doc_id bigint, source string, size bigint")
    targets = mixing.source_targets(table)
    total = table.agg(F.sum("size")).first()[0]
    assert abs(targets.agg(F.sum("target")).first()[0] - 1.5 * total) < 1e-3
    mixed = mixing.mix_sources(table, targets)
    for x in mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target")).collect():
        assert abs(x["taken"] - x["target"]) <= 200
    assert mixed.agg(F.max("copies")).first()[0] <= 2
    again = mixing.mix_sources(table, targets).select("doc_id", "copies")
    assert sorted(mixed.select("doc_id", "copies").collect()) == sorted(again.collect())


def test_search_is_exact(spark):
    r = np.random.default_rng(1)
    vectors = r.integers(-9, 9, (300, 16))
    vectors[:, :2] *= 30
    vectors[7] = vectors[9]
    found = search.search_block(vectors, vectors[:20], 5)
    exact = vectors @ vectors[:20].T
    for q in range(20):
        edge = np.sort(exact[:, q])[-5]
        assert set(np.flatnonzero(found[:, q] >= edge)) == set(np.flatnonzero(exact[:, q] >= edge))
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.5]), (3, None), (4, [float("nan"), 1.0]), (5, [1.0, 0.0])],
                                  "vec_id bigint, e array<double>").select("vec_id", search.quantised(F.col("e")).alias("v"))
    assert [tuple(x) for x in search.top_k(table, F.col("vec_id") == 1).orderBy("rank").collect()] == [(1, 1, 2, 4096), (1, 2, 5, 4096)]


def test_urls(spark):
    counts = {"free": 9, "casino": 5, "win": 7, "in": 3}
    assert urls.segment("freecasinowin", counts, 24) == ["free", "casino", "win"]
    pages = [(i, f"https://{h}.org/p{i}", "<p>garden flowers casino slots win</p>")
             for i, h in enumerate(["gardenflowers", "casinowin", "gardenflowers", "flowersgarden"] * 5)]
    pages += [(90, None, None), (91, "nothing", ""), (92, "http://A.Example.com/en/1?q", "x"), (93, "http://www.example.com/en/", "x")]
    got = {r["page_id"]: r for r in urls.filter_urls(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert [got[i]["verdict"] for i in range(4)] == ["allow", "block", "allow", "allow"]
    assert (got[90]["host"], got[91]["path"], got[90]["rule"]) == ("", "", None)
    assert (got[92]["host"], got[92]["path"], got[92]["rule"], got[92]["verdict"]) == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[93]["rule"] == "www.example.com/en/"


def test_quality_learns(spark):
    texts = [(i, invented(i, 60) if i % 2 else " ".join(w + "%%%" for w in invented(i, 60).split())) for i in range(200)]
    table = spark.createDataFrame([*texts, (500, None), (501, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(3, None), (999, 1)], "doc_id bigint, label int")
    got = {r["doc_id"]: r["score"] for r in table.select(
        "doc_id", quality.scorer(spark, quality.train(table, labels))("text").alias("score")).collect()}
    assert all((got[i] > 0.5) == bool(i % 2) for i in range(100, 200)) and got[500] == got[501]


def test_quality_learns_from_full_counts(spark):
    """Texts that differ only in how often they repeat their words, each many thousand times."""
    table = spark.createDataFrame([(1, "a " * 30_000 + "b " * 20_000), (2, "a " * 20_000 + "b " * 30_000)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, label int")
    got = {r["doc_id"]: r["score"] for r in table.select(
        "doc_id", quality.scorer(spark, quality.train(table, labels))("text").alias("score")).collect()}
    assert got[1] > 0.6 and got[2] < 0.4


def test_language_model(spark, docs, rows):
    got = language_model.score(docs, F.col("doc_id") != 3).collect()
    counts, texts = Counter(), 0
    for i, t, _ in rows:
        if i != 3:
            counts.update((t or "").encode().lower().split())
            texts += 1
    total, distinct = sum(counts.values()) + texts, len(counts) + 1
    for r in got:
        words = (dict((i, t) for i, t, _ in rows)[r["doc_id"]] or "").encode().lower().split()
        base = sum(np.log10(counts[w] + 0.5) for w in words) + np.log10(texts + 0.5) - (len(words) + 1) * np.log10(total + 0.5 * (distinct + 1))
        assert abs(r["base_score"] - base) < 1e-6 and r["train_tokens"] == total and r["score"] < 0
        assert r["n_known"] == 1 + sum(w in counts for w in words)


def test_model_counts_are_exact(spark):
    """What followed each context equals a count by hand, however many contexts there are, and unseen ones stay unseen."""
    r = random.Random(5)
    texts = ["".join(chr(r.randrange(97, 123)) for _ in range(60_000)) for _ in range(4)]
    docs = spark.createDataFrame([(t, i < 3) for i, t in enumerate(texts)], "text string, known boolean")
    groups = language_model.gathered(docs).where("kind = 1").cache()
    short = language_model.short_contexts(*language_model.near_counts(groups))
    counts, lengths = Counter(), range(language_model.ORDER + 1)
    for t in texts[:3]:
        padded = "\0" * language_model.ORDER + t + "\0"
        counts.update(padded[i - k:i] for i in range(language_model.ORDER, len(padded)) for k in lengths)
    checked = 0
    for row in groups.select("keys", "counts").collect():
        keys, n = np.array(row["keys"], np.uint64), np.array(row["counts"])
        gate = language_model.inputs(keys, n, short)[1][0]
        for key, g in zip(keys.tolist(), gate.tolist()):
            before = key.to_bytes(8, "big")[1:-1].decode()
            seen = [counts[before[len(before) - k:]] for k in lengths]
            longest = sum(c > 0 for c in seen)
            assert g == longest * 8 + min(7, int(np.log2(seen[longest - 1] + 1)))
            checked += 1
    assert checked > 200_000


def test_model_learns_from_every_text(spark):
    """Each bit of each training text counts once, also those of a few texts unlike the others."""
    common = [invented(i, 40) for i in range(400)]
    rare = ["".join(chr(0x4E00 + random.Random(i).randrange(50)) for i in range(j, j + 60)) for j in range(3)]
    groups = language_model.gathered(
        spark.createDataFrame([(t, True) for t in common + rare], "text string, known boolean")).where("kind = 1").cache()
    short = language_model.short_contexts(*language_model.near_counts(groups))
    cells = slice(-2 * language_model.BUCKETS, -language_model.BUCKETS)
    learnt = sum(language_model.evidence(np.array(r["keys"], np.uint64), np.array(r["counts"]), short)[:, cells].sum()
                 for r in groups.collect())
    assert learnt == 8 * sum(len(t.encode()) + 1 for t in common + rare)


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id bigint, label int")
    none = spark.createDataFrame([], "item_id bigint, text string")
    sizes = mixing.sized(empty)
    for result in (byte_repeats.cut_repeats(empty), word_repeats.cut_passages(empty), lines.without_repeated_lines(empty),
                   simhash.near_duplicates(empty), decontamination.leaks(empty, none),
                   mixing.mix_sources(sizes, mixing.source_targets(sizes)),
                   empty.select(quality.scorer(spark, quality.train(empty, labels))("text")),
                   language_model.score(empty, F.lit(True)),
                   urls.filter_urls(spark.createDataFrame([], "page_id bigint, url string, html string")),
                   search.top_k(spark.createDataFrame([], "vec_id bigint, v array<bigint>"), F.lit(True))):
        assert result.count() == 0
