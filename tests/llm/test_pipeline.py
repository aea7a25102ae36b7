"""The cleaning pipeline on made-up documents: what each stage removes, and that nothing else is lost."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, source string, removed string, copy int, `odd.name` int, _others string"


def words(seed: int, count: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ka", "lo", "mi", "ru", "te"]) for _ in range(4)) for _ in range(count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Plain documents, copies, a leak, and rows with null ids and null, empty and repeated content."""
    path = str(tmp_path_factory.mktemp("corpus"))
    leak = words(900, 40)
    texts = {i: words(i, 60) for i in range(30)}
    texts |= {40: texts[3], 41: f"{words(41, 30)}\n{leak}", 42: f"{words(42, 30)}\n{texts[5][:200]}\n{texts[5][:200]}"}
    rows = [(i, text, f"s{i % 2}", f"r{i}", i, -i, "o") for i, text in texts.items()]
    rows += [(None, words(50, 60), "s0", "n1", None, None, None), (None, words(51, 60), None, "n2", 2, 2, "o"),
             (None, f"{words(52, 20)} {leak}", "s1", "n3", 3, 3, "o"), (60, None, "s0", "n4", 4, 4, "o"),
             (61, "", "s1", "n5", 5, 5, "o"), rows[0]]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)] + [(60, 1, 0)], "doc_id bigint, quality int, toxic int"
                          ).write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_clean_documents_and_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    marks = {r["removed"]: r.asDict() for r in docs.collect()}
    # Document 40 has lost its only line by then, so it is the first of the empty texts.
    gone = {"SimHash near-dedup": {"n4", "n5"}, "benchmark decontamination": {"r41", "n3"}}
    for name, stage in corpus_pipeline.STAGES[1:]:
        result = corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
        if name.startswith("mixing"):
            assert result.columns == [*columns, "copy_"]
            assert {r["copy_"] for r in result.collect()} <= {1, 2}
        else:
            assert result.columns == columns
            assert {r["removed"] for r in docs.collect()} - {r["removed"] for r in result.collect()} == gone.get(name, set())
        for row in result.collect():
            original = marks[row["removed"]]
            assert all(row[c] == original[c] for c in columns if c != "text")
        docs = result


def test_whole_pipeline(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    kept = {r["removed"] for r in result.collect()}
    assert kept and not kept & {"r41", "n3", "n4", "n5"}
