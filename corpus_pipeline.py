"""Cleaning a document table for language-model training, stage by stage.

Each stage takes all documents that the stage before it kept and returns what it keeps,
written as Parquet in between: a low quality score removes a document, repeated lines
are cut from texts, one document of each group of near-duplicates stays, documents that
hold benchmark texts go, and the last stage draws the training mix, in which a document
appears as often as the mix takes it.

All columns of the documents are kept, whatever their names. A null or empty text has no
lines, near-duplicates of it are other such texts, and it is in the mix as an empty
document. Documents without an id are told apart by what they hold; rows that share an id
are one document, of which one row stays. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm import decontamination, lines, mixing, quality, simhash
from pickwise.llm.tables import corpus_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = corpus_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    score = quality.scorer(spark, quality.train(corpus_table(spark, sf_dir, "documents"), labels))
    return docs.where(score("text") >= quality.GOOD)


def apart(docs: DataFrame) -> DataFrame:
    """``docs`` with what the stages work on; all other columns, and the ids as they are, are packed in one."""
    # Beyond all given ids, so that a document with an id stays rather than its copy without one.
    made_up = F.xxhash64("text", "source").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "source")]
    return docs.select(F.coalesce("doc_id", made_up).alias("doc_id"), "text", "source", F.struct(*others).alias("_others"))


def together(result: DataFrame, columns: list[str], *added: Column) -> DataFrame:
    """The ``columns`` of documents that were taken ``apart``, and what a stage ``added``."""
    return result.select(*[F.col(c) if c in ("text", "source") else F.col("_others")[c].alias(c) for c in columns], *added)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier line matches."""
    return together(lines.without_repeated_lines(apart(docs)), docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return together(simhash.without_near_duplicates(apart(docs)), docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    return together(decontamination.without_leaks(apart(docs), corpus_table(spark, sf_dir, "benchmark")), docs.columns)


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: a row for each ``copy`` of a document that the mix takes (``copy_`` if that name is taken)."""
    rows = apart(docs)
    sizes = stored(mixing.sized(rows), "document-sizes")
    number = "copy"
    while number in docs.columns:
        number += "_"
    mix = mixing.repeated(rows, mixing.mix_sources(sizes, mixing.source_targets(sizes)))
    return together(mix, docs.columns, F.col("copy").alias(number))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", distinct_lines),
    ("SimHash near-dedup", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("mixing sources to target weights", training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a corpus folder."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
