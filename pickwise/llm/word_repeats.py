"""Substring deduplication: cut passages of words that occur more than once.

Every word in a window of ``LENGTH`` consecutive words that also starts anywhere else is
removed, all occurrences alike. Windows are judged on the input.

Repeats are found by the search in ``repeats``, which groups hashed stretches around sampled
places of each window and splits only groups that are still undecided.

Defined results: null counts as a text without words; texts shorter than ``LENGTH`` words
stay whole; rows that repeat an id are versions of one document, and what is cut is cut in
each. Words are compared by 64-bit names.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.byte_repeats import without_repeats
from pickwise.llm.repeats import Scheme, covered
from pickwise.llm.tables import corpus_table
from pickwise.llm.text import BYTE_CODES, Stretches, words

LENGTH = 35


def word_names(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit name per word, and where each text's words begin."""
    starts, ends, first = words(data, offsets)
    return Stretches(BYTE_CODES[data]).hash(starts, ends), first


def unrepeated(text: bytes, stretches) -> tuple[int, int, str]:
    """Words, words removed, and the text that is left, with single spaces."""
    found = text.split()
    gone = covered(stretches, len(found))
    return len(found), int(gone.sum()), b" ".join(w for w, g in zip(found, gone.tolist()) if not g).decode()


def cut_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``; ``kept`` is the remaining text."""
    reach = 1 << (length // 2).bit_length() - 1
    scheme = Scheme(length, tuple(dict.fromkeys((reach, max(1, reach // 4), 1))), False, word_names)
    return without_repeats(docs, unrepeated, {"n_words": "long", "n_removed": "long", "kept": "string"}, scheme)


def corpus_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What passage deduplication removes from every document, with a digest of what is left."""
    found = cut_passages(corpus_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
