"""Deduplication of byte strings: cut byte strings that occurred before.

Every byte that lies in a ``LENGTH``-byte string which also starts earlier (in a document
with a smaller id, or earlier in the same one) is removed. Strings are compared on the
input, so what is left doesn't depend on an order of removal, and never across documents.

Repeats are found by the search in ``repeats``, which compares hashed stretches around sampled
places of each window instead of sorting all suffixes.

Defined results: null counts as an empty text; texts shorter than ``LENGTH`` stay whole;
rows that repeat an id are versions of one document, and what is cut is cut in each;
a null id sorts first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pickwise.llm.repeats import Scheme, covered, repeated_stretches
from pickwise.llm.tables import corpus_table

LENGTH = 100


def without_repeats(docs: DataFrame, finish, fields: dict[str, str], scheme: Scheme) -> DataFrame:
    """``finish(text, stretches)``, as ``fields`` (name: type), for every document (``doc_id, text``)."""
    keyed = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))).alias("doc"))
    found = repeated_stretches(keyed.select("doc", "text"), scheme)

    schema = docs.select("doc_id").schema
    for name, kind in fields.items():
        schema = schema.add(name, kind)
    types = to_arrow_schema(schema)

    def finished(batches):
        for batch in batches:
            rows = [finish((t.as_py() or "").encode(), s.as_py()) for t, s in zip(batch.column(1), batch.column(2))]
            if rows:
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), list(types)[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], types.names)

    return keyed.join(found, "doc", "left").select("doc_id", "text", "stretches").mapInArrow(finished, schema)


def unrepeated(text: bytes, stretches) -> tuple[int, int, int, bytes]:
    """Size, bytes removed, removed runs, and what is left."""
    data = np.frombuffer(text, np.uint8)
    gone = covered(stretches, len(data))
    starts = int((gone & ~np.append(False, gone[:-1])[:len(gone)]).sum())
    return len(data), int(gone.sum()), starts, data[~gone].tobytes()


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``; ``kept`` holds the remaining bytes."""
    reach = 1 << (length * 2 // 3).bit_length() - 1
    scheme = Scheme(length, tuple(dict.fromkeys((reach, max(1, reach // 8), 1))), True, lambda data, offsets: (data, offsets))
    fields = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept": "binary"}
    return without_repeats(docs, unrepeated, fields, scheme)


def corpus_byte_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What byte-level deduplication removes from every document, with a digest of what is left."""
    found = cut_repeats(corpus_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
