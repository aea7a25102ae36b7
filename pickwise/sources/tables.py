"""Reading and writing stored tables.

Tables are Parquet folders. Every read declares its schema; every write
replaces the whole table (or one partition of it) so that a rerun of a job or
a replayed micro-batch leaves the same result behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pickwise import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``name.parquet`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A Parquet table, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_ratings(spark: SparkSession, path: str, schema=schemas.RATING, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> DataFrame:
    """The rating table: ``userId, productId, score, timestamp``, with what streams have appended to it."""
    # Appended batches lie in folders of their own below the table's first files.
    reader = spark.read.format(fmt).options(**(options or {})).option("recursiveFileLookup", True)
    return reader.schema(schema).load(path)


def read_factors(spark: SparkSession, path: str) -> DataFrame:
    """A factor table: ``id bigint, features array<float>``."""
    return read_table(spark, path, schemas.FACTORS)


def read_neighbor_lists(spark: SparkSession, path: str) -> DataFrame:
    """Stored similar-product lists: ``productId, recs``."""
    return read_table(spark, path, schemas.NEIGHBOR_LIST)


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the table at ``path`` with ``df``.

    With ``partition_by`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), which makes per-batch writes idempotent.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return path


def write_clustered(df: DataFrame, path: str, key: str, *tiebreak: str) -> str:
    """Write ``df`` range-partitioned and sorted by ``key``.

    Rows of one key end up contiguous and files follow ascending key order, so
    Parquet min/max statistics let a lookup by key skip almost every file. The
    tie-break columns let one very hot key spread over neighbouring files
    instead of landing in a single oversized task.
    """
    order = [key, *tiebreak]
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").parquet(path))
    return path
