"""Declared schemas of the stored tables.

Jobs read with these schemas instead of inferring, so a drifting file fails
at the scan and every job sees the same types.
"""

from pyspark.sql import types as T

RATING = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("productId", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

PRODUCT = T.StructType([
    T.StructField("productId", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("imageUrl", T.StringType()),
    T.StructField("categories", T.StringType()),
    T.StructField("tags", T.StringType()),
])

FEED_LINE = T.StructType([
    T.StructField("feed_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

UPLOAD_LINE = T.StructType([
    T.StructField("upload_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

LOG_RECORD = T.StructType([
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

RECENT_LIST = T.StructType([
    T.StructField("list_key", T.StringType()),
    T.StructField("items", T.ArrayType(T.StringType())),
])

REC = T.StructType([
    T.StructField("productId", T.LongType()),
    T.StructField("score", T.DoubleType()),
])
RECS = T.ArrayType(REC)

NEIGHBOR_LIST = T.StructType([
    T.StructField("productId", T.LongType()),
    T.StructField("recs", RECS),
])

USER_RECS = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("recs", RECS),
])

FACTORS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])
