"""Fold new ratings into user vectors with product vectors held fixed.

For user ``u`` with rated product vectors ``V`` (one row per rating, repeats
included), scores ``s`` and ``n`` ratings, the regularised least-squares
vector is ``x = (V^T V + lambda * n * I)^-1 V^T s``: the user half-step of
ALS with count-scaled regularisation, so a user can be refreshed without
retraining the model.

Ratings are shuffled once by user and each user is solved where their rows
meet. A user with more than ``heavy_rows`` ratings is split into salted parts
first (by a hash of each rating, so a retried task rebuilds the same parts):
each part sums its ``V^T V``, ``V^T s`` and ``n`` (these are additive),
and a second, small shuffle combines the parts and solves. So no task ever
receives more than about ``heavy_rows`` rows of one user, however hot the
user is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REG_PARAM = 0.01
# Ratings of one user handled by one task at most before the user is split.
HEAVY_ROWS = 200_000

_RESULT_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])


def _segment_sums(users: np.ndarray, *arrays: np.ndarray):
    order = np.argsort(users, kind="stable")
    users = users[order]
    starts = np.r_[0, np.flatnonzero(users[1:] != users[:-1]) + 1]
    sums = [np.add.reduceat(a[order], starts, axis=0) for a in arrays]
    return users[starts], sums, np.diff(np.r_[starts, len(users)])


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    width = matrix.shape[1]
    offsets = np.arange(0, (len(matrix) + 1) * width, width, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel(), pa.float64()))


_LEVEL_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("gram", T.ArrayType(T.DoubleType())),
    T.StructField("rhs", T.ArrayType(T.DoubleType())),
    T.StructField("n", T.LongType()),
])


def _solve_batch(keys, gram, rhs, n, reg_param):
    dim = rhs.shape[1]
    A = gram.reshape(len(keys), dim, dim) + reg_param * n[:, None, None] * np.eye(dim)[None]
    try:
        return np.linalg.solve(A, rhs[:, :, None])[:, :, 0]
    except np.linalg.LinAlgError:
        return np.stack([_solve(A[i], rhs[i]) for i in range(len(keys))])


def _rows_kernel(reg_param: float):
    """Sum each (user, salt) run of sorted rating rows; solve unsplit users, pass on parts."""
    def emit(keys, salted, gram, rhs, n):
        solved = ~salted
        x = _solve_batch(keys[solved], gram[solved], rhs[solved], n[solved], reg_param) if solved.any() else None
        dim = rhs.shape[1]
        features = np.zeros((len(keys), dim))
        if x is not None:
            features[solved] = x
        mask_f = pa.array(~solved)
        mask_p = pa.array(solved)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()),
             pc.if_else(mask_f, pa.nulls(len(keys), pa.list_(pa.float64())), _to_list_array(features)),
             pc.if_else(mask_p, pa.nulls(len(keys), pa.list_(pa.float64())), _to_list_array(gram)),
             pc.if_else(mask_p, pa.nulls(len(keys), pa.list_(pa.float64())), _to_list_array(rhs)),
             pa.array(n.astype(np.int64), pa.int64())],
            schema=pa.schema([("userId", pa.int64()), ("features", pa.list_(pa.float64())),
                              ("gram", pa.list_(pa.float64())), ("rhs", pa.list_(pa.float64())),
                              ("n", pa.int64())]))

    def run(batches):
        pending = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            users = batch.column("userId").to_numpy(zero_copy_only=False)
            salt = batch.column("salt").to_numpy(zero_copy_only=False)
            salted = batch.column("salted").to_numpy(zero_copy_only=False).astype(bool)
            scores = batch.column("score").to_numpy(zero_copy_only=False).astype(np.float64)
            V = batch.column("features").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            V = V.reshape(len(users), -1)
            ones = np.ones(len(users))
            # Run key: user and salt together; rows arrive sorted by both.
            run_key = np.stack([users, salt], axis=1)
            starts = np.r_[0, np.flatnonzero(np.any(run_key[1:] != run_key[:-1], axis=1)) + 1]
            keys = users[starts]
            flags = salted[starts]
            salts = salt[starts]
            # One k x k product per run keeps memory at one batch of rows, whatever k is.
            ends = np.r_[starts[1:], len(users)]
            gram = np.stack([(V[a:b].T @ V[a:b]).ravel() for a, b in zip(starts, ends)])
            rhs = np.add.reduceat(V * scores[:, None], starts, axis=0)
            n = np.add.reduceat(ones, starts)
            if pending is not None:
                if pending[0][0] == keys[0] and pending[1][0] == salts[0]:
                    gram[0] += pending[3][0]
                    rhs[0] += pending[4][0]
                    n[0] += pending[5][0]
                else:
                    yield emit(pending[0], pending[2], pending[3], pending[4], pending[5])
            # The last run may continue in the next batch: hold it back.
            pending = (keys[-1:], salts[-1:], flags[-1:], gram[-1:], rhs[-1:], n[-1:])
            if len(keys) > 1:
                yield emit(keys[:-1], flags[:-1], gram[:-1], rhs[:-1], n[:-1])
        if pending is not None:
            yield emit(pending[0], pending[2], pending[3], pending[4], pending[5])
    return run


def _solve_kernel(reg_param: float):
    """Combine the sorted partials of each user and solve; a user may span batches."""
    def emit(keys, gram, rhs, n):
        dim = rhs.shape[1]
        A = gram.reshape(len(keys), dim, dim) + reg_param * n[:, None, None] * np.eye(dim)[None]
        try:
            x = np.linalg.solve(A, rhs[:, :, None])[:, :, 0]
        except np.linalg.LinAlgError:
            x = np.stack([_solve(A[i], rhs[i]) for i in range(len(keys))])
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), _to_list_array(x)],
                                          schema=pa.schema([("userId", pa.int64()),
                                                            ("features", pa.list_(pa.float64()))]))

    def run(batches):
        pending = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            users = batch.column("userId").to_numpy(zero_copy_only=False)
            rhs = batch.column("rhs").flatten().to_numpy(zero_copy_only=False).reshape(len(users), -1)
            dim = rhs.shape[1]
            gram = batch.column("gram").flatten().to_numpy(zero_copy_only=False).reshape(len(users), dim * dim)
            n = batch.column("n").to_numpy(zero_copy_only=False).astype(np.float64)
            if pending is not None:
                users = np.r_[pending[0], users]
                gram, rhs, n = np.vstack([pending[1], gram]), np.vstack([pending[2], rhs]), np.r_[pending[3], n]
            keys, (gram, rhs, n), _ = _segment_sums(users, gram, rhs, n)
            # The last user may continue in the next batch: hold it back.
            pending = (keys[-1:], gram[-1:], rhs[-1:], n[-1:])
            if len(keys) > 1:
                yield emit(keys[:-1], gram[:-1], rhs[:-1], n[:-1])
        if pending is not None:
            yield emit(*pending)
    return run


def _solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.solve(a, b)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(a, b, rcond=None)[0]


def _arranged(ratings: DataFrame, product_factors: DataFrame, heavy_rows: int) -> DataFrame:
    """Scored ratings with their product's vector, sorted by user; heavy users are split by ``salt``."""
    scored = ratings.where(F.col("score").isNotNull()).select("userId", "productId", "score", "timestamp")
    parts = (scored.groupBy("userId").agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > heavy_rows)
             .select("userId", F.ceil(F.col("_n") / heavy_rows).cast("bigint").alias("_parts")))
    rows = (scored.join(product_factors.select(F.col("id").alias("productId"), "features"), "productId")
            .join(parts, "userId", "left")
            .select("userId", "score", "features",
                    F.col("_parts").isNotNull().alias("salted"),
                    F.when(F.col("_parts").isNotNull(),
                           F.pmod(F.xxhash64("productId", "score", "timestamp"), F.col("_parts")))
                    .otherwise(F.lit(0)).cast("bigint").alias("salt")))
    return rows.repartition("userId", "salt").sortWithinPartitions("userId", "salt")


def fold_in(ratings: DataFrame, product_factors: DataFrame, reg_param: float = REG_PARAM,
            heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """``userId, features``: each user's vector from their scored ratings of products with vectors."""
    level = _arranged(ratings, product_factors, heavy_rows).mapInArrow(_rows_kernel(reg_param), _LEVEL_SCHEMA)
    solved = level.where(F.col("features").isNotNull()).select("userId", "features")
    split_parts = (level.where(F.col("features").isNull()).select("userId", "gram", "rhs", "n")
                   .repartition("userId").sortWithinPartitions("userId"))
    return solved.unionByName(split_parts.mapInArrow(_solve_kernel(reg_param), _RESULT_SCHEMA))


class Sums:
    """What a user's vector is solved from, as one row of numbers that adds up over ratings.

    It holds the number of ratings, then ``V^T s``, then ``V^T V``.
    """

    @staticmethod
    def of(vectors: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """The sums of ratings with these product vectors (one a row) and scores."""
        return np.concatenate([[len(scores)], vectors.T @ scores, (vectors.T @ vectors).ravel()])

    @staticmethod
    def solve(sums: np.ndarray, reg_param: float = REG_PARAM) -> np.ndarray:
        """The vector that fits best, as in ``fold_in``."""
        dim = int(np.sqrt(len(sums) - 1))
        return _solve(sums[1 + dim:].reshape(dim, dim) + reg_param * sums[0] * np.eye(dim), sums[1:1 + dim])


def user_sums(ratings: DataFrame, product_factors: DataFrame, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """``userId, parts``: each user's ``Sums`` as bytes, in several parts to add for over ``heavy_rows`` ratings."""
    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                rhs, gram = (batch.column(c).flatten().to_numpy().reshape(batch.num_rows, -1) for c in ("rhs", "gram"))
                rows = np.column_stack([batch.column("n").to_numpy(), rhs, gram])
                packed = pa.array([row.tobytes() for row in rows], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("userId"), packed], ["userId", "sums"])

    # Rows marked as salted are summed but not solved.
    level = _arranged(ratings, product_factors, heavy_rows).withColumn("salted", F.lit(True)).mapInArrow(
        _rows_kernel(REG_PARAM), _LEVEL_SCHEMA)
    return (level.select("userId", "gram", "rhs", "n").mapInArrow(pack, "userId bigint, sums binary")
            .groupBy("userId").agg(F.collect_list("sums").alias("parts")))
