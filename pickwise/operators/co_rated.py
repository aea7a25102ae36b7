"""Products that the same users rated: an exact overlap join of the products' rater sets.

The similarity of two products with ``a`` and ``b`` raters, ``c`` of them common, is
``c / sqrt(a * b)``. Every user adds one to each pair of products that they rated, so the
work grows with the square of a user's products. No such pair is a row of its own:

* products are dealt into blocks, and a user's products are sent once, as a list, to each
  block that holds one of them. A block then knows all partners of its products and
  returns the closest of each;
* a product with more than ``BUSY`` raters would bring nearly all lists to one block. It is
  in no block: the others find their pairs with it, and return the closest ones for it as
  well. Pairs of two busy products are few, and are counted where the lists lie;
* the ``HUBS`` most active users, who may have rated everything, make no pairs at all. A
  product only has to know which of them rated it. Products that the same hubs rated are
  alike to them, so the best few of each such class are all that can be needed.

In the lists a product is a small number, dealt in the order of hubs, raters and id, to busy
products last. Products with the same hubs and number of raters then follow each other, and a
short table of these classes tells a block all it has to know about a partner.

Similarities are ranked in whole numbers, so equal ones tie however they would round.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.functions.recs import rank_in_sorted_groups, rank_within
from pickwise.session import scratch_path

COUNT = 20
# Most active users, whose products are compared by class. There are 2**HUBS classes at most.
HUBS = 8
# Raters of a product in a block at most.
BUSY = 50_000
# Ratings of the products of one block, on average at most.
BLOCK_ROWS = 5_000_000
# Busy products of one user that are paired at once.
PART = 1000
# Pairs counted at once within a task.
PAIRS = 4_000_000


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``low, high, common`` from rows of two parts of a user's products, or of one part and null."""
    for batch in batches:
        a, b = batch.column("a"), batch.column("b")
        ids, codes = np.unique(np.concatenate([a.flatten().to_numpy(), b.flatten().to_numpy()]), return_inverse=True)
        sizes, others = (c.value_lengths().fill_null(0).to_numpy().astype(np.int64) for c in (a, b))
        own = b.is_null().to_numpy(zero_copy_only=False)
        starts = np.append(0, np.cumsum(sizes))[:-1]
        # The partners of each product: those after it in its own part, or the whole other part.
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(row))
        partners = np.where(own[row], (starts + sizes)[row] - place - 1, others[row])
        first = np.where(own[row], place + 1, (len(row) + np.append(0, np.cumsum(others))[:-1])[row])
        done = np.append(0, np.cumsum(partners))
        at = 0
        while at < len(row):
            end = max(at + 1, int(np.searchsorted(done, done[at] + PAIRS, "right")) - 1)
            n = partners[at:end]
            left = codes[np.repeat(place[at:end], n)]
            right = codes[np.arange(n.sum()) + np.repeat(first[at:end] - (done[at:end] - done[at]), n)]
            keys = np.sort(np.minimum(left, right) * len(ids) + np.maximum(left, right))
            runs = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
            low, high = np.divmod(keys[runs], len(ids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[low]), pa.array(ids[high]), pa.array(np.diff(np.append(runs, len(keys))))],
                ["low", "high", "common"])
            at = end


class _Block:
    """Counts the common raters of a block's products with all others.

    ``starts, raters, hubs`` describe the classes of products: the first number of each, and what its products share.
    """

    def __init__(self, starts: np.ndarray, raters: np.ndarray, hubs: np.ndarray, total: int, blocks: int, count: int):
        self.starts, self.raters, self.hubs = starts, raters, hubs
        self.total, self.blocks, self.count = total, blocks, count
        self.busy, self.pairs = BUSY, PAIRS

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``a, b, common`` from rows ``block, products`` of one block: the closest ``b`` of each ``a``, with ties."""
        codes, sizes, mine, lists, seen = [], [], [], [], 0
        for batch in batches:
            products, block = batch.column("products"), batch.column("block").to_numpy()
            n = products.value_lengths().to_numpy()
            flat, row = products.flatten().to_numpy(), np.repeat(np.arange(len(n)), n)
            here = np.flatnonzero(flat % self.blocks == block[row])
            here = here[self.raters[self._class(flat[here])] <= self.busy]
            codes.append(flat)
            sizes.append(n)
            mine.append(flat[here])
            lists.append(row[here] + seen)
            seen += len(n)
        if seen:
            yield from self._closest_partners(*[np.concatenate(x) for x in (codes, sizes, mine, lists)])

    def _class(self, codes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, codes, "right") - 1

    def _closest_partners(self, codes, sizes, mine, lists) -> Iterator[pa.RecordBatch]:
        first = np.append(0, np.cumsum(sizes, dtype=np.int64))[:-1]
        order = np.argsort(mine, kind="stable")
        mine, lists = mine[order], lists[order]
        done = np.append(0, np.cumsum(sizes[lists], dtype=np.int64))
        edges = np.append(np.flatnonzero(np.append(True, mine[1:] != mine[:-1])[:len(mine)]), len(mine))
        busy = [np.empty(0, np.int64)] * 3
        at = 0
        while at < len(edges) - 1:
            # Whole products, as many as fit; one that alone has more pairs is counted in pieces.
            end = max(at + 1, int(np.searchsorted(done[edges], done[edges[at]] + self.pairs, "right")) - 1)
            keys, common = np.empty(0, np.int64), np.empty(0, np.int64)
            lo = edges[at]
            while lo < edges[end]:
                hi = min(edges[end], max(lo + 1, int(np.searchsorted(done, done[lo] + self.pairs, "right")) - 1))
                n = sizes[lists[lo:hi]]
                other = codes[np.arange(done[hi] - done[lo]) + np.repeat(first[lists[lo:hi]] - (done[lo:hi] - done[lo]), n)]
                found = np.sort(np.repeat(mine[lo:hi].astype(np.int64), n) * self.total + other)
                runs = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
                keys, common = _added(keys, common, found[runs], np.diff(np.append(runs, len(found))))
                lo = hi
            a, b = np.divmod(keys, self.total)
            a, b, common = (x[a != b] for x in (a, b, common))
            yield _pairs(*self._closest(a, b, common))
            for_busy = self.raters[self._class(b)] > self.busy
            a, b, common = (np.concatenate([old, new[for_busy]]) for old, new in zip(busy, (b, a, common)))
            order = np.argsort(a * self.total + b)
            busy = self._closest(a[order], b[order], common[order])
            at = end
        yield _pairs(*busy)

    def _closest(self, a: np.ndarray, b: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pairs, ordered by ``a`` and ``b``, in which ``b`` may be among the ``count`` closest to ``a``."""
        if not len(a):
            return a, b, common
        kind = self._class(b)
        shared = common + np.bitwise_count(self.hubs[self._class(a)] & self.hubs[kind])
        # Rounding keeps the order, so what is closer than another never seems farther. Positive floats sort like their bits.
        near = (shared * shared / self.raters[kind]).astype(np.float32).view(np.uint32).astype(np.int64)
        start = np.flatnonzero(np.append(True, a[1:] != a[:-1]))
        n = np.diff(np.append(start, len(a)))
        owner = np.repeat(np.arange(len(n)), n)
        ranked = np.sort((owner << 32) + (1 << 32) - 1 - near)
        least = (1 << 32) - 1 - (ranked[start + np.minimum(n, self.count) - 1] & ((1 << 32) - 1))
        kept = np.flatnonzero(near >= least[owner])
        # Very many may tie for the last place. Those of one class follow each other by id, and the first are enough.
        tied = near[kept] == least[owner[kept]]
        ties = kept[tied]
        new = np.append(True, (owner[ties][1:] != owner[ties][:-1]) | (kind[ties][1:] != kind[ties][:-1]))
        place = np.arange(len(ties)) - np.maximum.accumulate(np.where(new, np.arange(len(ties)), 0))
        kept = np.concatenate([kept[~tied], ties[place < self.count]])
        return a[kept], b[kept], common[kept]


def _added(keys, counts, more, more_counts) -> tuple[np.ndarray, np.ndarray]:
    """Two lists of distinct keys and their counts as one."""
    if not len(keys):
        return more, more_counts
    keys, place = np.unique(np.concatenate([keys, more]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([counts, more_counts])).astype(np.int64)


def _pairs(a: np.ndarray, b: np.ndarray, common: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (a, b, common)], ["a", "b", "common"])


def closeness(common: Column, raters: Column) -> list[Column]:
    """``common**2 / raters`` as two whole numbers that sort like it: the whole part, then 62 bits of the rest.

    With fewer than 2**31 users, unequal fractions differ within these bits.
    """
    def divide(a: Column, b: Column) -> Column:
        return F.call_function("div", a, b)

    square = common * common
    first = F.shiftleft(square % raters, 31)
    second = F.shiftleft(first % raters, 31)
    return [divide(square, raters), F.shiftleft(divide(first, raters), 31) + divide(second, raters)]


def hub_partners(products: DataFrame, count: int) -> DataFrame:
    """``productId, neighborId``: for each product of ``products`` the ``count`` best by common hubs alone.

    ``products`` has ``productId, raters, hubs``, the last as bits. Only the products with the fewest
    raters of each class can be among them, and every product of a class has the same partners.
    """
    rated = products.where("hubs != 0")
    classes = {}
    # At most count + 1 products for each of 2**HUBS classes.
    fewest = rank_within(rated, ["hubs"], [F.col("raters").asc(), F.col("productId").asc()], count + 1)
    for row in fewest.orderBy("hubs", "rank").collect():
        classes.setdefault(row["hubs"], []).append((row["raters"], row["productId"]))

    def best(mine: int) -> Iterator[int]:
        ranked = [[(Fraction(-(mine & other).bit_count() ** 2, raters), product) for raters, product in found]
                  for other, found in classes.items() if mine & other]
        # One more than needed, since a product is no partner of its own.
        return (product for _, product in islice(heapq.merge(*ranked), count + 1))

    partners = [(mine, product) for mine in classes for product in best(mine)]
    table = products.sparkSession.createDataFrame(partners, "hubs long, neighborId long")
    return (rated.join(F.broadcast(table), "hubs").where("productId != neighborId").select("productId", "neighborId"))


def busy_pairs(rated: DataFrame) -> DataFrame:
    """``low, high, common`` of the products in ``rated`` (``userId, product``), counted where a user's products lie."""
    active = (rated.groupBy("userId").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > PART)
              .select("userId", F.ceil(F.col("_n") / PART).alias("_parts")))
    part = F.coalesce(F.pmod(F.xxhash64("product"), F.col("_parts")), F.lit(0))
    lists = (rated.join(active, "userId", "left").groupBy("userId", part.alias("part"), F.col("_parts").isNotNull().alias("split"))
             .agg(F.collect_list(F.col("product").cast("bigint")).alias("a")))
    others = lists.where("split").select("userId", F.col("part").alias("_part"), F.col("a").alias("b"))
    across = lists.where("split").join(others, "userId").where("part < _part").select("a", "b")
    return (lists.select("a", F.lit(None).cast("array<bigint>").alias("b")).union(across)
            .mapInArrow(_count_pairs, "low bigint, high bigint, common bigint")
            .groupBy("low", "high").agg(F.sum("common").alias("common")))


def co_rated(ratings: DataFrame, count: int = COUNT) -> DataFrame:
    """``productId, rank, neighborId, common, sim``: the ``count`` products with the most similar raters.

    A user counts once for a product, whatever the ratings say. Ties go to the smaller id.
    """
    spark = ratings.sparkSession
    work = scratch_path(spark, "co-rated")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    # A user's products stay together, so that counting them takes no second look at all pairs.
    rated = kept(ratings.select("userId", "productId").repartition("userId").distinct(), "rated")
    users = rated.groupBy("userId").agg(F.count(F.lit(1)).alias("_n"))
    hubs = [row["userId"] for row in users.where("userId IS NOT NULL").orderBy(F.desc("_n"), "userId").limit(HUBS).collect()]
    bits = sum((F.when(F.col("userId") == user, 1 << k).otherwise(0) for k, user in enumerate(hubs)), F.lit(0))
    products = rated.groupBy("productId").agg(F.count(F.lit(1)).alias("raters"), F.bit_or(bits.cast("bigint")).alias("hubs"))
    order = [F.col("all"), F.col("raters") > BUSY, *[F.col(c) for c in ("hubs", "raters", "productId")]]
    products = kept(rank_in_sorted_groups(products.withColumn("all", F.lit(0)), "all", order, "product")
                    .withColumn("product", F.col("product") - 1).drop("all"), "products")
    # One row for each number of raters that occurs, and set of hubs.
    classes = (products.groupBy("hubs", "raters").agg(F.min("product").alias("start"), F.count(F.lit(1)).alias("n"))
               .orderBy("start").toArrow())
    starts, raters, marks, n = (classes.column(c).to_numpy() for c in ("start", "raters", "hubs", "n"))
    blocks = max(spark.sparkContext.defaultParallelism, -(-int((raters * n).sum()) // BLOCK_ROWS))

    first_busy = int(n[raters <= BUSY].sum())
    numbered = rated.where(~F.col("userId").isin(hubs)).join(products, "productId").select("userId", "product")
    lists = numbered.repartition("userId").groupBy("userId").agg(F.collect_list("product").alias("products"))
    homes = F.array_distinct(F.transform(F.filter("products", lambda p: p < first_busy), lambda p: p % blocks))
    counted = (lists.select(F.explode(homes).alias("block"), "products").repartitionById(blocks, F.col("block"))
               .mapInArrow(_Block(starts, raters, marks, int(n.sum()), blocks, count), "a bigint, b bigint, common bigint"))
    if first_busy < n.sum():
        both = busy_pairs(numbered.where(F.col("product") >= first_busy))
        counted = counted.union(both).union(both.select("high", "low", "common"))

    def described(pairs: DataFrame, key: str) -> DataFrame:
        a, b = (products.select(F.col(key).alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("productId", "raters", "hubs")])
                for side in "ab")
        return pairs.join(a, "a").join(b, "b").drop("a", "b")

    by_hubs = hub_partners(products, count).select(F.col("productId").alias("a"), F.col("neighborId").alias("b"),
                                                   F.lit(0).cast("bigint").alias("common"))
    # A pair may come from the hubs as well, then without its other raters.
    pairs = (described(counted, "product").unionByName(described(by_hubs, "productId")).repartition("a_productId")
             .groupBy(F.col("a_productId").alias("productId"), F.col("b_productId").alias("neighborId"), "a_raters",
                      F.col("b_raters").alias("raters"), F.bit_count(F.col("a_hubs").bitwiseAND(F.col("b_hubs"))).alias("_hubs"))
             .agg(F.max("common").alias("common")).withColumn("common", F.col("common") + F.col("_hubs")))
    whole, rest = closeness(F.col("common"), F.col("raters"))
    ranked = rank_within(pairs, ["productId"], [whole.desc(), rest.desc(), F.col("neighborId").asc()], count)
    return ranked.select("productId", "rank", "neighborId", "common",
                         (F.col("common") / F.sqrt(F.col("a_raters") * F.col("raters"))).alias("sim"))
