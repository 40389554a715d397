"""Reproducible shuffles: a keyed permutation of global row numbers deals rows to shards."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets that rows are numbered in; their counts are the only thing gathered in one place.
BUCKETS = 4096
ROUNDS = 6


def permuted(number: Column, rows: int, seed: int) -> Column:
    """Where a Feistel permutation of ``0 .. rows - 1`` puts ``number``.

    The number is split into two digits of nearly equal base whose product is
    at least ``rows``; each round adds a keyed hash of one digit to the other.
    A place beyond the last row is permuted again (cycle walking) until it
    falls inside. At most ``outside`` places lie beyond, which bounds the walk;
    with many rows they are so rare that 40 steps are never reached.
    """
    low = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    high = max(1, -(-rows // low))
    outside = low * high - rows

    def once(x: Column) -> Column:
        digits = F.struct((x % low).alias("a"), F.floor(x / low).cast("bigint").alias("b"))

        def step(d: Column, r: Column) -> Column:
            even = r % 2 == 0
            a = F.when(even, F.pmod(d["a"] + F.pmod(F.xxhash64(d["b"], r, F.lit(seed)), F.lit(low)), F.lit(low))).otherwise(d["a"])
            b = F.when(even, d["b"]).otherwise(F.pmod(d["b"] + F.pmod(F.xxhash64(d["a"], r, F.lit(seed)), F.lit(high)), F.lit(high)))
            return F.struct(a.cast("bigint").alias("a"), b.cast("bigint").alias("b"))

        rounds = F.array(*[F.lit(r) for r in range(ROUNDS)])
        return F.aggregate(rounds, digits, step, lambda d: d["b"] * low + d["a"])

    walk = F.sequence(F.lit(1), F.lit(min(outside, 40))) if outside else F.array().cast("array<int>")
    return F.aggregate(walk, once(number), lambda x, _: F.when(x < rows, x).otherwise(once(x)))


def shuffled_shards(df: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Deal the rows of ``df`` into ``shards`` shards in a reproducible random order.

    Adds ``row_number`` (the row's place when rows are numbered bucket by
    bucket of a hash of ``order``, from 0), ``shard`` and ``slot`` (its place in the
    shard, gapless from 0). Shard sizes differ by at most one row. The same
    rows, seed and shard count give the same result on any cluster; rows equal in
    every ``order`` column may swap places. Nulls in ``order`` count as a value, and an
    empty table stays empty. ``df`` must not hold the three new names already.

    The rows are numbered within hash buckets, so no task sees more than its
    buckets, and only the bucket counts are summed up in one place.
    """
    taken = {c.lower() for c in df.columns} & {"row_number", "shard", "slot"}
    if taken:
        raise ValueError(f"the table already has {sorted(taken)}")
    row = df.select(F.struct("*").alias("row"), F.pmod(F.xxhash64(*order), F.lit(BUCKETS)).cast("int").alias("bucket"))
    sizes = row.groupBy("bucket").count()
    total = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(F.col("bucket").alias("of"), F.coalesce(F.sum("count").over(total), F.lit(0)).alias("before"))
    rows = sizes.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    place = Window.partitionBy("bucket").orderBy(*[F.col("row")[c] for c in order])
    numbered = row.withColumn("place", F.row_number().over(place) - 1).join(F.broadcast(before), F.col("bucket") == F.col("of"))
    numbered = numbered.select("row", (F.col("before") + F.col("place")).cast("bigint").alias("row_number"))
    dealt = numbered.withColumn("dealt", permuted(F.col("row_number"), rows, seed))
    return dealt.select(
        "row.*",
        "row_number",
        (F.col("dealt") % shards).cast("int").alias("shard"),
        F.floor(F.col("dealt") / shards).cast("bigint").alias("slot"),
    )
