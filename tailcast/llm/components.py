"""Connected components of a link table, kept distributed throughout."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailcast.plans.common import cut_lineage

#: Links that one task joins into groups in its memory.
LINKS_PER_TASK = 1 << 20


def smallest_reached(size: int, i, j):
    """Smallest of ``size`` places that each place reaches over the pairs ``i``, ``j``."""
    import numpy as np

    root = np.arange(size)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _stars(links: Iterator) -> Iterator:
    """Links of a task's own groups: each node with the smallest node of its group."""
    import numpy as np
    import pyarrow as pa

    held = [np.stack([b.column(0).to_numpy(), b.column(1).to_numpy()]) for b in links if b.num_rows]
    if held:
        ends = np.concatenate(held, axis=1)
        nodes, place = np.unique(ends, return_inverse=True)
        a, b = place.reshape(ends.shape)
        root = smallest_reached(len(nodes), a, b)
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[root])], names=["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` holds pairs of non-null 64-bit nodes in columns ``a`` and ``b``, in any order,
    repeated or not. Returns ``node`` and ``component``, one row per node.

    Every round first joins up to ``LINKS_PER_TASK`` links in each task; if one
    task holds them all, that is the answer. Else each node is linked to its smallest neighbour, and
    its other neighbours to that one, first the larger ones, then the smaller
    ones, which turns all links into stars within few rounds. Each round is written to
    the checkpoint folder, so a lost executor costs one round.
    """
    edges = cut_lineage(links.select("a", "b"))
    before = None
    while True:
        tasks = -(-edges.count() // LINKS_PER_TASK)
        edges = edges.coalesce(max(1, tasks)).mapInArrow(_stars, "a bigint, b bigint")
        if tasks <= 1:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        large = both.join(least, F.col("a") == F.col("n")).where("b >= a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), "m")
        small = large.join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(small.unionByName(least.select(F.col("n").alias("a"), F.col("m").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        before = now
