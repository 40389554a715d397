"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by fast pseudo-random rotations (sign flips and Hadamard
transforms), and its hash is the axis that it then lies closest to. Several
hashes name a bucket, several tables of buckets make it likely that close
vectors meet, and each vector also looks into the buckets that it narrowly missed. What
meets is compared by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailcast.llm.components import components, smallest_reached
from tailcast.llm.vectors import usable
from tailcast.plans.common import cut_lineage

#: Tables, hashes that name a bucket of a table, and further buckets looked into in each.
TABLES, HASHES, PROBES = 16, 3, 3
#: Rows of a bucket compared with each other in one step; larger buckets are cut into tiles.
TILE = 1024
SEED = 7


def rotate(vectors, signs):
    """Three rounds of sign flips and a Hadamard transform over the last axis, a power of two wide."""
    import numpy as np

    out = vectors
    for flip in signs:
        out = out * flip
        step = 1
        while step < out.shape[-1]:
            pairs = out.reshape(*out.shape[:-1], -1, 2, step)
            out = np.concatenate([pairs[..., :1, :] + pairs[..., 1:, :], pairs[..., :1, :] - pairs[..., 1:, :]], axis=-2)
            out = out.reshape(*vectors.shape)
            step *= 2
    return out


def buckets(vectors, table: int, hashes: int = HASHES, probes: int = PROBES, seed: int = SEED):
    """Bucket of each row in one table, followed by the ``probes`` buckets that it missed most narrowly.

    A further bucket replaces one hash by the axis that came second.
    """
    import numpy as np

    width = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    first, second, lost = [], [], []
    for h in range(hashes):
        signs = np.random.default_rng([seed, table, h]).choice([-1.0, 1.0], (3, width))
        turned = rotate(padded, signs)
        axis = np.argpartition(np.abs(turned), -2, axis=1)[:, -2:]
        value = np.take_along_axis(turned, axis, axis=1)
        swap = np.abs(value[:, 0]) > np.abs(value[:, 1])
        axis[swap], value[swap] = axis[swap, ::-1], value[swap, ::-1]
        code = axis * 2 + (value < 0)
        first.append(code[:, 1])
        second.append(code[:, 0])
        lost.append(np.abs(value[:, 1]) - np.abs(value[:, 0]))
    first, second, lost = (np.stack(x, axis=1) for x in (first, second, lost))
    weight = (2 * width) ** np.arange(hashes)
    home = first @ weight
    step = np.argsort(lost, axis=1, kind="stable")[:, :probes]
    near = home[:, None] + (np.take_along_axis(second - first, step, axis=1) * weight[step])
    return np.concatenate([home[:, None], near], axis=1)


def linked_pairs(unit, codes, table: int, bucket: int, side, threshold: float):
    """Pairs of rows in one bucket whose cosine reaches ``threshold`` and that no earlier bucket has shown.

    ``codes`` holds each row's buckets by table, the own one first. Rows meet only where at least one
    of them is at home; ``side`` (0 or 1) keeps apart the two tiles of a large bucket, all 0 within one.
    """
    import numpy as np

    close = np.triu(unit @ unit.T >= threshold, 1)
    if side.any():
        close &= side[:, None] != side[None, :]
    i, j = np.nonzero(close)

    def meet(t):
        a, b = codes[i, t], codes[j, t]
        return (a[:, :1] == b).any(axis=1), (a == b[:, :1]).any(axis=1)

    own, other = meet(table)
    home_i, home_j = codes[i, table, 0], codes[j, table, 0]
    new = (home_i == bucket) | (home_j == bucket)
    new &= ~(own & other) | (np.minimum(home_i, home_j) == bucket)
    for t in range(table):
        i, j, new = i[new], j[new], new[new]
        own, other = meet(t)
        new = ~(own | other)
    return i[new], j[new]


def _unit_vectors(df: DataFrame) -> DataFrame:
    """``id`` and the bytes of its vector at length one, for usable vectors that are not zero."""

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            rows, units = [], []
            for r, v in zip(*usable(batch.column(1))):
                top = np.abs(v).max()
                if top > 0:
                    v = v / top  # keeps the squares in range
                    rows.append(r)
                    units.append((v / np.sqrt(v @ v) + 0.0).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(units, pa.binary())], names=["id", "unit"]
            )

    return df.mapInArrow(run, "id bigint, unit binary")


def _bucket_rows(nodes: DataFrame) -> DataFrame:
    """Each node's buckets: ``codes`` for all tables together, to be exploded."""

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            codes = [b""] * batch.num_rows
            units = batch.column(1).to_pylist()
            for width in {len(u) for u in units}:
                rows = [r for r, u in enumerate(units) if len(u) == width]
                for s in range(0, len(rows), 4096):
                    part = rows[s : s + 4096]
                    vectors = np.frombuffer(b"".join(units[r] for r in part), "<f8").reshape(len(part), -1)
                    found = np.stack([buckets(vectors, t) for t in range(TABLES)], axis=1).astype("<i8")
                    for r, c in zip(part, found):
                        codes[r] = c.tobytes()
            lists = [np.frombuffer(c, "<i8") for c in codes]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), pa.array(lists, pa.list_(pa.int64()))],
                names=["node", "unit", "copies", "codes"],
            )

    return nodes.mapInArrow(run, "node bigint, unit binary, copies bigint, codes array<bigint>")


def _compare(threshold: float):
    """Task function over rows sorted by bucket and tile: links of each node and a spanning forest."""

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        def links(rows: pa.Table):
            columns = {n: rows.column(n).combine_chunks() for n in rows.column_names}
            unit = np.frombuffer(b"".join(columns["unit"].to_pylist()), "<f8").reshape(len(rows), -1)
            codes = columns["codes"].flatten().to_numpy().reshape(len(rows), TABLES, -1)
            node, copies, side = (columns[n].to_numpy() for n in ("node", "copies", "side"))
            i, j = linked_pairs(unit, codes, columns["table"][0].as_py(), columns["bucket"][0].as_py(), side, threshold)
            if not len(i):
                return None
            n = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
            root, some = smallest_reached(len(rows), i, j), n > 0
            return pa.RecordBatch.from_arrays(
                [pa.array(node[some]), pa.array(n[some].astype(np.int64)), pa.array(node[root][some])], names=["node", "n", "root"]
            )

        names = ["table", "bucket", "width", "low", "high"]
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            keys = np.stack([rest.column(n).to_numpy() for n in names])
            starts = np.concatenate([[0], np.nonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))[0] + 1])
            for a, b in zip(starts[:-1], starts[1:]):
                if b - a > 1 and (found := links(rest.slice(a, b - a))):
                    yield found
            rest = rest.slice(starts[-1])
        if rest is not None and len(rest) > 1 and (found := links(rest)):
            yield found

    return run


def near_vectors(df: DataFrame, key: str, vector: str, threshold: float = 0.9) -> DataFrame:
    """Links between vectors whose cosine is at least ``threshold``, and the groups they form.

    Returns one row per row of ``df``: the key column, ``n_links`` (other rows
    linked with it) and ``component_id`` (smallest key reachable, its own
    included). Vectors that are null, empty or zero or hold a null or
    non-finite component link with nothing; nor does a row whose key is null. Only vectors of one width are compared.
    No link is below the threshold; a link is missed with a small chance if the two
    vectors share no bucket of any table.

    Equal vectors are one node with a count. A bucket of any size is compared tile by tile, and a
    tile returns counts and a spanning forest, not its pairs.
    """
    rows = df.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    units = cut_lineage(_unit_vectors(rows.where("id IS NOT NULL")))
    nodes = units.groupBy("unit").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    nodes = cut_lineage(nodes.withColumn("node", F.monotonically_increasing_id()))
    hashed = cut_lineage(_bucket_rows(nodes.select("node", "unit", "copies")))

    place = hashed.select("node", F.octet_length("unit").alias("width"), F.posexplode("codes").alias("place", "bucket"))
    place = place.withColumn("table", F.floor(F.col("place") / (1 + PROBES)).cast("int"))
    place = place.withColumn("home", F.col("place") % (1 + PROBES) == 0).drop("place")
    sizes = place.groupBy("table", "bucket", "width").agg(F.count("*").alias("size"), F.max("home").alias("used"))
    sizes = sizes.where("used AND size > 1").withColumn("tiles", F.ceil(F.col("size") / TILE))
    met = place.join(sizes, ["table", "bucket", "width"]).withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))
    met = met.withColumn("with", F.explode(F.expr("sequence(0, tiles - 1)")))
    met = met.select(
        "node", "table", "bucket", "width",
        F.least("tile", "with").alias("low"), F.greatest("tile", "with").alias("high"),
        F.when(F.col("tile") > F.col("with"), 1).otherwise(0).alias("side"),
    )
    met = met.join(hashed, "node")
    tile = ["table", "bucket", "width", "low", "high"]
    found = met.repartition(*tile).sortWithinPartitions(*tile).mapInArrow(_compare(threshold), "node bigint, n bigint, root bigint")
    found = cut_lineage(found)

    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = nodes.join(found.groupBy("node").agg(F.sum("n").alias("n")), "node", "left").join(groups, "node", "left")
    known = known.withColumn("component", F.coalesce("component", "node"))
    smallest = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(smallest, "component").select(
        "unit", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), "component_id"
    )
    linked = units.join(known, "unit").select("id", "n_links", "component_id")
    alone = rows.select("id").join(units.select("id").distinct(), "id", "left_anti")
    alone = alone.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).withColumnRenamed("id", key)
