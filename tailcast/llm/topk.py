"""Exact search for the highest inner products, pruned by segment statistics.

A vector is cut into segments, and each segment is kept as its mean and
deviation. By the Cauchy-Schwarz inequality these bound the distance of two vectors from below, and
with their lengths known, the inner product from above. Bounds are taken on
few long segments first, then on more and shorter ones; only vectors whose
bound still reaches a query's best results so far are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailcast.llm.vectors import usable
from tailcast.plans.common import cut_lineage

#: Vectors in a block of candidates and of queries at most, and the bytes of a block.
BLOCK, QUERY_BLOCK, BLOCK_BYTES = 16_384, 256, 8 << 20
#: Segments of each bound, coarse to fine.
LEVELS = (2, 8, 16)
SCALE = 1024


def segment_statistics(vectors, segments: int):
    """Means and deviations of each row's segments, each times the root of the segment's length.

    The inner product of two rows of this table is at least that of the vectors.
    """
    import numpy as np

    out = []
    for part in np.array_split(vectors, min(segments, vectors.shape[1]), axis=1):
        root = np.sqrt(part.shape[1])
        out += [part.mean(axis=1) * root, part.std(axis=1) * root]
    return np.stack(out, axis=1)


def best_in_block(queries, query_ids, vectors, ids, k: int, levels=LEVELS):
    """The ``k`` highest inner products of each query with the rows of one block.

    Returns arrays of query place, row place and score. Ties go to smaller
    ids, and a row with the query's own id is left out. Values are whole numbers.
    """
    import numpy as np

    def floor_of_best(scores):
        """The k-th highest score of each row, minus infinity with fewer."""
        if scores.shape[1] < k:
            return np.full(len(scores), -np.inf)
        return np.partition(scores, -k, axis=1)[:, -k]

    # a few rows of high coarse bounds give each query a first threshold
    bound = segment_statistics(queries, levels[0]) @ segment_statistics(vectors, levels[0]).T
    same = query_ids[:, None] == ids[None, :]
    bound[same] = -np.inf
    probes = min(len(ids), 4 * k)
    likely = np.argpartition(bound, -probes, axis=1)[:, -probes:]
    scores = np.einsum("qd,qpd->qp", queries, vectors[likely])
    scores[np.take_along_axis(same, likely, axis=1)] = -np.inf
    room = 1e-9 * np.abs(queries).sum(axis=1) * max(1.0, np.abs(vectors).max(initial=0)) + 1e-6  # rounding of the bounds
    least = (floor_of_best(scores) - room)[:, None]

    # each finer bound is taken for the rows that some query still needs, all queries in one product
    rows, open_pairs = np.arange(len(ids)), (bound >= least) & ~same
    for level in levels[1:]:
        needed = open_pairs.any(axis=0)
        rows, open_pairs = rows[needed], open_pairs[:, needed]
        open_pairs &= segment_statistics(queries, level) @ segment_statistics(vectors[rows], level).T >= least
    scores = np.where(open_pairs, queries @ vectors[rows].T, -np.inf)
    query, place = np.nonzero(open_pairs & (scores >= floor_of_best(scores)[:, None]))
    row, score = rows[place], scores[query, place]
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], row[rank < k], score[rank < k]


def _blocks(df: DataFrame, size: int, scale: int) -> DataFrame:
    """``df`` (id, vector) as rows of up to ``size`` scaled whole-number vectors of one width."""

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        block, held = TaskContext.get().partitionId() << 32, {}

        def flush(width):
            nonlocal block
            ids, rows = zip(*held.pop(width))
            block += 1
            columns = [[block], [width], [np.array(ids, "<i8").tobytes()], [np.stack(rows).astype("<f8").tobytes()]]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                names=["block", "width", "ids", "vectors"],
            )

        for batch in batches:
            ids = batch.column(0)
            for r, v in zip(*usable(batch.column(1))):
                if ids[r].is_valid:
                    held.setdefault(len(v), []).append((ids[r].as_py(), np.floor(v * scale)))
                    if len(held[len(v)]) >= min(size, BLOCK_BYTES // (8 * len(v)) + 1):
                        yield flush(len(v))
        for width in list(held):
            yield flush(width)

    return df.mapInArrow(run, "block bigint, width int, ids binary, vectors binary")


def top_products(df: DataFrame, key: str, vector: str, is_query: Column, k: int = 10, scale: int = SCALE) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, over all rows but its own.

    Components are first turned into whole numbers, ``floor(scale * x)``, so that
    scores are exact (up to 2^53). Returns ``query_id``, ``rank`` from 1, the key
    column and ``score``; ties go to the smaller key. Rows whose key is null, or whose vector
    is null, empty or holds a null or non-finite component, take no part; vectors of another width than the
    query's don't either. Repeated keys are scored row by row. Other columns don't matter.

    Blocks of queries are dealt to every block of rows, so each task holds
    two blocks at a time and passes on ``k`` results per query.
    """
    rows = df.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    blocks = cut_lineage(_blocks(rows, BLOCK, scale))
    queries = df.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asked"))
    asked = _blocks(queries.where("asked").select("id", "vector"), QUERY_BLOCK, scale)
    places = blocks.select("block", "width")
    pairs = (
        asked.select("width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
        .join(places, "width")
        .drop("width")
        .join(blocks, "block")
        .select("width", "query_ids", "queries", "ids", "vectors")
    )

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for r in range(batch.num_rows):
                width, query_ids, queries, ids, vectors = (c[r].as_py() for c in batch.columns)
                query_ids, ids = np.frombuffer(query_ids, "<i8"), np.frombuffer(ids, "<i8")
                queries, vectors = (np.frombuffer(x, "<f8").reshape(-1, width) for x in (queries, vectors))
                q, v, score = best_in_block(queries, query_ids, vectors, ids, k)
                columns = [query_ids[q], ids[v], score.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "key", "score"])

    found = pairs.mapInArrow(run, "query_id bigint, key bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("key").alias(key), "score")
