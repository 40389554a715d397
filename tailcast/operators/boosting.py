"""Gradient-boosted regression trees (Friedman, 2001) for several targets at once.

The features are put into up to 32 bins once and kept as one byte each, in blocks
of rows. One pass over the blocks grows a level of the current trees of all targets:
each task sums the residuals by node, feature and bin, the sums are merged by node,
and only the best split of each node reaches the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcast.plans.common import checkpoint_dir

BINS = 32
#: Different values of a feature that a task gathers to choose bins from; beyond them, it passes on ``SUMMARY`` for all and starts anew.
GATHERED, SUMMARY = 10_000, 512
#: Rounds between two checkpoints of the scores.
CHECKPOINT_ROUNDS = 10
#: Rows that a task takes at least, if there are so many.
TASK_ROWS = 40_000


def _log_loss_slope(y, score):
    return 4 * y / (1 + np.exp(np.minimum(2 * y * score, 700)))


#: Negative gradients of the losses; ``log`` takes targets of -1 and 1.
SLOPES: dict[str, Callable] = {
    "log": _log_loss_slope,
    "squared": lambda y, score: 2 * (y - score),
    "absolute": lambda y, score: np.where(y > score, 1.0, -1.0),
}


@dataclass
class Tree:
    """A binary tree whose node ``i`` has the children ``2 * i`` and ``2 * i + 1``; the root is node 1, leaves have feature -1."""

    feature: np.ndarray
    limit: np.ndarray  # the last value (while growing: bin) that goes left
    value: np.ndarray
    gain: np.ndarray

    @staticmethod
    def of_depth(depth: int) -> Tree:
        size = 2 << depth
        return Tree(np.full(size, -1), np.zeros(size), np.zeros(size), np.zeros(size))

    def nodes(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row; ``x`` has a row per feature."""
        node, rows = np.ones(x.shape[1], dtype=np.int64), np.arange(x.shape[1])
        while True:
            feature = self.feature[node]
            inner = feature >= 0
            if not inner.any():
                return node
            right = x[feature, rows] > self.limit[node]
            node = np.where(inner, 2 * node + right, node)


@dataclass
class BoostedTrees:
    """A weighted sum of trees over the vector column ``features``."""

    trees: list[Tree]
    step: float
    features: str
    width: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """The first tree counts in full, the others by ``step``."""
        total = np.zeros(x.shape[1])
        for i, tree in enumerate(self.trees):
            total += (self.step if i else 1.0) * tree.value[tree.nodes(x)]
        return total

    def first_trees(self, n: int) -> BoostedTrees:
        return BoostedTrees(self.trees[:n], self.step, self.features, self.width)

    def importances(self) -> np.ndarray:
        """Share of each feature in the gains of all trees."""
        total = np.zeros(self.width)
        for tree in self.trees:
            inner = tree.feature >= 0
            total += np.bincount(tree.feature[inner], tree.gain[inner], self.width)
        return total / max(total.sum(), 1e-300)

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        return df.withColumn(out, scores([self], self.features)[0])

    def save(self, path: str) -> None:
        trees = [[part.tolist() for part in (t.feature, t.limit, t.value, t.gain)] for t in self.trees]
        text = json.dumps({"trees": trees, "step": self.step, "features": self.features, "width": self.width})
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(text,)], "model string").coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(path: str) -> BoostedTrees:
        found = json.loads(SparkSession.getActiveSession().read.parquet(path).first()["model"])
        return BoostedTrees([Tree(*map(np.array, t)) for t in found["trees"]], found["step"], found["features"], found["width"])


def scores(models: Sequence[BoostedTrees], features: str, shares: bool = False) -> Column:
    """The scores of all ``models`` as one array; with ``shares``, each model's probability divided by their sum."""

    @F.pandas_udf("array<double>")
    def score(x: pd.Series) -> pd.Series:
        if not len(x):
            return pd.Series([], dtype=object)
        columns = np.ascontiguousarray(np.stack(x).T)
        found = np.stack([m.score(columns) for m in models], axis=1)
        if shares:
            found = 1 / (1 + np.exp(-2 * found))
            found /= found.sum(axis=1, keepdims=True)
        return pd.Series(list(found))

    # marked so that columns taken from the array don't compute it again each
    return score.asNondeterministic()(vector_to_array(F.col(features)))


def _matrix(column, rows: int) -> np.ndarray:
    """An Arrow column of arrays of equal length, with a row per feature."""
    return np.ascontiguousarray(column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).T)


def split_points(rows: DataFrame) -> tuple[list[np.ndarray], int]:
    """Up to 31 limits between the bins of each feature of ``x``, and the number of rows.

    Limits lie between all values of a feature if they are few, else at equal shares of the weight. Every row counts. Tasks pass on all their values, or evenly spaced ones of many.
    """

    def summarise(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def passed_on(found):
            kinds = (pa.int32(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64()))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names=["feature", "n", "v", "w"])

        gathered: dict[int, tuple] = {}
        for batch in batches:
            weight = batch.column("weight").to_numpy(zero_copy_only=False)
            for i, x in enumerate(_matrix(batch.column("x"), len(weight)) if len(weight) else []):
                n, values, weights = gathered.get(i, (0, x[:0], weight[:0]))
                values, place = np.unique(np.concatenate([values, x]), return_inverse=True)
                weights = np.bincount(place, np.concatenate([weights, weight]))
                gathered[i] = n + len(x), values, weights
                if len(values) > GATHERED:
                    ends = np.linspace(0, len(values), SUMMARY + 1).astype(int)
                    yield passed_on([(i, n + len(x), values[ends[1:] - 1], np.add.reduceat(weights, ends[:-1]))])
                    del gathered[i]
        if gathered:
            yield passed_on([(i, *found) for i, found in gathered.items()])

    def choose(part: pd.DataFrame) -> pd.DataFrame:
        values, place = np.unique(np.concatenate(list(part["v"])), return_inverse=True)
        upto = np.cumsum(np.bincount(place, np.concatenate(list(part["w"])))).tolist()
        last = range(len(values) - 1)
        if len(values) > BINS:
            share, last = upto[-1] / BINS, []
            for k in range(len(values) - 1):  # each bin ends where its weight is nearest to its share
                goal = share * (len(last) + 1)
                if abs(upto[k] - goal) < abs(upto[k + 1] - goal):
                    last.append(k)
        last = np.array(last, dtype=int)
        limits = (values[last] + values[last + 1]) / 2
        return pd.DataFrame({"feature": part["feature"].iloc[:1], "n": [int(part["n"].sum())], "limits": [limits]})

    parts = rows.select("x", "weight").mapInArrow(summarise, "feature int, n long, v array<double>, w array<double>")
    found = parts.groupBy("feature").applyInPandas(choose, "feature int, n long, limits array<double>").collect()
    limits = [np.array(r["limits"], dtype=float) for r in sorted(found, key=lambda r: r["feature"])]
    return limits, found[0]["n"] if found else 0


@dataclass
class Block:
    """Some rows: binned features, targets and scores (a row for each), weights, and whether a row is held back."""

    number: int
    bins: np.ndarray
    y: np.ndarray
    weight: np.ndarray
    held: np.ndarray
    score: np.ndarray


def _blocks(rows: DataFrame, limits: list[np.ndarray], targets: int) -> RDD:
    """``rows`` (x, y, weight, held) in blocks, with scores of zero."""

    def pack(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            n = batch.num_rows
            if n:
                bins = np.stack([np.searchsorted(at, x) for at, x in zip(limits, _matrix(batch.column("x"), n))]).astype(np.uint8)
                weight, held = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("weight", "held"))
                parts = [bins, _matrix(batch.column("y"), n), weight.astype(float), held.astype(bool)]
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()]) for p in parts], names=["bins", "y", "weight", "held"])

    def unpack(partition: int, packed: Iterator) -> Iterator[Block]:
        for i, row in enumerate(packed):
            held = np.frombuffer(row["held"], bool)
            y = np.frombuffer(row["y"]).reshape(targets, -1)
            bins = np.frombuffer(row["bins"], np.uint8).reshape(-1, len(held))
            yield Block((partition << 32) + i, bins, y, np.frombuffer(row["weight"]), held, np.zeros_like(y))

    return rows.mapInArrow(pack, "bins binary, y binary, weight binary, held binary").rdd.mapPartitionsWithIndex(unpack)


def _best_splits(blocks: RDD, trees: dict[int, Tree], level: int, turn: int, loss: str, width: int,
                 subsample: float, feature_share: float, seed: int) -> list[tuple]:
    """The best split of each node of ``level`` in the tree of each target: target, node, feature (-1: none), bin, gain, and
    the mean residuals in the node and on its two sides."""
    first = many = 1 << level

    def sums(part: Iterator[Block]) -> Iterator:
        total = {t: np.zeros((2, width, many * BINS)) for t in trees}
        for b in part:
            used = ~b.held
            if subsample < 1:  # the same rows at every level of a tree
                used &= np.random.default_rng([seed, turn, b.number]).random(len(used)) < subsample
            for t, tree in trees.items():
                node = tree.nodes(b.bins) - first
                own = np.flatnonzero(used & (node >= 0))
                start, y, weight = node[own] * BINS, b.y[t, own], b.weight[own]
                slope = weight * (SLOPES[loss](y, b.score[t, own]) if turn else y)
                bins, weight = b.bins if len(own) == len(node) else b.bins[:, own], None if (weight == 1).all() else weight
                for f in range(width):
                    at = start + bins[f]
                    total[t][0, f] += np.bincount(at, weight, many * BINS)
                    total[t][1, f] += np.bincount(at, slope, many * BINS)
        for t, found in total.items():
            for i in range(many):
                own = found[:, :, i * BINS : (i + 1) * BINS]
                if own[0].any():
                    yield (t, first + i), own.copy()

    def best(found: tuple) -> tuple:
        (target, node), (weight, slope) = found
        left_w, left_s = np.cumsum(weight, axis=1)[:, :-1], np.cumsum(slope, axis=1)[:, :-1]
        all_w, all_s = weight[0].sum(), slope[0].sum()
        # a side without rows may keep a trace of weight from rounding
        fits = np.minimum(left_w, all_w - left_w) > 1e-11 * all_w
        if feature_share < 1:
            drawn = np.random.default_rng([seed, turn, target, node]).permutation(width)[: int(np.ceil(feature_share * width))]
            fits &= np.isin(np.arange(width), drawn)[:, None]
        left_w, right_w, right_s = np.where(fits, left_w, 1), np.where(fits, all_w - left_w, 1), all_s - left_s
        gain = np.where(fits, left_s**2 / left_w + right_s**2 / right_w - all_s**2 / all_w, 0)
        f, at = np.unravel_index(gain.argmax(), gain.shape)
        # rounding leaves a tiny gain where all residuals are equal
        split = gain[f, at] > 1e-12 * all_s**2 / all_w
        means = all_s / all_w, left_s[f, at] / left_w[f, at], right_s[f, at] / right_w[f, at]
        return target, node, int(f) if split else -1, int(at), float(gain[f, at]), *map(float, means)

    merged = blocks.mapPartitions(sums).reduceByKey(np.add, min(blocks.getNumPartitions(), len(trees) * many))
    return merged.map(best).collect()


def _with_trees(blocks: RDD, trees: dict[int, Tree], share: float) -> RDD:
    """``blocks`` with the values of ``trees`` added to the scores."""

    def add(b: Block) -> Block:
        score = b.score.copy()
        for t, tree in trees.items():
            score[t] += share * tree.value[tree.nodes(b.bins)]
        return replace(b, score=score)

    return blocks.map(add)


def _held_loss(blocks: RDD) -> np.ndarray:
    """Mean log loss of each target over the rows held back."""

    def sums(b: Block) -> np.ndarray:
        weight = b.weight * b.held
        return np.append(2 * np.logaddexp(0, -2 * b.y * b.score) @ weight, weight.sum())

    total = blocks.map(sums).reduce(np.add)
    return total[:-1] / max(total[-1], 1e-300)


def fit_boosted_trees(
    train: DataFrame, targets: Sequence[Column], features: str, loss: str = "squared", weight: str | None = None, rounds: int = 20,
    depth: int = 5, step: float = 0.1, subsample: float = 1.0, feature_share: float = 1.0, seed: int = 42,
    held: str | None = None, tolerance: float = 0.01,
) -> list[BoostedTrees]:
    """Fit one model for each of ``targets`` on the same rows.

    The first tree is fitted to the target, each further one to the negative gradient of the loss; leaves hold
    means. Rows with ``held`` train nothing: a target (of the log loss) gets no more trees
    once a round lowers its loss there by less than the share ``tolerance``.
    """
    count = len(targets)
    rows = train.select(
        vector_to_array(F.col(features)).alias("x"), F.array(*[t.cast("double") for t in targets]).alias("y"),
        (F.col(weight) if weight else F.lit(1.0)).cast("double").alias("weight"), (F.col(held) if held else F.lit(False)).alias("held"))
    limits, size = split_points(rows.where(~F.col("held")))
    width, context = len(limits), train.sparkSession.sparkContext
    checkpoint_dir(train.sparkSession)
    tasks = max(1, min(3 * context.defaultParallelism, size // TASK_ROWS))
    blocks = _blocks(rows.coalesce(tasks), limits, count).persist(StorageLevel.MEMORY_AND_DISK)
    grown: list[list[Tree]] = [[] for _ in targets]
    least, kept, active = np.full(count, np.inf), np.ones(count, dtype=int), list(range(count))
    stored = [blocks]
    for turn in range(rounds if size else 0):
        trees = {t: Tree.of_depth(depth) for t in active}
        for level in range(depth):
            found = _best_splits(blocks, trees, level, turn, loss, width, subsample, feature_share, seed)
            while len(stored) > 1:  # the blocks with the latest scores are stored by now
                stored.pop(0).unpersist()
            for target, node, feature, limit, gain, value, left, right in found:
                tree = trees[target]
                tree.value[node] = value
                if feature >= 0:
                    tree.feature[node], tree.limit[node], tree.gain[node] = feature, limit, gain
                    tree.value[2 * node], tree.value[2 * node + 1] = left, right
            if all(feature < 0 for _, _, feature, *_ in found):
                break
        for t, tree in trees.items():
            limit = [limits[f][int(at)] if f >= 0 else 0.0 for f, at in zip(tree.feature, tree.limit)]
            grown[t].append(replace(tree, limit=np.array(limit)))
        if turn == rounds - 1 and not held:
            break
        blocks = _with_trees(blocks, trees, step if turn else 1.0).persist(StorageLevel.MEMORY_AND_DISK)
        stored.append(blocks)
        if turn % CHECKPOINT_ROUNDS == CHECKPOINT_ROUNDS - 1:
            blocks.checkpoint()
        if held:
            now = _held_loss(blocks)
            for t in list(active):
                if turn and least[t] - now[t] < tolerance * max(now[t], 0.01):
                    active.remove(t)
                elif now[t] < least[t]:
                    least[t], kept[t] = now[t], turn + 1
            if not active:
                break
    for each in stored:
        each.unpersist()
    return [BoostedTrees(trees[: kept[t]] if held else trees, step, features, width) for t, trees in enumerate(grown)]


@dataclass
class BoostedRegression:
    """Boosted regression of the column ``label``; the settings are those of :func:`fit_boosted_trees`."""

    label: str
    settings: dict
    features: str = "tree_features"

    def fit(self, df: DataFrame) -> BoostedTrees:
        return fit_boosted_trees(df, [F.col(self.label)], self.features, **self.settings)[0]
