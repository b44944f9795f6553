"""Gradient-boosted trees for two classes, for many rows.

The method is that of Spark ML's ``GBTClassifier``, and fits end as its models. Rows
are cached as blocks: for each feature the numbers of the bins that values lie in. A
job for each level of a tree sums residuals by node, feature and bin, with array
functions on whole blocks, which takes a fraction of the time that a visit to every
value takes. The best splits follow from these small sums.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bins of a feature, and the rows that their edges are taken from, as in Spark ML.
BINS, EDGE_ROWS = 32, 10_000
#: The bin that ends a node without a split: all rows stay on its left.
LAST = 255
#: Trees after which blocks are stored with their rows' new scores.
STORED = 5


@dataclass
class Tree:
    """Nodes level by level: node k has the children 2k + 1 and 2k + 2. ``sums`` are
    the weight, residuals and squared residuals of a node's rows."""

    depth: int
    weight: float
    feature: np.ndarray = field(init=False)
    cut: np.ndarray = field(init=False)
    gain: np.ndarray = field(init=False)
    sums: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        inner = 2 ** self.depth - 1
        self.feature, self.cut, self.gain = np.zeros(inner, np.int32), np.full(inner, LAST, np.uint8), np.zeros(inner)
        self.sums = np.zeros((3, 2 * inner + 1))

    def split(self, nodes: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Splits ``nodes`` where it gains most, by their ``sums`` for each feature and
        bin. Returns the children that can be split again."""
        if nodes[0] == 0:
            self.sums[:, 0] = sums[:, 0, 0].sum(axis=-1)
        left = np.cumsum(sums, axis=-1)
        every, left = left[..., -1:], left[..., :-1]
        right = every - left
        share = left[0] / (left[0] + right[0])
        gain = variance(self.sums[:, nodes])[:, None, None] - share * variance(left) - (1 - share) * variance(right)
        least = 1e-9 * every[0]
        gain = np.where((left[0] > least) & (right[0] > least), gain, -1.0).reshape(len(nodes), -1)
        best = gain.argmax(axis=1)
        gain = gain[np.arange(len(nodes)), best]
        found = np.flatnonzero(gain > 0)
        nodes, best = nodes[found], best[found]
        feature, cut = np.divmod(best, BINS - 1)
        self.feature[nodes], self.cut[nodes], self.gain[nodes] = feature, cut, gain[found]
        self.sums[:, 2 * nodes + 1] = left[:, found, feature, cut]
        self.sums[:, 2 * nodes + 2] = right[:, found, feature, cut]
        children = np.sort(np.concatenate([2 * nodes + 1, 2 * nodes + 2]))
        mixed = np.abs(variance(self.sums[:, children])) >= np.finfo(float).eps
        return children[mixed & (children < len(self.cut))]

    def leaves(self) -> np.ndarray:
        """What the tree adds to the score of a row, by its place in the last level."""
        value = self.sums[1] / np.where(self.sums[0] > 0, self.sums[0], 1)
        for node in np.flatnonzero(self.cut == LAST):
            value[2 * node + 1] = value[node]
        return self.weight * value[len(self.cut):]


def variance(sums: np.ndarray) -> np.ndarray:
    count = np.where(sums[0] > 0, sums[0], 1)
    return (sums[2] - sums[1] * sums[1] / count) / count


def places(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """The place of every row among the nodes of a level."""
    at = np.zeros(bins.shape[1], np.min_scalar_type(2 ** levels))
    for level in range(levels):
        right = np.zeros(len(at), bool)
        for place, node in enumerate(range(2 ** level - 1, 2 ** (level + 1) - 1)):
            if cut[node] != LAST:
                right |= (at == place) & (bins[feature[node]] > cut[node])
        at = 2 * at + right
    return at


def add_trees(scores: np.ndarray, bins: np.ndarray, trees: list[tuple]) -> np.ndarray:
    for feature, cut, leaves in trees:
        scores = scores + leaves[places(bins, feature, cut, len(leaves).bit_length() - 1)]
    return scores


def bin_sums(bins: np.ndarray, place: np.ndarray, count: int, residual: np.ndarray, weight: np.ndarray | None) -> np.ndarray:
    """Weights, residuals and squared residuals by node, feature and bin. Rows at the
    place ``count`` are in no node that can be split."""
    out = np.empty((3, count, len(bins), BINS))
    first = place.astype(np.intp) * BINS
    one = residual if weight is None else weight * residual
    for k, own in enumerate(bins):
        at = first + own
        for j, values in enumerate((weight, one, one * residual)):
            out[j, :, k] = np.bincount(at, values, (count + 1) * BINS)[:count * BINS].reshape(count, BINS)
    return out


def bin_edges(values: np.ndarray, weights: np.ndarray, bins: int) -> np.ndarray:
    """Bounds between the bins of a feature: between all its values if they are few,
    else so that bins weigh about the same."""
    values, at = np.unique(values, return_inverse=True)
    middle = (values[:-1] + values[1:]) / 2
    if len(middle) < bins:
        return middle
    sums = np.cumsum(np.bincount(at, weights))
    stride = target = sums[-1] / bins
    chosen = []
    for k in range(1, len(values)):
        if abs(sums[k - 1] - target) < abs(sums[k] - target):
            chosen.append(k - 1)
            target += stride
    return middle[chosen[:bins - 1]]


def to_bins(vectors: pa.Array, edges: list[np.ndarray]) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), len(edges))
    return np.stack([np.searchsorted(own, values[:, k]).astype(np.uint8) for k, own in enumerate(edges)])


def find_edges(rows: DataFrame, count: int) -> list[np.ndarray]:
    few = rows if count <= EDGE_ROWS else rows.sample(EDGE_ROWS / count, seed=1)
    found = few.select("features", "weight").toArrow()
    vectors = found["features"].combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    weights = found["weight"].to_numpy()
    return [bin_edges(column, weights, min(BINS, count)) for column in values.T]


def blocks(rows: DataFrame, edges: list[np.ndarray], weighted: bool) -> RDD:
    """Rows by batch as (bins, labels of -1 and 1, weights, scores)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            labels, weights = b.column("label").to_numpy(), b.column("weight").to_numpy()
            block = pickle.dumps((to_bins(b.column("features"), edges), 2 * labels - 1, weights if weighted else None, np.zeros(len(b))))
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])

    packed = rows.mapInArrow(pack, "block binary").rdd.map(lambda row: pickle.loads(row.block)).persist(StorageLevel.MEMORY_AND_DISK)
    packed.count()
    return packed


def level_sums(data: RDD, trees: list[tuple], tree: Tree, level: int, nodes: np.ndarray, first: bool) -> np.ndarray:
    """:func:`bin_sums` of a level's nodes over all blocks; ``trees`` are those that
    the blocks' scores don't include yet."""
    feature, cut = tree.feature, tree.cut
    slots = np.full(2 ** level, len(nodes))
    slots[nodes - (2 ** level - 1)] = np.arange(len(nodes))

    def of_blocks(own: Iterator[tuple]) -> Iterator[np.ndarray]:
        out = None
        for bins, label, weight, scores in own:
            residual = label
            if not first:
                with np.errstate(over="ignore"):
                    residual = 4 * label / (1 + np.exp(2 * label * add_trees(scores, bins, trees)))
            sums = bin_sums(bins, slots[places(bins, feature, cut, level)], len(nodes), residual, weight)
            out = sums if out is None else out + sums
        if out is not None:
            yield out

    # Sums of few tasks are added at once; another stage would take longer.
    return data.mapPartitions(of_blocks).treeReduce(np.add, depth=1 if data.getNumPartitions() <= 64 else 2)


def with_scores(data: RDD, trees: list[tuple]) -> RDD:
    """Blocks whose scores include ``trees``."""
    new = data.context.broadcast(trees)
    return data.map(lambda b: (*b[:3], add_trees(b[3], b[0], new.value))).persist(StorageLevel.MEMORY_AND_DISK)


def fit_boosted_trees(df: DataFrame, trees: int, depth: int, step: float, label: str = "label", weight: str | None = None) -> GBTClassificationModel:
    """A model of the vectors in ``features``, optionally with a column of row weights."""
    rows = df.select(vector_to_array("features").alias("features"), F.col(label).cast("double").alias("label"),
                     (F.col(weight) if weight else F.lit(1.0)).cast("double").alias("weight"))
    edges = find_edges(rows, rows.count())
    kept = [blocks(rows, edges, weight is not None)]
    # No more partitions than run at once: every job starts a task for each.
    data = kept[0].coalesce(kept[0].context.defaultParallelism)
    done: list[Tree] = []
    recent: list[tuple] = []
    for k in range(trees):
        tree, nodes = Tree(depth, step if k else 1.0), np.array([0])
        for level in range(depth):
            if len(nodes):
                nodes = tree.split(nodes, level_sums(data, recent, tree, level, nodes, k == 0))
        done.append(tree)
        recent.append((tree.feature, tree.cut, tree.leaves()))
        if len(recent) == STORED:
            data, recent = with_scores(data, recent), []
            kept.append(data)
            # The blocks before the last ones are needed no more.
            if len(kept) > 2:
                kept.pop(0).unpersist()
    for own in kept:
        own.unpersist()
    return spark_model(df.sparkSession.sparkContext, done, edges)


def spark_model(sc: SparkContext, trees: list[Tree], edges: list[np.ndarray]) -> GBTClassificationModel:
    """The trees as a model of Spark ML."""
    gateway, jvm = sc._gateway, sc._jvm
    ml, copy = jvm.org.apache.spark.ml, jvm.java.util.Arrays.copyOfRange
    leaf, inner, by_value = ml.tree.LeafNode, ml.tree.InternalNode, ml.tree.ContinuousSplit
    calculator = jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator
    built = gateway.new_array(ml.regression.DecisionTreeRegressionModel, len(trees))
    weights = gateway.new_array(jvm.double, len(trees))
    for k, tree in enumerate(trees):
        flat = gateway.new_array(jvm.double, tree.sums.size)
        jvm.java.nio.ByteBuffer.wrap(tree.sums.T.astype(">f8").tobytes()).asDoubleBuffer().get(flat)
        mean = tree.sums[1] / np.where(tree.sums[0] > 0, tree.sums[0], 1)
        spread = variance(tree.sums)

        def build(node: int):
            sums = calculator(copy(flat, 3 * node, 3 * node + 3), int(round(tree.sums[0, node])))
            if node >= len(tree.cut) or tree.cut[node] == LAST:
                return leaf(float(mean[node]), float(spread[node]), sums)
            feature = int(tree.feature[node])
            return inner(float(mean[node]), float(spread[node]), float(tree.gain[node]), build(2 * node + 1), build(2 * node + 2),
                         by_value(feature, float(edges[feature][tree.cut[node]])), sums)

        built[k] = ml.regression.DecisionTreeRegressionModel(f"dtr_{uuid4().hex[:12]}", build(0), len(edges))
        weights[k] = tree.weight
    return GBTClassificationModel(ml.classification.GBTClassificationModel(
        f"GBTClassifier_{uuid4().hex[:12]}", built, weights, len(edges), 2))
