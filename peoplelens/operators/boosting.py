"""Gradient-boosted trees with log loss, fitted on all rows by histograms.

The method is that of MLlib's ``GBTClassifier``: the first tree fits the labels
(-1 and 1), every later one the log loss's negative gradient, each split lowers
the weighted variance the most, and a leaf predicts its weighted mean.  MLlib
visits every row as an object; here rows are packed into blocks of a few bits per
value, which NumPy sums into histograms inside the tasks.  Columns with few values
share a field of bits and are counted in one go.  A tree takes one job per level,
and only histograms, whose size depends on the model alone, reach the driver.  The
result is saved and loaded as an MLlib ``GBTClassificationModel``.
"""

from __future__ import annotations

import json
import sys
import uuid

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplelens.session import shared_dir

# Ship this module's code with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALL_LEFT = 255  # no code is larger, so a node with this threshold isn't split
FIELD_BITS = 12  # columns share a field up to this width; a wider one's histogram would leave the processor's cache
BLOCK_ROWS = 100_000  # rows per block at most, so that clearing its histograms costs little beside counting
KEPT = StorageLevel(True, True, False, True)  # in memory as it is, else on disk: blocks are read at every level
RENEWED_EVERY = 50  # trees after which margins are worked out anew, which keeps lineage short
ROWS_PER_TASK = 50_000  # fewer aren't worth a task of their own
MOST_VALUES = 10_000  # distinct values per column that are counted one by one
LEAST_SHARE = 1e-10  # of a node's weight on either side of a split; less is a rounding error


def split_points(data: DataFrame, columns: list[str], weight: str, max_bins: int) -> list[np.ndarray]:
    """Candidate thresholds per column, by MLlib's rule for continuous features; at quantiles where a column has very many values."""
    distinct = data.agg(*[F.approx_count_distinct(c).alias(c) for c in columns]).first()
    few = [c for c in columns if distinct[c] <= MOST_VALUES]
    many = [c for c in columns if c not in few]
    cuts = [i / max_bins for i in range(1, max_bins)]
    points = {c: np.unique(q) for c, q in zip(many, data.approxQuantile(many, cuts, 0.1 / max_bins))} if many else {}
    if few:
        pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in few])
        counts = data.select(F.inline(pairs), F.col(weight).alias("weight")).where(~F.isnan("value"))
        counts = counts.groupBy("name", "value").agg(F.sum("weight").alias("weight")).toPandas().sort_values("value")
        for c in few:
            found = counts[counts["name"] == c]
            points[c] = _between(found["value"].to_numpy(), found["weight"].to_numpy(), max_bins)
    return [points[c] for c in columns]


def _between(values: np.ndarray, weights: np.ndarray, max_bins: int) -> np.ndarray:
    """Midpoints between neighbouring values: all, or those nearest to equal shares of the weight."""
    middle = (values[1:] + values[:-1]) / 2
    if len(middle) < max_bins:
        return middle
    stride = weights.sum() / max_bins
    chosen, target, before = [], stride, weights[0]
    for place, more in enumerate(weights[1:]):
        if abs(before - target) < abs(before + more - target):
            chosen.append(middle[place])
            target += stride
        before += more
    return np.array(chosen[: max_bins - 1])


def _fields(points: list[np.ndarray]) -> tuple[list[tuple[int, int, int]], list[int]]:
    """Each column's place ``(field, first bit, bits)`` among the shared fields, and every field's width."""
    places, widths = {}, []
    bits = [max(len(p).bit_length(), 1) for p in points]
    for column in sorted(range(len(bits)), key=lambda c: -bits[c]):
        field = next((f for f, width in enumerate(widths) if width + bits[column] <= FIELD_BITS), len(widths))
        if field == len(widths):
            widths.append(0)
        places[column] = field, widths[field], bits[column]
        widths[field] += bits[column]
    return [places[c] for c in range(len(bits))], widths


def _blocks(data: DataFrame, columns: list[str], label: str, weight: str, points: list[np.ndarray]):
    """The rows as an RDD of ``(fields, sign, weight)`` arrays, dealt out evenly."""
    places, widths = _fields(points)

    def pack(batches):
        for rows in batches:
            fields = np.zeros((len(widths), len(rows)), np.uint16)
            for c, p, (field, first, _) in zip(columns, points, places):
                fields[field] |= np.searchsorted(p, rows[c].to_numpy(np.float64)).astype(np.uint16) << first
            sign = np.where(rows[label].to_numpy() > 0, 1, -1).astype(np.int8)
            yield pd.DataFrame({"fields": [fields.tobytes()], "sign": [sign.tobytes()], "weight": [rows[weight].to_numpy(np.float64).tobytes()]})

    def unpack(rows):
        held, size = [], 0
        for row in rows:
            sign = np.frombuffer(row[1], np.int8)
            if held and size + len(sign) > BLOCK_ROWS:
                yield tuple(np.concatenate(parts, axis=-1) for parts in zip(*held))
                held, size = [], 0
            held.append((np.frombuffer(row[0], np.uint16).reshape(len(widths), -1), sign, np.frombuffer(row[2])))
            size += len(sign)
        if held:
            yield tuple(np.concatenate(parts, axis=-1) for parts in zip(*held))

    rows = data.count()
    tasks = max(min(data.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK)), -(-rows // (40 * ROWS_PER_TASK)), 1)
    packed = data.select(*columns, label, weight).mapInPandas(pack, "fields binary, sign binary, weight binary")
    return packed.repartition(tasks).rdd.mapPartitions(unpack)


def _leaf_of(fields: np.ndarray, places: list[tuple], features: np.ndarray, cuts: np.ndarray, levels: int) -> np.ndarray:
    """Each row's node, counted from the left, after ``levels`` splits; nodes are stored level by level.

    Whole columns are compared node by node, which is faster than looking up every row's own split.
    """
    node = np.zeros(fields.shape[1], np.uint8 if levels <= 8 else np.int64)
    for level in range(levels):
        right = np.zeros(fields.shape[1], bool)
        for place in range(1 << level):
            at = (1 << level) - 1 + place
            if cuts[at] != ALL_LEFT:
                field, first, bits = places[features[at]]
                code = fields[field] & (((1 << bits) - 1) << first)
                right |= (code > int(cuts[at]) << first) & (node == place)
        node = 2 * node + right
    return node


def _start(block: tuple) -> tuple:
    """Add what a row's tree is fitted to, its margin so far, and statistics of the last tree's leaves."""
    fields, sign, weight = block
    return fields, sign, weight, sign.astype(np.float64), np.zeros(len(sign)), 0.0


def _advance(block: tuple, trees: list[tuple], places: list[tuple], depth: int) -> tuple:
    """Add the trees ``(features, cuts, leaf values, tree weight)`` to every row's margin."""
    fields, sign, weight, target, margin, _ = block
    for features, cuts, values, rate in trees:
        leaf = _leaf_of(fields, places, features, cuts, depth)
        margin = margin + (rate * values)[leaf]
    weighted = weight * target
    leaves = np.array([np.bincount(leaf, s, 1 << depth) for s in (None, weight, weighted, weighted * target)])
    return fields, sign, weight, 4.0 * sign / (1.0 + np.exp(2.0 * sign * margin)), margin, leaves


def _histograms(blocks, features: np.ndarray, cuts: np.ndarray, lighter: np.ndarray | None, level: int, bins: int, places: list[tuple], widths: list[int]):
    """Weight and weighted target per node, column and code, and the last tree's leaf statistics, summed over blocks.

    Below the root, only the lighter side of each split is counted, under its parent's place.
    """
    parents = 1 << max(level - 1, 0)
    sums, leaves = [np.zeros((2, parents << width)) for width in widths], 0.0
    counted = None if lighter is None else np.arange(2 * parents) % 2 == np.repeat(lighter, 2)
    for fields, _, weight, target, _, last in blocks:
        leaves = leaves + last
        weighted, node = weight * target, None
        if counted is not None:
            node = _leaf_of(fields, places, features, cuts, level)
            kept = np.flatnonzero(counted[node])
            fields, weight, weighted, node = fields.take(kept, axis=1), weight[kept], weighted[kept], node[kept].astype(np.int64) >> 1
        for codes, width, total in zip(fields, widths, sums):
            at = codes.astype(np.int64) if node is None else (node << width) + codes
            total[0] += np.bincount(at, weight, parents << width)
            total[1] += np.bincount(at, weighted, parents << width)
    found = np.zeros((2, len(places), parents, bins))
    for column, (field, first, bits) in enumerate(places):
        apart = sums[field].reshape(2, parents, -1, 1 << bits, 1 << first).sum(axis=(2, 4))
        found[:, column, :, : 1 << bits] = apart[:, :, :bins]
    yield found, leaves


def _both_sides(counted: np.ndarray, parents: np.ndarray, lighter: np.ndarray) -> np.ndarray:
    """Histograms of all nodes of a level: the heavier side of a split is its parent without the lighter one."""
    place = np.arange(len(lighter))
    found = np.empty((*parents.shape[:2], 2 * len(lighter), parents.shape[3]))
    found[:, :, 2 * place + lighter] = counted
    found[:, :, 2 * place + 1 - lighter] = parents - counted
    return found


def _summed(rdd):
    depth = 1 if rdd.getNumPartitions() <= 200 else 2
    return rdd.treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]), depth)


def _best_splits(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per node the column and code that lower the variance the most, the means on both sides, and the lighter side."""
    weight, total = np.cumsum(found, axis=3).transpose(0, 2, 1, 3)  # node, column, code
    weight_all, total_all = weight[:, :, -1:], total[:, :, -1:]
    right, right_total = weight_all - weight, total_all - total
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (total**2 / weight + right_total**2 / right - total_all**2 / weight_all) / weight_all
        gain[~((weight > LEAST_SHARE * weight_all) & (right > LEAST_SHARE * weight_all) & (gain > 1e-12))] = 0.0
        flat = gain.reshape(len(gain), -1)
        best = flat.argmax(axis=1)
        split = flat.max(axis=1) > 0
        features, cuts = np.where(split, best // gain.shape[2], 0), np.where(split, best % gain.shape[2], ALL_LEFT)
        node = np.arange(len(gain))
        code = np.where(split, cuts, gain.shape[2] - 1)
        means = np.stack([total[node, features, code] / weight[node, features, code],
                          right_total[node, features, code] / right[node, features, code]], axis=1)
    means[~split, 1] = 0.0
    lighter = np.where(split, right[node, features, code] < weight[node, features, code], True).astype(np.int64)
    return features, cuts, np.nan_to_num(means), lighter


def boosted_trees(data: DataFrame, columns: list[str], label: str, weight: str, trees: int, depth: int, step: float, max_bins: int) -> list[list[tuple]]:
    """Fit the trees on all rows of ``data``; each is a list of nodes as an MLlib model stores them."""
    if not 2 <= max_bins <= ALL_LEFT:
        raise ValueError(f"max_bins must lie between 2 and {ALL_LEFT}")
    data = data.select(*columns, label, weight).persist()
    points = split_points(data, columns, weight, max_bins)
    places, widths = _fields(points)
    rows = _blocks(data, columns, label, weight, points).persist(KEPT)
    state = rows.map(_start).persist(KEPT)
    fitted, statistics, last = [], [], None
    for number in range(trees + 1):
        features, cuts, lighter = np.zeros(0, np.int64), np.zeros(0, np.int64), None
        for level in range(depth if number < trees else 1):
            search = lambda blocks, f=features, c=cuts, side=lighter, at=level: _histograms(blocks, f, c, side, at, max_bins, places, widths)
            counted, leaves = _summed(state.mapPartitions(search))
            found = counted if lighter is None else _both_sides(counted, found, lighter)
            if level == 0 and last is not None:
                statistics.append(leaves)
                last.unpersist()
            more_features, more_cuts, means, lighter = _best_splits(found)
            features, cuts = np.append(features, more_features), np.append(cuts, more_cuts)
        if number == trees:
            break
        fitted.append((features, cuts, means.reshape(-1), step if number else 1.0))
        last = state
        if (number + 1) % RENEWED_EVERY:
            state = state.map(lambda block, new=fitted[-1:]: _advance(block, new, places, depth))
        else:
            # All but the newest tree first, so that the leaves' statistics are those of the newest.
            before, new = fitted[:-1], fitted[-1:]
            state = rows.map(lambda block, old=before, new=new: _advance(_advance(_start(block), old, places, depth), new, places, depth))
        state = state.persist(KEPT)
    state.unpersist()
    rows.unpersist()
    data.unpersist()
    return [_nodes(tree, leaves, points, depth) for tree, leaves in zip(fitted, statistics)]


def _nodes(tree: tuple, leaves: np.ndarray, points: list[np.ndarray], depth: int) -> list[tuple]:
    """One tree's nodes, each before its left and then its right branch."""
    features, cuts, values, _ = tree
    nodes: list[tuple] = []

    def add(level: int, place: int) -> tuple[float, float]:
        first, end = place << (depth - level), (place + 1) << (depth - level)
        count, weight, total, squares = (float(x) for x in leaves[:, first:end].sum(axis=1))
        mean = total / weight if weight else 0.0
        impurity = max(squares / weight - mean * mean, 0.0) if weight else 0.0
        own = len(nodes)
        nodes.append(())
        at = (1 << level) - 1 + place
        stats = [weight, total, squares]
        if level == depth or cuts[at] == ALL_LEFT:
            nodes[own] = (own, float(values[first]), impurity, stats, int(count), -1.0, -1, -1, (-1, [], -1))
            return weight, impurity
        left_weight, left_impurity = add(level + 1, 2 * place)
        right = len(nodes)
        right_weight, right_impurity = add(level + 1, 2 * place + 1)
        gain = impurity - (left_weight * left_impurity + right_weight * right_impurity) / weight
        split = (int(features[at]), [float(points[features[at]][cuts[at]])], -1)
        nodes[own] = (own, mean, impurity, stats, int(count), gain, own + 1, right, split)
        return weight, impurity

    add(0, 0)
    return nodes


NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,"
    " gain: double, leftChild: int, rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def _description(spark: SparkSession, estimator, path: str, model: str, **more) -> str:
    """The metadata of a model that ``estimator`` would fit."""
    estimator.write().save(path)
    found = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    return json.dumps(found | {"class": model} | more)


def fit_classifier(data: DataFrame, columns: list[str], settings: GBTClassifier) -> GBTClassificationModel:
    """The MLlib model that ``settings`` describe, fitted on the number columns ``columns`` of ``data``."""
    spark = data.sparkSession
    depth, step = settings.getMaxDepth(), settings.getStepSize()
    trees = boosted_trees(data, columns, settings.getLabelCol(), settings.getWeightCol(), settings.getMaxIter(), depth, step, settings.getMaxBins())
    path = shared_dir(spark, "fitted", uuid.uuid4().hex)
    whole = _description(spark, settings, f"{path}/settings", "org.apache.spark.ml.classification.GBTClassificationModel",
                         numFeatures=len(columns), numTrees=len(trees))
    one = _description(spark, DecisionTreeRegressor(maxDepth=depth), f"{path}/tree", "org.apache.spark.ml.regression.DecisionTreeRegressionModel")
    nodes = [(number, node) for number, tree in enumerate(trees) for node in tree]
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/model/metadata")
    spark.createDataFrame(nodes, NODE_SCHEMA).coalesce(1).write.parquet(f"{path}/model/data")
    weights = [(number, one, step if number else 1.0) for number in range(len(trees))]
    spark.createDataFrame(weights, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/model/treesMetadata")
    return GBTClassificationModel.load(f"{path}/model")
