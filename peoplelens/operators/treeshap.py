"""Exact path-dependent TreeSHAP for MLlib boosted trees, as a distributed job.

The tree Shapley value of Lundberg, Erion and Lee ("Consistent
Individualized Feature Attribution for Tree Ensembles", 2018) explains
``f(x)`` through the game ``v(S) = E[f(x) | x_S]``, where the expectation
follows the tree: at a split on a feature in ``S`` the row's own branch is
taken, at any other split both branches are averaged by their training
cover.  That game is a sum over leaves, and each leaf's share depends only
on which of its path's features the row "passes" (satisfies every split on
that feature along the path).  With ``u`` distinct features on a path
(``u <= depth``), a leaf has ``2^u`` pass/fail patterns, so its Shapley
values are precomputed for every pattern once, on the driver, from the
model alone.  Leaves whose paths share splits are then added up into one table
(see ``forest``).  Executors only evaluate splits and look values up, in Arrow
batches inside ``mapInPandas``; a tree of depth 4 takes up to 2 x 256 x 8 numbers,
whatever the data size.

MLlib's probability is ``sigmoid(2 * margin)``, so contributions are
reported in log-odds: twice the margin contributions.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplelens.operators.forest import cut_tree, evaluate

# Ship this module's code with the mapInPandas function.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Leaf:
    tree_weight: float
    value: float
    features: list[int]  # distinct features on the path, in path order
    conditions: list[list[tuple[int, bool]]]  # per feature: (split node id, goes_left) on the path
    zero_fractions: list[float]  # per feature: product of cover ratios of its splits
    table: np.ndarray  # (2^u, u) Shapley values per pass/fail pattern


@dataclass
class Tree:
    splits: list[tuple[int, int, float]]  # (node id, feature, threshold) of each split node
    leaves: list[Leaf]


def leaf_shapley_table(value: float, zero_fractions: list[float]) -> np.ndarray:
    """Shapley values of one leaf's game for every pass/fail pattern of its features.

    The leaf game is ``g(S) = value * prod_{j in S} o_j * prod_{j not in S} z_j``
    over the leaf's ``u`` path features, with ``o_j`` the pass bit and
    ``z_j`` the cover fraction of feature ``j``.
    """
    u = len(zero_fractions)
    table = np.zeros((1 << u, u))
    weights = [factorial(s) * factorial(u - s - 1) / factorial(u) for s in range(u)]
    for pattern in range(1 << u):
        o = [(pattern >> j) & 1 for j in range(u)]
        for i in range(u):
            others = [j for j in range(u) if j != i]
            total = 0.0
            for mask in range(1 << len(others)):
                prod = 1.0
                size = 0
                for b, j in enumerate(others):
                    if (mask >> b) & 1:
                        prod *= o[j]
                        size += 1
                    else:
                        prod *= zero_fractions[j]
                total += weights[size] * prod * (o[i] - zero_fractions[i])
            table[pattern, i] = value * total
    return table


def tree_leaves(nodes: dict[int, dict], tree_weight: float, root: int = 0) -> tuple[list[Leaf], float]:
    """All leaves of one tree and the tree's expected value under its cover."""
    leaves: list[Leaf] = []
    expected = 0.0

    def walk(node_id: int, path: list[tuple[int, int, bool, float]]) -> None:
        nonlocal expected
        node = nodes[node_id]
        if node["leftChild"] < 0:
            feats: list[int] = []
            conds: dict[int, list[tuple[int, bool]]] = {}
            zeros: dict[int, float] = {}
            for split_id, left, ratio, f in path:
                if f not in conds:
                    feats.append(f)
                    conds[f] = []
                    zeros[f] = 1.0
                conds[f].append((split_id, left))
                zeros[f] *= ratio
            z = [zeros[f] for f in feats]
            v = float(node["prediction"])
            expected += v * float(np.prod(z)) if z else v
            leaves.append(Leaf(tree_weight, v, feats, [conds[f] for f in feats], z, leaf_shapley_table(v, z)))
            return
        cover = float(node["cover"])
        f = int(node["featureIndex"])
        for child, left in ((node["leftChild"], True), (node["rightChild"], False)):
            ratio = float(nodes[child]["cover"]) / cover if cover > 0 else 0.0
            walk(child, [*path, (node_id, left, ratio, f)])

    walk(root, [])
    return leaves, expected


@dataclass
class Explainer:
    trees: list[Tree]
    base_margin: float
    n_features: int

    @property
    def leaves(self) -> list[Leaf]:
        return [leaf for tree in self.trees for leaf in tree.leaves]

    @property
    def base_value(self) -> float:
        """Expected log-odds: the value every row's contributions start from."""
        return 2.0 * self.base_margin

    @property
    def plain(self) -> list[tuple]:
        """The tables as plain lists and arrays: what is broadcast to executors.

        Only built-in types and NumPy arrays, so executors can unpickle it
        without this library installed.
        """
        return [
            part
            for tree in self.trees
            for part in cut_tree(
                {node: (feature, threshold) for node, feature, threshold in tree.splits},
                [(leaf.conditions, leaf.tree_weight * leaf.table, leaf.features) for leaf in tree.leaves if leaf.features],
            )
        ]

    def margin_contributions(self, x: np.ndarray) -> np.ndarray:
        """(rows x features) margin attributions for a dense feature matrix."""
        return margin_contributions(self.plain, x, self.n_features)

    def contributions(self, x: np.ndarray) -> np.ndarray:
        """(rows x features) attributions in log-odds."""
        return 2.0 * self.margin_contributions(x)


def margin_contributions(plain: list[tuple], x: np.ndarray, n_features: int) -> np.ndarray:
    """Margin attributions from the broadcast tables.

    What all leaves of a part of a tree add is looked up at once, under the
    outcomes of the part's splits.
    """
    return evaluate(plain, np.ascontiguousarray(x.T), n_features).T


def explainer_from_nodes(node_rows: list[dict], tree_weights: list[float], n_features: int) -> Explainer:
    """Build the per-leaf tables from saved tree nodes (one dict per node, with ``treeID``)."""
    by_tree: dict[int, dict[int, dict]] = {}
    for r in node_rows:
        by_tree.setdefault(int(r["treeID"]), {})[int(r["id"])] = r
    trees: list[Tree] = []
    base = 0.0
    for tree_id in sorted(by_tree):
        nodes = by_tree[tree_id]
        w = float(tree_weights[tree_id])
        tl, expected = tree_leaves(nodes, w)
        splits = [(i, int(n["featureIndex"]), float(n["threshold"])) for i, n in nodes.items() if n["leftChild"] >= 0]
        trees.append(Tree(splits, tl))
        base += w * expected
    return Explainer(trees, base, n_features)


def load_explainer(spark: SparkSession, gbt_path: str, tree_weights: list[float], n_features: int) -> Explainer:
    """Read a saved MLlib tree-ensemble model's nodes and build its explainer.

    A saved ensemble is Parquet under ``<path>/data``: one row per node with
    its tree id, prediction, children, split and impurity statistics (the
    first of which is the node's weighted training count, its cover).
    """
    nodes = spark.read.parquet(f"{gbt_path}/data").select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.leftChild").alias("leftChild"),
        F.col("nodeData.rightChild").alias("rightChild"),
        F.col("nodeData.split.featureIndex").alias("featureIndex"),
        F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"),
        F.try_element_at("nodeData.impurityStats", F.lit(1)).alias("cover"),
    )
    return explainer_from_nodes([r.asDict() for r in nodes.collect()], tree_weights, n_features)


def shap_values(
    df: DataFrame, explainer: Explainer, key: str, feature_cols: list[str], feature_names: list[str]
) -> DataFrame:
    """Long-form attributions ``<key>, Feature, Contribution`` for every row of ``df``.

    ``df`` holds the key and the model's numeric input columns, in model
    order.  The explainer is broadcast once; each Arrow batch becomes
    ``rows x features`` output rows.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(explainer.plain)
    n_features = explainer.n_features
    names = np.array(feature_names, dtype=object)
    key_type = dict(df.dtypes)[key]

    def explain(batches):
        tables = shared.value
        for pdf in batches:
            x = pdf[feature_cols].to_numpy(dtype=np.float64)
            phi = 2.0 * margin_contributions(tables, x, n_features)
            yield pd.DataFrame(
                {
                    key: np.repeat(pdf[key].to_numpy(), len(feature_names)),
                    "Feature": np.tile(names, len(pdf)),
                    "Contribution": phi.reshape(-1),
                }
            )

    return df.select(key, *feature_cols).mapInPandas(
        explain, schema=f"{key} {key_type}, Feature string, Contribution double"
    )
