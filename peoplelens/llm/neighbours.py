"""Nearest neighbours by inner product through low-dimensional stable projections.

Vectors are lifted so that the largest inner product is the smallest distance,
then projected onto a few random Gaussian directions.  A squared projected
distance over the true one follows a chi-square distribution, so once the next
projected neighbour is far enough away, a closer true neighbour is unlikely
and the search stops.  A kd-tree over the projections orders the candidates:
its upper levels are the partitions of the index, its lower levels are built
inside each partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 8
#: Chance that the stopping test keeps a true neighbour.
CERTAINTY = 0.98
#: Vectors that the upper levels of the tree are fitted on at most.
SAMPLE = 20_000
#: Vectors per partition, per leaf, and queries per block.
CELL, LEAF, BLOCK = 8192, 256, 50_000


def chi_square(certainty: float, dimensions: int) -> float:
    """Quantile of the chi-square distribution (Wilson and Hilferty's approximation)."""
    a = 2 / (9 * dimensions)
    return dimensions * (1 - a + NormalDist().inv_cdf(certainty) * a**0.5) ** 3


def split(points: np.ndarray, size: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Halve the points at the median of their widest direction until ``size`` are left; the leaves' members and boxes."""
    leaves, low, high = [], [], []
    todo = [(np.arange(len(points)), np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf))]
    while todo:
        some, a, b = todo.pop()
        mine = points[some]
        axis = int(np.argmax(np.ptp(mine, axis=0))) if len(some) else 0
        at = np.median(mine[:, axis]) if len(some) else 0.0
        right = mine[:, axis] > at
        if len(some) <= size or not right.any():
            leaves.append(some)
            low.append(a)
            high.append(b)
            continue
        b_left, a_right = b.copy(), a.copy()
        b_left[axis] = a_right[axis] = at
        todo += [(some[~right], a, b_left), (some[right], a_right, b)]
    return leaves, np.array(low), np.array(high)


def box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every box."""
    out = np.zeros((len(points), len(low)))
    for k in range(points.shape[1]):
        x = points[:, k, None]
        out += np.maximum(0, np.maximum(low[:, k] - x, x - high[:, k])) ** 2
    return out


@dataclass
class Index:
    """What every task knows: the projection, the partitions' boxes and the longest vector."""

    directions: np.ndarray
    longest: float
    low: np.ndarray
    high: np.ndarray
    k: int
    reach: float

    def project(self, vectors: np.ndarray, stored: bool) -> np.ndarray:
        """Projections of the lifted vectors; only ``stored`` ones are lifted to the longest one's length."""
        lift = np.sqrt(np.maximum(0, self.longest**2 - (vectors**2).sum(axis=1))) if stored else np.zeros(len(vectors))
        return vectors @ self.directions[:-1] + lift[:, None] * self.directions[-1]

    def radius(self, vectors: np.ndarray, worst: np.ndarray) -> np.ndarray:
        """Squared projected distance beyond which nothing better than the ``worst`` kept inner product is expected."""
        return np.maximum(0, self.longest**2 + (vectors**2).sum(axis=1) - 2 * worst) * self.reach

    def search(self, queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, worst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best stored vectors of each query, (scores, ids): leaves are verified nearest first until the test holds."""
        leaves, low, high = split(self.project(vectors, True), LEAF)
        gap = box_distance(self.project(queries, False), low, high)
        order = np.argsort(gap, axis=1, kind="stable")
        best = np.full((len(queries), self.k), -np.inf)
        found = np.full((len(queries), self.k), np.iinfo(np.int64).max)
        live = np.arange(len(queries))
        for step in range(len(leaves)):
            leaf = order[live, step]
            near = gap[live, leaf] <= self.radius(queries[live], np.maximum(best[live, -1], worst[live]))
            live, leaf = live[near], leaf[near]
            for one in np.unique(leaf):
                some, members = live[leaf == one], leaves[one]
                scores = queries[some] @ vectors[members].T
                better = (scores >= best[some, -1:]).any(axis=1)
                some, scores = some[better], np.concatenate([best[some[better]], scores[better]], axis=1)
                names = np.concatenate([found[some], np.broadcast_to(ids[members], (len(some), len(members)))], axis=1)
                top = np.lexsort((names, -scores), axis=1)[:, : self.k]
                best[some], found[some] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
        return best, found


def usable(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows (id, vector) that can take part: no null, non-finite or only zero components, and the commonest length."""
    rows = df.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")).dropna()
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = rows.filter(~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0))
    commonest = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (commonest["n"] if commonest else 0))


def nearest(df: DataFrame, query: str, k: int = 20, key: str = "vec_id", vector: str = "embedding", certainty: float = CERTAINTY, cell_size: int = CELL, block_size: int = BLOCK) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row for which the SQL condition ``query`` holds.

    Returns (query, rank, id, score), nearest first and ties by id; a query
    isn't its own neighbour.  Rows whose vector is null, zero, of unusual
    length, or has null or non-finite components take no part.  Equal vectors
    are searched once: of each, the k + 1 smallest ids can be among the results.
    A partition of the index has about ``cell_size`` vectors; a task searches one
    for at most about ``block_size`` of the queries that were sent to it.
    """
    spark = df.sparkSession
    rows = usable(df, key, vector)
    asks = df.filter(query).select(F.col(key).alias("id"))
    by_vector = Window.partitionBy("vector").orderBy("id")
    firsts = rows.withColumn("n", F.row_number().over(by_vector)).filter(F.col("n") <= k + 1)
    stored = firsts.groupBy("vector").agg(F.min("id").alias("name"), F.array_sort(F.collect_list("id")).alias("ids")).persist(StorageLevel.DISK_ONLY)
    queries = rows.join(asks, "id", "left_semi").join(stored.select("vector", "name"), "vector").select("id", "name")
    asked = queries.select("name", F.lit(True).alias("asked")).distinct()

    total, longest = stored.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()
    if not total:
        return spark.createDataFrame([], "query bigint, rank int, id bigint, score double")
    length = len(stored.first()["vector"])
    directions = np.random.default_rng(7).standard_normal((length + 1, DIMENSIONS))
    index = Index(directions, float(longest) ** 0.5, np.zeros((1, 0)), np.zeros((1, 0)), k + 1, chi_square(certainty, DIMENSIONS))
    share = min(1.0, SAMPLE / total)
    sample = stored.filter(F.pmod(F.xxhash64("vector"), F.lit(1 << 20)) < share * (1 << 20)).select("vector").toPandas()
    points = index.project(np.array(sample["vector"].tolist()).reshape(-1, length), True)
    _, index.low, index.high = split(points, max(1, int(cell_size * share)))
    shared = spark.sparkContext.broadcast(index)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = shared.value.project(np.array(batch["vector"].tolist()), True)
            yield batch.assign(cell=box_distance(at, shared.value.low, shared.value.high).argmin(axis=1) if len(at) else [])

    def look(cell: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        if cell.empty or asks.empty:
            return pd.DataFrame(columns=["name", "vector", "cell", "scores", "found"], dtype=object)
        ask = np.array(asks["vector"].tolist())
        best, found = shared.value.search(ask, np.array(cell["vector"].tolist()), cell["name"].to_numpy(), asks["worst"].to_numpy())
        return pd.DataFrame({"name": asks["name"], "vector": asks["vector"], "cell": asks["cell"], "scores": list(best), "found": list(found)})

    def elsewhere(found: pd.DataFrame) -> list[np.ndarray]:
        """For each query, the other partitions that may hold a better neighbour than those found at home."""
        index, out = shared.value, []
        step = max(1, (1 << 22) // len(index.low))
        for some in (found.iloc[a : a + step] for a in range(0, len(found), step)):
            ask, worst = np.array(some["vector"].tolist()), np.array([s[-1] for s in some["scores"]])
            near = box_distance(index.project(ask, False), index.low, index.high) <= index.radius(ask, worst)[:, None]
            near[np.arange(len(some)), some["cell"].to_numpy(np.int64)] = False
            out += [np.flatnonzero(row) for row in near]
        return out

    def look_at_home(cell: pd.DataFrame) -> pd.DataFrame:
        found = look(cell, cell[cell["asked"]].assign(worst=-np.inf))
        return found.assign(away=pd.Series(elsewhere(found), index=found.index, dtype=object))

    result = "name bigint, vector array<double>, cell bigint, scores array<double>, found array<bigint>"
    placed = stored.select("name", "vector").join(asked, "name", "left").fillna(False, "asked")
    cells = placed.mapInPandas(place, "name bigint, vector array<double>, asked boolean, cell bigint").persist(StorageLevel.DISK_ONLY)
    home = cells.groupBy("cell").applyInPandas(look_at_home, f"{result}, away array<bigint>").persist(StorageLevel.DISK_ONLY)
    sent = home.select("name", "vector", F.col("scores")[k].alias("worst"), F.explode("away").alias("cell"))
    # A partition is copied once for every block of queries sent to it.  One row per partition is less than the boxes that each task holds.
    blocks = F.broadcast(sent.groupBy("cell").agg(F.ceil(F.count("*") / block_size).alias("blocks")))
    routed = sent.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("name"), "blocks")).drop("blocks")
    copies = cells.join(blocks, "cell").withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).drop("blocks")
    away = copies.groupBy("cell", "block").cogroup(routed.groupBy("cell", "block")).applyInPandas(look, result)

    pairs = home.drop("away").unionByName(away).select("name", F.explode(F.arrays_zip("scores", "found")).alias("x")).select("name", F.col("x.scores").alias("score"), F.col("x.found").alias("other"))
    pairs = pairs.filter(F.col("score") > float("-inf"))
    ranked = Window.partitionBy("name").orderBy(F.desc("score"), "other")
    pairs = pairs.withColumn("n", F.row_number().over(ranked)).filter(F.col("n") <= k + 1)
    named = pairs.join(stored.select(F.col("name").alias("other"), "ids"), "other").select("name", "score", F.explode("ids").alias("id"))
    lists = named.withColumn("n", F.row_number().over(Window.partitionBy("name").orderBy(F.desc("score"), "id"))).filter(F.col("n") <= k + 1)
    lists = lists.groupBy("name").agg(F.array_sort(F.collect_list(F.struct("n", "id", "score"))).alias("all"))
    hits = queries.join(lists, "name").select(F.col("id").alias("query"), F.slice(F.filter("all", lambda x: x["id"] != F.col("id")), 1, k).alias("all"))
    return hits.select("query", F.posexplode("all").alias("rank", "x")).select("query", (F.col("rank") + 1).alias("rank"), F.col("x.id").alias("id"), F.col("x.score").alias("score"))
