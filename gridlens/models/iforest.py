"""Isolation forest (Liu, Ting and Zhou, 2008) as Spark jobs.

Fit:
1. A seeded hash keeps a pool of about ``pool_factor * trees * sample`` rows
   (all rows when the table is smaller). The pool is a uniform random subset,
   so a uniform sample of the pool is a uniform sample of the table.
2. Each pool row is exploded over the trees and kept for a tree with a small
   per-tree hash probability; the 256 smallest hashes per tree form that
   tree's sample, drawn without replacement. The explode is filtered inline,
   so only about twice the needed rows leave the map side.
3. ``groupBy(tree).applyInPandas`` grows one tree per group of at most 256
   rows: a random feature, a split uniform between its sample min and max,
   down to ``ceil(log2(sample))`` levels.
4. The forest (100 trees of at most 511 nodes) goes to the driver, is
   broadcast, and every training row is scored by a vectorised pandas UDF;
   the threshold is the approximate 99th percentile of those scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.models.sampling import uniform
from gridlens.session import ship_package

EULER_GAMMA = 0.5772156649
TREE_SCHEMA = ("tree int, feature array<int>, threshold array<double>, left array<int>, "
               "right array<int>, leaf_path array<double>")


def average_path(n: float) -> float:
    """Average unsuccessful-search length c(n) of a binary search tree."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER_GAMMA) - 2.0 * (n - 1) / n


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    """Grow one isolation tree; returns node arrays (leaf nodes have feature -1)."""
    feature, threshold, left, right, leaf_path = [], [], [], [], []

    def new_node():
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        leaf_path.append(0.0)
        return len(feature) - 1

    root = new_node()
    stack = [(root, np.arange(len(x)), 0)]
    while stack:
        node, idx, depth = stack.pop()
        rows = x[idx]
        if depth >= max_depth or len(idx) <= 1:
            leaf_path[node] = depth + average_path(len(idx))
            continue
        lo, hi = rows.min(axis=0), rows.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            leaf_path[node] = depth + average_path(len(idx))
            continue
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = rows[:, f] < t
        feature[node], threshold[node] = f, t
        left[node], right[node] = new_node(), new_node()
        stack.append((left[node], idx[go_left], depth + 1))
        stack.append((right[node], idx[~go_left], depth + 1))
    return feature, threshold, left, right, leaf_path


@dataclass
class Forest:
    feature: np.ndarray      # [trees, nodes] int, -1 at leaves
    threshold: np.ndarray    # [trees, nodes]
    left: np.ndarray
    right: np.ndarray
    leaf_path: np.ndarray    # [trees, nodes] depth + c(leaf size) at leaves
    sample_size: int
    max_depth: int
    threshold_score: float = float("nan")

    @classmethod
    def from_rows(cls, rows, sample_size: int, max_depth: int, threshold_score=float("nan")):
        rows = sorted(rows, key=lambda r: r["tree"])
        width = max(len(r["feature"]) for r in rows)

        def pad(key, fill, dtype):
            out = np.full((len(rows), width), fill, dtype=dtype)
            for i, r in enumerate(rows):
                out[i, :len(r[key])] = r[key]
            return out

        return cls(pad("feature", -1, np.int32), pad("threshold", 0.0, np.float64),
                   pad("left", -1, np.int32), pad("right", -1, np.int32),
                   pad("leaf_path", 0.0, np.float64), sample_size, max_depth, threshold_score)

    def to_rows(self):
        out = []
        for t in range(self.feature.shape[0]):
            used = int(np.max(np.flatnonzero((self.feature[t] >= 0) | (self.leaf_path[t] > 0)),
                              initial=0)) + 1
            out.append((t, self.feature[t, :used].tolist(), self.threshold[t, :used].tolist(),
                        self.left[t, :used].tolist(), self.right[t, :used].tolist(),
                        self.leaf_path[t, :used].tolist()))
        return out

    def levels(self):
        """Each tree as a full one: per level its nodes' features and thresholds, and the paths below.

        The places of a node's right and left child are twice its own and the next. A leaf
        above the lowest level has its path in every place below it, so a row may take any
        way from there.
        """
        trees = np.arange(len(self.feature))[:, None]
        node = np.zeros((len(trees), 1), dtype=np.int64)
        inner = self.feature[trees, node] >= 0
        levels = []
        while inner.any():
            levels.append((np.where(inner, self.feature[trees, node], 0).astype(np.int64),
                           self.threshold[trees, node]))
            below = [np.where(inner, side[trees, node], node) for side in (self.right, self.left)]
            node = np.stack(below, axis=2).reshape(len(trees), -1)
            inner = self.feature[trees, node] >= 0
        return levels, self.leaf_path[trees, node]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly score 2^(-mean path / c(sample)) for rows of ``x`` [n, 3]."""
        levels, paths = self.levels()
        values, first = np.ravel(x), np.arange(len(x)) * x.shape[1]
        total = np.zeros(len(x))
        for t, path in enumerate(paths):
            node = np.zeros(len(x), dtype=np.int64)
            for feature, threshold in levels:
                at = feature[t].take(node, mode="clip")
                at += first
                left = values.take(at, mode="clip") < threshold[t].take(node, mode="clip")
                node += node
                node += left
            total += path.take(node, mode="clip")
        mean_path = total / len(paths)
        return np.power(2.0, -mean_path / average_path(self.sample_size))


def fit_isolation_forest(scaled: DataFrame, n_rows: int, features=("v_scaled", "f_scaled", "c_scaled"),
                         trees: int = 100, sample: int = 256, contamination: float = 0.01,
                         seed: int = 42, pool_factor: int = 2, id_col: str = "seq") -> Forest:
    """Fit the forest on every row of ``scaled`` (``n_rows`` of them) and set its threshold."""
    ship_package(scaled.sparkSession)
    psi = int(min(sample, n_rows))
    depth = max(1, math.ceil(math.log2(max(psi, 2))))
    pool_share = min(1.0, pool_factor * trees * psi / max(n_rows, 1))
    pool = scaled.filter(uniform(id_col, seed, "pool") < F.lit(pool_share)).select(id_col, *features)
    pool_rows = max(1.0, pool_share * n_rows)
    per_tree_share = min(1.0, 2.5 * psi / pool_rows)
    picks = (pool.select("*", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
             .withColumn("_u", uniform(id_col, seed, F.col("tree")))
             .filter(F.col("_u") < F.lit(per_tree_share)))
    from pyspark.sql import Window
    w = Window.partitionBy("tree").orderBy("_u")
    samples = (picks.withColumn("_rank", F.row_number().over(w))
               .filter(F.col("_rank") <= psi).drop("_rank", "_u"))
    feats = list(features)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        x = pdf.sort_values(id_col)[feats].to_numpy(dtype=np.float64)
        rng = np.random.default_rng([seed, tree])
        f, t, lft, rgt, lp = grow_tree(x, rng, depth)
        return pd.DataFrame({"tree": [tree], "feature": [f], "threshold": [t], "left": [lft],
                             "right": [rgt], "leaf_path": [lp]})

    rows = samples.groupBy("tree").applyInPandas(grow, TREE_SCHEMA).collect()
    forest = Forest.from_rows(rows, psi, depth)
    scores = score_isolation_forest(scaled, forest, features)
    forest.threshold_score = float(scores.agg(
        F.percentile_approx("score", 1.0 - contamination, 100000)).first()[0])
    return forest


def _forest_udf(spark: SparkSession, forest: Forest):
    ship_package(spark)
    handle = spark.sparkContext.broadcast(forest)

    @F.pandas_udf("double")
    def forest_score(v: pd.Series, f: pd.Series, c: pd.Series) -> pd.Series:
        x = np.column_stack([v.to_numpy(float), f.to_numpy(float), c.to_numpy(float)])
        return pd.Series(handle.value.score(x))

    return forest_score


def score_isolation_forest(df: DataFrame, forest: Forest,
                           features=("v_scaled", "f_scaled", "c_scaled")) -> DataFrame:
    """Add ``score`` and ``anomaly_iforest`` (score above the forest's threshold)."""
    udf = _forest_udf(df.sparkSession, forest)
    scored = df.withColumn("score", udf(*[F.col(c) for c in features]))
    return scored.withColumn("anomaly_iforest", F.col("score") > F.lit(forest.threshold_score))
