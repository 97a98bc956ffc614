"""One-class SVM (Schölkopf et al., 2001) with an RBF kernel, fitted over the whole table.

The dual is ``min 1/2 a'Ka`` over ``0 <= a_i <= 1/(nu n), sum a = 1``. The kernel
is smooth, so rows that lie close together count as one point with a weight: Spark
groups all scaled rows into the cells of a grid and returns each cell's mean and
share of the rows. The grid is made coarser until a set number of cells holds all
rows, so what reaches the driver is bounded at any table size.

Cell means also serve as Nyström landmarks (Williams and Seeger, 2001):
``F = K_nL K_LL^(-1/2)`` gives ``K ~ FF'``. An accelerated projected gradient
then runs until the duality gap is within the tolerance. ``rho`` is finally the
``nu`` quantile of the scores of all rows, as at the optimum of the primal.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.session import ship_package

FEATURES = ("v_scaled", "f_scaled", "c_scaled")


def rbf(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    d = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :]
    d -= 2.0 * a @ b.T
    np.maximum(d, 0.0, out=d)
    d *= -gamma
    return np.exp(d, out=d)


def kernel_scores(x: np.ndarray, landmarks: np.ndarray, beta: np.ndarray, gamma: float,
                  block: int = 256) -> np.ndarray:
    """The weighted kernel sum of each row of ``x``.

    A block of rows is small enough for its kernel values to stay in the processor's cache.
    """
    out = np.empty(len(x))
    for at in range(0, len(x), block):
        out[at:at + block] = rbf(x[at:at + block], landmarks, gamma) @ beta
    return out


@dataclass
class OneClassSVM:
    landmarks: np.ndarray   # [m, 3]
    beta: np.ndarray        # [m]
    rho: float
    gamma: float
    nu: float
    objective: float = float("nan")
    iterations: int = 0

    def decision(self, x: np.ndarray) -> np.ndarray:
        return kernel_scores(x, self.landmarks, self.beta, self.gamma) - self.rho

    def primal_objective(self, x: np.ndarray, share: np.ndarray | None = None) -> float:
        """``|w|^2/2 - rho + mean(max(0, rho - w.phi(x)))/nu`` on the rows of ``x``,
        weighted by ``share`` where it is given."""
        k_ll = rbf(self.landmarks, self.landmarks, self.gamma)
        s = kernel_scores(x, self.landmarks, self.beta, self.gamma)
        return float(0.5 * self.beta @ k_ll @ self.beta - self.rho
                     + np.average(np.maximum(0.0, self.rho - s), weights=share) / self.nu)


def _score_pass(df: DataFrame, landmarks, beta, gamma, features):
    ship_package(df.sparkSession)
    handle = df.sparkSession.sparkContext.broadcast((landmarks, beta, gamma))

    @F.pandas_udf("double")
    def kernel_score(v: pd.Series, f: pd.Series, c: pd.Series) -> pd.Series:
        lm, b, g = handle.value
        x = np.column_stack([v.to_numpy(float), f.to_numpy(float), c.to_numpy(float)])
        return pd.Series(kernel_scores(x, lm, b, g))

    return df.withColumn("_s", kernel_score(*[F.col(c) for c in features]))


def weighted_cells(scaled: DataFrame, width: float, max_cells: int, features=FEATURES):
    """Means and row shares of the grid cells that hold all rows of ``scaled``.

    ``width`` doubles until at most ``max_cells`` cells are filled.
    """
    while True:
        cells = (scaled.groupBy(*[F.round(F.col(c) / width).alias(f"_{c}") for c in features])
                 .agg(*[F.avg(c).alias(c) for c in features], F.count(F.lit(1)).alias("_n")))
        rows = cells.limit(max_cells + 1).toPandas()
        if len(rows) <= max_cells:
            break
        width *= 2
    rows = rows.sort_values([f"_{c}" for c in features])
    return rows[list(features)].to_numpy(float), rows["_n"].to_numpy(float) / rows["_n"].sum()


def choose_landmarks(points: np.ndarray, count: int, gamma: float,
                     residual: float = 1e-4) -> np.ndarray:
    """The points that the kernel of those before explains least, by pivoted Cholesky
    (Fine and Scheinberg, 2001), until ``count`` or all are explained but for ``residual``.

    Isolated points, which carry the optimum's weight, are among the first.
    """
    left = np.ones(len(points))
    factor = np.zeros((min(count, len(points)), len(points)))
    chosen = []
    for j in range(len(factor)):
        pivot = int(np.argmax(left))
        if left[pivot] <= residual:
            break
        column = rbf(points, points[[pivot]], gamma)[:, 0] - factor[:j, pivot] @ factor[:j]
        factor[j] = column / np.sqrt(left[pivot])
        left = np.maximum(left - factor[j] ** 2, 0)
        chosen.append(pivot)
    return points[chosen]


def _capped_density(x: np.ndarray, share: np.ndarray, cap: float) -> np.ndarray:
    """The density in ``[0, cap]`` with a weighted sum of 1 that is nearest to ``x``."""
    lo, hi = x.min() - cap, x.max()
    for _ in range(50):
        mid = (lo + hi) / 2
        if share @ np.clip(x - mid, 0, cap) > 1:
            lo = mid
        else:
            hi = mid
    return np.clip(x - (lo + hi) / 2, 0, cap)


def _lowest_mean(scores: np.ndarray, share: np.ndarray, nu: float) -> float:
    """Mean of the lowest ``nu`` share of the scores."""
    order = np.argsort(scores)
    before = np.cumsum(share[order]) - share[order]
    return float(np.clip(nu - before, 0, share[order]) @ scores[order]) / nu


def solve_dual(points: np.ndarray, share: np.ndarray, landmarks: np.ndarray, nu: float,
               gamma: float, tol: float, max_iter: int = 50000):
    """Landmark weights ``beta`` of the optimum, and the iterations that it took.

    The unknown is each point's dual weight over its share; in these terms the largest
    eigenvalue of the problem is at most 1, so a step of 1 is safe at any size.
    """
    values, vectors = np.linalg.eigh(rbf(landmarks, landmarks, gamma))
    kept = values > 1e-10 * values[-1]
    root = vectors[:, kept] / np.sqrt(values[kept])
    f = rbf(points, landmarks, gamma) @ root
    density = np.ones(len(points))
    ahead, t = density, 1.0
    for step in range(max_iter):
        if step % 25 == 0:
            w = (share * density) @ f
            if w @ w - _lowest_mean(f @ w, share, nu) <= tol * (w @ w) / 2:
                return root @ w, step
        new = _capped_density(ahead - f @ ((share * ahead) @ f), share, 1 / nu)
        if (share * (ahead - new)) @ (new - density) > 0:
            t = 1.0
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, density, t = new + (t - 1) / t_new * (new - density), new, t_new
    raise RuntimeError(f"the one-class SVM did not reach its tolerance in {max_iter} steps")


def fit_one_class_svm(scaled: DataFrame, nu: float = 0.01, gamma: float = 0.1,
                      landmarks: int = 300, tol: float = 1e-3, features=FEATURES,
                      cell_width: float = 0.25, max_cells: int = 50000,
                      accuracy: int = 100000) -> OneClassSVM:
    """Fit on every row of ``scaled``; at most ``max_cells`` cell means reach the driver."""
    points, share = weighted_cells(scaled, cell_width, max_cells, features)
    lm = choose_landmarks(points, landmarks, gamma)
    beta, steps = solve_dual(points, share, lm, nu, gamma, tol)
    rho = float(_score_pass(scaled, lm, beta, gamma, features)
                .agg(F.percentile_approx("_s", nu, accuracy)).first()[0])
    model = OneClassSVM(lm, beta, rho, gamma, nu, iterations=steps)
    model.objective = model.primal_objective(points, share)
    return model


def score_one_class_svm(df: DataFrame, model: OneClassSVM, features=FEATURES) -> DataFrame:
    """Add ``margin`` (f(x)) and ``anomaly_svm`` (margin <= 0)."""
    scored = _score_pass(df, model.landmarks, model.beta, model.gamma, features)
    return (scored.withColumn("margin", F.col("_s") - F.lit(model.rho)).drop("_s")
            .withColumn("anomaly_svm", F.col("margin") <= F.lit(0.0)))
