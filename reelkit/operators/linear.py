"""Penalised least squares from sufficient statistics.

For a handful of features, the whole information a least-squares fit needs is
the count, the sums and the cross-products of features and label.  Those are
computed in one distributed aggregation pass (optionally per group, e.g. per
fold), and only that small moment table reaches the driver, where the
d-by-d problem is solved exactly.  This is far cheaper than refitting an
iterative estimator per fold and penalty, and gives the exact minimiser.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Sums over a set of rows: n, sum x, sum y, X'X, X'y, y'y."""

    n: float
    sx: np.ndarray
    sy: float
    xx: np.ndarray
    xy: np.ndarray
    yy: float

    def __add__(self, o: "Moments") -> "Moments":
        return Moments(self.n + o.n, self.sx + o.sx, self.sy + o.sy,
                       self.xx + o.xx, self.xy + o.xy, self.yy + o.yy)

    def __sub__(self, o: "Moments") -> "Moments":
        return Moments(self.n - o.n, self.sx - o.sx, self.sy - o.sy,
                       self.xx - o.xx, self.xy - o.xy, self.yy - o.yy)

    @property
    def mean_x(self) -> np.ndarray:
        return self.sx / self.n

    @property
    def pop_std_x(self) -> np.ndarray:
        var = np.diag(self.xx) / self.n - self.mean_x ** 2
        return np.sqrt(np.maximum(var, 0.0))

    def affine(self, shift: np.ndarray, scale: np.ndarray) -> "Moments":
        """Moments of z = (x - shift) / scale, derived without another pass."""
        n, d = self.n, len(shift)
        sz = (self.sx - n * shift) / scale
        xx_c = (self.xx - np.outer(self.sx, shift) - np.outer(shift, self.sx)
                + n * np.outer(shift, shift))
        zz = xx_c / np.outer(scale, scale)
        zy = (self.xy - shift * self.sy) / scale
        assert zz.shape == (d, d)
        return Moments(n, sz, self.sy, zz, zy, self.yy)


def moments(df: DataFrame, features: Sequence[str], label: str,
            by: str | None = None) -> dict[object, Moments]:
    """One aggregation pass: moments of ``features``/``label``, per ``by`` value."""
    f = list(features)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(label).alias("sy"),
            F.sum(F.col(label) * F.col(label)).alias("yy")]
    for i, a in enumerate(f):
        aggs.append(F.sum(a).alias(f"sx{i}"))
        aggs.append(F.sum(F.col(a) * F.col(label)).alias(f"xy{i}"))
        for j in range(i, len(f)):
            aggs.append(F.sum(F.col(a) * F.col(f[j])).alias(f"xx{i}_{j}"))
    src = df.select(*[F.col(c).cast("double") for c in [*f, label]],
                    *([F.col(by)] if by else []))
    rows = (src.groupBy(by) if by else src.groupBy()).agg(*aggs).collect()
    out = {}
    d = len(f)
    for r in rows:
        xx = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                xx[i, j] = xx[j, i] = r[f"xx{i}_{j}"] or 0.0
        out[r[by] if by else None] = Moments(
            float(r["n"]), np.array([r[f"sx{i}"] or 0.0 for i in range(d)]),
            float(r["sy"] or 0.0), xx, np.array([r[f"xy{i}"] or 0.0 for i in range(d)]),
            float(r["yy"] or 0.0))
    return out


def _centered(m: Moments) -> tuple[np.ndarray, np.ndarray, float, np.ndarray, float]:
    """Covariance matrix, covariance with y, variance of y, means (population)."""
    mx, my = m.sx / m.n, m.sy / m.n
    cxx = m.xx / m.n - np.outer(mx, mx)
    cxy = m.xy / m.n - mx * my
    cyy = m.yy / m.n - my * my
    return cxx, cxy, cyy, mx, my


def ridge(m: Moments, lam: float) -> tuple[float, np.ndarray]:
    """Minimise mean((y - a - w.x)^2) + lam * |w|^2 (intercept unpenalised)."""
    cxx, cxy, _, mx, my = _centered(m)
    w = np.linalg.solve(cxx + lam * np.eye(len(mx)), cxy)
    return float(my - w @ mx), w


def lasso(m: Moments, lam: float) -> tuple[float, np.ndarray]:
    """Minimise (1/2) mean((y - a - w.x)^2) + lam * sum|w_j| exactly.

    With few features the minimiser is found by checking the optimality
    conditions of every sign pattern (zero, positive, negative per weight) on
    the covariance matrix: the pattern whose solution satisfies them is the
    exact answer, with exact zeros.  Features with zero variance get weight 0.
    """
    import itertools

    cxx, cxy, _, mx, my = _centered(m)
    d = len(mx)
    live = [j for j in range(d) if cxx[j, j] > 0]
    best, best_obj = np.zeros(d), 0.0
    for signs in itertools.product((0, 1, -1), repeat=len(live)):
        act = [j for j, s in zip(live, signs) if s]
        sg = np.array([s for s in signs if s], dtype=float)
        w = np.zeros(d)
        if act:
            try:
                w[act] = np.linalg.solve(cxx[np.ix_(act, act)], cxy[act] - lam * sg)
            except np.linalg.LinAlgError:
                continue
            if np.any(np.sign(w[act]) != sg):
                continue
        grad = cxy - cxx @ w
        inactive = [j for j in live if j not in act]
        if inactive and np.max(np.abs(grad[inactive])) > lam * (1 + 1e-9) + 1e-12:
            continue
        obj = 0.5 * w @ cxx @ w - cxy @ w + lam * np.abs(w).sum()
        if obj <= best_obj:
            best, best_obj = w, obj
    return float(my - best @ mx), best


def sse(m: Moments, a: float, w: np.ndarray) -> float:
    """Sum of squared residuals of y - a - w.x over the rows behind ``m``."""
    return float(m.yy - 2 * a * m.sy - 2 * w @ m.xy + m.n * a * a
                 + 2 * a * (w @ m.sx) + w @ m.xx @ w)


def r2(m: Moments, a: float, w: np.ndarray) -> float:
    sst = m.yy - m.sy * m.sy / m.n
    return 1.0 - sse(m, a, w) / sst if sst > 0 else float("nan")
