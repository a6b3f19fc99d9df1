"""Cross-validation of linear models from per-fold moments.

One keyed moments pass (by fold) gives every fold's training moments (total minus
the fold) and the fold's own moments. Out-of-fold squared errors follow exactly
from the fold's moments and the coefficients, so a whole grid of component counts,
methods and feature subsets is scored without another pass over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from retort.operators.linear import LinearSet, fit_linear
from retort.operators.moments import Moments


def sse_from_moments(m: Moments, b0: float, slopes: np.ndarray) -> float:
    """Sum of (y - b0 - x.b)^2 over the rows summarised by m (columns [x..., y])."""
    if m.n == 0:
        return 0.0
    g = np.concatenate([-np.asarray(slopes), [1.0]])
    a = m.shift[-1] - b0 - m.shift[:-1] @ slopes
    return float(m.n * a * a + 2 * a * (m.s @ g) + g @ m.S @ g)


def total_of(folds: dict[tuple, Moments]) -> Moments:
    ms = list(folds.values())
    out = ms[0]
    for m in ms[1:]:
        out = out + m
    return out


def cv_press(
    folds: dict[tuple, Moments],
    kind: str,
    features: Sequence[str],
    max_k: int,
    subset: Sequence[int] | None = None,
) -> tuple[np.ndarray, dict[tuple, LinearSet]]:
    """PRESS for k = 1..max_k and the per-fold model sets.

    Moments are over [all features..., target]; subset picks feature positions.
    """
    total = total_of(folds)
    m_all = len(total.s)
    idx = list(range(m_all - 1)) if subset is None else list(subset)
    idx_t = [*idx, m_all - 1]
    feats = [features[i] for i in idx]
    press = np.zeros(max_k)
    sets = {}
    for key, mf in folds.items():
        train = (total - mf).sub(idx_t)
        ls = fit_linear(kind, train, feats, max_k)
        sets[key] = ls
        own = mf.sub(idx_t)
        for k in range(max_k):
            press[k] += sse_from_moments(own, ls.intercepts[k], ls.slopes[k])
    return press, sets


def pooled_r2(folds: dict[tuple, Moments], press: np.ndarray) -> np.ndarray:
    total = total_of(folds)
    sst = float(total.centered[-1, -1])
    return 1 - press / sst if sst > 0 else np.full_like(press, np.nan)


def choose_least_best(scores: Sequence[float]) -> int:
    """0-based index of the first (least) candidate with the greatest score."""
    best, best_i = -np.inf, 0
    for i, s in enumerate(scores):
        if s is not None and not np.isnan(s) and s > best:
            best, best_i = s, i
    return best_i
