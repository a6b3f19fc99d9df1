"""Small model fits on one in-memory block of rows, for use inside Arrow-batched
Spark stages (applyInPandas / cogroup) where each group is bounded in size.

These are the per-group kernels of the adaptive soft sensors: a tuned PLS on a
window of labelled rows, nearest rows in a standardized history, and a locally
weighted PLS prediction. They reuse the moment-based PLS of `linear` and the
cross-validation of `tuning`, so batch and per-group fits agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from retort.operators.linear import fit_linear
from retort.operators.moments import Moments
from retort.operators.tuning import choose_least_best, cv_press, pooled_r2


def moments_of(X: np.ndarray, y: np.ndarray, shift: np.ndarray | None = None) -> Moments:
    """Moments of the columns [X, y], shifted by their means or, to be added up, by a common `shift`."""
    data = np.column_stack([X, y]).astype(np.float64)
    if shift is None:
        shift = data.mean(axis=0) if len(data) else np.zeros(data.shape[1])
    d = data - shift
    return Moments(float(len(data)), d.sum(axis=0), d.T @ d, shift)


def varying_columns(X: np.ndarray) -> np.ndarray:
    """Positions of columns that are not constant over the rows (exact min == max test)."""
    if len(X) == 0:
        return np.zeros(0, dtype=int)
    return np.flatnonzero(X.max(axis=0) > X.min(axis=0))


def tuned_pls(X: np.ndarray, y: np.ndarray, max_k: int = 10, n_folds: int = 5):
    """PLS on rows in time order, its size chosen by contiguous-fold pooled r2 (least k on ties).

    Returns (intercept, slopes over all columns, k) or None when there is nothing to fit.
    Constant columns get slope 0; standardization is on the rows themselves.
    """
    n, p = X.shape
    keep = varying_columns(X)
    if n < 3 or len(keep) == 0 or np.ptp(y) == 0:
        return None
    Xk = X[:, keep]
    names = [str(j) for j in keep]
    kmax = max(1, min(max_k, len(keep), n - 2))
    total = moments_of(Xk, y)
    if n >= 2 * n_folds and kmax > 1:
        fold = (np.arange(n) * n_folds) // n
        folds = {(f,): moments_of(Xk[fold == f], y[fold == f], total.shift) for f in range(n_folds)}
        press, _ = cv_press(folds, "pls", names, kmax)
        k = choose_least_best(pooled_r2(folds, press)) + 1
    else:
        k = 1
    model = fit_linear("pls", total, names, k)
    b = np.zeros(p)
    b[keep] = model.slopes[k - 1]
    return float(model.intercepts[k - 1]), b, k


def _pls_many(X: np.ndarray, y: np.ndarray, max_k: int) -> tuple[np.ndarray, np.ndarray]:
    """PLS of many sets of rows at once: intercepts (sets, k) and slopes (sets, k, columns) in raw units.

    X is (sets, rows, columns), y (sets, rows). It equals `linalg.pls1` on the moments of the rows, but
    works on products between rows, of which a set has fewer than columns: weights are combinations of rows.
    """
    n = X.shape[1]
    mean_x, mean_y = X.mean(axis=1), y.mean(axis=1, keepdims=True)
    Z, t = X - mean_x[:, None], y - mean_y
    std_x, std_y = np.sqrt(np.einsum("srp,srp->sp", Z, Z) / (n - 1)), np.sqrt((t * t).sum(axis=1, keepdims=True) / (n - 1))
    # a column that is constant in a fold has only rounding left
    varies = std_x > 1e-12 * np.abs(mean_x)
    dx, dy = np.where(varies, std_x, np.inf), np.where(std_y > 0, std_y, 1.0)
    Z /= dx[:, None]
    t = t / dy
    G = np.matmul(Z, Z.transpose(0, 2, 1))
    times = lambda v: np.matmul(G, v[..., None])[..., 0]
    trace = np.maximum(np.trace(G, axis1=1, axis2=2), 1.0)
    scale = np.maximum(np.abs(np.matmul(t[:, None], Z)[:, 0]).max(axis=1), 1.0)
    T, dual = np.zeros((len(X), max_k, n)), np.zeros((len(X), max_k, n))
    D, b, going, rest = np.zeros_like(T), np.zeros_like(t), np.ones(len(X), dtype=bool), t
    for a in range(max_k):
        score = times(rest)
        norm = np.sqrt(np.maximum((rest * score).sum(axis=1), 0.0))  # of Z' rest
        going &= norm > 1e-12 * scale
        safe = np.where(going, norm, 1.0)[:, None]
        direction, score = rest / safe, score / safe
        if a:  # scores are orthogonal; twice, as rounding adds up
            for _ in range(2):
                part = np.matmul(T[:, :a], score[..., None]).transpose(0, 2, 1)
                score = score - np.matmul(part, T[:, :a])[:, 0]
                direction = direction - np.matmul(part, D[:, :a])[:, 0]
        tt = (score * score).sum(axis=1)
        going &= tt > 1e-14 * trace
        length = np.where(going, np.sqrt(tt), 1.0)[:, None]
        T[:, a], D[:, a] = score / length * going[:, None], direction / length * going[:, None]
        q = (T[:, a] * rest).sum(axis=1, keepdims=True)
        rest = rest - T[:, a] * q
        b = b + D[:, a] * q
        dual[:, a] = b
    slopes = np.matmul(dual, Z) * (dy / dx)[:, None]
    return mean_y - np.matmul(slopes, mean_x[..., None])[..., 0], slopes


def tuned_pls_many(X: np.ndarray, y: np.ndarray, sets: Sequence[np.ndarray], max_k: int = 10, n_folds: int = 5, at_once: int = 32) -> list:
    """`tuned_pls` on each of many sets of rows (positions in X and y), fitted side by side."""
    out: list = [None] * len(sets)
    alike: dict[tuple, list] = {}
    for i, rows in enumerate(sets):
        keep = varying_columns(X[rows]) if len(rows) >= 3 else ()
        if len(keep) and np.ptp(y[rows]) > 0:
            alike.setdefault((len(rows), tuple(keep)), []).append(i)
    for (n, keep), members in alike.items():
        kmax = max(1, min(max_k, len(keep), n - 2))
        folds = (np.arange(n) * n_folds) // n if n >= 2 * n_folds and kmax > 1 else None
        for start in range(0, len(members), at_once):
            part = members[start : start + at_once]
            rows = np.stack([sets[i] for i in part])
            Xs, ys = X[rows][..., list(keep)], y[rows]
            Xs = Xs - Xs.mean(axis=1, keepdims=True)  # large values lose digits
            best = np.zeros(len(part), dtype=int)
            if folds is not None:
                press = np.zeros((len(part), kmax))
                for f in range(n_folds):
                    held = folds == f
                    b0, b = _pls_many(Xs[:, ~held], ys[:, ~held], kmax)
                    off = np.matmul(b, Xs[:, held].transpose(0, 2, 1)) + b0[..., None] - ys[:, None, held]
                    press += (off * off).sum(axis=2)
                total = ((ys - ys.mean(axis=1, keepdims=True)) ** 2).sum(axis=1)
                best = np.array([choose_least_best(1 - e / t) for e, t in zip(press, total)])
            _, b = _pls_many(Xs, ys, kmax)
            for j, i in enumerate(part):
                slopes = np.zeros(X.shape[1])
                slopes[list(keep)] = b[j, best[j]]
                out[i] = (float(ys[j].mean() - X[rows[j]].mean(axis=0) @ slopes), slopes, int(best[j]) + 1)
    return out


def standardize_on(H: np.ndarray, *others: np.ndarray):
    """Scale H and the other arrays by H's column means and sample deviations (0 -> 1)."""
    mean = H.mean(axis=0)
    std = H.std(axis=0, ddof=1) if len(H) > 1 else np.ones(H.shape[1])
    std = np.where((std > 0) & np.isfinite(std), std, 1.0)
    return [(a - mean) / std for a in (H, *others)]


def nearest(H: np.ndarray, order: np.ndarray, q: np.ndarray, k: int) -> np.ndarray:
    """Indices of the k rows of H nearest to q (Euclidean); ties go to the smaller `order`."""
    d = np.sqrt(((H - q) ** 2).sum(axis=1))
    idx = np.lexsort((order, d))
    return idx[: min(k, len(idx))]


def lwpls_predict(H: np.ndarray, y: np.ndarray, q: np.ndarray, max_k: int, lams) -> np.ndarray:
    """Locally weighted PLS predictions for one query row from history (H, y), already scaled.

    Weights are exp(-d / (s lam)) with d the Euclidean distances to the query and s
    their sample deviation. The weighted PLS runs on the rows themselves (weighted
    NIPALS), O(n p) per component, and equals the weighted-moment form of `lwpls`.
    Returns an array (len(lams), max_k); NaN where no prediction exists.
    """
    out = np.full((len(lams), max_k), np.nan)
    if len(H) < 2:
        return out
    d = np.sqrt(((H - q) ** 2).sum(axis=1))
    s = d.std(ddof=1)
    if not np.isfinite(s) or s <= 0:
        s = 1.0
    for li, lam in enumerate(lams):
        w = np.exp(-d / (s * lam))
        sw = w.sum()
        if not np.isfinite(sw) or sw <= 0:
            continue
        mx, my = (w @ H) / sw, float(w @ y) / sw
        X, Y, xq = H - mx, y - my, q - mx
        yhat = my
        for a in range(max_k):
            c = X.T @ (w * Y)
            norm = np.linalg.norm(c)
            if not np.isfinite(norm) or norm <= 1e-300:
                out[li, a:] = yhat
                break
            wa = c / norm
            t = X @ wa
            tt = float((w * t) @ t)
            if not np.isfinite(tt) or tt <= 0:
                out[li, a:] = yhat
                break
            pa = X.T @ (w * t) / tt
            qa = float((w * Y) @ t) / tt
            tq = float(xq @ wa)
            yhat = yhat + tq * qa
            out[li, a] = yhat
            X = X - np.outer(t, pa)
            Y = Y - t * qa
            xq = xq - tq * pa
    return out
