"""Model algebra on moment matrices: PLS1, least squares, PCA and PCR.

Everything here works on p x p and p-vectors held by the driver; the row
data never leaves Spark. Standardized quantities use sample deviations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from retort.operators.moments import Moments

EPS = np.finfo(np.float64).eps


@dataclass
class Standardized:
    """Z'Z, Z'y and the statistics that map z-scores back to raw units."""

    n: float
    ZZ: np.ndarray
    Zy: np.ndarray
    mean_x: np.ndarray
    std_x: np.ndarray
    mean_y: float
    std_y: float


def standardize_moments(m: Moments, n_features: int) -> Standardized:
    """Moments over [features..., target] to standardized cross products."""
    c = m.centered
    std = m.std
    p = n_features
    sx, sy = std[:p], std[p]
    dx = np.where(sx > 0, sx, 1.0)
    dy = sy if sy > 0 else 1.0
    ZZ = c[:p, :p] / np.outer(dx, dx)
    Zy = c[:p, p] / (dx * dy)
    return Standardized(m.n, ZZ, Zy, m.mean[:p], sx, float(m.mean[p]), float(sy))


def pls1(ZZ: np.ndarray, Zy: np.ndarray, max_k: int) -> np.ndarray:
    """Standardized PLS1 coefficients for 1..max_k components, shape (max_k, p).

    Kernel algorithm on X'X and X'y (Dayal and MacGregor, 1997): the weight of each
    component is the deflated X'y, scores are never formed, and X'X is not deflated.
    Extraction stops early when the deflated covariance vanishes; later rows repeat
    the last coefficients.
    """
    p = ZZ.shape[0]
    xy = Zy.astype(np.float64).copy()
    R = np.zeros((p, 0))
    P = np.zeros((p, 0))
    q = []
    out = np.zeros((max_k, p))
    scale = max(np.abs(Zy).max(initial=0.0), 1.0)
    b = np.zeros(p)
    for a in range(max_k):
        norm = np.linalg.norm(xy)
        if norm <= 1e-12 * scale:
            out[a:] = b
            break
        w = xy / norm
        r = w - R @ (P.T @ w) if R.shape[1] else w
        tt = float(r @ ZZ @ r)
        if tt <= 1e-14 * max(np.trace(ZZ), 1.0):
            out[a:] = b
            break
        pa = ZZ @ r / tt
        qa = float(r @ xy) / tt
        xy = xy - pa * qa * tt
        R = np.column_stack([R, r])
        P = np.column_stack([P, pa])
        q.append(qa)
        b = R @ np.asarray(q)
        out[a] = b
    return out


def min_norm_lstsq(ZZ: np.ndarray, Zy: np.ndarray) -> np.ndarray:
    """b = pinv(Z'Z) Z'y, the minimum-norm least-squares solution of Z b = y."""
    vals, vecs = np.linalg.eigh(ZZ)
    tol = vals.max(initial=0.0) * ZZ.shape[0] * EPS
    inv = np.where(vals > tol, 1.0 / np.where(vals > tol, vals, 1.0), 0.0)
    return vecs @ (inv * (vecs.T @ Zy))


def pseudo_inverse(S: np.ndarray) -> np.ndarray:
    vals, vecs = np.linalg.eigh(S)
    tol = np.abs(vals).max(initial=0.0) * S.shape[0] * EPS
    inv = np.where(np.abs(vals) > tol, 1.0 / np.where(np.abs(vals) > tol, vals, 1.0), 0.0)
    return (vecs * inv) @ vecs.T


def pca_axes(corr: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors as rows, sign fixed.

    Each axis is flipped so that its entry of greatest absolute value is positive
    (the earlier column on ties).
    """
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(-vals, kind="stable")
    vals, vecs = vals[order], vecs[:, order].T.copy()
    for a in range(vecs.shape[0]):
        j = int(np.argmax(np.abs(vecs[a])))
        if vecs[a, j] < 0:
            vecs[a] = -vecs[a]
    return vals, vecs


def pcr(ZZ: np.ndarray, Zy: np.ndarray, k: int) -> np.ndarray:
    """Standardized coefficients of least squares on the first k principal scores."""
    vals, axes = pca_axes(ZZ)
    V = axes[:k].T
    tt = V.T @ ZZ @ V
    ty = V.T @ Zy
    gamma = np.linalg.lstsq(tt, ty, rcond=None)[0]
    return V @ gamma


def to_raw(st: Standardized, b: np.ndarray) -> tuple[float, np.ndarray]:
    """Standardized coefficients to (intercept, slopes) in original units."""
    sx = np.where(st.std_x > 0, st.std_x, 1.0)
    slopes = b * st.std_y / sx
    return float(st.mean_y - slopes @ st.mean_x), slopes


def rank_from_r_factor(R: np.ndarray, n_rows: float) -> int:
    s = np.linalg.svd(R, compute_uv=False)
    if s.size == 0:
        return 0
    tol = s.max() * max(n_rows, R.shape[1]) * EPS
    return int((s > tol).sum())
