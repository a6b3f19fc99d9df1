"""Models fitted side by side equal those fitted one by one."""

import numpy as np

from retort.operators.blockfit import tuned_pls, tuned_pls_many


def test_many_sets_of_rows_get_the_models_of_single_fits():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 6))
    X = np.hstack([base * 50 + 700, base + 0.3 * rng.normal(size=base.shape), np.ones((150, 1)), rng.normal(size=(150, 30))])
    y = base @ rng.normal(size=6) + 0.2 * rng.normal(size=150)
    sets = [rng.permutation(150)[:n] for n in (0, 2, 4, 9, 10, 25, 60, 60, 60, 100)]
    many = tuned_pls_many(X, y, sets, at_once=2)
    for rows, got in zip(sets, many):
        want = tuned_pls(X[rows], y[rows])
        assert (got is None) == (want is None)
        if want is not None:
            assert got[2] == want[2]
            assert np.allclose(X @ got[1] + got[0], X @ want[1] + want[0], rtol=1e-8, atol=1e-8)


def test_size_is_tuned_on_all_rows_outside_the_fold():
    # two periods at different levels, made up for the test: folds have different means
    rng = np.random.default_rng(5)
    X = rng.normal(size=(50, 4)) + np.repeat([0.0, 20.0], 25)[:, None]
    y = X @ np.array([1.0, -2.0, 0.5, 0.0]) + rng.normal(size=50)
    fold, press = np.arange(50) // 10, np.zeros(4)
    for f in range(5):
        rows = fold != f
        for k in range(4):
            Z = (X[rows] - X[rows].mean(axis=0)) / X[rows].std(axis=0, ddof=1)
            t, W = y[rows] - y[rows].mean(), []
            E, g = Z.copy(), t.copy()
            for _ in range(k + 1):  # textbook PLS with deflated rows
                w = E.T @ g / np.linalg.norm(E.T @ g)
                s = E @ w
                W.append(w)
                E, g = E - np.outer(s, E.T @ s) / (s @ s), g - s * (g @ s) / (s @ s)
            V = Z @ np.array(W).T
            b = np.array(W).T @ np.linalg.lstsq(V, t, rcond=None)[0]
            ahead = (X[~rows] - X[rows].mean(axis=0)) / X[rows].std(axis=0, ddof=1) @ b + y[rows].mean()
            press[k] += ((ahead - y[~rows]) ** 2).sum()
    assert tuned_pls(X, y)[2] == tuned_pls_many(X, y, [np.arange(50)])[0][2] == press.argmin() + 1
