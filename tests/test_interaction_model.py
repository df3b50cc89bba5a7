"""The model with products of columns against NumPy over the whole table, and its orthogonal triangles."""

import os
from itertools import combinations

import duckdb
import numpy as np
import pytest

from quarry.operators import orthogonal
from quarry.plans.claim_terms import MODEL_FACTORS, interaction_model

NUMERICS = [f"cont{i}" for i in (1, 2, 3, 7, 8, 9, 10)]


def terms(base):
    """Names, columns and response, built from the definition."""
    rows = duckdb.sql(f"SELECT * FROM '{base}/claims.parquet' WHERE loss <> 121012.25").df()
    names, columns = ["(Intercept)"], [np.ones(len(rows))]
    for c in [f"cat{i}" for i in MODEL_FACTORS]:
        seen = rows[c].map(rows[c].value_counts())
        level = rows[c].where(seen > 20, "Other")
        for v in sorted(level.unique())[1:]:
            names.append(c + v)
            columns.append((level == v).to_numpy(float))
    for size in range(1, 8):
        for some in combinations(NUMERICS, size):
            names.append(":".join(some))
            columns.append(rows[list(some)].prod(axis=1).to_numpy())
    return names, np.column_stack(columns), rows["loss"].to_numpy()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_same_terms_and_estimates_as_numpy(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    names, x, y = terms(base)
    kept, axes = [], np.zeros((len(y), 0))
    for j in range(x.shape[1]):
        rest = x[:, j] - axes @ (axes.T @ x[:, j])
        rest -= axes @ (axes.T @ rest)
        if np.linalg.norm(rest) > 1e-9 * np.linalg.norm(x[:, j]):
            kept.append(j)
            axes = np.column_stack([axes, rest / np.linalg.norm(rest)])
    estimate = np.linalg.solve(axes.T @ x[:, kept], axes.T @ y)
    got = interaction_model(spark, base).collect()
    assert [r.term for r in got] == names
    assert [j for j, r in enumerate(got) if r.estimate is not None] == kept
    assert np.allclose([got[j].estimate for j in kept], estimate, rtol=1e-5, atol=1e-3)
    left = y - x[:, kept] @ estimate
    free = len(y) - len(kept)
    if free:
        spread = np.sqrt((left @ left) / free * (np.linalg.inv(axes.T @ x[:, kept]) ** 2).sum(axis=1))
        assert np.allclose([got[j].std_error for j in kept], spread, rtol=1e-5)
        assert got[0].r2 == pytest.approx(1 - left @ left / ((y - y.mean()) @ (y - y.mean())), abs=1e-9)
    else:
        assert all(r.std_error is None for r in got)


def test_combinations_of_earlier_terms_are_skipped():
    rng = np.random.default_rng(1)
    a, b = rng.random((2, 50))
    x = np.column_stack([np.ones(50), a, 3 * a - 2, np.zeros(50), b, a + b, rng.random(50)])
    kept, turned = orthogonal.independent_terms(np.linalg.qr(x, mode="r"))
    assert kept == [0, 1, 4]
    assert np.allclose(np.tril(turned[:3][:, kept], -1), 0)
