"""The claims least-squares job against a direct pandas / NumPy computation at sf0.01."""

import os

import numpy as np
import pandas as pd
import pytest

from quarry.operators import linear
from quarry.plans import claims


def reference_design(base):
    raw = pd.read_parquet(os.path.join(base, "claims.parquet"))
    for c in claims.CLAIM_FACTORS:
        counts = raw[c].value_counts()
        rare = set(counts[counts <= 20].index)
        raw[c] = raw[c].where(~raw[c].isin(rare), "Other")
    raw["cont11_12"] = (raw["cont11"] + raw["cont12"]) / 2
    train = raw[raw["loss"].notna()].sort_values("id").reset_index(drop=True)
    cols, names = [np.ones(len(train))], ["(Intercept)"]
    for c in claims.MERGED_NUMERICS:
        cols.append(train[c].to_numpy(float))
        names.append(c)
    for c in claims.CLAIM_FACTORS:
        for lv in sorted(train[c].unique())[1:]:
            cols.append((train[c] == lv).to_numpy(float))
            names.append(f"{c}{lv}")
    return train, np.column_stack(cols), names


def test_least_squares_matches_numpy(spark, sf001):
    train, x, names = reference_design(sf001)
    coef = claims.linear_model(spark, sf001).toPandas().set_index("term")
    assert list(coef.index) == names
    kept = [i for i, n in enumerate(names) if not pd.isna(coef.loc[n, "estimate"])]
    beta, *_ = np.linalg.lstsq(x[:, kept], train["loss"].to_numpy(float), rcond=None)
    assert coef["estimate"].dropna().tolist() == pytest.approx(beta.tolist(), rel=1e-5, abs=1e-6)
    assert np.linalg.matrix_rank(x) == len(kept)
    fitted = x[:, kept] @ beta
    y = train["loss"].to_numpy(float)
    r2 = 1 - ((y - fitted) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert coef["r2"].iloc[0] == pytest.approx(r2, rel=1e-6)
    diag = claims.regression_diagnostics(spark, sf001).toPandas().sort_values("id")
    assert diag["fitted"].tolist() == pytest.approx(fitted.tolist(), rel=1e-5, abs=1e-6)
    xk = x[:, kept]
    hat = np.einsum("ij,jk,ik->i", xk, np.linalg.pinv(xk.T @ xk), xk)
    assert diag["leverage"].tolist() == pytest.approx(hat.tolist(), abs=1e-6)


def test_cross_products_leave_the_cluster_as_one_matrix(spark):
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"_y": rng.normal(size=200), "x": rng.normal(size=200), "f": rng.choice(["a", "b", "c"], 200)})
    design = linear.factor_design(["x"], {"f": ["b", "c"]})
    found = linear.gram_rows(spark.createDataFrame(rows).repartition(40), design).orderBy("i").collect()
    z = np.column_stack([np.ones(200), rows["x"], rows["f"] == "b", rows["f"] == "c", rows["_y"], np.ones(200)]).astype(float)
    assert [r["i"] for r in found] == list(range(6))
    assert np.array([r["products"] for r in found]) == pytest.approx(z.T @ z)
