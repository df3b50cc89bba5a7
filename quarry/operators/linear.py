"""Ordinary least squares over a design of Spark columns, with R-style output.

The cross products XᵀX, Xᵀy, yᵀy are summed per partition with NumPy inside
Arrow batches and reduced to one p×p matrix; only that matrix reaches the
driver, so the cost grows with the rows but the driver's share only with
the number of terms. Terms that are linear combinations of earlier terms
are detected by a pivoted Cholesky pass and get NULL estimates.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALIAS_TOLERANCE = 1e-7


@dataclass
class LinearFit:
    terms: list[str]
    estimate: list[float | None]
    std_error: list[float | None]
    t_value: list[float | None]
    p_value: list[float | None]
    r2: float
    sigma: float
    n: int
    rank: int
    kept: list[int]
    inverse: np.ndarray  # (XᵀX)⁻¹ over the kept terms


@dataclass
class Design:
    """How a batch of input rows becomes the design matrix X (one column per term).

    ``inputs`` are the Spark columns a batch carries; ``build`` turns a
    pandas batch of them into X with NumPy inside the task, so a factor with
    many levels costs one string column on the wire, not one double per level.
    """
    names: list[str]
    inputs: list[str]
    build: Callable[[pd.DataFrame], np.ndarray]


def design_frame(df: DataFrame, terms: list[tuple[str, F.Column]], y: str, keys: list[str]) -> DataFrame:
    """Rows of keys, the response ``_y`` and one double column per term, named t0..t{p-1}."""
    return df.select(*keys, F.col(y).cast("double").alias("_y"),
                     *[e.cast("double").alias(f"t{i}") for i, (_, e) in enumerate(terms)])


def column_design(names: list[str]) -> Design:
    """The design of a frame made by :func:`design_frame`."""
    cols = [f"t{i}" for i in range(len(names))]
    return Design(list(names), cols, lambda pdf: pdf[cols].to_numpy(dtype=float))


def level_flags(values: pd.Series, levels: list[str]) -> np.ndarray:
    """One 0/1 column per listed level; other values give zeros."""
    codes = pd.Categorical(values, categories=levels).codes
    flags = np.zeros((len(values), len(levels)))
    hit = codes >= 0
    flags[np.nonzero(hit)[0], codes[hit]] = 1.0
    return flags


def factor_design(numerics: list[str], factors: dict[str, list[str]]) -> Design:
    """Intercept, numeric columns, and one 0/1 column per listed level of each factor.

    ``factors`` maps a column to its non-baseline levels, in term order;
    any other value (the baseline, unseen levels, NULL) gives zeros.
    """
    names = ["(Intercept)", *numerics]
    blocks = []
    for col, levels in factors.items():
        names += [f"{col}{lv}" for lv in levels]
        blocks.append((col, list(levels)))
    inputs = [*numerics, *[c for c, _ in blocks]]

    def build(pdf: pd.DataFrame) -> np.ndarray:
        n = len(pdf)
        parts = [np.ones((n, 1)), pdf[numerics].to_numpy(dtype=float)]
        for col, levels in blocks:
            parts.append(level_flags(pdf[col], levels))
        return np.hstack(parts)

    return Design(names, inputs, build)


def gram_rows(frame: DataFrame, design: Design) -> DataFrame:
    """The cross products of [X, y, 1], one row (i, products) per matrix row.

    Every task adds up its own rows, and the tasks' matrices are added up row
    by row on the cluster, so the result has the size of one matrix whatever
    the number of partitions.
    """
    p = len(design.names)
    build = design.build

    def partial(batches):
        total = np.zeros((p + 2, p + 2))
        for pdf in batches:
            z = np.column_stack([build(pdf), pdf["_y"].to_numpy(dtype=float), np.ones(len(pdf))])
            total += z.T @ z
        yield pd.DataFrame({"i": np.arange(p + 2), "products": list(total)})

    def add_up(batches):
        sums: dict[int, np.ndarray] = {}
        for pdf in batches:
            for i, products in zip(pdf["i"], pdf["products"]):
                sums[i] = sums[i] + products if i in sums else products
        if sums:
            yield pd.DataFrame({"i": list(sums), "products": list(sums.values())})

    schema = "i bigint, products array<double>"
    return frame.select("_y", *design.inputs).mapInPandas(partial, schema).repartition("i").mapInPandas(add_up, schema)


def _cross_products(frame: DataFrame, design: Design) -> tuple[np.ndarray, np.ndarray, float, float, int]:
    """X'X, X'y, y'y, the sum of y and the number of rows."""
    p = len(design.names)
    gram = np.zeros((p + 2, p + 2))
    for r in gram_rows(frame, design).collect():
        gram[r["i"]] = r["products"]
    return gram[:p, :p], gram[:p, p], float(gram[p, p]), float(gram[p, p + 1]), int(gram[p + 1, p + 1])


def non_aliased(gram: np.ndarray, tol: float = ALIAS_TOLERANCE) -> list[int]:
    """Indices of terms that are not linear combinations of earlier ones (in term order)."""
    p = gram.shape[0]
    kept: list[int] = []
    chol = np.zeros((p, p))
    for j in range(p):
        if not kept:
            d = gram[j, j]
            if d > tol * max(gram[j, j], 1e-300) and d > 0:
                chol[0, 0] = math.sqrt(d)
                kept.append(j)
            continue
        k = len(kept)
        lk = chol[:k, :k]
        b = gram[kept, j]
        w = np.linalg.solve(lk, b)
        d = gram[j, j] - float(w @ w)
        if gram[j, j] > 0 and d > tol * gram[j, j]:
            chol[k, :k] = w
            chol[k, k] = math.sqrt(d)
            kept.append(j)
    return kept


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom, by the math library that Spark ships."""
    if df <= 0 or math.isnan(t):
        return float("nan")
    distribution = SparkSession.active().sparkContext._jvm.org.apache.commons.math3.distribution.TDistribution(float(df))
    return 2.0 * distribution.cumulativeProbability(-abs(float(t)))


def fit_ols(frame: DataFrame, design: Design) -> LinearFit:
    """Least squares of ``_y`` on the design; aliased terms get NULL estimates."""
    term_names = design.names
    p = len(term_names)
    xtx, xty, yty, ysum, n = _cross_products(frame, design)
    kept = non_aliased(xtx)
    g = xtx[np.ix_(kept, kept)]
    inv = np.linalg.inv(g)
    beta_k = inv @ xty[kept]
    rss = max(yty - float(beta_k @ xty[kept]), 0.0)
    rank = len(kept)
    dof = n - rank
    sigma2 = rss / dof if dof > 0 else float("nan")
    tss = yty - ysum * ysum / n if n else float("nan")
    r2 = 1.0 - rss / tss if tss else float("nan")
    est, se, tv, pv = [None] * p, [None] * p, [None] * p, [None] * p
    for pos, j in enumerate(kept):
        est[j] = float(beta_k[pos])
        s = math.sqrt(sigma2 * inv[pos, pos]) if dof > 0 and inv[pos, pos] > 0 else float("nan")
        se[j] = s
        tv[j] = est[j] / s if s and not math.isnan(s) else float("nan")
        pv[j] = t_two_sided_p(tv[j], dof) if not math.isnan(tv[j]) else float("nan")
    return LinearFit(term_names, est, se, tv, pv, r2, math.sqrt(sigma2) if sigma2 == sigma2 else float("nan"),
                     n, rank, kept, inv)


def coefficient_table(spark, fit: LinearFit) -> DataFrame:
    def clean(v):
        return None if v is None or (isinstance(v, float) and math.isnan(v)) else v
    rows = [(t, clean(fit.estimate[i]), clean(fit.std_error[i]), clean(fit.t_value[i]), clean(fit.p_value[i]),
             clean(fit.r2)) for i, t in enumerate(fit.terms)]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double, "
                                       "p_value double, r2 double")


def diagnostics(frame: DataFrame, design: Design, fit: LinearFit, key: str) -> DataFrame:
    """Per row: fitted, residual, leverage, standardised residual and Cook's distance."""
    kept = list(fit.kept)
    beta = np.array([fit.estimate[j] for j in kept])
    inv, sigma, rank = fit.inverse, fit.sigma, fit.rank
    build = design.build

    def per_batch(batches):
        for pdf in batches:
            x = build(pdf)[:, kept]
            y = pdf["_y"].to_numpy(dtype=float)
            fitted = x @ beta
            resid = y - fitted
            h = ((x @ inv) * x).sum(axis=1)
            with np.errstate(divide="ignore", invalid="ignore"):
                std = resid / (sigma * np.sqrt(1.0 - h))
                cook = std * std * h / (rank * (1.0 - h))
            unit = np.isclose(h, 1.0, atol=1e-10)
            std = np.where(unit, np.nan, std)
            cook = np.where(unit, np.nan, cook)
            yield pd.DataFrame({key: pdf[key], "fitted": fitted, "residual": resid, "leverage": h,
                                "std_resid": std, "cook": cook})

    schema = f"{key} bigint, fitted double, residual double, leverage double, std_resid double, cook double"
    out = frame.select(key, "_y", *design.inputs).mapInPandas(per_batch, schema)
    return out.select(key, "fitted", "residual", "leverage",
                      *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in ["std_resid", "cook"]])


def predictions(frame: DataFrame, design: Design, fit: LinearFit, key: str, out: str = "predicted") -> DataFrame:
    """X β per row, aliased terms counting as 0."""
    beta = np.array([e if e is not None else 0.0 for e in fit.estimate])
    build = design.build

    def per_batch(batches):
        for pdf in batches:
            yield pd.DataFrame({key: pdf[key], out: build(pdf) @ beta})

    return frame.select(key, *design.inputs).mapInPandas(per_batch, f"{key} bigint, {out} double")


def centred_moments(df: DataFrame, columns: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, mean vector, centred cross-product matrix) of rows without NULLs, merged over partitions."""
    k = len(columns)

    def partial(batches):
        n, mean, m2 = 0, np.zeros(k), np.zeros((k, k))
        for pdf in batches:
            x = pdf[columns].dropna().to_numpy(dtype=float)
            if len(x) == 0:
                continue
            nb, mb = len(x), x.mean(axis=0)
            cb = (x - mb).T @ (x - mb)
            delta = mb - mean
            tot = n + nb
            m2 = m2 + cb + np.outer(delta, delta) * n * nb / tot
            mean = mean + delta * nb / tot
            n = tot
        yield pd.DataFrame({"n": [n], "mean": [mean.tolist()], "m2": [m2.ravel().tolist()]})

    schema = "n bigint, mean array<double>, m2 array<double>"
    parts = df.select(*columns).mapInPandas(partial, schema).collect()
    n, mean, m2 = 0, np.zeros(k), np.zeros((k, k))
    for r in parts:
        nb = r["n"]
        if not nb:
            continue
        mb, cb = np.array(r["mean"]), np.array(r["m2"]).reshape(k, k)
        delta = mb - mean
        tot = n + nb
        m2 = m2 + cb + np.outer(delta, delta) * n * nb / tot
        mean = mean + delta * nb / tot
        n = tot
    return n, mean, m2


def gaussian_kde(values: DataFrame, value: str, grid: np.ndarray, bw: float) -> DataFrame:
    """Mean normal density (sd ``bw``) of the values at each grid point.

    Each Arrow batch adds its kernel sums for the whole grid in NumPy and
    emits one row per grid point; a grouped sum combines the batches.
    """
    g = np.asarray(grid, dtype=float)
    norm = 1.0 / (bw * math.sqrt(2.0 * math.pi))

    def partial(batches):
        acc = np.zeros(len(g))
        n = 0
        for pdf in batches:
            v = pdf[value].to_numpy(dtype=float)
            for start in range(0, len(v), 4096):
                chunk = v[start:start + 4096]
                z = (g[:, None] - chunk[None, :]) / bw
                acc += np.exp(-0.5 * z * z).sum(axis=1)
            n += len(v)
        yield pd.DataFrame({"idx": np.arange(1, len(g) + 1, dtype=np.int32), "s": acc * norm,
                            "n": np.full(len(g), n, dtype=np.int64)})

    parts = values.select(value).mapInPandas(partial, "idx int, s double, n bigint")
    sums = parts.groupBy("idx").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    grid_df = values.sparkSession.createDataFrame(
        pd.DataFrame({"idx": np.arange(1, len(g) + 1, dtype=np.int32), "x": g}))
    return grid_df.join(sums, "idx").select("idx", "x", (F.col("s") / F.col("n")).alias("density"))
