"""Least squares by orthogonal triangles, for designs whose terms are nearly dependent.

The cross products of a design square its condition number, so products of
several columns lose half their digits there. Here each task reduces its rows
to a triangle with the same lengths and angles (a QR step), and triangles are
stacked and reduced again until one is left, whatever the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from quarry.operators.linear import Design, LinearFit, t_two_sided_p

# A term counts as a combination of earlier ones when less than this share of its length is left beside them.
LEFT_OVER = 1e-9
ROWS = "z array<double>"


class _Triangle:
    """Rows reduced to a triangle each time a few times as many as columns have come together."""

    def __init__(self):
        self.parts: list[np.ndarray] = []
        self.rows = 0

    def add(self, z: np.ndarray) -> None:
        self.parts.append(z)
        self.rows += len(z)
        if self.rows > 4 * z.shape[1]:
            self.reduce()

    def reduce(self) -> None:
        self.parts = [np.linalg.qr(np.vstack(self.parts), mode="r")]
        self.rows = len(self.parts[0])

    def result(self) -> Iterator[pd.DataFrame]:
        if self.parts:
            self.reduce()
            yield pd.DataFrame({"z": list(self.parts[0])})


def triangle(frame: DataFrame, design: Design) -> np.ndarray:
    """The upper triangle of [X, y]; its columns have the same products with each other as those of [X, y]."""
    def of_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = _Triangle()
        for batch in batches:
            if len(batch):
                total.add(np.column_stack([design.build(batch), batch["_y"].to_numpy(dtype=float)]))
        yield from total.result()

    def of_triangles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = _Triangle()
        for batch in batches:
            if len(batch):
                total.add(np.stack(batch["z"].to_list()))
        yield from total.result()

    parts = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    reduced = frame.select("_y", *design.inputs).mapInPandas(of_rows, ROWS).repartition(parts).mapInPandas(of_triangles, ROWS) \
        .repartition(1).mapInPandas(of_triangles, ROWS)
    rows = [r["z"] for r in reduced.collect()]
    return np.array(rows).reshape(len(rows), len(design.names) + 1)


def independent_terms(r: np.ndarray, left_over: float = LEFT_OVER) -> tuple[list[int], np.ndarray]:
    """Terms that are no combination of earlier ones, and ``r`` turned so that they form a triangle on top.

    The last column is the response. Each kept term in turn is reflected onto
    the next axis; a term with nothing left beside the axes so far is skipped.
    """
    r, kept = r.copy(), []
    lengths = np.linalg.norm(r, axis=0)
    for j in range(r.shape[1] - 1):
        rest = r[len(kept):, j]
        length = np.linalg.norm(rest)
        if length <= left_over * lengths[j]:
            continue
        mirror = rest.copy()
        mirror[0] += math.copysign(length, mirror[0])
        mirror /= np.linalg.norm(mirror)
        r[len(kept):] -= 2 * np.outer(mirror, mirror @ r[len(kept):])
        kept.append(j)
    return kept, r


def fit_orthogonal(frame: DataFrame, design: Design) -> LinearFit:
    """Least squares of ``_y`` on a design whose first term is the intercept.

    Terms that are combinations of earlier ones get no estimate. Without
    degrees of freedom left, there are no standard errors.
    """
    r = triangle(frame, design)
    p = len(design.names)
    n = round(float(r[:, 0] @ r[:, 0])) if len(r) else 0
    kept, turned = independent_terms(r)
    rank = len(kept)
    inverse_root = np.linalg.inv(turned[:rank, kept])
    beta, spread = inverse_root @ turned[:rank, p], (inverse_root ** 2).sum(axis=1)
    rss, tss = float((turned[rank:, p] ** 2).sum()), float((turned[1:, p] ** 2).sum())
    free = n - rank
    sigma = math.sqrt(rss / free) if free > 0 else float("nan")
    estimate, std_error, t_value, p_value = ([None] * p for _ in range(4))
    for at, j in enumerate(kept):
        estimate[j] = float(beta[at])
        if sigma > 0:
            std_error[j] = sigma * math.sqrt(spread[at])
            t_value[j] = estimate[j] / std_error[j]
            p_value[j] = t_two_sided_p(t_value[j], free)
    return LinearFit(design.names, estimate, std_error, t_value, p_value, 1 - rss / tss if tss else float("nan"), sigma, n,
                     rank, kept, inverse_root @ inverse_root.T)
