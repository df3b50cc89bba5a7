"""Claim factors: how they and products of continuous columns explain loss, and how they relate to each other."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import encode
from quarry.operators.association import pair_association
from quarry.operators.linear import Design, coefficient_table, level_flags
from quarry.operators.lookup import collect_bounded
from quarry.operators.orthogonal import fit_orthogonal
from quarry.plans.claims import LUMP_AT_MOST, OTHER, claims
from quarry.sources.tables import CLAIM_FACTORS

# The largest claim, left out of the model.
EXTREME_LOSS = 121012.25
# Numbers of the factors (cat...) and continuous columns (cont...) in the model.
MODEL_FACTORS = [1, 2, 5, *range(9, 15), 16, 17, 19, 22, 23, *range(25, 30), *range(31, 38), *range(39, 42), 43, 44, 49,
                 *range(51, 54), 57, 67, *range(71, 74), 75, 79, *range(81, 87), *range(91, 94), 97, 100, 103]
MULTIPLIED = [1, 2, 3, 7, 8, 9, 10]


def product_design(levels: dict[str, list[str]], numerics: list[str]) -> Design:
    """Intercept, a 0/1 term per level but the first of each factor, numeric columns and all their products.

    Products of two come first, then of three and so on, each in column order,
    named like ``a:b``.
    """
    products = [c for size in range(2, len(numerics) + 1) for c in combinations(range(len(numerics)), size)]
    names = ["(Intercept)", *[f"{c}{level}" for c, of_column in levels.items() for level in of_column[1:]], *numerics,
             *[":".join(numerics[i] for i in c) for c in products]]

    def build(rows: pd.DataFrame) -> np.ndarray:
        values = rows[numerics].to_numpy(dtype=float)
        return np.column_stack([np.ones(len(rows)), *[level_flags(rows[c], of_column[1:]) for c, of_column in levels.items()],
                                values, *[values[:, list(c)].prod(axis=1) for c in products]])

    return Design(names, [*numerics, *levels], build)


def lumped_factors(rows: DataFrame, factors: list[str]) -> tuple[DataFrame, dict[str, list[str]]]:
    """Levels seen at most 20 times in ``rows`` renamed 'Other', and each factor's levels in code-point order."""
    counts = encode.melt(rows, [], factors).groupBy("column_name", "level").count()
    common: dict[str, list[str]] = {c: [] for c in factors}
    rare: set[str] = set()
    for column, level, n in collect_bounded(counts, encode.MAX_LEVELS):
        if n > LUMP_AT_MOST:
            common[column].append(level)
        else:
            rare.add(column)
    renamed = rows.withColumns({c: F.when(F.col(c).isin(common[c]), F.col(c)).otherwise(OTHER) for c in factors})
    return renamed, {c: sorted({*common[c], *([OTHER] if c in rare else [])}) for c in factors}


def interaction_model(spark: SparkSession, base: str) -> DataFrame:
    """Least squares of loss on 54 factors and all products of seven continuous columns: one row per term.

    Terms that are combinations of earlier ones have no estimate.
    """
    factors, numerics = [f"cat{i}" for i in MODEL_FACTORS], [f"cont{i}" for i in MULTIPLIED]
    rows = claims(spark, base).filter(F.col("loss") != EXTREME_LOSS).select(F.col("loss").alias("_y"), *factors, *numerics)
    rows, levels = lumped_factors(rows, factors)
    return coefficient_table(spark, fit_orthogonal(rows, product_design(levels, numerics)))


def factor_association(spark: SparkSession, base: str) -> DataFrame:
    """Cramér's V of every pair of the 116 claim factors, to find those that say the same."""
    return pair_association(claims(spark, base), CLAIM_FACTORS)
