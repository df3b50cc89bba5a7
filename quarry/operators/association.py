"""Association of every pair of category columns, counted together in one pass."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import encode
from quarry.operators.linear import level_flags
from quarry.operators.lookup import collect_bounded

# Levels of all columns together; a task holds one count per pair of them.
MAX_TOTAL_LEVELS = 8_000
BATCH_ROWS = 4_096


def pair_association(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cramér's V of every pair of category columns, the first named one as ``col_a``.

    A row sets one flag per column; the product of the flags with themselves
    counts all pairs of levels at once. Each task adds up its own products, and
    the rows of the sums are added up and weighed on the cluster. Columns
    hold no nulls. V is null where a column has a single level, and 0 below a
    millionth.
    """
    spark = df.sparkSession
    seen = collect_bounded(encode.melt(df, [], columns).groupBy("column_name", "level").count(), MAX_TOTAL_LEVELS)
    levels: dict[str, list[str]] = {c: [] for c in columns}
    count_of = {(column, level): n for column, level, n in seen}
    for column, level in sorted(count_of):
        levels[column].append(level)
    counts = np.array([count_of[c, level] for c in columns for level in levels[c]], float)
    sizes = np.array([len(levels[c]) for c in columns])
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(columns)), sizes)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(counts), len(counts)))
        for batch in batches:
            for begin in range(0, len(batch), BATCH_ROWS):
                part = batch.iloc[begin:begin + BATCH_ROWS]
                # Counts of one batch are exact in single precision.
                flags = np.hstack([level_flags(part[c], levels[c]).astype(np.float32) for c in columns])
                total += flags.T @ flags
        for i, row in enumerate(total):
            if row[i]:
                yield pd.DataFrame({"i": [i], "together": [row]})

    def distances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each level and later column, how far the counts are from independence."""
        together: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch["i"], batch["together"]):
                together[i] = together[i] + row if i in together else row
        for i, observed in together.items():
            a = owner[i]
            expected = counts[i] * counts / counts[:sizes[0]].sum()
            by_column = np.add.reduceat((observed - expected) ** 2 / expected, starts)
            yield pd.DataFrame({"a": a, "b": np.arange(a + 1, len(columns)), "s": by_column[a + 1:]})

    summed = df.select(*columns).mapInPandas(products, "i int, together array<double>").repartition("i").mapInPandas(
        distances, "a int, b int, s double").groupBy("a", "b").agg(F.sum("s").alias("s"))
    names = spark.createDataFrame([(i, c, len(levels[c])) for i, c in enumerate(columns)], "i int, name string, levels int")
    first, second = (F.broadcast(names.toDF(k, f"col_{k}", f"levels_{k}")) for k in ("a", "b"))
    n = float(counts[:sizes[0]].sum())
    least = F.least("levels_a", "levels_b")
    v = F.sqrt(F.col("s") / (F.lit(n) * (least - 1)))
    return summed.join(first, "a").join(second, "b").select(
        "col_a", "col_b", "levels_a", "levels_b", F.when(least > 1, F.when(v < 1e-6, 0.0).otherwise(F.least(v, F.lit(1.0)))).alias("cramers_v"))
