"""Rates that never rise with a score: least-squares monotone fits on large tables.

Neighbouring scores are pooled while the later rate is not below the earlier
one. Pooling inside ranges of the scores first changes nothing in the result,
so each task pools its own range, and one task per column pools what is left.
That is little: blocks of a range have different rates d / n, and the n of all
blocks add up to the rows, so N rows leave at most about N^(2/3) blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = "column_name string, score_from double, score_to double, n long, hits long"


def pooled(blocks: pd.DataFrame) -> pd.DataFrame:
    """Blocks of one column, sorted by score, merged until the rate falls from each to the next."""
    out: list[list] = []
    for name, low, high, n, hits in blocks.itertuples(index=False, name=None):
        # Whole numbers, so that equal rates are recognised exactly.
        while out and hits * out[-1][3] >= out[-1][4] * n:
            _, low, _, before, hit = out.pop()
            n, hits = n + before, hits + hit
        out.append([name, low, high, n, hits])
    return pd.DataFrame(out, columns=blocks.columns)


def falling_rates(points: DataFrame) -> DataFrame:
    """The monotone fit for rows of (column_name, score, hit 0 or 1), as blocks of equal rate.

    Returns ``BLOCKS``: each block's lowest and highest score, its rows and
    its hits. Rows with a null or NaN score are left out; equal scores are
    always in one block; an empty table gives no blocks.
    """
    columns = [f.split()[0] for f in BLOCKS.split(", ")]
    scores = points.filter("score IS NOT NULL AND NOT isnan(score)").groupBy("column_name", "score").agg(
        F.count(F.lit(1)).alias("n"), F.sum("hit").cast("long").alias("hits"))
    ranges = scores.select("column_name", F.col("score").alias("score_from"), F.col("score").alias("score_to"), "n", "hits") \
        .repartitionByRange("column_name", "score_from").sortWithinPartitions("column_name", "score_from")

    def by_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[str, pd.DataFrame] = {}
        for batch in batches:
            for name, part in batch.groupby("column_name", sort=False):
                kept[name] = pooled(pd.concat([kept[name], part]) if name in kept else part)
        yield from kept.values()

    return ranges.mapInPandas(by_range, BLOCKS).groupBy("column_name").applyInPandas(
        lambda blocks: pooled(blocks.sort_values("score_from")[columns]), BLOCKS)
