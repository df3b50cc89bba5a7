"""Fitted encoders: level lists, one-hot flags, child-table level shares,
rare-level lumping and column scaling.

Fitting learns a small state (a level list, a min and max per column) in
one aggregate pass; applying it is a fixed projection with no shuffle.
Level lists are brought to the driver only through a bounded collect, since
the output schema depends on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.lookup import collect_bounded

# Most distinct (column, level) pairs a fitted level list may hold.
MAX_LEVELS = 100_000


def melt(df: DataFrame, ids: list[str], columns: list[str], name: str = "column_name",
         value: str = "level") -> DataFrame:
    """Long form: one row per input row and listed column (a narrow ``stack`` generator)."""
    return to_long(df, ids, [(c, F.col(f"`{c}`").cast("string")) for c in columns], name, value)


def fit_levels(df: DataFrame, columns: list[str]) -> list[tuple[str, str]]:
    """Sorted distinct non-NULL (column, level) pairs of the listed columns."""
    levels = melt(df, [], columns).filter(F.col("level").isNotNull()).distinct()
    rows = collect_bounded(levels, MAX_LEVELS)
    return sorted((r["column_name"], r["level"]) for r in rows)


def feature_name(column: str, level: str) -> str:
    return f"{column}__{level}"


def one_hot_flags(levels: list[tuple[str, str]]) -> list[tuple[str, Column]]:
    """(feature name, 0/1 flag) per fitted level; a NULL value flags nothing."""
    return [(feature_name(c, lv), F.coalesce((F.col(c) == F.lit(lv)).cast("int"), F.lit(0)))
            for c, lv in levels]


def to_long(df: DataFrame, ids: list[str], named: list[tuple[str, Column]],
            name: str = "feature", value: str = "value") -> DataFrame:
    """One row per input row and named expression, without any join.

    Uses the ``stack`` generator, which plans far faster than an exploded
    array of structs when there are hundreds of expressions.
    """
    args = [F.lit(len(named))]
    for n, e in named:
        args += [F.lit(n), e]
    return df.select(*ids, F.stack(*args).alias(name, value))


def category_shares(child: DataFrame, key: str, columns: list[str], levels: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per parent key and level of each categorical column: rows with that level and their share.

    The denominator is all of the key's child rows, NULL levels included.
    One partial-aggregated pass over the melted child rows, then a window
    over the (much smaller) per-level counts.

    With the fitted ``levels`` given, the result has one row per key instead,
    and for each level columns that end in ``_mean`` and ``_sum``. Then only
    one row of counts per key leaves a task.
    """
    if levels is not None:
        names = [feature_name(*level) for level in levels]
        counts = child.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), *[
            F.count_if(F.col(c) == F.lit(level)).alias(f"{n}_sum") for n, (c, level) in zip(names, levels)])
        shares = [(F.col(f"`{n}_sum`") / F.col("_rows")).alias(f"{n}_mean") for n in names]
        return counts.select("*", *shares).drop("_rows")
    long = melt(child, [key], columns)
    counts = long.groupBy(key, "column_name", "level").agg(F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window
    total = F.sum("n").over(Window.partitionBy(key, "column_name"))
    return (
        counts.withColumn("_total", total)
        .filter(F.col("level").isNotNull())
        .select(key, F.concat_ws("__", "column_name", "level").alias("feature"),
                F.col("n").cast("bigint").alias("n"), (F.col("n") / F.col("_total")).alias("share"))
    )


def fit_min_max(train: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    row = train.agg(*[F.min(F.col(f"`{c}`")).cast("double").alias(f"min_{c}") for c in columns],
                    *[F.max(F.col(f"`{c}`")).cast("double").alias(f"max_{c}") for c in columns]).first()
    return {c: (row[f"min_{c}"], row[f"max_{c}"]) for c in columns}


def min_max_scaled(c: str, lo: float | None, hi: float | None) -> Column:
    """(x - min) / (max - min); a zero range divides by 1; no clipping."""
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    span = hi - lo if hi != lo else 1.0
    return (F.col(f"`{c}`").cast("double") - F.lit(lo)) / F.lit(span)


def fit_mean_sd(train: DataFrame, columns: list[str], population: bool = True) -> dict[str, tuple]:
    sd = F.stddev_pop if population else F.stddev_samp
    row = train.agg(*[F.avg(c).alias(f"mean_{c}") for c in columns],
                    *[sd(c).alias(f"sd_{c}") for c in columns]).first()
    return {c: (row[f"mean_{c}"], row[f"sd_{c}"]) for c in columns}


def standardized(c: str, mean: float | None, sd: float | None) -> Column:
    """(x - mean) / sd, or 0 when sd is 0; NULL stays NULL."""
    x = F.col(c).cast("double")
    if mean is None:
        return F.lit(None).cast("double")
    if not sd:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(mean)) / F.lit(sd)


def lump_rare(df: DataFrame, columns: list[str], min_count: int, other: str = "Other") -> DataFrame:
    """Replace levels seen ``min_count`` times or fewer by ``other`` in every listed column.

    One melt and count for all columns together; the kept levels form a
    bounded list, so the rewrite is a projection of ``isin`` tests.
    """
    counts = melt(df, [], columns).groupBy("column_name", "level").count()
    kept = collect_bounded(counts.filter(F.col("count") > min_count).select("column_name", "level"), MAX_LEVELS)
    by_col: dict[str, list[str]] = {c: [] for c in columns}
    for r in kept:
        by_col[r["column_name"]].append(r["level"])
    projected = [
        F.when(F.col(c).isin(by_col[c]), F.col(c)).when(F.col(c).isNotNull(), F.lit(other)).alias(c)
        if c in by_col else F.col(c)
        for c in df.columns
    ]
    return df.select(*projected)
