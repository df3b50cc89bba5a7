"""How far the values of each column have moved between two parts of a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quarry.operators.encode import to_long
from quarry.operators.rank import prefix_sums
from quarry.session import checkpoint

LEAST_SHARE = 0.0001


def column_drift(df: DataFrame, in_first: Column, in_second: Column, leave_out: list[str]) -> DataFrame:
    """Population stability index per column, between the rows of ``in_first`` and ``in_second``.

    All columns but ``leave_out`` take part, as their type says: values of a
    text column are compared one by one, those of a numeric column by tenths of
    the first part. Missing values (null, NaN) are a group of their own. Returns
    ``column_name``, ``kind``, ``psi`` and the shares of missing values in both parts.
    """
    columns = {f.name: isinstance(f.dataType, NumericType) for f in df.schema.fields if f.name not in leave_out}
    sides = df.withColumn("_side", F.when(in_first, 1).when(in_second, 2)).filter("_side IS NOT NULL")
    both = [F.count_if(F.col("_side") == 1).alias("a"), F.count_if(F.col("_side") == 2).alias("b")]
    numbers = [(c, F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double"))) for c, numeric in columns.items() if numeric]
    texts = [(c, F.col(f"`{c}`").cast("string")) for c, numeric in columns.items() if not numeric]
    parts = []
    if numbers:
        # One row per distinct value; everything after works on these counts.
        values = checkpoint(to_long(sides, ["_side"], numbers, "column_name", "value").groupBy("column_name", "value").agg(*both))
        parts.append(_tenths(values).groupBy("column_name", "part").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
                     .withColumn("kind", F.lit("numeric")))
    if texts:
        parts.append(to_long(sides, ["_side"], texts, "column_name", "part").groupBy("column_name", "part").agg(*both)
                     .withColumn("kind", F.lit("text")))
    groups = reduce(DataFrame.unionByName, parts)
    n_a, n_b = sides.agg(*both).first()
    a, b = (F.col(c) / F.lit(max(n, 1)) for c, n in (("a", n_a), ("b", n_b)))
    raised_a, raised_b = F.greatest(a, F.lit(LEAST_SHARE)), F.greatest(b, F.lit(LEAST_SHARE))
    missing = F.col("part").isNull()
    return groups.groupBy("column_name", "kind").agg(
        F.sum((raised_b - raised_a) * F.ln(raised_b / raised_a)).alias("psi"),
        F.sum(F.when(missing, a).otherwise(0.0)).alias("missing_train"), F.sum(F.when(missing, b).otherwise(0.0)).alias("missing_test"))


def _tenths(values: DataFrame) -> DataFrame:
    """Add ``part``: how many cuts lie below a value. Cuts are the values at which the first part reaches each tenth."""
    present = values.filter("value IS NOT NULL AND a > 0")
    total = present.groupBy("column_name").agg(F.sum("a").alias("total"))
    reached = prefix_sums(present.select("column_name", "value", "a"), ["column_name"], ["value"], ["a"]).join(F.broadcast(total), "column_name")
    tenths = [F.least(F.floor(10 * n / F.col("total")), F.lit(9)) for n in (F.col("a_before"), F.col("a_before") + F.col("a"))]
    cuts = reached.filter(tenths[1] > tenths[0]).groupBy("column_name").agg(F.collect_list("value").alias("cuts"))
    below = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<double>")), lambda c: c < F.col("value")))
    return values.join(F.broadcast(cuts), "column_name", "left").withColumn("part", F.when(F.col("value").isNotNull(), below).cast("string"))
