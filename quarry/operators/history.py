"""Totals over everything earlier in a group, for groups of any size.

A window over a group puts all its rows into one task. Here rows are cut into
ranges of (group, time), each range adds up its own rows, and what a group had
reached at the end of one range is carried into the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint


def earlier_totals(df: DataFrame, groups: list[str], time: str, sums: list[str] = (), latest: list[str] = ()) -> DataFrame:
    """Replace columns by their total over the rows of the same group with a smaller ``time``.

    ``sums`` are added up, 0 where nothing is earlier; ``latest`` take their
    maximum (structs compare field by field), null where nothing is earlier. Each
    (group, time) must occur once, and no key column may hold nulls.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = checkpoint(df.repartitionByRange(parts, *groups, time).withColumn("_part", F.spark_partition_id()))
    carried = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("_part", *groups).orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range and group in it.
    reached = cut.groupBy("_part", *groups).agg(*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in latest])
    before = reached.select("_part", *groups, *[F.sum(c).over(carried).alias(f"_{c}") for c in sums],
                            *[F.max(c).over(carried).alias(f"_{c}") for c in latest])
    totals = {c: F.coalesce(F.sum(c).over(inside), F.lit(0)) + F.coalesce(f"_{c}", F.lit(0)) for c in sums}
    totals |= {c: F.coalesce(F.max(c).over(inside), F.col(f"_{c}")) for c in latest}
    return cut.join(before, ["_part", *groups]).select(
        *[totals[c].alias(c) if c in totals else c for c in df.columns])
