"""Consecutive ranks over a total order without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. Here
rows are range-partitioned on the sort key and sorted inside each partition;
each partition's row count gives a running offset (one small row per
partition), and a row's rank is its offset plus its position in the
partition. The tagged rows are checkpointed first so that the counts and the
positions come from the same materialised partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.lookup import checked_broadcast
from quarry.session import checkpoint


def global_rank(df: DataFrame, order: list, rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n following ``order``, which must be a total order.

    ``order`` holds column names or sort expressions (``F.desc(...)``); end it
    with a unique key so ties cannot make the result depend on partitioning.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    tagged = checkpoint(
        ordered.withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    # One row per partition: a size bound fixed by the partition count.
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_pos") - F.col("_first") + F.col("_offset") + 1).cast("long"))
        .drop("_part", "_pos", "_first", "_offset")
    )


def rank_in_groups(df: DataFrame, groups: list[str], order: list, rank_col: str = "rank",
                   size_col: str | None = None) -> DataFrame:
    """Ranks 1..n inside each group, for a few large groups (such as classes).

    A window partitioned by a class column would put each class into one
    task; instead rank globally on (groups, order) and subtract where each
    group starts. The starts, one row per group, are stored and broadcast after
    a size check, so the rows are not shuffled by group. ``size_col`` names a
    column for the number of rows in the group, if it is wanted.
    """
    ranked = global_rank(df, [*groups, *order], "_grank")
    size = [F.count(F.lit(1)).alias(size_col)] if size_col else []
    starts = ranked.groupBy(*groups).agg(F.min("_grank").alias("_gstart"), *size)
    return (
        ranked.join(checked_broadcast(starts), groups)
        .withColumn(rank_col, F.col("_grank") - F.col("_gstart") + 1)
        .drop("_grank", "_gstart")
    )


def sort_key(c, descending: bool = False) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.desc() if descending else c.asc()


def prefix_sums(df: DataFrame, groups: list[str], order: list[str], values: list[str],
                suffix: str = "_before") -> DataFrame:
    """Add, for each value column, the sum over earlier rows of the same group.

    Rows are range-partitioned on (groups, order) and checkpointed with
    their partition number. Each (partition, group) slice sums itself in a
    window, and the totals of earlier partitions, one small row per
    (partition, group), are added on top. No group is ever gathered into a
    single task, however large it is. ``order`` must be unique in a group.
    """
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*groups, *order]
    tagged = checkpoint(df.repartitionByRange(n_parts, *keys).withColumn("_part", F.spark_partition_id()))
    totals = tagged.groupBy("_part", *groups).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *groups, *[
        F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}") for v in values])
    inside = Window.partitionBy("_part", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = tagged.join(offsets, ["_part", *groups])
    for v in values:
        out = out.withColumn(f"{v}{suffix}", F.coalesce(F.sum(v).over(inside), F.lit(0)) + F.col(f"_o_{v}"))
    return out.drop("_part", *[f"_o_{v}" for v in values])
