"""Per-entity profiles and table summaries.

All are single ``groupBy.agg`` passes: every statistic is algebraic
(count, sum, min, max, mean, sample variance) so Spark combines partial
aggregates on the map side before the shuffle, and a key holding a large
share of the rows costs one pre-aggregated row per map task, not a hot
reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import list_size


def with_portfolio_measures(listings: DataFrame) -> DataFrame:
    """rooms = bedrooms + bathrooms; photo and tag counts from the list sizes."""
    return (
        listings.withColumn("rooms", F.col("bedrooms") + F.col("bathrooms"))
        .withColumn("n_photo", list_size("photos"))
        .withColumn("n_tag", list_size("features"))
    )


def entity_profile(listings: DataFrame, key: str, distinct_col: str, distinct_name: str) -> DataFrame:
    """Twenty-two portfolio statistics per value of ``key``.

    ``listings`` must already hold one row per listing. Standard deviations
    are sample ones, NULL for a single listing.
    """
    m = with_portfolio_measures(listings)
    stats = [F.count(F.lit(1)).alias("n")]
    for src, name in [("price", "price"), ("rooms", "rooms"), ("n_photo", "photos"), ("n_tag", "tags")]:
        stats += [
            F.min(src).alias(f"{name}_min"),
            F.max(src).alias(f"{name}_max"),
            F.avg(src).alias(f"{name}_mean"),
            F.stddev_samp(src).alias(f"{name}_sd"),
        ]
    stats += [
        F.sum("n_photo").cast("bigint").alias("photos_sum"),
        F.sum("n_tag").cast("bigint").alias("tags_sum"),
        F.min("created").alias("first_created"),
        F.max("created").alias("last_created"),
        F.count_distinct(distinct_col).alias(distinct_name),
    ]
    return m.groupBy(key).agg(*stats)


def value_counts(df: DataFrame, cols: list[str], name: str = "n") -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))
