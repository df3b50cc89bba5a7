"""Default rates of applicants by external score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.encode import to_long
from quarry.operators.isotonic import falling_rates
from quarry.sources.tables import read_table

SCORES = ["ext_source_1", "ext_source_2", "ext_source_3"]


def default_rate_by_score(spark: SparkSession, base: str) -> DataFrame:
    """For each external score, the closest default rates that never rise with the score, in blocks of equal rate."""
    train = read_table(spark, base, "applications").filter("target IN (0, 1)")
    points = to_long(train, ["target"], [(c, F.col(c)) for c in SCORES], "column_name", "score").withColumnRenamed("target", "hit")
    # The fit leaves few blocks per column, so numbering them in one task each is safe.
    block = F.row_number().over(Window.partitionBy("column_name").orderBy("score_from"))
    return falling_rates(points).select(
        "column_name", block.alias("block"), "score_from", "score_to", "n", F.col("hits").alias("n_default"),
        (F.col("hits") / F.col("n")).alias("rate"))
