"""Which rewrite rules are worth keeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.rules import rule_usage
from quarry.sources import ingest
from quarry.sources.tables import read_table


def rewrite_rule_usage(spark: SparkSession, base: str) -> DataFrame:
    """How often each rewrite rule fires on the questions, and whether earlier rules leave it nothing to do."""
    used = rule_usage(ingest.questions(spark, base), "question_text", read_table(spark, base, "rewrite_rules"))
    return used.select("ord", "stage", "pattern", "n_hits", F.col("n_texts").alias("n_questions"), "n_original",
                       ((F.col("n_original") > 0) & (F.col("n_hits") == 0)).alias("shadowed"))
