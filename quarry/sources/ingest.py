"""Raw tables to clean, typed, one-row-per-key tables.

Raw listings and questions carry exact repeated rows; every job counts
each key once. Deduplicating on the key is a single shuffle on that key,
and the result stays hash-partitioned by it, so later per-key steps
(explode then regroup by the same key) need no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import run_folder
from quarry.sources.tables import read_table

CREATED_FORMAT = "yyyy-MM-dd HH:mm:ss"


def split_marker(label_col: str) -> F.Column:
    return F.when(F.col(label_col).isNotNull(), F.lit("train")).otherwise(F.lit("test"))


def clean_listings(raw: DataFrame) -> DataFrame:
    """One row per listing_id, ``created`` as a zone-less timestamp, and a split marker."""
    return (
        raw.dropDuplicates(["listing_id"])
        .withColumn("created", F.to_timestamp_ntz(F.col("created"), F.lit(CREATED_FORMAT)))
        .withColumn("split", split_marker("interest_level"))
    )


def listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_listings(read_table(spark, base_dir, "listings"))


def clean_questions(raw: DataFrame) -> DataFrame:
    """One row per qid, with a split marker; text is kept exactly as stored."""
    return raw.dropDuplicates(["qid"]).withColumn("split", split_marker("target"))


def questions(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_questions(read_table(spark, base_dir, "questions"))


def write_and_reload(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Write a table to a new folder under the shared folder and read it back.

    Later steps then read the stored table, which also cuts the lineage.
    """
    path = run_folder(df.sparkSession, name)
    df.write.mode("errorifexists").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)
