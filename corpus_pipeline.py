"""A pipeline from raw documents to packed training sequences.

``STAGES`` lists its steps as (name, function). Each function takes
``(spark, docs, base_dir)`` and returns the documents that go on, with all
their columns; the last one returns the training sequences. ``run`` writes the
result of every stage to the shared folder and reads it back for the next, so
a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import contaminated
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.packing import pack_texts
from quarry.llm.secret_scan import without_secrets
from quarry.llm.token_counts import word_tokenizer
from quarry.llm.toxicity import score_toxicity
from quarry.session import run_folder

# Documents that share this much of their word shingles are near copies.
NEAR_COPY_PERCENT = 80


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``rejected``; rows without a doc_id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(
        *[F.col(f"`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return _without(docs, score_toxicity(docs, labels).filter("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies; of rows that share a doc_id, one stays."""
    kept = _without(docs, near_duplicates(docs, NEAR_COPY_PERCENT).filter(~F.col("kept")))
    named = kept.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    return named.union(kept.filter("doc_id IS NULL"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return _without(docs, contaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet")))


def remove_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return without_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_texts(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the training sequences."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
