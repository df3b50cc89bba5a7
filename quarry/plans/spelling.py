"""Spelling rules mined from the questions themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.rank import global_rank
from quarry.operators.spelling import corrections
from quarry.session import run_folder
from quarry.sources import ingest
from quarry.sources.tables import read_table
from quarry.sources.vectors import word_vectors

KNOWN_SET = "alpha"


def letter_words(questions: DataFrame) -> DataFrame:
    """(word, n): lower-cased runs of letters, counted over all questions."""
    words = F.explode(F.regexp_extract_all("question_text", F.lit(r"\p{L}+"), F.lit(0)))
    return questions.select(words.alias("word")).select(F.lower("word").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def spelling_rules_job(spark: SparkSession, base: str) -> DataFrame:
    """Corrections of words that the first embedding set lacks, as rewrite rules.

    The rules are written as a table like ``rewrite_rules`` (ord, stage, pattern,
    replacement), long patterns first; the result adds the words' counts.
    """
    vectors = word_vectors(read_table(spark, base, "vector_lines").filter(F.col("source") == KNOWN_SET))
    found = corrections(letter_words(ingest.questions(spark, base)), vectors.select(F.lower("word").alias("word")))
    ordered = global_rank(found.withColumn("length", F.length("pattern")), [F.desc("length"), "pattern"], "ord").select(
        F.col("ord").cast("int").alias("ord"), "pattern", "replacement", "n", "n_replacement")
    folder = run_folder(spark, "spelling_rules")
    ordered.select("ord", F.lit("misspelling").alias("stage"), "pattern", "replacement").write.parquet(f"{folder}/rewrite_rules.parquet")
    return ordered
