"""Words that mark insincere questions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import ingest


def _log_odds(n: Column, of: int) -> Column:
    return F.ln((n + 0.5) / (F.lit(of) - n + 0.5))


def insincere_words(spark: SparkSession, base: str) -> DataFrame:
    """Every word of the training questions with its log odds ratio between insincere and sincere ones.

    A word is a lower-cased run of letters and counts once per question.
    """
    rows = ingest.questions(spark, base).filter("target IS NOT NULL")
    totals = dict(rows.groupBy("target").count().collect())
    words = F.array_distinct(F.transform(F.regexp_extract_all("question_text", F.lit(r"\p{L}+"), F.lit(0)), F.lower))
    counts = rows.select("target", F.explode(words).alias("word")).groupBy("word").agg(
        F.count_if(F.col("target") == 1).alias("n_insincere"), F.count_if(F.col("target") == 0).alias("n_sincere"))
    return counts.withColumn("log_odds", _log_odds(F.col("n_insincere"), totals.get(1, 0)) - _log_odds(F.col("n_sincere"), totals.get(0, 0)))


INSINCERE_WORDS_SQL = r"""WITH dq AS (SELECT DISTINCT ON (qid) * FROM questions),
rows AS (SELECT * FROM dq WHERE target IS NOT NULL),
totals AS (SELECT count(*) FILTER (target = 1) AS n1, count(*) FILTER (target = 0) AS n0 FROM rows),
words AS (SELECT unnest(list_distinct(list_transform(regexp_extract_all(question_text, '\p{L}+'), lambda w: lower(w)))) AS word, target FROM rows),
counts AS (SELECT word, count(*) FILTER (target = 1) AS n_insincere, count(*) FILTER (target = 0) AS n_sincere FROM words GROUP BY word)
SELECT word, n_insincere, n_sincere, ln((n_insincere + 0.5) / (n1 - n_insincere + 0.5)) - ln((n_sincere + 0.5) / (n0 - n_sincere + 0.5)) AS log_odds
FROM counts, totals"""
