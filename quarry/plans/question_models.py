"""Insincere-question classifiers on mean-pooled word vectors.

A question's features are the mean of the embedding vectors of its
non-pad token ids: ids are exploded, joined to the embedding table on the
id, and averaged per question with ``Summarizer`` (a distributed
aggregate). Questions with no tokens get a zero vector. Positive rows
weigh 12. Every function takes ``(spark, base_dir)``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import uniform_hash
from quarry.operators import models as md
from quarry.operators.stats import exact_auc
from quarry.plans import questions as qs
from quarry.session import checkpoint, run_folder

SEED = 42
POSITIVE_WEIGHT = 12.0
HOLDOUT_SHARE = 0.2
WIDTH = 50


def pooled_features(sequences: DataFrame, matrix: DataFrame, width: int = WIDTH) -> DataFrame:
    """(qid, target, features): mean vector of each question's non-pad ids, zeros when none."""
    tokens = sequences.select("qid", F.explode("ids").alias("id")).filter(F.col("id") != 0)
    vectors = matrix.select("id", array_to_vector(F.col("vector").cast("array<double>")).alias("v"))
    pooled = tokens.join(vectors, "id").groupBy("qid").agg(Summarizer.mean(F.col("v")).alias("pooled"))
    zeros = array_to_vector(F.array_repeat(F.lit(0.0), width))
    return sequences.select("qid", "target").join(pooled, "qid", "left") \
        .select("qid", "target", F.coalesce(F.col("pooled"), zeros).alias("features"))


def weighted(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col("target").cast("double")) \
        .withColumn("weight", F.when(F.col("target") == 1, F.lit(POSITIVE_WEIGHT)).otherwise(F.lit(1.0)))


def text_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Class-weighted logistic model on pooled vectors; test questions scored."""
    seqs, index = qs.sequences(spark, base)
    words = qs.vectors(spark, base).filter(F.col("source") == qs.INDEX_SET)
    matrix = qs.embedding_table(index, words, WIDTH)
    feats = checkpoint(pooled_features(seqs, matrix))
    train = weighted(feats.filter(F.col("target").isNotNull()))
    model = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=100).fit(train)
    return model.transform(feats.filter(F.col("target").isNull())) \
        .select("qid", md.positive_probability().alias("p"))


def question_classifier_job(spark: SparkSession, base: str, regs: tuple = (0.0, 0.01, 0.1)) -> DataFrame:
    """Tokens to ids to pooled embeddings; the regularisation with the best holdout AUC is kept,
    saved and used to score test questions. The embedding matrix is written too."""
    seqs, index = qs.sequences(spark, base)
    words = qs.vectors(spark, base).filter(F.col("source") == qs.INDEX_SET)
    folder = run_folder(spark, "question_classifier")
    qs.embedding_table(index, words, WIDTH).write.parquet(f"{folder}/embedding_matrix")
    matrix = spark.read.parquet(f"{folder}/embedding_matrix")
    feats = checkpoint(pooled_features(seqs, matrix))
    labelled = weighted(feats.filter(F.col("target").isNotNull())) \
        .withColumn("valid", uniform_hash("qid", SEED) < HOLDOUT_SHARE)
    best = None
    for reg in regs:
        model = Pipeline(stages=[LogisticRegression(weightCol="weight", regParam=reg, maxIter=100)]) \
            .fit(labelled.filter(~F.col("valid")))
        held = model.transform(labelled.filter("valid")).select(
            F.lit(1).alias("g"), "label", md.positive_probability().alias("p"))
        auc = exact_auc(held, ["g"], "p", "label").first()["auc"]
        if best is None or (auc is not None and (best[0] is None or auc > best[0])):
            best = (auc, reg, model)
    best[2].write().save(f"{folder}/model")
    return best[2].transform(feats.filter(F.col("target").isNull())).select("qid", md.positive_probability().alias("p"))
