"""Helpers around Spark ML estimators: feature vectors, balanced weights,
positive-class probabilities, and models saved to and reloaded from the
shared folder.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import run_folder


def assembler(features: list[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="keep")


def with_balanced_weight(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Row weight N / (classes x class size): each class then weighs N / classes in total."""
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    total = sum(counts.values())
    k = len(counts)
    expr = None
    for cls, n in counts.items():
        w = F.lit(total / (k * n))
        expr = F.when(F.col(label) == cls, w) if expr is None else expr.when(F.col(label) == cls, w)
    return df.withColumn(out, expr.otherwise(F.lit(1.0)))


def positive_probability(col: str = "probability") -> Column:
    return F.get(vector_to_array(F.col(col)), 1)


def class_probability(index: int, col: str = "probability") -> Column:
    return F.get(vector_to_array(F.col(col)), index)


def fit_pipeline(stages: list, train: DataFrame) -> PipelineModel:
    return Pipeline(stages=stages).fit(train)


def save_and_reload(model: PipelineModel, name: str, spark) -> tuple[str, PipelineModel]:
    """Save under a new folder in the shared folder and load it back."""
    path = run_folder(spark, name)
    model.write().save(path)
    return path, PipelineModel.load(path)
