"""A model of listing interest tested the way it would be used: on listings that come later."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import models as md
from quarry.operators.decisions import CLASSES, argmax
from quarry.operators.rank import global_rank
from quarry.plans.listing_models import CLASS_INDEX, SEED, ratio_count_features
from quarry.session import checkpoint
from quarry.sources import ingest

BLOCKS = 5
LEAST_P = 1e-15


def in_blocks(rows: DataFrame, order: list[str], blocks: int) -> tuple[DataFrame, list[int]]:
    """Add ``block`` (1 to ``blocks``): consecutive rows, sizes differing by at most one, larger blocks first."""
    ranked = global_rank(rows, order, "_rank")
    size, larger = divmod(ranked.count(), blocks)
    place = F.col("_rank") - 1
    block = F.when(place < larger * (size + 1), F.floor(place / (size + 1))).otherwise(
        larger + F.floor((place - larger * (size + 1)) / max(size, 1)))
    return ranked.withColumn("block", (block + 1).cast("int")).drop("_rank"), [size + (b < larger) for b in range(blocks)]


def mean_log_loss(p_true) -> F.Column:
    return F.avg(-F.log(F.least(F.greatest(p_true, F.lit(LEAST_P)), F.lit(1 - LEAST_P))))


def interest_backtest_job(spark: SparkSession, base: str, trees: int = 100, depth: int = 6) -> DataFrame:
    """Fit a forest on all earlier listings for each later fifth, score that fifth, and compare.

    Labelled listings are cut by creation time. Features come from the listing
    alone, so no label reaches them. The scored listings are written with their
    block, the three probabilities and the class shares of the earlier blocks.
    The result has one row per scored block: log loss of the model and of those
    constant shares, and accuracy. Blocks without listings have no row.
    """
    labelled = ingest.listings(spark, base).filter(F.col("interest_level").isin(CLASSES))
    frame, cols = ratio_count_features(labelled)
    for name in ("latitude", "longitude"):
        frame, cols = frame.withColumn(f"x_{name}", F.coalesce(name, F.lit(-1.0))), [*cols, f"x_{name}"]
    label = reduce(lambda e, c: e.when(F.col("interest_level") == c, CLASS_INDEX[c]), CLASSES, F.when(F.lit(False), 0.0))
    rows, sizes = in_blocks(frame.select("listing_id", "created", "interest_level", label.alias("label"), *cols),
                            ["created", "listing_id"], BLOCKS)
    rows = checkpoint(md.assembler(cols).transform(rows).select("listing_id", "interest_level", "label", "block", "features"))
    counts = {(r["block"], r["interest_level"]): r["count"] for r in rows.groupBy("block", "interest_level").count().collect()}
    scored = []
    for block in range(2, BLOCKS + 1):
        if not sizes[block - 1]:
            continue
        fitted = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=SEED).fit(rows.filter(F.col("block") < block))
        n_train = sum(sizes[:block - 1])
        shares = [F.lit(sum(counts.get((b, c), 0) for b in range(1, block)) / n_train).alias(f"prior_{c}") for c in CLASSES]
        scored.append(fitted.transform(rows.filter(F.col("block") == block)).select(
            "listing_id", "block", "interest_level", F.lit(n_train).cast("long").alias("n_train"),
            *[F.coalesce(md.class_probability(int(CLASS_INDEX[c])), F.lit(0.0)).alias(c) for c in CLASSES], *shares))
    if not scored:
        return spark.createDataFrame([], "block int, n_train long, n_test long, log_loss double, prior_loss double, accuracy double")
    stored = ingest.write_and_reload(reduce(DataFrame.union, scored), "interest_backtest")
    own = lambda prefix: reduce(lambda e, c: e.when(F.col("interest_level") == c, F.col(prefix + c)), CLASSES, F.when(F.lit(False), 0.0))
    return stored.groupBy("block", "n_train").agg(
        F.count(F.lit(1)).alias("n_test"), mean_log_loss(own("")).alias("log_loss"), mean_log_loss(own("prior_")).alias("prior_loss"),
        F.avg((argmax(*CLASSES) == F.col("interest_level")).cast("double")).alias("accuracy"))
