"""Class decisions, votes and stand-in class probabilities for three-class labels.

The stand-in scorer is a leave-one-out class share per entity: for a
labelled listing, the class shares among the *other* labelled listings of
the same manager (or building), or the overall shares when there are none.
It needs one aggregate per entity and a join back, so it scales like a
profile, and a row's own label never enters its own score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.lookup import checked_broadcast

CLASSES = ["high", "medium", "low"]


def class_shares(labelled: DataFrame, label: str = "interest_level") -> dict[str, float]:
    """Overall class shares of labelled rows (a three-value result)."""
    row = labelled.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(label) == c).alias(c) for c in CLASSES],
    ).first()
    return {c: (row[c] / row["n"] if row["n"] else None) for c in CLASSES}


def leave_one_out_shares(labelled: DataFrame, key: str, fallback: dict[str, float],
                         label: str = "interest_level", prefix: str = "") -> DataFrame:
    """Add ``{prefix}high/medium/low``: class shares among the other rows with the same key."""
    sums = labelled.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(label) == c).alias(f"_s_{c}") for c in CLASSES],
    )
    out = labelled.join(checked_broadcast(sums), key, "left")
    others = F.col("_n") - 1
    for c in CLASSES:
        own = F.when(F.col(label) == c, 1).otherwise(0)
        out = out.withColumn(
            f"{prefix}{c}",
            F.when(others > 0, (F.col(f"_s_{c}") - own) / others).otherwise(F.lit(fallback[c])),
        )
    return out.drop("_n", *[f"_s_{c}" for c in CLASSES])


def cascade(high, medium, low) -> Column:
    """'low' if low > high, else 'high' if high > medium, else 'medium' (not an argmax)."""
    h, m, lo = (F.col(x) if isinstance(x, str) else x for x in (high, medium, low))
    return F.when(lo > h, "low").when(h > m, "high").otherwise("medium")


def argmax(high, medium, low) -> Column:
    """The class with the largest probability; ties go to low, then medium, then high."""
    h, m, lo = (F.col(x) if isinstance(x, str) else x for x in (high, medium, low))
    return F.when((lo >= m) & (lo >= h), "low").when(m >= h, "medium").otherwise("high")


# Tie-break priority of majority votes: low first, then medium, then high.
VOTE_PRIORITY = {"low": 3, "medium": 2, "high": 1}


def majority(votes: Column) -> tuple[Column, Column]:
    """(winner, its count) of an array of class votes, ties by VOTE_PRIORITY."""
    def equals(c: str):
        return lambda v: v == F.lit(c)

    scored = [
        F.struct(
            F.size(F.filter(votes, equals(c))).alias("n"),
            F.lit(VOTE_PRIORITY[c]).alias("priority"),
            F.lit(c).alias("cls"),
        )
        for c in CLASSES
    ]
    best = F.greatest(*scored)
    return best["cls"], best["n"]
