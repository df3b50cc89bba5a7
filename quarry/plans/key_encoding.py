"""Target encoding of listings over combinations of key columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.lookup import checked_broadcast
from quarry.operators.rank import rank_in_groups
from quarry.session import checkpoint
from quarry.sources import ingest

KEY_SETS = [["manager_id", "building_id"], ["building_id", "bedrooms"]]
ENCODED = ["high", "medium"]
FOLDS = 5
# Group size at which the group's own share and the overall share weigh the same.
EVEN_SIZE = 5


def encoded_over(listings: DataFrame, keys: list[str], priors: dict[str, float]) -> DataFrame:
    """Encodings of ``listings`` (with ``fold``, null for test rows) over one set of key columns.

    Counts of all folds lie in one row per group, so a training row subtracts
    its own fold from the group's total and each listing meets one row.
    """
    counts = {f"{name}_{fold}": F.count_if((F.col("fold") == fold) & test) for fold in range(1, FOLDS + 1)
              for name, test in [("n", F.lit(True)), *[(c, F.col("interest_level") == c) for c in ENCODED]]}
    groups = listings.filter("fold IS NOT NULL").groupBy(*keys).agg(*[v.alias(k) for k, v in counts.items()])

    def others(name: str) -> Column:
        """Rows of the group in other folds than the listing's own."""
        return reduce(Column.__add__, [F.when(F.col("fold").eqNullSafe(F.lit(fold)), 0).otherwise(F.coalesce(f"{name}_{fold}", F.lit(0)))
                                       for fold in range(1, FOLDS + 1)])

    n = others("n")
    weights = {"sized": 1 / (1 + F.exp(n - F.lit(EVEN_SIZE))), "fixed": F.lit(0.5)}
    values = [F.when(n == 0, F.lit(priors[c])).otherwise((1 - w) * others(c) / n + w * F.lit(priors[c])).alias(f"{c}_{name}")
              for c in ENCODED for name, w in weights.items()]
    return listings.join(checked_broadcast(groups), keys, "left").select("listing_id", F.lit("+".join(keys)).alias("key_set"), "fold", *values)


def target_encode_keys(spark: SparkSession, base: str) -> DataFrame:
    """Shares of the classes high and medium per group of keys, mixed with their overall shares.

    Training rows are encoded from other folds, test rows from all training
    rows. One weight depends on the group's size, the other is one half.
    """
    listings = checkpoint(ingest.listings(spark, base).select("listing_id", "manager_id", "building_id", "bedrooms", "interest_level"))
    labelled = listings.filter("interest_level IS NOT NULL")
    folds = rank_in_groups(labelled, ["interest_level"], ["listing_id"], "place").withColumn(
        "fold", ((F.col("place") - 1) % FOLDS + 1).cast("int")).drop("place")
    rows = checkpoint(folds.unionByName(listings.filter("interest_level IS NULL"), allowMissingColumns=True))
    shares = labelled.agg(*[F.avg((F.col("interest_level") == c).cast("double")).alias(c) for c in ENCODED]).first().asDict()
    return reduce(DataFrame.unionByName, [encoded_over(rows, keys, shares) for keys in KEY_SETS])


def _encoding_sql(keys: list[str]) -> str:
    same = " AND ".join(f"t.{k} = l.{k}" for k in keys)
    values = ", ".join(
        f"CASE WHEN count(t.listing_id) = 0 THEN any_value(p.{c}) ELSE (1 - {w}) * avg(CAST(t.interest_level = '{c}' AS INTEGER)) "
        f"+ {w} * any_value(p.{c}) END AS {c}_{name}"
        for c in ENCODED for name, w in (("sized", "1 / (1 + exp(count(t.listing_id) - 5.0))"), ("fixed", "0.5")))
    return (f"SELECT l.listing_id, '{'+'.join(keys)}' AS key_set, any_value(l.fold) AS fold, {values} FROM folded l CROSS JOIN priors p "
            f"LEFT JOIN folded t ON {same} AND t.fold IS NOT NULL AND t.fold IS DISTINCT FROM l.fold GROUP BY l.listing_id")


TARGET_ENCODE_KEYS_SQL = f"""WITH distinct_listings AS (SELECT DISTINCT ON (listing_id) * FROM listings),
folded AS (SELECT *, CASE WHEN interest_level IS NOT NULL THEN CAST(
    (row_number() OVER (PARTITION BY interest_level ORDER BY listing_id) - 1) % 5 + 1 AS INTEGER) END AS fold FROM distinct_listings),
priors AS (SELECT avg(CAST(interest_level = 'high' AS INTEGER)) AS high, avg(CAST(interest_level = 'medium' AS INTEGER)) AS medium
           FROM distinct_listings WHERE interest_level IS NOT NULL)
{" UNION ALL ".join(_encoding_sql(k) for k in KEY_SETS)}"""
