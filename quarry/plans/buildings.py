"""Buildings of listings that do not name one, from other listings at the same place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.lookup import checked_broadcast
from quarry.sources import ingest

UNKNOWN = "0"


def buildings_at(named: DataFrame, place: list[str], prefix: str) -> DataFrame:
    """Per place: its listings, the most frequent building among them and how many name it.

    Listings are counted per place and building first, so a place with very
    many listings is never gathered.
    """
    counts = named.groupBy(*place, "building_id").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("less"), "building_id"))
    return counts.groupBy(*place).agg(F.sum("n").alias(f"{prefix}_n"), best.alias("best")).select(
        *place, f"{prefix}_n", F.col("best.building_id").alias(f"{prefix}_id"), (-F.col("best.less")).alias(f"{prefix}_top"))


def unknown_buildings(spark: SparkSession, base: str) -> DataFrame:
    """The likely building of each listing without one, by address or else by exact coordinates."""
    listings = ingest.listings(spark, base).select(
        "listing_id", "building_id", "latitude", "longitude",
        F.nullif(F.btrim(F.lower("street_address"), F.lit(" \t\r\n")), F.lit("")).alias("address"))
    named = listings.filter(F.col("building_id") != UNKNOWN)
    by_address = buildings_at(named.filter("address IS NOT NULL"), ["address"], "a")
    by_spot = buildings_at(named.filter("latitude >= 1 AND longitude IS NOT NULL"), ["latitude", "longitude"], "s")
    found = listings.filter(F.col("building_id") == UNKNOWN).join(checked_broadcast(by_address), "address", "left").join(
        checked_broadcast(by_spot), ["latitude", "longitude"], "left")
    address = F.col("a_n").isNotNull()
    pick = lambda name: F.when(address, F.col(f"a_{name}")).otherwise(F.col(f"s_{name}"))
    return found.select(
        "listing_id", F.when(address, "address").when(F.col("s_n").isNotNull(), "coordinates").alias("matched_by"),
        F.coalesce(pick("n"), F.lit(0)).cast("long").alias("n_witnesses"), pick("id").alias("found_id"),
        (pick("top") / pick("n")).alias("share"))


UNKNOWN_BUILDINGS_SQL = r"""WITH l AS (
    SELECT DISTINCT ON (listing_id) listing_id, building_id, latitude, longitude,
           nullif(trim(lower(street_address), E' \t\r\n'), '') AS address FROM listings),
w AS (
    SELECT u.listing_id, 'address' AS matched_by, o.building_id FROM l u JOIN l o USING (address)
    WHERE u.building_id = '0' AND o.building_id <> '0'
    UNION ALL
    SELECT u.listing_id, 'coordinates', o.building_id FROM l u JOIN l o USING (latitude, longitude)
    WHERE u.building_id = '0' AND o.building_id <> '0' AND u.latitude >= 1
      AND NOT EXISTS (SELECT 1 FROM l a WHERE a.address = u.address AND a.building_id <> '0')),
n AS (SELECT listing_id, matched_by, building_id, count(*) AS n FROM w GROUP BY ALL),
c AS (SELECT *, sum(n) OVER (PARTITION BY listing_id) AS total FROM n)
SELECT l.listing_id, c.matched_by, CAST(coalesce(c.total, 0) AS BIGINT) AS n_witnesses, c.building_id AS found_id,
       c.n / c.total AS share
FROM l LEFT JOIN (SELECT DISTINCT ON (listing_id) * FROM c ORDER BY listing_id, n DESC, building_id) c USING (listing_id)
WHERE l.building_id = '0'"""
