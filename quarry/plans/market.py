"""Rental-market jobs: what comparable listings cost, what a manager had posted before, what amenities are worth.

Every function takes ``(spark, base_dir)`` and counts a repeated listing once.
Each ``*_SQL`` constant states the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.history import earlier_totals
from quarry.operators.nearest import nearest_points
from quarry.operators.rank import rank_in_groups
from quarry.plans.listings import synonym_multi_hot
from quarry.session import checkpoint
from quarry.sources import ingest

COMPARED = 10
# Map units per degree; steps north and east are weighted 4 to 3, since a degree of longitude is shorter here.
UNITS, NORTH, EAST = 10_000, 4, 3
WEEK = 168 * 3600

_DISTINCT = "distinct_listings AS (SELECT DISTINCT ON (listing_id) * FROM listings)"


def _middle(values: Column) -> Column:
    """Median of an array of numbers, the mean of the two middle ones for an even count; null if empty."""
    ordered = F.array_sort(values)
    return (F.get(ordered, F.floor((F.size(values) - 1) / 2).cast("int")) + F.get(ordered, F.floor(F.size(values) / 2).cast("int"))) / 2


def place_medians(found: DataFrame) -> DataFrame:
    """Number and median rent of the nearest others, for the listings of each place, from its ``COMPARED + 1`` nearest ones.

    ``medians`` has an entry for each listing of the place that is among the
    nearest, as it does not count itself; the last entry, without an id, holds
    for all further listings of a crowded place.
    """
    def median(others: Column, listing_id: Column) -> Column:
        nearest = F.slice(others, 1, COMPARED)
        return F.struct(listing_id.alias("id"), F.size(nearest).alias("n"), _middle(nearest["value"]).alias("price"))

    own = F.transform(F.filter("found", lambda p: p["distance"] == 0),
                      lambda p: median(F.filter("found", lambda q: q["id"] != p["id"]), p["id"]))
    return found.select("group", "x", "y", F.array_append(own, median(F.col("found"), F.lit(None).cast("long"))).alias("medians"))


def comparable_rents(spark: SparkSession, base: str) -> DataFrame:
    """Each listing's rent against the median rent of the ten nearest others with as many bedrooms.

    Ties in distance go to the smaller listing_id; listings with bad coordinates take no part.
    """
    listings = ingest.listings(spark, base).filter(F.col("latitude") >= 1).select(
        F.col("bedrooms").alias("group"), (F.round(F.col("latitude") * UNITS).cast("long") * NORTH).alias("x"),
        (F.round(F.col("longitude") * UNITS).cast("long") * EAST).alias("y"), F.col("listing_id").alias("id"), F.col("price").alias("value"))
    listings = checkpoint(listings)
    medians = place_medians(nearest_points(listings, COMPARED + 1))
    median = F.get(F.filter("medians", lambda m: m["id"].isNull() | (m["id"] == F.col("id"))), F.lit(0))
    return listings.join(medians, ["group", "x", "y"]).withColumn("median", median).select(
        F.col("id").alias("listing_id"), F.col("median.n").alias("n_neighbours"), F.col("median.price").alias("median_price"),
        F.when(F.col("median.price") != 0, F.col("value") / F.col("median.price")).alias("ratio"))


COMPARABLE_RENTS_SQL = f"""WITH {_DISTINCT},
places AS (SELECT listing_id, bedrooms, price, CAST(round(latitude * 10000) AS BIGINT) AS a,
                  CAST(round(longitude * 10000) AS BIGINT) AS b FROM distinct_listings WHERE latitude >= 1),
pairs AS (SELECT p.listing_id, q.price, row_number() OVER (PARTITION BY p.listing_id
              ORDER BY 16 * (p.a - q.a) * (p.a - q.a) + 9 * (p.b - q.b) * (p.b - q.b), q.listing_id) AS place
          FROM places p JOIN places q ON p.bedrooms = q.bedrooms AND p.listing_id <> q.listing_id)
SELECT p.listing_id, CAST(count(q.price) AS INTEGER) AS n_neighbours, median(q.price) AS median_price,
       any_value(p.price) / nullif(median(q.price), 0) AS ratio
FROM places p LEFT JOIN pairs q ON p.listing_id = q.listing_id AND q.place <= 10 GROUP BY p.listing_id"""


def activity_before(listings: DataFrame) -> DataFrame:
    """What each listing's manager had posted before it, from (listing_id, manager_id, bedrooms, price, created).

    ``created`` is a timestamp without zone. Every posting is one event when it
    appears and another a week later when it leaves the weekly window, so all
    counts are totals over earlier events; they are carried from one time range
    to the next, and a manager with very many listings is spread over tasks.
    Prices are added as decimals, so nothing is left over when they leave.
    """
    rows = listings.select("listing_id", "manager_id", "bedrooms", "price", F.timestamp_diff(
        "SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("created")).alias("at"))
    posted = rows.groupBy("manager_id", "at").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast("decimal(28,6)")).alias("price"))
    appears = posted.select("manager_id", "at", "n", F.col("n").alias("n_week"), F.col("price").alias("price_week"), F.col("at").alias("last_at"))
    leaves = posted.select("manager_id", (F.col("at") + WEEK).alias("at"), (-F.col("n")).alias("n_week"), (-F.col("price")).alias("price_week"))
    events = appears.unionByName(leaves, allowMissingColumns=True).groupBy("manager_id", "at").agg(
        *[F.sum(c).alias(c) for c in ("n", "n_week", "price_week")], F.max("last_at").alias("last_at"),
        F.max("last_at").isNotNull().alias("posted"))
    totals = earlier_totals(events, ["manager_id"], "at", ["n", "n_week", "price_week"], ["last_at"]).filter("posted")
    same_size = rows.groupBy("manager_id", "bedrooms", "at").agg(F.max_by("price", "listing_id").alias("price")).select(
        "manager_id", "bedrooms", "at", F.struct("at", "price").alias("last"))
    last = earlier_totals(same_size, ["manager_id", "bedrooms"], "at", latest=["last"])
    return rows.drop("price").join(totals, ["manager_id", "at"]).join(last, ["manager_id", "bedrooms", "at"]).select(
        "listing_id", F.col("n").cast("long").alias("n_before"), F.col("n_week").cast("long").alias("n_7d"),
        F.when(F.col("n_week") > 0, F.col("price_week").cast("double") / F.col("n_week")).alias("price_mean_7d"),
        ((F.col("at") - F.col("last_at")) / 3600).alias("hours_since_last"), F.col("last.price").alias("last_price"))


def manager_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per listing: earlier listings of its manager, those of the last week and their mean price, hours
    since the latest one, and the price of the latest one with as many bedrooms. No later listing counts."""
    return activity_before(ingest.listings(spark, base))


MANAGER_ACTIVITY_SQL = f"""WITH {_DISTINCT},
timed AS (SELECT * REPLACE (strptime(created, '%Y-%m-%d %H:%M:%S') AS created) FROM distinct_listings)
SELECT listing_id, count(*) OVER before AS n_before, count(*) OVER week AS n_7d, avg(price) OVER week AS price_mean_7d,
       date_diff('second', max(created) OVER before, created) / 3600.0 AS hours_since_last,
       (max({{'created': created, 'id': listing_id, 'price': price}}) OVER same_size).price AS last_price
FROM timed WINDOW
    before AS (PARTITION BY manager_id ORDER BY created RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING),
    week AS (PARTITION BY manager_id ORDER BY created RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING),
    same_size AS (PARTITION BY manager_id, bedrooms ORDER BY created RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)"""


def amenity_effect(spark: SparkSession, base: str) -> DataFrame:
    """Rent and interest of listings with and without each amenity, per number of bedrooms.

    Listings are ranked by price once per number of bedrooms. The listings
    without an amenity are those ranks that its own listings leave free, so
    their median is found by counting, and no listing is repeated for the
    amenities it lacks.
    """
    high, labelled = (F.col("interest_level") == "high").cast("long"), F.col("interest_level").isNotNull().cast("long")
    listings = ingest.listings(spark, base).select("listing_id", "bedrooms", "price", F.coalesce(high, F.lit(0)).alias("high"), labelled.alias("labelled"))
    ranked = checkpoint(rank_in_groups(listings, ["bedrooms"], ["price", "listing_id"], "place", size_col="n_all"))
    everyone = ranked.groupBy("bedrooms").agg(F.sum("high").alias("all_high"), F.sum("labelled").alias("all_labelled"))
    named = synonym_multi_hot(spark, base).select("listing_id", F.explode("names").alias("amenity"))
    having = rank_in_groups(named.join(ranked, "listing_id"), ["amenity", "bedrooms"], ["place"], "k", size_col="n_with")
    n_without = F.col("n_all") - F.col("n_with")
    # Free ranks below the k-th rank taken; the free rank with number r follows all taken ones with fewer below them.
    free_below = F.col("place") - F.col("k")

    def middles(n: Column) -> list[Column]:
        return [F.floor((n + 1) / 2), F.floor(n / 2) + 1]

    found = having.groupBy("amenity", "bedrooms", "n_with", "n_all").agg(
        F.avg(F.when(F.col("k") == middles(F.col("n_with"))[0], F.col("price"))).alias("low"),
        F.avg(F.when(F.col("k") == middles(F.col("n_with"))[1], F.col("price"))).alias("high_price"),
        *[F.count_if(free_below < r).alias(f"skip_{i}") for i, r in enumerate(middles(n_without))],
        F.sum("high").alias("high"), F.sum("labelled").alias("labelled"))
    places = F.explode(F.array(*[r + F.col(f"skip_{i}") for i, r in enumerate(middles(n_without))])).alias("place")
    without = found.filter(n_without > 0).select("amenity", "bedrooms", places).join(
        ranked.select("bedrooms", "place", "price"), ["bedrooms", "place"]).groupBy("amenity", "bedrooms").agg(F.avg("price").alias("price_without"))
    rest_high, rest_labelled = F.col("all_high") - F.col("high"), F.col("all_labelled") - F.col("labelled")
    return found.join(without, ["amenity", "bedrooms"], "left").join(everyone, "bedrooms").select(
        "amenity", "bedrooms", "n_with", n_without.alias("n_without"), ((F.col("low") + F.col("high_price")) / 2).alias("price_with"),
        "price_without", F.when(F.col("labelled") > 0, F.col("high") / F.col("labelled")).alias("high_with"),
        F.when(rest_labelled > 0, rest_high / rest_labelled).alias("high_without"))


AMENITY_EFFECT_SQL = f"""WITH {_DISTINCT},
tags AS (SELECT listing_id, unnest(features) AS tag FROM distinct_listings),
named AS (SELECT DISTINCT t.listing_id, s.updated_name AS amenity FROM tags t JOIN tag_synonyms s ON lower(t.tag) = lower(s.feature)),
kinds AS (SELECT DISTINCT amenity, bedrooms FROM named JOIN distinct_listings USING (listing_id)),
every AS (SELECT k.amenity, k.bedrooms, l.price, l.interest_level, n.listing_id IS NOT NULL AS has
          FROM kinds k JOIN distinct_listings l USING (bedrooms)
          LEFT JOIN named n ON n.listing_id = l.listing_id AND n.amenity = k.amenity)
SELECT amenity, bedrooms, count(*) FILTER (has) AS n_with, count(*) FILTER (NOT has) AS n_without,
       median(price) FILTER (has) AS price_with, median(price) FILTER (NOT has) AS price_without,
       avg(CAST(interest_level = 'high' AS INTEGER)) FILTER (has) AS high_with,
       avg(CAST(interest_level = 'high' AS INTEGER)) FILTER (NOT has) AS high_without
FROM every GROUP BY amenity, bedrooms"""
