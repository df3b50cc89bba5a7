"""Rental-listing jobs: ingest, repair, portfolio profiles, tag features,
categorical codes, target encodings and stand-in class decisions.

Every function here takes ``(spark, base_dir)``, reads the raw tables below
``base_dir`` and returns a DataFrame. Listings repeat exactly in the raw
table; each job counts a listing once. Each ``*_SQL`` constant states the
same result in DuckDB SQL over tables registered under their own names.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import (finite_or, list_size, safe_div, space_piece_count_dropping_final,
                                      uniform_hash)
from quarry.operators.decisions import (CLASSES, argmax, cascade, class_shares, leave_one_out_shares,
                                        majority)
from quarry.operators.lookup import checked_broadcast
from quarry.operators.profile import entity_profile
from quarry.operators.rank import global_rank, rank_in_groups
from quarry.sources import ingest
from quarry.sources.tables import read_table

SEED = 42
GEOCODER_SUFFIX = ", New York"
PRICE_CAP = 90000.0
PRICE_EXCLUDED = 13200.0

# A listing table counted once per key, with parsed time, as DuckDB SQL.
_DISTINCT = """distinct_listings AS (
    SELECT DISTINCT ON (listing_id) * REPLACE (strptime(created, '%Y-%m-%d %H:%M:%S') AS created)
    FROM listings)"""


def _distinct(spark: SparkSession, base: str) -> DataFrame:
    return ingest.listings(spark, base)


def _reused(spark: SparkSession, base: str, cols: list[str], labelled_only: bool = False) -> DataFrame:
    """Deduplicated listings, pruned to ``cols`` and persisted, for jobs that read them in several
    branches (a profile and the rows it joins back to). Without this each branch would repeat the
    deduplicating shuffle, since pruning makes the branches' plans differ."""
    rows = _distinct(spark, base)
    if labelled_only:
        rows = rows.filter(F.col("interest_level").isNotNull())
    return rows.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    return _distinct(spark, base).filter(F.col("interest_level").isNotNull())


# ---------------------------------------------------------------------------
# Ingest and coordinates
# ---------------------------------------------------------------------------

LISTING_COLUMNS = ["listing_id", "manager_id", "building_id", "bathrooms", "bedrooms", "price", "created",
                   "description", "display_address", "street_address", "latitude", "longitude",
                   "features", "photos", "interest_level", "split"]


def listings_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Raw listings to the clean listing table, written under the shared folder."""
    clean = ingest.listings(spark, base).select(*LISTING_COLUMNS)
    return ingest.write_and_reload(clean, "listings_clean")


LISTINGS_INGEST_SQL = f"""WITH {_DISTINCT}
SELECT listing_id, manager_id, building_id, bathrooms, bedrooms, price, created, description,
       display_address, street_address, latitude, longitude, features, photos, interest_level,
       CASE WHEN interest_level IS NOT NULL THEN 'train' ELSE 'test' END AS split
FROM distinct_listings"""


def bad_coordinate_report(spark: SparkSession, base: str, limit: int = 100) -> DataFrame:
    """Up to ``limit`` listings with latitude below 1 and the address a geocoder would get."""
    raw = read_table(spark, base, "listings").filter(F.col("latitude") < 1)
    picked = (
        raw.select("listing_id", "latitude", "longitude", "street_address", "display_address")
        .dropDuplicates(["listing_id"])
        .orderBy("listing_id")
        .limit(limit)
    )
    # At most ``limit`` rows remain, so a global window here is bounded.
    return picked.select(
        F.row_number().over(Window.orderBy("listing_id")).cast("int").alias("rank"),
        "listing_id", "latitude", "longitude", "street_address", "display_address",
        F.concat(F.col("street_address"), F.lit(GEOCODER_SUFFIX)).alias("full_address"),
    )


BAD_COORDINATE_REPORT_SQL = f"""WITH {_DISTINCT}
SELECT CAST(row_number() OVER (ORDER BY listing_id) AS INTEGER) AS rank, listing_id, latitude, longitude,
       street_address, display_address, street_address || ', New York' AS full_address
FROM distinct_listings WHERE latitude < 1 ORDER BY listing_id LIMIT 100"""


def geocoder_answers(geo: DataFrame) -> DataFrame:
    """One usable answer per address: status OK with both coordinates, smallest (lat, long)."""
    ok = geo.filter((F.col("status") == "OK") & F.col("lat").isNotNull() & F.col("long").isNotNull())
    best = ok.groupBy("address").agg(F.min(F.struct("lat", "long")).alias("best"))
    return best.select("address", F.col("best.lat").alias("geo_lat"), F.col("best.long").alias("geo_long"))


def repair_listing_coordinates(listings: DataFrame, geo: DataFrame) -> DataFrame:
    """Replace coordinates of listings with latitude < 1 by geocoder answers; drop those still at 0.

    One pass: rows that need no repair get a join key that no address can
    equal (a NUL character and their own id), so they pass through the
    left join unmatched and spread evenly instead of piling up under one
    NULL key. Adaptive execution broadcasts the answers when they are small.
    """
    needs = F.col("latitude") < 1
    key = F.when(needs, F.concat(F.col("street_address"), F.lit(GEOCODER_SUFFIX))) \
        .otherwise(F.concat(F.lit("\u0000"), F.col("listing_id").cast("string")))
    joined = listings.withColumn("address", key).join(geocoder_answers(geo), "address", "left")
    repaired = F.coalesce(needs, F.lit(False)) & F.col("geo_lat").isNotNull()
    out = joined.withColumn("repaired", repaired) \
        .withColumn("latitude", F.when(F.col("repaired"), F.col("geo_lat")).otherwise(F.col("latitude"))) \
        .withColumn("longitude", F.when(F.col("repaired"), F.col("geo_long")).otherwise(F.col("longitude"))) \
        .drop("address", "geo_lat", "geo_long")
    return out.filter(F.col("latitude").isNull() | (F.col("latitude") != 0))


def repair_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Listings after coordinate repair: (listing_id, latitude, longitude, repaired), listings still at latitude 0 dropped."""
    listings = _distinct(spark, base).select("listing_id", "latitude", "longitude", "street_address")
    geo = read_table(spark, base, "geo_lookup")
    return repair_listing_coordinates(listings, geo).select("listing_id", "latitude", "longitude", "repaired")


REPAIR_COORDINATES_SQL = f"""WITH {_DISTINCT},
answers AS (
    SELECT address, min(struct_pack(lat := lat, long := long)) AS best FROM geo_lookup
    WHERE status = 'OK' AND lat IS NOT NULL AND long IS NOT NULL GROUP BY address),
fixed AS (
    SELECT l.listing_id,
           CASE WHEN l.latitude < 1 AND a.best IS NOT NULL THEN a.best.lat ELSE l.latitude END AS latitude,
           CASE WHEN l.latitude < 1 AND a.best IS NOT NULL THEN a.best.long ELSE l.longitude END AS longitude,
           (l.latitude < 1 AND a.best IS NOT NULL) AS repaired
    FROM distinct_listings l LEFT JOIN answers a ON a.address = l.street_address || ', New York')
SELECT * FROM fixed WHERE latitude IS NULL OR latitude <> 0"""


def duplicate_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Coordinate pairs shared by two or more distinct listings, with their count."""
    listings = _distinct(spark, base).select("listing_id", "latitude", "longitude")
    return (
        listings.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
    )


DUPLICATE_COORDINATES_SQL = f"""WITH {_DISTINCT}
SELECT latitude, longitude, count(*) AS n FROM distinct_listings
GROUP BY latitude, longitude HAVING count(*) >= 2"""


# ---------------------------------------------------------------------------
# Profiles and per-listing features
# ---------------------------------------------------------------------------

def manager_profile(spark: SparkSession, base: str) -> DataFrame:
    """Portfolio statistics per manager over all distinct listings (prices, rooms, photos, tags, dates, buildings)."""
    return entity_profile(_distinct(spark, base), "manager_id", "building_id", "n_buildings")


def building_profile(spark: SparkSession, base: str) -> DataFrame:
    """Portfolio statistics per building over all distinct listings, with the number of distinct managers."""
    return entity_profile(_distinct(spark, base), "building_id", "manager_id", "n_managers")


def _profile_sql(key: str, other: str, name: str) -> str:
    return f"""WITH {_DISTINCT},
m AS (SELECT *, bedrooms + bathrooms AS rooms, len(photos) AS n_photo, len(features) AS n_tag
      FROM distinct_listings)
SELECT {key}, count(*) AS n,
  min(price) AS price_min, max(price) AS price_max, avg(price) AS price_mean, stddev_samp(price) AS price_sd,
  min(rooms) AS rooms_min, max(rooms) AS rooms_max, avg(rooms) AS rooms_mean, stddev_samp(rooms) AS rooms_sd,
  CAST(min(n_photo) AS INTEGER) AS photos_min, CAST(max(n_photo) AS INTEGER) AS photos_max,
  avg(n_photo) AS photos_mean, stddev_samp(n_photo) AS photos_sd,
  CAST(min(n_tag) AS INTEGER) AS tags_min, CAST(max(n_tag) AS INTEGER) AS tags_max,
  avg(n_tag) AS tags_mean, stddev_samp(n_tag) AS tags_sd,
  CAST(sum(n_photo) AS BIGINT) AS photos_sum, CAST(sum(n_tag) AS BIGINT) AS tags_sum,
  min(created) AS first_created, max(created) AS last_created, count(DISTINCT {other}) AS {name}
FROM m GROUP BY {key}"""


MANAGER_PROFILE_SQL = _profile_sql("manager_id", "building_id", "n_buildings")
BUILDING_PROFILE_SQL = _profile_sql("building_id", "manager_id", "n_managers")


def price_filter(df: DataFrame) -> DataFrame:
    """Drop price outliers: keep price <= 90000 and price <> 13200."""
    return df.filter((F.col("price") <= PRICE_CAP) & (F.col("price") != PRICE_EXCLUDED))


def listing_features(listings: DataFrame) -> DataFrame:
    """Room and price ratios and list/word counts for each listing row."""
    rooms = F.col("bedrooms") + F.col("bathrooms")
    return listings.select(
        "*",
        rooms.alias("rooms"),
        safe_div(rooms, "price").alias("cost"),
        safe_div("price", "bedrooms").alias("price_per_bed"),
        safe_div("price", "bathrooms").alias("price_per_bath"),
        list_size("photos").alias("n_photos"),
        list_size("features").alias("n_tags"),
        space_piece_count_dropping_final("description").alias("n_words"),
    )


def price_profile(listings: DataFrame, key: str, prefix: str) -> DataFrame:
    return listings.groupBy(key).agg(
        F.count(F.lit(1)).alias(f"{prefix}_n"),
        F.avg("price").alias(f"{prefix}_price_mean"),
        F.stddev_samp("price").alias(f"{prefix}_price_sd"),
    )


def listing_profile_features(spark: SparkSession, base: str) -> DataFrame:
    """Per-listing ratios and counts plus its manager's and building's price profile.

    Profiles are computed over all listings, then the price filter keeps
    the output rows. Profiles are stored and joined back by key, so the rows of
    one very frequent key can be split over several tasks.
    """
    listings = _reused(spark, base, [
        "listing_id", "manager_id", "building_id", "bedrooms", "bathrooms", "price",
        "photos", "features", "description"])
    feats = listing_features(price_filter(listings))
    joined = (
        feats.join(checked_broadcast(price_profile(listings, "manager_id", "mgr")), "manager_id", "left")
        .join(checked_broadcast(price_profile(listings, "building_id", "bld")), "building_id", "left")
    )
    return joined.select(
        "listing_id", "rooms", "cost", "price_per_bed", "price_per_bath", "n_photos", "n_tags", "n_words",
        "mgr_n", "mgr_price_mean", "mgr_price_sd", "bld_n", "bld_price_mean", "bld_price_sd")


LISTING_PROFILE_FEATURES_SQL = f"""WITH {_DISTINCT},
mgr AS (SELECT manager_id, count(*) AS mgr_n, avg(price) AS mgr_price_mean, stddev_samp(price) AS mgr_price_sd
        FROM distinct_listings GROUP BY manager_id),
bld AS (SELECT building_id, count(*) AS bld_n, avg(price) AS bld_price_mean, stddev_samp(price) AS bld_price_sd
        FROM distinct_listings GROUP BY building_id)
SELECT l.listing_id, l.bedrooms + l.bathrooms AS rooms,
  CASE WHEN l.price = 0 THEN NULL ELSE (l.bedrooms + l.bathrooms) / l.price END AS cost,
  CASE WHEN l.bedrooms = 0 THEN NULL ELSE l.price / l.bedrooms END AS price_per_bed,
  CASE WHEN l.bathrooms = 0 THEN NULL ELSE l.price / l.bathrooms END AS price_per_bath,
  CAST(len(l.photos) AS INTEGER) AS n_photos, CAST(len(l.features) AS INTEGER) AS n_tags,
  CAST(len(string_split(l.description, ' '))
       - CASE WHEN l.description = '' OR suffix(l.description, ' ') THEN 1 ELSE 0 END AS INTEGER) AS n_words,
  mgr_n, mgr_price_mean, mgr_price_sd, bld_n, bld_price_mean, bld_price_sd
FROM distinct_listings l JOIN mgr USING (manager_id) JOIN bld USING (building_id)
WHERE l.price <= 90000 AND l.price <> 13200"""


def guarded_ratios(listings: DataFrame) -> DataFrame:
    """Ratios that are -1 where not finite, bed-bath sum and difference, description length."""
    beds, baths, price = F.col("bedrooms").cast("double"), F.col("bathrooms"), F.col("price")
    rooms = beds + baths
    return listings.select(
        "listing_id",
        finite_or(safe_div(price, beds)).alias("price_per_bed"),
        finite_or(safe_div(price, baths)).alias("price_per_bath"),
        finite_or(safe_div(price, rooms)).alias("price_per_room"),
        finite_or(safe_div(beds, baths)).alias("beds_per_bath"),
        finite_or(safe_div(beds, rooms)).alias("bed_share"),
        rooms.alias("bed_bath_sum"),
        (beds - baths).alias("bed_bath_diff"),
        F.length("description").alias("n_chars"),
    )


def safe_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Price and room ratios per distinct listing with -1 for undefined ratios, plus sums, differences and text length."""
    return guarded_ratios(
        _distinct(spark, base).select("listing_id", "bedrooms", "bathrooms", "price", "description"))


SAFE_RATIOS_SQL = f"""WITH {_DISTINCT},
r AS (SELECT listing_id, price, CAST(bedrooms AS DOUBLE) AS beds, bathrooms AS baths,
             bedrooms + bathrooms AS rooms, description FROM distinct_listings)
SELECT listing_id,
  CASE WHEN beds = 0 THEN -1 ELSE price / beds END AS price_per_bed,
  CASE WHEN baths = 0 THEN -1 ELSE price / baths END AS price_per_bath,
  CASE WHEN rooms = 0 THEN -1 ELSE price / rooms END AS price_per_room,
  CASE WHEN baths = 0 THEN -1 ELSE beds / baths END AS beds_per_bath,
  CASE WHEN rooms = 0 THEN -1 ELSE beds / rooms END AS bed_share,
  rooms AS bed_bath_sum, beds - baths AS bed_bath_diff, CAST(length(description) AS INTEGER) AS n_chars
FROM r"""


# ---------------------------------------------------------------------------
# Class summaries
# ---------------------------------------------------------------------------

def interest_class_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per interest class of labelled listings: count and the price and bedroom ranges."""
    return _labelled(spark, base).groupBy("interest_level").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("price").alias("price_min"), F.max("price").alias("price_max"),
        F.min("bedrooms").alias("bedrooms_min"), F.max("bedrooms").alias("bedrooms_max"),
    )


INTEREST_CLASS_SUMMARY_SQL = f"""WITH {_DISTINCT}
SELECT interest_level, count(*) AS n, min(price) AS price_min, max(price) AS price_max,
       min(bedrooms) AS bedrooms_min, max(bedrooms) AS bedrooms_max
FROM distinct_listings WHERE interest_level IS NOT NULL GROUP BY interest_level"""


def top_prices_by_class(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k highest prices per class.

    ``row_number() <= k`` over a class window lets Spark insert a partial
    per-partition top-k before the shuffle, so only k rows per class and
    map task move, however large the classes are.
    """
    labelled = _labelled(spark, base).select("listing_id", "interest_level", "price")
    w = Window.partitionBy("interest_level").orderBy(F.col("price").desc(), F.col("listing_id").asc())
    return (
        labelled.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("interest_level", "rank", "listing_id", "price")
    )


TOP_PRICES_BY_CLASS_SQL = f"""WITH {_DISTINCT},
r AS (SELECT interest_level, listing_id, price,
             row_number() OVER (PARTITION BY interest_level ORDER BY price DESC, listing_id) AS rank
      FROM distinct_listings WHERE interest_level IS NOT NULL)
SELECT interest_level, CAST(rank AS INTEGER) AS rank, listing_id, price FROM r WHERE rank <= 10"""


def class_priors(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct listing with the class shares of the labelled listings."""
    listings = _reused(spark, base, ["listing_id", "interest_level"])
    shares = class_shares(listings.filter(F.col("interest_level").isNotNull()))
    return listings.select("listing_id", *[F.lit(shares[c]).cast("double").alias(f"prior_{c}") for c in CLASSES])


CLASS_PRIORS_SQL = f"""WITH {_DISTINCT},
p AS (SELECT avg(CASE WHEN interest_level = 'high' THEN 1.0 ELSE 0 END) AS prior_high,
             avg(CASE WHEN interest_level = 'medium' THEN 1.0 ELSE 0 END) AS prior_medium,
             avg(CASE WHEN interest_level = 'low' THEN 1.0 ELSE 0 END) AS prior_low
      FROM distinct_listings WHERE interest_level IS NOT NULL)
SELECT listing_id, prior_high, prior_medium, prior_low FROM distinct_listings, p"""


# ---------------------------------------------------------------------------
# Tags
# ---------------------------------------------------------------------------

def tag_frequency(spark: SparkSession, base: str, min_count: int = 50) -> DataFrame:
    """Lower-cased tag counts over all listings, kept from ``min_count``, ranked."""
    tags = _distinct(spark, base).select(F.explode("features").alias("tag"))
    counts = (
        tags.groupBy(F.lower("tag").alias("tag")).agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_count)
    )
    return global_rank(counts, [F.col("n").desc(), F.col("tag").asc()]) \
        .select("tag", "n", F.col("rank").cast("int").alias("rank"))


TAG_FREQUENCY_SQL = f"""WITH {_DISTINCT},
c AS (SELECT lower(tag) AS tag, count(*) AS n FROM (SELECT unnest(features) AS tag FROM distinct_listings)
      GROUP BY lower(tag) HAVING count(*) >= 50)
SELECT tag, n, CAST(row_number() OVER (ORDER BY n DESC, tag) AS INTEGER) AS rank FROM c"""


def synonym_multi_hot(spark: SparkSession, base: str) -> DataFrame:
    """Canonical amenity names per listing through the synonym dictionary.

    The dictionary is broadcast after its size is checked. The regrouping by
    listing_id reuses the partitioning of the deduplication, so the only
    shuffle is the one that deduplicates.
    """
    listings = _distinct(spark, base).select("listing_id", "features")
    synonyms = read_table(spark, base, "tag_synonyms").select(
        F.lower("feature").alias("key"), "updated_name")
    exploded = listings.select("listing_id", F.explode_outer("features").alias("tag")) \
        .withColumn("key", F.lower("tag"))
    matched = exploded.join(checked_broadcast(synonyms), "key", "left")
    names = F.array_sort(F.collect_set("updated_name"))
    return (
        matched.groupBy("listing_id").agg(names.alias("names"))
        .withColumn("n_names", F.size("names"))
    )


SYNONYM_MULTI_HOT_SQL = f"""WITH {_DISTINCT},
e AS (SELECT listing_id, unnest(features) AS tag FROM distinct_listings),
m AS (SELECT DISTINCT e.listing_id, s.updated_name FROM e JOIN tag_synonyms s ON lower(e.tag) = lower(s.feature))
SELECT l.listing_id, coalesce(list_sort(list(m.updated_name) FILTER (WHERE m.updated_name IS NOT NULL)), []) AS names,
       CAST(count(m.updated_name) AS INTEGER) AS n_names
FROM distinct_listings l LEFT JOIN m USING (listing_id) GROUP BY l.listing_id"""


def normalized_tag(c) -> F.Column:
    """Trim space/tab/CR/LF, lower-case, spaces to '_', prefix 'feature_'."""
    trimmed = F.expr(f"btrim({c}, ' \\t\\r\\n')") if isinstance(c, str) else c
    return F.concat(F.lit("feature_"), F.replace(F.lower(trimmed), F.lit(" "), F.lit("_")))


def frequent_multi_hot(spark: SparkSession, base: str, min_count: int = 10) -> DataFrame:
    """Sorted distinct frequent normalised tags per listing (NULL when none) and list size."""
    listings = _distinct(spark, base).select("listing_id", "features")
    exploded = listings.select(
        "listing_id", F.size("features").alias("n_raw"),
        F.explode_outer("features").alias("raw_tag"),
    ).withColumn("tag", F.when(F.col("raw_tag").isNotNull(), normalized_tag("raw_tag")))
    kept = (
        exploded.filter(F.col("tag").isNotNull()).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_count).select("tag", F.lit(True).alias("kept"))
    )
    # Common tags would be hot keys in a shuffle join; the kept tags are broadcast when small enough.
    flagged = exploded.join(checked_broadcast(kept), "tag", "left")
    tags = F.array_sort(F.collect_set(F.when(F.col("kept"), F.col("tag"))))
    return (
        flagged.groupBy("listing_id").agg(tags.alias("tags"), F.first("n_raw").alias("n_raw"))
        .select(
            "listing_id",
            F.when(F.size("tags") > 0, F.col("tags")).alias("tags"),
            F.when(F.col("n_raw") > 0, F.col("n_raw")).otherwise(F.lit(-1)).cast("int").alias("n_tag_rows"),
        )
    )


FREQUENT_MULTI_HOT_SQL = f"""WITH {_DISTINCT},
e AS (SELECT listing_id, 'feature_' || replace(lower(trim(tag, ' ' || chr(9) || chr(13) || chr(10))), ' ', '_') AS tag
      FROM (SELECT listing_id, unnest(features) AS tag FROM distinct_listings)),
k AS (SELECT tag FROM e GROUP BY tag HAVING count(*) >= 10),
t AS (SELECT listing_id, list_sort(list(DISTINCT tag)) AS tags FROM e SEMI JOIN k USING (tag) GROUP BY listing_id)
SELECT l.listing_id, t.tags, CAST(CASE WHEN len(l.features) > 0 THEN len(l.features) ELSE -1 END AS INTEGER) AS n_tag_rows
FROM distinct_listings l LEFT JOIN t USING (listing_id)"""


# ---------------------------------------------------------------------------
# Codes
# ---------------------------------------------------------------------------

def first_seen_code(spark: SparkSession, base: str) -> DataFrame:
    """Managers numbered 1..n by their first (created, listing_id)."""
    listings = _distinct(spark, base).select("manager_id", "created", "listing_id")
    first = listings.groupBy("manager_id").agg(F.min(F.struct("created", "listing_id")).alias("f"))
    ranked = global_rank(first, [F.col("f.created"), F.col("f.listing_id")], "code")
    return ranked.select("manager_id", "code")


FIRST_SEEN_CODE_SQL = f"""WITH {_DISTINCT},
f AS (SELECT manager_id, min(created) AS c FROM distinct_listings GROUP BY manager_id),
g AS (SELECT f.manager_id, f.c, min(l.listing_id) AS id FROM f JOIN distinct_listings l
      ON l.manager_id = f.manager_id AND l.created = f.c GROUP BY f.manager_id, f.c)
SELECT manager_id, row_number() OVER (ORDER BY c, id) AS code FROM g"""


def sorted_code(spark: SparkSession, base: str) -> DataFrame:
    """Building ids coded 1..n and interest classes coded from 0, both in code-point order."""
    listings = _distinct(spark, base).select("building_id", "interest_level")
    buildings = global_rank(listings.select(F.col("building_id").alias("value")).distinct(), ["value"], "code")
    classes = global_rank(
        listings.filter(F.col("interest_level").isNotNull()).select(F.col("interest_level").alias("value")).distinct(),
        ["value"], "code")
    return (
        buildings.select(F.lit("building_id").alias("column_name"), "value", "code")
        .unionByName(classes.select(F.lit("interest_level").alias("column_name"), "value",
                                    (F.col("code") - 1).alias("code")))
    )


SORTED_CODE_SQL = f"""WITH {_DISTINCT}
SELECT 'building_id' AS column_name, value, row_number() OVER (ORDER BY value) AS code
FROM (SELECT DISTINCT building_id AS value FROM distinct_listings)
UNION ALL
SELECT 'interest_level', value, row_number() OVER (ORDER BY value) - 1
FROM (SELECT DISTINCT interest_level AS value FROM distinct_listings WHERE interest_level IS NOT NULL)"""


def collapse_singletons(spark: SparkSession, base: str) -> DataFrame:
    """Manager and building ids held by exactly one listing become '-1'."""
    listings = _reused(spark, base, ["listing_id", "manager_id", "building_id"])
    out = listings
    for key, name in [("manager_id", "manager_code"), ("building_id", "building_code")]:
        counts = listings.groupBy(key).agg(F.count(F.lit(1)).alias(f"_n_{key}"))
        out = out.join(checked_broadcast(counts), key, "left").withColumn(
            name, F.when(F.col(f"_n_{key}") == 1, F.lit("-1")).otherwise(F.col(key)))
    return out.select("listing_id", "manager_code", "building_code")


COLLAPSE_SINGLETONS_SQL = f"""WITH {_DISTINCT}
SELECT listing_id,
  CASE WHEN count(*) OVER (PARTITION BY manager_id) = 1 THEN '-1' ELSE manager_id END AS manager_code,
  CASE WHEN count(*) OVER (PARTITION BY building_id) = 1 THEN '-1' ELSE building_id END AS building_code
FROM distinct_listings"""


# ---------------------------------------------------------------------------
# Sampling
# ---------------------------------------------------------------------------

def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Folds 1..k dealt round-robin down each class's hash order: sizes differ by at most one."""
    ranked = rank_in_groups(df.withColumn("_u", uniform_hash(key, seed)), [label], ["_u", key], "_r")
    return ranked.withColumn("fold", (((F.col("_r") - 1) % k) + 1).cast("int")).drop("_u", "_r")


def downsample_majority(spark: SparkSession, base: str, keep: int = 15000, seed: int = SEED) -> DataFrame:
    """Keep min(keep, size) rows of the largest class, chosen by hash order, and all other rows."""
    labelled = _reused(spark, base, ["listing_id", "interest_level"], labelled_only=True)
    sizes = labelled.groupBy("interest_level").count().orderBy(F.desc("count"), "interest_level").first()
    majority_class = sizes["interest_level"]
    big = labelled.filter(F.col("interest_level") == majority_class)
    if sizes["count"] > keep:
        big = global_rank(big.withColumn("_u", uniform_hash("listing_id", seed)), ["_u", "listing_id"], "_r") \
            .filter(F.col("_r") <= keep).drop("_u", "_r")
    return big.unionByName(labelled.filter(F.col("interest_level") != majority_class))


# ---------------------------------------------------------------------------
# Target encoding of a high-cardinality key
# ---------------------------------------------------------------------------

def smoothed(n, m, prior, k: float = 5.0, f: float = 1.0, g: float = 1.0) -> F.Column:
    """(1 - beta) m + beta prior with beta = 1 / (g + exp((n - k) / f)); the prior when n = 0."""
    beta = F.lit(1.0) / (F.lit(g) + F.exp((n - F.lit(k)) / F.lit(f)))
    return F.when(n > 0, (1 - beta) * m + beta * prior).otherwise(prior)


ENCODED_CLASSES = ["high", "medium"]


def target_encode_apply(spark: SparkSession, base: str) -> DataFrame:
    """Test listings encoded from all training listings of their manager, without noise."""
    listings = _reused(spark, base, ["listing_id", "manager_id", "interest_level"])
    train = listings.filter(F.col("interest_level").isNotNull())
    priors = class_shares(train)
    fitted = train.groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg((F.col("interest_level") == c).cast("double")).alias(f"m_{c}") for c in ENCODED_CLASSES])
    test = listings.filter(F.col("interest_level").isNull()).join(checked_broadcast(fitted), "manager_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return test.select(
        "listing_id", *[smoothed(n, F.col(f"m_{c}"), F.lit(priors[c])).alias(f"enc_{c}") for c in ENCODED_CLASSES])


TARGET_ENCODE_APPLY_SQL = f"""WITH {_DISTINCT},
tr AS (SELECT * FROM distinct_listings WHERE interest_level IS NOT NULL),
p AS (SELECT avg(CASE WHEN interest_level='high' THEN 1.0 ELSE 0 END) AS ph,
             avg(CASE WHEN interest_level='medium' THEN 1.0 ELSE 0 END) AS pm FROM tr),
f AS (SELECT manager_id, count(*) AS n, avg(CASE WHEN interest_level='high' THEN 1.0 ELSE 0 END) AS mh,
             avg(CASE WHEN interest_level='medium' THEN 1.0 ELSE 0 END) AS mm FROM tr GROUP BY manager_id),
t AS (SELECT l.listing_id, coalesce(f.n, 0) AS n, f.mh, f.mm, p.ph, p.pm,
             1.0 / (1.0 + exp((coalesce(f.n, 0) - 5.0) / 1.0)) AS beta
      FROM distinct_listings l LEFT JOIN f USING (manager_id), p WHERE l.interest_level IS NULL)
SELECT listing_id, CASE WHEN n > 0 THEN (1 - beta) * mh + beta * ph ELSE ph END AS enc_high,
       CASE WHEN n > 0 THEN (1 - beta) * mm + beta * pm ELSE pm END AS enc_medium FROM t"""


def out_of_fold_encoding(rows: DataFrame, key: str, label: str, classes: list[str], priors: dict,
                         noise: float = 0.01, seed: int = SEED + 1, id_col: str = "listing_id") -> DataFrame:
    """Smoothed class means of ``key`` from the other folds, times 1 + (u - 0.5) noise.

    One aggregate per (key, fold); a key's other-fold statistics are its
    total minus its own fold, so nothing is recomputed per fold and a row's
    own label never reaches its own value.
    """
    per_fold = rows.groupBy(key, "fold").agg(
        F.count(F.lit(1)).alias("_nf"),
        *[F.count_if(F.col(label) == c).alias(f"_sf_{c}") for c in classes])
    totals = per_fold.groupBy(key).agg(
        F.sum("_nf").alias("_nt"), *[F.sum(f"_sf_{c}").alias(f"_st_{c}") for c in classes])
    stats = checked_broadcast(per_fold.join(totals, key))
    joined = rows.join(stats, [key, "fold"], "left")
    n_other = F.col("_nt") - F.col("_nf")
    u = uniform_hash(id_col, seed)
    out = joined
    for c in classes:
        m = F.try_divide(F.col(f"_st_{c}") - F.col(f"_sf_{c}"), n_other.cast("double"))
        out = out.withColumn(f"enc_{c}", smoothed(n_other, m, F.lit(priors[c])) * (1 + (u - 0.5) * noise))
    return out.drop("_nf", "_nt", *[f"_sf_{c}" for c in classes], *[f"_st_{c}" for c in classes])


def target_encode_oof(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-fold smoothed encodings of manager_id for the high and medium classes, with a small repeatable noise."""
    labelled = _reused(spark, base, ["listing_id", "manager_id", "interest_level"], labelled_only=True)
    priors = class_shares(labelled)
    folded = stratified_folds(labelled, "listing_id", "interest_level")
    enc = out_of_fold_encoding(folded, "manager_id", "interest_level", ENCODED_CLASSES, priors)
    return enc.select("listing_id", "fold", "enc_high", "enc_medium")


# ---------------------------------------------------------------------------
# Stand-in class decisions and their evaluation
# ---------------------------------------------------------------------------

def _manager_shares(spark: SparkSession, base: str) -> DataFrame:
    labelled = _reused(spark, base, ["listing_id", "manager_id", "building_id", "interest_level"], labelled_only=True)
    return leave_one_out_shares(labelled, "manager_id", class_shares(labelled))


def decide_class(spark: SparkSession, base: str) -> DataFrame:
    """Leave-one-out manager class shares per labelled listing and the cascade and argmax decisions on them."""
    shares = _manager_shares(spark, base)
    return shares.select("listing_id", "high", "medium", "low",
                         cascade("high", "medium", "low").alias("cascade"),
                         argmax("high", "medium", "low").alias("argmax"))


_LOO_SQL = f"""WITH {_DISTINCT},
lab AS (SELECT listing_id, manager_id, building_id, interest_level FROM distinct_listings WHERE interest_level IS NOT NULL),
g AS (SELECT avg(CASE WHEN interest_level='high' THEN 1.0 ELSE 0 END) AS gh,
             avg(CASE WHEN interest_level='medium' THEN 1.0 ELSE 0 END) AS gm,
             avg(CASE WHEN interest_level='low' THEN 1.0 ELSE 0 END) AS gl FROM lab),
s AS (SELECT l.*, count(*) OVER w - 1 AS o,
        sum(CASE WHEN interest_level='high' THEN 1 ELSE 0 END) OVER w - CASE WHEN interest_level='high' THEN 1 ELSE 0 END AS ch,
        sum(CASE WHEN interest_level='medium' THEN 1 ELSE 0 END) OVER w - CASE WHEN interest_level='medium' THEN 1 ELSE 0 END AS cm,
        sum(CASE WHEN interest_level='low' THEN 1 ELSE 0 END) OVER w - CASE WHEN interest_level='low' THEN 1 ELSE 0 END AS cl
      FROM lab l WINDOW w AS (PARTITION BY manager_id)),
p AS (SELECT listing_id, interest_level,
        CASE WHEN o > 0 THEN ch / o ELSE gh END AS high, CASE WHEN o > 0 THEN cm / o ELSE gm END AS medium,
        CASE WHEN o > 0 THEN cl / o ELSE gl END AS low FROM s, g),
d AS (SELECT *, CASE WHEN low > high THEN 'low' WHEN high > medium THEN 'high' ELSE 'medium' END AS cascade,
        CASE WHEN low >= medium AND low >= high THEN 'low' WHEN medium >= high THEN 'medium' ELSE 'high' END AS argmax
      FROM p)"""

DECIDE_CLASS_SQL = _LOO_SQL + "\nSELECT listing_id, high, medium, low, cascade, argmax FROM d"


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Predicted-by-actual counts of the cascade decision, all nine pairs present."""
    shares = _manager_shares(spark, base)
    decided = shares.select(cascade("high", "medium", "low").alias("predicted"),
                            F.col("interest_level").alias("actual"))
    counts = decided.groupBy("predicted", "actual").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(p, a) for p in CLASSES for a in CLASSES], "predicted string, actual string")
    return grid.join(F.broadcast(counts), ["predicted", "actual"], "left") \
        .select("predicted", "actual", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


CONFUSION_MATRIX_SQL = _LOO_SQL + """,
grid AS (SELECT * FROM (VALUES ('high'), ('medium'), ('low')) a(predicted), (VALUES ('high'), ('medium'), ('low')) b(actual))
SELECT g.predicted, g.actual, count(d.listing_id) AS n
FROM grid g LEFT JOIN d ON d.cascade = g.predicted AND d.interest_level = g.actual GROUP BY g.predicted, g.actual"""


def report_from_decisions(decided: DataFrame, pred: str, actual: str) -> DataFrame:
    """Precision, recall, F1 and support per class, and an 'all' row with accuracy."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(F.col(pred) == F.col(actual)).alias("correct")]
    for c in CLASSES:
        aggs += [F.count_if((F.col(pred) == c) & (F.col(actual) == c)).alias(f"tp_{c}"),
                 F.count_if(F.col(pred) == c).alias(f"pred_{c}"),
                 F.count_if(F.col(actual) == c).alias(f"act_{c}")]
    totals = decided.agg(*aggs)
    rows = []
    for c in CLASSES:
        precision = F.coalesce(F.try_divide(F.col(f"tp_{c}"), F.col(f"pred_{c}").cast("double")), F.lit(0.0))
        recall = F.coalesce(F.try_divide(F.col(f"tp_{c}"), F.col(f"act_{c}").cast("double")), F.lit(0.0))
        f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
        rows.append(F.struct(F.lit(c).alias("class_name"), precision.alias("precision"), recall.alias("recall"),
                             f1.alias("f1"), F.col(f"act_{c}").cast("bigint").alias("support")))
    acc = F.try_divide(F.col("correct"), F.col("rows").cast("double"))
    rows.append(F.struct(F.lit("all").alias("class_name"), acc.alias("precision"), acc.alias("recall"),
                         acc.alias("f1"), F.col("rows").cast("bigint").alias("support")))
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall, F1 and support per class, plus an accuracy row, for the argmax of the manager shares."""
    shares = _manager_shares(spark, base)
    decided = shares.select(argmax("high", "medium", "low").alias("pred"), "interest_level")
    return report_from_decisions(decided, "pred", "interest_level")


CLASSIFICATION_REPORT_SQL = _LOO_SQL + """,
c AS (SELECT * FROM (VALUES ('high'), ('medium'), ('low')) v(class_name)),
m AS (SELECT c.class_name,
        count(*) FILTER (WHERE d.argmax = c.class_name AND d.interest_level = c.class_name) AS tp,
        count(*) FILTER (WHERE d.argmax = c.class_name) AS np,
        count(*) FILTER (WHERE d.interest_level = c.class_name) AS na
      FROM c, d GROUP BY c.class_name),
r AS (SELECT class_name, CASE WHEN np = 0 THEN 0.0 ELSE tp / np END AS precision,
        CASE WHEN na = 0 THEN 0.0 ELSE tp / na END AS recall, na AS support FROM m)
SELECT class_name, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1, support FROM r
UNION ALL
SELECT 'all', avg(CASE WHEN argmax = interest_level THEN 1.0 ELSE 0 END), avg(CASE WHEN argmax = interest_level THEN 1.0 ELSE 0 END),
       avg(CASE WHEN argmax = interest_level THEN 1.0 ELSE 0 END), count(*) FROM d"""


def multiclass_log_loss(spark: SparkSession, base: str, eps: float = 1e-15) -> DataFrame:
    """Mean clipped log loss and accuracy of the leave-one-out manager shares over labelled listings."""
    shares = _manager_shares(spark, base)
    p_true = F.when(F.col("interest_level") == "high", F.col("high")) \
        .when(F.col("interest_level") == "medium", F.col("medium")).otherwise(F.col("low"))
    clipped = F.least(F.greatest(p_true, F.lit(eps)), F.lit(1 - eps))
    return shares.agg(
        F.avg(-F.log(clipped)).alias("log_loss"),
        F.avg((argmax("high", "medium", "low") == F.col("interest_level")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("n"),
    )


MULTICLASS_LOG_LOSS_SQL = _LOO_SQL + """
SELECT avg(-ln(least(greatest(CASE interest_level WHEN 'high' THEN high WHEN 'medium' THEN medium ELSE low END,
                              1e-15), 1 - 1e-15))) AS log_loss,
       avg(CASE WHEN argmax = interest_level THEN 1.0 ELSE 0 END) AS accuracy, count(*) AS n FROM d"""


BLEND_WEIGHTS = {"high": 0.2, "medium": 0.3, "low": 0.2}


def class_blend(spark: SparkSession, base: str) -> DataFrame:
    """Blend manager and building leave-one-out shares with per-class weights, then decide."""
    labelled = _reused(spark, base, ["listing_id", "manager_id", "building_id", "interest_level"], labelled_only=True)
    overall = class_shares(labelled)
    both = leave_one_out_shares(
        leave_one_out_shares(labelled, "manager_id", overall, prefix="a_"), "building_id", overall, prefix="b_")
    blended = both.select("listing_id", *[
        (F.lit(w) * F.col(f"a_{c}") + F.lit(1 - w) * F.col(f"b_{c}")).alias(c) for c, w in BLEND_WEIGHTS.items()])
    return blended.select("listing_id", "high", "medium", "low", cascade("high", "medium", "low").alias("decision"))


def majority_vote(spark: SparkSession, base: str) -> DataFrame:
    """Vote of four stand-in deciders; ties to low, then medium, then high."""
    labelled = _reused(spark, base, ["listing_id", "manager_id", "building_id", "interest_level"], labelled_only=True)
    overall = class_shares(labelled)
    both = leave_one_out_shares(
        leave_one_out_shares(labelled, "manager_id", overall, prefix="m_"), "building_id", overall, prefix="b_")
    votes = F.array(
        cascade("m_high", "m_medium", "m_low"),
        cascade("b_high", "b_medium", "b_low"),
        cascade(*[F.lit(overall[c]) for c in CLASSES]),
        argmax("m_high", "m_medium", "m_low"),
    )
    winner, count = majority(votes)
    return both.select("listing_id", winner.alias("vote"), count.cast("int").alias("n_votes"))


def _loo_cte(key: str, prefix: str) -> str:
    """Leave-one-out class shares of ``key`` as a CTE named ``{prefix}s`` (columns {prefix}high ...)."""
    sums = ",\n".join(
        f"  sum(CASE WHEN interest_level='{c}' THEN 1 ELSE 0 END) OVER w - CASE WHEN interest_level='{c}' THEN 1 ELSE 0 END AS c_{c}"
        for c in CLASSES)
    shares = ", ".join(f"CASE WHEN o > 0 THEN c_{c} / o ELSE g{c} END AS {prefix}{c}" for c in CLASSES)
    return f"""{prefix}raw AS (SELECT listing_id, count(*) OVER w - 1 AS o,
{sums}
  FROM lab WINDOW w AS (PARTITION BY {key})),
{prefix}s AS (SELECT listing_id, {shares} FROM {prefix}raw, g)"""


_BOTH_SQL = f"""WITH {_DISTINCT},
lab AS (SELECT listing_id, manager_id, building_id, interest_level FROM distinct_listings WHERE interest_level IS NOT NULL),
g AS (SELECT avg(CASE WHEN interest_level='high' THEN 1.0 ELSE 0 END) AS ghigh,
             avg(CASE WHEN interest_level='medium' THEN 1.0 ELSE 0 END) AS gmedium,
             avg(CASE WHEN interest_level='low' THEN 1.0 ELSE 0 END) AS glow FROM lab),
{_loo_cte("manager_id", "m_")},
{_loo_cte("building_id", "b_")},
both_ AS (SELECT * FROM m_s JOIN b_s USING (listing_id))"""


def _cascade_sql(h: str, m: str, lo: str) -> str:
    return f"CASE WHEN {lo} > {h} THEN 'low' WHEN {h} > {m} THEN 'high' ELSE 'medium' END"


def _argmax_sql(h: str, m: str, lo: str) -> str:
    return f"CASE WHEN {lo} >= {m} AND {lo} >= {h} THEN 'low' WHEN {m} >= {h} THEN 'medium' ELSE 'high' END"


CLASS_BLEND_SQL = _BOTH_SQL + """,
bl AS (SELECT listing_id, 0.2 * m_high + 0.8 * b_high AS high, 0.3 * m_medium + 0.7 * b_medium AS medium,
              0.2 * m_low + 0.8 * b_low AS low FROM both_)
SELECT listing_id, high, medium, low, """ + _cascade_sql("high", "medium", "low") + " AS decision FROM bl"

MAJORITY_VOTE_SQL = _BOTH_SQL + """,
v AS (SELECT listing_id, [""" + ", ".join([
    _cascade_sql("m_high", "m_medium", "m_low"), _cascade_sql("b_high", "b_medium", "b_low"),
    _cascade_sql("ghigh", "gmedium", "glow"), _argmax_sql("m_high", "m_medium", "m_low")]) + """] AS votes
      FROM both_, g),
n AS (SELECT listing_id, len(list_filter(votes, lambda x: x = 'low')) AS nl,
             len(list_filter(votes, lambda x: x = 'medium')) AS nm, len(list_filter(votes, lambda x: x = 'high')) AS nh
      FROM v)
SELECT listing_id, CASE WHEN nl >= nm AND nl >= nh THEN 'low' WHEN nm >= nh THEN 'medium' ELSE 'high' END AS vote,
       CAST(greatest(nl, nm, nh) AS INTEGER) AS n_votes FROM n"""


def _hash_sql(key: str, seed: int) -> str:
    """The uniform draw of :func:`uniform_hash` in DuckDB SQL."""
    return f"(CAST('0x' || substring(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0)"


TARGET_ENCODE_OOF_SQL = f"""WITH {_DISTINCT},
lab AS (SELECT listing_id, manager_id, interest_level FROM distinct_listings WHERE interest_level IS NOT NULL),
p AS (SELECT avg(CASE WHEN interest_level='high' THEN 1.0 ELSE 0 END) AS ph,
             avg(CASE WHEN interest_level='medium' THEN 1.0 ELSE 0 END) AS pm FROM lab),
f AS (SELECT *, CAST((row_number() OVER (PARTITION BY interest_level ORDER BY {_hash_sql("listing_id", SEED)}, listing_id) - 1)
                     % 5 + 1 AS INTEGER) AS fold FROM lab),
mf AS (SELECT manager_id, fold, count(*) AS nf, count(*) FILTER (WHERE interest_level='high') AS hf,
              count(*) FILTER (WHERE interest_level='medium') AS mdf FROM f GROUP BY manager_id, fold),
mt AS (SELECT manager_id, sum(nf) AS nt, sum(hf) AS ht, sum(mdf) AS mdt FROM mf GROUP BY manager_id),
o AS (SELECT f.listing_id, f.fold, mt.nt - mf.nf AS n, (mt.ht - mf.hf) / nullif(mt.nt - mf.nf, 0) AS mh,
             (mt.mdt - mf.mdf) / nullif(mt.nt - mf.nf, 0) AS mm,
             1.0 / (1.0 + exp((mt.nt - mf.nf - 5.0) / 1.0)) AS beta,
             1 + ({_hash_sql("f.listing_id", SEED + 1)} - 0.5) * 0.01 AS noise
      FROM f JOIN mf USING (manager_id, fold) JOIN mt USING (manager_id))
SELECT listing_id, fold,
  (CASE WHEN n > 0 THEN (1 - beta) * mh + beta * p.ph ELSE p.ph END) * noise AS enc_high,
  (CASE WHEN n > 0 THEN (1 - beta) * mm + beta * p.pm ELSE p.pm END) * noise AS enc_medium
FROM o, p"""
