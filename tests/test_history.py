"""A manager's history: one manager with half the rows, and no influence of later rows."""

import datetime
import random

from pyspark.sql import functions as F

from quarry.operators.history import earlier_totals
from quarry.plans.market import activity_before

LISTINGS = "listing_id long, manager_id string, bedrooms int, price double, created timestamp_ntz"
DAY = datetime.timedelta(days=1)


def plain(rows):
    """(listing_id, n_before, n_7d, price_mean_7d, hours_since_last, last_price) by looking at every earlier row."""
    out = {}
    for i, m, b, _, t in rows:
        before = [r for r in rows if r[1] == m and r[4] < t]
        week = [r[3] for r in before if t - r[4] <= 7 * DAY]
        alike = [(r[4], r[0], r[3]) for r in before if r[2] == b]
        out[i] = (len(before), len(week), sum(week) / len(week) if week else None,
                  (t - max(r[4] for r in before)).total_seconds() / 3600 if before else None, max(alike)[2] if alike else None)
    return out


def made(seed, n=400):
    rng = random.Random(seed)
    start = datetime.datetime(2016, 3, 1)
    return [(i, rng.choice(["hot", "hot", "hot", "a", "b"]), rng.randint(0, 2), float(rng.choice([1, 0.1, 2500, 3e6])),
             start + datetime.timedelta(hours=12 * rng.randint(0, 60), seconds=rng.choice([0, 0, 1]))) for i in range(n)]


def activity(spark, rows):
    got = activity_before(spark.createDataFrame(rows, LISTINGS)).collect()
    return {r[0]: tuple(round(v, 9) if isinstance(v, float) else v for v in r[1:]) for r in got}


def rounded(found):
    return {i: tuple(round(v, 9) if isinstance(v, float) else v for v in row) for i, row in found.items()}


def test_equals_looking_at_every_earlier_listing(spark):
    assert activity(spark, made(1)) == rounded(plain(made(1)))
    assert activity(spark, []) == {}


def test_later_listings_change_nothing(spark):
    rows = made(2)
    cut = datetime.datetime(2016, 3, 12)
    whole = activity(spark, rows)
    assert activity(spark, [r for r in rows if r[4] <= cut]) == {r[0]: whole[r[0]] for r in rows if r[4] <= cut}


def test_one_group_with_all_rows(spark):
    df = spark.range(20_000).select(F.lit("hot").alias("manager"), F.col("id").alias("at"), F.lit(1).alias("n"))
    assert earlier_totals(df, ["manager"], "at", ["n"]).filter("n != at").count() == 0
