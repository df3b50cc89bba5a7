"""Nearest points against all pairs: crowded places, lonely ones, ties, small groups and many tiles."""

import random

import pytest

from quarry.operators import nearest
from quarry.operators.nearest import nearest_points
from quarry.plans.market import comparable_rents
from quarry.session import checkpoint


def all_pairs(points, k):
    found = {}
    for g, x, y in {p[:3] for p in points}:
        near = sorted(((x - p[1]) ** 2 + (y - p[2]) ** 2, p[3], p[4]) for p in points if p[0] == g)
        found[g, x, y] = near[:k]
    return found


@pytest.mark.parametrize("tile_places", [7, 60, 50_000])
def test_equals_all_pairs(spark, tile_places):
    rng = random.Random(tile_places)
    spots = [(0, 0, 0)] * 60 + [(0, rng.randint(0, 12), rng.randint(0, 12)) for _ in range(200)]
    spots += [(0, rng.randint(-3_000_000, 3_000_000), rng.randint(-3_000_000, 3_000_000)) for _ in range(60)]
    spots += [(1, x, x % 3) for x in range(4)] + [(2, 5, 5)] * 30 + [(3, -7, 2_000_000)]
    points = [(*s, i, float(i % 17)) for i, s in enumerate(rng.sample(spots, len(spots)))]
    df = spark.createDataFrame(points, "`group` int, x long, y long, id long, value double")
    got = {(r.group, r.x, r.y): [tuple(f) for f in r.found] for r in nearest_points(df, 11, tile_places).collect()}
    assert got == all_pairs(points, 11)


def test_no_points(spark):
    assert nearest_points(spark.createDataFrame([], "`group` int, x long, y long, id long, value double"), 3).count() == 0


def test_few_places_ask_other_tiles(spark, monkeypatch):
    # A tile has places at both ends of a dense town, so that one box around it would cover the whole town.
    rng = random.Random(5)
    spots = {(round(rng.gauss(0, 300)), round(rng.gauss(0, 300))) for _ in range(6000)}
    points = spark.createDataFrame([(0, x, y, i, 1.0) for i, (x, y) in enumerate(sorted(spots))], "`group` int, x long, y long, id long, value double")
    stored = []
    monkeypatch.setattr(nearest, "checkpoint", lambda df: stored.append(checkpoint(df)) or stored[-1])
    monkeypatch.setattr(nearest, "BOX_PLACES", 20, raising=False)
    found = nearest_points(points, 3, 1000)
    asking = stored[-1].filter("size(ask) > 0").count()
    assert 0 < asking < len(spots) / 4
    assert found.count() == len(spots)


def test_comparable_rents_at_a_crowded_place(spark, tmp_path):
    # Made-up listings: 14 at one place and one nearby, with a free and an unpriced one; a pair without rent; one alone in its size.
    rows = [(i, 1, 40.0, -74.0, float(100 * i)) for i in range(1, 13)] + [(13, 1, 40.0, -74.0, 0.0), (14, 1, 40.0, -74.0, None), (15, 1, 40.1, -74.0, 50.0),
            (20, 2, 40.0, -74.0, 0.0), (21, 2, 40.0, -74.1, 0.0), (30, 3, 40.0, -74.0, 9.0), (31, None, 40.0, -74.0, 9.0), (32, 1, 0.0, 0.0, 9.0)]
    listings = spark.createDataFrame([*rows, rows[0]], "listing_id long, bedrooms int, latitude double, longitude double, price double")
    listings.write.parquet(str(tmp_path / "listings.parquet"))
    got = {r[0]: r[1:] for r in comparable_rents(spark, str(tmp_path)).collect()}
    # The first eleven miss themselves among the first eleven; later ones see the first ten.
    want = {i: (10, m, i * 100 / m) for i in range(1, 12) for m in [650.0 if i <= 5 else 600.0 if i == 6 else 550.0]}
    want |= {12: (10, 550.0, 1200 / 550), 13: (10, 550.0, 0.0), 14: (10, 550.0, None), 15: (10, 550.0, 50 / 550)}
    assert got == want | {20: (1, 0.0, None), 21: (1, 0.0, None), 30: (0, None, None)}
